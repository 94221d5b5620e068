"""The queries over whole tables, on small tables built here: their settings show in the results."""

import pytest
from pyspark.sql import functions as F

from ledgerloom.llm import jobs
from ledgerloom.session import new_run_folder


@pytest.fixture(scope="module")
def tables(spark):
    root = new_run_folder(spark, "small-tables")
    passage = "A passage of exactly fifty bytes, all of it shared"
    assert len(passage) == 50
    texts = ["Under the MIT License or Apache License.", passage, f"x{passage[:-1]}", f"y {passage} z", None]
    spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(7, "mit PASSAGE"), (8, "unheard")], "item_id bigint, text string").write.parquet(f"{root}/benchmark.parquet")
    urls = ["http://example.org/en/1", "http://a.example.org/es/x?y", "http://Example.ORG/fr/", "https://b.com/de/", "http://b.com/fr/#a", None]
    spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string").write.parquet(f"{root}/pages.parquet")
    vectors = [(i, [float(i % 7), 1.0 - i % 3 / 2]) for i in range(200)]
    spark.createDataFrame(vectors, "vec_id bigint, embedding array<double>").write.parquet(f"{root}/embeddings.parquet")
    return root


def rows(df, *columns):
    return sorted(map(tuple, df.select(*columns).collect()))


def test_settings_of_text_queries(spark, tables):
    found = rows(jobs.licence_labels(spark, tables), "doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels")
    assert found[0] == (0, 7, 2, 2, 5, "apache,mit", "apache,mit") and found[4] == (4, 0, 0, None, None, "", "")
    assert rows(jobs.ranked_documents(spark, tables), "item_id", "rank", "doc_id") == [(7, 1, 0), (7, 2, 1), (7, 3, 2), (7, 4, 3)]
    assert rows(jobs.passage_removals(spark, tables), "doc_id", "n_removed") == [(0, 0), (1, 0), (2, 0), (3, 50), (4, 0)]
    groups = rows(jobs.simhash_components(spark, tables), "doc_id", "fingerprint")
    assert groups[4] == (4, "0" * 16)


def test_settings_of_token_queries(spark, tables):
    stored, packed = jobs.token_store_digests(spark, tables), jobs.packed_sequences(spark, tables)
    # A null text has nothing but the end id: 2 in the store, 0 in sequences.
    ends = spark.range(1).select(*[F.crc32(F.lit(bytes([i, 0, 0, 0]))) for i in (2, 0)]).first()
    assert rows(stored.where("doc_id = 4"), "n_tokens", "ids_crc32") == [(1, ends[0])]
    assert rows(packed.where("doc_id = 4"), "length", "ids_crc32") == [(1, ends[1])]


def test_settings_of_addresses_and_vectors(spark, tables):
    verdicts = rows(jobs.page_verdicts(spark, tables).where("rule is not null"), "page_id", "rule", "verdict")
    assert verdicts == [(0, "example.org/en/1", "block"), (1, "example.org/es/", "block"), (2, "org/", "allow"), (3, "com/de/", "block"), (4, "com/fr/", "allow")]
    for job in (jobs.exact_neighbours, jobs.nearest_vectors):
        found = job(spark, tables)
        assert rows(found.groupBy("query_id").count(), "query_id", "count") == [(0, 10), (100, 10)]
    best = jobs.exact_neighbours(spark, tables).where("query_id = 100 and rank = 1").first()
    v = {i: (1024 * (i % 7), 1024 - i % 3 * 512) for i in range(200)}
    score = {i: v[100][0] * x + v[100][1] * y for i, (x, y) in v.items() if i != 100}
    assert (best["score"], best["vec_id"]) == (max(score.values()), min(i for i in score if score[i] == max(score.values())))
