"""Stages of the corpus pipeline over rows that the tests build."""

import random
from collections import defaultdict

import pytest

import corpus_pipeline
from ledgerloom.session import new_run_folder


def test_documents_stay_if_no_language_is_known(spark):
    docs = spark.createDataFrame([(1, "One two three", None, "a.org"), (2, None, None, None)], "doc_id bigint, text string, lang string, source string")
    assert corpus_pipeline.drop_unknown_languages(spark, docs, "").count() == 2


def test_only_characters_cut_in_half_go_with_a_passage(spark):
    # Made up for the test: the signs before the passage end in the same byte, and one text has a replacement character of its own.
    passage = "This passage of more than fifty bytes stands in both of the documents."
    docs = spark.createDataFrame([(1, f"©{passage}"), (2, f"x \ufffd é{passage}! end")], "doc_id bigint, text string")
    found = {r["doc_id"]: r["text"] for r in corpus_pipeline.cut_repeated_passages(spark, docs, "").collect()}
    assert found == {1: f"©{passage}", 2: "x \ufffd ! end"}


@pytest.fixture(scope="module")
def corpus(spark):
    """Made up for the test: texts of one invented language, in which "zorg" stands for an insult."""
    pick = random.Random(5)
    words = ["".join(pick.choices("abcdefghij", k=6)) for _ in range(400)]
    texts = [" ".join(pick.choices(words, k=12) + ["zorg"] * (i % 10 == 0) + pick.choices(words, k=12)) for i in range(2000)]
    passage = " ".join(pick.choices(words, k=12))
    texts += [texts[1].upper(), "ЖЖЖЖЩЩЩЩЪЪЪЪ" * 9, f"{texts[2]} zorg {texts[3]}", f"{texts[4][::-1]} {passage}", f"{passage} {texts[5][::-1]}", None]
    root = new_run_folder(spark, "small-corpus")
    docs = spark.createDataFrame([(i, t, "xx" if i < 2000 else None, "a.org", len(t or "")) for i, t in enumerate(texts)], "doc_id bigint, text string, lang string, source string, n_chars bigint")
    docs.write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(i, int(i % 10 == 0)) for i in range(2000)], "doc_id bigint, toxic int").write.parquet(f"{root}/labels.parquet")
    return root


def test_each_stage_drops_what_it_names_and_keeps_the_rest(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet")
    every = {r[0] for r in docs.select("doc_id").collect()}
    toxic = {i for i in range(0, 2000, 10)} | {2002}
    dropped = {corpus_pipeline.drop_toxic: toxic, corpus_pipeline.drop_unknown_languages: {2001}, corpus_pipeline.drop_near_duplicates: {2000}}
    for stage, gone in dropped.items():
        left = stage(spark, docs, corpus)
        assert left.columns == docs.columns
        assert every - {r["doc_id"] for r in left.collect()} == gone


def test_clean_documents_are_packed_whole(spark, corpus):
    pieces = corpus_pipeline.run(spark, corpus).collect()
    assert {r["doc_id"] for r in pieces} == {i for i in range(2000) if i % 10} | {2003, 2004, 2005}
    sequences = defaultdict(list)
    for r in pieces:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for placed in sequences.values():
        placed.sort()
        assert [at for at, _ in placed] == [sum(n for _, n in placed[:i]) for i in range(len(placed))]
        assert sum(n for _, n in placed) <= 2048
