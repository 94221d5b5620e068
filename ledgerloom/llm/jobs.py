"""The operators applied to whole tables of a tables folder, each returning one row per result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm import code_search, exact_search, language, licences, packing, passages, piece_bpe, ranked_search, simhash, token_store, toxicity, url_filter
from ledgerloom.llm.byte_bpe import vocabulary_path
from ledgerloom.session import new_run_folder
from ledgerloom.sources.tables import read_table

# Hosts and paths that are allowed or blocked whatever their addresses look like.
URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]

# Phrases whose every place in a text is reported.
LICENCE_PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}


def token_store_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes all documents as token ids, reads them back, and gives each document's place and a checksum of its ids."""
    path = new_run_folder(spark, "token-store")
    token_store.write_store(read_table(spark, tables_dir, "documents"), path, vocabulary_path(), end_id=2)
    return token_store.read_store(spark, path).withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def piece_codec_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encodes all documents into pieces and back, and gives digests of both."""
    return piece_bpe.encode_and_decode(read_table(spark, tables_dir, "documents"), piece_bpe.model_path())


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Packs all documents into sequences of 2048 ids and gives each piece's place and a checksum of its ids."""
    pieces = packing.token_pieces(read_table(spark, tables_dir, "documents"), vocabulary_path(), end_id=0, capacity=2048)
    return packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), capacity=2048)


def simhash_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's fingerprint over shingles of three words and its group of near copies, within three bits."""
    found = simhash.near_duplicates(read_table(spark, tables_dir, "documents"), shingle=3, distance=3)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores every document for toxicity, learned from the labels of all but the held-out quarter."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    chain = toxicity.train_on_labels(docs, read_table(spark, tables_dir, "labels"))
    found = docs.select("doc_id", toxicity.held_out().alias("held_out"), toxicity.toxicity(chain).alias("t"))
    return found.select("doc_id", "held_out", "t.score", (F.col("t.score") >= 0.3).cast("int").alias("predicted"), "t.spans")


def page_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every web page, from its text, markup, address and host; letter groups are learned from documents."""
    model = language.fit_text_model(read_table(spark, tables_dir, "documents"))
    return language.identify(language.page_parts(read_table(spark, tables_dir, "pages")), model, key="page_id")


def exact_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every hundredth vector the ten others with the highest inner product, in steps of 1/1024."""
    vectors = exact_search.whole_vectors(read_table(spark, tables_dir, "embeddings"), 1024)
    return exact_search.best_matches(vectors, vectors.where(F.col("vec_id") % 100 == 0), 10)


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every hundredth vector the ten nearest others that the code index finds."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return code_search.nearest(vectors, vectors.where(F.col("vec_id") % 100 == 0), 10)


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's address is allowed or blocked, and by which rule."""
    return url_filter.judge(read_table(spark, tables_dir, "pages").select("page_id", "url"), URL_RULES)


def passage_removals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What remains of each document without passages of 50 bytes and more that an earlier document has."""
    found = passages.remove_repeated_passages(read_table(spark, tables_dir, "documents").select("doc_id", "text"), length=50)
    return found.select("doc_id", "cut.n_bytes", "cut.n_removed", "cut.n_spans", F.sha2("cut.kept", 256).alias("kept_sha256"))


def licence_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document names one of three licences, which licences it names or declares, and whether they let it be used."""
    found = licences.find_licences(read_table(spark, tables_dir, "documents"), LICENCE_PHRASES)
    words = F.transform("places", lambda p: p["word"])
    return found.select(
        "doc_id",
        "n_words",
        F.size("places").cast("long").alias("n_base"),
        F.array_min(words).alias("first_word"),
        F.array_max(words).alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(F.transform("places", lambda p: p["label"]))), ",").alias("base_labels"),
        F.array_join("labels", ",").alias("labels"),
        "score",
        "usable",
    )


def ranked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best by their words."""
    return ranked_search.best_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"), 10)
