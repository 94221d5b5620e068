"""From raw documents to packed training sequences, stage by stage.

Each stage takes the documents that the one before it kept and returns those it
keeps, with the same columns; the last one returns where each piece of each
document goes. Results between stages are Parquet tables in the shared
checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm import language, packing, passages, simhash, toxicity
from ledgerloom.llm.byte_bpe import vocabulary_path
from ledgerloom.llm.stored import stored
from ledgerloom.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leaves out documents with a toxicity score of 0.3 or more."""
    chain = toxicity.train_on_labels(docs, read_table(spark, tables_dir, "labels"))
    return docs.where(toxicity.toxicity(chain)["score"] < 0.3)


def drop_unknown_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leaves out documents in none of the corpus's languages, such as noise and machine output.

    Keeps all documents if none has a labelled language, as nothing is known to judge them by.
    """
    model = language.fit_text_model(docs)
    if not model.languages:
        return docs
    texts = docs.select("doc_id", "text", F.col("lang").alias("declared"), F.col("source").alias("host"))
    found = language.identify(texts, model)
    return docs.join(stored(found.where(F.col("language") == language.UNKNOWN).select("doc_id"), "unknown-languages"), "doc_id", "left_anti")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps the document with the smallest doc_id of each group of near copies."""
    found = simhash.near_duplicates(docs, shingle=3, distance=3)
    return docs.join(stored(found.where("component_id <> doc_id").select("doc_id"), "near-duplicates"), "doc_id", "left_anti")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Takes passages out of a document that an earlier one has; characters cut in half go too."""
    found = passages.remove_repeated_passages(docs, length=50, into="__cut", whole_characters=True)
    text = F.when(F.col("__cut.n_removed") > 0, F.col("__cut.kept").cast("string")).otherwise(F.col("text"))
    changed = found.withColumn("text", text)
    if "n_chars" in docs.columns:
        changed = changed.withColumn("n_chars", F.when(F.col("__cut.n_removed") > 0, F.length("text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType))
    return changed.select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Places all documents in sequences of 2048 token ids."""
    pieces = packing.token_pieces(docs, vocabulary_path(), end_id=0, capacity=2048)
    return packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), capacity=2048)


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_unknown_languages),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies all stages to the documents table."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
