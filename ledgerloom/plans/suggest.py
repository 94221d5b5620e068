"""Suggest categories for transactions no rule labels, learned from curated labels.

A multinomial naive Bayes model over description words: words are the
upper-cased description split on spaces, without store numbers and other
tokens holding digits or ``#``. Training counts (category, word) pairs with a
map-side aggregate; scoring joins each description's words with the word
weights on the word itself (an equi-join, never all pairs) and sums per
candidate category. A category is a candidate when it shares at least one word
with the description, so every suggestion rests on evidence.

score(c) = log P(c) + k * log(1 / (W_c + V)) + sum over shared words of log(n_cw + 1)

with W_c the words seen in category c, V the vocabulary size and k the
number of words in the description (Laplace smoothing). ``confidence`` is the
softmax of the scores over the candidates.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.functions import expressions as X
from ledgerloom.operators import rules as R
from ledgerloom.plans import spending as SP
from ledgerloom.sources import tables as T


def words(description: str | Column) -> Column:
    """Distinct upper-cased words of at least two characters, without digits or ``#``."""
    parts = F.split(X.norm_text(description), " ")
    return F.array_distinct(F.filter(parts, lambda t: (F.length(t) >= 2) & ~t.rlike("[0-9#]")))


@dataclass
class WordModel:
    weights: DataFrame  # word, category, w = log(n_cw + 1)
    categories: DataFrame  # category, prior = log P(c), miss = log(1 / (W_c + V))


def train(labelled: DataFrame) -> WordModel:
    """Fit word weights from rows with ``description`` and ``category``; unclassified rows teach nothing."""
    rows = labelled.where(F.col("description").isNotNull() & (F.col("category") != R.DEFAULT_LABEL))
    tokens = rows.select("category", F.explode(words("description")).alias("word"))
    pair = tokens.groupBy("word", "category").agg(F.count(F.lit(1)).alias("n"))
    vocab = pair.select("word").distinct().count()
    total = rows.count()
    per_cat = tokens.groupBy("category").agg(F.count(F.lit(1)).alias("wc"))
    docs = rows.groupBy("category").agg(F.count(F.lit(1)).alias("docs"))
    cats = docs.join(per_cat, "category", "left").select(
        "category",
        F.log(F.col("docs") / F.lit(max(total, 1))).alias("prior"),
        (-F.log(F.coalesce("wc", F.lit(0)) + F.lit(vocab))).alias("miss"),
    )
    return WordModel(pair.select("word", "category", F.log(F.col("n") + 1).alias("w")), cats)


def suggest(model: WordModel, descriptions: DataFrame, key: str = "norm_description") -> DataFrame:
    """Best category per ``key`` (with confidence and shared-word count); keys sharing no word get none."""
    toks = descriptions.select(key, words(key).alias("ws")).select(key, F.size("ws").alias("k"), F.explode("ws").alias("word"))
    hits = toks.join(model.weights, "word")
    per_cat = hits.groupBy(key, "category").agg(F.sum("w").alias("w"), F.max("k").alias("k"), F.count(F.lit(1)).alias("shared"))
    scored = per_cat.join(model.categories, "category").withColumn(
        "score", F.col("prior") + F.col("k") * F.col("miss") + F.col("w")
    )
    w = Window.partitionBy(key)
    best = Window.partitionBy(key).orderBy(F.col("score").desc(), F.col("category").asc())
    ranked = scored.withColumn("z", F.exp(F.col("score") - F.max("score").over(w))).withColumn(
        "confidence", F.col("z") / F.sum("z").over(w)
    ).withColumn("r", F.row_number().over(best))
    return ranked.where(F.col("r") == 1).select(
        key, F.col("category").alias("suggested_category"), "confidence", F.col("shared").alias("shared_words")
    )


def suggest_categories(spark: SparkSession, tables_dir: str, pack: str = "incremental") -> DataFrame:
    """Suggestions for the raw descriptions the current rules leave unclassified, learned from the curated ledger."""
    cur = T.ledger_entries(spark, tables_dir).select("description", "category")
    model = train(cur)
    rules = R.load_pack(T.category_rules(spark, tables_dir), pack)
    raw = SP.classify_rows(SP.parsed_raw(T.raw_postings(spark, tables_dir)), rules)
    left = (
        raw.where((F.col("category") == R.DEFAULT_LABEL) & F.col("description").isNotNull())
        .groupBy(X.norm_text("description").alias("norm_description"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    return left.join(suggest(model, left), "norm_description", "left").select(
        "norm_description", "rows", "suggested_category", "confidence", "shared_words"
    )


def suggest_categories_eval(spark: SparkSession, tables_dir: str, held_out_from: str = "2024-01-01 00:00:00") -> DataFrame:
    """Per category, how well suggestions learned from earlier loads do on the rows loaded from ``held_out_from`` on."""
    stamp = X.parse_stamp_text("dwh_insert_date")
    rows = (
        T.ledger_entries(spark, tables_dir)
        .where(stamp.isNotNull() & F.col("description").isNotNull() & (F.col("category") != R.DEFAULT_LABEL))
        .select("description", "category", (stamp >= F.lit(held_out_from).cast("timestamp_ntz")).alias("later"), X.norm_text("description").alias("norm_description"))
    )
    held = rows.where("later").groupBy("norm_description", "category").agg(F.count(F.lit(1)).alias("n"))
    model = train(rows.where(~F.col("later")))
    judged = held.join(suggest(model, held.select("norm_description").distinct()), "norm_description", "left")
    stored = judged.groupBy("category").agg(F.sum("n").alias("held_out"), F.sum(F.when(F.col("suggested_category") == F.col("category"), F.col("n"))).alias("correct"))
    given = judged.where(F.col("suggested_category").isNotNull()).groupBy(F.col("suggested_category").alias("category")).agg(F.sum("n").alias("suggested"))
    counts = rows.select("category").distinct().join(stored, "category", "left").join(given, "category", "left").na.fill(0, ["held_out", "suggested", "correct"])
    correct = F.col("correct").cast("double")
    return counts.select(
        "category", "held_out", "suggested", "correct",
        (correct / F.nullif(F.col("held_out"), F.lit(0))).alias("accuracy"),
        (correct / F.nullif(F.col("suggested"), F.lit(0))).alias("precision"),
    )
