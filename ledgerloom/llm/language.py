"""Language identification that weighs text, declared language, address and host together.

Bayes' rule adds up four pieces of evidence: how likely the text's letter
groups are in each language; how often texts of a language declare what this
one declares; and, as the prior, which languages the host has. A host with few
texts leans on its address's last two parts, these on the last part (the
suffix), and that on all texts. All counts come from grouped aggregation over
the whole table.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.chunks import text_slices
from ledgerloom.llm.stored import stored

BITS = 16
UNKNOWN = "und"
# Letter groups of one text depend on each other; a group counts for a fraction of its evidence.
TRUST = 0.2
# A text has no known language if even the best one explains it this much worse than evenly spread bytes do.
UNSPOKEN = -10


# Letters in lower case; every other ASCII character is a space.
FOLD = np.array([b if b >= 0x80 else ord(chr(b).lower()) if chr(b).isalpha() else 0x20 for b in range(256)], dtype=np.uint8)
NONE = 1 << BITS


def letter_groups(data: np.ndarray, n: int) -> np.ndarray:
    """A number of ``BITS`` bits for the four bytes that start at each of the first ``n`` positions, or ``NONE`` if two in a row are no letters."""
    data = FOLD[data]
    four = np.ndarray(shape=(n,), dtype="<u4", buffer=data, strides=(1,))
    part = ((four * np.uint32(0x9E3779B1)) >> np.uint32(32 - BITS)).astype(np.int64)
    blank = data == 0x20
    gap = blank[:-1] & blank[1:]
    part[gap[:n] | gap[1 : n + 1] | gap[2 : n + 2]] = NONE
    return part


@dataclass
class TextModel:
    """Languages, and per letter group the log-likelihood in each language above that of evenly spread bytes."""

    languages: list[str]
    evidence: np.ndarray


def fit_text_model(docs: DataFrame, text: str = "text", language: str = "lang", sample: int = 2000) -> TextModel:
    """Learns letter groups of every labelled language from about ``sample`` distinct texts, or from all if it has fewer.

    Texts are picked by their hash.
    """
    known = docs.where(F.col(language).isNotNull() & (F.length(text) > 0)).select(F.col(language).alias("lang"), F.col(text).alias("text"))
    known = known.withColumn("h", F.xxhash64("text"))
    # Stored, so that Spark sees how small it is and leaves the texts where they are.
    sizes = stored(known.groupBy("lang").agg(F.approx_count_distinct("h").alias("many")), "language-sizes")
    picked = known.join(sizes, "lang").where(F.shiftrightunsigned("h", 11) < F.lit(2.0**53 * sample) / F.col("many"))
    chosen = picked.groupBy("lang", "h").agg(F.any_value("text").alias("text")).select("lang", "text")

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = np.array(batch.column(0).to_pylist(), dtype=object)
            for name in sorted(set(names)):
                total = np.zeros(NONE, dtype=np.int64)
                for data, offsets in text_slices(batch.column(1).filter(pa.array(names == name))):
                    total += np.bincount(letter_groups(data, int(offsets[-1])), minlength=NONE + 1)[:NONE]
                used = np.flatnonzero(total)
                yield pa.RecordBatch.from_arrays([pa.array([name] * len(used), pa.string()), pa.array(used), pa.array(total[used])], names=["lang", "part", "n"])

    rows = chosen.mapInArrow(counts, "lang string, part bigint, n bigint").groupBy("lang", "part").agg(F.sum("n").alias("n")).toArrow()
    lang = np.array(rows.column("lang").to_pylist(), dtype=object)
    languages = sorted(set(lang))
    table = np.full((NONE, len(languages)), 0.05)
    for i, name in enumerate(languages):
        own = lang == name
        table[rows.column("part").to_numpy()[own], i] += rows.column("n").to_numpy()[own]
    evidence = np.log(table / table.sum(axis=0, keepdims=True) * NONE)
    # A language with few texts can't tell which groups it lacks, and noise would pass for it. So groups that no language has clearly speak against all alike.
    unseen = np.bincount(rows.column("part").to_numpy(), minlength=NONE) == 0
    evidence[unseen] = evidence[unseen].min(axis=1, keepdims=True, initial=-1)
    return TextModel(languages, np.vstack([evidence, np.zeros(len(languages))]))


def text_evidence(model: TextModel, text: str | Column) -> Column:
    """Per language the evidence of a text; zero for each if the text is null or empty."""
    shared = model

    @F.arrow_udf("array<double>")
    def evidence(column: pa.Array) -> pa.Array:
        many, out = len(shared.languages), []
        for data, offsets in text_slices(column):
            found = np.zeros((len(offsets) - 1, many))
            full = np.flatnonzero(np.diff(offsets))
            if len(full):
                part = letter_groups(data, int(offsets[-1]))
                for i in range(many):
                    found[full, i] = np.add.reduceat(shared.evidence[part, i], offsets[full]) * TRUST
            out.append(pa.ListArray.from_arrays(pa.array(np.arange(len(found) + 1, dtype=np.int32) * many), pa.array(found.reshape(-1))))
        return pa.concat_arrays(out) if out else pa.array([], pa.list_(pa.float64()))

    return evidence(F.col(text) if isinstance(text, str) else text)


def identify(texts: DataFrame, model: TextModel, key: str = "doc_id", smoothing: float = 5.0) -> DataFrame:
    """(key, language, probability, text_language) for rows of key, text, declared and host.

    The language is ``und`` if even the best one explains the text far worse than
    evenly spread bytes do. Null declared languages and hosts add no evidence of
    their own; a text without words gets the likeliest language of its host, and
    ``und`` as its ``text_language``. What a text shows of its host counts for the
    host's other texts only.
    """
    many = len(model.languages)
    if not many:
        return texts.select(key, F.lit(UNKNOWN).alias("language"), F.lit(0.0).alias("probability"), F.lit(UNKNOWN).alias("text_language"))
    parts = F.split(F.coalesce("host", F.lit("")), r"\.")
    levels = {"suffix": F.element_at(parts, -1), "site": F.array_join(F.slice(parts, -F.least(F.size(parts), F.lit(2)), 2), "."), "host": F.coalesce("host", F.lit(""))}
    read = texts.select(key, F.lower(F.substring("declared", 1, 2)).alias("declared"), *[v.alias(k) for k, v in levels.items()], text_evidence(model, "text").alias("e"))
    read = read.withColumn("best", F.array_position("e", F.array_max("e")).cast("int")).withColumn("spoken", F.array_max("e") >= UNSPOKEN)
    # A text without letters tells nothing, so it has no vote.
    read = stored(read.withColumn("votes", F.col("spoken") & (F.array_max("e") > F.array_min("e"))), "languages")

    chosen = [F.col("votes") & (F.col("best") == i + 1) for i in range(many)]
    counts = F.array(*[F.count_if(c).cast("double") for c in chosen])
    own = F.array(*[c.cast("double") for c in chosen])
    total = read.agg(counts.alias("n"), F.count_distinct("declared").alias("kinds")).first()
    everyone = F.array(*map(F.lit, total["n"]))

    def tally(name: str, *by: str) -> DataFrame:
        """Per group the number of texts in each language."""
        return read.groupBy(*by).agg(counts.alias(name))

    def others(votes: Column) -> Column:
        """The votes without the text's own, which its evidence already counts."""
        return F.zip_with(votes, own, lambda n, o: n - o)

    def share(votes: Column, above: Column) -> Column:
        total = F.aggregate(votes, F.lit(0.0), lambda a, n: a + n)
        return F.zip_with(votes, above, lambda n, p: (n + p * smoothing) / (total + smoothing))

    hosts = tally("by_host", "host", "site", "suffix").join(tally("by_site", "site", "suffix"), ["site", "suffix"]).join(tally("by_suffix", "suffix"), "suffix")
    # Stored, so that the join has exchanges of its own, whose tasks Spark can split for a host with very many texts.
    hosts = stored(hosts, "hosts")
    known = read.join(hosts, ["host", "site", "suffix"]).join(tally("by_declared", "declared"), "declared", "left")
    prior = F.array_repeat(F.lit(1.0 / many), many)
    for votes in (everyone, F.col("by_suffix"), F.col("by_site"), F.col("by_host")):
        prior = share(others(votes), prior)
    # Declaring nothing is one more kind of declaration.
    kinds = total["kinds"] + 1
    speaks = F.zip_with(others(F.col("by_declared")), others(everyone), lambda n, t: F.log((n + 0.5) / (t + kinds * 0.5)))
    speaks = F.coalesce(speaks, F.array_repeat(F.lit(0.0), many))
    logs = F.zip_with(F.zip_with("e", speaks, lambda a, b: a + b), prior, lambda a, p: a + F.log(p))
    scored = known.select(key, "best", "spoken", "votes", logs.alias("l"))
    names = F.array(*map(F.lit, model.languages))
    top = F.array_max("l")
    chance = 1 / F.aggregate("l", F.lit(0.0), lambda a, x: a + F.exp(x - top))
    return scored.select(
        key,
        F.when(F.col("spoken"), F.element_at(names, F.array_position("l", top).cast("int"))).otherwise(UNKNOWN).alias("language"),
        F.when(F.col("spoken"), chance).otherwise(0.0).alias("probability"),
        F.when(F.col("votes"), F.element_at(names, F.col("best"))).otherwise(UNKNOWN).alias("text_language"),
    )


def page_parts(pages: DataFrame) -> DataFrame:
    """(page_id, text, declared, host): the visible text of web pages, the language their markup declares, and their host."""
    visible = F.regexp_replace(F.regexp_replace("html", r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->", " "), r"<[^>]*>", " ")
    declared = F.regexp_extract("html", r"(?i)<html\b[^>]*?\blang\s*=\s*[\"']?([a-z]{2})", 1)
    host = F.lower(F.regexp_extract("url", r"://([^/?#:]*)", 1))
    return pages.select("page_id", visible.alias("text"), F.nullif(declared, F.lit("")).alias("declared"), F.nullif(host, F.lit("")).alias("host"))
