"""Allow or block web addresses: explicit rules first, and boosted trees for the rest.

The trees learn from the addresses that rules decide. They see how an address
is written, not what it names: length, depth, share of digits, entropy of its
characters, number of parameters, and how often addresses under the same
suffix are blocked. Everything is built-in expressions and Spark's own trees.

An address that the trees learn from must not tell its own verdict through its
suffix. These addresses are dealt to a few folds, and each takes the rate of its
suffix from the other folds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.stored import stored

Rule = tuple[str, str, str]  # host, path, "allow" or "block"
ALLOW, BLOCK = "allow", "block"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
FOLDS = 5
FEATURES = ("length", "depth", "digits", "entropy", "parameters", "suffix_blocked", "suffix_known")


def address_parts(url: Column) -> tuple[Column, Column]:
    """(host, path); both empty if the address is null or has no ``://``."""
    pattern = r"(?s)://([^/?#]*)([^?#]*)"
    host, path = (F.coalesce(F.regexp_extract(url, pattern, i), F.lit("")) for i in (1, 2))
    return F.translate(host, UPPER, LOWER), path


def first_rule(rules: Sequence[Rule], host: Column, path: Column) -> tuple[Column, Column]:
    """(rule, verdict) of the longest rule that fits the host or a domain above it and starts the path, or nulls."""
    text, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for own, start, says in sorted(rules, key=lambda r: len(r[0] + r[1])):
        fits = ((host == own) | host.endswith("." + own)) & path.startswith(start)
        text, verdict = F.when(fits, own + start).otherwise(text), F.when(fits, says).otherwise(verdict)
    return text, verdict


def entropy(text: Column) -> Column:
    """Bits per character."""
    letters = F.split(text, "")
    counts = F.transform(F.array_distinct(letters), lambda c: F.size(F.filter(letters, lambda x: x == c)) / F.size(letters))
    return F.aggregate(counts, F.lit(0.0), lambda a, p: a - p * F.log2(p))


def lexical_features(pages: DataFrame) -> DataFrame:
    """``pages`` with url and host, and the features of the address itself."""
    url = F.coalesce("url", F.lit(""))
    size = F.length(url)
    return pages.withColumns({
        "suffix": F.substring_index("host", ".", -2),
        "length": size.cast("double"),
        "depth": (size - F.length(F.replace(url, F.lit("/")))).cast("double"),
        "digits": F.coalesce(F.regexp_count(url, F.lit("[0-9]")) / F.nullif(size, F.lit(0)), F.lit(0.0)),
        "entropy": entropy(url),
        "parameters": F.regexp_count(url, F.lit("[?&][^=&#]*=")).cast("double"),
    })


def judge(pages: DataFrame, rules: Sequence[Rule], sample: int = 20_000, key: str = "page_id") -> DataFrame:
    """(key, host, path, rule, verdict) for every address.

    The trees are fitted on about ``sample`` addresses that rules decide,
    picked by a hash of the key, or on all if there are fewer. If these are all of
    one kind, so is every other verdict; without any, addresses are allowed.
    """
    host, path = address_parts(F.col("url"))
    split = pages.select(key, "url", host.alias("host"), path.alias("path"))
    text, says = first_rule(rules, F.col("host"), F.col("path"))
    pick = F.xxhash64(key)
    known = lexical_features(split.withColumns({"rule": text, "says": says, "fold": F.pmod(pick, F.lit(FOLDS)).cast("int")}))
    blocked = (F.col("says") == BLOCK).cast("double")
    folds = [F.col("fold") == i for i in range(FOLDS)]
    suffixes = known.where("says is not null").groupBy("suffix").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(blocked).alias("b"),
        F.array(*[F.count_if(f) for f in folds]).alias("fold_n"),
        F.array(*[F.sum(F.when(f, blocked).otherwise(0.0)) for f in folds]).alias("fold_b"),
    )
    suffixes = stored(suffixes, "suffixes")
    n, b = suffixes.agg(F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.sum("b"), F.lit(0.0))).first()
    result = [key, "host", "path", "rule"]
    if b in (0, n):
        return known.select(*result, F.coalesce("says", F.lit(BLOCK if n and b == n else ALLOW)).alias("verdict"))
    usual = b / n

    def seen(votes: str) -> Column:
        """Decided addresses of the suffix, without the fold of an address that is decided itself."""
        own = F.when(F.col("says").isNotNull(), F.get(f"fold_{votes}", F.col("fold"))).otherwise(0)
        return F.coalesce(F.col(votes) - own, F.lit(0)).cast("double")

    rate = (seen("b") + 10 * usual) / (seen("n") + 10)
    full = known.join(suffixes, "suffix", "left").withColumns({"suffix_blocked": rate, "suffix_known": F.log1p(seen("n"))})
    full = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(full)
    few = F.shiftrightunsigned(pick, 11) < 2.0**53 * sample / n
    train = full.where(F.col("says").isNotNull() & few).select("features", blocked.alias("label"))
    trees = GBTClassifier(maxIter=10, maxDepth=4, seed=7).fit(stored(train, "labelled-addresses"))
    judged = trees.transform(full)
    guess = F.when(vector_to_array("probability")[1] >= 0.5, BLOCK).otherwise(ALLOW)
    return judged.select(*result, F.coalesce("says", guess).alias("verdict"))
