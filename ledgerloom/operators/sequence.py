"""The previous row of each row in a per-key order, without one task per key.

A window ``lag`` over ``partitionBy(key)`` sends every row of a key to one
task, so a key holding a third of the table is processed by one core. Here the
order is cut into buckets (for example days) that follow it: rows look back
within their own (key, bucket) window, and the first row of a bucket takes the
last row of the nearest earlier bucket of its key, found by a lag over one
summary row per (key, bucket). Only those summaries are ordered per key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_previous(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    bucket: Column,
    carry: Sequence[str],
    prefix: str = "prev_",
) -> DataFrame:
    """Adds ``prefix + c`` for each ``c`` in ``carry``: its value on the row just before, in ``order`` within ``key``.

    ``bucket`` must not decrease along ``order`` (a day of a timestamp that
    leads the order, say). The first row of each key gets NULLs.
    """
    staged = df.withColumn("__bucket", bucket)
    within = Window.partitionBy(*key, "__bucket").orderBy(*order)
    staged = staged.withColumn("__rn", F.row_number().over(within))
    for c in carry:
        staged = staged.withColumn(prefix + c, F.lag(c).over(within))
    last = staged.groupBy(*key, "__bucket").agg(
        F.max_by(F.struct(*carry), F.struct(*order)).alias("__last")
    )
    across = Window.partitionBy(*key).orderBy("__bucket")
    before = last.select(*key, "__bucket", F.lag("__last").over(across).alias("__before"))
    out = staged.join(before, [*key, "__bucket"], "left")
    for c in carry:
        out = out.withColumn(
            prefix + c, F.when(F.col("__rn") == 1, F.col(f"__before.{c}")).otherwise(F.col(prefix + c))
        )
    return out.drop("__bucket", "__rn", "__before")


def numbered(df: DataFrame, keys: list[str], order: list[Column], into: str) -> DataFrame:
    """Adds each row's place (from 1) within its key as ``into``; without keys, among all rows.

    Rows are dealt to tasks by ranges of ``order``, numbered there and moved on by the rows
    in earlier ranges, so a key may hold any share of them. Equal rows may be numbered either way.
    """
    dealt = df.repartitionByRange(*order).withColumn("__range", F.spark_partition_id()).checkpoint()
    counts = dealt.groupBy(*keys, "__range").agg(F.count(F.lit(1)).alias("__rows"))
    before = Window.partitionBy(*keys).orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn("__before", F.coalesce(F.sum("__rows").over(before), F.lit(0)))
    if keys:
        counts = counts.select(*[F.col(k).alias(f"__{k}") for k in keys], F.col("__range").alias("__in"), "__before")
        same = [F.col(k).eqNullSafe(F.col(f"__{k}")) for k in keys]
    else:
        counts, same = counts.select(F.col("__range").alias("__in"), "__before"), []
    joined = dealt.join(counts, [F.col("__range") == F.col("__in"), *same])
    place = F.row_number().over(Window.partitionBy(*keys, "__range").orderBy(*order)) + F.col("__before")
    return joined.withColumn(into, place.cast("long")).select(*df.columns, into)
