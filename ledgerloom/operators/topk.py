"""Top-k rows per group.

``row_number() <= k`` over a window lets Spark plan a partial
``WindowGroupLimit`` before the shuffle, so each map task sends at most k rows
per group. A group holding a third of all rows therefore costs k rows per
input partition in the exchange, not a third of the table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, by: list[str], order: list[Column], k: int, rank: str = "rank") -> DataFrame:
    """The first ``k`` rows of each ``by`` group in ``order``, numbered 1..k in ``rank``."""
    if k < 1:
        raise ValueError("k must be at least 1")
    w = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= F.lit(k))
