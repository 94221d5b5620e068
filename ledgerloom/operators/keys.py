"""Keyed operators for insert-only tables: first row per key, and rows whose key a target lacks.

Stored tables grow with every load while a batch stays small. The stored table is
first reduced to the keys it shares with the batch, and only these meet the
batch's rows. Keys are shuffled between tasks, never broadcast: a broadcast passes them
whole through the driver, again for each join and load.

``keys`` must be present: a row with a null in one of them matches nothing and is left out.
``scope`` names further columns that tell whose row it is. These may be null, as in a
folder that names no account, and then nulls are one owner.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], scope: Sequence[str] = ()) -> DataFrame:
    """One row per ``scope`` and non-NULL key: the row that comes first in ``order``.

    ``min_by`` over a struct aggregates map-side before the shuffle, so a key
    repeated a million times costs one row per input partition.
    """
    cols = [c for c in df.columns]
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    valid = df
    for k in keys:
        valid = valid.where(F.col(k).isNotNull())
    packed = valid.select(*scope, *keys, F.struct(*order_cols).alias("__order"), F.struct(*cols).alias("__row"))
    best = packed.groupBy(*scope, *keys).agg(F.min_by("__row", "__order").alias("__row"))
    return best.select("__row.*")


def _matched(left: DataFrame, right: DataFrame, keys: Sequence[str], scope: Sequence[str], how: str) -> DataFrame:
    other = right.select(*[F.col(c).alias(f"__{c}") for c in (*scope, *keys)]).hint("merge")
    same = [F.col(c).eqNullSafe(F.col(f"__{c}")) for c in scope] + [F.col(c) == F.col(f"__{c}") for c in keys]
    return left.join(other, reduce(lambda a, b: a & b, same), how)


def rows_with_match(left: DataFrame, right: DataFrame, keys: Sequence[str], scope: Sequence[str] = ()) -> DataFrame:
    """Rows of ``left`` whose scope and keys ``right`` holds too."""
    return _matched(left, right, keys, scope, "left_semi")


def rows_without_match(left: DataFrame, right: DataFrame, keys: Sequence[str], scope: Sequence[str] = ()) -> DataFrame:
    """Rows of ``left`` whose scope and keys ``right`` doesn't hold."""
    return _matched(left, right, keys, scope, "left_anti")


def with_columns_of(left: DataFrame, right: DataFrame, scope: Sequence[str]) -> DataFrame:
    """``left`` with the other columns of ``right``, which has at most one row per scope; null where it has none."""
    other = right.withColumnsRenamed({c: f"__{c}" for c in scope})
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"__{c}")) for c in scope])
    return left.join(other, same, "left").drop(*[f"__{c}" for c in scope])


def keys_present(batch: DataFrame, target: DataFrame, keys: Sequence[str], scope: Sequence[str] = ()) -> DataFrame:
    """The distinct scopes and keys of ``target`` that the batch holds too."""
    columns = [*scope, *keys]
    return rows_with_match(target.select(*columns), batch.select(*columns).distinct(), keys, scope).distinct()


def rows_with_new_keys(
    batch: DataFrame, target_keys: DataFrame | Callable[[DataFrame], DataFrame], keys: Sequence[str], scope: Sequence[str] = ()
) -> DataFrame:
    """Batch rows whose scope and key the target does not hold.

    The batch is checkpointed first, as both joins read it: it is worked out once. The
    target can be a function that gives those of its keys that the batch may hold.
    """
    valid = batch.dropna(subset=list(keys)).checkpoint()
    if callable(target_keys):
        target_keys = target_keys(valid)
    return rows_without_match(valid, keys_present(valid, target_keys, keys, scope), keys, scope)
