"""Why past months of the spending report no longer show what they once did."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions import expressions as X
from ledgerloom.operators import rules as R
from ledgerloom.plans import spending as SP
from ledgerloom.plans.rule_versions import UPPER, load_versions
from ledgerloom.sources import tables as T

SUMS = ["reported", "loaded_later", "relabelled", "current"]


def report_changes(raw: DataFrame, old: list[R.Rule], new: list[R.Rule], as_of: dt.datetime) -> DataFrame:
    """Per month that had ended by ``as_of`` and category: the total reported then, the current one, and what made the difference.

    ``loaded_later`` sums rows loaded after ``as_of``, ``relabelled`` the earlier rows that the
    rules moved into the category less those moved out of it.
    """
    rows = SP.parsed_raw(raw).where(F.col("amount").isNotNull() & (F.add_months(F.trunc("txn_date", "month"), 1) <= F.to_date(X.ntz_literal(as_of))))
    labelled = rows.withColumn(UPPER, F.upper("description")).select(
        X.period_year("txn_date").alias("year"), X.period_month("txn_date").alias("month"), "amount",
        (F.col("dwh_insert_date") <= X.ntz_literal(as_of)).alias("early"),
        R.first_match(old, UPPER, "amount", None).alias("was"), R.first_match(new, UPPER, "amount", None).alias("now"),
    )
    sums = R.worked_out_once(labelled, "was", "now").groupBy("year", "month", "early", "was", "now").agg(F.sum("amount").alias("amount"))

    none, amount = F.lit(0).cast(X.MONEY_SUM), F.col("amount").cast(X.MONEY_SUM)
    was = F.struct(F.col("was").alias("category"), amount.alias("reported"), none.alias("current"))
    now = F.struct(F.col("now").alias("category"), none.alias("reported"), amount.alias("current"))
    each = sums.select("year", "month", "early", F.inline(F.when(F.col("early"), F.array(was, now)).otherwise(F.array(now))))
    out = each.groupBy("year", "month", "category").agg(
        F.sum("reported").alias("reported"),
        F.sum(F.when(F.col("early"), none).otherwise(F.col("current"))).alias("loaded_later"),
        F.sum("current").alias("current"),
    )
    out = out.withColumn("relabelled", F.col("current") - F.col("reported") - F.col("loaded_later"))
    return out.where(F.col("category") != SP.EXTERNAL_TRANSFER).select("year", "month", "category", *[F.col(c).cast(X.MONEY_SUM).alias(c) for c in SUMS])


def explain_report_changes(
    spark: SparkSession, tables_dir: str, pack: str = "monthly", as_of: dt.datetime = dt.datetime(2023, 7, 1)
) -> DataFrame:
    """The spending report as it stood at ``as_of`` against the current one, by the pack's versions of then and now."""
    versions = load_versions(T.rule_pack_versions(spark, tables_dir), pack)
    then = [[], *[rules for since, rules in versions.items() if since <= as_of]][-1]
    return report_changes(T.raw_postings(spark, tables_dir), then, [[], *versions.values()][-1], as_of)
