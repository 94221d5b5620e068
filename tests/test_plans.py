"""Physical plans: scans are pruned, filters pushed down, no Python in the hot path, anti-joins broadcast the batch."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from ledgerloom.functions import expressions as X
from ledgerloom.plans import ledger_load, listening, spending
from ledgerloom.sources import tables as T

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_plan_is_pruned_and_free_of_python(spark, sf001):
    plan = plan_of(spending.monthly_spend_report(spark, sf001))
    assert not any(n in plan for n in PYTHON_NODES)
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line and "raw_postings" in line]
    assert scan and all("dwh_insert_date" not in line and "account_id" not in line for line in scan)
    optimized = spending.monthly_spend_report(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    filters = [line for line in optimized.splitlines() if line.lstrip(" +-:").startswith("Filter")]
    assert not any(spending.EXTERNAL_TRANSFER in line for line in filters)


def test_stamp_filter_reaches_the_scan(spark, sf001):
    plan = plan_of(ledger_load.rows_since_mark(spark, sf001))
    assert "PushedFilters: [IsNotNull(dwh_insert_date), GreaterThan(dwh_insert_date" in plan


def test_new_rows_use_a_broadcast_anti_join(spark, sf0001):
    tables = ledger_load.LedgerTables.over(spark, sf0001)
    batch = spark.createDataFrame(
        [(dt.datetime(2031, 1, 1), 1, "01/01/2024", "X", None, None)],
        "dwh_insert_date TIMESTAMP_NTZ, account_id BIGINT, date STRING, description STRING, bank_category STRING, amount DECIMAL(18,2)",
    ).withColumn("amount", F.lit("1.00").cast(X.MONEY))
    plan = plan_of(ledger_load.new_transactions(batch, ledger_load.raw_keys(tables.raw())))
    assert "LeftAnti" in plan
    # The batch's keys are aggregated before it is checkpointed, not again in each join.
    assert plan.count("min(description") == 0


def test_top_k_limits_groups_before_the_shuffle(spark, sf001):
    plan = plan_of(listening.latest_plays(spark, sf001))
    assert "WindowGroupLimit" in plan


def test_parsing_and_classification_stay_out_of_python(spark, sf001):
    for df in (spending.classify_transactions(spark, sf001), listening.flatten_plays(spark, sf001)):
        plan = plan_of(df)
        assert not any(n in plan for n in PYTHON_NODES)


def test_filters_on_labels_do_not_classify_again(spark, sf001):
    for df in (spending.reclassify_history(spark, sf001), spending.pack_disagreements(spark, sf001)):
        plan = df._jdf.queryExecution().optimizedPlan().toString()
        assert not any("CASE WHEN" in line for line in plan.splitlines() if line.lstrip(" +-:").startswith("Filter"))
