"""Rule packs over time: what a new version changes, and a ledger labelled by the rules of its day."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T_

from ledgerloom.functions import expressions as X
from ledgerloom.operators import rules as R
from ledgerloom.plans import ledger_load as L
from ledgerloom.session import new_run_folder
from ledgerloom.sources import statements as S
from ledgerloom.sources import tables as T
from ledgerloom.sources.store import TableStore

Versions = dict[dt.datetime, list[R.Rule]]
CHANGE_SCHEMA = "change STRING, rule_id BIGINT, old_label STRING, new_label STRING"
UPPER = "__upper_description"


def load_versions(versions: DataFrame, pack: str) -> Versions:
    """The rules of each version of a pack, oldest version first. Packs are hand-written configuration."""
    rows = defaultdict(list)
    for row in versions.where(F.col("pack") == pack).collect():
        rows[row["valid_from"]].append(row)
    return {start: R.rules_from_rows(rows[start]) for start in sorted(rows)}


def rule_changes(old: list[R.Rule], new: list[R.Rule]) -> list[tuple[str, int, str | None, str | None]]:
    """(change, rule_id, old label, new label) of every rule that isn't the same in both versions."""
    before, after = {r.rule_id: r for r in old}, {r.rule_id: r for r in new}
    changes = []
    for rule_id in sorted(before.keys() | after.keys()):
        was, now = before.get(rule_id), after.get(rule_id)
        if was == now:
            continue
        if was is None or now is None:
            change = "added" if was is None else "removed"
        else:
            change = "relabelled" if was.label != now.label else "edited"
        changes.append((change, rule_id, was and was.label, now and now.label))
    return changes


def label_of(rule_id: str, rules: list[R.Rule]) -> Column:
    """The label of the rule with this id."""
    if not rules:
        return F.lit(R.DEFAULT_LABEL)
    labels = F.create_map(*[F.lit(v) for r in rules for v in (r.rule_id, r.label)])
    return F.coalesce(F.try_element_at(labels.cast("map<bigint,string>"), F.col(rule_id)), F.lit(R.DEFAULT_LABEL))


def diff_versions(raw: DataFrame, old: list[R.Rule], new: list[R.Rule]) -> DataFrame:
    """Each changed rule with the raw rows that it labels in either version and whose label changes.

    A changed rule without such rows gives one row without a transaction.
    """
    changes = raw.sparkSession.createDataFrame(rule_changes(old, new), CHANGE_SCHEMA)
    rows = raw.select(
        X.ntz_to_instant("dwh_insert_date").alias("dwh_insert_date"), "account_id", "date", "description",
        X.parse_amount("amount").alias("amount"), F.upper("description").alias(UPPER),
    )
    for name, rules in (("before", old), ("after", new)):
        rows = rows.withColumn(name, R.first_match(rules, UPPER, "amount", None, "rule_id", None))
    labelled = R.worked_out_once(rows.drop(UPPER), "before", "after").select(
        "*", label_of("before", old).alias("label_before"), label_of("after", new).alias("label_after")
    )
    moved = labelled.where("label_before <> label_after").withColumn("rule_id", F.explode(F.array_distinct(F.array("before", "after"))))
    affected = moved.drop("before", "after").join(changes, "rule_id").checkpoint()
    without = changes.join(affected.select("rule_id").distinct(), "rule_id", "left_anti")
    return affected.unionByName(without, allowMissingColumns=True).select(
        "change", "rule_id", "old_label", "new_label",
        "dwh_insert_date", "account_id", "date", "description", "amount", "label_before", "label_after",
    )


def rule_pack_diff(
    spark: SparkSession,
    tables_dir: str,
    pack: str = "incremental",
    old: dt.datetime | None = None,
    new: dt.datetime | None = None,
) -> DataFrame:
    """What changes for stored transactions between two versions of a pack, by default its two latest."""
    versions = load_versions(T.rule_pack_versions(spark, tables_dir), pack)
    latest = [None, None, *versions][-2:]
    old, new = old or latest[0], new or latest[1]
    return diff_versions(T.raw_postings(spark, tables_dir), versions.get(old, []), versions.get(new, []))


def rules_of_the_day(versions: Versions) -> Callable[[DataFrame], DataFrame]:
    """A load's transformation: labels each row by the version in force at its load stamp, given as ``rules_from``."""

    def label(rows: DataFrame) -> DataFrame:
        start, category = F.lit(None).cast("timestamp_ntz"), F.lit(R.DEFAULT_LABEL)
        for since, rules in versions.items():
            in_force = F.col("dwh_insert_date") >= X.ntz_literal(since)
            start = F.when(in_force, X.ntz_literal(since)).otherwise(start)
            category = F.when(in_force, R.first_match(rules, UPPER, "parsed_amount", None)).otherwise(category)
        usable = rows.dropna(subset=["description", "parsed_amount"]).withColumn(UPPER, F.upper("description"))
        return usable.withColumns({"rules_from": X.ntz_to_instant(start), "category": category}).drop(UPPER)

    return label


def rebuild_curated_ledger(spark: SparkSession, tables_dir: str, pack: str = "incremental") -> DataFrame:
    """The curated ledger started afresh, every transaction labelled by the rules in force when it was loaded.

    The new table has its own folder, so readers of the old one aren't disturbed.
    """
    versions = load_versions(T.rule_pack_versions(spark, tables_dir), pack)
    store = TableStore(spark, new_run_folder(spark, "rebuilt-ledger"))
    extra = [T_.StructField("rules_from", T_.TimestampType())]
    tables = L.LedgerTables(store, T.raw_postings(spark, tables_dir), extra=extra)
    tables.ensure()
    files = T.statement_files(spark, tables_dir)
    stamp = max([L.load_batch_ts(tables, S.discover(files)), *[v + dt.timedelta(seconds=1) for v in versions]])
    return L.run_incremental_load(tables, files, rules_of_the_day(versions), stamp)
