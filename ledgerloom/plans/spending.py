"""Classification and monthly spending reports over the stored raw ledger.

Every report reads ``raw_postings`` (repeats counted as stored) and a rule pack
from ``category_rules``. Amounts are parsed once (thousands commas and blanks
removed, DECIMAL(18,2), NULL when unreadable) and dates once (``M/d/yyyy``
with a four-digit year, NULL otherwise). Classification is a map-only
projection; the only shuffles are the final aggregations, which Spark
pre-aggregates map-side, so a hot account or month never lands whole in one
task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions import expressions as X
from ledgerloom.operators import rules as R
from ledgerloom.operators.topk import top_k
from ledgerloom.sources import tables as T

EXTERNAL_TRANSFER = "TRANSFER_TO_EXTERNAL_ACCOUNT"


def parsed_raw(raw: DataFrame) -> DataFrame:
    """Raw ledger rows with ``amount`` parsed and ``txn_date`` added."""
    return raw.select(
        "dwh_insert_date",
        "account_id",
        "date",
        "description",
        X.parse_amount("amount").alias("amount"),
        X.parse_us_date("date").alias("txn_date"),
    )


def classify_rows(df: DataFrame, rules: list[R.Rule], bank_category: str | None = None) -> DataFrame:
    return R.classify(df, rules, description="description", amount="amount", bank_category=bank_category)


def classify_transactions(spark: SparkSession, tables_dir: str, pack: str = "incremental") -> DataFrame:
    """Every stored raw transaction with the label of the first matching rule of ``pack``."""
    rules = R.load_pack(T.category_rules(spark, tables_dir), pack)
    rows = parsed_raw(T.raw_postings(spark, tables_dir))
    out = classify_rows(rows, rules)
    return out.select(
        X.ntz_to_instant("dwh_insert_date").alias("dwh_insert_date"),
        "account_id",
        "date",
        "description",
        "amount",
        "category",
    )


def monthly_totals(
    classified: DataFrame,
    exclude: Sequence[str] = (EXTERNAL_TRANSFER,),
    scope: Sequence[str] = (),
) -> DataFrame:
    """Signed sums by ``scope``, year, month and category, without the excluded labels.

    The exclusion is applied after the aggregate through a kept-row count: a
    filter on the computed label would be pushed below the projection and
    duplicate the whole rule ``CASE`` in the plan.
    """
    keys = list(scope) + ["year", "month", "category"]
    kept = ~F.col("category").isin(list(exclude)) if exclude else F.lit(True)
    agg = (
        classified.select(
            *scope,
            X.period_year("txn_date").alias("year"),
            X.period_month("txn_date").alias("month"),
            "category",
            "amount",
            kept.alias("__kept"),
        )
        .groupBy(*keys)
        .agg(F.sum("amount").cast(X.MONEY_SUM).alias("amount_sum"), F.count_if("__kept").alias("__kept_rows"))
        .where(F.col("__kept_rows") > 0)
        .drop("__kept_rows")
    )
    return agg


def monthly_spend_report(
    spark: SparkSession,
    tables_dir: str,
    pack: str = "monthly",
    exclude: Sequence[str] = (EXTERNAL_TRANSFER,),
) -> DataFrame:
    """Flagship: the raw ledger classified with ``pack``, summed by year, month and category.

    Rows labelled with an excluded category (transfers to outside accounts) are
    left out; rows with an unreadable date form one NULL-year group per
    category. Output is ordered by year, then month, NULLs first.
    """
    rules = R.load_pack(T.category_rules(spark, tables_dir), pack)
    classified = classify_rows(parsed_raw(T.raw_postings(spark, tables_dir)), rules)
    out = monthly_totals(classified, exclude)
    return out.orderBy(F.col("year").asc_nulls_first(), F.col("month").asc_nulls_first(), "category")


def monthly_spend_by_account(
    spark: SparkSession,
    tables_dir: str,
    pack: str = "monthly",
    exclude: Sequence[str] = (EXTERNAL_TRANSFER,),
) -> DataFrame:
    """The flagship totals kept apart per account, so households never merge."""
    rules = R.load_pack(T.category_rules(spark, tables_dir), pack)
    classified = classify_rows(parsed_raw(T.raw_postings(spark, tables_dir)), rules)
    out = monthly_totals(classified, exclude, scope=("account_id",))
    return out.select("account_id", "year", "month", "category", "amount_sum")


def group_mapping(spark: SparkSession, tables_dir: str, rollup: str) -> dict[str, str]:
    return R.load_rollup(T.category_rollups(spark, tables_dir), rollup)


def needs_wants_monthly(spark: SparkSession, tables_dir: str, pack: str = "stateless") -> DataFrame:
    """Monthly totals and row counts by needs, wants and travel, through the label rollup."""
    rules = R.load_pack(T.category_rules(spark, tables_dir), pack)
    mapping = group_mapping(spark, tables_dir, "needs_vs_wants")
    classified = classify_rows(parsed_raw(T.raw_postings(spark, tables_dir)), rules)
    return (
        classified.select(
            X.period_year("txn_date").alias("year"),
            X.period_month("txn_date").alias("month"),
            R.rollup_column(F.col("category"), mapping).alias("needs_vs_wants"),
            "amount",
        )
        .groupBy("year", "month", "needs_vs_wants")
        .agg(F.sum("amount").cast(X.MONEY_SUM).alias("amount_sum"), F.count(F.lit(1)).alias("rows"))
    )


def income_vs_spending_monthly(spark: SparkSession, tables_dir: str, pack: str = "stateless") -> DataFrame:
    """Per account and month: income, spending (negative) and net, leaving transfers out."""
    rules = R.load_pack(T.category_rules(spark, tables_dir), pack)
    rows = parsed_raw(T.raw_postings(spark, tables_dir)).where(
        F.col("txn_date").isNotNull() & F.col("amount").isNotNull()
    )
    classified = classify_rows(rows, rules)
    zero = F.lit(0).cast(X.MONEY_SUM)
    income = F.when(F.col("category") == "INCOME", F.col("amount"))
    spend = F.when((F.col("amount") < 0) & ~F.col("category").isin("INCOME", "TRANSFER"), F.col("amount"))
    agg = (
        classified.select(
            "account_id",
            X.period_year("txn_date").alias("year"),
            X.period_month("txn_date").alias("month"),
            income.alias("inc"),
            spend.alias("spd"),
        )
        .groupBy("account_id", "year", "month")
        .agg(
            F.coalesce(F.sum("inc").cast(X.MONEY_SUM), zero).alias("income"),
            F.coalesce(F.sum("spd").cast(X.MONEY_SUM), zero).alias("spending"),
        )
    )
    return agg.withColumn("net", (F.col("income") + F.col("spending")).cast(X.MONEY_SUM))


def top_merchants_monthly(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Each month's ``k`` normalised descriptions with the most spending, ranked 1..k."""
    rows = parsed_raw(T.raw_postings(spark, tables_dir)).where(
        F.col("txn_date").isNotNull() & F.col("description").isNotNull() & (F.col("amount") < 0)
    )
    per_merchant = (
        rows.select(
            X.period_year("txn_date").alias("year"),
            X.period_month("txn_date").alias("month"),
            X.norm_text("description").alias("norm_description"),
            "amount",
        )
        .groupBy("year", "month", "norm_description")
        .agg((-F.sum("amount")).cast(X.MONEY_SUM).alias("spend"), F.count(F.lit(1)).alias("rows"))
    )
    ranked = top_k(per_merchant, ["year", "month"], [F.col("spend").desc(), F.col("norm_description").asc()], k)
    return ranked.select("year", "month", F.col("rank").cast("int").alias("rank"), "norm_description", "spend", "rows")


def approx_distinct_merchants_monthly(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Per month, HyperLogLog++ estimates of distinct merchants and accounts (one pass, no distinct shuffle)."""
    rows = parsed_raw(T.raw_postings(spark, tables_dir)).where(F.col("txn_date").isNotNull())
    return (
        rows.select(
            X.period_year("txn_date").alias("year"),
            X.period_month("txn_date").alias("month"),
            X.norm_text("description").alias("norm_description"),
            "account_id",
        )
        .groupBy("year", "month")
        .agg(
            F.approx_count_distinct("norm_description", rsd).cast("double").alias("merchants"),
            F.approx_count_distinct("account_id", rsd).cast("double").alias("accounts"),
        )
    )


def approx_spend_quantiles(
    spark: SparkSession, tables_dir: str, pack: str = "incremental", accuracy: int = 20000
) -> DataFrame:
    """Per category, the exact count and approximate p50/p90/p99 of purchase sizes (no global sort)."""
    rules = R.load_pack(T.category_rules(spark, tables_dir), pack)
    classified = classify_rows(parsed_raw(T.raw_postings(spark, tables_dir)).where(F.col("amount") < 0), rules)
    q = F.percentile_approx((-F.col("amount")).cast("double"), [0.5, 0.9, 0.99], accuracy)
    agg = classified.groupBy("category").agg(F.count(F.lit(1)).alias("rows"), q.alias("q"))
    return agg.select(
        "category",
        "rows",
        F.col("q")[0].alias("p50"),
        F.col("q")[1].alias("p90"),
        F.col("q")[2].alias("p99"),
    )


def unclassified_descriptions(spark: SparkSession, tables_dir: str, pack: str = "incremental") -> DataFrame:
    """Descriptions no rule labels, grouped by normalised text, with counts, spend and date range."""
    rules = R.load_pack(T.category_rules(spark, tables_dir), pack)
    classified = classify_rows(parsed_raw(T.raw_postings(spark, tables_dir)), rules)
    left = classified.where((F.col("category") == R.DEFAULT_LABEL) & F.col("description").isNotNull())
    return (
        left.select(X.norm_text("description").alias("norm_description"), "account_id", "amount", "txn_date")
        .groupBy("norm_description")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("account_id").alias("accounts"),
            F.sum("amount").cast(X.MONEY_SUM).alias("spend"),
            F.min("txn_date").alias("first_date"),
            F.max("txn_date").alias("last_date"),
        )
    )


def case_variant_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored transactions recorded more than once in different text forms (case, spacing, amount format)."""
    raw = T.raw_postings(spark, tables_dir)
    rows = raw.select(
        "account_id",
        "date",
        "description",
        F.col("amount").alias("amount_text"),
        X.parse_amount("amount").alias("amount"),
        "dwh_insert_date",
    ).where(F.col("date").isNotNull() & F.col("description").isNotNull() & F.col("amount").isNotNull())
    grouped = (
        rows.withColumn("norm_description", X.norm_text("description"))
        .groupBy("account_id", "date", "norm_description", "amount")
        .agg(
            F.count_distinct("description", "amount_text").alias("variants"),
            F.count(F.lit(1)).alias("rows"),
            F.min("dwh_insert_date").alias("first_loaded"),
            F.max("dwh_insert_date").alias("last_loaded"),
        )
        .where(F.col("variants") >= 2)
    )
    return grouped.select(
        "account_id",
        "date",
        "norm_description",
        "amount",
        "variants",
        "rows",
        X.ntz_to_instant("first_loaded").alias("first_loaded"),
        X.ntz_to_instant("last_loaded").alias("last_loaded"),
    )


def reclassify_history(spark: SparkSession, tables_dir: str, pack: str = "incremental") -> DataFrame:
    """Curated rows whose stored category differs from what the current rules give."""
    rules = R.load_pack(T.category_rules(spark, tables_dir), pack)
    cur = T.ledger_entries(spark, tables_dir).select(
        "dwh_insert_date", "account_id", "date", "description", X.parse_amount("amount").alias("amount"), "category"
    )
    cur = cur.where(
        F.col("date").isNotNull()
        & F.col("description").isNotNull()
        & F.col("category").isNotNull()
        & F.col("amount").isNotNull()
    )
    out = R.worked_out_once(R.classify(cur, rules, out="new_category"), "new_category")
    return out.where(F.col("new_category") != F.col("category"))


def pack_disagreements(
    spark: SparkSession, tables_dir: str, first: str = "incremental", second: str = "monthly"
) -> DataFrame:
    """Stored descriptions (by amount sign) that two packs label differently.

    Labels depend only on the description and the amount's sign, so rows are
    first counted per (description, sign) map-side and each group is
    classified once by each pack.
    """
    cat = T.category_rules(spark, tables_dir)
    rules_a, rules_b = R.load_pack(cat, first), R.load_pack(cat, second)
    groups = (
        T.raw_postings(spark, tables_dir)
        .select("description", X.amount_sign(X.parse_amount("amount")).alias("amount_sign"))
        .groupBy("description", "amount_sign")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    a = R.classify(groups, rules_a, amount="amount_sign", out=f"label_{first}")
    b = R.classify(a, rules_b, amount="amount_sign", out=f"label_{second}")
    labelled = R.worked_out_once(b, f"label_{first}", f"label_{second}")
    return labelled.where(F.col(f"label_{first}") != F.col(f"label_{second}")).select(
        "description", "amount_sign", f"label_{first}", f"label_{second}", "rows"
    )


def category_month_over_month(
    spark: SparkSession,
    tables_dir: str,
    pack: str = "monthly",
    exclude: Sequence[str] = (EXTERNAL_TRANSFER,),
) -> DataFrame:
    """Each category's monthly total next to the previous calendar month's, and the change.

    The previous month is found by an equi-join on the shifted (year, month),
    so a category missing in one month gives NULL rather than comparing with
    an older month. Rows without a readable date are left out.
    """
    rules = R.load_pack(T.category_rules(spark, tables_dir), pack)
    classified = classify_rows(parsed_raw(T.raw_postings(spark, tables_dir)).where(F.col("txn_date").isNotNull()), rules)
    totals = monthly_totals(classified, exclude)
    prev = totals.select(
        "category",
        F.when(F.col("month") == 12, F.col("year") + 1).otherwise(F.col("year")).cast("int").alias("year"),
        F.when(F.col("month") == 12, F.lit(1)).otherwise(F.col("month") + 1).cast("int").alias("month"),
        F.col("amount_sum").alias("prev_amount_sum"),
    )
    out = totals.join(prev, ["category", "year", "month"], "left")
    return out.select(
        "year",
        "month",
        "category",
        "amount_sum",
        "prev_amount_sum",
        (F.col("amount_sum") - F.col("prev_amount_sum")).cast(X.MONEY_SUM).alias("change"),
    )
