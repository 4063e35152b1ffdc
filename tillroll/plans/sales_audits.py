"""Data quality audits for weekly sales: dropped, double-counted, late-arriving and anomalous data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.feeds import CALENDAR, TRANSACTIONS
from tillroll.functions.measures import total, total_or_zero
from tillroll.functions.parsing import parse
from tillroll.functions.predicates import all_not_null
from tillroll.operators.cleaning import drop_null_keys, fill_missing
from tillroll.operators.joins import join_lookup
from tillroll.operators.lookups import StarSchema
from tillroll.operators.rollup import WEEKLY_GROUP, has_group_keys
from tillroll.operators.sampling import stratified_sample


def calendar_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions dropped from the weekly table because they map to no fiscal week, with the reason."""
    reason = (
        F.when(F.isnull("fscldt_id"), "null_day")
        .when(F.isnull("matches"), "unknown_day")
        .otherwise("no_week")
    )
    return (
        _with_week_matches(StarSchema.at(spark, data_dir))
        .filter("matches IS NULL OR matches = 0")
        .select(
            "order_id",
            "line_id",
            "fscldt_id",
            "dt",
            "sales_dollars",
            "delivered_at",
            reason.alias("problem"),
        )
    )


def rollup_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile staged and weekly dollars by delivery month, breaking out dropped and double-counted rows.

    ``row_count`` sums to the transaction count, and ``weekly_dollars`` to the total of a fully refreshed weekly table.
    """
    match_count = F.zeroifnull("matches")
    outcome = (
        F.when(match_count == 0, "no_week")
        .when(~has_group_keys(), "null_group")
        .when(match_count == 1, "counted_once")
        .otherwise("counted_repeatedly")
    )
    return (
        _with_week_matches(StarSchema.at(spark, data_dir))
        .withColumn("times_counted", F.when(has_group_keys(), match_count))
        .groupBy(
            F.trunc(F.to_date("delivered_at"), "month").alias("delivery_month"),
            outcome.alias("outcome"),
        )
        .agg(
            F.count("*").alias("row_count"),
            total_or_zero("sales_dollars").alias("staged_dollars"),
            total_or_zero("sales_dollars", times="times_counted").alias(
                "weekly_dollars"
            ),
        )
    )


def fill_policy_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the weekly rollup under three null fill policies: fill by type, fill strings only, and no fill.

    A row retained by a policy that fills less falls in the same group as under the typed policy. A single rollup
    on the filled keys therefore covers all three, with each policy counting only the rows it would retain.
    """
    star = StarSchema.at(spark, data_dir)
    group_id_cols = ["pos_site_id", "sku_id", "price_substate_id"]
    facts = star.transactions.withColumns(
        {
            "has_key": all_not_null(TRANSACTIONS.key),
            "has_ids": all_not_null([*group_id_cols, "fscldt_id"]),
            "has_type": F.isnotnull("type"),
            "stated_dollars": F.col("sales_dollars"),
        }
    )
    calendar = drop_null_keys(star.read(CALENDAR), CALENDAR).withColumn(
        "has_week", F.isnotnull("fsclwk_id")
    )
    calendar_counts = (
        fill_missing(calendar, CALENDAR)
        .groupBy("fscldt_id", "fsclwk_id", "has_week")
        .count()
    )
    facts_with_weeks = join_lookup(
        fill_missing(facts, TRANSACTIONS), calendar_counts, ["fscldt_id"], "inner"
    )

    # Maps each policy to its row filter and sales amount column.
    policies = {
        "none": (F.expr("has_ids AND has_week AND has_type"), "stated_dollars"),
        "strings_only": (F.expr("has_ids AND has_week AND has_key"), "stated_dollars"),
        "typed": (F.col("has_key"), "sales_dollars"),
    }
    weights = {
        f"times_{policy}": F.when(row_filter, F.col("count"))
        for policy, (row_filter, _) in policies.items()
    }
    policy_aggregates = [
        F.struct(
            F.lit(policy).alias("policy"),
            F.bool_or(row_filter).alias("occurs"),
            total(amount_col, times=f"times_{policy}").alias("dollars"),
        )
        for policy, (row_filter, amount_col) in policies.items()
    ]
    weekly_groups = (
        facts_with_weeks.withColumns(weights)
        .groupBy(*WEEKLY_GROUP)
        .agg(F.array(*policy_aggregates).alias("policies"))
    )
    return (
        weekly_groups.select(*WEEKLY_GROUP, F.inline("policies"))
        .filter("occurs")
        .groupBy("policy", "fsclwk_id")
        .agg(
            F.count("*").alias("group_count"),
            F.count_if(F.array_contains(F.array(*group_id_cols), 0)).alias(
                "zero_id_groups"
            ),
            total("dollars").alias("total_sales_dollars"),
        )
    )


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure late-arriving data per fiscal week, to help size the refresh lookback window.

    Data delivered by the day after the week ends is on time. Delays are measured in days from that date.
    """
    star = StarSchema.at(spark, data_dir)
    calendar = star.members(CALENDAR, "fsclwk_id", "date")
    week_end_lookup = (
        calendar.withColumn(
            "week_end", F.max("date").over(Window.partitionBy("fsclwk_id"))
        )
        .drop("date")
        .dropna()
    )
    delay_days = F.datediff(F.to_date("delivered_at"), "week_end") - 1
    return (
        join_lookup(star.transactions, week_end_lookup, ["fscldt_id"], "inner")
        .withColumn("dollars_if_late", F.when(delay_days > 0, F.col("sales_dollars")))
        .groupBy("fsclwk_id", "week_end")
        .agg(
            F.count("*").alias("row_count"),
            total_or_zero("sales_dollars").alias("total_sales_dollars"),
            F.count_if(delay_days > 0).alias("late_rows"),
            total_or_zero("dollars_if_late").alias("late_dollars"),
            F.greatest(F.max(delay_days), F.lit(0)).alias("max_delay_days"),
        )
    )


def timestamp_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each site's POS timestamps that are missing, unparseable, or on a different day than the booked date."""
    star = StarSchema.at(spark, data_dir)
    gap_days = F.datediff("till_date", "date")
    status = (
        F.when(F.isnull("dt"), "missing")
        .when(F.isnull("till_date"), "invalid")
        .when(F.isnull("date"), "no_booked_date")
        .when(gap_days == 0, "same_day")
        .when(gap_days < 0, "earlier")
        .otherwise("later")
    )
    return (
        star.look_up(star.transactions, "date")
        .withColumn("till_date", F.to_date(parse("dt", "timestamp_ntz")))
        .groupBy("pos_site_id", status.alias("status"))
        .agg(
            F.count("*").alias("row_count"),
            F.max(F.abs(gap_days)).alias("max_gap_days"),
        )
    )


def site_feed_gaps(spark: SparkSession, data_dir: str, min_days: int = 3) -> DataFrame:
    """Find gaps of at least ``min_days`` days between a site's transaction dates, which suggest missing deliveries.

    Rows are first deduplicated by site and day, so the calendar size bounds each window partition.
    """
    star = StarSchema.at(spark, data_dir)
    site_days = star.transactions.select("pos_site_id", "fscldt_id").distinct()
    active_days = star.look_up(site_days, "date", skewed=False).filter(
        all_not_null(["pos_site_id", "date"])
    )
    previous_day = F.lag("date").over(Window.partitionBy("pos_site_id").orderBy("date"))
    gap_start = F.date_add(previous_day, 1)
    gap_end = F.date_sub("date", 1)
    return (
        active_days.select(
            "pos_site_id", gap_start.alias("gap_start"), gap_end.alias("gap_end")
        )
        .withColumn("gap_days", F.datediff("gap_end", "gap_start") + 1)
        .filter(F.col("gap_days") >= max(min_days, 1))
    )


def weekly_sales_outliers(
    spark: SparkSession, data_dir: str, threshold: float = 5
) -> DataFrame:
    """Flag site-weeks more than ``threshold`` median absolute deviations (MAD) from the site's median weekly sales.

    This surfaces duplicate loads and mistyped amounts. Each site has one row per week, so window partitions are
    small. Medians are computed on integer cents, because a double represents half and quarter cents exactly.
    """
    star = StarSchema.at(spark, data_dir)
    group_cols = ["pos_site_id", "fsclwk_id"]
    sales = star.look_up(star.transactions, "fsclwk_id").filter(
        all_not_null(group_cols)
    )
    weekly_totals = sales.groupBy(group_cols).agg(
        total_or_zero("sales_dollars").alias("total_sales_dollars")
    )

    site_window = Window.partitionBy("pos_site_id")
    cents = (F.col("total_sales_dollars") * 100).cast("bigint")
    median = F.col("median")
    mad = F.col("deviation")
    return (
        weekly_totals.withColumn("median", F.median(cents).over(site_window))
        .withColumn("deviation", F.median(F.abs(cents - median)).over(site_window))
        .filter((mad > 0) & (F.abs(cents - median) > threshold * mad))
        .select(
            *weekly_totals.columns,
            (median / 100).alias("median_dollars"),
            (mad / 100).alias("mad_dollars"),
            ((cents - median) / mad).alias("score"),
        )
    )


def audit_sample(
    spark: SparkSession, data_dir: str, seed: int = 42, one_in_n: int = 100
) -> DataFrame:
    """Draw a reproducible random sample of each site's transactions (1% by default, rounded up) for manual review."""
    output_cols = ["order_id", "line_id", "sku_id", "sales_dollars", "delivered_at"]
    transactions = StarSchema.at(spark, data_dir).transactions.select(
        "pos_site_id", *output_cols
    )
    sample = stratified_sample(transactions, "pos_site_id", one_in_n, seed)
    return sample.select(
        "pos_site_id", "draw_no", F.col("stratum_rows").alias("site_rows"), *output_cols
    )


def _with_week_matches(star: StarSchema) -> DataFrame:
    """Add ``matches`` to transactions: the number of calendar rows mapping the day to a week, null for unknown days."""
    match_counts = (
        star.keyed_rows(CALENDAR, "fsclwk_id")
        .groupBy("fscldt_id")
        .agg(F.count("fsclwk_id").alias("matches"))
    )
    return join_lookup(star.transactions, match_counts, ["fscldt_id"])
