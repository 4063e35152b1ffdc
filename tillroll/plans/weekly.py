"""Queries for the weekly sales table: the initial build, refresh strategies and refresh previews.

The table holds units, dollars and discounts per site, SKU, fiscal week, price substate and type. These
queries treat the stored transactions and calendar as already staged and do not clean them.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.feeds import CALENDAR, TRANSACTIONS
from tillroll.functions.measures import AMOUNTS, TOTALS, total, sum_amounts
from tillroll.functions.periods import delivered_before, timestamp_literal
from tillroll.functions.predicates import null_safe_isin
from tillroll.jobs import weekly
from tillroll.jobs.upsert import KeyedTransactions
from tillroll.operators import rollup
from tillroll.operators.frames import distinct_periods, union_all
from tillroll.operators.lookups import StarSchema
from tillroll.operators.rollup import WEEKLY_GROUP, has_group_keys
from tillroll.plans.inputs import (
    CUTOFF,
    RUN_TIME,
    create_empty_weekly_table,
    create_prior_weekly_table,
)
from tillroll.session import work_folder
from tillroll.sources.tables import read_table
from tillroll.sources.versioned_table import Batch


def weekly_sales_initial(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Build the weekly sales table from all transactions and return the written rows."""
    transactions, calendar = _read_inputs(spark, data_dir)
    return weekly.build(
        create_empty_weekly_table(spark), transactions, calendar, run_time
    ).read()


def weekly_sales_refresh(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Refresh the stored table: overwrite every week that has transactions and keep all other weeks."""
    transactions, calendar = _read_inputs(spark, data_dir)
    return weekly.refresh(
        create_prior_weekly_table(spark, data_dir), transactions, calendar, run_time
    ).read()


def weekly_sales_delta_refresh(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = CUTOFF,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Build the table as of ``cutoff``, then rebuild only the weeks affected by later deliveries.

    The totals equal those of a full build. ``last_updated`` shows which weeks were rewritten.
    """
    transactions, calendar = _read_inputs(spark, data_dir)
    table = create_empty_weekly_table(spark)
    weekly.build(table, transactions.filter(delivered_before(cutoff)), calendar, cutoff)
    new_deliveries = transactions.filter(~delivered_before(cutoff))
    return weekly.refresh(
        table, transactions, calendar, run_time, changed=new_deliveries
    ).read()


def weekly_sales_merge_delta(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Build the table as of ``cutoff``, then merge later deliveries into its totals without reprocessing older rows.

    ``action`` indicates whether the merge kept, updated or inserted a group.
    """
    transactions, calendar = _read_inputs(spark, data_dir)
    table = create_empty_weekly_table(spark)
    new_deliveries = transactions.filter(~delivered_before(cutoff))
    base_version = weekly.build(
        table, transactions.filter(delivered_before(cutoff)), calendar
    )
    merged_version = weekly.add_deliveries(
        table, new_deliveries, calendar, Batch(f"from {cutoff}")
    )

    group_keys = list(WEEKLY_GROUP)
    rewritten_weeks = merged_version.written_since(base_version)
    stored_groups = base_version.read(rewritten_weeks).select(
        *group_keys, F.lit("updated").alias("action")
    )
    delta_groups = (
        rollup.valid_sales_with_weeks(new_deliveries, calendar)
        .select(group_keys)
        .distinct()
    )
    actions = delta_groups.join(stored_groups, group_keys, "left").fillna(
        {"action": "inserted"}
    )
    unchanged = merged_version.read().filter(
        ~null_safe_isin("fsclwk_id", rewritten_weeks)
    )
    merged = union_all(
        [
            merged_version.read(rewritten_weeks).join(actions, group_keys, "left"),
            unchanged,
        ]
    )
    return merged.drop("last_updated").fillna({"action": "kept"})


def weekly_sales_after_corrections(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Return weekly sales deduplicated by order line, after upserting corrections delivered at or after ``cutoff``.

    A line that is repriced or rebooked to another week no longer contributes its old values to its previous group.
    """
    transactions, calendar = _read_inputs(spark, data_dir)
    order_lines = KeyedTransactions(spark, work_folder(spark, "keyed_transactions"))
    table = create_empty_weekly_table(spark)
    weekly.build(
        table,
        order_lines.merge(
            transactions.filter(delivered_before(cutoff)), batch=1
        ).read(),
        calendar,
    )
    corrections = transactions.filter(~delivered_before(cutoff))
    return (
        weekly.apply_corrections(order_lines, table, corrections, calendar, batch=2)
        .read()
        .drop("last_updated")
    )


def weekly_sales_calendar_repair(
    spark: SparkSession,
    data_dir: str,
    built_at: datetime = CUTOFF,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Fix double-counted sales in the weekly table caused by duplicate calendar days.

    The table is built from the raw calendar, then migrated to a deduplicated calendar that keeps the minimum
    week id for each day. ``last_updated`` shows which weeks were rebuilt.
    """
    star = StarSchema.at(spark, data_dir)
    raw_calendar = star.read(CALENDAR)
    deduped_calendar = star.members(CALENDAR, "fsclwk_id")
    table = create_empty_weekly_table(spark)
    weekly.build(table, star.transactions, raw_calendar, built_at)
    return weekly.apply_calendar_change(
        table, star.transactions, raw_calendar, deduped_calendar, run_time
    ).read()


def weekly_sales_calendar_corrections(
    spark: SparkSession,
    data_dir: str,
    built_at: datetime = CUTOFF,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Apply calendar corrections from later deliveries to the weekly table, rebuilding only changed weeks.

    Each day uses the rows from the latest delivery that contains it. ``last_updated`` shows the weeks that gained
    or lost sales; label-only changes do not trigger a rebuild.
    """
    transactions, calendar = _read_inputs(spark, data_dir)
    corrected = rollup.apply_calendar_corrections(
        calendar, read_table(spark, data_dir, "hier_clnd_corrections")
    )
    table = create_empty_weekly_table(spark)
    weekly.build(table, transactions, calendar, built_at)
    return weekly.apply_calendar_change(
        table, transactions, calendar, corrected, run_time
    ).read()


def weekly_sales_scheduled_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the scheduled load once per delivery year and return each week's totals after each run.

    A week whose totals differ between two runs was restated by late-arriving rows.
    """
    transactions, calendar = _read_inputs(spark, data_dir)
    staging_table = weekly.open_staged_deliveries(
        spark, work_folder(spark, "staged_transactions")
    )
    table = create_empty_weekly_table(spark)
    snapshots = [table.empty.withColumn("run_year", F.lit(0))]
    for year in sorted(distinct_periods(transactions, F.year("delivered_at"))):
        start = timestamp_literal(datetime.min.replace(year=year))
        end = timestamp_literal(datetime.max.replace(year=year))
        deliveries = transactions.filter(F.col("delivered_at").between(start, end))
        version = weekly.stage_and_refresh(
            staging_table, table, deliveries, calendar, run=year
        )
        snapshots.append(version.read().withColumn("run_year", F.lit(year)))
    return (
        union_all(snapshots)
        .groupBy("run_year", "fsclwk_id")
        .agg(F.count("*").alias("row_count"), *sum_amounts(*TOTALS))
    )


def sales_with_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekly table's input: each transaction with non-null group keys, once per matching calendar row."""
    sales = rollup.valid_sales_with_weeks(*_read_inputs(spark, data_dir))
    exploded = sales.withColumn("listing", F.explode(F.sequence(F.lit(1), "listings")))
    return exploded.select("order_id", "line_id", "fscldt_id", *WEEKLY_GROUP, *AMOUNTS)


def affected_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weeks that a refresh would overwrite."""
    return rollup.get_transaction_weeks(*_read_inputs(spark, data_dir))


def expired_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored weekly rows that a refresh would delete."""
    return rollup.filter_to_weeks(
        read_table(spark, data_dir, "weekly_sales_prior"),
        affected_weeks(spark, data_dir),
    )


def retained_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored weekly rows that a refresh would keep."""
    return rollup.exclude_weeks(
        read_table(spark, data_dir, "weekly_sales_prior"),
        affected_weeks(spark, data_dir),
    )


def refresh_week_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview a refresh: return each week's stored, incoming and resulting row counts and its planned action.

    Watch for an ``action`` of ``emptied``: the week's stored rows would be deleted with nothing to replace them.
    """
    groups = (
        rollup.with_weeks(*_read_inputs(spark, data_dir))
        .groupBy(*WEEKLY_GROUP)
        .agg(F.sum("listings").alias("pairs"))
    )
    incoming = groups.select("fsclwk_id", "pairs", has_group_keys().alias("is_new"))
    stored = read_table(spark, data_dir, "weekly_sales_prior").select(
        "fsclwk_id", F.lit(True).alias("is_stored")
    )
    week_counts = (
        union_all([incoming, stored])
        .groupBy("fsclwk_id")
        .agg(
            F.count_if("is_stored").alias("stored_rows"),
            F.zeroifnull(F.sum("pairs")).alias("fact_rows"),
            F.count_if("is_new").alias("new_rows"),
        )
    )
    no_stored_rows = F.col("stored_rows") == 0
    no_new_rows = F.col("new_rows") == 0
    action = (
        F.when(F.col("fact_rows") == 0, "retained")
        .when(no_stored_rows & no_new_rows, "skipped")
        .when(no_new_rows, "emptied")
        .when(no_stored_rows, "added")
        .otherwise("replaced")
    )
    return week_counts.withColumn("action", action)


def weekly_sales_refresh_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the groups that a refresh would add, remove or change, with their totals before and after.

    Stored rows and transactions are unioned and summed in a single aggregation to avoid an outer join.
    """
    transactions, calendar = _read_inputs(spark, data_dir)
    stored = expired_weeks(spark, data_dir).withColumn("is_stored", F.lit(True))
    sales = rollup.valid_sales_with_weeks(transactions, calendar).withColumn(
        "is_stored", F.lit(False)
    )
    old_cols = [f"old_{amount}" for amount in AMOUNTS]
    new_cols = [f"new_{amount}" for amount in AMOUNTS]
    groups = (
        union_all([stored, sales])
        .groupBy(*WEEKLY_GROUP)
        .agg(
            F.bool_or("is_stored").alias("was_stored"),
            F.bool_and("is_stored").alias("only_stored"),
            *(
                total(stored_total).alias(name)
                for stored_total, name in zip(TOTALS, old_cols)
            ),
            *(
                total(amount, times="listings").alias(name)
                for amount, name in zip(AMOUNTS, new_cols)
            ),
        )
    )
    change_kind = (
        F.when(~F.col("was_stored"), "added")
        .when(F.col("only_stored"), "removed")
        .when(F.array(*old_cols) != F.array(*new_cols), "changed")
    )
    return groups.select(
        *WEEKLY_GROUP, change_kind.alias("change_kind"), *old_cols, *new_cols
    ).filter("change_kind IS NOT NULL")


def _read_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, TRANSACTIONS), read_table(
        spark, data_dir, CALENDAR
    )
