"""Compute the weekly sales rollup and find the weeks that a refresh must rebuild.

The rollup has the semantics of an inner join with the calendar, without deduplication: sales are counted
twice for a day that appears twice in the calendar, and dropped for a day that is missing from it.
"""

from __future__ import annotations

from itertools import accumulate
from math import ceil
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.measures import AMOUNTS, TOTALS, sales_totals
from tillroll.functions.predicates import all_not_null, null_safe_isin
from tillroll.operators.frames import distinct_periods, literal_rows, union_all
from tillroll.operators.joins import semi_join, join_lookup
from tillroll.session import task_bytes

WEEKLY_GROUP = ("pos_site_id", "sku_id", "fsclwk_id", "price_substate_id", "type")
MAX_LISTED_DAYS = 4_000

_DAY_AND_WEEK = ["fscldt_id", "fsclwk_id"]
_TRANSACTION_GROUP_COLUMNS = [
    column for column in WEEKLY_GROUP if column != "fsclwk_id"
]

# The sales profile samples 1 in N groups and 1 in N rows.
_SAMPLE_MODULUS = 256
# Uncompressed shuffle size of one sales row.
_BYTES_PER_SALE = 96


class WeekLayout(NamedTuple):
    """Partition layout defined by the number of sales rows per week and per task."""

    week_sales: dict[int, int]
    task_sales: int


def has_group_keys() -> Column:
    """Check that all weekly grouping keys that come from the transaction are non-null."""
    return all_not_null(_TRANSACTION_GROUP_COLUMNS)


def count_day_week_pairs(calendar: DataFrame) -> DataFrame:
    """Count the calendar rows for each non-null (day, week) pair as ``listings``."""
    return (
        calendar.filter(all_not_null(_DAY_AND_WEEK))
        .groupBy(_DAY_AND_WEEK)
        .agg(F.count("*").alias("listings"))
    )


def with_weeks(transactions: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return one row per transaction and week. Duplicate calendar rows increase ``listings`` without adding rows."""
    return join_lookup(
        transactions, count_day_week_pairs(calendar), ["fscldt_id"], "inner"
    )


def valid_sales_with_weeks(transactions: DataFrame, calendar: DataFrame) -> DataFrame:
    """Apply :func:`with_weeks` to the transactions whose grouping keys are all non-null."""
    return with_weeks(transactions.filter(has_group_keys()), calendar)


def weekly_totals(
    transactions: DataFrame, calendar: DataFrame, layout: WeekLayout | None = None
) -> DataFrame:
    """Sum units, dollars and discounts by site, SKU, week, price substate and type, excluding null keys.

    Passing a ``layout`` clusters the output by week without changing the totals.
    """
    sales = valid_sales_with_weeks(transactions, calendar)
    totals = sales_totals(times="listings")
    if layout is None:
        return sales.groupBy(*WEEKLY_GROUP).agg(*totals)
    # Each group is already in a single partition. Grouping by task as well lets Spark skip a second shuffle.
    return (
        _repartition_by_week(sales, layout)
        .groupBy("task", *WEEKLY_GROUP)
        .agg(*totals)
        .drop("task")
    )


def sales_profile(transactions: DataFrame) -> DataFrame:
    """Count ``sales`` for every day in ``transactions``, with separate counts for sampled groups keyed by ``drawn``.

    Sampling by group hash estimates the number of groups. Sampling by row detects large groups.
    """
    group_hash = F.when(has_group_keys(), F.xxhash64(*_TRANSACTION_GROUP_COLUMNS))
    sample_key = F.when(
        (group_hash % _SAMPLE_MODULUS == 0) | (F.rand(seed=0) < 1 / _SAMPLE_MODULUS),
        group_hash,
    )
    return (
        transactions.withColumn("drawn", sample_key)
        .groupBy("fscldt_id", "drawn")
        .agg(F.count(group_hash).alias("sales"))
    )


def plan_week_layout(profile: DataFrame, calendar: DataFrame) -> WeekLayout | None:
    """Plan a partition layout from a :func:`sales_profile`, or return ``None`` if map-side aggregation is better.

    With a layout, each sale is shuffled once. Without one, each group is shuffled twice: to aggregate and to cluster
    by week. The latter is cheaper if groups average over two sales, and safer if any group is too large for one task.
    """
    counts = (
        with_weeks(profile, calendar)
        .groupBy("fsclwk_id", "drawn")
        .agg(F.sum("sales").alias("sales"))
    )
    is_hash_sampled = F.col("drawn") % _SAMPLE_MODULUS == 0
    group_size = (
        F.when(is_hash_sampled, F.col("sales"))
        .when(~is_hash_sampled, F.col("sales") * _SAMPLE_MODULUS)
        .otherwise(0)
    )
    week_stats = (
        counts.filter("sales > 0")
        .groupBy("fsclwk_id")
        .agg(
            F.sum("sales").alias("sales"),
            (F.count_if(is_hash_sampled) * _SAMPLE_MODULUS).alias("groups"),
            F.max(group_size).alias("largest_group"),
        )
        .collect()
    )
    sales_count = sum(week.sales for week in week_stats)
    group_count = sum(week.groups for week in week_stats)
    sales_per_task = ceil(
        task_bytes(profile.sparkSession, sales_count * _BYTES_PER_SALE)
        / _BYTES_PER_SALE
    )
    if sales_count >= 2 * group_count or any(
        week.largest_group > sales_per_task for week in week_stats
    ):
        return None
    return WeekLayout(
        {week.fsclwk_id: week.sales for week in sorted(week_stats)}, sales_per_task
    )


def add_to_totals(
    weekly: DataFrame, transactions: DataFrame, calendar: DataFrame, now: Column
) -> DataFrame:
    """Merge new ``transactions`` into ``weekly`` in one aggregation. Affected groups get ``now`` as ``last_updated``."""
    existing = weekly.withColumnsRenamed(dict(zip(TOTALS, AMOUNTS))).withColumn(
        "listings", F.lit(1)
    )
    new = valid_sales_with_weeks(transactions, calendar).select(
        *WEEKLY_GROUP, *AMOUNTS, "listings", now.alias("gained_at")
    )
    last_updated = F.coalesce(F.max("gained_at"), F.max("last_updated")).alias(
        "last_updated"
    )
    return (
        union_all([existing, new])
        .groupBy(*WEEKLY_GROUP)
        .agg(*sales_totals(times="listings"), last_updated)
    )


def get_transaction_weeks(transactions: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return the distinct weeks of all transactions, including transactions the rollup drops for a null grouping key."""
    days = semi_join(
        calendar.filter(all_not_null(_DAY_AND_WEEK)), transactions, ["fscldt_id"]
    )
    return days.select("fsclwk_id").distinct()


def collect_week_ids(transactions: DataFrame, calendar: DataFrame) -> list[int]:
    """Collect :func:`get_transaction_weeks` into a list, whose size is bounded by the calendar.

    Filtering on the list allows pruning, whereas a join would shuffle.
    """
    return distinct_periods(get_transaction_weeks(transactions, calendar), "fsclwk_id")


def pruned_to_days(transactions: DataFrame, days: DataFrame) -> DataFrame:
    """Filter ``transactions`` to the fiscal days in ``days``.

    The days are pushed down to the scan as an IN list, which skips the row groups of all other days. Falls
    back to a semi-join if there are more than ``MAX_LISTED_DAYS``.
    """
    distinct_days = days.select("fscldt_id").dropna().distinct()
    collected_days = distinct_days.take(MAX_LISTED_DAYS + 1)
    if len(collected_days) > MAX_LISTED_DAYS:
        return join_lookup(
            transactions, distinct_days, ["fscldt_id"], "left_semi"
        ).select(transactions.columns)
    return transactions.filter(
        null_safe_isin("fscldt_id", (row.fscldt_id for row in collected_days))
    )


def apply_calendar_corrections(
    calendar: DataFrame, corrections: DataFrame
) -> DataFrame:
    """Upsert ``corrections`` into ``calendar``, keeping all rows from the latest delivery for each day."""
    latest_first = Window.partitionBy("fscldt_id").orderBy(
        F.desc_nulls_last("delivered_at")
    )
    all_versions = union_all([calendar, corrections]).filter("fscldt_id IS NOT NULL")
    return (
        all_versions.withColumn("age", F.rank().over(latest_first))
        .filter("age = 1")
        .select(calendar.columns)
    )


def diff_calendars(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the (day, week) pairs whose row counts differ between the two calendars."""
    old_counts = count_day_week_pairs(old).withColumnRenamed("listings", "old_listings")
    return old_counts.join(count_day_week_pairs(new), _DAY_AND_WEEK, "full").filter(
        "listings IS DISTINCT FROM old_listings"
    )


def filter_to_weeks(weekly: DataFrame, weeks: DataFrame) -> DataFrame:
    """Return the existing rows in ``weeks``, which a refresh deletes."""
    return join_lookup(weekly, weeks, ["fsclwk_id"], "left_semi").select(weekly.columns)


def exclude_weeks(weekly: DataFrame, weeks: DataFrame) -> DataFrame:
    """Return the existing rows outside ``weeks``, which a refresh leaves unchanged."""
    return join_lookup(weekly, weeks, ["fsclwk_id"], "left_anti").select(weekly.columns)


def _repartition_by_week(sales: DataFrame, layout: WeekLayout) -> DataFrame:
    """Split sales into evenly sized partitions in week order, distributing rows within a week by group hash."""
    sizes = layout.week_sales
    offsets = accumulate(sizes.values(), initial=0)
    ranges = [
        {"fsclwk_id": week, "week_start": offset, "week_sales": sizes[week]}
        for week, offset in zip(sizes, offsets)
    ]
    week_ranges = literal_rows(
        sales.sparkSession,
        ranges,
        "fsclwk_id bigint, week_start bigint, week_sales bigint",
    )
    position = F.col("week_start") + F.pmod(
        F.xxhash64(*_TRANSACTION_GROUP_COLUMNS), "week_sales"
    )
    partition_id = (position / layout.task_sales).cast("int")
    assigned_sales = sales.join(
        F.broadcast(week_ranges), "fsclwk_id", "left"
    ).withColumn("task", partition_id)
    return assigned_sales.repartitionById(
        ceil(sum(sizes.values()) / layout.task_sales), "task"
    )
