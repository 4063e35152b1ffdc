"""Sales trends over time. Returns and duplicate rows are included, and null amounts are treated as 0.

Windows run over daily or weekly aggregates, so their size is bounded by the calendar regardless of a SKU's volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.feeds import CALENDAR
from tillroll.functions.measures import (
    TOTAL_TYPE,
    ratio,
    total,
    total_or_zero,
    total_over,
)
from tillroll.functions.predicates import all_not_null, first_match
from tillroll.operators.frames import estimate_sort_tasks
from tillroll.operators.joins import join_lookup
from tillroll.operators.lookups import StarSchema
from tillroll.operators.ranking import with_running_totals, with_range_slices

# A SKU gets the first class whose threshold exceeds the percentage of the year's sales made by higher-ranked SKUs.
ABC_THRESHOLDS = {"A": 80, "B": 95}


def sales_vs_last_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each category's daily sales with the calendar's comparable days one and two years earlier.

    Each day has a row for every category with sales on that day or on either comparable day.
    """
    star = StarSchema.at(spark, data_dir)
    sales = star.look_up(star.transactions, "cat_id").withColumnRenamed(
        "fscldt_id", "sales_day"
    )
    daily_sales = sales.groupBy("sales_day", "cat_id").agg(
        total("sales_dollars").alias("dollars")
    )

    # Unpivot so that a single join maps a day's sales to that day and to every day it is a comparable day for.
    day_columns = {
        "ty_dollars": "fscldt_id",
        "ly_dollars": "ly_fscldt_id",
        "lly_dollars": "lly_fscldt_id",
    }
    day_mapping = (
        star.members(CALENDAR, "ly_fscldt_id", "lly_fscldt_id")
        .withColumns(
            {measure: F.col(day_column) for measure, day_column in day_columns.items()}
        )
        .unpivot("fscldt_id", list(day_columns), "measure", "sales_day")
    )
    return (
        join_lookup(daily_sales, day_mapping, ["sales_day"], "inner", skewed=False)
        .withColumns(
            {
                measure: F.when(F.col("measure") == measure, F.col("dollars"))
                for measure in day_columns
            }
        )
        .groupBy("fscldt_id", "cat_id")
        .agg(*(total_or_zero(measure).alias(measure) for measure in day_columns))
        .withColumn("ly_ratio", ratio("ty_dollars", "ly_dollars"))
    )


def comparable_site_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute like-for-like growth by channel and fiscal month, using days on which a site had sales in both years."""
    star = StarSchema.at(spark, data_dir)
    site_day_keys = ["pos_site_id", "fscldt_id"]
    valid_sales = star.transactions.filter(all_not_null(site_day_keys))
    site_days = valid_sales.groupBy(site_day_keys).agg(
        total_or_zero("sales_dollars").alias("dollars")
    )
    this_year = star.look_up(
        site_days, "ly_fscldt_id", "fsclmth_id", "chnl_id", skewed=False
    )
    last_year = site_days.toDF("pos_site_id", "ly_fscldt_id", "earlier_dollars")
    return (
        this_year.join(last_year, ["pos_site_id", "ly_fscldt_id"])
        .groupBy("fsclmth_id", "chnl_id")
        .agg(
            F.count("*").alias("site_days"),
            F.count_distinct("pos_site_id").alias("site_count"),
            total("dollars").alias("ty_dollars"),
            total("earlier_dollars").alias("ly_dollars"),
        )
        .withColumn("ly_ratio", ratio("ty_dollars", "ly_dollars"))
    )


def period_to_date_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each SKU's daily sales with fiscal week-, month-, quarter- and year-to-date totals."""
    star = StarSchema.at(spark, data_dir)
    periods = {
        "wtd": "fsclwk_id",
        "mtd": "fsclmth_id",
        "qtd": "fsclqrtr_id",
        "ytd": "fsclyr_id",
    }
    sales = star.transactions.filter("sku_id IS NOT NULL")
    daily_sales = sales.groupBy("sku_id", "fscldt_id").agg(
        total_or_zero("sales_dollars").alias("day_dollars")
    )
    to_date = []
    for name, period in periods.items():
        running_total = total_over(
            "day_dollars", Window.partitionBy("sku_id", period).orderBy("date")
        )
        to_date.append(
            F.when(F.isnotnull(period), running_total).alias(f"{name}_dollars")
        )
    enriched = star.look_up(daily_sales, "date", *periods.values()).filter(
        "date IS NOT NULL"
    )
    # All four windows share one shuffle by SKU, but each sorts its own copy of a partition's rows. By default,
    # Spark would size the partitions by their compressed shuffle bytes alone.
    num_partitions = estimate_sort_tasks(star.transactions, sorts=len(periods))
    return enriched.repartition(num_partitions, "sku_id").select(
        "sku_id", "fscldt_id", "date", "day_dollars", *to_date
    )


def trailing_week_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each SKU's units for every week from its first sale to its last, with trailing 4- and 13-week totals."""
    star = StarSchema.at(spark, data_dir)
    days = _days_with_week_numbers(star)
    sku_window = Window.partitionBy("sku_id").orderBy("week_no")
    weekly_series = (
        join_lookup(
            star.transactions.filter("sku_id IS NOT NULL"), days, ["fscldt_id"], "inner"
        )
        .groupBy("sku_id", "week_no")
        .agg(total_or_zero("sales_units").alias("units"))
        .withColumns(
            {
                "so_far": total_over("units", sku_window),
                "next_no": F.lead("week_no").over(sku_window),
            }
        )
        .withColumn(
            "week_no",
            F.explode(
                F.sequence("week_no", F.coalesce(F.col("next_no") - 1, "week_no"))
            ),
        )
    )
    # Running totals are forward-filled over weeks without sales, so a trailing total is the difference of two of them.
    window_sizes = {"week_units": 1, "units_4_weeks": 4, "units_13_weeks": 13}
    trailing_totals = {
        name: (F.col("so_far") - F.lag("so_far", num_weeks, 0).over(sku_window)).cast(
            TOTAL_TYPE
        )
        for name, num_weeks in window_sizes.items()
    }
    week_ids = days.select("week_no", "fsclwk_id").distinct()
    enriched = join_lookup(
        weekly_series.withColumns(trailing_totals),
        week_ids,
        ["week_no"],
        "inner",
        skewed=False,
    )
    return enriched.select("sku_id", "fsclwk_id", *window_sizes)


def _days_with_week_numbers(star: StarSchema) -> DataFrame:
    """Number the calendar's weeks by start date, since ids do not imply order. Weeks without a date are dropped."""
    return (
        star.members(CALENDAR, "fsclwk_id", "date")
        .withColumn("week_start", F.min("date").over(Window.partitionBy("fsclwk_id")))
        .filter(all_not_null(["fsclwk_id", "week_start"]))
        .withColumn(
            "week_no", F.dense_rank().over(Window.orderBy("week_start", "fsclwk_id"))
        )
    )


def sku_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify SKUs as A, B or C by cumulative share of fiscal year sales, using only SKUs with a positive total."""
    star = StarSchema.at(spark, data_dir)
    group_keys = ["fsclyr_id"]
    sort_order = [F.desc("total_sales_dollars"), "sku_id"]
    sales = star.look_up(star.transactions, "fsclyr_id").filter(
        all_not_null(["fsclyr_id", "sku_id"])
    )
    sku_totals = sales.groupBy("fsclyr_id", "sku_id").agg(
        total("sales_dollars").alias("total_sales_dollars")
    )
    sliced = with_range_slices(
        sku_totals.filter("total_sales_dollars > 0"), group_keys, sort_order
    )

    preceding_dollars = F.col("running_dollars") - F.col("total_sales_dollars")
    abc_class = first_match(
        (preceding_dollars * 100 < F.col("group_dollars") * percent, name)
        for name, percent in ABC_THRESHOLDS.items()
    )
    return with_running_totals(
        sliced, group_keys, sort_order, skus=F.lit(1), dollars="total_sales_dollars"
    ).select(
        *sku_totals.columns,
        F.col("running_skus").alias("sales_rank"),
        ratio("running_dollars", "group_dollars").alias("cumulative_share"),
        abc_class.otherwise("C").alias("abc_class"),
    )
