"""Sales aggregations over the product, site, price and calendar hierarchies.

Returns and duplicate rows are included. Unless a query says otherwise, an unknown or null ID is grouped
like any other value, so no transaction is dropped.
"""

from __future__ import annotations

from itertools import zip_longest

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.feeds import PRODUCT_LEVELS, PRODUCTS, STORES
from tillroll.functions.measures import (
    AMOUNTS,
    TOTALS,
    ratio,
    sales_totals,
    total_or_zero,
    sum_amounts,
)
from tillroll.functions.predicates import all_not_null, first_match
from tillroll.operators.frames import union_all
from tillroll.operators.joins import join_lookup
from tillroll.operators.lookups import StarSchema
from tillroll.session import run_in_parallel, work_folder
from tillroll.sources.tables import read_table, store

# Maps each fiscal grain to its period ID column.
GRAINS = {
    "day": "fscldt_id",
    "week": "fsclwk_id",
    "month": "fsclmth_id",
    "quarter": "fsclqrtr_id",
    "season": "ssn_id",
    "year": "fsclyr_id",
}


def normalize_product_levels(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one table per product level, with each member's most frequent label and parent."""
    products = read_table(spark, data_dir, PRODUCTS)
    output_dir = output_dir or work_folder(spark, "product_levels")
    parent_levels = dict(zip_longest(PRODUCT_LEVELS, PRODUCT_LEVELS[1:]))

    def write_level(level: str) -> DataFrame:
        members = store(
            _aggregate_level_members(products, level, parent_levels[level]),
            f"product_{level}",
            output_dir,
        )
        return members.select(F.lit(level).alias("level_name"), "*")

    return union_all(run_in_parallel(spark, write_level, PRODUCT_LEVELS))


def _aggregate_level_members(
    products: DataFrame, level: str, parent_level: str | None
) -> DataFrame:
    """Return the most frequent label and parent, and the distinct SKU count, for each member of ``level``.

    Value counts are pre-aggregated because ``mode`` would hold all of a member's values in memory.
    """

    def get_most_frequent(column: str) -> Column:
        return F.min(
            F.when(F.isnotnull(column), F.struct(F.negative("count"), column))
        )[column]

    parent_col = f"{parent_level}_id" if parent_level else F.lit(None).cast("bigint")
    member_rows = products.select(f"{level}_id", f"{level}_label", parent_col, "sku_id")
    member_rows = member_rows.toDF("member_id", "label", "parent", "sku").filter(
        "member_id IS NOT NULL"
    )
    grouping_sets = [("member_id", column) for column in ("label", "parent", "sku")]
    return (
        member_rows.groupingSets(grouping_sets, *member_rows.columns)
        .count()
        .groupBy("member_id")
        .agg(
            get_most_frequent("label").alias("member_label"),
            get_most_frequent("parent").alias("parent_id"),
            F.count("sku").alias("sku_count"),
        )
    )


def sales_star_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a denormalized table of all transactions with their calendar, product and channel attributes."""
    star = StarSchema.at(spark, data_dir)
    fact_cols = [
        "order_id",
        "line_id",
        "type",
        "pos_site_id",
        "sku_id",
        "fscldt_id",
        *AMOUNTS,
    ]
    calendar_cols = ["date", "fsclwk_id", "fsclmth_id", "fsclyr_id"]
    dimension_cols = [
        *calendar_cols,
        "styl_id",
        "cat_id",
        "dept_id",
        "dept_label",
        "chnl_id",
        "chnl_label",
    ]
    return store(
        star.look_up(star.transactions, *dimension_cols).select(
            *fact_cols, *dimension_cols
        ),
        "sales_star",
        output_dir,
    )


def sales_by_product_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up each fiscal year's sales to every level of the product hierarchy, from SKU to grand total."""
    star = StarSchema.at(spark, data_dir)
    hierarchy_cols = [f"{level}_id" for level in reversed(PRODUCT_LEVELS)]
    sku_totals = (
        star.look_up(star.transactions, "fsclyr_id")
        .groupBy("fsclyr_id", "sku_id")
        .agg(*_sales_aggregates())
    )
    grouping_sets = [
        ["fsclyr_id", *hierarchy_cols[:depth]]
        for depth in range(len(hierarchy_cols) + 1)
    ]
    lowest_level = first_match(
        (F.grouping(f"{level}_id") == 0, level) for level in PRODUCT_LEVELS
    ).otherwise("total")
    return (
        star.look_up(sku_totals, *hierarchy_cols[:-1], skewed=False)
        .groupingSets(grouping_sets, "fsclyr_id", *hierarchy_cols)
        .agg(lowest_level.alias("level_name"), *_rollup_aggregates())
        .select("fsclyr_id", "level_name", *hierarchy_cols, "row_count", *TOTALS)
    )


def sales_by_fiscal_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each site's sales and exact order count by fiscal day, week, month, quarter, season and year.

    Nearly all orders fall on a single day, so their counts are additive across days. Only multi-day orders
    keep their ID and need a distinct count at each grain.
    """
    star = StarSchema.at(spark, data_dir)
    spans_multiple_days = (
        F.count("*").over(Window.partitionBy("order_id", "pos_site_id")) > 1
    )
    is_one_day_order = F.isnotnull("order_id") & F.isnull("spanning_order")
    daily_totals = (
        star.transactions.groupBy("pos_site_id", "order_id", "fscldt_id")
        .agg(*_sales_aggregates())
        .withColumn("spanning_order", F.when(spans_multiple_days, F.col("order_id")))
        .groupBy("pos_site_id", "fscldt_id", "spanning_order")
        .agg(
            F.count_if(is_one_day_order).alias("one_day_orders"), *_rollup_aggregates()
        )
    )
    coarser_grain_cols = [column for column in GRAINS.values() if column != "fscldt_id"]
    order_count = F.sum("one_day_orders") + F.count_distinct("spanning_order")
    return (
        star.look_up(daily_totals, *coarser_grain_cols)
        .withColumnsRenamed({column: grain for grain, column in GRAINS.items()})
        .unpivot(
            daily_totals.drop("fscldt_id").columns, list(GRAINS), "grain", "period_id"
        )
        .groupBy("pos_site_id", "grain", "period_id")
        .agg(order_count.alias("order_count"), *_rollup_aggregates())
    )


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales for every combination of fiscal quarter, channel and department, with all subtotals.

    An ``all_`` flag is true when its dimension is rolled up, distinguishing a subtotal from the unknown-ID group.

    A distinct count within the cube would shuffle eight copies of every SKU's totals. Instead, each SKU's first
    row is flagged per quarter, per channel and overall, and the cube sums the flags for the relevant scope.
    """
    star = StarSchema.at(spark, data_dir)
    dimensions = {
        "all_quarters": "fsclqrtr_id",
        "all_channels": "chnl_id",
        "all_departments": "dept_id",
    }
    sales = star.look_up(star.transactions, "fsclqrtr_id", "chnl_id")
    sku_totals = (
        sales.groupBy("sku_id", "fsclqrtr_id", "chnl_id")
        .agg(*_sales_aggregates())
        .repartition("sku_id")
    )

    scopes = {"overall": [], "in_quarter": ["fsclqrtr_id"], "in_channel": ["chnl_id"]}
    first_row_flags = {
        scope: F.isnotnull("sku_id")
        & (
            F.row_number().over(
                Window.partitionBy("sku_id", *partition_cols).orderBy(
                    "fsclqrtr_id", "chnl_id"
                )
            )
            == 1
        )
        for scope, partition_cols in scopes.items()
    }
    first_row_counts = [F.count_if(flag).alias(flag) for flag in first_row_flags]
    cell_totals = (
        star.look_up(sku_totals, "dept_id", skewed=False)
        .withColumns(first_row_flags)
        .groupBy(*dimensions.values())
        .agg(
            F.count("sku_id").alias("in_cell"), *first_row_counts, *_rollup_aggregates()
        )
    )

    subtotal_flags = {
        flag: F.grouping(column) == 1 for flag, column in dimensions.items()
    }
    sku_count = (
        F.when(
            subtotal_flags["all_quarters"] & subtotal_flags["all_channels"],
            F.sum("overall"),
        )
        .when(subtotal_flags["all_quarters"], F.sum("in_channel"))
        .when(subtotal_flags["all_channels"], F.sum("in_quarter"))
        .otherwise(F.sum("in_cell"))
    )
    return (
        cell_totals.cube(*dimensions.values())
        .agg(
            *(value.alias(flag) for flag, value in subtotal_flags.items()),
            sku_count.alias("sku_count"),
            *_rollup_aggregates(),
        )
        .select(*dimensions, *dimensions.values(), "sku_count", "row_count", *TOTALS)
    )


def sales_by_store_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank stores by sales within each district and fiscal quarter, and compute their share of regional sales.

    Non-store sites and days without a fiscal quarter are excluded.
    """
    star = StarSchema.at(spark, data_dir)
    sales = star.look_up(star.transactions, "fsclqrtr_id").filter(
        "fsclqrtr_id IS NOT NULL"
    )
    site_totals = sales.groupBy("fsclqrtr_id", "pos_site_id").agg(
        total_or_zero("sales_dollars").alias("total_sales_dollars")
    )
    store_totals = join_lookup(
        site_totals,
        star.members(STORES, "dstr", "rgn"),
        ["pos_site_id"],
        "inner",
        skewed=False,
    )
    district_window = Window.partitionBy("fsclqrtr_id", "dstr").orderBy(
        F.desc("total_sales_dollars")
    )
    region_window = Window.partitionBy("fsclqrtr_id", "rgn")
    return store_totals.select(
        "fsclqrtr_id",
        "pos_site_id",
        "dstr",
        "rgn",
        "total_sales_dollars",
        F.rank().over(district_window).alias("district_rank"),
        ratio(
            "total_sales_dollars", F.sum("total_sales_dollars").over(region_window)
        ).alias("region_share"),
    )


def price_state_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down weekly sales by price state, such as full price or markdown, with the discount rate."""
    star = StarSchema.at(spark, data_dir)
    net_sales = F.col("total_sales_dollars")
    discount = F.col("total_discount_dollars")
    return (
        star.look_up(star.transactions, "fsclwk_id", "state_id")
        .groupBy("fsclwk_id", "state_id")
        .agg(*sales_totals())
        .fillna(0, TOTALS)
        .withColumn("discount_rate", ratio(discount, net_sales + discount))
        .withColumn(
            "week_share",
            ratio(net_sales, F.sum(net_sales).over(Window.partitionBy("fsclwk_id"))),
        )
    )


def top_skus_per_department_week(
    spark: SparkSession, data_dir: str, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` best-selling SKUs for each known department and fiscal week.

    Spark pushes the rank limit below the shuffle, so each window partition receives only the top rows from each task.
    """
    star = StarSchema.at(spark, data_dir)
    partition_cols = ["fsclwk_id", "dept_id"]
    sku_totals = (
        star.look_up(star.transactions, "fsclwk_id")
        .groupBy("fsclwk_id", "sku_id")
        .agg(
            *(
                total_or_zero(amount).alias(f"total_{amount}")
                for amount in ("sales_dollars", "sales_units")
            )
        )
    )
    rank = F.row_number().over(
        Window.partitionBy(partition_cols).orderBy(
            F.desc("total_sales_dollars"), "sku_id"
        )
    )
    return (
        star.look_up(sku_totals, "dept_id", skewed=False)
        .filter(all_not_null(partition_cols))
        .select(
            *partition_cols,
            rank.alias("sales_rank"),
            "sku_id",
            "total_sales_dollars",
            "total_sales_units",
        )
        .filter(F.col("sales_rank") <= top_n)
    )


def _sales_aggregates() -> list[Column]:
    """Return the row count and sales total expressions for a group of transactions."""
    return [F.count("*").alias("row_count"), *sales_totals()]


def _rollup_aggregates() -> list[Column]:
    """Return the expressions that roll up pre-aggregated row counts and sales totals."""
    return [F.sum("row_count").alias("row_count"), *sum_amounts(*TOTALS)]
