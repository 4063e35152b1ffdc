"""Approximate aggregations using fixed-size sketches, which merge map-side to avoid shuffling raw rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.predicates import null_safe_isin
from tillroll.operators.lookups import StarSchema
from tillroll.sources.tables import store

# 2^14 HyperLogLog buckets give a standard error of 0.8%.
SKETCH_BITS = 14
# The quantile rank error is at most 1 / 2,000 of a group's row count.
QUANTILE_ACCURACY = 2_000
KEY_COLUMNS = ("order_id", "sku_id", "pos_site_id", "fscldt_id")


def approx_distinct_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate each category's distinct orders by week, year and all time, from stored weekly sketches."""
    star = StarSchema.at(spark, data_dir)
    group_cols = ["cat_id", "fsclwk_id", "fsclyr_id"]
    sketches = (
        star.look_up(star.transactions.filter("order_id IS NOT NULL"), *group_cols)
        .groupBy(group_cols)
        .agg(
            F.count("*").alias("row_count"),
            F.hll_sketch_agg("order_id", SKETCH_BITS).alias("orders"),
        )
    )
    return distinct_orders_from_sketches(
        store(sketches, "weekly_order_sketches", output_dir)
    )


def distinct_orders_from_sketches(sketches: DataFrame) -> DataFrame:
    """Merge weekly sketches into longer periods. An order seen in several weeks counts once."""
    periods = {
        "week": F.col("fsclwk_id"),
        "year": F.col("fsclyr_id"),
        "all": F.lit(None).cast("bigint"),
    }
    approx_orders = F.hll_sketch_estimate(F.hll_union_agg("orders"))
    return (
        sketches.withColumns(periods)
        .unpivot(["cat_id", "row_count", "orders"], list(periods), "grain", "period_id")
        .groupBy("cat_id", "grain", "period_id")
        .agg(
            F.sum("row_count").alias("row_count"), approx_orders.alias("approx_orders")
        )
    )


def approx_line_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of sales line amounts per category and fiscal year."""
    star = StarSchema.at(spark, data_dir)
    group_cols = ["cat_id", "fsclyr_id"]
    percentiles = {"p50_dollars": 0.5, "p90_dollars": 0.9, "p99_dollars": 0.99}
    quantiles = F.percentile_approx(
        "sales_dollars", list(percentiles.values()), QUANTILE_ACCURACY
    )
    return (
        star.look_up(
            star.transactions.filter("sales_units > 0 AND sales_dollars IS NOT NULL"),
            *group_cols,
        )
        .groupBy(group_cols)
        .agg(
            F.count("*").alias("row_count"),
            *(quantiles[i].alias(name) for i, name in enumerate(percentiles)),
        )
    )


def approx_hot_keys(
    spark: SparkSession, data_dir: str, inverse_support: int = 100
) -> DataFrame:
    """Find the orders, SKUs, sites and days that account for at least ``1 / inverse_support`` of transactions.

    A frequent-items sketch returns at most ``inverse_support`` candidates per column, with no false negatives. A
    second scan counts only those candidates, so the long tail of infrequent values is never shuffled.
    """
    keys_df = StarSchema.at(spark, data_dir).transactions.select(*KEY_COLUMNS)
    total_rows = keys_df.count()
    candidates = dict(
        zip(
            KEY_COLUMNS,
            keys_df.freqItems(KEY_COLUMNS, 1 / (inverse_support + 0.5)).first(),
        )
    )
    return (
        keys_df.withColumns(
            {
                column: F.when(null_safe_isin(column, values), F.col(column))
                for column, values in candidates.items()
            }
        )
        .unpivot([], None, "column_name", "id_value")
        .filter("id_value IS NOT NULL")
        .groupBy("column_name", "id_value")
        .agg(F.count("*").alias("approx_rows"))
        .filter(F.col("approx_rows") * inverse_support >= total_rows)
        .withColumn("table_rows", F.lit(total_rows).cast("bigint"))
    )
