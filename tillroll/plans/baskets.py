"""Market basket analysis. A basket consists of an order's rows with positive units."""

from __future__ import annotations

from math import ceil

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.measures import ratio, total, total_or_zero
from tillroll.operators.cooccurrence import find_frequent_pairs
from tillroll.operators.lookups import StarSchema
from tillroll.operators.ranking import median_of, with_running_totals, with_range_slices
from tillroll.sources.tables import store

_IN_BASKET = "sales_units > 0 AND order_id IS NOT NULL"


def basket_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean size, mean value and exact median value of baskets by fiscal week and channel.

    Each basket is counted once, under its minimum day id and site id. The median uses a distributed running
    count, because Spark's exact percentile holds all of a group's values in one task.
    """
    star = StarSchema.at(spark, data_dir)
    group_by = ["fsclwk_id", "chnl_id"]
    baskets = (
        star.transactions.filter(_IN_BASKET)
        .groupBy("order_id")
        .agg(
            total_or_zero("sales_dollars").alias("dollars"),
            F.count_distinct("sku_id").alias("skus"),
            F.min("fscldt_id").alias("fscldt_id"),
            F.min("pos_site_id").alias("pos_site_id"),
        )
    )
    value_counts = (
        star.look_up(baskets, *group_by)
        .groupBy(*group_by, "dollars")
        .agg(F.count("*").alias("baskets"), F.sum("skus").alias("skus"))
    )
    basket_count = F.sum("baskets")
    return (
        with_running_totals(
            with_range_slices(value_counts, group_by, ["dollars"]),
            group_by,
            ["dollars"],
            weight="baskets",
        )
        .groupBy(group_by)
        .agg(
            basket_count.alias("basket_count"),
            ratio(F.sum("skus"), basket_count).alias("mean_skus"),
            ratio(total("dollars", times="baskets"), basket_count).alias(
                "mean_dollars"
            ),
            median_of("dollars", "weight").alias("median_dollars"),
        )
    )


def style_affinity_pairs(
    spark: SparkSession, data_dir: str, min_orders: int = 3
) -> DataFrame:
    """Find the style pairs that co-occur in at least ``min_orders`` baskets and compute their lift."""
    basket_styles = store(
        _basket_items(spark, data_dir, "styl_id").distinct(), "basket_styles"
    )
    basket_count = basket_styles.select("basket").distinct().count()
    style_counts = store(basket_styles.groupBy("item").count(), "style_orders")
    pairs = find_frequent_pairs(basket_styles, style_counts, min_orders).toDF(
        "styl_a", "styl_b", "pair_orders"
    )
    for side in "ab":
        pairs = pairs.join(
            style_counts.toDF(f"styl_{side}", f"orders_{side}"), f"styl_{side}", "left"
        )
    lift = ratio("pair_orders", "orders_a") * basket_count / F.col("orders_b")
    return pairs.select(
        "styl_a", "styl_b", "pair_orders", "orders_a", "orders_b", lift.alias("lift")
    )


def frequent_category_sets(
    spark: SparkSession, data_dir: str, one_in: int = 200
) -> DataFrame:
    """Find frequent category itemsets of any size, with a minimum support of ``1 / one_in``."""
    # Categories are deduplicated per basket, so the top of the product hierarchy bounds the array size.
    category_sets = (
        _basket_items(spark, data_dir, "cat_id")
        .groupBy("basket")
        .agg(F.collect_set("item").alias("items"))
    )
    baskets = store(category_sets.select("items"), "basket_categories")
    basket_count = max(baskets.count(), 1)
    # Subtract 0.5 from the minimum count to avoid floating-point errors at the support threshold.
    model = FPGrowth(
        itemsCol="items", minSupport=(ceil(basket_count / one_in) - 0.5) / basket_count
    ).fit(baskets)
    return model.freqItemsets.select(
        F.array_join(F.sort_array("items").cast("array<string>"), ",").alias("cat_ids"),
        F.size("items").alias("set_size"),
        F.col("freq").alias("order_count"),
        (F.col("freq") / basket_count).alias("support"),
    )


def _basket_items(spark: SparkSession, data_dir: str, attribute: str) -> DataFrame:
    """Return each sale's order id as ``basket`` and product ``attribute`` as ``item``, dropping null items."""
    star = StarSchema.at(spark, data_dir)
    sales = star.look_up(star.transactions.filter(_IN_BASKET), attribute)
    return (
        sales.select("order_id", attribute)
        .toDF("basket", "item")
        .filter("item IS NOT NULL")
    )
