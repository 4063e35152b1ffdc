"""Queries that link returns and exchanges to their original sales.

Sales and returns are distinguished by the sign of the units, because the ``type`` column is unreliable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.measures import ratio, total, total_or_zero, sum_amounts
from tillroll.functions.predicates import all_not_null
from tillroll.operators.graph import connected_components, find_roots
from tillroll.operators.joins import join_large_lookup, join_skewed
from tillroll.operators.lookups import StarSchema
from tillroll.operators.order_lines import (
    LINE_KEY,
    ORIGINAL_LINE_KEY,
    when_sale,
    sold_lines,
)
from tillroll.sources.tables import store


def returns_matched_to_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each return to the sale it references, compute the days between them, and flag unmatched returns.

    Sales delivered more than once are deduplicated using the earliest date and the minimum site ID.
    """
    star = StarSchema.at(spark, data_dir)
    transactions = star.look_up(star.transactions, "date")
    return_rows = transactions.filter("sales_units < 0").selectExpr(
        *LINE_KEY, *ORIGINAL_LINE_KEY, "sales_dollars", "date AS return_date"
    )
    returns = store(return_rows, "returns")
    sales = (
        transactions.filter("sales_units > 0")
        .groupBy(
            *(
                F.col(key_col).alias(ref_col)
                for key_col, ref_col in zip(LINE_KEY, ORIGINAL_LINE_KEY)
            )
        )
        .agg(
            F.min("date").alias("sale_date"), F.min("pos_site_id").alias("sale_site_id")
        )
        .withColumn("is_found", F.lit(True))
    )
    has_reference = all_not_null(ORIGINAL_LINE_KEY)
    status = (
        F.when(F.col("is_found"), "matched")
        .when(has_reference, "not_found")
        .otherwise("no_reference")
    )
    return join_large_lookup(returns, sales, ORIGINAL_LINE_KEY).select(
        *LINE_KEY,
        *ORIGINAL_LINE_KEY,
        "sales_dollars",
        "return_date",
        status.alias("status"),
        "sale_date",
        "sale_site_id",
        F.datediff("return_date", "sale_date").alias("days_to_return"),
    )


def return_rate_by_style(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each style's unit return rate, attributing returns to the season of the original sale.

    Returns that reference no sold line are ignored. Rows are not deduplicated, so a rate can exceed 1.
    """
    star = StarSchema.at(spark, data_dir)
    unit_totals = sum_amounts("sold_units", "returned_units")
    sku_and_day = [
        F.min(when_sale(F.col(column))).alias(column)
        for column in ("sku_id", "fscldt_id")
    ]
    lines = sold_lines(star.transactions, *sku_and_day, *unit_totals)
    sku_totals = (
        star.look_up(lines, "ssn_id")
        .groupBy("sku_id", "ssn_id")
        .agg(F.count("*").alias("sold_lines"), *unit_totals)
    )
    return (
        star.look_up(sku_totals, "styl_id", skewed=False)
        .groupBy("styl_id", "ssn_id")
        .agg(F.sum("sold_lines").alias("sold_lines"), *unit_totals)
        .fillna({"returned_units": 0})
        .withColumn("return_rate", ratio("returned_units", "sold_units"))
    )


def order_line_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each line that references another to its root line, or flag that its chain contains a cycle.

    If a line's rows reference several existing lines, the one with the smallest key is its parent.
    """
    transactions = StarSchema.at(spark, data_dir).transactions.filter(
        all_not_null(LINE_KEY)
    )
    line_keys = transactions.select(*LINE_KEY).distinct().toDF(*ORIGINAL_LINE_KEY)
    references = store(
        transactions.filter(all_not_null(ORIGINAL_LINE_KEY)).select(
            *LINE_KEY, *ORIGINAL_LINE_KEY
        ),
        "references",
    )
    referenced_line = F.struct(
        *(
            F.col(ref_col).alias(key_col)
            for key_col, ref_col in zip(LINE_KEY, ORIGINAL_LINE_KEY)
        )
    )
    edges = (
        join_large_lookup(references, line_keys, ORIGINAL_LINE_KEY, "left_semi")
        .groupBy(*LINE_KEY)
        .agg(F.min(referenced_line).alias("parent"))
        .select(F.struct(*LINE_KEY).alias("node"), "parent")
    )
    return find_roots(edges).selectExpr(
        "node.*",
        "root.order_id AS root_order_id",
        "root.line_id AS root_line_id",
        "int(depth) AS depth",
        "root IS NULL AS loops",
    )


def order_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group orders linked by returns and exchanges into families (connected components) and total their sales.

    Returns one row per order. A family's ID is its minimum order ID, and an unlinked order is its own family.
    """
    transactions = StarSchema.at(spark, data_dir).transactions.filter(
        "order_id IS NOT NULL"
    )
    orders = store(
        transactions.groupBy("order_id").agg(
            total_or_zero("sales_dollars").alias("dollars")
        ),
        "orders",
    )
    references = transactions.filter("original_order_id <> order_id").select(
        "order_id", "original_order_id"
    )
    existing_order_ids = orders.select(F.col("order_id").alias("neighbour"))
    edges = join_skewed(
        references.toDF("node", "neighbour"),
        existing_order_ids,
        ["neighbour"],
        "left_semi",
    )

    # Most orders are unlinked, so aggregate only the linked ones by family and join the totals back to all orders.
    non_root_orders = connected_components(edges).toDF("order_id", "family_id")
    root_orders = non_root_orders.withColumn("order_id", F.col("family_id")).distinct()
    linked_orders = orders.join(non_root_orders.union(root_orders), "order_id")
    members = store(linked_orders, "members")
    family_totals = members.groupBy("family_id").agg(
        F.count("*").alias("orders"), total("dollars").alias("all_dollars")
    )
    members_with_totals = join_skewed(
        members.drop("dollars"), family_totals, ["family_id"]
    )
    return orders.join(members_with_totals, "order_id", "left").select(
        "order_id",
        F.coalesce("family_id", "order_id").alias("family_id"),
        F.coalesce("orders", F.lit(1)).alias("family_orders"),
        F.coalesce("all_dollars", "dollars").alias("family_dollars"),
    )
