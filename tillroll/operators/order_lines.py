"""Match sold order lines with the returns that reference them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.feeds import TRANSACTIONS
from tillroll.functions.predicates import all_not_null
from tillroll.sources.clustered import slot_sql

LINE_KEY = TRANSACTIONS.key
ORIGINAL_LINE_KEY = ("original_order_id", "original_line_id")
RETURN_LINE_KEY = ("return_order_id", "return_line_id")

# Order ids increase over time, so a delivery touches few id ranges. A good range size is about one day of orders.
ORDERS_PER_RANGE = 100_000


def order_range(orders_per_range: int) -> str:
    """Return the SQL expression that derives an order line's partition from its ``order_id``."""
    return slot_sql(f"order_id DIV {int(orders_per_range)}")


def key_by_sold_line(transactions: DataFrame) -> DataFrame:
    """Key sales and returns by the ``order_id`` and ``line_id`` of the original sale.

    Sales have positive units and get ``sold_units``. Returns have negative units, get ``returned_units``, and
    keep their own ids in ``return_order_id`` and ``return_line_id``. Rows with an incomplete sale key are dropped.
    """
    is_sale = F.col("sales_units") > 0
    is_return = F.col("sales_units") < 0
    sold_ids = {
        key: F.when(is_sale, F.col(key)).otherwise(F.col(orig))
        for key, orig in zip(LINE_KEY, ORIGINAL_LINE_KEY)
    }
    return_ids = {
        return_key: F.when(is_return, F.col(key))
        for key, return_key in zip(LINE_KEY, RETURN_LINE_KEY)
    }
    units = F.abs("sales_units")
    return transactions.filter(
        (is_sale & all_not_null(LINE_KEY))
        | (is_return & all_not_null(ORIGINAL_LINE_KEY))
    ).withColumns(
        {
            **sold_ids,
            **return_ids,
            "sold_units": F.when(is_sale, units),
            "returned_units": F.when(is_return, units),
        }
    )


def when_sale(value: Column) -> Column:
    """Return ``value`` for the sale rows of :func:`key_by_sold_line` and null for the return rows."""
    return F.when(F.isnotnull("sold_units"), value)


def sold_lines(transactions: DataFrame, *measures: Column) -> DataFrame:
    """Aggregate ``measures`` over :func:`key_by_sold_line`, returning one row per order line that has a sale.

    A single scan and aggregation avoids joining sales to returns, and heavily skewed line keys are
    partially aggregated before the shuffle.
    """
    lines = (
        key_by_sold_line(transactions)
        .groupBy(*LINE_KEY)
        .agg(F.count("sold_units").alias("sale_rows"), *measures)
    )
    return lines.filter("sale_rows > 0").drop("sale_rows")
