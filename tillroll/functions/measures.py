"""Exact sums and safe division for amounts with two decimal places.

Amounts are scaled by 100 and summed as 64-bit integers, which cover the range of the result type. A decimal
sum needs more than 18 digits of precision, which Spark stores as byte arrays in both the aggregation hash
table and the shuffle, and takes about 50% longer.
"""

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

AMOUNTS = ("sales_units", "sales_dollars", "discount_dollars")
TOTALS = tuple(f"total_{amount_col}" for amount_col in AMOUNTS)
TOTAL_TYPE = "decimal(18,2)"


def total(amount_col: str, times: str | None = None) -> Column:
    """Return the exact sum of ``amount_col``, or null if all values are null. ``times`` names a row weight column."""
    return F.expr(
        f"CAST(sum(CAST({amount_col} * 100 AS bigint) * {times or 1}) * 0.01 AS {TOTAL_TYPE})"
    )


def total_or_zero(amount_col: str, times: str | None = None) -> Column:
    """Like :func:`total`, but treat null amounts as 0."""
    return F.zeroifnull(total(amount_col, times))


def sum_amounts(*amount_cols: str) -> list[Column]:
    """Sum each amount column and keep its name, for rolling up existing totals."""
    return [total(amount_col).alias(amount_col) for amount_col in amount_cols]


def sales_totals(times: str | None = None) -> list[Column]:
    """Sum transaction units, dollars and discounts, aliased to the names in :data:`TOTALS`."""
    return [
        total(amount_col, times).alias(total_col)
        for amount_col, total_col in zip(AMOUNTS, TOTALS)
    ]


def total_over(amount_col: str, window: WindowSpec) -> Column:
    """Return the exact sum of ``amount_col`` over ``window``."""
    return F.sum(amount_col).over(window).cast(TOTAL_TYPE)


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator`` as a double, or null if the denominator is 0."""
    numerator = F.col(numerator) if isinstance(numerator, str) else numerator
    return F.try_divide(numerator.cast("double"), denominator)
