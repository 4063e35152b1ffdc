"""Predicates and conditional expressions over multiple columns, values or cases."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_not_null(columns: Iterable[str]) -> Column:
    """Check whether all ``columns`` are non-null. Unlike ``dropna``, this is pushed down to a Parquet scan."""
    return F.expr(" AND ".join(f"{column} IS NOT NULL" for column in columns))


def null_count(columns: Iterable[str]) -> Column:
    """Count the null values across ``columns`` in each row."""
    return F.expr(" + ".join(f"int({column} IS NULL)" for column in columns) or "0")


def any_longer_than(max_lengths: Mapping[str, int]) -> Column:
    """Check whether any string column exceeds its maximum length, measured in code points."""
    return F.expr(
        " OR ".join(
            f"length({column}) > {int(limit)}" for column, limit in max_lengths.items()
        )
        or "false"
    )


def null_safe_isin(column: str, values: Iterable[int | None]) -> Column:
    """Check whether ``column`` is one of the integer ``values``. Unlike in ``isin``, ``None`` matches null."""
    return F.expr(null_safe_isin_sql(column, values))


def null_safe_isin_sql(column: str, values: Iterable[int | None]) -> str:
    """Return the :func:`null_safe_isin` predicate as a SQL string, for view definitions."""
    distinct_values = set(values)
    in_list = ", ".join(f"{int(value)}L" for value in sorted(distinct_values - {None}))
    condition = f"{column} IN ({in_list})" if in_list else "false"
    return (
        f"({condition} OR {column} IS NULL)"
        if None in distinct_values
        else f"({condition})"
    )


def first_match(cases: Iterable[tuple[Column, object]]) -> Column:
    """Build a CASE WHEN expression that returns the value of the first matching case, or null if none matches."""
    first_case, *remaining_cases = cases
    case_expr = F.when(*first_case)
    for condition, value in remaining_cases:
        case_expr = case_expr.when(condition, value)
    return case_expr
