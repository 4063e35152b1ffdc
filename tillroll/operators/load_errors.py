"""Load errors for cleaned records that cannot be staged, with lineage back to the source line."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.feeds import Feed
from tillroll.functions.predicates import all_not_null
from tillroll.operators.cleaning import FillPolicy, fill_missing, cast_to_declared_types
from tillroll.operators.constraints import has_overlong_text, row_key
from tillroll.sources.landing import with_cells

TOO_LONG = "too_long"
ERROR_COLUMNS = {
    "file_path": "string",
    "line_no": "bigint",
    "landed_at": "timestamp_ntz",
    "row_key": "string",
    "error_no": "int",
    "column_name": "string",
    "reason": "string",
    "max_length": "int",
    "cell_value": "string",
    "line_text": "string",
    "rejected_row": "string",
}


def cannot_be_staged(feed: Feed) -> Column:
    return ~all_not_null(feed.key) | has_overlong_text(feed)


def clean_with_lineage(
    records: DataFrame, feed: Feed, policy: FillPolicy = FillPolicy.TYPED
) -> DataFrame:
    """Clean ``records`` without dropping any. Only rejected rows keep their ``line_text``, for the error log."""
    filled = fill_missing(cast_to_declared_types(records, feed), feed, policy)
    return filled.withColumn(
        "line_text", F.when(cannot_be_staged(feed), F.col("line_text"))
    )


def load_errors(rejected: DataFrame, feed: Feed) -> DataFrame:
    """Return one row of ``ERROR_COLUMNS`` per error. ``error_no`` starts at 1 for each rejected row.

    A row with an incomplete key gets one error per null key column: ``missing_key`` if the cell was absent or empty,
    otherwise ``invalid_key``. Any other row gets one ``too_long`` error per cell that exceeds its maximum length.
    """
    has_key = " AND ".join(f"{name} IS NOT NULL" for name in feed.key)
    key_cells = {
        name: f"nullif(get(cells, {feed.columns.index(name)}), '')" for name in feed.key
    }
    error_exprs = [
        _error_struct_sql(
            f"{name} IS NULL",
            name,
            f"if({cell} IS NULL, 'missing_key', 'invalid_key')",
            "NULL",
            cell,
        )
        for name, cell in key_cells.items()
    ] + [
        _error_struct_sql(
            f"{has_key} AND length({name}) > {max_length}",
            name,
            f"'{TOO_LONG}'",
            max_length,
            name,
        )
        for name, max_length in feed.text_limits.items()
    ]
    return (
        with_cells(rejected)
        .selectExpr(
            "*",
            f"posexplode(array_compact(array({', '.join(error_exprs)}))) AS (place, error)",
        )
        .select("*", "error.*", row_key(feed))
        .selectExpr(
            "*",
            "place + 1 AS error_no",
            f"to_json(struct({', '.join(feed.columns)})) AS rejected_row",
        )
        .selectExpr(*ERROR_COLUMNS)
    )


def _error_struct_sql(
    condition: str, column: str, reason: str, max_length: int | str, cell: str
) -> str:
    fields = f"'column_name', '{column}', 'reason', {reason}, 'max_length', int({max_length}), 'cell_value', {cell}"
    return f"if({condition}, named_struct({fields}), NULL)"
