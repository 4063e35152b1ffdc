"""DuckDB reference SQL for the ``ingest`` queries."""

from tillroll.feeds import ALL_FEEDS, COSTS, HIERARCHIES, PRODUCTS, TRANSACTIONS, Feed
from tillroll.plans.common_sql import (
    HAS_LINE_KEY,
    LINES,
    FILL_EXCLUDED_COLUMNS,
    cleaned,
    filled_columns,
    has_key,
    normalize_header,
    key_text,
    records,
    union_all,
    cast_if_valid,
)


def _ingest_counts_sql(feed: Feed) -> str:
    null_count_expr = " + ".join(
        f"({name} IS NULL)::INT"
        for name in feed.columns
        if name not in FILL_EXCLUDED_COLUMNS
    )
    return f"""
        SELECT '{feed.name}' AS feed, count(*) AS records_read,
            count(*) FILTER (NOT ({has_key(feed)})) AS rows_dropped,
            count(*) FILTER ({has_key(feed)}) AS rows_written,
            coalesce(sum({null_count_expr}) FILTER ({has_key(feed)}), 0)::BIGINT AS cells_filled
        FROM {records(feed)}"""


def _cells(feed: Feed) -> str:
    values = ", ".join(f"{name}::VARCHAR" for name in feed.columns)
    return f"""
        SELECT '{feed.name}' AS feed, {key_text(feed)} AS row_key,
            unnest({feed.columns}) AS column_name, unnest([{values}]) AS cell_value
        FROM {cleaned(feed)}"""


_TILL_TIME = cast_if_valid("dt", "timestamp_ntz")
_PARSED_TRANSACTIONS = f"(SELECT * EXCLUDE (delivered_at) REPLACE ({_TILL_TIME} AS dt) FROM fact_transactions WHERE {HAS_LINE_KEY})"
_REORDERED_LINES = f"""(
    SELECT * REPLACE ([
        CASE WHEN list_contains(header, declared[place]) THEN cells[list_position(header, declared[place])]
             WHEN list_contains(declared, header[place]) THEN NULL ELSE cells[place] END
        FOR place IN generate_series(1, len(declared))] AS cells)
    FROM (SELECT *, {TRANSACTIONS.columns} AS declared FROM {LINES})
    LEFT JOIN (SELECT file_path, [{normalize_header("cell")} FOR cell IN cells] AS header FROM {LINES} WHERE line_no = 1)
    USING (file_path))"""

INGEST_ALL = union_all(map(_ingest_counts_sql, ALL_FEEDS))

INGEST_TRANSACTIONS = (
    f"SELECT * EXCLUDE (file_path, line_no) FROM {cleaned(TRANSACTIONS)}"
)

INGEST_AVERAGE_COSTS = f"SELECT * EXCLUDE (file_path, line_no) FROM {cleaned(COSTS)}"

INGEST_HIERARCHIES = union_all(map(_cells, HIERARCHIES))

INGEST_BY_HEADER = f"SELECT * FROM {cleaned(TRANSACTIONS, _REORDERED_LINES)}"

SCAN_DELIMITED = (
    f"SELECT {', '.join(TRANSACTIONS.columns)} FROM {records(TRANSACTIONS)}"
)

EXPORT_CSV_ROUNDTRIP = f"""
    SELECT * REPLACE ({", ".join(f"nullif({field.name}, '') AS {field.name}" for field in PRODUCTS.limited_fields)})
    FROM hier_prod"""

PARSE_ISO_TIMESTAMP = f"SELECT order_id, line_id, dt AS dt_text, {_TILL_TIME} AS dt FROM fact_transactions"

DROP_MISSING_KEYS = f"SELECT * FROM fact_transactions WHERE {HAS_LINE_KEY}"

FILL_BY_TYPE = f"SELECT {filled_columns(TRANSACTIONS)} FROM {_PARSED_TRANSACTIONS}"

FILL_STRINGS_ONLY = (
    f"SELECT * REPLACE (coalesce(type, 'UNKNOWN') AS type) FROM {_PARSED_TRANSACTIONS}"
)
