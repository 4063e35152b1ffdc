"""DuckDB reference SQL for the ``file_audits`` queries."""

from tillroll.feeds import ALL_FEEDS
from tillroll.plans.common_sql import (
    LINES,
    LINES_WITH_LATER,
    has_key,
    normalize_header,
    records,
    union_all,
    cast_if_valid,
)

_FEEDS = union_all(
    f"""SELECT '{feed.file_name}' AS file_name, '{feed.name}' AS feed, {feed.columns} AS declared,
            {[field.type for field in feed.fields]} AS data_types"""
    for feed in ALL_FEEDS
)
_FEED_LINES = f"{LINES} JOIN ({_FEEDS}) USING (file_name)"
_IS_INVALID = " ".join(
    f"WHEN '{data_type}' THEN {cast_if_valid('cell_value', data_type)} IS NULL"
    for data_type in sorted({field.type for feed in ALL_FEEDS for field in feed.fields})
)
_NARROWEST_TYPE = " ".join(
    f"WHEN count({cast_if_valid('cell', data_type)}) = count(cell) THEN '{data_type.removesuffix('_ntz')}'"
    for data_type in ("bigint", "double", "boolean", "date", "timestamp_ntz")
)

INFER_SCHEMA = f"""
    WITH placed AS (
        SELECT file_path, line_no, is_record, generate_subscripts(cells, 1)::INT AS ordinal, unnest(cells) AS cell
        FROM {LINES})
    SELECT file_path, ordinal, column_name,
        CASE WHEN count(cell) = 0 THEN 'string' {_NARROWEST_TYPE} ELSE 'string' END AS inferred_type,
        count(cell) AS filled_cells
    FROM (SELECT file_path, ordinal, cell AS column_name FROM placed WHERE line_no = 1)
    LEFT JOIN (FROM placed WHERE is_record AND cell <> '') USING (file_path, ordinal)
    GROUP BY file_path, ordinal, column_name"""

_DISTINCT_VALUES = " ".join(
    f"WHEN '{data_type.removesuffix('_ntz')}' THEN count(DISTINCT {cast_if_valid('cell', data_type)})"
    for data_type in ("bigint", "double", "boolean", "date", "timestamp_ntz", "string")
)

QUERY_CRAWLED_TABLES = f"""
    WITH lines AS (FROM {LINES_WITH_LATER} JOIN ({_FEEDS}) USING (file_name)),
    places AS (
        SELECT feed, file_path, {normalize_header("header")} AS column_name, min(place) AS place
        FROM (SELECT *, unnest(cells) AS header, generate_subscripts(cells, 1) AS place FROM lines WHERE line_no = 1)
        WHERE column_name <> '' GROUP BY ALL),
    placed AS (
        SELECT feed, column_name, nullif(cells[place], '') AS cell
        FROM lines JOIN (SELECT DISTINCT feed, column_name FROM places) USING (feed)
        LEFT JOIN places USING (feed, file_path, column_name) WHERE is_record)
    SELECT feed, column_name,
        CASE WHEN count(cell) = 0 THEN 'string' {_NARROWEST_TYPE} ELSE 'string' END AS column_type,
        count(*) AS row_count, count(cell) AS filled_rows, CASE column_type {_DISTINCT_VALUES} END AS distinct_values
    FROM placed GROUP BY feed, column_name"""

RAGGED_ROWS = f"""
    SELECT file_path, line_no, feed, CASE WHEN len(cells) > len(declared) THEN 'long' ELSE 'short' END AS problem,
        len(cells)::INT AS cells_found, len(declared)::INT AS cells_declared, line_text
    FROM {_FEED_LINES} WHERE is_record AND len(cells) <> len(declared)"""

UNCASTABLE_CELLS = rf"""
    SELECT file_path, line_no, column_name, feed, cell_value,
        CASE WHEN data_type LIKE '%int' AND regexp_full_match(cell_value, '[+-]?\d+') THEN 'range'
             WHEN data_type LIKE 'decimal%' AND regexp_full_match(cell_value, '[+-]?\d+(\.\d+)?') THEN 'range'
             ELSE 'format' END AS problem
    FROM (
        SELECT file_path, line_no, feed, unnest(declared) AS column_name, unnest(data_types) AS data_type,
            unnest(cells) AS cell_value
        FROM {_FEED_LINES} WHERE is_record)
    WHERE cell_value <> '' AND CASE data_type {_IS_INVALID} END"""

HEADER_DRIFT = f"""
    WITH positions AS (
        SELECT file_path, declared, unnest(range(greatest(len(declared), len(cells)))) + 1 AS place,
            unnest(declared) AS declared_name, unnest(cells) AS found_name
        FROM {_FEED_LINES} WHERE line_no = 1),
    compared AS (SELECT *, {normalize_header("found_name")} AS plain FROM positions)
    SELECT file_path, place::INT AS ordinal, declared_name, found_name,
        CASE WHEN found_name IS NULL THEN 'missing' WHEN list_contains(declared, plain) THEN 'moved'
             WHEN declared_name IS NULL THEN 'extra' ELSE 'renamed' END AS problem,
        record_count
    FROM compared
    JOIN (SELECT file_path, count(*) FILTER (is_record) AS record_count FROM {LINES} GROUP BY ALL) USING (file_path)
    WHERE plain IS DISTINCT FROM declared_name"""

_TEXT_CELLS = union_all(
    f"""SELECT landed_at, file_path, line_no, '{feed.name}' AS feed,
            unnest({[field.name for field in feed.limited_fields]}) AS column_name,
            unnest({[field.max_length for field in feed.limited_fields]}) AS max_length,
            unnest([{", ".join(field.name for field in feed.limited_fields)}]) AS cell_value
        FROM {records(feed)} WHERE {has_key(feed)}"""
    for feed in ALL_FEEDS
    if feed.limited_fields
)

LOAD_ERRORS_TOP5 = f"""
    SELECT row_number() OVER (ORDER BY landed_at DESC, file_path, line_no DESC, column_name)::INT AS error_rank, *
    FROM ({_TEXT_CELLS}) WHERE length(cell_value) > max_length QUALIFY error_rank <= 5"""

DELIVERY_OVERLAP = f"""
    SELECT file_path, feed, count(*) FILTER (is_record) AS record_count,
        count(*) FILTER (is_record AND copy_no = 1) AS new_records,
        count(*) FILTER (is_record AND copy_no > 1) AS resent_records
    FROM (
        SELECT *, row_number() OVER (PARTITION BY is_record, feed, line_text ORDER BY landed_at, file_path) AS copy_no
        FROM {LINES_WITH_LATER} JOIN ({_FEEDS}) USING (file_name))
    GROUP BY file_path, feed"""
