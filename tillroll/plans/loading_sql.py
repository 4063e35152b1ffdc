"""DuckDB SQL equivalents of the queries in ``loading``."""

from tillroll.feeds import ALL_FEEDS, CALENDAR, TRANSACTIONS
from tillroll.plans.common_sql import (
    CUTOFF,
    LATEST_LINES,
    LINES,
    RUN_TIME,
    cleaned,
    fits_limits,
    has_key,
    key_text,
    sum_money_or_zero,
    records,
    rollup,
    staged,
    union_all,
)

BULK_LOAD = union_all(f"""SELECT '{feed.name}' AS feed, count(*) AS rows_offered,
            count(*) FILTER (NOT ({fits_limits(feed)})) AS rows_rejected,
            count(*) FILTER ({fits_limits(feed)}) AS rows_loaded,
            count(DISTINCT {key_text(feed)}) FILTER ({fits_limits(feed)}) AS distinct_keys
        FROM {cleaned(feed)}""" for feed in ALL_FEEDS)

_KEY_ERRORS = [
    f"""SELECT file_path, line_no, '{column}' AS column_name, '{feed.name}' AS feed, landed_at,
            if(nullif(cells[{position}], '') IS NULL, 'missing_key', 'invalid_key') AS reason,
            nullif(cells[{position}], '') AS cell_value, line_text
        FROM {records(feed)} WHERE {column} IS NULL"""
    for feed in ALL_FEEDS
    for position, column in enumerate(feed.columns, 1)
    if column in feed.key
]
_LENGTH_ERRORS = [
    f"""SELECT file_path, line_no, '{column}', '{feed.name}', landed_at, 'too_long', {column}, line_text
        FROM {records(feed)} WHERE {has_key(feed)} AND length({column}) > {max_length}"""
    for feed in ALL_FEEDS
    for column, max_length in feed.text_limits.items()
]

STAGING_ERROR_LOG = union_all(_KEY_ERRORS + _LENGTH_ERRORS)

BACK_OUT_DELIVERY = f"""
    WITH withdrawn AS (
        SELECT file_path FROM {LINES} GROUP BY file_path HAVING strftime(min(landed_at), '%Y-%m') = '2024-12'),
    sales AS (SELECT *, file_path IN (FROM withdrawn) AS is_withdrawn FROM {staged(TRANSACTIONS)}),
    days AS {staged(CALENDAR)},
    restated AS (SELECT fsclwk_id FROM sales JOIN days USING (fscldt_id) WHERE is_withdrawn)
    SELECT *, if(fsclwk_id IN (FROM restated), TIMESTAMP '2025-02-10 04:00:00', {RUN_TIME}) AS last_updated
    FROM ({rollup("(FROM sales WHERE NOT is_withdrawn)", "days")})"""

RAW_FILES_TO_WEEKLY_SALES = rollup(staged(TRANSACTIONS), staged(CALENDAR))

LOAD_NEW_FILES_ONCE = f"""
    WITH files AS (
        SELECT file_path, CASE WHEN min(landed_at) < TIMESTAMP '2024-07-01' THEN 1 ELSE 2 END AS loaded_in_run
        FROM {LINES} WHERE file_name = '{TRANSACTIONS.file_name}' GROUP BY file_path)
    SELECT file_path, loaded_in_run,
        count(*) FILTER (length(type) <= 50) AS rows_loaded,
        count(*) FILTER (length(type) > 50) AS rows_rejected,
        {sum_money_or_zero("CASE WHEN length(type) <= 50 THEN sales_dollars END")} AS total_sales_dollars
    FROM files LEFT JOIN {cleaned(TRANSACTIONS)} USING (file_path)
    GROUP BY file_path, loaded_in_run"""

UPSERT_TRANSACTIONS = f"""
    SELECT * EXCLUDE (first_delivered_at),
        CASE WHEN delivered_at < {CUTOFF} THEN 'kept'
             WHEN first_delivered_at >= {CUTOFF} THEN 'inserted' ELSE 'updated' END AS action
    FROM {LATEST_LINES}"""

UPSERT_AVERAGE_COSTS = f"""
    SELECT fscldt_id, sku_id,
        last(average_unit_standardcost ORDER BY delivered_at, average_unit_standardcost)
            FILTER (average_unit_standardcost IS NOT NULL) AS average_unit_standardcost,
        last(average_unit_landedcost ORDER BY delivered_at, average_unit_landedcost)
            FILTER (average_unit_landedcost IS NOT NULL) AS average_unit_landedcost,
        max(delivered_at) AS last_delivered_at,
        CASE WHEN max(delivered_at) < {CUTOFF} THEN 'kept'
             WHEN min(delivered_at) >= {CUTOFF} THEN 'inserted' ELSE 'updated' END AS action
    FROM fact_averagecosts WHERE fscldt_id IS NOT NULL AND sku_id IS NOT NULL
    GROUP BY fscldt_id, sku_id"""
