"""DuckDB SQL for the expected results of the streaming queries after all input is processed."""

from tillroll.feeds import TRANSACTIONS
from tillroll.plans.common_sql import (
    HAS_LINE_KEY,
    sum_money,
    rollup,
    staged,
    cast_if_valid,
)

STREAM_INGEST_TRANSACTIONS = f"SELECT * FROM {staged(TRANSACTIONS)}"

STREAM_DROP_RESENT_ROWS = f"SELECT DISTINCT * EXCLUDE (delivered_at) FROM fact_transactions WHERE {HAS_LINE_KEY}"

STREAM_WEEKLY_SALES = rollup()

STREAM_HOURLY_SITE_SALES = f"""
    SELECT pos_site_id, date_trunc('hour', till_time) AS hour_start, count(*) AS row_count,
        {sum_money("sales_units")} AS total_sales_units, {sum_money("sales_dollars")} AS total_sales_dollars
    FROM (SELECT *, {cast_if_valid("dt", "timestamp_ntz")} AS till_time FROM fact_transactions)
    WHERE pos_site_id IS NOT NULL AND till_time IS NOT NULL GROUP BY ALL"""

STREAM_OVER_RETURNED_LINES = f"""
    WITH keyed AS (FROM fact_transactions WHERE {HAS_LINE_KEY}),
    sold AS (SELECT order_id, line_id, max(sales_units) AS units FROM keyed WHERE sales_units > 0 GROUP BY ALL),
    returned AS (
        SELECT original_order_id, original_line_id, max(-sales_units) AS units_back FROM keyed
        WHERE sales_units < 0 AND original_order_id IS NOT NULL AND original_line_id IS NOT NULL
        GROUP BY original_order_id, original_line_id, order_id, line_id)
    SELECT original_order_id AS order_id, original_line_id AS line_id,
        coalesce(units, 0)::DECIMAL(10,2) AS sold_units, {sum_money("units_back")} AS returned_units,
        count(*) AS return_lines
    FROM returned LEFT JOIN sold ON sold.order_id = original_order_id AND sold.line_id = original_line_id
    GROUP BY original_order_id, original_line_id, units HAVING sum(units_back) > coalesce(units, 0)"""
