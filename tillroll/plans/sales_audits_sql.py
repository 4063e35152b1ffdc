"""DuckDB reference SQL for the queries in ``sales_audits``."""

from tillroll.feeds import CALENDAR
from tillroll.plans.common_sql import (
    DAYS,
    JOIN_DAY,
    filled_columns,
    sum_money,
    sum_money_or_zero,
    rollup,
    union_all,
    cast_if_valid,
)
from tillroll.plans.ingest_sql import FILL_BY_TYPE, FILL_STRINGS_ONLY

CALENDAR_ORPHANS = """
    SELECT order_id, line_id, fscldt_id, dt, sales_dollars, delivered_at,
        CASE WHEN fscldt_id IS NULL THEN 'null_day'
             WHEN EXISTS (FROM hier_clnd c WHERE c.fscldt_id = t.fscldt_id) THEN 'no_week'
             ELSE 'unknown_day' END AS problem
    FROM fact_transactions t
    WHERE NOT EXISTS (FROM hier_clnd c WHERE c.fscldt_id = t.fscldt_id AND fsclwk_id IS NOT NULL)"""

ROLLUP_RECONCILIATION = f"""
    WITH matched AS (
        SELECT *, (SELECT count(fsclwk_id) FROM hier_clnd c WHERE c.fscldt_id = t.fscldt_id) AS matches
        FROM fact_transactions t),
    judged AS (
        SELECT *, date_trunc('month', delivered_at)::DATE AS delivery_month,
            CASE WHEN matches = 0 THEN 'no_week'
                 WHEN pos_site_id IS NULL OR sku_id IS NULL OR price_substate_id IS NULL OR type IS NULL
                     THEN 'null_group'
                 WHEN matches = 1 THEN 'counted_once' ELSE 'counted_repeatedly' END AS outcome
        FROM matched)
    SELECT delivery_month, outcome, count(*) AS row_count, {sum_money_or_zero("sales_dollars")} AS staged_dollars,
        {sum_money_or_zero("CASE WHEN outcome LIKE 'counted%' THEN sales_dollars * matches END")} AS weekly_dollars
    FROM judged GROUP BY delivery_month, outcome"""

_POLICY_ROLLUPS = {
    "none": rollup(),
    "strings_only": rollup(f"({FILL_STRINGS_ONLY})"),
    "typed": rollup(
        f"({FILL_BY_TYPE})",
        f"(SELECT {filled_columns(CALENDAR)} FROM hier_clnd WHERE fscldt_id IS NOT NULL)",
    ),
}

FILL_POLICY_IMPACT = union_all(
    f"""SELECT '{policy}' AS policy, fsclwk_id, count(*) AS group_count,
            count(*) FILTER (pos_site_id = 0 OR sku_id = 0 OR price_substate_id = 0) AS zero_id_groups,
            {sum_money("total_sales_dollars")} AS total_sales_dollars
        FROM ({rollup_sql}) GROUP BY fsclwk_id"""
    for policy, rollup_sql in _POLICY_ROLLUPS.items()
)

LATE_ARRIVALS = f"""
    WITH delays AS (
        SELECT fsclwk_id, week_end, sales_dollars, delivered_at::DATE - (week_end + 1) AS delay
        FROM fact_transactions {JOIN_DAY}
        JOIN (SELECT fsclwk_id, max(date) AS week_end FROM {DAYS} GROUP BY ALL) USING (fsclwk_id)
        WHERE week_end IS NOT NULL)
    SELECT fsclwk_id, week_end, count(*) AS row_count, {sum_money_or_zero("sales_dollars")} AS total_sales_dollars,
        count(*) FILTER (delay > 0) AS late_rows,
        {sum_money_or_zero("CASE WHEN delay > 0 THEN sales_dollars END")} AS late_dollars,
        coalesce(max(delay) FILTER (delay > 0), 0)::INT AS max_delay_days
    FROM delays GROUP BY fsclwk_id, week_end"""

TIMESTAMP_AUDIT = f"""
    WITH dated AS (
        SELECT *, ({cast_if_valid("dt", "timestamp_ntz")})::DATE AS till_date FROM fact_transactions {JOIN_DAY})
    SELECT pos_site_id,
        CASE WHEN dt IS NULL THEN 'missing' WHEN till_date IS NULL THEN 'invalid'
             WHEN date IS NULL THEN 'no_booked_date' WHEN till_date = date THEN 'same_day'
             WHEN till_date < date THEN 'earlier' ELSE 'later' END AS status,
        count(*) AS row_count, max(abs(till_date - date))::INT AS max_gap_days
    FROM dated GROUP BY ALL"""

SITE_FEED_GAPS = f"""
    WITH active AS (
        SELECT DISTINCT pos_site_id, date FROM fact_transactions {JOIN_DAY}
        WHERE pos_site_id IS NOT NULL AND date IS NOT NULL)
    SELECT pos_site_id, date + 1 AS gap_start, next_date - 1 AS gap_end, (next_date - date - 1)::INT AS gap_days
    FROM (SELECT *, lead(date) OVER (PARTITION BY pos_site_id ORDER BY date) AS next_date FROM active)
    WHERE next_date - date > 3"""

WEEKLY_SALES_OUTLIERS = f"""
    WITH site_weeks AS (
        SELECT pos_site_id, fsclwk_id, {sum_money_or_zero("sales_dollars")} AS total_sales_dollars
        FROM fact_transactions {JOIN_DAY} WHERE pos_site_id IS NOT NULL AND fsclwk_id IS NOT NULL GROUP BY ALL),
    levels AS (SELECT pos_site_id, median(total_sales_dollars::DECIMAL(30,4)) AS usual FROM site_weeks GROUP BY ALL),
    spreads AS (
        SELECT pos_site_id, usual, median(abs(total_sales_dollars - usual)) AS spread
        FROM site_weeks JOIN levels USING (pos_site_id) GROUP BY ALL)
    SELECT pos_site_id, fsclwk_id, total_sales_dollars, usual::DOUBLE AS median_dollars,
        spread::DOUBLE AS mad_dollars, (total_sales_dollars - usual)::DOUBLE / spread::DOUBLE AS score
    FROM site_weeks JOIN spreads USING (pos_site_id)
    WHERE spread > 0 AND abs(total_sales_dollars - usual) > 5 * spread"""
