"""DuckDB reference SQL for the queries in ``weekly``."""

from tillroll.plans.common_sql import (
    CUTOFF,
    DAYS,
    LATEST_LINES,
    RUN_TIME,
    TOTALS,
    WEEKLY_GROUP,
    sum_money,
    rollup,
)

_TRANSACTIONS_WITH_WEEKS = "(FROM fact_transactions JOIN hier_clnd USING (fscldt_id) WHERE fsclwk_id IS NOT NULL)"
_HAS_GROUP_KEYS = "pos_site_id IS NOT NULL AND sku_id IS NOT NULL AND price_substate_id IS NOT NULL AND type IS NOT NULL"

AFFECTED_WEEKS = f"SELECT DISTINCT fsclwk_id FROM {_TRANSACTIONS_WITH_WEEKS}"

EXPIRED_WEEKS = (
    f"SELECT * FROM weekly_sales_prior WHERE fsclwk_id IN ({AFFECTED_WEEKS})"
)

RETAINED_WEEKS = (
    f"SELECT * FROM weekly_sales_prior WHERE fsclwk_id NOT IN ({AFFECTED_WEEKS})"
)

SALES_WITH_CALENDAR = f"""
    SELECT order_id, line_id, fscldt_id, {WEEKLY_GROUP}, sales_units, sales_dollars, discount_dollars
    FROM {_TRANSACTIONS_WITH_WEEKS} WHERE {_HAS_GROUP_KEYS}"""

WEEKLY_SALES_INITIAL = f"SELECT *, {RUN_TIME} AS last_updated FROM ({rollup()})"

WEEKLY_SALES_REFRESH = f"{RETAINED_WEEKS} UNION ALL {WEEKLY_SALES_INITIAL}"

WEEKLY_SALES_DELTA_REFRESH = f"""
    SELECT *, CASE WHEN fsclwk_id IN ({AFFECTED_WEEKS} WHERE delivered_at >= {CUTOFF}) THEN {RUN_TIME}
                   ELSE {CUTOFF} END AS last_updated
    FROM ({rollup()})"""

WEEKLY_SALES_MERGE_DELTA = f"""
    SELECT {WEEKLY_GROUP}, {TOTALS},
        CASE WHEN max(delivered_at) < {CUTOFF} THEN 'kept'
             WHEN min(delivered_at) >= {CUTOFF} THEN 'inserted' ELSE 'updated' END AS action
    FROM {_TRANSACTIONS_WITH_WEEKS} WHERE {_HAS_GROUP_KEYS} GROUP BY {WEEKLY_GROUP}"""

WEEKLY_SALES_AFTER_CORRECTIONS = rollup(LATEST_LINES)

WEEKLY_SALES_CALENDAR_REPAIR = f"""
    WITH dropped_listings AS (
        SELECT fscldt_id, fsclwk_id FROM hier_clnd EXCEPT ALL SELECT fscldt_id, fsclwk_id FROM {DAYS}),
    rebuilt AS (SELECT fsclwk_id FROM dropped_listings SEMI JOIN fact_transactions USING (fscldt_id))
    SELECT *, CASE WHEN fsclwk_id IN (FROM rebuilt) THEN {RUN_TIME} ELSE {CUTOFF} END AS last_updated
    FROM ({rollup(calendar=DAYS)})"""

WEEKLY_SALES_CALENDAR_CORRECTIONS = f"""
    WITH delivered AS (SELECT fscldt_id, fsclwk_id FROM hier_clnd),
    latest AS (FROM hier_clnd_corrections QUALIFY delivered_at = max(delivered_at) OVER (PARTITION BY fscldt_id)),
    corrected AS (FROM delivered ANTI JOIN latest USING (fscldt_id) UNION ALL SELECT fscldt_id, fsclwk_id FROM latest),
    changes AS ((FROM delivered EXCEPT ALL FROM corrected) UNION ALL (FROM corrected EXCEPT ALL FROM delivered)),
    rebuilt AS (SELECT fsclwk_id FROM changes SEMI JOIN fact_transactions USING (fscldt_id))
    SELECT *, CASE WHEN fsclwk_id IN (FROM rebuilt) THEN {RUN_TIME} ELSE {CUTOFF} END AS last_updated
    FROM ({rollup(calendar="corrected")})"""

WEEKLY_SALES_SCHEDULED_RUNS = f"""
    SELECT run_year, fsclwk_id, count(DISTINCT ({WEEKLY_GROUP})) AS row_count, {TOTALS}
    FROM (SELECT DISTINCT year(delivered_at)::INT AS run_year FROM fact_transactions)
    JOIN {_TRANSACTIONS_WITH_WEEKS} ON year(delivered_at) <= run_year
    WHERE {_HAS_GROUP_KEYS} GROUP BY run_year, fsclwk_id"""

REFRESH_WEEK_PLAN = f"""
    WITH stored_weeks AS (SELECT fsclwk_id, count(*) AS stored_count FROM weekly_sales_prior GROUP BY fsclwk_id),
    incoming AS (
        SELECT fsclwk_id, count(*) AS fact_count, count(DISTINCT ({WEEKLY_GROUP})) FILTER ({_HAS_GROUP_KEYS}) AS new_count
        FROM {_TRANSACTIONS_WITH_WEEKS} GROUP BY fsclwk_id)
    SELECT fsclwk_id, coalesce(stored_count, 0) AS stored_rows, coalesce(fact_count, 0) AS fact_rows,
        coalesce(new_count, 0) AS new_rows,
        CASE WHEN fact_rows = 0 THEN 'retained' WHEN stored_rows = 0 AND new_rows = 0 THEN 'skipped'
             WHEN new_rows = 0 THEN 'emptied' WHEN stored_rows = 0 THEN 'added' ELSE 'replaced' END AS action
    FROM stored_weeks FULL JOIN incoming USING (fsclwk_id)"""

WEEKLY_SALES_REFRESH_DIFF = f"""
    WITH old_side AS (
        SELECT {WEEKLY_GROUP}, {sum_money("total_sales_units")} AS old_sales_units,
            {sum_money("total_sales_dollars")} AS old_sales_dollars,
            {sum_money("total_discount_dollars")} AS old_discount_dollars
        FROM ({EXPIRED_WEEKS}) GROUP BY ALL),
    new_side AS ({rollup()})
    SELECT {WEEKLY_GROUP},
        CASE WHEN old_side.sku_id IS NULL THEN 'added' WHEN new_side.sku_id IS NULL THEN 'removed'
             ELSE 'changed' END AS change_kind,
        old_sales_units, old_sales_dollars, old_discount_dollars, total_sales_units AS new_sales_units,
        total_sales_dollars AS new_sales_dollars, total_discount_dollars AS new_discount_dollars
    FROM old_side FULL JOIN new_side USING ({WEEKLY_GROUP})
    WHERE old_side.sku_id IS NULL OR new_side.sku_id IS NULL
        OR old_sales_units IS DISTINCT FROM total_sales_units
        OR old_sales_dollars IS DISTINCT FROM total_sales_dollars
        OR old_discount_dollars IS DISTINCT FROM total_discount_dollars"""
