"""DuckDB reference SQL for the ``costs`` queries."""

from tillroll.plans.common_sql import JOIN_DAY, JOIN_PRODUCT, sum_money_or_zero

_LATEST_COST = (
    "last(average_unit_landedcost ORDER BY delivered_at, average_unit_landedcost)"
)
_DAILY_COSTS = f"""(
    SELECT sku_id, date AS cost_date, {_LATEST_COST} AS unit_cost FROM fact_averagecosts {JOIN_DAY}
    WHERE sku_id IS NOT NULL AND date IS NOT NULL AND average_unit_landedcost IS NOT NULL GROUP BY ALL)"""

WEEKLY_GROSS_MARGIN = f"""
    WITH costs AS (
        SELECT fscldt_id, sku_id, {_LATEST_COST} AS unit_cost
        FROM fact_averagecosts WHERE average_unit_landedcost IS NOT NULL GROUP BY ALL),
    lines AS (
        SELECT *, unit_cost IS NOT NULL AND sales_units IS NOT NULL AND sales_dollars IS NOT NULL AS costed
        FROM fact_transactions LEFT JOIN costs USING (fscldt_id, sku_id) {JOIN_DAY} {JOIN_PRODUCT})
    SELECT fsclwk_id, cat_id, count(*) FILTER (costed) AS costed_rows, count(*) FILTER (NOT costed) AS uncosted_rows,
        {sum_money_or_zero("CASE WHEN costed THEN sales_dollars END")} AS costed_dollars,
        {sum_money_or_zero("CASE WHEN NOT costed THEN sales_dollars END")} AS uncosted_dollars,
        coalesce(sum(sales_units::DECIMAL(20,2) * unit_cost) FILTER (costed), 0)::DECIMAL(30,6) AS landed_cost,
        (costed_dollars - landed_cost)::DECIMAL(30,6) AS gross_margin
    FROM lines GROUP BY fsclwk_id, cat_id"""

LINE_COST_AS_OF = f"""
    WITH sales AS (FROM fact_transactions {JOIN_DAY}),
    in_force AS (
        SELECT sku_id, date, max(cost_date) AS cost_date, arg_max(unit_cost, cost_date) AS unit_cost
        FROM (SELECT DISTINCT sku_id, date FROM sales) JOIN {_DAILY_COSTS} USING (sku_id)
        WHERE cost_date <= date GROUP BY sku_id, date)
    SELECT order_id, line_id, sku_id, fscldt_id, sales_units, sales_dollars, cost_date, unit_cost,
        (sales_dollars - sales_units::DECIMAL(20,2) * unit_cost)::DECIMAL(22,6) AS line_margin
    FROM sales LEFT JOIN in_force USING (sku_id, date)"""

COST_CHANGE_PERIODS = f"""
    WITH marked AS (
        SELECT *, unit_cost IS DISTINCT FROM lag(unit_cost) OVER (PARTITION BY sku_id ORDER BY cost_date) AS starts
        FROM {_DAILY_COSTS}),
    numbered AS (SELECT *, sum(starts::INT) OVER (PARTITION BY sku_id ORDER BY cost_date) AS period_no FROM marked),
    periods AS (
        SELECT sku_id, period_no, unit_cost, min(cost_date) AS valid_from, count(*) AS observed_days
        FROM numbered GROUP BY ALL)
    SELECT sku_id, valid_from, lead(valid_from) OVER in_order AS valid_to, unit_cost,
        lag(unit_cost) OVER in_order AS previous_cost, observed_days
    FROM periods WINDOW in_order AS (PARTITION BY sku_id ORDER BY period_no)"""
