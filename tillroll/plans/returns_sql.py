"""DuckDB SQL equivalents of the queries in ``returns``."""

from tillroll.plans.common_sql import (
    HAS_LINE_KEY,
    JOIN_DAY,
    JOIN_PRODUCT,
    sum_money,
    sum_money_or_zero,
    safe_divide,
)

RETURNS_MATCHED_TO_SALES = f"""
    WITH dated AS (FROM fact_transactions {JOIN_DAY}),
    sales AS (
        SELECT order_id AS sale_order, line_id AS sale_line, min(date) AS sale_date, min(pos_site_id) AS sale_site_id
        FROM dated WHERE sales_units > 0 GROUP BY ALL)
    SELECT order_id, line_id, original_order_id, original_line_id, sales_dollars, date AS return_date,
        CASE WHEN original_order_id IS NULL OR original_line_id IS NULL THEN 'no_reference'
             WHEN sale_order IS NULL THEN 'not_found' ELSE 'matched' END AS status,
        sale_date, sale_site_id, (date - sale_date)::INT AS days_to_return
    FROM dated LEFT JOIN sales ON sale_order = original_order_id AND sale_line = original_line_id
    WHERE sales_units < 0"""

RETURN_RATE_BY_STYLE = f"""
    WITH sold AS (
        SELECT order_id, line_id, sum(sales_units) AS units, min(sku_id) AS sku_id, min(fscldt_id) AS fscldt_id
        FROM fact_transactions WHERE sales_units > 0 AND {HAS_LINE_KEY} GROUP BY ALL),
    returned AS (
        SELECT original_order_id AS order_id, original_line_id AS line_id, -sum(sales_units) AS units_back
        FROM fact_transactions WHERE sales_units < 0 GROUP BY original_order_id, original_line_id)
    SELECT styl_id, ssn_id, count(*) AS sold_lines, {sum_money("units")} AS sold_units,
        {sum_money_or_zero("units_back")} AS returned_units, {safe_divide("returned_units", "sold_units")} AS return_rate
    FROM sold LEFT JOIN returned USING (order_id, line_id) {JOIN_DAY} {JOIN_PRODUCT} GROUP BY styl_id, ssn_id"""

ORDER_LINE_LINEAGE = f"""
    WITH RECURSIVE lines AS (SELECT DISTINCT [order_id, line_id] AS line FROM fact_transactions WHERE {HAS_LINE_KEY}),
    parents AS (
        SELECT [order_id, line_id] AS child, min(line) AS parent
        FROM fact_transactions JOIN lines ON line[1] = original_order_id AND line[2] = original_line_id
        WHERE {HAS_LINE_KEY} GROUP BY ALL),
    descendants AS (
        SELECT line, line AS root, 0 AS depth FROM lines ANTI JOIN parents ON child = line
        UNION ALL
        SELECT child, root, depth + 1 FROM descendants JOIN parents ON parent = line)
    SELECT child[1] AS order_id, child[2] AS line_id, root[1] AS root_order_id, root[2] AS root_line_id, depth,
        depth IS NULL AS loops
    FROM parents LEFT JOIN descendants ON line = child"""

ORDER_FAMILIES = f"""
    WITH RECURSIVE sales_orders AS (
        SELECT order_id, {sum_money_or_zero("sales_dollars")} AS dollars
        FROM fact_transactions WHERE order_id IS NOT NULL GROUP BY ALL),
    links AS (
        SELECT DISTINCT unnest([order_id, original_order_id]) AS one, unnest([original_order_id, order_id]) AS other
        FROM fact_transactions
        WHERE order_id IS NOT NULL AND original_order_id IN (SELECT order_id FROM sales_orders)),
    reached AS (
        SELECT order_id, order_id AS origin FROM sales_orders ANTI JOIN links ON one = order_id AND other < one
        UNION
        SELECT other, origin FROM reached JOIN links ON one = order_id WHERE origin < other)
    SELECT order_id, family_id, count(*) OVER (PARTITION BY family_id) AS family_orders,
        sum(dollars) OVER (PARTITION BY family_id)::DECIMAL(18,2) AS family_dollars
    FROM (SELECT order_id, min(origin) AS family_id FROM reached GROUP BY order_id)
    JOIN sales_orders USING (order_id)"""
