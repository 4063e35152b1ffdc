"""DuckDB reference SQL for the ``baskets`` queries."""

from tillroll.plans.common_sql import JOIN_DAY, JOIN_PRODUCT, JOIN_SITE

_SOLD_LINES = "(FROM fact_transactions WHERE sales_units > 0 AND order_id IS NOT NULL)"

BASKET_METRICS = f"""
    WITH baskets AS (
        SELECT coalesce(sum(sales_dollars), 0)::DECIMAL(30,3) AS dollars, count(DISTINCT sku_id) AS skus,
            min(fscldt_id) AS fscldt_id, min(pos_site_id) AS pos_site_id
        FROM {_SOLD_LINES} GROUP BY order_id)
    SELECT fsclwk_id, chnl_id, count(*) AS basket_count, avg(skus) AS mean_skus,
        sum(dollars)::DECIMAL(18,2)::DOUBLE / count(*) AS mean_dollars, median(dollars)::DOUBLE AS median_dollars
    FROM baskets {JOIN_DAY} {JOIN_SITE} GROUP BY fsclwk_id, chnl_id"""

STYLE_AFFINITY_PAIRS = f"""
    WITH contents AS (
        SELECT *, count(*) OVER (PARTITION BY styl_id) AS style_orders
        FROM (SELECT DISTINCT order_id, styl_id FROM {_SOLD_LINES} {JOIN_PRODUCT} WHERE styl_id IS NOT NULL))
    SELECT a.styl_id AS styl_a, b.styl_id AS styl_b, count(*) AS pair_orders,
        a.style_orders AS orders_a, b.style_orders AS orders_b,
        count(*)::DOUBLE * (SELECT count(DISTINCT order_id) FROM contents) / (orders_a * orders_b) AS lift
    FROM contents a JOIN contents b ON a.order_id = b.order_id AND a.styl_id < b.styl_id
    GROUP BY styl_a, styl_b, orders_a, orders_b HAVING count(*) >= 3"""

FREQUENT_CATEGORY_SETS = f"""
    WITH RECURSIVE contents AS (
        SELECT DISTINCT order_id, cat_id FROM {_SOLD_LINES} {JOIN_PRODUCT} WHERE cat_id IS NOT NULL),
    whole AS (SELECT count(DISTINCT order_id) AS baskets FROM contents),
    holdings AS (
        SELECT DISTINCT order_id, []::BIGINT[] AS cats FROM contents
        UNION ALL
        SELECT order_id, list_append(cats, cat_id) FROM holdings JOIN contents USING (order_id)
        WHERE len(cats) = 0 OR cat_id > cats[-1]
        QUALIFY 200 * count(*) OVER (PARTITION BY cats, cat_id) >= (FROM whole))
    SELECT array_to_string(cats, ',') AS cat_ids, len(cats)::INT AS set_size, count(*) AS order_count,
        count(*) / (FROM whole) AS support
    FROM holdings WHERE len(cats) > 0 GROUP BY cats"""
