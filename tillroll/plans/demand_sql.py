"""DuckDB reference SQL for the ``demand`` queries. The forecast is omitted as it has no single correct result."""

from tillroll.plans.common_sql import JOIN_DAY, JOIN_PRODUCT

PRICE_ELASTICITY = f"""
    WITH observations AS (
        SELECT cat_id, styl_id, ln(sum(sales_units)) AS y,
            ln(sum(sales_dollars)::DOUBLE / sum(sales_dollars + discount_dollars)::DOUBLE) AS x
        FROM fact_transactions {JOIN_DAY} {JOIN_PRODUCT}
        WHERE sales_units > 0 AND sales_dollars > 0 AND discount_dollars >= 0
            AND cat_id IS NOT NULL AND styl_id IS NOT NULL AND fsclwk_id IS NOT NULL
        GROUP BY cat_id, styl_id, fsclwk_id),
    centered AS (
        SELECT cat_id, styl_id, x - avg(x) OVER style AS dx, y - avg(y) OVER style AS dy
        FROM observations WINDOW style AS (PARTITION BY cat_id, styl_id))
    SELECT cat_id, count(*) AS observation_count, count(DISTINCT styl_id) AS style_count,
        CASE WHEN sum(dx * dx) >= 0.000001 THEN sum(dx * dy) / sum(dx * dx) END AS elasticity
    FROM centered GROUP BY cat_id"""
