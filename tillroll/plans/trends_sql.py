"""DuckDB reference SQL for the queries in ``trends``."""

from tillroll.plans.common_sql import (
    DAYS,
    JOIN_DAY,
    JOIN_PRODUCT,
    JOIN_SITE,
    sum_money,
    sum_money_or_zero,
    safe_divide,
)

SALES_VS_LAST_YEAR = f"""
    WITH daily AS (
        SELECT fscldt_id AS sales_day, cat_id, sum(sales_dollars) AS dollars
        FROM fact_transactions {JOIN_PRODUCT} GROUP BY ALL),
    linked AS (SELECT *, unnest(list_distinct([fscldt_id, ly_fscldt_id, lly_fscldt_id])) AS sales_day FROM {DAYS})
    SELECT fscldt_id, cat_id,
        {sum_money_or_zero("CASE WHEN sales_day = fscldt_id THEN dollars END")} AS ty_dollars,
        {sum_money_or_zero("CASE WHEN sales_day = ly_fscldt_id THEN dollars END")} AS ly_dollars,
        {sum_money_or_zero("CASE WHEN sales_day = lly_fscldt_id THEN dollars END")} AS lly_dollars,
        {safe_divide("ty_dollars", "ly_dollars")} AS ly_ratio
    FROM linked JOIN daily USING (sales_day) GROUP BY fscldt_id, cat_id"""

COMPARABLE_SITE_SALES = f"""
    WITH site_days AS (
        SELECT pos_site_id, fscldt_id, {sum_money_or_zero("sales_dollars")} AS dollars FROM fact_transactions GROUP BY ALL)
    SELECT fsclmth_id, chnl_id, count(*) AS site_days, count(DISTINCT ty.pos_site_id) AS site_count,
        {sum_money("ty.dollars")} AS ty_dollars, {sum_money("ly.dollars")} AS ly_dollars,
        {safe_divide("ty_dollars", "ly_dollars")} AS ly_ratio
    FROM (FROM site_days {JOIN_DAY} {JOIN_SITE}) ty
    JOIN site_days ly ON ly.pos_site_id = ty.pos_site_id AND ly.fscldt_id = ty.ly_fscldt_id
    GROUP BY fsclmth_id, chnl_id"""

_TO_DATE = ", ".join(
    f"""CASE WHEN {period} IS NOT NULL
             THEN sum(day_dollars) OVER (PARTITION BY sku_id, {period} ORDER BY date) END::DECIMAL(18,2) AS {name}"""
    for name, period in {
        "wtd_dollars": "fsclwk_id",
        "mtd_dollars": "fsclmth_id",
        "qtd_dollars": "fsclqrtr_id",
        "ytd_dollars": "fsclyr_id",
    }.items()
)

PERIOD_TO_DATE_SALES = f"""
    SELECT sku_id, fscldt_id, date, day_dollars, {_TO_DATE}
    FROM (SELECT sku_id, fscldt_id, {sum_money_or_zero("sales_dollars")} AS day_dollars FROM fact_transactions GROUP BY ALL)
    {JOIN_DAY} WHERE sku_id IS NOT NULL AND date IS NOT NULL"""

TRAILING_WEEK_SALES = f"""
    WITH ordered_weeks AS (
        SELECT fsclwk_id, row_number() OVER (ORDER BY min(date), fsclwk_id) AS week_no
        FROM {DAYS} WHERE fsclwk_id IS NOT NULL GROUP BY fsclwk_id HAVING min(date) IS NOT NULL),
    sold AS (
        SELECT sku_id, week_no, sum(sales_units) AS units
        FROM fact_transactions {JOIN_DAY} JOIN ordered_weeks USING (fsclwk_id) WHERE sku_id IS NOT NULL GROUP BY ALL),
    spans AS (SELECT sku_id, unnest(generate_series(min(week_no), max(week_no))) AS week_no FROM sold GROUP BY sku_id),
    series AS (
        SELECT sku_id, fsclwk_id, week_no, coalesce(units, 0)::DECIMAL(18,2) AS week_units
        FROM spans JOIN ordered_weeks USING (week_no) LEFT JOIN sold USING (sku_id, week_no))
    SELECT sku_id, fsclwk_id, week_units,
        sum(week_units) OVER (PARTITION BY sku_id ORDER BY week_no ROWS 3 PRECEDING)::DECIMAL(18,2) AS units_4_weeks,
        sum(week_units) OVER (PARTITION BY sku_id ORDER BY week_no ROWS 12 PRECEDING)::DECIMAL(18,2) AS units_13_weeks
    FROM series"""

SKU_ABC_CLASSES = f"""
    WITH skus AS (
        SELECT fsclyr_id, sku_id, {sum_money("sales_dollars")} AS total_sales_dollars
        FROM fact_transactions {JOIN_DAY} WHERE fsclyr_id IS NOT NULL AND sku_id IS NOT NULL
        GROUP BY fsclyr_id, sku_id HAVING sum(sales_dollars) > 0),
    ranked AS (
        SELECT *, row_number() OVER best_first AS sales_rank, sum(total_sales_dollars) OVER best_first AS so_far,
            sum(total_sales_dollars) OVER (PARTITION BY fsclyr_id) AS whole
        FROM skus WINDOW best_first AS (PARTITION BY fsclyr_id ORDER BY total_sales_dollars DESC, sku_id))
    SELECT fsclyr_id, sku_id, total_sales_dollars, sales_rank, {safe_divide("so_far", "whole")} AS cumulative_share,
        CASE WHEN so_far - total_sales_dollars < 0.80 * whole THEN 'A'
             WHEN so_far - total_sales_dollars < 0.95 * whole THEN 'B' ELSE 'C' END AS abc_class
    FROM ranked"""
