"""DuckDB reference SQL for the queries in ``sales``."""

from itertools import zip_longest

from tillroll.feeds import PRODUCT_LEVELS
from tillroll.plans.common_sql import (
    STORE_SITES,
    TOTALS,
    JOIN_DAY,
    JOIN_PRODUCT,
    JOIN_SITE,
    sum_money_or_zero,
    safe_divide,
    union_all,
    cast_if_valid,
)
from tillroll.plans.sales import GRAINS


def _mode_sql(level: str, column: str) -> str:
    return f"""(
        SELECT {column} FROM hier_prod WHERE {level}_id = member_id AND {column} IS NOT NULL
        GROUP BY {column} ORDER BY count(*) DESC, {column} LIMIT 1)"""


NORMALIZE_PRODUCT_LEVELS = union_all(
    f"""SELECT '{level}' AS level_name, member_id, {_mode_sql(level, f"{level}_label")} AS member_label,
            {_mode_sql(level, f"{parent}_id") if parent else "NULL::BIGINT"} AS parent_id, sku_count
        FROM (SELECT {level}_id AS member_id, count(DISTINCT sku_id) AS sku_count FROM hier_prod GROUP BY ALL)
        WHERE member_id IS NOT NULL"""
    for level, parent in zip_longest(PRODUCT_LEVELS, PRODUCT_LEVELS[1:])
)

SALES_STAR_TABLE = f"""
    SELECT order_id, line_id, type, pos_site_id, sku_id, fscldt_id, sales_units, sales_dollars, discount_dollars,
        date, fsclwk_id, fsclmth_id, fsclyr_id, styl_id, cat_id, dept_id, dept_label, chnl_id, chnl_label
    FROM fact_transactions {JOIN_DAY} {JOIN_PRODUCT} {JOIN_SITE}"""

_PRODUCT_PATH = "dept_id, cat_id, subcat_id, styl_id, stylclr_id, sku_id"

SALES_BY_PRODUCT_LEVEL = f"""
    SELECT fsclyr_id, {[*PRODUCT_LEVELS, "total"]}[bit_count(grouping({_PRODUCT_PATH})) + 1] AS level_name,
        {_PRODUCT_PATH}, count(*) AS row_count, {TOTALS}
    FROM fact_transactions {JOIN_DAY} {JOIN_PRODUCT}
    GROUP BY fsclyr_id, ROLLUP ({_PRODUCT_PATH})"""

SALES_BY_FISCAL_PERIOD = union_all(
    f"""SELECT pos_site_id, '{grain}' AS grain, {period} AS period_id, count(DISTINCT order_id) AS order_count,
            count(*) AS row_count, {TOTALS}
        FROM fact_transactions {JOIN_DAY} GROUP BY pos_site_id, {period}"""
    for grain, period in GRAINS.items()
)

SALES_CUBE = f"""
    SELECT grouping(fsclqrtr_id) = 1 AS all_quarters, grouping(chnl_id) = 1 AS all_channels,
        grouping(dept_id) = 1 AS all_departments, fsclqrtr_id, chnl_id, dept_id,
        count(DISTINCT sku_id) AS sku_count, count(*) AS row_count, {TOTALS}
    FROM fact_transactions {JOIN_DAY} {JOIN_PRODUCT} {JOIN_SITE}
    GROUP BY CUBE (fsclqrtr_id, chnl_id, dept_id) HAVING count(*) > 0"""

SALES_BY_STORE_REGION = f"""
    WITH stores AS (
        SELECT fsclqrtr_id, pos_site_id, dstr, rgn, {sum_money_or_zero("sales_dollars")} AS total_sales_dollars
        FROM fact_transactions JOIN {STORE_SITES} USING (pos_site_id) {JOIN_DAY}
        WHERE fsclqrtr_id IS NOT NULL GROUP BY ALL)
    SELECT *, rank() OVER (PARTITION BY fsclqrtr_id, dstr ORDER BY total_sales_dollars DESC)::INT AS district_rank,
        {safe_divide("total_sales_dollars", "sum(total_sales_dollars) OVER region")} AS region_share
    FROM stores WINDOW region AS (PARTITION BY fsclqrtr_id, rgn)"""

PRICE_STATE_MIX = f"""
    WITH states AS (
        SELECT {cast_if_valid("substate_id", "bigint")} AS price_substate_id, min(state_id) AS state_id
        FROM hier_pricestate GROUP BY ALL),
    mix AS (
        SELECT fsclwk_id, state_id, {sum_money_or_zero("sales_units")} AS total_sales_units,
            {sum_money_or_zero("sales_dollars")} AS total_sales_dollars,
            {sum_money_or_zero("discount_dollars")} AS total_discount_dollars
        FROM fact_transactions {JOIN_DAY} LEFT JOIN states USING (price_substate_id) GROUP BY ALL)
    SELECT *, {safe_divide("total_discount_dollars", "total_sales_dollars + total_discount_dollars")} AS discount_rate,
        {safe_divide("total_sales_dollars", "sum(total_sales_dollars) OVER (PARTITION BY fsclwk_id)")} AS week_share
    FROM mix"""

TOP_SKUS_PER_DEPARTMENT_WEEK = f"""
    WITH skus AS (
        SELECT fsclwk_id, dept_id, sku_id, {sum_money_or_zero("sales_dollars")} AS total_sales_dollars,
            {sum_money_or_zero("sales_units")} AS total_sales_units
        FROM fact_transactions {JOIN_DAY} {JOIN_PRODUCT}
        WHERE fsclwk_id IS NOT NULL AND dept_id IS NOT NULL GROUP BY ALL)
    SELECT fsclwk_id, dept_id,
        row_number() OVER (PARTITION BY fsclwk_id, dept_id ORDER BY total_sales_dollars DESC, sku_id)::INT
            AS sales_rank,
        sku_id, total_sales_dollars, total_sales_units
    FROM skus QUALIFY sales_rank <= 10"""
