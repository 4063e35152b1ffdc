"""DuckDB reference SQL for the ``drills`` queries."""

from tillroll.feeds import ALL_FEEDS, CALENDAR, TRANSACTIONS
from tillroll.plans.common_sql import (
    CUTOFF,
    LINES,
    cleaned,
    key_text,
    sum_money,
    rollup,
    staged,
    union_all,
)
from tillroll.plans.weekly_sql import WEEKLY_SALES_REFRESH

INGEST_RESUME_AFTER_STOP = union_all(
    f"""SELECT '{feed.name}' AS feed, {1 if feed == TRANSACTIONS else 2} AS finished_in_run,
            count(*) AS rows_written, count(DISTINCT {key_text(feed)}) AS distinct_keys
        FROM {cleaned(feed)}"""
    for feed in ALL_FEEDS
)

WEEKLY_SALES_REFRESH_ROLLBACK = union_all(
    f"""SELECT '{phase}' AS moment, fsclwk_id, count(*) AS row_count,
            {sum_money("total_sales_dollars")} AS total_sales_dollars
        FROM {table} GROUP BY fsclwk_id"""
    for phase, table in {
        "after_stop": "weekly_sales_prior",
        "after_restart": f"({WEEKLY_SALES_REFRESH})",
    }.items()
)


def _refresh_sql(existing_table: str, transactions: str) -> str:
    return f"""
        SELECT fsclwk_id, total_sales_dollars FROM {existing_table}
        ANTI JOIN (SELECT fsclwk_id FROM {transactions} JOIN hier_clnd USING (fscldt_id)) USING (fsclwk_id)
        UNION ALL SELECT fsclwk_id, total_sales_dollars FROM ({rollup(transactions)})"""


WEEKLY_SALES_RECLAIM_SPACE = f"""
    WITH second AS ({_refresh_sql("weekly_sales_prior", f"(FROM fact_transactions WHERE delivered_at < {CUTOFF})")}),
    third AS ({_refresh_sql("second", "fact_transactions")})
    SELECT fsclwk_id,
        count(*) FILTER (number = 2) AS previous_rows, {sum_money("if(number = 2, dollars, NULL)")} AS previous_dollars,
        count(*) FILTER (number = 3) AS current_rows, {sum_money("if(number = 3, dollars, NULL)")} AS current_dollars,
        current_rows AS stored_rows
    FROM (SELECT 1, fsclwk_id, NULL FROM weekly_sales_prior UNION ALL SELECT 2, * FROM second
        UNION ALL SELECT 3, * FROM third) AS versions (number, fsclwk_id, dollars)
    GROUP BY fsclwk_id"""


def _table_totals(phase: str, lines: str) -> list[str]:
    tables = {feed.name: (staged(feed, lines), "NULL") for feed in ALL_FEEDS}
    tables[TRANSACTIONS.name] = staged(TRANSACTIONS, lines), "sales_dollars"
    tables["weekly_sales"] = (
        f"({rollup(staged(TRANSACTIONS, lines), staged(CALENDAR, lines))})",
        "total_sales_dollars",
    )
    return [
        f"""SELECT '{phase}' AS moment, '{name}' AS table_name, count(*) AS row_count,
            {sum_money(amount_expr)} AS total_sales_dollars FROM {relation}"""
        for name, (relation, amount_expr) in tables.items()
    ]


NIGHTLY_RUN_ON_OBJECT_STORE = f"""
    WITH lines AS MATERIALIZED {LINES},
    early_lines AS (FROM lines QUALIFY min(landed_at) OVER (PARTITION BY file_path) < TIMESTAMP '2024-07-01')
    {union_all(_table_totals("after_stop", "early_lines") + _table_totals("after_restart", "lines"))}"""
