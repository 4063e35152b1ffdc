"""Building blocks for the ``*_sql`` modules, which state what each query returns in plain DuckDB SQL.

Those statements take the direct route, with no thought for scale, and the tests hold the queries to them.
"""

from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase

from tillroll.feeds import CALENDAR, PRODUCTS, SITES, STORES, TRANSACTIONS, Feed

WEEKLY_GROUP = "pos_site_id, sku_id, fsclwk_id, price_substate_id, type"
HAS_LINE_KEY = "order_id IS NOT NULL AND line_id IS NOT NULL"
CUTOFF = "TIMESTAMP '2025-01-15 00:00:00'"
RUN_TIME = "TIMESTAMP '2025-02-03 04:00:00'"


def union_all(selects: Iterable[str]) -> str:
    return "\nUNION ALL\n".join(f"({select})" for select in selects)


def sum_money(amount: str) -> str:
    return f"sum({amount})::DECIMAL(18,2)"


def sum_money_or_zero(amount: str) -> str:
    return f"coalesce(sum({amount}), 0)::DECIMAL(18,2)"


def safe_divide(dividend: str, divisor: str) -> str:
    return f"({dividend})::DOUBLE / nullif({divisor}, 0)::DOUBLE"


TOTALS = ", ".join(
    f"{sum_money(name)} AS total_{name}"
    for name in ("sales_units", "sales_dollars", "discount_dollars")
)


def rollup(transactions: str = "fact_transactions", calendar: str = "hier_clnd") -> str:
    return f"""
        SELECT {WEEKLY_GROUP}, {TOTALS}
        FROM {transactions} JOIN {calendar} USING (fscldt_id)
        WHERE {WEEKLY_GROUP.replace(",", " IS NOT NULL AND")} IS NOT NULL
        GROUP BY ALL"""


def _deduplicate_hierarchy(hierarchy: Feed, fact_column: str) -> str:
    (key,) = hierarchy.key
    least = ", ".join(
        f"min({name}) AS {name}" for name in hierarchy.columns if name != key
    )
    return f"(SELECT {key} AS {fact_column}, {least} FROM {hierarchy.name} WHERE {key} IS NOT NULL GROUP BY {key})"


DAYS = _deduplicate_hierarchy(CALENDAR, "fscldt_id")
STORE_SITES = _deduplicate_hierarchy(STORES, "pos_site_id")
JOIN_DAY = f"LEFT JOIN {DAYS} USING (fscldt_id)"
JOIN_PRODUCT = f"LEFT JOIN {_deduplicate_hierarchy(PRODUCTS, 'sku_id')} USING (sku_id)"
JOIN_SITE = (
    f"LEFT JOIN {_deduplicate_hierarchy(SITES, 'pos_site_id')} USING (pos_site_id)"
)

LATEST_LINES = f"""(
    SELECT *, min(delivered_at) OVER (PARTITION BY order_id, line_id) AS first_delivered_at
    FROM fact_transactions WHERE {HAS_LINE_KEY}
    QUALIFY 1 = row_number() OVER (
        PARTITION BY order_id, line_id
        ORDER BY delivered_at DESC, {", ".join(f"{name} DESC NULLS LAST" for name in TRANSACTIONS.columns)}))"""


def cast_if_valid(text: str, data_type: str) -> str:
    """The value of ``text`` if it is valid for the type, else null."""
    if data_type == "string":
        return text
    day = r"\d{4}-\d\d-\d\d"
    clock = r"([01]\d|2[0-3]):[0-5]\d"
    form = {
        "bigint": r"[+-]?\d+",
        "int": r"[+-]?\d+",
        "boolean": "[Tt][Rr][Uu][Ee]|[Ff][Aa][Ll][Ss][Ee]",
        "date": day,
        "timestamp_ntz": rf"{day}([T ]{clock}:[0-5]\d(\.\d{{1,6}})?(Z|[+-]{clock})?)?",
    }.get(data_type, r"[+-]?\d+(\.\d+)?")
    value = f"try_cast({text} AS {data_type})"
    if data_type == "timestamp_ntz":
        zone = r"'Z$|([+-])(\d\d):(\d\d)$'"
        sign, hours, minutes = (
            f"regexp_extract({text}, {zone}, {group})" for group in (1, 2, 3)
        )
        offset = f"coalesce(60 * try_cast({sign} || {hours} AS INT) + try_cast({sign} || {minutes} AS INT), 0)"
        value = f"try_cast(regexp_replace({text}, {zone}, '') AS TIMESTAMP) - to_minutes({offset})"
    return f"CASE WHEN regexp_full_match({text}, '{form}') AND {text} NOT LIKE '0000-%' THEN {value} END"


LINES = r"""(
    SELECT *, split_part(file_path, '/', -1) AS file_name, line_no > 1 AND trim(line_text, ' ') <> '' AS is_record,
        [CASE WHEN regexp_full_match(cell, '"([^"]|"")*"') THEN replace(cell[2:-2], '""', '"') ELSE cell END
         FOR cell IN regexp_extract_all(line_text || '|', '("(?:[^"]|"")*"|[^|]*)\|', 1)] AS cells
    FROM (FROM landing_lines UNION ALL FROM landing_lookup_lines))"""
LINES_WITH_LATER = LINES.replace(
    "FROM landing_lines", "FROM landing_later_lines UNION ALL FROM landing_lines"
)


def normalize_header(cell: str) -> str:
    return f"translate(trim({cell}, ' '), '{ascii_uppercase}', '{ascii_lowercase}')"


def records(feed: Feed, lines: str = LINES) -> str:
    """The feed's delivered records with their declared types, their lines and their ``cells``."""
    values = ", ".join(
        cast_if_valid(f"nullif(cells[{place}], '')", field.type) + f" AS {field.name}"
        for place, field in enumerate(feed.fields, 1)
    )
    own = f"is_record AND file_name = '{feed.file_name}'"
    return f"(SELECT file_path, line_no, landed_at, line_text, cells, {values} FROM {lines} WHERE {own})"


def has_key(feed: Feed) -> str:
    return " AND ".join(f"{name} IS NOT NULL" for name in feed.key)


def key_text(feed: Feed) -> str:
    return " || '|' || ".join(f"{name}::VARCHAR" for name in feed.key)


def fits_limits(feed: Feed) -> str:
    limits = [
        f"coalesce(length({field.name}), 0) <= {field.max_length}"
        for field in feed.limited_fields
    ]
    return " AND ".join(limits) or "true"


FILL_EXCLUDED_COLUMNS = ("dt", "date", "state_id")


def filled_columns(feed: Feed) -> str:
    defaults = {"string": "'UNKNOWN'", "boolean": "false"}
    return ", ".join(
        (
            field.name
            if field.name in FILL_EXCLUDED_COLUMNS
            else f"coalesce({field.name}, {defaults.get(field.type, 0)})::{field.type} AS {field.name}"
        )
        for field in feed.fields
    )


def cleaned(feed: Feed, lines: str = LINES) -> str:
    return f"(SELECT file_path, line_no, {filled_columns(feed)} FROM {records(feed, lines)} WHERE {has_key(feed)})"


def staged(feed: Feed, lines: str = LINES) -> str:
    return f"(FROM {cleaned(feed, lines)} WHERE {fits_limits(feed)})"
