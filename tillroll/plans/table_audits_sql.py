"""DuckDB reference SQL for the queries in ``table_audits``."""

from itertools import pairwise

from tillroll.feeds import FACTS, Feed, Field
from tillroll.plans.common_sql import has_key, key_text, union_all, cast_if_valid
from tillroll.plans.table_audits import HIERARCHY_LEVEL_COLUMNS
from tillroll.sources.tables import STORED_FEEDS

ROW_COUNT = union_all(
    f"SELECT '{feed.name}' AS feed, count(*) AS row_count FROM {feed.name}"
    for feed in STORED_FEEDS
)

LOAD_REJECTS = union_all(
    f"""SELECT '{feed.name}' AS feed, {key_text(feed)} AS row_key, '{field.name}' AS column_name,
            {field.max_length} AS max_length, length({field.name})::INT AS value_length, {field.name} AS cell_value
        FROM {feed.name} WHERE {has_key(feed)} AND length({field.name}) > {field.max_length}"""
    for feed in STORED_FEEDS
    for field in feed.limited_fields
)

_REQUIRED = [
    *((feed.name, column, "feed") for feed in STORED_FEEDS for column in feed.key),
    ("fact_transactions", "dt", "feed"),
    ("hier_pricestate", "state_id", "feed"),
    ("hier_clnd", "fsclwk_id", "weekly_table"),
    *(
        ("fact_transactions", name, "weekly_table")
        for name in ("pos_site_id", "sku_id", "price_substate_id", "type")
    ),
]

REQUIRED_VIOLATIONS = union_all(
    f"""SELECT '{table}' AS feed, '{column}' AS column_name, '{required_by}' AS required_by, count(*) AS row_count,
            count(*) FILTER ({column} IS NULL) AS null_rows
        FROM {table}"""
    for table, column, required_by in _REQUIRED
)

PK_DUPLICATES = union_all(
    f"""SELECT '{feed.name}' AS feed, {key_text(feed)} AS row_key, count(*) AS row_count,
            count(DISTINCT ({", ".join(feed.columns)})) AS version_count
        FROM {feed.name} WHERE {has_key(feed)} GROUP BY row_key HAVING count(*) > 1"""
    for feed in STORED_FEEDS
)

_FOREIGN_KEYS = [
    *((feed.name, "fscldt_id", "hier_clnd", "h.fscldt_id") for feed in FACTS),
    *((feed.name, "sku_id", "hier_prod", "h.sku_id") for feed in FACTS),
    ("fact_transactions", "pos_site_id", "hier_possite", "site_id"),
    (
        "fact_transactions",
        "price_substate_id",
        "hier_pricestate",
        cast_if_valid("substate_id", "bigint"),
    ),
]

DIMENSION_KEY_AUDIT = union_all(
    f"""SELECT * FROM (
            SELECT '{table}' AS feed, '{column}' AS column_name, id_value,
                (SELECT count(*) FROM {hierarchy} h WHERE {dimension_key} = id_value) AS hierarchy_rows, fact_rows
            FROM (SELECT {column} AS id_value, count(*) AS fact_rows FROM {table} GROUP BY ALL))
        WHERE hierarchy_rows <> 1"""
    for table, column, hierarchy, dimension_key in _FOREIGN_KEYS
)

HIERARCHY_CONFLICTS = union_all(
    f"""SELECT '{feed.name}' AS feed, '{child}' AS child_column, {child} AS child_id, {parent} AS parent_id,
            count(*) AS row_count
        FROM {feed.name} WHERE {child} IS NOT NULL AND {parent} IS NOT NULL
        GROUP BY {child}, {parent} QUALIFY count(*) OVER (PARTITION BY {child}) > 1"""
    for feed, level_columns in HIERARCHY_LEVEL_COLUMNS.items()
    for child, parent in pairwise(level_columns)
)


def _column_profile(feed: Feed, field: Field) -> str:
    name = field.name
    numeric_expr, text_expr = (
        ("NULL", name)
        if field.type in ("string", "timestamp_ntz")
        else (name, "NULL::VARCHAR")
    )
    overflow_count = (
        f"count({name}) - count(try_cast({name} AS INT))"
        if field.type == "bigint"
        else "NULL::BIGINT"
    )
    return f"""
        SELECT '{feed.name}' AS feed, '{name}' AS column_name, count(*) AS row_count,
            count(*) - count({name}) AS null_rows, count(DISTINCT {name}) AS distinct_values,
            min({numeric_expr})::DECIMAL(23,4) AS min_value, max({numeric_expr})::DECIMAL(23,4) AS max_value,
            max(length({text_expr}))::INT AS max_length, {overflow_count} AS wide_rows
        FROM {feed.name}"""


COLUMN_PROFILE = union_all(
    _column_profile(feed, field) for feed in FACTS for field in feed.fields
)
