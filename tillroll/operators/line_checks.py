"""Data quality checks on raw records, for errors that a positional read with a declared schema would hide.

Each check takes landing lines from any mix of feeds, scans them once and needs no shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.feeds import ALL_FEEDS, Feed, Field
from tillroll.functions.cells import cell_at
from tillroll.functions.parsing import (
    matches_type_format,
    is_numeric,
    get_base_type,
    parse,
)
from tillroll.functions.predicates import first_match
from tillroll.operators.frames import literal_rows
from tillroll.sources.landing import (
    IS_RECORD,
    declared_names,
    filter_lines_by_feed,
    with_cells,
)

# Patterns for values that are always valid for their type, with no need for range or month-length checks.
_SAFE_DATE = r"[12]\d{3}-(?:0[1-9]|1[0-2])-(?:0[1-9]|1\d|2[0-8])"
_SAFE_TEXT = {
    "bigint": r"\d{1,18}",
    "int": r"\d{1,9}",
    "boolean": "true|false",
    "date": _SAFE_DATE,
    "timestamp_ntz": _SAFE_DATE + r"[T ](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d",
}


def ragged_records(lines: DataFrame) -> DataFrame:
    """Return records that have more or fewer cells than their feed declares."""
    actual_count = F.size("cells")
    expected_count = F.size(declared_names())
    return (
        with_cells(filter_lines_by_feed(lines).filter(IS_RECORD))
        .filter(actual_count != expected_count)
        .select(
            "file_path",
            "line_no",
            "feed",
            F.when(actual_count > expected_count, "long")
            .otherwise("short")
            .alias("problem"),
            actual_count.alias("cells_found"),
            expected_count.alias("cells_declared"),
            "line_text",
        )
    )


def invalid_cells(lines: DataFrame) -> DataFrame:
    """Return non-empty cells that fail to parse as their declared type, each with its raw line.

    ``problem`` is ``range`` for a well-formed number that is out of range, and ``format`` otherwise.
    """
    types = sorted(
        {field.type for feed in ALL_FEEDS for field in feed.fields} - {"string"}
    )
    has_type = {name: F.col("data_type") == name for name in types}
    is_invalid = first_match(
        (has_type[name], F.isnull(parse("cell_value", name))) for name in types
    )
    is_number = first_match(
        (has_type[name], matches_type_format("cell_value", name))
        for name in types
        if is_numeric(name)
    )
    problem = F.when(is_number, "range").otherwise("format").alias("problem")
    return (
        _explode_declared_cells(_suspect_records(lines))
        .filter((F.col("cell_value") != "") & is_invalid)
        .select(
            "file_path",
            "line_no",
            "column_name",
            "feed",
            "cell_value",
            problem,
            "line_text",
        )
    )


def overlong_delivered_cells(lines: DataFrame) -> DataFrame:
    """Return cells that staging would reject as too long, ignoring records that cleaning would drop."""
    key_positions = {
        feed.columns.index(name) for feed in ALL_FEEDS for name in feed.key
    }
    records = _suspect_records(lines).withColumns(
        {f"cell_{pos}": cell_at("cells", pos) for pos in key_positions}
    )

    def has_valid_key(feed: Feed) -> Column:
        key_types = {
            pos: field.type
            for pos, field in enumerate(feed.fields)
            if field.name in feed.key
        }
        return reduce(
            and_,
            (
                F.isnotnull(parse(f"cell_{pos}", data_type))
                for pos, data_type in key_types.items()
            ),
        )

    return (
        _explode_declared_cells(records.filter(_case_by_feed(has_valid_key)))
        .filter("length(cell_value) > max_length")
        .select(
            "landed_at",
            "file_path",
            "line_no",
            "feed",
            "column_name",
            "max_length",
            "cell_value",
        )
    )


def _suspect_records(lines: DataFrame) -> DataFrame:
    """Return the records that need full validation, with their ``cells``.

    A single regex match filters out most valid records, far more cheaply than splitting and parsing each cell.
    """

    def is_known_valid(feed: Feed) -> Column:
        return F.regexp_like(
            "line_text",
            F.lit(r"\A" + r"\|".join(map(sound_cell_pattern, feed.fields)) + r"\z"),
        )

    return with_cells(
        filter_lines_by_feed(lines)
        .filter(IS_RECORD)
        .filter(~_case_by_feed(is_known_valid))
    )


def sound_cell_pattern(field: Field) -> str:
    """Return a regex for unquoted cells that are empty or guaranteed to be valid for ``field``."""
    if field.type == "string":
        return rf'[^|"]{{0,{field.max_length}}}+'
    if get_base_type(field.type) == "decimal":
        precision, scale = map(int, re.findall(r"\d+", field.type))
        return rf"(?:-?\d{{1,{precision - scale}}}(?:\.\d{{1,{scale}}})?+)?+"
    return f"(?:{_SAFE_TEXT[field.type]})?+"


def _explode_declared_cells(records: DataFrame) -> DataFrame:
    """Explode ``records`` to one row per cell and join the declared column metadata by feed and position."""
    column_metadata = literal_rows(
        records.sparkSession,
        (
            dict(
                feed=feed.name,
                place=pos,
                column_name=field.name,
                data_type=field.type,
                max_length=field.max_length,
            )
            for feed in ALL_FEEDS
            for pos, field in enumerate(feed.fields)
        ),
        "feed string, place int, column_name string, data_type string, max_length int",
    )
    cells = records.select("*", F.posexplode("cells").alias("place", "cell_value"))
    # Safe to broadcast: the feeds declare fewer than 100 columns, regardless of data volume.
    return cells.join(F.broadcast(column_metadata), ["feed", "place"])


def _case_by_feed(build_expr: Callable[[Feed], Column]) -> Column:
    feed_column = F.col("feed")
    return first_match(
        (feed_column == feed.name, build_expr(feed)) for feed in ALL_FEEDS
    )
