"""Schema drift detection, schema inference and header-based parsing for delivered files."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.feeds import Feed
from tillroll.functions.cells import cell_at, header_name
from tillroll.functions.constants import typed_literal
from tillroll.functions.parsing import matches_type_format, parse
from tillroll.functions.predicates import first_match
from tillroll.operators.joins import join_lookup
from tillroll.sources.landing import (
    IS_HEADER,
    IS_RECORD,
    declared_names,
    filter_lines_by_feed,
    with_cells,
)
from tillroll.sources.tables import store

# Bit flags for the types that can be inferred, narrowest first.
_TYPE_BITS = {"bigint": 1, "double": 2, "boolean": 4, "date": 8, "timestamp": 16}


def drifted_headers(lines: DataFrame) -> DataFrame:
    """Return each position where a file's header differs from its feed's schema, with the file's record count."""
    feed_lines = filter_lines_by_feed(lines)
    expected = F.col("pair.declared")
    actual = F.col("pair.cells")
    mismatches = (
        with_cells(feed_lines.filter(IS_HEADER))
        .withColumn("declared", declared_names())
        .select(
            "file_path",
            "declared",
            F.posexplode(F.arrays_zip("declared", "cells")).alias("place", "pair"),
        )
        .filter(~header_name(actual).eqNullSafe(expected))
    )
    problem = (
        F.when(actual.isNull(), "missing")
        .when(F.array_contains("declared", header_name(actual)), "moved")
        .when(expected.isNull(), "extra")
        .otherwise("renamed")
    )
    record_counts = feed_lines.groupBy("file_path").agg(
        F.count_if(F.expr(IS_RECORD)).alias("record_count")
    )
    return mismatches.join(record_counts, "file_path").select(
        "file_path",
        (F.col("place") + 1).alias("ordinal"),
        expected.alias("declared_name"),
        actual.alias("found_name"),
        problem.alias("problem"),
        "record_count",
    )


def parse_records_by_header(lines: DataFrame, feed: Feed) -> DataFrame:
    """Parse the feed's records by header name into ``file_path``, ``line_no`` and the declared columns as strings.

    Each column maps to the first matching header cell. If there is no match, it is assumed to be renamed and
    falls back to its declared position, unless the header has another declared column at that position.
    """
    feed_lines = filter_lines_by_feed(lines, [feed])

    def resolve_position(name: Column, declared_position: Column) -> Column:
        header_position = F.array_position("names", name).cast("int") - 1
        is_taken = F.array_contains(declared_names(), F.get("names", declared_position))
        return (
            F.when(header_position >= 0, header_position)
            .when(is_taken, -1)
            .otherwise(declared_position)
        )

    layouts = (
        with_cells(feed_lines.filter(IS_HEADER))
        .withColumn("names", F.transform("cells", header_name))
        .select(
            "file_path", F.transform(declared_names(), resolve_position).alias("places")
        )
    )
    records = join_lookup(
        feed_lines.filter(IS_RECORD), store(layouts, "file_layouts"), ["file_path"]
    )
    columns = [
        cell_at("cells", F.coalesce(F.get("places", pos), F.lit(pos))).alias(name)
        for pos, name in enumerate(feed.columns)
    ]
    return with_cells(records).select("file_path", "line_no", *columns)


def inferred_columns(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all non-empty values, for each header column of each file."""
    column_stats = (
        _explode_cells(lines.filter(IS_RECORD))
        .filter("cell <> ''")
        .groupBy("file_path", "place")
        .agg(
            F.count("*").alias("filled_cells"),
            F.bit_and(_valid_type_mask("cell")).alias("types"),
        )
    )
    narrowest_type = first_match(
        (F.col("types").bitwiseAND(bit) > 0, name) for name, bit in _TYPE_BITS.items()
    )
    return (
        _explode_cells(lines.filter(IS_HEADER))
        .join(column_stats, ["file_path", "place"], "left")
        .select(
            "file_path",
            (F.col("place") + 1).alias("ordinal"),
            F.col("cell").alias("column_name"),
            narrowest_type.otherwise("string").alias("inferred_type"),
            F.zeroifnull("filled_cells").alias("filled_cells"),
        )
    )


def merge_inferred_columns(inferred: DataFrame) -> DataFrame:
    """Merge per-file schemas into ordered columns for each feed, widening types to fit all files.

    ``inferred`` is the output of :func:`inferred_columns` with a ``feed`` column added.
    """
    types = F.array_sort(
        F.collect_set(F.when(F.col("filled_cells") > 0, F.col("inferred_type")))
    )
    widened_type_sql = """CASE WHEN types = array('bigint', 'double') THEN 'double'
        WHEN types IN (array('timestamp'), array('date', 'timestamp')) THEN 'timestamp_ntz'
        WHEN size(types) = 1 THEN types[0] ELSE 'string' END AS data_type"""
    columns = (
        _named_columns(inferred)
        .groupBy("feed", "name")
        .agg(types.alias("types"), F.min("ordinal").alias("at"))
    )
    return columns.orderBy("at", "name").selectExpr("feed", "name", widened_type_sql)


def values_by_name(
    lines: DataFrame, inferred: DataFrame, types: Mapping[str, str]
) -> DataFrame:
    """Parse each record's value for every header name in ``types``. Columns missing from a file are null."""
    position_map = F.map_from_entries(
        F.collect_list(F.struct("name", F.col("ordinal") - 1))
    ).alias("place_of")
    positions = F.transform(
        typed_literal(list(types), "array<string>"),
        lambda name: F.try_element_at("place_of", name),
    )
    layouts = (
        _named_columns(inferred)
        .groupBy("file_path")
        .agg(position_map)
        .select("file_path", positions.alias("places"))
    )
    records = with_cells(join_lookup(lines.filter(IS_RECORD), layouts, ["file_path"]))
    raw = records.select(
        *(
            cell_at("cells", F.get("places", pos)).alias(f"c{pos}")
            for pos in range(len(types))
        )
    )
    return raw.select(
        *(
            parse(name, data_type).alias(name)
            for name, data_type in zip(raw.columns, types.values())
        )
    )


def _named_columns(inferred: DataFrame) -> DataFrame:
    """Deduplicate each file's columns by ``name``, keeping the leftmost and dropping empty names."""
    leftmost = F.min(F.struct("ordinal", "inferred_type", "filled_cells")).alias(
        "column"
    )
    named = inferred.withColumn("name", header_name("column_name")).filter("name <> ''")
    return (
        named.groupBy("feed", "file_path", "name")
        .agg(leftmost)
        .select("feed", "file_path", "name", "column.*")
    )


def _valid_type_mask(cell: str) -> Column:
    """Return a bitmask of the types that the value is valid for. The first matching branch determines all five bits."""
    return (
        F.when(
            parse(cell, "bigint").isNotNull(),
            _TYPE_BITS["bigint"] | _TYPE_BITS["double"],
        )
        .when(matches_type_format(cell, "double"), _TYPE_BITS["double"])
        .when(matches_type_format(cell, "boolean"), _TYPE_BITS["boolean"])
        .when(
            parse(cell, "date").isNotNull(),
            _TYPE_BITS["date"] | _TYPE_BITS["timestamp"],
        )
        .when(parse(cell, "timestamp_ntz").isNotNull(), _TYPE_BITS["timestamp"])
        .otherwise(0)
    )


def _explode_cells(lines: DataFrame) -> DataFrame:
    return with_cells(lines).select(
        "file_path", F.posexplode("cells").alias("place", "cell")
    )
