"""Infer the schemas of delivered files and register them as catalog tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.feeds import ALL_FEEDS, Feed
from tillroll.operators.headers import (
    inferred_columns,
    merge_inferred_columns,
    values_by_name,
)
from tillroll.session import run_in_parallel, unique_name
from tillroll.sources import catalog
from tillroll.sources.folders import Folder
from tillroll.sources.landing import filter_lines_by_feed

INFERRED_COLUMNS_TABLE = "inferred_columns"


def crawl(
    lines_df: DataFrame, root: str, database: str, feeds: Sequence[Feed] = ALL_FEEDS
) -> DataFrame:
    """Infer the columns of every file in ``lines_df``, register them in ``database`` and return them per file.

    ``<database>.inferred_columns`` stores the inferred columns. ``<database>.<feed>`` stores the feed's records,
    using the union of its header columns, each with the narrowest type that fits all its values. Rerunning
    replaces the tables. A single malformed cell can widen a type, so loads always use the declared schema instead.
    """
    spark = lines_df.sparkSession
    folder = Folder(spark, root)
    catalog.create_schema(database, folder)

    def register_table(name: str, df: DataFrame) -> DataFrame:
        return catalog.replace_table(
            catalog.identifier(database, name), df, folder / name / unique_name("crawl")
        )

    inferred_df = register_table(INFERRED_COLUMNS_TABLE, inferred_columns(lines_df))
    schemas: dict[str, dict[str, str]] = {}
    for feed_name, column_name, data_type in merge_inferred_columns(
        filter_lines_by_feed(inferred_df, feeds)
    ).collect():
        schemas.setdefault(feed_name, {})[column_name] = data_type

    def register_feed(feed: Feed) -> None:
        records_df = values_by_name(
            filter_lines_by_feed(lines_df, [feed]),
            filter_lines_by_feed(inferred_df, [feed]),
            schemas[feed.name],
        )
        register_table(feed.name, _apply_header_names(records_df, schemas[feed.name]))

    run_in_parallel(
        spark, register_feed, [feed for feed in feeds if feed.name in schemas]
    )
    return inferred_df


def _apply_header_names(df: DataFrame, schema: Mapping[str, str]) -> DataFrame:
    """Rename columns to their header names, storing each header in the column comment.

    Spark column names are case-insensitive, so names that would collide get an underscore suffix.
    """
    columns, used_names = [], set()
    for column, header in zip(df.columns, schema):
        name = header
        while name.upper().lower() in used_names:
            name += "_"
        used_names.add(name.upper().lower())
        columns.append(F.col(column).alias(name, metadata={"comment": header}))
    return df.select(*columns)
