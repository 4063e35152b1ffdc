"""Landing tables, which store delivered files as one row per text line."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.feeds import ALL_FEEDS, Feed
from tillroll.functions.cells import split_cells
from tillroll.functions.constants import typed_literal
from tillroll.operators.frames import union_all
from tillroll.sources.tables import read_table

LINE_COLUMNS = ("file_path", "line_no", "line_text", "landed_at")
IS_HEADER = "line_no = 1"
IS_RECORD = "line_no <> 1 AND trim(line_text) <> ''"


def read_landing(
    spark: SparkSession, data_dir: str, *, with_later: bool = False
) -> DataFrame:
    """Read all landing lines as ``file_path``, ``line_no``, ``line_text`` and ``landed_at``.

    Set ``with_later`` to also read later deliveries, which include resent files.
    """
    tables = [
        "landing_lines",
        "landing_lookup_lines",
        *(["landing_later_lines"] if with_later else []),
    ]
    return union_all(read_table(spark, data_dir, table) for table in tables)


def file_name() -> Column:
    """Return the basename of ``file_path``."""
    return F.substring_index("file_path", "/", -1)


def filter_lines_by_feed(
    lines: DataFrame, feeds: Sequence[Feed] = ALL_FEEDS
) -> DataFrame:
    """Filter to lines whose file name matches one of ``feeds``, and add the feed name as ``feed``."""
    feed_by_file = typed_literal(
        {feed.file_name: feed.name for feed in feeds}, "map<string, string>"
    )
    # This predicate is pushed down to the Parquet scan, which skips the row groups of other feeds.
    candidates = lines.filter(
        " OR ".join(f"endswith(file_path, '{feed.file_name}')" for feed in feeds)
    )
    return candidates.withColumn(
        "feed", F.try_element_at(feed_by_file, file_name())
    ).filter("feed IS NOT NULL")


def declared_names() -> Column:
    """Return the array of column names declared by each line's ``feed``."""
    columns_by_feed = typed_literal(
        {feed.name: feed.columns for feed in ALL_FEEDS}, "map<string, array<string>>"
    )
    return F.try_element_at(columns_by_feed, "feed")


def with_cells(lines: DataFrame) -> DataFrame:
    """Split ``line_text`` into fields and add them as the ``cells`` array column."""
    # Wrapping the split in a generator evaluates it once; a plain projection would be inlined into every filter.
    return lines.withColumn("cells", F.explode(F.array(split_cells("line_text"))))


def parse_records(lines: DataFrame, feed: Feed) -> DataFrame:
    """Parse a feed's data lines into its declared columns as strings, followed by ``LINE_COLUMNS``.

    Fields are mapped by position. Any extra fields are ignored, and missing or empty fields become null.
    """
    field_exprs = [
        f"nullif(get(cells, {index}), '') AS {name}"
        for index, name in enumerate(feed.columns)
    ]
    return with_cells(lines.filter(IS_RECORD)).selectExpr(*field_exprs, *LINE_COLUMNS)
