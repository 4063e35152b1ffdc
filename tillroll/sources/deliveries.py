"""Delivered files: gzipped, pipe-delimited, with one header line, and named after their feed.

They are read into the landing schema, so files, landing tables and streams all share the same parser.
"""

from __future__ import annotations

import posixpath
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.feeds import Feed
from tillroll.functions.periods import to_utc_ntz
from tillroll.operators.frames import estimated_bytes, empty_df
from tillroll.operators.joins import join_lookup
from tillroll.sources import gzip_files
from tillroll.sources.folders import Folder, escape_glob
from tillroll.sources.landing import IS_HEADER, file_name, parse_records
from tillroll.sources.tables import LANDING_SCHEMA

# A gzip file larger than both this and the input size per core is rebalanced right after decompression.
LARGE_GZIP_BYTES = 16 * 1024 * 1024
# Approximate size of a landing line in Parquet. Used only to size restored parts.
STORED_BYTES_PER_LINE = 16
MIN_LINES_PER_PART = 10_000

FILE_SCHEMA = "file_path string, uri string, size bigint, root string"

_PARTS_SCHEMA = "part bigint, file_path string, lines_before bigint, landed_at timestamp_ntz, header string"


@dataclass(frozen=True)
class DeliveredFile:
    """A gzip file at ``uri`` under the inbox ``root``, containing all or part of the delivery ``file_path``."""

    file_path: str
    uri: str
    size: int
    root: str

    @property
    def read_path(self) -> str:
        return escape_glob(unquote(self.uri))

    def belongs_to(self, feed: Feed) -> bool:
        return posixpath.basename(self.file_path) == feed.file_name


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """Recursively list gzip files under ``root`` without opening them. Includes hidden folders such as ``_late``."""
    inbox = Folder(spark, root)
    parts = _read_restored_parts(inbox)
    folders = [inbox] if parts else [inbox, *inbox.hidden_folders()]
    reader = spark.read.format("binaryFile").options(
        recursiveFileLookup=True, pathGlobFilter="*.gz"
    )
    listing = reader.load([escape_glob(folder.path) for folder in folders])
    files_df = listing.selectExpr("_metadata.file_path AS uri", "length AS size")
    resolved_df = (
        _with_part(files_df, parts)
        if parts
        else files_df.withColumn("file_path", _relative_path(inbox))
    )
    return resolved_df.select(
        "file_path", "uri", "size", F.lit(inbox.qualified_path).alias("root")
    )


def find_files(
    spark: SparkSession, root: str, feeds: Sequence[Feed] | None = None
) -> list[DeliveredFile]:
    """Collect :func:`list_files` into a sorted list for selecting scan paths, optionally filtered by ``feeds``."""
    df = list_files(spark, root)
    return [
        DeliveredFile(*row)
        for row in sorted((filter_files_by_feed(df, feeds) if feeds else df).collect())
    ]


def filter_files_by_feed(files_df: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    return files_df.filter(file_name().isin([feed.file_name for feed in feeds]))


def read_lines(spark: SparkSession, files: Sequence[DeliveredFile]) -> DataFrame:
    """Read ``files`` as landing lines. Lines end with LF or CRLF, and ``landed_at`` is the file's modification time.

    Oversized files are rebalanced across the cluster after decompression; other files are not shuffled.
    """
    threshold = max(
        LARGE_GZIP_BYTES,
        sum(file.size for file in files) // spark.sparkContext.defaultParallelism,
    )
    path_groups: dict[tuple[str, bool], list[str]] = {}
    for file in files:
        path_groups.setdefault((file.root, file.size > threshold), []).append(
            file.read_path
        )

    scans = []
    for (root, is_oversized), paths in path_groups.items():
        lines = _map_lines_to_deliveries(
            gzip_files.read_numbered_lines(spark, paths), Folder(spark, root)
        )
        scans.append(lines.hint("rebalance") if is_oversized else lines)
    return reduce(DataFrame.union, scans) if scans else empty_df(spark, LANDING_SCHEMA)


def read_records(
    spark: SparkSession, files: Sequence[DeliveredFile], feed: Feed
) -> DataFrame:
    """Parse the ``files`` belonging to ``feed`` into its declared columns as strings, plus the source line columns."""
    return parse_records(
        read_lines(spark, [file for file in files if file.belongs_to(feed)]), feed
    )


def restore_files(
    lines: DataFrame, root: str, lines_per_part: int | None = None
) -> None:
    """Rebuild the delivered gzip files from landing lines in the new folder ``root``, preserving text and order.

    Gzip is not splittable, so a large file is written as multiple parts, each starting with the header. This
    keeps a single task from reading or writing a whole large delivery, however skewed the input. Parts are named
    by hash because a path can exceed the file name limit, and a manifest table maps them back to their delivery.
    """
    if lines_per_part is None:
        num_tasks = 4 * lines.sparkSession.sparkContext.defaultParallelism
        lines_per_task = estimated_bytes(lines) // STORED_BYTES_PER_LINE // num_tasks
        lines_per_part = min(
            max(lines_per_task, MIN_LINES_PER_PART), gzip_files.MAX_LINES_PER_FILE
        )
    inbox = Folder(lines.sparkSession, root)
    offset = F.expr(
        f"greatest(line_no - 2, 0) DIV {int(lines_per_part)} * {int(lines_per_part)}"
    )
    part_lines = lines.withColumn("lines_before", offset).withColumn(
        "part", F.xxhash64("file_path", "lines_before")
    )

    parts = part_lines.groupBy("part", "file_path", "lines_before").agg(
        F.min("landed_at").alias("landed_at")
    )
    headers = lines.filter(IS_HEADER).selectExpr("file_path", "line_text AS header")
    parts.join(headers, "file_path", "left").write.parquet(_parts_folder(inbox).path)
    (
        part_lines.filter(~F.expr(IS_HEADER))
        .select("part", "line_no", "line_text")
        .union(
            _read_restored_parts(inbox).selectExpr("part", "1", "coalesce(header, '')")
        )
        .repartition("part")
        .sortWithinPartitions("part", "line_no")
        # Use CRLF when the text ends in CR, or readers would strip that CR as part of the line terminator.
        .selectExpr(
            "part", r"if(endswith(line_text, '\r'), line_text || '\r', line_text)"
        )
        .write.mode("append")
        .options(**gzip_files.WRITE_OPTIONS, maxRecordsPerFile=0)
        .partitionBy("part")
        .text(root)
    )


def _map_lines_to_deliveries(lines: DataFrame, inbox: Folder) -> DataFrame:
    """Map physical file positions to the paths and line numbers of the original deliveries."""
    if parts := _read_restored_parts(inbox):
        original_lines = _with_part(lines, parts).filter(
            "position > 1 OR lines_before = 0"
        )
        return original_lines.selectExpr(
            "file_path", "lines_before + position AS line_no", "line_text", "landed_at"
        )
    columns = _relative_path(inbox), "position", "line_text", to_utc_ntz("modified_at")
    return lines.select(*columns).toDF("file_path", "line_no", "line_text", "landed_at")


def _relative_path(inbox: Folder) -> Column:
    # Plus signs are literal in a URI path, so escape them to keep url_decode from turning them into spaces.
    path = F.url_decode(F.replace("uri", F.lit("+"), F.lit("%2B")))
    return F.substr(
        F.replace(path, F.lit(":///"), F.lit(":/")),
        F.lit(len(inbox.qualified_path.rstrip("/")) + 2),
    )


def _parts_folder(inbox: Folder) -> Folder:
    return inbox / "_restored" / "parts"


def _read_restored_parts(inbox: Folder) -> DataFrame | None:
    folder = _parts_folder(inbox)
    return (
        inbox.spark.read.schema(_PARTS_SCHEMA).parquet(escape_glob(folder.path))
        if folder.exists()
        else None
    )


def _with_part(df: DataFrame, parts: DataFrame) -> DataFrame:
    part_id = F.expr("bigint(substring_index(substring_index(uri, '=', -1), '/', 1))")
    return join_lookup(
        df.withColumn("part", part_id), parts.drop("header"), ["part"], skewed=False
    )
