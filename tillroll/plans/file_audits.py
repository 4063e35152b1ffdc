"""Data quality audits of delivered files, with each finding traced to its source file and line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.feeds import ALL_FEEDS, Feed
from tillroll.jobs.crawl import crawl
from tillroll.jobs.staging import newest_error_first
from tillroll.operators import headers, line_checks
from tillroll.operators.frames import empty_df, union_all
from tillroll.operators.load_errors import TOO_LONG, clean_with_lineage
from tillroll.plans.inputs import create_empty_staging
from tillroll.session import run_in_parallel, unique_name, work_folder
from tillroll.sources.catalog import identifier, text_literal
from tillroll.sources.landing import (
    IS_RECORD,
    filter_lines_by_feed,
    read_landing,
    parse_records,
)
from tillroll.sources.tables import store


def infer_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each delivered file's column names and types from its content, and register them in the catalog.

    Returns one row per file and header column. All records are scanned, so a single non-numeric value
    widens a numeric column to string.
    """
    return crawl(
        read_landing(spark, data_dir),
        work_folder(spark, "catalog"),
        unique_name("crawled"),
    )


def query_crawled_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crawl all deliveries into one catalog table per feed, and profile each column by querying its table.

    Columns are resolved by header name, which handles reordered, added and missing columns. Values that differ
    only in formatting, such as 1.5 and 1.50, count as one distinct value.
    """
    database = unique_name("crawled")
    crawl(
        read_landing(spark, data_dir, with_later=True),
        work_folder(spark, "catalog"),
        database,
    )

    def unpivot_feed(feed: Feed) -> DataFrame:
        table = spark.table(identifier(database, feed.name))
        stack_rows = []
        for field in table.schema:
            # Adding zero normalizes -0.0 to 0.0 before the cast to string.
            value_expr = identifier(field.name) + (
                " + 0" if field.dataType.typeName() == "double" else ""
            )
            stack_rows.append(
                f"{text_literal(field.metadata['comment'])}, typeof({value_expr}), string({value_expr})"
            )
        stack_expr = f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (column_name, column_type, value)"
        return table.selectExpr(f"'{feed.name}' AS feed", stack_expr)

    crawled_feeds = [
        feed
        for feed in ALL_FEEDS
        if spark.catalog.tableExists(identifier(database, feed.name))
    ]
    empty_values = empty_df(
        spark, "feed string, column_name string, column_type string, value string"
    )
    value_counts = (
        union_all([empty_values, *map(unpivot_feed, crawled_feeds)])
        .groupBy(empty_values.columns)
        .count()
    )
    return value_counts.groupBy(
        "feed", "column_name", F.expr("replace(column_type, '_ntz') AS column_type")
    ).agg(
        F.sum("count").alias("row_count"),
        F.expr("sum(if(value IS NULL, 0, count)) AS filled_rows"),
        F.count("value").alias("distinct_values"),
    )


def ragged_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine records with too many or too few fields, which the cleaning job accepts silently."""
    return store(
        line_checks.ragged_records(read_landing(spark, data_dir)),
        "ragged_quarantine",
        output_dir,
    )


def uncastable_cells(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List the cells that would become null when cast to their declared type, and quarantine their records."""
    invalid_df = line_checks.invalid_cells(read_landing(spark, data_dir))
    return store(invalid_df, "invalid_cell_quarantine", output_dir).drop("line_text")


def header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect headers that differ from the declared schema, since positional parsing misreads such files.

    Returns one row per file and position at which a column is missing, moved, extra or renamed.
    """
    return headers.drifted_headers(read_landing(spark, data_dir))


def load_errors_top5(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the landed records and return the five latest max-length violations from the load error log."""
    lines = read_landing(spark, data_dir)
    staging = create_empty_staging(
        spark, [feed for feed in ALL_FEEDS if feed.text_limits]
    )

    def load_feed(feed: Feed) -> None:
        staging.load(
            feed,
            clean_with_lineage(
                parse_records(filter_lines_by_feed(lines, [feed]), feed), feed
            ),
            batch=1,
        )

    run_in_parallel(spark, load_feed, staging.feeds)
    rank = (
        F.row_number().over(Window.orderBy(*newest_error_first())).alias("error_rank")
    )
    columns = (
        "landed_at",
        "file_path",
        "line_no",
        "feed",
        "column_name",
        "max_length",
        "cell_value",
    )
    return staging.latest_errors(5, TOO_LONG).select(rank, *columns)


def delivery_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records in each delivered file that are exact duplicates of previously sent records.

    Loads are append-only and keys are not enforced, so a file resent under a new path double-counts its sales.
    The first occurrence of a record, ordered by landing time and then path, counts as new; the rest count as resent.
    """
    lines = filter_lines_by_feed(read_landing(spark, data_dir, with_later=True))
    record_counts = lines.groupBy("file_path", "feed").agg(
        F.count_if(F.expr(IS_RECORD)).alias("record_count")
    )
    # The rank limit is applied before the shuffle, and the leading hash avoids string comparisons in the sort.
    dedup_window = Window.partitionBy(
        F.xxhash64("line_text"), "feed", "line_text"
    ).orderBy("landed_at", "file_path")
    deduped_df = (
        lines.filter(IS_RECORD)
        .withColumn("copy_no", F.row_number().over(dedup_window))
        .filter("copy_no = 1")
    )
    return (
        record_counts.join(
            deduped_df.groupBy("file_path").agg(F.count("*").alias("new_records")),
            "file_path",
            "left",
        )
        .fillna({"new_records": 0})
        .withColumn("resent_records", F.col("record_count") - F.col("new_records"))
    )
