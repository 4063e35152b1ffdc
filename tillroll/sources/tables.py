"""Plain Parquet tables, each stored as ``<data_dir>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.feeds import CALENDAR, FACTS, PRICE_STATES, PRODUCTS, SITES, STORES, Feed
from tillroll.session import work_folder
from tillroll.sources.folders import escape_glob

# The other three feeds are only available as delivered files.
STORED_FEEDS = (*FACTS, CALENDAR, PRODUCTS, SITES, STORES, PRICE_STATES)

LANDING_SCHEMA = (
    "file_path string, line_no bigint, line_text string, landed_at timestamp_ntz"
)
WEEKLY_SCHEMA = (
    "pos_site_id bigint, sku_id bigint, fsclwk_id bigint, price_substate_id bigint, type string, "
    "total_sales_units decimal(18,2), total_sales_dollars decimal(18,2), "
    "total_discount_dollars decimal(18,2), last_updated timestamp_ntz"
)


def unparsed_schema(feed: Feed) -> str:
    """Return the feed's schema with timestamps left as the raw strings sent by the POS terminals."""
    return feed.schema.replace("timestamp_ntz", "string")


def received_schema(feed: Feed) -> str:
    """Return the feed's unparsed schema plus the ``delivered_at`` arrival timestamp."""
    return f"{unparsed_schema(feed)}, delivered_at timestamp_ntz"


SCHEMAS = {
    **{
        feed.name: received_schema(feed) if feed in FACTS else feed.schema
        for feed in STORED_FEEDS
    },
    "weekly_sales_prior": WEEKLY_SCHEMA,
    "landing_lines": LANDING_SCHEMA,
    "landing_lookup_lines": LANDING_SCHEMA,
    "landing_later_lines": LANDING_SCHEMA,
    "hier_clnd_corrections": received_schema(CALENDAR),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str | Feed) -> DataFrame:
    """Read a table with its declared schema, avoiding a schema inference job."""
    name = table.name if isinstance(table, Feed) else table
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def store(rows: DataFrame, name: str, output_dir: str | None = None) -> DataFrame:
    """Write ``rows`` to a new table and return a DataFrame that reads from it.

    Without ``output_dir``, the table is written to a new shared working directory. Jobs also use this as a
    checkpoint to truncate lineage: the result survives executor loss.
    """
    spark = rows.sparkSession
    path = table_path(output_dir or work_folder(spark, name), name)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(escape_glob(path))
