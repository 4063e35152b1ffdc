"""Aggregate tables updated incrementally from a transaction stream. Late-arriving rows are always included."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.feeds import CALENDAR, TRANSACTIONS
from tillroll.functions.measures import AMOUNTS, TOTALS, sum_amounts
from tillroll.functions.parsing import parse
from tillroll.functions.periods import hour_start
from tillroll.functions.predicates import all_not_null
from tillroll.jobs import weekly
from tillroll.operators.rollup import WEEKLY_GROUP
from tillroll.session import work_folder
from tillroll.sources.clustered import slot_sql
from tillroll.sources.running_table import MergeOnReadTable
from tillroll.sources.tables import read_table
from tillroll.sources.versioned_table import VersionedTable
from tillroll.streaming.runner import start, replay_table_as_stream

_SITE_HOUR_KEYS = ["pos_site_id", "hour_start"]
_HOURLY_SCHEMA = (
    "pos_site_id bigint, hour_start timestamp_ntz, row_count bigint, "
    "total_sales_units decimal(18,2), total_sales_dollars decimal(18,2)"
)


class WeeklySalesAggregator:
    """Adds the totals of each micro-batch to the weekly sales ``table``."""

    SOURCE = TRANSACTIONS.name
    COLUMNS = (
        "fscldt_id",
        "pos_site_id",
        "sku_id",
        "price_substate_id",
        "type",
        *AMOUNTS,
    )

    def __init__(self, spark: SparkSession, root: str, calendar: DataFrame):
        self.root = root
        self.calendar = calendar
        self.table = MergeOnReadTable(
            weekly.open_weekly_table(spark, f"{root}/weekly_sales"),
            _aggregate_weekly_totals,
        )

    def read(self) -> DataFrame:
        return self.table.read()

    def follow(
        self, transactions: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        return start(
            transactions.select(*self.COLUMNS),
            self.root,
            self.apply_batch,
            trigger_interval,
        )

    def apply_batch(self, rows: DataFrame, batch_id: int) -> None:
        self.table.append(
            weekly.weekly_totals_with_timestamp(rows, self.calendar), batch_id
        )


class HourlySiteSalesAggregator:
    """Adds the totals of each micro-batch to a ``table`` of sales by site and hour of POS event time."""

    SOURCE = TRANSACTIONS.name
    COLUMNS = ("pos_site_id", "dt", "sales_units", "sales_dollars")

    def __init__(self, spark: SparkSession, root: str):
        month_slot = slot_sql("12 * year(hour_start) + month(hour_start)")
        hourly_table = VersionedTable(
            spark, f"{root}/hourly_sales", _HOURLY_SCHEMA, "month_slot", rule=month_slot
        )
        self.root = root
        self.table = MergeOnReadTable(hourly_table, _aggregate_hourly_totals)

    def read(self) -> DataFrame:
        return self.table.read()

    def follow(
        self, transactions: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        sales_df = transactions.withColumn(
            "till_time", parse("dt", "timestamp_ntz")
        ).select(
            "pos_site_id",
            hour_start("till_time").alias("hour_start"),
            F.lit(1).alias("row_count"),
            F.col("sales_units").alias("total_sales_units"),
            F.col("sales_dollars").alias("total_sales_dollars"),
        )
        return start(sales_df, self.root, self.apply_batch, trigger_interval)

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.append(
            _aggregate_hourly_totals(batch_df.filter(all_not_null(_SITE_HOUR_KEYS))),
            batch_id,
        )


def _aggregate_weekly_totals(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*WEEKLY_GROUP).agg(
        *sum_amounts(*TOTALS), F.max("last_updated").alias("last_updated")
    )


def _aggregate_hourly_totals(rows: DataFrame) -> DataFrame:
    agg_exprs = [
        F.sum("row_count").alias("row_count"),
        *sum_amounts("total_sales_units", "total_sales_dollars"),
    ]
    return rows.groupBy(_SITE_HOUR_KEYS).agg(*agg_exprs)


def stream_weekly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the transactions into an empty weekly sales table and return it once the stream finishes."""
    job = WeeklySalesAggregator(
        spark,
        work_folder(spark, "streamed_weeks"),
        read_table(spark, data_dir, CALENDAR),
    )
    job.follow(
        replay_table_as_stream(spark, data_dir, job.SOURCE, job.COLUMNS)
    ).awaitTermination()
    return job.read().drop("last_updated")


def stream_hourly_site_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the transactions into a table of sales by site and hour and return it once the stream finishes.

    Hours are based on POS event time in UTC. Rows without a site or a valid event time are dropped.
    """
    job = HourlySiteSalesAggregator(spark, work_folder(spark, "streamed_hours"))
    job.follow(
        replay_table_as_stream(spark, data_dir, job.SOURCE, job.COLUMNS)
    ).awaitTermination()
    return job.read()
