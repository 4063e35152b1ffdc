"""Streaming detection of order lines whose returned units exceed their sold units."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.feeds import TRANSACTIONS
from tillroll.functions.measures import sum_amounts
from tillroll.operators.cleaning import drop_null_keys
from tillroll.operators.frames import union_all
from tillroll.operators.joins import semi_join, join_skewed
from tillroll.operators.order_lines import (
    LINE_KEY,
    ORDERS_PER_RANGE,
    ORIGINAL_LINE_KEY,
    RETURN_LINE_KEY,
    key_by_sold_line,
    order_range,
)
from tillroll.session import work_folder
from tillroll.sources.running_table import MergeOnReadTable
from tillroll.sources.tables import store
from tillroll.sources.versioned_table import VersionedTable
from tillroll.streaming.runner import start, replay_table_as_stream

_LINE_SCHEMA = "order_id bigint, line_id bigint"
_MOVEMENT_SCHEMA = (
    f"{_LINE_SCHEMA}, return_order_id bigint, return_line_id bigint, "
    "sold_units decimal(10,2), returned_units decimal(10,2)"
)
_OVER_RETURN_SCHEMA = f"{_LINE_SCHEMA}, sold_units decimal(10,2), returned_units decimal(18,2), return_lines bigint"
_IS_OVER_RETURNED = "returned_units > sold_units"


class OverReturnedLines:
    """Maintains the over-returned lines in ``listed`` from ``movements``, a narrow table of all sales and returns.

    Only a new return can flag a line, and only a flagged line can be cleared by a late sale, so a micro-batch
    recomputes only its returned or already flagged lines, and reads only their order-range partitions. Resent rows
    are deduplicated, keeping the maximum units.
    """

    SOURCE = TRANSACTIONS.name
    COLUMNS = (*LINE_KEY, *ORIGINAL_LINE_KEY, "sales_units")

    def __init__(
        self, spark: SparkSession, root: str, orders_per_range: int = ORDERS_PER_RANGE
    ):
        def open_table(name: str, schema: str) -> VersionedTable:
            return VersionedTable(
                spark,
                f"{root}/{name}",
                schema,
                "order_range",
                rule=order_range(orders_per_range),
            )

        self.root = root
        self.movements = MergeOnReadTable(open_table("movements", _MOVEMENT_SCHEMA))
        self.listed = MergeOnReadTable(
            open_table("listed", _OVER_RETURN_SCHEMA), _current_over_returns
        )

    def read(self) -> DataFrame:
        return self.listed.read()

    def follow(
        self, transactions: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        return start(
            transactions.select(*self.COLUMNS),
            self.root,
            self.apply_batch,
            trigger_interval,
        )

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.listed.has(batch_id):
            return
        movements_df = key_by_sold_line(drop_null_keys(batch_df, TRANSACTIONS))
        self.movements.append(movements_df, batch_id)

        returned_keys = movements_df.filter("returned_units IS NOT NULL").select(
            *LINE_KEY
        )
        flagged_df = semi_join(
            self.listed.read(self.listed.table.partitions_of(movements_df)),
            movements_df,
            LINE_KEY,
        )
        by_line = union_all(
            [returned_keys, flagged_df.select(*LINE_KEY, "return_lines")]
        ).groupBy(*LINE_KEY)
        with self.listed.table.folder.scratch() as scratch:
            affected_df = store(
                by_line.agg(F.expr("count(return_lines) > 0 AS was_listed")),
                "lines",
                scratch.path,
            )
            history_df = self.movements.stored_rows(
                self.movements.table.partitions_of(affected_df)
            )
            balances_df = _aggregate_line_balances(
                join_skewed(history_df, affected_df, LINE_KEY, "left_semi")
            ).join(affected_df, list(LINE_KEY))
            self.listed.append(
                balances_df.filter(f"was_listed OR {_IS_OVER_RETURNED}"), batch_id
            )


def _current_over_returns(entries: DataFrame) -> DataFrame:
    """Return the lines that are still over-returned. Measures never decrease, so each maximum is the latest value."""
    latest_measures = (
        F.max(measure).alias(measure)
        for measure in ("sold_units", "returned_units", "return_lines")
    )
    return entries.groupBy(*LINE_KEY).agg(*latest_measures).filter(_IS_OVER_RETURNED)


def _aggregate_line_balances(movements_df: DataFrame) -> DataFrame:
    max_sold_units = F.max("sold_units").alias("sold_units")
    return (
        movements_df.groupBy(*LINE_KEY, *RETURN_LINE_KEY)
        .agg(max_sold_units, F.max("returned_units").alias("returned_units"))
        .groupBy(*LINE_KEY)
        .agg(
            max_sold_units,
            *sum_amounts("returned_units"),
            F.count("returned_units").alias("return_lines"),
        )
        .fillna({"sold_units": 0})
    )


def stream_over_returned_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the transactions and return the lines that are over-returned once the stream finishes.

    A return that arrives before its sale flags the line until the sale arrives.
    """
    job = OverReturnedLines(spark, work_folder(spark, "over_returned_lines"))
    job.follow(
        replay_table_as_stream(spark, data_dir, job.SOURCE, job.COLUMNS)
    ).awaitTermination()
    return job.read()
