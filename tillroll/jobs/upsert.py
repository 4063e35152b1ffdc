"""Fact tables with one row per key, kept current by upserting deliveries into them.

The partition column is derived from the key, so a merge reads and rewrites only the partitions of the
incoming keys. The merged values are unaffected by out-of-order or duplicate deliveries.
``inserted_in`` is the table version in which the key was first inserted.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.feeds import COSTS, TRANSACTIONS
from tillroll.functions.predicates import all_not_null
from tillroll.operators.cleaning import drop_null_keys
from tillroll.operators.frames import distinct_periods
from tillroll.operators.joins import semi_join
from tillroll.operators.order_lines import ORDERS_PER_RANGE, order_range
from tillroll.operators.rollup import pruned_to_days
from tillroll.sources.batch_table import BatchTable
from tillroll.sources.clustered import slot_sql
from tillroll.sources.tables import received_schema, store
from tillroll.sources.versioned_table import Version, VersionedTable

# Sort order for deduplicating order lines: the row with the greatest values in these columns is kept.
_LINE_PRECEDENCE_COLUMNS = [
    "delivered_at",
    *(column for column in TRANSACTIONS.columns if column not in TRANSACTIONS.key),
]
_COST_COLUMNS = [column for column in COSTS.columns if column not in COSTS.key]


class KeyedTransactions:
    """The latest delivered record per order line. Ties are broken by the non-key columns, descending, nulls last."""

    def __init__(
        self, spark: SparkSession, root: str, orders_per_range: int = ORDERS_PER_RANGE
    ):
        schema = received_schema(TRANSACTIONS)
        partition_expr = order_range(orders_per_range)
        self.table = VersionedTable(
            spark,
            f"{root}/lines",
            f"{schema}, inserted_in int",
            "order_range",
            rule=partition_expr,
        )
        self.keyless = BatchTable(spark, f"{root}/keyless", schema)
        self._day_ranges = BatchTable(
            spark, f"{root}/day_ranges", "fscldt_id bigint, order_range bigint"
        )

    def merge(
        self,
        deliveries: DataFrame,
        batch: int,
        before_commit: Callable[[Version, DataFrame], object] | None = None,
    ) -> Version:
        """Upsert ``deliveries`` in one commit. Rows with a null key are quarantined under ``batch``.

        The ``before_commit`` callback receives the pending version and the matched existing rows. It must read
        those rows before returning.
        """
        # The initial load is the full history and has no rows to match, so staging it would cost more than it saves.
        if not self.table.current().served:
            return self._merge(deliveries, batch, before_commit)
        # Stage incremental loads: they are usually a filter over all received data, which each step would rescan.
        with self.table.folder.scratch() as scratch:
            return self._merge(
                store(deliveries, "deliveries", scratch.path), batch, before_commit
            )

    def delivered_days(self, batch: int) -> DataFrame:
        """Return the ``fscldt_id`` values recorded for ``batch``, including for null-key rows. Not deduplicated."""
        return (
            self._day_ranges.read([batch])
            .select("fscldt_id")
            .union(self.keyless.read([batch]).select("fscldt_id"))
        )

    def on_days(self, version: Version, days: DataFrame) -> DataFrame:
        """Return the order lines for ``days``, scanning only partitions that ever received a line for those days."""
        order_ranges = distinct_periods(
            semi_join(self._day_ranges.read(), days, ["fscldt_id"]), "order_range"
        )
        return pruned_to_days(version.read(order_ranges), days)

    def _merge(
        self,
        deliveries: DataFrame,
        batch: int,
        before_commit: Callable[[Version, DataFrame], object] | None,
    ) -> Version:
        key_columns = TRANSACTIONS.key
        self.keyless.append(deliveries.filter(~all_not_null(key_columns)), batch)
        new = drop_null_keys(deliveries, TRANSACTIONS)
        self._day_ranges.append(
            new.selectExpr("fscldt_id", f"{self.table.rule} AS order_range").distinct(),
            batch,
        )
        current = self.table.current()
        order_ranges = distinct_periods(self._day_ranges.read([batch]), "order_range")
        # Spark infers this filter only for matched rows. Applying it to all lets both joins share a scan and shuffle.
        stored = drop_null_keys(current.read(order_ranges), TRANSACTIONS)

        def call_before_commit(pending_version: Version) -> None:
            before_commit(pending_version, semi_join(stored, new, key_columns))

        merged = _upsert(
            stored,
            new,
            key_columns,
            partial(_merge_latest_lines, version=current.number + 1),
        )
        return current.overwrite(
            merged,
            order_ranges,
            before_commit=call_before_commit if before_commit else None,
        )


class KeyedCosts:
    """One row per day and SKU with the latest non-null value of each cost. A null never overwrites a value."""

    def __init__(self, spark: SparkSession, root: str):
        timestamp_fields = ", ".join(
            f"{cost}_delivered_at timestamp_ntz" for cost in _COST_COLUMNS
        )
        schema = f"{received_schema(COSTS)}, {timestamp_fields}, inserted_in int"
        self.table = VersionedTable(
            spark, root, schema, "day_slot", rule=slot_sql("fscldt_id")
        )

    def merge(self, deliveries: DataFrame) -> Version:
        """Upsert ``deliveries`` in one commit. Rows with a null key are dropped."""
        new = drop_null_keys(deliveries, COSTS)
        current = self.table.current()
        day_slots = self.table.partitions_of(new)
        merged = _upsert(
            current.read(day_slots),
            new,
            COSTS.key,
            partial(_merge_latest_costs, version=current.number + 1),
        )
        return current.overwrite(merged, day_slots)


def _upsert(
    stored: DataFrame,
    new: DataFrame,
    key_columns: Sequence[str],
    merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
) -> DataFrame:
    """Merge new rows with the matching stored rows using ``merge_fn``. Unmatched stored rows are kept unchanged."""
    unmatched = stored.join(
        new.select(*key_columns).distinct(), list(key_columns), "left_anti"
    )
    return unmatched.unionByName(merge_fn(semi_join(stored, new, key_columns), new))


def _merge_latest_lines(stored: DataFrame, new: DataFrame, version: int) -> DataFrame:
    key_columns = list(TRANSACTIONS.key)
    value_struct = F.struct(*_LINE_PRECEDENCE_COLUMNS)
    # Spark applies the rank limit before the shuffle, so each task emits one row even for a heavily duplicated key.
    rank = F.row_number().over(
        Window.partitionBy(*key_columns).orderBy(*map(F.desc, _LINE_PRECEDENCE_COLUMNS))
    )
    deduplicated = (
        new.withColumn("rank", rank)
        .filter("rank = 1")
        .select(*key_columns, value_struct.alias("new"))
    )
    return (
        deduplicated.join(
            stored.select(*key_columns, value_struct.alias("old"), "inserted_in"),
            key_columns,
            "full",
        )
        .withColumn("latest", F.greatest("old", "new"))
        .select(*key_columns, "latest.*", "inserted_in")
        .fillna({"inserted_in": version})
    )


def _merge_latest_costs(stored: DataFrame, new: DataFrame, version: int) -> DataFrame:
    timestamp_columns = {
        f"{cost}_delivered_at": F.col("delivered_at") for cost in _COST_COLUMNS
    }
    combined = stored.unionByName(
        new.withColumns({**timestamp_columns, "inserted_in": F.lit(version)})
    )
    latest_non_null_costs = [
        F.max(F.when(F.isnotnull(cost), F.struct(f"{cost}_delivered_at", cost))).alias(
            f"latest_{cost}"
        )
        for cost in _COST_COLUMNS
    ]
    return (
        combined.groupBy(*COSTS.key)
        .agg(
            *latest_non_null_costs,
            F.max("delivered_at").alias("delivered_at"),
            F.min("inserted_in").alias("inserted_in"),
        )
        .select(
            *COSTS.key,
            *(f"latest_{cost}.*" for cost in _COST_COLUMNS),
            "delivered_at",
            "inserted_in",
        )
    )
