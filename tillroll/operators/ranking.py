"""Ranks, running totals and medians over groups of any size.

A window function processes an entire group in one task. To avoid that, each group is range-partitioned into
slices. The per-slice totals give each slice its starting offset, so the row-level window only spans one slice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.joins import join_lookup
from tillroll.sources.tables import store

SortOrder = Sequence[Column | str]


def with_range_slices(
    df: DataFrame, group_by: Sequence[str], order_by: SortOrder
) -> DataFrame:
    """Add a ``slice`` id that increases with ``order_by`` within each group. Each slice is sized for about one task."""
    # Range boundaries are resampled on every execution, so materialize the result to keep slice ids stable.
    return store(
        df.repartitionByRange(*group_by, *order_by).withColumn(
            "slice", F.spark_partition_id()
        ),
        "slices",
    )


def with_running_totals(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: SortOrder,
    **measures: Column | str,
) -> DataFrame:
    """Add an inclusive running total ``running_<name>`` and a group total ``group_<name>`` for each measure.

    ``df`` must have a ``slice`` column that increases with ``order_by``. A running total of 1 gives the row number.
    """
    # Structs with null fields compare equal in a join, so this join key is null-safe.
    keyed = df.withColumn("slice_key", F.struct(*group_by, "slice"))
    offsets = keyed.groupBy("slice_key").agg(
        *(F.sum(measure).alias(name) for name, measure in measures.items())
    )
    group_window = Window.partitionBy(*(f"slice_key.{column}" for column in group_by))
    offset_window = group_window.orderBy("slice_key.slice")
    offsets = offsets.select(
        "slice_key",
        *(
            (F.sum(name).over(offset_window) - F.col(name)).alias(f"before_{name}")
            for name in measures
        ),
        *(F.sum(name).over(group_window).alias(f"group_{name}") for name in measures),
    )

    slice_window = Window.partitionBy("slice_key").orderBy(*order_by)
    running_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running_totals = {
        f"running_{name}": F.col(f"before_{name}") + F.sum(measure).over(running_window)
        for name, measure in measures.items()
    }
    joined = join_lookup(keyed, offsets, ["slice_key"], "inner", skewed=False)
    return joined.withColumns(running_totals).drop(
        "slice_key", "slice", *(f"before_{name}" for name in measures)
    )


def median_of(value_column: str, weight_name: str) -> Column:
    """Return an aggregate for the exact weighted median. Requires running and group totals for ``weight_name``."""
    doubled_running_weight = 2 * F.col(f"running_{weight_name}")
    total_weight = F.col(f"group_{weight_name}")
    lower_median = F.min(
        F.when(doubled_running_weight >= total_weight, F.col(value_column))
    )
    upper_median = F.min(
        F.when(doubled_running_weight > total_weight, F.col(value_column))
    )
    return (lower_median + upper_median).cast("double") / 2
