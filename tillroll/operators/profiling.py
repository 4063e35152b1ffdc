"""Exact statistics for every column of a table, computed in a single scan."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.parsing import get_base_type
from tillroll.operators.frames import literal_rows

# Each data type is unpivoted into its own typed value column to avoid casting values to strings.
_VALUE_COLUMNS_BY_TYPE = {
    "bigint": ("whole", "bigint"),
    "decimal": ("amount", "decimal(18,4)"),
    "string": ("text", "string"),
}
_RANGE_TYPE = "decimal(23,4)"


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per bigint, decimal or string column of ``df`` with its null count, distinct count and range.

    ``min_value`` and ``max_value`` are set for numeric columns and ``max_length`` for strings. ``wide_rows``
    counts the values of a bigint column that do not fit in a 32-bit integer.
    """
    is_null = F.isnull("whole") & F.isnull("amount") & F.isnull("text")
    overflows_int32 = ~F.col("whole").between(-(2**31), 2**31 - 1)
    stats = (
        _value_counts(df)
        .groupBy("place")
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(F.when(is_null, F.col("count"))).alias("null_rows"),
            F.count_if(~is_null).alias("distinct_values"),
            F.coalesce(F.min("whole"), F.min("amount"))
            .cast(_RANGE_TYPE)
            .alias("min_value"),
            F.coalesce(F.max("whole"), F.max("amount"))
            .cast(_RANGE_TYPE)
            .alias("max_value"),
            F.max(F.length("text")).alias("max_length"),
            F.sum(F.when(overflows_int32, F.col("count"))).alias("wide_rows"),
        )
    )
    column_metadata = literal_rows(
        df.sparkSession,
        (
            dict(place=position, column_name=name, data_type=data_type)
            for position, (name, data_type) in enumerate(df.dtypes)
        ),
        "place int, column_name string, data_type string",
    )
    return (
        column_metadata.join(stats, "place", "left")
        .fillna(0, ["row_count", "null_rows", "distinct_values"])
        .withColumn(
            "wide_rows",
            F.when(F.col("data_type") == "bigint", F.zeroifnull("wide_rows")),
        )
        .drop("place", "data_type")
    )


def _value_counts(df: DataFrame) -> DataFrame:
    """Count the occurrences of each value in each column. ``place`` is the column's position in the schema."""
    null_columns = {
        value_column: F.lit(None).cast(value_type)
        for value_column, value_type in _VALUE_COLUMNS_BY_TYPE.values()
    }
    stack_args = []
    for position, (name, data_type) in enumerate(df.dtypes):
        value_column, value_type = _VALUE_COLUMNS_BY_TYPE[get_base_type(data_type)]
        stack_args += [
            F.lit(position),
            *(null_columns | {value_column: F.col(name).cast(value_type)}).values(),
        ]
    unpivoted = df.select(
        F.stack(F.lit(len(df.columns)), *stack_args).alias("place", *null_columns)
    )
    return unpivoted.groupBy(unpivoted.columns).count()
