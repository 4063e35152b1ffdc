"""DDL helpers for the session catalog. All statements are safe to rerun."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from tillroll.sources.folders import Folder


def identifier(*parts: str) -> str:
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def text_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def create_schema(name: str, folder: Folder) -> None:
    location = text_literal(folder.qualified_path)
    folder.spark.sql(
        f"CREATE SCHEMA IF NOT EXISTS {identifier(name)} LOCATION {location}"
    )


def create_table(
    table: str,
    columns: Mapping[str, str],
    folder: Folder,
    partition_columns: Iterable[str] = (),
    comment: str = "",
) -> None:
    """Create an external Parquet table at ``folder`` from a mapping of column names to types."""
    columns_sql = ", ".join(
        f"{identifier(name)} {data_type}" for name, data_type in columns.items()
    )
    partition_sql = ", ".join(partition_columns)
    folder.spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({columns_sql}) USING parquet "
        + (f"PARTITIONED BY ({partition_sql}) " if partition_sql else "")
        + f"LOCATION {text_literal(folder.create().qualified_path)} COMMENT {text_literal(comment)}"
    )


def replace_table(table: str, df: DataFrame, folder: Folder) -> DataFrame:
    """Write ``df`` to a new ``folder`` and register it as ``table``. The replaced table's files are retained."""
    spark = df.sparkSession
    df.write.parquet(folder.path)
    if spark.catalog.tableExists(table):
        if spark.catalog.getTable(table).tableType != "EXTERNAL":
            raise ValueError(
                f"{table} is not an external table, so replacing it could remove its data."
            )
        spark.sql(f"DROP TABLE {table}")
    return spark.catalog.createTable(table, folder.qualified_path, "parquet", df.schema)


def add_partitions(
    spark: SparkSession, table: str, partition_specs: Iterable[str]
) -> None:
    """Register existing partition folders in the catalog, given specs such as ``batch = 3``."""
    clauses = " ".join(f"PARTITION ({spec})" for spec in partition_specs)
    if clauses:
        spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {clauses}")
