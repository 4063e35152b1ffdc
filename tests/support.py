"""Helpers for building small test datasets and comparing Spark results with DuckDB."""

from __future__ import annotations

import gzip
from collections import Counter
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime
from decimal import Decimal
from importlib import import_module
from importlib.util import find_spec
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from tillroll.sources.folders import Folder
from tillroll.sources.tables import SCHEMAS, table_path

SALE = {
    "order_id": 1,
    "line_id": 1,
    "type": "SALE",
    "dt": "2024-03-04T10:00:00",
    "pos_site_id": 1,
    "sku_id": 1,
    "fscldt_id": 1,
    "price_substate_id": 1,
    "sales_units": 1,
    "sales_dollars": 10,
    "discount_dollars": 0,
    "delivered_at": datetime(2024, 3, 5),
}


def make_sale(**overrides) -> dict:
    return SALE | overrides


def create_arrow_table(table_name: str, rows: Sequence[Mapping]) -> pa.Table:
    """Build an Arrow table from ``rows`` using the schema of ``table_name``. Missing columns are set to null."""
    schema_ddl = SCHEMAS[table_name].replace("timestamp_ntz", "timestamp")
    schema = pa.table(duckdb.sql(f"SELECT unnest(NULL::STRUCT({schema_ddl}))")).schema

    def get_value(row: Mapping, field: pa.Field):
        value = row.get(field.name)
        return (
            Decimal(str(value))
            if value is not None and pa.types.is_decimal(field.type)
            else value
        )

    return pa.table(
        {field.name: [get_value(row, field) for row in rows] for field in schema},
        schema=schema,
    )


def create_df(
    spark: SparkSession, table_name: str, rows: Sequence[Mapping]
) -> DataFrame:
    return spark.createDataFrame(
        create_arrow_table(table_name, rows), SCHEMAS[table_name]
    )


def bag(df: DataFrame, *columns: str) -> Counter:
    """Collect the rows as a multiset of tuples."""
    return Counter(map(tuple, df.select(*columns or "*").collect()))


def write_gzip_lines(path: Path, *lines: str, line_end: str = "\n") -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(gzip.compress("".join(line + line_end for line in lines).encode()))


def list_data_files(directory: Path) -> dict[Path, int]:
    """Map each data file under ``directory`` to its modification time, skipping hidden paths as readers do."""
    files = (path for path in directory.rglob("*") if path.is_file())
    visible_files = (
        path
        for path in files
        if not any(part[0] in "._" for part in path.relative_to(directory).parts)
    )
    return {path: path.stat().st_mtime_ns for path in visible_files}


@contextmanager
def stopped_before(
    folder_name: str, raised_as: type[Exception] = InterruptedError
) -> Iterator[None]:
    """Inject and expect a failure just before committing a folder or metadata file with ``folder_name`` in its path."""
    original_adopt = Folder.adopt
    original_commit_note = Folder.commit_note

    def failing_adopt(folder: Folder, staging_folder: Folder) -> None:
        if folder_name in folder.path:
            raise InterruptedError
        original_adopt(folder, staging_folder)

    def failing_commit_note(folder: Folder, name: str, content: object) -> None:
        if folder_name in f"{folder.path}/{name}":
            raise InterruptedError
        original_commit_note(folder, name, content)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(raised_as):
        patch.setattr(Folder, "adopt", failing_adopt)
        patch.setattr(Folder, "commit_note", failing_commit_note)
        yield


class DataSet:
    """A directory of Parquet tables, each registered as a DuckDB view."""

    def __init__(self, data_dir: Path | str):
        self.path = str(data_dir)
        self.database = duckdb.connect()
        for name in SCHEMAS:
            self.database.read_parquet(table_path(self.path, name)).create_view(name)

    @classmethod
    def write(cls, data_dir: Path, **tables: Sequence[Mapping]) -> DataSet:
        """Write the given tables as Parquet. Any table not provided is written empty."""
        data_dir.mkdir(parents=True, exist_ok=True)
        for name in SCHEMAS:
            pq.write_table(
                create_arrow_table(name, tables.get(name, [])),
                table_path(str(data_dir), name),
            )
        return cls(data_dir)

    def table(self, sql: str) -> pa.Table:
        return pa.table(self.database.sql(sql))

    def rows(self, sql: str) -> list[tuple]:
        return self.database.sql(sql).fetchall()

    def tables(self) -> dict[str, list[dict]]:
        return {name: self.table(f"FROM {name}").to_pylist() for name in SCHEMAS}


def get_reference_sql(query: Callable) -> str | None:
    """Return the reference SQL for ``query``, or None if its result has no exact SQL equivalent."""
    is_streaming = query.__module__.startswith("tillroll.streaming")
    module_name = (
        "tillroll.streaming.results_sql" if is_streaming else f"{query.__module__}_sql"
    )
    return (
        getattr(import_module(module_name), query.__name__.upper(), None)
        if find_spec(module_name)
        else None
    )


def assert_same_rows(result: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order. Floats are compared with a tolerance."""
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    float_cols = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_cols = [name for name in actual.column_names if name not in float_cols]
    sort_keys = [(name, "ascending") for name in exact_cols + float_cols]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    if not all(actual[name].equals(expected[name]) for name in exact_cols):
        got, want = (
            Counter(zip(*(table[name].to_pylist() for name in exact_cols)))
            for table in (actual, expected)
        )
        raise AssertionError(
            f"{exact_cols}\nunexpected: {list(got - want)[:5]}\nmissing: {list(want - got)[:5]}"
        )
    for name in float_cols:
        assert actual[name].is_null().equals(expected[name].is_null()), name
        np.testing.assert_allclose(
            actual[name].to_numpy(), expected[name].to_numpy(), 1e-9, 1e-9, err_msg=name
        )
