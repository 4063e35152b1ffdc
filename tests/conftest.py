from __future__ import annotations

import os
from pathlib import Path

import pytest

from tests.awkward_data import generate_edge_case_tables
from tests.support import DataSet
from tillroll.session import session_builder


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a SparkSession with task retries and a DST time zone. Results must not depend on the time zone."""
    temp_dir = tmp_path_factory.mktemp("spark")
    session = (
        session_builder()
        .master("local[*, 2]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.sql.warehouse.dir", str(temp_dir / "warehouse"))
        .config("spark.checkpoint.dir", str(temp_dir / "shared"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def set_conf(spark):
    """Override Spark config values for one test and restore them afterwards."""
    original_conf = {}

    def override_conf(key: str, value) -> None:
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def as_if_large(set_conf, monkeypatch):
    """Force the large-table code paths on small tables: no broadcast joins, many tasks, salted keys."""
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", False)
    monkeypatch.setattr("tillroll.operators.joins.HOT_KEY_SAMPLE", 0.5)
    monkeypatch.setattr("tillroll.sources.deliveries.LARGE_GZIP_BYTES", 0)


@pytest.fixture(scope="session")
def tables_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small(tables_root) -> DataSet:
    return DataSet(tables_root / "sf0.001")


@pytest.fixture(scope="session")
def medium(tables_root) -> DataSet:
    return DataSet(tables_root / "sf0.01")


@pytest.fixture(scope="session")
def large(tables_root) -> DataSet:
    return DataSet(tables_root / "sf0.1")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> DataSet:
    return DataSet.write(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> DataSet:
    return DataSet.write(tmp_path_factory.mktemp("empty"))
