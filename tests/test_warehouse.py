"""Tests for atomic multi-table publishing: failures, restarts and file withdrawal. All data is synthetic."""

from collections import Counter
from datetime import datetime

import pytest

from tests.support import bag, write_gzip_lines, stopped_before, list_data_files
from tillroll.cli import main
from tillroll.feeds import CALENDAR, TRANSACTIONS
from tillroll.jobs.warehouse import WarehouseSnapshot, Warehouse
from tillroll.sources.deliveries import list_files
from tillroll.sources.folders import Folder

MONDAY = datetime(2024, 4, 1)
TUESDAY = datetime(2024, 4, 2)


def write_transaction_file(inbox, subdir: str, *days: int, kind: str = "SALE") -> str:
    write_gzip_lines(
        inbox / subdir / TRANSACTIONS.file_name,
        "header",
        *(f"1|1|{kind}||7|8|{day}|1|1|10" for day in days),
    )
    return f"{subdir}/{TRANSACTIONS.file_name}"


def weeks(snapshot: WarehouseSnapshot) -> dict:
    return {
        row.fsclwk_id: (row.total_sales_dollars, row.last_updated)
        for row in snapshot.weekly.read().collect()
    }


@pytest.fixture
def inbox(tmp_path):
    write_gzip_lines(
        tmp_path / "inbox" / CALENDAR.file_name, "header", "1||11", "2||12", "3||13"
    )
    return tmp_path / "inbox"


@pytest.fixture
def warehouse(spark, tmp_path, monkeypatch) -> Warehouse:
    """Return a warehouse on storage that does not support directory renames."""
    monkeypatch.setattr(Folder, "adopt", None)
    return Warehouse(spark, str(tmp_path / "store"))


def test_interrupted_load_publishes_nothing_and_restart_loads_each_file_once(
    spark, inbox, warehouse
):
    write_transaction_file(inbox, "monday", 1, 2, 4)
    warehouse.load(list_files(spark, str(inbox)), MONDAY)
    write_transaction_file(inbox, "tuesday", 2)
    invalid_file = write_transaction_file(inbox, "spoilt", 3, kind="x" * 51)
    write_gzip_lines(inbox / "tuesday" / CALENDAR.file_name, "header", "4||14")
    with stopped_before("store/v"):
        warehouse.load(list_files(spark, str(inbox)), TUESDAY)
    after_failure = warehouse.current()
    assert (
        after_failure.staged(TRANSACTIONS).count(),
        after_failure.staged(CALENDAR).count(),
    ) == (3, 3)
    assert weeks(after_failure) == {11: (10, MONDAY), 12: (10, MONDAY)}

    snapshot = warehouse.load(list_files(spark, str(inbox)), TUESDAY, files_per_load=2)
    assert weeks(snapshot) == {11: (10, MONDAY), 12: (20, TUESDAY), 14: (10, TUESDAY)}
    assert bag(snapshot.errors(), "file_path", "line_no", "reason") == Counter(
        [(invalid_file, 2, "too_long")]
    )
    assert snapshot.loaded_files().count() == 5
    assert warehouse.load(list_files(spark, str(inbox))) == snapshot


def test_withdrawn_file_affects_only_its_weeks_and_is_not_reloaded(
    spark, inbox, warehouse, tmp_path
):
    good_file = write_transaction_file(inbox, "right", 1, 2)
    bad_file = write_transaction_file(inbox, "wrong", 2, 3)
    initial_snapshot = warehouse.load(list_files(spark, str(inbox)), MONDAY)
    snapshot = warehouse.withdraw(
        spark.sql(f"SELECT '{bad_file}' AS file_path"), TUESDAY
    )
    assert weeks(snapshot) == {11: (10, MONDAY), 12: (10, TUESDAY)}
    assert snapshot.weekly.written_since(initial_snapshot.weekly) == [12]
    assert bag(snapshot.staged(TRANSACTIONS), "file_path") == Counter({(good_file,): 2})

    files_before = list_data_files(tmp_path / "store")
    main(["withdraw", str(tmp_path / "store"), bad_file, "never/sent"])
    main(["publish", str(inbox), str(tmp_path / "store")])
    assert (warehouse.current(), list_data_files(tmp_path / "store")) == (
        snapshot,
        files_before,
    )
