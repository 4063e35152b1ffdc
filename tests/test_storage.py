"""Tests that commits are atomic, idempotent and never overwrite existing files."""

from contextlib import ExitStack
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.support import stopped_before, list_data_files
from tillroll.session import (
    broadcast_limit,
    small_scan_tasks,
    temporary_settings,
    work_folder,
)
from tillroll.sources.batch_table import BatchTable, ReusedBatchError
from tillroll.sources.folders import ConcurrentWriteError, Folder
from tillroll.sources.running_table import MergeOnReadTable
from tillroll.sources.versioned_table import Batch, VersionedTable

SCHEMA = "week bigint, note string"


def rows(spark, note: str, *weeks):
    return spark.sql(
        f"SELECT explode(CAST(array({', '.join(map(str, weeks))}) AS array<bigint>)) week, '{note}' note"
    )


def create_failing_df(spark):
    return spark.range(4, numPartitions=4).selectExpr(
        "id AS week", "if(id < 3, 'x', raise_error('lost')) AS note"
    )


def content(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()))


@pytest.fixture(params=["one file", "many files"])
def table(request, spark, tmp_path) -> VersionedTable:
    if request.param == "many files":
        request.getfixturevalue("as_if_large")
    table = VersionedTable(spark, str(tmp_path), SCHEMA, "week", required=["note"])
    table.current().overwrite(rows(spark, "old", 1, 2, 3))
    return table


def test_overwrite_replaces_or_clears_only_target_partitions(spark, table, tmp_path):
    snapshot_df = table.read()
    files_before = list_data_files(tmp_path)
    table.current().overwrite(rows(spark, "new", 2, 4), [2, 3, 4])
    table.current().overwrite(rows(spark, "none"), [4])
    assert content(table.read()) == [(1, "old"), (2, "new")]
    assert content(table.current().read([2, 3])) == [(2, "new")]
    assert (
        content(snapshot_df)
        == content(table.version(1).read())
        == [(1, "old"), (2, "old"), (3, "old")]
    )
    assert files_before.items() <= list_data_files(tmp_path).items()

    table.current().publish_view("notes")
    assert content(spark.table("notes")) == content(table.read())
    assert spark.table("notes").dtypes == table.read().dtypes


def test_failed_or_invalid_write_leaves_table_unchanged(spark, table):
    null_note_df = rows(spark, "x", 1).selectExpr("week", "NULL AS note")
    for invalid_df in (
        create_failing_df(spark),
        null_note_df,
        rows(spark, "outside", 9),
    ):
        with pytest.raises(PySparkException):
            table.current().overwrite(invalid_df, [0, 1, 2, 3])
    assert table.current().number == 1
    assert content(table.read()) == [(1, "old"), (2, "old"), (3, "old")]


def test_second_write_to_same_version_raises_conflict(spark, table):
    first_writer = table.current()
    second_writer = table.current()
    first_writer.overwrite(rows(spark, "first", 1), [1])
    with pytest.raises(ConcurrentWriteError):
        second_writer.overwrite(rows(spark, "second", 2), [2])
    assert content(table.read()) == [(1, "first"), (2, "old"), (3, "old")]


def test_tracks_batches_applied_out_of_order(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), SCHEMA, "week")
    for batch_ids in ([5], [7, 6], [2]):
        table.current().overwrite(
            rows(spark, "x", 1),
            [1],
            batches=[Batch("feed", batch_id) for batch_id in batch_ids],
        )
    table.compact()
    reopened = VersionedTable(spark, str(tmp_path), SCHEMA, "week").current()
    assert [batch.number for batch in reopened.pending("feed", range(1, 9))] == [
        1,
        3,
        4,
        8,
    ]
    assert not reopened.has_applied(Batch("other", 5))


def test_compaction_rewrites_same_rows_into_one_directory(spark, table):
    before = table.current().overwrite(rows(spark, "new", 2), [2, 3])
    after = table.compact()
    assert content(after.read()) == content(before.read())
    (data_dir,) = after.served
    assert data_dir not in before.served
    assert all(data_dir in path for path in after.read().inputFiles())


def test_partition_read_prunes_other_files(spark, tmp_path, set_conf):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", False)
    version = (
        VersionedTable(spark, str(tmp_path), SCHEMA, "week")
        .current()
        .overwrite(rows(spark, "x", *range(40)))
    )
    assert len(version.read().inputFiles()) > 4
    assert len(version.read([7]).inputFiles()) == 1
    assert version.read([40]).inputFiles() == []
    assert all(content(version.read([week])) == [(week, "x")] for week in (0, 7, 39))


def test_expire_deletes_unreferenced_data_and_is_idempotent(spark, table, tmp_path):
    def read_rows_on_disk() -> list[tuple]:
        return content(
            spark.read.schema(SCHEMA).parquet(str(tmp_path), recursiveFileLookup=True)
        )

    table.current().overwrite(rows(spark, "second", 2), [2])
    table.current().overwrite(rows(spark, "third", 2), [2, 3])
    with stopped_before("/v"):
        table.current().overwrite(rows(spark, "stopped", 1), [1])

    table.expire(keep=2)
    assert content(table.version(2).read()) == [(1, "old"), (2, "second"), (3, "old")]
    assert read_rows_on_disk() == [(1, "old"), (2, "second"), (2, "third"), (3, "old")]
    table.expire(keep=1)
    reopened = VersionedTable(spark, str(tmp_path), SCHEMA, "week")
    assert read_rows_on_disk() == content(reopened.read()) == [(1, "old"), (2, "third")]
    assert table.expire(keep=1) == table.unused_folders(keep=1) == []


def test_unreferenced_data_from_previous_run_is_listed_but_not_deleted(
    spark, table, tmp_path
):
    (old_dir,) = table.current().served
    reopened = VersionedTable(spark, str(tmp_path), SCHEMA, "week")
    reopened.compact()
    assert reopened.expire(keep=1) == []
    assert reopened.unused_folders(keep=1) == [str(tmp_path / old_dir)]
    assert reopened.unused_folders(keep=2) == []


def test_rejects_mismatched_partition_expression(spark, tmp_path):
    VersionedTable(
        spark, str(tmp_path), SCHEMA, "part", rule="week % 2"
    ).current().overwrite(rows(spark, "x", 1))
    with pytest.raises(ValueError, match="week % 2"):
        VersionedTable(spark, str(tmp_path), SCHEMA, "part", rule="week % 3").read()


def test_merge_on_read_table_compacts_batches_and_reclaims_space(spark, tmp_path):
    base_table = VersionedTable(
        spark, str(tmp_path), "week bigint, sold bigint", "week"
    )
    table = MergeOnReadTable(
        base_table,
        lambda df: df.groupBy("week").agg(F.sum("sold").alias("sold")),
        fold_every=2,
    )
    for batch_id in (0, 1, 1, 2, 3, 4):
        table.append(
            spark.sql(f"VALUES (9, 1), ({batch_id}, 10) AS sales (week, sold)"),
            batch_id,
        )
    assert content(table.read()) == [*((week, 10) for week in range(5)), (9, 5)]
    assert content(table.read([9])) == [(9, 5)]
    assert len(list(tmp_path.glob("data_*"))) == 5


def test_rejects_directory_rename_on_object_store(spark, tmp_path, monkeypatch):
    # Fake S3 bucket.
    monkeypatch.setattr(Folder, "qualified_path", "s3a://example/table")
    with pytest.raises(OSError, match="object store"), Folder(
        spark, str(tmp_path / "table")
    ).publishing():
        pass


def test_batch_append_is_atomic_and_idempotent(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), SCHEMA)
    with pytest.raises(PySparkException):
        table.append(create_failing_df(spark), 1)
    assert (table.batches(), content(table.read())) == ([], [])
    for _ in range(2):
        table.append(rows(spark, "first", 7), 1)
    with pytest.raises(ReusedBatchError):
        table.append(rows(spark, "other", 7), 1)
    table.append(rows(spark, "next", 7), 10)
    assert content(table.read_with_batch()) == [(7, "first", 1), (7, "next", 10)]
    assert content(table.read([10, 11])) == [(7, "next")]


def test_append_accepted_passes_rejects_to_callback_and_leaves_no_temp_files(
    spark, tmp_path
):
    table = BatchTable(spark, str(tmp_path), SCHEMA)
    rejected = []
    table.append_accepted(
        rows(spark, "x", 1, 2),
        1,
        F.col("week") > 1,
        lambda df: rejected.extend(content(df)),
    )
    assert (content(table.read()), rejected) == ([(1, "x")], [(2, "x")])
    assert [path.name for path in tmp_path.iterdir()] == ["batch=1"]


@pytest.mark.parametrize("with_rejects", [False, True])
def test_large_batch_sort_is_split_across_tasks(
    spark, tmp_path, set_conf, with_rejects
):
    source = str(tmp_path / "source")
    spark.range(600, numPartitions=6).selectExpr(
        "id % 7 AS week", "string(id) AS note"
    ).write.parquet(source)
    source_df = spark.read.parquet(source)
    table = BatchTable(spark, str(tmp_path / "table"), SCHEMA, "week")
    # With an 8 MB open cost per file, the session config would pack all six files into one task.
    set_conf("spark.sql.files.maxPartitionBytes", "128m")
    with temporary_settings(
        spark,
        {"spark.sql.files.openCostInBytes": "8m", "spark.sql.files.minPartitionNum": 1},
    ):
        if with_rejects:
            table.append_accepted(
                source_df, 1, F.col("week") == 6, lambda rejected_df: None
            )
        else:
            table.append(source_df.filter("week < 6"), 1)
    weeks_per_file = [
        [row.week for row in spark.read.parquet(path).collect()]
        for path in table.read().inputFiles()
    ]
    assert len(weeks_per_file) == 3
    assert all(weeks == sorted(weeks) for weeks in weeks_per_file)
    assert content(table.read()) == content(source_df.filter("week < 6"))
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == "128m"


def test_concurrent_publish_exposes_only_first_commit(spark, tmp_path):
    target = Folder(spark, str(tmp_path / "result"))
    with pytest.raises(ConcurrentWriteError), target.publishing() as slow_writer_dir:
        slow_writer_dir.write_note("writer", "slow")
        with target.publishing() as fast_writer_dir:
            fast_writer_dir.write_note("writer", "fast")
    assert target.read_note("writer") == "fast"


def test_work_folders_are_unique_and_under_checkpoint_dir(spark):
    first_path = work_folder(spark, "job")
    second_path = work_folder(spark, "job")
    assert first_path != second_path
    assert first_path.startswith(spark.conf.get("spark.checkpoint.dir") + "/")


def test_work_folder_requires_checkpoint_dir_on_cluster():
    # Stub the session, since no cluster is available in tests.
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        work_folder(SimpleNamespace(conf={}, sparkContext=spark_context), "job")


def test_temporary_settings_respect_user_config_and_revert_on_error(spark):
    user_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.minPartitionNum"
    with pytest.raises(InterruptedError), temporary_settings(
        spark, {user_key: 3, unset_key: 5}
    ):
        effective_values = spark.conf.get(user_key), spark.conf.get(unset_key)
        raise InterruptedError
    assert effective_values == ("8", "5")
    assert (spark.conf.get(user_key), spark.conf.get(unset_key, None)) == ("8", None)


@pytest.mark.parametrize(
    ("own", "in_force"), [(None, "2048"), ("1g", "2048"), ("1k", "1024")]
)
def test_scan_size_limit_applies_until_last_overlapping_context_exits(
    spark, own, in_force
):
    session = spark.newSession()
    key = "spark.sql.files.maxPartitionBytes"
    if own:
        session.conf.set(key, own)
    first_context = ExitStack()
    first_context.enter_context(small_scan_tasks(session, 2048))
    with pytest.raises(InterruptedError), small_scan_tasks(session, 2048):
        first_context.close()
        effective_value = session.conf.get(key)
        raise InterruptedError
    assert (effective_value, session.conf.get(key, None)) == (in_force, own)


@pytest.mark.parametrize(
    ("setting", "limit"), [("-1", -1), ("300", 300), ("20k", 20_480), ("64MB", 2**26)]
)
def test_broadcast_limit_parses_size_units(spark, set_conf, setting, limit):
    set_conf("spark.sql.autoBroadcastJoinThreshold", setting)
    assert broadcast_limit(spark) == limit
