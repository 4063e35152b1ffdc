"""Spark session utilities: configuration, shared working directories and concurrent job submission."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import cache
from threading import Lock
from typing import TypeVar
from weakref import WeakKeyDictionary

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

_BYTE_UNITS = {"": 1, "k": 2**10, "m": 2**20, "g": 2**30, "t": 2**40, "p": 2**50}

# Per-session stack of values overridden by active small_scan_tasks contexts. The original value comes first.
_saved_scan_limits: WeakKeyDictionary[SparkSession, list[str | None]] = (
    WeakKeyDictionary()
)
_scan_limit_lock = Lock()


def session_builder() -> SparkSession.Builder:
    """Return a session builder for scheduled jobs. Master, memory and catalog are left to ``spark-submit``."""
    return (
        SparkSession.builder.appName("tillroll").config("spark.ui.enabled", "false")
        # Recording the Python call site of every column expression triples the time to build a plan.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
    )


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def broadcast_limit(spark: SparkSession) -> int:
    """Return the broadcast join threshold in bytes, negative if automatic broadcasting is disabled."""
    return _parse_bytes(spark.conf.get("spark.sql.autoBroadcastJoinThreshold"))


def task_bytes(spark: SparkSession, total_bytes: int) -> int:
    """Return the bytes per task for two tasks per core, clamped to AQE's minimum and advisory partition sizes."""
    min_bytes = _parse_bytes(
        spark.conf.get("spark.sql.adaptive.coalescePartitions.minPartitionSize")
    )
    max_bytes = _parse_bytes(
        spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    )
    return min(
        max_bytes,
        max(min_bytes, total_bytes // (2 * spark.sparkContext.defaultParallelism)),
    )


def _parse_bytes(setting: str) -> int:
    number, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", setting.strip().lower()
    ).groups()
    return int(number) * _BYTE_UNITS[unit]


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str | int]
) -> Iterator[None]:
    """Temporarily apply ``settings``, skipping keys that are already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, settings[key])
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


@contextmanager
def small_scan_tasks(spark: SparkSession, limit: int) -> Iterator[None]:
    """Temporarily cap scan partitions at ``limit`` bytes. A single gzip file or row group can exceed the cap.

    Contexts may overlap across threads. The last one to exit restores the original setting.
    """
    key = "spark.sql.files.maxPartitionBytes"
    with _scan_limit_lock:
        saved_limits = _saved_scan_limits.setdefault(spark, [])
        saved_limits.append(spark.conf.get(key, None))
        spark.conf.set(key, min(limit, _parse_bytes(spark.conf.get(key))))
    try:
        yield
    finally:
        with _scan_limit_lock:
            previous_limit = saved_limits.pop()
            if previous_limit is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, previous_limit)


def unique_name(prefix: str) -> str:
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def work_folder(spark: SparkSession, prefix: str) -> str:
    """Name a fresh folder under ``spark.checkpoint.dir``, which every executor can reach."""
    return f"{_shared_root(spark).rstrip('/')}/{unique_name(prefix)}"


def _shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(_local_temp_root().name)
    return sc.getCheckpointDir()


@cache
def _local_temp_root() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="tillroll-", ignore_cleanup_errors=True)


def run_in_parallel(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = 10,
) -> list[Result]:
    """Submit independent Spark jobs concurrently, so small jobs can use task slots that large ones leave idle."""
    if max_workers == 1:
        return [func(item) for item in items]
    with ThreadPoolExecutor(max_workers) as pool:
        # Wrapping once per item gives each thread its own copy of the caller's job group and tags.
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]
