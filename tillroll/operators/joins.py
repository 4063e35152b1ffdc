"""Many-to-one joins that handle large lookup tables and skewed fact tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.predicates import null_safe_isin
from tillroll.operators.frames import estimated_bytes
from tillroll.session import broadcast_limit, shuffle_partitions

HOT_KEY_SAMPLE = 0.01
MAX_HOT_KEYS = 1_000
# Minimum number of occurrences needed to estimate a key's frequency.
MIN_HOT_COUNT = 10


def join_lookup(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    skewed: bool = True,
) -> DataFrame:
    """Join ``facts`` to a hierarchy lookup with few rows per key. ``how`` must not keep unmatched lookup rows.

    A lookup within the session's broadcast threshold is broadcast. A larger one uses a shuffle join, with
    hot keys salted across all tasks. Pass ``skewed=False`` to skip hot key detection when the facts are
    already aggregated to a bounded number of rows per key.
    """
    if _fits_broadcast(lookup):
        return facts.join(F.broadcast(lookup), list(keys), how)
    return join_skewed(facts, lookup, keys, how, hot=None if skewed else ())


def join_skewed(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    hot: Sequence[int] | None = None,
) -> DataFrame:
    """Join ``facts`` to a ``lookup`` that grows with them, salting hot keys across all tasks.

    No broadcast is forced. ``hot`` holds key hashes from :func:`find_hot_keys`. If it is omitted, the join keys are
    sampled first, so materialise expensive facts beforehand. Hot keys only affect partitioning, never the result.
    """
    if hot is None:
        hot = find_hot_keys(facts.select(*keys).sample(HOT_KEY_SAMPLE, seed=0), keys)
    if not hot:
        return facts.join(lookup, list(keys), how)
    key_types = dict(facts.dtypes)
    key_hash = F.xxhash64(*(F.col(key).try_cast(key_types[key]) for key in keys))
    facts = facts.withColumn("key_hash", key_hash)
    lookup = lookup.withColumn("key_hash", key_hash)
    num_salts = F.when(
        null_safe_isin("key_hash", hot), shuffle_partitions(facts.sparkSession)
    ).otherwise(1)
    # Salt by partition id: it is stable across task retries and, unlike a hash, can separate identical rows.
    salted_facts = facts.withColumn("salt", F.spark_partition_id() % num_salts).drop(
        "key_hash"
    )
    replicated_lookup = lookup.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    ).drop("key_hash")
    return salted_facts.join(replicated_lookup, [*keys, "salt"], how).drop("salt")


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], weight: Column | str | None = None
) -> list[int]:
    """Return hashes of keys with more rows than an average shuffle partition, optionally weighted by ``weight``."""
    num_partitions = shuffle_partitions(df.sparkSession)
    hashed = df.select(F.xxhash64(*keys), F.lit(1) if weight is None else weight).toDF(
        "key_hash", "facts"
    )
    totals = hashed.rollup("key_hash").agg(F.sum("facts").alias("facts"))
    # The rollup's grand total row sorts first.
    top = totals.orderBy(F.desc("facts"), "key_hash").take(
        1 + min(num_partitions, MAX_HOT_KEYS)
    )
    return [
        row.key_hash
        for row in top[1:]
        if row.facts >= MIN_HOT_COUNT and row.facts * num_partitions > top[0].facts
    ]


def join_large_lookup(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Apply :func:`join_skewed` to a lookup aggregated by ``keys``, when the facts reference few of its rows.

    A semi join drops unreferenced rows using the aggregation's partitioning, so they are not shuffled again.
    """
    return join_skewed(facts, semi_join(lookup, facts, keys), keys, how)


def semi_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``left`` whose key exists in ``right``. Assumes ``left`` has few rows per key."""
    return left.join(right.select(*keys).distinct(), list(keys), "left_semi")


def _fits_broadcast(df: DataFrame) -> bool:
    return estimated_bytes(df) <= broadcast_limit(df.sparkSession)
