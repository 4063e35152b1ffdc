"""Deterministic stratified sampling with an exact sample size per stratum."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.joins import join_lookup
from tillroll.operators.ranking import with_running_totals
from tillroll.session import shuffle_partitions
from tillroll.sources.tables import store

ROWS_PER_BUCKET = 100_000


def stratified_sample(
    df: DataFrame,
    stratum: str,
    one_in: int,
    seed: int,
    *,
    margin: float = 6.0,
    rows_per_piece: int = ROWS_PER_BUCKET,
) -> DataFrame:
    """Sample ``1 / one_in`` of the rows in each stratum, rounded up, adding ``draw_no`` and ``stratum_rows``.

    Each row gets a score between 0 and 1 from a hash of its content, so the result is independent of row order.
    The lowest scores in each stratum are selected. Only scores up to ``margin`` standard deviations above the
    expected cutoff are ranked. If a stratum has too few candidates, the margin is doubled and the filter is
    retried, so ``margin`` never affects the result.
    """
    sizes = df.groupBy(stratum).count()
    sizes = sizes.select(F.struct(stratum), "count", F.ceil(F.col("count") / one_in))
    sizes = store(sizes.toDF("stratum_key", "stratum_rows", "wanted"), "strata")

    # xxhash64 skips nulls, so include null flags to distinguish (1, null) from (null, 1).
    content_hash = F.xxhash64(
        F.lit(seed), *df.columns, *map(F.isnull, df.columns), "copy_no"
    )
    scored = _number_duplicates(df, rows_per_piece).withColumns(
        {"stratum_key": F.struct(stratum), "lot": content_hash / 2.0**64 + 0.5}
    )
    scored = join_lookup(scored, sizes, ["stratum_key"], "inner")
    expected_rank = F.col("lot") * F.col("stratum_rows")
    while True:
        candidates = store(
            scored.filter(
                expected_rank <= F.col("wanted") + margin * (F.sqrt("wanted") + 3)
            ),
            "candidates",
        )
        candidate_counts = candidates.groupBy("stratum_key").count()
        if (
            sizes.join(candidate_counts, "stratum_key", "left")
            .filter("coalesce(count, 0) < wanted")
            .isEmpty()
        ):
            break
        margin *= 2

    sliced = candidates.withColumn("slice", F.floor(expected_rank / rows_per_piece))
    ranked = with_running_totals(
        sliced, [stratum], ["lot", *df.columns, "copy_no"], draws=F.lit(1)
    )
    sampled = ranked.withColumnRenamed("running_draws", "draw_no").filter(
        "draw_no <= wanted"
    )
    return sampled.select(*df.columns, "draw_no", "stratum_rows")


def _number_duplicates(df: DataFrame, rows_per_piece: int) -> DataFrame:
    """Add ``copy_no`` to distinguish duplicate rows. Heavily duplicated rows are numbered in separate buckets."""
    row_counts = df.groupBy(df.columns).agg(F.count("*").alias("copies"))
    first_buckets = row_counts.withColumn("first_no", F.lit(1))
    overflow_buckets = (
        row_counts.filter(F.col("copies") > rows_per_piece)
        .withColumn(
            "first_no",
            F.explode(
                F.sequence(F.lit(rows_per_piece + 1), "copies", F.lit(rows_per_piece))
            ),
        )
        .repartition(shuffle_partitions(df.sparkSession), *df.columns, "first_no")
    )
    last_no = F.least(F.col("first_no") + (rows_per_piece - 1), "copies")
    copy_no = F.explode(F.sequence("first_no", last_no)).alias("copy_no")
    return first_buckets.union(overflow_buckets).select(*df.columns, copy_no)
