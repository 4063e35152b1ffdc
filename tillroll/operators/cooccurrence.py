"""Exact item co-occurrence counts for baskets of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.predicates import null_safe_isin
from tillroll.operators.joins import join_skewed
from tillroll.session import shuffle_partitions
from tillroll.sources.tables import store

BLOCK_SIZE = 256


def find_frequent_pairs(
    basket_items: DataFrame,
    item_counts: DataFrame,
    min_support: int,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return the pairs ``item_a < item_b`` in at least ``min_support`` baskets, with their ``shared_baskets`` count.

    ``basket_items`` is unique on ``basket`` and ``item`` and is scanned several times. ``item_counts`` has
    each item's basket ``count``. Four optimisations limit skew from large baskets while keeping counts exact:

    * Items in fewer than ``min_support`` baskets cannot be in a frequent pair, so they are pruned first.
    * No pairs are generated from the ``min_support - 1`` largest baskets. A frequent pair must also occur in
      another basket, so these are only probed for candidate pairs found elsewhere.
    * In the other large baskets (over ``block_size`` items), only items in at least ``min_support`` large baskets
      are paired. A frequent pair with any other item also occurs in a small basket, so probing completes its count.
    * The remaining items of each large basket are split into blocks to distribute pair generation across tasks.
    """
    basket_sizes = (
        basket_items.groupBy("basket").count().filter(F.col("count") > block_size)
    )
    large_baskets = store(
        basket_sizes.withColumn("blocks", F.ceil(F.col("count") / block_size)),
        "large_baskets",
    )
    largest_basket_ids = [
        row.basket
        for row in large_baskets.orderBy(F.desc("count"), "basket").take(min_support)
    ]
    is_probed = null_safe_isin("basket", largest_basket_ids[: min_support - 1])

    infrequent_items = item_counts.filter(F.col("count") < min_support)
    candidates = join_skewed(
        basket_items.filter(~is_probed), infrequent_items, ["item"], "left_anti"
    )
    candidates = join_skewed(candidates, large_baskets, ["basket"])
    if len(largest_basket_ids) < min_support:
        counts = _count_pairs(
            _generate_intra_block_pairs(_group_into_blocks(candidates))
        )
    else:
        large_basket_items = store(
            join_skewed(basket_items, large_baskets, ["basket"], "inner"),
            "large_contents",
        )
        rare_flags = large_basket_items.groupBy("item").agg(
            (F.count("*") < min_support).alias("is_scarce")
        )
        large_basket_items = store(
            join_skewed(large_basket_items.filter(~is_probed), rare_flags, ["item"]),
            "large_contents",
        )
        large_blocks = _group_into_blocks(large_basket_items.filter("NOT is_scarce"))
        blocks = _group_into_blocks(candidates.filter("blocks IS NULL")).union(
            large_blocks
        )
        counts = _add_rare_item_counts(
            _count_pairs(
                _generate_intra_block_pairs(blocks).union(
                    _count_cross_block_pairs(large_blocks)
                )
            ),
            large_basket_items,
        )
    if largest_basket_ids:
        counts = _add_probed_basket_counts(counts, basket_items.filter(is_probed))
    return counts.filter(F.col("shared_baskets") >= min_support)


def _group_into_blocks(basket_items: DataFrame) -> DataFrame:
    blocked = basket_items.withColumn(
        "block", F.zeroifnull(F.pmod(F.xxhash64("item"), "blocks"))
    )
    return blocked.groupBy("basket", "block").agg(
        F.sort_array(F.collect_list("item")).alias("items")
    )


def _count_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("item_a", "item_b").agg(F.count("*").alias("shared_baskets"))


def _generate_intra_block_pairs(blocks: DataFrame) -> DataFrame:
    exploded = blocks.filter("size(items) > 1").select(
        "items", F.posexplode("items").alias("position", "item_a")
    )
    later_items = F.slice("items", F.col("position") + 2, F.size("items"))
    return exploded.select("item_a", F.explode(later_items).alias("item_b"))


def _count_cross_block_pairs(blocks: DataFrame) -> DataFrame:
    earlier_block = F.explode(F.sequence(F.lit(0), F.col("block") - 1))
    later_blocks = (
        blocks.filter("block > 0")
        .select("basket", "items", earlier_block)
        .toDF("basket", "others", "block")
    )
    return (
        later_blocks.join(blocks, ["basket", "block"])
        .repartition(shuffle_partitions(blocks.sparkSession), "others", "block")
        .select("others", F.explode("items").alias("one"))
        .select("one", F.explode("others").alias("other"))
        .select(
            F.least("one", "other").alias("item_a"),
            F.greatest("one", "other").alias("item_b"),
        )
    )


def _add_rare_item_counts(
    counts: DataFrame, large_basket_items: DataFrame
) -> DataFrame:
    """Add the large-basket co-occurrences that were skipped because an item is rare in large baskets."""
    rare_items = large_basket_items.filter("is_scarce").select("item", "basket")
    if rare_items.isEmpty():
        return counts
    counts = store(counts, "pair_counts")
    probes_a, probes_b = (
        counts.join(rare_items.toDF(key, "basket"), key).select(
            "item_a", "item_b", "basket", F.col(other).alias("item")
        )
        for key, other in (("item_a", "item_b"), ("item_b", "item_a"))
    )
    # A pair of two rare items matches the same basket from both sides, so keep only one match.
    matches = (
        probes_a.union(probes_b)
        .join(large_basket_items, ["basket", "item"])
        .filter("item = item_b OR NOT is_scarce")
    )
    return (
        counts.union(_count_pairs(matches))
        .groupBy("item_a", "item_b")
        .sum("shared_baskets")
        .toDF(*counts.columns)
    )


def _add_probed_basket_counts(counts: DataFrame, probed_items: DataFrame) -> DataFrame:
    """Add each pair's co-occurrences in the probed baskets, of which there are fewer than ``min_support``."""
    baskets_by_item = store(
        probed_items.groupBy("item").agg(F.collect_list("basket").alias("baskets")),
        "probed_items",
    )
    for side in "ab":
        counts = counts.join(
            baskets_by_item.toDF(f"item_{side}", f"baskets_{side}"),
            f"item_{side}",
            "left",
        )
    overlap_count = F.zeroifnull(
        F.array_size(F.array_intersect("baskets_a", "baskets_b"))
    )
    return counts.select(
        "item_a",
        "item_b",
        (F.col("shared_baskets") + overlap_count).alias("shared_baskets"),
    )
