"""Tests that compare the operators for large and skewed data against brute-force results."""

import random
from collections import Counter
from itertools import accumulate, combinations
from statistics import median

import pytest
from pyspark.sql import functions as F

from tests.support import bag
from tillroll.operators.cooccurrence import find_frequent_pairs
from tillroll.operators.frames import literal_rows
from tillroll.operators.graph import connected_components, find_roots
from tillroll.operators.joins import join_lookup
from tillroll.operators.lookups import StarSchema
from tillroll.operators.ranking import median_of, with_running_totals, with_range_slices
from tillroll.operators.rollup import MAX_LISTED_DAYS, pruned_to_days


def create_numeric_df(spark, rows, *columns: str):
    schema = ", ".join(f"{name} bigint" for name in columns)
    return literal_rows(spark, (dict(zip(columns, row)) for row in rows), schema)


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, as_if_large, how):
    facts_df = spark.range(900, numPartitions=8).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 5 WHEN 1 THEN id END AS key"
    )
    lookup_df = spark.range(0, 500, 5).selectExpr(
        "int(id) AS key", "explode(array('a', 'b')) AS label"
    )
    assert bag(join_lookup(facts_df, lookup_df, ["key"], how)) == bag(
        facts_df.join(lookup_df, "key", how)
    )


@pytest.mark.parametrize("hot", ["7", "NULL"])
def test_join_spreads_hot_key_across_partitions(spark, as_if_large, set_conf, hot):
    set_conf("spark.sql.shuffle.partitions", 32)
    facts_df = spark.range(30_000, numPartitions=32).selectExpr(
        f"if(id % 3 = 0, {hot}, id) AS key"
    )
    joined_df = join_lookup(
        facts_df, spark.range(30_000).selectExpr("id AS key", "id AS value"), ["key"]
    )
    partition_counts_df = (
        joined_df.withColumn("task", F.spark_partition_id()).groupBy("task").count()
    )
    assert max(row["count"] for row in partition_counts_df.collect()) < 3_000


def test_lookup_rejects_undeclared_attribute(spark, empty):
    star = StarSchema.at(spark, empty.path)
    with pytest.raises(ValueError, match="colour"):
        star.look_up(star.transactions, "cat_id", "colour")


def test_running_totals_and_medians_span_slices(spark, as_if_large):
    rng = random.Random(3)
    rows = [
        (rng.choice([None, 1, 1, 1, 2]), rng.randrange(-5, 9), row_id)
        for row_id in range(301)
    ]
    order_by = [F.desc("value"), "id"]
    sliced_df = with_range_slices(
        create_numeric_df(spark, rows, "part", "value", "id"), ["part"], order_by
    )
    assert sliced_df.filter("part = 1").select("slice").distinct().count() > 2

    expected, medians = Counter(), {}
    for part in (None, 1, 2):
        group = sorted(
            (row for row in rows if row[0] == part), key=lambda row: (-row[1], row[2])
        )
        sums = list(accumulate(row[1] for row in group))
        expected.update(
            (row[2], rank, cumsum, sums[-1])
            for rank, (row, cumsum) in enumerate(zip(group, sums), 1)
        )
        medians[part] = median(row[1] for row in group)
    running_totals_df = with_running_totals(
        sliced_df, ["part"], order_by, rank=F.lit(1), sum="value"
    )
    assert (
        bag(running_totals_df, "id", "running_rank", "running_sum", "group_sum")
        == expected
    )

    ascending_df = with_range_slices(sliced_df.drop("slice"), ["part"], ["value", "id"])
    weighted_df = with_running_totals(
        ascending_df, ["part"], ["value", "id"], weight=F.lit(1)
    )
    assert (
        dict(weighted_df.groupBy("part").agg(median_of("value", "weight")).collect())
        == medians
    )


@pytest.mark.parametrize("depth", [1, 2, 3, 8, 9, 700])
def test_find_roots_handles_any_depth_and_detects_cycles(spark, depth):
    chain = {node: node + 1 for node in range(depth)}
    cyclic = {-1: -1, -2: -3, -3: -4, -4: -2, -5: -2, -6: -5}
    actual = bag(
        find_roots(create_numeric_df(spark, (chain | cyclic).items(), "node", "parent"))
    )
    expected = [(node, depth, depth - node) for node in chain] + [
        (node, None, None) for node in cyclic
    ]
    assert actual == Counter(expected)


def test_connected_components_match_naive_set_merging(spark):
    rng = random.Random(5)
    path = rng.sample(range(1_000, 1_200), 200)
    edges = [
        *zip(path, path[1:]),
        *((rng.randrange(150), rng.randrange(150)) for _ in range(90)),
    ]
    edges += [(5_000, leaf) for leaf in range(4_000, 4_050)] + [(9_000, 9_000)]
    components = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    expected = Counter(
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    )
    assert (
        bag(connected_components(create_numeric_df(spark, edges, "node", "neighbour")))
        == expected
    )


@pytest.mark.parametrize(
    ("large_baskets", "min_baskets"), [(0, 3), (1, 3), (2, 3), (6, 3), (3, 1), (4, 2)]
)
def test_pair_counts_are_exact_for_any_basket_size(spark, large_baskets, min_baskets):
    rng = random.Random(large_baskets)
    sizes = [rng.randint(1, 4) for _ in range(150)] + [
        rng.randint(5, 25) for _ in range(large_baskets)
    ]
    baskets = [sorted(rng.sample(range(25), size)) for size in sizes]
    items_df = create_numeric_df(
        spark,
        [(i, item) for i, basket in enumerate(baskets) for item in basket],
        "basket",
        "item",
    )
    counts = Counter(pair for basket in baskets for pair in combinations(basket, 2))
    pairs_df = find_frequent_pairs(
        items_df, items_df.groupBy("item").count(), min_baskets, block_size=4
    )
    assert bag(pairs_df) == Counter(
        (*pair, count) for pair, count in counts.items() if count >= min_baskets
    )


def test_large_basket_is_counted_without_pair_expansion(spark):
    large_df = spark.range(300_000).selectExpr("0L AS basket", "id AS item")
    small_df = create_numeric_df(
        spark, [(1, 5), (1, 6), (2, 5), (2, 6), (3, 6), (3, 7)], "basket", "item"
    )
    items_df = large_df.union(small_df)
    assert bag(
        find_frequent_pairs(items_df, items_df.groupBy("item").count(), 3)
    ) == Counter([(5, 6, 3)])


def test_large_baskets_expand_pairs_only_where_overlap_meets_min_support(spark):
    # Each basket shares half of its 100,000 items with the next, and all contain items -1 and -2.
    large_df = spark.range(500_000).selectExpr(
        "id DIV 100000 AS basket", "id - id DIV 100000 * 50000 AS item"
    )
    common_items = [(basket, item) for basket in range(5) for item in (-1, -2)]
    small_basket = [(9, -1), (9, 150_000), (9, 150_001), (9, 200_000)]
    items_df = large_df.union(
        create_numeric_df(spark, common_items + small_basket, "basket", "item")
    )
    assert bag(
        find_frequent_pairs(items_df, items_df.groupBy("item").count(), 3)
    ) == Counter(
        [
            (-2, -1, 5),
            (-1, 150_000, 3),
            (-1, 150_001, 3),
            (-1, 200_000, 3),
            (150_000, 150_001, 3),
        ]
    )


def test_day_pruning_handles_small_and_large_day_sets(spark):
    transactions_df = spark.range(2 * MAX_LISTED_DAYS).selectExpr(
        "nullif(id, 0) AS fscldt_id"
    )
    few_days_df = create_numeric_df(spark, [(None,), (3,), (3,)], "fscldt_id")
    assert bag(pruned_to_days(transactions_df, few_days_df)) == Counter([(3,)])
    assert (
        pruned_to_days(transactions_df, transactions_df.filter("fscldt_id > 5")).count()
        == 2 * MAX_LISTED_DAYS - 6
    )
