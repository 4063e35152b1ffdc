"""Test graph search recall and exact MaxScore results against brute-force scoring."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.support import bag
from tillroll.llm.max_score import quantise_vector, top_k_inner_products
from tillroll.llm.nearest_neighbours import GraphIndex
from tillroll.llm.pruned_graph import robust_prune
from tillroll.llm.shard_search import assign_groups

INVALID_VECTORS = [None, [1.0, None], [float("nan"), 1.0], [1.0, float("-inf")]]


def create_vectors_df(spark, rows):
    ids, vectors = zip(*rows)
    table = pa.table(
        {
            "vec_id": pa.array(ids, pa.int64()),
            "embedding": pa.array(vectors, pa.list_(pa.float64())),
        }
    )
    return spark.createDataFrame(table).selectExpr(
        "*", "vec_id AS query_id", "'clashes' AS shard", "0 AS score"
    )


def test_robust_prune_drops_occluded_candidates_unless_alpha_is_relaxed():
    points = np.array([[0, 0], [1, 0], [1.5, 0], [0, 2], [9, 0]], np.float32)
    node = np.array([0])
    candidates = np.array([[4, 3, 2, 1, 5]])
    assert robust_prune(points, node, candidates, keep=4, alpha=1.0).tolist() == [
        [1, 3, 5, 5]
    ]
    assert robust_prune(points, node, candidates, keep=4, alpha=1.2).tolist() == [
        [1, 3, 4, 5]
    ]


def test_recall_stays_high_with_large_cluster_of_near_duplicates(spark, tmp_path):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(6_000, 48))
    vectors[::3] = vectors[0] + 0.05 * rng.normal(size=(2_000, 48))
    vectors *= rng.uniform(0.1, 10, (6_000, 1))
    vectors_df = create_vectors_df(spark, enumerate(vectors))
    GraphIndex.build(vectors_df, shard_size=2_500, output_dir=str(tmp_path))
    index = GraphIndex(spark.read.parquet(str(tmp_path / "graph_index.parquet")))
    assert index.nodes.selectExpr(
        "sum(size(vec_ids))", "max(size(neighbours)) <= 48"
    ).first() == (6_000, True)

    results = index.search(
        vectors_df.filter("vec_id % 25 = 0"), k=5, block_size=100
    ).collect()
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    cosines = unit_vectors[::25] @ unit_vectors.T
    expected = {
        (25 * query, vec_id)
        for query, order in enumerate(np.argsort(-cosines))
        for vec_id in order[1:6]
    }
    assert len(results) == len(expected)
    assert len(
        expected & {(row.query_id, row.vec_id) for row in results}
    ) >= 0.95 * len(expected)
    assert all(
        row.score == pytest.approx(cosines[row.query_id // 25, row.vec_id], abs=1e-14)
        for row in results
    )


def test_search_breaks_ties_by_smallest_id_and_ignores_invalid_vectors(spark):
    duplicates = [(vec_id, [3.0, 4.0]) for vec_id in range(100, 400)]
    others = [
        (1, [1e300, 0.0]),
        (2, [1e-300]),
        (3, [-1.0, 0.0, 0.0]),
        (3, [-1.0, 0.0, 0.0]),
        (None, [1.0, 0.0]),
    ]
    df = create_vectors_df(
        spark,
        [*duplicates, *others, *enumerate([*INVALID_VECTORS, [0.0, 0.0], []], 10)],
    )
    result_df = GraphIndex.build(df, shard_size=100).search(
        df.filter("vec_id IN (1, 101) OR vec_id DIV 10 = 1"), k=3
    )
    assert sorted(result_df.collect()) == [
        *[(1, 1, 2, 1.0), (1, 2, 100, 0.6), (1, 3, 101, 0.6)],
        *[(101, 1, 100, 1.0), (101, 2, 102, 1.0), (101, 3, 103, 1.0)],
    ]
    subset_df = df.filter("vec_id < 100")
    result_df = GraphIndex.build(subset_df).search(subset_df.filter("vec_id = 3"), k=5)
    assert sorted(result_df.collect()) == [(3, 1, 1, -1), (3, 2, 2, -1)]


@pytest.mark.parametrize(
    ("vocabulary", "terms", "weights", "k"),
    [
        (12, 12, (-3, 3), 7),
        (300, 8, (0, 50), 5),
        (5, 2, (-2, -1), 900),
        (20, 6, (-(10**8), 10**8), 3),
    ],
    ids=["dense with ties", "sparse", "fewer than k", "large weights"],
)
def test_max_score_matches_brute_force(spark, vocabulary, terms, weights, k):
    rng = random.Random(k)
    vectors = {
        key: [
            (rng.randrange(vocabulary), rng.randint(*weights))
            for _ in range(rng.randint(0, terms))
        ]
        for key in range(-100, 700)
    }
    valid = [
        (key, [term for term, _ in pairs], [weight for _, weight in pairs])
        for key, pairs in vectors.items()
    ]
    invalid = [
        (None, [1], [1]),
        (800, None, None),
        (840, [1], [None]),
        (880, [1, 2], [1]),
    ]
    df = spark.createDataFrame(
        valid + valid[:50] + invalid,
        "vec_id long, terms array<int>, weights array<long>",
    )
    queries_df = df.filter("vec_id % 40 = 0").withColumnRenamed("vec_id", "query_id")

    expected = []
    for query_id in (key for key in vectors if key % 40 == 0):
        query_weights = Counter()
        for term, weight in vectors[query_id]:
            query_weights[term] += weight
        scores = [
            (-sum(query_weights[term] * weight for term, weight in pairs), key)
            for key, pairs in vectors.items()
        ]
        top_k = sorted(pair for pair in scores if pair[1] != query_id)[:k]
        expected += [
            (query_id, rank, key, -score) for rank, (score, key) in enumerate(top_k, 1)
        ]
    assert (
        sorted(
            top_k_inner_products(
                df, queries_df, k, shard_size=300, block_size=12
            ).collect()
        )
        == expected
    )


def test_quantisation_rounds_down_and_large_scores_do_not_overflow(spark):
    vectors = [[0.5, -0.001], [0.0, 0.0], [1e30, 0.0], [-0.26, 0.02], *INVALID_VECTORS]
    quantised_df = create_vectors_df(spark, enumerate(vectors)).select(
        "*", *quantise_vector("embedding", 64)
    )
    results = top_k_inner_products(
        quantised_df, quantised_df.filter("vec_id = 0 OR vec_id > 3"), k=9
    ).collect()
    assert sorted(results) == [
        (0, 1, 2, 2**63 - 1),
        (0, 2, 1, 0),
        (0, 3, 3, 32 * -17 - 1),
    ]


def test_hot_key_does_not_skew_shard_sizes(spark):
    df = spark.range(3_000).selectExpr(
        "if(id % 3 = 0, 0, id) AS vec_id", "id AS weight"
    )
    sharded_df, num_shards = assign_groups(df, "vec_id", 100, "shard")
    shard_sizes = bag(sharded_df, "shard")
    assert (len(shard_sizes), shard_sizes.total()) == (num_shards, 2_001) and max(
        shard_sizes.values()
    ) < 150
    assert bag(assign_groups(df.repartition(5), "vec_id", 100, "shard")[0]) == bag(
        sharded_df
    )
