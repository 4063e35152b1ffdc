"""Approximate nearest neighbour search by cosine similarity, using a robust-pruned graph per shard.

Rows are sharded by id, so duplicate vectors are spread across shards, and within a shard they
share a node. A row is skipped if its id is null, or if its vector is null, zero, or contains a null or
non-finite component. Shorter vectors are zero-padded. Rows are deduplicated by id.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.arrays import (
    ArrowColumn,
    from_lists,
    mix,
    lengths_to_offsets,
    concat_ranges,
    to_lists,
)
from tillroll.llm.pruned_graph import BATCH, beam_search, build_graph
from tillroll.llm.shard_search import (
    top_k_per_query,
    assign_groups,
    repartition_by_group,
    search_shards,
)
from tillroll.sources.tables import store

_NODE_SCHEMA = "shard int, node int, vec_ids array<long>, embedding array<double>, neighbours array<int>"
_VALID_VECTOR_SQL = (
    "exists(embedding, x -> x <> 0) AND forall(embedding, x -> abs(x) < double('inf'))"
)


@dataclass(frozen=True)
class GraphIndex:
    """A graph index with one row per node. To reload a saved index, pass its table to the constructor."""

    nodes: DataFrame

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        *,
        shard_size: int = 8192,
        degree: int = 48,
        beam: int = 64,
        alpha: float = 1.2,
        output_dir: str | None = None,
    ) -> GraphIndex:
        """Build an index from ``vec_id`` and ``embedding``, with at most ``degree`` edges per node.

        ``beam`` is the beam width used to find candidate edges, and ``alpha`` is the pruning relaxation factor.
        Search cost is roughly independent of shard size, so once there are more shards than cores, raise
        ``shard_size`` as far as task memory allows.
        """
        sharded, num_shards = assign_groups(
            _filter_valid_vectors(vectors, "vec_id"), "vec_id", shard_size, "shard"
        )
        build = partial(_build_shard, degree=degree, beam=beam, alpha=alpha)
        grouped = repartition_by_group(sharded, "shard", num_shards).groupBy("shard")
        return cls(
            store(
                grouped.applyInArrow(lambda shard: build(shard), _NODE_SCHEMA),
                "graph_index",
                output_dir,
            )
        )

    def search(
        self, queries: DataFrame, k: int, *, beam: int = 96, block_size: int = 8192
    ) -> DataFrame:
        """Find ``k`` approximate neighbours for each ``query_id`` and ``embedding``, excluding the row with that id.

        Returns ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``, the double-precision cosine similarity of
        the original vectors. Ties are broken by the smaller id. A wider ``beam`` improves recall.
        """
        num_shards = (self.nodes.agg(F.max("shard")).first()[0] or 0) + 1
        search = partial(_search_shard, k=k, beam=max(beam, k + 1))
        queries = _filter_valid_vectors(queries, "query_id")
        return search_shards(
            self.nodes,
            num_shards,
            queries,
            search,
            k=k,
            score_type="double",
            block_size=block_size,
        )


def _filter_valid_vectors(vectors: DataFrame, id_column: str) -> DataFrame:
    typed_vectors = vectors.select(
        F.col(id_column).cast("long"), F.col("embedding").cast("array<double>")
    )
    return typed_vectors.filter(F.col(id_column).isNotNull()).filter(_VALID_VECTOR_SQL)


def _build_shard(shard: pa.Table, degree: int, beam: int, alpha: float) -> pa.Table:
    rows = shard.sort_by("vec_id")
    ids = rows["vec_id"].to_numpy()
    vectors = _to_padded_matrix(rows["embedding"], 0.0)
    _, unique_idx, inverse_idx = np.unique(
        vectors, axis=0, return_index=True, return_inverse=True
    )
    # The first nodes are the search entry points, so insert nodes in pseudo-random order.
    order = np.argsort(mix(ids[unique_idx].view(np.uint64)))
    row_to_node = np.argsort(order)[inverse_idx]
    edges = build_graph(
        _normalise_vectors(vectors[unique_idx[order]]), degree, beam, alpha
    )
    is_edge = edges < len(edges)
    return pa.table(
        {
            "shard": rows["shard"][: len(edges)],
            "node": np.arange(len(edges), dtype=np.int32),
            "vec_ids": to_lists(
                ids[np.argsort(row_to_node, kind="stable")],
                lengths_to_offsets(np.bincount(row_to_node)),
            ),
            "embedding": to_lists(
                *from_lists(rows["embedding"].take(unique_idx[order]))
            ),
            "neighbours": to_lists(
                edges[is_edge], lengths_to_offsets(is_edge.sum(axis=1))
            ),
        }
    )


def _search_shard(shard: pa.Table, block: pa.Table, k: int, beam: int) -> pa.Table:
    nodes = shard.sort_by("node")
    num_nodes = len(nodes)
    vectors, queries = _to_padded_matrix(nodes["embedding"], 0.0), _to_padded_matrix(
        block["embedding"], 0.0
    )
    dim = max(vectors.shape[1], queries.shape[1])
    vectors, queries = (
        _rescale_vectors(np.pad(matrix, ((0, 0), (0, dim - matrix.shape[1]))))
        for matrix in (vectors, queries)
    )
    unit_vectors = _normalise_vectors(vectors)
    edges = _to_padded_matrix(nodes["neighbours"], num_nodes)
    ids, id_offsets = from_lists(nodes["vec_ids"])
    query_ids = block["query_id"].to_numpy()

    results = []
    for batch in np.array_split(np.arange(len(queries)), len(queries) // BATCH + 1):
        nearest, _ = beam_search(
            unit_vectors,
            edges,
            _normalise_vectors(queries[batch]),
            beam,
            entries=min(num_nodes, beam),
        )
        cosines = np.stack(
            [
                _cosine_similarity(
                    queries[batch], vectors.take(node_idx, 0, mode="clip")
                )
                for node_idx in nearest.T
            ],
            axis=1,
        )
        query_idx, ranks = np.nonzero(nearest < num_nodes)
        hits = nearest[query_idx, ranks]
        # A node's ids are sorted and one may be the query's own, so the first k + 1 are enough.
        id_counts = np.minimum(np.diff(id_offsets)[hits], k + 1)
        hit_query_ids = np.repeat(query_ids[batch[query_idx]], id_counts)
        hit_vec_ids = ids[concat_ranges(id_offsets[hits], id_counts)]
        not_self = hit_query_ids != hit_vec_ids
        results.append(
            top_k_per_query(
                hit_query_ids[not_self],
                hit_vec_ids[not_self],
                np.repeat(cosines[query_idx, ranks], id_counts)[not_self],
                k,
            )
        )
    return pa.concat_tables(results)


def _to_padded_matrix(lists: ArrowColumn, fill_value: float) -> np.ndarray:
    values, offsets = from_lists(lists)
    lengths = np.diff(offsets)
    matrix = np.full((len(lengths), lengths.max()), fill_value, values.dtype)
    matrix[np.arange(lengths.max()) < lengths[:, None]] = values
    return matrix


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale each vector by a power of two to avoid overflow when squaring. Cosine similarity is preserved exactly."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _normalise_vectors(vectors: np.ndarray) -> np.ndarray:
    vectors = _rescale_vectors(vectors)
    return (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)


def _cosine_similarity(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left * right).sum(axis=1) / (
        np.linalg.norm(left, axis=1) * np.linalg.norm(right, axis=1)
    )
