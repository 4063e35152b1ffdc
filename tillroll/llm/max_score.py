"""Exact top-k inner product search, using MaxScore (Turtle and Flood, 1995) within each shard.

A shard is scanned in windows of ascending ids. Within a window, a term's upper bound is its maximum
contribution to a query's score. Terms whose bounds sum to less than the query's k-th best score are non-essential:
they cannot put a row in the top k on their own. Only the essential terms' postings are traversed. Non-essential
terms are then probed in descending order of bound, only for rows that can still beat the k-th best score.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.arrays import from_lists, offsets_to_row_indices, iter_batch_slices
from tillroll.llm.shard_search import assign_groups, search_shards

# Windows double in size up to this many rows. The small early ones set a pruning threshold for the rest.
_WINDOW_ROWS = 512
_TERMS_PER_QUERY_BATCH = 16_384
_INT64_MAX = np.iinfo(np.int64).max
_VALID_VECTOR_SQL = "size(terms) = size(weights) AND forall(terms, x -> x IS NOT NULL) AND forall(weights, x -> x IS NOT NULL)"


def quantise_vector(vector_column: str, scale: int) -> tuple[Column, Column]:
    """Convert a dense vector to ``terms`` (indices) and ``weights`` (``floor(scale * x)``, null for non-finite x)."""
    values = F.col(vector_column).cast("array<double>")
    terms = F.transform(values, lambda _, position: position)
    weights = F.transform(
        values, lambda x: F.when(F.abs(x) < float("inf"), F.floor(scale * x))
    )
    return terms.alias("terms"), weights.alias("weights")


def top_k_inner_products(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    *,
    shard_size: int = 16_384,
    block_size: int = 16_384,
) -> DataFrame:
    """Find each query's ``k`` highest inner products with ``vectors``, excluding the row with the query's own id.

    Both inputs are sparse vectors keyed by ``vec_id`` and ``query_id``: integer arrays of ``terms`` and ``weights``,
    which may be negative. Returns ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``, with ties broken by
    the smaller id. A row that shares no term with a query scores 0, and weights of duplicate terms are summed.

    A row is skipped if its id, an array or an element is null, or if its arrays differ in length. Rows are
    deduplicated by id. Scores that overflow 64 bits are clamped.
    """
    shards, num_shards = assign_groups(
        _filter_valid_vectors(vectors, "vec_id"), "vec_id", shard_size, "shard"
    )
    search = partial(_search_shard, k=k)
    queries = _filter_valid_vectors(queries, "query_id")
    return search_shards(
        shards,
        num_shards,
        queries,
        search,
        k=k,
        score_type="long",
        block_size=block_size,
    )


def _filter_valid_vectors(vectors: DataFrame, id_column: str) -> DataFrame:
    arrays = (F.col(name).cast("array<long>") for name in ("terms", "weights"))
    return (
        vectors.select(F.col(id_column).cast("long"), *arrays)
        .filter(F.col(id_column).isNotNull())
        .filter(_VALID_VECTOR_SQL)
    )


class _SparseVectors:
    def __init__(self, table: pa.Table, id_column: str):
        self.ids = table[id_column].to_numpy()
        self.terms, self.offsets = from_lists(table["terms"])
        self.weights = from_lists(table["weights"])[0]
        self.rows = offsets_to_row_indices(self.offsets)
        self.greatest_norm = int(
            np.bincount(self.rows, np.abs(self.weights.astype(float))).max(initial=1)
        )

    def postings(
        self, vocabulary: np.ndarray, window: slice, dtype: np.dtype
    ) -> np.ndarray:
        """Return the postings of the sorted ``vocabulary`` in ``window`` as a dense matrix, for constant-time probes."""
        entries = slice(self.offsets[window.start], self.offsets[window.stop])
        terms = self.terms[entries]
        row_idx = self.rows[entries] - window.start
        weights = self.weights[entries]
        in_vocabulary = np.isin(terms, vocabulary)
        dense = np.zeros((len(vocabulary), window.stop - window.start), dtype)
        flat_idx = (
            np.searchsorted(vocabulary, terms[in_vocabulary]) * dense.shape[1]
            + row_idx[in_vocabulary]
        )
        np.add.at(dense.ravel(), flat_idx, weights[in_vocabulary].astype(dtype))
        return dense


def _search_shard(shard: pa.Table, block: pa.Table, k: int) -> pa.Table:
    vectors = _SparseVectors(shard.sort_by("vec_id"), "vec_id")
    batches = iter_batch_slices(from_lists(block["terms"])[1], _TERMS_PER_QUERY_BATCH)
    return pa.concat_tables(
        _search_batch(vectors, _SparseVectors(block[batch], "query_id"), k)
        for batch in batches
    )


def _search_batch(vectors: _SparseVectors, queries: _SparseVectors, k: int) -> pa.Table:
    # Lower than any score, so the narrowest dtype that holds it cannot overflow. Beyond 64 bits, Python ints are used.
    sentinel = -2 * vectors.greatest_norm * queries.greatest_norm
    dtype = np.min_scalar_type(sentinel)
    vocabulary = np.unique(queries.terms)
    weights = queries.postings(vocabulary, slice(0, len(queries.ids)), dtype).T
    best_scores = np.full((len(weights), k), sentinel, dtype)
    best_ids = np.zeros((len(weights), k), np.int64)

    for window in _iter_windows(len(vectors.ids), first=k + 1):
        query_idx, row_idx, scores = _find_pairs_above_threshold(
            weights, vectors.postings(vocabulary, window, dtype), best_scores[:, -1]
        )
        ids = vectors.ids[window][row_idx]
        scores[ids == queries.ids[query_idx]] = sentinel
        # Earlier windows hold smaller ids, so a stable sort by score breaks ties by id.
        query_idx = np.concatenate([np.repeat(np.arange(len(weights)), k), query_idx])
        scores = np.concatenate([best_scores.ravel(), scores])
        ids = np.concatenate([best_ids.ravel(), ids])
        order = np.lexsort((~scores, query_idx))
        top_k_idx = order[
            np.searchsorted(query_idx[order], np.arange(len(weights)))[:, None]
            + np.arange(k)
        ]
        best_scores = scores[top_k_idx]
        best_ids = ids[top_k_idx]

    query_idx, ranks = np.nonzero(best_scores > sentinel)
    scores = (
        best_scores[query_idx, ranks].clip(-_INT64_MAX, _INT64_MAX).astype(np.int64)
    )
    return pa.table(
        {
            "query_id": queries.ids[query_idx],
            "vec_id": best_ids[query_idx, ranks],
            "score": scores,
        }
    )


def _iter_windows(num_rows: int, first: int) -> Iterator[slice]:
    start = 0
    while start < num_rows:
        stop = min(num_rows, start + min(max(start, first), _WINDOW_ROWS))
        yield slice(start, stop)
        start = stop


def _find_pairs_above_threshold(
    weights: np.ndarray, postings: np.ndarray, thresholds: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the query index, row index and exact score of each pair in a window that exceeds the query's threshold."""
    upper_bounds = np.maximum(
        weights * postings.max(axis=1, initial=0),
        weights * postings.min(axis=1, initial=0),
    )
    terms_by_bound = np.argsort(upper_bounds, axis=1)
    # cumulative_bounds[q, n] is the maximum total contribution of the n lowest-bound terms of query q.
    cumulative_bounds = np.zeros((len(weights), weights.shape[1] + 1), weights.dtype)
    cumulative_bounds[:, 1:] = np.cumsum(
        np.take_along_axis(upper_bounds, terms_by_bound, axis=1), axis=1
    )
    # Any cutoff below the threshold is exact. A probe costs far more than a traversed posting, so use half to limit probes.
    num_non_essential = (cumulative_bounds[:, 1:] <= thresholds[:, None] // 2).sum(
        axis=1
    )
    is_essential = (
        np.argsort(terms_by_bound, axis=1) >= num_non_essential[:, None]
    ) & (weights != 0)

    partial_scores = np.zeros((len(weights), postings.shape[1]), weights.dtype)
    for term in np.flatnonzero(is_essential.any(axis=0) & (postings != 0).any(axis=1)):
        query_idx = np.flatnonzero(is_essential[:, term])
        partial_scores[query_idx] += weights[query_idx, term, None] * postings[term]

    remaining_bounds = cumulative_bounds[np.arange(len(weights)), num_non_essential]
    query_idx, row_idx = np.nonzero(
        partial_scores + remaining_bounds[:, None] > thresholds[:, None]
    )
    scores = partial_scores[query_idx, row_idx]
    for rank in reversed(range(num_non_essential.max())):
        terms = terms_by_bound[:, rank]
        probe_weights = weights[np.arange(len(weights)), terms] * (
            rank < num_non_essential
        )
        remaining_bounds = cumulative_bounds[
            np.arange(len(weights)), np.minimum(rank, num_non_essential)
        ]
        scores += probe_weights[query_idx] * postings[terms[query_idx], row_idx]
        competitive = np.flatnonzero(
            scores + remaining_bounds[query_idx] > thresholds[query_idx]
        )
        query_idx = query_idx[competitive]
        row_idx = row_idx[competitive]
        scores = scores[competitive]
    return query_idx, row_idx, scores
