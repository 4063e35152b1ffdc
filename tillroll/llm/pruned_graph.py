"""Batched construction and search of a shard's nearest-neighbour graph, based on Vamana (Subramanya et al., 2019).

Nodes are the rows of ``points``. ``edges`` holds one adjacency list per node, padded with the node count.
"""

from __future__ import annotations

import numpy as np

BATCH = 256

_NO_KEY = np.iinfo(np.int64).max


def build_graph(points: np.ndarray, degree: int, beam: int, alpha: float) -> np.ndarray:
    """Insert points in order, finding candidates by greedy search and selecting edges with :func:`robust_prune`."""
    num_nodes = len(points)
    edges = np.full((num_nodes, degree), num_nodes, np.int32)
    # Prune below the maximum degree so a node can gain several reverse edges before it is pruned again.
    pruned_degree = max(1, 2 * degree // 3)
    num_inserted = 1
    while num_inserted < num_nodes:
        # Points in the same batch cannot link to each other, so keep batches small relative to the graph.
        new_nodes = np.arange(
            num_inserted,
            min(num_nodes, num_inserted + min(BATCH, num_inserted // 2 + 1)),
        )
        _, visited = beam_search(
            points, edges, points[new_nodes], beam, entries=min(num_inserted, beam)
        )
        neighbours = robust_prune(points, new_nodes, visited, pruned_degree, alpha)
        edges[new_nodes, :pruned_degree] = neighbours

        targets, merged_edges = _add_reverse_edges(edges, new_nodes, neighbours)
        edges[targets] = merged_edges[:, :degree]
        overflow_rows = np.flatnonzero(merged_edges[:, degree] < num_nodes)
        for rows in np.array_split(overflow_rows, len(overflow_rows) // BATCH + 1):
            edges[targets[rows]] = num_nodes
            pruned_edges = robust_prune(
                points, targets[rows], merged_edges[rows], pruned_degree, alpha
            )
            edges[targets[rows], :pruned_degree] = pruned_edges
        num_inserted += len(new_nodes)
    return edges


def beam_search(
    points: np.ndarray, edges: np.ndarray, queries: np.ndarray, width: int, entries: int
) -> tuple[np.ndarray, np.ndarray]:
    """Search best-first from the first ``entries`` nodes until the ``width`` nearest candidates are all expanded.

    Return the nearest nodes and all expanded nodes for each query, both padded like ``edges``.
    """
    num_nodes = len(points)
    seen = np.zeros((len(queries), num_nodes + 1), bool)
    seen[:, num_nodes] = True
    # Each key packs the distance, the node id and an "expanded" flag in the lowest bit, so one sort orders a beam.
    beams = np.full((len(queries), width), _NO_KEY)
    active = np.arange(len(queries))
    candidates = np.tile(np.arange(entries), (len(queries), 1))
    expanded = []
    while len(active):
        rows, cols = np.nonzero(~seen[active[:, None], candidates])
        nodes = candidates[rows, cols]
        seen[active[rows], nodes] = True
        diffs = points.take(nodes, axis=0)
        diffs -= queries.take(active[rows], axis=0)
        keys = np.full(candidates.shape, _NO_KEY)
        keys[rows, cols] = (
            np.einsum("ij,ij->i", diffs, diffs).view(np.int32).astype(np.int64) << 32
            | nodes << 1
        )
        beams[active] = np.sort(np.hstack([beams[active], keys]))[:, :width]

        is_unexpanded = beams[active] & 1 == 0
        has_unexpanded = is_unexpanded.any(axis=1)
        active = active[has_unexpanded]
        nearest = is_unexpanded.argmax(axis=1)[has_unexpanded]
        beams[active, nearest] |= 1
        expanded.append(np.full(len(queries), num_nodes))
        expanded[-1][active] = _unpack_node_ids(beams[active, nearest])
        candidates = edges[expanded[-1][active]]
    return np.minimum(_unpack_node_ids(beams), num_nodes), np.stack(expanded, axis=1)


def robust_prune(
    points: np.ndarray,
    nodes: np.ndarray,
    candidates: np.ndarray,
    keep: int,
    alpha: float,
) -> np.ndarray:
    """Select up to ``keep`` neighbours per node, nearest first.

    A candidate is skipped if it is ``alpha`` times closer to a selected neighbour than to the node.
    A strict pass with a factor of 1 runs first. Otherwise a cluster of near-duplicates would link only
    to each other and trap the search.
    """
    num_nodes = len(points)
    candidates = np.sort(candidates)[
        :, : (candidates < num_nodes).sum(axis=1).max(initial=0)
    ]
    diffs = points.take(candidates, axis=0, mode="clip") - points[nodes, None]
    sq_dists = np.einsum("ijk,ijk->ij", diffs, diffs)
    rows = np.arange(len(nodes))[:, None]
    order = np.argsort(sq_dists, kind="stable")
    candidates = candidates[rows, order]
    diffs = diffs[rows, order]
    sq_dists = sq_dists[rows, order]
    pairwise_sq_dists = (
        sq_dists[:, :, None]
        + sq_dists[:, None, :]
        - 2 * diffs @ diffs.transpose(0, 2, 1)
    )

    neighbours = np.full((len(nodes), keep), num_nodes, np.int32)
    degrees = np.zeros(len(nodes), int)
    is_available = candidates < num_nodes
    min_sq_dists = np.full_like(sq_dists, np.inf)
    for factor in (1.0, alpha**2):
        for col in range(candidates.shape[1]):
            is_diverse = factor * min_sq_dists[:, col] > sq_dists[:, col]
            update_rows = np.flatnonzero(
                is_available[:, col] & is_diverse & (degrees < keep)
            )
            neighbours[update_rows, degrees[update_rows]] = candidates[update_rows, col]
            degrees[update_rows] += 1
            is_available[update_rows, col] = False
            farther = (update_rows, slice(col + 1, None))
            min_sq_dists[farther] = np.minimum(
                min_sq_dists[farther], pairwise_sq_dists[:, col][farther]
            )
    return neighbours


def _add_reverse_edges(
    edges: np.ndarray, sources: np.ndarray, neighbours: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct ``neighbours`` and their adjacency lists with edges to ``sources`` added, padding last."""
    num_nodes = len(edges)
    rows, cols = np.nonzero(neighbours < num_nodes)
    order = np.argsort(neighbours[rows, cols], kind="stable")
    targets, group_starts, groups = np.unique(
        neighbours[rows, cols][order], return_index=True, return_inverse=True
    )
    ranks = np.arange(len(order)) - group_starts[groups]
    incoming = np.full((len(targets), ranks.max() + 1), num_nodes, np.int32)
    incoming[groups, ranks] = sources[rows[order]]
    return targets, np.sort(np.hstack([edges[targets], incoming]))


def _unpack_node_ids(keys: np.ndarray) -> np.ndarray:
    return (keys & 0xFFFFFFFF) >> 1
