"""Graph traversal to any depth in O(log depth) iterations.

Iterations are checkpointed to the shared work folder, so plans stay short and a lost executor costs one task retry.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.frames import union_all
from tillroll.operators.joins import semi_join, find_hot_keys, join_skewed
from tillroll.sources.tables import store

CheckpointFn = Callable[[DataFrame, str], DataFrame]


def find_roots(edges: DataFrame) -> DataFrame:
    """Return the ``root`` and ``depth`` of each ``node``, given one ``parent`` per node.

    Both are null for a node that is on a cycle or leads into one. Most nodes are leaves, so they are excluded
    from the iterations and resolved from their parents in one final join.
    """
    edges = store(edges, "links")
    internal_nodes = semi_join(edges, edges.select("parent").toDF("node"), ["node"])
    pointers = _advance_pointers(
        _initial_pointers(edges), _resolve_pointers(internal_nodes)
    )
    return pointers.selectExpr(
        "node",
        "if(arrived, ancestor, NULL) AS root",
        "if(arrived, depth, NULL) AS depth",
    )


def connected_components(
    edges: DataFrame, checkpoint: CheckpointFn = store
) -> DataFrame:
    """Label each node with the smallest id in its ``component``, given undirected ``node``-``neighbour`` edges.

    The smallest node of each component is omitted from the result. Each iteration links every node to its smallest
    lower-id neighbour, contracts the resulting trees to their roots, and recurses on the edges between trees.
    The number of trees at least halves every two iterations. ``checkpoint`` materialises each iteration.
    """
    oriented_edges = edges.filter("node <> neighbour").select(
        F.greatest("node", "neighbour").alias("node"),
        F.least("node", "neighbour").alias("neighbour"),
    )
    edges = checkpoint(oriented_edges.distinct(), "edges")
    if edges.isEmpty():
        return edges.toDF("node", "component")
    trees = edges.groupBy("node").agg(F.min("neighbour").alias("parent"))
    roots = _resolve_pointers(trees, checkpoint).select(
        "node", F.col("ancestor").alias("component")
    )
    contracted_edges = edges
    for endpoint in edges.columns:
        contracted_edges = _relabel(
            contracted_edges, endpoint, roots, find_hot_keys(edges, [endpoint])
        )
    root_components = connected_components(contracted_edges, checkpoint)
    if root_components.isEmpty():
        return roots
    return checkpoint(
        _relabel(roots, "component", root_components).union(root_components),
        "components",
    )


def _initial_pointers(edges: DataFrame) -> DataFrame:
    """Initialise each node's furthest known ``ancestor``, the ``depth`` to it, and ``arrived`` (root reached)."""
    return edges.selectExpr(
        "node", "parent AS ancestor", "1L AS depth", "false AS arrived"
    )


def _resolve_pointers(edges: DataFrame, checkpoint: CheckpointFn = store) -> DataFrame:
    """Resolve roots by pointer jumping: following the ancestor's pointer doubles the hops covered per iteration."""
    unresolved = checkpoint(_initial_pointers(edges), "pointers")
    resolved: list[DataFrame] = []
    max_hops = 1
    while True:
        advanced = checkpoint(
            _advance_pointers(unresolved, union_all([unresolved, *resolved])),
            "pointers",
        )
        max_hops *= 2
        resolved.append(advanced.filter("arrived"))
        unresolved = advanced.filter("NOT arrived")
        # Every node with depth < max_hops is now resolved. Depths are contiguous, so if no node
        # resolved at depth max_hops - 1, the remaining nodes will never reach a root.
        if not all(
            advanced.selectExpr(
                "any(NOT arrived)", f"any(arrived AND depth = {max_hops - 1})"
            ).first()
        ):
            return union_all([unresolved, *resolved])


def _advance_pointers(unresolved: DataFrame, pointers: DataFrame) -> DataFrame:
    next_pointers = pointers.toDF(
        "ancestor", "next_ancestor", "next_depth", "next_arrived"
    )
    return join_skewed(unresolved, next_pointers, ["ancestor"]).selectExpr(
        "node",
        "coalesce(next_ancestor, ancestor) AS ancestor",
        "depth + coalesce(next_depth, 0) AS depth",
        "coalesce(next_arrived, true) AS arrived",
    )


def _relabel(
    df: DataFrame, column: str, components: DataFrame, hot_keys: list[int] | None = None
) -> DataFrame:
    """Replace each node id in ``column`` with its component id, leaving unmatched nodes unchanged."""
    joined = join_skewed(df, components.toDF(column, "label"), [column], hot=hot_keys)
    return joined.withColumn(column, F.coalesce("label", column)).select(df.columns)
