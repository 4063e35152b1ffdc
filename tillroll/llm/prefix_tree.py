"""A prefix tree of sorted sets that supports a Jaccard similarity join with many probe sets in one traversal.

Sets with a common prefix share a path, so a probe's overlap with that prefix is computed only once.
A subtree is pruned for a probe when the upper bound on its overlap is below the overlap required by the
subtree's smallest set. The bound is the current overlap plus the remaining length of either the probe or
the subtree's longest set, whichever is smaller.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field, replace
from fractions import Fraction

import numpy as np

from tillroll.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
)

# Probes are batched to limit the token membership matrix to this many cells.
_PROBE_TABLE_CELLS = 2**25
_MIN_STRIDE = 64


@dataclass(slots=True)
class _Node:
    """A node with its incoming ``edge`` tokens and its subtree's minimum set size and maximum depth from the root."""

    edge: np.ndarray
    smallest: int
    longest: int
    ending: list[int] = field(default_factory=list)
    children: dict[int, _Node] = field(default_factory=dict)


class PrefixTree:
    """An index of the sets in ``set_ids``, where set ``i`` is ``tokens[offsets[i]:offsets[i + 1]]``, sorted ascending.

    ``sizes`` may exceed the slice lengths: tokens unique to one set count towards the union but need not be indexed.
    """

    def __init__(
        self,
        tokens: np.ndarray,
        offsets: np.ndarray,
        sizes: np.ndarray,
        set_ids: np.ndarray,
    ):
        vocabulary, self._ranks = np.unique(tokens, return_inverse=True)
        self._width = len(vocabulary)
        self._offsets = offsets
        self._sizes = sizes
        self._root = _Node(self._ranks[:0], 0, 0)
        for set_id in set_ids.tolist():
            self._insert(set_id)

    def join(
        self, probes: np.ndarray, threshold: Fraction
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield indexed set ids, each with the ``probes`` whose Jaccard similarity to it is at least ``threshold``."""
        for batch in np.array_split(
            probes, len(probes) * self._width // _PROBE_TABLE_CELLS + 1
        ):
            yield from self._traverse(batch, threshold)

    def _insert(self, set_id: int) -> None:
        suffix = self._ranks[self._offsets[set_id] : self._offsets[set_id + 1]]
        size = int(self._sizes[set_id])
        length = len(suffix)
        node = self._root
        while len(suffix):
            node = node.children.setdefault(int(suffix[0]), _Node(suffix, size, length))
            prefix_len = min(len(node.edge), len(suffix))
            prefix_len = np.flatnonzero(
                node.edge[:prefix_len] != suffix[:prefix_len]
            ).min(initial=prefix_len)
            if prefix_len < len(node.edge):
                child = replace(node, edge=node.edge[prefix_len:])
                node.edge, node.ending, node.children = (
                    node.edge[:prefix_len],
                    [],
                    {int(child.edge[0]): child},
                )
            node.smallest, node.longest = min(node.smallest, size), max(
                node.longest, length
            )
            suffix = suffix[prefix_len:]
        node.ending.append(set_id)

    def _traverse(
        self, probes: np.ndarray, threshold: Fraction
    ) -> Iterator[tuple[int, np.ndarray]]:
        lengths = np.diff(self._offsets)[probes]
        sizes = self._sizes[probes]
        tokens = self._ranks[concat_ranges(self._offsets[probes], lengths)]
        offsets = lengths_to_offsets(lengths)
        probe_indices = offsets_to_row_indices(offsets).astype(np.int64)
        membership = np.zeros((self._width, len(probes)), np.uint8)
        membership[tokens, probe_indices] = 1
        sorted_keys = probe_indices * self._width + tokens
        # Jaccard(A, B) >= p/q is equivalent to overlap * (p + q) >= p * (|A| + |B|).
        size_weight = threshold.numerator
        overlap_weight = threshold.numerator + threshold.denominator

        stack = [
            (self._root, 0, np.arange(len(probes)), np.zeros(len(probes), np.int64))
        ]
        while stack:
            node, depth, active, overlaps = stack.pop()
            stride = max(_MIN_STRIDE, node.longest // 4)
            for start in range(0, len(node.edge), stride):
                chunk = node.edge[start : start + stride]
                depth += len(chunk)
                overlaps = overlaps + membership[chunk].take(active, axis=1).sum(
                    axis=0, dtype=np.int32
                )
                cursors = np.searchsorted(
                    sorted_keys, active * self._width + chunk[-1], "right"
                )
                max_overlaps = overlaps + np.minimum(
                    offsets[active + 1] - cursors, node.longest - depth
                )
                can_match = (
                    max_overlaps * overlap_weight
                    >= (sizes[active] + node.smallest) * size_weight
                )
                active, overlaps = active[can_match], overlaps[can_match]
                if not len(active):
                    break
            else:
                for set_id in node.ending:
                    matches = (
                        overlaps * overlap_weight
                        >= (sizes[active] + self._sizes[set_id]) * size_weight
                    )
                    yield set_id, probes[active[matches]]
                stack.extend(
                    (child, depth, active, overlaps) for child in node.children.values()
                )
