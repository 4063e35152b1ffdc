"""Segment a batch of normalised words into pieces using suffix-array matching and lattice edge relaxation."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np

from tillroll.llm.arrays import RaggedArray, lengths_to_offsets, concat_ranges
from tillroll.llm.piece_model import PieceModel
from tillroll.llm.suffix_array import SuffixArray

# A unigram model scores an unknown character as its minimum piece score minus this penalty.
_UNKNOWN_PENALTY = 10


def segment(
    model: PieceModel, code_points: np.ndarray, offsets: np.ndarray
) -> RaggedArray:
    """Return the piece ids of each word in ``code_points``. Words must be non-empty."""
    lattice = _Lattice(model, code_points, offsets)
    last_pieces = (
        lattice.relax_by_merge_order() if model.is_bpe else lattice.relax_by_score()
    )
    ends = lattice.path(last_pieces)
    return _apply_byte_fallback(
        model,
        last_pieces[ends],
        lattice.points[ends],
        np.searchsorted(ends, lattice.word_starts),
    )


class _Lattice:
    """Lattice over the concatenated words, with an edge from the first to the last character of each piece match.

    The lattice splits into independent *spans* at boundaries that no edge crosses. Edges are sorted by depth
    (their end offset within the span), so each relaxation step advances all spans by one character.
    """

    def __init__(self, model: PieceModel, code_points: np.ndarray, offsets: np.ndarray):
        self._model = model
        self.points = np.insert(code_points, offsets[1:], 0)
        self.word_starts = offsets + np.arange(len(offsets))
        num_positions = len(self.points)
        suffix_order, pieces, low, match_counts = self._occurrences()
        is_single = model.lengths[pieces] == 1
        is_multi = model.lengths[pieces] > 1

        self._singles = np.full(num_positions, model.unknown_id, np.int32)
        self._singles[
            suffix_order[concat_ranges(low[is_single], match_counts[is_single])]
        ] = np.repeat(pieces[is_single], match_counts[is_single])
        pieces, match_counts, starts = (
            pieces[is_multi],
            match_counts[is_multi],
            suffix_order[concat_ranges(low[is_multi], match_counts[is_multi])],
        )
        ends = starts + np.repeat(model.lengths[pieces] - 1, match_counts)

        in_degrees = np.bincount(ends, minlength=num_positions)
        self._closes_stretch = (
            np.cumsum(np.bincount(starts, minlength=num_positions) - in_degrees) == 0
        )
        span_lengths = np.diff(np.flatnonzero(self._closes_stretch), prepend=-1)
        self._depths = concat_ranges(np.zeros_like(span_lengths), span_lengths)
        self._steps = lengths_to_offsets(np.bincount(self._depths, in_degrees))

        self._piece_bits = len(model.lengths).bit_length()
        self._end_bits = num_positions.bit_length()
        positions = np.arange(num_positions) << self._piece_bits
        if (
            int(span_lengths.max()).bit_length() + self._end_bits + self._piece_bits
            < 64
        ):
            positions |= self._depths << (self._end_bits + self._piece_bits)
            self._edges = positions[ends] | np.repeat(pieces, match_counts)
            self._edges.sort()
        else:
            self._edges = (positions[ends] | np.repeat(pieces, match_counts))[
                np.argsort(self._depths[ends])
            ]

    def relax_by_merge_order(self) -> np.ndarray:
        """Return the last piece of the BPE encoding ending at each position.

        Exactly one incoming edge is compatible with the piece before it. Defaults to the single-character piece
        when no longer piece is compatible.
        """
        last_pieces = self._singles.copy()
        for depth, (ends, pieces, lengths) in enumerate(self._edges_by_depth()):
            is_compatible = (lengths > depth) | self._model.merges.stay_apart(
                last_pieces[ends - lengths], pieces
            )
            last_pieces[ends[is_compatible]] = pieces[is_compatible]
        return last_pieces

    def relax_by_score(self) -> np.ndarray:
        """Return the last piece of the Viterbi path ending at each position, preferring the longest piece on ties."""
        model = self._model
        scores = model.scores.astype(float)
        scores[model.unknown_id] = scores[model.lengths > 0].min() - _UNKNOWN_PENALTY
        last_pieces = self._singles.copy()
        best_scores = np.zeros(len(self.points))
        frontier = np.flatnonzero(self._depths == 0)
        for depth, (ends, pieces, lengths) in enumerate(self._edges_by_depth()):
            ends = np.append(ends, frontier)
            pieces = np.append(pieces, self._singles[frontier])
            lengths = np.append(lengths, np.ones_like(frontier))
            path_scores = scores[pieces] + np.where(
                lengths > depth, 0, best_scores[ends - lengths]
            )
            order = np.lexsort((lengths, path_scores, ends))
            best_edges = order[np.diff(ends[order], append=-1) != 0]
            last_pieces[ends[best_edges]], best_scores[ends[best_edges]] = (
                pieces[best_edges],
                path_scores[best_edges],
            )
            frontier = frontier[~self._closes_stretch[frontier]] + 1
        return last_pieces

    def path(self, last_pieces: np.ndarray) -> np.ndarray:
        """Backtrack from the end of each span and return the end positions of the selected pieces."""
        on_path = np.zeros(len(last_pieces), bool)
        ends = np.flatnonzero(self._closes_stretch)
        while len(ends):
            on_path[ends] = True
            lengths = np.maximum(self._model.lengths[last_pieces[ends]], 1)
            ends = (ends - lengths)[lengths <= self._depths[ends]]
        on_path[self.word_starts[1:] - 1] = False
        return np.flatnonzero(on_path)

    def _occurrences(self) -> tuple[np.ndarray, ...]:
        """Return the suffix order, the candidate piece ids, and the start and size of each piece's match range."""
        model = self._model
        is_present = np.zeros(max(self.points.max(), model.patterns.max()) + 1, bool)
        is_present[self.points] = True
        symbol_ids = np.cumsum(is_present, dtype=np.int32) - 1
        is_usable = model.merges.is_reachable if model.is_bpe else model.lengths > 0
        pieces = np.flatnonzero(is_usable & is_present[model.patterns].all(axis=1))
        suffix_array = SuffixArray(
            symbol_ids[self.points], int(is_present.sum()), model.patterns.shape[1]
        )
        low, high = suffix_array.find(
            symbol_ids[model.patterns[pieces]], model.lengths[pieces]
        )
        return suffix_array.order, pieces, low, high - low

    def _edges_by_depth(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        for start, stop in pairwise(self._steps.tolist()):
            edges = self._edges[start:stop]
            pieces = edges & ((1 << self._piece_bits) - 1)
            yield edges >> self._piece_bits & (
                (1 << self._end_bits) - 1
            ), pieces, self._model.lengths[pieces]


def _apply_byte_fallback(
    model: PieceModel, ids: np.ndarray, code_points: np.ndarray, offsets: np.ndarray
) -> RaggedArray:
    """Encode unknown characters as UTF-8 byte pieces.

    If the model has no byte pieces, collapse each run of unknown characters into one unknown piece.
    """
    is_unknown = ids == model.unknown_id
    counts = np.ones(len(ids), np.int64)
    if not model.has_bytes:
        counts[1:] -= is_unknown[1:] & is_unknown[:-1]
        counts[offsets[:-1]] = 1
        return np.repeat(ids, counts), lengths_to_offsets(counts)[offsets]
    unknown_chars = code_points[is_unknown]
    counts[is_unknown] += np.searchsorted(
        [0x80, 0x800, 0x10000], unknown_chars, "right"
    )
    expanded_ids = np.repeat(ids, counts)
    utf8 = np.frombuffer(unknown_chars.tobytes().decode("utf-32-le").encode(), np.uint8)
    expanded_ids[np.repeat(is_unknown, counts)] = model.byte_ids[utf8]
    return expanded_ids, lengths_to_offsets(counts)[offsets]
