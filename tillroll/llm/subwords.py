"""Hashed character n-grams of the words in a batch of texts."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from tillroll.llm.arrays import code_points, offsets_to_row_indices, iter_batch_slices

BUCKET_BITS = 22
SHORTEST, LONGEST = 3, 6

_CHARACTERS_PER_BATCH = 2**17
_BOUNDARY = ord(" ")
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def subword_buckets(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of row indices and hash buckets for the n-grams of each word, including both word boundaries.

    A word is a lowercased run of letters, digits and combining marks.
    """
    codepoints, offsets = code_points(texts)
    char_map = np.full(codepoints.max(initial=0) + 1, _BOUNDARY, np.uint64)
    for codepoint in np.flatnonzero(np.bincount(codepoints)).tolist():
        if unicodedata.category(chr(codepoint))[0] in "LMN":
            char_map[codepoint] = ord(chr(codepoint).lower()[0])

    for batch_slice in iter_batch_slices(offsets, _CHARACTERS_PER_BATCH):
        bounds = offsets[batch_slice.start : batch_slice.stop + 1]
        chars = np.insert(
            char_map[codepoints[bounds[0] : bounds[-1]]], bounds - bounds[0], _BOUNDARY
        )
        row_indices = (
            offsets_to_row_indices(bounds + np.arange(len(bounds))) + batch_slice.start
        )
        in_word = chars != _BOUNDARY
        hashes = (chars[:-1] * _HASH_MULTIPLIER + chars[1:]) * _HASH_MULTIPLIER
        is_valid_ngram = np.ones(len(hashes), bool)
        for size in range(SHORTEST, LONGEST + 1):
            hashes = (hashes[:-1] + chars[size - 1 :]) * _HASH_MULTIPLIER
            is_valid_ngram = is_valid_ngram[:-1] & in_word[size - 2 : -1]
            starts = np.flatnonzero(is_valid_ngram)
            yield row_indices[starts], (hashes[starts] >> (64 - BUCKET_BITS)).view(
                np.int64
            )
