"""Language-agnostic features that distinguish prose from spam, navigation menus and repetitive text."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa

from tillroll.llm.arrays import (
    count_per_row,
    lengths_to_offsets,
    offsets_to_row_indices,
    is_run_start,
)
from tillroll.llm.words import Words, window_digests

# Character classes by byte. Unlisted bytes, including those of other scripts, count as lowercase letters.
_CHAR_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    ".,;:'\"()-",
    "!?",
    "#$%&*+/<=>@[\\]^_`{|}~",
    "\n",
)
_CAPITAL, _DIGIT, _PUNCTUATION, _EXCLAMATION, _SYMBOL, _LINE_END = range(
    1, len(_CHAR_CLASSES) + 1
)
_BYTE_TO_CHAR_CLASS = np.zeros(256, np.uint8)
for _kind, _characters in enumerate(_CHAR_CLASSES, 1):
    _BYTE_TO_CHAR_CLASS[list(_characters.encode())] = _kind

# Smooth the ratios with these pseudocounts of plain words and bytes, so short texts do not get extreme values.
_PRIOR_WORDS, _PRIOR_BYTES = 5, 30
_LONG_WORD_LENGTH = 25

NUM_FEATURES = 2 * (len(_CHAR_CLASSES) + 9) + 2


def extract_shape_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a row of ``NUM_FEATURES`` features per text, and a mask of the texts that contain words."""
    words = Words(texts)
    char_classes = _BYTE_TO_CHAR_CLASS[words.data]
    first_class = char_classes[words.starts]
    last_class = char_classes[words.ends - 1]
    lengths = words.ends - words.starts
    digests = words.digests()[0]
    row_indices = offsets_to_row_indices(words.offsets)
    in_same_text = row_indices[:-2] == row_indices[2:]

    word_flags = (
        first_class == _CAPITAL,
        first_class == _SYMBOL,
        last_class == _PUNCTUATION,
        last_class == _EXCLAMATION,
        last_class == _SYMBOL,
        lengths > _LONG_WORD_LENGTH,
        ~is_run_start(digests, row_indices),
    )
    word_counts = [
        *(count_per_row(flags, words.offsets) for flags in word_flags),
        _count_duplicates_per_row(digests, row_indices, len(texts)),
        _count_duplicates_per_row(
            window_digests(digests, 3)[in_same_text],
            row_indices[2:][in_same_text],
            len(texts),
        ),
    ]
    byte_counts = [
        count_per_row(char_classes == class_id, words.bounds)
        for class_id in range(1, len(_CHAR_CLASSES) + 1)
    ]
    total_words = words.counts + _PRIOR_WORDS
    total_bytes = np.diff(words.bounds) + _PRIOR_BYTES
    ratios = np.vstack([word_counts / total_words, byte_counts / total_bytes])
    mean_word_length = (
        np.diff(lengths_to_offsets(lengths)[words.offsets]) + _PRIOR_BYTES
    ) / total_words
    return (
        np.vstack(
            [ratios, np.sqrt(ratios), np.log(mean_word_length), np.log1p(words.counts)]
        ).T,
        words.counts > 0,
    )


def _count_duplicates_per_row(
    digests: np.ndarray, row_indices: np.ndarray, row_count: int
) -> np.ndarray:
    """Count the digests in each row that duplicate an earlier one in the same row."""
    keys = np.sort(row_indices.astype(np.int64) << 32 | (digests >> 32).view(np.int64))
    return np.bincount(keys[~is_run_start(keys)] >> 32, minlength=row_count)
