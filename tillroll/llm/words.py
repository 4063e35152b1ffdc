"""Vectorised word tokenisation and n-gram hashing for batches of texts."""

from __future__ import annotations

import numpy as np
from xxhash import xxh3_128_digest

from tillroll.llm.arrays import ArrowColumn, from_binary, mix

# Words up to this length are hashed in vectorised 8-byte chunks. Longer words are hashed individually with xxHash.
_SHORT_WORD_BYTES = 32
_BYTE_PREFIX_MASKS = np.array(
    [2 ** (8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)
_SEEDS = mix(np.array([[1], [2]], np.uint64))


class Words:
    """A batch of texts split into words on ASCII whitespace. Null texts have no words.

    Word ``i`` is ``data[starts[i]:ends[i]]``. ``bounds`` holds each text's byte offset and ``offsets`` its word offset.
    """

    def __init__(self, texts: ArrowColumn):
        self.data, self.bounds = from_binary(texts)
        in_word = (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        continues_word = np.zeros(len(self.data) + 1, bool)
        continues_word[1:-1] = in_word[:-1] & in_word[1:]
        continues_word[self.bounds] = False
        self.starts = np.flatnonzero(in_word & ~continues_word[:-1])
        self.ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        self.offsets = np.searchsorted(self.starts, self.bounds)
        self.counts = np.diff(self.offsets)

    def digests(self, num_halves: int = 1) -> np.ndarray:
        """Return one or both 64-bit halves of each word's 128-bit digest, with one row per half."""
        lengths = self.ends - self.starts
        uint64_view = np.ndarray(
            len(self.data), "<u8", np.pad(self.data, (0, 8)), strides=1
        )

        def mix_chunk(
            digests: np.ndarray, word_indices: np.ndarray | slice, offset: int
        ) -> np.ndarray:
            byte_masks = _BYTE_PREFIX_MASKS.take(
                lengths[word_indices] - offset, mode="clip"
            )
            return mix(
                digests + (uint64_view[self.starts[word_indices] + offset] & byte_masks)
            )

        digests = mix_chunk(
            _SEEDS[:num_halves] * lengths.view(np.uint64), slice(None), 0
        )
        for offset in range(8, _SHORT_WORD_BYTES, 8):
            remaining_indices = np.flatnonzero(lengths > offset)
            digests[:, remaining_indices] = mix_chunk(
                digests[:, remaining_indices], remaining_indices, offset
            )
        long_indices = np.flatnonzero(lengths > _SHORT_WORD_BYTES)
        long_digests = b"".join(
            xxh3_128_digest(self.data[self.starts[i] : self.ends[i]])
            for i in long_indices
        )
        digests[:, long_indices] = (
            np.frombuffer(long_digests, "<u8").reshape(-1, 2).T[:num_halves]
        )
        return digests


def window_digests(digests: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` words along the last axis by repeatedly doubling the window size."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        digests = mix(digests[..., :-step]) + digests[..., step:]
        current_width += step
    return digests
