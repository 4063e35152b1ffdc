"""Vectorised SentencePiece encoding and decoding, producing the same ids as the sentencepiece library.

The library is used only to load the model and normalise text. Each distinct word in a batch is then segmented
once using suffix-array matching (see ``piece_lattice``).
"""

from __future__ import annotations

from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.arrays import (
    byte_offsets,
    code_points,
    from_binary,
    from_lists,
    lengths_to_offsets,
    iter_batch_slices,
    to_binary,
    to_lists,
)
from tillroll.llm.piece_lattice import segment
from tillroll.llm.piece_model import SPACE, PieceModel
from tillroll.llm.workers import map_texts, prepare_workers

# Bytes of text per lattice batch. At this size, the lattice edges use about 50 MB.
_LATTICE_BYTES = 2**19


class SentencePieces:
    """Column functions for the unigram or BPE model file at ``path``. All are row-wise and need no shuffle."""

    def __init__(self, spark: SparkSession, path: str | Path):
        prepare_workers(spark)
        self._model = spark.sparkContext.broadcast(PieceModel(Path(path).read_bytes()))

    def encode(self, text: Column | str) -> Column:
        """Encode the full ``text`` as piece ids, without BOS or EOS tokens. Null or empty text gives an empty array."""
        return map_texts(self._with_model(encode_texts), "array<int>", text)

    def decode(self, ids: Column | str) -> Column:
        """Decode ``ids`` to text, returning an empty string for a null array.

        Control pieces are skipped, and null or out-of-range ids decode as the unknown piece.
        Invalid UTF-8 bytes become replacement characters. A ``▁`` in the original text decodes as a space.
        """
        return F.arrow_udf(self._with_model(decode_ids), "string")(ids)

    def round_trip(self, text: Column | str) -> Column:
        """Encode and decode ``text`` in a single UDF call, returning a struct of ``ids`` and ``decoded``."""
        return map_texts(
            self._with_model(_round_trip),
            "struct<ids: array<int>, decoded: string>",
            text,
        )

    def _with_model(
        self, function: Callable[[PieceModel, pa.Array], pa.Array]
    ) -> Callable[[pa.Array], pa.Array]:
        broadcast_model = self._model

        def apply(column: pa.Array) -> pa.Array:
            return function(broadcast_model.value, column)

        return apply


def encode_texts(model: PieceModel, texts: pa.Array) -> pa.Array:
    data, text_offsets = from_binary(
        pa.array([model.normalise(text) for text in texts.to_pylist()], pa.string())
    )
    word_offsets = (
        _find_word_boundaries(data, text_offsets)
        if model.splits_at_spaces
        else np.unique(text_offsets)
    )
    words = to_binary(data, word_offsets).view(pa.string()).dictionary_encode()
    batches = iter_batch_slices(byte_offsets(words.dictionary), _LATTICE_BYTES)
    pieces = [
        to_lists(*segment(model, *code_points(words.dictionary[batch])))
        for batch in batches
    ]
    ids, id_offsets = from_lists(
        pa.chunked_array(pieces, pa.list_(pa.int32())).take(words.indices)
    )
    return to_lists(ids, id_offsets[np.searchsorted(word_offsets, text_offsets)])


def decode_ids(model: PieceModel, id_lists: pa.Array) -> pa.Array:
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    ids = np.where((ids >= 0) & (ids < len(model.surfaces)), ids, model.unknown_id)
    data, piece_offsets = from_binary(
        pa.array(model.surfaces, pa.large_binary()).take(ids)
    )
    text_offsets = piece_offsets[
        lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
    ]
    texts = pa.array(
        [
            text.decode(errors="replace")
            for text in to_binary(data, text_offsets).to_pylist()
        ],
        pa.string(),
    )
    if not len(data) or not model.drops_first_space:
        return texts
    # Strip the leading space added during encoding, but keep one that comes from a byte piece.
    first_pieces = ids.take(
        np.searchsorted(piece_offsets, text_offsets[:-1], "right") - 1, mode="clip"
    )
    return pc.if_else(
        model.patterns[first_pieces, 0] == ord(SPACE),
        pc.utf8_replace_slice(texts, 0, 1, ""),
        texts,
    )


def _round_trip(model: PieceModel, texts: pa.Array) -> pa.Array:
    ids = encode_texts(model, texts)
    return pa.StructArray.from_arrays([ids, decode_ids(model, ids)], ["ids", "decoded"])


def _find_word_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets of the text boundaries and of the start of each run of spaces."""
    first, second, third = SPACE.encode()
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-3] = (
        (data[:-2] == first) & (data[1:-1] == second) & (data[2:] == third)
    )
    is_boundary[3:] &= ~is_boundary[:-3]
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)
