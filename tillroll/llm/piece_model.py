"""Parse SentencePiece model files and check which BPE pieces can be adjacent in an encoding."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import sentencepiece

SPACE = "▁"

# Field numbers and enum values from the published SentencePiece protobuf schema.
_PIECES, _TRAINER_SPEC, _NORMALIZER_SPEC = 1, 2, 3
_PIECE_TYPE = 3
_MODEL_TYPE = 3
_SPACE_AS_SUFFIX = 24
_UNKNOWN_SURFACE = 44
_ADD_DUMMY_PREFIX, _REMOVE_EXTRA_SPACES = 3, 4
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6
_UNIGRAM, _BPE = 1, 2

_CACHE_SLOTS = 1_048_573


class PieceModel:
    """A unigram or BPE model. Rejects models with user-defined or unused pieces, or with whitespace as a suffix."""

    def __init__(self, definition: bytes):
        processor = sentencepiece.SentencePieceProcessor(model_proto=definition)
        fields = list(_fields(definition))
        trainer, normalizer = (
            dict(_fields(dict(fields).get(spec, b"")))
            for spec in (_TRAINER_SPEC, _NORMALIZER_SPEC)
        )
        piece_types = [
            dict(_fields(piece)).get(_PIECE_TYPE, _NORMAL)
            for number, piece in fields
            if number == _PIECES
        ]
        model_type = trainer.get(_MODEL_TYPE, _UNIGRAM)
        unsupported_types = set(piece_types) - {_NORMAL, _UNKNOWN, _CONTROL, _BYTE}
        if (
            model_type not in (_UNIGRAM, _BPE)
            or unsupported_types
            or trainer.get(_SPACE_AS_SUFFIX)
        ):
            raise ValueError(
                "Only unigram and BPE models with leading spaces and learned pieces are supported."
            )

        self.definition = definition
        self.normalise = processor.normalize
        self.is_bpe = model_type == _BPE
        self.drops_first_space = any(
            normalizer.get(flag, True)
            for flag in (_ADD_DUMMY_PREFIX, _REMOVE_EXTRA_SPACES)
        )
        self.unknown_id = processor.unk_id()
        pieces = processor.id_to_piece(list(range(len(piece_types))))
        self.scores = np.array(
            processor.get_score(list(range(len(piece_types)))), np.float32
        )
        self.ids = {
            piece: piece_id
            for piece_id, piece in enumerate(pieces)
            if piece_types[piece_id] == _NORMAL
        }
        self.byte_ids = np.array(
            [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)], np.int32
        )
        self.has_bytes = _BYTE in piece_types
        self.splits_at_spaces = SPACE in self.ids and not any(
            SPACE in piece.lstrip(SPACE) for piece in self.ids
        )

        # Store each piece's match pattern (zero-padded code points) and decoded surface form.
        pattern_texts = np.array(
            [
                piece if piece_type == _NORMAL else ""
                for piece, piece_type in zip(pieces, piece_types)
            ]
        )
        self.patterns = pattern_texts.view(np.uint32).reshape(len(pieces), -1)
        self.lengths = np.strings.str_len(pattern_texts)
        self.surfaces = [
            piece.replace(SPACE, " ").encode() for piece in pattern_texts.tolist()
        ]
        for byte, piece_id in enumerate(self.byte_ids):
            self.surfaces[piece_id] = bytes([byte])
        self.surfaces[self.unknown_id] = trainer.get(_UNKNOWN_SURFACE, " ⁇ ".encode())

    @cached_property
    def merges(self) -> MergeOrder:
        return MergeOrder(self)

    def __reduce__(self):
        return PieceModel, (self.definition,)


class MergeOrder:
    """Compatibility check for adjacent BPE pieces (van Antwerpen and Neubeck, 2024).

    A piece sequence is a valid BPE encoding if and only if every adjacent pair re-encodes to the same two pieces.
    Each piece's merge history is precomputed: the score of each merge, and the first and last parts before it.
    A pair is checked by replaying both histories together.
    """

    def __init__(self, model: PieceModel):
        self._size, max_steps = model.patterns.shape
        self._next_scores = np.full((self._size, max_steps), -np.inf, np.float32)
        self._firsts, self._lasts = np.zeros((2, self._size, max_steps), np.int32)
        self.is_reachable = np.zeros(self._size, bool)
        scores = {
            piece: float(model.scores[piece_id])
            for piece, piece_id in model.ids.items()
        }
        merge_scores = {self._size**2: -np.inf}
        for piece, piece_id in model.ids.items():
            self._record_merges(piece, piece_id, model, scores)
            for split in range(1, len(piece)):
                if piece[:split] in scores and piece[split:] in scores:
                    merge_scores[
                        model.ids[piece[:split]] * self._size + model.ids[piece[split:]]
                    ] = scores[piece]
        self._join_keys, self._join_scores = map(
            np.array, zip(*sorted(merge_scores.items()))
        )
        self._memo = np.full(_CACHE_SLOTS, -1)

    def stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each pair's concatenated text encodes to the same two pieces."""
        keys = left.astype(np.int64) * self._size + right
        entries = self._memo[keys % _CACHE_SLOTS]
        cache_misses = np.flatnonzero(entries >> 1 != keys)
        if len(cache_misses):
            new_keys, inverse = np.unique(keys[cache_misses], return_inverse=True)
            new_entries = new_keys << 1 | self._replay(*np.divmod(new_keys, self._size))
            self._memo[new_keys % _CACHE_SLOTS] = new_entries
            entries[cache_misses] = new_entries[inverse]
        return entries & 1 == 1

    def _record_merges(
        self, piece: str, piece_id: int, model: PieceModel, scores: dict[str, float]
    ) -> None:
        parts = list(piece)
        for step in range(len(piece)):
            self._firsts[piece_id, step] = model.ids.get(parts[0], model.unknown_id)
            self._lasts[piece_id, step] = model.ids.get(parts[-1], model.unknown_id)
            pair_scores = [
                scores.get(left + right, -np.inf)
                for left, right in zip(parts, parts[1:])
            ]
            best_score = max(pair_scores, default=-np.inf)
            if best_score == -np.inf:
                break
            self._next_scores[piece_id, step], index = best_score, pair_scores.index(
                best_score
            )
            parts[index : index + 2] = [parts[index] + parts[index + 1]]
        self.is_reachable[piece_id] = len(parts) == 1

    def _replay(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        is_compatible = np.zeros(len(left), bool)
        pairs = np.arange(len(left))
        max_steps = self._firsts.shape[1]
        left, right = left * max_steps, right * max_steps
        while len(pairs):
            keys = self._lasts.take(left).astype(
                np.int64
            ) * self._size + self._firsts.take(right)
            indices = np.searchsorted(self._join_keys, keys)
            boundary_scores = np.where(
                self._join_keys[indices] == keys, self._join_scores[indices], -np.inf
            )
            left_scores = self._next_scores.take(left)
            right_scores = self._next_scores.take(right)
            # Break score ties in favour of the leftmost merge.
            crosses_boundary = (boundary_scores > left_scores) & (
                boundary_scores >= right_scores
            )
            finished = np.maximum(left_scores, right_scores) == -np.inf
            is_compatible[pairs[finished & ~crosses_boundary]] = True
            advance_left = left_scores >= right_scores
            active = ~(crosses_boundary | finished)
            pairs = pairs[active]
            left = (left + advance_left)[active]
            right = (right + ~advance_left)[active]
        return is_compatible


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and raw value of each field in a protobuf message."""
    position = 0
    while position < len(message):
        tag, position = _read_varint(message, position)
        if tag & 7 == 0:
            value, position = _read_varint(message, position)
        else:
            size, position = (
                _read_varint(message, position)
                if tag & 7 == 2
                else ({1: 8, 5: 4}[tag & 7], position)
            )
            value = message[position : position + size]
            position = position + size
        yield tag >> 3, value


def _read_varint(message: bytes, position: int) -> tuple[int, int]:
    value = shift = 0
    while message[position] & 0x80:
        value = value | (message[position] & 0x7F) << shift
        shift = shift + 7
        position = position + 1
    return value | message[position] << shift, position + 1
