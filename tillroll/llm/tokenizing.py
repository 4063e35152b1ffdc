"""Pretrained tokenizers, serialised to the workers so that their files only need to exist on the driver."""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Callable
from functools import cached_property
from pathlib import Path

import numpy as np
import sentencepiece
import tiktoken
import tokenizers

Encoder = Callable[[str], np.ndarray]

ID_TYPE = np.dtype("<u4")

# The pre-tokenization pattern that a byte-level BPE applies before merging.
_BYTE_LEVEL_SPLIT = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# tiktoken's regex fails on a run of a million whitespace characters, so fall back to ``tokenizers`` at half that.
_LONG_WHITESPACE_LENGTH = 500_000
_LONG_WHITESPACE_PATTERN = re.compile(rf"(?<!\s)\s{{{_LONG_WHITESPACE_LENGTH}}}")


def vocabulary_path(name: str, directory: str | None = None) -> Path:
    """Return the path of ``name`` in ``directory``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(
            "Pass the folder of the tokenizer files, or set TOKENIZER_DIR."
        )
    return Path(directory, name)


class Tokenizer:
    """A tokenizer loaded from a Hugging Face ``.json`` file or a SentencePiece ``.model`` file.

    Token ids match those of the underlying library, without added BOS or EOS tokens, truncation or
    padding. Special tokens inside a text follow that library's default behaviour.
    """

    def __init__(self, path: str | Path):
        self.format = Path(path).suffix
        if self.format not in (".json", ".model"):
            raise ValueError(f"{path} is neither a .json nor a .model tokenizer.")
        self.definition = Path(path).read_bytes()

    @property
    def version(self) -> str:
        """A digest of the tokenizer definition and the versions of the libraries that apply it."""
        libraries = (
            (tokenizers, tiktoken) if self.format == ".json" else (sentencepiece,)
        )
        library_versions = " ".join(
            f"{library.__name__} {library.__version__}" for library in libraries
        )
        return hashlib.sha256(
            library_versions.encode() + b"\0" + self.definition
        ).hexdigest()[:32]

    @cached_property
    def encode(self) -> Encoder:
        """A function that encodes a text to token ids. Built lazily, once per process."""
        if self.format == ".json":
            return _build_json_encoder(self.definition.decode())
        processor = sentencepiece.SentencePieceProcessor(model_proto=self.definition)
        return lambda text: np.array(processor.encode(text), ID_TYPE)

    def __getstate__(self) -> dict:
        return {"format": self.format, "definition": self.definition}


def _build_json_encoder(definition: str) -> Encoder:
    hf_tokenizer = tokenizers.Tokenizer.from_str(definition)
    hf_tokenizer.no_truncation()
    hf_tokenizer.no_padding()
    tiktoken_encoding = _as_tiktoken(json.loads(definition))

    def encode(text: str) -> np.ndarray:
        if tiktoken_encoding and (
            len(text) < _LONG_WHITESPACE_LENGTH
            or not _LONG_WHITESPACE_PATTERN.search(text)
        ):
            return tiktoken_encoding.encode_to_numpy(text, allowed_special="all")
        return np.array(
            hf_tokenizer.encode(text, add_special_tokens=False).ids, ID_TYPE
        )

    return encode


def _as_tiktoken(config: dict) -> tiktoken.Encoding | None:
    """Convert a plain byte-level BPE to tiktoken, which gives the same ids several times faster, or return None."""
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    added_tokens = config.get("added_tokens", [])
    is_compatible = (
        (model.get("type"), pre_tokenizer.get("type")) == ("BPE", "ByteLevel")
        and pre_tokenizer.get("use_regex", True)
        and not (pre_tokenizer.get("add_prefix_space") or config.get("normalizer"))
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and len(added_tokens) <= 1
        and not any(
            token[option]
            for token in added_tokens
            for option in ("single_word", "lstrip", "rstrip")
        )
    )
    if not is_compatible:
        return None
    vocabulary = model["vocab"]
    char_to_byte = _byte_alphabet()
    merged_tokens = ["".join(pair).replace(" ", "") for pair in model["merges"]]
    # tiktoken applies merges in token id order and requires a token for every byte.
    if (
        merged_tokens != sorted(set(merged_tokens), key=vocabulary.get)
        or not char_to_byte.keys() <= vocabulary.keys()
    ):
        return None
    ranks = {
        bytes(map(char_to_byte.get, token)): vocabulary[token]
        for token in (*char_to_byte, *merged_tokens)
    }
    special = {token["content"]: token["id"] for token in added_tokens}
    return tiktoken.Encoding(
        "byte_level",
        pat_str=_BYTE_LEVEL_SPLIT,
        mergeable_ranks=ranks,
        special_tokens=special,
    )


def _byte_alphabet() -> dict[str, int]:
    """Map vocabulary characters to bytes. Printable bytes represent themselves; the rest use code points from 256."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    non_printable = sorted(set(range(256)).difference(printable))
    return {chr(byte): byte for byte in printable} | {
        chr(256 + i): byte for i, byte in enumerate(non_printable)
    }
