"""Batch tokenization with publicly available tokenizers."""

from __future__ import annotations

import json
import os
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer

from regmill.llm.words import TextBatch, sizes_to_offsets, byte_class

ID_BYTES = 4

# The byte-level BPE pre-tokenization regex, and the bytes that its byte-to-Unicode mapping
# leaves unchanged.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]

_LONG_SEGMENT_BYTES = 4_096
_VISIBLE_ASCII = byte_class(rb"[\x21-\x7E]")


def resolve_tokenizer_path(name: str, directory: str | None = None) -> Path:
    """Return the path to a vocabulary file in `directory`, which defaults to $TOKENIZER_DIR.

    The file is read on the driver and serialized with the plan, so executors do not need a copy.
    """
    return Path(directory or os.environ["TOKENIZER_DIR"]) / name


class Encoder:
    """Encodes text to token IDs using a `tokenizers` definition, without adding special tokens.

    Plain byte-level BPE uses `tiktoken`, which applies the same merges several times faster. It
    handles added tokens and very long unbroken segments poorly, so texts containing them fall back
    to `tokenizers`. Both backends produce the same IDs.
    """

    def __init__(self, definition: str) -> None:
        config = json.loads(definition)
        self._definition = definition
        self._ranks = _get_merge_ranks(config)
        self._added = [token["content"] for token in config["added_tokens"]]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token IDs and per-text offsets. Nulls are treated as empty."""
        has_short_segments = (
            _max_segment_lengths(TextBatch.of(texts)) < _LONG_SEGMENT_BYTES
        )
        token_ids = list(
            map(self._ids, texts.fill_null("").to_pylist(), has_short_segments)
        )
        return np.concatenate(token_ids), sizes_to_offsets(list(map(len, token_ids)))

    def _ids(self, text: str, has_short_segments: bool) -> np.ndarray:
        if (
            self._ranks
            and has_short_segments
            and not any(token in text for token in self._added)
        ):
            return np.array(self._by_ranks.encode_ordinary(text), np.uint32)
        return np.array(
            self._general.encode(text, add_special_tokens=False).ids, np.uint32
        )

    @cached_property
    def _by_ranks(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "byte-level",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=self._ranks,
            special_tokens={},
        )

    @cached_property
    def _general(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


def _get_merge_ranks(config: dict) -> dict[bytes, int]:
    """Map token bytes to IDs for a plain byte-level BPE with IDs in merge order, else return {}."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    is_plain_bpe = (
        (model.get("type"), pre_tokenizer.get("type"), config["normalizer"])
        == ("BPE", "ByteLevel", None)
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(map(model.get, unsupported_options))
    )
    if not is_plain_bpe:
        return {}
    unprintable = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
    char_to_byte = {chr(byte): byte for byte in _PRINTABLE_BYTES}
    char_to_byte |= {chr(256 + index): byte for index, byte in enumerate(unprintable)}
    merged = ["".join(pair).replace(" ", "") for pair in model["merges"]]
    ids = [model["vocab"].get(token, -1) for token in (*char_to_byte, *merged)]
    if min(ids) < 0 or (np.diff(ids[256:]) <= 0).any():
        return {}
    return {
        bytes(map(char_to_byte.get, token)): rank
        for token, rank in zip((*char_to_byte, *merged), ids)
    }


def _max_segment_lengths(texts: TextBatch) -> np.ndarray:
    """Return each text's maximum segment size in bytes, splitting at spaces after visible ASCII."""
    is_break = np.zeros(len(texts.data) + 1, bool)
    is_break[1:-1] = _VISIBLE_ASCII.take(texts.data[:-1]) & (texts.data[1:] == ord(" "))
    is_break[texts.bounds] = True
    breaks = np.flatnonzero(is_break)
    max_lengths = np.zeros(len(texts.bounds) - 1, np.int64)
    np.maximum.at(
        max_lengths, texts.cut(breaks[:-1], breaks[1:]).owners(), np.diff(breaks)
    )
    return max_lengths
