"""Vectorized word splitting and shingling over the UTF-8 bytes of a batch of texts.

Words and shingles are identified by 64-bit hashes that depend only on their bytes.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20

# SplitMix64 generator constants.
_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def byte_class(pattern: bytes) -> np.ndarray:
    """Build a 256-entry boolean lookup table of bytes matching the character class `pattern`."""
    return np.array(
        [re.fullmatch(pattern, bytes([value])) is not None for value in range(256)]
    )


NON_SPACE = byte_class(rb"[^\x20\x09-\x0D]")
ALPHANUMERIC = byte_class(rb"[0-9A-Za-z\x80-\xFF]")

_LOWERCASE_TABLE = np.frombuffer(bytes(range(256)).lower(), np.uint8)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to 64-bit values."""
    values = (values ^ (values >> 30)) * _MIX_1
    values = (values ^ (values >> 27)) * _MIX_2
    return values ^ (values >> 31)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert consecutive group sizes to start offsets, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + size)` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def iter_blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[slice]:
    """Split a batch at text boundaries into slices of about `block_bytes` to bound memory use."""
    offsets = sizes_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())
    block_starts = np.flatnonzero(
        np.diff(offsets[:-1] // block_bytes, prepend=-1)
    ).tolist()
    return map(slice, block_starts, [*block_starts[1:], len(texts)])


@dataclass(frozen=True)
class TextBatch:
    """Texts stored in a contiguous byte buffer: text `i` is `data[bounds[i]:bounds[i + 1]]`."""

    data: np.ndarray
    bounds: np.ndarray

    @staticmethod
    def of(texts: pa.Array) -> TextBatch:
        """Build a batch from a string or binary array. Nulls are treated as empty."""
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = texts.buffers()
        bounds = np.frombuffer(offsets, np.int64)[
            texts.offset : texts.offset + len(texts) + 1
        ]
        return TextBatch(
            np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]
        )

    def lowered(self) -> TextBatch:
        """Return a copy with ASCII letters lowercased and all other characters unchanged."""
        return TextBatch(_LOWERCASE_TABLE.take(self.data), self.bounds)

    def words(self, word_bytes: np.ndarray) -> WordBatch:
        """Split each text into words: maximal runs of bytes in the class `word_bytes`."""
        in_word = word_bytes.take(self.data)
        continues_word = np.zeros(len(in_word) + 1, bool)
        continues_word[1:-1] = in_word[:-1] & in_word[1:]
        continues_word[self.bounds] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        return self.cut(starts, np.flatnonzero(in_word & ~continues_word[1:]) + 1)

    def cut(self, starts: np.ndarray, ends: np.ndarray) -> WordBatch:
        """Build a WordBatch from sorted, non-empty byte ranges that each lie within one text."""
        return WordBatch(self.data, starts, ends, np.searchsorted(starts, self.bounds))


@dataclass(frozen=True)
class WordBatch:
    """Words stored as byte ranges of `data`. Text `i` contains words `bounds[i]:bounds[i + 1]`."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts())

    def remaining(self) -> np.ndarray:
        """Return the number of words from each word (inclusive) to the end of its text."""
        return np.repeat(self.bounds[1:], self.counts()) - np.arange(len(self.starts))

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word integer or boolean values for each text."""
        return np.diff(sizes_to_offsets(values)[self.bounds])

    def strings(self, selection: np.ndarray | slice = slice(None)) -> pa.StringArray:
        starts = self.starts[selection]
        sizes = self.ends[selection] - starts
        offsets = sizes_to_offsets(sizes).astype(np.int32)
        data = self.data.take(concat_ranges(starts, sizes))
        return pa.StringArray.from_buffers(
            len(starts), pa.py_buffer(offsets), pa.py_buffer(data)
        )

    def hashes(self) -> np.ndarray:
        """Hash each word from its length and its bytes, read in 8-byte chunks."""
        sizes = self.ends - self.starts
        chunk_counts = (sizes + 7) >> 3
        offsets = concat_ranges(np.zeros_like(chunk_counts), chunk_counts) << 3
        bytes_left = np.repeat(sizes, chunk_counts) - offsets
        padded = np.concatenate((self.data, np.zeros(8, np.uint8)))
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        chunks = (
            uint64_view[np.repeat(self.starts, chunk_counts) + offsets]
            & _LOW_BYTE_MASKS[np.minimum(bytes_left, 8)]
        )
        chunk_hashes = mix64(mix64(chunks) + bytes_left.astype(np.uint64) * _GAMMA)
        return mix64(np.add.reduceat(chunk_hashes, sizes_to_offsets(chunk_counts)[:-1]))

    def shingles(self, size: int) -> np.ndarray:
        """Hash the `size`-word shingle starting at each word, truncated at the end of its text."""
        hashes = self.hashes()
        remaining = self.remaining()
        shingles = hashes.copy()
        for offset in range(1, size):
            extended = shingles[:-offset] * _GAMMA + hashes[offset:]
            np.copyto(shingles[:-offset], extended, where=remaining[:-offset] > offset)
        return mix64(shingles)
