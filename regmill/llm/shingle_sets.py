"""Word shingle sets, with MinHash signatures and exact Jaccard comparison of a few hundred sets."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from regmill.llm.words import (
    NON_SPACE,
    TextBatch,
    iter_blocks,
    sizes_to_offsets,
    mix64,
    concat_ranges,
)

NUM_MINHASHES = 128

_MINHASH_MULTIPLIERS = mix64(
    np.arange(1, NUM_MINHASHES + 1, dtype=np.uint64)
) | np.uint64(1)
_COLUMNS_PER_PRODUCT = 4_096


@dataclass(frozen=True)
class ShingleSets:
    """The distinct shingle hashes of each text. Set `i` is `tokens[bounds[i]:bounds[i + 1]]`."""

    tokens: np.ndarray
    bounds: np.ndarray

    @staticmethod
    def of(texts: pa.Array, shingle_words: int) -> ShingleSets:
        """Build one set per text. A text shorter than a shingle has one token, or none if blank."""
        parts = [
            _distinct_shingles(texts[block], shingle_words)
            for block in iter_blocks(texts)
        ]
        tokens, sizes = map(np.concatenate, zip(*parts))
        return ShingleSets(tokens, sizes_to_offsets(sizes))

    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def fingerprints(self) -> np.ndarray:
        """Return an order-independent 128-bit fingerprint per set, as two int64 columns."""
        hash_sums = [
            self._reduce(np.add, tokens) for tokens in (self.tokens, mix64(self.tokens))
        ]
        return np.column_stack(hash_sums).view(np.int64)

    def signatures(self) -> np.ndarray:
        """Return each set's MinHash signature as NUM_MINHASHES 32-bit values."""
        minhashes = [
            self._reduce(np.minimum, self.tokens * multiplier)
            for multiplier in _MINHASH_MULTIPLIERS
        ]
        return np.column_stack(minhashes).astype(np.int32)

    def similar(self, set_ids: np.ndarray, min_percent: int) -> np.ndarray:
        """Return a boolean matrix of the pairs with Jaccard similarity of at least `min_percent`.

        `set_ids` must be indices of non-empty sets.
        """
        sizes = self.sizes()[set_ids]
        tokens = self.tokens[concat_ranges(self.bounds[set_ids], sizes)]
        order = np.argsort(tokens)
        rows = np.repeat(np.arange(len(set_ids)), sizes)[order]
        # Each token shared by two or more sets becomes a column of an incidence matrix.
        equals_previous = np.concatenate(
            ([False], np.diff(tokens[order]) == 0, [False])
        )
        is_shared = equals_previous[:-1] | equals_previous[1:]
        rows = rows[is_shared]
        columns = np.cumsum(~equals_previous[:-1][is_shared]) - 1
        intersections = np.zeros((len(set_ids), len(set_ids)), np.int64)
        for start in range(0, columns.max(initial=-1) + 1, _COLUMNS_PER_PRODUCT):
            block = slice(
                *np.searchsorted(columns, (start, start + _COLUMNS_PER_PRODUCT))
            )
            incidence = np.zeros(
                (len(set_ids), columns[block][-1] - start + 1), np.float32
            )
            incidence[rows[block], columns[block] - start] = 1
            intersections += (incidence @ incidence.T).astype(np.int64)
        np.fill_diagonal(intersections, sizes)
        return 100 * intersections >= min_percent * (
            sizes[:, None] + sizes - intersections
        )

    def _reduce(self, operation: np.ufunc, values: np.ndarray) -> np.ndarray:
        results = np.zeros(len(self.bounds) - 1, np.uint64)
        is_nonempty = self.sizes() > 0
        results[is_nonempty] = operation.reduceat(values, self.bounds[:-1][is_nonempty])
        return results


def _distinct_shingles(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    words = TextBatch.of(texts).lowered().words(NON_SPACE)
    counts = np.maximum(words.counts() - shingle_words + 1, words.counts() > 0)
    tokens = words.shingles(shingle_words)[concat_ranges(words.bounds[:-1], counts)]
    offsets = sizes_to_offsets(counts)
    for start, end in pairwise(offsets.tolist()):
        tokens[start:end].sort()
    is_first = np.ones(len(tokens) + 1, bool)
    is_first[1:-1] = tokens[1:] != tokens[:-1]
    is_first[offsets] = True
    return tokens[is_first[:-1]], np.diff(sizes_to_offsets(is_first[:-1])[offsets])
