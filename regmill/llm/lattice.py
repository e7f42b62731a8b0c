"""Word probabilities under a unigram subword model, marginalized over all segmentations.

See Kudo, "Subword Regularization" (2018). A word is encoded as a space followed by its UTF-8 bytes.
Every single byte is a piece, so each word has at least one segmentation.

If two adjacent bytes never appear consecutively in a piece, every segmentation splits between them.
A word's probability therefore factorizes over the segments between these boundaries, and a long
text without spaces becomes many short lattices that are processed as a batch.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from regmill.llm.words import TextBatch, iter_blocks

# A lattice uses a few hundred bytes of memory per input byte.
LATTICE_BYTES = 1 << 17

_SPACE_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"


@dataclass(frozen=True)
class Vocabulary:
    """A trie of subword pieces and their `probabilities`.

    State 0 is the root. `arcs` holds state * 256 + byte in ascending order, and arc `i` leads to
    `targets[i]`. `piece_of_state` is -1 for non-terminal states. `is_joined[a, b]` is true if any
    piece contains byte `a` immediately followed by byte `b`.
    """

    arcs: np.ndarray
    targets: np.ndarray
    piece_of_state: np.ndarray
    probabilities: np.ndarray
    is_joined: np.ndarray

    @staticmethod
    def of(weights: Mapping[bytes, float]) -> Vocabulary:
        """Build a vocabulary by normalizing `weights`. Missing bytes get the minimum weight."""
        min_weight = min(weights.values(), default=1.0)
        weights = {bytes([byte]): min_weight for byte in range(256)} | dict(weights)
        transitions = {}
        terminal_states = []
        is_joined = np.zeros((256, 256), bool)
        for piece in weights:
            state = 0
            for byte in piece:
                state = transitions.setdefault(state << 8 | byte, len(transitions) + 1)
            terminal_states.append(state)
            for pair in pairwise(piece):
                is_joined[pair] = True
        piece_of_state = np.full(len(transitions) + 1, -1)
        piece_of_state[terminal_states] = np.arange(len(terminal_states))
        arcs, targets = np.array(sorted(transitions.items())).T.copy()
        raw_weights = np.array(list(weights.values()), float)
        return Vocabulary(
            arcs, targets, piece_of_state, raw_weights / raw_weights.sum(), is_joined
        )

    @staticmethod
    def from_sentencepiece(path: str | Path) -> Vocabulary:
        """Load a vocabulary from a SentencePiece model, weighting pieces by their scores.

        Unigram scores are log probabilities. BPE scores are integers that only rank the pieces, so
        they are converted to probabilities using Zipf's law.
        """
        model = SentencePieceProcessor(model_file=str(path))
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        ids = [
            i
            for i in range(len(model))
            if not any(check(i) for check in special_checks)
        ]
        scores = np.array(model.get_score(ids))
        ranks = np.argsort(np.argsort(-scores, kind="stable")) + 1
        raw_weights = 1 / ranks if (scores == scores.round()).all() else np.exp(scores)
        weights = Counter()
        for piece, weight in zip(model.id_to_piece(ids), raw_weights.tolist()):
            weights[piece.replace(_SPACE_MARKER, " ").encode()] += weight
        return Vocabulary.of(weights)

    def log_marginals(self, words: pa.Array, log_weights: np.ndarray) -> np.ndarray:
        """Return each word's natural log probability, given the per-piece `log_weights`."""
        log_probs = np.zeros(len(words))
        for lattice, word_ids in self._lattices(words):
            np.add.at(
                log_probs, word_ids, lattice.forward(log_weights)[lattice.last_nodes]
            )
        return log_probs

    def expected_counts(
        self, words: pa.Array, counts: np.ndarray, log_weights: np.ndarray
    ) -> np.ndarray:
        """Return the expected count of each piece, weighting `words` by their `counts`."""
        expected = np.zeros(len(log_weights))
        for lattice, word_ids in self._lattices(words):
            expected += lattice.expected_counts(counts[word_ids], log_weights)
        return expected

    def _lattices(self, words: pa.Array) -> Iterator[tuple[_Lattice, np.ndarray]]:
        """Yield lattices over all word segments, along with each segment's word index."""
        for block in iter_blocks(words):
            batch = TextBatch.of(
                pc.binary_join_element_wise("", words[block].cast(pa.string()), " ")
            )
            is_boundary = np.ones(len(batch.data) + 1, bool)
            is_boundary[1:-1] = ~self.is_joined[batch.data[:-1], batch.data[1:]]
            is_boundary[batch.bounds] = True
            offsets = np.flatnonzero(is_boundary)
            word_ids = block.start + batch.cut(offsets[:-1], offsets[1:]).owners()
            buffers = [None, pa.py_buffer(offsets), pa.py_buffer(batch.data)]
            segments = pa.Array.from_buffers(pa.large_binary(), len(word_ids), buffers)
            for chunk in iter_blocks(segments, LATTICE_BYTES):
                yield _Lattice(self, segments[chunk]), word_ids[chunk]


class _Lattice:
    """A lattice with a node at every byte boundary of each segment and an edge per piece match.

    Edges are grouped into `levels` by their end offset within the segment, so each dynamic
    programming step is vectorized across all segments.
    """

    def __init__(self, vocabulary: Vocabulary, segments: pa.Array) -> None:
        batch = TextBatch.of(segments)
        segment_ids = np.repeat(np.arange(len(segments)), np.diff(batch.bounds))
        starts, ends, pieces = _find_piece_matches(
            vocabulary, batch.data, batch.bounds[1:][segment_ids]
        )
        segment_ids = segment_ids[starts]
        depths = ends - batch.bounds[segment_ids]
        order = np.argsort(depths)
        self.sources = (starts + segment_ids)[order]
        self.targets = (ends + segment_ids)[order]
        self.pieces = pieces[order]
        self.levels = np.bincount(depths).cumsum().tolist()
        self.first_nodes = batch.bounds[:-1] + np.arange(len(segments))
        self.last_nodes = batch.bounds[1:] + np.arange(len(segments))

    def forward(self, log_weights: np.ndarray) -> np.ndarray:
        """Return the log of the total weight of all paths that reach each node."""
        log_alpha = np.full(self.last_nodes[-1] + 1, -np.inf)
        weights = log_weights[self.pieces]
        log_alpha[self.first_nodes] = 0
        for a, b in pairwise(self.levels):
            np.logaddexp.at(
                log_alpha,
                self.targets[a:b],
                log_alpha[self.sources[a:b]] + weights[a:b],
            )
        return log_alpha

    def expected_counts(
        self, counts: np.ndarray, log_weights: np.ndarray
    ) -> np.ndarray:
        log_alpha = self.forward(log_weights)
        weights = log_weights[self.pieces]
        log_beta = np.full(len(log_alpha), -np.inf)
        log_beta[self.last_nodes] = np.log(counts) - log_alpha[self.last_nodes]
        for b, a in pairwise(reversed(self.levels)):
            np.logaddexp.at(
                log_beta, self.sources[a:b], log_beta[self.targets[a:b]] + weights[a:b]
            )
        edge_counts = np.exp(log_alpha[self.sources] + weights + log_beta[self.targets])
        return np.bincount(self.pieces, edge_counts, len(log_weights))


def _find_piece_matches(
    vocabulary: Vocabulary, data: np.ndarray, segment_ends: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Walk the trie from every byte of `data` and return each match's start, end and piece id."""
    starts = ends = np.arange(len(data))
    states = np.zeros(len(data), np.int64)
    matches = []
    while len(starts):
        arc_keys = states << 8 | data[ends]
        arcs = np.minimum(
            np.searchsorted(vocabulary.arcs, arc_keys), len(vocabulary.arcs) - 1
        )
        has_arc = vocabulary.arcs[arcs] == arc_keys
        starts = starts[has_arc]
        ends = ends[has_arc] + 1
        states = vocabulary.targets[arcs[has_arc]]
        pieces = vocabulary.piece_of_state[states]
        matches.append(np.stack((starts, ends, pieces))[:, pieces >= 0])
        can_extend = ends < segment_ends[starts]
        starts = starts[can_extend]
        ends = ends[can_extend]
        states = states[can_extend]
    return tuple(np.concatenate(matches, axis=1))
