"""Document quality scoring: two heuristic rules, then boosted trees over text statistics.

Scoring is a single pass over the texts with no shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from regmill.llm.boosting import BoostingConfig, Forest
from regmill.llm.frames import (
    get_majority_labels,
    bounded_sample,
    map_texts,
    join_sample_texts,
    with_struct_fields,
)
from regmill.llm.words import (
    NON_SPACE,
    TextBatch,
    WordBatch,
    byte_class,
    mix64,
    struct_array,
)

REPEAT_WINDOW = 3
SHORT_WORD_BYTES = 3

REPORTED_COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)

# Character classes to count, matched on each character's leading UTF-8 byte.
_BYTE_COUNT_PATTERNS = {
    "word_chars": rb"[^\x20\x09-\x0D\x80-\xBF]",
    "n_symbols": rb"[#*$%&|<>]",
    "n_letters": rb"[A-Za-z\xC3-\xE1\xE3-\xEF]",
    "n_capitals": rb"[A-Z]",
    "n_digits": rb"[0-9]",
    "n_exclamations": rb"[!?]",
    "n_stops": rb"[.,;:]",
}
_BYTE_WEIGHTS = np.stack(
    [byte_class(pattern) for pattern in _BYTE_COUNT_PATTERNS.values()], axis=1
)
_NON_NEWLINE = byte_class(rb"[^\n]")


class RatioFeature(NamedTuple):
    """A count ratio and its monotonic constraint: increasing (1), decreasing (-1) or none (0)."""

    part: str
    whole: str
    direction: int


FEATURES = (
    RatioFeature("word_chars", "n_words", 0),
    RatioFeature("n_words", "n_lines", 0),
    RatioFeature("n_short_words", "n_words", 0),
    RatioFeature("n_stops", "n_words", 0),
    RatioFeature("n_distinct_words", "n_words", 1),
    RatioFeature("n_letters", "word_chars", 1),
    RatioFeature("n_digits", "word_chars", -1),
    RatioFeature("n_capitals", "word_chars", -1),
    RatioFeature("n_dup_lines", "n_lines", -1),
    RatioFeature("n_repeat_words", "n_words", -1),
    RatioFeature("n_exclamations", "n_words", -1),
    RatioFeature("n_symbols", "n_words", -1),
)


@dataclass(frozen=True)
class BaseRules:
    """Hard filters that reject short or repetitive documents regardless of the model score."""

    min_words: int = 50
    max_repeat_percent: int = 50

    def failed(self, counts: Mapping[str, np.ndarray]) -> np.ndarray:
        n_words = counts["n_words"]
        n_repeated = counts["n_repeat_words"]
        return (n_words < self.min_words) | (
            100 * n_repeated > self.max_repeat_percent * n_words
        )


@dataclass(frozen=True)
class QualityModel:
    rules: BaseRules
    forest: Forest


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    rules: BaseRules = BaseRules(),
    boosting: BoostingConfig = BoostingConfig(),
) -> QualityModel:
    """Fit a model of `labels.quality` (1 is good) on at most `max_examples` labeled documents.

    Only text statistics are collected to the driver. Null labels, labels with no matching document
    and documents that fail the base rules are excluded. With no training data, the model rejects
    nothing.
    """

    def extract_features(texts: pa.Array) -> pa.Array:
        counts = compute_text_statistics(texts)
        ratios = {
            f"ratio_{i}": values
            for i, values in enumerate(_compute_ratio_features(counts).T)
        }
        return struct_array(base_failed=rules.failed(counts), **ratios)

    feature_cols = [f"ratio_{i}" for i in range(len(FEATURES))]
    schema = ", ".join(
        ["base_failed boolean", *(f"{name} double" for name in feature_cols)]
    )
    sample = bounded_sample(get_majority_labels(labels, "quality"), max_examples)
    features_df = with_struct_fields(
        join_sample_texts(documents, sample), map_texts(extract_features, schema)
    )
    train_df = features_df.filter("NOT base_failed").select("label", *feature_cols)
    examples = bounded_sample(train_df, max_examples).toArrow()
    features = np.column_stack([examples[name].to_numpy() for name in feature_cols])
    constraints = [feature.direction for feature in FEATURES]
    return QualityModel(
        rules, boosting.fit(features, examples["label"].to_numpy(), constraints)
    )


def score_quality(
    documents: DataFrame, model: QualityModel, min_probability: float = 0.5
) -> DataFrame:
    """Add REPORTED_COUNTS, `base_failed`, `kept` and the model's `quality_score` from 0 to 1.

    `kept` is true if a document passes the base rules and scores at least `min_probability`. Each
    row's full text is scored independently, so null or duplicate ids have no effect. Null text is
    treated as empty. Existing columns with the same names are replaced; others are preserved.
    """

    def score_batch(texts: pa.Array) -> pa.Array:
        counts = compute_text_statistics(texts)
        failed = model.rules.failed(counts)
        scores = model.forest.probabilities(_compute_ratio_features(counts))
        return struct_array(
            **{name: counts[name] for name in REPORTED_COUNTS},
            base_failed=failed,
            kept=~failed & (scores >= min_probability),
            quality_score=scores,
        )

    schema = "".join(f"{name} long, " for name in REPORTED_COUNTS)
    schema += "base_failed boolean, kept boolean, quality_score double"
    return with_struct_fields(documents, map_texts(score_batch, schema))


def compute_text_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute the per-text counts used by the features. Words are split on ASCII whitespace.

    `n_dup_lines` counts the non-blank lines that duplicate an earlier line. `n_repeat_words`
    counts the words covered by any n-gram of REPEAT_WINDOW words that repeats within the text.
    """
    batch = TextBatch.of(texts)
    words = batch.words(NON_SPACE)
    lines = batch.words(_NON_NEWLINE)
    bin_indices = (
        np.repeat(np.arange(len(texts)) << 8, np.diff(batch.bounds)) + batch.data
    )
    histograms = np.bincount(bin_indices, minlength=len(texts) << 8).reshape(-1, 256)
    start_word_idx, end_word_idx = np.searchsorted(
        words.starts, (lines.starts, lines.ends)
    )
    has_word = end_word_idx > start_word_idx
    return dict(zip(_BYTE_COUNT_PATTERNS, (histograms @ _BYTE_WEIGHTS).T)) | {
        "n_words": words.counts(),
        "n_short_words": words.total(words.ends - words.starts <= SHORT_WORD_BYTES),
        "n_distinct_words": words.total(~_is_duplicate_word(words)),
        "n_repeat_words": words.total(_is_in_repeated_window(words)),
        "n_lines": lines.total(has_word),
        "n_dup_lines": lines.total(has_word & _is_duplicate_word(lines)),
    }


def _compute_ratio_features(counts: Mapping[str, np.ndarray]) -> np.ndarray:
    return np.column_stack(
        [counts[f.part] / np.maximum(counts[f.whole], 1) for f in FEATURES]
    )


def _find_duplicate_pairs(
    hashes: np.ndarray, text_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return index pairs that link each group of equal hashes within a text into a chain."""
    keys = hashes + mix64(text_indices.astype(np.uint64))
    order = np.argsort(keys)
    ties = np.flatnonzero(np.diff(keys[order]) == 0)
    return order[ties], order[ties + 1]


def _is_duplicate_word(words: WordBatch) -> np.ndarray:
    """Return a mask that flags all but one occurrence of each word within a text."""
    is_duplicate = np.zeros(len(words.starts), bool)
    is_duplicate[_find_duplicate_pairs(words.hashes(), words.owners())[1]] = True
    return is_duplicate


def _is_in_repeated_window(words: WordBatch) -> np.ndarray:
    starts = np.flatnonzero(words.remaining() >= REPEAT_WINDOW)
    pairs = _find_duplicate_pairs(
        words.shingles(REPEAT_WINDOW)[starts], words.owners()[starts]
    )
    is_repeated = np.zeros(len(words.starts), bool)
    is_repeated[starts[np.concatenate(pairs), None] + np.arange(REPEAT_WINDOW)] = True
    return is_repeated
