"""Finding personal data with a classifier that is trained without any hand-made label.

Patterns propose spans, and weak labelers vote on them. Expectation-maximisation estimates how
reliable each labeler is from their agreement over the whole corpus (Dawid and Skene, 1979). The
resulting soft labels train a classifier that also sees the shape and the words of a span.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regmill.llm.boosting import sigmoid
from regmill.llm.frames import map_texts, with_struct_fields
from regmill.llm.personal_data_labelers import (
    PII_FORMATS,
    LABELERS,
    Candidate,
    extract_candidates,
    apply_labelers,
)
from regmill.llm.words import iter_blocks, struct_array
from regmill.storage import materialize

FEATURE_BUCKETS = 1 << 18

# The prior on labeler accuracy is equivalent to 9 correct votes out of 10. Estimates are clipped
# so that every labeler stays better than chance but is never treated as perfect.
PRIOR_ACCURACY, PRIOR_VOTES = 0.9, 10
ACCURACY_RANGE = (0.6, 0.94)

# Log-odds of a span with no votes. One vote cannot outweigh this prior, but two accurate ones can.
PRIOR_LOG_ODDS = -3.2

_EXAMPLE_SCHEMA = pa.schema(
    {
        "kind": pa.string(),
        "is_certain": pa.bool_(),
        "votes": pa.list_(pa.int32()),
        "features": pa.list_(pa.int32()),
    }
)
_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
)
_WORD_SHAPE_RULES = ((r"\p{Lu}+", "A"), (r"\p{Ll}+", "a"), ("[0-9]", "9"))


@dataclass(frozen=True)
class SpanModel:
    """Each labeler's estimated accuracy, and the classifier's weight for each hashed feature."""

    accuracies: dict[str, float]
    weights: np.ndarray

    def probability(self, candidate: Candidate) -> float:
        return sigmoid(
            PRIOR_LOG_ODDS + self.weights[_extract_features(candidate)].sum()
        )


def fit_span_model(
    documents: DataFrame, max_examples: int = 50_000, examples_per_pattern: int = 200
) -> SpanModel:
    """Estimate labeler accuracies on all `documents`, then train the span classifier.

    Accuracy estimation only needs the span count for each vote pattern. The classifier trains on
    a stratified sample so that rare patterns stay represented: at most `examples_per_pattern`
    distinct spans per pattern, and at most `max_examples` in total.
    """
    texts = documents.select(F.col("text").cast("string").alias("text"))
    schema = "kind string, is_certain boolean, votes array<int>, features array<int>"
    examples = (
        texts.mapInArrow(_generate_examples, schema)
        .groupBy(*_EXAMPLE_SCHEMA.names)
        .count()
    )
    examples = materialize(examples, "span-candidates")

    patterns = (
        examples.groupBy("is_certain", "votes")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )
    accuracies = estimate_accuracies(
        *_to_vote_arrays(patterns), patterns["count"].to_numpy()
    )

    sort_key = F.xxhash64("features")
    rank = F.row_number().over(
        Window.partitionBy("kind", "is_certain", "votes").orderBy(sort_key)
    )
    ranked = examples.withColumn("rank", rank).filter(
        F.col("rank") <= examples_per_pattern
    )
    sample = ranked.orderBy("rank", sort_key).limit(max_examples).toArrow()
    targets = _compute_posteriors(*_to_vote_arrays(sample), accuracies, PRIOR_LOG_ODDS)
    weights = _fit_logistic(sample["features"].combine_chunks(), targets)
    return SpanModel(dict(zip(LABELERS, accuracies.tolist())), weights)


def find_personal_data(
    documents: DataFrame, model: SpanModel, min_probability: float = 0.5
) -> DataFrame:
    """Add a `personal_data` struct column with arrays of `certain` and `likely` PII spans.

    Each span has a `kind` and code point offsets. Certain spans are the valid matches of
    CERTAIN_FORMATS, ordered by format and then by start. Likely spans are the other candidates that
    the classifier accepts and that overlap no certain span. Use `spans.redact` to redact them.

    Each row's full text is scanned independently, so null or duplicate ids have no effect. Null or
    empty text yields no spans. An existing `personal_data` column is replaced; others are kept.
    """

    def detect_spans(texts: pa.Array) -> pa.Array:
        classified = [
            _classify_candidates(candidates, model, min_probability)
            for candidates in _find_candidates(texts)
        ]
        certain, likely = (pa.array(spans, _SPANS_TYPE) for spans in zip(*classified))
        return struct_array(personal_data=struct_array(certain=certain, likely=likely))

    spans_type = "array<struct<kind: string, start: int, end: int>>"
    schema = f"personal_data struct<certain: {spans_type}, likely: {spans_type}>"
    return with_struct_fields(documents, map_texts(detect_spans, schema))


def estimate_accuracies(
    votes: np.ndarray, is_certain: np.ndarray, counts: np.ndarray, iterations: int = 50
) -> np.ndarray:
    """Estimate each labeler's accuracy with EM, ignoring abstentions.

    `counts` holds the number of spans for each row of `votes`. The class prior is uniform here, so
    a lone vote leaves its labeler's accuracy unchanged; only agreement and conflict affect it.
    """
    accuracies = np.full(votes.shape[1], PRIOR_ACCURACY)
    for _ in range(iterations):
        posteriors = _compute_posteriors(votes, is_certain, accuracies, 0.0)
        correct = (counts * posteriors) @ (votes > 0) + (counts * (1 - posteriors)) @ (
            votes < 0
        )
        smoothed = (correct + PRIOR_ACCURACY * PRIOR_VOTES) / (
            counts @ (votes != 0) + PRIOR_VOTES
        )
        accuracies = np.clip(smoothed, *ACCURACY_RANGE)
    return accuracies


def _compute_posteriors(
    votes: np.ndarray,
    is_certain: np.ndarray,
    accuracies: np.ndarray,
    prior_log_odds: float,
) -> np.ndarray:
    log_odds = prior_log_odds + votes @ np.log(accuracies / (1 - accuracies))
    return np.where(is_certain, 1.0, sigmoid(log_odds))


def _to_vote_arrays(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    votes = (
        table["votes"].combine_chunks().flatten().to_numpy().reshape(-1, len(LABELERS))
    )
    return votes, table["is_certain"].to_numpy()


def _fit_logistic(
    features: pa.ListArray,
    targets: np.ndarray,
    steps: int = 150,
    l2_penalty: float = 0.05,
) -> np.ndarray:
    """Fit logistic regression on soft labels, running AdaGrad over the observed features only."""
    rows = pc.list_parent_indices(features).to_numpy()
    buckets, columns = np.unique(features.flatten().to_numpy(), return_inverse=True)
    coefs = np.zeros(len(buckets))
    grad_sq_sum = np.full(len(buckets), 0.1)
    for _ in range(steps):
        log_odds = PRIOR_LOG_ODDS + np.bincount(rows, coefs[columns], len(targets))
        gradient = (
            np.bincount(columns, (sigmoid(log_odds) - targets)[rows])
            + l2_penalty * coefs
        )
        grad_sq_sum += gradient**2
        coefs -= 0.5 * gradient / np.sqrt(grad_sq_sum)
    weights = np.zeros(FEATURE_BUCKETS, np.float32)
    weights[buckets] = coefs
    return weights


def _find_candidates(texts: pa.Array) -> list[list[Candidate]]:
    """Return each text's candidates. A vectorized prefilter avoids most full regex searches."""
    candidates = [[] for _ in range(len(texts))]
    for pii_format in PII_FORMATS:
        may_match = pc.match_substring_regex(texts, pii_format.needs).fill_null(False)
        for row in pc.indices_nonzero(may_match).to_pylist():
            candidates[row].extend(extract_candidates(texts[row].as_py(), pii_format))
    return candidates


def _extract_features(candidate: Candidate) -> list[int]:
    """Hash a span's votes and lexical features into buckets, with a separate seed per format."""
    shape = candidate.text
    for pattern, symbol in _WORD_SHAPE_RULES:
        shape = regex.sub(pattern, symbol, shape)
    lexical_features = (
        shape,
        candidate.words[:1],
        candidate.words[-1:],
        candidate.before[-1:],
        candidate.after,
    )
    seed = zlib.crc32(candidate.form.pattern.encode())
    features = enumerate((None, *apply_labelers(candidate), *lexical_features))
    return [
        zlib.crc32(ascii(feature).encode(), seed) % FEATURE_BUCKETS
        for feature in features
    ]


def _generate_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in iter_blocks(batch["text"]):
            rows = [
                (
                    candidate.form.kind,
                    candidate.is_certain,
                    apply_labelers(candidate),
                    _extract_features(candidate),
                )
                for candidates in _find_candidates(batch["text"][block])
                for candidate in candidates
            ]
            yield pa.RecordBatch.from_struct_array(
                pa.array(rows, pa.struct(_EXAMPLE_SCHEMA))
            )


def _classify_candidates(
    candidates: Sequence[Candidate], model: SpanModel, min_probability: float
) -> tuple[list[tuple], list[tuple]]:
    """Return the (certain, likely) spans among the candidates of one text."""
    certain, likely = [], []
    is_covered = np.zeros(
        max((candidate.end for candidate in candidates), default=0), bool
    )
    for candidate in sorted(candidates, key=lambda candidate: not candidate.is_certain):
        span = (candidate.form.kind, candidate.start, candidate.end)
        span_slice = slice(*candidate[1:3])
        if candidate.is_certain:
            certain.append(span)
            is_covered[span_slice] = True
        elif (
            not is_covered[span_slice].any()
            and model.probability(candidate) >= min_probability
        ):
            likely.append(span)
    return certain, likely
