"""Score documents with a subword language model and a word-level unigram baseline.

Texts are tokenized by lowercasing A-Z, splitting on ASCII whitespace and appending one end token.
Subwords never cross word boundaries, so a document's lattice is a chain of word lattices and its
probability is the product of the word probabilities.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regmill.llm.frames import map_texts, with_struct_fields
from regmill.llm.lattice import Vocabulary
from regmill.llm.words import (
    BLOCK_BYTES,
    NON_SPACE,
    TextBatch,
    WordBatch,
    iter_blocks,
    sizes_to_offsets,
    list_array,
    struct_array,
)
from regmill.operators.skew import lookup_join
from regmill.session import get_task_count
from regmill.storage import materialize

END_TOKEN = ""  # Words are never empty, so this cannot collide with one.
SMOOTHING_COUNT = 0.5
MAX_FREQUENT_WORD_BYTES = 64


@dataclass(frozen=True)
class LanguageModel:
    """Log weights of the vocabulary pieces and the end token, plus the `count` of each `token`."""

    vocabulary: Vocabulary
    log_weights: np.ndarray
    log_end: float
    token_counts: DataFrame
    total_tokens: int
    distinct_tokens: int
    total_texts: int


def fit_language_model(
    documents: DataFrame,
    vocabulary: Vocabulary,
    passes: int = 2,
    prior_strength: float = 10_000,
) -> LanguageModel:
    """Count the tokens in `documents` and fit the vocabulary weights to them.

    The set of pieces is fixed. Their initial probabilities act as a prior worth `prior_strength`
    observed pieces, and each of the `passes` runs one expectation-maximization step over all
    distinct words. With no passes or no documents, the vocabulary's own scores are used.
    All rows are counted, including duplicates, and a null text contributes only an end token.
    """
    texts = documents.select(F.col("text").cast("string").alias("text"))
    partial_counts = texts.mapInArrow(_count_tokens, "token string, count long")
    counts = materialize(
        partial_counts.groupBy("token").agg(F.sum("count").alias("count")), "tokens"
    )
    is_end = F.col("token") == END_TOKEN
    totals = counts.agg(
        F.sum("count"), F.count("*"), F.sum(F.when(is_end, F.col("count")))
    ).first()
    n_tokens, n_distinct, n_texts = (total or 0 for total in totals)

    words = counts.filter(~is_end).repartition(
        get_task_count(documents.sparkSession), "token"
    )
    prior = prior_strength * vocabulary.probabilities
    piece_counts = prior + (n_tokens - n_texts) * vocabulary.probabilities
    for _ in range(passes):
        piece_counts = prior + _compute_expected_counts(
            words, vocabulary, np.log(piece_counts / piece_counts.sum())
        )
    log_probs = np.log(
        np.append(piece_counts, n_texts + 1) / (piece_counts.sum() + n_texts + 1)
    )
    return LanguageModel(
        vocabulary, log_probs[:-1], log_probs[-1], counts, n_tokens, n_distinct, n_texts
    )


def score_documents(
    documents: DataFrame, model: LanguageModel, max_frequent_words: int = 200_000
) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `n_known` (seen in training) and two log10 scores per row.

    `score` is the text's probability, marginalized over all segmentations. `base_score` uses each
    token's training count plus SMOOTHING_COUNT. To avoid hot join keys, counts for the top
    `max_frequent_words` words of up to MAX_FREQUENT_WORD_BYTES are sent to every task. All other
    counts are looked up with a join, so neither limit affects the results.

    Texts are not truncated, and null text is treated as empty. Every input row produces one output
    row, even if its id is duplicated or null. Other columns are ignored.
    """
    short_tokens = model.token_counts.filter(
        F.octet_length("token") <= MAX_FREQUENT_WORD_BYTES
    )
    top_tokens = (
        short_tokens.orderBy(F.desc("count"), "token")
        .limit(max_frequent_words)
        .toArrow()
    )
    scorer = _Scorer(
        model, top_tokens["token"].combine_chunks(), top_tokens["count"].to_numpy()
    )
    scored = with_struct_fields(
        documents.select("doc_id", "text"), map_texts(scorer.score, _Scorer.LAYOUT)
    )
    # Materialize the generated row ids so they are stable across task retries.
    scored = scored.drop("text").withColumn("row", F.monotonically_increasing_id())
    scored = materialize(scored, "document-scores")

    rare_tokens = scored.select("row", F.explode("rare_words").alias("token"))
    gain = F.log10(F.col("count") / SMOOTHING_COUNT + 1)
    rare_stats = (
        lookup_join(rare_tokens, model.token_counts, ["token"])
        .groupBy("row")
        .agg(F.count("*").alias("rare_known"), F.sum(gain).alias("rare_gain"))
    )
    smoothed_total = model.total_tokens + SMOOTHING_COUNT * (model.distinct_tokens + 1)
    all_unknown_score = F.col("n_tokens") * math.log10(SMOOTHING_COUNT / smoothed_total)
    return scored.join(rare_stats, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.zeroifnull("rare_known")).alias("n_known"),
        (all_unknown_score + F.col("gain") + F.zeroifnull("rare_gain")).alias(
            "base_score"
        ),
        "score",
    )


class _Scorer:
    """Map-side scorer. `gain` is the log10 score increase of known tokens over unknown ones."""

    LAYOUT = "n_tokens long, n_known long, gain double, score double, rare_words array<string>"

    def __init__(
        self, model: LanguageModel, words: pa.Array, counts: np.ndarray
    ) -> None:
        self.vocabulary = model.vocabulary
        self.log_weights = model.log_weights
        self.log_end = model.log_end
        self.end_count = model.total_texts
        self.words = words
        # Append a sentinel entry for any word not in `words`.
        self.gains = np.append(np.log10(counts / SMOOTHING_COUNT + 1), 0.0)
        self.log_marginals = np.append(
            self.vocabulary.log_marginals(words, self.log_weights), 0.0
        )

    def score(self, texts: pa.Array) -> pa.Array:
        words = _split_words(texts)
        encoded = words.strings().dictionary_encode()
        distinct_words = encoded.dictionary
        word_ids = encoded.indices.to_numpy()
        lookup_indices = (
            pc.index_in(distinct_words, self.words)
            .fill_null(len(self.words))
            .to_numpy()
        )
        is_rare = lookup_indices == len(self.words)
        marginals = self.log_marginals[lookup_indices]
        marginals[is_rare] = self.vocabulary.log_marginals(
            distinct_words.filter(is_rare), self.log_weights
        )
        log_probs, gains = (
            np.bincount(words.owners(), values[word_ids], len(texts))
            for values in (marginals, self.gains[lookup_indices])
        )
        rare_counts = words.total(is_rare[word_ids])
        return struct_array(
            n_tokens=words.counts() + 1,
            n_known=words.counts() - rare_counts + (self.end_count > 0),
            gain=gains + math.log10(self.end_count / SMOOTHING_COUNT + 1),
            score=(log_probs + self.log_end) / math.log(10),
            rare_words=list_array(
                sizes_to_offsets(rare_counts),
                distinct_words.take(word_ids[is_rare[word_ids]]),
            ),
        )


def _split_words(texts: pa.Array) -> WordBatch:
    return TextBatch.of(texts).lowered().words(NON_SPACE)


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield token counts, pre-aggregated over several blocks to send fewer rows to the JVM."""
    for batch in batches:
        yield pa.record_batch({"token": [END_TOKEN], "count": [len(batch)]})
        for chunk in iter_blocks(batch["text"], 16 * BLOCK_BYTES):
            texts = batch["text"][chunk]
            block_counts = [
                _split_words(texts[block]).strings().value_counts()
                for block in iter_blocks(texts)
            ]
            counts = pa.Table.from_struct_array(pa.concat_arrays(block_counts))
            totals = counts.group_by("values", use_threads=False).aggregate(
                [("counts", "sum")]
            )
            token_counts = pa.table(
                {"token": totals["values"], "count": totals["counts_sum"]}
            )
            yield from token_counts.to_batches()


def _compute_expected_counts(
    words: DataFrame, vocabulary: Vocabulary, log_weights: np.ndarray
) -> np.ndarray:
    """Compute expected piece counts over all words, collecting one row per piece to the driver."""

    def compute_partition_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(log_weights))
        for batch in batches:
            counts += vocabulary.expected_counts(
                batch["token"], batch["count"].to_numpy(), log_weights
            )
        yield pa.record_batch(
            {"piece": np.flatnonzero(counts), "uses": counts[counts > 0]}
        )

    partial_counts = words.mapInArrow(
        compute_partition_counts, "piece long, uses double"
    )
    totals = partial_counts.groupBy("piece").agg(F.sum("uses").alias("uses")).toArrow()
    return np.bincount(
        totals["piece"].to_numpy(), totals["uses"].to_numpy(), len(log_weights)
    )
