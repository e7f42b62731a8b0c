"""Test the subword lattice against exhaustive segmentation, and the language model built on it."""

import math
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from regmill.llm.language_model import (
    MAX_FREQUENT_WORD_BYTES,
    fit_language_model,
    score_documents,
)
from regmill.llm.lattice import LATTICE_BYTES, Vocabulary
from regmill.llm.tokenizing import resolve_tokenizer_path
from tests.compare import assert_same_rows, collect_records
from tests.llm import plain
from tests.llm.corpus import make_documents, generate_text, table

WEIGHTS = {
    b" ": 3,
    b" a": 5,
    b"a": 4,
    b"ab": 6,
    b"bab": 2,
    b" abab": 1,
    "é".encode(): 2,
}
PIECES = list(dict.fromkeys([*(bytes([byte]) for byte in range(256)), *WEIGHTS]))
VOCABULARY = Vocabulary.of(WEIGHTS)


def enumerate_segmentations(data):
    if not data:
        yield []
    for piece_id, piece in enumerate(PIECES):
        if data.startswith(piece):
            yield from (
                [piece_id, *rest]
                for rest in enumerate_segmentations(data[len(piece) :])
            )


def get_weighted_segmentations(word, log_weights):
    return [
        (path, math.exp(log_weights[path].sum()))
        for path in enumerate_segmentations(f" {word}".encode())
    ]


def test_forward_backward_sums_over_all_segmentations():
    words = ["ababab", "a", "ébabü", "?"]
    counts = np.array([2, 1, 5, 1])
    log_weights = np.log(VOCABULARY.probabilities)
    marginals = []
    piece_counts = np.zeros(len(PIECES))
    for word, count in zip(words, counts):
        paths = get_weighted_segmentations(word, log_weights)
        marginals.append(sum(weight for _, weight in paths))
        for path, weight in paths:
            np.add.at(piece_counts, path, count * weight / marginals[-1])
    assert VOCABULARY.log_marginals(pa.array(words), log_weights) == pytest.approx(
        np.log(marginals)
    )
    assert VOCABULARY.expected_counts(
        pa.array(words), counts, log_weights
    ) == pytest.approx(piece_counts)


def test_long_word_is_scored_with_bounded_lattice_depth_and_size():
    log_weights = np.log(VOCABULARY.probabilities)
    repeats = 400_000
    single_log_prob, double_log_prob = (
        math.log(
            sum(
                weight
                for _, weight in get_weighted_segmentations("ébab?" * n, log_weights)
            )
        )
        for n in (1, 2)
    )
    words = pa.array(["ébab?", "ébab?" * repeats, "ébab?" * 2])
    expected = [
        single_log_prob,
        single_log_prob + (repeats - 1) * (double_log_prob - single_log_prob),
        double_log_prob,
    ]
    assert VOCABULARY.log_marginals(words, log_weights) == pytest.approx(
        expected, rel=1e-9
    )
    for lattice, _ in VOCABULARY._lattices(words):
        assert len(lattice.levels) <= 4 and lattice.last_nodes[-1] <= 2 * LATTICE_BYTES


def test_words_too_long_to_broadcast_remain_in_vocabulary(spark):
    rows = make_documents([f"{'ab' * MAX_FREQUENT_WORD_BYTES} a"] * 3)
    model = fit_language_model(table(spark, rows), VOCABULARY, passes=0)
    result_df = score_documents(table(spark, rows), model).drop("score")
    assert_same_rows(result_df, plain.compute_word_scores(rows, rows))


@pytest.mark.parametrize("frequent_words", [0, 3, 1_000])
def test_scores_are_independent_of_broadcast_word_count(spark, frequent_words):
    rows = make_documents(
        ["ab ab a\tbab", "AB é", None, "abab a a", "new ab", "ab ab a\tbab", "bab"]
    )
    model = fit_language_model(table(spark, rows[:4]), VOCABULARY)
    actual = collect_records(score_documents(table(spark, rows), model, frequent_words))
    expected = plain.compute_word_scores(rows, rows[:4])
    for row, scores in zip(rows, expected):
        word_segmentations = (
            get_weighted_segmentations(word, model.log_weights)
            for word in (row["text"] or "").lower().split()
        )
        probability = math.prod(
            sum(weight for _, weight in paths) for paths in word_segmentations
        )
        scores["score"] = math.log10(probability * math.exp(model.log_end))
    assert_same_rows(actual, expected)
    assert np.exp(model.log_weights).sum() + math.exp(model.log_end) == pytest.approx(1)


def test_adapted_weights_outperform_initial_weights_on_held_out_text(spark):
    rng = Random(1)
    vocabulary = Vocabulary.from_sentencepiece(
        resolve_tokenizer_path("piece_bpe_32k.model")
    )
    train_df = table(spark, make_documents(generate_text(rng, 500) for _ in range(100)))
    text = generate_text(rng, 99)
    held_out_df = table(
        spark, make_documents([text, "".join(rng.sample(text, len(text)))])
    )
    baseline, adapted = (
        sorted(
            score_documents(
                held_out_df, fit_language_model(train_df, vocabulary, n)
            ).collect()
        )
        for n in (0, 2)
    )
    assert adapted[0].score > max(baseline[0].score, adapted[1].score) + 100
