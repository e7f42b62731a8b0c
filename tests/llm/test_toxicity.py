"""Test the convolutional toxicity classifier and per-language thresholds."""

import numpy as np
import pytest

from regmill.llm import convnet, queries
from regmill.llm.convnet import ConvNetConfig, compute_gradients
from regmill.llm.toxicity import flag_toxic, tune_language_thresholds
from regmill.sources.tables import read_table


def generate_texts_with_phrases(rng, count, *phrases):
    """Generate texts of 30 random words, embedding one phrase in each in round-robin order."""
    words = rng.integers(10, 60, (count, 30))
    for index, text in enumerate(words):
        position = rng.integers(25)
        phrase = phrases[index % len(phrases)]
        text[position : position + len(phrase)] = phrase
    return words.ravel(), np.full(count, 30), np.arange(count) % len(phrases) == 0


@pytest.fixture(scope="module")
def net():
    return ConvNetConfig().fit(
        *generate_texts_with_phrases(np.random.default_rng(0), 600, [1, 2], [2, 1], [])
    )


def test_wider_filters_learn_word_order(net):
    buckets, sizes, labels = generate_texts_with_phrases(
        np.random.default_rng(1), 300, [1, 2], [2, 1], []
    )
    assert np.mean((net.probabilities(buckets, sizes) >= 0.5) == labels) >= 0.98


def test_scores_are_independent_of_batching_and_chunk_size(net, monkeypatch):
    texts = [[], [1], [2, 11], [11] * 20_000 + [1, 2], [], [1, 2]]
    buckets = np.concatenate(texts).astype(int)
    sizes = np.array(list(map(len, texts)))
    unbatched_scores = [
        net.probabilities(np.array(text, int), np.array([len(text)]))[0]
        for text in texts
    ]
    monkeypatch.setattr(convnet, "STRIP_WORDS", 7)
    assert net.probabilities(buckets, sizes) == pytest.approx(
        unbatched_scores, abs=1e-5
    )
    assert unbatched_scores[3] > 0.5 > unbatched_scores[0]


def test_gradients_match_finite_differences():
    buckets, sizes, labels = generate_texts_with_phrases(
        np.random.default_rng(2), 12, [1], []
    )
    net = ConvNetConfig(steps=0).fit(buckets, sizes, labels)
    param_names = (
        "embeddings",
        "filters",
        "filter_biases",
        "output_weights",
        "output_bias",
    )
    for name in param_names:
        setattr(net, name, getattr(net, name).astype(float))

    def compute_loss():
        return -np.log(np.abs(~labels - net.probabilities(buckets, sizes))).mean()

    rows, row_grads, dense_grads = compute_gradients(
        net, *net.windows(buckets, sizes), labels
    )
    embedding_grads = np.zeros_like(net.embeddings)
    np.add.at(embedding_grads, rows, row_grads)
    for name, grads in zip(param_names, (embedding_grads, *dense_grads)):
        index = np.unravel_index(np.abs(grads).argmax(), grads.shape)
        baseline_loss = compute_loss()
        getattr(net, name)[index] += 1e-7
        assert (compute_loss() - baseline_loss) / 1e-7 == pytest.approx(
            grads[index], rel=1e-3
        )


@pytest.mark.parametrize("labels", [[], [False] * 8])
def test_predicts_prior_when_training_data_lacks_a_class(labels):
    net = ConvNetConfig().fit(
        np.ones(len(labels), int), np.ones(len(labels), int), np.array(labels, bool)
    )
    assert net.probabilities(np.array([1]), np.array([1, 0])) == pytest.approx(
        1 / (len(labels) + 2)
    )


def test_held_out_accuracy(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    scores = queries.toxicity_scores(spark, data_dir).filter("held_out")
    labeled_rows = scores.join(
        read_table(spark, data_dir, "labels"), "doc_id"
    ).collect()
    true_positives = sum(row.toxic and row.predicted for row in labeled_rows)
    assert true_positives >= 0.85 * sum(row.toxic for row in labeled_rows) > 50
    assert true_positives >= 0.95 * sum(row.predicted for row in labeled_rows)


def test_per_language_thresholds_separate_classes(spark):
    cases = [
        ("de", 0.105, 0),
        ("de", 0.305, 1),
        ("fr", 0.705, 0),
        ("fr", 0.9, 1),
        ("es", 0.1, 0),
    ]
    cases += [(None, 0.6, 1), ("it", 0.4, None)]
    schema = "doc_id long, lang string, toxicity double, toxic int"
    df = spark.createDataFrame(
        [(doc_id, *case) for doc_id, case in enumerate(cases)], schema
    )
    flagged = flag_toxic(df, tune_language_thresholds(df, df)).collect()
    expected = {"de": 0.3, "fr": 0.71, "es": 0.5, "it": 0.5, None: 0.5}
    assert {row.lang: row.threshold for row in flagged} == expected
    assert all(row.flagged == bool(row.toxic) for row in flagged)
