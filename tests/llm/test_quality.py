"""Test the gradient-boosted trees and the quality classifier built on them."""

import numpy as np
import pytest

from regmill.llm.boosting import BoostingConfig, sigmoid
from regmill.llm.quality import fit_quality_model, score_quality
from regmill.sources.tables import read_tables
from tests.llm.corpus import get_physical_plan


@pytest.fixture(scope="module")
def noisy_examples():
    rng = np.random.default_rng(0)
    features = rng.random((3_000, 3))
    increasing, decreasing, unconstrained = features.T
    log_odds = (
        4 * (increasing - decreasing)
        + 2 * np.sin(20 * increasing)
        + 3 * np.cos(7 * unconstrained)
    )
    return features, rng.random(len(features)) < sigmoid(log_odds)


def test_monotonic_constraints_hold_on_non_monotonic_data(noisy_examples):
    def compute_score_deltas(forest, feature):
        grid = np.repeat(noisy_examples[0][:40, None], 200, axis=1)
        grid[..., feature] = np.linspace(-0.1, 1.1, 200)
        return np.diff(forest.probabilities(grid.reshape(-1, 3)).reshape(40, 200))

    constrained, unconstrained = (
        BoostingConfig().fit(*noisy_examples, constraints)
        for constraints in ([1, -1, 0], [0, 0, 0])
    )
    assert (
        compute_score_deltas(constrained, 0).min()
        >= -1e-12
        > compute_score_deltas(unconstrained, 0).min()
    )
    assert compute_score_deltas(constrained, 1).max() <= 1e-12
    assert (
        compute_score_deltas(constrained, 2).min()
        < 0
        < compute_score_deltas(constrained, 2).max()
    )


def test_vectorized_scoring_matches_tree_traversal(noisy_examples):
    forest = BoostingConfig(trees=10).fit(*noisy_examples, [1, -1, 0])
    rows = noisy_examples[0][:50]

    def get_leaf_value(row, node):
        while forest.left[node] != node:
            goes_right = row[forest.feature[node]] > forest.threshold[node]
            node = (forest.right if goes_right else forest.left)[node]
        return forest.value[node]

    log_odds = np.array(
        [
            forest.prior + sum(get_leaf_value(row, root) for root in forest.roots)
            for row in rows
        ]
    )
    assert forest.probabilities(rows) == pytest.approx(sigmoid(log_odds))


def test_held_out_accuracy_with_capped_training_sample(spark, data_root):
    documents, labels = read_tables(
        spark, str(data_root / "sf0.1"), "documents", "labels"
    )
    model = fit_quality_model(
        documents, labels.filter("doc_id % 2 = 0"), max_examples=500
    )
    scored_df = score_quality(documents, model)
    held_out_df = scored_df.join(labels, "doc_id").filter(
        "doc_id % 2 = 1 AND NOT base_failed"
    )
    keep_rates = dict(
        held_out_df.selectExpr("quality", "int(kept)")
        .groupBy("quality")
        .avg("kept")
        .collect()
    )
    assert keep_rates[1] >= 0.99 and keep_rates[0] <= 0.03
    assert "Exchange" not in get_physical_plan(scored_df.filter("kept"))
    assert get_physical_plan(scored_df.filter("kept")).count("ArrowEvalPython") == 1


def test_falls_back_to_base_rules_without_labels(spark, data_dir):
    documents, labels = read_tables(spark, data_dir, "documents", "labels")
    scored_df = score_quality(documents, fit_quality_model(documents, labels.limit(0)))
    assert scored_df.filter("kept = base_failed").isEmpty()
