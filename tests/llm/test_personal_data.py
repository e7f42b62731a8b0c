"""The search for personal data. All people, numbers and addresses are made up for the test."""

import numpy as np
import pytest

from regmill.llm.personal_data import (
    estimate_accuracies,
    find_personal_data,
    fit_span_model,
)
from regmill.sources.tables import read_table
from tests.llm.corpus import make_documents, table

# Maps each text to its expected PII kind. Braces mark the span that only the classifier can detect.
CASES = {
    "Please call {(202) 555-0143} today.": "phone",
    "Write to {someone [at] example [dot] org} soon.": "email",
    "Yesterday Dear {Jane Doe} came.": "name",
    "It was signed by Mr {Quorrin Smith}.": "name",
    "Someone was born on {1980-02-03}.": "birth_date",
    "Their SSN is {123-45-6789}.": "national_id",
    "Transfer it to {GB82 WEST 1234 5698 7654 32}.": "iban",
    "The card {3782 822463 10005} expired.": "card",
    "Someone lives at {12 Imaginary Street} now.": "address",
    "The meeting is on 2024-02-03.": None,
    "Your order 202-555-0143 has shipped.": None,
    "See version 1.2.3.400 of the General Public License.": None,
    "The The The The": None,
    "Serial 1234 5678 9012 3456 and part 000-00-0000.": None,
}


def test_weakly_supervised_classifier_detects_spans_missed_by_strict_patterns(spark):
    documents = table(
        spark, make_documents(text.replace("{", "").replace("}", "") for text in CASES)
    )
    actual = sorted(find_personal_data(documents, fit_span_model(documents)).collect())
    for row, (text, kind) in zip(actual, CASES.items()):
        expected = [(kind, text.index("{"), text.index("}") - 1)] if kind else []
        assert row.personal_data == ([], expected), text


def test_classifier_has_no_false_positives_on_prose(spark, data_dir):
    documents = read_table(spark, data_dir, "documents")
    result_df = find_personal_data(documents, fit_span_model(documents)).select(
        "personal_data.*"
    )
    assert (
        result_df.filter("size(certain) > 0").count()
        > 0
        == result_df.filter("size(likely) > 0").count()
    )


def test_estimates_labeling_function_accuracies_without_ground_truth():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.9, 0.8, 0.7, 0.65])
    true_labels = rng.choice([-1, 1], (50_000, 1))
    is_correct, has_vote = rng.random((2, len(true_labels), 4)) < [
        [accuracies],
        [[0.7] * 4],
    ]
    votes, counts = np.unique(
        np.where(is_correct, true_labels, -true_labels) * has_vote,
        axis=0,
        return_counts=True,
    )
    estimated = estimate_accuracies(votes, np.zeros(len(votes), bool), counts)
    assert estimated == pytest.approx(accuracies, abs=0.02)
