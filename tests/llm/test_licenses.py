"""Test license detection by diagonal voting on verbatim, edited and fragmented license texts."""

from collections import Counter

import pytest

from regmill.llm.license_templates import TEMPLATES, Template, phrase_template
from regmill.llm.licenses import find_licenses
from tests.llm.corpus import make_documents, has_native_plan, table

WORDS = [f"w{index}" for index in range(30)]


def collect_license_matches(spark, texts, templates):
    result_df = find_licenses(table(spark, make_documents(texts)), templates)
    assert has_native_plan(result_df)
    return [row.matches for row in sorted(result_df.collect())]


def test_merges_adjacent_diagonals_and_verifies_spans(spark):
    cases = [
        (["x", *WORDS, "x"], [(1, 31, 1.0)]),
        ([*WORDS, *WORDS], [(0, 30, 1.0), (30, 60, 1.0)]),
        ([*WORDS[:10], "x", "y", *WORDS[10:20], *WORDS[21:]], [(0, 31, 29 / 31)]),
        ([*WORDS[:15], "x", *WORDS[16:]], [(0, 30, 29 / 30)]),
        (WORDS[5:], [(0, 25, 25 / 30)]),
        (WORDS[:15], []),
        ([*WORDS[:15], *["x"] * 20, *WORDS[15:]], []),
        ([*WORDS[15:], *WORDS[:15]], []),
    ]
    actual = collect_license_matches(
        spark, [" ".join(text) for text, _ in cases], [Template("t", " ".join(WORDS))]
    )
    for matches, (_, expected) in zip(actual, cases):
        assert [(match.start, match.end, match.score) for match in matches] == expected


def test_finds_all_phrase_occurrences_and_ignores_partial_matches(spark):
    phrases = [
        phrase_template("a", "a a a a"),
        phrase_template("b", "B"),
        phrase_template("c", "a b c d"),
        phrase_template("none", "?"),
    ]
    actual = collect_license_matches(
        spark, ["a A-a a, a", "a b c x b c d", "é"], phrases
    )
    starts_and_labels = [
        [(match.start, match.label) for match in matches] for matches in actual
    ]
    assert starts_and_labels == [[(0, "a"), (1, "a")], [(1, "b"), (4, "b")], []]


def test_detects_every_builtin_template(spark):
    actual = collect_license_matches(
        spark, [f"Note:\n{template.text.upper()}!" for template in TEMPLATES], TEMPLATES
    )
    for index, matches in enumerate(actual):
        assert (1, index, 1.0) in [
            (match.start, match.template, match.score) for match in matches
        ]


def test_rows_with_duplicate_or_null_ids_are_matched_independently(spark):
    cases = [
        (1, "cc by"),
        (1, "cc by"),
        (1, "x cc by cc by"),
        (None, "cc by"),
        (None, None),
    ] * 2
    result_df = find_licenses(
        table(spark, [{"doc_id": doc_id, "text": text} for doc_id, text in cases])
    )
    counts = Counter(
        (row.doc_id, row.n_words, len(row.matches)) for row in result_df.collect()
    )
    assert counts == {(1, 2, 1): 4, (1, 5, 2): 2, (None, 2, 1): 2, (None, 0, 0): 2}


def test_accepts_empty_template_list_and_rejects_oversized_templates(spark):
    assert collect_license_matches(spark, ["cc by", None], []) == [[], []]
    with pytest.raises(ValueError):
        collect_license_matches(spark, [], [Template("long", "x " * 3_000_000)])
