"""Test the prefix-filtered join against a brute-force comparison of all windows and spans."""

from random import Random

import pytest

from regmill.llm.decontamination import MatchConfig, find_contamination
from tests.llm.corpus import make_documents, build_ngrams, table


@pytest.mark.parametrize(
    "matching", [MatchConfig(6, 2, 100), MatchConfig(8, 2, 70)], ids=str
)
def test_matches_brute_force_on_texts_with_many_near_misses(spark, matching):
    rng = Random(1)
    texts = [rng.choices("abc", k=rng.randrange(60)) for _ in range(150)]
    items = [rng.choices("abc", k=size) for size in (5, 6, 9, 14, 14)] + [
        ["z"],
        ["y", "a"],
    ]
    texts += [["z"], ["y"], ["a", "y", "a", "z"], items[3], items[3][1:-1]]

    def is_match(window, span):
        size = min(matching.shingle_words, len(window))
        shingle_matches = [
            left == right
            for left, right in zip(build_ngrams(window, size), build_ngrams(span, size))
        ]
        return 100 * sum(shingle_matches) >= matching.min_percent * len(shingle_matches)

    benchmark = table(spark, make_documents(map(" ".join, items))).withColumnRenamed(
        "doc_id", "item_id"
    )
    result_df = find_contamination(
        table(spark, make_documents(map(", ".join, texts))), benchmark, matching
    )
    for row, words in zip(sorted(result_df.collect()), texts, strict=True):
        hits = {
            (item_id, position + offset)
            for item_id, item in enumerate(items)
            for window in build_ngrams(item, min(matching.window_words, len(item)))
            for position, span in enumerate(build_ngrams(words, len(window)))
            if is_match(window, span)
            for offset in range(len(window))
        }
        positions = sorted({position for _, position in hits})
        assert [
            position for span in row.spans for position in range(*span)
        ] == positions
        assert (row.n_hit, row.item_ids) == (
            len(positions),
            sorted({item_id for item_id, _ in hits}),
        )
