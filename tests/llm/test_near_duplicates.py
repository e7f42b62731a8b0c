"""Test the chosen-path similarity join against a brute-force reference."""

from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from regmill.llm import near_duplicates
from regmill.llm.near_duplicates import (
    ChosenPathConfig,
    group_near_duplicates,
    deduplicate_documents,
)
from tests.compare import assert_same_rows
from tests.llm import plain
from tests.llm.corpus import (
    make_documents,
    generate_text,
    table,
    make_documents_with_edge_cases,
)


def apply_random_edits(text, rng, num_edits):
    words = text.split()
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def check(spark, rows, config):
    expected = plain.find_near_duplicates(
        rows, config.shingle_words, config.min_percent
    )
    assert_same_rows(group_near_duplicates(table(spark, rows), config), expected)
    return expected


def test_links_pairs_at_similarity_threshold_but_not_below(spark):
    rng, texts = Random(1), []
    for pair in range(300):
        words = [f"{pair}w{position}" for position in range(104)]
        texts += [" ".join(words), " ".join(words[: 83 + pair % 2])]
    chain = [generate_text(rng, 150)]
    for _ in range(40):
        chain.append(apply_random_edits(chain[-1], rng, 2))
    rng.shuffle(chain)
    expected = check(
        spark, make_documents_with_edge_cases(texts + chain), ChosenPathConfig()
    )
    assert sum(not row["kept"] for row in expected[:600]) == 150
    assert {row["component_id"] for row in expected[600:641]} == {600}


def test_oversized_nodes_do_not_miss_duplicates(spark):
    rng = Random(2)
    original = generate_text(rng, 120)
    passage = generate_text(rng, 60)
    texts = [
        apply_random_edits(original, rng, rng.choice([0, 1, 2, 2, 3]))
        for _ in range(150)
    ]
    texts += [f"{passage} {generate_text(rng, rng.randint(3, 20))}" for _ in range(150)]
    config = ChosenPathConfig(
        recall=0.999_999, leaf_weight=8, levels_per_pass=2, passes=2
    )
    check(spark, make_documents(texts), config)


def test_large_duplicate_group_takes_linear_work_with_bounded_cell_size(
    spark, monkeypatch
):
    rng = Random(3)
    cell_sizes = []
    original_compare = near_duplicates._compare

    def compare_spy(cells, *args):
        counts_df = cells.groupBy(*near_duplicates._CELL_KEYS).agg(
            F.count("*").alias("size")
        )
        cell_sizes.extend(row.size for row in counts_df.collect())
        return original_compare(cells, *args)

    monkeypatch.setattr(near_duplicates, "_compare", compare_spy)
    original = generate_text(rng, 200)
    texts = [apply_random_edits(original, rng, 1) for _ in range(3_000)] + [
        original
    ] * 3_000
    groups = group_near_duplicates(
        table(spark, make_documents(texts)), ChosenPathConfig(leaf_weight=32)
    )
    assert groups.select("component_id").distinct().collect() == [(0,)]
    assert max(cell_sizes) <= 2 * 32 and sum(cell_sizes) <= 6 * 3_000


def test_skewed_ids_and_duplicate_rows_do_not_inflate_cells(spark, monkeypatch):
    rng = Random(4)
    cell_sizes = []
    original_compare = near_duplicates._compare

    def compare_spy(cells, texts, config):
        counts_df = (
            cells.join(texts, "row_hash").groupBy(*near_duplicates._CELL_KEYS).count()
        )
        cell_sizes.extend(row["count"] for row in counts_df.collect())
        return original_compare(cells, texts, config)

    monkeypatch.setattr(near_duplicates, "_compare", compare_spy)
    repeated = generate_text(rng, 200)
    unrelated = [generate_text(rng, 200) for _ in range(1_000)]
    rows = [(1, repeated)] * 5_000 + [(2, text) for text in unrelated]
    rows += [
        (3, apply_random_edits(repeated, rng, 1)),
        (0, apply_random_edits(unrelated[0], rng, 1)),
    ]
    documents = table(
        spark, [{"doc_id": doc_id, "text": text} for doc_id, text in rows]
    )
    counts = group_near_duplicates(documents).groupBy("doc_id", "component_id").count()
    assert sorted(counts.collect()) == [
        (0, 0, 1),
        (1, 1, 5_000),
        (2, 0, 1),
        (2, 2, 999),
        (3, 1, 1),
    ]
    assert max(cell_sizes) == 2


def test_keeps_one_row_per_group_with_duplicate_ids(spark):
    rng = Random(5)
    text_a, text_b, text_c = (generate_text(rng, 200) for _ in range(3))
    rows = [
        (1, text_a),
        (1, text_a),
        (1, text_b),
        (2, text_a),
        (2, text_c),
        (2, apply_random_edits(text_c, rng, 1)),
    ]
    rows += [(3, None), (3, None), (4, ""), (None, text_a), (None, text_a)]
    documents = table(
        spark, [{"doc_id": doc_id, "text": text} for doc_id, text in rows]
    )
    deduplicated_df = deduplicate_documents(documents)
    assert deduplicated_df.dtypes == documents.dtypes
    actual = Counter(map(tuple, deduplicated_df.select("doc_id", "text").collect()))
    required_rows = Counter(
        [(1, text_a), (1, text_b), (3, None), (4, ""), (None, text_a), (None, text_a)]
    )
    assert actual in (
        required_rows + Counter([rows[4]]),
        required_rows + Counter([rows[5]]),
    )


def test_higher_recall_requires_more_trees():
    assert (
        ChosenPathConfig(min_percent=100).trees
        == 1
        < ChosenPathConfig(recall=0.9).trees
        < ChosenPathConfig().trees
    )
    assert (
        ChosenPathConfig().miss_probability(
            ChosenPathConfig().trees, ChosenPathConfig.levels_per_pass
        )
        < 1e-7
    )
    with pytest.raises(ValueError):
        ChosenPathConfig(min_percent=0)
