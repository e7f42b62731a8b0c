"""Test each corpus report against a brute-force reference on provided, edge-case and empty tables.

The credentials and personal data in the edge-case rows are fake test data.
"""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from regmill.llm import queries
from regmill.llm.sql import BENCHMARK_CONTAMINATION, NEAR_DUPLICATE_GROUPS
from regmill.llm.tokenizing import resolve_tokenizer_path
from tests.compare import assert_same_rows, collect_records, run_sql
from tests.llm import plain
from tests.llm.corpus import (
    CLASHING_NAMES,
    generate_text,
    make_documents_with_edge_cases,
)
from tests.plain_xml import table_rows

REPORTS = """
    url_verdicts near_duplicate_groups secret_findings personal_data_findings toxicity_scores
    quality_verdicts license_findings benchmark_contamination sequence_packing language_model_scores
""".split()

# Fragments that produce near misses and overlapping matches when concatenated at random.
FRAGMENTS = [
    *(
        "Token",
        "api_KEY",
        "passwd",
        ": ",
        "=",
        "'",
        '"',
        "abc",
        "AKIA",
        "EXAMPLE0",
        "0123456789abcdef",
    ),
    *(
        "a@b",
        ".c",
        "@",
        "_",
        ".",
        "-",
        "+4",
        "(0)",
        "12",
        "255.",
        "0256",
        "1.2.3",
        "4111 1111",
        "1111",
    ),
    *(
        "cc",
        "CC-BY",
        "by",
        "General Public",
        "license",
        "all rights",
        "RESERVED",
        "one two three",
    ),
    *(
        " ",
        " ",
        " ",
        " ",
        " ",
        "  ",
        "\n",
        "\n",
        "é",
        "\U0001f600",
        "#",
        "'s",
        "<|endoftext|>",
    ),
    *(
        "4111111111111111",
        "\N{NO-BREAK SPACE}",
        "\N{LATIN SMALL LETTER LONG S}ecret=abcdefg",
    ),
]
URL_FRAGMENTS = (
    ":// example.org EXAMPLE.com org .com x . / /es/ /en/1 /fr/ /de/ ? # É".split()
)


@pytest.fixture(scope="module", params=["given", "odd", "empty"])
def tables(request, data_dir, tmp_path_factory):
    if request.param == "given":
        return data_dir
    rng = Random(4)
    output_dir = tmp_path_factory.mktemp("corpus")
    texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.choice([5, 400]))) for _ in range(200)
    ]
    documents = make_documents_with_edge_cases([generate_text(rng, 80), *texts])
    urls = [None, "", "a://" + "x" * 100_000, "b://a\n.org/"]
    urls += ["a://" + "".join(rng.choices(URL_FRAGMENTS, k=3)) for _ in range(600)]
    items = [
        None,
        "",
        "...",
        "One",
        "a a",
        "cc by cc",
        texts[0],
        texts[0],
        documents[0]["text"][:99],
    ]
    rows_by_table = {
        "documents": [row | {"lang": rng.choice(["en", None])} for row in documents],
        "pages": [
            {"page_id": index or None, "url": url} for index, url in enumerate(urls)
        ]
        * 2,
        "benchmark": [
            {"item_id": index * 5 % 35 or None, "text": t}
            for index, t in enumerate(items)
        ],
        "labels": [
            dict(
                zip(
                    ("doc_id", "quality", "toxic"),
                    map(rng.choice, ([n, None], *[[0, 1, None]] * 2)),
                )
            )
            for n in [*range(300)] * 2
        ],
    }
    for name, rows in rows_by_table.items():
        arrow_table = pa.Table.from_pylist(
            [row | dict.fromkeys(CLASHING_NAMES, "clash") for row in rows]
        )
        arrow_table = arrow_table if request.param == "odd" else arrow_table[:0]
        pq.write_table(arrow_table, output_dir / f"{name}.parquet")
    return str(output_dir)


@pytest.fixture(scope="module")
def report(spark, tables):
    """Yield a function that returns a report's rows by name.

    Reports run concurrently because small ones leave cores idle.
    """
    with ThreadPoolExecutor(5) as pool:
        futures = {
            name: pool.submit(
                lambda query: collect_records(query(spark, tables)),
                getattr(queries, name),
            )
            for name in REPORTS
        }
        yield lambda name: futures[name].result()


@pytest.fixture
def documents(tables):
    return table_rows(tables, "documents")


def assert_matches_reference(actual, expected):
    """Assert that rows match on the columns computed by the brute-force reference."""
    columns = expected[0] if expected else ()
    assert_same_rows(
        [{name: row[name] for name in columns} for row in actual], expected
    )


def test_url_verdicts(report, tables):
    actual = report("url_verdicts")
    pages = table_rows(tables, "pages")
    assert_matches_reference(
        actual,
        [{"page_id": p["page_id"]} | plain.match_url_rule(p["url"]) for p in pages],
    )
    for row in actual:
        model_verdict = "block" if (row["block_probability"] or 0) >= 0.5 else "allow"
        assert row["verdict"] == plain.URL_RULES.get(row["rule"], model_verdict)


def test_near_duplicate_groups(report, documents):
    assert_matches_reference(
        report("near_duplicate_groups"), plain.find_near_duplicates(documents, 4)
    )


@pytest.mark.parametrize(
    ("name", "find", "kinds"),
    [
        ("secret_findings", plain.secrets, "assign access hex"),
        ("personal_data_findings", plain.personal_data, "email ip card phone"),
    ],
    ids=["secrets", "personal data"],
)
def test_span_findings(report, documents, name, find, kinds):
    spans = {row["doc_id"]: find(row["text"]) for row in documents}
    assert_matches_reference(
        report(name),
        [plain.build_span_report(d, spans[d["doc_id"]], kinds) for d in documents],
    )
    for row in report(name):
        reference_spans = {":".join(map(str, span)) for span in spans[row["doc_id"]]}
        assert reference_spans <= set(row["spans"].split(","))


def test_toxicity_scores(report, documents):
    actual = report("toxicity_scores")
    assert_matches_reference(
        actual,
        [
            {"doc_id": d["doc_id"], "held_out": plain.assign_fold(d) == 0}
            for d in documents
        ],
    )
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.5)
        for row in actual
    )


def test_quality_verdicts(report, documents):
    actual = report("quality_verdicts")
    assert_matches_reference(actual, list(map(plain.quality, documents)))
    assert not any(row["kept"] and row["base_failed"] for row in actual)


def test_license_findings(report, documents):
    actual = report("license_findings")
    assert_matches_reference(actual, list(map(plain.licenses, documents)))
    for row in actual:
        assert set(row["base_labels"].split(",")) - {""} <= set(
            row["labels"].split(",")
        )
        assert 0 <= row["score"] <= 1


def test_benchmark_contamination(report, tables, documents):
    expected = plain.build_contamination_report(
        documents, table_rows(tables, "benchmark")
    )
    assert_matches_reference(report("benchmark_contamination"), expected)


def test_sequence_packing(report, documents):
    actual = report("sequence_packing")
    capacity = queries.SEQUENCE_TOKENS
    assert_matches_reference(
        actual,
        plain.pieces(
            documents, resolve_tokenizer_path(queries.PACKING_TOKENIZER), capacity
        ),
    )
    best_fit_count = plain.count_best_fit_bins(
        [chunk["length"] for chunk in actual], capacity
    )
    assert plain.validate_and_count_sequences(actual, capacity) <= best_fit_count


def test_language_model_scores(report, documents):
    actual = report("language_model_scores")
    train_rows = [d for d in documents if plain.assign_fold(d) != 1]
    assert_matches_reference(actual, plain.compute_word_scores(documents, train_rows))
    train_tokens = sum(row["n_tokens"] for row in actual if plain.assign_fold(row) != 1)
    for row in actual:
        assert (row["held_out"], row["train_tokens"]) == (
            plain.assign_fold(row) == 1,
            train_tokens,
        )
        assert -math.inf < row["score"] < 0


@pytest.mark.parametrize("tables", ["given"], indirect=True)
def test_reports_match_reference_sql(report, tables):
    assert_same_rows(
        report("near_duplicate_groups"), run_sql(NEAR_DUPLICATE_GROUPS, tables)
    )
    assert_same_rows(
        report("benchmark_contamination"), run_sql(BENCHMARK_CONTAMINATION, tables)
    )
