"""Test the pipeline stages on synthetic cases. The credential is fake test data."""

from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from regmill.llm.queries import PACKING_TOKENIZER, SEQUENCE_TOKENS
from regmill.llm.tokenizing import resolve_tokenizer_path
from regmill.sources.tables import read_table
from regmill.storage import materialize
from tests.compare import assert_same_rows, collect_records
from tests.llm import plain
from tests.llm.corpus import (
    CLASHING_NAMES,
    EDGE_CASE_TEXTS,
    generate_text,
    make_documents_with_edge_cases,
)

RANDOM = Random(1)
CLEAN_TEXTS = [generate_text(RANDOM, 200) for _ in range(40)]
LOW_QUALITY_TEXTS = [
    generate_text(RANDOM, 200).upper().replace(" ", "!! ") for _ in range(20)
]
ITEM = generate_text(RANDOM, 30)
CARRIER = generate_text(RANDOM, 100)
DUPLICATE_TEXTS = [CLEAN_TEXTS[1], CLEAN_TEXTS[2].capitalize() + " again"]
LEAK = f"{generate_text(RANDOM, 100)} {ITEM}"
SECRET = f"{CARRIER} password=hunter22"
ROWS = make_documents_with_edge_cases(
    [*CLEAN_TEXTS, *LOW_QUALITY_TEXTS, *DUPLICATE_TEXTS, LEAK, SECRET]
)


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("pipeline")
    extra_columns = dict.fromkeys([*CLASHING_NAMES, "odd.name"], "clash") | {
        "n_chars": 0
    }
    tables = {
        "documents": [row | extra_columns for row in ROWS],
        "labels": [
            {"doc_id": doc_id, "quality": int(doc_id < 40)}
            for doc_id in range(0, 60, 2)
        ],
        "benchmark": [{"item_id": 1, "text": ITEM}],
    }
    for name, rows in tables.items():
        pq.write_table(pa.Table.from_pylist(rows), output_dir / f"{name}.parquet")
    return str(output_dir)


@pytest.fixture
def check_stage(spark, folder):
    def assert_stage_output(stage, build_expected):
        docs = read_table(spark, folder, "documents")
        result = materialize(stage(spark, docs, folder), "stage")
        assert result.dtypes == docs.dtypes
        assert_same_rows(result, build_expected(collect_records(docs)))

    return assert_stage_output


def test_drops_low_quality_documents(check_stage):
    rejected_texts = {*LOW_QUALITY_TEXTS, *EDGE_CASE_TEXTS[:-1]}
    check_stage(
        corpus_pipeline.drop_low_quality,
        lambda rows: [r for r in rows if r["text"] not in rejected_texts],
    )


def test_keeps_one_document_per_duplicate_group(check_stage):
    def deduplicate(rows):
        kept_ids = {
            row["doc_id"] for row in plain.find_near_duplicates(rows, 5) if row["kept"]
        } - {None}
        assert len(kept_ids) == len(rows) - len(DUPLICATE_TEXTS) - 3
        return {
            row["doc_id"]: row for row in rows if row["doc_id"] in kept_ids
        }.values()

    check_stage(corpus_pipeline.drop_near_duplicates, deduplicate)


def test_drops_contaminated_documents(check_stage):
    check_stage(
        corpus_pipeline.drop_contaminated,
        lambda rows: [r for r in rows if r["text"] != LEAK],
    )


def test_secrets_are_redacted(check_stage):
    def redact_row(row):
        text = {SECRET: f"{CARRIER} [REDACTED]", "1" * 30_000: "[REDACTED]"}.get(
            row["text"]
        )
        return row | {"text": text, "n_chars": len(text)} if text else row

    check_stage(corpus_pipeline.redact_secrets, lambda rows: map(redact_row, rows))


def test_packs_only_documents_that_pass_all_stages(spark, folder):
    texts = [*CLEAN_TEXTS, SECRET, EDGE_CASE_TEXTS[-1]]
    retained_rows = [next(row for row in ROWS if row["text"] == text) for text in texts]
    retained_rows[-2] = retained_rows[-2] | {"text": f"{CARRIER} [REDACTED]"}
    expected = plain.pieces(
        retained_rows, resolve_tokenizer_path(PACKING_TOKENIZER), SEQUENCE_TOKENS
    )
    packed_df = corpus_pipeline.run(spark, folder)
    assert_same_rows(packed_df.select(*expected[0]), expected)
    assert plain.validate_and_count_sequences(
        collect_records(packed_df), SEQUENCE_TOKENS
    ) < len(expected)


def test_every_stage_handles_empty_input(spark, folder):
    docs = materialize(read_table(spark, folder, "documents").limit(0), "empty")
    assert all(
        stage(spark, docs, folder).isEmpty() for _, stage in corpus_pipeline.STAGES
    )
