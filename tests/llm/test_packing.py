"""Test tokenization, the configuration LP solver and the document-to-sequence round trip."""

import math
from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from regmill.llm.configuration_lp import PackingSolver, pack_best_fit_decreasing
from regmill.llm.packing import (
    assemble_sequences,
    chunk_documents,
    assign_chunks_to_sequences,
)
from regmill.llm.tokenizing import Encoder, resolve_tokenizer_path
from tests.compare import collect_records
from tests.llm import plain
from tests.llm.corpus import make_documents, generate_text, table

BYTE_LEVEL_TOKENIZER_FILE = "byte_bpe_50k.json"
TEXT_FRAGMENTS = [
    *"aé1.'s\n\t\r\x0b\x1c\x85\xa0\u1680\u2003\u2028\u3000あ    ",
    "<|endoftext|>",
    "the",
]


@pytest.mark.parametrize("name", [BYTE_LEVEL_TOKENIZER_FILE, "word_bpe_49k.json"])
def test_encoder_matches_reference_tokenizer(name):
    rng = Random(1)
    tokenizer_json = resolve_tokenizer_path(name).read_text(encoding="utf-8")
    encoder = Encoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(12))) for _ in range(9_000)
    ]
    texts += [generate_text(rng, 5_000), " " * 200_000, "a" * 200_000]
    ids, offsets = encoder.encode(pa.array(texts))
    expected = [
        encoding.ids
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]
    assert [
        token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
    ] == expected


def count_packed_sequences(histogram):
    packing = PackingSolver().pack(histogram)
    packed_histogram = np.zeros_like(histogram)
    for configuration, copies in packing.items():
        assert (
            copies
            > 0
            < sum(length * count for length, count in configuration)
            < len(histogram)
        )
        for length, count in configuration:
            packed_histogram[length] += count * copies
    assert (packed_histogram == histogram).all()
    return packing.total()


def test_lp_solver_outperforms_best_fit_decreasing():
    # Best-fit decreasing needs 11 sequences for every 9 in the optimal packing (Johnson, 1973).
    histogram = (
        np.bincount([51] * 6 + [27] * 6 + [26] * 6 + [23] * 12, minlength=101) * 1_000
    )
    assert pack_best_fit_decreasing(Counter(), histogram).total() == 11_000
    assert count_packed_sequences(histogram) <= 9_010


@pytest.mark.parametrize("copies", [1, 10**8])
def test_sequence_count_is_near_lower_bound_at_any_scale(copies):
    lengths = np.random.default_rng(0).lognormal(4.5, 0.8, 5_000).astype(int) % 512 + 1
    histogram = np.bincount([*lengths, *[1] * 2_500], minlength=513) * copies
    lower_bound = math.ceil(histogram @ np.arange(513) / 512)
    assert count_packed_sequences(histogram) <= 1.001 * lower_bound + 1


@pytest.mark.parametrize(
    ("lengths", "expected"), [([], 0), ([8] * 3, 3), ([5] * 3, 3), ([1] * 17, 3)]
)
def test_packs_empty_and_uniform_length_inputs(lengths, expected):
    assert (
        count_packed_sequences(np.bincount(np.array(lengths, int), minlength=9))
        == expected
    )


def test_documents_round_trip_through_packed_sequences(spark):
    rng = Random(2)
    path = resolve_tokenizer_path(BYTE_LEVEL_TOKENIZER_FILE)
    texts = (
        [generate_text(rng, rng.randrange(70)) for _ in range(200)]
        + ["same text"] * 100
        + [None]
    )
    packed_df = assign_chunks_to_sequences(
        chunk_documents(table(spark, make_documents(texts)), path, 64, 50_256), 64
    )
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    chunks = collect_records(packed_df.drop("ids"))
    ids = [[] for _ in texts]
    for chunk in sorted(chunks, key=lambda chunk: chunk["piece"]):
        sequence_tokens = np.frombuffer(sequences[chunk["sequence_id"]], "<u4")
        ids[chunk["doc_id"]] += sequence_tokens[chunk["offset"] :][
            : chunk["length"]
        ].tolist()
    decoded = Tokenizer.from_file(str(path)).decode_batch(
        ids, skip_special_tokens=False
    )
    assert decoded == [f"{text or ''}<|endoftext|>" for text in texts]
    assert sorted(sequences) == list(
        range(plain.validate_and_count_sequences(chunks, 64))
    )


@pytest.mark.parametrize("length", [None, 0, 9])
def test_rejects_chunk_with_invalid_length(spark, length):
    with pytest.raises(ValueError, match="no length"):
        assign_chunks_to_sequences(
            spark.createDataFrame(
                [(1, 0, length)], "doc_id int, piece int, length int"
            ),
            8,
        )
