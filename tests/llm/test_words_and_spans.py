"""Tests for the operator helpers: batch tokenization, shingling, span matching and redaction."""

from random import Random

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from regmill.llm.spans import redact, find_regex_spans
from regmill.llm.words import NON_SPACE, TextBatch, iter_blocks
from tests.llm.corpus import tokenize

TEXT_FRAGMENTS = ["a", "A", "é", "\x00", " ", "\n", "abcdefg", "abcdefgh"]
TEXTS = st.lists(
    st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join), min_size=2
)


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(TEXTS, st.integers(1, 4))
def test_shingle_hashes_match_iff_tokens_match(texts, shingle_size):
    words = TextBatch.of(pa.array(texts, pa.string())[1:]).lowered().words(NON_SPACE)
    expected = [tokenize(text) for text in texts[1:]]
    assert words.counts().tolist() == list(map(len, expected))
    assert words.strings().to_pylist() == [
        word for tokens in expected for word in tokens
    ]
    shingles = [
        tuple(tokens[i : i + shingle_size])
        for tokens in expected
        for i in range(len(tokens))
    ]
    hashes = words.shingles(shingle_size).tolist()
    assert len(set(shingles)) == len(set(hashes)) == len(set(zip(shingles, hashes)))


def test_iter_blocks_covers_all_texts_without_splitting_any():
    texts = pa.array(["a" * 6, None, "b" * 25, "", "c" * 4, "d" * 5, "e"])
    assert list(iter_blocks(texts, 10)) == [slice(0, 3), slice(3, 6), slice(6, 7)]
    assert list(iter_blocks(texts[:0])) == []


def test_regex_spans_use_code_point_offsets(spark):
    df = spark.createDataFrame(
        [("12\U0001f600é3 456",), ("none",), (None,)], "text string"
    )
    actual = [
        spans
        for (spans,) in df.select(find_regex_spans(F.col("text"), "[0-9]+")).collect()
    ]
    assert actual == [[(0, 2, "12"), (4, 5, "3"), (6, 9, "456")], [], []]


def test_overlapping_spans_are_redacted_once(spark):
    random = Random(2)
    text = "ab\U0001f600defghijklmnop"
    cases = []
    for _ in range(200):
        starts = random.choices(range(len(text)), k=random.randrange(5))
        spans = [
            (start, min(start + random.randint(1, 6), len(text))) for start in starts
        ]
        masked = {offset for span in spans for offset in range(*span)}
        expected_chars = (
            c if i not in masked else "#" * (i - 1 not in masked)
            for i, c in enumerate(text)
        )
        cases.append((text, spans, "".join(expected_chars)))
    schema = "text string, spans array<struct<start int, end int>>, expected string"
    df = spark.createDataFrame([*cases, (None, [], None)], schema)
    assert df.filter(~redact(df.text, df.spans, "#").eqNullSafe(df.expected)).isEmpty()


def test_redact_preserves_unmatched_text_with_many_spans(spark):
    separator = "\N{ZERO WIDTH NO-BREAK SPACE}é\U0001f600\x00\n"
    df = spark.createDataFrame([(f"{separator}0123456789" * 100_000,)], "text string")
    (redacted,) = df.select(
        redact(df.text, find_regex_spans(df.text, "[0-9]+"), "#")
    ).first()
    assert redacted == f"{separator}#" * 100_000
