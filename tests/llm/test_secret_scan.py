"""Test secret scanning. All keys are fake or randomly generated test data."""

import string
from random import Random

import pytest
from pyspark.sql import functions as F

from regmill.llm.secret_scan import (
    find_secrets,
    fit_secret_model,
    generate_training_strings,
)
from regmill.llm.spans import redact
from regmill.sources.tables import read_table
from tests.llm.corpus import make_documents, get_physical_plan, has_native_plan, table

IDENTIFIERS = """
    AbstractSingletonProxyFactoryBean getElementsByClassName MAXIMUM_RETRY_ATTEMPTS_EXCEEDED
    calculate_monthly_interest_rate usr/local/share/applications internationalization
    counterrevolutionaries my-holiday-photos-2023-08-14 4000000000000000000002 XMLHttpRequestUpload
    Donaudampfschifffahrtsgesellschaft ------------------------------ shouldComponentUpdate
""".split()


@pytest.fixture(scope="module")
def model(spark, data_dir):
    return fit_secret_model(
        generate_training_strings(read_table(spark, data_dir, "documents"))
    )


def collect_secret_spans(spark, texts, model):
    return [
        row.secrets
        for row in sorted(
            find_secrets(table(spark, make_documents(texts)), model).collect()
        )
    ]


def test_detects_random_strings_and_ignores_identifiers(spark, model):
    rng, letters = Random(1), string.ascii_letters
    alphabets = [letters + string.digits + extra for extra in ("", "+/", "-_")]
    alphabets += [
        letters[:26] + string.digits,
        letters[26:] + "234567",
        "0123456789ABCDEF",
    ]
    keys = ["".join(rng.choices(alphabet, k=40)) for alphabet in alphabets * 30]
    actual = collect_secret_spans(
        spark, [f"é {word}." for word in keys + IDENTIFIERS], model
    )
    assert sum(
        spans == [("random", 2, 42)] for spans in actual[: len(keys)]
    ) >= 0.97 * len(keys)
    assert [
        word for word, spans in zip(IDENTIFIERS, actual[len(keys) :]) if spans
    ] == []


def test_model_scans_prose_without_false_positives_or_shuffles(spark, data_dir, model):
    result_df = find_secrets(read_table(spark, data_dir, "documents"), model)
    assert result_df.filter(F.array_contains("secrets.kind", "random")).isEmpty()
    assert has_native_plan(result_df) and "Exchange" not in get_physical_plan(result_df)


def test_redacted_text_contains_no_secrets(spark, model):
    texts = [
        f"a token = 'Zx9{'Qk7w' * 6}' b AKIA{'0' * 30} c",
        "password: abcdef " * 5_000,
        None,
    ]
    result_df = find_secrets(table(spark, make_documents(texts)), model).orderBy(
        "doc_id"
    )
    assert [span.kind for span in result_df.first().secrets] == [
        "assign",
        "access",
        "hex",
    ]
    redacted = [
        text
        for (text,) in result_df.select(
            redact(result_df.text, result_df.secrets)
        ).collect()
    ]
    assert redacted == ["a [REDACTED]' b [REDACTED] c", "[REDACTED] " * 5_000, None]
    assert collect_secret_spans(spark, redacted, model) == [[], [], []]
