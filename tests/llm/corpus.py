"""Small document tables for tests. All text is synthetic."""

from __future__ import annotations

import re
import string
from collections.abc import Iterable
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

WHITESPACE_TOKEN_PATTERN = r"[^\x20\x09-\x0D]+"
ALPHANUMERIC_TOKEN_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SYLLABLES = "ba ce di fo gu ha ke li mo nu pa re si to vu wa".split()

# Names that the operators use for output or intermediate columns.
CLASHING_NAMES = """
    anchor bucket context count end fingerprint flagged group host ids kept key kind label length
    matches n_tokens n_words node offset others path personal_data piece place probes rank row rule
    score secrets sequence_id signature slot spans start symbol template text_hash threshold token
    toxicity verdict votes weight window words
""".split()


def generate_text(rng: Random, word_count: int) -> str:
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(word_count)
    )
    return " ".join(words)


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "One",
    "\x00",
    "É é İ \N{KELVIN SIGN} ß \U0001f600 a\N{NO-BREAK SPACE}b\N{IDEOGRAPHIC SPACE} \x1c\x85 c",
    "a a a a a a a a a a a a a a",
    "same line\nsame line\n\n\nsame line\r\n \n \n",
    "x" * 30_000,
    "1" * 30_000,
    generate_text(Random(0), 220_000),
]


def tokenize(text: str | None, pattern: str = WHITESPACE_TOKEN_PATTERN) -> list[str]:
    return re.findall(pattern, (text or "").translate(_LOWER_CASE))


def build_ngrams(words: list[str], size: int) -> list[tuple[str, ...]]:
    return list(zip(*(words[offset:] for offset in range(size))))


def make_documents(texts: Iterable[str | None]) -> list[dict]:
    return [{"doc_id": doc_id, "text": text} for doc_id, text in enumerate(texts)]


def make_documents_with_edge_cases(texts: Iterable[str]) -> list[dict]:
    """Build documents from `texts` and EDGE_CASE_TEXTS, plus a duplicate row and a null-ID row."""
    rows = make_documents([*texts, *EDGE_CASE_TEXTS])
    return [*rows, rows[0], rows[0] | {"doc_id": None}]


def table(spark: SparkSession, rows: list[dict], **column_types: str) -> DataFrame:
    """Create a three-partition DataFrame with an extra column for each of CLASHING_NAMES."""
    schema = pa.schema(column_types or {"doc_id": "int64", "text": "string"})
    df = spark.createDataFrame(pa.Table.from_pylist(rows, schema)).repartition(3)
    return df.withColumns(dict.fromkeys(CLASHING_NAMES, F.lit("clash")))


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def has_native_plan(df: DataFrame) -> bool:
    return not re.search(
        "Python|Pandas|Arrow|RDD|Cartesian|NestedLoop", get_physical_plan(df)
    )
