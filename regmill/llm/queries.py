"""Predefined corpus reports over a data directory, each a function of (spark, data_dir).

The directory contains `documents` (doc_id, text, lang), `labels` (doc_id, quality, toxic),
`benchmark` (item_id, text) and `pages` (page_id, url), each as NAME.parquet. Every report applies
one operator to a full table and summarizes the result in flat columns that are easy to compare
between runs.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regmill.llm import (
    decontamination,
    language_model,
    licenses,
    near_duplicates,
    packing,
    personal_data,
    quality,
    secret_scan,
    toxicity,
    url_filter,
)
from regmill.llm.lattice import Vocabulary
from regmill.llm.license_templates import KEY_PHRASES, NOTICES
from regmill.llm.personal_data_labelers import CERTAIN_FORMATS
from regmill.llm.tokenizing import resolve_tokenizer_path
from regmill.llm.url_filter import ALLOW, BLOCK, UrlRule
from regmill.sources.tables import read_table, read_tables
from regmill.storage import materialize

URL_RULES = (
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)

NUM_FOLDS = 5
SEQUENCE_TOKENS = 2_048
END_ID = 0
PACKING_TOKENIZER = "byte_bpe_50k.json"
SUBWORD_VOCABULARY = "piece_bpe_32k.model"


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each URL by URL_RULES, falling back to models trained on the rule matches."""
    pages = read_table(spark, data_dir, "pages")
    model = url_filter.fit_url_model(url_filter.apply_rules(pages, URL_RULES))
    return url_filter.classify_urls(pages, URL_RULES, model).drop("url")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates (Jaccard >= 0.8 on four-word shingles) and keep one per group."""
    config = near_duplicates.ChosenPathConfig(shingle_words=4, min_percent=80)
    return near_duplicates.group_near_duplicates(
        read_table(spark, data_dir, "documents"), config
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets, with counts and a digest of the regex matches."""
    documents = read_table(spark, data_dir, "documents")
    model = secret_scan.fit_secret_model(
        secret_scan.generate_training_strings(documents)
    )
    pattern_spans = F.filter(
        "secrets", lambda span: span["kind"] != secret_scan.RANDOM_KIND
    )
    return secret_scan.find_secrets(documents, model).select(
        "doc_id",
        *_span_report_columns(
            secret_scan.PATTERN_KINDS, pattern_spans, F.col("secrets")
        ),
    )


def personal_data_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's personal data, with counts and a digest of the certain spans."""
    documents = read_table(spark, data_dir, "documents")
    findings = personal_data.find_personal_data(
        documents, personal_data.fit_span_model(documents)
    )
    kinds = (fmt.kind for fmt in CERTAIN_FORMATS)
    certain = F.col("personal_data.certain")
    return findings.select(
        "doc_id",
        *_span_report_columns(
            kinds, certain, F.concat(certain, "personal_data.likely")
        ),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, training on the labels of four of the five folds."""
    documents, labels = read_tables(spark, data_dir, "documents", "labels")
    train_labels = labels.filter(~_is_in_fold(0))
    scored = toxicity.score_toxicity(
        documents, toxicity.fit_toxicity_model(documents, train_labels)
    )
    scored = materialize(scored.select("doc_id", "lang", "toxicity"), "toxicity")
    thresholds = materialize(
        toxicity.tune_language_thresholds(scored, train_labels), "thresholds"
    )
    return toxicity.flag_toxic(scored, thresholds).select(
        "doc_id",
        _is_in_fold(0).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= toxicity.DEFAULT_THRESHOLD)
        .cast("int")
        .alias("predicted"),
        "threshold",
        "flagged",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's text statistics, quality score and keep/drop decision."""
    documents, labels = read_tables(spark, data_dir, "documents", "labels")
    scored = quality.score_quality(
        documents, quality.fit_quality_model(documents, labels)
    )
    return scored.select(
        "doc_id", *quality.REPORTED_COUNTS, "base_failed", "kept", "quality_score"
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licenses detected in each document and the word offsets of key phrases."""

    def format_labels(matches: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(matches["label"])), ",")

    findings = licenses.find_licenses(
        read_table(spark, data_dir, "documents"), KEY_PHRASES + NOTICES
    )
    phrases = F.filter("matches", lambda match: match["template"] < len(KEY_PHRASES))
    return findings.select(
        "doc_id",
        "n_words",
        F.size(phrases).cast("long").alias("n_base"),
        F.array_min(phrases["start"]).cast("long").alias("first_word"),
        F.array_max(phrases["start"]).cast("long").alias("last_word"),
        format_labels(phrases).alias("base_labels"),
        format_labels(F.col("matches")).alias("labels"),
        F.zeroifnull(F.array_max("matches.score")).alias("score"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document covered by a 10-gram shared with a benchmark item."""
    documents, benchmark = read_tables(spark, data_dir, "documents", "benchmark")
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return decontamination.find_contamination(documents, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into sequences of SEQUENCE_TOKENS, with a token id checksum per chunk."""
    return build_packing_plan(read_table(spark, data_dir, "documents"))


def build_packing_plan(documents: DataFrame) -> DataFrame:
    """Build the `sequence_packing` report for any DataFrame of documents."""
    tokenizer_path = resolve_tokenizer_path(PACKING_TOKENIZER)
    chunks = packing.chunk_documents(documents, tokenizer_path, SEQUENCE_TOKENS, END_ID)
    checksummed = chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return packing.assign_chunks_to_sequences(checksummed, SEQUENCE_TOKENS)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability, training on four of the five folds."""
    documents = read_table(spark, data_dir, "documents")
    vocabulary = Vocabulary.from_sentencepiece(
        resolve_tokenizer_path(SUBWORD_VOCABULARY)
    )
    model = language_model.fit_language_model(
        documents.filter(~_is_in_fold(1)), vocabulary
    )
    return language_model.score_documents(documents, model).select(
        "doc_id",
        _is_in_fold(1).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.total_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def _is_in_fold(fold: int) -> Column:
    """Test fold membership by CRC32 of the id, so any engine can reproduce the split.

    A null id belongs to no fold.
    """
    return (F.crc32(F.col("doc_id").cast("string")) % NUM_FOLDS).eqNullSafe(fold)


def _span_report_columns(
    kinds: Iterable[str], base: Column, spans: Column
) -> list[Column]:
    """Return per-kind counts and a digest of the `base` spans, plus all `spans` as a string."""

    def format_spans(span_array: Column) -> Column:
        entries = F.transform(
            span_array, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(entries, ",")

    def count_spans(kind: str) -> Column:
        return F.size(F.filter(base, lambda span: span["kind"] == kind)).cast("long")

    return [
        *(count_spans(kind).alias(f"n_{kind}") for kind in kinds),
        F.sha2(format_spans(base), 256).alias("base_sha256"),
        format_spans(spans).alias("spans"),
    ]
