"""Reports on submitted files and their senders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from regmill.operators.frames import union_with_label
from regmill.plans import emir, mifir
from regmill.queries.inputs import (
    load_schema_catalog,
    get_current_release,
    get_next_release,
)
from regmill.reports import submissions
from regmill.reports.feedback import build_file_feedback, assess_sender_readiness
from regmill.settings import EMIR, MIFIR, RegimeSettings
from regmill.sources.tables import read_table, read_tables

_SENDER_FIELDS = {
    EMIR: (emir.ENVELOPE_FIELDS, "sender_lei"),
    MIFIR: (mifir.ENVELOPE_FIELDS, "vendor_submitting_entity_id"),
}


def file_rejection_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's row rejection rate and sender."""
    rates_by_regime = {
        settings.regime: submissions.compute_rejection_rates(
            *_read_files_and_raw_rows(spark, data_dir, settings)
        )
        for settings in _SENDER_FIELDS
    }
    return union_with_label("regime", rates_by_regime)


def submission_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's status and most frequent error as feedback for its sender."""
    catalog = load_schema_catalog(spark, data_dir)
    feedback_by_regime = {}
    for settings in _SENDER_FIELDS:
        xsd = get_current_release(catalog, settings).row_xsd
        feedback_by_regime[settings.regime] = build_file_feedback(
            *_read_files_and_raw_rows(spark, data_dir, settings), xsd
        )
    return union_with_label("regime", feedback_by_regime)


def release_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show which senders are incompatible with the next schema release and which already use it."""
    catalog = load_schema_catalog(spark, data_dir)
    readiness_by_regime = {}
    for settings in _SENDER_FIELDS:
        files, raw = _read_files_and_raw_rows(spark, data_dir, settings)
        releases = (
            get_current_release(catalog, settings),
            get_next_release(catalog, settings),
        )
        readiness_by_regime[settings.regime] = assess_sender_readiness(
            files, raw, *releases
        )
    return union_with_label("regime", readiness_by_regime)


def declared_count_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the record count that each EMIR header declares with the rows loaded."""
    return submissions.reconcile_declared_counts(
        *read_tables(spark, data_dir, "emir_bronze", "emir_headers")
    )


def sender_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank EMIR senders by rejection rate, with their record count mismatches and corrections."""
    return submissions.build_sender_scorecard(
        *read_tables(spark, data_dir, "emir_bronze", "emir_headers")
    )


def trade_with_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each trade state with the sender, message and version of its source file."""
    raw, headers = read_tables(spark, data_dir, "emir_bronze", "emir_headers")
    return submissions.join_trades_with_envelopes(raw, headers)


def submission_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the received EMIR and MiFIR files in one register."""
    return submissions.build_submission_register(
        *read_tables(spark, data_dir, "emir_headers", "mifir_headers")
    )


def batch_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find multi-file EMIR submissions with missing files."""
    return submissions.find_batch_gaps(read_table(spark, data_dir, "emir_headers"))


def current_file_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the current version of each resubmitted EMIR file."""
    raw, headers = read_tables(spark, data_dir, "emir_bronze", "emir_headers")
    return submissions.resolve_current_versions(headers, raw)


def duplicate_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect duplicate files that landed under different paths, before they are loaded twice."""
    regimes = ("emir", "mifir", "sftr")
    landing_tables = {
        regime: read_table(spark, data_dir, f"{regime}_landing") for regime in regimes
    }
    return submissions.find_duplicate_files(landing_tables)


def missing_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find business days on which a sender submitted no EMIR snapshot."""
    return submissions.find_missing_submission_days(
        read_table(spark, data_dir, "emir_headers")
    )


def correction_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each EMIR correction file to the file containing the message it references."""
    return submissions.find_corrected_files(read_table(spark, data_dir, "emir_headers"))


def correction_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each correction chain back to the original EMIR message."""
    return submissions.find_original_messages(
        read_table(spark, data_dir, "emir_headers")
    )


def _read_files_and_raw_rows(
    spark: SparkSession, data_dir: str, settings: RegimeSettings
) -> tuple[DataFrame, DataFrame]:
    """Return a regime's file paths with their `sender`, and its raw table."""
    envelope_fields, sender_column = _SENDER_FIELDS[settings]
    headers = read_table(spark, data_dir, f"{settings.regime}_headers")
    files = envelope_fields.select(
        headers, "file_path", sender_column
    ).withColumnRenamed(sender_column, "sender")
    return files, read_table(spark, data_dir, f"{settings.regime}_bronze")
