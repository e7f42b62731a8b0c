"""Jobs that incrementally build stateful tables from stored bronze tables."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regmill.plans import mifir
from regmill.sources.tables import read_table, stream_table, get_table_folder
from regmill.storage import Scratch
from regmill.streaming import state
from regmill.streaming.repairs import RecordCounts

MIN_BATCHES = 3
FIRST_UPDATE_CUTOFF = datetime(2024, 6, 10, tzinfo=UTC)


def stream_file_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive one row per source file from the stream of raw MiFIR rows."""
    register = state.FileRegister(Scratch.new(spark, "file-register"))
    register.backfill(get_table_folder(spark, data_dir, "mifir_bronze"), MIN_BATCHES)
    return register.read()


def stream_transaction_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate repeated and resubmitted MiFIR reports in the stream, preserving corrections."""
    reports = state.DistinctReports(Scratch.new(spark, "distinct-reports"))
    reports.backfill(get_table_folder(spark, data_dir, "mifir_bronze"), MIN_BATCHES)
    return reports.read().select(*reports.FIELDS)


def stream_transaction_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track whether each MiFIR transaction is live or cancelled as its rows stream in."""
    states = state.TransactionStates(Scratch.new(spark, "transaction-states"))
    states.backfill(get_table_folder(spark, data_dir, "mifir_bronze"), MIN_BATCHES)
    return states.read()


def stream_rejection_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain hourly counts of received, rejected and rescued rows for EMIR and MiFIR."""
    regimes = ("emir", "mifir")
    hourly_counts = state.HourlyRejections(
        Scratch.new(spark, "hourly-rejections"), regimes
    )
    hourly_counts.update(
        *(stream_table(spark, data_dir, f"{regime}_bronze") for regime in regimes)
    )
    return hourly_counts.read()


def stream_transaction_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join streaming MiFIR rows with their file headers, regardless of arrival order."""
    transactions = state.EnvelopedTransactions(Scratch.new(spark, "enveloped"))
    transactions.update(
        stream_table(spark, data_dir, "mifir_bronze"),
        stream_table(spark, data_dir, "mifir_headers"),
    )
    return transactions.read()


def trade_state_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a table of open EMIR positions by upserting each batch of snapshots."""
    open_trades = state.OpenTrades(Scratch.new(spark, "open-trades"))
    open_trades.backfill(get_table_folder(spark, data_dir, "emir_bronze"), MIN_BATCHES)
    return open_trades.read()


def record_count_backfill(
    spark: SparkSession,
    data_dir: str,
    first_update_until: datetime = FIRST_UPDATE_CUTOFF,
) -> DataFrame:
    """Backfill MiFIR envelope record counts from rows ingested before the cutoff, then the rest."""
    raw = read_table(spark, data_dir, "mifir_bronze")
    headers = read_table(spark, data_dir, "mifir_headers")
    is_before_cutoff = F.col("ingested_at") < first_update_until
    counts = RecordCounts(Scratch.new(spark, "record-counts"))
    counts.add_envelopes(
        mifir.ENVELOPE_FIELDS.select(headers, "file_path", "biz_msg_id"), 0
    )
    counts.add_rows(raw.filter(is_before_cutoff), 1)
    counts.add_rows(raw.filter(~is_before_cutoff), 2)
    return counts.read()
