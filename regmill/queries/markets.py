"""Reports on MiFIR transactions, and on firms and securities across both regimes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from regmill.reports import entities, estimates, transactions
from regmill.sources.tables import read_table, read_tables
from regmill.storage import materialize


def uncancelled_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the reports that were never cancelled."""
    return transactions.get_active_reports(read_table(spark, data_dir, "mifir_bronze"))


def late_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each firm's rate of reports submitted after the next business day."""
    return transactions.compute_late_report_rates(
        read_table(spark, data_dir, "mifir_bronze")
    )


def transaction_sequence_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate reports with no intervening cancellation, and orphaned cancellations."""
    return transactions.find_sequence_errors(
        read_table(spark, data_dir, "mifir_bronze")
    )


def instrument_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily volume, turnover and prices per instrument and venue."""
    return transactions.compute_daily_turnover(
        read_table(spark, data_dir, "mifir_bronze")
    )


def venue_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile firms' reports of the same venue trade and flag mismatches."""
    return transactions.reconcile_venue_trades(
        read_table(spark, data_dir, "mifir_bronze")
    )


def same_party_both_sides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag transactions where the same account owner is both buyer and seller."""
    return transactions.find_self_dealing(read_table(spark, data_dir, "mifir_bronze"))


def person_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find person IDs reported with conflicting names or birth dates."""
    return transactions.find_person_conflicts(
        read_table(spark, data_dir, "mifir_bronze")
    )


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag prices far from the instrument's daily median, such as decimal-point errors."""
    return transactions.find_price_outliers(read_table(spark, data_dir, "mifir_bronze"))


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize daily sketches and estimate distinct transaction, firm and instrument counts."""
    sketches = estimates.build_daily_sketches(
        read_table(spark, data_dir, "mifir_bronze")
    )
    return estimates.estimate_distinct_counts(materialize(sketches, "daily-sketches"))


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the trade-to-report delay for each submitting firm."""
    return estimates.estimate_delay_quantiles(
        read_table(spark, data_dir, "mifir_bronze")
    )


def frequent_instruments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find instruments that appear in at least 1% of reports, without counting every instrument."""
    return estimates.find_frequent_instruments(
        read_table(spark, data_dir, "mifir_bronze")
    )


def cross_regime_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each firm's activity across EMIR and MiFIR, including non-reporting firms."""
    return entities.summarize_firm_activity(
        *read_tables(spark, data_dir, "emir_bronze", "mifir_bronze")
    )


def underlying_look_through(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count EMIR and MiFIR derivatives by underlying security."""
    return entities.count_derivatives_by_underlying(
        *read_tables(spark, data_dir, "emir_bronze", "mifir_bronze")
    )
