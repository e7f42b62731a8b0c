"""Reports and models on EMIR derivative trades."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from regmill.reports import entities, models, positions, snapshots
from regmill.sources.tables import read_table


def latest_trade_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the daily snapshots to the latest state per reporter and trade."""
    return positions.get_latest_states(read_table(spark, data_dir, "emir_bronze"))


def counterparty_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the current value of open trades between each reporter and counterparty."""
    return positions.compute_exposures(read_table(spark, data_dir, "emir_bronze"))


def commodity_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate open commodity derivatives by product, including each product's largest holder."""
    return positions.aggregate_commodity_positions(
        read_table(spark, data_dir, "emir_bronze")
    )


def schedule_continuity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps, overlaps and inverted periods in current schedules."""
    return positions.find_schedule_errors(read_table(spark, data_dir, "emir_bronze"))


def notional_runoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project outstanding notional over the next twelve month ends."""
    return positions.project_outstanding_notional(
        read_table(spark, data_dir, "emir_bronze")
    )


def payment_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the payments between firms recorded in each reporter's trades."""
    return positions.aggregate_payments(read_table(spark, data_dir, "emir_bronze"))


def trade_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a version history of each trade's terms from the daily snapshots."""
    return snapshots.build_term_history(read_table(spark, data_dir, "emir_bronze"))


def snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each reporter's daily snapshot with its previous one."""
    return snapshots.count_daily_changes(read_table(spark, data_dir, "emir_bronze"))


def two_sided_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile both counterparties' daily reports of a trade and list the mismatches."""
    return snapshots.reconcile_trade_sides(read_table(spark, data_dir, "emir_bronze"))


def notional_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up daily outstanding and cleared notional by product, with subtotals."""
    return snapshots.rollup_outstanding_notional(
        read_table(spark, data_dir, "emir_bronze")
    )


def stale_valuations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trades whose valuation is missing or over a week old, per reporter and day."""
    return snapshots.count_stale_valuations(read_table(spark, data_dir, "emir_bronze"))


def trade_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each trade's lineage through novations and compressions to its root trade."""
    return entities.find_root_trades(read_table(spark, data_dir, "emir_bronze"))


def counterparty_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the counterparty graph."""
    return entities.find_firm_components(read_table(spark, data_dir, "emir_bronze"))


def counterparty_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each firm's PageRank in the counterparty graph."""
    return entities.compute_firm_pagerank(read_table(spark, data_dir, "emir_bronze"))


def reconciliation_break_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on reported reconciliation flags and predict each position's break probability."""
    return models.predict_break_probabilities(
        read_table(spark, data_dir, "emir_bronze")
    )


def reporter_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster reporters into five peer groups by business mix."""
    return models.cluster_reporters(read_table(spark, data_dir, "emir_bronze"))


def valuation_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank valid reports whose valuation is an outlier relative to the trade's history or peers."""
    return models.find_valuation_outliers(read_table(spark, data_dir, "emir_bronze"))
