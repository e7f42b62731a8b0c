"""Approximate statistics for MiFIR reports, computed from fixed-size sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regmill.functions.dates import utc_date, seconds_between
from regmill.operators.frames import drop_null_rows
from regmill.reports.basis import TRANSACTION_KEY, transaction_reports

# 2^14 registers give a standard error of 0.8%.
SKETCH_LOG_SIZE = 14
QUANTILE_ACCURACY = 1_000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

_SKETCH_COLUMNS = ("transactions", "firms", "instruments")


def build_daily_sketches(raw_df: DataFrame) -> DataFrame:
    """Compute the row count and mergeable HyperLogLog sketches for each arrival date."""
    reports = transaction_reports(
        raw_df, *TRANSACTION_KEY, "instrument_isin", "file_modification_time"
    )
    sketch_keys = (TRANSACTION_KEY, ["executing_party_lei"], ["instrument_isin"])
    sketches = []
    for name, columns in zip(_SKETCH_COLUMNS, sketch_keys):
        # Hash first to count composite keys, as well as empty strings, which sketches ignore.
        key_hash = F.when(F.concat(*columns).isNotNull(), F.xxhash64(*columns))
        sketches.append(F.hll_sketch_agg(key_hash, SKETCH_LOG_SIZE).alias(name))
    reports_by_day = reports.groupBy(utc_date("file_modification_time").alias("day"))
    return reports_by_day.agg(F.count("*").alias("row_count"), *sketches)


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct counts per day, plus a grand total row with a null `day`."""
    merged_sketches = sketches.agg(
        F.coalesce(F.sum("row_count"), F.lit(0)).alias("row_count"),
        *(F.hll_union_agg(name).alias(name) for name in _SKETCH_COLUMNS),
    )
    return sketches.unionByName(merged_sketches, allowMissingColumns=True).select(
        "day",
        "row_count",
        *(F.hll_sketch_estimate(name).alias(name) for name in _SKETCH_COLUMNS),
    )


def estimate_delay_quantiles(raw_df: DataFrame) -> DataFrame:
    """Estimate trade-to-arrival delay quantiles in seconds per submitter, with 0.1% rank error."""
    reports = transaction_reports(
        raw_df, "submitting_party_lei", "trade_dt", "file_modification_time"
    )
    delay = seconds_between("trade_dt", "file_modification_time")
    quantiles = F.percentile_approx(delay, list(QUANTILES.values()), QUANTILE_ACCURACY)
    return (
        drop_null_rows(reports, "trade_dt")
        .groupBy("submitting_party_lei")
        .agg(
            F.count("*").alias("reports"),
            *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
            F.max(delay).alias("max_delay"),
        )
    )


def find_frequent_instruments(
    raw_df: DataFrame, inverse_support: int = 100
) -> DataFrame:
    """Return exact counts for instruments that appear in at least 1 / `inverse_support` of reports.

    The first pass uses 2 * `inverse_support` counters, which guarantees no false negatives.
    The second pass computes exact counts for those candidates only.
    """
    isins = drop_null_rows(
        transaction_reports(raw_df, "instrument_isin"), "instrument_isin"
    )
    candidates = isins.freqItems(
        ["instrument_isin"], 1 / (2 * inverse_support)
    ).first()[0]
    isin = F.col("instrument_isin")
    counts = isins.groupBy(
        F.when(isin.isin(candidates), isin).alias("instrument_isin")
    ).agg(F.count("*").alias("reports"))
    summary = counts.agg(
        F.collect_list(F.struct("instrument_isin", "reports")).alias("candidates"),
        F.sum("reports").alias("total_reports"),
    )
    candidate_counts = summary.select(F.inline("candidates"), "total_reports")
    return candidate_counts.filter(
        isin.isNotNull()
        & (F.col("reports") * inverse_support >= F.col("total_reports"))
    )
