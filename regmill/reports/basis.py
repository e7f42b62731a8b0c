"""Base views over the raw tables, shared by all reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regmill.functions.dates import utc_date
from regmill.operators.frames import drop_null_rows
from regmill.operators.mapping import FieldRule, ColumnMapping
from regmill.operators.ordered import greatest_per_key
from regmill.operators.skew import lookup_join
from regmill.plans.bronze import good_rows
from regmill.plans.emir import TRADE_FIELDS
from regmill.plans.mifir import TRANSACTION_FIELDS

# A position is one reporter's side of a trade. Transaction IDs are scoped to the executing firm.
POSITION_KEY = ("reporter_lei", "trade_id")
TRANSACTION_KEY = ("executing_party_lei", "transaction_id")

# Sort columns for deduplicating a position's reports: the row that sorts highest is the latest.
RECENCY_ORDER = (
    "reporting_ts",
    "file_modification_time",
    "file_path",
    "contract_value",
)
FILE_ORDER = ("file_modification_time", "file_path")

ACTION_TYPE_COLUMN = "contract_modification_action_type"
IS_OPEN = f"{ACTION_TYPE_COLUMN} IS DISTINCT FROM 'TERM'"
IS_NEW = "action_type = 'NEW'"
IS_CANCEL = "action_type = 'CXL'"


def select_trade_reports(raw_df: DataFrame, *columns: str | FieldRule) -> DataFrame:
    """Select mapped columns, raw columns or extra field rules from the valid EMIR rows."""
    return _project(raw_df, TRADE_FIELDS, columns)


def transaction_reports(raw_df: DataFrame, *columns: str | FieldRule) -> DataFrame:
    """Select mapped columns, raw columns or extra field rules from the valid MiFIR rows."""
    return _project(raw_df, TRANSACTION_FIELDS, columns)


def select_position_reports(raw_df: DataFrame, *columns: str | FieldRule) -> DataFrame:
    """Select valid EMIR rows with a non-null position key, including the recency columns."""
    return drop_null_rows(
        select_trade_reports(raw_df, *POSITION_KEY, *RECENCY_ORDER, *columns),
        *POSITION_KEY,
    )


def latest_positions(raw_df: DataFrame, *columns: str | FieldRule) -> DataFrame:
    """Return the latest report per position. Late-arriving older reports do not replace it."""
    return greatest_per_key(
        select_position_reports(raw_df, *columns), POSITION_KEY, RECENCY_ORDER
    )


def get_open_positions(raw_df: DataFrame, *columns: str | FieldRule) -> DataFrame:
    """Return the latest report per position, excluding positions that it terminates."""
    return latest_positions(raw_df, ACTION_TYPE_COLUMN, *columns).filter(IS_OPEN)


def get_daily_positions(raw_df: DataFrame, *columns: str | FieldRule) -> DataFrame:
    """Return the latest report per position and `day`.

    Each position has at most one row per day, so windows partitioned by position stay small.
    """
    reports = drop_null_rows(select_position_reports(raw_df, *columns), "reporting_ts")
    dated_reports = reports.withColumn("day", utc_date("reporting_ts"))
    return greatest_per_key(dated_reports, [*POSITION_KEY, "day"], RECENCY_ORDER)


def get_uncancelled_reports(raw_df: DataFrame, *columns: str | FieldRule) -> DataFrame:
    """Return the NEW MiFIR reports with no matching cancellation. Null join keys never match."""
    reports = transaction_reports(raw_df, *TRANSACTION_KEY, "action_type", *columns)
    cancelled_keys = reports.filter(IS_CANCEL).select(*TRANSACTION_KEY).distinct()
    new_reports = reports.filter(IS_NEW).drop("action_type")
    return lookup_join(new_reports, cancelled_keys, TRANSACTION_KEY, "left_anti")


def count_rows_by_file(raw_df: DataFrame) -> DataFrame:
    """Count total and rejected rows per file, so that large files do not skew later joins."""
    return raw_df.groupBy("file_path").agg(
        F.count("*").alias("total_rows"),
        F.count("corrupted_record").alias("rejected_rows"),
    )


def _project(
    raw_df: DataFrame, mapping: ColumnMapping, columns: tuple[str | FieldRule, ...]
) -> DataFrame:
    extra_rules = [column for column in columns if isinstance(column, FieldRule)]
    names = (
        column.name if isinstance(column, FieldRule) else column for column in columns
    )
    return mapping.extended(*extra_rules).select(
        good_rows(raw_df), *dict.fromkeys(names)
    )
