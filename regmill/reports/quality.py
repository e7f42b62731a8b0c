"""Data quality checks that locate errors in reports and track their resolution."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regmill.functions.values import validate_lei
from regmill.operators.frames import rebalance_records, drop_null_rows
from regmill.operators.skew import lookup_join
from regmill.operators.xml_records import with_document, with_extracted_text
from regmill.operators.xsd_rules import LAYOUT_VIOLATIONS, with_violations
from regmill.plans.bronze import bad_rows
from regmill.plans.emir import TRADE_FIELDS
from regmill.reports.basis import (
    POSITION_KEY,
    select_trade_reports,
    transaction_reports,
)
from regmill.storage import materialize

EMIR_LEI_COLUMNS = ("reporter_lei", "other_cp_lei")
MIFIR_LEI_COLUMNS = (
    "executing_party_lei",
    "submitting_party_lei",
    "buyer_lei",
    "seller_lei",
)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def count_violations(raw_df: DataFrame, xsd: str) -> DataFrame:
    """Count XSD violations in well-formed rejected rows, by path and rule.

    Order and repetition violations are excluded: one misplaced element would flag its siblings too.
    """
    documents = with_violations(
        _select_rejected_xml(raw_df), F.col("corrupted_record"), xsd
    )
    violation_keys = F.transform(
        "violations", lambda violation: violation.dropFields("value")
    )
    violations = documents.select(F.sort_array(violation_keys).alias("found")).select(
        "found", F.posexplode_outer("found").alias("place", "one")
    )
    is_first_in_record = ~F.get("found", F.col("place") - 1).eqNullSafe(F.col("one"))
    return (
        violations.filter(~F.col("one.violation").isin(*LAYOUT_VIOLATIONS))
        .groupBy("one.path", "one.violation")
        .agg(
            F.count("*").alias("occurrences"),
            F.count_if(is_first_in_record).alias("records"),
        )
    )


def track_rejection_resolutions(raw_df: DataFrame) -> DataFrame:
    """Return each rejected EMIR position with its first acceptance time after the last rejection."""
    key_paths = {name: TRADE_FIELDS.fields[name].paths[0] for name in POSITION_KEY}
    records = _select_rejected_xml(raw_df, "file_modification_time")
    keyed_records = with_extracted_text(
        with_document(records, F.col("corrupted_record")), F.col("document"), key_paths
    )
    rejected = keyed_records.groupBy(
        *(F.upper(name).alias(name) for name in POSITION_KEY)
    ).agg(
        F.count("*").alias("rejections"),
        F.min("file_modification_time").alias("first_rejected_at"),
        F.max("file_modification_time").alias("last_rejected_at"),
    )
    rejected = materialize(rejected, "rejected").filter(
        "reporter_lei != '' AND trade_id != ''"
    )
    accepted = drop_null_rows(
        select_trade_reports(raw_df, *POSITION_KEY, "file_modification_time"),
        *POSITION_KEY,
    )
    resolved = (
        lookup_join(accepted, rejected, POSITION_KEY)
        .filter("file_modification_time > last_rejected_at")
        .groupBy(*POSITION_KEY)
        .agg(F.min("file_modification_time").alias("resolved_at"))
    )
    return rejected.join(resolved, list(POSITION_KEY), "left")


def summarize_rescued_elements(raw_df: DataFrame) -> DataFrame:
    """Summarize unknown elements in `rescued_data`. Anything but a JSON object gets a null path."""
    rescued_data = F.col("rescued_data")
    parsed_map = F.when(
        rescued_data.rlike(r"\}\s*\z"),
        F.from_json(rescued_data, "map<string,string>", _STRICT_JSON_OPTIONS),
    )
    parsed_rows = drop_null_rows(raw_df, "rescued_data").withColumn(
        "members", parsed_map
    )

    def is_last_key_occurrence(entry: Column, index: Column) -> Column:
        later_keys = F.slice(F.map_keys("members"), index + 2, F.size("members"))
        return ~F.array_contains(later_keys, entry.key)

    entries = F.filter(F.map_entries("members"), is_last_key_occurrence)
    null_placeholder = F.array(F.lit(None).cast("struct<key string, value string>"))
    return (
        parsed_rows.select(
            "*", F.explode(F.coalesce(entries, null_placeholder)).alias("entry")
        )
        .groupBy(F.col("entry.key").alias("path"))
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("file_path").alias("files"),
            F.min("file_modification_time").alias("first_seen"),
            F.max("file_modification_time").alias("last_seen"),
            F.count_distinct("entry.value").alias("distinct_values"),
        )
    )


def find_invalid_leis(emir_raw_df: DataFrame, mifir_raw_df: DataFrame) -> DataFrame:
    """Find LEIs with an invalid format or check digits. LEIs are deduplicated before validation."""
    references = _unpivot_leis(
        select_trade_reports(emir_raw_df, *EMIR_LEI_COLUMNS)
    ).unionByName(_unpivot_leis(transaction_reports(mifir_raw_df, *MIFIR_LEI_COLUMNS)))
    lei_counts = references.groupBy("source_column", "lei").agg(
        F.count("*").alias("row_count")
    )
    errors = F.explode(F.array_compact(F.array(validate_lei(F.col("lei"))))).alias(
        "problem"
    )
    return lei_counts.select("source_column", "lei", errors, "row_count")


def _unpivot_leis(leis: DataFrame) -> DataFrame:
    return drop_null_rows(leis.unpivot([], leis.columns, "source_column", "lei"), "lei")


def _select_rejected_xml(raw_df: DataFrame, *extra_columns: str) -> DataFrame:
    return rebalance_records(
        bad_rows(raw_df).select("corrupted_record", *extra_columns)
    )
