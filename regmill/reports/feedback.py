"""Sender feedback: validation results per file and readiness for the next schema release."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regmill.operators.frames import rebalance_records
from regmill.operators.nested import has_value
from regmill.operators.ordered import greatest_per_key
from regmill.operators.xml_records import with_validation_flags
from regmill.operators.xsd_rules import with_violations
from regmill.plans.bronze import bad_rows, good_rows
from regmill.plans.table import PAYLOAD
from regmill.reports.submissions import compute_rejection_rates
from regmill.schemas.catalog import SchemaRelease
from regmill.schemas.paths import has_path, leaves


def build_file_feedback(files_df: DataFrame, raw_df: DataFrame, xsd: str) -> DataFrame:
    """Return each file's status and the error that affects the most rejected rows in it.

    The status is EMPTY, ACCEPTED, PARTIAL or REJECTED. An error is an XSD violation at a path, or
    one of two fallbacks with no path: 'malformed' for unparseable XML, and 'other' for a row that
    violates no listed rule (e.g. a value overflows its column). Ties go to the last error by name.
    """
    validated = with_violations(
        _select_rejected_xml(raw_df), F.col("corrupted_record"), xsd
    )
    distinct_violations = F.array_distinct(
        F.transform("violations", lambda violation: violation.dropFields("value"))
    )
    fallback_error = F.when(F.isnotnull("fault"), "malformed").otherwise("other")
    error_counts = (
        validated.select(
            "file_path",
            fallback_error.alias("unlisted"),
            F.inline_outer(distinct_violations),
        )
        .groupBy(
            "file_path",
            F.col("path").alias("main_fault_path"),
            F.coalesce("violation", "unlisted").alias("main_fault"),
        )
        .agg(F.count("*").alias("main_fault_rows"))
    )
    order_columns = ("main_fault_rows", "main_fault_path", "main_fault")
    rate = F.col("rejection_rate")
    status = (
        F.when(rate.isNull(), "EMPTY")
        .when(rate == 0, "ACCEPTED")
        .when(rate < 1, "PARTIAL")
        .otherwise("REJECTED")
    )
    file_statuses = (
        compute_rejection_rates(files_df, raw_df)
        .withColumn("status", status)
        .drop("rejection_rate")
    )
    return file_statuses.join(
        greatest_per_key(error_counts, ["file_path"], order_columns),
        "file_path",
        "left",
    )


def assess_sender_readiness(
    files_df: DataFrame,
    raw_df: DataFrame,
    current_release: SchemaRelease,
    next_release: SchemaRelease,
) -> DataFrame:
    """Count the rows affected by the next schema release for each `sender` in `files_df`.

    `outdated_rows` are accepted today but populate a field that the release drops, so the sender
    must change its export. `early_rows` are rejected today and will become valid.
    """
    leaf_fields = leaves(raw_df.schema[PAYLOAD].dataType)
    dropped_paths = [
        path for path, _ in leaf_fields if not has_path(next_release.row_type, path)
    ]
    accepted = good_rows(raw_df).select(
        "file_path", has_value(PAYLOAD, dropped_paths).alias("is_outdated")
    )
    xsds = {"is_valid": current_release.row_xsd, "will_be_valid": next_release.row_xsd}
    rejected = with_validation_flags(
        _select_rejected_xml(raw_df), F.col("corrupted_record"), xsds
    ).selectExpr("file_path", "will_be_valid AND NOT is_valid AS is_early")
    counts = {
        "total_rows": F.count("*"),
        "outdated_rows": F.count_if("is_outdated"),
        "early_rows": F.count_if("is_early"),
    }
    file_counts = (
        accepted.unionByName(rejected, allowMissingColumns=True)
        .groupBy("file_path")
        .agg(*(count.alias(name) for name, count in counts.items()))
    )
    files_by_sender = files_df.join(file_counts, "file_path").groupBy("sender")
    return files_by_sender.agg(*(F.sum(name).alias(name) for name in counts))


def _select_rejected_xml(raw_df: DataFrame) -> DataFrame:
    return rebalance_records(bad_rows(raw_df).select("file_path", "corrupted_record"))
