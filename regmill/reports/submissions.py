"""Completeness and data quality reports for submitted files and their senders."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regmill.functions.dates import is_business_day, utc_date, seconds_between
from regmill.functions.file_names import FileNameParser, parse_batch_name
from regmill.operators.frames import union_with_label, drop_null_rows
from regmill.operators.graph import find_roots
from regmill.operators.ordered import with_rank
from regmill.operators.skew import lookup_join, with_group_aggregates
from regmill.plans import emir, mifir
from regmill.plans.table import REPORTING_DATE
from regmill.reports.basis import FILE_ORDER, count_rows_by_file, select_trade_reports
from regmill.storage import materialize

_BATCH_KEY = ("sender_lei", "batch_date", "batch_size")
_MESSAGE_KEY = ("sender_lei", "biz_msg_id")


def compute_rejection_rates(files_df: DataFrame, raw_df: DataFrame) -> DataFrame:
    """Add total rows, rejected rows and rejection rate per file. Empty files have a null rate."""
    counts_df = files_df.join(count_rows_by_file(raw_df), "file_path", "left")
    return counts_df.fillna(0, ["total_rows", "rejected_rows"]).withColumn(
        "rejection_rate", F.try_divide("rejected_rows", "total_rows")
    )


def reconcile_declared_counts(raw_df: DataFrame, headers_df: DataFrame) -> DataFrame:
    """Compare the record count declared in each EMIR header with the loaded row count."""
    declared_df = emir.ENVELOPE_FIELDS.select(
        headers_df, "file_path", "number_of_records"
    )
    files_df = declared_df.withColumn("has_header", F.lit(True)).join(
        count_rows_by_file(raw_df), "file_path", "full"
    )
    actual_count = F.coalesce("total_rows", F.lit(0))
    difference = F.try_subtract(actual_count, "number_of_records")
    status = (
        F.when(F.isnull("has_header"), "NO_HEADER")
        .when(F.isnull("number_of_records"), "UNDECLARED")
        .when(difference == 0, "MATCH")
        .otherwise("MISMATCH")
    )
    return files_df.select(
        "file_path",
        F.col("number_of_records").alias("declared"),
        actual_count.alias("actual"),
        difference.alias("difference"),
        status.alias("status"),
    )


def build_sender_scorecard(raw_df: DataFrame, headers_df: DataFrame) -> DataFrame:
    """Aggregate quality metrics per EMIR sender and rank by ascending rejection rate."""
    envelopes_df = emir.ENVELOPE_FIELDS.select(
        headers_df, "file_path", "sender_lei", "related_biz_msg_id", "number_of_records"
    )
    sender_metrics_df = (
        compute_rejection_rates(envelopes_df, raw_df)
        .groupBy("sender_lei")
        .agg(
            F.count("*").alias("files"),
            F.count("related_biz_msg_id").alias("corrections"),
            F.sum("total_rows").alias("total_rows"),
            F.sum("rejected_rows").alias("rejected_rows"),
            F.count_if(F.col("number_of_records") != F.col("total_rows")).alias(
                "count_mismatches"
            ),
            F.try_divide(F.sum("rejected_rows"), F.sum("total_rows")).alias(
                "rejection_rate"
            ),
        )
    )
    return with_rank(sender_metrics_df, "rejection_rate", "quality_rank")


def join_trades_with_envelopes(raw_df: DataFrame, headers_df: DataFrame) -> DataFrame:
    """Inner join valid EMIR rows to their headers, adding the sender, message and file version."""
    trades_df = select_trade_reports(
        raw_df.withColumn(REPORTING_DATE, utc_date("file_modification_time")),
        "file_path",
        "trade_id",
        "reporter_lei",
        "reporting_ts",
        REPORTING_DATE,
        "notional_first_leg_amount",
    )
    version = FileNameParser().batch_numbers()["file_version"]
    message_cols = ("biz_msg_id", "sender_lei", "recipient_lei", "header_creation_ts")
    envelopes_df = emir.ENVELOPE_FIELDS.select(
        headers_df, "file_path", "file_name", *message_cols
    )
    versioned_df = envelopes_df.select(
        "file_path", *message_cols, version.alias("file_version")
    )
    return lookup_join(trades_df, versioned_df, ["file_path"])


def build_submission_register(
    emir_headers_df: DataFrame, mifir_headers_df: DataFrame
) -> DataFrame:
    """Union EMIR and MiFIR file metadata, filling columns missing from a regime with nulls."""
    parser = FileNameParser()
    common_cols = (
        "file_path",
        REPORTING_DATE,
        "biz_msg_id",
        "header_creation_ts",
        "related_biz_msg_id",
    )
    emir_df = emir_headers_df.withColumn(
        REPORTING_DATE, emir.file_reporting_date(parser)
    )
    mifir_df = mifir_headers_df.withColumn(
        REPORTING_DATE, mifir.file_reporting_date(parser)
    )
    envelopes_by_regime = {
        "EMIR": emir.ENVELOPE_FIELDS.select(
            emir_df, *common_cols, "sender_lei", "number_of_records"
        ),
        "MIFIR": mifir.ENVELOPE_FIELDS.select(
            mifir_df, *common_cols, "vendor_submitting_entity_id", "possible_duplicate"
        ),
    }
    return union_with_label("regulation", envelopes_by_regime)


def find_batch_gaps(headers_df: DataFrame) -> DataFrame:
    """Return the completeness and missing file indexes of each EMIR batch."""
    # Batch indexes have three digits, which bounds the size of the collected set.
    valid_index = F.when(
        F.col("batch_index").between(1, F.col("batch_size")), F.col("batch_index")
    )
    batches_df = (
        drop_null_rows(_get_batch_files(headers_df), *_BATCH_KEY)
        .groupBy(*_BATCH_KEY)
        .agg(
            F.count("*").alias("files"),
            F.collect_set(valid_index).alias("indexes"),
            F.max("file_modification_time").alias("last_arrival"),
        )
    )
    expected_indexes = F.array_remove(F.sequence(F.lit(0), "batch_size"), 0)
    return batches_df.select(
        *_BATCH_KEY,
        "files",
        F.size("indexes").alias("received"),
        F.array_except(expected_indexes, "indexes").alias("missing_indexes"),
        (F.size("indexes") == F.col("batch_size")).alias("is_complete"),
        "last_arrival",
    )


def resolve_current_versions(headers_df: DataFrame, raw_df: DataFrame) -> DataFrame:
    """Map each EMIR file to its latest version and count the valid rows in superseded files."""
    is_versioned = F.isnotnull("sender_lei") & F.isnotnull("file_version")
    # Treat a file without a sender or a complete batch name as a separate submission.
    submission_key = F.struct(
        *_BATCH_KEY, "batch_index", F.when(~is_versioned, F.col("file_path"))
    )
    files_df = _get_batch_files(headers_df).select(
        *FILE_ORDER,
        submission_key.alias("submission"),
        F.when(is_versioned, F.col("file_version")).alias("file_version"),
    )
    latest_file = F.max(F.struct("file_version", *FILE_ORDER))
    resolved_df = with_group_aggregates(
        files_df, ["submission"], newest=latest_file
    ).withColumn("current_file_path", F.col("newest.file_path"))
    is_current = F.col("current_file_path") == F.col("file_path")
    valid_row_count = F.col("total_rows") - F.col("rejected_rows")
    return compute_rejection_rates(resolved_df, raw_df).select(
        "file_path",
        "file_version",
        "current_file_path",
        is_current.alias("is_current"),
        F.when(is_current, 0).otherwise(valid_row_count).alias("superseded_rows"),
    )


def find_duplicate_files(landing_dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Find files that duplicate the content of an earlier file in the same regime.

    Contents are read once and compared by length and SHA-256 digest; no content is shuffled.
    """
    files_df = union_with_label("regime", landing_dfs).filter(F.col("content") != "")
    digests_df = files_df.select(
        "regime",
        *FILE_ORDER,
        F.octet_length("content").cast("long").alias("size_bytes"),
        F.unhex(F.sha2("content", 256)).alias("digest"),
    )
    digests_df = materialize(digests_df, "digests")
    dedup_key = ("regime", "size_bytes", "digest")
    first_file = F.min(F.struct(*FILE_ORDER))
    grouped_df = with_group_aggregates(
        digests_df, dedup_key, first=first_file, copies=F.count("*")
    )
    return grouped_df.filter("file_path != first.file_path").selectExpr(
        "regime",
        "file_path",
        "first.file_path AS original_file_path",
        "copies",
        "size_bytes",
    )


def find_missing_submission_days(headers_df: DataFrame) -> DataFrame:
    """Find business days on which an EMIR sender submitted no file.

    Each sender is checked from its first submission date to the latest date across all senders.
    """
    envelopes_df = emir.ENVELOPE_FIELDS.select(
        headers_df, "sender_lei", "header_creation_ts"
    )
    dates_df = drop_null_rows(envelopes_df, *envelopes_df.columns).select(
        "sender_lei", utc_date("header_creation_ts").alias("last_covered_date")
    )
    file_date = F.col("last_covered_date")
    end_exclusive = dates_df.select(F.date_add(F.max(file_date), 1)).scalar()
    next_date = F.lead(file_date).over(
        Window.partitionBy("sender_lei").orderBy(file_date)
    )
    gaps_df = dates_df.distinct().withColumn(
        "until", F.date_sub(F.coalesce(next_date, end_exclusive), 1)
    )
    day_number = F.explode(
        F.sequence(F.unix_date(file_date), F.unix_date("until"))
    ).alias("day_number")
    missing_date = F.date_from_unix_date("day_number")
    return (
        gaps_df.select("*", day_number)
        .filter((missing_date > file_date) & is_business_day(missing_date))
        .select("sender_lei", missing_date.alias("missing_date"), file_date)
    )


def find_corrected_files(headers_df: DataFrame) -> DataFrame:
    """Match each EMIR correction to the earliest other file with the referenced message ID."""
    files_df = emir.ENVELOPE_FIELDS.select(
        headers_df, *FILE_ORDER, *_MESSAGE_KEY, "related_biz_msg_id"
    )
    keyed_df = drop_null_rows(files_df, *_MESSAGE_KEY)
    # Keep the first two files because a file may reference its own message. Spark applies the
    # rank limit before the shuffle, so heavily duplicated messages do not cause skew.
    row_num = F.row_number().over(
        Window.partitionBy(*_MESSAGE_KEY).orderBy(*FILE_ORDER)
    )
    first_two = (
        keyed_df.withColumn("place", row_num)
        .filter("place <= 2")
        .groupBy(*_MESSAGE_KEY)
    )
    messages_df = (
        first_two.agg(
            F.sort_array(F.collect_list(F.struct(*FILE_ORDER))).alias("earliest")
        )
        .join(
            keyed_df.groupBy(*_MESSAGE_KEY).agg(F.count("*").alias("copies")),
            list(_MESSAGE_KEY),
        )
        .withColumnRenamed("biz_msg_id", "related_biz_msg_id")
    )
    corrections_df = drop_null_rows(files_df, "related_biz_msg_id")
    is_self_reference = (
        F.col("biz_msg_id").eqNullSafe(F.col("related_biz_msg_id")).cast("int")
    )
    original = F.get(
        F.filter("earliest", lambda file: file.file_path != F.col("file_path")), 0
    )
    lag_seconds = seconds_between(
        original.file_modification_time, "file_modification_time"
    )
    return lookup_join(
        corrections_df, messages_df, ["sender_lei", "related_biz_msg_id"], "left"
    ).select(
        "file_path",
        *_MESSAGE_KEY,
        "related_biz_msg_id",
        F.coalesce(F.col("copies") - is_self_reference, F.lit(0)).alias("candidates"),
        original.file_path.alias("original_file_path"),
        lag_seconds.alias("lag_seconds"),
    )


def find_original_messages(headers_df: DataFrame) -> DataFrame:
    """Resolve each EMIR message to the root of its correction chain."""
    envelopes_df = emir.ENVELOPE_FIELDS.select(
        headers_df, *_MESSAGE_KEY, "related_biz_msg_id"
    )
    files_df = drop_null_rows(envelopes_df, *_MESSAGE_KEY)
    # Unlinked messages use their own ID as the join key to avoid skew on nulls.
    related_id = F.coalesce("related_biz_msg_id", "biz_msg_id").alias("related")
    edges_df = files_df.groupBy(*_MESSAGE_KEY, related_id).agg(
        F.count("*").alias("files")
    )
    known_ids_df = files_df.select(
        "sender_lei", F.col("biz_msg_id").alias("related")
    ).distinct()
    joined_df = lookup_join(
        edges_df,
        known_ids_df.withColumn("known", F.lit(True)),
        known_ids_df.columns,
        "left",
    )
    has_parent = F.col("known") & (F.col("related") != F.col("biz_msg_id"))
    messages_df = joined_df.groupBy(*_MESSAGE_KEY).agg(
        F.sum("files").alias("files"),
        F.min(F.when(has_parent, F.col("related"))).alias("parent_id"),
    )
    parent_key = F.struct("sender_lei", F.col("parent_id").alias("biz_msg_id"))
    nodes_df = messages_df.select(
        F.struct(*_MESSAGE_KEY).alias("node"),
        F.when(F.isnotnull("parent_id"), parent_key).alias("parent"),
        "files",
    )
    return find_roots(nodes_df).select(
        "node.*",
        "files",
        F.col("root.biz_msg_id").alias("root_biz_msg_id"),
        F.col("depth").cast("int"),
        F.isnull("root").alias("in_loop"),
    )


def _get_batch_files(headers_df: DataFrame) -> DataFrame:
    files_df = emir.ENVELOPE_FIELDS.select(
        headers_df, *FILE_ORDER, "file_name", "sender_lei"
    )
    return files_df.withColumns(parse_batch_name(F.col("file_name"))).drop("file_name")
