"""Jobs that publish quarantine, silver and export tables from existing bronze tables."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from regmill.functions.dates import utc_date
from regmill.functions.xml import read_xml
from regmill.operators.frames import union_with_label, drop_null_rows
from regmill.plans import emir, mifir
from regmill.plans.bronze import ARRIVAL_DATE, good_rows, quarantine_table
from regmill.plans.table import (
    PAYLOAD,
    PROCESSED_AT,
    REPORTING_DATE,
    TablePlan,
    with_processed_at,
)
from regmill.queries.inputs import (
    load_schema_catalog,
    get_current_release,
    load_field_map,
)
from regmill.schemas.paths import prune_schema
from regmill.session import run_concurrently
from regmill.settings import EMIR, MIFIR, RegimeSettings
from regmill.sinks.batch_tables import PartitionedTable
from regmill.sinks.xml_export import write_xml
from regmill.sources.landing import FileArea
from regmill.sources.tables import (
    read_table,
    replay_as_stream,
    stream_table,
    get_table_folder,
)
from regmill.sources.xml_rows import scan_rows
from regmill.storage import Scratch, materialize
from regmill.streaming.tables import StreamingTables

# Maps each bronze table to its input table name in the data directory.
_INPUT_TABLE_NAMES = {
    EMIR.raw_table: "emir_bronze",
    EMIR.header_table: "emir_headers",
    MIFIR.raw_table: "mifir_bronze",
    MIFIR.header_table: "mifir_headers",
}


def emir_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine rejected EMIR rows, each with a human-readable rejection reason."""
    return _quarantine(spark, data_dir, EMIR)


def mifir_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine rejected MiFIR rows, each with a human-readable rejection reason."""
    return _quarantine(spark, data_dir, MIFIR)


def emir_trade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the wide EMIR trade table: one flattened row per raw row."""
    plans = emir.silver_tables(EMIR, load_field_map(spark, data_dir))
    return _publish(spark, data_dir, plans, "trade")


def emir_trade_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the periods of all six EMIR schedule types as one table."""
    return _publish(spark, data_dir, emir.child_tables(EMIR), "trade_schedule")


def emir_trade_beneficiary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one row per beneficiary of each EMIR trade state."""
    return _publish(spark, data_dir, emir.child_tables(EMIR), "trade_beneficiary")


def emir_submission_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the EMIR envelope table: sender, recipient, batch and related message."""
    party_columns = [
        f"{party}_{field}"
        for party in ("sender", "recipient")
        for field in ("lei", "scheme_cd", "scheme_proprietary")
    ]
    message_columns = ("biz_msg_id", "message_def_id", "business_service")
    plans = emir.silver_tables(EMIR, load_field_map(spark, data_dir))
    return _publish(spark, data_dir, plans, "submission_file").select(
        *("file_path", "file_name", REPORTING_DATE),
        *("file_date_str", "batch_index", "batch_size", "file_version"),
        *(*message_columns, "header_char_set", "header_creation_ts", *party_columns),
        *(
            f"related_{name}"
            for name in (*message_columns, "char_set", "creation_ts", *party_columns)
        ),
        *("number_of_records", "data_set_action", "ingested_at", "regulation"),
    )


def mifir_transaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the wide MiFIR transaction table: one flattened row per raw row."""
    plans = mifir.silver_tables(MIFIR, load_field_map(spark, data_dir))
    return _publish(spark, data_dir, plans, "transaction")


def mifir_transaction_party(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the account owners and decision makers of each MiFIR transaction."""
    return _publish(spark, data_dir, mifir.child_tables(MIFIR), "transaction_party")


def mifir_submission_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the MiFIR envelope table: file name metadata, vendor wrapper and full header."""
    plans = mifir.silver_tables(MIFIR, load_field_map(spark, data_dir))
    return _publish(spark, data_dir, plans, "submission_file")


def load_without_name_parsing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish both envelope tables without file name parsing, leaving the derived columns null."""
    field_map = load_field_map(spark, data_dir)
    emir_plans = emir.silver_tables(
        replace(EMIR, enable_filename_regex=False), field_map
    )
    mifir_plans = mifir.silver_tables(
        replace(MIFIR, enable_filename_regex=False), field_map
    )
    publish = partial(_publish, spark, data_dir, name="submission_file")
    emir_files, mifir_files = run_concurrently(
        spark, publish, [emir_plans, mifir_plans]
    )
    return emir_files.unionByName(mifir_files, allowMissingColumns=True).select(
        "regulation",
        "file_path",
        "biz_msg_id",
        REPORTING_DATE,
        "file_date_str",
        "batch_index",
        "batch_size",
        "file_version",
        "client_id_from_filename",
        "filename_timestamp",
        "filename_timestamp_parsed",
        "filename_sequence",
    )


def silver_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt the EMIR row-level streams at different points, restart them, and count rows."""
    count_columns_by_table = {
        "trade": "trade_rows",
        "trade_schedule": "schedule_rows",
        "trade_beneficiary": "beneficiary_rows",
    }
    folder = Scratch.new(spark, "silver-restart")
    raw_folder = get_table_folder(spark, data_dir, "emir_bronze")
    inputs = {
        EMIR.raw_table: replay_as_stream(
            raw_folder, min_batches=3, slices=folder / "slices"
        )
    }
    plans = emir.silver_tables(EMIR, load_field_map(spark, data_dir))
    batch_limits = {"trade": 1, "trade_schedule": 2, "trade_beneficiary": 0}
    StreamingTables(folder, inputs, plans).update_partly(batch_limits)

    resumed_tables = StreamingTables(folder, inputs, plans)
    resumed_tables.update(*count_columns_by_table)
    # Updates must be idempotent: a rerun with no new input must not change the counts.
    resumed_tables.update(*count_columns_by_table)
    rows = union_with_label(
        "table",
        {
            name: resumed_tables.read(name).select(REPORTING_DATE)
            for name in count_columns_by_table
        },
    )
    return rows.groupBy(REPORTING_DATE).agg(
        *(
            F.count_if(F.col("table") == name).alias(column)
            for name, column in count_columns_by_table.items()
        )
    )


def trade_daily_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid trades to compact daily partitions, overwrite the latest, and summarize each."""
    valid_rows = good_rows(read_table(spark, data_dir, "emir_bronze"))
    field_map = load_field_map(spark, data_dir)
    table = PartitionedTable(Scratch.new(spark, "trade"), REPORTING_DATE)
    table.replace(with_processed_at(emir.trade(valid_rows, field_map)))
    if partition_dates := table.partitions():
        latest_day_start = datetime.fromisoformat(max(partition_dates)).replace(
            tzinfo=UTC
        )
        latest_day_rows = valid_rows.filter(
            F.col("file_modification_time") >= latest_day_start
        )
        table.replace(with_processed_at(emir.trade(latest_day_rows, field_map)))
    return (
        table.read()
        .groupBy(REPORTING_DATE)
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("trade_id").alias("trades"),
            F.count_distinct("file_path").alias("source_files"),
            F.min("reporting_ts").alias("first_reporting_ts"),
            F.max("reporting_ts").alias("last_reporting_ts"),
        )
    )


def xml_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export valid MiFIR rows as XML partitioned by arrival date and read the main fields back."""
    row_type = get_current_release(load_schema_catalog(spark, data_dir), MIFIR).row_type
    valid_rows = drop_null_rows(
        good_rows(read_table(spark, data_dir, "mifir_bronze")), PAYLOAD
    )
    export_rows = valid_rows.select(
        utc_date("file_modification_time").alias("arrival_date"), PAYLOAD
    )
    if export_rows.schema[PAYLOAD].dataType != row_type:
        export_rows = export_rows.to(
            StructType().add("arrival_date", "date").add(PAYLOAD, row_type)
        )
    export_area = FileArea(Scratch.new(spark, "export"), MIFIR.regime)
    write_xml(
        export_rows,
        PAYLOAD,
        export_area.folder,
        "FinInstrmRptgTxRpt",
        MIFIR.row_tag,
        ["arrival_date"],
    )

    main_fields = (
        "transaction_id",
        "executing_party_lei",
        "trade_dt",
        "price_amount",
        "price_currency",
        "instrument_full_name",
        "buyer_account_owner_count",
    )
    paths = [
        path
        for name in main_fields
        for path in mifir.TRANSACTION_FIELDS.fields[name].paths
    ]
    files = materialize(export_area.submissions(), "exported")
    round_trip_rows = scan_rows(files, export_area.folder.uri, MIFIR.row_tag).select(
        F.regexp_extract("stored_as", "arrival_date=([^/]*)", 1)
        .cast("date")
        .alias("arrival_date"),
        read_xml(F.col("xml"), prune_schema(row_type, paths)).alias(PAYLOAD),
    )
    flattened = mifir.TRANSACTION_FIELDS.select(
        round_trip_rows, "arrival_date", "action_type", *main_fields
    )
    renamed = flattened.withColumnRenamed("buyer_account_owner_count", "buyer_owners")
    return renamed.fillna({"buyer_owners": 0})


def _quarantine(
    spark: SparkSession, data_dir: str, settings: RegimeSettings
) -> DataFrame:
    plan = quarantine_table(
        settings, get_current_release(load_schema_catalog(spark, data_dir), settings)
    )
    return _publish(spark, data_dir, [plan], plan.name).drop(ARRIVAL_DATE)


def _publish(
    spark: SparkSession, data_dir: str, plans: Sequence[TablePlan], name: str
) -> DataFrame:
    """Stream one table into a scratch folder and return it without the processing timestamp."""
    plan = next(plan for plan in plans if plan.name == name)
    source = stream_table(spark, data_dir, _INPUT_TABLE_NAMES[plan.source])
    tables = StreamingTables(Scratch.new(spark, name), {plan.source: source}, [plan])
    tables.update()
    return tables.read(name).drop(PROCESSED_AT)
