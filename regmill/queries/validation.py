"""Reports and repair jobs for schema validation and data quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regmill.operators import nested
from regmill.operators.documents import DocumentSplitter
from regmill.operators.frames import rebalance_records, union_with_label
from regmill.operators.xml_records import with_validation_flags
from regmill.plans import emir, mifir
from regmill.plans.bronze import bad_rows, good_rows
from regmill.plans.table import PAYLOAD
from regmill.queries.inputs import (
    load_schema_catalog,
    get_current_release,
    load_field_map,
    get_next_release,
)
from regmill.reports import quality
from regmill.settings import EMIR, MIFIR, RegimeSettings
from regmill.sources.tables import read_table, stream_table
from regmill.sources.xml_headers import HEADER
from regmill.storage import Scratch, materialize
from regmill.streaming.repairs import QuarantineReplay


def xsd_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count XSD violations in rejected rows so that senders can fix their exports."""
    catalog = load_schema_catalog(spark, data_dir)
    violation_counts = {
        settings.regime: quality.count_violations(
            raw, get_current_release(catalog, settings).row_xsd
        )
        for settings, raw in _read_raw_tables(spark, data_dir).items()
    }
    return union_with_label("regime", violation_counts)


def xml_column_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the XML of each rejected MiFIR row against the current and next row XSDs."""
    catalog = load_schema_catalog(spark, data_dir)
    xsds = {
        "valid_release_1": get_current_release(catalog, MIFIR).row_xsd,
        "valid_release_2": get_next_release(catalog, MIFIR).row_xsd,
    }
    rejected = bad_rows(read_table(spark, data_dir, "mifir_bronze"))
    corrupted_record = F.col("corrupted_record")
    return with_validation_flags(
        rebalance_records(rejected.select("file_path", corrupted_record)),
        corrupted_record,
        xsds,
    )


def quarantine_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay rejected EMIR rows with the next schema release and recover those now valid."""
    replay = QuarantineReplay(
        Scratch.new(spark, "replay"),
        stream_table(spark, data_dir, "emir_bronze"),
        get_next_release(load_schema_catalog(spark, data_dir), EMIR).row_xsd,
    )
    replay.update()
    return emir.TRADE_FIELDS.select(
        replay.read().withColumn("recovered", F.col("outcome") == "recovered"),
        "file_path",
        "recovered",
        "corrupted_record",
        "trade_id",
        "reporter_lei",
        "reporting_ts",
        "contract_type",
        "notional_first_leg_amount",
        "execution_agent_lei",
    )


def quarantine_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track whether EMIR trades whose reports were rejected have since been accepted."""
    return quality.track_rejection_resolutions(
        read_table(spark, data_dir, "emir_bronze")
    )


def document_split(
    spark: SparkSession, data_dir: str, row_tag: str = "Rpt"
) -> DataFrame:
    """Split SFTR documents into nested header and payload tables and return all leaf values."""
    splitter = DocumentSplitter(
        read_table(spark, data_dir, "sftr_landing"), "file_path", row_tag
    )
    scratch = Scratch.new(spark, "document-split")
    (scratch / "header").store(splitter.headers())
    (scratch / "payload").store(splitter.payloads())
    return splitter.leaves()


def field_search(spark: SparkSession, data_dir: str, name: str = "LEI") -> DataFrame:
    """Count the values of every field called `name` in the EMIR payload, by path."""
    return nested.profile_field(
        read_table(spark, data_dir, "emir_bronze"), PAYLOAD, name
    )


def signature_graft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the MiFIR headers with signatures parsed in place and return the signatures."""
    parsed_headers = mifir.with_parsed_signature(
        read_table(spark, data_dir, "mifir_headers")
    )
    app_header_path = f"{HEADER}.{mifir.APP_HEADER_PATH}"
    return materialize(parsed_headers, "signed-headers").select(
        "file_path",
        F.col("signature_status").alias("status"),
        f"{app_header_path}.Sgntr.*",
        "corrupted_record",
        F.col(f"{app_header_path}.BizMsgIdr").alias("biz_msg_id"),
        F.col(f"{app_header_path}.CreDt").alias("header_creation_ts"),
    )


def schema_conformance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare raw table schemas with the next release and count affected rows per difference."""
    catalog = load_schema_catalog(spark, data_dir)
    schema_diffs = {
        settings.regime: nested.compare_with_schema(
            raw, PAYLOAD, get_next_release(catalog, settings).row_type
        )
        for settings, raw in _read_raw_tables(spark, data_dir).items()
    }
    return union_with_label("regime", schema_diffs)


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unknown elements rescued during ingestion, with frequency and first occurrence."""
    rescued_elements = {
        settings.regime: quality.summarize_rescued_elements(raw)
        for settings, raw in _read_raw_tables(spark, data_dir).items()
    }
    return union_with_label("regime", rescued_elements)


def trade_field_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fill rate of each column in the wide trade table, per asset class."""
    trades = good_rows(read_table(spark, data_dir, "emir_bronze"))
    mapping = load_field_map(spark, data_dir).mapping(
        emir.FLAT_TABLE, trades.schema[PAYLOAD]
    )
    return nested.compute_fill_rates(trades, mapping, "asset_class")


def transaction_field_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fill rate of each column in the wide transaction table, per action type."""
    transactions = good_rows(read_table(spark, data_dir, "mifir_bronze"))
    mapping = load_field_map(spark, data_dir).mapping(
        mifir.FLAT_TABLE, transactions.schema[PAYLOAD]
    )
    return nested.compute_fill_rates(transactions, mapping, "action_type")


def lei_check_digits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find LEIs that are malformed, or match the XSD pattern but have invalid check digits."""
    return quality.find_invalid_leis(*_read_raw_tables(spark, data_dir).values())


def _read_raw_tables(
    spark: SparkSession, data_dir: str
) -> dict[RegimeSettings, DataFrame]:
    return {
        settings: read_table(spark, data_dir, f"{settings.regime}_bronze")
        for settings in (EMIR, MIFIR)
    }
