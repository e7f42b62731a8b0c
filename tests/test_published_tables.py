"""Tests for the full stored tables and exports, including columns the queries do not expose."""

import xml.etree.ElementTree as ET
from dataclasses import replace
from datetime import UTC, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from regmill.plans import bronze, emir, mifir
from regmill.queries.inputs import get_current_release, load_field_map, get_next_release
from regmill.settings import EMIR, MIFIR
from regmill.sinks.xml_export import write_xml
from regmill.sources.landing import FileArea
from regmill.sources.tables import read_table
from regmill.storage import materialize
from tests.compare import assert_same_rows, collect_records
from tests.plain_xml import raw_rows, table_rows, parse_xsd_value
from tests.scramble import get

XSD_TYPES = {"timestamp": "dateTime", "integer": "int"}


def parse_reference_value(element, data_type):
    """Parse an XML element as the given Spark type, independently of the library under test."""
    if data_type.typeName() != "struct":
        text = (element.text or "").strip()
        return parse_xsd_value(
            text, XSD_TYPES.get(data_type.typeName(), data_type.typeName())
        )
    record = {}
    for field in data_type:
        matches = [element] if field.name == "_VALUE" else element.findall(field.name)
        if field.dataType.typeName() == "array":
            element_type = field.dataType.elementType
            record[field.name] = [
                parse_reference_value(child, element_type) for child in matches
            ] or None
        elif matches:
            record[field.name] = parse_reference_value(matches[0], field.dataType)
        else:
            record[field.name] = element.get(field.name[1:])
    return record


@pytest.mark.parametrize("settings", [EMIR, MIFIR], ids=["emir", "mifir"])
def test_all_leaf_fields_round_trip_through_xml_export(
    spark, data_dir, catalog, folder, settings
):
    release = get_current_release(catalog, settings)

    def load_payloads(area, files_df):
        schemas = (release.row_type, release.row_xsd)
        raw_df = bronze.raw(files_df, area.folder.uri, settings.row_tag, *schemas)
        return bronze.good_rows(materialize(raw_df, "raw")).select("payload")

    landing = FileArea(folder, settings.landing_path)
    export = FileArea(folder, "export")
    files_df = landing.unpack(read_table(spark, data_dir, f"{settings.regime}_landing"))
    loaded_df = load_payloads(landing, materialize(files_df, "files"))
    expected = [
        {"payload": parse_reference_value(row, release.row_type)}
        for _, row in raw_rows(data_dir, settings.regime)
        if row is not None
    ]
    assert_same_rows(loaded_df, expected)

    write_xml(loaded_df, "payload", export.folder, "Rows", settings.row_tag)
    assert_same_rows(load_payloads(export, export.submissions()), expected)


def test_xml_export_writes_full_precision_and_omits_empty_fields(
    spark, folder, tmp_path
):
    schema = (
        "day int, row struct<Rate decimal(11,10), At timestamp, Gone string, None array<int>,"
        " List array<string>, Amt struct<_VALUE decimal(25,5), _Ccy string>>"
    )
    timestamp = datetime(2024, 6, 1, 0, 0, 0, 1, tzinfo=UTC)
    row = (Decimal("1e-10"), timestamp, None, [], [None, "<é>"], (Decimal(10**19), '"'))
    write_xml(
        spark.createDataFrame([(1, row)], schema),
        "row",
        folder / "out",
        "All",
        "R",
        ["day"],
    )
    (path,) = (tmp_path / "out/day=1").glob("*.xml")
    assert [
        (child.tag, child.text, child.attrib) for child in ET.parse(path).find("R")
    ] == [
        ("Rate", "0.0000000001", {}),
        ("At", "2024-06-01T00:00:00.000001Z", {}),
        ("List", "<é>", {}),
        ("Amt", f"{10**19}.00000", {"Ccy": '"'}),
    ]


@pytest.mark.parametrize(("plans", "settings"), [(emir, EMIR), (mifir, MIFIR)])
def test_submission_file_schema_is_unchanged_without_file_name_parsing(
    spark, data_dir, plans, settings
):
    headers_df = read_table(spark, data_dir, f"{settings.regime}_headers")
    field_map = load_field_map(spark, data_dir)
    no_regex_settings = replace(settings, enable_filename_regex=False)
    assert (
        plans.submission_file(headers_df, field_map, no_regex_settings).dtypes
        == plans.submission_file(headers_df, field_map, settings).dtypes
    )


@pytest.mark.parametrize(
    ("plans", "settings", "name"),
    [(emir, EMIR, "trade"), (mifir, MIFIR, "transaction")],
)
def test_rejected_rows_can_be_excluded_from_silver(
    spark, data_dir, plans, settings, name
):
    raw_df = read_table(spark, data_dir, f"{settings.regime}_bronze")
    valid_only_settings = replace(settings, publish_bad_rows=False)
    tables = plans.silver_tables(valid_only_settings, load_field_map(spark, data_dir))
    (fact_table,) = (table for table in tables if table.name == name)
    assert (
        fact_table.build(raw_df).count()
        == bronze.good_rows(raw_df).count()
        < raw_df.count()
    )


def test_trade_columns_keep_declared_types_unless_widened_by_release(
    spark, data_dir, catalog
):
    raw_df = read_table(spark, data_dir, "emir_bronze")
    field_map = load_field_map(spark, data_dir)
    rules = (
        rule
        for rule in table_rows(data_dir, "field_map")
        if rule["target_table"] == "trade"
    )
    current_dtypes = set(emir.trade(raw_df, field_map).dtypes)
    assert {
        (rule["target_column"], rule["spark_type"]) for rule in rules
    } <= current_dtypes

    upgraded_df = raw_df.withColumn(
        "payload", F.lit(None).cast(get_next_release(catalog, EMIR).row_type)
    )
    changed_dtypes = set(emir.trade(upgraded_df, field_map).dtypes) ^ current_dtypes
    assert changed_dtypes == {("credit_series", "int"), ("credit_series", "bigint")}


def test_signature_parsing_preserves_other_header_fields(spark, scrambled_dir):
    def drop_signature(rows):
        for row in rows:
            (get(row, "hdr_pyld_metadata.BizAppHeader.AppHdr") or {}).pop("Sgntr", None)
        return rows

    headers_df = read_table(spark, scrambled_dir, "mifir_headers")
    parsed_df = mifir.with_parsed_signature(headers_df).select(*headers_df.columns)
    assert_same_rows(
        drop_signature(collect_records(parsed_df)),
        drop_signature(collect_records(headers_df)),
    )
