"""Parsing, validation and error reporting for a column of XML records."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType

from regmill.functions.xml import (
    mask_case_mismatches,
    fit_to_schema,
    is_parsed,
    is_xsd_valid,
    strip_namespaces,
    parse_xml,
    get_parsed_value,
    distribute_xsd,
    normalize_hour_24,
    get_xml_syntax_error,
)
from regmill.operators.xsd_rules import explain_violations, with_violations
from regmill.schemas.preparation import derive_layout_xsd

VALID_MESSAGE = "XML is valid"
INVALID_MESSAGE_PREFIX = "Invalid XML: "


def with_document(df: DataFrame, raw_xml: Column) -> DataFrame:
    """Add `document`, the XML without namespaces, or `fault`, the syntax error if malformed."""
    return df.withColumn("fault", get_xml_syntax_error(raw_xml)).withColumn(
        "document", _normalize_document(raw_xml)
    )


def with_payload(
    df: DataFrame, raw_xml: Column, document: Column, schema: StructType, xsd: str
) -> DataFrame:
    """Parse `document` into `payload`, or store `raw_xml` in `corrupted_record` if it is corrupt.

    A record is corrupt if it is null, fails XSD validation, or has a value overflowing its type.
    """
    df = _with_parseable_document(df, document, schema)
    parsed = parse_xml(F.col("_document"), schema, distribute_xsd(df.sparkSession, xsd))
    return _with_parse_result(df, raw_xml, parsed, F.lit(None).cast("string")).drop(
        "_document"
    )


def with_lenient_payload(
    df: DataFrame, raw_xml: Column, document: Column, schema: StructType, row_tag: str
) -> DataFrame:
    """Parse like `with_payload`, but only values that do not fit their types make a record corrupt.

    Unknown and surplus elements are kept in `rescued_data`. Records that match the layout of
    `schema` are parsed directly in the JVM. Only the others fall back to Python.
    """
    layout_xsd = distribute_xsd(df.sparkSession, derive_layout_xsd(schema, row_tag))
    jvm_parsed = F.col("_regular")
    conformed_df = (
        _with_parseable_document(df, document, schema)
        .withColumn("_regular", parse_xml(F.col("_document"), schema, layout_xsd))
        .withColumn("_document", F.when(~is_parsed(jvm_parsed), F.col("_document")))
        .withColumn("_fit", fit_to_schema(F.col("_document"), schema))
    )
    parsed = F.when(is_parsed(jvm_parsed), jvm_parsed).otherwise(
        parse_xml(F.col("_fit.xml"), schema)
    )
    parsed_df = conformed_df.withColumn("_parsed", parsed)
    result_df = _with_parse_result(
        parsed_df, raw_xml, F.col("_parsed"), F.col("_fit.rescued")
    )
    return result_df.drop("_document", "_regular", "_fit", "_parsed")


def with_validation_flags(
    df: DataFrame, raw_xml: Column, xsds: Mapping[str, str]
) -> DataFrame:
    """Add `is_well_formed` and a validity flag for each XSD, named after its key in `xsds`."""
    document = F.col("document")
    flags = {
        name: is_xsd_valid(document, distribute_xsd(df.sparkSession, xsd))
        for name, xsd in xsds.items()
    }
    checked_df = with_document(df, raw_xml).withColumn(
        "is_well_formed", document.isNotNull()
    )
    return checked_df.withColumns(flags).drop("fault", "document")


def with_validation_result(df: DataFrame, raw_xml: Column, xsd: str) -> DataFrame:
    """Add `is_xsd_valid` and `xsd_validation_result`, a human-readable validation message."""
    document = F.col("document")
    violations_df = with_violations(df, raw_xml, xsd).withColumn(
        "document", _normalize_document(raw_xml)
    )
    checked_df = violations_df.withColumns(
        {
            "is_xsd_valid": is_xsd_valid(
                document, distribute_xsd(df.sparkSession, xsd)
            ),
            "violations": explain_violations("violations"),
        }
    )
    root_tag = F.regexp_extract(document, r"<(\w[^\s/>]*)", 1)
    reason = (
        F.when(raw_xml.isNull(), "input is null")
        .when(
            document.isNull(), F.concat(F.lit("the text is not well-formed: "), "fault")
        )
        .when(F.col("violations") != "", F.col("violations"))
        .otherwise(
            F.concat(
                root_tag, F.lit(" does not have the content that the schema demands")
            )
        )
    )
    message = F.when(F.col("is_xsd_valid"), VALID_MESSAGE).otherwise(
        F.concat(F.lit(INVALID_MESSAGE_PREFIX), reason)
    )
    result_df = checked_df.withColumn("xsd_validation_result", message)
    return result_df.drop("fault", "document", "violations")


def with_extracted_text(
    df: DataFrame, document: Column, paths: Mapping[str, str]
) -> DataFrame:
    """Add a column for each name in `paths` with the first trimmed text at its root-relative path.

    No schema is needed and values are not cast. Matching is case-sensitive regardless of session
    settings. A final segment such as `_Ccy` selects an attribute of the first matching element.
    """
    schema = _build_repeated_schema([path.split(".") for path in paths.values()])
    masked_xml = mask_case_mismatches(F.col("_parsed"), schema)
    parsed_df = df.withColumn("_parsed", document).withColumn(
        "_parsed", parse_xml(masked_xml, schema)
    )
    text_columns = {
        name: _first_text(F.col("_parsed"), path) for name, path in paths.items()
    }
    return parsed_df.withColumns(text_columns).drop("_parsed")


def _normalize_document(raw_xml: Column) -> Column:
    return F.when(F.isnull("fault"), strip_namespaces(raw_xml))


def _with_parseable_document(
    df: DataFrame, document: Column, schema: StructType
) -> DataFrame:
    normalized_xml = normalize_hour_24(F.col("_document"), schema)
    return df.withColumn("_document", document).withColumn("_document", normalized_xml)


def _with_parse_result(
    df: DataFrame, raw_xml: Column, parsed: Column, rescued: Column
) -> DataFrame:
    """Add the result columns in one projection to parse once and avoid recopying a wide struct."""
    return df.withColumns(
        {
            "corrupted_record": F.when(~is_parsed(parsed), raw_xml),
            "rescued_data": rescued,
            "payload": get_parsed_value(parsed),
        }
    )


def _build_repeated_schema(paths: list[list[str]]) -> StructType:
    """Build a schema in which every element along `paths` is an array and every leaf a string."""
    field_types: dict[str, DataType] = {}
    for name in dict.fromkeys(
        segments[0] if segments else "_VALUE" for segments in paths
    ):
        child_paths = [segments[1:] for segments in paths if segments[:1] == [name]]
        field_types[name] = (
            StringType()
            if name.startswith("_")
            else ArrayType(_build_repeated_schema(child_paths))
        )
    return StructType(
        [StructField(name, data_type) for name, data_type in field_types.items()]
    )


def _first_text(parsed: Column, path: str) -> Column:
    first, *rest = path.split(".")
    attribute = rest.pop() if rest and rest[-1].startswith("_") else None
    elements = parsed[first]
    for name in rest:
        elements = F.flatten(F.array_compact(elements[name]))
    element = F.get(elements, 0)
    if attribute:
        return element[attribute]
    return F.when(element.isNotNull(), F.coalesce(element["_VALUE"], F.lit("")))
