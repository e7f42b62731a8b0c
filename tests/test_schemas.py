import json
from dataclasses import replace

import pytest
from pyspark.sql.types import StructType

from regmill.schemas.catalog import MissingSchemaError, SchemaRelease
from regmill.schemas.xsd import UnsupportedXsdError, parse_xsd
from regmill.settings import EMIR, MIFIR
from regmill.streaming.regime import RegimeIngestionJob
from tests.demo_regime import SCHEMA_FILES, RELEASE, build_xsd


@pytest.mark.parametrize("number", [1, 2])
@pytest.mark.parametrize("settings", [EMIR, MIFIR], ids=["emir", "mifir"])
def test_derived_schemas_match_stored_schemas(catalog, settings, number):
    stored = catalog.release(settings.regime, number, settings.row_tag)
    published_xsds = {
        k: v for k, v in stored.files.items() if k.endswith("_xsd") and k != "row_xsd"
    }
    derived = SchemaRelease("derived", settings.row_tag, published_xsds)
    assert derived.row_type == stored.row_type
    assert derived.header_type == stored.header_type
    assert parse_xsd(derived.row_xsd) == parse_xsd(stored.row_xsd)


def test_row_xsd_uses_outermost_matching_element():
    assert RELEASE.row_type.names == ["Id", "Amt", "On", "At", "No", "By", "For"]
    assert (
        "urn:example:demo" not in RELEASE.row_xsd
        and 'name="Doc"' not in RELEASE.row_xsd
    )


def test_header_schema_excludes_row_only_branches():
    prepared_files = RELEASE.prepared_files()
    assert StructType.fromJson(json.loads(prepared_files["header.json"])).names == [
        "Hdr"
    ]


def test_parses_extensions_unordered_groups_and_numeric_bounds():
    body = """
        <s:element name="A"><s:complexType><s:complexContent><s:extension base="Base">
          <s:sequence><s:element ref="Any" maxOccurs="3"/></s:sequence>
        </s:extension></s:complexContent></s:complexType></s:element>
        <s:element name="Any"><s:complexType><s:all>
          <s:element name="X" type="s:float"/><s:element name="Y" type="s:positiveInteger"/>
        </s:all></s:complexType></s:element>
        <s:complexType name="Base">
          <s:sequence><s:element name="N" type="s:unsignedByte"/></s:sequence>
          <s:attribute name="k" type="s:string"/>
        </s:complexType>"""
    root = parse_xsd(build_xsd(body))
    assert root.spark_type().simpleString() == (
        "struct<N:int,_k:string,Any:array<struct<X:double,Y:decimal(38,0)>>>"
    )
    declarations = dict(root.walk())
    assert declarations["A.N"].text.facets == {
        "minInclusive": "0",
        "maxInclusive": "255",
    }
    assert root.is_ordered and not declarations["A.Any"].is_ordered


def test_rejects_row_tag_that_does_not_match_schema(catalog, folder):
    with pytest.raises(ValueError, match="is for Stat, not Rpt"):
        RegimeIngestionJob(replace(EMIR, row_tag="Rpt"), catalog, folder, folder)


def test_errors_identify_missing_release_file_or_element(catalog):
    with pytest.raises(MissingSchemaError, match="release 9 of emir"):
        catalog.release("emir", 9, "Stat")
    with pytest.raises(MissingSchemaError, match="master_xsd"):
        SchemaRelease(
            "demo", "Pmt", {"payload_xsd": SCHEMA_FILES["payload_xsd"]}
        ).prepared_files()
    with pytest.raises(ValueError, match="no element Nothing"):
        SchemaRelease("demo", "Nothing", SCHEMA_FILES).prepared_files()


@pytest.mark.parametrize(
    "definition",
    [
        '<s:sequence><s:element name="A" type="T"/></s:sequence>',
        '<s:complexContent><s:restriction base="U"/></s:complexContent>',
    ],
)
def test_rejects_unsupported_xsd_constructs(definition):
    body = f'<s:element name="A" type="T"/><s:complexType name="T">{definition}</s:complexType>'
    with pytest.raises(UnsupportedXsdError):
        parse_xsd(build_xsd(body))


@pytest.mark.parametrize(
    "change",
    [
        {"row_tag": ""},
        {"row_tag": None},
        {"row_tag": "p:Stat"},
        {"regime": "../emir"},
        {"clean_source_mode": "SHRED"},
        {"retention_days": -1},
        {"landing_path": "../landing"},
        {"processed_path": "emir/landing/done"},
    ],
    ids=str,
)
def test_rejects_invalid_settings(change):
    with pytest.raises(ValueError):
        replace(EMIR, **change)
