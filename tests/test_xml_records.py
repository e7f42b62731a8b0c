"""Tests for record parsing, validation and violation reporting on mostly invalid synthetic XML."""

import json
from datetime import UTC, date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from regmill.functions.xml import strip_namespaces
from regmill.operators.documents import DocumentSplitter
from regmill.operators.nested import parse_nested_xml
from regmill.operators.xml_records import (
    with_lenient_payload,
    with_payload,
    with_extracted_text,
    with_validation_result,
)
from regmill.operators.xsd_rules import with_violations
from regmill.storage import materialize
from tests.compare import collect_records
from tests.demo_regime import RELEASE
from tests.demo_regime import build_xsd as as_xsd
from tests.sessions import configured


def collect_rows_by_xml(spark, xml_strings, transform):
    df = transform(spark.createDataFrame([(xml,) for xml in xml_strings], "xml string"))
    return {row["xml"]: row for row in collect_records(df)}


def build_payment_xml(content, id_element="<Id>A1</Id>"):
    return f"<Pmt>{id_element}{content}</Pmt>"


def parse_typed_rows(spark, xml_strings, xsd):
    common_args = (F.col("xml"), F.col("xml"), RELEASE.row_type)
    if xsd is None:
        return collect_rows_by_xml(
            spark, xml_strings, lambda df: with_lenient_payload(df, *common_args, "Pmt")
        )
    return collect_rows_by_xml(
        spark, xml_strings, lambda df: with_payload(df, *common_args, xsd)
    )


@pytest.fixture(params=[False, True], ids=["folding", "case-sensitive"])
def either_session(spark, request):
    with configured(spark, {"spark.sql.caseSensitive": request.param}):
        yield spark
        assert spark.conf.get("spark.sql.caseSensitive") == str(request.param).lower()


EXPECTED_VIOLATIONS = {
    build_payment_xml(
        '<Amt Ccy="EUR"> 0012.500 </Amt><On>2024-02-29Z</On>', "<Id>A$1</Id>"
    ): set(),
    "<Pmt/>": {"Pmt.Id missing"},
    "<Other/>": {"Other unknown"},
    build_payment_xml("", "<Id> A1</Id>"): {"Pmt.Id pattern"},
    build_payment_xml("", "<Id>A1\n</Id>"): {"Pmt.Id pattern"},
    build_payment_xml("", "<Id>a12345</Id>"): {"Pmt.Id pattern", "Pmt.Id length"},
    build_payment_xml("<Amt>1</Amt>"): {"Pmt.Amt._Ccy missing"},
    build_payment_xml('<Amt Ccy="eur" x="">1</Amt>'): {
        "Pmt.Amt._Ccy enumeration",
        "Pmt.Amt._x unknown",
    },
    build_payment_xml('<Amt Ccy="EUR">1,5</Amt>'): {"Pmt.Amt type"},
    build_payment_xml('<Amt Ccy="EUR"/>'): {"Pmt.Amt type"},
    build_payment_xml('<Amt Ccy="EUR">0.00</Amt>'): {"Pmt.Amt range"},
    build_payment_xml(f'<Amt Ccy="EUR">-{"9" * 50}</Amt>'): {
        "Pmt.Amt range",
        "Pmt.Amt digits",
    },
    build_payment_xml('<Amt Ccy="EUR">.001</Amt>'): {"Pmt.Amt digits"},
    build_payment_xml("<On>1900-02-29</On><At>2024-06-01</At>"): {
        "Pmt.On type",
        "Pmt.At type",
    },
    build_payment_xml(f"<No>{2**31}</No>"): {"Pmt.No type"},
    build_payment_xml("<By/>"): {"Pmt.By choice"},
    build_payment_xml("<By><Name/><Self>TRUE</Self></By>"): {
        "Pmt.By choice",
        "Pmt.By.Self type",
    },
    build_payment_xml("<New><Id>?</Id></New>"): {"Pmt.New unknown"},
    build_payment_xml("<No>1</No><On>2024-01-01</On>"): {"Pmt.On order"},
    build_payment_xml("<Id>A2</Id>"): {"Pmt.Id order"},
    build_payment_xml("stray"): {"Pmt text"},
}


def test_detects_every_violation_type(spark):
    results = collect_rows_by_xml(
        spark,
        EXPECTED_VIOLATIONS,
        lambda df: with_violations(df, F.col("xml"), RELEASE.row_xsd),
    )
    for xml, expected in EXPECTED_VIOLATIONS.items():
        actual = {f"{v['path']} {v['violation']}" for v in results[xml]["violations"]}
        assert actual == expected, xml


def test_checks_facets_only_for_potentially_invalid_values(spark, monkeypatch):
    monkeypatch.setattr(
        "regmill.operators.xsd_rules._violations_sql", lambda nodes, rules: nodes
    )
    dates_xml = "<On>2024-02-29</On><On>2023-02-29</On>"
    xml = build_payment_xml(
        f'<Amt Ccy="EUR">1</Amt>{dates_xml}<By><Self>true</Self></By>'
    )
    results = collect_rows_by_xml(
        spark, [xml], lambda df: with_violations(df, F.col("xml"), RELEASE.row_xsd)
    )
    assert [node["value"] for node in results[xml]["violations"]] == [
        "A1",
        "1",
        "2023-02-29",
    ]


def test_simple_type_value_must_satisfy_all_facets(spark):
    enumerations = "".join(
        f'<s:enumeration value="{code}"/>' for code in ("A", "AB", "ABCD", "ab")
    )
    schema = as_xsd(
        f"""<s:element name="V"><s:simpleType><s:restriction base="s:string">{enumerations}
        <s:pattern value="[A-Z]{{1,4}}"/><s:minLength value="2"/><s:maxLength value="3"/>
        </s:restriction></s:simpleType></s:element>"""
    )
    cases = {
        "<V>AB</V>": [],
        "<V>A</V>": ["length"],
        "<V>ABCD</V>": ["length"],
        "<V>ab</V>": ["pattern"],
        "<V>ABC</V>": ["enumeration"],
        "<V>AB\n</V>": ["pattern", "enumeration"],
        "<V>A<X/>B</V>": ["unknown"],
        "<V x=''>AB</V>": ["unknown"],
    }
    results = collect_rows_by_xml(
        spark, cases, lambda df: with_violations(df, F.col("xml"), schema)
    )
    actual = {
        xml: [v["violation"] for v in row["violations"]] for xml, row in results.items()
    }
    assert actual == cases


def test_validation_result_matches_violations_and_never_raises(spark):
    edge_cases = {
        None: "input is null",
        "": "not well-formed",
        build_payment_xml("") * 2: "not well-formed",
        '<!DOCTYPE Pmt SYSTEM "http://example.invalid/a.dtd"><Pmt/>': "not well-formed",
        build_payment_xml("<On>2024-01-01</On>" * 3): "Pmt",
        build_payment_xml("<a>" * 5_000 + "</a>" * 5_000): "Pmt.a",
        '\ufeff<?xml version="1.0"?><p:Pmt xmlns:p="u"><p:Id>A</p:Id></p:Pmt>': "XML is valid",
    }
    xml_strings = [*EXPECTED_VIOLATIONS, *edge_cases]
    results = collect_rows_by_xml(
        spark,
        xml_strings,
        lambda df: with_validation_result(df, F.col("xml"), RELEASE.row_xsd),
    )
    for xml, expected in EXPECTED_VIOLATIONS.items():
        assert results[xml]["is_xsd_valid"] == (not expected), xml
        assert all(
            v.split()[0] in results[xml]["xsd_validation_result"] for v in expected
        )
    for xml, expected_message in edge_cases.items():
        assert results[xml]["is_xsd_valid"] == (expected_message == "XML is valid")
        assert expected_message in results[xml]["xsd_validation_result"]


def test_parses_valid_records_unless_a_value_overflows(spark):
    valid_xml = build_payment_xml(
        '<Amt Ccy="EUR">999.99</Amt><On>2024-06-01+02:00</On>'
        "<At>2024-06-01T01:00:00.123456+02:00</At><By><Name> a<!-- c -->&lt; </Name></By>"
        "<For><Pmt/></For>"
    )
    overflow_xml = build_payment_xml('<Amt Ccy="EUR">1000</Amt>')
    results = parse_typed_rows(spark, [valid_xml, overflow_xml], RELEASE.row_xsd)
    assert results[valid_xml]["payload"] == {
        "Id": "A1",
        "Amt": {"_VALUE": Decimal("999.99"), "_Ccy": "EUR"},
        "On": [date(2024, 6, 1)],
        "At": datetime(2024, 5, 31, 23, 0, 0, 123456, tzinfo=UTC),
        "No": None,
        "By": {"Name": "a<", "Self": None},
        "For": {"Pmt": ""},
    }
    assert (
        results[overflow_xml]["payload"],
        results[overflow_xml]["corrupted_record"],
    ) == (None, overflow_xml)


@pytest.mark.parametrize("xsd", [RELEASE.row_xsd, None], ids=["validated", "lenient"])
def test_parses_hour_24_as_midnight_of_next_day(spark, xsd):
    name = "2024-12-31T24:00:00Z"
    valid_xml = build_payment_xml(
        f"<At> 2024-12-31T24:00:00.00+01:00</At><By><Name>{name}</Name></By>"
    )
    invalid_records = [
        build_payment_xml(f"<At>{timestamp}</At>")
        for timestamp in ("2024-06-01T24:00:00.01", "2024-02-30T24:00:00")
    ]
    results = parse_typed_rows(spark, [valid_xml, *invalid_records], xsd)
    assert results[valid_xml]["payload"]["At"] == datetime(2024, 12, 31, 23, tzinfo=UTC)
    assert results[valid_xml]["payload"]["By"]["Name"] == name
    assert [
        results[xml]["corrupted_record"] for xml in invalid_records
    ] == invalid_records


def test_parses_records_matching_schema_without_python_udf(spark, monkeypatch):
    def stub_fit_to_schema(*args):
        return F.lit(None).cast("struct<rescued string, xml string>")

    monkeypatch.setattr(
        "regmill.operators.xml_records.fit_to_schema", stub_fit_to_schema
    )
    matching_xml = build_payment_xml(
        '<Amt Ccy="?">1.5</Amt><On>2024-01-01</On><On>2024-01-02</On><By/>', ""
    )
    results = parse_typed_rows(spark, [matching_xml, build_payment_xml("<X/>")], None)
    assert [row["payload"] is not None for row in results.values()] == [True, False]


def test_lenient_parsing_marks_only_unparseable_records_as_corrupt(spark):
    repeated_ids = "<Id>?</Id><Id>later</Id>"
    parseable_xml = build_payment_xml(
        "<Amt ccy='eur'>-1.005</Amt><X><Y>1</Y></X><By><Z>é</Z></By>", repeated_ids
    )
    invalid_records = [
        build_payment_xml(content)
        for content in (
            "<Amt>12,50</Amt>",
            "<Amt>999.995</Amt>",
            "<On>2024-06</On>",
            "<No>1.0</No>",
            "<By><Self>yes</Self></By>",
            "<unclosed>",
        )
    ]
    results = parse_typed_rows(spark, [parseable_xml, *invalid_records], None)
    assert results[parseable_xml]["payload"]["Id"] == "?"
    assert results[parseable_xml]["payload"]["Amt"] == {
        "_VALUE": Decimal("-1.01"),
        "_Ccy": None,
    }
    rescued = json.loads(results[parseable_xml]["rescued_data"])
    assert rescued == {"Id[2]": "later", "X": "<Y>1</Y>", "By.Z": "é"}
    assert [
        results[xml]["corrupted_record"] for xml in invalid_records
    ] == invalid_records


def test_strip_namespaces_preserves_text_and_attribute_values(spark):
    cdata = '<![CDATA[<p:b xmlns="u"><!-- c -->]]>'
    text = ' p:d xmlns="u">'
    prefixed_xml = (
        f"<p:a xmlns:p='u' p:k='q:v >' xmlns='w'>{cdata}<!-- <p:c> -->{text}</p:a>"
    )
    cases = {
        prefixed_xml: f"<a k='q:v >'>{cdata}{text}</a>",
        '<a xsi:schemaLocation="u v"><b>10:00</b></a>': "<a><b>10:00</b></a>",
    }
    results = collect_rows_by_xml(
        spark, cases, lambda df: df.withColumn("local", strip_namespaces(F.col("xml")))
    )
    assert {xml: row["local"] for xml, row in results.items()} == cases


def test_extracts_text_from_first_exact_path_match(spark, either_session):
    cases = {
        "<r><a/><a><b k=' K '> 007 </b><b k='L'>2</b></a></r>": ("007", "K"),
        "<r><x><a><b>no</b></a></x><a><b/><b k='L'>2</b></a></r>": ("", None),
        "<r/>": (None, None),
        "<r><a><B k='no'>wrong</B><b K='no'> B <![CDATA[<B>]]></b></a></r>": (
            "B <B>",
            None,
        ),
        "<r><A><b>wrong</b></A></r>": (None, None),
    }
    paths = {"text": "a.b", "attribute": "a.b._k"}
    results = collect_rows_by_xml(
        spark, cases, lambda df: with_extracted_text(df, F.col("xml"), paths)
    )
    assert {
        xml: (row["text"], row["attribute"]) for xml, row in results.items()
    } == cases


def test_parse_nested_xml_matches_names_case_sensitively(spark, either_session):
    df = spark.createDataFrame([(("<s><N>x</N><n>4</n></s>",),)], "h struct<s string>")
    assert parse_nested_xml(
        df, "h.s", spark.range(0).toDF("n").schema.toNullable()
    ).first().h.s == (4,)


def build_header_and_payload_tables(spark, documents, **limits):
    """Split documents and return the materialized headers and payloads by key, plus leaf rows."""
    df = spark.createDataFrame(documents.items(), "id string, content string")
    splitter = DocumentSplitter(df, "id", "R", **limits)
    headers, payloads = (
        collect_records(materialize(table_df, "split"))
        for table_df in (splitter.headers(), splitter.payloads())
    )
    return (
        {row.pop("id"): row for row in headers},
        {(row.pop("id"), row.pop("row_no")): row for row in payloads},
        splitter.leaves().collect(),
    )


def test_splitter_builds_nested_structs_and_prunes_empty_elements(spark):
    documents = {
        "a": "<F><H k='1'>h</H><E><N/></E><L><R><V>1</V><V>2</V></R><R/></L><T>end</T></F>",
        "b": "<F><L><None>x</None></L></F>",
        "root is a row": "<R><V>&lt;3&#x1F600;</V></R>",
        "broken": "<F><R/>",
        "blank": " ",
    }
    headers, payloads, _ = build_header_and_payload_tables(spark, documents)
    assert {key: row["header"] for key, row in headers.items()} == {
        "a": {"H": {"_VALUE": "h", "_k": "1"}, "L": None, "T": "end"},
        "b": {"H": None, "L": {"None": "x"}, "T": None},
        "root is a row": None,
    }
    assert {key: row["payload"] for key, row in payloads.items()} == {
        ("a", 0): {"V": ["1", "2"]},
        ("a", 1): None,
        ("root is a row", 0): {"V": ["<3\U0001f600"]},
    }


def test_splitter_preserves_values_when_names_differ_by_case_or_prefix(
    spark, either_session
):
    xml = (
        "<F xmlns:a='u' xmlns:b='v'><R><Id>1</Id><ID>2</ID><A a:k='3' b:k='4'/></R></F>"
    )
    _, payloads, leaves = build_header_and_payload_tables(spark, {"a": xml})
    assert payloads["a", 0]["payload"] == {
        "A": {"_k": ["3", "4"]},
        "ID": "2",
        "Id_2": "1",
    }
    actual = sorted((leaf.path, leaf.value) for leaf in leaves)
    assert actual == [("A._k", "3"), ("A._k", "4"), ("ID", "2"), ("Id", "1")]


def test_splitter_preserves_all_values_in_deep_and_wide_documents(spark):
    wide_xml = "".join(f"<N{i}>{i}</N{i}>" for i in range(10_001))
    deep_xml = "<D>" * 1_200 + "<V>bottom</V><R><W>row</W></R>" + "</D>" * 1_200
    documents = {"wide": f"<F><R>{wide_xml}</R></F>", "deep": f"<F>{deep_xml}</F>"}
    headers, payloads, leaves = build_header_and_payload_tables(spark, documents)
    assert len(leaves) == 10_003
    assert headers["deep"]["other_values"] == [
        {"path": "D." * 1_200 + "V", "value": "bottom"}
    ]
    assert payloads["deep", 0]["other_values"] == [{"path": "W", "value": "row"}]
    payload, other_values = payloads["wide", 0].values()
    all_values = payload | {entry["path"]: entry["value"] for entry in other_values}
    assert len(payload) > 900 and all_values == {f"N{i}": str(i) for i in range(10_001)}


@pytest.mark.parametrize(("step", "levels"), [("<a.b>", 27), ("<a.b/><a.b>", 6)])
def test_splitter_parses_structs_and_arrays_up_to_max_depth(spark, step, levels):
    too_deep_xml = step * 30 + "<X>3</X>" + "</a.b>" * 30
    nested_xml = (
        step * levels + f"<V>1</V><R><W>2</W></R>{too_deep_xml}" + "</a.b>" * levels
    )
    headers, payloads, _ = build_header_and_payload_tables(
        spark, {"a": f"<F>{nested_xml}</F>"}
    )
    assert payloads == {("a", 0): {"payload": {"W": "2"}, "other_values": None}}
    innermost, (overflow_entry,) = headers["a"].values()
    for _ in range(levels):
        (innermost,) = innermost["a_b"] if "/" in step else [innermost["a_b"]]
    assert (innermost, overflow_entry["value"]) == ({"V": "1"}, "3")
