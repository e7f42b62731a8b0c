"""Tests for the splittable XML scan and header reader on synthetic, often malformed documents."""

import io
import re
import xml.etree.ElementTree as ET
from datetime import UTC, datetime
from itertools import accumulate
from random import Random
from unittest.mock import ANY

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from regmill.functions.xml import NEEDS_NORMALIZATION_PATTERN, strip_namespaces
from regmill.sources import row_boundaries
from regmill.sources.files import FileTree
from regmill.sources.landing import FileArea
from regmill.sources.row_boundaries import RowScanner
from regmill.sources.unread_text import extract_closed_rows
from regmill.sources.xml_headers import HEADER, with_headers
from regmill.sources.xml_rows import scan_rows
from tests.compare import collect_records
from tests.demo_regime import (
    RELEASE,
    build_payments_submission,
    build_submission,
    write_files,
)
from tests.plain_xml import parse, read_submission

# Fragments that a byte-range scan could mistake for rows, or could miss.
XML_FRAGMENTS = [
    "<Tx>é</Tx>",
    "<Tx/>",
    "<Tx a='>' b=\"/>\" />",
    "<p:Tx\r\n>1</p:Tx >",
    "<Tx><Tx>a</Tx><Tx>b</Tx><Tx>c</Tx></Tx>",
    "<Tx><![CDATA[</Tx><Tx>x</Tx><Tx><!--]]></Tx>",
    "<Tx><TxId>Tx /Tx></TxId><MyTx/></Tx>",
    "<!-- <Tx>a</Tx><Tx>b</Tx><Tx>c</Tx><![CDATA[ -->",
    "<?note </Tx><Tx> ?>",
    "<Other><Tx>d</Tx><Tx>e</Tx><Tx>f</Tx></Other>",
    "</Rows><Rows>",
    "\n  ",
]
MALFORMED_FRAGMENTS = ["<Tx>", "</Tx>", "&", "<!--", "<Tx>\x01</Tx>", "</Rows></File>"]


def document(fragments):
    return f"\ufeff<?xml version='1.0'?><File xmlns:p='urn:p'><Rows>{''.join(fragments)}</Rows></File>"


def serialize_element(element):
    element.tail = None
    return ET.tostring(element)


def get_expected_rows(text):
    submission = read_submission(text, "Tx")
    return [serialize_element(row) for row in submission.rows], submission.is_broken


def normalize_row_xml(row_xml):
    return serialize_element(parse(f"<Wrap xmlns:p='urn:p'>{row_xml}</Wrap>")[0])


@pytest.fixture
def landing(folder, tmp_path):
    def stage_files(files):
        write_files(tmp_path / "in", files)
        return FileArea(folder, "in").listing(), (folder / "in").uri

    return stage_files


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.sampled_from(XML_FRAGMENTS * 6 + MALFORMED_FRAGMENTS), max_size=12),
    st.integers(64, 200),
)
def test_scanned_rows_are_independent_of_block_size(fragments, block_bytes):
    text = document(fragments)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(row_boundaries, "BLOCK_BYTES", block_bytes)
        scanner = RowScanner(pa.BufferReader(text.encode()), "Tx")
        rows = [normalize_row_xml(scanner.text(*span)) for span in scanner.spans()]
    assert (rows, scanner.fault is not None) == get_expected_rows(text)


@pytest.mark.parametrize("split_bytes", [23, 64, 301])
def test_scanned_rows_are_independent_of_split_size(landing, split_bytes):
    rng = Random(1)
    files = {"roots.xml": "<Tx>1</Tx>" * 40, "blank.xml": " \n" * 200}
    for i in range(60):
        text = document(rng.choices(XML_FRAGMENTS * 30 + MALFORMED_FRAGMENTS, k=40))
        files[f"{i}.xml"] = text if i % 4 else text[: rng.randrange(len(text))]
    listing_df, root = landing(files)

    def collect_scanned_rows(split_size):
        df = scan_rows(listing_df, root, "Tx", split_size)
        return sorted(df.select("stored_as", "row_no", "fault", "xml").collect())

    rows = collect_scanned_rows(split_bytes)
    assert rows == collect_scanned_rows(1 << 20)
    for name, text in files.items():
        file_rows = [row for row in rows if row.stored_as == name]
        assert [row.row_no for row in file_rows] == list(range(len(file_rows)))
        complete_rows = [
            normalize_row_xml(row.xml) for row in file_rows if not row.fault
        ]
        assert (
            complete_rows,
            len(file_rows) - len(complete_rows),
        ) == get_expected_rows(text)


def test_large_file_is_partitioned_evenly_across_tasks(spark, landing):
    num_tasks = spark.sparkContext.defaultParallelism
    rows = ["<Tx><New><Tx>1</Tx></New></Tx>"] * 1_000 * num_tasks
    scanned_df = scan_rows(
        *landing({"bulk.xml": document(rows)}), "Tx", split_bytes=3_000
    )
    partition_sizes = [
        row["count"]
        for row in scanned_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == len(rows)
    assert len(partition_sizes) == num_tasks and max(partition_sizes) < 1_200


def test_large_file_scan_has_minimal_read_amplification(spark, landing, monkeypatch):
    bytes_read = spark.sparkContext.accumulator(0)

    class ByteCountingFile(io.FileIO):
        def read(self, size):
            bytes_read.add(len(data := super().read(size)))
            return data

    class ByteCountingFileTree(FileTree):
        def open(self, name):
            is_xml = name.endswith(".xml")
            return (
                pa.PythonFile(ByteCountingFile(self.path(name)))
                if is_xml
                else super().open(name)
            )

    monkeypatch.setattr("regmill.sources.xml_rows.FileTree", ByteCountingFileTree)
    text = document([f"<Tx><New><Tx>{'x' * 1_000}</Tx></New></Tx>"] * 30_000)
    assert scan_rows(*landing({"bulk.xml": text}), "Tx").count() == 30_000
    assert len(text) <= bytes_read.value <= 1.03 * len(text)


@pytest.mark.parametrize("split_bytes", [40, 10_000])
def test_scan_flags_rows_needing_normalization(landing, split_bytes):
    cases = {
        "<Tx>10:00 or: é? </Tx>": "<Tx>10:00 or: é? </Tx>",
        "<p:Tx><p:A p:k='p:v'>a/p:b</p:A><p:B/><p:q:C/></p:Tx>": (
            "<Tx><A k='p:v'>a/p:b</A><B/><q:C/></Tx>"
        ),
        "<Tx><A\nxmlns='u'/></Tx>": "<Tx><A/></Tx>",
        "<Tx>a<!--<p:A>-->b</Tx>": "<Tx>ab</Tx>",
        "<Tx><?note?><é:A><![CDATA[<p:A>]]></é:A></Tx>": "<Tx><A><![CDATA[<p:A>]]></A></Tx>",
    }
    scan_args = landing({"a.xml": document(cases)})
    scanned_df = scan_rows(
        *scan_args, "Tx", split_bytes, searches={"found": NEEDS_NORMALIZATION_PATTERN}
    )
    normalized_df = scanned_df.select(
        "xml", "found", strip_namespaces(F.col("xml"), F.col("found"))
    )
    expected = [
        (text, text != normalized, normalized) for text, normalized in cases.items()
    ]
    assert sorted(normalized_df.collect()) == sorted(expected)


def test_scan_raises_on_unreadable_file(landing):
    listing_df, root = landing({"a.xml": document(XML_FRAGMENTS)})
    with pytest.raises(PythonException, match="gone.xml"):
        scan_rows(
            listing_df.withColumn("stored_as", F.lit("gone.xml")), root, "Tx"
        ).collect()


def test_scan_reports_parse_error_reason_and_offset(landing):
    files = {
        "cut after a row": "<File><Tx/>",
        "two roots": "<Tx/><Tx/>",
        "ampersand": "<File><Tx>é</Tx><Tx>& </Tx></File>",
        "wide": "<File/>".encode("utf-16"),
        "dtd": '<!DOCTYPE File [<!ENTITY e "boom">]><File><Tx>&e;</Tx></File>',
        "empty": "",
    }
    error_rows = scan_rows(*landing(files), "Tx").filter("fault IS NOT NULL").collect()
    assert {row.stored_as: tuple(row.fault) for row in error_rows} == {
        "cut after a row": ("no element found", 11, 11),
        "two roots": ("junk after document element", 5, 5),
        "ampersand": ("not well-formed (invalid token)", 22, 17),
        "wide": ("the file is not in UTF-8", 0, 0),
        "dtd": ("document type definitions are not accepted", ANY, 0),
    }


def test_extracts_closed_rows_from_malformed_xml_regardless_of_chunk_size(spark):
    rows = [*XML_FRAGMENTS[:7], "<Tx>& <a></Tx>"]
    text = "</Tx>".join(rows) + XML_FRAGMENTS[7] + "<!--><Tx/>--><Tx><Tx>cut off</Tx>"
    chunks = []
    for size in (1, 3, 1_000):
        tags = re.findall(b"<[^<]*", text.encode())
        contents = [
            b"".join(tags[start : start + size]) for start in range(0, len(tags), size)
        ]
        offsets = accumulate(map(len, contents), initial=50)
        chunks += [
            (str(size), 7, *chunk)
            for chunk in zip(range(len(contents)), offsets, contents)
        ]
    schema = "file_path string, first_row_no long, chunk_no long, chunk_offset long, content binary"
    actual = extract_closed_rows(spark.createDataFrame(chunks, schema), "Tx").collect()
    expected_rows = [(row_no, row.encode()) for row_no, row in enumerate(rows, start=7)]
    assert sorted(actual) == [
        (size, *row) for size in ("1", "1000", "3") for row in expected_rows
    ]


def test_parses_file_headers(landing):
    files = {
        "typed": build_submission(
            "", "<Id> A&amp;<![CDATA[<]]> </Id><Sent>2024-06-01T02:00:00</Sent>"
        ),
        "mistyped": build_submission(
            "", f"<Id>B</Id><Sent>2024-02-30</Sent><Count>{2**63}</Count>"
        ),
        "emptied": build_submission(
            "", "<Id>C</Id><Line/><Line>1</Line><Prev><Sent> </Sent></Prev>"
        ),
        "kept": build_submission("", "<Prev><Sent>never</Sent></Prev>"),
        "markup": build_submission("", '<Sig><S k="1">a&amp;b</S></Sig>'),
        "prefixed": "<f:File xmlns:f='u'><f:Hdr><Msg><f:Id>D</f:Id><Prev xmlns='v'/></Msg></f:Hdr>"
        "<f:Pmt/></f:File>",
        "fault in a row": build_payments_submission("A1")[:-30],
        "fault in the header": build_payments_submission("A1")[:30],
        "hour 24": build_submission("", "<Sent>2024-05-31T24:00:00Z</Sent>"),
        "blank": "",
    }
    listing_df, root = landing(files)
    headers_df = with_headers(listing_df, root, "Pmt", RELEASE.header_type)
    actual = {}
    for row in collect_records(headers_df):
        message = row[HEADER] and row[HEADER]["Hdr"]["Msg"]
        actual[row["stored_as"]] = message and {
            k: v for k, v in message.items() if v is not None
        }
    assert actual == {
        "typed": {"Id": "A&<", "Sent": datetime(2024, 6, 1, 2, tzinfo=UTC)},
        "mistyped": {"Id": "B"},
        "emptied": {"Id": "C", "Line": ["1"]},
        "kept": {"Prev": {"Sent": None}},
        "markup": {"Sig": '<S k="1">a&amp;b</S>'},
        "prefixed": {"Id": "D"},
        "fault in a row": {"Id": "M1"},
        "fault in the header": None,
        "hour 24": {"Sent": datetime(2024, 6, 1, tzinfo=UTC)},
        "blank": None,
    }
