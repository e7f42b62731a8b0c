"""Tests that submissions load to the same rows when rewritten in unusual but equivalent XML."""

import shutil
import xml.etree.ElementTree as ET
from random import Random
from xml.sax.saxutils import escape, quoteattr

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from regmill.queries.directory import discover_queries
from tests.compare import assert_same_rows, collect_records
from tests.plain_xml import parse

IGNORABLE_XML_FRAGMENTS = ["", "\r\n\t", "<!-- <Stat></Tx><Rpt/> -->", "<?note <Tx>?>"]


def serialize_text_randomly(text: str, random: Random) -> str:
    split_index = random.randrange(len(text) + 1)
    return random.choice(
        [
            f"<![CDATA[{text[:split_index]}]]>{escape(text[split_index:])}",
            f"{escape(text[:split_index])}{random.choice(IGNORABLE_XML_FRAGMENTS[2:])}{escape(text[split_index:])}",
            "".join(f"&#{ord(character)};" for character in text),
        ]
    )


def serialize_element_randomly(element: ET.Element, random: Random) -> str:
    name = random.choice(["", "a:", "b-1:"]) + element.tag
    attributes = "".join(
        f"\n{key} = {quoteattr(value)}" for key, value in element.items()
    )
    attributes += random.choice(
        ["", " xmlns='urn:example:other'", ' xmlns:c="urn:example:c"']
    )
    children = [
        serialize_element_randomly(child, random)
        + random.choice(IGNORABLE_XML_FRAGMENTS)
        for child in element
    ]
    content = "".join(children) or serialize_text_randomly(element.text or "", random)
    return f"<{name}{attributes}>{content if len(element) or element.text else ''}</{name} >"


@pytest.fixture(scope="module")
def awkward_dir(data_dir, tmp_path_factory):
    target_dir = tmp_path_factory.mktemp("awkward")
    random = Random(2)

    def reserialize(content):
        if (root := parse(content)) is None:
            return content
        root.attrib |= {"xmlns:a": "urn:example:a", "xmlns:b-1": "urn:example:b"}
        return f"\ufeff<?xml version='1.0'?>{IGNORABLE_XML_FRAGMENTS[2]}{serialize_element_randomly(root, random)}{IGNORABLE_XML_FRAGMENTS[2]}\n"

    for name in ("schema_files", "regime_settings"):
        shutil.copyfile(f"{data_dir}/{name}.parquet", target_dir / f"{name}.parquet")
    for name in ("emir_landing", "mifir_landing", "sftr_landing"):
        table = pq.read_table(f"{data_dir}/{name}.parquet")
        files = [
            file | {"content": reserialize(file["content"])}
            for file in table.to_pylist()
        ]
        pq.write_table(
            pa.Table.from_pylist(files, table.schema), target_dir / f"{name}.parquet"
        )
    return str(target_dir)


@pytest.mark.parametrize(
    "name",
    [
        "emir_raw_load",
        "mifir_raw_load",
        "emir_file_headers",
        "mifir_file_headers",
        "new_regime_load",
        "load_without_validation",
        "large_file_scan",
        "document_split",
    ],
)
def test_results_are_invariant_to_xml_formatting(spark, data_dir, awkward_dir, name):
    query = discover_queries()[name]
    assert_same_rows(query(spark, awkward_dir), collect_records(query(spark, data_dir)))
