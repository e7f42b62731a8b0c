"""Reads the header of each XML file: everything before its first row element."""

from __future__ import annotations

import xml.etree.ElementTree as ET
from xml.parsers import expat

from pyarrow import NativeFile
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from regmill.functions.xml import apply_arrow_udf, read_xml, normalize_hour_24
from regmill.functions.xml_trees import Misfits, Shape, conform_to_schema, create_parser
from regmill.schemas.lexical import XML_WHITESPACE
from regmill.schemas.xsd import local_name
from regmill.session import get_task_count
from regmill.sources.files import FileTree

HEADER = "hdr_pyld_metadata"
READ_BYTES = 1 << 13


def with_headers(
    files_df: DataFrame, root: str, row_tag: str, header_type: StructType
) -> DataFrame:
    """Add each file's parsed header, dropping empty elements and values of the wrong type.

    The `stored_as` column of `files_df` holds paths relative to the URI `root`. Parsing stops at
    the first row element, so the cost does not depend on file size. The header is null if the file
    is blank or has a parse error before its first row. An unreadable file raises an error.
    """
    header_node = Shape.of(header_type)
    file_tree = FileTree(root)

    def read_header(name: str) -> str | None:
        try:
            with file_tree.open(name) as file:
                header = _HeaderBuilder(row_tag, header_node).read(file)
            conform_to_schema(header, header_node, Misfits())
        except (expat.ExpatError, RecursionError):
            return None
        return ET.tostring(header, encoding="unicode")

    return (
        files_df.repartition(get_task_count(files_df.sparkSession), "stored_as")
        .withColumn(HEADER, apply_arrow_udf(read_header, "string", "stored_as"))
        .withColumn(
            HEADER, read_xml(normalize_hour_24(F.col(HEADER), header_type), header_type)
        )
    )


class _FirstRowReached(Exception):
    """Raised to stop header parsing at the first row element."""


class _HeaderBuilder:
    def __init__(self, row_tag: str, schema_node: Shape):
        self._row_tag = row_tag
        self._shape = schema_node
        self._root = ET.Element("Header")
        self._open: list[tuple[ET.Element, Shape | None]] = []

    def read(self, file: NativeFile) -> ET.Element:
        parser = create_parser()
        parser.StartElementHandler = self._start
        parser.EndElementHandler = self._end
        parser.CharacterDataHandler = self._text
        try:
            while block := file.read(READ_BYTES):
                parser.Parse(block)
            parser.Parse(b"", True)
        except _FirstRowReached:
            while self._open:
                self._end()
        return self._root

    def _start(self, name: str, attributes: dict[str, str]) -> None:
        name = local_name(name)
        if name == self._row_tag:
            raise _FirstRowReached
        if self._open:
            parent, parent_schema = self._open[-1]
            element = ET.SubElement(parent, name)
            schema_node = _get_member_shape(parent_schema, name)
        else:
            element, schema_node = self._root, self._shape
        for key, value in attributes.items():
            if key.partition(":")[0] != "xmlns":
                element.set(local_name(key), value)
        self._open.append((element, schema_node))

    def _text(self, text: str) -> None:
        element, _ = self._open[-1]
        if element.text or text.strip(XML_WHITESPACE):
            element.text = (element.text or "") + text

    def _end(self, name: str = "") -> None:
        element, schema_node = self._open.pop()
        if not self._open:
            return
        parent, _ = self._open[-1]
        is_empty = not (len(element) or element.attrib or element.text)
        # One unknown child is enough to keep its parent from being pruned. Dropping the others
        # bounds memory usage when a large file contains no row elements.
        if is_empty or (schema_node is None and len(parent) > 1):
            del parent[-1]


def _get_member_shape(parent: Shape | None, name: str) -> Shape | None:
    """Return a child's schema node, or None if unknown. Children of a text field share its node."""
    return parent.members.get(name) if parent and parent.members else parent
