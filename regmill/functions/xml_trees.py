"""Executor-side XML helpers for operations that Spark's built-in functions do not support."""

from __future__ import annotations

import re
import xml.etree.ElementTree as ET
from dataclasses import dataclass, field
from decimal import Decimal
from xml.parsers import expat
from xml.sax.saxutils import escape

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructType,
)

from regmill.schemas.lexical import LEXICAL_FORMS, XML_WHITESPACE, XSD_TYPES
from regmill.schemas.paths import ATTRIBUTE_PREFIX, VALUE_FIELD, get_element_type
from regmill.schemas.xsd import local_name

# Namespace declarations and schema location attributes, which are not document content.
METADATA_ATTRIBUTE_PATTERN = (
    r"xmlns(?::[^\s=]++)?|[\w.-]++:(?:schemaLocation|noNamespaceSchemaLocation)"
)


def create_parser() -> expat.XMLParserType:
    """Create a UTF-8 parser that emits events immediately and rejects DTDs (input is untrusted)."""

    def reject_dtd(
        name: str,
        system_id: str | None,
        public_id: str | None,
        has_internal_subset: int,
    ) -> None:
        if system_id or has_internal_subset:
            raise expat.ExpatError("document type definitions are not accepted")

    parser = expat.ParserCreate("utf-8")
    parser.StartDoctypeDeclHandler = reject_dtd
    if hasattr(parser, "SetReparseDeferralEnabled"):
        parser.SetReparseDeferralEnabled(False)
    return parser


def parse_tree(text: str) -> ET.Element:
    """Parse a document into an element tree with local names. Raise ExpatError if malformed."""
    parser = create_parser()
    builder = ET.TreeBuilder()
    parser.buffer_text = True
    parser.StartElementHandler, parser.EndElementHandler = builder.start, builder.end
    parser.CharacterDataHandler = builder.data
    parser.Parse(text.encode(), True)
    root = builder.close()
    for element in root.iter():
        if ":" in element.tag:
            element.tag = local_name(element.tag)
        if attrs := element.items():
            content_attrs = (
                item
                for item in attrs
                if not re.fullmatch(METADATA_ATTRIBUTE_PATTERN, item[0])
            )
            element.attrib = {local_name(name): value for name, value in content_attrs}
    return root


@dataclass(frozen=True)
class Shape:
    """A Spark data type indexed for fast lookups during element tree traversal."""

    members: dict[str, Shape] = field(default_factory=dict)
    repeats: bool = False
    form: re.Pattern[str] | None = None
    limits: tuple[Decimal, Decimal] | None = None

    @staticmethod
    def of(data_type: DataType) -> Shape:
        value_type, members = get_element_type(data_type), {}
        if isinstance(value_type, StructType):
            members = {
                member.name: Shape.of(member.dataType) for member in value_type.fields
            }
            value_type = (
                value_type[VALUE_FIELD].dataType
                if VALUE_FIELD in members
                else StringType()
            )
        pattern = LEXICAL_FORMS.get(XSD_TYPES.get(type(value_type)))
        is_array = isinstance(data_type, ArrayType)
        return Shape(
            members,
            is_array,
            re.compile(pattern) if pattern else None,
            _get_exclusive_bounds(value_type),
        )

    def accepts(self, text: str | None) -> bool:
        """Check whether `text` is valid for this type. Spark alone would parse '12,50' as 1250."""
        if self.form is None or not (text := (text or "").strip(XML_WHITESPACE)):
            return True
        if not self.form.fullmatch(text):
            return False
        return self.limits is None or self.limits[0] < Decimal(text) < self.limits[1]


@dataclass
class Misfits:
    """Mismatches removed by `conform_to_schema`. A second occurrence of `A` has the path `A[2]`."""

    rescued: dict[str, list[str]] = field(default_factory=dict)
    has_mistyped: bool = False


def conform_to_schema(
    element: ET.Element, schema: Shape, mismatches: Misfits, prefix: str = ""
) -> None:
    """Prune an element tree in place to match `schema`.

    Removes unknown elements and attributes, values of the wrong type, and all but the first
    occurrence of a non-array element. Markup inside a string field is kept as that field's text.
    """
    tag_counts: dict[str, int] = {}
    for child in list(element):
        child_schema = schema.members.get(child.tag)
        path = prefix + child.tag
        if child_schema is None:
            mismatches.rescued.setdefault(path, []).append(content(child))
        elif not child_schema.accepts(child.text):
            mismatches.has_mistyped = True
        else:
            tag_counts[child.tag] = tag_counts.get(child.tag, 0) + 1
            if is_duplicate := tag_counts[child.tag] > 1 and not child_schema.repeats:
                mismatches.rescued.setdefault(
                    f"{path}[{tag_counts[child.tag]}]", []
                ).append(content(child))
            _conform_member(child, child_schema, mismatches, path)
            if not is_duplicate:
                continue
        element.remove(child)


def _conform_member(
    element: ET.Element, schema: Shape, mismatches: Misfits, path: str
) -> None:
    for name in element.keys():
        if ATTRIBUTE_PREFIX + name not in schema.members:
            del element.attrib[name]
    if len(element) and (schema.members or schema.form):
        conform_to_schema(element, schema, mismatches, f"{path}.")
    elif len(element):
        element.text, element[:] = content(element), []


def content(element: ET.Element) -> str:
    """Return the trimmed text of an element, or its inner XML if it has children."""
    text = element.text or ""
    if len(element):
        text = escape(text) + "".join(
            ET.tostring(child, encoding="unicode") for child in element
        )
    return text.strip(XML_WHITESPACE)


def get_direct_text(element: ET.Element) -> str:
    """Concatenate an element's direct text nodes without trimming."""
    return (element.text or "") + "".join(
        [child.tail for child in element if child.tail]
    )


def _get_exclusive_bounds(data_type: DataType) -> tuple[Decimal, Decimal] | None:
    """Return the exclusive bounds of a numeric type, accounting for rounding to its scale."""
    if isinstance(data_type, DecimalType):
        integer_digits = data_type.precision - data_type.scale
        scale = data_type.scale
        bound = f"{'9' * integer_digits}.{'9' * scale}5"
        return Decimal(f"-{bound}"), Decimal(bound)
    bits = {IntegerType: 31, LongType: 63}.get(type(data_type))
    return None if bits is None else (Decimal(-(2**bits) - 1), Decimal(2**bits))
