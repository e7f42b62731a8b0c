"""A simple, unoptimized reference parser for submissions that shares no code with the library."""

from __future__ import annotations

import re
import xml.etree.ElementTree as ET
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, date, datetime
from decimal import Decimal
from functools import cache

import pyarrow.parquet as pq

XS = "{http://www.w3.org/2001/XMLSchema}"
XML_WHITESPACE = " \t\r\n"


@cache
def table_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def get_schema_file(data_dir: str, regime: str, kind: str, release: int = 1) -> str:
    files = {
        (file["regime"], file["kind"], file["schema_release"]): file["content"]
        for file in table_rows(data_dir, "schema_files")
    }
    return files[regime, kind, release]


@dataclass
class Submission:
    header: ET.Element | None
    rows: list[ET.Element]
    is_broken: bool


def read_submission(content: str, row_tag: str) -> Submission:
    if not content.strip(XML_WHITESPACE + "\ufeff"):
        return Submission(None, [], False)
    parser = ET.XMLPullParser(["start", "end"])
    root = None
    rows = []
    depth = 0
    has_row = False
    is_malformed = False
    try:
        parser.feed(content.encode())
        parser.flush()
    except ET.ParseError:
        is_malformed = True
    try:
        for event, element in parser.read_events():
            element.tag = element.tag.rpartition("}")[2]
            root = element if root is None else root
            if element.tag == row_tag:
                has_row = True
                depth += 1 if event == "start" else -1
                if depth == 0:
                    rows.append(element)
        parser.close()
    except ET.ParseError:
        is_malformed = True
    return Submission(root if has_row or not is_malformed else None, rows, is_malformed)


def parse(text: str) -> ET.Element | None:
    try:
        root = ET.fromstring(text)
    except ET.ParseError:
        return None
    for element in root.iter():
        element.tag = element.tag.rpartition("}")[2]
    return root


def get_text_at_path(element: ET.Element | None, path: str) -> str | None:
    """Return the trimmed text (`a/b`) or attribute (`a/b@attr`) of the first matching element."""
    path, _, attribute = path.partition("@")
    node = None if element is None else element.find(path)
    if node is None:
        return None
    text = node.get(attribute) if attribute else node.text or ""
    return text and text.strip(XML_WHITESPACE)


def parse_xsd_value(text: str | None, base_type: str) -> object:
    """Parse text as a built-in XSD type, raising ValueError if it is invalid."""
    if text is None or base_type == "string":
        return text
    text = text.strip(XML_WHITESPACE)
    if base_type == "boolean":
        return bool(["false", "true", "0", "1"].index(text) % 2)
    if base_type == "date":
        return date.fromisoformat(
            _require_match(r"(\d{4}-\d\d-\d\d)(Z|[+-]\d\d:\d\d)?", text)
        )
    if base_type == "dateTime":
        timestamp = datetime.fromisoformat(
            _require_match(r"(\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d.*)", text)
        )
        return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    if base_type == "decimal":
        return Decimal(_require_match(r"([+-]?(\d+\.?\d*|\.\d+))", text))
    number = int(_require_match(r"([+-]?\d+)", text))
    limit = 2 ** (31 if base_type == "int" else 63)
    if not -limit <= number < limit:
        raise ValueError(text)
    return number


def _require_match(pattern: str, text: str) -> str:
    if not (match := re.fullmatch(pattern, text, re.ASCII)):
        raise ValueError(text)
    return match[1]


class XsdValidator:
    """Recursively validates an element against an XSD, reporting (path, violation) pairs.

    In addition to XSD violations, reports 'overflow' for a decimal too large for its column.
    """

    def __init__(self, xsd: str):
        schema = ET.fromstring(xsd)
        self._root = schema.find(f"{XS}element")
        self._types = {
            node.get("name"): node for node in schema if node is not self._root
        }

    def findings(self, row: ET.Element) -> list[tuple[str, str]]:
        if row.tag != self._root.get("name"):
            return [(row.tag, "unknown")]
        return list(self._element(row, self._root.get("type"), row.tag))

    def is_valid(self, row: ET.Element | None) -> bool:
        return row is not None and all(
            violation == "overflow" for _, violation in self.findings(row)
        )

    def is_good(self, row: ET.Element | None) -> bool:
        return row is not None and not self.findings(row)

    def _element(
        self, element: ET.Element, type_name: str, path: str
    ) -> Iterator[tuple]:
        definition = self._types[type_name]
        extension = definition.find(f".//{XS}extension")
        if definition.tag == f"{XS}simpleType" or extension is not None:
            simple_type = type_name if extension is None else extension.get("base")
            yield from self._value(element.text or "", simple_type, path)
        attributes = {
            node.get("name"): node for node in definition.iter(f"{XS}attribute")
        }
        for name in sorted({*attributes, *element.attrib}):
            if name in attributes and name in element.attrib:
                attribute_type = attributes[name].get("type")
                yield from self._value(
                    element.get(name), attribute_type, f"{path}._{name}"
                )
            else:
                yield f"{path}._{name}", "missing" if name in attributes else "unknown"
        declared = {node.get("name"): node for node in definition.iter(f"{XS}element")}
        for child in element:
            if child.tag in declared:
                child_type = declared[child.tag].get("type")
                yield from self._element(child, child_type, f"{path}.{child.tag}")
            else:
                yield f"{path}.{child.tag}", "unknown"
        child_tags = [child.tag for child in element if child.tag in declared]
        required = [
            name for name, node in declared.items() if node.get("minOccurs") != "0"
        ]
        if definition.find(f"{XS}choice") is None:
            yield from (
                (f"{path}.{name}", "missing")
                for name in required
                if name not in child_tags
            )
        elif len(set(child_tags)) > 1 or (
            not child_tags and len(required) == len(declared)
        ):
            yield path, "choice"
        exceeds_max_occurs = any(
            child_tags.count(n) > 1 and not declared[n].get("maxOccurs")
            for n in child_tags
        )
        if exceeds_max_occurs or child_tags != sorted(
            child_tags, key=list(declared).index
        ):
            yield path, "order"

    def _value(self, text: str, type_name: str, path: str) -> Iterator[tuple]:
        restriction = self._types[type_name][0]
        facets: dict[str, list[str]] = {}
        for facet in restriction:
            facets.setdefault(facet.tag.removeprefix(XS), []).append(facet.get("value"))
        try:
            value = parse_xsd_value(text, restriction.get("base").removeprefix("xs:"))
        except ValueError:
            yield path, "type"
            return

        def get_limit(name: str, default: int) -> int:
            return int(facets.get(name, [default])[0])

        violations = {
            "pattern": not all(
                re.fullmatch(pattern, text) for pattern in facets.get("pattern", [])
            ),
            "enumeration": text not in facets.get("enumeration", [text]),
            "length": not get_limit("minLength", 0)
            <= len(text)
            <= get_limit("maxLength", len(text)),
            "range": "minInclusive" in facets and value < get_limit("minInclusive", 0),
        }
        if isinstance(value, Decimal):
            int_digits, _, frac_digits = f"{value.copy_abs():f}".partition(".")
            int_digits = len(int_digits.lstrip("0"))
            frac_digits = len(frac_digits.rstrip("0"))
            precision = get_limit("totalDigits", 99)
            scale = get_limit("fractionDigits", 99)
            violations["digits"] = (
                int_digits + frac_digits > precision or frac_digits > scale
            )
            violations["overflow"] = int_digits > precision - scale
        yield from (
            (path, violation)
            for violation, is_violated in violations.items()
            if is_violated
        )


@cache
def checker(data_dir: str, regime: str, release: int = 1) -> XsdValidator:
    return XsdValidator(get_schema_file(data_dir, regime, "row_xsd", release))


@cache
def landed(data_dir: str, regime: str) -> list[tuple[dict, Submission]]:
    """Return (file metadata, parsed submission) for each file in the regime's landing table."""
    settings = {row["regime"]: row for row in table_rows(data_dir, "regime_settings")}
    return [
        (
            {name: value for name, value in file.items() if name != "content"},
            read_submission(file["content"], settings[regime]["row_tag"]),
        )
        for file in table_rows(data_dir, f"{regime}_landing")
    ]


@cache
def raw_rows(
    data_dir: str, regime: str, release: int = 1
) -> list[tuple[dict, ET.Element | None]]:
    """Return (file metadata, element) for each raw row. The element is None for invalid rows."""
    passes_validation = checker(data_dir, regime, release).is_good
    return [
        (file, row if passes_validation(row) else None)
        for file, submission in landed(data_dir, regime)
        for row in submission.rows + [None] * submission.is_broken
    ]
