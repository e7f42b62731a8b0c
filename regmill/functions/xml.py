"""Functions on columns of XML text. Names are local names: namespaces never matter."""

from __future__ import annotations

import json
import re
import xml.etree.ElementTree as ET
from collections.abc import Callable
from xml.parsers import expat

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import (
    DataType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from regmill.functions.xml_trees import (
    METADATA_ATTRIBUTE_PATTERN,
    Misfits,
    Shape,
    conform_to_schema,
    create_parser,
)
from regmill.schemas.paths import (
    ATTRIBUTE_PREFIX,
    VALUE_FIELD,
    leaves,
    get_path_field_names,
)
from regmill.storage import Scratch

CORRUPT_FIELD = "_corrupt_record"

# Text is in local names already unless it holds one of these. Most rows do not: their only colons
# stand in times, before a digit.
_DECLARATION = "xmlns"
_COMMENT = "<!--"
_PREFIX_OR_INSTRUCTION = "[:?][^0-9 ]"
NEEDS_NORMALIZATION_PATTERN = f"{_DECLARATION}|{_COMMENT}|{_PREFIX_OR_INSTRUCTION}"

_READ_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT_FIELD,
    "timeZone": "UTC",
    "dateFormat": "yyyy-MM-dd[XXX]",
}

# Text and attribute values are matched only to be put back, so that nothing in them is touched.
_QUOTED = r"""(?:"[^"]*+"|'[^']*+')"""
_VERBATIM = rf"((?:<!\[CDATA\[.*?\]\]>|>)[^<]*+|{_QUOTED})"
_COMMENT_OR_PI = r"(?:<!--.*?-->|<\?.*?\?>)([^<]*+)"
_PREFIX = r"""(?<=[<\s/])[^\s<>/:="']++:"""
# From the end of one tag through the name of the next in one match, which is the usual step.
_NEXT_NAME = rf"""(>[^<]*+</?+)(?![!?])(?:{_PREFIX})?+([^\s<>/"']*+)"""
_HOUR_24 = "T24:00:00"


def apply_arrow_udf(
    function: Callable[..., object], result: str, *columns: Column | str
) -> Column:
    """Apply a small Python helper over Arrow batches. A null first argument gives null."""
    spark_type = DataType.fromDDL(result)
    arrow_type = to_arrow_type(spark_type)

    def apply(*arrays):
        rows = zip(*(array.to_pylist() for array in arrays))
        return pa.array(
            [None if row[0] is None else function(*row) for row in rows], arrow_type
        )

    apply.__name__ = function.__name__
    return F.arrow_udf(apply, spark_type)(*columns)


def strip_namespaces(xml: Column, needs_work: Column | None = None) -> Column:
    """Well-formed `xml` without prefixes, namespace declarations, comments and instructions.

    A caller who knows whether NOT_LOCAL occurs in the text passes that as `needs_work`, which
    saves searching every row for it.
    """
    declaration = rf"\s++(?:{METADATA_ATTRIBUTE_PATTERN})\s*=\s*{_QUOTED}"
    pattern = f"(?s){_NEXT_NAME}|{_VERBATIM}|{_COMMENT_OR_PI}|{declaration}|{_PREFIX}"
    xml = F.ltrim(xml, F.lit("\ufeff"))
    if needs_work is None:
        needs_work = (
            xml.contains(_DECLARATION)
            | xml.contains(_COMMENT)
            | xml.rlike(_PREFIX_OR_INSTRUCTION)
        )
    return F.when(needs_work, F.regexp_replace(xml, pattern, "$1$2$3$4")).otherwise(xml)


def mask_case_mismatches(xml: Column, schema: StructType) -> Column:
    """Text in local names, made safe for a `from_xml` that ignores case, as it does by default.

    A name that equals one of `schema` in all but case is written twice, and so becomes unknown.
    """
    names = {
        name for path, _ in leaves(schema) for name in get_path_field_names(path)
    } - {VALUE_FIELD}
    if len({name.lower() for name in names}) < len(names):
        raise ValueError(f"some of the names {sorted(names)} differ only by case")

    def near_miss(wanted: list[str]) -> str:
        either = "|".join(map(re.escape, sorted(wanted)))
        return rf"(?!(?:{either})[\s/>=])(?iu:{either})(?=[\s/>=])"

    element = near_miss(
        [name for name in names if not name.startswith(ATTRIBUTE_PREFIX)]
    )
    attribute = near_miss(
        [name[1:] for name in names if name.startswith(ATTRIBUTE_PREFIX)]
    )
    pattern = rf"(?s){_VERBATIM}|((?<=[</]){element}|(?<=\s){attribute})"
    needs_work = xml.rlike(f"<{element}") | xml.rlike(rf"\s{attribute}")
    return F.when(needs_work, F.regexp_replace(xml, pattern, "$1$2$2")).otherwise(xml)


def normalize_hour_24(xml: Column, schema: StructType) -> Column:
    """Write the hour 24, which XML Schema allows and Spark cannot read, as the next midnight.

    This concerns the elements whose name is that of a timestamp everywhere in `schema`.
    """
    types: dict[str, set[type]] = {}
    for path, leaf in leaves(schema):
        types.setdefault(
            get_path_field_names(path.removesuffix(f".{VALUE_FIELD}"))[-1], set()
        ).add(type(leaf))
    names = "|".join(
        re.escape(name) for name, found in types.items() if found == {TimestampType}
    )
    late = rf"(<(?:{names})(?:\s[^>]*)?>\s*)(\d{{4}}-\d\d-\d\d){_HOUR_24}(?!\.0*[1-9])"

    def rolled_over(piece: Column) -> Column:
        next_day = F.date_add(
            F.regexp_extract(piece, late, 2).try_cast("date"), 1
        ).cast("string")
        midnight = F.concat(
            F.regexp_extract(piece, late, 1), next_day, F.lit("T00:00:00")
        )
        return F.coalesce(F.overlay(piece, midnight, 1), piece)

    pieces = F.transform(F.split(xml, f"(?={late})"), rolled_over)
    return F.when(xml.contains(_HOUR_24), F.array_join(pieces, "")).otherwise(xml)


def get_xml_syntax_error(xml: Column) -> Column:
    """Why the text is not one well-formed XML document; null if it is one, or is null."""

    def first_fault(text: str) -> str | None:
        try:
            create_parser().Parse(text.encode(), True)
        except expat.ExpatError as error:
            return str(error)
        return None

    return apply_arrow_udf(first_fault, "string", xml)


def distribute_xsd(spark: SparkSession, xsd: str) -> str:
    """Put an XSD where every executor can read it, and return its URI."""
    return Scratch.new(spark, "xsd").write_text("row.xsd", xsd)


def read_xml(xml: Column, schema: StructType) -> Column:
    """A struct of `schema`, from text that is known to fit it."""
    return F.from_xml(xml, schema, _READ_OPTIONS)


def parse_xml(xml: Column, schema: StructType, xsd_uri: str | None = None) -> Column:
    """A struct of `schema` plus CORRUPT_FIELD, which is set if the text is invalid or untypable."""
    fields = [field for field in schema.fields if field.name != CORRUPT_FIELD]
    options = {
        **_READ_OPTIONS,
        **({"rowValidationXSDPath": xsd_uri} if xsd_uri else {}),
    }
    return F.from_xml(
        xml, StructType([*fields, StructField(CORRUPT_FIELD, StringType())]), options
    )


def is_parsed(parsed: Column) -> Column:
    """Whether a result of `parse_xml` holds a sound value."""
    return parsed[CORRUPT_FIELD].isNull() & parsed.isNotNull()


def get_parsed_value(parsed: Column) -> Column:
    """The value in a result of `parse_xml`; null rather than a part of it if it was corrupt."""
    return F.when(is_parsed(parsed), parsed.dropFields(CORRUPT_FIELD))


def is_xsd_valid(xml: Column, xsd_uri: str) -> Column:
    """Whether well-formed text is valid under an XSD. Null text is not."""
    return (
        xml.isNotNull() & parse_xml(xml, StructType(), xsd_uri)[CORRUPT_FIELD].isNull()
    )


def fit_to_schema(xml: Column, schema: StructType) -> Column:
    """Compare XML text with a Spark type, without an XSD.

    The result has the fields `rescued`, a JSON object from the path of each unknown or surplus
    element to its content, or null; and `xml`, the text without them, or null if it is untypable.
    """
    shape = Shape.of(schema)

    def fit(text: str) -> tuple[str | None, str | None]:
        try:
            root, misfits = ET.fromstring(text), Misfits()
            conform_to_schema(root, shape, misfits)
        except (ET.ParseError, RecursionError):
            return None, None
        rescued = {path: "\n".join(found) for path, found in misfits.rescued.items()}
        return (
            json.dumps(rescued, ensure_ascii=False) if rescued else None,
            None if misfits.has_mistyped else ET.tostring(root, encoding="unicode"),
        )

    return apply_arrow_udf(fit, "rescued string, xml string", xml)
