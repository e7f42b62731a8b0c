"""Parse the subset of XML Schema used by ISO 20022 messages into a declaration tree."""

from __future__ import annotations

import xml.etree.ElementTree as ET
from collections.abc import Iterator
from dataclasses import dataclass, field, replace

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from regmill.schemas.paths import ATTRIBUTE_PREFIX, VALUE_FIELD

XSD_NAMESPACE = "http://www.w3.org/2001/XMLSchema"
XS = f"{{{XSD_NAMESPACE}}}"

_SPARK_TYPES = {
    "boolean": BooleanType(),
    "date": DateType(),
    "dateTime": TimestampType(),
    "double": DoubleType(),
    "int": IntegerType(),
    "long": LongType(),
    "integer": DecimalType(38, 0),
}

# Built-in types represented as a base type with optional inclusive bounds: (base, min, max).
_BOUNDED_TYPES = {
    "float": ("double", None, None),
    "byte": ("int", -(2**7), 2**7 - 1),
    "short": ("int", -(2**15), 2**15 - 1),
    "unsignedByte": ("int", 0, 2**8 - 1),
    "unsignedShort": ("int", 0, 2**16 - 1),
    "unsignedInt": ("long", 0, 2**32 - 1),
    "unsignedLong": ("integer", 0, 2**64 - 1),
    "nonNegativeInteger": ("integer", 0, None),
    "positiveInteger": ("integer", 1, None),
    "nonPositiveInteger": ("integer", None, 0),
    "negativeInteger": ("integer", None, -1),
}
_MODEL_GROUP_TAGS = (f"{XS}sequence", f"{XS}choice", f"{XS}all")
_UNSUPPORTED_CONSTRUCTS = ("attributeGroup", "group", "include", "list", "union")


class UnsupportedXsdError(ValueError):
    """Raised when an XSD uses a construct that cannot be mapped to Spark columns."""


@dataclass(frozen=True)
class SimpleType:
    """A built-in type with the facets that restrict it. A value must match all `patterns`."""

    base: str
    patterns: tuple[str, ...] = ()
    enumeration: tuple[str, ...] | None = None
    facets: dict[str, str] = field(default_factory=dict)

    def spark_type(self) -> DataType:
        if self.base != "decimal":
            return _SPARK_TYPES.get(self.base, StringType())
        if "fractionDigits" not in self.facets:
            return DecimalType(38, 18)
        precision = min(int(self.facets.get("totalDigits", 38)), 38)
        return DecimalType(precision, int(self.facets["fractionDigits"]))


@dataclass(frozen=True)
class Choice:
    """A group of mutually exclusive child elements."""

    branches: tuple[str, ...]
    required: bool


@dataclass(frozen=True)
class Declaration:
    """An XSD element, or an attribute if its name starts with the attribute prefix.

    `members` holds its child elements and attributes in schema order. `is_open` marks wildcard
    (xs:any) content. If `is_ordered` is false, children may appear in any order.
    """

    name: str
    required: bool = False
    repeats: bool = False
    text: SimpleType | None = None
    members: tuple[Declaration, ...] = ()
    choices: tuple[Choice, ...] = ()
    is_open: bool = False
    is_ordered: bool = True

    def spark_type(self) -> DataType:
        """Return the Spark type of one occurrence. Wildcard content is kept as an XML string."""
        if self.is_open and not self.members:
            return StringType()
        fields = [StructField(VALUE_FIELD, self.text.spark_type())] if self.text else []
        return StructType(fields + [member.spark_field() for member in self.members])

    def spark_field(self) -> StructField:
        element_type = self.spark_type()
        return StructField(
            self.name, ArrayType(element_type) if self.repeats else element_type
        )

    def walk(self, prefix: str = "") -> Iterator[tuple[str, Declaration]]:
        """Yield (dotted path, declaration) for this declaration and all its descendants."""
        path = prefix + self.name
        yield path, self
        for member in self.members:
            yield from member.walk(f"{path}.")


class SimpleDeclaration(Declaration):
    """An attribute or simple-type element, mapped to a scalar column rather than a struct."""

    def spark_type(self) -> DataType:
        return self.text.spark_type()


def parse_xsd(xsd_text: str) -> Declaration:
    """Parse the first global element of an XSD into a declaration tree."""
    schema = ET.fromstring(xsd_text)
    for construct in _UNSUPPORTED_CONSTRUCTS:
        if schema.find(f".//{XS}{construct}") is not None:
            raise UnsupportedXsdError(f"xs:{construct} is not supported")
    root = schema.find(f"{XS}element")
    if root is None:
        raise UnsupportedXsdError("the XSD declares no global element")
    return _XsdParser(schema).element(root, ())


def local_name(name: str) -> str:
    return name.rpartition(":")[2]


class _XsdParser:
    def __init__(self, schema: ET.Element):
        self.elements = {
            node.get("name"): node for node in schema.findall(f"{XS}element")
        }
        self.types = {
            node.get("name"): node for node in schema if node.tag.endswith("Type")
        }

    def element(
        self, node: ET.Element, ancestors: tuple[ET.Element, ...]
    ) -> Declaration:
        required, repeats = _parse_occurs(node)
        if "ref" in node.attrib:
            node = self.elements[local_name(node.get("ref"))]
        named_type = self.types.get(local_name(node.get("type", "")))
        definition = node.find(f"{XS}complexType") if named_type is None else named_type
        if definition is None or definition.tag != f"{XS}complexType":
            return SimpleDeclaration(
                node.get("name"), required, repeats, self.simple(node, "type")
            )
        if definition in ancestors:
            raise UnsupportedXsdError(f"element {node.get('name')} contains itself")
        content = self.complex(definition, (*ancestors, definition))
        return replace(
            content, name=node.get("name"), required=required, repeats=repeats
        )

    def complex(
        self, node: ET.Element, ancestors: tuple[ET.Element, ...]
    ) -> Declaration:
        """Parse a complex type, appending its content to that of its base type, if any."""
        if node.find(f"*/{XS}restriction") is not None:
            raise UnsupportedXsdError("restrictions of complex types are not supported")
        base = Declaration("")
        extension = node.find(f"*/{XS}extension")
        if extension is not None:
            node = extension
            base_definition = self.types.get(local_name(extension.get("base")))
            if (
                base_definition is not None
                and base_definition.tag == f"{XS}complexType"
            ):
                base = self.complex(base_definition, ancestors)
            else:
                base = Declaration("", text=self.simple(extension, "base"))
        members, choices = self.group(node, ancestors)
        return replace(
            base,
            members=(*base.members, *members, *self.attributes(node)),
            choices=(*base.choices, *choices),
            is_open=base.is_open or node.find(f"*/{XS}any") is not None,
            is_ordered=base.is_ordered and node.find(f"{XS}all") is None,
        )

    def group(
        self, node: ET.Element, ancestors: tuple[ET.Element, ...]
    ) -> tuple[list[Declaration], list[Choice]]:
        """Parse a model group into its elements and choices, flattening nested groups."""
        members, choices = [], []
        for child in node:
            if child.tag == f"{XS}element":
                members.append(self.element(child, ancestors))
            elif child.tag in _MODEL_GROUP_TAGS:
                inner_members, inner_choices = self.group(child, ancestors)
                members += inner_members
                choices += inner_choices
        required, repeats = _parse_occurs(node)
        is_choice = node.tag == f"{XS}choice"
        keep_required = required and not is_choice
        choices = [
            replace(choice, required=choice.required and keep_required)
            for choice in choices
        ]
        if is_choice and not repeats and node.find(f"{XS}sequence") is None:
            choice_required = required and all(member.required for member in members)
            choices.append(
                Choice(tuple(member.name for member in members), choice_required)
            )
        members = [
            replace(
                member,
                required=member.required and keep_required,
                repeats=member.repeats or repeats,
            )
            for member in members
        ]
        return members, choices

    def attributes(self, node: ET.Element) -> tuple[Declaration, ...]:
        return tuple(
            SimpleDeclaration(
                ATTRIBUTE_PREFIX + attribute.get("name"),
                required=attribute.get("use") == "required",
                text=self.simple(attribute, "type"),
            )
            for attribute in node.findall(f"{XS}attribute")
        )

    def simple(self, node: ET.Element, attribute: str) -> SimpleType:
        """Resolve the simple type that `node` references in `attribute` or defines inline."""
        name = local_name(node.get(attribute, "string"))
        definition = self.types.get(name, node.find(f"{XS}simpleType"))
        if definition is None:
            return _resolve_builtin_type(name)
        restriction = definition.find(f"{XS}restriction")
        if restriction is None:
            raise UnsupportedXsdError(
                f"type {name} is not a restriction of a simple type"
            )
        base = self.simple(restriction, "base")
        facet_values: dict[str, list[str]] = {}
        for facet in restriction.findall("*[@value]"):
            facet_values.setdefault(facet.tag.removeprefix(XS), []).append(
                facet.get("value")
            )
        patterns = facet_values.pop("pattern", None)
        enumeration = facet_values.pop("enumeration", None)
        return SimpleType(
            base.base,
            (*base.patterns, "|".join(patterns)) if patterns else base.patterns,
            tuple(enumeration) if enumeration else base.enumeration,
            {
                **base.facets,
                **{facet: values[0] for facet, values in facet_values.items()},
            },
        )


def _resolve_builtin_type(name: str) -> SimpleType:
    base, *bounds = _BOUNDED_TYPES.get(name, (name, None, None))
    facets = zip(("minInclusive", "maxInclusive"), bounds)
    return SimpleType(
        base, facets={key: str(bound) for key, bound in facets if bound is not None}
    )


def _parse_occurs(node: ET.Element) -> tuple[bool, bool]:
    """Return (required, repeats) from a particle's minOccurs and maxOccurs."""
    return node.get("minOccurs", "1") != "0", node.get("maxOccurs", "1") not in (
        "0",
        "1",
    )
