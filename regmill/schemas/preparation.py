"""Derive the loader's schemas from the XSDs published by a regulator.

A release consists of a master XSD, whose root contains wildcard placeholders, and one XSD per
placeholder: the application header, the payload and an optional vendor wrapper.
"""

from __future__ import annotations

import xml.etree.ElementTree as ET
from collections.abc import Sequence

from pyspark.sql.types import ArrayType, DataType, StructField, StructType

from regmill.schemas.lexical import XSD_TYPES
from regmill.schemas.paths import (
    ATTRIBUTE_PREFIX,
    VALUE_FIELD,
    get_element_type,
    drop_nested_field,
)
from regmill.schemas.xsd import XS, XSD_NAMESPACE, local_name, parse_xsd


def derive_row_xsd(payload_xsd: str, row_tag: str) -> str:
    """Build an XSD with no target namespace, rooted at the payload's outermost `row_tag`."""
    schema = ET.fromstring(payload_xsd)
    types = {node.get("name"): node for node in schema if node.tag.endswith("Type")}
    row_element = _find_outermost_element(schema, types, row_tag)
    for attribute in ("minOccurs", "maxOccurs"):
        row_element.attrib.pop(attribute, None)
    row_schema = ET.Element(f"{XS}schema")
    row_schema.extend([row_element, *_find_referenced_types(row_element, types)])
    for node in row_schema.iter():
        for attribute in {"type", "base"} & set(node.attrib):
            name = local_name(node.get(attribute))
            node.set(attribute, name if name in types else f"xs:{name}")
    ET.register_namespace("xs", XSD_NAMESPACE)
    ET.indent(row_schema)
    return ET.tostring(row_schema, encoding="unicode")


def derive_header_type(
    master_xsd: str, part_xsds: Sequence[str], row_tag: str
) -> StructType:
    """Build the file schema excluding rows. `part_xsds` fill the master's placeholders in order."""
    master = parse_xsd(master_xsd)
    placeholders = [member.name for member in master.members if member.is_open]
    if len(placeholders) != len(part_xsds):
        raise ValueError(
            f"{len(part_xsds)} XSDs cannot fill the placeholders {placeholders}"
        )
    part_fields = {
        name: StructField(name, StructType([parse_xsd(part_xsd).spark_field()]))
        for name, part_xsd in zip(placeholders, part_xsds)
    }
    file_schema = StructType(
        [
            part_fields.get(member.name, member.spark_field())
            for member in master.members
        ]
    )
    return drop_nested_field(file_schema, row_tag) or StructType()


def derive_layout_xsd(row_type: StructType, row_tag: str) -> str:
    """Build an XSD that enforces only a Spark schema's field names, order and primitive types."""
    schema = ET.Element("xs:schema", {"xmlns:xs": XSD_NAMESPACE})
    _add_element_declaration(schema, row_tag, row_type)
    return ET.tostring(schema, encoding="unicode")


def _add_element_declaration(
    parent: ET.Element, name: str, data_type: DataType, **occurs: str
) -> None:
    def to_xsd_type(leaf_type: DataType) -> str:
        return f"xs:{XSD_TYPES.get(type(leaf_type), 'string')}"

    element = ET.SubElement(parent, "xs:element", name=name, **occurs)
    if not isinstance(data_type, StructType):
        element.set("type", to_xsd_type(data_type))
        return
    attribute_parent = element_parent = ET.SubElement(element, "xs:complexType")
    if VALUE_FIELD in data_type.names:
        content = ET.SubElement(attribute_parent, "xs:simpleContent")
        attribute_parent = ET.SubElement(
            content, "xs:extension", base=to_xsd_type(data_type[VALUE_FIELD].dataType)
        )
    else:
        element_parent = ET.SubElement(attribute_parent, "xs:sequence")
    for field in data_type:
        if not field.name.startswith(ATTRIBUTE_PREFIX):
            max_occurs = "unbounded" if isinstance(field.dataType, ArrayType) else "1"
            _add_element_declaration(
                element_parent,
                field.name,
                get_element_type(field.dataType),
                minOccurs="0",
                maxOccurs=max_occurs,
            )
        elif field.name != VALUE_FIELD:
            ET.SubElement(
                attribute_parent,
                "xs:attribute",
                name=field.name[1:],
                type=to_xsd_type(field.dataType),
            )


def _find_outermost_element(
    schema: ET.Element, types: dict[str, ET.Element], name: str
) -> ET.Element:
    """Find the element breadth-first, since a row may contain another with the same name."""
    queue = schema.findall(f"{XS}element")
    for node in queue:
        if node.tag == f"{XS}element" and node.get("name") == name:
            return node
        definition = types.get(local_name(node.get("type", "")))
        queue += (
            [definition]
            if definition is not None and definition not in queue
            else list(node)
        )
    raise ValueError(f"the payload XSD declares no element {name}")


def _find_referenced_types(
    root: ET.Element, types: dict[str, ET.Element]
) -> list[ET.Element]:
    reachable = [root]
    for definition in reachable:
        for node in definition.iter():
            referenced_type = types.get(
                local_name(node.get("type") or node.get("base") or "")
            )
            if referenced_type is not None and referenced_type not in reachable:
                reachable.append(referenced_type)
    return reachable[1:]
