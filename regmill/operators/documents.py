"""Split whole XML documents into a header and rows, for messages that have no schema yet.

Documents are flattened into a node table, which is aggregated to infer a nested schema. The
operators in `nested` then unwrap the typed documents, extract their rows and prune empty values.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType

from regmill.functions.xml import get_xml_syntax_error
from regmill.functions.xml_tags import extract_tags
from regmill.operators.frames import rebalance_records
from regmill.operators.nested import drop_and_prune, extract_rows, unwrap_root
from regmill.schemas.paths import ATTRIBUTE_PREFIX, VALUE_FIELD, make_unique_name
from regmill.storage import materialize

HEADER, ROW = "HEADER", "ROW"
LIST_DEPTH = 4

_ROW_NO = "_row_no"
# Attributes and text are passed to `from_xml` as elements, so disable its default naming for them.
_ELEMENTS_ONLY = {"attributePrefix": "@", "valueTag": "#text", "mode": "FAILFAST"}


class DocumentSplitter:
    """Splits the well-formed XML documents in the `content` column, each identified by `key`.

    A document's rows are its outermost `row_tag` elements, and its header is everything else.
    The root element and any empty values are removed from both.

    Struct width and depth are limited, so only the `max_paths` most common paths up to `max_depth`
    levels deep become fields, with an array counting as LIST_DEPTH levels. Values at all other
    paths are collected in the `other_values` column. Sibling names that differ only by case are
    disambiguated with a number, and dots in names are replaced with underscores.
    """

    def __init__(
        self,
        documents: DataFrame,
        key: str,
        row_tag: str,
        max_paths: int = 1_000,
        max_depth: int = 32,
    ):
        self._key, self._row_tag = key, row_tag
        self._typed_paths = max_paths
        self._typed_depth = max_depth
        content = F.col("content")
        validated = rebalance_records(documents.select(key, content)).withColumn(
            "fault", get_xml_syntax_error(content)
        )
        tags = F.when(F.isnull("fault"), extract_tags(content, row_tag))
        exploded = validated.select(
            key, F.posexplode(tags).alias("place", "tag")
        ).select("*", "tag.*")
        nodes = exploded.select(
            key, "place", "row_no", "row_level", F.inline(_tag_to_nodes())
        )
        self._nodes = materialize(nodes, "document-nodes")

    def headers(self) -> DataFrame:
        """Return one nested header row per document."""
        headers = drop_and_prune(self._documents, "document", self._row_tag)
        untyped = self._other_values().filter("row_no IS NULL").drop("row_no")
        return headers.withColumnRenamed("document", "header").join(
            untyped, self._key, "left"
        )

    def payloads(self) -> DataFrame:
        """Return one nested payload row per row element."""
        join_keys = [self._key, "row_no"]
        extracted = extract_rows(self._documents, "document", self._row_tag)
        numbered = extracted.select(
            self._key, F.col("document")[_ROW_NO].cast("int"), "document"
        )
        typed = drop_and_prune(numbered.toDF(*join_keys, "payload"), "payload", _ROW_NO)
        rows = self._nodes.filter(_is_row_start()).select(*join_keys)
        return rows.join(typed, join_keys, "left").join(
            self._other_values(), join_keys, "left"
        )

    def leaves(self) -> DataFrame:
        """Return one row per attribute and per leaf element with text."""
        section = F.when(F.isnull("row_no"), HEADER).otherwise(ROW).alias("section")
        return self._values().select(self._key, section, "row_no", "path", "value")

    def _values(self) -> DataFrame:
        path = F.array_join(
            F.slice("steps", F.col("row_level") + 1, F.size("steps")), "."
        )
        return self._nodes.filter("value IS NOT NULL").withColumn("path", path)

    def _other_values(self) -> DataFrame:
        untyped = self._values().join(F.broadcast(self._layout[1]), "steps", "anti")
        entry = F.struct("place", "part", F.struct("path", "value").alias("entry"))
        sorted_entries = F.sort_array(F.collect_list(entry))["entry"].alias(
            "other_values"
        )
        return untyped.groupBy(self._key, "row_no").agg(sorted_entries)

    @cached_property
    def _layout(self) -> tuple[DataType, DataFrame]:
        """The inferred root schema and a lookup table from its paths (`steps`) to `field` names."""
        start_nodes = self._nodes.filter(
            F.col("opens") & F.size("steps").between(1, self._typed_depth)
        )
        # Ordering by document count, then depth, always ranks parents before their children.
        path_stats = (
            start_nodes.groupBy("steps", "row_level", self._key, "parent")
            .agg(F.count("*").alias("siblings"), F.count("value").alias("texts"))
            .groupBy("steps", "row_level")
            .agg(
                (F.max("siblings") > 1).alias("repeats"),
                (F.max("texts") > 0).alias("has_text"),
                F.count_distinct(self._key).alias("documents"),
            )
            .orderBy(F.desc("documents"), F.size("steps"), "steps")
        )
        fields = _infer_fields(
            path_stats.take(self._typed_paths), self._row_tag, self._typed_depth
        )
        rows = [
            (list(steps), inferred.name, bool(inferred.members))
            for steps, inferred in fields.items()
        ]
        schema = "steps array<string>, field string, is_struct boolean"
        return fields[()].data_type(), self._nodes.sparkSession.createDataFrame(
            rows, schema
        )

    @cached_property
    def _documents(self) -> DataFrame:
        """Each `document` parsed into a struct, with its root element unwrapped."""
        root_type, field_lookup = self._layout
        fragment = F.struct("place", "part", _node_to_xml().alias("markup"))
        markup = F.array_join(F.sort_array(F.collect_list(fragment))["markup"], "")
        schema = StructType([StructField("root", root_type)])
        parsed = F.from_xml(
            _element(F.lit("document"), F.col("markup")), schema, _ELEMENTS_ONLY
        )
        documents = (
            self._nodes.join(F.broadcast(field_lookup), "steps")
            .groupBy(self._key)
            .agg(markup.alias("markup"))
            .select(self._key, parsed.alias("document"))
        )
        return unwrap_root(materialize(documents, "documents"), "document")


def _tag_to_nodes() -> Column:
    """Expand a tag into nodes for the element's start, each of its attributes, and its end."""

    def build_node(
        part: Column, steps: Column, parent: str, flags: tuple, value: Column
    ) -> Column:
        fields = (part, steps, F.col(parent), *map(F.lit, flags), value)
        names = ("part", "steps", "parent", "opens", "closes", "value")
        return F.struct(*(column.alias(name) for column, name in zip(fields, names)))

    def build_attribute_node(attribute: Column, index: Column) -> Column:
        path = F.array_append(
            "steps", F.concat(F.lit(ATTRIBUTE_PREFIX), attribute["name"])
        )
        return build_node(index + 1, path, "place", (True, True), attribute["value"])

    steps = F.col("steps")
    null_string = F.lit(None).cast("string")
    text = F.when(F.size(steps) > F.col("row_level"), F.col("text"))
    start = build_node(F.lit(0), steps, "parent", (True, False), text)
    end = build_node(
        F.size("attributes") + 1, steps, "parent", (False, True), null_string
    )
    element_nodes = F.array(F.when(F.col("opens"), start), F.when(F.col("closes"), end))
    return F.concat(
        F.array_compact(element_nodes), F.transform("attributes", build_attribute_node)
    )


def _is_row_start() -> Column:
    return (
        F.col("opens") & F.isnotnull("row_no") & (F.size("steps") == F.col("row_level"))
    )


def _element(name: Column, content: Column) -> Column:
    return F.concat(
        F.lit("<"), name, F.lit(">"), content, F.lit("</"), name, F.lit(">")
    )


def _node_to_xml() -> Column:
    """Serialize a node to XML, using schema field names as element names."""
    text = F.col("value")
    for character in "&<>\r":
        text = F.replace(text, F.lit(character), F.lit(f"&#{ord(character)};"))
    return F.concat_ws(
        "",
        F.when(F.col("opens"), F.concat(F.lit("<"), "field", F.lit(">"))),
        F.when(
            _is_row_start(), _element(F.lit(_ROW_NO), F.col("row_no").cast("string"))
        ),
        F.when(F.col("is_struct"), _element(F.lit(VALUE_FIELD), text)).otherwise(text),
        F.when(F.col("closes"), F.concat(F.lit("</"), "field", F.lit(">"))),
    )


@dataclass
class _InferredField:
    """An element or attribute in the inferred schema, with child fields keyed by XML name."""

    name: str
    repeats: bool = False
    has_text: bool = False
    members: dict[str | None, _InferredField] = field(default_factory=dict)

    def data_type(self) -> DataType:
        fields = [StructField(VALUE_FIELD, StringType())] if self.has_text else []
        fields += [
            StructField(child.name, child.data_type())
            for child in self.members.values()
        ]
        element_type = StructType(fields) if self.members else StringType()
        return ArrayType(element_type) if self.repeats else element_type


def _infer_fields(
    paths: Sequence[Row], row_tag: str, max_depth: int
) -> dict[tuple[str, ...], _InferredField]:
    """Infer a field for each path that leads to text or a row. All rows share one schema."""
    row_field = _InferredField(
        row_tag, repeats=True, members={None: _InferredField(_ROW_NO)}
    )
    fields_by_path = {(): _InferredField("root", members={row_tag: row_field})}
    depths = {(): 0}
    for path in sorted(paths):
        is_array = path.repeats or len(path.steps) == path.row_level
        depths[tuple(path.steps)] = depths[tuple(path.steps[:-1])] + (
            LIST_DEPTH if is_array else 1
        )
    paths = [path for path in paths if depths[tuple(path.steps)] <= max_depth]
    data_paths = (
        path.steps
        for path in paths
        if path.has_text or len(path.steps) == path.row_level
    )
    required_paths = {
        tuple(steps[:length])
        for steps in data_paths
        for length in range(len(steps) + 1)
    }
    for path in sorted(path for path in paths if tuple(path.steps) in required_paths):
        *parent_path, name = path.steps
        siblings = fields_by_path[tuple(parent_path)].members
        if len(path.steps) == path.row_level:
            siblings[name] = row_field
        elif name not in siblings:
            used_names = [VALUE_FIELD, *(sibling.name for sibling in siblings.values())]
            used_names += [_ROW_NO if path.row_level else row_tag]
            siblings[name] = _InferredField(
                make_unique_name(re.sub(r"^(?![^\W\d])|\.", "_", name), used_names)
            )
        fields_by_path[tuple(path.steps)] = inferred = siblings[name]
        inferred.repeats |= path.repeats
        inferred.has_text |= path.has_text
    return fields_by_path
