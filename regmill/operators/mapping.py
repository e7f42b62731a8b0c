"""Flatten nested rows into business-named columns using declarative mapping rules."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, StructField, StructType

from regmill.schemas.paths import (
    has_path,
    leaves,
    build_path_sql,
    build_presence_sql,
    sql_text,
    get_type_at_path,
    make_unique_name,
)
from regmill.sources.tables import collect_settings

RULE_KINDS = ("value", "present", "size", "tag", "shape", "none")

# Metadata columns that flat tables have in addition to their mapped columns.
RESERVED_NAMES = """
    batch_index batch_size client_id_from_filename file_date_str file_modification_time file_name
    file_path file_version filename_sequence filename_timestamp filename_timestamp_parsed
    ingested_at regulation reporting_date silver_processed_at
""".split()


@dataclass(frozen=True)
class FieldRule:
    """A rule that derives one flat column from the nested `paths`.

    - value: the first non-null value among the paths.
    - present: whether the path is non-null. An empty element counts as present.
    - size: the length of an array; null for a null array.
    - tag: the label of the first non-null path, falling back to an extra trailing label or null.
    - shape: one struct per array element, with the labels as field names.
    - none: always null, which keeps the table schema stable.

    The column type comes from the source. `spark_type` is used when the source lacks the paths,
    for example when a new schema release drops an element.
    """

    name: str
    paths: tuple[str, ...]
    kind: str = "value"
    labels: tuple[str, ...] = ()
    spark_type: str = "string"

    def __post_init__(self) -> None:
        if self.kind not in RULE_KINDS:
            raise ValueError(f"{self.name}: unknown rule kind {self.kind!r}")

    def sql(self, root: str, schema: StructType) -> str:
        """Build this rule's SQL expression over the struct `root` of type `schema`."""
        sql_by_path = {
            path: build_path_sql(root, path)
            for path in self.paths
            if has_path(schema, path)
        }
        source_exprs = list(sql_by_path.values())
        if self.kind == "present":
            return (
                build_presence_sql(root, self.paths[0], schema)
                if source_exprs
                else "false"
            )
        if self.kind == "tag":
            return self._tag_sql(root, schema)
        if self.kind == "none" or not source_exprs:
            return f"CAST(NULL AS {self.spark_type})"
        if self.kind == "size":
            return f"array_size({source_exprs[0]})"
        if self.kind == "shape":
            return self._shape_sql(sql_by_path, schema)
        return (
            source_exprs[0]
            if len(source_exprs) == 1
            else f"coalesce({', '.join(source_exprs)})"
        )

    def _tag_sql(self, root: str, schema: StructType) -> str:
        branches = [
            f"WHEN {build_presence_sql(root, path, schema)} THEN {sql_text(label)}"
            for path, label in zip(self.paths, self.labels)
            if has_path(schema, path)
        ]
        has_fallback = len(self.labels) > len(self.paths)
        fallback = sql_text(self.labels[-1]) if has_fallback else "CAST(NULL AS string)"
        return (
            f"CASE {' '.join(branches)} ELSE {fallback} END" if branches else fallback
        )

    def _shape_sql(self, sql_by_path: dict[str, str], schema: StructType) -> str:
        """Zip one array per field. Unlike a lambda, this lets the scan prune unused fields."""
        array_exprs, field_ddls = [], []
        for path, label in zip(self.paths, self.labels):
            array_exprs.append(sql_by_path.get(path, "array()"))
            if (field_type := get_type_at_path(schema, path)) is None:
                field_type = (
                    DataType.fromDDL(self.spark_type).elementType[label].dataType
                )
            field_ddls.append(f"`{label}` {field_type.simpleString()}")
        return f"CAST(arrays_zip({', '.join(array_exprs)}) AS array<struct<{', '.join(field_ddls)}>>)"


def value(name: str, *paths: str) -> FieldRule:
    """Create a rule that takes the first non-null value among `paths`."""
    return FieldRule(name, paths)


class ColumnMapping:
    """The flat columns that can be derived from the struct column `root`."""

    def __init__(self, root: str, fields: Iterable[FieldRule]):
        self.root = root
        self.fields = {field.name: field for field in fields}

    @staticmethod
    def of_leaves(source: StructField) -> ColumnMapping:
        """Map each leaf of a struct to a column named after its path, preserving array nesting."""
        fields: dict[str, FieldRule] = {}
        for path, _ in leaves(source.dataType):
            words = re.findall(r"[^\W_]+", path.lower())
            name = make_unique_name("_".join(words), [*RESERVED_NAMES, *fields])
            fields[name] = value(name, path)
        return ColumnMapping(source.name, fields.values())

    def __iter__(self) -> Iterator[str]:
        return iter(self.fields)

    def extended(self, *fields: FieldRule) -> ColumnMapping:
        return ColumnMapping(self.root, [*self.fields.values(), *fields])

    def select(self, df: DataFrame, *names: str) -> DataFrame:
        """Select `names`, deriving mapped columns and passing the others through from `df`.

        This is a single projection of plain field accesses, so a Parquet scan reads only the
        referenced leaves.
        """
        schema = df.schema[self.root].dataType
        source_exprs = (
            (
                self.fields[name].sql(f"`{self.root}`", schema)
                if name in self.fields
                else f"`{name}`"
            )
            for name in names
        )
        return df.selectExpr(
            *(f"{expr} AS `{name}`" for expr, name in zip(source_exprs, names))
        )


class FieldMap:
    """Column mappings for the wide silver tables, loaded from an optional configuration table."""

    def __init__(self, config_df: DataFrame | None = None):
        self._fields: dict[str, list[FieldRule]] = {}
        rows = [] if config_df is None else collect_settings(config_df)
        for row in sorted(rows, key=lambda row: row.target_column):
            paths = tuple(row.source_paths)
            labels = tuple(row.rule_labels)
            field = FieldRule(
                row.target_column, paths, row.rule_kind, labels, row.spark_type
            )
            self._fields.setdefault(row.target_table, []).append(field)

    def mapping(self, target_table: str, source: StructField) -> ColumnMapping:
        """Return the table's mapping in name order, falling back to `ColumnMapping.of_leaves`."""
        if target_table not in self._fields:
            return ColumnMapping.of_leaves(source)
        return ColumnMapping(source.name, self._fields[target_table])

    def check_paths(
        self, target_table: str, source_schemas: Iterable[StructType]
    ) -> None:
        """Raise if no source schema release has a mapped path, since it would always be null."""
        unknown_paths = {
            path for field in self._fields.get(target_table, ()) for path in field.paths
        }
        for schema in source_schemas if unknown_paths else ():
            unknown_paths = {
                path for path in unknown_paths if not has_path(schema, path)
            }
        if unknown_paths:
            raise ValueError(
                f"no schema release has these paths of {target_table}: {sorted(unknown_paths)}"
            )
