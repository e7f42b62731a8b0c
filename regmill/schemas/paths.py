"""Utilities for dotted field paths in nested Spark schemas.

In a path, `a.b[].c` maps over the array `b` and `a.b[0].c` selects its first element.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import count

from pyspark.sql.types import ArrayType, DataType, StructField, StructType

VALUE_FIELD = "_VALUE"
ATTRIBUTE_PREFIX = "_"


def steps(path: str) -> list[tuple[str, str | None]]:
    """Parse a path into (field name, array selector) pairs.

    The selector is None if absent, '' for all elements, or an index.
    """
    parts = (step.partition("[") for step in path.split("."))
    return [
        (name, rest.rstrip("]") if bracket else None) for name, bracket, rest in parts
    ]


def get_path_field_names(path: str) -> list[str]:
    return [name for name, _ in steps(path)]


def get_element_type(data_type: DataType) -> DataType:
    """Return an array's element type, or any other type unchanged."""
    return data_type.elementType if isinstance(data_type, ArrayType) else data_type


def leaves(schema: StructType, prefix: str = "") -> Iterator[tuple[str, DataType]]:
    """Yield the path and type of every leaf field, in schema order."""
    for field in schema.fields:
        path = (
            prefix
            + field.name
            + ("[]" if isinstance(field.dataType, ArrayType) else "")
        )
        element_type = get_element_type(field.dataType)
        if isinstance(element_type, StructType):
            yield from leaves(element_type, f"{path}.")
        else:
            yield path, element_type


def find_leaves(schema: StructType, name: str, below: str = "") -> list[str]:
    """Return the paths of leaf fields named `name` at any depth, ignoring a trailing `_VALUE`."""
    prefix = f"{below}." if below else ""
    return [
        path
        for path, _ in leaves(schema)
        if path.startswith(prefix)
        and get_path_field_names(path.removesuffix(f".{VALUE_FIELD}"))[-1] == name
    ]


def get_type_at_path(schema: StructType, path: str) -> DataType | None:
    """Return the type at `path` (the element type for arrays), or None if the path is missing."""
    current: DataType = schema
    for name in get_path_field_names(path):
        if not isinstance(current, StructType) or name not in current.names:
            return None
        current = get_element_type(current[name].dataType)
    return current


def has_path(schema: StructType, path: str) -> bool:
    return get_type_at_path(schema, path) is not None


def prune_schema(schema: StructType, paths: Iterable[str]) -> StructType:
    """Prune `schema` to the given paths and their nested fields."""
    return _prune_type(schema, [get_path_field_names(path) for path in paths])


def _prune_type(data_type: DataType, selected_paths: list[list[str]]) -> DataType:
    if [] in selected_paths:
        return data_type
    if isinstance(data_type, ArrayType):
        return ArrayType(_prune_type(data_type.elementType, selected_paths))
    fields = []
    for field in data_type.fields:
        child_paths = [names[1:] for names in selected_paths if names[0] == field.name]
        if child_paths:
            fields.append(
                StructField(field.name, _prune_type(field.dataType, child_paths))
            )
    return StructType(fields)


def drop_nested_field(data_type: DataType, name: str) -> DataType | None:
    """Recursively drop fields named `name` and empty structs. Return None if nothing remains."""
    if isinstance(data_type, ArrayType):
        element_type = drop_nested_field(data_type.elementType, name)
        return None if element_type is None else ArrayType(element_type)
    if not isinstance(data_type, StructType):
        return data_type
    field_types = {
        f.name: drop_nested_field(f.dataType, name) for f in data_type if f.name != name
    }
    fields = [StructField(*item) for item in field_types.items() if item[1] is not None]
    return StructType(fields) if fields else None


def find_outermost_paths(
    schema: StructType, name: str, prefix: str = ""
) -> Iterator[str]:
    """Yield the paths of fields named `name` in schema order, without descending into matches."""
    for field in schema.fields:
        path = (
            prefix
            + field.name
            + ("[]" if isinstance(field.dataType, ArrayType) else "")
        )
        if field.name == name:
            yield path
        elif isinstance(element_type := get_element_type(field.dataType), StructType):
            yield from find_outermost_paths(element_type, name, f"{path}.")


def make_unique_name(name: str, existing_names: Iterable[str]) -> str:
    """Return `name`, adding a numeric suffix on a collision (case-insensitive, as in Spark)."""
    lowercase_names = {existing.lower() for existing in existing_names}
    candidates = (f"{name}_{suffix}" if suffix > 1 else name for suffix in count(1))
    return next(
        candidate
        for candidate in candidates
        if candidate.lower() not in lowercase_names
    )


def sql_text(text: str) -> str:
    """Escape and quote `text` as a SQL string literal."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"


def build_presence_sql(root: str, path: str, schema: StructType) -> str:
    """Build a SQL predicate that is true if the element at `path` exists, even when empty.

    A plain null check on a struct makes the Parquet scan read the whole struct. Also referencing
    one leaf does not change the result, and lets Spark prune the scan to that leaf.
    """
    predicates = [f"{build_path_sql(root, path)} IS NOT NULL"]
    data_type = get_type_at_path(schema, path)
    leaf_paths = (
        [leaf for leaf, _ in leaves(data_type)]
        if isinstance(data_type, StructType)
        else []
    )
    if leaf_paths:
        leaf = build_path_sql(root, f"{path}.{leaf_paths[0]}")
        predicates.append(f"({leaf} = {leaf}) IS TRUE")
    return f"({' OR '.join(predicates)})"


def build_path_sql(root: str, path: str) -> str:
    """Build SQL that extracts `path` from the expression `root`, with one array level per `[]`."""
    return _build_steps_sql(root, steps(path))


def _build_steps_sql(sql: str, path_steps: list[tuple[str, str | None]]) -> str:
    for index, (name, selector) in enumerate(path_steps):
        sql = f"{sql}.`{name}`"
        remaining = path_steps[index + 1 :]
        if selector:
            sql = f"get({sql}, {int(selector)})"
        elif selector == "" and any(
            inner_selector is not None for _, inner_selector in remaining
        ):
            # Field access implicitly maps over one array level; nested arrays need a lambda.
            lambda_var = f"entry{len(remaining)}"
            return f"transform({sql}, {lambda_var} -> {_build_steps_sql(lambda_var, remaining)})"
    return sql
