"""Explode multiple nested arrays into one child table in a single scan of the parent."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from regmill.schemas.paths import has_path, build_path_sql, sql_text


@dataclass(frozen=True)
class ListSource:
    """An array to explode: its path, each column's path within an element, and constant tags."""

    path: str
    values: Mapping[str, str]
    tags: Mapping[str, str] = field(default_factory=dict)


def explode_child_rows(
    parent_df: DataFrame,
    parent_columns: Sequence[str],
    sources: Sequence[ListSource],
    child_schema: Mapping[str, str],
) -> DataFrame:
    """Return one row per non-null element of each array, along with the `parent_columns`.

    `child_schema` maps child column names to types; a column is null if its source lacks that
    field. `sequence_no` is the element's 0-based array index, counting null elements. This avoids
    a union of separate explodes, which would scan the parent table once per array.
    """
    array_exprs = [_entries_sql(parent_df, source, child_schema) for source in sources]
    entries = f"flatten(array_compact(array({', '.join(array_exprs)})))"
    child_df = parent_df.selectExpr(
        *(f"`{name}`" for name in parent_columns), f"inline({entries})"
    )
    return child_df.filter("sequence_no IS NOT NULL")


def _entries_sql(
    parent_df: DataFrame, source: ListSource, child_schema: Mapping[str, str]
) -> str:
    if not has_path(parent_df.schema, source.path):
        return "NULL"
    struct_args = ["'sequence_no', if(entry IS NULL, NULL, place)"]
    for name, spark_type in child_schema.items():
        if name in source.tags:
            value_expr = sql_text(source.tags[name])
        elif name in source.values and has_path(
            parent_df.schema, f"{source.path}.{source.values[name]}"
        ):
            value_expr = build_path_sql("entry", source.values[name])
        else:
            value_expr = "NULL"
        struct_args.append(f"{sql_text(name)}, CAST({value_expr} AS {spark_type})")
    root, _, subpath = source.path.partition(".")
    array_expr = build_path_sql(f"`{root}`", subpath) if subpath else f"`{root}`"
    return f"transform({array_expr}, (entry, place) -> named_struct({', '.join(struct_args)}))"
