"""Schema-driven profiling, comparison and transformation of deeply nested columns."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructType

from regmill.functions.xml import mask_case_mismatches, parse_xml, get_parsed_value
from regmill.operators.frames import drop_null_rows
from regmill.operators.mapping import ColumnMapping
from regmill.operators.xml_records import with_document
from regmill.schemas.paths import (
    find_leaves,
    leaves,
    find_outermost_paths,
    build_path_sql,
    sql_text,
    drop_nested_field,
)

PATHS_PER_SCAN = 60


def values_sql(root: str, paths: Sequence[str]) -> str:
    """Build SQL for a flat array of the values at all `paths`. Nulls keep their positions."""
    array_exprs = ["array()"]
    for path in paths:
        expr = build_path_sql(f"`{root}`", path)
        depth = path.count("[]")
        for _ in range(depth - 1):
            expr = f"flatten(array_compact({expr}))"
        array_exprs.append(f"coalesce({expr}, array())" if depth else f"array({expr})")
    return f"concat({', '.join(array_exprs)})"


def has_value(root: str, paths: Sequence[str]) -> Column:
    """Return whether any leaf at `paths` is non-null, in any array element."""
    conditions = (
        f"array_max({values_sql(root, [path])}) IS NOT NULL" for path in paths
    )
    return F.expr(" OR ".join(["false", *conditions]))


def profile_field(df: DataFrame, root: str, name: str) -> DataFrame:
    """Compute value counts for every leaf called `name` under the struct column `root`.

    `occurrences` counts every array element; `row_count` counts the rows containing the value.
    """
    path_structs = []
    for path in find_leaves(df.schema[root].dataType, name):
        strings_sql = f"CAST({values_sql(root, [path])} AS array<string>)"
        path_structs.append(
            f"named_struct('path', {sql_text(path)}, 'found', sort_array({strings_sql}))"
        )
    array_sql = f"CAST(array({', '.join(path_structs)}) AS array<struct<path string, found array<string>>>)"
    values_df = df.selectExpr(f"inline({array_sql})").select(
        "*", F.posexplode("found").alias("place", "value")
    )
    is_first_in_row = ~F.get("found", F.col("place") - 1).eqNullSafe(F.col("value"))
    grouped = drop_null_rows(values_df, "value").groupBy("path", "value")
    return grouped.agg(
        F.count("*").alias("occurrences"),
        F.count_if(is_first_in_row).alias("row_count"),
    )


def compare_with_schema(
    df: DataFrame, root: str, expected_schema: StructType
) -> DataFrame:
    """Report the leaves where `root` differs from `expected_schema`, with non-null row counts."""
    actual_types = {
        path: data_type.simpleString()
        for path, data_type in leaves(df.schema[root].dataType)
    }
    expected_types = {
        path: data_type.simpleString() for path, data_type in leaves(expected_schema)
    }
    differences = []
    for path in sorted(actual_types | expected_types):
        actual, expected = actual_types.get(path), expected_types.get(path)
        if actual != expected:
            status = (
                "ADDED"
                if actual is None
                else "REMOVED" if expected is None else "RETYPED"
            )
            is_affected = has_value(root, [path] if actual else [])
            literals = (F.lit(text) for text in (path, status, expected, actual))
            differences.append(F.struct(*literals, F.count_if(is_affected)))
    report = F.array(*differences).cast(
        "array<struct<path string, status string, expected_type string, actual_type string,"
        " rows_affected bigint>>"
    )
    return df.agg(report.alias("report")).select(F.inline("report"))


def compute_fill_rates(
    df: DataFrame, mapping: ColumnMapping, group_column: str
) -> DataFrame:
    """Compute each mapped column's non-null count and rate, grouped by the mapped `group_column`.

    Columns are counted in batches. Together the scans read the same bytes as a single scan, but
    each is narrow enough for Spark to count directly from the Parquet column vectors.
    """
    count_dfs = []
    for names in _iter_column_batches(mapping):
        counts_sql = ", ".join(f"{sql_text(name)}, count(`{name}`)" for name in names)
        grouped = mapping.select(df, *dict.fromkeys([group_column, *names])).groupBy(
            group_column
        )
        count_dfs.append(
            grouped.agg(
                F.expr("count(*) row_count"), F.expr(f"map({counts_sql}) filled")
            )
        )
    exploded_df = reduce(DataFrame.union, count_dfs).select("*", F.explode("filled"))
    return exploded_df.selectExpr(
        group_column,
        "key AS target_column",
        "row_count",
        "value AS filled_rows",
        "value / row_count AS fill_rate",
    )


def count_values(flat_df: DataFrame, mapping: ColumnMapping) -> DataFrame:
    """Count the non-null values in each mapped column, and the rows that have at least one."""
    column_types, count_dfs = dict(flat_df.dtypes), []
    for names in _iter_column_batches(mapping):
        entries = []
        for name in names:
            (path,), expr = mapping.fields[name].paths, f"`{name}`"
            for _ in range(path.count("[]") - 1):
                expr = f"flatten(array_compact({expr}))"
            array_size_sql = f"array_size(array_compact({expr}))"
            size_sql = array_size_sql if "[]" in path else f"nvl2({expr}, 1, 0)"
            literals = ", ".join(map(sql_text, (path, name, column_types[name])))
            entries.append(
                f"({literals}, count(*), nvl(sum({size_sql}), 0), count_if({size_sql} > 0))"
            )
        count_dfs.append(flat_df.selectExpr(f"array({', '.join(entries)}) AS entries"))
    names = (
        "source_path",
        "target_column",
        "spark_type",
        "row_count",
        "value_count",
        "filled_rows",
    )
    return reduce(DataFrame.union, count_dfs).select(F.inline("entries")).toDF(*names)


def _iter_column_batches(mapping: ColumnMapping) -> Iterator[list[str]]:
    names, path_count = [], 0
    for field in sorted(mapping.fields.values(), key=lambda field: field.paths):
        if names and path_count + len(field.paths) > PATHS_PER_SCAN:
            yield names
            names, path_count = [], 0
        names.append(field.name)
        path_count += len(field.paths)
    yield names


def unwrap_root(df: DataFrame, column: str) -> DataFrame:
    """Unwrap a struct column if its only field is another struct."""
    root, *other_fields = df.schema[column].dataType
    is_wrapper = not other_fields and isinstance(root.dataType, StructType)
    return df.withColumn(column, F.col(column)[root.name]) if is_wrapper else df


def extract_rows(df: DataFrame, column: str, name: str) -> DataFrame:
    """Explode the outermost elements called `name` into rows, replacing the struct column.

    These elements must have the same type at every path where they occur.
    """
    paths = list(find_outermost_paths(df.schema[column].dataType, name))
    if not paths:
        raise LookupError(f"{column} has no field {name}")
    return df.withColumn(
        column, F.explode(F.array_compact(F.expr(values_sql(column, paths))))
    )


def drop_and_prune(df: DataFrame, column: str, name: str) -> DataFrame:
    """Drop the fields called `name` at any depth, then prune everything that is empty.

    Structs left without fields are removed from the schema. Empty strings, all-null structs and
    empty arrays become null.
    """
    pruned_type = drop_nested_field(df.schema[column].dataType, name)
    null_string = F.lit(None).cast("string")
    return df.withColumn(
        column,
        _prune_empty_values(F.col(column), pruned_type) if pruned_type else null_string,
    )


def _prune_empty_values(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, ArrayType):
        elements = F.transform(
            value, lambda element: _prune_empty_values(element, data_type.elementType)
        )
        rebuilt = F.array_compact(elements)
        empty = F.array()
    elif isinstance(data_type, StructType):
        rebuilt = F.struct(
            *(
                _prune_empty_values(value[f.name], f.dataType).alias(f.name)
                for f in data_type
            )
        )
        empty = F.expr(f"struct({', '.join('NULL' for _ in data_type)})")
    elif isinstance(data_type, StringType):
        rebuilt, empty = value, F.lit("")
    else:
        return value
    # Unlike nullif, this references its argument once, avoiding exponential growth when nested.
    return F.get(F.array_remove(F.array(rebuilt), empty.cast(data_type)), 0)


def replace_field(df: DataFrame, path: str, replacement: Column) -> DataFrame:
    """Replace one nested field, preserving its siblings and any null ancestors."""
    root, _, nested_path = path.partition(".")
    return df.withColumn(root, F.col(root).withField(nested_path, replacement))


def parse_nested_xml(df: DataFrame, path: str, schema: StructType) -> DataFrame:
    """Replace the XML string at a nested path with its parsed struct, or null if parsing fails."""
    masked_xml = mask_case_mismatches(F.col("document"), schema)
    parsed_df = with_document(df, F.col(path)).withColumn(
        "_parsed", parse_xml(masked_xml, schema)
    )
    result_df = replace_field(parsed_df, path, get_parsed_value(F.col("_parsed")))
    return result_df.drop("fault", "document", "_parsed")
