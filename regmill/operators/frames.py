"""General-purpose DataFrame helpers."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regmill.session import get_task_count


def drop_null_rows(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of `columns`, using a filter that supports Parquet pushdown."""
    return df.filter(" AND ".join(f"`{name}` IS NOT NULL" for name in columns))


def union_with_label(label_column: str, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union `tables` by column name, prepending a `label_column` that holds each table's key."""
    labelled = (
        df.select(F.lit(key).alias(label_column), "*") for key, df in tables.items()
    )
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), labelled
    )


def rebalance_records(df: DataFrame) -> DataFrame:
    """Repartition before parsing to avoid skew from clustered rejects, such as one bad export."""
    return df.repartition(get_task_count(df.sparkSession))
