"""Skew-resistant joins and writes.

Each uses the same plan at any data size and does not count keys up front. The plans are structured
so that adaptive query execution (AQE), which sees actual partition sizes, can split large ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_KEY_HASH = "_lookup_key_hash"


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed `df` to `lookup_df` on `keys` with an inner, left, semi or anti join.

    AQE splits a hot key's partition only if both sides come directly from their own shuffles and
    no downstream operator relies on the partitioning. That rules out a join adjacent to an
    aggregation on the same keys. Adding the key hash to the join keys forces a separate shuffle.
    """
    if df.select(*keys).dtypes != lookup_df.select(*keys).dtypes:
        raise TypeError(f"the keys {keys} have different types on the two sides")
    df, lookup_df = (
        side.withColumn(_KEY_HASH, F.xxhash64(*keys)) for side in (df, lookup_df)
    )
    return df.join(lookup_df, [*keys, _KEY_HASH], how).drop(_KEY_HASH)


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add group-level aggregates to each row. The grouping `keys` must not be null.

    Unlike a window, this never holds a whole group in one task.
    """
    agg_exprs = (aggregate.alias(name) for name, aggregate in aggregates.items())
    return lookup_join(df, df.groupBy(*keys).agg(*agg_exprs), keys)


def rebalance_by(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rebalance for a partitioned write: one file per small partition, many tasks per large one.

    Only AQE can split a large partition. Without it, `df` is returned unchanged, since a whole
    day of data would otherwise go to one task.
    """
    config_keys = ["spark.sql.adaptive.enabled"]
    if df.isStreaming:
        config_keys.append("spark.sql.adaptive.streaming.stateless.enabled")
    is_adaptive = all(
        df.sparkSession.conf.get(key).lower() == "true" for key in config_keys
    )
    return df.hint("rebalance", *columns) if columns and is_adaptive else df
