"""Order-dependent calculations that avoid processing a large group in a single task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regmill.operators.skew import lookup_join
from regmill.storage import materialize

RANK_BUCKETS = 1_024


def greatest_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the greatest row per key by `order` (nulls sort lowest), plus any `aggregates`.

    Unlike a window, this partially aggregates each key before the shuffle.
    """
    other_columns = [
        name for name in rows.columns if name not in {*keys, *order, *aggregates}
    ]
    max_row = F.max(F.struct(*order, *other_columns)).alias("_chosen")
    agg_exprs = (aggregate.alias(name) for name, aggregate in aggregates.items())
    return (
        rows.groupBy(*keys)
        .agg(max_row, *agg_exprs)
        .select(*keys, "_chosen.*", *aggregates)
    )


@dataclass(frozen=True)
class WindowAggregate:
    """The sum or nearest non-null value of a column over the preceding or following rows."""

    column: str
    is_sum: bool
    looks_ahead: bool

    def over(
        self, partition_by: Sequence[Column | str], order: Sequence[str], column: str
    ) -> Column:
        """Build the window expression. Lookahead sorts descending to keep evaluation linear."""
        direction = F.desc if self.looks_ahead else F.asc
        window = Window.partitionBy(*partition_by).orderBy(*map(direction, order))
        aggregate = F.sum(column) if self.is_sum else F.last(column, ignorenulls=True)
        return aggregate.over(window.rowsBetween(Window.unboundedPreceding, -1))

    def combine(self, *partials: str) -> Column:
        """Merge the partial results of consecutive row ranges, ordered nearest to farthest."""
        return (
            sum(map(F.zeroifnull, partials)) if self.is_sum else F.coalesce(*partials)
        )

    def of_block(self) -> Column:
        """Aggregate a block's ordered rows into the partial result used by other blocks."""
        if self.is_sum:
            return F.sum(self.column)
        return (F.first if self.looks_ahead else F.last)(self.column, ignorenulls=True)


def sum_before(column: str) -> WindowAggregate:
    return WindowAggregate(column, is_sum=True, looks_ahead=False)


def sum_after(column: str) -> WindowAggregate:
    return WindowAggregate(column, is_sum=True, looks_ahead=True)


def last_before(column: str) -> WindowAggregate:
    return WindowAggregate(column, is_sum=False, looks_ahead=False)


def first_after(column: str) -> WindowAggregate:
    return WindowAggregate(column, is_sum=False, looks_ahead=True)


def with_window_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    block_column: str,
    aggregates: Mapping[str, WindowAggregate],
) -> DataFrame:
    """Add `aggregates`, each computed over the preceding or following rows within a group.

    `order` must be unique within a group. `block_column` holds a coarser, non-null form of it,
    such as the date of a timestamp. Groups are partitioned by block to limit skew. The first row
    of each block holds the block's partial aggregate, and only these rows are shuffled together
    to aggregate across blocks. The result is then propagated to the rest of each block.
    """
    block_keys = [*keys, block_column]
    block_window = Window.partitionBy(*block_keys).orderBy(*order)
    full_block_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    # First rows share a null partition key in that shuffle; all others stay partitioned by block.
    summary_exprs = {
        "_venue": F.when(F.row_number().over(block_window) > 1, F.col(block_column))
    }
    cross_block_exprs = {}
    in_block_exprs = {}
    result_exprs = []
    for name, spec in aggregates.items():
        in_block_column = f"_near_{name}"
        cross_block_column = f"_far_{name}"
        summary_exprs[cross_block_column] = spec.of_block().over(full_block_window)
        cross_block_exprs[cross_block_column] = spec.over(
            [*keys, "_venue"], [block_column], cross_block_column
        )
        in_block_exprs[cross_block_column] = F.first(cross_block_column).over(
            full_block_window
        )
        in_block_exprs[in_block_column] = spec.over(block_keys, order, spec.column)
        result_exprs.append(
            spec.combine(in_block_column, cross_block_column).alias(name)
        )
    windowed_df = (
        rows.withColumns(summary_exprs)
        .withColumns(cross_block_exprs)
        .withColumns(in_block_exprs)
    )
    return windowed_df.select(*rows.columns, *result_exprs)


def exact_medians(rows: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Return each group's `size` and the `low_middle` and `high_middle` values of a numeric column.

    The two are equal for an odd size. Spark's exact median would hold a whole group in memory.
    """
    counts_df = rows.groupBy(*keys, column).agg(F.count("*").alias("equal"))
    cumulative_counts = {"below": sum_before("equal"), "above": sum_after("equal")}
    # Log-scale blocks, each spanning about 0.1% of its values' magnitude.
    block = F.floor(F.signum(column) * F.log1p(F.abs(column) * 1e6) * RANK_BUCKETS)
    cumulative_df = with_window_aggregates(
        counts_df.withColumn("block", block), keys, [column], "block", cumulative_counts
    )
    return (
        cumulative_df.filter(F.abs(F.col("below") - F.col("above")) <= F.col("equal"))
        .groupBy(*keys)
        .agg(
            F.max(F.col("below") + F.col("equal") + F.col("above")).alias("size"),
            F.min(column).alias("low_middle"),
            F.max(column).alias("high_middle"),
        )
    )


def with_rank(rows: DataFrame, fraction_column: str, name: str) -> DataFrame:
    """Add each row's ascending rank by `fraction_column`, whose values are in [0, 1] or null.

    The rank is 1 plus the number of rows with a lower value. Distinct values are ranked within
    buckets, and only the bucket sizes are collected to the driver.
    """
    rows = materialize(rows, "ranking")
    counts_df = (
        rows.filter(F.isnotnull(fraction_column))
        .groupBy(fraction_column)
        .agg(F.count("*").alias("equal"))
    )
    counts_df = counts_df.withColumn(
        "bucket", F.floor(F.col(fraction_column) * RANK_BUCKETS).cast("int")
    )
    bucket_sizes = dict(counts_df.groupBy("bucket").agg(F.sum("equal")).collect())
    start_ranks = accumulate(
        (bucket_sizes.get(bucket, 0) for bucket in range(RANK_BUCKETS)), initial=1
    )
    first_rank = F.get(F.expr(f"array({', '.join(map(str, start_ranks))})"), "bucket")
    counts_df = counts_df.withColumn(
        "block", F.floor(F.col(fraction_column) * RANK_BUCKETS**2)
    )
    cumulative_counts = {"below": sum_before("equal")}
    cumulative_df = with_window_aggregates(
        counts_df, ["bucket"], [fraction_column], "block", cumulative_counts
    )
    ranks_df = cumulative_df.select(
        fraction_column, (first_rank + F.col("below")).alias(name)
    )
    return lookup_join(rows, ranks_df, [fraction_column], "left").select(
        *rows.columns, name
    )
