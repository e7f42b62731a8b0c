"""Building blocks for array expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once no matter how often `body` references it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array. `combine` must be associative.

    Each step doubles the range an element covers. Appending in `aggregate` would be quadratic.
    """

    def scan_step(acc: Column, step: Column) -> Column:
        def combine_at(value: Column, index: Column) -> Column:
            left_index = index - F.call_function("shiftleft", F.lit(1), step)
            return F.when(
                left_index >= 0, combine(F.get(acc, left_index), value)
            ).otherwise(value)

        return F.transform(acc, combine_at)

    def scan(elements: Column) -> Column:
        last_step = F.log2(F.size(elements) + 1).cast("int")
        return F.aggregate(F.sequence(F.lit(0), last_step), elements, scan_step)

    return let(values, scan)
