"""Definitions shared by all published tables."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PAYLOAD = "payload"
REPORTING_DATE = "reporting_date"
PROCESSED_AT = "silver_processed_at"


@dataclass(frozen=True)
class TablePlan:
    """Definition of an append-only table, populated by applying `build` to new rows of `source`.

    With `gather_partitions`, a batch is shuffled so that not every task writes to every partition.
    """

    name: str
    source: str
    build: Callable[[DataFrame], DataFrame]
    partition_by: tuple[str, ...] = ()
    gather_partitions: bool = False


def plan_silver_table(
    name: str, source: str, build: Callable[[DataFrame], DataFrame]
) -> TablePlan:
    """Return a table plan that partitions by reporting date and adds a processing timestamp."""
    return TablePlan(
        name,
        source,
        lambda df: with_processed_at(build(df)),
        (REPORTING_DATE,),
        gather_partitions=True,
    )


def with_processed_at(df: DataFrame) -> DataFrame:
    return df.withColumn(PROCESSED_AT, F.current_timestamp())
