"""SparkSession helpers for the CLI and local development."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

TASK_WAVES = 3

# None of these settings affects results. Case sensitivity speeds up `from_xml`, the advisory size
# controls silver file sizes, and TIMESTAMP_MICROS supports Parquet predicate pushdown.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.caseSensitive": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

Item = TypeVar("Item")
Result = TypeVar("Result")


def build_session(
    master: str | None = None, config: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If `master` is omitted, spark-submit determines it.

    The library works with any session: results do not depend on the session time zone or
    ANSI mode.
    """
    builder = SparkSession.builder.appName("regmill")
    if master is not None:
        builder = builder.master(master)
    return builder.config(map={**RECOMMENDED_SETTINGS, **(config or {})}).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_task_count(spark: SparkSession) -> int:
    """Return the task count for CPU-bound work on small inputs, such as XML parsing.

    On a cluster, tasks run in several waves to limit the impact of a slow or lost executor. The
    shuffle partition count is the lower bound, in case not all executors are allocated yet.
    """
    sc = spark.sparkContext
    if is_local(spark):
        return sc.defaultParallelism
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(TASK_WAVES * sc.defaultParallelism, shuffle_partitions)


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Sequence[Item]
) -> list[Result]:
    """Run independent Spark actions concurrently in the caller's job group and scheduler pool."""
    with ThreadPoolExecutor(max(len(items), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
