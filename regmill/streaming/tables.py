"""Append-only Parquet tables, each written by its own streaming query.

Spark's file sink commits each micro-batch atomically and exactly once. Every table has its own
checkpoint, so tables can be stopped at different points and resumed independently.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark import TaskContext
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from regmill.functions.xml import apply_arrow_udf
from regmill.operators.skew import rebalance_by
from regmill.plans.table import TablePlan
from regmill.sources.tables import stream_parquet
from regmill.storage import Folder

_POLL_SECONDS = 0.02
_INJECTED_FAILURE_MESSAGE = "the update was broken off as planned"


class StreamingTables:
    """The tables defined by `plans`, stored in `folder` unless listed in `folder_overrides`.

    Each table's source is either one of the `inputs` or a table that appears earlier in `plans`.
    """

    def __init__(
        self,
        folder: Folder,
        inputs: Mapping[str, DataFrame],
        plans: Sequence[TablePlan],
        folder_overrides: Mapping[str, Folder] | None = None,
    ):
        self.folder = folder
        self._places = folder_overrides or {}
        self._inputs = inputs
        self._plans = {plan.name: plan for plan in plans}
        self._streams: dict[str, DataFrame] = {}

    @property
    def names(self) -> list[str]:
        return list(self._plans)

    def location(self, name: str) -> Folder:
        return self._places.get(name, self.folder) / name

    def update(self, *names: str) -> None:
        """Append all available input to the named tables (all by default), blocking until done."""
        self.update_partly(dict.fromkeys(names or self._plans))

    def update_partly(self, batch_limits: Mapping[str, int | None]) -> list[str]:
        """Commit batches up to each named table's limit (None for no limit) and abort the next one.

        Returns the names of the interrupted tables. Queries run concurrently, each starting once
        its upstream query has terminated. If one fails, all are stopped.
        """
        pending = list(batch_limits)
        running = {}
        interrupted = []
        try:
            while pending or running:
                for name in list(pending):
                    self._stream(name)
                    if self._plans[name].source not in (*pending, *running):
                        running[name] = self._start(name, batch_limits[name])
                        pending.remove(name)
                for name, query in list(running.items()):
                    try:
                        if not query.awaitTermination(_POLL_SECONDS):
                            continue
                    except StreamingQueryException as exc:
                        if _INJECTED_FAILURE_MESSAGE not in str(exc).partition("\n")[0]:
                            raise
                        interrupted.append(name)
                    running.pop(name).stop()
        finally:
            for query in running.values():
                query.stop()
        return sorted(interrupted)

    def read(self, name: str) -> DataFrame:
        """Return a snapshot of the table's committed data, unaffected by later updates."""
        schema = self._stream(name).schema
        df = self.folder.spark.read.schema(schema).parquet(
            self.location(name).create().uri
        )
        return df.selectExpr(*(f"`{column}`" for column in schema.names))

    def create_views(self, prefix: str = "") -> None:
        """Register the current snapshot of each table as a temporary view."""
        for name in self._plans:
            self.read(name).createOrReplaceTempView(prefix + name)

    def _stream(self, name: str) -> DataFrame:
        if name not in self._streams:
            plan = self._plans[name]
            self._streams[name] = plan.build(self._source(plan.source))
        return self._streams[name]

    def _source(self, name: str) -> DataFrame:
        if name in self._inputs:
            return self._inputs[name]
        return stream_parquet(self.location(name).create(), self._stream(name).schema)

    def _start(self, name: str, batch_limit: int | None) -> StreamingQuery:
        plan = self._plans[name]
        df = self._stream(name)
        checkpoint_root = self.folder / "_progress" / name
        if batch_limit is not None:
            commits = filter(
                str.isdigit, (_prepare_checkpoint(checkpoint_root) / "commits").names()
            )
            failing_batch_id = max(map(int, commits), default=-1) + 1 + batch_limit
            df = plan.build(
                _inject_batch_failure(self._source(plan.source), failing_batch_id)
            )
        if plan.gather_partitions:
            df = rebalance_by(df, plan.partition_by)
        writer = df.writeStream.format("parquet").option(
            "path", self.location(name).uri
        )
        return start_query(writer.partitionBy(*plan.partition_by), checkpoint_root)


def start_query(writer: DataStreamWriter, checkpoint_root: Folder) -> StreamingQuery:
    """Start a query that resumes from `checkpoint_root`, processes available input and stops."""
    return writer.trigger(availableNow=True).start(
        checkpointLocation=_prepare_checkpoint(checkpoint_root).uri
    )


def _prepare_checkpoint(checkpoint_root: Folder) -> Folder:
    """Return the checkpoint location to resume from.

    Stopping before the first batch is planned can leave a temporary file that prevents Spark from
    restarting. No data has been written at that point, so a new checkpoint is used instead.
    """
    attempts = checkpoint_root.names()
    has_offsets = attempts and (checkpoint_root / attempts[-1] / "offsets").count(
        "[0-9]*"
    )
    return checkpoint_root / (attempts[-1] if has_offsets else f"{len(attempts):06d}")


def _inject_batch_failure(df: DataFrame, failing_batch_id: int) -> DataFrame:
    def get_batch_id(_: bool) -> int:
        return int(TaskContext.get().getLocalProperty("streaming.sql.batchId"))

    is_within_limit = (
        apply_arrow_udf(get_batch_id, "long", F.lit(True)) < failing_batch_id
    )
    return df.filter(
        F.isnull(F.assert_true(is_within_limit, _INJECTED_FAILURE_MESSAGE))
    )
