"""Stateful tables: registries, running aggregates and current-state tables.

State can never expire, because a duplicate, cancellation or header for a report can arrive
arbitrarily late. Spark's state store would grow without bound and process all rows of a hot key in
one task. Instead, each micro-batch is reduced with batch operators that support partial aggregation
and then applied to a Parquet table, which is the only state. State that a batch has to look up is
bucketed, and a batch reads only the buckets that contain its keys.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regmill.functions.dates import utc_date, utc_hour
from regmill.operators.frames import union_with_label
from regmill.operators.ordered import greatest_per_key
from regmill.operators.skew import lookup_join
from regmill.plans import mifir
from regmill.plans.bronze import LINEAGE_COLUMNS
from regmill.plans.table import PAYLOAD
from regmill.reports.basis import (
    ACTION_TYPE_COLUMN,
    FILE_ORDER,
    IS_OPEN,
    POSITION_KEY,
    RECENCY_ORDER,
    TRANSACTION_KEY,
    select_position_reports,
    transaction_reports,
)
from regmill.reports.transactions import get_transaction_events, state_after_file
from regmill.sinks.batch_tables import BatchTable, MergedTable
from regmill.sources.tables import replay_as_stream
from regmill.storage import Folder, Scratch
from regmill.streaming.tables import start_query

BUCKET = "bucket"
DEFAULT_BUCKETS = 16


class StatefulTable(ABC):
    """A table in `folder` that processes a stream in micro-batches with exactly-once semantics.

    With more `buckets`, small batches read less data but large batches write more files. The
    bucket count must not change after the table is created.
    """

    def __init__(self, folder: Folder, buckets: int = DEFAULT_BUCKETS):
        self.folder = folder
        self._buckets = buckets

    def update(self, *streams: DataFrame) -> None:
        """Process all new data available in the source streams."""
        self._consume(self.changes(*streams))

    def backfill(self, source: Folder, min_batches: int) -> None:
        """Start or resume a multi-batch backfill from a static source."""
        self._consume(
            replay_as_stream(source, min_batches, self.folder / "slices", self.changes)
        )

    @abstractmethod
    def changes(self, *sources: DataFrame) -> DataFrame:
        """Convert source rows to change records using a row-wise projection."""

    @abstractmethod
    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Apply a batch of changes. Idempotent, even after a partial failure."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the table as of the last completed batch."""

    def _bucketed(self, df: DataFrame, bucket_key: Column) -> DataFrame:
        return df.withColumn(
            BUCKET, F.pmod(bucket_key, F.lit(self._buckets)).cast("int")
        )

    def _consume(self, changes_df: DataFrame) -> None:
        metadata = self.folder / "_buckets"
        if not metadata.names():
            metadata.write_text(str(self._buckets))
        if metadata.names() != [str(self._buckets)]:
            raise ValueError(
                f"{self.folder} was made with {metadata.names()[0]} buckets"
            )
        query = start_query(
            changes_df.writeStream.foreachBatch(self.apply), self.folder / "_progress"
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()


class FileRegister(StatefulTable):
    """One row per file that has raw rows, valid or rejected. The payload is never read."""

    def __init__(self, folder: Folder, buckets: int = DEFAULT_BUCKETS):
        super().__init__(folder, buckets)
        self._files = BatchTable(folder / "files", BUCKET)

    def changes(self, raw_df: DataFrame) -> DataFrame:
        return self._bucketed(raw_df.select(*LINEAGE_COLUMNS), F.xxhash64("file_path"))

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        # Hash-aggregate first so the slower sort aggregate sees only about one row per file.
        counts_df = batch.groupBy(*batch.columns).count()
        files_df = greatest_per_key(counts_df, ["file_path"], ["count"]).drop("count")
        _append_new_rows(self._files, files_df, "file_path", batch_id)

    def read(self) -> DataFrame:
        return self._files.read().drop(BUCKET)


class DistinctReports(StatefulTable):
    """Deduplicated new MiFIR reports: main fields, the full report as JSON, and one source file.

    The deduplication key is the SHA-256 digest of the JSON. Duplicates share a trade date, so the
    table is bucketed by day and a batch is compared only with reports from its own trade dates.
    """

    FIELDS = (
        *TRANSACTION_KEY,
        "trade_dt",
        "instrument_isin",
        "quantity_unit",
        "price_amount",
    )
    _EXACT_JSON = {
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
        "timeZone": "UTC",
    }

    def __init__(self, folder: Folder, buckets: int = 4_096):
        super().__init__(folder, buckets)
        self._reports = BatchTable(folder / "reports", BUCKET)

    def changes(self, raw_df: DataFrame) -> DataFrame:
        new_report = F.col(f"{PAYLOAD}.New")
        reports_df = raw_df.filter(new_report.isNotNull()).withColumn(
            "report", F.to_json(new_report, self._EXACT_JSON)
        )
        reports_df = transaction_reports(
            reports_df, *self.FIELDS, "report", "file_path"
        )
        trade_day = F.zeroifnull(F.unix_date(utc_date("trade_dt")))
        return self._bucketed(
            reports_df.withColumn("digest", F.unhex(F.sha2("report", 256))), trade_day
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        _append_new_rows(
            self._reports, batch.dropDuplicates(["digest"]), "digest", batch_id
        )

    def read(self) -> DataFrame:
        return self._reports.read().drop("digest", BUCKET)


class OpenTrades(StatefulTable):
    """The latest state of each EMIR position that is not terminated.

    Terminated positions are retained as tombstones so that an older report cannot reopen them.
    """

    TERMS = (
        ACTION_TYPE_COLUMN,
        "notional_first_leg_amount",
        "contract_value",
        "expiration_dt",
    )

    def __init__(self, folder: Folder):
        super().__init__(folder)
        self._positions = MergedTable(folder / "positions", POSITION_KEY, self._latest)

    def changes(self, raw_df: DataFrame) -> DataFrame:
        reports_df = select_position_reports(raw_df, *self.TERMS)
        return reports_df.withColumn("first_reporting_ts", F.col("reporting_ts"))

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self._positions.append(batch, batch_id)

    def read(self) -> DataFrame:
        columns = (
            *POSITION_KEY,
            "first_reporting_ts",
            "reporting_ts",
            *self.TERMS,
            "file_path",
        )
        return self._positions.read().filter(IS_OPEN).select(*columns)

    @staticmethod
    def _latest(reports_df: DataFrame) -> DataFrame:
        earliest_ts = F.min("first_reporting_ts")
        return greatest_per_key(
            reports_df, POSITION_KEY, RECENCY_ORDER, first_reporting_ts=earliest_ts
        )


class TransactionStates(StatefulTable):
    """The current status, live or cancelled, of each MiFIR transaction.

    Late-arriving rows can change the net effect of an earlier file, so counts per transaction and
    file are stored too. A batch recomputes state only for the transactions it contains.
    """

    def __init__(self, folder: Folder, buckets: int = DEFAULT_BUCKETS):
        super().__init__(folder, buckets)
        self._files = BatchTable(folder / "files", BUCKET)
        get_latest_states = partial(
            greatest_per_key, keys=TRANSACTION_KEY, order=["batch_id"]
        )
        self._states = MergedTable(
            folder / "states", TRANSACTION_KEY, get_latest_states
        )

    def changes(self, raw_df: DataFrame) -> DataFrame:
        return self._bucketed(
            get_transaction_events(raw_df, "quantity_unit"),
            F.xxhash64(*TRANSACTION_KEY),
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        # Write the counts last so a retried batch does not double-count its own rows.
        with _set_aside(self._per_file(batch)) as (counts_df, buckets):
            existing_df = _read_existing_rows(self._files, buckets, like=counts_df)
            matched_df = lookup_join(
                existing_df,
                counts_df.select(*TRANSACTION_KEY).distinct(),
                TRANSACTION_KEY,
                "semi",
            )
            states_df = self._state(self._per_file(counts_df.unionByName(matched_df)))
            self._states.append(
                states_df.withColumn("batch_id", F.lit(batch_id)), batch_id
            )
            self._files.append(counts_df, batch_id)

    def read(self) -> DataFrame:
        return self._states.read().drop("batch_id")

    @staticmethod
    def _per_file(events_df: DataFrame) -> DataFrame:
        return events_df.groupBy(*TRANSACTION_KEY, *FILE_ORDER, BUCKET).agg(
            F.sum("new_rows").alias("new_rows"),
            F.sum("cancel_rows").alias("cancel_rows"),
            F.max("quantity_unit").alias("quantity_unit"),
        )

    @staticmethod
    def _state(counts_df: DataFrame) -> DataFrame:
        sort_key = F.struct(*FILE_ORDER)
        state = state_after_file()
        is_live = F.max_by(state, F.when(state.isNotNull(), sort_key)) == 1
        last_quantity = F.max_by(
            "quantity_unit", F.when(F.col("new_rows") > 0, sort_key)
        )
        return counts_df.groupBy(*TRANSACTION_KEY).agg(
            F.when(is_live, "LIVE").otherwise("CANCELLED").alias("status"),
            F.sum("new_rows").alias("new_rows"),
            F.sum("cancel_rows").alias("cancel_rows"),
            F.max("file_modification_time").alias("updated_at"),
            F.when(is_live, last_quantity).alias("quantity_unit"),
        )


class HourlyRejections(StatefulTable):
    """Hourly total, rejected and rescued row counts per regime. Late rows update their own hour."""

    _HOUR = ("regime", "window_start")
    _COUNTS = ("total_rows", "rejected_rows", "rescued_rows")

    def __init__(self, folder: Folder, regimes: Sequence[str]):
        super().__init__(folder)
        self._regimes = regimes
        self._hours = MergedTable(folder / "hours", self._HOUR, self._add_up)

    def changes(self, *raw_dfs: DataFrame) -> DataFrame:
        """Return per-row counters. Expects one raw table per regime, in the order of `regimes`."""
        flags = (
            F.lit(True),
            F.isnotnull("corrupted_record"),
            F.isnotnull("rescued_data"),
        )
        columns = [
            utc_hour("file_modification_time").alias("window_start"),
            *(flag.cast("long").alias(name) for flag, name in zip(flags, self._COUNTS)),
        ]
        projected_dfs = (raw_df.select(*columns) for raw_df in raw_dfs)
        return union_with_label(
            "regime", dict(zip(self._regimes, projected_dfs, strict=True))
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self._hours.append(batch, batch_id)

    def read(self) -> DataFrame:
        rate = F.col("rejected_rows") / F.col("total_rows")
        return self._hours.read().withColumn("rejection_rate", rate)

    def _add_up(self, counts_df: DataFrame) -> DataFrame:
        return counts_df.groupBy(*self._HOUR).agg(
            *(F.sum(name).alias(name) for name in self._COUNTS)
        )


class EnvelopedTransactions(StatefulTable):
    """Valid MiFIR rows joined to their file's header, regardless of arrival order.

    A row that arrives before its header is stored once as pending and joined by the batch that
    contains the header. If a file has multiple headers, the first is used.
    """

    _ROW = ("file_path", "transaction_id", "action_type", "executing_party_lei")
    _HEADER = (
        "file_path",
        "biz_msg_id",
        "vendor_submitting_entity_id",
        "header_creation_ts",
        "related_biz_msg_id",
    )

    def __init__(self, folder: Folder, buckets: int = DEFAULT_BUCKETS):
        super().__init__(folder, buckets)
        self._headers = BatchTable(folder / "headers", BUCKET)
        self._waiting = BatchTable(folder / "waiting", BUCKET)
        self._joined = BatchTable(folder / "transactions")

    def changes(self, raw_df: DataFrame, headers_df: DataFrame) -> DataFrame:
        inputs = {
            "row": transaction_reports(raw_df, *self._ROW),
            "header": mifir.ENVELOPE_FIELDS.select(headers_df, *self._HEADER),
        }
        return self._bucketed(union_with_label("kind", inputs), F.xxhash64("file_path"))

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        # Write each table before the tables it was derived from, so the batch can be safely
        # retried.
        with _set_aside(batch) as (staged_df, buckets):
            join_keys = ["file_path", BUCKET]
            reports_df = staged_df.filter("kind = 'row'").select(*self._ROW, BUCKET)
            headers_df = staged_df.filter("kind = 'header'").select(
                *self._HEADER, BUCKET
            )
            existing_headers_df = _read_existing_rows(
                self._headers, buckets, like=headers_df
            )
            new_headers_df = headers_df.dropDuplicates(join_keys).join(
                existing_headers_df, join_keys, "anti"
            )
            all_headers_df = new_headers_df.unionByName(existing_headers_df)
            matched_pending_df = lookup_join(
                _read_existing_rows(self._waiting, buckets, like=reports_df),
                new_headers_df,
                join_keys,
            )
            joined_df = lookup_join(reports_df, all_headers_df, join_keys).unionByName(
                matched_pending_df
            )
            self._joined.append(joined_df.drop(BUCKET), batch_id)
            self._waiting.append(
                lookup_join(reports_df, all_headers_df, join_keys, "anti"), batch_id
            )
            self._headers.append(new_headers_df, batch_id)

    def read(self) -> DataFrame:
        return self._joined.read()


@contextmanager
def _set_aside(batch: DataFrame) -> Iterator[tuple[DataFrame, list[int]]]:
    """Materialize a batch in a scratch table for reuse, and yield it with its bucket IDs."""
    with Scratch.new(batch.sparkSession, "batch") as scratch:
        staged_df = scratch.store(batch)
        yield staged_df, [
            bucket for (bucket,) in staged_df.select(BUCKET).distinct().collect()
        ]


def _read_existing_rows(
    table: BatchTable, buckets: Sequence[int], like: DataFrame
) -> DataFrame:
    return table.read_partitions(buckets) if table.last_batch() >= 0 else like.limit(0)


def _append_new_rows(table: BatchTable, df: DataFrame, key: str, batch_id: int) -> None:
    with _set_aside(df) as (staged_df, buckets):
        table.append(
            staged_df.join(_read_existing_rows(table, buckets, staged_df), key, "anti"),
            batch_id,
        )
