"""Landing folder discovery and file arrival logs.

Spark's file source lists files on the driver, tracks them all in driver memory and skips empty
files. The loader therefore streams from an arrivals table instead, which is populated by a
distributed listing or directly by the upstream producer.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import islice

import pyarrow as pa
from pyarrow.fs import FileInfo
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from regmill.functions.xml import apply_arrow_udf
from regmill.session import get_task_count
from regmill.sources.files import FileTree
from regmill.sources.tables import TASK_BYTES, stream_parquet
from regmill.storage import Folder, materialize

FILE_COLUMNS = ("file_path", "file_name", "file_modification_time")
ARRIVAL_SCHEMA = (
    StructType()
    .add("file_path", "string")
    .add("file_name", "string")
    .add("file_modification_time", "timestamp")
    .add("stored_as", "string")
    .add("size_bytes", "long")
)
ARRIVALS_PER_PAGE = 10_000

_LOG_PARTITION_SCHEMA = "recorded_on date, page bigint"
_FILE_STAT_SCHEMA = "size_bytes bigint, modified_micros bigint"
_LISTING_ENTRY_SCHEMA = (
    f"stored_as string, is_folder boolean, details struct<{_FILE_STAT_SCHEMA}>"
)
# Matches marker files, checksums, in-progress uploads and Hadoop's temporary job folder.
_HIDDEN_PATH_PATTERN = r"(^|/)([._][^/]*$|_temporary/)|\._COPYING_$"
# Matches empty, "." and ".." path segments, which could resolve to a different folder.
_UNSAFE_SEGMENT_PATTERN = r"(?<![^/])\.{0,2}(?![^/])"


@dataclass(frozen=True)
class FileArea:
    """A landing or archive folder whose files are identified by volume-relative paths."""

    volume: Folder
    path: str

    @property
    def folder(self) -> Folder:
        return self.volume / self.path

    @property
    def _prefix(self) -> str:
        return f"{self.path.strip('/')}/"

    def listing(self) -> DataFrame:
        """Recursively list all files currently in this area.

        Folders are listed in parallel, one level at a time. File metadata is then fetched in
        parallel.
        """
        spark = self.volume.spark
        tree = FileTree(self.folder.uri)
        entry_type = to_arrow_type(StructType.fromDDL(_LISTING_ENTRY_SCHEMA))

        def list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            entries = (
                (name, is_folder, info and _get_file_stat(info))
                for batch in batches
                for folder in batch["stored_as"].to_pylist()
                for name, is_folder, info in tree.entries(folder)
            )
            while page := list(islice(entries, ARRIVALS_PER_PAGE)):
                yield pa.RecordBatch.from_struct_array(pa.array(page, entry_type))

        def stat_file(name: str, cached_stat: dict | None) -> dict | tuple | None:
            return cached_stat or _get_file_stat(tree.details(name))

        level_dfs = []
        folders_df = spark.range(1, numPartitions=1).select(
            F.lit("").alias("stored_as")
        )
        while not level_dfs or not level_dfs[-1].where("is_folder").isEmpty():
            level_dfs.append(
                materialize(
                    folders_df.mapInArrow(list_folders, _LISTING_ENTRY_SCHEMA),
                    "listing",
                )
            )
            folders_df = _repartition_by_path(level_dfs[-1].where("is_folder"))
        files_df = _repartition_by_path(
            reduce(DataFrame.union, level_dfs).where("NOT is_folder")
        )
        files_df = files_df.withColumn(
            "details",
            apply_arrow_udf(stat_file, _FILE_STAT_SCHEMA, "stored_as", "details"),
        )
        return (
            materialize(files_df, "listing")
            .where("details IS NOT NULL")
            .select(
                F.concat(F.lit(self._prefix), "stored_as").alias("file_path"),
                F.substring_index("stored_as", "/", -1).alias("file_name"),
                F.timestamp_micros("details.modified_micros").alias(
                    "file_modification_time"
                ),
                "stored_as",
                "details.size_bytes",
            )
        )

    def submissions(self) -> DataFrame:
        """List files, excluding hidden files and in-progress writes."""
        return self.listing().where(~F.col("stored_as").rlike(_HIDDEN_PATH_PATTERN))

    def unpack(self, files_df: DataFrame) -> DataFrame:
        """Return an arrivals DataFrame that writes each row's `content` to a file when evaluated.

        Writes are idempotent, so recomputation (for example after executor loss) is safe.
        """
        tree = FileTree(self.folder.uri)

        def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                columns = batch.select(
                    ["stored_as", "content", "file_modification_time"]
                ).columns
                for name, content, modified_at in zip(*columns):
                    tree.add(name.as_py(), content.as_buffer(), modified_at.as_py())
                yield batch.drop_columns(["content"])

        path = F.col("file_path")
        stripped_path = F.substr(path, F.lit(len(self._prefix) + 1))
        relative_path = F.when(path.startswith(self._prefix), stripped_path).otherwise(
            path
        )
        return files_df.select(
            *FILE_COLUMNS,
            F.regexp_replace(relative_path, _UNSAFE_SEGMENT_PATTERN, "%$0").alias(
                "stored_as"
            ),
            F.octet_length("content").cast("long").alias("size_bytes"),
            "content",
        ).mapInArrow(write_files, ARRIVAL_SCHEMA)


def find_readable_files(files_df: DataFrame, *areas: FileArea) -> DataFrame:
    """Filter to currently readable files, adding each volume-relative path as `found_at`.

    Prefer a copy with the expected size, breaking ties by the order of `areas`.
    """
    trees = {area.path.strip("/"): FileTree(area.folder.uri) for area in areas}

    def locate_file(name: str, expected_size: int) -> tuple[str | None, int]:
        candidates = []
        for path, tree in trees.items():
            if (size := tree.readable_size(name)) == expected_size:
                return f"{path}/{name}", size
            if size is not None:
                candidates.append((f"{path}/{name}", size))
        return candidates[0] if candidates else (None, expected_size)

    location = apply_arrow_udf(
        locate_file, "found_at string, size_bytes bigint", "stored_as", "size_bytes"
    )
    other_cols = files_df.drop("size_bytes").columns
    return (
        _repartition_by_path(files_df)
        .select(*other_cols, F.inline(F.array(location)))
        .where("found_at IS NOT NULL")
    )


@dataclass(frozen=True)
class FileLog:
    """An append-only table with one row per file, keyed by path.

    The schema is ARRIVAL_SCHEMA plus any `further_columns`.
    """

    table: Folder
    further_columns: str = ""

    def read(self) -> DataFrame:
        """Return a snapshot of the log that excludes files recorded after this call."""
        log_df = self.table.spark.read.schema(self._schema).parquet(
            self.table.create().uri
        )
        return log_df.select(*self._columns)

    def stream(self, pages_per_batch: int | None = None) -> DataFrame:
        """Stream the log, by default reading one page (Parquet file) per task per micro-batch."""
        pages_per_batch = pages_per_batch or get_task_count(self.table.spark)
        log_df = stream_parquet(self.table.create(), self._schema, pages_per_batch)
        return log_df.select(*self._columns)

    def unknown(self, files_df: DataFrame, join_key: str = "stored_as") -> DataFrame:
        return (
            files_df.join(self.read(), join_key, "left_anti")
            if self.table.names()
            else files_df
        )

    def record(self, files_df: DataFrame) -> None:
        """Append files that are not already in the log. Safe to retry after a crash."""
        self._append(self.unknown(files_df), F.lit(0))

    def append_pages(self, files_df: DataFrame) -> None:
        """Append `files_df` in pages that each reference about TASK_BYTES of file content."""

        def assign_page_numbers(size_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            total_bytes = 0
            for batch in size_batches:
                cumulative_bytes = total_bytes + batch.to_numpy().cumsum()
                total_bytes = cumulative_bytes[-1]
                yield pa.array(cumulative_bytes // TASK_BYTES)

        # Each task numbers its pages independently and writes its own files.
        sorted_df = files_df.hint("rebalance").sortWithinPartitions(
            "file_modification_time"
        )
        self._append(
            sorted_df,
            F.arrow_udf(assign_page_numbers, "long").asNondeterministic()("size_bytes"),
        )

    @property
    def _schema(self) -> StructType:
        extra_fields = StructType.fromDDL(
            ", ".join(filter(None, (self.further_columns, _LOG_PARTITION_SCHEMA)))
        )
        return StructType([*ARRIVAL_SCHEMA, *extra_fields])

    @property
    def _columns(self) -> list[str]:
        return self._schema.names[:-2]

    def _append(self, files_df: DataFrame, page: Column) -> None:
        """Append with a partitioned write, so no empty page triggers every downstream stream."""
        partition_cols = {"recorded_on": F.current_date(), "page": page.cast("long")}
        writer = (
            files_df.select(*self._columns)
            .withColumns(partition_cols)
            .write.partitionBy(*partition_cols)
        )
        writer.option("maxRecordsPerFile", ARRIVALS_PER_PAGE).parquet(
            self.table.uri, mode="append"
        )


def _repartition_by_path(files_df: DataFrame) -> DataFrame:
    return files_df.repartition(get_task_count(files_df.sparkSession), "stored_as")


def _get_file_stat(info: FileInfo) -> tuple[int, int] | None:
    return (info.size, (info.mtime_ns or 0) // 1_000) if info.is_file else None
