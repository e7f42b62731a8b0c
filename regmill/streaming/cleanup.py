"""Archives or purges processed files from a landing folder after their retention period."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from datetime import datetime, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regmill.session import get_task_count
from regmill.settings import RETENTION_TIMESTAMP_COLUMNS, RegimeSettings
from regmill.sources.files import FileTree
from regmill.sources.landing import FileArea, FileLog
from regmill.storage import Scratch


def find_expired_files(
    landing: FileArea, loaded_df: DataFrame, now: datetime, settings: RegimeSettings
) -> DataFrame:
    """Return the landing files that are in `loaded_df` and past their retention period.

    Files whose size has changed since they were loaded are excluded.
    """
    retention_start = F.col(RETENTION_TIMESTAMP_COLUMNS[settings.retention_from])
    expired_df = loaded_df.filter(
        retention_start <= F.lit(now - timedelta(days=settings.retention_days))
    )
    return landing.listing().join(expired_df, ["stored_as", "size_bytes"], "left_semi")


def archive(expired_df: DataFrame, landing: FileArea, processed: FileArea) -> None:
    """Move files to the archive, preserving relative paths and never overwriting existing files."""
    source = FileTree(landing.folder.uri)
    target = FileTree(processed.folder.uri)
    _for_each_file(expired_df, lambda name: source.move_to(target, name))


def purge(expired_df: DataFrame, landing: FileArea, purge_list: FileLog) -> None:
    """Delete files if this run created the landing folder; otherwise record them for deletion.

    Submissions are legal records, so the library never deletes any that it did not write itself.
    `purge_list` is a table consumed by the storage owner's own deletion job.
    """
    if not isinstance(landing.folder, Scratch):
        purge_list.record(expired_df)
        return
    file_tree = FileTree(landing.folder.uri)

    def delete_if_exists(name: str) -> None:
        if file_tree.exists(name):
            file_tree.file_system.delete_file(file_tree.path(name))

    _for_each_file(expired_df, delete_if_exists)


def _for_each_file(files_df: DataFrame, action: Callable[[str], None]) -> None:
    """Apply `action` to each file on executors. Tasks can be retried, so it must be idempotent."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name in batch["stored_as"].to_pylist():
                action(name)
            yield batch

    paths_df = files_df.select("stored_as").repartition(
        get_task_count(files_df.sparkSession), "stored_as"
    )
    paths_df.mapInArrow(process_batches, paths_df.schema).write.format("noop").mode(
        "append"
    ).save()
