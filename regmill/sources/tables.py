"""Batch and streaming readers for Parquet tables."""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.types import StructType

from regmill.session import get_task_count
from regmill.storage import Folder

MAX_SETTINGS_ROWS = 20_000
BYTES_PER_SLICE = 4 << 20

# Target input size per task in a micro-batch. The batch count scales with the input size, and
# little work is lost if the job is interrupted.
TASK_BYTES = 256 << 20

_COMPLETION_MARKER = "_COMPLETE"


def get_table_folder(spark: SparkSession, data_dir: str, name: str) -> Folder:
    """Return the table's location, `<data_dir>/<name>.parquet`, which may be a file or folder."""
    return Folder.at(spark, data_dir) / f"{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(get_table_folder(spark, data_dir, name).uri)


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a stream, picking up files as they are added."""
    schema = read_table(spark, data_dir, name).schema
    return stream_parquet(get_table_folder(spark, data_dir, name), schema)


def stream_parquet(
    table: Folder, schema: StructType, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a Parquet folder or a single Parquet file in micro-batches of bounded size."""
    reader = table.spark.readStream.schema(schema)
    if files_per_batch is None:
        reader = reader.option(
            "maxBytesPerTrigger", get_task_count(table.spark) * TASK_BYTES
        )
    else:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if table.is_file():
        # The file source rejects a single file path but accepts a glob matching only that file.
        parent, _, name = table.uri.rpartition("/")
        return reader.parquet(f"{parent}/{{{name}}}")
    return reader.parquet(table.uri)


def replay_as_stream(
    table: Folder,
    min_batches: int,
    slices: Folder,
    projection: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Apply a row-wise `projection` to a static table and replay the result in micro-batches.

    A file cannot span micro-batches, so the projected rows are first staged as evenly sized files.
    These are persisted in `slices` so that a restarted query reads the same files. The stream has
    about `min_batches` batches, or more if the table size requires it.
    """
    source_df = table.spark.read.parquet(table.uri)
    size_bytes = table.size_bytes()
    num_tasks = min(
        get_task_count(table.spark), math.ceil(size_bytes / BYTES_PER_SLICE)
    )
    num_batches = max(min_batches, math.ceil(size_bytes / (num_tasks * TASK_BYTES)))
    projected_df = projection(source_df)
    staging_dir = next(
        (
            slices / name
            for name in slices.names()
            if (slices / name / _COMPLETION_MARKER).exists()
        ),
        None,
    )
    if staging_dir is None:
        staging_dir = slices / uuid.uuid4().hex
        rows_per_file = math.ceil(source_df.count() / (num_batches * num_tasks))
        projected_df.write.option("maxRecordsPerFile", rows_per_file).parquet(
            staging_dir.uri
        )
        staging_dir.write_text(_COMPLETION_MARKER)
    return stream_parquet(
        staging_dir,
        projected_df.schema,
        math.ceil(staging_dir.count("*.parquet") / num_batches),
    )


def collect_settings(config_df: DataFrame) -> list[Row]:
    """Collect a configuration table to the driver, raising if it exceeds MAX_SETTINGS_ROWS."""
    rows = config_df.take(MAX_SETTINGS_ROWS + 1)
    if len(rows) > MAX_SETTINGS_ROWS:
        raise ValueError(
            f"a configuration table has more than {MAX_SETTINGS_ROWS} rows"
        )
    return rows
