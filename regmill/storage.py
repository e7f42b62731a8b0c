"""Helpers for folders on shared storage and per-run scratch space."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from dataclasses import dataclass, field, replace
from functools import cache
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from regmill.session import is_local

CHECKPOINT_DIR = "spark.checkpoint.dir"

_RUN_FOLDER = f"regmill-{uuid.uuid4().hex}"


@dataclass(frozen=True)
class Folder:
    """A path on any file system accessible to Spark, identified by its fully qualified URI."""

    spark: SparkSession = field(compare=False, repr=False)
    uri: str

    @staticmethod
    def at(spark: SparkSession, path: str) -> Folder:
        """Resolve `path` as Spark would, against the cluster's default file system."""
        file_system, hadoop_path = Folder(spark, str(path))._resolve()
        return Folder(spark, file_system.makeQualified(hadoop_path).toString())

    def __truediv__(self, name: str) -> Self:
        if ".." in name.split("/"):
            raise ValueError(f"{name!r} does not lie inside {self.uri}")
        return replace(self, uri=f"{self.uri}/{name.strip('/')}")

    def __str__(self) -> str:
        return self.uri

    def exists(self) -> bool:
        file_system, path = self._resolve()
        return file_system.exists(path)

    def is_file(self) -> bool:
        file_system, path = self._resolve()
        return file_system.isFile(path)

    def size_bytes(self) -> int:
        file_system, path = self._resolve()
        return file_system.getContentSummary(path).getLength()

    def names(self) -> list[str]:
        """Return the sorted names of direct children, or an empty list if the folder is missing."""
        file_system, path = self._resolve()
        if not file_system.exists(path):
            return []
        return sorted(
            status.getPath().getName() for status in file_system.listStatus(path)
        )

    def count(self, pattern: str) -> int:
        """Count the direct children whose names match a glob pattern."""
        file_system, path = self._resolve()
        glob_filter = getattr(
            self.spark.sparkContext._jvm, "org.apache.hadoop.fs.GlobFilter"
        )(pattern)
        return (
            len(file_system.listStatus(path, glob_filter))
            if file_system.exists(path)
            else 0
        )

    def move_into(self, parent: Folder) -> None:
        """Move the folder into `parent`, keeping its name. Fails if the target already exists."""
        file_system, path = self._resolve()
        target = parent.create() / path.getName()
        if target.exists() or not file_system.rename(path, target._resolve()[1]):
            raise OSError(f"{self.uri} cannot be moved to {target.uri}")

    def create(self) -> Self:
        file_system, path = self._resolve()
        file_system.mkdirs(path)
        return self

    def write_text(self, name: str, text: str = "") -> str:
        """Write a small text file and return its URI. Fails if the file already exists."""
        target = self / name
        file_system, path = target._resolve()
        stream = file_system.create(path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        return target.uri

    def read_text(self, name: str) -> str:
        file_system, path = (self / name)._resolve()
        stream = file_system.open(path)
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def _resolve(self):
        sc = self.spark.sparkContext
        path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")(self.uri)
        return path.getFileSystem(sc._jsc.hadoopConfiguration()), path


@dataclass(frozen=True)
class Scratch(Folder):
    """A temporary folder created by this run. The library only deletes from these folders."""

    def __post_init__(self) -> None:
        if _RUN_FOLDER not in self.uri.split("/"):
            raise ValueError(f"{self.uri} was not made by this run")

    @staticmethod
    def of_run(spark: SparkSession) -> Scratch:
        """Return this process's scratch root, under the cluster's shared checkpoint directory."""
        return Scratch(spark, (_get_shared_root(spark) / _RUN_FOLDER).uri)

    @staticmethod
    def new(spark: SparkSession, label: str) -> Scratch:
        """Return a uniquely named scratch folder; `label` is only a human-readable prefix."""
        return Scratch.of_run(spark) / f"{label}-{uuid.uuid4().hex}"

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.discard()

    def store(self, df: DataFrame) -> DataFrame:
        """Write `df` as Parquet and read it back, to truncate lineage and survive executor loss."""
        df.write.parquet(self.uri)
        return df.sparkSession.read.schema(df.schema).parquet(self.uri)

    def discard(self) -> None:
        """Delete the folder. DataFrames that read from it can no longer be computed."""
        file_system, path = self._resolve()
        file_system.delete(path, True)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Compute `df` once and persist it to a scratch table on shared storage."""
    return Scratch.new(df.sparkSession, label).store(df)


def _get_shared_root(spark: SparkSession) -> Folder:
    root = spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    if root is None:
        if not is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR} to a folder that all executors can reach"
            )
        root = _get_local_root()
    return Folder.at(spark, root)


@cache
def _get_local_root() -> str:
    """Return a temporary directory URI for local sessions without a checkpoint directory."""
    temp_dir = tempfile.mkdtemp(prefix="regmill-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return f"file://{temp_dir}"
