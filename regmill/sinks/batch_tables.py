"""Parquet tables with one atomic commit per batch ID, for use in `foreachBatch`.

Each batch is written to a new folder and committed by a marker file naming that folder. Readers
never see a partial batch, and replayed batches are skipped. Nothing is renamed, overwritten or
deleted, so the tables are safe on object stores. The latest commit holds a manifest of live
commits, and readers access only those. Concurrent writers are not supported.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from regmill.operators.skew import rebalance_by
from regmill.storage import Folder

# Number of commits at one level that are compacted into a single commit at the next. This keeps
# the live commit count and write amplification logarithmic in the number of batches.
COMMITS_PER_LEVEL = 4

_MARKERS_PER_FOLDER = 100
_SCHEMA_FILE = "_schema.json"
_LIVE_FILE = "_live.json"


class Commit(NamedTuple):
    """A folder of Parquet files and its live partition values."""

    name: str
    level: int
    partitions: list[str]


class BatchTable:
    """A table that is appended to in batches, optionally partitioned by `partition_by`."""

    def __init__(self, folder: Folder, partition_by: str | None = None):
        self.folder = folder
        self._column = partition_by

    def last_batch(self) -> int:
        """Return the latest committed batch ID, or -1 if there is none."""
        return (
            int(latest_commit.partition("-")[0])
            if (latest_commit := self._newest())
            else -1
        )

    def live_commits(self) -> list[Commit]:
        manifest_json = (
            self._folder_of(latest_commit).read_text(_LIVE_FILE)
            if (latest_commit := self._newest())
            else "[]"
        )
        return [Commit(*fields) for fields in json.loads(manifest_json)]

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append a batch unless it is already committed. Batches must arrive in ID order."""
        if self._has(batch_id):
            return
        retained, to_compact, level, num_peers = (
            self.live_commits(),
            [],
            0,
            COMMITS_PER_LEVEL - 1,
        )
        while [commit.level for commit in retained[-num_peers:]] == [level] * num_peers:
            retained, to_compact, level = (
                retained[:-num_peers],
                retained[-num_peers:] + to_compact,
                level + 1,
            )
        if to_compact:
            df = df.unionByName(self._read(to_compact))
        self._publish([*retained, self._write(self._reduced(df), batch_id, level)])

    def read(self) -> DataFrame:
        return self._read(self.live_commits())

    def read_partitions(self, values: Iterable[object]) -> DataFrame:
        """Read the given partitions without listing any other partition folders."""
        requested = set(map(str, values))
        return self._read(
            [_filter_partitions(c, requested.__contains__) for c in self.live_commits()]
        )

    def _reduced(self, df: DataFrame) -> DataFrame:
        return df

    def _has(self, batch_id: int) -> bool:
        if batch_id > self.last_batch():
            return False
        if not any(
            name.startswith(f"{batch_id:012d}-")
            for name in self._markers(batch_id).names()
        ):
            raise ValueError(
                f"batch {batch_id} is older than the last one in {self.folder}"
            )
        return True

    def _write(self, df: DataFrame, batch_id: int, level: int) -> Commit:
        commit_name = f"{batch_id:012d}-{uuid.uuid4().hex}"
        folder = self._folder_of(commit_name)
        partition_cols = [self._column] if self._column else []
        rebalance_by(df, partition_cols).write.partitionBy(partition_cols).parquet(
            folder.uri
        )
        folder.write_text(_SCHEMA_FILE, df.schema.json())
        entries = (
            entry.partition("=") for entry in (folder.names() if partition_cols else ())
        )
        return Commit(
            commit_name,
            level,
            [value for column, _, value in entries if column == self._column],
        )

    def _publish(self, commits: Sequence[Commit]) -> None:
        commit_name = commits[-1].name
        self._folder_of(commit_name).write_text(_LIVE_FILE, json.dumps(commits))
        self._markers(int(commit_name.partition("-")[0])).write_text(commit_name)

    def _read(self, commits: Sequence[Commit]) -> DataFrame:
        if not (latest_commit := self._newest()):
            raise LookupError(f"nothing has been stored in {self.folder} yet")
        schema = StructType.fromJson(
            json.loads(self._folder_of(latest_commit).read_text(_SCHEMA_FILE))
        )
        paths = [self._folder_of(commit.name).uri for commit in commits]
        if self._column:
            path_partitions = zip(paths, (commit.partitions for commit in commits))
            paths = [
                f"{path}/{self._column}={value}"
                for path, values in path_partitions
                for value in values
            ]
        if not paths:
            return self.folder.spark.createDataFrame([], schema).limit(0)
        reader = self.folder.spark.read.schema(schema).option(
            "basePath", self.folder.uri
        )
        return reader.parquet(*paths).drop("commit")

    def _newest(self) -> str | None:
        marker_root = self.folder / "_commits"
        marker_groups = (
            (marker_root / group).names() for group in reversed(marker_root.names())
        )
        return next((names[-1] for names in marker_groups if names), None)

    def _markers(self, batch_id: int) -> Folder:
        return self.folder / f"_commits/{batch_id // _MARKERS_PER_FOLDER:010d}"

    def _folder_of(self, commit_name: str) -> Folder:
        return self.folder / f"commit={commit_name}"


class MergedTable(BatchTable):
    """A merge-on-read table with one row per distinct value of `keys`.

    `combine` reduces rows to one per key and must return the same result regardless of how they
    were pre-aggregated. Keys must not be null. Each batch is stored as a set of changes without
    looking up existing rows, and `read` merges those changes.
    """

    def __init__(
        self,
        folder: Folder,
        keys: Sequence[str],
        combine: Callable[[DataFrame], DataFrame],
    ):
        super().__init__(folder)
        self._keys = list(keys)
        self._combine = combine

    def read(self) -> DataFrame:
        """Read the table, merging base (oldest, largest) commit rows only for keys with changes."""
        commits = self.live_commits()
        base_df = self._read(commits[:1])
        if len(commits) == 1:
            return base_df
        changes_df = self._read(commits[1:])
        unchanged_df, stale_df = (
            base_df.join(changes_df, self._keys, how) for how in ("anti", "semi")
        )
        return unchanged_df.unionByName(self._combine(stale_df.unionByName(changes_df)))

    def _reduced(self, df: DataFrame) -> DataFrame:
        return self._combine(df)


class PartitionedTable(BatchTable):
    """A table that supports dynamic partition overwrite."""

    def replace(self, df: DataFrame) -> None:
        """Atomically overwrite the partitions present in `df`."""
        new_commit = self._write(df, self.last_batch() + 1, 0)
        previous_commits = (
            _filter_partitions(c, lambda v: v not in new_commit.partitions)
            for c in self.live_commits()
        )
        self._publish(
            [*(commit for commit in previous_commits if commit.partitions), new_commit]
        )

    def partitions(self) -> list[str]:
        """Return the live partition values as strings."""
        return [value for commit in self.live_commits() for value in commit.partitions]


def _filter_partitions(commit: Commit, predicate: Callable[[str], bool]) -> Commit:
    return commit._replace(partitions=list(filter(predicate, commit.partitions)))
