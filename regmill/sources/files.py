"""Executor-side file access for local and network mounts, HDFS and object stores."""

from __future__ import annotations

import os
import posixpath
import uuid
from collections.abc import Iterator
from datetime import datetime
from urllib.parse import quote

from pyarrow import NativeFile, fs


class FileTree:
    """Access files under a root URI by relative path, rejecting paths that escape the root."""

    def __init__(self, uri: str):
        scheme, _, location = uri.partition(":")
        if scheme == "file":
            self.file_system = fs.LocalFileSystem()
            self.root = "/" + location.lstrip("/")
        else:
            scheme = {"s3a": "s3"}.get(scheme, scheme)
            self.file_system, self.root = fs.FileSystem.from_uri(
                f"{scheme}:{quote(location, '/:@')}"
            )

    def open(self, name: str) -> NativeFile:
        return self.file_system.open_input_file(self.path(name))

    def create(self, name: str) -> NativeFile:
        return self.file_system.open_output_stream(
            self._prepare(name), compression=None
        )

    def entries(self, folder: str) -> Iterator[tuple[str, bool, fs.FileInfo | None]]:
        """Yield (path, is_folder, file_info) for each direct child of `folder` ('' for the root).

        Mounted folders are listed lazily and without metadata, to avoid a stat call per entry.
        Other file systems return metadata as part of the listing.
        """
        base_path, prefix = (
            (self.path(folder), f"{folder}/") if folder else (self.root, "")
        )
        if not isinstance(self.file_system, fs.LocalFileSystem):
            listing = self.file_system.get_file_info(
                fs.FileSelector(base_path, allow_not_found=True)
            )
            yield from (
                (prefix + info.base_name, not info.is_file, info) for info in listing
            )
        elif os.path.isdir(base_path):
            with os.scandir(base_path) as listing:
                yield from (
                    (prefix + entry.name, entry.is_dir(), None) for entry in listing
                )

    def details(self, name: str) -> fs.FileInfo:
        return self.file_system.get_file_info(self.path(name))

    def exists(self, name: str) -> bool:
        return self.details(name).type != fs.FileType.NotFound

    def readable_size(self, name: str) -> int | None:
        """Return the file size in bytes, or None if the file cannot currently be opened."""
        try:
            with self.open(name) as file:
                return file.size()
        except OSError:
            return None

    def add(self, name: str, content: bytes, modified_at: datetime) -> None:
        """Write a file atomically, skipping the write if it already exists."""
        if self.exists(name):
            return
        target_path = self._prepare(name)
        temp_path = posixpath.join(
            posixpath.dirname(target_path), f".{uuid.uuid4().hex}.part"
        )
        with self.file_system.open_output_stream(temp_path, compression=None) as stream:
            stream.write(content)
        if isinstance(self.file_system, fs.LocalFileSystem):
            os.utime(temp_path, (modified_at.timestamp(), modified_at.timestamp()))
        self.file_system.move(temp_path, target_path)

    def move_to(self, target: FileTree, name: str) -> None:
        """Move a file to the same relative path in `target`, unless missing or already present."""
        if self.exists(name) and not target.exists(name):
            self.file_system.move(self.path(name), target._prepare(name))

    def path(self, name: str) -> str:
        if name.startswith("/") or ".." in name.split("/"):
            raise ValueError(f"{name!r} does not lie inside {self.root}")
        return f"{self.root}/{name}"

    def _prepare(self, name: str) -> str:
        path = self.path(name)
        self.file_system.create_dir(posixpath.dirname(path))
        return path
