"""Find row element boundaries within a byte range of an XML file.

This is the executor-side part of the scan. It reads one block at a time and reports only byte
offsets; type conversion and row validation are left to Spark.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple
from xml.parsers import expat

from pyarrow import NativeFile

from regmill.functions.xml_trees import create_parser

BLOCK_BYTES = 1 << 20
SMALL_READ_BYTES = 1 << 13
SPLIT_SEARCH_BYTES = 1 << 18
_BYTE_ORDER_MARK = b"\xef\xbb\xbf"


class XmlParseFailure(NamedTuple):
    """A parse error's reason and byte offset, plus the end offset of the last complete row."""

    reason: str
    offset: int
    unread_from: int


def find_row_tags(block: bytes, row_tag: str) -> Iterator[re.Match[bytes]]:
    """Yield candidate start and end tags of the row element, with any namespace prefix.

    Searching for the local name first is much faster than matching the full pattern at every tag.
    """
    name = re.escape(row_tag.encode())
    attributes_pattern = rb"""(?:\s(?:[^<>"']++|"[^<"]*+"|'[^<']*+')*+|/)?"""
    tag_pattern = re.compile(
        rb"<(/?)(?:[^\s<>/:]++:)?" + name + attributes_pattern + b">"
    )
    search_start = 0
    for name_match in re.finditer(name + rb"[\s/>]", block):
        start = block.rfind(b"<", search_start, name_match.start())
        search_start = name_match.end()
        if start >= 0 and (tag := tag_pattern.match(block, start)):
            yield tag


def guess_split_offset(
    file: NativeFile, row_tag: str, start: int, length: int
) -> int | None:
    """Return the offset of the first likely boundary between two rows in a byte range, if any.

    This is a heuristic: when reading from mid-file, a row tag is indistinguishable from text in a
    comment or from a nested element with the same name.
    """
    buffer = b""
    limit = min(length - 1, SPLIT_SEARCH_BYTES, file.size() - start)
    while len(buffer) < limit:
        read_size = min(len(buffer) + SMALL_READ_BYTES, limit - len(buffer))
        buffer += file.read_at(read_size, start + len(buffer))
        for tag, next_tag in pairwise(find_row_tags(buffer, row_tag)):
            if (tag[1] or tag[0].endswith(b"/>")) and not next_tag[1]:
                return start + tag.end()
    return None


class RowScanner:
    """Single-pass row scanner that begins at `start`, with the `envelope` elements already open.

    The XML parser confirms tags and detects errors. Within a row, its handlers are enabled only
    for candidate row tags, so most of the file is parsed without Python callbacks. Blocks shrink
    near `planned_end` to minimize read-ahead for callers that stop there.
    """

    def __init__(
        self,
        file: NativeFile,
        row_tag: str,
        start: int = 0,
        envelope: Sequence[str] = (),
        planned_end: float = math.inf,
    ):
        self.envelope = list(envelope)
        self.fault: XmlParseFailure | None = None
        self._planned_end = planned_end
        self._file = file
        self._row_tag = row_tag
        self._block, self._block_start = b"", start
        self._depth = 0
        self._rows_started = 0
        self._parser = create_parser()
        opening_tags = "".join(f"<{name}>" for name in envelope).encode()
        self._parser.Parse(opening_tags)
        self._origin = start - len(opening_tags)
        self._last_row_end = start

    def spans(self) -> Iterator[tuple[int, int]]:
        """Yield (start, end) offsets of each outermost row element, up to the first parse error."""
        boundaries = self.boundaries()
        return zip(boundaries, boundaries)

    def boundaries(self) -> Iterator[int]:
        """Yield alternating row start and end offsets."""
        is_blank = self._block_start == 0
        try:
            while self._read_block():
                is_blank = (
                    is_blank and not self._block.removeprefix(_BYTE_ORDER_MARK).strip()
                )
                yield from self._block_boundaries()
            if not is_blank:
                self._parser.Parse(b"", True)
        except expat.ExpatError as error:
            # Omit line and column numbers because they are relative to the start of this scan.
            reason = str(error).partition(": line ")[0]
            offset = max(self._parser.ErrorByteIndex, 0)
            self.fault = XmlParseFailure(
                reason, self._origin + offset, self._last_row_end
            )

    def text(self, start: int, end: int) -> str:
        rel_start = start - self._block_start
        rel_end = end - self._block_start
        is_buffered = rel_start >= 0 and rel_end <= len(self._block)
        data = (
            self._block[rel_start:rel_end]
            if is_buffered
            else self._file.read_at(end - start, start)
        )
        return data.decode(errors="replace")

    def _read_block(self) -> bool:
        self._block_start += len(self._block)
        size = min(
            abs(self._planned_end - self._block_start) + SMALL_READ_BYTES, BLOCK_BYTES
        )
        block = self._file.read_at(size, self._block_start)
        if len(block) == size < BLOCK_BYTES and block.rfind(b"<") <= 0:
            block = self._file.read_at(size := BLOCK_BYTES, self._block_start)
        if self._block_start == 0 and b"\0" in block[:4]:
            raise expat.ExpatError("the file is not in UTF-8")
        # Truncate the block before its last '<' to avoid splitting a tag across blocks.
        last_tag_start = block.rfind(b"<")
        self._block = (
            block[:last_tag_start]
            if len(block) == size and last_tag_start > 0
            else block
        )
        return bool(block)

    def _block_boundaries(self) -> Iterator[int]:
        cursor = 0
        for tag in find_row_tags(self._block, self._row_tag):
            self._feed_between_tags(self._block[cursor : tag.start()])
            cursor = tag.end()
            was_in_row = self._depth > 0
            prev_row_count = self._rows_started
            self._feed(tag[0], self._enter_row_tag, self._leave_row_tag)
            is_row_start = self._rows_started > prev_row_count
            if is_row_start:
                yield self._block_start + tag.start()
            if self._depth == 0 and (is_row_start or was_in_row):
                self._last_row_end = self._block_start + tag.end()
                yield self._last_row_end
        self._feed_between_tags(self._block[cursor:])

    def _feed_between_tags(self, data: bytes) -> None:
        if self._depth:
            self._feed(data, None, None)
        else:
            self._feed(data, self._enter_envelope, self._leave_envelope)

    def _feed(self, data: bytes, on_start, on_end) -> None:
        self._parser.StartElementHandler = on_start
        self._parser.EndElementHandler = on_end
        self._parser.Parse(data)

    def _enter_row_tag(self, name: str, attributes: dict[str, str]) -> None:
        self._rows_started += self._depth == 0
        self._depth += 1

    def _leave_row_tag(self, name: str) -> None:
        self._depth -= 1

    def _enter_envelope(self, name: str, attributes: dict[str, str]) -> None:
        self.envelope.append(name)

    def _leave_envelope(self, name: str) -> None:
        self.envelope.pop()
