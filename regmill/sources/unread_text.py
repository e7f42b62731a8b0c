"""Chunk the unparsed text after a malformed file's last complete row and recover rows from it.

This text can run to gigabytes, so it is always stored and processed in chunks.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from regmill.functions.xml import apply_arrow_udf
from regmill.session import get_task_count
from regmill.sources.files import FileTree
from regmill.sources.row_boundaries import (
    SMALL_READ_BYTES,
    XmlParseFailure,
    find_row_tags,
)

CHUNK_BYTES = 1 << 20

# Opening and closing delimiters of comments and CDATA sections, in which tags are ignored.
_VERBATIM_DELIMITERS = {"<!--": "-->", "<![CDATA[": "]]>"}
_START, _END, _EMPTY = "start", "end", "empty"

_MARKERS_SCHEMA = "array<struct<start bigint, end bigint, kind string>>"
_SPAN_COLUMNS = ("row_no", "first_chunk", "start", "last_chunk", "end")
_SPANS_PER_BATCH = 10_000


def read_error_context(file: pa.NativeFile, failure: XmlParseFailure) -> str:
    """Return the chunk of unparsed text leading up to the parse error (usually the entire text)."""
    chunk_no = max(failure.offset - 1 - failure.unread_from, 0) // CHUNK_BYTES
    chunk = file.read_at(CHUNK_BYTES, failure.unread_from + chunk_no * CHUNK_BYTES)
    return chunk.decode(errors="replace")


def with_chunks(files_df: DataFrame, root: str) -> DataFrame:
    """Explode each file's unparsed bytes into rows with `chunk_no`, `chunk_offset` and `content`.

    `files_df` must have `stored_as`, `size_bytes` and `unread_from` columns. Each file produces at
    least one chunk. Chunks end before a '<' to avoid splitting a tag.
    """
    tree = FileTree(root)

    def read_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (batch[i : i + 1] for batch in batches for i in range(len(batch))):
            (chunk,) = row.select(["stored_as", "unread_from", "chunk_no"]).to_pylist()
            name, unread_from, chunk_no = chunk.values()
            with tree.open(name) as file:
                start, end = (
                    _find_chunk_start(file, unread_from, n)
                    for n in (chunk_no, chunk_no + 1)
                )
                content = pa.array([file.read_at(end - start, start)])
            row_with_offset = row.append_column("chunk_offset", pa.array([start]))
            yield row_with_offset.append_column("content", content)

    last_byte = F.greatest(F.col("size_bytes") - F.col("unread_from") - 1, F.lit(0))
    chunk_numbers = F.explode(F.sequence(F.lit(0), F.floor(last_byte / CHUNK_BYTES)))
    chunks_df = files_df.withColumn("chunk_no", chunk_numbers)
    output_schema = (
        StructType(list(chunks_df.schema))
        .add("chunk_offset", "long")
        .add("content", "binary")
    )
    repartitioned_df = chunks_df.repartition(
        get_task_count(files_df.sparkSession), "stored_as", "chunk_no"
    )
    return repartitioned_df.mapInArrow(read_chunks, output_schema)


def extract_closed_rows(chunks_df: DataFrame, row_tag: str) -> DataFrame:
    """Return `file_path`, `row_no` and `xml` for each closed outermost row element in the chunks.

    Row numbering starts at `first_row_no` in `chunks_df`. The XML need not be well-formed: start
    and end row tags are paired, ignoring comments and CDATA. Chunks are scanned in parallel; only
    the tag offsets of each file are processed sequentially in a single task.
    """

    def find_chunk_markers(content: bytes, offset: int) -> list[tuple]:
        return [
            (offset + start, offset + end, kind)
            for start, end, kind in _find_markers(content, row_tag)
        ]

    marker_cols = F.inline(
        apply_arrow_udf(find_chunk_markers, _MARKERS_SCHEMA, "content", "chunk_offset")
    )
    markers_df = chunks_df.select("file_path", "first_row_no", "chunk_no", marker_cols)
    span_schema = ", ".join(
        ["file_path string", *(f"{name} bigint" for name in _SPAN_COLUMNS)]
    )
    sorted_df = markers_df.repartition("file_path").sortWithinPartitions(
        "file_path", "start"
    )
    spans_df = (
        sorted_df.mapInArrow(_build_span_batches, span_schema)
        .withColumn("chunk_no", F.explode(F.sequence("first_chunk", "last_chunk")))
        .groupBy("file_path", "chunk_no")
        .agg(F.collect_list(F.struct("row_no", "start", "end")).alias("spans"))
    )
    rel_start = F.greatest(F.col("start") - F.col("chunk_offset"), F.lit(0))
    rel_end = F.least(F.col("end") - F.col("chunk_offset"), F.length("content"))
    fragment = F.struct(
        "chunk_no",
        F.col("content").substr(rel_start + 1, rel_end - rel_start).alias("bytes"),
    )
    fragments = F.sort_array(F.collect_list("piece"))["bytes"]
    row_xml = F.aggregate(fragments, F.lit(b""), lambda acc, x: F.concat(acc, x))
    return (
        chunks_df.join(spans_df, ["file_path", "chunk_no"])
        .select("file_path", "chunk_no", "chunk_offset", "content", F.inline("spans"))
        .select("file_path", "row_no", fragment.alias("piece"))
        .groupBy("file_path", "row_no")
        .agg(row_xml.alias("xml"))
    )


def _find_chunk_start(file: pa.NativeFile, unread_from: int, chunk_no: int) -> int:
    nominal_start = min(unread_from + chunk_no * CHUNK_BYTES, file.size())
    search_end = (
        min(nominal_start + CHUNK_BYTES, file.size()) if chunk_no else nominal_start
    )
    for offset in range(nominal_start, search_end, SMALL_READ_BYTES):
        if (tag_index := file.read_at(SMALL_READ_BYTES, offset).find(b"<")) >= 0:
            return offset + tag_index
    return nominal_start


def _find_markers(content: bytes, row_tag: str) -> Iterator[tuple[int, int, str]]:
    for tag in find_row_tags(content, row_tag):
        yield *tag.span(), (
            _END if tag[1] else _EMPTY if tag[0].endswith(b"/>") else _START
        )
    for delimiter in (*_VERBATIM_DELIMITERS, *_VERBATIM_DELIMITERS.values()):
        yield from (
            (*match.span(), delimiter)
            for match in re.finditer(re.escape(delimiter.encode()), content)
        )


def _build_span_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    markers = (
        marker for batch in batches for marker in zip(*batch.to_pydict().values())
    )
    spans = (
        (path, row_no, *span)
        for (path, first_row_no), file_markers in groupby(markers, itemgetter(0, 1))
        for row_no, span in enumerate(
            _match_row_boundaries(marker[2:] for marker in file_markers),
            start=first_row_no,
        )
    )
    while span_batch := list(islice(spans, _SPANS_PER_BATCH)):
        yield pa.record_batch(
            list(map(list, zip(*span_batch))), ["file_path", *_SPAN_COLUMNS]
        )


def _match_row_boundaries(
    markers: Iterable[tuple],
) -> Iterator[tuple[int, int, int, int]]:
    """Yield (first_chunk, start, last_chunk, end) for each outermost row element in one file."""
    depth = 0
    closing_delimiter = None
    cursor = 0
    row_start = ()
    for chunk_no, start, end, kind in markers:
        if start < cursor or (closing_delimiter and kind != closing_delimiter):
            continue
        closing_delimiter = _VERBATIM_DELIMITERS.get(kind)
        cursor = end
        if kind in (_START, _EMPTY):
            row_start = row_start if depth else (chunk_no, start)
            depth += 1
        if kind in (_END, _EMPTY) and depth:
            depth -= 1
            if not depth:
                yield *row_start, chunk_no, end
