"""A splittable scan of XML files by row element, for batch and streaming queries.

Spark's XML reader assigns each file to a single task. This module splits large files into byte
ranges and reads them in three steps:

1. Each range is parsed speculatively from a guessed first-row offset, until a row boundary matches
   the guessed offset of a later range. The rows of this split are staged on shared storage.
2. Starting from offset 0, splits are chained by matching each end offset to a start offset. Splits
   that start at a wrong guess or after a parse failure are unreachable and are dropped. The chain
   also determines the row numbers.
3. The rows of the remaining splits are returned, and each small file is read as a single split.

The result therefore does not depend on how a file is split. Each file is read and parsed about
once, and a task holds at most one block and the rows of one Arrow batch in memory.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator, Mapping

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BooleanType, StructField, StructType

from regmill.functions.xml import apply_arrow_udf
from regmill.session import get_task_count
from regmill.sources.files import FileTree
from regmill.sources.row_boundaries import (
    XmlParseFailure,
    RowScanner,
    guess_split_offset,
)
from regmill.sources.unread_text import read_error_context
from regmill.storage import Scratch

SPLIT_BYTES = 4 << 20
MAX_RANGES_PER_FILE = 1 << 16
BATCH_CHARACTERS = 1 << 20

_PARSE_FAILURE_SCHEMA = "struct<reason string, offset bigint, unread_from bigint>"
_ROW = f"xml string, row_no bigint, fault {_PARSE_FAILURE_SCHEMA}"
_SPLIT_SCHEMA = f"start bigint, stop bigint, rows bigint, kept_as string, fault {_PARSE_FAILURE_SCHEMA}"


def scan_rows(
    files_df: DataFrame,
    root: str,
    row_tag: str,
    split_bytes: int = SPLIT_BYTES,
    scratch: Scratch | None = None,
    searches: Mapping[str, str] | None = None,
) -> DataFrame:
    """One row per outermost `row_tag` element, plus one for each file that is not well-formed.

    `files` names files below the URI `root` by `stored_as` and gives their `size_bytes`. Its
    columns are kept, and three are added: `xml`, the text as written; `row_no`, the 0-based place
    in the file; and `fault`, which is set only in the extra row that ends a broken file. A file
    that cannot be read fails the scan. `scratch` holds the parts of large files meanwhile.

    Each name in `searches` adds a column that says whether its RE2 pattern occurs in `xml`.
    Searching the batches as they are read costs far less than `rlike` on the rows afterwards.
    """
    spark, searches = files_df.sparkSession, searches or {}
    reader = _SplitReader(root, (scratch or Scratch.new(spark, "scan")).uri, row_tag)
    file_structs_df = files_df.select(F.struct("*").alias("file"))
    is_large = F.col("file.size_bytes") > split_bytes
    large_splits_df = _resolve_splits(
        file_structs_df.where(is_large), reader, split_bytes
    )
    splits_df = large_splits_df.unionByName(
        file_structs_df.where(~is_large), allowMissingColumns=True
    )
    row_schema = StructType.fromDDL(_ROW)
    arrow_schema = to_arrow_schema(row_schema)

    def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in _batch_by_size(reader.rows_of(batch)):
                *columns, split_indices = zip(*rows)
                output_batch = pa.record_batch(
                    list(map(list, columns)), schema=arrow_schema
                )
                for name, pattern in searches.items():
                    matches = pc.match_substring_regex(output_batch["xml"], pattern)
                    output_batch = output_batch.append_column(name, matches)
                yield output_batch.add_column(
                    0, "file", batch["file"].take(list(split_indices))
                )

    match_fields = [StructField(name, BooleanType()) for name in searches]
    rows_df = _distribute_ranges(splits_df).mapInArrow(
        read_splits, StructType([*file_structs_df.schema, *row_schema, *match_fields])
    )
    return rows_df.select("file.*", *row_schema.names, *searches)


def _distribute_ranges(ranges_df: DataFrame) -> DataFrame:
    """Assign a file's consecutive byte ranges to consecutive partitions, round-robin."""
    num_partitions = get_task_count(ranges_df.sparkSession)
    partition_key = F.hash("file.stored_as").cast("long") + F.zeroifnull("range_no")
    return ranges_df.repartitionById(
        num_partitions, F.pmod(partition_key, F.lit(num_partitions)).cast("int")
    )


def _resolve_splits(
    files_df: DataFrame, reader: _SplitReader, split_bytes: int
) -> DataFrame:
    name = F.col("file.stored_as")
    size = F.col("file.size_bytes")
    range_bytes = F.greatest(F.lit(split_bytes), F.ceil(size / MAX_RANGES_PER_FILE))
    envelope = apply_arrow_udf(reader.envelope, "array<string>", name)
    ranges_df = files_df.withColumn("envelope", envelope).select(
        "*",
        F.explode(F.sequence(F.lit(0), F.floor((size - 1) / range_bytes))).alias(
            "range_no"
        ),
    )
    split = apply_arrow_udf(
        reader.cut_part, _SPLIT_SCHEMA, name, "range_no", range_bytes, "envelope"
    )
    splits_df = _distribute_ranges(ranges_df).select(
        name, "file", "range_no", split.alias("part")
    )
    schema = StructType(list(splits_df.schema.fields)).add("first_row_no", "long")
    # Input timestamps carry the session time zone, but output timestamps must be cast to UTC.
    arrow_schema = to_arrow_schema(schema)
    splits_by_file = splits_df.repartition(
        get_task_count(files_df.sparkSession), "stored_as"
    ).groupBy("stored_as")
    return splits_by_file.applyInArrow(
        lambda group: _filter_reachable_splits(group).cast(arrow_schema), schema
    ).drop("stored_as")


def _filter_reachable_splits(candidates: pa.Table) -> pa.Table:
    """Return a file's splits that are reachable from offset 0, with their first row numbers."""
    splits = candidates["part"].to_pylist()
    index_by_start = {
        split["start"]: index for index, split in enumerate(splits) if split
    }
    reachable_indices, first_row_numbers = [], []
    offset = row_count = 0
    while offset is not None:
        index = index_by_start[offset]
        reachable_indices.append(index)
        first_row_numbers.append(row_count)
        offset = splits[index]["stop"]
        row_count = row_count + splits[index]["rows"]
    return candidates.take(reachable_indices).append_column(
        "first_row_no", pa.array(first_row_numbers)
    )


def _batch_by_size(rows: Iterable[tuple]) -> Iterator[list[tuple]]:
    """Yield batches of about BATCH_CHARACTERS, measured by the length of each row's first field."""
    batch, char_count = [], 0
    for row in rows:
        batch.append(row)
        char_count += len(row[0])
        if char_count >= BATCH_CHARACTERS:
            yield batch
            batch, char_count = [], 0
    if batch:
        yield batch


class _SplitReader:
    """Performs the scan's file I/O on executors."""

    def __init__(self, root: str, scratch: str, row_tag: str):
        self._files = FileTree(root)
        self._kept = FileTree(scratch)
        self._row_tag = row_tag

    def envelope(self, name: str) -> list[str]:
        """Return the ancestor tags of a file's first row, or an empty list if it has no rows."""
        with self._files.open(name) as file:
            scanner = RowScanner(file, self._row_tag, planned_end=0)
            return [] if next(scanner.boundaries(), None) is None else scanner.envelope

    def cut_part(
        self, name: str, range_no: int, range_bytes: int, envelope: list[str]
    ) -> tuple | None:
        """Stage the split that starts in a byte range, if any, and return its metadata.

        The stop offset is null if the split ends at a parse failure or at the end of the file.
        """
        if range_no and not envelope:
            return None
        with self._files.open(name) as file:
            start = (
                guess_split_offset(
                    file, self._row_tag, range_no * range_bytes, range_bytes
                )
                if range_no
                else 0
            )
            if start is None:
                return None
            open_tags = envelope if start else ()
            scanner = RowScanner(
                file, self._row_tag, start, open_tags, (range_no + 1) * range_bytes
            )
            stop = None

            def iter_xml_rows() -> Iterator[tuple[str]]:
                nonlocal stop
                current_range, next_split_offset = range_no, None
                for row_start, row_end in scanner.spans():
                    yield (scanner.text(row_start, row_end),)
                    if envelope and row_end // range_bytes > current_range:
                        current_range = row_end // range_bytes
                        next_split_offset = guess_split_offset(
                            file,
                            self._row_tag,
                            current_range * range_bytes,
                            range_bytes,
                        )
                    if row_end == next_split_offset and scanner.envelope == envelope:
                        stop = row_end
                        return

            staged_name, row_count = self._set_aside(iter_xml_rows())
            return start, stop, row_count, staged_name, scanner.fault

    def rows_of(self, batch: pa.RecordBatch) -> Iterator[tuple]:
        """Yield each row's XML, row number, parse failure and file or split index in `batch`."""
        names = batch["file"].field("stored_as").to_pylist()
        splits = zip(
            names, batch["part"].to_pylist(), batch["first_row_no"].to_pylist()
        )
        for split_index, (name, split, first_row_no) in enumerate(splits):
            xml_rows = (
                self._kept_texts(name, split) if split else self._file_texts(name)
            )
            for row_no, (xml, failure) in enumerate(xml_rows, start=first_row_no or 0):
                yield xml, row_no, failure, split_index

    def _set_aside(self, xml_rows: Iterable[tuple[str]]) -> tuple[str, int]:
        """Stage rows in a Parquet file and return its name and row count.

        Each task attempt writes a uniquely named file, so retries are safe.
        """
        name = f"{uuid.uuid4().hex}.parquet"
        schema = pa.schema({"xml": pa.string()})
        row_count = 0
        with self._kept.create(name) as file, pq.ParquetWriter(file, schema) as writer:
            for rows in _batch_by_size(xml_rows):
                writer.write_batch(
                    pa.record_batch([[xml for (xml,) in rows]], schema=schema)
                )
                row_count += len(rows)
        return name, row_count

    def _kept_texts(
        self, name: str, split: dict
    ) -> Iterator[tuple[str, XmlParseFailure | None]]:
        with self._kept.open(split["kept_as"]) as file:
            staged_file = pq.ParquetFile(file)
            for row_group in range(staged_file.num_row_groups):
                yield from (
                    (xml, None)
                    for xml in staged_file.read_row_group(row_group)["xml"].to_pylist()
                )
        if split["fault"]:
            failure = XmlParseFailure(**split["fault"])
            with self._files.open(name) as file:
                yield read_error_context(file, failure), failure

    def _file_texts(self, name: str) -> Iterator[tuple[str, XmlParseFailure | None]]:
        with self._files.open(name) as file:
            scanner = RowScanner(file, self._row_tag)
            yield from ((scanner.text(*span), None) for span in scanner.spans())
            if scanner.fault:
                yield read_error_context(file, scanner.fault), scanner.fault
