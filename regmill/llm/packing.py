"""Pack documents into fixed-capacity training sequences without unnecessary splits.

`chunk_documents` tokenizes and chunks the text, `assign_chunks_to_sequences` assigns each chunk to
a sequence, and `assemble_sequences` concatenates the token ids. Only the length histogram is
collected to the driver. The packing solution is broadcast as a slot table, and chunks of each
length are assigned to slots by rank.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regmill.llm.configuration_lp import Configuration, PackingSolver
from regmill.llm.tokenizing import ID_BYTES, Encoder
from regmill.llm.words import iter_blocks, sizes_to_offsets, concat_ranges
from regmill.session import get_task_count
from regmill.storage import materialize

_SLOT_FIELDS = ("first_rank", "first_sequence", "per_sequence", "first_offset")


def chunk_documents(
    documents: DataFrame, tokenizer_path: str | Path, capacity: int, eos_token_id: int
) -> DataFrame:
    """Tokenize documents into chunks with columns `doc_id`, `piece`, `start`, `length` and `ids`.

    `eos_token_id` is appended to every document, so null or empty text yields one chunk of length 1.
    Only documents longer than `capacity` are split, and only the first chunk may be shorter than
    `capacity`. `ids` holds little-endian uint32 token ids. Each row is treated as a document, even
    if its id is duplicated or null. Other columns are ignored.
    """
    if capacity < 1:
        raise ValueError("a sequence must hold at least one token")
    encoder = Encoder(Path(tokenizer_path).read_text(encoding="utf-8"))

    def tokenize_and_chunk(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in iter_blocks(batch["text"]):
                ids, bounds = encoder.encode(batch["text"][block])
                ids_with_eos = np.insert(ids, bounds[1:], eos_token_id).astype(
                    "<u4", copy=False
                )
                yield _build_chunk_batch(
                    batch["doc_id"][block], ids_with_eos, np.diff(bounds) + 1, capacity
                )

    texts = documents.select("doc_id", F.col("text").cast("string").alias("text"))
    schema = (
        f"doc_id {texts.dtypes[0][1]}, piece int, start long, length long, ids binary"
    )
    return texts.mapInArrow(tokenize_and_chunk, schema)


def assign_chunks_to_sequences(
    chunks: DataFrame, capacity: int, solver: PackingSolver = PackingSolver()
) -> DataFrame:
    """Add `sequence_id` and `offset` columns to rows with `doc_id`, `piece` and `length`.

    Sequences are numbered from 0 and filled contiguously from offset 0. Chunks of equal length are
    interchangeable, and duplicate rows each get their own position. Raises ValueError if a length
    is null or outside [1, `capacity`]. Other columns are preserved, but existing `sequence_id` and
    `offset` columns are replaced.
    """
    chunks = materialize(chunks.drop("sequence_id", "offset"), "pieces")
    slots = _build_slot_table(solver.pack(_compute_length_histogram(chunks, capacity)))
    slots_df = chunks.sparkSession.createDataFrame(slots)
    # Safe to broadcast: one row per length, and solver iterations bound the configuration count.
    assigned = (
        _rank_within_length(chunks)
        .join(F.broadcast(slots_df), "length")
        .withColumn("slot", F.lit(0))
    )
    max_slots = max(map(len, slots["first_rank"]), default=0)
    for bit in reversed(range(max_slots.bit_length())):  # Unrolled binary search
        candidate_slot = F.col("slot") + (1 << bit)
        can_advance = F.get("first_rank", candidate_slot) <= F.col("rank")
        assigned = assigned.withColumn(
            "slot", F.when(can_advance, candidate_slot).otherwise(F.col("slot"))
        )
    first_rank, first_sequence, per_sequence, first_offset = (
        F.get(name, "slot") for name in _SLOT_FIELDS
    )
    rank_in_slot = F.col("rank") - first_rank
    return assigned.select(
        "row.*",
        (first_sequence + F.call_function("div", rank_in_slot, per_sequence)).alias(
            "sequence_id"
        ),
        (first_offset + rank_in_slot % per_sequence * F.col("length")).alias("offset"),
    )


def assemble_sequences(assigned_chunks: DataFrame) -> DataFrame:
    """Concatenate token `ids` per `sequence_id`, listing chunk `doc_ids` and `offsets` in order."""
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    return (
        assigned_chunks.groupBy("sequence_id")
        .agg(sorted_chunks)
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def _build_chunk_batch(
    doc_ids: pa.Array, ids: np.ndarray, doc_lengths: np.ndarray, capacity: int
) -> pa.RecordBatch:
    chunk_counts = -(-doc_lengths // capacity)
    doc_indices = np.repeat(np.arange(len(doc_lengths)), chunk_counts)
    chunk_indices = concat_ranges(np.zeros_like(chunk_counts), chunk_counts)
    ends = (doc_lengths - (chunk_counts - 1) * capacity)[
        doc_indices
    ] + chunk_indices * capacity
    starts = np.maximum(ends - capacity, 0)
    offsets = (sizes_to_offsets(ends - starts) * ID_BYTES).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(ids)]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": chunk_indices.astype(np.int32),
            "start": starts,
            "length": ends - starts,
            "ids": pa.Array.from_buffers(pa.binary(), len(doc_indices), buffers),
        }
    )


def _compute_length_histogram(chunks: DataFrame, capacity: int) -> np.ndarray:
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    counts = dict(chunks.groupBy(valid_length).count().collect())
    if None in counts:
        raise ValueError(f"{counts[None]} pieces have no length from 1 to {capacity}")
    return np.array([counts.get(length, 0) for length in range(capacity + 1)], np.int64)


def _rank_within_length(chunks: DataFrame) -> DataFrame:
    """Return each chunk as a `row` struct, with its `length` and `rank` among chunks of that length.

    Lengths can be heavily skewed, so chunks are numbered within hash buckets and then offset by the
    cumulative size of the preceding buckets.
    """
    bucket = F.pmod(
        F.xxhash64("doc_id", "piece"), F.lit(get_task_count(chunks.sparkSession))
    )
    bucketed = chunks.select(
        F.struct("*").alias("row"), "length", bucket.alias("bucket")
    )
    running_count = F.sum("count").over(Window.partitionBy("length").orderBy("bucket"))
    bucket_sizes = bucketed.groupBy("length", "bucket").count()
    offsets = bucket_sizes.select(
        "length", "bucket", (running_count - F.col("count")).alias("before")
    )
    bucket_window = Window.partitionBy("length", "bucket").orderBy(
        "row.doc_id", "row.piece"
    )
    rank = F.col("before") + F.row_number().over(bucket_window) - 1
    return bucketed.join(offsets, ["length", "bucket"]).select(
        "row", "length", rank.alias("rank")
    )


def _build_slot_table(packing: Counter[Configuration]) -> pa.Table:
    """Build one row per `length`, with parallel arrays mapping chunk rank ranges to sequences."""
    slots = defaultdict(list)
    next_rank = Counter()
    next_sequence = 0
    for configuration, n_sequences in packing.items():
        offset = 0
        for length, count in configuration:
            slots[length].append((next_rank[length], next_sequence, count, offset))
            next_rank[length] += count * n_sequences
            offset += count * length
        next_sequence += n_sequences
    fields = {
        name: pa.array(
            [[slot[index] for slot in length_slots] for length_slots in slots.values()],
            pa.list_(pa.int64()),
        )
        for index, name in enumerate(_SLOT_FIELDS)
    }
    return pa.table({"length": pa.array(list(slots), pa.int64()), **fields})
