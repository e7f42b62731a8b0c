"""Detect benchmark passages in documents with a prefix-filtered set similarity join.

Each window of a benchmark item is a set of (shingle, offset) pairs. A document span that meets the
overlap threshold must share a shingle with any sufficiently large subset, so only the rarest
shingles in the corpus, the window's prefix, are used as join keys (Chaudhuri, Ganti and Kaushik,
2006). Length and position filters prune more candidates, and the rest are verified word by word.

The corpus is never shuffled. It is scanned twice: once to count shingles and once to probe.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regmill.llm.frames import map_texts, with_struct_fields
from regmill.llm.spans import merge_spans
from regmill.llm.words import (
    ALPHANUMERIC,
    TextBatch,
    WordBatch,
    iter_blocks,
    sizes_to_offsets,
    list_array,
    concat_ranges,
    struct_array,
)
from regmill.operators.skew import lookup_join
from regmill.storage import materialize


@dataclass(frozen=True)
class MatchConfig:
    """Settings for matching windows: `window_words` consecutive words, or a whole shorter item.

    A window matches any span of equal length with at least `min_percent` of its shingles at the
    same offsets. A value of 100 requires an exact match; lower values allow word substitutions.
    """

    window_words: int = 10
    shingle_words: int = 3
    min_percent: int = 100

    def __post_init__(self) -> None:
        if not (
            1 <= self.shingle_words <= self.window_words and 0 < self.min_percent <= 100
        ):
            raise ValueError(f"{self} cannot match anything")

    def shingle_count(self, window: Column) -> Column:
        return F.greatest(F.size(window) - self.shingle_words + 1, F.lit(1))

    def needed_shingles(self, window: Column) -> Column:
        return F.ceil(self.shingle_count(window) * self.min_percent / 100).cast("int")


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return `doc_id`, `n_words`, `n_hit`, `spans`, `item_ids` and `contaminated` for each row.

    Words are alphanumeric runs, with A-Z lowercased. `spans` is the union of all window matches, in
    word offsets, and `n_hit` is its total length. `item_ids` lists the distinct items with a
    matching window; an item with a null id produces hits but is not listed.

    Texts are not truncated. Null text in either table is treated as empty. Every row of `documents`
    produces one output row, even if its id is duplicated or null. Other columns are ignored.
    """
    windows = materialize(
        _build_benchmark_windows(benchmark, config), "benchmark-windows"
    )
    shingle_size = F.least(F.size("words"), F.lit(config.shingle_words))
    sizes = sorted(
        size for (size,) in windows.select(shingle_size).distinct().collect()
    )
    texts = documents.select("doc_id", F.col("text").cast("string").alias("text"))

    tokens = windows.drop("item_id").distinct()
    tokens = tokens.select(
        "window", "words", F.posexplode("tokens").alias("offset", "token")
    )
    frequencies = _count_token_frequencies(texts, _TokenBloomFilter(tokens, sizes))
    prefixes = materialize(
        _select_prefix_tokens(tokens, frequencies, config), "benchmark-prefixes"
    )
    # Materialize the generated row ids so they are stable across task retries.
    probed = _with_probes(texts, _TokenBloomFilter(prefixes, sizes), config)
    probed = materialize(
        probed.withColumn("row", F.monotonically_increasing_id()), "probes"
    )

    candidates = lookup_join(
        probed.select("row", "n_words", F.inline("probes")), prefixes, ["token"]
    )
    matches = _verify_candidates(candidates, config).groupBy("row", "window")
    matches = matches.agg(F.sort_array(F.collect_set("span")).alias("spans"))
    hits = (
        lookup_join(matches, windows.select("window", "item_id").distinct(), ["window"])
        .groupBy("row")
        .agg(
            merge_spans(F.flatten(F.collect_set("spans"))).alias("spans"),
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        )
    )
    spans = F.coalesce("spans", F.array())
    n_hit = F.aggregate(
        spans,
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return probed.join(hits, "row", "left").select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        spans.alias("spans"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        (F.size(spans) > 0).alias("contaminated"),
    )


class _TokenBloomFilter:
    """An 8 MB Bloom filter over the `token` column that prunes most shingles before the joins.

    The size is fixed for any benchmark; a very large one only raises the false positive rate.
    """

    _CELL_BITS = 20
    _SHIFTS = (0, 6, 12)

    def __init__(self, tokens: DataFrame, shingle_sizes: Sequence[int]) -> None:
        cell = F.shiftrightunsigned("token", 64 - self._CELL_BITS).alias("cell")
        mask_sql = " | ".join(
            f"shiftleft(1L, int(token >> {shift} & 63))" for shift in self._SHIFTS
        )
        cell_masks = (
            tokens.groupBy(cell).agg(F.bit_or(F.expr(mask_sql)).alias("bits")).toArrow()
        )
        self._cells = np.zeros(1 << self._CELL_BITS, np.uint64)
        self._cells[cell_masks["cell"].to_numpy()] = (
            cell_masks["bits"].to_numpy().view(np.uint64)
        )
        self._shingle_sizes = shingle_sizes

    def passing(self, words: WordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the starting word positions and hashes of shingles that may be in the filter."""
        positions = [np.zeros(0, np.int64)]
        tokens = [np.zeros(0, np.uint64)]
        for size in self._shingle_sizes:
            shingles = words.shingles(size)
            candidates = np.flatnonzero(words.remaining() >= size)
            for shift in self._SHIFTS:
                cells = self._cells[shingles[candidates] >> (64 - self._CELL_BITS)]
                candidates = candidates[
                    cells >> (shingles[candidates] >> shift & 63) & 1 == 1
                ]
            positions.append(candidates)
            tokens.append(shingles[candidates])
        order = np.argsort(np.concatenate(positions))
        return np.concatenate(positions)[order], np.concatenate(tokens)[order].view(
            np.int64
        )


def _split_words(texts: pa.Array) -> WordBatch:
    return TextBatch.of(texts).lowered().words(ALPHANUMERIC)


def _build_benchmark_windows(benchmark: DataFrame, config: MatchConfig) -> DataFrame:
    """Return one row per item window, with `item_id`, a `window` hash, `words` and `tokens`."""

    def tokenize(texts: pa.Array) -> pa.Array:
        words = _split_words(texts)
        tokens = words.shingles(config.shingle_words).view(np.int64)
        return struct_array(
            words=list_array(words.bounds, words.strings()),
            tokens=list_array(words.bounds, tokens),
        )

    schema = "words array<string>, tokens array<long>"
    items = with_struct_fields(
        benchmark.select("item_id", "text"), map_texts(tokenize, schema)
    )
    last_start = F.greatest(F.size("words") - config.window_words + 1, F.lit(1))
    words = F.slice("words", "start", config.window_words)
    return (
        items.filter(F.size("words") > 0)
        .withColumn("start", F.explode(F.sequence(F.lit(1), last_start)))
        .select(
            "item_id",
            F.xxhash64(words).alias("window"),
            words.alias("words"),
            F.slice("tokens", "start", config.shingle_count(words)).alias("tokens"),
        )
    )


def _count_token_frequencies(
    texts: DataFrame, bloom_filter: _TokenBloomFilter
) -> DataFrame:
    """Count the corpus-wide `frequency` of each `token` that passes the Bloom filter."""

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in iter_blocks(batch["text"]):
                _, tokens = bloom_filter.passing(_split_words(batch["text"][block]))
                yield pa.record_batch(
                    list(np.unique(tokens, return_counts=True)), ["token", "n"]
                )

    partial_counts = texts.select("text").mapInArrow(count_tokens, "token long, n long")
    return partial_counts.groupBy("token").agg(F.sum("n").alias("frequency"))


def _select_prefix_tokens(
    tokens: DataFrame, frequencies: DataFrame, config: MatchConfig
) -> DataFrame:
    """Select each window's k + 1 rarest tokens, where k is the number of mismatches allowed."""
    window = F.col("words")
    prefix_length = config.shingle_count(window) - config.needed_shingles(window) + 1
    entry = F.struct(F.zeroifnull("frequency").alias("frequency"), "token", "offset")
    return (
        lookup_join(tokens, frequencies, ["token"], "left")
        .groupBy("window", "words")
        .agg(F.sort_array(F.collect_list(entry)).alias("by_rarity"))
        .select("window", "words", F.inline(F.slice("by_rarity", 1, prefix_length)))
        .drop("frequency")
    )


def _with_probes(
    texts: DataFrame, bloom_filter: _TokenBloomFilter, config: MatchConfig
) -> DataFrame:
    """Replace `text` with `n_words` and `probes`, the candidate prefix tokens and their context."""
    max_offset = config.window_words - config.shingle_words

    def build_probes(block: pa.Array) -> pa.Array:
        words = _split_words(block)
        positions, tokens = bloom_filter.passing(words)
        text_ids = np.searchsorted(words.bounds, positions, side="right") - 1
        text_starts = words.bounds[text_ids]
        context_starts = np.maximum(positions - max_offset, text_starts)
        sizes = (
            np.minimum(positions + config.window_words, words.bounds[text_ids + 1])
            - context_starts
        )
        probes = struct_array(
            token=tokens,
            place=(positions - text_starts).astype(np.int32),
            context_start=(context_starts - text_starts).astype(np.int32),
            context=list_array(
                sizes_to_offsets(sizes),
                words.strings(concat_ranges(context_starts, sizes)),
            ),
        )
        bounds = np.searchsorted(positions, words.bounds)
        return struct_array(n_words=words.counts(), probes=list_array(bounds, probes))

    fields = "token: long, place: int, context_start: int, context: array<string>"
    schema = f"n_words long, probes array<struct<{fields}>>"
    return with_struct_fields(texts, map_texts(build_probes, schema)).drop("text")


def _verify_candidates(candidates: DataFrame, config: MatchConfig) -> DataFrame:
    """Return the candidates whose window matches around the shared token, with their `span`."""
    window = F.col("words")
    size = config.shingle_words
    start = F.col("place") - F.col("offset")
    end = start + F.size(window)
    in_bounds = (start >= 0) & (end <= F.col("n_words"))
    span_words = F.slice("context", start - F.col("context_start") + 1, F.size(window))
    matching_shingles = F.filter(
        F.sequence(F.lit(1), config.shingle_count(window)),
        lambda position: F.slice(span_words, position, size)
        == F.slice(window, position, size),
    )
    is_match = (span_words == window) | (
        F.size(matching_shingles) >= config.needed_shingles(window)
    )
    span = F.struct(start.alias("start"), end.alias("end")).alias("span")
    return candidates.filter(F.when(in_bounds, is_match)).select("row", "window", span)
