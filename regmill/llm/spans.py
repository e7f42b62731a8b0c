"""Column functions for text and text spans, all evaluated in the JVM.

A span is a struct of 0-based `start` (inclusive) and `end` (exclusive) offsets.
"""

from __future__ import annotations

import codecs
import operator
import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from regmill.functions.arrays import let, prefix_scan

REDACTED = "[REDACTED]"

# UTF-32 uses a fixed width per code point. Its decoder strips one leading byte order mark.
_FIXED_WIDTH, _CODE_POINT_BYTES = "UTF-32", 4
_BYTE_ORDER_MARK = codecs.BOM_UTF32_BE


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def find_regex_spans(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches as code point spans with the matched `text`.

    The pattern must not match the empty string. Null text has no matches.
    """

    def build_span(match: Column, end: Column) -> Column:
        start = end - F.length(match)
        return F.struct(start.alias("start"), end.alias("end"), match.alias("text"))

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        strides = F.zip_with(
            gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
        )
        spans = F.zip_with(matches, prefix_scan(strides, operator.add), build_span)
        return F.when(F.size(matches) > 0, spans).otherwise(F.array())

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), locate_matches)


def merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans and return them in ascending order."""

    def merge_sorted(endpoints: Column) -> Column:
        # With both arrays sorted, there is a gap wherever a start exceeds the previous end.
        starts = endpoints["starts"]
        ends = endpoints["ends"]
        merged_starts = F.filter(
            starts, lambda start, i: (i == 0) | (start > F.get(ends, i - 1))
        )
        last_index = F.size(ends) - 1
        merged_ends = F.filter(
            ends, lambda end, i: (i == last_index) | (F.get(starts, i + 1) > end)
        )
        return F.zip_with(
            merged_starts,
            merged_ends,
            lambda start, end: F.struct(start.alias("start"), end.alias("end")),
        )

    starts, ends = (
        F.sort_array(spans[side]).alias(f"{side}s") for side in ("start", "end")
    )
    return let(F.struct(starts, ends), merge_sorted)


def redact(text: Column, spans: Column, marker: str = REDACTED) -> Column:
    """Replace each merged span with `marker`. Text without spans is returned unchanged.

    Every substring call scans a string from the beginning, so slices are taken from a fixed-width
    encoding instead. This keeps the cost linear regardless of the number of spans.
    """

    def replace_spans(inputs: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            byte_pos = start * _CODE_POINT_BYTES + 1
            byte_len = (end - start) * _CODE_POINT_BYTES
            segment = inputs["points"].substr(byte_pos, byte_len)
            return F.decode(F.concat(F.lit(_BYTE_ORDER_MARK), segment), _FIXED_WIDTH)

        starts = F.array_prepend(inputs["cuts"]["end"], 0)
        ends = F.array_append(inputs["cuts"]["start"], F.length(text))
        return F.array_join(F.zip_with(starts, ends, slice_text), marker)

    inputs = F.struct(
        merge_spans(spans).alias("cuts"), F.encode(text, _FIXED_WIDTH).alias("points")
    )
    return F.when(F.size(spans) > 0, let(inputs, replace_spans)).otherwise(text)
