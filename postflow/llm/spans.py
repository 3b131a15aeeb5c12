"""Column expressions that find, summarize and mask text spans without a shuffle.

A span is a struct of ``start`` and ``end`` (zero-based code point offsets, end exclusive), its
``kind``, the ``rank`` that breaks ties between kinds with the same start, and ``is_base``: whether
it was found by a fixed rule rather than a statistical one.
"""

import codecs
import operator
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postflow.llm.arrays import let, cumulative_scan

CONTEXT_CHARS = 40


def find_matches(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches of ``pattern``, which must not match empty text.

    Each match has its ``start``, ``end`` and ``value``, and the context ``before`` and ``after`` it,
    which stops at the adjacent match. Spark does not report match offsets, so they are computed as
    a cumulative sum of the lengths of the matches and the gaps between them.
    """

    def build_matches(values: Column, gaps: Column) -> Column:
        segment_lengths = F.transform(
            values, lambda value, index: F.length(gaps[index]) + F.length(value)
        )
        return F.transform(
            cumulative_scan(segment_lengths, operator.add),
            lambda end, index: F.struct(
                (end - F.length(values[index])).alias("start"),
                end.alias("end"),
                values[index].alias("value"),
                F.right(gaps[index], F.lit(CONTEXT_CHARS)).alias("before"),
                F.left(gaps[index + 1], F.lit(CONTEXT_CHARS)).alias("after"),
            ),
        )

    def locate_matches(values: Column) -> Column:
        gaps = F.when(F.size(values) > 0, F.split(text, pattern))
        return let(gaps, lambda bound_gaps: build_matches(values, bound_gaps))

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), locate_matches)


def prefilter_text(text: Column, pattern: str) -> Column:
    """Return ``text`` if it contains ``pattern``, else an empty string, which is free to search."""
    return F.when(text.rlike(pattern), text).otherwise("")


def span(
    match: Column, kind: Column | str, rank: Column | int, is_base: Column | bool
) -> Column:
    """Build a span struct from a ``match``."""
    return F.struct(
        match["start"].alias("start"),
        F.lit(rank).alias("rank"),
        match["end"].alias("end"),
        F.lit(kind).alias("kind"),
        F.lit(is_base).alias("is_base"),
    )


def sort_and_prune_spans(spans: Column) -> Column:
    """Sort ``spans`` by start and rank, dropping statistical spans contained in an earlier span."""

    def drop_nested(sorted_spans: Column, max_ends: Column) -> Column:
        return F.filter(
            sorted_spans,
            lambda s, index: s["is_base"]
            | (index == 0)
            | (s["end"] > F.get(max_ends, index - 1)),
        )

    return let(
        F.sort_array(spans),
        lambda sorted_spans: let(
            _cumulative_max_end(sorted_spans),
            lambda max_ends: drop_nested(sorted_spans, max_ends),
        ),
    )


def mask_spans(text: Column, spans: Column, placeholder: str) -> Column:
    """Replace the sorted ``spans`` in ``text`` with ``placeholder``, merging overlapping spans."""

    def apply_mask(utf32_text: Column, max_ends: Column) -> Column:
        unmasked_segments = F.zip_with(
            F.array_prepend(max_ends, 0),
            F.array_append(spans["start"], F.length(text)),
            lambda start, end: F.when(
                start <= end, _decode_slice(utf32_text, start, end)
            ),
        )
        return F.array_join(unmasked_segments, placeholder)

    # Indexing by code point takes a linear scan in UTF-8, but constant time in UTF-32.
    masked_text = let(
        F.encode(text, "UTF-32"),
        lambda utf32_text: let(
            _cumulative_max_end(spans),
            lambda max_ends: apply_mask(utf32_text, max_ends),
        ),
    )
    return F.when(F.size(spans) > 0, masked_text).otherwise(text)


def summarize_spans(scan_results: DataFrame, base_kinds: Sequence[str]) -> DataFrame:
    """Summarize the sorted ``spans`` of each ``doc_id`` without exposing the matched text.

    The result has a count ``n_<kind>`` for each base kind, all ``spans`` as a comma-separated list
    of ``kind:start:end``, and the digest ``base_sha256`` of that list for base spans only.
    """

    def format_spans(spans: Column) -> Column:
        entries = F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end))
        return F.array_join(entries, ",")

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter(base_spans, lambda s: s.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    base_spans = F.filter("spans", lambda s: s.is_base)
    return scan_results.select(
        "doc_id",
        *map(count_spans, base_kinds),
        F.sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def _cumulative_max_end(sorted_spans: Column) -> Column:
    return cumulative_scan(sorted_spans["end"], F.greatest)


def _decode_slice(utf32_text: Column, start: Column, end: Column) -> Column:
    """Decode the code points from ``start`` up to ``end`` of a UTF-32 encoded text.

    The decoder strips one leading byte order mark, so one is prepended to preserve any in the text.
    """
    slice_bytes = F.substring(utf32_text, 4 * start + 1, 4 * (end - start))
    return F.decode(F.concat(F.lit(codecs.BOM_UTF32_BE), slice_bytes), "UTF-32")
