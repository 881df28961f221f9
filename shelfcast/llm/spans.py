"""Column expressions that locate and replace regex matches in near-linear time in the text length.

A span is a struct with a ``kind``, a ``start`` and an exclusive ``end``, given as zero-based code point offsets.
"""

import codecs
import operator
import string
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

CONTEXT_CHARACTERS = 48
_MATCHES_TYPE = "array<struct<start: int, end: int, value: string, before: string>>"
_CHARACTER_RANGES = {
    "A-Z": string.ascii_uppercase,
    "a-z": string.ascii_lowercase,
    "a-f": "abcdef",
    "0-9": string.digits,
}


def expand_character_ranges(pattern: str) -> str:
    """Expand common character class ranges. Java checks listed characters in one lookup, but ranges sequentially."""
    for char_range, characters in _CHARACTER_RANGES.items():
        pattern = pattern.replace(char_range, characters)
    return pattern


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, regardless of how often ``body`` references it."""
    return F.transform(F.array(value), body)[0]


def find_matches(
    text: Column, pattern: str, required_literal: str | None = None
) -> Column:
    """Find the leftmost non-overlapping matches, with ``start``, ``end``, ``value`` and left context in ``before``.

    ``required_literal`` is a substring of every match, used as a prefilter: texts without it are skipped.
    """
    pattern = expand_character_ranges(pattern)

    def build_matches(values: Column, gaps: Column) -> Column:
        segment_lengths = F.transform(
            values, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        return F.transform(
            _prefix_scan(segment_lengths, operator.add),
            lambda end, i: F.struct(
                (end - F.length(values[i])).alias("start"),
                end.alias("end"),
                values[i].alias("value"),
                F.right(gaps[i], F.lit(CONTEXT_CHARACTERS)).alias("before"),
            ),
        )

    def build_matches_or_empty(values: Column) -> Column:
        matches = let(F.split(text, pattern), lambda gaps: build_matches(values, gaps))
        return F.when(F.size(values) > 0, matches).otherwise(
            F.array().cast(_MATCHES_TYPE)
        )

    values = F.regexp_extract_all(text, F.lit(pattern), 0)
    return let(
        F.when(text.contains(required_literal), values) if required_literal else values,
        build_matches_or_empty,
    )


def sort_spans(spans: Column, key: Callable[[Column], Sequence[Column]]) -> Column:
    """Sort spans by the columns that ``key`` returns."""
    keyed = F.transform(
        spans,
        lambda span: F.struct(F.struct(*key(span)).alias("key"), span.alias("span")),
    )
    return F.sort_array(keyed)["span"]


def format_spans(spans: Column) -> Column:
    """Format spans as comma-separated ``kind:start:end`` entries."""
    entries = F.transform(
        spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return F.array_join(entries, ",")


def redact_spans(text: Column, spans: Column, replacement: str) -> Column:
    """Replace each span in the text with ``replacement``, merging overlapping spans."""

    def build_redacted_text(
        utf32: Column, sorted_spans: Column, max_ends: Column
    ) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            content = F.substring(utf32, 4 * start + 1, 4 * (end - start))
            return F.decode(F.concat(F.lit(codecs.BOM_UTF32_BE), content), "UTF-32")

        def redact_segment(span: Column, i: Column) -> Column:
            previous_end = F.coalesce(F.get(max_ends, i - 1), F.lit(0))
            return F.when(
                span["start"] >= previous_end,
                F.concat(slice_text(previous_end, span["start"]), F.lit(replacement)),
            )

        return F.concat_ws(
            "",
            F.transform(sorted_spans, redact_segment),
            slice_text(F.element_at(max_ends, -1), F.length(text)),
        )

    def redact_sorted(sorted_spans: Column) -> Column:
        # UTF-32 is fixed-width, so the text can be sliced by byte offset without scanning from the start.
        encoded = F.encode(text, "UTF-32")
        running_ends = _prefix_scan(sorted_spans["end"], F.greatest)
        return let(
            encoded,
            lambda utf32: let(
                running_ends,
                lambda max_ends: build_redacted_text(utf32, sorted_spans, max_ends),
            ),
        )

    return F.when(
        F.size(spans) > 0,
        let(sort_spans(spans, lambda span: [span["start"]]), redact_sorted),
    ).otherwise(text)


def _prefix_scan(
    numbers: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Compute running sums or maxima of a non-empty, non-negative array with a Hillis-Steele scan."""

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.pow(2, step).cast("int")
        return F.transform(
            acc, lambda x, i: combine(x, F.coalesce(F.get(acc, i - stride), F.lit(0)))
        )

    return let(
        numbers,
        lambda values: F.aggregate(
            F.sequence(F.lit(0), F.floor(F.log2(F.size(values)))), values, scan_step
        ),
    )
