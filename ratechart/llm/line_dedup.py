"""Corpus-wide deduplication of consecutive lines.

Uses only built-in expressions. Texts are shuffled once, to join them with the line ranges to
remove; all other shuffles carry only hashes and positions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratechart.llm.documents import (
    annotate,
    bind,
    select_keyed_texts,
    find_duplicate_occurrences,
    sanitize_text,
)
from ratechart.llm.scratch import scratch_tables
from ratechart.sources.tables import materialize

_PADDING = " \t\r\x0b\x0c"


def remove_repeated_lines(docs: DataFrame, window: int = 3) -> DataFrame:
    """Deduplicate sliding windows of `window` consecutive lines, keeping the first occurrence.

    Lines are split on line feeds and trimmed for comparison. Blank lines are skipped when building
    windows and are removed only if they fall inside a removed window. Windows overlap, and a line
    is removed if any duplicate window covers it, whether the original is in the same document or
    another. Texts with fewer than `window` lines are unchanged, and null texts stay null.

    Returns:
        All rows, with the deduplicated text, n_lines (before removal) and n_removed_lines.
    """
    if window < 1:
        raise ValueError("a window has at least one line")
    windows = select_keyed_texts(docs).select(
        "doc", F.inline(_hash_line_windows(F.col("text"), window))
    )
    with scratch_tables(docs.sparkSession) as store:
        duplicates = find_duplicate_occurrences(
            store(windows), ["hash", "check"], F.struct("doc", "start")
        )
        ranges = F.sort_array(F.collect_list(F.struct("start", "stop"))).alias(
            "covered"
        )
        ranges_by_doc = materialize(duplicates.groupBy("doc").agg(ranges))
    return annotate(
        docs,
        ranges_by_doc,
        lambda doc_ranges: _remove_covered_lines(doc_ranges["covered"]),
    )


def _hash_line_windows(text: Column, window: int) -> Column:
    """Return each window's start line, exclusive stop line and two 64-bit hashes."""

    def index_and_trim(line: Column, index: Column) -> Column:
        return F.struct(
            index.alias("number"), F.btrim(line, F.lit(_PADDING)).alias("line")
        )

    def hash_window(window_lines: Column) -> Column:
        return F.struct(
            window_lines[0]["number"].alias("start"),
            (window_lines[window - 1]["number"] + 1).alias("stop"),
            F.xxhash64(window_lines["line"]).alias("hash"),
            F.xxhash64(F.lit("check"), window_lines["line"]).alias("check"),
        )

    def build_windows(lines: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(lines) - (window - 1))
        windows = F.transform(starts, lambda start: F.slice(lines, start, window))
        return F.when(F.size(lines) >= window, F.transform(windows, hash_window))

    non_blank_lines = F.filter(
        F.transform(F.split(text, "\n"), index_and_trim), lambda x: x["line"] != ""
    )
    return bind(non_blank_lines, build_windows)


def _remove_covered_lines(ranges: Column) -> Column:
    """Remove the sorted line `ranges` (null if none) and return the text and line counts."""

    def get_remaining_lines(lines: Column) -> Column:
        # Overlapping or adjacent windows produce an empty slice, so they merge implicitly.
        starts = F.concat(F.array(F.lit(0)), ranges["stop"])
        stops = F.concat(ranges["start"], F.array(F.size(lines)))
        slices = F.zip_with(
            starts,
            stops,
            lambda start, stop: F.slice(
                lines, start + 1, F.greatest(stop - start, F.lit(0))
            ),
        )
        return F.when(ranges.isNull(), lines).otherwise(F.flatten(slices))

    def build_result(lines: Column, remaining: Column) -> Column:
        text = F.when(ranges.isNull(), F.col("text")).otherwise(
            F.array_join(remaining, "\n")
        )
        return F.struct(
            text.alias("text"),
            F.when(sanitize_text() == "", 0).otherwise(F.size(lines)).alias("n_lines"),
            (F.size(lines) - F.size(remaining)).alias("n_removed_lines"),
        )

    return bind(
        F.split(sanitize_text(), "\n"),
        lambda lines: bind(
            get_remaining_lines(lines), lambda remaining: build_result(lines, remaining)
        ),
    )
