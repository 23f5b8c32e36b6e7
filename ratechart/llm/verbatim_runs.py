"""Exact substring deduplication: find every fixed-size word window that has occurred before.

This catches passages pasted into the middle of other text, which paragraph-level matching misses.

Minimizers avoid shuffling one row per word. Each window is anchored at the smallest hash among its
shingles of half the window size. Adjacent windows usually share an anchor and are shuffled as a
single span. Identical windows have identical anchors, so a span with a unique anchor is new, and a
span identical to an earlier one is a duplicate. Only the remaining spans are compared window by
window.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratechart.llm.documents import find_duplicate_occurrences
from ratechart.llm.linking import filter_shared_buckets
from ratechart.llm.per_text import apply_text_udf
from ratechart.llm.scratch import scratch_tables
from ratechart.llm.shingles import Shingling
from ratechart.sources.tables import materialize

_POSITION_MASK = 2**32 - 1


def find_duplicate_runs(texts: DataFrame, window_size: int) -> DataFrame:
    """Return ranges covering every repeat of `window_size` consecutive words.

    First occurrences do not count as repeats, and ranges may overlap.

    Args:
        texts: Columns doc and text, as returned by `documents.select_keyed_texts`.

    Returns:
        Columns doc, start and stop, where start and stop are word offsets into the text.
    """
    texts = texts.withColumn("text", F.col("text").cast("binary"))
    keys = ["bucket", "hash"]
    location = F.struct("doc", "start", "windows")
    with scratch_tables(texts.sparkSession) as store:
        spans = store(_build_anchor_spans(texts, window_size)).select(
            "doc", F.inline(F.arrays_zip(*keys, "start", "windows"))
        )
        candidates = store(filter_shared_buckets(spans).drop("members"))
        distinct_spans = candidates.groupBy(*keys).agg(F.min(location).alias("first"))
        unresolved_spans = filter_shared_buckets(
            store(distinct_spans.select("bucket", "first.*"))
        )
        windows = store(_split_into_windows(unresolved_spans, texts, window_size))
        duplicates = find_duplicate_occurrences(candidates, keys, location).unionByName(
            find_duplicate_occurrences(windows, keys[::-1], location)
        )
        stop = F.col("start") + F.col("windows") + (window_size - 1)
        return materialize(duplicates.select("doc", "start", stop.alias("stop")))


def _build_anchor_spans(texts: DataFrame, window_size: int) -> DataFrame:
    """Return each document's spans as parallel arrays: bucket (anchor), hash, start and windows."""
    window_shingling = Shingling(window_size)
    anchor_shingling = Shingling((window_size + 1) // 2)

    def compute_spans(text: bytes) -> tuple[np.ndarray, ...] | None:
        word_hashes = window_shingling.words(text)
        if len(word_hashes) < window_size:
            return None
        anchor_hashes = anchor_shingling.in_order(word_hashes)
        min_positions = _leftmost_minima(
            anchor_hashes, window_size - anchor_shingling.width + 1
        )
        change_points = np.flatnonzero(min_positions[1:] != min_positions[:-1]) + 1
        boundaries = np.concatenate(
            [[0], change_points, [len(min_positions)]], dtype=np.int32
        )
        starts = boundaries[:-1]
        span_hashes = np.bitwise_xor.reduceat(
            window_shingling.in_order(word_hashes), starts
        )
        return (
            anchor_hashes[min_positions[starts]],
            span_hashes,
            starts,
            boundaries[1:] - starts,
        )

    schema = (
        "bucket array<long>, hash array<long>, start array<int>, windows array<int>"
    )
    span_arrays = texts.select(
        "doc", apply_text_udf(compute_spans, schema, "text").alias("found")
    )
    return span_arrays.select("doc", "found.*")


def _leftmost_minima(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the position of the leftmost minimum in each sliding window of `width` hashes."""
    keys = (hashes & ~_POSITION_MASK) | np.arange(len(hashes))
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        keys = np.minimum(keys[:-step], keys[step:])
        covered += step
    return keys & _POSITION_MASK


def _split_into_windows(
    spans: DataFrame, texts: DataFrame, window_size: int
) -> DataFrame:
    """Explode each span into single-window spans."""
    shingling = Shingling(window_size)

    def hash_windows(
        text: bytes, starts: list[int], counts: list[int]
    ) -> list[np.ndarray]:
        window_hashes = shingling.in_order(shingling.words(text))
        return [
            window_hashes[start : start + count].copy()
            for start, count in zip(starts, counts)
        ]

    hashes = apply_text_udf(
        hash_windows, "array<array<long>>", "text", "wanted.start", "wanted.windows"
    )
    return (
        spans.groupBy("doc")
        .agg(F.collect_list(F.struct("bucket", "start", "windows")).alias("wanted"))
        .join(texts, "doc")
        .select("doc", "wanted", hashes.alias("hashes"))
        .select("doc", F.inline(F.arrays_zip("wanted", "hashes")))
        .select("doc", "wanted.*", F.posexplode("hashes").alias("step", "hash"))
        .withColumns({"start": F.col("start") + F.col("step"), "windows": F.lit(1)})
        .drop("step")
    )
