"""Passage-level deduplication that keeps the first occurrence of each passage."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratechart.llm.documents import annotate, select_keyed_texts
from ratechart.llm.per_text import apply_text_udf
from ratechart.llm.shingles import Shingling, to_exact_fraction
from ratechart.llm.similar_paragraphs import Banding, find_near_duplicate_paragraphs
from ratechart.llm.verbatim_runs import find_duplicate_runs

_RESULT_SCHEMA = (
    "text string, n_removed_words int, removed_spans array<struct<start int, end int>>"
)


def remove_repeated_passages(
    docs: DataFrame,
    threshold: float = 0.8,
    width: int = 5,
    min_words: int = 50,
    recall: float = 0.999,
) -> DataFrame:
    """Remove near-duplicates of earlier paragraphs and exact duplicates of any earlier passage.

    A paragraph is a line of at least `min_words` words. Paragraphs whose shingle similarity reaches
    the threshold are linked, and only the first in each connected component is kept. This misses
    passages that are embedded in a longer paragraph or span several short ones, so every later
    occurrence of `min_words` consecutive words is also removed. Duplicates within a document are
    included. Shorter passages are unchanged, and null texts stay null.

    Args:
        width: Number of words per shingle; see `Shingling` for the definition of a word.
        recall: Minimum probability of detecting a similar paragraph pair. This applies at the
            threshold and increases with similarity. Exact duplicates are always detected.

    Returns:
        All rows, with the deduplicated text, n_removed_words and removed_spans (end-exclusive
        code point offsets into the original text).
    """
    if min_words < 1:
        raise ValueError("a passage has at least one word")
    texts = select_keyed_texts(docs)
    banding = Banding.tuned(threshold, recall)
    near_duplicates = find_near_duplicate_paragraphs(
        texts, to_exact_fraction(threshold), Shingling(width), banding, min_words
    )
    ranges = near_duplicates.union(find_duplicate_runs(texts, min_words))
    sorted_ranges = F.sort_array(F.collect_list(F.struct("start", "stop"))).alias(
        "ranges"
    )

    def build_result(doc_ranges: Column) -> Column:
        starts, stops = (doc_ranges["ranges"][name] for name in ("start", "stop"))
        return apply_text_udf(
            cut_words, _RESULT_SCHEMA, F.make_valid_utf8("text"), starts, stops
        )

    return annotate(docs, ranges.groupBy("doc").agg(sorted_ranges), build_result)


def cut_words(
    text: str | None, starts: list[int] | None, stops: list[int] | None
) -> tuple[str | None, int, list[tuple[int, int]]]:
    """Remove word ranges and return the remaining text, removed word count and removed spans.

    Around each removed range, whitespace is kept on the side with more line feeds.
    """
    if not starts:
        return text, 0, []
    words = _word_spans(text)
    ranges = _merged(starts, stops)
    spans = []
    for start, stop in ranges:
        begin, end = words[start][0], words[stop - 1][1]
        prev_end = words[start - 1][1] if start else begin
        next_start = words[stop][0] if stop < len(words) else end
        more_newlines_after = text.count("\n", end, next_start) > text.count(
            "\n", prev_end, begin
        )
        keep_trailing_space = start and (stop == len(words) or more_newlines_after)
        spans.append((prev_end, end) if keep_trailing_space else (begin, next_start))
    bounds = [0, *(offset for span in spans for offset in span), len(text)]
    remaining_text = "".join(
        text[begin:end] for begin, end in zip(bounds[::2], bounds[1::2])
    )
    return remaining_text, sum(stop - start for start, stop in ranges), spans


def _word_spans(text: str) -> np.ndarray:
    """Return one row per word with its start and exclusive end, as code point offsets."""
    code_points = np.frombuffer(f" {text} ".encode("utf-32-le"), "<u4")
    is_space = (code_points == 0x20) | ((code_points >= 0x09) & (code_points <= 0x0D))
    return np.flatnonzero(is_space[1:] != is_space[:-1]).reshape(-1, 2)


def _merged(starts: list[int], stops: list[int]) -> list[list[int]]:
    """Merge overlapping or adjacent ranges. The input must be sorted by start."""
    ranges: list[list[int]] = []
    for start, stop in zip(starts, stops):
        if ranges and start <= ranges[-1][1]:
            ranges[-1][1] = max(ranges[-1][1], stop)
        else:
            ranges.append([start, stop])
    return ranges
