"""Benchmark contamination detection using MinHash containment search.

The Jaccard similarity between a short item and a long document is near 0 even if the item appears
verbatim. Containment, the fraction of the item's shingles found in the document, avoids this. It
also equals the probability that any given min-hash of the item is among the document's hashes.

Items are bucketed by size in powers of two. A bucket's upper bound determines how many shingles
may be missing at the threshold, and each item's sketch keeps a few more min-hashes than that. A
contaminated document must match at least that surplus, so there are no false negatives. Every
candidate is then verified against the full shingle set.
"""

from __future__ import annotations

import math
from fractions import Fraction

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratechart.llm.documents import (
    annotate,
    drop_documents,
    select_keyed_texts,
    sanitize_text,
)
from ratechart.llm.per_text import apply_text_udf
from ratechart.llm.scratch import Store, scratch_tables
from ratechart.llm.shingles import Shingling, to_exact_fraction, overlap
from ratechart.sources.tables import materialize

# Loose matching detects contamination despite differences in case and punctuation.
DEFAULT_SHINGLING = Shingling(width=5, loose=True)

# Extra hashes per sketch beyond those allowed to be missing. Higher values reduce false positives.
_GUARANTEED_HITS = 4

# The bitmap filter broadcast to executors is fixed at 8 MiB, regardless of benchmark size.
_FILTER_BITS = 2**26


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    threshold: float = 0.8,
    shingling: Shingling = DEFAULT_SHINGLING,
) -> DataFrame:
    """Return the (document, benchmark item) pairs with containment of at least `threshold`.

    An item with no words never matches. An item shorter than one shingle is not evidence of
    contamination in a longer text, so it only matches documents with exactly the same words.
    Items with identical text are deduplicated to the smallest item_id, and duplicate rows in
    `docs` are counted once.

    Args:
        benchmark: DataFrame with item_id and text columns.

    Returns:
        DataFrame with doc_id, item_id and containment columns.
    """
    matches_df = _find_matches(docs, benchmark, to_exact_fraction(threshold), shingling)
    return matches_df.select("doc.doc_id", "item_id", "containment")


def flag_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    threshold: float = 0.8,
    shingling: Shingling = DEFAULT_SHINGLING,
) -> DataFrame:
    """Add contaminated, n_items, and the best match's item_id and containment (null if unmatched).

    Uses the same matching rules as `find_contamination`. Ties are broken by smallest item_id.
    """
    best_match = F.min(F.struct((-F.col("containment")).alias("lack"), "item_id"))
    match_summary_df = (
        _find_matches(docs, benchmark, to_exact_fraction(threshold), shingling)
        .groupBy("doc")
        .agg(F.count("*").alias("n_items"), best_match.alias("best"))
    )
    return annotate(
        docs,
        match_summary_df,
        lambda summary: F.struct(
            summary.isNotNull().alias("contaminated"),
            F.zeroifnull(summary["n_items"]).alias("n_items"),
            summary["best"]["item_id"].alias("item_id"),
            (-summary["best"]["lack"]).alias("containment"),
        ),
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    threshold: float = 0.8,
    shingling: Shingling = DEFAULT_SHINGLING,
) -> DataFrame:
    """Drop documents that match any benchmark item, as defined by `find_contamination`."""
    return drop_documents(
        docs, _find_matches(docs, benchmark, to_exact_fraction(threshold), shingling)
    )


def sketch_size(num_shingles: int, threshold: Fraction) -> int:
    """Return the number of min-hashes to keep for an item, constant within each size bucket."""
    upper_bound = 1 << max(num_shingles - 1, 0).bit_length()
    return math.floor((1 - threshold) * upper_bound) + _GUARANTEED_HITS


def _find_matches(
    docs: DataFrame, benchmark: DataFrame, threshold: Fraction, shingling: Shingling
) -> DataFrame:
    with scratch_tables(docs.sparkSession) as store:
        items_df = store(_sketch_benchmark_items(benchmark, threshold, shingling))
        min_hashes_df = items_df.select(
            "item", "hits_needed", F.explode("sketch").alias("hash")
        )
        candidate_docs_df = _find_candidate_docs(docs, min_hashes_df, shingling, store)
        candidate_pairs_df = (
            candidate_docs_df.select("doc", F.explode("hits").alias("hash"))
            .join(min_hashes_df, "hash")
            .groupBy("doc", "item", "hits_needed")
            .count()
            .filter(F.col("count") >= F.col("hits_needed"))
        )
        return materialize(
            _verify_candidates(
                candidate_pairs_df, candidate_docs_df, items_df, threshold, shingling
            )
        )


def _sketch_benchmark_items(
    benchmark: DataFrame, threshold: Fraction, shingling: Shingling
) -> DataFrame:
    def build_sketch(text: bytes) -> tuple[np.ndarray, np.ndarray, int]:
        shingles = shingling.of_text(text)
        min_hashes = shingles[: sketch_size(len(shingles), threshold)]
        return (
            shingles,
            min_hashes,
            len(min_hashes) - math.floor((1 - threshold) * len(shingles)),
        )

    schema = "shingles array<long>, sketch array<long>, hits_needed int"
    return (
        benchmark.groupBy(sanitize_text().cast("binary").alias("text"))
        .agg(F.min("item_id").alias("item_id"))
        .select(
            "item_id", apply_text_udf(build_sketch, schema, "text").alias("sketched")
        )
        .select(F.monotonically_increasing_id().alias("item"), "item_id", "sketched.*")
    )


def _find_candidate_docs(
    docs: DataFrame, min_hashes_df: DataFrame, shingling: Shingling, store: Store
) -> DataFrame:
    """Prefilter documents against a bitmap of all sketch hashes.

    Returns the documents with enough matching shingle hashes, with those hashes in the hits column.
    """
    bit_index = F.col("hash").bitwiseAND(_FILTER_BITS - 1)
    mask = F.call_function("shiftleft", F.lit(1), (bit_index % 8).cast("int"))
    byte_masks = min_hashes_df.groupBy(F.shiftright(bit_index, 3).alias("byte")).agg(
        F.bit_or(mask).alias("bits")
    )
    byte_masks = byte_masks.toArrow()
    bitmap = np.zeros(_FILTER_BITS // 8, np.uint8)
    bitmap[byte_masks["byte"].to_numpy()] = byte_masks["bits"].to_numpy()
    bitmap_bc = docs.sparkSession.sparkContext.broadcast(bitmap)

    def probe_bitmap(text: bytes) -> np.ndarray:
        shingles = shingling.in_order(shingling.words(text))
        indices = shingles & (_FILTER_BITS - 1)
        return np.unique(
            shingles[(bitmap_bc.value[indices >> 3] >> (indices & 7)) & 1 == 1]
        )

    min_hits = min_hashes_df.agg(F.min("hits_needed")).first()[0] or 1
    texts_df = select_keyed_texts(docs).withColumn("text", F.col("text").cast("binary"))
    probed_df = texts_df.withColumn(
        "hits", apply_text_udf(probe_bitmap, "array<long>", "text")
    )
    return store(probed_df.filter(F.size("hits") >= min_hits).dropDuplicates(["doc"]))


def _verify_candidates(
    candidate_pairs_df: DataFrame,
    candidate_docs_df: DataFrame,
    items_df: DataFrame,
    threshold: Fraction,
    shingling: Shingling,
) -> DataFrame:
    """Filter candidate pairs by exact containment, shingling each document only once."""

    def count_shared_shingles(text: bytes, item_shingles: list[list[int]]) -> list[int]:
        doc_shingles = shingling.of_text(text)
        return [
            overlap(np.array(item, np.int64), doc_shingles) for item in item_shingles
        ]

    counts = apply_text_udf(
        count_shared_shingles, "array<int>", "text", "quoted.shingles"
    )
    item_size = F.size("quoted.shingles")
    num_shared = F.col("shared").cast("long")
    return (
        candidate_pairs_df.join(items_df.select("item", "item_id", "shingles"), "item")
        .groupBy("doc")
        .agg(F.collect_list(F.struct("item_id", "shingles")).alias("quoted"))
        .join(candidate_docs_df.select("doc", "text"), "doc")
        .withColumn("shared", counts)
        .select("doc", F.inline(F.arrays_zip("quoted", "shared")))
        .filter(
            num_shared * threshold.denominator
            >= item_size.cast("long") * threshold.numerator
        )
        .select("doc", "quoted.item_id", (num_shared / item_size).alias("containment"))
    )
