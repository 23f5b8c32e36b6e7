"""Exact connected components from candidate buckets, without enumerating all pairs per bucket.

Each candidate entry is a row with a bucket, an id and any columns the pair filter needs. Linking
takes two passes. The first compares each entry with its bucket's leader, which costs one pair per
entry and connects large clusters of near-duplicates immediately. The second compares entries that
are still in different components, in tiles of bounded size. A pair is skipped only if a filter
proves it cannot match or both sides are already connected, so the result equals the connected
components of the full edge set.
"""

from __future__ import annotations

from collections.abc import Callable
from fractions import Fraction

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratechart.llm.per_text import apply_text_udf
from ratechart.llm.shingles import Shingling, overlap
from ratechart.operators.graphs import connected_components
from ratechart.operators.joins import join_splittable

# Predicate on two entry structs that is true if they could match.
PairFilter = Callable[[Column, Column], Column]

_TILE_SIDE = 1024
_PARITY_WORDS = 16


def filter_shared_buckets(entries: DataFrame, **aggregations: Column) -> DataFrame:
    """Drop singleton buckets, and add the bucket size (`members`) and the given aggregations."""
    agg_exprs = (expr.alias(name) for name, expr in aggregations.items())
    buckets = entries.groupBy("bucket").agg(F.count("*").alias("members"), *agg_exprs)
    # Each task has few shared buckets, so use a shuffle hash join to avoid sorting all entries.
    shared_buckets = buckets.filter(F.col("members") > 1).hint("shuffle_hash")
    return join_splittable(entries, shared_buckets, ["bucket"])


def generate_leader_pairs(
    entries: DataFrame, rank: Column, pair_filter: PairFilter | None = None
) -> DataFrame:
    """Return distinct pairs of each bucket's lowest-rank entry (source) and the rest (target)."""
    entry = _entry_struct(entries)
    first = F.col("first")
    second = F.col("second")
    leaders = entries.groupBy("bucket").agg(
        F.min_by(entry, F.struct(rank, "id")).alias("first")
    )
    pairs = join_splittable(
        entries.select("bucket", entry.alias("second")), leaders, ["bucket"]
    )
    pairs = pairs.filter(pair_filter(first, second)) if pair_filter else pairs
    pairs = pairs.select(first["id"].alias("source"), second["id"].alias("target"))
    return pairs.filter(F.col("source") != F.col("target")).distinct()


def find_unresolved_entries(entries: DataFrame) -> DataFrame:
    """Return the entries whose bucket has more than one distinct `component`.

    Adds a `layout` column with the bucket's largest (main) component and its tile grid dimensions.
    """
    bucket_size = F.sum("count")
    main_size = F.max("count")
    layout = F.struct(
        F.max_by("component", F.struct("count", "component")).alias("main"),
        F.ceil((bucket_size - main_size) / _TILE_SIDE).alias("rows"),
        F.ceil(bucket_size / _TILE_SIDE).alias("columns"),
    )
    counts = entries.groupBy("bucket", "component").count()
    layouts = counts.groupBy("bucket").agg(layout.alias("layout"))
    return join_splittable(
        entries, layouts.filter(F.col("layout.rows") > 0), ["bucket"]
    )


def generate_unresolved_pairs(entries: DataFrame, pair_filter: PairFilter) -> DataFrame:
    """Return the distinct cross-component pairs within each bucket that pass `pair_filter`.

    Expects the output of `find_unresolved_entries`. The left side of the join excludes the bucket's
    main component, so that component is never joined with itself. Large buckets are split into a
    grid of tiles to spread the work across tasks.
    """

    def assign_tiles(
        rows: DataFrame, alias: str, hash_axis: str, explode_axis: str
    ) -> DataFrame:
        return rows.select(
            "bucket",
            _entry_struct(rows).alias(alias),
            F.pmod(F.xxhash64("id"), F.col("layout")[hash_axis]).alias(hash_axis),
            F.explode(F.sequence(F.lit(0), F.col("layout")[explode_axis] - 1)).alias(
                explode_axis
            ),
        )

    non_main_entries = entries.filter(F.col("component") != F.col("layout.main"))
    first, second = F.col("first"), F.col("second")
    is_canonical_order = (second["component"] == second["layout"]["main"]) | (
        first["component"] < second["component"]
    )
    return (
        assign_tiles(non_main_entries, "first", "rows", "columns")
        .join(
            assign_tiles(entries, "second", "columns", "rows"),
            ["bucket", "rows", "columns"],
        )
        .filter(is_canonical_order & pair_filter(first, second))
        .select(
            F.least(first["id"], second["id"]).alias("source"),
            F.greatest(first["id"], second["id"]).alias("target"),
        )
        .distinct()
    )


def build_components(
    initial_pairs: DataFrame,
    get_remaining_pairs: Callable[[DataFrame], DataFrame],
    verify: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Run both linking passes and return the id and component of every node that has an edge.

    Args:
        get_remaining_pairs: Takes the first-pass components and returns the pairs left to check.
        verify: Returns the matching pairs as a materialized table.
    """
    components = connected_components(verify(initial_pairs)).toDF("id", "component")
    new_edges = verify(get_remaining_pairs(components))
    if new_edges.isEmpty():
        return components
    known_edges = components.filter(F.col("id") != F.col("component")).toDF(
        "source", "target"
    )
    return connected_components(known_edges.union(new_edges)).toDF("id", "component")


def with_component(rows: DataFrame, components: DataFrame) -> DataFrame:
    """Add each row's `component`, defaulting to its own id if it has no edges."""
    joined = rows.join(components, "id", "left")
    return joined.withColumn("component", F.coalesce("component", "id"))


def with_component_min(
    sets: DataFrame, components: DataFrame, order_col: str
) -> DataFrame:
    """Add a `first` column with the minimum of `order_col` in each row's component."""
    labelled = with_component(sets, components)
    component_mins = labelled.groupBy("component").agg(F.min(order_col).alias("first"))
    return join_splittable(labelled, component_mins, ["component"])


def join_pair_rows(pairs: DataFrame, rows: DataFrame) -> DataFrame:
    """Join each pair to its source and target rows, as the structs `first` and `second`."""
    row_structs = rows.select("id", F.struct("*"))
    # Leaders skew the source key, so attach the source row after the last shuffle.
    return pairs.join(row_structs.toDF("target", "second"), "target").join(
        row_structs.toDF("source", "first"), "source"
    )


def filter_similar_pairs(
    pairs: DataFrame, texts: DataFrame, shingling: Shingling, threshold: Fraction
) -> DataFrame:
    """Keep the pairs whose texts have an exact Jaccard similarity of at least `threshold`."""
    return score_similar_pairs(pairs, texts, shingling, threshold).drop("similarity")


def score_similar_pairs(
    pairs: DataFrame, texts: DataFrame, shingling: Shingling, threshold: Fraction
) -> DataFrame:
    """Return the same pairs as `filter_similar_pairs`, with a `similarity` column."""

    def score_pair(*pair_texts: bytes) -> float | None:
        first, second = map(shingling.of_text, pair_texts)
        intersection = overlap(first, second)
        union = len(first) + len(second) - intersection
        return (
            intersection / max(union, 1) if intersection >= threshold * union else None
        )

    texts = texts.select("id", F.col("text").cast("binary"))
    similarity = apply_text_udf(
        score_pair, "double", "first.text", "second.text"
    ).alias("similarity")
    scored = join_pair_rows(pairs, texts).select("source", "target", similarity)
    return scored.filter(F.col("similarity").isNotNull())


def parity_bits(shingles: np.ndarray) -> np.ndarray:
    """Build the XOR bitmap of a set, in which each shingle flips the bit it hashes to."""
    n_bits = 64 * _PARITY_WORDS
    return np.packbits(
        np.bincount((shingles >> 32) % n_bits, minlength=n_bits) & 1
    ).view(np.int64)


def parity_filter(threshold: Fraction) -> PairFilter:
    """Build a filter that prunes pairs by set size and `parity_bits` (size only if parity is null).

    Each differing bit implies a shingle in the symmetric difference; see Sandes, Teodoro and Melo,
    "Bitmap Filter: Speeding up Exact Set Similarity Joins with Bitwise Operations" (2020).
    """
    max_diff_ratio = (1 - threshold) / (1 + threshold)

    def is_candidate(first: Column, second: Column) -> Column:
        hamming_distance = sum(
            F.bit_count(first["parity"][word].bitwiseXOR(second["parity"][word]))
            for word in range(_PARITY_WORDS)
        )
        min_diff = F.greatest(hamming_distance, F.abs(first["size"] - second["size"]))
        total_size = first["size"] + second["size"]
        return (
            min_diff * max_diff_ratio.denominator
            <= total_size * max_diff_ratio.numerator
        )

    return is_candidate


def _entry_struct(entries: DataFrame) -> Column:
    return F.struct(*(name for name in entries.columns if name != "bucket"))
