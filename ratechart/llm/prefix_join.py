"""Exact Jaccard self-join of documents on word n-grams, using grouped prefix filtering.

When all sets are sorted in one global order, similar sets must share a prefix shingle. As in
Bouros, Ge and Mamoulis, "Spatio-Textual Similarity Joins" (2012), sets with the same prefix and
size are collapsed into a group. Groups are joined on their prefixes and filtered by length,
position and overlap, then expanded into member pairs, which are verified against their texts.

Identical sets are deduplicated up front, and only prefixes are shuffled to generate candidates.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratechart.llm import linking
from ratechart.llm.documents import keep_documents, select_keyed_texts
from ratechart.llm.linking import parity_bits
from ratechart.llm.per_text import apply_text_udf, share
from ratechart.llm.scratch import Store, scratch_tables
from ratechart.llm.shingle_order import count_shingles
from ratechart.llm.shingles import Shingling, digest_shingles, to_exact_fraction
from ratechart.operators.joins import join_splittable
from ratechart.sources.tables import materialize


class JoinResult(NamedTuple):
    """All links (pairs that meet the similarity threshold) in a corpus.

    Documents with identical shingle sets form a class, identified by its smallest doc_id.

    Attributes:
        documents: doc_id, n_shingles, class_id, and n_links, the number of other documents linked
            to this one, including those in its own class.
        pairs: class_id, other_class_id (the larger id) and similarity for each linked class pair.
    """

    documents: DataFrame
    pairs: DataFrame


def jaccard_join(
    docs: DataFrame, threshold: float = 0.8, width: int = 5, counters: int = 2**22
) -> JoinResult:
    """Find all similar pairs. Arguments and edge-case handling match `find_similar_documents`.

    Exact duplicates are never expanded into pairs, but n distinct, mutually similar texts produce
    n(n - 1)/2 links. If only the components are needed, `find_similar_documents` avoids that cost.
    """
    with scratch_tables(docs.sparkSession) as store:
        documents, join = _prepare_join(
            docs, to_exact_fraction(threshold), Shingling(width), counters, store
        )
        copy_counts = documents.groupBy("digest").agg(F.count("*").alias("copies"))
        classes = store(
            join.sets.select("id", "digest", "doc").join(copy_counts, "digest")
        )
        links = store(linking.join_pair_rows(join.links(), classes.drop("digest")))
        pairs = links.select(
            F.least("first.doc", "second.doc")["doc_id"].alias("class_id"),
            F.greatest("first.doc", "second.doc")["doc_id"].alias("other_class_id"),
            "similarity",
        )
        doc_stats = join_splittable(
            documents, _count_links(classes, links), ["digest"], "left"
        )
        doc_stats = doc_stats.select(
            "doc.doc_id",
            F.col("size").alias("n_shingles"),
            F.coalesce("class", "doc")["doc_id"].alias("class_id"),
            F.zeroifnull("n_links").alias("n_links"),
        )
        return JoinResult(materialize(doc_stats), materialize(pairs))


def find_similar_documents(
    docs: DataFrame, threshold: float = 0.8, width: int = 5, counters: int = 2**22
) -> DataFrame:
    """Link documents whose Jaccard similarity meets the threshold and label connected components.

    A text with fewer than `width` words yields a single shingle. A text with no words matches
    nothing, not even another text with no words.

    Args:
        width: Number of words per shingle; see `Shingling` for tokenization rules.
        counters: Size of the shingle frequency table, a power of two. Uses four bytes per counter
            in each task and affects only performance: larger corpora benefit from more counters.

    Returns:
        One row per document, even if its input row is duplicated: doc_id, n_shingles, and
        component_id, the smallest doc_id in its connected component.
    """
    return _find_components(
        docs, to_exact_fraction(threshold), Shingling(width), counters
    ).select(
        "doc.doc_id",
        F.col("size").alias("n_shingles"),
        F.col("first.doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.8, width: int = 5, counters: int = 2**22
) -> DataFrame:
    """Keep one full row for the first document in each `find_similar_documents` component."""
    components = _find_components(
        docs, to_exact_fraction(threshold), Shingling(width), counters
    )
    return keep_documents(docs, components.filter(F.col("doc") == F.col("first")))


def _find_components(
    docs: DataFrame, threshold: Fraction, shingling: Shingling, counters: int
) -> DataFrame:
    """Return each document's key, its set size, and the smallest key in its component."""
    with scratch_tables(docs.sparkSession) as store:
        documents, join = _prepare_join(docs, threshold, shingling, counters, store)
        canonical = linking.with_component_min(join.sets, join.components(), "doc")
        labelled = join_splittable(
            documents, canonical.select("digest", "first"), ["digest"], "left"
        )
        return materialize(
            labelled.drop("digest").withColumn("first", F.coalesce("first", "doc"))
        )


def _prepare_join(
    docs: DataFrame,
    threshold: Fraction,
    shingling: Shingling,
    counters: int,
    store: Store,
) -> tuple[DataFrame, _GroupJoin]:
    """Return each document's key, size and digest, plus a self-join over the distinct sets."""
    texts = select_keyed_texts(docs).withColumn("text", F.col("text").cast("binary"))
    metadata = store(_compute_set_metadata(texts, threshold, shingling, counters))
    metadata_aggs = (
        F.any_value(name).alias(name) for name in ("size", "prefix", "parity")
    )
    sets = store(
        metadata.filter(F.col("size") > 0)
        .groupBy("digest")
        .agg(F.min("doc").alias("doc"), *metadata_aggs)
        .withColumn("id", F.monotonically_increasing_id())
        # Hash collisions are harmless: colliding groups just share their candidates.
        .withColumn("group", F.xxhash64("size", "prefix"))
    )
    documents = metadata.select("doc", "size", "digest").distinct()
    return documents, _GroupJoin(sets, texts, threshold, shingling, store)


def _count_links(classes: DataFrame, links: DataFrame) -> DataFrame:
    """Return the class key and per-document link count for each digest."""
    endpoints = (
        F.struct(
            F.col(side)["id"].alias("id"), F.col(other_side)["copies"].alias("partners")
        )
        for side, other_side in (("first", "second"), ("second", "first"))
    )
    neighbour_counts = (
        links.select(F.inline(F.array(*endpoints))).groupBy("id").sum("partners")
    )
    n_links = F.col("copies") - 1 + F.zeroifnull("sum(partners)")
    return classes.join(neighbour_counts, "id", "left").select(
        "digest", F.col("doc").alias("class"), n_links.alias("n_links")
    )


def _compute_set_metadata(
    texts: DataFrame, threshold: Fraction, shingling: Shingling, counters: int
) -> DataFrame:
    order = share(texts.sparkSession, count_shingles(texts, shingling, counters))

    def compute_metadata(text: bytes) -> tuple[int, bytes, np.ndarray, np.ndarray]:
        shingles = shingling.of_text(text)
        size = len(shingles)
        prefix = order.value.rarest(shingles, size - math.ceil(threshold * size) + 1)
        return size, digest_shingles(shingles), prefix, parity_bits(shingles)

    return_type = "size long, digest binary, prefix array<long>, parity array<long>"
    metadata = texts.select(
        "doc", apply_text_udf(compute_metadata, return_type, "text").alias("set")
    )
    return metadata.select("doc", "set.*")


@dataclass
class _GroupJoin:
    """Self-join over distinct shingle sets with columns id, group, doc, size, prefix and parity."""

    sets: DataFrame
    texts: DataFrame
    threshold: Fraction
    shingling: Shingling
    store: Store

    def __post_init__(self) -> None:
        self._groups = self.store(
            self.sets.groupBy(F.col("group").alias("id"), "size", "prefix").agg(
                F.min("id").alias("head"), F.count("*").alias("members")
            )
        )
        self._entries = self.store(self._shared_prefix_entries())

    def components(self) -> DataFrame:
        """Return the connected component of each set that has at least one link."""
        return linking.build_components(
            self._leader_pairs(), self._remaining_pairs, self._verify
        )

    def links(self) -> DataFrame:
        """Return source, target and similarity for all links, without transitive pruning."""
        singletons = self.sets.select("id", F.col("id").alias("component"))
        pairs = self.store(self._remaining_pairs(singletons))
        return linking.score_similar_pairs(
            pairs, self._texts_of(pairs), self.shingling, self.threshold
        )

    def _shared_prefix_entries(self) -> DataFrame:
        """Build an inverted index from shared prefix shingles to groups.

        The reach column is the positional filter bound: the size of the largest set the group
        could match if they shared no earlier shingle.
        """
        numerator, denominator = self.threshold.as_integer_ratio()
        entries = self._groups.select(
            "id", "size", F.posexplode("prefix").alias("at", "bucket")
        )
        max_match_size = F.expr(
            f"((size - at) * {numerator + denominator}) div {numerator} - size"
        )
        entries = entries.select("bucket", "id", "size", max_match_size.alias("reach"))
        shared_entries = linking.filter_shared_buckets(entries, smallest=F.min("size"))
        return shared_entries.filter(F.col("reach") >= F.col("smallest")).select(
            *entries.columns
        )

    def _leader_pairs(self) -> DataFrame:
        # Prefer the group with the fewest rarer shingles, as it is closest to a common source text.
        rank = -F.col("reach") / F.col("size")
        inter_group = self._overlapping(
            linking.generate_leader_pairs(self._entries, rank, _passes_length_filter)
        )
        intra_group = self._groups.filter(F.col("members") > 1).select("head", "id")
        return (
            inter_group.select("first.head", "target")
            .union(intra_group)
            .toDF("source", "group")
            .join(self.sets.select("group", F.col("id").alias("target")), "group")
            .filter(F.col("source") != F.col("target"))
            .select("source", "target")
        )

    def _remaining_pairs(self, components: DataFrame) -> DataFrame:
        passes_parity_filter = linking.parity_filter(self.threshold)
        members = self.sets.select("id", "group", "size", "parity")
        members = self.store(linking.with_component(members, components))
        groups = self.store(_label_groups(members))

        entries = linking.find_unresolved_entries(
            self._entries.join(groups.select("id", "component"), "id")
        )
        inter_group = linking.generate_unresolved_pairs(
            self.store(entries).join(groups.select("id", "parity"), "id"),
            lambda first, second: _passes_length_filter(first, second)
            & passes_parity_filter(first, second),
        )
        intra_group = groups.filter("divided").select("id", "id")
        group_pairs = (
            self._overlapping(inter_group).select("source", "target").union(intra_group)
        )

        # Expand each group pair into a bucket containing the members of both groups.
        expanded = group_pairs.select(
            F.xxhash64("source", "target").alias("bucket"),
            F.explode(F.array_distinct(F.array("source", "target"))).alias("group"),
        ).join(members, "group")
        return linking.generate_unresolved_pairs(
            linking.find_unresolved_entries(self.store(expanded)), passes_parity_filter
        )

    def _overlapping(self, group_pairs: DataFrame) -> DataFrame:
        """Keep group pairs whose maximum possible overlap meets the threshold.

        A shingle of the earlier-ending prefix that is missing from the other prefix cannot be in
        the other set, so the overlap is at most the prefix intersection plus the longer suffix.
        """
        first, second = F.col("first"), F.col("second")
        max_suffix_size = F.greatest(
            *(side["size"] - F.size(side["prefix"]) for side in (first, second))
        )
        max_overlap = (
            F.size(F.array_intersect(first["prefix"], second["prefix"]))
            + max_suffix_size
        )
        numerator, denominator = self.threshold.as_integer_ratio()
        return linking.join_pair_rows(group_pairs, self._groups).filter(
            max_overlap * (numerator + denominator)
            >= (first["size"] + second["size"]) * numerator
        )

    def _verify(self, pairs: DataFrame) -> DataFrame:
        pairs = self.store(pairs)
        if pairs.isEmpty():
            return pairs
        texts = self._texts_of(pairs)
        return self.store(
            linking.filter_similar_pairs(pairs, texts, self.shingling, self.threshold)
        )

    def _texts_of(self, pairs: DataFrame) -> DataFrame:
        set_ids = pairs.select(
            F.explode(F.array("source", "target")).alias("id")
        ).distinct()
        doc_keys = self.sets.select("id", "doc").join(set_ids, "id")
        return self.store(self.texts.join(doc_keys, "doc").dropDuplicates(["doc"]))


def _passes_length_filter(first: Column, second: Column) -> Column:
    return (first["size"] <= second["reach"]) & (second["size"] <= first["reach"])


def _label_groups(members: DataFrame) -> DataFrame:
    """Label each group with its component, or a unique negative id if it spans several.

    Parity is null unless the group contains exactly one set.
    """
    spans_components = F.min("component") != F.max("component")
    return members.groupBy(F.col("group").alias("id")).agg(
        spans_components.alias("divided"),
        F.when(spans_components, -1 - F.min("id"))
        .otherwise(F.min("component"))
        .alias("component"),
        F.when(F.count("*") == 1, F.any_value("parity")).alias("parity"),
    )
