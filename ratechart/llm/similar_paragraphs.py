"""Find near-duplicates of earlier paragraphs using MinHash locality-sensitive hashing (LSH).

Paragraphs with identical word sequences are deduplicated first. The rest become candidate pairs
if any band of their signatures matches. Candidates whose exact Jaccard similarity meets the
threshold are linked and clustered into connected components.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratechart.llm import linking
from ratechart.llm.documents import bind
from ratechart.llm.linking import parity_bits
from ratechart.llm.per_text import apply_text_udf
from ratechart.llm.scratch import Store, scratch_tables
from ratechart.llm.shingles import (
    Shingling,
    digest_shingles,
    hash_words,
    odd_multipliers,
)
from ratechart.operators.joins import join_splittable
from ratechart.sources.tables import materialize

_SHINGLES_PER_STEP = 8192


@dataclass(frozen=True)
class Banding:
    """LSH scheme that splits a MinHash signature into `bands` bands of `rows` values each."""

    bands: int
    rows: int

    @classmethod
    def tuned(cls, threshold: float, recall: float, max_hashes: int = 128) -> Banding:
        """Return the most selective banding that achieves `recall` at the similarity threshold."""
        for rows in range(max_hashes, 0, -1):
            for bands in range(1, max_hashes // rows + 1):
                if cls(bands, rows).recall(threshold) >= recall:
                    return cls(bands, rows)
        raise ValueError(
            f"{max_hashes} hashes cannot reach a recall of {recall} at {threshold}"
        )

    def recall(self, similarity: float) -> float:
        """Return the probability that two sets with this similarity match in at least one band."""
        return 1 - (1 - similarity**self.rows) ** self.bands

    def buckets(self, shingles: np.ndarray) -> np.ndarray:
        """Return one hash per band. `shingles` may contain duplicates but must not be empty."""
        permutations, weights = self._multipliers
        signature = np.full(len(permutations), 2**32 - 1, np.uint32)
        for start in range(0, len(shingles), _SHINGLES_PER_STEP):
            values = (shingles[start : start + _SHINGLES_PER_STEP] >> 32).astype(
                np.uint32
            )
            np.minimum(
                signature,
                np.minimum.reduce(permutations * values, axis=1),
                out=signature,
            )
        return (signature * weights).reshape(self.bands, self.rows).sum(axis=1)

    @cached_property
    def _multipliers(self) -> tuple[np.ndarray, np.ndarray]:
        num_hashes = self.bands * self.rows
        permutations = odd_multipliers(num_hashes, "permutation").astype(np.uint32)
        return permutations[:, None], odd_multipliers(num_hashes, "band")


def find_near_duplicate_paragraphs(
    texts: DataFrame,
    threshold: Fraction,
    shingling: Shingling,
    banding: Banding,
    min_words: int,
) -> DataFrame:
    """Find near-duplicate lines of at least `min_words` words, excluding each component's first.

    Args:
        texts: Columns doc and text, as returned by `documents.select_keyed_texts`.

    Returns:
        Columns doc, start and stop, where start and stop are word offsets into the text.
    """
    position = F.struct("doc", "line")
    with scratch_tables(texts.sparkSession) as store:
        paragraphs = store(_extract_paragraphs(texts, shingling, banding, min_words))
        sets = store(
            paragraphs.groupBy("digest")
            .agg(
                F.min(position).alias("place"), F.any_value("buckets").alias("buckets")
            )
            .withColumn("id", F.monotonically_increasing_id())
        )
        components = _find_components(sets, texts, threshold, shingling, store)
        canonical = linking.with_component_min(
            sets.drop("buckets"), components, "place"
        )
        labelled = join_splittable(
            paragraphs, canonical.select("digest", "first"), ["digest"]
        )
        return materialize(
            labelled.filter(position > F.col("first")).select("doc", "start", "stop")
        )


def _extract_paragraphs(
    texts: DataFrame, shingling: Shingling, banding: Banding, min_words: int
) -> DataFrame:
    def sketch_paragraphs(text: bytes) -> list[tuple]:
        paragraphs, start = [], 0
        for line_number, line in enumerate(text.split(b"\n")):
            words = shingling.split(line)
            if len(words) >= min_words:
                shingles = shingling.in_order(hash_words(words))
                sketch = digest_shingles(shingles), banding.buckets(shingles)
                paragraphs.append((line_number, start, start + len(words), *sketch))
            start += len(words)
        return paragraphs

    return_type = "array<struct<line int, start int, stop int, digest binary, buckets array<long>>>"
    paragraphs = apply_text_udf(
        sketch_paragraphs, return_type, F.col("text").cast("binary")
    )
    return texts.select("doc", paragraphs.alias("found")).select(
        "doc", F.inline("found")
    )


def _find_components(
    sets: DataFrame,
    texts: DataFrame,
    threshold: Fraction,
    shingling: Shingling,
    store: Store,
) -> DataFrame:
    entries = store(
        linking.filter_shared_buckets(
            sets.select("id", F.explode("buckets").alias("bucket"))
        )
    )
    # Prefer the paragraph with the most bucket collisions, as it is closest to a common source text.
    collision_counts = entries.groupBy("id").agg(F.sum("members").alias("meetings"))
    candidates = store(
        _with_text(
            sets.select("id", "place").join(collision_counts, "id"), texts, shingling
        )
    )
    entries = entries.drop("members")

    def generate_remaining_pairs(components: DataFrame) -> DataFrame:
        unresolved = store(
            linking.find_unresolved_entries(linking.with_component(entries, components))
        )
        metadata = candidates.select("id", "size", "parity")
        return linking.generate_unresolved_pairs(
            unresolved.join(metadata, "id"), linking.parity_filter(threshold)
        )

    ranked = entries.join(candidates.select("id", "meetings"), "id")
    return linking.build_components(
        linking.generate_leader_pairs(ranked, -F.col("meetings")),
        generate_remaining_pairs,
        lambda pairs: store(
            linking.filter_similar_pairs(pairs, candidates, shingling, threshold)
        ),
    )


def _with_text(
    paragraphs: DataFrame, texts: DataFrame, shingling: Shingling
) -> DataFrame:
    """Add the text, set size and parity of the line at `place`, splitting each document once."""

    def compute_metadata(text: bytes) -> tuple[int, np.ndarray]:
        shingles = shingling.of_text(text)
        return len(shingles), parity_bits(shingles)

    rows_with_text = bind(
        F.split("text", "\n"),
        lambda lines: F.transform(
            "wanted", lambda row: row.withField("text", lines[row["place"]["line"]])
        ),
    )
    metadata = apply_text_udf(
        compute_metadata, "size long, parity array<long>", F.col("text").cast("binary")
    )
    return (
        paragraphs.groupBy("place.doc")
        .agg(F.collect_list(F.struct(*paragraphs.columns)).alias("wanted"))
        .join(texts, "doc")
        .dropDuplicates(["doc"])
        .select(F.inline(rows_with_text))
        .withColumn("traits", metadata)
        .select(*paragraphs.drop("place").columns, "text", "traits.*")
    )
