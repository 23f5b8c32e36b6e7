"""Global ordering of a corpus's shingles by approximate document frequency, rarest first.

A prefix join is exact under any ordering shared by all documents, but is faster when frequent
shingles stay out of the prefixes. Exact counts would shuffle several times the corpus size.
Instead, every shingle of every document is hashed into a fixed-size table of counters, where
collisions are allowed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratechart.llm.shingles import Shingling

# Per-task counter tables are split into slices and summed in batches of _TABLES_PER_SUM.
_SLICES = 128
_TABLES_PER_SUM = 512
_SLICE_SCHEMA = "slice int, counts binary"

_MAX_RANK = np.iinfo(np.uint16).max


@dataclass(frozen=True)
class ShingleOrder:
    """Per-counter ranks, where a higher rank means a higher document frequency."""

    ranks: np.ndarray

    def rarest(self, shingles: np.ndarray, count: int) -> np.ndarray:
        """Return the `count` rarest shingles of a sorted set, ordered by rank and then hash."""
        ranks = self.ranks[_counter_index(shingles, len(self.ranks))]
        return shingles[np.argsort(ranks, kind="stable")[:count]]


def count_shingles(
    texts: DataFrame, shingling: Shingling, num_counters: int
) -> ShingleOrder:
    """Build the ordering from the binary `text` column, collecting only the summed counters."""
    if num_counters < _SLICES or num_counters.bit_count() != 1:
        raise ValueError(
            f"the number of counters is a power of two, and at least {_SLICES}"
        )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(num_counters, np.uint32)
        for batch in batches:
            for text in batch["text"]:
                counts[
                    _counter_index(shingling.of_text(text.as_py()), num_counters)
                ] += 1
        for slice_id, slice_counts in enumerate(np.split(counts, _SLICES)):
            if slice_counts.any():
                yield _slice_row(slice_id, slice_counts)

    def sum_counts(partials: pa.Table) -> pa.Table:
        total = sum(
            np.frombuffer(partial.as_buffer(), np.uint32)
            for partial in partials["counts"]
        )
        return pa.Table.from_batches([_slice_row(partials["slice"][0].as_py(), total)])

    totals = (
        texts.select("text")
        .mapInArrow(count_partition, _SLICE_SCHEMA)
        .withColumn("tasks", F.floor(F.spark_partition_id() / _TABLES_PER_SUM))
        .groupBy("slice", "tasks")
        .applyInArrow(sum_counts, _SLICE_SCHEMA)
        .groupBy("slice")
        .applyInArrow(sum_counts, _SLICE_SCHEMA)
        .toArrow()
    )
    counts = np.zeros((_SLICES, num_counters // _SLICES), np.uint32)
    for slice_id, slice_counts in zip(totals["slice"].to_pylist(), totals["counts"]):
        counts[slice_id] = np.frombuffer(slice_counts.as_buffer(), np.uint32)
    return ShingleOrder(
        np.minimum(counts - counts.min(), _MAX_RANK).astype(np.uint16).ravel()
    )


def _counter_index(shingles: np.ndarray, num_counters: int) -> np.ndarray:
    return (shingles >> 16) & (num_counters - 1)


def _slice_row(slice_id: int, counts: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        {"slice": pa.array([slice_id], pa.int32()), "counts": [counts.tobytes()]}
    )
