"""Packing of examples into training sequences under token, segment and loss-token limits.

Implements vector bin packing with the dot-product heuristic of Panigrahy, Talwar, Uyeda and Wieder,
"Heuristics for Vector Bin Packing" (2011). Sequences are filled one at a time. Among the examples
that still fit, each step picks the one whose demand vector has the largest weighted dot product
with the remaining capacity, so prompt-heavy examples tend to be packed with response-heavy ones.

Examples are hash-partitioned into pools of a few thousand, and each pool is packed in one task.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ratechart.llm.documents import unique_column_name
from ratechart.llm.tokens import ID_TYPE
from ratechart.sources.tables import materialize

_PLACEMENT_COLUMNS = ("sequence_id", "offset")


@dataclass(frozen=True)
class SequenceLimits:
    """Capacity limits for a single sequence.

    Attributes:
        segments: Maximum number of examples. Each needs its own block of the attention mask.
        loss_tokens: Maximum number of tokens that contribute to the loss. Bounds logits memory.
    """

    tokens: int = 2048
    segments: int = 128
    loss_tokens: int = 2048


def pack_examples(
    examples: DataFrame,
    key: Sequence[str],
    limits: SequenceLimits = SequenceLimits(),
    pool_size: int = 4096,
) -> DataFrame:
    """Assign each example a `sequence_id` and a token `offset` within that sequence.

    Every row is assigned exactly once, including duplicates, and the result is independent of input
    partitioning. Sequence ids are unique but may have gaps. Null counts are treated as 0. The job
    fails if a single example exceeds a limit.

    Args:
        examples: Rows with `length` and `loss_tokens`. Other columns are passed through.
        key: Columns that identify an example, used to assign pools and break ties.
        pool_size: Approximate number of examples per pool. Larger pools need less padding.
    """
    examples = materialize(examples.drop(*_PLACEMENT_COLUMNS))
    n_pools = max(1, math.ceil(examples.count() / pool_size))
    pool_col = unique_column_name(examples, "pool")

    def pack_pool(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by([(name, "ascending") for name in key])
        tokens, loss_tokens = (
            pool[name].fill_null(0).to_numpy() for name in ("length", "loss_tokens")
        )
        demands = np.column_stack([tokens, np.ones_like(tokens), loss_tokens])
        local_ids, offsets = fill_sequences(demands, np.array(astuple(limits)))
        sequence_ids = local_ids * n_pools + pool[pool_col][0].as_py()
        pool = pool.drop_columns(pool_col).append_column(
            "sequence_id", pa.array(sequence_ids)
        )
        return pool.append_column("offset", pa.array(offsets))

    schema = StructType(
        [
            *examples.schema,
            *(StructField(name, LongType()) for name in _PLACEMENT_COLUMNS),
        ]
    )
    pooled = examples.withColumn(pool_col, F.pmod(F.xxhash64(*key), F.lit(n_pools)))
    return pooled.groupBy(pool_col).applyInArrow(pack_pool, schema)


def fill_sequences(
    demands: np.ndarray, capacity: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Bin-pack `demands` and return each row's sequence id and offset in the first dimension."""
    if (demands > capacity).any() or (demands < 0).any():
        raise ValueError(f"an example does not fit into the limits {capacity.tolist()}")
    # Examples with equal demands are interchangeable, so group them and score each group once.
    group_demands, group_ids, pending = np.unique(
        demands, axis=0, return_inverse=True, return_counts=True
    )
    queue = np.argsort(group_ids.ravel(), kind="stable")
    group_ends = np.cumsum(pending)
    # Weight each dimension by its mean demand, normalizing all terms by the sequence capacity.
    weighted_demands = group_demands * (
        demands.mean(axis=0) / capacity.astype(float) ** 3
    )
    demands_by_dim = np.ascontiguousarray(group_demands.T)

    sequence_ids, offsets = np.empty((2, len(demands)), np.int64)
    current_id, free_capacity = 0, capacity.copy()
    for _ in range(len(demands)):
        fits = (pending > 0) & (demands_by_dim <= free_capacity[:, None]).all(axis=0)
        if not fits.any():
            current_id = current_id + 1
            free_capacity = capacity.copy()
            fits = pending > 0
        best_group = np.where(fits, weighted_demands @ free_capacity, -1).argmax()
        index = queue[group_ends[best_group] - pending[best_group]]
        sequence_ids[index], offsets[index] = current_id, capacity[0] - free_capacity[0]
        pending[best_group] -= 1
        free_capacity -= group_demands[best_group]
    return sequence_ids, offsets


def assemble_sequences(
    packed: DataFrame, limits: SequenceLimits = SequenceLimits(), pad_id: int = 0
) -> DataFrame:
    """Concatenate the `ids` of packed chunks into one training row per sequence.

    Returns:
        sequence_id, ids (padded to the token limit), and the arrays segment_lengths and
        segment_loss_tokens in segment order.
    """
    segments = F.sort_array(
        F.collect_list(F.struct("offset", "length", "loss_tokens", "ids"))
    )
    token_ids = F.aggregate(
        "segments.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padding = F.lit(np.array([pad_id], ID_TYPE).tobytes())
    return (
        packed.groupBy("sequence_id")
        .agg(segments.alias("segments"))
        .select(
            "sequence_id",
            F.rpad(token_ids, limits.tokens * ID_TYPE.itemsize, padding).alias("ids"),
            F.col("segments.length").alias("segment_lengths"),
            F.col("segments.loss_tokens").alias("segment_loss_tokens"),
        )
    )
