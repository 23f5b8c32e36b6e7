"""Assign rows to shards of nearly equal size without splitting any group.

Uses longest-processing-time (LPT) scheduling: groups are assigned to the least-loaded shard in
descending size order. A large corpus has too many groups for one heap, so only the largest, which
dominate the balance, are assigned on the driver. The rest are hash-partitioned into pools. Each
pool runs its own heap in a task, initialised with its share of the largest groups' shard loads.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratechart.llm.documents import with_struct_fields
from ratechart.llm.scratch import scratch_tables
from ratechart.operators.joins import join_splittable
from ratechart.sources.tables import materialize

_LARGEST_PER_SHARD = 64
_MIN_BLOCKS = 64
_PLACEMENT_SCHEMA = "group long, shard int"


def assign_shards(
    df: DataFrame,
    num_shards: int,
    group: Column,
    size: Column,
    order: Column,
    rows_per_task: int = 50_000,
) -> DataFrame:
    """Add the columns shard and slot, a 0-based position within the shard in pseudo-random order.

    Every row gets its own slot, including duplicates. The result is independent of input
    partitioning. All input columns go through the shuffles, so select only those that are needed.

    Args:
        group: Grouping key. Rows with the same key go to the same shard. Nulls form one group.
        size: The row's contribution to its shard's size. Null is treated as 0.
        order: Row identifier, such as an id column. Its hash determines the slot order.
        rows_per_task: Approximate number of groups per pool and rows per window partition.
    """
    if num_shards < 1:
        raise ValueError("there has to be a shard")
    # Hash collisions are harmless: colliding groups just end up in the same shard.
    keyed = df.select(
        F.struct("*").alias("row"),
        F.xxhash64(group).alias("group"),
        F.zeroifnull(size.cast("long")).alias("size"),
        F.xxhash64(order).alias("order"),
    )
    with scratch_tables(df.sparkSession) as store:
        keyed = store(keyed)
        groups = store(keyed.groupBy("group").agg(F.sum("size").alias("size")))
        assigned = join_splittable(
            keyed, _assign_groups(groups, num_shards, rows_per_task), ["group"]
        )
        assigned = materialize(assigned)
        num_blocks = max(_MIN_BLOCKS, math.ceil(keyed.count() / rows_per_task))
    numbered = _with_slots(assigned, num_blocks)
    row = (
        F.col("row").withField("shard", F.col("shard")).withField("slot", F.col("slot"))
    )
    return numbered.select(row.alias("row")).select("row.*")


def write_shards(assigned: DataFrame, path: str, rows_per_file: int = 100_000) -> None:
    """Write a new Parquet dataset partitioned by shard and part, with rows in slot order."""
    parts = with_struct_fields(
        assigned, F.struct(F.floor(F.col("slot") / rows_per_file).alias("part"))
    )
    ordered = parts.repartition("shard", "part").sortWithinPartitions(
        "shard", "part", "slot"
    )
    ordered.write.partitionBy("shard", "part").parquet(path)


def assign_to_least_loaded(
    sizes: Iterable[int], loads: Sequence[float], first: int = 0
) -> list[int]:
    """Greedily assign each size to the least-loaded shard and return the shard indices.

    Ties are broken in cyclic shard order, starting at `first`.
    """
    heap = [
        (load, (shard - first) % len(loads), shard) for shard, load in enumerate(loads)
    ]
    heapq.heapify(heap)
    shard_ids = []
    for size in sizes:
        load, tiebreaker, shard = heap[0]
        heapq.heapreplace(heap, (load + size, tiebreaker, shard))
        shard_ids.append(shard)
    return shard_ids


def _assign_groups(
    groups: DataFrame, num_shards: int, groups_per_pool: int
) -> DataFrame:
    """Assign each group to a shard, collecting and broadcasting only O(num_shards) rows."""
    largest = (
        groups.orderBy(F.desc("size"), "group")
        .limit(_LARGEST_PER_SHARD * num_shards)
        .toArrow()
    )
    preassigned = _assign_in_order(largest, [0.0] * num_shards)
    loads = np.bincount(
        preassigned["shard"].to_numpy(), largest["size"].to_numpy(), num_shards
    )
    num_pools = max(1, math.ceil((groups.count() - len(preassigned)) / groups_per_pool))
    initial_loads = (loads / num_pools).tolist()

    def assign_pool(pool: pa.Table) -> pa.Table:
        return _assign_in_order(pool, initial_loads, first=pool["pool"][0].as_py())

    preassigned_df = groups.sparkSession.createDataFrame(preassigned, _PLACEMENT_SCHEMA)
    return (
        groups.join(F.broadcast(preassigned_df), "group", "left_anti")
        .withColumn("pool", F.pmod("group", F.lit(num_pools)))
        .groupBy("pool")
        .applyInArrow(assign_pool, _PLACEMENT_SCHEMA)
        .union(preassigned_df)
    )


def _assign_in_order(
    groups: pa.Table, loads: Sequence[float], first: int = 0
) -> pa.Table:
    groups = groups.sort_by([("size", "descending"), ("group", "ascending")])
    shard_ids = assign_to_least_loaded(groups["size"].to_pylist(), loads, first)
    return pa.table(
        {"group": groups["group"], "shard": pa.array(shard_ids, pa.int32())}
    )


def _with_slots(assigned: DataFrame, num_blocks: int) -> DataFrame:
    """Number rows within blocks and add block offsets, so no task has to sort a whole shard."""
    assigned = assigned.withColumn("block", F.pmod("order", F.lit(num_blocks)))
    running_count = F.sum("count").over(Window.partitionBy("shard").orderBy("block"))
    block_offsets = (
        assigned.groupBy("shard", "block")
        .count()
        .select("shard", "block", (running_count - F.col("count")).alias("first_slot"))
    )
    block_window = Window.partitionBy("shard", "block").orderBy(
        "order", "group", "size"
    )
    slot = F.col("first_slot") + F.row_number().over(block_window) - 1
    return assigned.join(block_offsets, ["shard", "block"]).withColumn("slot", slot)
