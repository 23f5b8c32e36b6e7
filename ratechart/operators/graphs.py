"""Graph traversal using iterative joins that double the path length on each iteration.

Neighbours are never collected into a single row, so there is no limit on node degree.
"""

from __future__ import annotations

import operator
from collections.abc import Callable
from functools import partial
from itertools import count

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from ratechart.operators.feeds import union_by_name
from ratechart.operators.joins import join_splittable
from ratechart.sources.folders import staging_folder
from ratechart.sources.tables import create_table, materialize

# Shortcutting a node pairs its incoming and outgoing edges. An iteration may grow the unsettled
# edges by this factor or up to this count, whichever is larger. A node whose out-degree exceeds
# that budget is a hub, and is deferred until its outgoing edges settle.
_GROWTH_PER_PASS = 4
_CHEAP_EDGES = 2_000_000

# Path lengths around a cycle double on every iteration. Drop such paths before they overflow.
_INFINITE_HOPS = 2**30


def min_hops_to_sinks(links: DataFrame) -> DataFrame:
    """Compute the minimum hop count from each source to each reachable sink.

    A sink is a node with no outgoing edges. Cycles are allowed.

    Args:
        links: Distinct (source, target) pairs, without self-loops.

    Returns:
        A DataFrame with columns source, target and hops.
    """
    non_sinks = links.select(
        F.col("source").alias("target"), F.lit(False).alias("settled")
    )
    edges = join_splittable(links, non_sinks.distinct(), ["target"], "left").select(
        "source",
        "target",
        F.col("settled").isNull().alias("settled"),
        F.lit(1).alias("value"),
    )

    def step(edges: DataFrame, progress: Row) -> DataFrame:
        # Duplicate paths do not affect a minimum, so sinks can propagate through deferred hubs.
        paths = _shortcut_edges(
            edges, progress.unsettled, operator.add, through_hubs=True
        )
        is_cyclic = (F.col("source") == F.col("target")) | (
            F.col("value") >= _INFINITE_HOPS
        )
        return _merge_parallel_edges(paths.filter(~is_cyclic), F.min)

    def has_converged(previous: Row | None, current: Row) -> bool:
        return not current.unsettled or (
            previous is not None and previous.ends == current.ends
        )

    settled_hops = F.when(F.col("settled"), F.col("value"))
    settled_stats = F.struct(F.count(settled_hops), F.sum(settled_hops)).alias("ends")
    measure_progress = partial(_aggregate_progress, settled_stats)
    paths = _iterate_until_converged(
        edges, step, measure_progress, has_converged
    ).filter("settled")
    return paths.select("source", "target", F.col("value").alias("hops"))


def propagate_shares_to_sinks(links: DataFrame) -> DataFrame:
    """Compute the share of each source that reaches each sink, summed over all paths of a DAG.

    Args:
        links: Edges with columns source, target, share and settled (true if the target is a sink).

    Returns:
        A DataFrame with columns source, target and share.
    """

    def step(edges: DataFrame, progress: Row) -> DataFrame:
        paths = _shortcut_edges(
            edges, progress.unsettled, operator.mul, through_hubs=False
        )
        return _merge_parallel_edges(paths, F.sum)

    def has_converged(previous: Row | None, current: Row) -> bool:
        if current.unsettled and current == previous:
            raise ValueError("shares cannot be followed around a cycle")
        return not current.unsettled

    settled_edge_hash = F.when(
        F.col("settled"), F.xxhash64("source", "target", "value")
    )
    measure_progress = partial(_aggregate_progress, F.bit_xor(settled_edge_hash))
    edges = links.select("source", "target", "settled", F.col("share").alias("value"))
    paths = _iterate_until_converged(edges, step, measure_progress, has_converged)
    return paths.select("source", "target", F.col("value").alias("share"))


def connected_components(links: DataFrame) -> DataFrame:
    """Label each node in `links` with the smallest node of its connected component.

    This alternates the large-star and small-star steps of Kiveris et al., "Connected Components
    in MapReduce and Beyond" (2014). Neither step increases the number of edges.

    Args:
        links: (source, target) pairs without self-loops, treated as undirected edges.
    """

    def find_min_neighbours(edges: DataFrame, node_col: str) -> DataFrame:
        return edges.groupBy("high").agg(F.min("low")).toDF(node_col, "smallest")

    def step(edges: DataFrame, _: Row) -> DataFrame:
        large_star = join_splittable(
            edges, find_min_neighbours(edges, "low"), ["low"], "left"
        ).select("high", F.coalesce("smallest", "low").alias("low"))
        new_high = F.when(F.col("low") == F.col("smallest"), F.col("high")).otherwise(
            F.col("low")
        )
        return (
            join_splittable(
                large_star, find_min_neighbours(large_star, "high"), ["high"]
            )
            .select(new_high.alias("high"), F.col("smallest").alias("low"))
            .distinct()
        )

    def measure_progress(edges: DataFrame) -> DataFrame:
        # The edges form stars once every node with a smaller neighbour has no other edge.
        endpoints = edges.select(
            F.posexplode(F.array("low", "high")).alias("is_high", "node")
        )
        nodes = endpoints.groupBy("node").agg(
            (F.max("is_high") * F.count("*")).alias("edges")
        )
        return nodes.agg(F.count_if(F.col("edges") > 1).alias("unsettled"))

    edges = links.select(
        F.greatest("source", "target").alias("high"),
        F.least("source", "target").alias("low"),
    )
    stars = _iterate_until_converged(
        edges.distinct(),
        step,
        measure_progress,
        lambda _, current: not current.unsettled,
    )
    members = stars.select(F.explode(F.array("high", "low")).alias("node"), "low")
    return members.withColumnRenamed("low", "component").distinct()


def _iterate_until_converged(
    rows: DataFrame,
    step: Callable[[DataFrame, Row], DataFrame],
    measure_progress: Callable[[DataFrame], DataFrame],
    has_converged: Callable[[Row | None, Row], bool],
) -> DataFrame:
    """Apply `step` until `has_converged` holds for the previous and current progress metrics.

    Each iteration is checkpointed to the shared staging folder. This truncates the lineage,
    survives executor loss, and gives Spark accurate size statistics for choosing a join strategy.
    """
    with staging_folder(rows.sparkSession) as folder:
        previous = None
        for iteration in count():
            rows = create_table(rows, f"{folder}/pass_{iteration}")
            current = measure_progress(rows).collect()[0]
            if has_converged(previous, current):
                return materialize(rows)
            previous, rows = current, step(rows, current)


def _aggregate_progress(figure: Column, edges: DataFrame) -> DataFrame:
    return edges.agg(F.count_if(~F.col("settled")).alias("unsettled"), figure)


def _shortcut_edges(
    edges: DataFrame,
    unsettled_count: int,
    combine_weights: Callable[[Column, Column], Column],
    through_hubs: bool,
) -> DataFrame:
    """Extend each unsettled edge along its target's outgoing edges, deferring edges into hubs."""
    is_settled = F.col("settled")
    unsettled = edges.filter(~is_settled)
    max_out_degree = max(_GROWTH_PER_PASS, _CHEAP_EDGES // unsettled_count)
    hubs = unsettled.groupBy("source").count().filter(F.col("count") > max_out_degree)
    next_edges = (
        join_splittable(edges, hubs, ["source"], "left")
        .filter(F.col("count").isNull() | (is_settled & through_hubs))
        .select(
            F.col("source").alias("via"),
            F.struct("target", "settled", "value").alias("next"),
        )
    )
    extended = unsettled.join(next_edges, F.col("target") == F.col("via")).select(
        "source",
        "next.target",
        "next.settled",
        combine_weights(F.col("value"), F.col("next.value")).alias("value"),
    )
    deferred = join_splittable(
        unsettled, hubs.toDF("target", "count"), ["target"], "left_semi"
    )
    return union_by_name(edges.filter(is_settled), extended, deferred)


def _merge_parallel_edges(
    edges: DataFrame, agg_func: Callable[[str], Column]
) -> DataFrame:
    return edges.groupBy("source", "target", "settled").agg(
        agg_func("value").alias("value")
    )
