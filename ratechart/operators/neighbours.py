"""Exact k-nearest-neighbour search without an all-pairs comparison.

Items are recursively split at their quartiles into tiles of bounded size. Searching an item's own
tile gives an upper bound on the distance to its true neighbours. That search radius is then used
to prune the tile tree, so only tiles whose bounding box is within the radius are searched.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from ratechart.operators.series import register_pickle_by_value
from ratechart.sources.tables import materialize

# Every tile is split into four, so a tile's ID is its parent's ID with two bits appended.
_QUARTILES = [0.25, 0.5, 0.75]
_BITS_PER_LEVEL = 2

# Down to this level there are at most 4**7 tiles, so tables with one row per tile are broadcast.
_MAX_BROADCAST_LEVEL = 7

_TIE_BREAK = 1e-9
_ROUNDING_MARGIN = 1e-12
_TILES_PER_TASK = 64
_QUERY_BATCH_SIZE = 32


def nearest_neighbours(
    items: DataFrame, count: int, tile_size: int = 1024
) -> DataFrame:
    """Find up to `count` nearest neighbours of each item by Euclidean distance, excluding itself.

    Args:
        items: A DataFrame with columns id (unique string) and vector (fixed-length double array).
        tile_size: Approximate maximum number of items per tile. Does not affect the distances.

    Returns:
        A DataFrame with columns id, rank (1-based), neighbour and distance.
    """
    tiled = materialize(
        items.select("id", "vector", F.lit(0).cast("long").alias("tile"))
    )
    num_items, num_dims = tiled.agg(F.count("*"), F.max(F.size("vector"))).first()
    depth = 0
    while num_items > tile_size << (_BITS_PER_LEVEL * depth):
        tiled = materialize(_split_tiles(tiled, num_dims, depth))
        depth += 1

    register_pickle_by_value(_find_nearest)
    unbounded = tiled.withColumn("reach", F.lit(np.inf))
    queries = (
        _assign_candidate_tiles(tiled, num_dims, depth, count) if depth else unbounded
    )
    queries = queries.select("id", "vector", "tile", "reach")
    queries = queries.toDF("visitor", "position", "visited", "reach")
    cogrouped = _group_by_tile(queries, "visited", depth).cogroup(
        _group_by_tile(tiled, "tile", depth)
    )
    candidates = cogrouped.applyInArrow(
        lambda tile_queries, members: _search_tile(tile_queries, members, count),
        "id string, neighbour string, distance double",
    )
    rank = F.row_number().over(
        Window.partitionBy("id").orderBy("distance", "neighbour")
    )
    ranked = candidates.select("id", rank.alias("rank"), "neighbour", "distance")
    return ranked.filter(F.col("rank") <= count)


def _broadcast_if_small(df: DataFrame, level: int) -> DataFrame:
    return F.broadcast(df) if level <= _MAX_BROADCAST_LEVEL else df


def _group_by_tile(df: DataFrame, tile_col: str, depth: int) -> GroupedData:
    """Group by tile. The search is CPU-bound, so parallelism follows tile count, not data size."""
    num_tiles = 1 << (_BITS_PER_LEVEL * depth)
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(
        min(num_tiles, max(num_cores, num_tiles // _TILES_PER_TASK)), tile_col
    ).groupBy(tile_col)


def _split_tiles(tiled: DataFrame, num_dims: int, level: int) -> DataFrame:
    """Split each tile into four along the axis with the largest interquartile range."""
    # Jitter the values for the split only, so that duplicate vectors also divide evenly.
    jitter = F.xxhash64("id") / float(2**63) * _TIE_BREAK
    jittered = tiled.withColumn(
        "nudged", F.transform("vector", lambda x: x + (F.abs(x) + 1) * jitter)
    )

    def compute_split(axis: int) -> Column:
        quartiles = F.percentile_approx(
            F.col("nudged")[axis], _QUARTILES, accuracy=1000
        )
        return F.struct(
            (quartiles[2] - quartiles[0]).alias("spread"),
            F.lit(axis).alias("axis"),
            quartiles.alias("at"),
        )

    splits = jittered.groupBy("tile").agg(
        F.array_max(F.array(*map(compute_split, range(num_dims)))).alias("cut")
    )
    child_index = F.size(
        F.filter(
            "cut.at", lambda quartile: quartile < F.get("nudged", F.col("cut.axis"))
        )
    )
    return jittered.join(_broadcast_if_small(splits, level), "tile").select(
        "id",
        "vector",
        (F.shiftleft("tile", _BITS_PER_LEVEL) + child_index).alias("tile"),
    )


def _assign_candidate_tiles(
    tiled: DataFrame, num_dims: int, depth: int, count: int
) -> DataFrame:
    """Pair each item with its own tile and every tile that may contain a closer neighbour."""

    def compute_bounding_boxes(
        df: DataFrame, tile: Column, low_col: str, high_col: str
    ) -> DataFrame:
        return df.groupBy(tile.alias("box")).agg(
            F.array(*(F.min(F.col(low_col)[axis]) for axis in range(num_dims))).alias(
                "low"
            ),
            F.array(*(F.max(F.col(high_col)[axis]) for axis in range(num_dims))).alias(
                "high"
            ),
        )

    def squared_distance_to_box(axis: int) -> Column:
        x = F.col("vector")[axis]
        distance = F.greatest(
            F.col("low")[axis] - x, x - F.col("high")[axis], F.lit(0.0)
        )
        return distance * distance

    leaf_boxes = materialize(
        compute_bounding_boxes(tiled, F.col("tile"), "vector", "vector")
    )
    within_radius = sum(map(squared_distance_to_box, range(num_dims))) < F.col(
        "reach"
    ) * (1 - _ROUNDING_MARGIN)
    candidate_tiles = (
        _group_by_tile(tiled, "tile", depth)
        .applyInArrow(
            lambda members: _add_search_radius(members, count),
            "id string, vector array<double>, home long, reach double",
        )
        .withColumn("tile", F.shiftright("home", _BITS_PER_LEVEL * depth))
    )
    for level in range(1, depth + 1):
        shift_bits = _BITS_PER_LEVEL * (depth - level)
        child_boxes = compute_bounding_boxes(
            leaf_boxes, F.shiftright("box", shift_bits), "low", "high"
        )
        candidate_tiles = (
            candidate_tiles.join(
                _broadcast_if_small(child_boxes, level),
                F.col("tile") == F.shiftright("box", _BITS_PER_LEVEL),
            )
            .filter(within_radius | (F.col("box") == F.shiftright("home", shift_bits)))
            .select("id", "vector", "home", "reach", F.col("box").alias("tile"))
        )
    return candidate_tiles


def _add_search_radius(members: pa.Table, count: int) -> pa.Table:
    """Add each item's squared distance to its `count`-th nearest neighbour in the same tile."""
    vectors = _to_matrix(members["vector"])
    squared_radii = np.full(len(vectors), np.inf)
    if len(vectors) > count:
        squared_radii = _find_nearest(vectors, vectors, count + 1)[1].max(axis=1)
    return pa.table(
        {
            "id": members["id"],
            "vector": members["vector"].cast(pa.list_(pa.float64())),
            "home": members["tile"],
            "reach": squared_radii,
        }
    )


def _search_tile(visitors: pa.Table, members: pa.Table, count: int) -> pa.Table:
    """Find the nearest tile members within the search radius of each query in `visitors`.

    One extra neighbour is requested because a query may match itself.
    """
    indices, sq_distances = _find_nearest(
        _to_matrix(visitors["position"]), _to_matrix(members["vector"]), count + 1
    )
    query_ids = visitors["visitor"].take(
        np.repeat(np.arange(len(indices)), indices.shape[1])
    )
    neighbour_ids = members["id"].take(indices.ravel())
    candidates = pa.table(
        {
            "id": query_ids,
            "neighbour": neighbour_ids,
            "distance": np.sqrt(sq_distances.ravel()),
        }
    )
    within_radius = sq_distances <= visitors["reach"].to_numpy()[:, None]
    return candidates.filter(
        within_radius.ravel() & (query_ids.to_numpy() != neighbour_ids.to_numpy())
    )


def _to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    return vectors.combine_chunks().flatten().to_numpy().reshape(len(vectors), -1)


def _find_nearest(
    visitors: np.ndarray, members: np.ndarray, count: int
) -> tuple[np.ndarray, ...]:
    """Return the indices and squared distances of each query's nearest members, unsorted."""
    count = min(count, len(members))
    indices, distances = [], []
    for start in range(0, len(visitors), _QUERY_BATCH_SIZE):
        batch = visitors[start : start + _QUERY_BATCH_SIZE]
        sq_distances = sum(
            np.subtract.outer(x, y) ** 2 for x, y in zip(batch.T, members.T)
        )
        indices.append(
            np.argpartition(sq_distances, count - 1, axis=1)[:, :count].copy()
        )
        distances.append(np.take_along_axis(sq_distances, indices[-1], axis=1))
    return np.concatenate(indices), np.concatenate(distances)
