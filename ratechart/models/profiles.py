"""Represent each unit's rate history as a feature vector with one element per year."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratechart.functions.proportions import pooled_rate
from ratechart.operators.neighbours import nearest_neighbours


def find_similar_peers(
    points: DataFrame, years: Sequence[int], num_peers: int = 10
) -> DataFrame:
    """Find the nearest neighbours by yearly rates for each unit with points in every year."""
    profiles = _build_profiles(
        points, years, lambda in_year: pooled_rate(where=in_year)
    )
    neighbours = nearest_neighbours(profiles.toDF("id", "vector"), num_peers)
    return neighbours.toDF("current_code", "peer_rank", "peer_code", "distance")


def trajectory_shapes(points: DataFrame, years: Sequence[int]) -> DataFrame:
    """Return each unit's yearly median rates, mean-centred to capture shape rather than level."""
    medians = _build_profiles(
        points, years, lambda in_year: F.median(F.when(in_year, F.col("rate")))
    )
    mean = F.aggregate("profile", F.lit(0.0), lambda acc, rate: acc + rate) / len(years)
    return medians.withColumn(
        "profile", F.transform("profile", lambda rate: rate - mean)
    )


def _build_profiles(
    points: DataFrame, years: Sequence[int], agg_func: Callable[[Column], Column]
) -> DataFrame:
    snapshot_year = F.year("snapshot_date")
    return (
        points.filter(snapshot_year.isin(*years))
        .groupBy("current_code")
        .agg(
            F.array(*(agg_func(snapshot_year == year) for year in years)).alias(
                "profile"
            )
        )
        .filter(F.forall("profile", lambda rate: rate.isNotNull()))
    )
