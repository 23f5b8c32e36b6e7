"""Tests for nearest-neighbour search and clustering, checked against brute-force results."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from ratechart.models.clustering import assign_clusters
from ratechart.operators.neighbours import nearest_neighbours
from tests.building import make_df
from tests.comparing import assert_same_rows, run_reference_query


def group_by_unit_year(data_dir: str) -> pd.api.typing.DataFrameGroupBy:
    points = run_reference_query("unit_points", data_dir)
    points["year"] = [day.year for day in points.snapshot_date]
    return points[points.year.between(2018, 2023)].groupby(["current_code", "year"])


def assert_exact_neighbours(
    actual: pd.DataFrame, vectors: pd.DataFrame, k: int
) -> None:
    actual = actual.set_axis(["id", "place", "neighbour", "distance"], axis=1)
    assert set(actual.id) == set(vectors.index)
    for item_id, rows in actual.sort_values("place").groupby("id"):
        distances = ((vectors - vectors.loc[item_id]) ** 2).sum(axis=1).drop(
            item_id
        ) ** 0.5
        assert list(rows.place) == list(range(1, min(k, len(distances)) + 1))
        assert rows.neighbour.is_unique
        np.testing.assert_allclose(rows.distance, distances[rows.neighbour], atol=1e-9)
        np.testing.assert_allclose(rows.distance, distances.nsmallest(k), atol=1e-9)


def best_cost(vectors: np.ndarray, num_clusters: int) -> float:
    rng, costs = np.random.default_rng(0), []
    for _ in range(60):
        centroids = rng.choice(vectors, num_clusters, replace=False)
        for _ in range(25):
            squared_distances = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
            labels = squared_distances.argmin(axis=1)
            centroids = np.array(
                [vectors[labels == label].mean(axis=0) for label in set(labels)]
            )
        costs.append(squared_distances.min(axis=1).sum())
    return min(costs)


@pytest.mark.parametrize("tile_size", [4, 40])
def test_neighbours_are_exact_across_tiles_with_duplicates_and_outliers(
    spark, tile_size
):
    rng = np.random.default_rng(1)
    inliers = rng.normal(size=(380, 3))
    duplicates = np.full((200, 3), 0.25)
    vectors = pd.DataFrame(
        np.vstack([inliers, duplicates, 1e4 * rng.normal(size=(20, 3))])
    )
    vectors.index = [f"item {i}" for i in vectors.index]
    rows = zip(vectors.index, vectors.to_numpy().tolist())
    items = make_df(spark, rows, "id string, vector array<double>")
    assert_exact_neighbours(
        nearest_neighbours(items, 5, tile_size).toPandas(), vectors, 5
    )


def test_single_item_has_no_neighbours(spark):
    items = make_df(spark, [("only", [1.0])], "id string, vector array<double>")
    assert nearest_neighbours(items, 3).collect() == []


def test_clusters_do_not_depend_on_partitioning(spark):
    vectors = np.random.default_rng(2).normal(size=(60, 2)).tolist()
    rows = [(f"U{i}", vector) for i, vector in enumerate(vectors)]
    profiles = make_df(spark, rows, "current_code string, profile array<double>")
    assert_same_rows(
        assign_clusters(profiles.repartition(7), 3).drop("profile"),
        assign_clusters(profiles.coalesce(1), 3).drop("profile"),
    )


@pytest.mark.parametrize(
    "rare", [[], [1e-6, 2e-6, 3e-6, 4e-6], [1e-3, 1.0], [1e-3, 1.0, 1e3, 1e6]]
)
def test_rare_profiles_get_separate_clusters_in_imbalanced_data(spark, rare):
    vectors = [[position, 0.0] for position in [0.0] * 100 + rare]
    rows = [(f"U{i}", vector) for i, vector in enumerate(vectors)]
    assigned = assign_clusters(
        make_df(spark, rows, "current_code string, profile array<double>")
    )
    assert {row.cluster_id for row in assigned.collect()} == set(range(len(rare) + 1))


@pytest.mark.parametrize("units", [1, 2])
def test_fewer_units_than_clusters_yields_singleton_clusters(spark, units):
    rows = [(f"U{i}", [i + 1e-16] * 6) for i in range(units)]
    assigned = assign_clusters(
        make_df(spark, rows, "current_code string, profile array<double>")
    )
    assert sorted(row.cluster_id for row in assigned.collect()) == list(range(units))
