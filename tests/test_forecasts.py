"""Tests for forecasts, evaluated on held-out months."""

from __future__ import annotations

from datetime import date

import numpy as np
import pytest

from ratechart.models.coherent_forecast import reconcile
from ratechart.models.forecast import forecast_rates
from tests.building import column, make_df, month_end, make_monthly_points
from tests.comparing import assert_same_rows

TRAINED_UNTIL = date(2023, 9, 30)


def test_held_out_points_do_not_leak_into_forecast(spark):
    past = [600 + (month * 7) % 11 for month in range(36)]

    def run_forecast(future):
        points = make_monthly_points(spark, A=past + future, B=past[::-1] + future)
        return forecast_rates(points, ["current_code"], month_end(35)).drop(
            "actual_rate"
        )

    assert_same_rows(run_forecast([900] * 6), run_forecast([]))


def test_forecast_captures_seasonality_and_ignores_outlier(spark):
    seasonal = [600 + 10 * (month % 12) for month in range(42)]
    with_outlier = [*seasonal[:35], 10 * seasonal[35]]
    points = make_monthly_points(
        spark, A=with_outlier, B=seasonal[:36], C=seasonal[:36]
    )
    actual = forecast_rates(points, ["current_code"], month_end(35)).filter(
        "current_code = 'A'"
    )
    assert column(actual, "forecast") == pytest.approx(
        [value / 1000 for value in seasonal[36:]]
    )


def test_forecast_uses_full_series_history(spark):
    past = [600 + (month * 7) % 11 for month in range(30)]
    points = make_monthly_points(
        spark, A=[past[0] + 5, *past[1:]], B=past, C=past[::-1], D=[600] * 30
    )
    actual = forecast_rates(points, ["current_code"], month_end(29), months=1)
    perturbed, baseline, *_ = column(actual, "forecast", "current_code")
    assert perturbed - baseline > 1e-13


def test_reconciliation_equals_weighted_least_squares(spark):
    nodes = [
        ("root", None, 33.0, 2.0),
        ("leaf", "T1", 10.0, 1.0),
        ("leaf", "T2", 20.0, 4.0),
    ]
    base = make_df(
        spark,
        [(*node, None, None, "numerator", 1) for node in nodes],
        "level string, top_code string, base double, variance double,"
        " mid_code string, leaf_code string, figure string, ahead int",
    )
    summing = np.array([[1, 1], [1, 0], [0, 1]])
    precision = np.diag(1 / np.array([2 + (33 - 30) ** 2, 1, 4]))
    leaves = np.linalg.solve(
        summing.T @ precision @ summing, summing.T @ precision @ [33, 10, 20]
    )
    actual = column(reconcile(base, ["root", "leaf"]), "value", order="base")
    assert actual == pytest.approx([*leaves, leaves.sum()])
