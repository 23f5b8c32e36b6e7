"""Tests that compare approximate jobs with exact brute-force results."""

from __future__ import annotations

from decimal import Decimal

import numpy as np
import pytest

from ratechart.definitions import load_sql
from ratechart.operators.baselines import bootstrap_centre_lines
from ratechart.operators.feed_checks import PROFILE_QUANTILES
from ratechart.plans import charts, quality
from tests.building import make_monthly_points, make_report, write_tables
from tests.comparing import assert_same_rows, run_reference_query, run_sql


def test_feed_profile_is_within_error_bounds(spark, data_dir):
    exact = run_sql(
        f"""
        SELECT feed, org_type, measure, year(snapshot_date), count(*), count(DISTINCT org_code),
               list(measure_value) FILTER (measure_value IS NOT NULL)
        FROM ({load_sql("feed_rows")}) GROUP BY ALL
        """,
        data_dir,
    )
    profile = {
        row[:4]: row for row in quality.approx_feed_profile(spark, data_dir).collect()
    }
    assert len(profile) == exact.num_rows
    for *key, row_count, reporter_count, values in map(dict.values, exact.to_pylist()):
        actual, values = profile[tuple(key)], values or []
        assert (actual.row_count, actual.null_values) == (
            row_count,
            row_count - len(values),
        )
        assert abs(actual.reporter_count - reporter_count) <= max(
            2, 0.05 * reporter_count
        )
        for name, quantile in PROFILE_QUANTILES.items():
            assert actual[name] in (values or [None])
            assert sum(value < actual[name] for value in values) <= (
                quantile + 0.01
            ) * len(values)
            assert sum(value <= actual[name] for value in values) >= (
                quantile - 0.01
            ) * len(values)


def test_feed_profile_preserves_decimal_precision_and_counts_empty_code(
    spark, tmp_path
):
    largest = Decimal("99999999999999.9999")
    data_dir = write_tables(
        tmp_path, feed_legacy=make_report("", "2020-01-31", largest, -largest)
    )
    profile = quality.approx_feed_profile(spark, data_dir).collect()
    assert {(row.p50, row.reporter_count) for row in profile} == {
        (largest, 1),
        (-largest, 1),
    }


def test_bootstrap_intervals_match_larger_simulation(spark, data_dir):
    points = run_reference_query("unit_points", data_dir).query("phase == 'post'")
    units = {
        code: rows for code, rows in points.groupby("current_code") if len(rows) >= 12
    }
    intervals = charts.bootstrap_centre_lines(spark, data_dir).collect()
    assert sorted(row.current_code for row in intervals) == sorted(units)

    rng, mismatches = np.random.default_rng(0), 0
    for row in intervals:
        x, n = (units[row.current_code][name].to_numpy() for name in "xn")
        assert (row.point_count, row.pbar) == (len(x), pytest.approx(x.sum() / n.sum()))
        idx = rng.integers(len(x), size=(10_000, len(x)))
        bounds = np.quantile(
            x[idx].sum(axis=1) / n[idx].sum(axis=1), [0.01, 0.05, 0.95, 0.99]
        )
        mismatches += not (
            bounds[0] - 1e-9 <= row.pbar_low <= bounds[1] + 1e-9
            and bounds[2] - 1e-9 <= row.pbar_high <= bounds[3] + 1e-9
        )
    assert mismatches <= 0.01 * len(intervals)


def test_bootstrap_interval_is_independent_of_other_series(spark):
    values = [600 + 7 * (month % 5) + month for month in range(20)]
    single_series = make_monthly_points(spark, A=values)
    all_series = make_monthly_points(
        spark, B=values[::-1], A=values, C=values[:11]
    ).repartition(5)
    assert_same_rows(
        bootstrap_centre_lines(all_series, ["current_code"]).filter(
            "current_code != 'B'"
        ),
        bootstrap_centre_lines(single_series, ["current_code"]),
    )
