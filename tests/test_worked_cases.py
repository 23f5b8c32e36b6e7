"""Test jobs end to end against hand-calculated results, independently of the reference SQL."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from ratechart.plans import (
    charts,
    dashboard,
    loading,
    orders,
    organisations,
    quality,
    trace,
)
from ratechart.spec import LIST_SIZE, REFERRALS, REGISTER, REVIEWS
from tests.building import month_end, make_report, version, write_tables
from tests.comparing import assert_same_rows

JAN, FEB, MAR = (month_end(month, 2023) for month in range(3))


@pytest.fixture
def run(spark, tmp_path):
    """Run a job on units A, B and C of one board and return sorted rows of the given columns."""

    def run_job(
        job, columns: str, feed=(), where: str = "true", **tables
    ) -> list[tuple]:
        defaults = {
            "code_crosswalk": zip("ABC", "ABC"),
            "org_hierarchy": map(version, "ABC"),
        }
        rows = job(spark, write_tables(tmp_path, feed_legacy=feed, **defaults | tables))
        rows = (
            rows.filter(where)
            .select(*columns.split())
            .orderBy(*columns.split())
            .collect()
        )
        return [
            tuple(round(x, 9) if isinstance(x, float) else x for x in row)
            for row in rows
        ]

    return run_job


def make_monthly_reports(
    code: str, *numerators: int | None, size: int = 100, start_month: int = 0
) -> list[tuple]:
    """Build monthly reports from `start_month` (0 is January 2023), skipping None numerators."""
    points = [
        (month_end(start_month + i, 2023), x)
        for i, x in enumerate(numerators)
        if x is not None
    ]
    return [row for day, x in points for row in make_report(code, day, size, x)]


def register(
    value: int, loaded_at: str | None, day: date = JAN, org_type: str = "CCG"
) -> tuple:
    return (org_type, "A", REGISTER, value, day, loaded_at)


def test_order_fulfilment(run):
    actual = run(
        orders.order_fulfilment_chart,
        "level denominator numerator pbar pbar2 ucl",
        where="level IN ('leaf', 'total')",
        orders=[(1, "F", "1997-01-05"), (1, "F", None), (1, "O", "1998-03-01")]
        + [(9, status, "1997-01-20") for status in "FOf"],
        customer=[(1, 1, "TOYS")],
        nation=[(1, "N", 1)],
        region=[(1, "R")],
    )
    assert actual == [
        ("leaf", 1, 1, 1, 0.666666667, 1),
        ("total", 4, 2, 0.5, 0.5, 1.25),
    ]


# With a pooled rate of 0.5 the standard error is 0.05, giving z-scores of -4, 0 and 4.
SPREAD = (
    make_monthly_reports("A", 30)
    + make_monthly_reports("B", 50)
    + make_monthly_reports("C", 70)
)


def test_per_series_phase_breaks(run):
    breaks = [("a ", FEB), ("A", FEB), ("A", "2023-03-01"), ("B", MAR)]
    feed = make_monthly_reports("A", 20, 99, 40, 60)
    columns = "snapshot_date phase_no pbar ucl"
    actual = run(
        charts.multi_break_chart, columns, feed, "org_code = 'A'", chart_breaks=breaks
    )
    assert [row[1:] for row in actual] == [
        (2, 0.2, 0.32),
        (4, 0.5, 0.65),
        (4, 0.5, 0.65),
    ]


def test_multiple_indicators(run):
    extra_measures = {REVIEWS: 8, LIST_SIZE: 400, REFERRALS: 80}
    feed = make_monthly_reports("A", 16, size=25) + [
        ("CCG", "A", *item, JAN, None) for item in extra_measures.items()
    ]
    assert run(charts.multi_indicator_chart, "indicator rate ucl", feed) == [
        ("recorded", 0.64, 0.928),
        ("referred", 0.2, 0.24),
        ("reviewed", 0.5, 0.875),
    ]


def test_rolling_limits(run):
    feed = make_monthly_reports("A", 40, 60, 50, 50, 50, 50, 90, *[None] * 7, 10)
    actual = run(
        charts.rolling_limits_chart, "snapshot_date baseline_points pbar ucl", feed
    )
    assert [row[1:] for row in actual[-3:]] == [
        (5, None, None),
        (6, 0.5, 0.65),
        (5, None, None),
    ]


def test_overdispersion(run):
    actual = run(
        charts.overdispersed_p_chart,
        "z sigma_z ucl",
        make_monthly_reports("A", 40, None, 60, 50),
    )
    assert actual[0] == pytest.approx((-2, 3 / 1.128, 0.5 + 0.15 * 3 / 1.128))


def test_latest_status(run):
    feed = (
        make_monthly_reports("A", 20, 60, 40)
        + make_monthly_reports("B", 90, 90)
        + make_monthly_reports("C", 60, 55, 85)
    )
    columns = "org_code variation assurance last_signal_date out_of_date"
    assert run(charts.latest_series_status, columns, feed, "level = 'Sub ICB'") == [
        ("A", "common", "fail", FEB, False),
        ("B", "common", "pass", None, True),
        ("C", "high", "uncertain", MAR, False),
    ]


RESENT = [register(90, None), register(7, "2023-02-01"), register(7, "2023-02-01")]
RESENT += [
    register(5, "2023-04-01"),
    register(6, "2023-04-01"),
    register(3, "2023-04-02"),
]


def test_feed_as_of_returns_point_in_time_values(run):
    assert run(loading.feed_as_of, "measure_value", RESENT) == [(6,)]


def test_conflicting_values(run):
    columns = (
        "row_count value_count smallest_value largest_value latest_value overstated"
    )
    actual = run(
        quality.conflicting_feed_values,
        columns,
        RESENT + make_monthly_reports("B", 1) * 2,
    )
    assert actual == [(6, 5, 3, 90, 3, True)]


def test_detects_keying_errors_across_handover_and_in_latest_snapshot(run):
    submissions = [
        (479, "CCG"),
        (4890, "CCG"),
        (489, "SUB_ICB_LOC"),
        (4900, "SUB_ICB_LOC"),
    ]
    feed = [
        register(x, None, month_end(7 + i, 2022), org_type)
        for i, (x, org_type) in enumerate(submissions)
    ]
    feed += [register(4890, None, month_end(8, 2022), "SUB_ICB_LOC")]
    actual = run(
        quality.suspected_keying_errors, "largest_value previous_value next_value", feed
    )
    assert actual == [(4890, 479, 489), (4890, 479, 489), (4900, 489, None)]


def test_handover_overlap(run):
    current_feed = make_report("a ", JAN, 100, 50, "SUB_ICB_LOC") + make_report(
        "B", JAN, 100, 51
    )
    columns = "unit_code agrees counted_twice"
    feed = (
        make_monthly_reports("A", 50)
        + make_monthly_reports("B", 50)
        + make_monthly_reports("C", 50)
    )
    actual = run(
        quality.feed_handover_overlap, columns, feed, feed_current=current_feed
    )
    assert actual == [("A", True, True), ("B", False, False)]


def test_mapping_audit(run):
    feed = [row for code in "ABCD" for row in make_monthly_reports(code, 1, 1)]
    crosswalk = [("a", "A "), ("B", "A"), ("B", "B"), ("B", "B"), ("C", "gone")]
    columns = "org_code status misstated"
    assert run(quality.code_mapping_audit, columns, feed, code_crosswalk=crosswalk) == [
        ("A", "mapped", 0),
        ("B", "multiplied", 400),
        ("C", "no_current_unit", -200),
        ("D", "no_crosswalk", -200),
    ]


def test_reported_totals(run):
    feed = SPREAD + make_report("M1", JAN, 310, 149, "STP")
    feed += [
        row
        for code in "XY"
        for row in make_report(code, JAN, 150, 70, "COUNTRY_RESPONSIBILITY")
    ]
    actual = run(
        quality.reconcile_reported_totals,
        "org_code denominator_gap numerator_gap",
        feed,
    )
    assert actual == [("ALL", 0, 10), ("M1", -10, 1), ("T1", None, None)]


def test_reporting_gaps(run):
    feed = make_monthly_reports("A", 1, None, None, 1, None) + [register(1, None, FEB)]
    actual = run(quality.reporting_gaps, "first_month last_month month_count", feed)
    assert actual == [(date(2023, 2, 1), date(2023, 3, 1), 2)]


def test_stale_value_runs(run):
    feed = make_monthly_reports("A", 4, 5, 5, None, 5, 5, 6, 6, 6)
    actual = run(quality.stale_value_runs, "first_date snapshot_count numerator", feed)
    assert actual == [(FEB, 4, 5)]


def test_reporting_coverage(run):
    feed = make_report("A", JAN, 9, 1, loaded_at="2023-03-02 23:00") + [
        register(2, "2023-09-01")
    ]
    feed += make_report("B", JAN, 9, 1, loaded_at=datetime(2023, 3, 3)) + make_report(
        "C", JAN, 9, None
    )
    columns = "expected_units reported_units timely_units median_lag_days"
    assert run(quality.reporting_coverage, columns, feed) == [(3, 2, 1, 30.5)]


def test_revision_triangle(run):
    feed = make_report("A", JAN, 100, 40, loaded_at="2023-02-16") + [
        register(50, "2023-04-02")
    ]
    actual = run(quality.rate_revision_triangle, "horizon_days rate completeness", feed)
    assert actual == [
        (30, 0.4, 0.8),
        (60, 0.4, 0.8),
        (90, 0.5, 1),
        (180, 0.5, 1),
        (365, 0.5, 1),
    ]


def test_crosswalk_disagreements_follow_successions_by_date_and_flag_ambiguity(run):
    links = [("X", "Y", "2019-04-01"), ("Y", "Z", None), ("A", "B", "2019-04-01")]
    links += [
        ("B", "A", "2020-04-01"),
        ("P", "Q", "2021-04-01"),
        ("Q", "R", "2021-04-01"),
    ]
    actual = run(
        organisations.crosswalk_disagreements,
        "source_code current_code listed_in status",
        org_successions=[(*link, 1) for link in [*links, ("F", "G", "2024-10-01")]],
        code_crosswalk=[
            ("X", "Z"),
            ("A", "B"),
            ("B", "A"),
            ("P", "R"),
            ("F", "F"),
            ("N", "N"),
        ],
    )
    assert actual == [
        ("A", "A", "register", "disagrees"),
        ("A", "B", "crosswalk", "disagrees"),
        ("P", "Q", "register", "unresolved"),
        ("P", "R", "crosswalk", "unresolved"),
        ("X", "Y", "register", "undated"),
        ("X", "Z", "crosswalk", "undated"),
    ]


def test_positional_union_of_all_levels_matches_multilevel_rates(spark, awkward_dir):
    combined_df, *other_dfs = (
        job(spark, awkward_dir)
        for job in (
            trace.unit_rates,
            trace.board_rates,
            trace.region_rates,
            trace.national_rates,
        )
    )
    for level_df in other_dfs:
        combined_df = combined_df.union(level_df)
    assert_same_rows(combined_df, dashboard.multilevel_rates(spark, awkward_dir))
