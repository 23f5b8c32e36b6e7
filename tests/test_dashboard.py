"""Dashboard tests covering a small hand-calculated example and edge cases."""

from __future__ import annotations

from collections import Counter
from datetime import date
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException

from ratechart.operators.dashboard import DASHBOARD_COLUMNS, build_dashboard
from ratechart.operators.feeds import charted_reports, union_by_name, union_distinct
from ratechart.operators.rates import multilevel_rates
from ratechart.operators.restatement import unit_lookup
from ratechart.sources import schemas
from ratechart.spec import DEFAULT_SPEC, ChartSpec
from tests.building import column, make_df, month_end, make_report, version

TOTAL = DEFAULT_SPEC.total_type
JANUARY = "2020-01-31"
FEBRUARY = "2020-02-29"
OCTOBER = "2022-10-31"

HIERARCHY = [
    version("L1"),
    version("L1"),
    version("L1", "M2", end="2020-03-31", name="Former name"),
    version("L2"),
    version("L3", "M2"),
    version("H1", kind="COMMISSIONING HUB"),
]
CROSSWALK = [
    ("A", "L1"),
    ("b ", "L1"),
    ("L1", "L1"),
    ("L2", "L2"),
    ("L3", "L3"),
    ("H1", "H1"),
]
FEED = [
    *make_report("A", JANUARY, 60, 40),
    *make_report("B", JANUARY, 40, 20),
    *make_report("L2", JANUARY, 100, 50),
    *make_report("X", JANUARY, 50, 25),
    *make_report("H1", JANUARY, 10, 5),
    *make_report("L2", JANUARY, 999, 999, "STP"),
    *make_report("ALL", JANUARY, 260, 140, TOTAL),
    *make_report("A", FEBRUARY, 400, 300),
    *make_report("A", FEBRUARY, 390, 340),
    *make_report("A", "2020-03-01", 100, 40),
    *make_report("L1", OCTOBER, 100, 50, "SUB_ICB_LOC"),
    *make_report("L3", OCTOBER, 4, 2, "SUB_ICB_LOC"),
    *make_report("ALL", OCTOBER, 140, 60, TOTAL),
]

LINES = ("rate", "pbar", "ucl", "lcl", "pbar2", "ucl2", "lcl2")
EXPECTED_LINES = {
    ("L1", JANUARY): (0.6, 0.8, 0.92, 0.68, 0.7, 0.837477, 0.562523),
    ("L1", FEBRUARY): (0.85, 0.8, 0.86, 0.74, 0.7, 0.768739, 0.631261),
    ("L1", OCTOBER): (0.5, 0.5, 0.65, 0.35, 0.7, 0.837477, 0.562523),
    ("L2", JANUARY): (0.5, 0.5, 0.65, 0.35, 0.5, 0.65, 0.35),
    ("L3", OCTOBER): (0.5, 0.5, 1.25, -0.25, 0.5, 1.25, -0.25),
    ("M1", JANUARY): (0.55, 0.75, 0.841856, 0.658144, 0.675, 0.774357, 0.575643),
    ("M1", FEBRUARY): (0.85, 0.75, 0.814952, 0.685048, 0.675, 0.745256, 0.604744),
    ("M1", OCTOBER): (0.5, 0.5, 0.65, 0.35, 0.675, 0.815512, 0.534488),
    ("M2", OCTOBER): (0.5, 0.5, 1.25, -0.25, 0.5, 1.25, -0.25),
    ("T1", JANUARY): (0.55, 0.75, 0.841856, 0.658144, 0.674129, 0.773555, 0.574703),
    ("T1", FEBRUARY): (0.85, 0.75, 0.814952, 0.685048, 0.674129, 0.744434, 0.603824),
    ("T1", OCTOBER): (0.5, 0.5, 0.647087, 0.352913, 0.674129, 0.812009, 0.536250),
    ("ALL", JANUARY): (0.538462, 0.538462, 0.631212, 0.445711, 0.5, 0.593026, 0.406974),
    ("ALL", OCTOBER): (0.428571, 0.428571, 0.554044, 0.303099, 0.5, 0.626773, 0.373227),
}


def make_inputs(spark, feed=FEED, crosswalk=CROSSWALK, hierarchy=HIERARCHY):
    return (
        make_df(spark, feed, schemas.TIMED_FEED),
        make_df(spark, crosswalk, schemas.CROSSWALK),
        make_df(spark, hierarchy, schemas.HIERARCHY_VERSIONS),
    )


def compute_rates(spark, **tables):
    feed, crosswalk, hierarchy = make_inputs(spark, **tables)
    return multilevel_rates(charted_reports(feed), unit_lookup(crosswalk, hierarchy))


def dashboard(spark, spec=DEFAULT_SPEC, **tables):
    feed, crosswalk, hierarchy = make_inputs(spark, **tables)
    rows = build_dashboard([feed], crosswalk, hierarchy, spec).collect()
    points = {(row.org_code, str(row.snapshot_date)): row for row in rows}
    assert len(points) == len(rows)
    return points


def get_figures(row):
    return row.denominator, row.numerator


def test_dashboard_matches_hand_calculated_example(spark):
    chart = dashboard(spark)
    assert chart.keys() == EXPECTED_LINES.keys()
    for key, expected in EXPECTED_LINES.items():
        assert [chart[key][name] for name in LINES] == pytest.approx(expected, abs=1e-6)
    assert tuple(chart["L1", JANUARY].asDict()) == DASHBOARD_COLUMNS
    assert [chart[code, JANUARY][:5] for code in ("L1", "M1", "T1", "ALL")] == [
        ("Sub ICB", "Unit L1", "L1", "Board M1", None),
        ("ICB", "Board M1", "M1", "Board M1", "Region T1"),
        ("Region", "Region T1", "T1", None, "Region T1"),
        ("National", "ALL", "ALL", None, None),
    ]


def test_unmapped_codes_form_null_series_at_three_levels(spark):
    without_identity_link = [link for link in CROSSWALK if link != ("L2", "L2")]
    unmapped = (
        compute_rates(spark, crosswalk=without_identity_link)
        .filter("org_code IS NULL")
        .collect()
    )
    assert {row.level: get_figures(row) for row in unmapped} == dict.fromkeys(
        ["Sub ICB", "ICB", "Region"], (160, 80)
    )


def test_code_under_both_unit_types_is_counted_twice(spark):
    feed = make_report("L1", JANUARY, 10, 5) * 2 + make_report(
        "L1", JANUARY, 10, 5, "SUB_ICB_LOC"
    )
    assert get_figures(dashboard(spark, feed=feed)["L1", JANUARY]) == (20, 10)


def test_splits_and_duplicate_links_fan_out_full_values(spark):
    links = [("A", "L1"), ("A", "L2"), ("A", "L2")]
    chart = dashboard(spark, feed=make_report("A", JANUARY, 10, 5), crosswalk=links)
    assert [chart[code, JANUARY].denominator for code in ("L1", "L2", "M1")] == [
        10,
        20,
        30,
    ]


def test_report_with_only_unrelated_measures_yields_null_values(spark):
    chart = dashboard(spark, feed=[("CCG", "L1", "OTHER", 1, JANUARY, None)])
    assert get_figures(chart["L1", JANUARY]) == (None, None)


def test_missing_numerator_lowers_rate(spark):
    feed = make_report("A", JANUARY, 100, 50) + make_report("B", JANUARY, 100, None)
    assert dashboard(spark, feed=feed)["L1", JANUARY].rate == 0.25


def test_exact_matching_is_case_and_whitespace_sensitive(spark):
    assert get_figures(dashboard(spark, ChartSpec(match="exact"))["L1", JANUARY]) == (
        60,
        40,
    )


def test_new_point_affects_only_its_phase_and_overall_centre_line(spark):
    chart = dashboard(spark, feed=FEED + make_report("L1", "2022-11-30", 100, 70))
    assert (chart["L1", JANUARY].pbar, chart["L1", OCTOBER].pbar) == (0.8, 0.6)
    assert chart["L1", JANUARY].pbar2 == 560 / 800


def test_cutover_and_control_limit_width_are_configurable(spark):
    point = dashboard(spark, ChartSpec(cutover=date(2020, 2, 1), sigmas=2))[
        "L1", FEBRUARY
    ]
    assert point.pbar == 430 / 600
    assert point.ucl == pytest.approx(
        point.pbar + 2 * (point.pbar * (1 - point.pbar) / 400) ** 0.5
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    ("denominator", "numerator", "pbar"), [(0, 0, None), (10, 12, 1.2)]
)
def test_undefined_control_limits_are_null_or_raise(
    spark, configure, ansi, denominator, numerator, pbar
):
    configure({"spark.sql.ansi.enabled": ansi})
    feed = make_report("L1", JANUARY, denominator, numerator)
    point = dashboard(spark, feed=feed)["L1", JANUARY]
    assert (point.pbar, point.ucl, point.lcl) == (pbar, None, None)
    with pytest.raises(SparkRuntimeException, match="a chart"):
        dashboard(spark, ChartSpec(on_invalid="error"), feed=feed)


@pytest.mark.parametrize("value_type", ["int", "double"])
def test_rate_is_fractional_for_any_numeric_measure_type(spark, value_type):
    feed, crosswalk, hierarchy = make_inputs(
        spark, feed=make_report("L1", JANUARY, 3, 2)
    )
    feed = feed.withColumn("measure_value", feed.measure_value.cast(value_type))
    assert build_dashboard([feed], crosswalk, hierarchy).first().rate == 2 / 3


def test_union_widens_types_and_union_distinct_resolves_by_position(spark):
    low_scale = make_df(spark, [("1.5",), ("1.5",)], "value decimal(10,1)")
    high_scale = make_df(spark, [("1.2345",)], "value decimal(18,4)")
    values = [Decimal("1.2345"), Decimal("1.5"), Decimal("1.5")]
    assert column(union_by_name(low_scale, high_scale), "value", "value") == values
    assert (
        column(union_distinct(low_scale, high_scale.toDF("other")), "value", "value")
        == values[:2]
    )


@pytest.mark.parametrize(
    "setting", [{"match": "fuzzy"}, {"on_invalid": "skip"}, {"sigmas": 0}]
)
def test_rejects_invalid_settings(setting):
    with pytest.raises(ValueError, match=next(iter(setting))):
        ChartSpec(**setting)


REPORTS = st.lists(
    st.tuples(
        st.sampled_from(["A", "B", "L2", "L3", "X"]),
        st.integers(23, 28).map(month_end),
        st.integers(100, 10_000),
        st.integers(0, 100),
    ),
    min_size=1,
    max_size=12,
)


@settings(max_examples=5, deadline=None, derandomize=True, database=None)
@given(reports=REPORTS)
def test_dashboard_invariants(spark, reports):
    feed = [row for report in reports for row in make_report(*report)]
    chart = dashboard(spark, feed=feed)
    assert dashboard(spark, feed=feed[::-1] + feed) == chart

    totals = {level: Counter() for level in ("Sub ICB", "ICB", "Region")}
    for point in chart.values():
        totals[point.level][point.snapshot_date] += point.denominator
    assert totals["Sub ICB"] == totals["ICB"] == totals["Region"]

    scaled = dashboard(spark, feed=[(*row[:3], 4 * row[3], *row[4:]) for row in feed])
    for key, point in chart.items():
        assert point.lcl <= point.pbar <= point.ucl
        assert scaled[key].ucl - scaled[key].lcl == pytest.approx(
            (point.ucl - point.lcl) / 2
        )
