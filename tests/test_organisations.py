"""Tests for organisation versions, mergers and splits, using small hand-checkable examples."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F

from ratechart.operators import successions, versions
from ratechart.operators.feeds import unit_reports
from ratechart.plans import organisations
from ratechart.sources import schemas
from ratechart.sources.inputs import Inputs
from tests.building import make_df, make_report, version
from tests.comparing import assert_same_rows


def make_versions_df(spark, *periods):
    rows = [version("A", start=start, end=end) for start, end in periods]
    return make_df(spark, rows, schemas.HIERARCHY_VERSIONS)


def reports(spark, *rows):
    return unit_reports(make_df(spark, rows, schemas.TIMED_FEED))


def test_compaction_merges_adjacent_and_nested_periods_but_preserves_gaps(spark):
    hierarchy = make_versions_df(
        spark,
        ("2020-01-01", "2020-01-31"),
        ("2020-01-05", "2020-01-06"),
        ("2020-02-01", "2020-02-10"),
        ("2020-02-12", None),
        ("2021-01-01", "9999-12-31"),
    )
    assert sorted(
        row[-3:] for row in versions.compact_versions(hierarchy).collect()
    ) == [
        (date(2020, 1, 1), date(2020, 2, 10), 3),
        (date(2020, 2, 12), None, 2),
    ]


def test_compaction_is_idempotent(spark, awkward_dir):
    once = versions.compact_versions(Inputs(spark, awkward_dir).hierarchy_versions())
    assert_same_rows(
        versions.compact_versions(once).drop("merged_rows"), once.drop("merged_rows")
    )


def test_version_validation_compares_period_with_max_previous_end_date(spark):
    hierarchy = make_versions_df(
        spark,
        ("2020-01-01", "2020-01-02"),
        ("2020-01-01", "2020-01-31"),
        ("2020-01-10", "2020-01-11"),
        ("2020-02-04", None),
        ("2019-06-01", "2019-05-31"),
        (None, None),
    )
    errors = versions.find_version_errors(hierarchy).orderBy("effective_from").collect()
    assert [(row.fault, row.gap_days) for row in errors] == [
        ("no_start", None),
        ("reversed", None),
        ("overlap", None),
        ("overlap", None),
        ("gap", 3),
    ]


def test_point_in_time_join_selects_one_effective_version(spark):
    hierarchy = [
        version("a", "M1", start="2019-01-01"),
        version("A", "M3", start="2020-01-31", end="2020-01-31"),
        version("A", "M2", start="2020-01-31", end="2020-01-31"),
        version("A", None, start="2020-01-31", end="2020-01-31"),
    ]
    days = ["2018-12-31", "2020-01-31", "2020-02-29"]
    rates = versions.point_in_time_rates(
        reports(spark, *(row for day in days for row in make_report("A", day, 10, 5))),
        make_df(spark, hierarchy, schemas.HIERARCHY_VERSIONS),
    )
    actual = rates.orderBy("snapshot_date").select("mid_code", "report_count").collect()
    assert actual == [(None, 1), ("M2", 1), ("M1", 1)]


def test_closed_codes_are_terminal_and_cycles_without_exit_resolve_to_null(spark):
    links = [
        ("a ", "B"),
        ("B", "C"),
        ("A", "C"),
        ("C", None),
        ("D", "D"),
        ("X", "Y"),
        ("Y", "X"),
    ]
    successions_df = make_df(
        spark, [(*link, None, None) for link in links], schemas.SUCCESSIONS
    )
    assert successions.final_successors(successions_df).orderBy(
        "source_code"
    ).collect() == [
        ("A", "C", 1),
        ("B", "C", 1),
        ("C", "C", 0),
        ("D", "D", 0),
        ("X", None, None),
        ("Y", None, None),
    ]


def test_apportioning_applies_only_later_successions_and_can_return_to_source_code(
    spark,
):
    succession_rows = [
        ("A", "OLD", "2020-01-31", 1),
        ("A", "B", "2020-04-01", "0.1"),
        ("A", "C", "2020-04-01", "0.3"),
        ("B", "A", "2021-04-01", None),
        ("C", "OLD", "2020-04-01", 1),
    ]
    restated = successions.apportion_history(
        reports(spark, *make_report("A", "2020-01-31", 100, 60)),
        make_df(spark, succession_rows, schemas.SUCCESSIONS),
    )
    actual = dict(restated.select("final_code", "denominator").collect())
    assert actual == pytest.approx({"A": 25, "C": 75})


def test_apportioning_preserves_totals_per_date(spark, awkward_dir):
    def sum_by_date(df):
        return df.groupBy("snapshot_date").agg(
            F.sum("numerator").cast("double").alias("total")
        )

    complete_reports = unit_reports(Inputs(spark, awkward_dir).feeds()).dropna()
    restated = organisations.apportion_split_history(spark, awkward_dir)
    assert_same_rows(sum_by_date(restated), sum_by_date(complete_reports))
