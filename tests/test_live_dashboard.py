"""Tests that incremental dashboard updates match a full rebuild and scale with batch size."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException
from ratechart.operators.live_dashboard import LiveDashboard
from ratechart.plans.series import read_lookup
from ratechart.sources import schemas
from ratechart.sources.inputs import Inputs
from ratechart.spec import DEFAULT_SPEC, REGISTER, ChartSpec
from tests.building import (
    column,
    make_df,
    month_end,
    make_report,
    version,
    write_tables,
)


def publish_dashboard(
    spark, data_dir: str, output_dir: Path, spec: ChartSpec = DEFAULT_SPEC
) -> LiveDashboard:
    dashboard = LiveDashboard(spark, str(output_dir / "dashboard"), spec)
    dashboard.publish(
        Inputs(spark, data_dir).feeds(), read_lookup(spark, data_dir, spec)
    )
    return dashboard


def upsert(spark, sequence_number: int, code: str, value: int):
    message = (
        sequence_number,
        "2024-01-01",
        "UPSERT",
        "CCG",
        code,
        REGISTER,
        value,
        month_end(0),
    )
    return make_df(spark, [message], schemas.CORRECTIONS)


def test_small_batch_updates_incrementally_without_reading_feeds(spark, tmp_path):
    units = [f"U{i}" for i in range(200)]
    reports = [
        make_report(unit, month_end(month), 9, 5)
        for unit in units
        for month in range(12)
    ]
    data_dir = write_tables(
        tmp_path / "data",
        feed_legacy=[row for rows in reports for row in rows],
        code_crosswalk=zip(units, units),
        org_hierarchy=map(version, units),
    )
    output_dir = tmp_path / "output"
    dashboard = publish_dashboard(spark, data_dir, output_dir)
    Path(data_dir, "feed_legacy.parquet", "part-0.parquet").unlink()

    existing_files = set(output_dir.rglob("part-*"))
    dashboard.correct(upsert(spark, 1, "U7", 2))
    rows_written = {"dashboard": 0, "dashboard_cells": 0, "dashboard_sums": 0}
    for file in set(output_dir.rglob("part-*")) - existing_files:
        rows_written[file.relative_to(output_dir).parts[0]] += pq.read_metadata(
            file
        ).num_rows
    assert (rows_written["dashboard_cells"], rows_written["dashboard_sums"]) == (1, 3)
    assert rows_written["dashboard"] < dashboard.read().count() / 2
    assert (
        column(dashboard.read().filter("org_code = 'U7'"), "numerator")
        == [2] + [5] * 11
    )


def test_strict_mode_failure_preserves_table_and_later_batch_recovers(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data",
        feed_legacy=make_report("A", month_end(0), 10, 5),
        code_crosswalk=[("A", "A")],
        org_hierarchy=[version("A")],
    )
    dashboard = publish_dashboard(
        spark, data_dir, tmp_path, ChartSpec(on_invalid="error")
    )
    with pytest.raises(SparkRuntimeException, match="variance is negative"):
        dashboard.correct(upsert(spark, 1, "A", 12))
    assert column(dashboard.read(), "rate") == [0.5] * 3
    dashboard.correct(upsert(spark, 2, "A", 6))
    assert column(dashboard.read(), "rate") == [0.6] * 3


def test_correction_before_publish_raises(spark, tmp_path):
    with pytest.raises(RuntimeError, match="has to be published"):
        LiveDashboard(spark, str(tmp_path / "dashboard")).correct(
            upsert(spark, 1, "A", 1)
        )
