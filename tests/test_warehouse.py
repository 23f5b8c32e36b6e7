"""Test catalog table support and feeds with floating-point values."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pytest

from ratechart.plans import dashboard, loading
from ratechart.sources.schemas import SchemaError
from ratechart.streaming import loads
from tests.building import column, make_df, make_report, version, write_tables
from tests.comparing import assert_matches_reference

TABLES = ("feed_legacy", "feed_current", "code_crosswalk", "org_hierarchy")
LEGACY, CURRENT, CROSSWALK, HIERARCHY = (f"returns.{name}" for name in TABLES)


@pytest.fixture(scope="module")
def warehouse(spark, awkward_dir) -> Iterator[str]:
    spark.sql("CREATE SCHEMA returns")
    for name in TABLES:
        spark.catalog.createTable(f"returns.{name}", f"{awkward_dir}/{name}.parquet")
    yield "catalog:returns"
    spark.sql("DROP SCHEMA returns CASCADE")


@pytest.mark.parametrize("job", [dashboard.restate_codes, loads.stream_measure_pairing])
def test_jobs_read_inputs_from_catalog_schema(spark, warehouse, awkward_dir, job):
    assert_matches_reference(job(spark, warehouse), job.__name__, awkward_dir)


def test_float_feeds_preserve_precision_and_ignore_non_finite_values(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, code_crosswalk=[("A", "A")], org_hierarchy=[version("A")]
    )
    for name, dtype, day, values in (
        (
            "feed_legacy",
            "double",
            "2020-01-31",
            [(1.23456789, 1e-7), (math.inf, math.nan)],
        ),
        (
            "feed_current",
            "float",
            "2023-01-31",
            [(0.1, math.nan), (math.nan, -math.inf)],
        ),
    ):
        rows = [
            row
            for pair in values
            for row in make_report("A", day, *pair, loaded_at=day)
        ]
        columns = (
            f"org_type string, org_code string, measure string, measure_value {dtype},"
        )
        feed_df = make_df(
            spark, rows, f"{columns} snapshot_date date, loaded_at timestamp_ntz"
        )
        feed_df.write.mode("overwrite").parquet(f"{data_dir}/{name}.parquet")

    unit_df = dashboard.rate_dashboard(spark, data_dir).filter("org_code = 'A'")
    assert column(unit_df, "denominator") == [1.23456789, float(np.float32(0.1))]
    assert column(unit_df, "numerator") == [1e-7, None]
    assert loading.feed_as_of(spark, data_dir).count() == 3
    assert column(loads.stream_measure_pairing(spark, data_dir), "status") == [
        "no_register"
    ]
