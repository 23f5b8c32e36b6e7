"""Test that jobs that write tables are idempotent, including after an interrupted run."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException, StreamingQueryException
from pyspark.sql import functions as F

from ratechart.plans import dashboard, loading, organisations, staging
from ratechart.sources.folders import glob_paths, shared_folder
from ratechart.sources.inputs import Inputs
from ratechart.sources.schemas import SchemaError
from ratechart.spec import REGISTER, ChartSpec
from ratechart.streaming.charts import stream_dashboard
from tests.awkward import generate_edge_case_tables
from tests.building import add_file, column, make_report, version, write_tables
from tests.comparing import assert_matches_reference, assert_same_rows, run_sql
from tests.stopping import Stopped, stop_at_write


def write_single_unit_tables(folder: Path, denominator: int, numerator: int) -> str:
    return write_tables(
        folder,
        feed_legacy=make_report("A", "2020-01-31", denominator, numerator),
        code_crosswalk=[("A", "A")],
        org_hierarchy=[version("A")],
    )


@pytest.mark.parametrize("job", [dashboard.rate_dashboard, staging.staged_dashboard])
def test_publish_overwrites_table_and_cleans_up_temp_files(
    spark, tiny_dir, tmp_path, job
):
    output = tmp_path / "output"
    paths_before = glob_paths(spark, f"{shared_folder(spark)}/*")
    job(spark, write_single_unit_tables(tmp_path / "earlier", 10, 5), str(output))
    job(spark, tiny_dir, str(output))
    result_df = spark.read.parquet(str(output / "dashboard"))
    assert_matches_reference(result_df, "rate_dashboard", tiny_dir)
    assert [path.name for path in output.iterdir()] == ["dashboard"]
    assert glob_paths(spark, f"{shared_folder(spark)}/*") == paths_before


def test_missing_column_fails_without_modifying_published_table(spark, tmp_path):
    data_dir = write_single_unit_tables(tmp_path / "data", 10, 5)
    published_df = dashboard.rate_dashboard(spark, data_dir, str(tmp_path))
    spark.range(1).write.mode("overwrite").parquet(f"{data_dir}/code_crosswalk.parquet")
    with pytest.raises(
        SchemaError, match="code_crosswalk: column source_code is missing"
    ):
        dashboard.rate_dashboard(spark, data_dir, str(tmp_path))
    assert published_df.count() == 3


@pytest.mark.parametrize(
    "job",
    [
        dashboard.rate_dashboard,
        dashboard.multilevel_rates,
        dashboard.p_chart,
        staging.staged_dashboard,
        stream_dashboard,
    ],
)
def test_division_by_zero_fails_without_modifying_published_table(spark, tmp_path, job):
    data_dir = write_single_unit_tables(tmp_path / "data", 10, 5)
    output = tmp_path / "output"
    published_df = job(spark, data_dir, str(output))
    table_before = published_df.toArrow()
    extracts_before = set(output.rglob("*.csv"))
    add_file(data_dir, "feed_current", make_report("A", "2020-02-29", 0, 1))
    with pytest.raises(
        (SparkRuntimeException, StreamingQueryException), match="is zero"
    ):
        job(spark, data_dir, str(output), ChartSpec(on_invalid="error"))
    assert_same_rows(published_df.select("*"), table_before)
    assert table_before.num_rows and set(output.rglob("*.csv")) == extracts_before


def test_jobs_run_with_success_markers_disabled(spark, configure, awkward_dir):
    configure({"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"})
    for job in (loading.ingest_feed_files, loading.merge_feed_corrections):
        assert_matches_reference(job(spark, awkward_dir), job.__name__, awkward_dir)


def test_retry_after_failure_before_append_creates_no_duplicates(
    spark, tiny_dir, tmp_path
):
    with pytest.raises(Stopped), stop_at_write(2):
        dashboard.consolidate_feeds(spark, tiny_dir, str(tmp_path))
    result_df = dashboard.consolidate_feeds(spark, tiny_dir, str(tmp_path))
    assert_matches_reference(result_df, "consolidate_feeds", tiny_dir)


@pytest.mark.parametrize("write", [1, 2, 3])
def test_files_are_ingested_exactly_once_after_any_write_failure(
    spark, tmp_path, write
):
    lines = generate_edge_case_tables(seed=2)["feed_file_lines"]
    output = str(tmp_path / "output")
    data_dir = write_tables(
        tmp_path, feed_file_lines=[line for line in lines if line[0] < 10]
    )
    loading.ingest_feed_files(spark, data_dir, output)

    add_file(data_dir, "feed_file_lines", [line for line in lines if line[0] >= 10])
    with pytest.raises(Stopped), stop_at_write(write):
        loading.ingest_feed_files(spark, data_dir, output)
    for _ in range(2):
        result_df = loading.ingest_feed_files(spark, data_dir, output)
        assert_matches_reference(result_df, "ingest_feed_files", data_dir)

    texts = {line[:2]: line[3] for line in lines}
    rejected = spark.read.parquet(f"{output}/returns_quarantine").collect()
    assert rejected and all(
        row.line_text == texts[row.file_id, row.line_no] for row in rejected
    )


def test_all_rejected_rows_are_quarantined(spark, awkward_dir, tmp_path):
    inputs = Inputs(spark, awkward_dir)

    def count_rows(table_name: str) -> int:
        return spark.read.parquet(str(tmp_path / table_name)).count()

    loading.validate_feeds(spark, awkward_dir, str(tmp_path))
    assert (
        count_rows("valid_feed") + count_rows("valid_feed_quarantine")
        == inputs.feeds().count()
    )

    compacted_df = organisations.compact_hierarchy_versions(
        spark, awkward_dir, str(tmp_path)
    )
    merged_count = compacted_df.agg(F.sum("merged_rows")).first()[0]
    assert (
        merged_count + count_rows("compact_hierarchy_quarantine")
        == inputs.hierarchy().count()
    )

    loading.merge_feed_corrections(spark, awkward_dir, str(tmp_path))
    invalid_corrections = run_sql(
        """
        SELECT DISTINCT correction_id FROM feed_corrections
        WHERE coalesce(change_type, '') NOT IN ('UPSERT', 'DELETE')
           OR (org_type || org_code || measure || snapshot_date) IS NULL
        """,
        awkward_dir,
    )
    assert count_rows("feed_values_quarantine") == invalid_corrections.num_rows


def test_merge_is_order_independent_idempotent_and_recoverable(
    spark, awkward_dir, tmp_path
):
    inputs = Inputs(spark, awkward_dir)
    batches = [
        inputs.corrections().filter(f"correction_id % 2 = {parity}")
        for parity in (0, 1)
    ]
    loading.FeedValues(spark, str(tmp_path)).start(inputs.feeds())

    feed_values = loading.FeedValues(spark, str(tmp_path))
    feed_values.merge(batches[1])
    with pytest.raises(Stopped), stop_at_write(3):
        feed_values.merge(batches[0])
    for batch in (batches[0].limit(1), batches[1]):
        assert_matches_reference(
            feed_values.merge(batch), "merge_feed_corrections", awkward_dir
        )

    feed_values.start(inputs.feeds())
    restarted_df = feed_values.merge(batches[0].limit(0))
    assert_matches_reference(restarted_df, "merge_feed_corrections", awkward_dir)


@pytest.mark.parametrize(
    ("job", "figure", "expected"),
    [
        (loading.merge_feed_corrections, "measure_value", [1, 3, 2]),
    ],
)
def test_incremental_merge_retains_corrections_from_previous_runs(
    spark, tmp_path, job, figure, expected
):
    dates = {1: "2020-01-31", 2: "2021-01-31", 3: "2020-02-29"}
    for correction_ids in ([1, 2], [3]):
        data_dir = write_tables(
            tmp_path / f"from_{correction_ids[0]}",
            feed_legacy=[
                ("CCG", "A", REGISTER, 5, day, None) for day in dates.values()
            ],
            feed_corrections=[
                (i, "2022-01-01", "UPSERT", "CCG", "A", REGISTER, i, dates[i])
                for i in correction_ids
            ],
            code_crosswalk=[("A", "A")],
            org_hierarchy=[version("A")],
        )
        result_df = job(spark, data_dir, str(tmp_path / "output"))
    assert column(result_df.filter("org_code = 'A'"), figure) == expected


def test_merge_into_uninitialized_table_raises(spark, tiny_dir, tmp_path):
    with pytest.raises(RuntimeError, match="has to be started"):
        loading.FeedValues(spark, str(tmp_path)).merge(
            Inputs(spark, tiny_dir).corrections()
        )
