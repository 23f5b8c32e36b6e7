"""Test that streams match batch results regardless of arrival order, batching or restarts."""

from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from ratechart.streaming import charts, corrections, loads
from tests.awkward import generate_edge_case_tables
from tests.building import add_file, column, make_report, write_tables
from tests.comparing import assert_matches_reference
from tests.stopping import stop_at_write

STREAMED_TABLES = ("feed_legacy", "feed_current", "feed_corrections")


@pytest.mark.parametrize(
    ("job", "last_write"),
    [
        (charts.stream_dashboard, 3),
        (charts.stream_limit_alerts, 2),
        (corrections.stream_correction_state, 3),
        (corrections.stream_correction_sessions, 3),
        (loads.stream_load_monitor, 2),
        (loads.stream_measure_pairing, 2),
    ],
)
def test_stream_resumes_without_data_loss_or_duplicates(
    spark, tmp_path, job, last_write
):
    tables = generate_edge_case_tables(seed=3)
    output = str(tmp_path / "output")
    # Alerts use fixed control limits from the legacy feed, so it must be complete from the start.
    streamed = (
        STREAMED_TABLES[1:] if job is charts.stream_limit_alerts else STREAMED_TABLES
    )
    data_dir = write_tables(
        tmp_path, **tables | {name: tables[name][::3] for name in streamed}
    )
    assert_matches_reference(job(spark, data_dir, output), job.__name__, data_dir)

    for name in streamed:
        remaining_rows = tables[name][1::3] + tables[name][2::3]
        add_file(data_dir, name, remaining_rows[:-4])
        add_file(data_dir, name, remaining_rows[-4:])
    for write_number in range(1, last_write + 1):
        with pytest.raises(StreamingQueryException, match="Stopped"), stop_at_write(
            write_number
        ):
            job(spark, data_dir, output, files_per_batch=1)
    for _ in range(2):
        result_df = job(spark, data_dir, output, files_per_batch=1)
        assert_matches_reference(result_df, job.__name__, data_dir)


def test_later_row_retracts_the_only_alert(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        feed_legacy=make_report("A", "2021-01-31", 1000, 500),
        feed_current=make_report("A", "2023-01-31", 1000, 50),
        code_crosswalk=[("A", "A")],
    )
    output = str(tmp_path / "output")
    assert column(charts.stream_limit_alerts(spark, data_dir, output), "direction") == [
        "low"
    ]
    add_file(data_dir, "feed_current", make_report("A", "2023-01-31", 1000, 500))
    assert charts.stream_limit_alerts(spark, data_dir, output).collect() == []
    assert spark.read.parquet(f"{output}/limit_alerts").collect() == []


def test_late_message_merges_sessions_across_quarter_boundary(spark, tmp_path):
    def make_message(correction_id: int, issued_at: str) -> tuple:
        return (correction_id, issued_at, "UPSERT", "CCG", "A", "M", 1, "2020-01-31")

    initial = [make_message(1, "2020-03-31 23:20"), make_message(2, "2020-04-01 00:20")]
    data_dir = write_tables(tmp_path, feed_corrections=initial)
    output = str(tmp_path / "output")
    assert corrections.stream_correction_sessions(spark, data_dir, output).count() == 2

    add_file(
        data_dir, "feed_corrections", [make_message(3, "2020-03-31 23:50"), initial[0]]
    )
    corrections.stream_correction_sessions(spark, data_dir, output)
    sessions_df = spark.read.parquet(f"{output}/correction_sessions")
    assert column(sessions_df, "message_count", "started_at") == [3]


def test_batch_reads_file_with_old_mtime_and_rewrites_only_affected_quarters(
    spark, tmp_path
):
    first, second = (
        make_report("A", day, 10, 5, loaded_at=day)
        for day in ("2023-01-31", "2023-07-31")
    )
    data_dir = write_tables(tmp_path, feed_current=first)
    output = tmp_path / "output"
    loads.stream_measure_pairing(spark, data_dir, str(output))
    files_before = set(output.glob("measure_pairs/*/part-*"))

    add_file(data_dir, "feed_current", second)
    os.utime(Path(data_dir, "feed_current.parquet", "part-1.parquet"), (10**9, 10**9))
    assert loads.stream_measure_pairing(spark, data_dir, str(output)).count() == 2
    assert files_before < set(output.glob("measure_pairs/*/part-*"))


def test_stream_starts_with_empty_source_directory(spark, tmp_path):
    Path(tmp_path, "feed_current.parquet").mkdir()
    args = (spark, str(tmp_path), str(tmp_path / "output"))
    assert loads.stream_load_monitor(*args).collect() == []
    add_file(
        tmp_path,
        "feed_current",
        make_report("A", "2023-01-31", 10, 5, loaded_at="2023-04-02"),
    )
    assert (
        column(loads.stream_load_monitor(*args), "late_rows", "window_start") == [2] * 7
    )
