"""Test that partitioning and skew handling distribute work without changing results."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from ratechart.jobs import all_jobs
from ratechart.operators.restatement import crosswalk_links, restate
from ratechart.operators.sieve import bloom_prefilter
from ratechart.operators.spreading import has_hot_code, estimate_task_count
from ratechart.sources.folders import total_file_bytes
from ratechart.sources.inputs import Inputs
from ratechart.sources.partitioned import code_partition, repartition_by_code
from tests.building import make_df
from tests.comparing import assert_matches_reference


@pytest.mark.parametrize("most, busy", [(1, {"A", None}), (2, {"A"}), (3, set())])
def test_has_hot_code_flags_keys_above_threshold(spark, most, busy):
    df = make_df(spark, zip(["A", "A", "A", None, None, "B"]), "org_code string")
    flags = dict(df.select("org_code", has_hot_code(df, most)).collect())
    assert flags == {code: code in busy for code in ("A", "B", None)}


def test_estimate_task_count_handles_special_characters_in_paths(spark, tmp_path):
    path = str(tmp_path / "returns 100% café")
    spark.range(5).write.parquet(path)
    assert (
        estimate_task_count(spark.read.parquet(path)),
        estimate_task_count(spark.range(5)),
    ) == (1, 0)


def test_bloom_prefilter_keeps_all_matches_with_few_false_positives(spark):
    df = spark.range(5000).select(F.nullif("id", F.lit(0)).alias("key"))
    keys_df = df.filter("key IS NULL OR key % 100 = 0")
    expected = set(keys_df.collect())
    assert expected < set(bloom_prefilter(df, keys_df, words=1).collect())
    assert expected == set(bloom_prefilter(df, keys_df).collect())


def test_repartition_by_code_assigns_one_table_partition_per_task(spark):
    repartitioned_df = repartition_by_code(spark.range(500), 4, "id", tasks=10)
    assignments = (
        repartitioned_df.select(F.spark_partition_id(), code_partition(4, "id"))
        .distinct()
        .collect()
    )
    assert sorted(task for task, _ in assignments) == list(range(12))


@pytest.mark.parametrize("org_type, linked", [("CCG", 1000), ("STP", 0), (None, 0)])
def test_restate_avoids_partition_skew(spark, configure, org_type, linked):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    codes = [f"U{i}" for i in range(1000)]
    reports = make_df(
        spark, [(org_type, code) for code in codes], "org_type string, org_code string"
    )
    links = make_df(
        spark,
        [(code, "N") for code in codes],
        "source_code string, current_code string",
    )
    num_tasks = spark.sparkContext.defaultParallelism + 20
    restated_df = restate(reports, crosswalk_links(links), tasks=num_tasks)
    rows = restated_df.select(
        "current_code", F.spark_partition_id().alias("task")
    ).collect()
    assert Counter(row.current_code for row in rows) == Counter(
        {"N": linked, None: 1000 - linked}
    )
    assert max(Counter(row.task for row in rows).values()) < 100


@pytest.fixture
def some_busy(spark, awkward_dir, monkeypatch) -> None:
    """Lower the skew thresholds so about half the org codes and the larger series are hot keys."""
    feeds_df = spark.read.parquet(f"{awkward_dir}/feed_{{legacy,current}}.parquet")
    (median_count,) = (
        feeds_df.groupBy("org_code").count().agg(F.median("count")).first()
    )
    monkeypatch.setattr("ratechart.operators.spreading._BUSY_ROWS", median_count)
    monkeypatch.setattr("ratechart.operators.running_sums._MANY_SOURCES", 2)


def test_validation_matches_reference_with_hot_keys(spark, awkward_dir, some_busy):
    job = "validate_feeds"
    assert_matches_reference(all_jobs()[job](spark, awkward_dir), job, awkward_dir)


@pytest.fixture
def many_tasks(spark, awkward_dir, configure, monkeypatch) -> int:
    """Disable auto-broadcast joins, then force and return a minimum task count for the feeds."""
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    num_tasks = spark.sparkContext.defaultParallelism + 8
    feed_bytes = total_file_bytes(
        spark, Inputs(spark, awkward_dir).feeds().inputFiles()
    )
    monkeypatch.setattr(
        "ratechart.operators.spreading._STORED_BYTES_PER_TASK", feed_bytes // num_tasks
    )
    return num_tasks


@pytest.mark.parametrize(
    "job",
    [
        "special_cause_signals",
        "overall_chart_by_code",
        "dashboard_by_code",
    ],
)
def test_chart_partition_count_scales_with_feed_size(
    spark, awkward_dir, many_tasks, job
):
    chart_df = all_jobs()[job](spark, awkward_dir)
    assert chart_df.rdd.getNumPartitions() >= many_tasks
    assert_matches_reference(chart_df, job, awkward_dir)
