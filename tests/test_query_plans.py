"""Scalability checks on the jobs' physical query plans."""

from __future__ import annotations

import re
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratechart.jobs import all_jobs
from ratechart.operators.joins import join_splittable, join_to_summary
from ratechart.operators.neighbours import nearest_neighbours
from ratechart.plans import dashboard

# Window partitions stay small when keyed by series, item or sort range bucket (band).
NARROW_KEY = re.compile(r"\b((org_|leaf_|current_|unit_|)code|segment|id|_band)#")

# Windows over pre-aggregated rows: bands, bracketed values, lag days and board-level points.
SUMMARY_WINDOW = re.compile(
    r"(_band|_value)#\w+ ASC|AS size#|timed#|\[mid_code#\d+, mid_name#"
)


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_final_plan(df: DataFrame) -> str:
    df.collect()
    return get_executed_plan(df).partition("== Initial Plan ==")[0]


@pytest.fixture(autouse=True)
def at_scale(configure) -> None:
    """Disable auto-broadcast joins so that Spark plans queries as it would for large tables."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "1000",
            "spark.sql.debug.maxToStringFields": "1000",
        }
    )


@pytest.fixture
def stored_plans(spark, monkeypatch) -> list[str]:
    """Capture the physical plan of every DataFrame written or checkpointed during the test."""
    plans, df_class = [], type(spark.range(0))
    write = df_class.write.fget
    checkpoint = df_class.checkpoint

    def with_plan_capture(action):
        def wrapper(df):
            plans.append(get_executed_plan(df))
            return action(df)

        return wrapper

    monkeypatch.setattr(df_class, "write", property(with_plan_capture(write)))
    monkeypatch.setattr(df_class, "checkpoint", with_plan_capture(checkpoint))
    return plans


def measure_all_jobs(func) -> dict[str, object]:
    """Apply `func` to each job and return the results by job name.

    Jobs run concurrently because a single job leaves most cores idle.
    """
    with ThreadPoolExecutor(6) as pool:
        return dict(zip(all_jobs(), pool.map(func, all_jobs().values())))


def test_all_jobs_handle_empty_tables(spark, empty_dir):
    results = measure_all_jobs(lambda job: job(spark, empty_dir).collect())
    assert {name: rows for name, rows in results.items() if rows} == {}


def test_no_job_uses_unscalable_operators(
    spark, awkward_dir, stored_plans, monkeypatch
):
    # Force the tiled search and the salted join even on this small dataset.
    monkeypatch.setattr(nearest_neighbours, "__defaults__", (2,))
    monkeypatch.setattr(join_to_summary, "__defaults__", (0,))
    result_plans = measure_all_jobs(
        lambda job: get_executed_plan(job(spark, awkward_dir))
    )
    plans = "\n".join([*stored_plans, *result_plans.values()])
    assert "reach#" in plans and "/pass_1" in plans
    assert not re.findall(
        ".*(?:CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython).*", plans
    )
    unscalable_windows = [
        window
        for window, child_node in re.findall(r"- Window (\[.*)\n(?=(.*))", plans)
        if not NARROW_KEY.search(window.split("], [")[1])
        and not SUMMARY_WINDOW.search(window)
        and "WindowGroupLimit" not in child_node
    ]
    assert not unscalable_windows, "\n".join(unscalable_windows)


def test_dashboard_scans_each_feed_once_and_broadcasts_only_bounded_tables(
    spark, tiny_dir
):
    plan = get_executed_plan(dashboard.phased_p_chart(spark, tiny_dir))
    assert plan.count("feed_legacy") == plan.count("feed_current") == 1
    assert plan.count("PushedFilters: [In(org_type") == 2
    assert plan.count("- Window [") == 1
    assert not re.search("loaded_at|remark|Python", plan)
    broadcast_sources = re.findall(r"BroadcastExchange.*\n(?:.*Filter.*\n)?(.*)", plan)
    assert all(
        "TakeOrderedAndProject(limit=1000," in source for source in broadcast_sources
    )


def test_feed_rows_are_partially_aggregated_before_shuffle(spark, tiny_dir):
    plan = get_executed_plan(dashboard.phased_p_chart(spark, tiny_dir))
    assert re.search(
        r"Exchange hashpartitioning\(org_type.*\n.*partial_max.*\n.*Union", plan
    )


def test_join_splittable_enables_aqe_skew_join_with_own_aggregate(spark, configure):
    configure(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    df = spark.range(50_000, numPartitions=8).withColumn(
        "key", F.greatest("id", F.lit(49_000))
    )
    counts = df.groupBy("key").count()
    assert "skew=true" not in get_final_plan(df.join(counts, "key"))
    assert "skew=true" in get_final_plan(join_splittable(df, counts, ["key"]))


@pytest.fixture
def plans_on_large_feeds(spark, awkward_dir, stored_plans, monkeypatch):
    """Return a function that collects a job's plans when its feeds need two tasks per core."""
    feed_dirs = (
        Path(awkward_dir, f"feed_{name}.parquet") for name in ("legacy", "current")
    )
    total_bytes = sum(
        file.stat().st_size for feed_dir in feed_dirs for file in feed_dir.iterdir()
    )
    bytes_per_task = total_bytes // (2 * spark.sparkContext.defaultParallelism)
    monkeypatch.setattr(
        "ratechart.operators.spreading._STORED_BYTES_PER_TASK", bytes_per_task
    )

    def get_plans(job_name: str) -> str:
        result_plan = get_executed_plan(all_jobs()[job_name](spark, awkward_dir))
        return "\n".join([*stored_plans, result_plan])

    return get_plans


def test_validation_repartitions_before_counting_duplicates(plans_on_large_feeds):
    plans = plans_on_large_feeds("validate_feeds")
    assert re.search(
        r"partial_count.*\n.*hashpartitioning\(org_code.*REPARTITION_BY_NUM", plans
    )


def test_dashboard_by_code_avoids_hash_aggregate_on_joined_rows(plans_on_large_feeds):
    assert not re.search(
        r"HashAggregate.*ucl2#", plans_on_large_feeds("dashboard_by_code")
    )
