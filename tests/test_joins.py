"""Tests that skew-aware joins return the same rows as a regular join."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratechart.operators.joins import (
    join_next_event,
    join_salted,
    join_to_summary,
    replicate_rows,
)
from ratechart.plans import dashboard
from ratechart.plans.series import read_lookup
from ratechart.spec import DEFAULT_SPEC
from tests.building import column, make_df, make_report, version, write_tables
from tests.comparing import assert_matches_reference, assert_same_rows


@pytest.fixture
def lopsided(spark, configure) -> DataFrame:
    """Disable AQE and auto-broadcast, and return a DataFrame with 7/8 of its rows on one key."""
    configure(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    return spark.range(0, 80_000, 1, 8).withColumn(
        "key", F.greatest("id", F.lit(70_000))
    )


def max_partition_rows(df: DataFrame) -> int:
    return df.select(F.spark_partition_id()).toPandas().value_counts().max()


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_regular_join_and_splits_hot_key(spark, lopsided, how):
    small_df = make_df(
        spark, enumerate([70_000, 70_000, 70_001, 5, None]), "number int, key long"
    )
    joined = join_salted(small_df, lopsided, ["key"], how, rows_per_part=50)
    assert_same_rows(joined, small_df.join(lopsided, "key", how))
    assert max_partition_rows(joined) < joined.count() / 5


def test_empty_salt_buckets_add_no_unmatched_rows(spark):
    small_df = make_df(spark, [("hot",), ("alone",)], "key string")
    duplicates_df = make_df(spark, [("hot", 1)] * 20, "key string, value int")
    joined = join_salted(small_df, duplicates_df, ["key"], "left", rows_per_part=2)
    assert_same_rows(joined, small_df.join(duplicates_df, "key", "left"))


@pytest.mark.parametrize("broadcast_bytes", [0, 2**20])
def test_summary_join_matches_regular_join_with_or_without_broadcast(
    lopsided, broadcast_bytes
):
    summary = (
        lopsided.groupBy("key")
        .agg(F.count("*").alias("row_count"))
        .where("key != 70001")
    )
    joined = join_to_summary(lopsided, summary, ["key"], broadcast_bytes)
    assert_same_rows(
        joined.select("key", "id", "row_count"), lopsided.join(summary, "key")
    )
    assert max_partition_rows(joined) < joined.count() / 4


def test_rows_are_deduplicated_before_salted_join(lopsided):
    keys_df = lopsided.select("key")
    summary = keys_df.groupBy("key").agg(F.count("*").alias("row_count"))
    joined = join_to_summary(keys_df, summary, ["key"], broadcast_bytes=0)
    assert_same_rows(joined, summary)
    assert max_partition_rows(joined) < joined.count() / 4


def test_skewed_hierarchy_and_crosswalk_codes_span_partitions(
    spark, lopsided, tmp_path
):
    data_dir = write_tables(
        tmp_path,
        feed_legacy=make_report("B", "2020-01-31", 10, 5),
        code_crosswalk=[("A", "A"), ("C", "gone")] + [("B", "B")] * 40_000,
        org_hierarchy=[version("B")]
        + [version("A", name=str(i)) for i in range(40_000)],
    )
    lookup = read_lookup(spark, data_dir, DEFAULT_SPEC)
    restated = dashboard.restate_codes(spark, data_dir)
    assert (lookup.count(), restated.count()) == (40_002, 40_000)
    assert max(max_partition_rows(lookup), max_partition_rows(restated)) < 40_000 / 3


def test_high_fan_out_code_maps_to_all_targets(spark, tmp_path):
    units = [f"U{i}" for i in range(2500)]
    data_dir = write_tables(
        tmp_path,
        feed_legacy=make_report("A", "2020-01-31", 10, 5)
        + make_report("B", "2020-01-31", 7, 1),
        code_crosswalk=[("A", unit) for unit in units] + [("A", "U0")] * 2500,
        org_hierarchy=map(version, units[:-1]),
    )
    for job in (dashboard.restate_codes, dashboard.multilevel_rates):
        assert_matches_reference(job(spark, data_dir), job.__name__, data_dir)


def test_rows_are_replicated_across_chunks(spark):
    df = make_df(
        spark, [("a", 1), ("b", 4), ("c", 9), (None, 2)], "key string, copies long"
    )
    replicated = replicate_rows(df, "copies", chunk=4)
    for actual in (replicated, replicated.distinct()):
        assert dict(actual.groupBy("key").count().collect()) == dict(df.collect())


def test_next_event_is_strictly_later(spark):
    df = make_df(spark, [("a", 1), ("a", 2), ("a", 5), ("b", 9)], "key string, day int")
    events = make_df(spark, [("a", 2), ("a", 5), ("c", 10)], "key string, day int")
    joined = join_next_event(df, events, "key", "day", "next")
    assert column(joined, "next", "day") == [2, 5, None, None]
