"""Tests that shards are balanced, co-locate each group, and have contiguous slot numbers."""

from __future__ import annotations

import random
import zlib

import pandas as pd
from pyspark.sql import functions as F

from ratechart.llm import jobs
from ratechart.llm.sharding import assign_shards, assign_to_least_loaded, write_shards
from tests.building import make_df
from tests.comparing import assert_same_rows


def assert_contiguous_slots(manifest: pd.DataFrame) -> None:
    for _, slots in manifest.groupby("shard").slot:
        assert sorted(slots) == list(range(len(slots)))


def test_assigns_each_item_to_least_loaded_shard():
    assert assign_to_least_loaded([7, 5, 4, 3, 3, 1], [0, 0]) == [0, 1, 1, 0, 1, 0]
    assert assign_to_least_loaded([1, 1, 1], [5, 0, 0], first=2) == [2, 1, 2]


def test_manifest_balances_bytes_and_colocates_duplicates(spark, sample_dir):
    docs = pd.read_parquet(f"{sample_dir}/documents.parquet")
    manifest = (
        jobs.shard_manifest(spark, sample_dir).toPandas().merge(docs, validate="1:1")
    )
    assert len(manifest) == len(docs)
    assert list(manifest["size"]) == [len(text.encode()) + 8 for text in manifest.text]
    assert list(manifest.text_crc32) == [
        zlib.crc32(text.encode()) for text in manifest.text
    ]
    loads = manifest.groupby("shard")["size"].sum()
    assert list(loads.index) == list(range(24)) and loads.max() < 1.002 * loads.min()
    assert (manifest.groupby("text").shard.nunique() == 1).all()
    assert_contiguous_slots(manifest)


def test_multiple_pools_balance_remaining_shards_with_skewed_group(spark, tmp_path):
    rng = random.Random(0)
    rows = [(i, str(i), int(rng.lognormvariate(5, 1)), "x") for i in range(6000)]
    rows += [(i, "hot", 200, "x") for i in range(6000, 9000)]
    rows += [(None, None, None, "x"), (None, None, 3, "x"), rows[0]]
    input_df = make_df(spark, rows, "order long, group string, size int, shard string")

    def run_sharding(df):
        columns = map(F.col, ("group", "size", "order"))
        return assign_shards(df, 5, *columns, rows_per_task=300)

    sharded_df = run_sharding(input_df)
    actual = sharded_df.toPandas()
    assert list(actual) == ["order", "group", "size", "shard", "slot"] and len(
        actual
    ) == len(rows)
    assert (actual.groupby("group", dropna=False).shard.nunique() == 1).all()
    *other_loads, hot_load = sorted(actual.groupby("shard")["size"].sum())
    assert hot_load == 600_000 and max(other_loads) < 1.002 * min(other_loads)
    assert_contiguous_slots(actual)
    assert_same_rows(run_sharding(input_df.repartition(7)), sharded_df)

    write_shards(sharded_df, str(tmp_path / "shards"), rows_per_file=1000)
    stored = pd.read_parquet(tmp_path / "shards" / "shard=0" / "part=1")
    assert list(stored.slot) == list(range(1000, 2000))
