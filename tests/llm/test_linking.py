"""Tests that candidate generation covers each bucket without self-joining duplicate clusters."""

from __future__ import annotations

from itertools import combinations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ratechart.llm import linking
from ratechart.llm.shingles import Shingling, overlap
from tests.building import make_df
from tests.llm.corpus import get_shingles

TEXTS = st.text("aAbÉé \n\x0b\x1c\xa0", max_size=30)


@settings(max_examples=500, deadline=None, derandomize=True, database=None)
@given(TEXTS, TEXTS, st.integers(1, 4))
def test_hashing_preserves_overlap_and_parity_bounds_symmetric_difference(
    left, right, width
):
    raw_shingles = [get_shingles(text, width) for text in (left, right)]
    hashed_shingles = [
        Shingling(width).of_text(text.encode()) for text in (left, right)
    ]
    assert list(map(len, hashed_shingles)) == list(map(len, raw_shingles))
    assert overlap(*hashed_shingles) == len(raw_shingles[0] & raw_shingles[1])
    parity_diff = np.bitwise_xor(*map(linking.parity_bits, hashed_shingles))
    assert np.unpackbits(parity_diff.view(np.uint8)).sum() <= len(
        raw_shingles[0] ^ raw_shingles[1]
    )


def test_tiles_cover_exactly_the_cross_component_pairs(spark, monkeypatch):
    monkeypatch.setattr(linking, "_TILE_SIDE", 4)
    rows = [(1, i, min(i // 2, 7)) for i in range(40)] + [(2, 50, 9), (2, 51, 9)]
    entries_df = linking.find_unresolved_entries(
        make_df(spark, rows, "bucket long, id long, component long")
    )
    pairs_df = linking.generate_unresolved_pairs(
        entries_df, lambda left, right: left["id"] + right["id"] != 9
    )
    assert sorted(pairs_df.collect()) == [
        (left[1], right[1])
        for left, right in combinations(rows, 2)
        if left[0] == right[0] and left[2] != right[2] and left[1] + right[1] != 9
    ]


def test_pair_count_is_linear_in_cluster_size(spark):
    entries_df = spark.range(30_000).select(
        "id", F.explode(F.lit([1, 2, 3])).alias("bucket")
    )
    assert linking.generate_leader_pairs(entries_df, F.lit(0)).count() == 29_999
    assert linking.find_unresolved_entries(
        entries_df.withColumn("component", F.lit(0))
    ).isEmpty()
