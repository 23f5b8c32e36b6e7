"""Validate the logistic regression models against a reference fit or held-out data."""

from __future__ import annotations

from datetime import date
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from ratechart.columns import REPORT_KEY
from ratechart.functions.codes import normalize_code
from ratechart.models import link_suggestions
from ratechart.models.link_suggestions import suggest_links
from ratechart.sources.inputs import Inputs
from ratechart.spec import CARE_HOME, ESTIMATE, LIST_SIZE, REFERRALS, REGISTER
from tests.building import make_df
from tests.comparing import run_reference_query

CASE_MIX = (ESTIMATE, REGISTER, LIST_SIZE, CARE_HOME, REFERRALS)


def direct_expected_rates(data_dir: str) -> tuple[pd.Series, np.ndarray]:
    rows = run_reference_query("unit_rows", data_dir)
    wide = rows.groupby([*REPORT_KEY, "measure"]).measure_value.max().unstack()
    wide = wide[list(CASE_MIX)].set_axis(list("nxscr"), axis=1)
    wide = wide.query("n > 0 and s > 0 and 0 <= x <= n and 0 <= c <= s and 0 <= r <= s")
    n, x, s, c, r = wide.to_numpy().T
    is_post_break = [day > date(2020, 3, 1) for *_, day in wide.index]
    design = np.column_stack([np.ones(len(n)), np.log(s), c / s, r / s, is_post_break])
    coefficients = np.zeros(5)
    for _ in range(30):
        expected = 1 / (1 + np.exp(-design @ coefficients))
        information = design.T @ (design * (n * expected * (1 - expected))[:, None])
        coefficients += np.linalg.lstsq(information, design.T @ (x - n * expected))[0]
    return pd.Series(expected, wide.index), coefficients


def test_suggest_links_recovers_held_out_crosswalk_links(spark, sample_dir):
    links = run_reference_query("store_lookup", sample_dir).dropna(subset="leaf_code")
    reported_codes = set(run_reference_query("unit_reports", sample_dir).org_code)
    remapped = links[
        (links.source_key != links.leaf_code) & links.source_key.isin(reported_codes)
    ]
    codes = sorted(set(remapped.source_key))
    held_out = Random(0).sample(codes, len(codes) // 6)

    inputs = Inputs(spark, sample_dir)
    crosswalk = inputs.crosswalk().where(~normalize_code("source_code").isin(held_out))
    suggestions_df = suggest_links(
        inputs.feeds(), crosswalk, inputs.hierarchy_versions()
    )
    correct_links = (
        suggestions_df.where(F.col("source_code").isin(held_out))
        .toPandas()
        .merge(
            remapped,
            left_on=["source_code", "current_code"],
            right_on=["source_key", "leaf_code"],
        )
    )
    best_rank = correct_links.groupby("source_code").link_rank.min()
    assert (best_rank == 1).sum() >= 0.8 * len(held_out)
    assert len(best_rank) >= 0.9 * len(held_out)


def test_link_model_converges_on_millions_of_near_duplicate_pairs(spark):
    # Each row holds features, a label and a frequency. Nonzero size_fit values are jittered below.
    patterns = [
        (0, 0, 1, 0, 0, 0, 0, 400),
        (0, 0, 1, 0, 0, 1, 0, 500),
        (0, 1, 1, 0, 0, 0, 0, 300),
        (0, 1, 1, 0, 0, 1, 0, 300),
        (0, 0, 0, 1, 0, 0, 0, 100),
        (1, 1, 1, 1, 0, 0, 1, 90),
        (0, 1, 1, 0, 0.9, 0, 1, 50),
        (0, 0, 1, 0, 0.9, 0, 0, 200),
        (0, 1, 1, 0, 0.2, 0, 0, 100),
        (0, 1, 1, 0, 0.2, 0, 1, 6),
    ]
    columns = ", ".join(
        f"{name} double" for name in (*link_suggestions.EVIDENCE_COLUMNS, "label")
    )
    patterns = make_df(spark, patterns, f"{columns}, pairs int")
    pairs = patterns.withColumn(
        "pair", F.explode(F.sequence(F.lit(1), F.col("pairs") * 2000))
    )
    pairs = pairs.withColumn(
        "size_fit", F.col("size_fit") * (1 + F.col("pair") % 5000 / 1e9)
    )
    actual = [
        prob
        for (prob,) in patterns.select(
            link_suggestions._fit_link_probability(pairs)
        ).collect()
    ]
    np.testing.assert_allclose(
        actual, [0, 0, 0, 0, 0, 1, 1, 0, 6 / 106, 6 / 106], atol=0.01
    )
