"""Compute charts for multiple indicators in a single pass over the feeds."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratechart.columns import MEASURE_COLUMNS, UNIT_KEY
from ratechart.functions.proportions import binomial_sigma, control_limits, pooled_rate
from ratechart.operators.feeds import filter_by_org_type, pivot_measures
from ratechart.operators.rates import (
    figures_as_doubles,
    sum_by_unit,
    filter_valid_points,
    with_rate,
)
from ratechart.spec import (
    DEFAULT_SPEC,
    ESTIMATE,
    LIST_SIZE,
    REFERRALS,
    REGISTER,
    REVIEWS,
    ChartSpec,
)


@dataclass(frozen=True)
class Indicator:
    """A ratio of two feed measures, with its control limit width in standard errors."""

    name: str
    numerator: str
    denominator: str
    sigmas: float = 3.0


STANDARD_INDICATORS = (
    Indicator("recorded", REGISTER, ESTIMATE),
    Indicator("reviewed", REVIEWS, REGISTER),
    Indicator("referred", REFERRALS, LIST_SIZE, sigmas=2.0),
)


def multi_indicator_chart(
    feed: DataFrame,
    crosswalk: DataFrame,
    indicators: Sequence[Indicator] = STANDARD_INDICATORS,
    spec: ChartSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Compute a full-history p-chart for each indicator and current_code.

    All measures are pivoted and mapped to current codes together. Only the aggregated rows are
    exploded into one row per indicator.
    """
    measures = sorted(
        {name for ind in indicators for name in (ind.numerator, ind.denominator)}
    )
    measure_to_column = {
        measure: f"_measure_{index}" for index, measure in enumerate(measures)
    }
    reports = pivot_measures(
        filter_by_org_type(feed, *spec.unit_types).filter(
            F.col("measure").isin(measures)
        ),
        {column: measure for measure, column in measure_to_column.items()},
    )
    sums = sum_by_unit(reports, crosswalk, spec, list(measure_to_column.values()))

    def build_indicator_struct(indicator: Indicator) -> Column:
        return F.struct(
            F.lit(indicator.name).alias("indicator"),
            F.col(measure_to_column[indicator.denominator]).alias("denominator"),
            F.col(measure_to_column[indicator.numerator]).alias("numerator"),
            F.lit(float(indicator.sigmas)).alias("sigmas"),
        )

    series_keys = ["indicator", *UNIT_KEY]
    points = sums.select(
        *UNIT_KEY,
        "snapshot_date",
        F.inline(F.array(*map(build_indicator_struct, indicators))),
    )
    chart = (
        with_rate(filter_valid_points(points))
        .withColumn("pbar", pooled_rate(Window.partitionBy(*series_keys)))
        .withColumns(control_limits("pbar", F.col("sigmas") * binomial_sigma("pbar")))
    )
    return figures_as_doubles(chart).select(
        *series_keys, "snapshot_date", *MEASURE_COLUMNS, "rate", "pbar", "ucl", "lcl"
    )
