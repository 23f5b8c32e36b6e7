"""Jobs for additional control charts and signal detection."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from ratechart.columns import MEASURE_COLUMNS, SERIES_KEY, SERIES_SORT_KEY, UNIT_KEY
from ratechart.functions.dates import is_after
from ratechart.operators import (
    baselines,
    indicators,
    memory_charts,
    p_charts,
    signals,
    variation_charts,
)
from ratechart.operators.dashboard import PHASE_LINES
from ratechart.operators.rates import figures_as_doubles, filter_identified_series
from ratechart.operators.spreading import spread, estimate_task_count
from ratechart.plans.series import read_rates, read_unit_points
from ratechart.sources import schemas
from ratechart.sources.inputs import Inputs
from ratechart.spec import DEFAULT_SPEC, TARGET, ChartSpec

_UNIT_POINT_KEY = (*UNIT_KEY, "snapshot_date")
_UNIT_PHASE_KEY = (*UNIT_KEY, "phase")


def special_cause_signals(
    spark: SparkSession,
    data_dir: str,
    spec: ChartSpec = DEFAULT_SPEC,
    run_length: int = 7,
) -> DataFrame:
    """Flag published points that violate the standard control-chart rules."""
    chart = _published_chart(spark, data_dir, spec)
    flagged = signals.special_cause_signals(
        chart, [*SERIES_SORT_KEY, "phase"], run_length
    )
    flag_cols = ["outside", "shift", "trend", "two_of_three"]
    return flagged.select(*SERIES_KEY, "snapshot_date", "rate", *flag_cols)


def latest_series_status(
    spark: SparkSession,
    data_dir: str,
    spec: ChartSpec = DEFAULT_SPEC,
    target: Fraction = TARGET,
) -> DataFrame:
    """Summarise each series with its latest rate, variation status and assurance status."""
    return signals.latest_status(
        _published_chart(spark, data_dir, spec), SERIES_KEY, target
    )


def signal_episodes(
    spark: SparkSession, data_dir: str, spec: ChartSpec = DEFAULT_SPEC
) -> DataFrame:
    """Group each unit's points outside its full-history control limits into episodes."""
    points = variation_charts.with_valid_centre_line(
        read_unit_points(spark, data_dir, spec), UNIT_KEY
    )
    return signals.signal_episodes(p_charts.with_limits(points, spec), UNIT_KEY)


def multi_break_chart(
    spark: SparkSession, data_dir: str, spec: ChartSpec = DEFAULT_SPEC
) -> DataFrame:
    """Recompute centre lines and control limits at each series' breakpoints and at the cutover."""
    breaks = Inputs(spark, data_dir).table("chart_breaks", schemas.CHART_BREAKS)
    points = filter_identified_series(read_rates(spark, data_dir, spec))
    chart = figures_as_doubles(
        p_charts.multi_break_chart(points, breaks, SERIES_SORT_KEY, spec)
    )
    return chart.select(
        *SERIES_KEY, "snapshot_date", "phase_no", *MEASURE_COLUMNS, "rate", *PHASE_LINES
    )


def multi_indicator_chart(
    spark: SparkSession,
    data_dir: str,
    spec: ChartSpec = DEFAULT_SPEC,
    charted: Sequence[indicators.Indicator] = indicators.STANDARD_INDICATORS,
) -> DataFrame:
    """Chart several indicators in one run, each with its own measures and control limit width."""
    inputs = Inputs(spark, data_dir)
    return indicators.multi_indicator_chart(
        inputs.feeds(), inputs.crosswalk(), charted, spec
    )


def rolling_limits_chart(
    spark: SparkSession, data_dir: str, spec: ChartSpec = DEFAULT_SPEC, months: int = 12
) -> DataFrame:
    """Test each point against limits from the preceding months, unaffected by later data."""
    points = read_unit_points(spark, data_dir, spec)
    chart = p_charts.rolling_limits_chart(points, UNIT_KEY, spec, months)
    return chart.select(*_UNIT_POINT_KEY, "rate", "baseline_points", *PHASE_LINES)


def overdispersed_p_chart(
    spark: SparkSession, data_dir: str, spec: ChartSpec = DEFAULT_SPEC
) -> DataFrame:
    """Scale each unit's limits by its point-to-point variation, as needed for large denominators."""
    points = read_unit_points(spark, data_dir, spec)
    chart = variation_charts.overdispersed_p_chart(points, UNIT_KEY, spec.sigmas)
    return chart.select(*_UNIT_POINT_KEY, "rate", "pbar", "z", "sigma_z", "ucl", "lcl")


def xmr_chart(
    spark: SparkSession, data_dir: str, spec: ChartSpec = DEFAULT_SPEC
) -> DataFrame:
    """Build individuals and moving-range (XmR) charts per unit and phase."""
    points = p_charts.assign_phases(
        read_unit_points(spark, data_dir, spec), spec.cutover
    )
    chart = variation_charts.xmr_chart(points, _UNIT_PHASE_KEY)
    chart_cols = ["moving_range", "mean_rate", "mean_range", "ucl", "lcl"]
    return chart.select(*_UNIT_POINT_KEY, "phase", "rate", *chart_cols)


def ewma_chart(
    spark: SparkSession,
    data_dir: str,
    spec: ChartSpec = DEFAULT_SPEC,
    weight: float = 0.2,
) -> DataFrame:
    """Detect gradual drift with an exponentially weighted moving average per unit."""
    points = read_unit_points(spark, data_dir, spec)
    return memory_charts.ewma_chart(points, UNIT_KEY, weight, spec.sigmas)


def cusum_chart(
    spark: SparkSession,
    data_dir: str,
    spec: ChartSpec = DEFAULT_SPEC,
    slack: float = 0.5,
    threshold: float = 5.0,
) -> DataFrame:
    """Accumulate each unit's deviations from its pre-cutover rate and flag threshold breaches."""
    points = read_unit_points(spark, data_dir, spec)
    return memory_charts.cusum_chart(points, UNIT_KEY, spec, slack, threshold)


def trimmed_centre_lines(
    spark: SparkSession, data_dir: str, spec: ChartSpec = DEFAULT_SPEC
) -> DataFrame:
    """Estimate each unit's in-control centre line per phase by removing out-of-limit points."""
    points = p_charts.assign_phases(
        read_unit_points(spark, data_dir, spec), spec.cutover
    )
    return baselines.trimmed_centre_lines(points, _UNIT_PHASE_KEY, spec.sigmas)


def detect_change_points(
    spark: SparkSession,
    data_dir: str,
    spec: ChartSpec = DEFAULT_SPEC,
    min_points: int = 6,
    min_score: float = 16.0,
) -> DataFrame:
    """Detect change points in each unit's rate as candidates for new chart phases."""
    points = read_unit_points(spark, data_dir, spec)
    return baselines.change_point_segments(points, UNIT_KEY, min_points, min_score)


def bootstrap_centre_lines(
    spark: SparkSession,
    data_dir: str,
    spec: ChartSpec = DEFAULT_SPEC,
    confidence: float = 0.95,
) -> DataFrame:
    """Bootstrap a nonparametric confidence interval for each unit's post-cutover centre line."""
    points = read_unit_points(spark, data_dir, spec).filter(
        is_after("snapshot_date", spec.cutover)
    )
    return baselines.bootstrap_centre_lines(points, UNIT_KEY, confidence)


def _published_chart(spark: SparkSession, data_dir: str, spec: ChartSpec) -> DataFrame:
    points = filter_identified_series(read_rates(spark, data_dir, spec))
    # Repartition to limit memory per task: downstream steps re-sort each series in the same task,
    # which holds every sorted copy.
    points = spread(points, estimate_task_count(points), *SERIES_SORT_KEY)
    return p_charts.phased_p_chart(points, SERIES_SORT_KEY, spec)
