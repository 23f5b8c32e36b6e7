"""Time-weighted control charts (EWMA and CUSUM) for detecting small, sustained shifts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratechart.functions.dates import is_after, is_before
from ratechart.functions.proportions import control_limits, compare_to_bounds, z_score
from ratechart.operators.series import scan_series
from ratechart.operators.variation_charts import with_valid_centre_line
from ratechart.spec import DEFAULT_SPEC, ChartSpec


def ewma_chart(
    points: DataFrame,
    series_keys: Sequence[str],
    weight: float = 0.2,
    sigmas: float = 3,
) -> DataFrame:
    """Compute the exponentially weighted moving average of each series, starting from its pbar.

    The variance of the average is updated at each point, so the control limits adjust to varying
    denominators. The outside column is 1 above the limits, -1 below them and 0 otherwise.

    Args:
        weight: Smoothing factor, the weight given to the latest point.
    """

    def update_ewma(state: Column, point: Column) -> dict[str, Column]:
        pbar, decay = point["pbar"], 1 - weight
        point_variance = pbar * (1 - pbar) / point["denominator"]
        return {
            "ewma": weight * point["rate"] + decay * F.coalesce(state["ewma"], pbar),
            "variance": weight**2 * point_variance
            + decay**2 * F.zeroifnull(state["variance"]),
        }

    with_pbar = with_valid_centre_line(points, series_keys)
    smoothed = scan_series(
        with_pbar, series_keys, ["rate", "pbar", "denominator"], update_ewma
    )
    return (
        smoothed.withColumns(control_limits("pbar", sigmas * F.sqrt("variance")))
        .withColumn("outside", compare_to_bounds("ewma", "lcl", "ucl", tolerance=0))
        .drop("denominator", "variance")
    )


def cusum_chart(
    points: DataFrame,
    series_keys: Sequence[str],
    spec: ChartSpec = DEFAULT_SPEC,
    slack: float = 0.5,
    threshold: float = 5,
) -> DataFrame:
    """Compute the CUSUM of each series' post-cutover deviations from its pre-cutover rate.

    Args:
        slack: Allowed deviation per point, in standard errors.
        threshold: The alarm column is true when either sum exceeds this. Both then reset to zero.
    """
    scored = (
        with_valid_centre_line(
            points, series_keys, baseline=is_before("snapshot_date", spec.cutover)
        )
        .filter(is_after("snapshot_date", spec.cutover))
        .withColumn("z", z_score("pbar"))
    )

    def update_cusum(state: Column, point: Column) -> dict[str, Column]:
        in_control = F.greatest(state["upper_sum"], state["lower_sum"]) <= threshold
        sums = {}
        for name, deviation in (("upper_sum", point["z"]), ("lower_sum", -point["z"])):
            previous_sum = F.when(in_control, state[name]).otherwise(0.0)
            sums[name] = F.greatest(previous_sum + deviation - slack, F.lit(0.0))
        return sums

    alarm = F.greatest("upper_sum", "lower_sum") > threshold
    return scan_series(scored, series_keys, ["z"], update_cusum).withColumn(
        "alarm", alarm
    )
