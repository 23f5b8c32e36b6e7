"""Case-mix adjustment: model each unit's expected rate from its population to compare fairly."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratechart.columns import REPORT_KEY
from ratechart.functions.dates import is_after
from ratechart.functions.proportions import as_double, ratio
from ratechart.models.logistic import binomial_regression, fit_converged, logistic
from ratechart.operators.feeds import all_not_null, filter_by_org_type, pivot_measures
from ratechart.spec import CARE_HOME, DEFAULT_SPEC, LIST_SIZE, REFERRALS, ChartSpec

FEATURES = ("log_list_size", "care_home_share", "referral_share", "after_cutover")


def build_case_mix_features(
    feed: DataFrame, spec: ChartSpec = DEFAULT_SPEC
) -> DataFrame:
    """Compute the rate, weight and features of unit reports whose five measures are consistent."""
    measures = {
        **spec.measures,
        "people": LIST_SIZE,
        "in_care": CARE_HOME,
        "referred": REFERRALS,
    }
    unit_rows = filter_by_org_type(feed, *spec.unit_types).filter(
        all_not_null(*REPORT_KEY)
    )
    denominator = F.col("denominator")
    list_size = F.col("people")
    is_consistent = (
        (denominator > 0)
        & (list_size > 0)
        & F.col("numerator").between(0, denominator)
        & F.col("in_care").between(0, list_size)
        & F.col("referred").between(0, list_size)
    )
    return (
        pivot_measures(unit_rows, measures)
        .filter(is_consistent)
        .select(
            *REPORT_KEY,
            ratio().alias("rate"),
            as_double(denominator).alias("weight"),
            F.log(list_size).alias("log_list_size"),
            ratio("in_care", list_size).alias("care_home_share"),
            ratio("referred", list_size).alias("referral_share"),
            as_double(is_after("snapshot_date", spec.cutover)).alias("after_cutover"),
        )
    )


def fit_expected_rate(reports: DataFrame) -> dict[str, float]:
    """Fit the intercept and feature coefficients by unpenalised maximum likelihood.

    Constant features are collinear with the intercept, so their coefficients are set to 0.
    """
    num_rows, pooled_rate, *varying_flags = reports.agg(
        F.count("*"),
        F.try_divide(F.sum(F.col("rate") * F.col("weight")), F.sum("weight")),
        *(F.min(name) < F.max(name) for name in FEATURES),
    ).first()
    coefficients = dict.fromkeys(("intercept", *FEATURES), 0.0)
    varying_features = [
        name for name, is_varying in zip(FEATURES, varying_flags) if is_varying
    ]
    if varying_features:
        train_df = reports.withColumnRenamed("rate", "label")
        model = fit_converged(
            binomial_regression(varying_features, "expected_rate"), train_df
        ).stages[-1]
        coefficients.update(
            zip(varying_features, map(float, model.coefficients)),
            intercept=model.intercept,
        )
    elif num_rows:
        coefficients["intercept"] = _log_odds(pooled_rate)
    return coefficients


def with_expected_rate(
    reports: DataFrame, coefficients: Mapping[str, float]
) -> DataFrame:
    """Return each report's rate, expected_rate and observed_to_expected ratio."""
    expected = logistic(
        coefficients["intercept"], {name: coefficients[name] for name in FEATURES}
    )
    scored = reports.select(*REPORT_KEY, "rate", expected.alias("expected_rate"))
    return scored.withColumn("observed_to_expected", ratio("rate", "expected_rate"))


def _log_odds(proportion: float) -> float:
    if 0 < proportion < 1:
        return math.log(proportion / (1 - proportion))
    return math.inf if proportion else -math.inf
