"""Column expressions for rates, standard errors and control limits."""

from __future__ import annotations

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

from ratechart.functions import ColumnOrName, as_column
from ratechart.spec import OnInvalid

# Treat rates within this tolerance as equal so that rounding error never triggers a signal.
RATE_TOLERANCE = 1e-12


def as_double(value: ColumnOrName) -> Column:
    """Cast the value to double.

    Measures are summed in their exact type and cast last, so results do not depend on the order
    in which partitions are aggregated.
    """
    return as_column(value).cast("double")


def ratio(
    numerator: ColumnOrName = "numerator",
    denominator: ColumnOrName = "denominator",
    on_invalid: OnInvalid = "null",
) -> Column:
    """Return the quotient as a double. Division by zero yields null or raises, per `on_invalid`."""
    dividend = as_double(numerator)
    divisor = as_double(denominator)
    quotient = F.try_divide(dividend, divisor)
    if on_invalid == "null":
        return quotient
    divides_by_zero = dividend.isNotNull() & (divisor == 0)
    return F.when(
        divides_by_zero, F.raise_error("a chart denominator is zero")
    ).otherwise(quotient)


def total(
    value: ColumnOrName, over: WindowSpec | None = None, where: Column | None = None
) -> Column:
    """Sum a column over a group or window, optionally filtered by `where`."""
    sum_expr = F.sum(value if where is None else F.when(where, as_column(value)))
    return sum_expr if over is None else sum_expr.over(over)


def pooled_rate(
    over: WindowSpec | None = None,
    where: Column | None = None,
    on_invalid: OnInvalid = "null",
) -> Column:
    """Return sum(numerator) / sum(denominator), which differs from the mean of the rates.

    Each sum ignores nulls independently, so a row with a denominator but a null numerator lowers
    the rate.
    """
    return ratio(
        total("numerator", over, where), total("denominator", over, where), on_invalid
    )


def has_positive_variance(proportion: ColumnOrName) -> Column:
    """Check whether a proportion is strictly between 0 and 1, and so has positive variance."""
    value = as_column(proportion)
    return (value > 0) & (value < 1)


def binomial_sigma(
    proportion: ColumnOrName,
    sample_size: ColumnOrName = "denominator",
    on_invalid: OnInvalid = "null",
) -> Column:
    """Return the standard error of a proportion.

    Denominators are estimates, so a proportion can exceed 1 and produce a negative variance. This
    yields null or raises, per `on_invalid`, because Spark's default result of NaN would compare
    greater than every rate.
    """
    p = as_column(proportion)
    variance = ratio(p * (1 - p), sample_size, on_invalid)
    error_or_null = (
        F.raise_error("a chart variance is negative") if on_invalid == "error" else None
    )
    return F.when(variance < 0, error_or_null).otherwise(F.sqrt(variance))


def z_score(centre: ColumnOrName) -> Column:
    """Return the rate's signed distance from the centre line, in standard errors."""
    return F.try_divide(F.col("rate") - as_column(centre), binomial_sigma(centre))


def control_limits(
    centre: ColumnOrName, half_width: Column, suffix: str = ""
) -> dict[str, Column]:
    """Return unclipped ucl and lcl columns at `half_width` above and below the centre line."""
    centre_line = as_column(centre)
    return {
        f"ucl{suffix}": centre_line + half_width,
        f"lcl{suffix}": centre_line - half_width,
    }


def compare_to_bounds(
    value: ColumnOrName,
    lower: ColumnOrName,
    upper: ColumnOrName,
    tolerance: float = RATE_TOLERANCE,
) -> Column:
    """Return 1 above the upper bound, -1 below the lower bound, and 0 otherwise or for nulls."""
    value_col = as_column(value)
    return (
        F.when(value_col - as_column(upper) > tolerance, 1)
        .when(as_column(lower) - value_col > tolerance, -1)
        .otherwise(0)
    )


def limit_direction() -> Column:
    """Return "high" if the rate is above ucl, "low" if it is below lcl, and null otherwise."""
    direction = compare_to_bounds("rate", "lcl", "ucl")
    return F.when(direction == 1, "high").when(direction == -1, "low")
