"""Date and timestamp expressions that are independent of the session time zone."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from ratechart.functions import ColumnOrName, as_column

# Sentinel epoch day for the end of an open-ended period. It is greater than any valid date.
OPEN_END_DAY = 2**40


def is_before(date_col: ColumnOrName, cutover: date) -> Column:
    """Check whether the date is strictly before the cutover."""
    return as_column(date_col) < F.lit(cutover)


def is_after(date_col: ColumnOrName, cutover: date) -> Column:
    """Check whether the date is strictly after the cutover."""
    return as_column(date_col) > F.lit(cutover)


def phase_of(date_col: ColumnOrName, cutover: date) -> Column:
    """Return "pre" before the cutover, "post" after it, and null on the cutover date."""
    return F.when(is_before(date_col, cutover), "pre").when(
        is_after(date_col, cutover), "post"
    )


def is_month_end(date_col: ColumnOrName) -> Column:
    """Check whether the date is the last day of its month, when submissions are due."""
    return as_column(date_col) == F.last_day(date_col)


def month_index(date_col: ColumnOrName) -> Column:
    """Count calendar months since year 0, so consecutive months differ by one."""
    return F.year(date_col) * 12 + F.month(date_col) - 1


def months_since(date_col: ColumnOrName, origin: date) -> Column:
    """Count calendar months since `origin`. The result is negative for earlier months."""
    return month_index(date_col) - month_index(F.lit(origin))


def quarter_of(time_col: ColumnOrName = "snapshot_date") -> Column:
    """Encode a date or timestamp's quarter as an integer: 20203 for 2020 Q3, or 0 for null."""
    date_col = as_column(time_col).cast("date")
    return F.zeroifnull(F.year(date_col) * 10 + F.quarter(date_col))


def end_day(end_date: ColumnOrName) -> Column:
    """Convert a period's end date to an epoch day, mapping null to OPEN_END_DAY to sort last."""
    return F.coalesce(F.unix_date(end_date).cast("long"), F.lit(OPEN_END_DAY))


def fiscal_year(date_col: ColumnOrName, start_month: int) -> Column:
    """Return the calendar year in which the date's fiscal year starts."""
    return F.year(F.add_months(date_col, 1 - start_month))


def fiscal_quarter(date_col: ColumnOrName, start_month: int) -> Column:
    """Return the date's fiscal quarter, "Q1" to "Q4"."""
    return F.concat(
        F.lit("Q"), F.quarter(F.add_months(date_col, 1 - start_month)).cast("string")
    )


def lag_days(
    loaded_at: ColumnOrName = "loaded_at", snapshot_date: ColumnOrName = "snapshot_date"
) -> Column:
    """Return the number of days from the snapshot date to the load date."""
    return F.datediff(as_column(loaded_at).cast("date"), snapshot_date)


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Create a TIMESTAMP_NTZ literal to match the timestamp type used in the feeds."""
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the seconds elapsed from `start` to `end` as an exact decimal."""
    return (as_column(end) - as_column(start)).cast("decimal(18,6)")


def time_bucket(time_col: ColumnOrName, duration: timedelta) -> Column:
    """Return the index of the fixed-duration time bucket that contains the timestamp."""
    seconds = (as_column(time_col) - timestamp_ntz_literal(datetime.min)).cast("long")
    return F.floor(seconds / int(duration.total_seconds()))
