"""Streaming jobs that monitor ingestion of the current feed."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratechart.columns import REPORT_KEY
from ratechart.functions import ColumnOrName
from ratechart.functions.dates import lag_days
from ratechart.functions.loads import first_value
from ratechart.functions.proportions import ratio
from ratechart.operators.feeds import all_not_null
from ratechart.operators.incremental import IncrementalTable
from ratechart.operators.value_history import timed_loads
from ratechart.sources import schemas
from ratechart.sources.folders import output_folder
from ratechart.sources.inputs import FEED_TABLES, Inputs
from ratechart.sources.ledger import Ledger
from ratechart.sources.partitioned import quarter_slice_partition, slice_count
from ratechart.spec import DEFAULT_SPEC, ChartSpec
from ratechart.streaming.batches import catch_up

WINDOW_DAYS = 7
LATE_AFTER_DAYS = 30
PAIRED_WITHIN = timedelta(hours=24)

_COUNTS = ("row_count", "late_rows", "null_values")


def stream_load_monitor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Count rows, reporters, late rows and null values over a 7-day window with a 1-day slide.

    Batches are pre-aggregated by reporter and day, which keeps distinct reporter counts exact.
    """
    path = f"{output_folder(spark, output_dir)}/load_windows"
    loads = _daily_loads(_read_feed_stream(spark, data_dir, files_per_batch))
    week = _week_start("window_start")
    agg_exprs = {name: F.sum(name) for name in _COUNTS}
    ledger = Ledger(f"{path}_ledger", loads, F.date_format(week, "yyyyMM"), agg_exprs)
    windows = IncrementalTable(path, ledger, [week, "org_type"], _sliding_windows)
    catch_up(loads, path, windows.apply)
    return windows.read()


def stream_measure_pairing(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    spec: ChartSpec = DEFAULT_SPEC,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Pair each submission's first estimate and register values to compute a provisional rate.

    Incomplete pairs never expire: they stay "no_estimate" or "no_register" until matched.
    """
    path = f"{output_folder(spark, output_dir)}/measure_pairs"
    feed = _read_feed_stream(spark, data_dir, files_per_batch)
    loads = timed_loads(feed).filter(F.col("measure").isin(*spec.measures.values()))
    partition_expr = quarter_slice_partition(slice_count(spark, path), "org_code")
    agg_exprs = {"loaded_at": F.min("loaded_at"), "measure_value": first_value()}
    ledger = Ledger(f"{path}_ledger", loads, partition_expr, agg_exprs)
    pairs = IncrementalTable(path, ledger, REPORT_KEY, lambda df: _pair_loads(df, spec))
    catch_up(loads, path, pairs.apply)
    return pairs.read()


def _read_feed_stream(
    spark: SparkSession, data_dir: str, files_per_batch: int | None
) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    return inputs.stream(FEED_TABLES["current"], schemas.TIMED_FEED, files_per_batch)


def _week_start(date_col: ColumnOrName) -> Column:
    return F.trunc(date_col, "week")


def _daily_loads(feed: DataFrame) -> DataFrame:
    """Emit each row's counters once per week in which a window containing its load date starts."""
    load_date = F.col("loaded_at").cast("date")
    weeks = F.array(
        _week_start(load_date), _week_start(F.date_sub(load_date, WINDOW_DAYS - 1))
    )
    flags = (F.lit(True), lag_days() > LATE_AFTER_DAYS, F.col("measure_value").isNull())
    return feed.filter(all_not_null("loaded_at")).select(
        load_date.alias("day"),
        "org_type",
        "org_code",
        F.explode(F.array_distinct(weeks)).alias("window_start"),
        *(
            F.zeroifnull(flag.cast("long")).alias(name)
            for name, flag in zip(_COUNTS, flags)
        ),
    )


def _sliding_windows(daily_loads: DataFrame) -> DataFrame:
    window_starts = F.array(
        *(F.date_sub("day", offset) for offset in range(WINDOW_DAYS))
    )
    return (
        daily_loads.withColumnRenamed("window_start", "week")
        .withColumn("window_start", F.explode(window_starts))
        .filter(_week_start("window_start") == F.col("week"))
        .groupBy("window_start", "org_type")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.count_distinct("org_code").alias("reporter_count"),
            F.sum("late_rows").alias("late_rows"),
            F.sum("null_values").alias("null_values"),
        )
    )


def _pair_loads(loads: DataFrame, spec: ChartSpec) -> DataFrame:
    conditions = {
        name: F.col("measure") == measure for name, measure in spec.measures.items()
    }
    estimate_at, register_at = (
        F.min(F.when(cond, F.col("loaded_at"))) for cond in conditions.values()
    )
    status = (
        F.when(estimate_at.isNull(), "no_estimate")
        .when(register_at.isNull(), "no_register")
        .when(F.abs(register_at - estimate_at) <= F.lit(PAIRED_WITHIN), "paired")
        .otherwise("delayed")
    )
    is_complete = estimate_at.isNotNull() & register_at.isNotNull()
    pairs = loads.groupBy(*REPORT_KEY).agg(
        *(first_value(cond).alias(name) for name, cond in conditions.items()),
        status.alias("status"),
        F.when(is_complete, F.greatest(estimate_at, register_at)).alias("completed_at"),
    )
    return pairs.withColumn("first_rate", ratio())
