"""Time series helpers: windows, runs, and recurrences that window functions cannot express."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Sequence
from itertools import pairwise
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, DataType, StructType

from ratechart.functions.dates import month_index


def date_window(*series_keys: str) -> WindowSpec:
    """Return a per-series window ordered by date, so row frames count points."""
    return Window.partitionBy(*series_keys).orderBy("snapshot_date")


def month_window(*series_keys: str) -> WindowSpec:
    """Return a per-series window whose range frames count calendar months, including gaps."""
    return Window.partitionBy(*series_keys).orderBy(month_index("snapshot_date"))


def with_run_number(
    points: DataFrame, series_keys: Sequence[str], state: Column
) -> DataFrame:
    """Add run_no, which identifies each run of consecutive points with the same state."""
    window = date_window(*series_keys)
    changed = ~state.eqNullSafe(F.lag(state).over(window))
    return (
        points.withColumn("_changed", changed)
        .withColumn("run_no", F.count_if("_changed").over(window))
        .drop("_changed")
    )


def scan_series(
    points: DataFrame,
    series_keys: Sequence[str],
    input_cols: Sequence[str],
    step: Callable[[Column, Column], dict[str, Column]],
) -> DataFrame:
    """Run a stateful scan over each series, returning each point's keys, date, inputs and state.

    Each series is folded as one array using built-in expressions. The number of calendar dates
    bounds the array's length.

    Args:
        step: Takes the previous result (initially null) and the next point, both as structs.
            Returns the double columns to add to that point.
    """
    series_arrays = points.groupBy(*series_keys).agg(
        F.sort_array(F.collect_list(F.struct("snapshot_date", *input_cols))).alias(
            "_points"
        )
    )

    def build_row(point: Column, state: dict[str, Column]) -> Column:
        input_fields = (
            point[name].alias(name) for name in ("snapshot_date", *input_cols)
        )
        return F.struct(
            *input_fields, *(value.alias(name) for name, value in state.items())
        )

    def append_row(acc: Column, point: Column) -> Column:
        return F.array_append(
            acc, build_row(point, step(F.try_element_at(acc, F.lit(-1)), point))
        )

    row_type = StructType(
        list(points.select("snapshot_date", *input_cols).schema)
    ).toNullable()
    for name in step(F.col("previous"), F.col("point")):
        row_type.add(name, "double")
    results = F.aggregate("_points", F.array().cast(ArrayType(row_type)), append_row)
    return series_arrays.select(*series_keys, F.inline(results))


def register_pickle_by_value(func: Callable[..., Any]) -> None:
    """Register a function's module to be pickled by value, so executors don't need this package."""
    cloudpickle.register_pickle_by_value(sys.modules[func.__module__])


def map_series(
    points: DataFrame,
    series_keys: Sequence[str],
    input_cols: Sequence[str],
    func: Callable[..., Iterable[tuple]],
    output_schema: str,
    **kwargs: Any,
) -> DataFrame:
    """Apply a Python function to each series and return its output rows with the series keys.

    Spark groups and sorts the points. Each series is serialized as one array, bounded in length by
    the number of calendar dates, and thousands of series share an Arrow batch.

    Args:
        input_cols: The numeric columns passed to `func`. They must not contain nulls.
        func: Takes the dates as epoch days, then one NumPy array per input column, then `kwargs`.
            Returns rows as tuples, with any dates also as epoch days.
        output_schema: The DDL schema of those tuples.
    """
    result_type = ArrayType(DataType.fromDDL(output_schema))
    arrow_type = to_arrow_type(result_type)
    register_pickle_by_value(func)

    @F.arrow_udf(result_type)
    def process_batch(batch: pa.Array) -> pa.Array:
        columns = [column.to_numpy() for column in batch.flatten().flatten()]
        offsets = batch.offsets.to_numpy()
        results = [
            list(func(*(column[start:end] for column in columns), **kwargs))
            for start, end in pairwise(offsets - offsets[0])
        ]
        return pa.array(results, arrow_type)

    point = F.struct(
        F.unix_date("snapshot_date").alias("day"),
        *(F.col(name).cast("double").alias(name) for name in input_cols),
    )
    series_arrays = points.groupBy(*series_keys).agg(
        F.sort_array(F.collect_list(point)).alias("_points")
    )
    # Use explode_outer so Spark does not infer a filter that would evaluate the UDF a second time.
    exploded = series_arrays.select(
        *series_keys, F.explode_outer(process_batch("_points")).alias("_row")
    )
    return exploded.where(F.col("_row").isNotNull()).select(*series_keys, "_row.*")
