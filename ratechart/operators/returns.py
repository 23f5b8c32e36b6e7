"""Parse the raw CSV lines of monthly returns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratechart.columns import FEED_COLUMNS, VALUE_TYPE
from ratechart.functions.delimited import (
    unquote_field,
    parse_date,
    parse_decimal,
    split_fields,
)
from ratechart.operators.joins import join_to_summary
from ratechart.sources.tables import materialize

# Markers for a missing or suppressed value in a return.
NULL_MARKERS = ("", "*")

_LABEL_COLUMNS = ("org_type", "org_code", "measure")


def parse_returns(lines: DataFrame) -> DataFrame:
    """Parse each non-empty data line, adding a status and, if it is "ok", the typed feed columns.

    The error statuses, in the order they are checked, are "bad_header", "bad_shape",
    "missing_key", "bad_date" and "bad_value". Lines are parsed independently, so a very large
    file is distributed across many tasks.
    """
    text = F.col("line_text")
    records = lines.filter((F.col("line_no") > 1) & ~text.isin("", "\r"))
    records = (
        join_to_summary(records, materialize(_parse_file_layouts(lines)), ["file_id"])
        .withColumn(
            "record", F.left(text, F.length(text) - text.endswith("\r").cast("int"))
        )
        .withColumn("fields", split_fields(F.col("record")))
    )
    string_cols = {
        name: unquote_field(F.get("fields", F.col(f"{name}_at")))
        for name in FEED_COLUMNS
    }
    parsed = records.withColumns(string_cols).withColumns(
        {
            "snapshot_date": parse_date(F.col("snapshot_date")),
            "measure_value": parse_decimal(F.col("measure_value"), VALUE_TYPE),
            "has_value": ~F.col("measure_value").isin(*NULL_MARKERS),
        }
    )
    status = (
        F.when(F.col("width").isNull(), "bad_header")
        .when(~F.array_size("fields").eqNullSafe(F.col("width")), "bad_shape")
        .when(F.least(*_LABEL_COLUMNS) == "", "missing_key")
        .when(F.col("snapshot_date").isNull(), "bad_date")
        .when(F.col("has_value") & F.col("measure_value").isNull(), "bad_value")
        .otherwise("ok")
    )
    valid_cols = (
        F.when(F.col("status") == "ok", F.col(name)).alias(name)
        for name in FEED_COLUMNS
    )
    return parsed.withColumn("status", status).select(
        *lines.columns, "status", *valid_cols
    )


def _parse_file_layouts(lines: DataFrame) -> DataFrame:
    """Return each file's row_count and, if its header is valid, its column count and positions."""
    header = F.regexp_replace("line_text", r"\A\uFEFF|\r\z", "")
    names = F.transform(
        split_fields(header), lambda field: F.lower(unquote_field(field))
    )

    def appears_once(column: Column) -> Column:
        return F.array_size(F.filter("names", lambda name: name == column)) == 1

    positions = (
        (F.array_position("names", name) - 1).cast("int").alias(f"{name}_at")
        for name in FEED_COLUMNS
    )
    is_valid = F.forall(F.lit(list(FEED_COLUMNS)), appears_once)
    headers = (
        lines.filter(F.col("line_no") == 1)
        .select("file_id", names.alias("names"))
        .select(
            "file_id",
            F.when(is_valid, F.array_size("names")).alias("width"),
            *positions,
        )
    )
    row_counts = lines.groupBy("file_id").agg(F.count("*").alias("row_count"))
    return row_counts.join(headers, "file_id", "left")
