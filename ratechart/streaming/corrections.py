"""Streaming jobs for correction messages, which may be late, out of order or duplicated."""

from __future__ import annotations

import dataclasses
from collections.abc import Collection, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratechart.columns import CELL_SORT_KEY
from ratechart.functions import ColumnOrName
from ratechart.functions.dates import quarter_of, time_bucket
from ratechart.operators.corrections import (
    DELETE,
    accepted_corrections,
    deciding_corrections,
    rejected_corrections,
)
from ratechart.operators.feeds import all_not_null
from ratechart.operators.incremental import IncrementalTable
from ratechart.sources import schemas
from ratechart.sources.folders import output_folder
from ratechart.sources.inputs import Inputs
from ratechart.sources.ledger import Ledger
from ratechart.sources.partitioned import quarter_slice_partition, slice_count
from ratechart.sources.tables import materialize, replace_table
from ratechart.streaming.batches import catch_up

SESSION_GAP = timedelta(minutes=30)


def stream_correction_state(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain the latest correction for each cell and quarantine invalid messages.

    A deleted cell is kept as a tombstone, so a late-arriving older upsert cannot restore it.
    """
    path = f"{output_folder(spark, output_dir)}/correction_state"
    messages = _corrections(spark, data_dir, files_per_batch)
    partition_expr = quarter_slice_partition(slice_count(spark, path), "org_code")
    ledger = Ledger(f"{path}_ledger", messages, partition_expr)
    state = IncrementalTable(path, ledger, CELL_SORT_KEY, deciding_corrections)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        replace_table(
            rejected_corrections(batch), f"{path}_quarantine/batch={batch_id}"
        )
        state.apply(accepted_corrections(batch), batch_id)

    catch_up(messages, path, process_batch)
    return state.read()


def stream_correction_sessions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    gap: timedelta = SESSION_GAP,
) -> DataFrame:
    """Sessionize each reporter's corrections, so that a refresh can run once per session.

    Inactivity longer than `gap` ends a session. A late message can merge two sessions.
    """
    path = f"{output_folder(spark, output_dir)}/correction_sessions"
    messages = (
        _corrections(spark, data_dir, files_per_batch)
        .filter(all_not_null("org_code"))
        .select(
            "correction_id", "org_code", "issued_at", "change_type", "snapshot_date"
        )
        .withColumnRenamed("issued_at", "started_at")
    )
    sessions = _Sessions(path, messages, gap)
    catch_up(messages, path, sessions.apply)
    return sessions.read()


class _Sessions(IncrementalTable):
    """A session table that recomputes only the reporters and quarters affected by a batch.

    The few partial sessions within `gap` of a quarter boundary are stored separately and merged
    across boundaries after every batch.
    """

    def __init__(self, path: str, messages: DataFrame, gap: timedelta) -> None:
        partition_expr = quarter_slice_partition(
            slice_count(messages.sparkSession, path), "org_code", "started_at"
        )
        super().__init__(
            path,
            Ledger(f"{path}_ledger", messages, partition_expr),
            ["org_code", quarter_of("started_at")],
            lambda deduplicated: _sessions_within_quarters(deduplicated, gap),
        )
        padded_bounds = F.col("started_at") - F.lit(gap), F.col("ended_at") + F.lit(gap)
        self._gap = gap
        self._at_edge = quarter_of(padded_bounds[0]) != quarter_of(padded_bounds[1])
        self._edges = dataclasses.replace(self._table, path=f"{path}_edges")
        output_partition_expr = F.when(self._at_edge, "between-quarters").otherwise(
            partition_expr
        )
        self._table = dataclasses.replace(self._table, part=output_partition_expr)

    def _stored(self, partitions: Collection[str]) -> DataFrame:
        return self._table.read(partitions).unionByName(self._edges.read(partitions))

    def _store(self, df: DataFrame, partitions: Collection[str] | None) -> None:
        sessions = materialize(df)
        self._edges.replace(sessions.filter(self._at_edge), partitions)
        merged_sessions = _sessionize_spans(self._edges.read(), ["org_code"], self._gap)
        self._table.replace(
            sessions.filter(~self._at_edge).unionByName(merged_sessions), partitions
        )


def _corrections(
    spark: SparkSession, data_dir: str, files_per_batch: int | None
) -> DataFrame:
    return Inputs(spark, data_dir).stream(
        "feed_corrections", schemas.CORRECTIONS, files_per_batch
    )


def _sessions_within_quarters(messages: DataFrame, gap: timedelta) -> DataFrame:
    """Sessionize messages, splitting sessions at quarter boundaries.

    Messages in the same time bucket of length `gap` always share a session. Pre-aggregating them
    bounds each window partition by the number of buckets, however many messages a reporter sends.
    """
    spans = messages.select(
        "org_code",
        quarter_of("started_at").alias("quarter"),
        "started_at",
        F.col("started_at").alias("ended_at"),
        F.lit(1).alias("message_count"),
        F.col("change_type").eqNullSafe(DELETE).cast("int").alias("delete_count"),
        F.col("snapshot_date").alias("first_snapshot"),
        F.col("snapshot_date").alias("last_snapshot"),
    )
    keys = ["org_code", "quarter"]
    bucketed_spans = _merge_spans(spans, keys, time_bucket("started_at", gap))
    return _sessionize_spans(bucketed_spans, keys, gap).drop("quarter")


def _sessionize_spans(
    spans: DataFrame, keys: Sequence[str], gap: timedelta
) -> DataFrame:
    """Merge each key's consecutive spans that are at most `gap` apart. Spans must not overlap."""
    window = Window.partitionBy(*keys).orderBy("started_at")
    exceeds_gap = F.col("started_at") - F.lag("ended_at").over(window) > F.lit(gap)
    with_session_no = spans.withColumn("after_pause", exceeds_gap).withColumn(
        "session_no", F.count_if("after_pause").over(window)
    )
    return _merge_spans(with_session_no, keys, "session_no")


def _merge_spans(
    spans: DataFrame, keys: Sequence[str], group_col: ColumnOrName
) -> DataFrame:
    agg_funcs = {
        "started_at": F.min,
        "ended_at": F.max,
        "message_count": F.sum,
        "delete_count": F.sum,
        "first_snapshot": F.min,
        "last_snapshot": F.max,
    }
    merged = spans.groupBy(*keys, group_col).agg(
        *(agg_func(name).alias(name) for name, agg_func in agg_funcs.items())
    )
    return merged.select(*keys, *agg_funcs)
