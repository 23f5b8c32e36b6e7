"""Feed ingestion jobs: file loading, validation, correction merges and value history."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ratechart.columns import CELL_KEY, FEED_COLUMNS
from ratechart.functions.dates import timestamp_ntz_literal
from ratechart.functions.loads import latest_value
from ratechart.operators.corrections import (
    cell_values,
    merge_corrections,
    rejected_corrections,
)
from ratechart.operators.feed_checks import row_status, status_counts
from ratechart.operators.returns import parse_returns
from ratechart.operators.value_history import timed_loads, value_history
from ratechart.sources import schemas
from ratechart.sources.folders import glob_paths, output_folder
from ratechart.sources.inputs import Inputs
from ratechart.sources.ledger import Ledger
from ratechart.sources.partitioned import (
    PartitionedTable,
    quarter_slice_partition,
    slice_count,
)
from ratechart.sources.tables import cached, empty_table, replace_table
from ratechart.spec import DEFAULT_SPEC, ChartSpec


class LoadedReturns:
    """Incrementally loaded monthly returns, with a quarantine table for malformed lines.

    Each load writes a load=<number> partition to both tables, then commits by recording its file
    IDs. An uncommitted load is ignored on read and overwritten by the next load.
    """

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        self._spark = spark
        self._accepted = f"{output_dir}/returns"
        self._quarantine = f"{output_dir}/returns_quarantine"
        self._files = f"{output_dir}/returns_files"

    def load(self, lines: DataFrame) -> None:
        """Parse and write the lines of every file_id that has not been loaded yet."""
        load_id = self._finished_loads()
        if load_id:
            loaded_files = self._read(self._files, lines.select("file_id").schema)
            lines = lines.join(loaded_files, "file_id", "left_anti")
            if lines.isEmpty():
                return
        with cached(parse_returns(lines)) as parsed:
            accepted = parsed.filter(F.col("status") == "ok").to(schemas.ACCEPTED_LINES)
            rejected = parsed.filter(F.col("status") != "ok").to(schemas.REJECTED_LINES)
            replace_table(accepted, f"{self._accepted}/load={load_id}")
            replace_table(rejected, f"{self._quarantine}/load={load_id}")
        replace_table(
            lines.select("file_id").distinct(), f"{self._files}/load={load_id}"
        )

    def read(self) -> DataFrame:
        """Return all committed lines with their status. Rejected lines have null feed columns."""
        accepted = self._read(self._accepted, schemas.ACCEPTED_LINES)
        rejected = self._read(self._quarantine, schemas.REJECTED_LINES)
        return (
            accepted.withColumn("status", F.lit("ok"))
            .unionByName(rejected, allowMissingColumns=True)
            .select("file_id", "line_no", "status", *FEED_COLUMNS)
        )

    def _finished_loads(self) -> int:
        return len(glob_paths(self._spark, f"{self._files}/load=*/_SUCCESS"))

    def _read(self, path: str, schema: StructType) -> DataFrame:
        df = self._spark.read.schema(schema).parquet(path)
        return df.filter(F.col("load") < self._finished_loads()).drop("load")


def ingest_feed_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest new raw monthly return files and quarantine malformed lines."""
    returns = LoadedReturns(spark, output_folder(spark, output_dir))
    returns.load(Inputs(spark, data_dir).table("feed_file_lines", schemas.FILE_LINES))
    return returns.read()


def validate_feeds(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    spec: ChartSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Write valid rows from both feeds, quarantine the rest, and count errors by type and date."""
    output_path = output_folder(spark, output_dir)
    validated = (
        Inputs(spark, data_dir).timed_feeds().withColumn("status", row_status(spec))
    )
    is_valid = F.col("status") == "ok"
    accepted = replace_table(validated.filter(is_valid), f"{output_path}/valid_feed")
    rejected = replace_table(
        validated.filter(~is_valid), f"{output_path}/valid_feed_quarantine"
    )
    return status_counts(accepted.unionByName(rejected))


class FeedValues:
    """A table with one value per cell key, updated by merging batches of corrections.

    The initial values and the full correction log are stored separately. A merge rebuilds only the
    affected partitions from those two sources, so an interrupted merge cannot lose data.
    """

    def __init__(self, spark: SparkSession, output_dir: str) -> None:
        path = f"{output_dir}/feed_values"
        partition = quarter_slice_partition(slice_count(spark, path), "org_code")
        values = cell_values(empty_table(spark, schemas.FEED))
        corrections = empty_table(spark, schemas.CORRECTIONS)
        merged = merge_corrections(values, corrections)
        rejected = rejected_corrections(corrections)
        self._ledger = Ledger(f"{path}_corrections", corrections, partition)
        self._starting = PartitionedTable(
            spark, f"{path}_start", values.schema, partition
        )
        self._quarantine = PartitionedTable(
            spark, f"{path}_quarantine", rejected.schema, partition
        )
        self._merged = PartitionedTable(spark, path, merged.schema, partition)

    def start(self, feed: DataFrame) -> None:
        """Initialise each cell to its maximum value and reapply previously merged corrections."""
        self._starting.replace(cell_values(feed))
        if self._merged.parts():
            self._merged.replace(
                merge_corrections(self._starting.read(), self._ledger.entries())
            )

    def merge(self, corrections: DataFrame) -> DataFrame:
        """Merge a batch of corrections idempotently and return the updated table."""
        if not self._starting.is_complete():
            raise RuntimeError(
                f"{self._merged.path} has to be started before anything is merged"
            )
        self._ledger.post(corrections.to(schemas.CORRECTIONS))
        is_incremental = self._merged.is_complete() and self._merged.parts()
        partitions = self._ledger.unsettled_parts() if is_incremental else None
        changes = self._ledger.entries(partitions)
        self._quarantine.replace(rejected_corrections(changes), partitions)
        self._merged.replace(
            merge_corrections(self._starting.read(partitions), changes), partitions
        )
        self._ledger.settle()
        return self._merged.read()


def merge_feed_corrections(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one value per reporter, measure and date, then apply all upserts and deletes.

    Corrections merged into the same `output_dir` by earlier runs still apply.
    """
    inputs = Inputs(spark, data_dir)
    feed = inputs.feeds()
    corrections = inputs.corrections()
    values = FeedValues(spark, output_folder(spark, output_dir))
    values.start(feed)
    return values.merge(corrections)


def feed_value_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the version history of every value to support point-in-time queries."""
    history = value_history(Inputs(spark, data_dir).timed_feeds())
    return replace_table(history, f"{output_folder(spark, output_dir)}/value_history")


def feed_as_of(
    spark: SparkSession, data_dir: str, moment: datetime = datetime(2023, 4, 1)
) -> DataFrame:
    """Return the latest value of each cell as of `moment`, computed directly from the feeds."""
    loads = timed_loads(Inputs(spark, data_dir).timed_feeds())
    loads_as_of = loads.filter(F.col("loaded_at") <= timestamp_ntz_literal(moment))
    return (
        loads_as_of.groupBy(*CELL_KEY)
        .agg(latest_value().alias("measure_value"))
        .select(*FEED_COLUMNS)
    )
