"""The foreachBatch runner that applies a stream's micro-batches to a table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame


def catch_up(
    stream: DataFrame, path: str, process_batch: Callable[[DataFrame, int], None]
) -> None:
    """Call `process_batch` on every pending micro-batch for the table at `path`, then stop.

    After a failure, Spark replays the unfinished batch with the same rows and batch ID.
    """
    query = (
        stream.writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", f"{path}_progress")
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
