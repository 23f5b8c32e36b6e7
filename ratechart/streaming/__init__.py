"""Streaming jobs that incrementally update a table as new files arrive.

Each call processes all data that has arrived since the previous call, in micro-batches, and returns
the resulting table. Call it again with the same `output_dir` to resume, including after a failure.

Rows can arrive over a year late and must still be counted, so no watermark could safely evict
state. State is therefore kept in a compacted Parquet `Ledger` rather than in executor memory, and
each batch recomputes only the keys that it changes.
"""
