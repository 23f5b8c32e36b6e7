"""Fault injection helpers that simulate a cluster failure in the middle of a job."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from pathlib import Path
from unittest.mock import patch

from pyspark.sql import DataFrameWriter


class Stopped(Exception):
    """Raised to simulate a job failure."""


@contextmanager
def stop_at_write(number: int) -> Iterator[None]:
    """Raise `Stopped` on the given Parquet write (1-based), leaving partial output.

    Any overwritten data is lost, and one new part file and the _SUCCESS marker are deleted.
    """
    original_write = DataFrameWriter.parquet
    write_counter = count(1)

    def failing_write(writer: DataFrameWriter, path: str) -> None:
        existing_files = set(Path(path).rglob("part-*"))
        original_write(writer, path)
        if next(write_counter) == number:
            new_files = sorted(set(Path(path).rglob("part-*")) - existing_files)
            for file in [*new_files[:1], Path(path, "_SUCCESS")]:
                file.unlink(missing_ok=True)
            raise Stopped

    with patch.object(DataFrameWriter, "parquet", failing_write):
        yield
