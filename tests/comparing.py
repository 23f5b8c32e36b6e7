"""Helpers for comparing a job's output with its reference SQL query or with another run."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from ratechart.definitions import load_sql


def run_sql(sql: str, data_dir: str | Path) -> pa.Table:
    """Run a query in DuckDB, with each Parquet table in `data_dir` registered as a view."""
    connection = duckdb.connect()
    try:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        return pa.table(connection.sql(sql))
    finally:
        connection.close()


def run_reference_query(name: str, data_dir: str | Path) -> pd.DataFrame:
    """Run the named reference query, casting decimals to floats for brute-force calculations."""
    table = run_sql(load_sql(name), data_dir)
    decimal_columns = [
        field.name for field in table.schema if pa.types.is_decimal(field.type)
    ]
    return table.to_pandas().astype(dict.fromkeys(decimal_columns, float))


def assert_matches_reference(df: DataFrame, name: str, data_dir: str | Path) -> None:
    assert_same_rows(df, run_sql(load_sql(name), data_dir))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal columns, types and rows, ignoring row order and floating-point error."""
    actual = _sorted(actual)
    expected = _sorted(expected)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        mismatches = _differences(actual[name], expected[name])
        if mismatches.any():
            row_index = int(mismatches.argmax())
            raise AssertionError(
                f"{name} differs in {mismatches.sum()} of {len(mismatches)} rows, first in\n"
                f"{actual.slice(row_index, 1).to_pylist()}, expected\n"
                f"{expected.slice(row_index, 1).to_pylist()}"
            )


def _sorted(data: DataFrame | pa.Table) -> pa.Table:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    exact_columns = [
        field.name for field in table.schema if not pa.types.is_floating(field.type)
    ]
    keys = {name: table[name] for name in exact_columns}
    keys |= {
        name: pc.round(table[name], 7)
        for name in table.column_names
        if name not in exact_columns
    }
    return table.take(
        pc.sort_indices(pa.table(keys), [(name, "ascending") for name in keys])
    )


def _differences(actual: pa.ChunkedArray, expected: pa.ChunkedArray) -> np.ndarray:
    both_null = pc.and_(actual.is_null(), expected.is_null()).to_numpy()
    if pa.types.is_floating(actual.type):
        equal = np.isclose(actual.to_numpy(), expected.to_numpy(), rtol=1e-9, atol=1e-9)
    else:
        equal = pc.equal(actual, expected).fill_null(False).to_numpy()
    return ~(both_null | equal)
