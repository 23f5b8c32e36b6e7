"""Helpers that build test inputs from tuples, with dates and decimals as strings or numbers."""

from __future__ import annotations

import calendar
from collections.abc import Iterable, Sequence
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType, StructType

from ratechart.operators.rates import with_rate
from ratechart.sources import schemas
from ratechart.spec import DEFAULT_SPEC, ESTIMATE, REGISTER

TABLES = {
    "feed_legacy": schemas.TIMED_FEED,
    "feed_current": schemas.TIMED_FEED,
    "org_hierarchy": schemas.HIERARCHY_VERSIONS,
    "code_crosswalk": schemas.CROSSWALK,
    "org_hierarchy_next": schemas.HIERARCHY_VERSIONS,
    "code_crosswalk_next": schemas.CROSSWALK,
    "org_successions": schemas.SUCCESSIONS,
    "feed_corrections": schemas.CORRECTIONS,
    "feed_file_lines": schemas.FILE_LINES,
    "chart_breaks": schemas.CHART_BREAKS,
    "orders": schemas.ORDERS,
    "customer": schemas.CUSTOMER,
    "nation": schemas.NATION,
    "region": schemas.REGION,
}

_CONVERTERS = {
    "date": date.fromisoformat,
    "timestamp_ntz": datetime.fromisoformat,
    "decimal": Decimal,
}


def make_arrow_table(rows: Iterable[Sequence], schema: StructType) -> pa.Table:
    def cast_value(value: object, data_type: DataType) -> object:
        convert = _CONVERTERS.get(data_type.typeName())
        return value if value is None or convert is None else convert(str(value))

    records = [
        {
            field.name: cast_value(value, field.dataType)
            for field, value in zip(schema, row, strict=True)
        }
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    schema = DataType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def add_file(folder: Path | str, table_name: str, rows: Iterable[Sequence]) -> None:
    """Append the rows to a table as a new Parquet file."""
    path = Path(folder, f"{table_name}.parquet")
    path.mkdir(parents=True, exist_ok=True)
    file_index = len(list(path.iterdir()))
    pq.write_table(
        make_arrow_table(rows, TABLES[table_name]), path / f"part-{file_index}.parquet"
    )


def write_tables(folder: Path, **rows: Iterable[Sequence]) -> str:
    """Write all input tables to a data directory. Tables that are not provided are empty."""
    for table_name in TABLES:
        add_file(folder, table_name, rows.pop(table_name, []))
    assert not rows, f"no such tables: {list(rows)}"
    return str(folder)


def make_report(
    code: str | None,
    snapshot_date: date | str | None,
    denominator: float | None,
    numerator: float | None,
    org_type: str = "CCG",
    loaded_at: datetime | str | None = None,
) -> list[tuple]:
    """Build the denominator and numerator feed rows for one report."""
    return [
        (org_type, code, ESTIMATE, denominator, snapshot_date, loaded_at),
        (org_type, code, REGISTER, numerator, snapshot_date, loaded_at),
    ]


def version(
    code: str,
    board: str = "M1",
    region: str = "T1",
    start: str | None = "2013-04-01",
    end: str | None = None,
    kind: str = DEFAULT_SPEC.unit_kind,
    name: str | None = None,
) -> tuple:
    """Build one row of the versioned hierarchy."""
    parents = (board, f"Board {board}", region, f"Region {region}")
    return (code, name or f"Unit {code}", *parents, kind, start, end)


def month_end(months: int, year: int = 2018) -> date:
    """Return the last day of the month that is `months` months after January of `year`."""
    years, month = divmod(months, 12)
    return date(
        year + years, month + 1, calendar.monthrange(year + years, month + 1)[1]
    )


def make_monthly_points(
    spark: SparkSession,
    year: int = 2018,
    denominator: int = 1000,
    **numerators: Sequence[float | None],
) -> DataFrame:
    """Build monthly points per unit, starting in January of `year`. None skips that month."""
    rows = [
        (code, month_end(month, year), denominator, numerator)
        for code, series in numerators.items()
        for month, numerator in enumerate(series)
        if numerator is not None
    ]
    measures_ddl = "denominator decimal(18,4), numerator decimal(18,4)"
    return with_rate(
        make_df(spark, rows, f"current_code string, snapshot_date date, {measures_ddl}")
    )


def column(rows: DataFrame, name: str, order: str = "snapshot_date") -> list:
    """Collect the values of column `name`, sorted by column `order`."""
    return [row[name] for row in sorted(rows.collect(), key=lambda row: row[order])]
