"""Test input schema validation, table writes and output folder management."""

from __future__ import annotations

import csv
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from ratechart.sources import schemas, tables
from ratechart.sources.folders import (
    is_folder,
    output_folder,
    shared_folder,
    staging_folder,
)
from ratechart.sources.ledger import Ledger
from ratechart.sources.partitioned import (
    PartitionedTable,
    quarter_slice_partition,
    slice_count,
)
from tests.building import column, make_df
from tests.comparing import assert_same_rows

DATED_SCHEMA = "snapshot_date date, value int"


def test_schema_error_lists_all_mismatches(spark):
    df = tables.empty_table(spark, schemas.FEED).drop("measure")
    df = df.withColumn("measure_value", F.lit("1").cast("decimal(20,6)"))
    with pytest.raises(
        schemas.SchemaError, match="measure is missing; column measure_value is"
    ):
        schemas.conform_to_schema(df, schemas.FEED, "feed")


def test_schema_accepts_narrower_types_and_extra_columns(spark):
    df = make_df(
        spark,
        [("extra", "CCG", "A", "M", 7, "2020-01-31 00:00")],
        "remark string, ORG_TYPE string, org_code string, measure string, measure_value int,"
        " snapshot_date timestamp_ntz",
    )
    expected_df = make_df(spark, [("CCG", "A", "M", 7, "2020-01-31")], schemas.FEED)
    assert_same_rows(schemas.conform_to_schema(df, schemas.FEED, "feed"), expected_df)


def test_create_append_and_replace_table(spark, tmp_path):
    path = str(tmp_path / "table")
    df = make_df(spark, [("a", "b")], "one string, two string")
    tables.create_table(df, path)
    with pytest.raises(AnalysisException):
        tables.create_table(df, path)
    assert (
        tables.append_to_table(df.toDF("two", "one"), path).collect()
        == df.collect() * 2
    )
    assert tables.get_or_create_table(df, path).count() == 2
    assert tables.replace_table(df, path).count() == 1


def test_staging_tables_are_dropped_on_failure(spark):
    with pytest.raises(ZeroDivisionError), staging_folder(spark) as folder:
        tables.create_table(spark.range(1), f"{folder}/stage")
        assert is_folder(spark, folder)
        raise ZeroDivisionError
    assert not is_folder(spark, folder)


def test_output_defaults_to_unique_path_in_shared_folder(spark):
    first = output_folder(spark, None)
    second = output_folder(spark, None)
    assert first != second
    assert first.startswith(shared_folder(spark))


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    session = Mock(**{"conf.get.return_value": None})
    session.sparkContext = Mock(
        master="yarn", **{"getCheckpointDir.return_value": None}
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(session)


def test_shared_folder_creates_checkpoint_dir_in_local_mode():
    session = Mock(**{"conf.get.return_value": None})
    session.sparkContext = Mock(
        master="local[2]", **{"getCheckpointDir.return_value": None}
    )
    folder = shared_folder(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with(folder)
    assert Path(folder).is_dir()


def test_replace_overwrites_or_clears_only_specified_partitions(spark, tmp_path):
    df = make_df(
        spark,
        [("2020-01-31", 1), ("2020-04-30", 2), ("2020-07-31", 3), (None, 4)],
        DATED_SCHEMA,
    )
    table = PartitionedTable(
        spark, str(tmp_path / "table"), df.schema, quarter_slice_partition(1, "value")
    )
    table.replace(df)
    untouched_files = set(tmp_path.glob("table/part=20203-0/*"))

    table.replace(
        make_df(spark, [("2020-02-29", 5)], DATED_SCHEMA),
        {"20201-0", "20202-0", "20214-0"},
    )
    assert column(spark.read.parquet(table.path), "value", "value") == [3, 4, 5]
    assert column(table.read({"0-0", "20201-0"}), "value", "value") == [4, 5]
    assert (
        untouched_files
        and set(tmp_path.glob("table/part=20203-0/*")) == untouched_files
    )
    table.replace(df.filter("value = 1"))
    assert table.parts() == {"20201-0"}


def test_slice_count_is_pinned_on_first_run(spark, configure, tmp_path):
    for partitions in ("3200", "8"):
        configure({"spark.sql.shuffle.partitions": partitions})
        assert slice_count(spark, str(tmp_path / "table")) == 100


def test_ledger_deduplicates_batches_and_compacts_entries(spark, tmp_path):
    df = make_df(spark, [("2020-01-31", 1), ("2021-12-31", 10)], DATED_SCHEMA)
    partition_expr = F.year("snapshot_date").cast("string")
    aggregations = {"value": F.sum("value")}
    ledger = Ledger(str(tmp_path), df, partition_expr, aggregations)
    for batch_id in (0, 0, 1, 1, 2, 3):
        ledger.post(df, batch_id)
    assert ledger.unsettled_parts() is None
    ledger.settle()
    for batch_id in (4, 5, 6):
        ledger.post(df.filter("value = 1"), batch_id)
        assert ledger.latest()[1] == {"2020"}
    assert column(ledger.read(), "value") == [7, 40]
    assert ledger.entries().count() == 5 and ledger.unsettled_parts() == {
        "2020",
        "2021",
    }
    ledger.restart(df)
    assert column(ledger.read(), "value") == [1, 10]
