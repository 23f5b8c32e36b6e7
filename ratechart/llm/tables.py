"""Schemas and a validating reader for the tables in a corpus directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ratechart.sources.inputs import Inputs

SCHEMAS = {
    "documents": "doc_id long, text string",
    "labels": "doc_id long, quality int",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
    "conversations": "conv_id long, turn long, role string, text string",
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table's declared columns. Raise SchemaError if any is missing or has the wrong type."""
    return Inputs(spark, data_dir).table(name, StructType.fromDDL(SCHEMAS[name]))
