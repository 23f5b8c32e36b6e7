"""Readers that validate each input table against its declared schema."""

from __future__ import annotations

import posixpath
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ratechart.sources import schemas
from ratechart.sources.folders import is_folder, glob_paths

# Table names of the legacy and current feeds, keyed by the label used in reports.
FEED_TABLES = {"legacy": "feed_legacy", "current": "feed_current"}

CATALOG_PREFIX = "catalog:"


@dataclass(frozen=True)
class Inputs:
    """Reader for tables stored in `data_dir` as <name>.parquet, either a file or a directory.

    Set `data_dir` to "catalog:<schema>", e.g. "catalog:returns", to read catalog tables instead.
    """

    spark: SparkSession
    data_dir: str

    def table(self, name: str, schema: StructType) -> DataFrame:
        """Read a table's declared columns, raising SchemaError if any is missing or mistyped."""
        return schemas.conform_to_schema(self.whole_table(name), schema, name)

    def whole_table(self, name: str) -> DataFrame:
        """Read all columns of a table without schema validation."""
        if self._is_catalog():
            return self.spark.table(self._qualified(name))
        return self.spark.read.parquet(self._path(name))

    def stream(
        self, name: str, schema: StructType, files_per_batch: int | None = None
    ) -> DataFrame:
        """Read a table as a file stream, validating the schema of any existing files."""
        # By default Spark skips files that are over a week older than the newest file seen.
        reader = self.spark.readStream.option("maxFileAge", "36500d")
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        if self._is_catalog():
            return schemas.conform_to_schema(
                reader.table(self._qualified(name)), schema, name
            )

        path = self._path(name)
        is_file = not is_folder(self.spark, path)
        has_files = is_file or glob_paths(self.spark, f"{path}/[^_.]*")
        reader = reader.schema(
            self.spark.read.parquet(path).schema if has_files else schema
        )
        # The file source requires a directory or a glob, so pass a single file as a glob.
        stream_df = reader.parquet(self._path(f"{{{name}}}") if is_file else path)
        return schemas.conform_to_schema(stream_df, schema, name)

    def feed(self, label: str, schema: StructType = schemas.FEED) -> DataFrame:
        """Read the "legacy" or "current" feed."""
        return self.table(FEED_TABLES[label], schema)

    def feeds(self, schema: StructType = schemas.FEED) -> DataFrame:
        """Union both feeds, adding a `feed` column that identifies each row's source."""
        legacy, current = (
            self.feed(label, schema).withColumn("feed", F.lit(label))
            for label in FEED_TABLES
        )
        return legacy.unionByName(current)

    def timed_feeds(self) -> DataFrame:
        """Read both feeds with each row's load timestamp."""
        return self.feeds(schemas.TIMED_FEED)

    def crosswalk(self) -> DataFrame:
        """Read the direct mapping from reported codes to current codes."""
        return self.table("code_crosswalk", schemas.CROSSWALK)

    def hierarchy(self) -> DataFrame:
        """Read organisations with their parents and the end date of each version."""
        return self.table("org_hierarchy", schemas.HIERARCHY)

    def hierarchy_versions(self) -> DataFrame:
        """Read the hierarchy with the start and end dates of each version."""
        return self.table("org_hierarchy", schemas.HIERARCHY_VERSIONS)

    def successions(self) -> DataFrame:
        """Read the table of mergers, splits and closures."""
        return self.table("org_successions", schemas.SUCCESSIONS)

    def corrections(self) -> DataFrame:
        """Read the change records that upsert or delete individual feed values."""
        return self.table("feed_corrections", schemas.CORRECTIONS)

    def _is_catalog(self) -> bool:
        return str(self.data_dir).startswith(CATALOG_PREFIX)

    def _qualified(self, name: str) -> str:
        return f"{self.data_dir.removeprefix(CATALOG_PREFIX)}.{name}"

    def _path(self, name: str) -> str:
        return posixpath.join(self.data_dir, f"{name}.parquet")
