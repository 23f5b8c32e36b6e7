"""Exact deduplication against a persistent index of all previously seen texts.

The index is a Parquet table, bucketed and sorted by digest. Each incoming batch is checked against
it with a sort-merge anti-join that shuffles only the batch, and new digests are appended. Only
built-in expressions are used, and duplicates are identified without shuffling any text.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratechart.llm.documents import document_key, keep_documents, sanitize_text
from ratechart.llm.scratch import scratch_tables
from ratechart.operators.joins import join_splittable
from ratechart.sources.folders import glob_paths
from ratechart.sources.tables import materialize

# Matches any whitespace run except a single space, which is already normalised.
_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"

# Parquet files do not store the bucket count, so it is encoded in the directory name.
_FOLDER_PREFIX = "buckets-"


def text_digest() -> Column:
    """Return the text's 32-byte SHA-256 digest after collapsing whitespace runs to one space."""
    return F.unhex(
        F.sha2(F.regexp_replace(sanitize_text(), _WHITESPACE_PATTERN, " "), 256)
    )


class DigestIndex:
    """Persistent index mapping each text digest to the doc_id of its canonical document.

    The index is stored in a directory, needs no metastore, and supports one writer at a time.

    Args:
        buckets: Number of buckets for a new index; ignored for an existing one. Allow one bucket
            per five million texts at the index's eventual size. Defaults to the session's
            number of shuffle partitions.
    """

    def __init__(
        self, spark: SparkSession, location: str, buckets: int | None = None
    ) -> None:
        existing_paths = glob_paths(
            spark, posixpath.join(location, f"{_FOLDER_PREFIX}*")
        )
        if existing_paths:
            buckets = int(existing_paths[0].rpartition(_FOLDER_PREFIX)[2])
        self.spark = spark
        self.buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        self._folder = posixpath.join(location, f"{_FOLDER_PREFIX}{self.buckets}")

    def add(self, docs: DataFrame) -> DataFrame:
        """Index a batch's new texts and return the deduplication result for each document.

        An already indexed text keeps its canonical document. Among new duplicates, the one with
        the smallest doc_id is kept. The operation is idempotent: retrying a batch, even after a
        partial failure, appends only the missing digests and returns the same results.

        Returns:
            One row per distinct document, with doc_id, keep_id, group_size (the number of
            documents in this batch with the same digest, including itself), kept and text_sha256.
        """
        return self._verdicts(docs).drop("doc")

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Index a batch as `add` does, and return one full row per retained document."""
        return keep_documents(docs, self._verdicts(docs).filter("kept"))

    def compacted(self, location: str, buckets: int | None = None) -> DigestIndex:
        """Copy the index to a new location, compacting per-batch files into one per bucket."""
        new_index = DigestIndex(self.spark, location, buckets or self.buckets)
        with self.table() as source, new_index.table() as target:
            new_index._append_unseen(self.spark.table(source), target)
        return new_index

    @contextmanager
    def table(self) -> Iterator[str]:
        """Register the index in the session catalog, yield its table name, and drop it on exit."""
        name = f"digest_index_{uuid.uuid4().hex}"
        self.spark.sql(
            f"CREATE TABLE {name} (digest BINARY, keep_id BIGINT, keep_version BIGINT) "
            f"USING parquet CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS "
            "LOCATION {folder}",
            folder=self._folder,
        )
        try:
            yield name
        finally:
            # The table is external, so dropping it does not delete the data files.
            self.spark.sql(f"DROP TABLE {name}")

    def _verdicts(self, docs: DataFrame) -> DataFrame:
        digests_df = docs.select(
            document_key().alias("doc"), text_digest().alias("digest")
        )
        digests_df = materialize(digests_df.distinct())
        with scratch_tables(self.spark) as store, self.table() as table_name:
            groups_df = store(
                digests_df.groupBy("digest").agg(
                    F.min("doc").alias("first"), F.count("*").alias("group_size")
                )
            )
            self._append_unseen(
                groups_df.select("digest", "first.doc_id", "first.version"), table_name
            )
            index_df = self.spark.table(table_name).hint("merge")
            canonical_df = materialize(groups_df.drop("first").join(index_df, "digest"))
        is_canonical = F.col("doc.doc_id").eqNullSafe(F.col("keep_id")) & (
            F.col("doc.version") == F.col("keep_version")
        )
        return join_splittable(digests_df, canonical_df, ["digest"]).select(
            "doc",
            "doc.doc_id",
            "keep_id",
            "group_size",
            is_canonical.alias("kept"),
            F.lower(F.hex("digest")).alias("text_sha256"),
        )

    def _append_unseen(self, entries_df: DataFrame, table_name: str) -> None:
        # Repartition to match the index's bucketing so the join and write need no further shuffle.
        bucketed_df = entries_df.repartition(self.buckets, "digest")
        new_df = bucketed_df.join(
            self.spark.table(table_name).hint("merge"), "digest", "left_anti"
        )
        new_df.write.insertInto(table_name)
