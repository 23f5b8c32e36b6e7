"""Tests for incremental deduplication across batches using the digest index."""

from __future__ import annotations

import hashlib
import re

import pyarrow.parquet as pq

from ratechart.llm.digest_index import DigestIndex, text_digest
from tests.llm.corpus import documents, preserves_other_columns, prose


def collect_dedup_results(df) -> set[tuple]:
    return {(row.doc_id, row.keep_id, row.group_size, row.kept) for row in df.collect()}


def test_deduplicates_edge_case_rows(spark, tmp_path):
    long_text = prose(0, 200_000)
    rows = [
        (3, "a b"),
        (2, "a \t\n b"),
        (None, "a\x0bb"),
        (4, " a b"),
        (5, None),
        (6, ""),
    ]
    rows += [
        (7, long_text),
        (7, long_text),
        (7, "a b"),
        (8, f"{long_text}."),
        (9, "a\xa0b"),
    ]
    result_df = DigestIndex(spark, str(tmp_path)).add(documents(spark, rows))
    assert collect_dedup_results(result_df) == {
        *((doc_id, 2, 4, doc_id == 2) for doc_id in (2, 3, 7, None)),
        *((doc_id, 5, 2, doc_id == 5) for doc_id in (5, 6)),
        *((doc_id, doc_id, 1, True) for doc_id in (4, 7, 8, 9)),
    }
    assert (
        result_df.filter("doc_id = 2").first().text_sha256
        == hashlib.sha256(b"a b").hexdigest()
    )


def test_deduplicates_new_batches_against_index_idempotently(spark, tmp_path):
    index_dir = tmp_path / "index"
    DigestIndex(spark, str(index_dir), buckets=3).add(
        documents(spark, [(10, "old"), (11, "gone")])
    )
    initial_files = set(index_dir.rglob("part-*"))

    batch_df = documents(
        spark, [(1, "old"), (2, "new"), (2, "new"), (3, "new"), (4, "other")]
    )
    index = DigestIndex(spark, str(index_dir), buckets=99)
    expected = {(1, 10, 1, False), (2, 2, 2, True), (3, 2, 2, False), (4, 4, 1, True)}
    assert index.buckets == 3
    assert collect_dedup_results(index.add(batch_df)) == expected

    # Simulate an interrupted append by deleting one of the new part files.
    min(set(index_dir.rglob("part-*")) - initial_files).unlink()
    deduped_rows = index.deduplicate(batch_df).collect()
    assert sorted(row.doc_id for row in deduped_rows) == [
        2,
        4,
    ] and preserves_other_columns(deduped_rows)
    assert sum(pq.read_table(file).num_rows for file in index_dir.rglob("part-*")) == 4

    compacted_index = index.compacted(str(tmp_path / "compact"), buckets=1)
    (file,) = (tmp_path / "compact").rglob("part-*")
    digests = pq.read_table(file)["digest"].to_pylist()
    assert len(digests) == 4 and digests == sorted(digests)
    assert collect_dedup_results(compacted_index.add(batch_df)) == expected
    assert not [table for table in spark.catalog.listTables() if "digest" in table.name]


def test_bucketed_join_does_not_shuffle_index(spark, tmp_path):
    index = DigestIndex(spark, str(tmp_path), buckets=4)
    docs = documents(spark, [(1, "a")])
    index.add(docs)
    with index.table() as table_name:
        batch_df = docs.select(text_digest().alias("digest"))
        unmatched_df = batch_df.join(
            spark.table(table_name).hint("merge"), "digest", "left_anti"
        )
        plan = unmatched_df._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"SortMergeJoin.*LeftAnti", plan) and "Bucketed: true" in plan
    assert plan.count("Exchange hashpartitioning") == 1
