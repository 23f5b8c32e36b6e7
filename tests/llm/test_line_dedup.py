"""Tests that line deduplication removes only repeat occurrences of three-line spans."""

from __future__ import annotations

import random
from collections import Counter

from ratechart.llm import jobs
from ratechart.llm.definitions import load_sql_definitions
from ratechart.llm.line_dedup import remove_repeated_lines
from tests.comparing import assert_same_rows, run_sql
from tests.llm.corpus import documents, preserves_other_columns, write_corpus


def test_removes_duplicate_three_line_spans(spark):
    cases = [
        (1, "a\nb\nc\nd", "a\nb\nc\nd"),
        (2, "x\na\nb\nc\nd\ny", "x\ny"),
        (3, "a\nb\nz\nc\nd", "a\nb\nz\nc\nd"),
        (4, "\n a \r\n\n\tb\nc\n", "\n"),
        (5, "p\nq\nr\n-\np\nq\nr", "p\nq\nr\n-"),
        (6, "a\nb", "a\nb"),
        (7, "b\nc\nd", ""),
        (8, "", ""),
        (9, None, None),
        (10, "k\nl\nm", "k\nl\nm"),
        (10, "k\nl\nm", "k\nl\nm"),
        (10, "u\na\nb\nc", "u"),
        (None, "k\nl\nm\nn", "n"),
        (11, "ab\nc\nd", "ab\nc\nd"),
        (12, "a\nbc\nd", "a\nbc\nd"),
    ]
    result_df = remove_repeated_lines(documents(spark, [case[:2] for case in cases]))
    rows = result_df.collect()
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(
        case[::2] for case in cases
    )
    assert {(row.n_lines, row.n_removed_lines) for row in rows if row.doc_id == 2} == {
        (6, 4)
    }
    assert preserves_other_columns(rows)
    assert "Python" not in result_df._jdf.queryExecution().executedPlan().toString()


def test_dense_overlaps_match_reference_sql(spark, tmp_path):
    rng = random.Random(0)
    texts = [
        "\n".join(rng.choices([*"abcdefgh", "", " a"], k=n % 25)) for n in range(150)
    ]
    rows = [
        (doc_id, text, None, None, None) for doc_id, text in enumerate([*texts, None])
    ]
    corpus_dir = write_corpus(tmp_path, documents=rows)
    expected = run_sql(
        load_sql_definitions()["texts_without_repeated_lines"], corpus_dir
    )
    assert_same_rows(jobs.texts_without_repeated_lines(spark, corpus_dir), expected)


def test_deduplicates_long_text_without_truncation(spark):
    lines = [f"line {i}" for i in range(60_000)]
    edited_lines = [line if i % 5 else f"new {line}" for i, line in enumerate(lines)]
    docs = documents(spark, [(1, "\n".join(lines)), (2, "\n".join(edited_lines))])
    actual = {
        row.doc_id: row.text.split("\n")
        for row in remove_repeated_lines(docs).collect()
    }
    assert actual == {1: lines, 2: edited_lines[::5]}
