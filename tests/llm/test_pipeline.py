"""Tests that each pipeline stage removes only the content it targets."""

from __future__ import annotations

from unittest.mock import Mock

import pandas as pd
import pytest

import corpus_pipeline
from tests.llm.corpus import (
    documents,
    perturb_text,
    preserves_other_columns,
    prose,
    shouting,
    write_corpus,
)

NOTICE = "\n".join(prose(("notice", line), 6) for line in range(3))
ITEM = prose("item", 30)
TEXTS = {
    doc_id: (prose if doc_id % 3 else shouting)(doc_id, 150) for doc_id in range(90)
}
CLEAN_DOC_IDS = {doc_id for doc_id in TEXTS if doc_id % 3}
TEXTS |= {
    100: f"{prose(100, 150)}\n{NOTICE}",
    101: f"{NOTICE}\n{prose(101, 150)}",
    102: f"{prose(100, 150)}\n{NOTICE}",
    103: perturb_text(TEXTS[1], 0, 1),
    104: f"{prose(104, 80)} {ITEM} {prose(-104, 80)}",
    105: None,
    106: prose(106, 3000),
}


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory) -> str:
    return write_corpus(
        tmp_path_factory.mktemp("corpus"),
        documents=[
            (doc_id, text, "xx", None, text and len(text))
            for doc_id, text in TEXTS.items()
        ],
        labels=[(doc_id, int(doc_id in CLEAN_DOC_IDS)) for doc_id in range(90)],
        benchmark=[(1, ITEM)],
    )


def test_applies_every_stage_and_skips_completed_stages_on_rerun(
    spark, corpus_dir, tmp_path, monkeypatch
):
    manifest = corpus_pipeline.run(spark, corpus_dir, str(tmp_path)).toPandas()
    stage_outputs = [
        pd.read_parquet(tmp_path / name) for name, _ in corpus_pipeline.STAGES
    ]
    assert [set(output.doc_id) ^ CLEAN_DOC_IDS for output in stage_outputs] == [
        {100, 101, 102, 103, 104, 106},
        {100, 101, 103, 104, 106},
        {100, 101, 104, 106},
        {100, 101, 106},
        {100, 101, 106},
    ]
    for output in stage_outputs[:-1]:
        assert list(output) == ["doc_id", "text", "lang", "source", "n_chars"]
        assert (output.n_chars == output.text.str.len()).all()
    assert stage_outputs[-2].set_index("doc_id").text[101] == prose(101, 150)
    assert (
        manifest.groupby("doc_id").length.transform("sum") == manifest.doc_tokens
    ).all()

    (tmp_path / "packing" / "_SUCCESS").unlink()
    completed_stages = [
        (name, Mock(side_effect=AssertionError))
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [*completed_stages, corpus_pipeline.STAGES[-1]]
    )
    assert corpus_pipeline.run(spark, corpus_dir, str(tmp_path)).count() == len(
        manifest
    )


@pytest.mark.parametrize(
    ("stage", "kept"),
    [
        (corpus_pipeline.keep_good_quality, 3),
        (corpus_pipeline.cut_repeated_lines, 5),
        (corpus_pipeline.keep_one_of_near_copies, 4),
        (corpus_pipeline.drop_benchmark_quotations, 5),
    ],
)
def test_stage_handles_edge_case_rows_and_preserves_schema(
    spark, corpus_dir, stage, kept
):
    rows = [(1, None), (2, ""), (None, TEXTS[1]), (3, TEXTS[2]), (3, TEXTS[2])]
    docs = documents(spark, rows).selectExpr(
        "*", "'x' AS predicted", "'x' AS n_removed_lines"
    )
    result_df = stage(spark, docs, corpus_dir)
    result_rows = result_df.where("predicted = 'x' AND n_removed_lines = 'x'").collect()
    assert (
        result_df.dtypes == docs.dtypes
        and len(result_rows) == kept
        and preserves_other_columns(result_rows)
    )
