"""Tests for the compression-based quality classifier, evaluated on held-out labels."""

from __future__ import annotations

import zlib

import pandas as pd
import pytest

from ratechart.llm import jobs
from ratechart.llm.quality import fit_classifier, score_quality
from tests.building import make_df
from tests.llm.corpus import (
    documents,
    preserves_other_columns,
    prose,
    shouting,
    write_corpus,
)

LABELS_SCHEMA = "doc_id long, quality int"
TEXTS = [
    (doc_id, (prose if doc_id % 3 else shouting)(doc_id, 150)) for doc_id in range(120)
]
TRUE_LABELS = [(doc_id, int(doc_id % 3 > 0)) for doc_id, _ in TEXTS]


def test_classifier_is_accurate_and_calibrated_on_held_out_documents(spark, sample_dir):
    scores = jobs.quality_scores(spark, sample_dir).toPandas()
    assert scores.score.between(0, 1).all()
    assert (scores.predicted == (scores.score >= 0.3)).all()
    assert list(scores.held_out) == [
        zlib.crc32(b"%d" % i) % 5 == 0 for i in scores.doc_id
    ]

    labelled = scores.merge(pd.read_parquet(f"{sample_dir}/labels.parquet"))
    assert labelled[labelled.quality == 1].predicted.mean() > 0.99
    held_out = labelled[labelled.held_out]
    assert (held_out.predicted == held_out.quality).mean() > 0.95
    assert (
        (held_out.score - held_out.quality) ** 2
    ).mean() < held_out.quality.var() / 4


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path_factory):
    def train(labels):
        rows = [(doc_id, text, None, None, None) for doc_id, text in TEXTS]
        corpus_dir = write_corpus(
            tmp_path_factory.mktemp("corpus"), documents=rows, labels=labels
        )
        return jobs.quality_classifier(spark, corpus_dir)

    flipped_labels = [
        (i, label ^ (zlib.crc32(b"%d" % i) % 5 == 0)) for i, label in TRUE_LABELS
    ]
    assert train(flipped_labels[::-1]) == train(TRUE_LABELS)


def test_handles_edge_case_documents_and_labels(spark):
    edge_labels = [(0, 1), (1, None), (None, 1), (2, 7), (4, 1), (999, 0), (200, 1)]
    good = prose("new", 200)
    bad = shouting("new", 200)
    edge_docs = [
        (200, None),
        (201, ""),
        (None, good),
        (202, good),
        (202, good),
        (202, bad),
    ]
    edge_docs += [
        (203, f"{good} {shouting('long', 200_000)}"),
        (204, f"{bad} {prose('long', 200_000)}"),
    ]
    labels = make_df(spark, TRUE_LABELS + edge_labels, LABELS_SCHEMA)
    classifier = fit_classifier(
        documents(spark, TEXTS + edge_docs), labels, max_examples=30
    )

    rows = score_quality(documents(spark, edge_docs), classifier).collect()
    assert preserves_other_columns(rows)
    assert {row.score for row in rows if not row.text} == {0.0}
    assert len({row.score for row in rows if row.text == good}) == 1
    predictions = {row.text: row.predicted for row in rows}
    assert [predictions[text] for _, text in edge_docs] == [0, 0, 1, 1, 1, 0, 0, 1]


def test_single_class_training_predicts_smoothed_prior(spark):
    labels = make_df(spark, [(1, 1), (2, 1)], LABELS_SCHEMA)
    classifier = fit_classifier(documents(spark, TEXTS), labels)
    assert [classifier.score(text) for text in (b"a", b"b c")] == pytest.approx(
        [0.75, 0.75]
    )
