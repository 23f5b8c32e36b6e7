"""Tests for sequence packing: token, segment and loss-token limits, padding and round trips."""

from __future__ import annotations

import os
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ratechart.llm import jobs
from ratechart.llm.packing import (
    SequenceLimits,
    assemble_sequences,
    fill_sequences,
    pack_examples,
)
from ratechart.llm.tokens import (
    ID_TYPE,
    Tokenizer,
    tokenize_documents,
    extract_exchanges,
    tokenize_instructions,
)
from tests.building import make_df
from tests.comparing import assert_same_rows
from tests.llm.corpus import documents, prose


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file()


def make_reference_encoder(filename: str):
    reference_tokenizer = tokenizers.Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], filename)
    )
    return lambda text: reference_tokenizer.encode(
        text or "", add_special_tokens=False
    ).ids


@pytest.fixture(scope="module")
def plain_ids():
    return make_reference_encoder("byte_bpe_50k.json")


EDGE_CASE_FRAGMENTS = st.sampled_from(
    [*"a \n\xa0\x1c\x85", "  ", "'s", "'LL", "<|endoftext|>"]
)


@settings(max_examples=500, deadline=None, derandomize=True, database=None)
@given(st.lists(st.text(max_size=4) | EDGE_CASE_FRAGMENTS).map("".join))
def test_token_ids_match_reference_tokenizer(tokenizer, plain_ids, text):
    assert tokenizer.encode(text).tolist() == plain_ids(text)


def test_handles_long_whitespace_run_and_alternate_tokenizer_file(tokenizer, plain_ids):
    text = " " * 1_100_000 + "a"
    assert tokenizer.encode(text).tolist() == plain_ids(text)
    filename, text = "word_bpe_49k.json", "Two words"
    assert Tokenizer.from_file(filename).encode(
        text
    ).tolist() == make_reference_encoder(filename)(text)


def test_dot_product_heuristic_pairs_complementary_examples():
    demands = np.array([[5, 1, 5], [5, 1, 4], [5, 1, 2], [5, 1, 1]])
    sequence_ids, offsets = fill_sequences(demands, np.array([10, 4, 6]))
    assert sequence_ids.tolist() == [0, 1, 1, 0] and offsets.tolist() == [0, 0, 5, 5]
    with pytest.raises(ValueError, match="does not fit"):
        fill_sequences(demands, np.array([10, 4, 4]))


def test_manifest_covers_every_token_once_with_little_padding(
    spark, sample_dir, plain_ids
):
    texts = pd.read_parquet(f"{sample_dir}/documents.parquet").set_index("doc_id").text
    manifest = jobs.packing_manifest(spark, sample_dir).toPandas()
    assert set(manifest.doc_id) == set(texts.index)
    for doc_id, chunks in manifest.sort_values("start").groupby("doc_id"):
        ids = np.array([*plain_ids(texts[doc_id]), 1], ID_TYPE)
        assert [*chunks.start, len(ids)] == [0, *chunks.length.cumsum()]
        assert set(chunks.doc_tokens) == {len(ids)}
        assert list(chunks.ids_crc32) == [
            zlib.crc32(chunk) for chunk in np.split(ids, chunks.start[1:])
        ]
    for _, chunks in manifest.sort_values("offset").groupby("sequence_id"):
        assert list(chunks.offset) == list(chunks.length.cumsum() - chunks.length)
        assert chunks.length.sum() <= 2048
    assert manifest.length.sum() > 0.99 * 2048 * manifest.sequence_id.nunique()


def test_edge_case_documents_round_trip_through_packing(spark, tokenizer, plain_ids):
    rows = [(1, None), (2, ""), (None, "x y"), (3, "a"), (3, "a"), (4, prose(0, 5000))]
    limits = SequenceLimits(tokens=64, segments=3, loss_tokens=64)
    chunks_df = tokenize_documents(documents(spark, rows), tokenizer, limits.tokens)
    colliding_df = chunks_df.withColumns({"offset": F.lit("x"), "pool": F.lit("mine")})
    packed_df = pack_examples(colliding_df, ["doc_id", "start"], limits, pool_size=50)
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, ID_TYPE).tolist()
        for row in assemble_sequences(packed_df, limits, pad_id=7).collect()
    }
    assert {len(ids) for ids in sequences.values()} == {64}

    unpacked = {doc_id: [] for doc_id, _ in rows}
    for row in sorted(
        packed_df.where("pool = 'mine'").collect(), key=lambda row: row.start
    ):
        unpacked[row.doc_id] += sequences[row.sequence_id][
            row.offset : row.offset + row.length
        ]
    assert unpacked == {
        doc_id: [*plain_ids(text), 1] * rows.count((doc_id, text))
        for doc_id, text in rows
    }


def test_instruction_packing_respects_limits_and_is_partition_invariant(
    spark, tokenizer
):
    # Synthetic prompts and responses.
    rows = [(i, prose(i, i % 37), prose(-i, i % 11) or None) for i in range(600)]
    examples_df = make_df(
        spark, rows, "example_id long, prompt string, response string"
    )
    limits = SequenceLimits(tokens=512, segments=6, loss_tokens=128)
    key_columns = ["example_id", "start"]
    packed_df = pack_examples(
        tokenize_instructions(examples_df, tokenizer, 512), key_columns, limits, 200
    )
    repartitioned_df = tokenize_instructions(examples_df.repartition(5), tokenizer, 512)
    assert_same_rows(
        pack_examples(repartitioned_df, key_columns, limits, 200), packed_df
    )

    chunks = packed_df.toPandas().sort_values("example_id")
    assert list(chunks.loss_tokens) == [
        len(tokenizer.encode(row[2] or "")) + 1 for row in rows
    ]
    usage = chunks.assign(segments=1).groupby("sequence_id")[
        ["length", "segments", "loss_tokens"]
    ]
    utilization = usage.sum() / [512, 6, 128]
    assert utilization.max(axis=None) <= 1 and utilization.mean().max() > 0.85


def test_extracts_exchanges_from_edge_case_turns(spark):
    # Synthetic chat turns.
    turns = [
        (1, 0, "system", "s"),
        (1, 1, "user", "b"),
        (1, 1, "user", "a"),
        (1, 3, None, "c"),
    ]
    turns += [(1, 2, "assistant", "x")] * 2 + [(1, 4, "assistant", None)]
    turns += [
        (None, 0, "user", "d"),
        (None, 1, "assistant", "y"),
        (2, None, "assistant", "z"),
    ]
    exchanges_df = extract_exchanges(
        make_df(spark, turns, "conv_id long, turn int, role string, text string")
    )
    assert Counter(map(tuple, exchanges_df.collect())) == {
        ((1, 2), "a", "x"): 2,
        ((1, 4), None, None): 1,
        ((None, 1), None, "y"): 1,
        ((2, None), None, "z"): 1,
    }


def test_packs_all_sample_responses_within_limits(spark, sample_dir, plain_ids):
    turns = pd.read_parquet(f"{sample_dir}/conversations.parquet").query(
        "role == 'assistant'"
    )
    manifest = jobs.instruction_packing_manifest(spark, sample_dir).toPandas()
    assert manifest.groupby(["conv_id", "turn"]).loss_tokens.sum().to_dict() == {
        (row.conv_id, row.turn): len(plain_ids(row.text)) + 1
        for row in turns.itertuples()
    }
    usage = manifest.assign(segments=1).groupby("sequence_id")[
        ["length", "segments", "loss_tokens"]
    ]
    utilization = usage.sum() / [2048, 16, 1536]
    assert utilization.max(axis=None) <= 1 and utilization.mean().max() > 0.9
