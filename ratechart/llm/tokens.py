"""Tokenize documents and instruction data into chunks that fit the maximum sequence length."""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
import tokenizers
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ratechart.llm.documents import sanitize_text
from ratechart.llm.per_text import share
from ratechart.operators.joins import join_splittable

# Token ids are stored in binary columns as little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")

_PIECE_SCHEMA = (
    "start long, length long, loss_tokens long, total_tokens long, ids binary"
)
_TOKENS_PER_BATCH = 2**20

# Pre-tokenization regex that a byte-level tokenizer applies before BPE merges.
_BYTE_LEVEL_SPLIT = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)


class Tokenizer:
    """Wrapper for a `tokenizers` JSON definition that encodes without adding special tokens.

    Plain byte-level BPE definitions run on tiktoken instead, which produces the same ids in about
    a quarter of the time.
    """

    def __init__(self, definition: str) -> None:
        self._definition = definition

    @classmethod
    def from_file(
        cls, filename: str = "byte_bpe_50k.json", folder: str | None = None
    ) -> Tokenizer:
        """Load a tokenizer from a local directory, which defaults to $TOKENIZER_DIR."""
        return cls(
            Path(folder or os.environ["TOKENIZER_DIR"], filename).read_text(
                encoding="utf-8"
            )
        )

    def encode(self, text: str) -> np.ndarray:
        """Return the token ids of the text, without truncation."""
        fast_encoder, added_tokens = self._quick
        if fast_encoder and not any(token in text for token in added_tokens):
            try:
                return fast_encoder.encode_to_numpy(text, disallowed_special=())
            except ValueError:
                # tiktoken's regex engine fails on runs of about a million spaces, so fall back.
                pass
        return np.array(
            self._general.encode(text, add_special_tokens=False).ids, ID_TYPE
        )

    def __getstate__(self) -> dict[str, str]:
        return {"_definition": self._definition}

    @cached_property
    def _general(self) -> tokenizers.Tokenizer:
        hf_tokenizer = tokenizers.Tokenizer.from_str(self._definition)
        hf_tokenizer.no_truncation()
        hf_tokenizer.no_padding()
        return hf_tokenizer

    @cached_property
    def _quick(self) -> tuple[tiktoken.Encoding | None, list[str]]:
        config = json.loads(self._definition)
        added_tokens = [token["content"] for token in config["added_tokens"]]
        if not _is_plain_byte_level(config):
            return None, added_tokens
        byte_decoder = _unicode_to_bytes()
        ranks = {
            token.translate(byte_decoder).encode("latin-1"): rank
            for token, rank in config["model"]["vocab"].items()
            if token not in added_tokens
        }
        fast_encoder = tiktoken.Encoding(
            "byte_level",
            pat_str=_BYTE_LEVEL_SPLIT,
            mergeable_ranks=ranks,
            special_tokens={},
        )
        return fast_encoder, added_tokens


def tokenize_documents(
    docs: DataFrame, tokenizer: Tokenizer, max_tokens: int = 2048, eos_id: int = 1
) -> DataFrame:
    """Tokenize each document, append `eos_id`, and split into chunks of `max_tokens` tokens.

    The last chunk may be shorter. Null or empty text yields a single one-token chunk. Duplicate
    rows yield duplicate chunks.

    Returns:
        Columns doc_id, start, length, loss_tokens (equal to length), total_tokens (per document)
        and ids.
    """

    def encode_document(
        tokenizer: Tokenizer, text: str
    ) -> tuple[list[np.ndarray], int]:
        return [tokenizer.encode(text)], 0

    texts = docs.select("doc_id", sanitize_text().alias("text"))
    return _tokenize_and_split(texts, tokenizer, encode_document, max_tokens, eos_id)


def extract_exchanges(turns: DataFrame) -> DataFrame:
    """Pair each assistant turn with the user turn directly before it to form a training example.

    Conversations are never collected into one row, so they can be any length. The prompt is null
    if the user turn is missing or if conv_id or turn is null. If the user turn has several texts,
    the first in byte order is used. Duplicate responses yield duplicate examples.

    Args:
        turns: Columns conv_id, turn (position in the conversation), role and text.

    Returns:
        Columns example_id (a struct of conv_id and turn), prompt and response.
    """
    join_keys = ["conv_id", "turn"]
    role = F.col("role")
    responses = turns.where(role == "assistant").select(
        *join_keys, F.col("text").alias("response")
    )
    prompts = (
        turns.where(role == "user")
        .groupBy("conv_id", F.try_add("turn", F.lit(1)).alias("turn"))
        .agg(F.min("text").alias("prompt"))
    )
    paired = join_splittable(responses, prompts, join_keys, "left")
    return paired.select(F.struct(*join_keys).alias("example_id"), "prompt", "response")


def tokenize_instructions(
    examples: DataFrame, tokenizer: Tokenizer, max_tokens: int = 2048, eos_id: int = 1
) -> DataFrame:
    """Tokenize and chunk rows of example_id, prompt and response, as in `tokenize_documents`.

    The prompt is masked from the loss, while the response and `eos_id` are not, so loss_tokens
    always counts a chunk's trailing tokens. Only examples longer than `max_tokens` are split.
    """

    def encode_example(
        tokenizer: Tokenizer, prompt: str, response: str
    ) -> tuple[list[np.ndarray], int]:
        prompt_ids = tokenizer.encode(prompt)
        return [prompt_ids, tokenizer.encode(response)], len(prompt_ids)

    text_cols = (sanitize_text(name).alias(name) for name in ("prompt", "response"))
    return _tokenize_and_split(
        examples.select("example_id", *text_cols),
        tokenizer,
        encode_example,
        max_tokens,
        eos_id,
    )


def _tokenize_and_split(
    df: DataFrame,
    tokenizer: Tokenizer,
    encode_fn: Callable[..., tuple[list[np.ndarray], int]],
    max_tokens: int,
    eos_id: int,
) -> DataFrame:
    """Tokenize and chunk rows made up of an id column followed by text columns.

    `encode_fn` returns a row's token id arrays and the number of leading tokens masked from the
    loss.
    """
    broadcast_tokenizer = share(df.sparkSession, tokenizer)
    schema = StructType([df.schema[0], *StructType.fromDDL(_PIECE_SCHEMA)])
    row_type = pa.struct(to_arrow_schema(schema))
    eos = np.array([eos_id], ID_TYPE)

    def chunk_row(key: object, *texts: str) -> Iterator[tuple]:
        id_arrays, num_masked = encode_fn(broadcast_tokenizer.value, *texts)
        ids = np.concatenate([*id_arrays, eos], dtype=ID_TYPE)
        for start in range(0, len(ids), max_tokens):
            chunk = ids[start : start + max_tokens]
            loss_tokens = min(len(chunk), max(0, start + len(chunk) - num_masked))
            yield key, start, len(chunk), loss_tokens, len(ids), chunk.tobytes()

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = []
        for batch in batches:
            for row in zip(*batch.columns):
                chunks.extend(chunk_row(*(cell.as_py() for cell in row)))
                if len(chunks) * max_tokens >= _TOKENS_PER_BATCH:
                    yield pa.RecordBatch.from_struct_array(pa.array(chunks, row_type))
                    chunks = []
        yield pa.RecordBatch.from_struct_array(pa.array(chunks, row_type))

    return df.mapInArrow(chunk_batches, schema)


def _is_plain_byte_level(config: dict) -> bool:
    """Check that the config is byte-level BPE with no extra options and ids in merge order."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_keys = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    if (
        model["type"] != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or config["normalizer"]
    ):
        return False
    if pre_tokenizer["add_prefix_space"] or not pre_tokenizer.get("use_regex", True):
        return False
    merged_ids = [
        model["vocab"]["".join(merge).replace(" ", "")] for merge in model["merges"]
    ]
    return not any(map(model.get, unsupported_keys)) and merged_ids == sorted(
        set(merged_ids)
    )


def _unicode_to_bytes() -> dict[int, int]:
    """Map a byte-level vocabulary's placeholder code points (U+0100 up) to non-printable bytes."""
    non_printable = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
    return {0x100 + position: byte for position, byte in enumerate(non_printable)}
