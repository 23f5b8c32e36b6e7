"""Jobs that run each operator on a full corpus table with its production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratechart.llm.decontamination import flag_contamination
from ratechart.llm.digest_index import DigestIndex
from ratechart.llm.documents import sanitize_text
from ratechart.llm.line_dedup import remove_repeated_lines
from ratechart.llm.main_text import extract_main_text
from ratechart.llm.packing import SequenceLimits, pack_examples
from ratechart.llm.passage_dedup import remove_repeated_passages
from ratechart.llm.personal_data import find_personal_data, format_spans, filter_spans
from ratechart.llm.prefix_join import find_similar_documents
from ratechart.llm.quality import CompressionClassifier, fit_classifier, score_quality
from ratechart.llm.sharding import assign_shards
from ratechart.llm.tables import read_corpus_table
from ratechart.llm.tokens import (
    Tokenizer,
    tokenize_documents,
    extract_exchanges,
    tokenize_instructions,
)
from ratechart.sources.folders import output_folder

# PII types that get their own count column in the audit.
_AUDITED_PII_TYPES = ("email", "ip", "card", "phone")

# Size of the document id, which a shard stores alongside each text.
_RECORD_OVERHEAD_BYTES = 8


def held_out() -> Column:
    """Return whether doc_id is in the 20% holdout set used to evaluate the classifier."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def quality_classifier(spark: SparkSession, folder: str) -> CompressionClassifier:
    """Train the classifier on the folder's labelled documents, excluding the holdout set."""
    labels = read_corpus_table(spark, folder, "labels").filter(~held_out())
    return fit_classifier(read_corpus_table(spark, folder, "documents"), labels)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality and flag whether it is in the holdout set."""
    docs = read_corpus_table(spark, data_dir, "documents")
    scored = score_quality(docs, quality_classifier(spark, data_dir))
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")


def texts_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate three-line windows across all documents, keeping the first occurrence."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return remove_repeated_lines(docs.select("doc_id", "text"))


def texts_without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages of 50+ words across all documents, keeping the first occurrence."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return remove_repeated_passages(docs.select("doc_id", "text"))


def exact_copies(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Add the documents to the digest index and map each one to its canonical document.

    Pass a previous run's `output_dir` to also deduplicate against the texts indexed there.
    """
    index = DigestIndex(spark, f"{output_folder(spark, output_dir)}/digest_index")
    return index.add(read_corpus_table(spark, data_dir, "documents"))


def near_copy_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a similarity threshold of 0.9 on three-word shingles."""
    return find_similar_documents(
        read_corpus_table(spark, data_dir, "documents"), 0.9, width=3
    )


def personal_data_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report PII counts and offsets for each document without exposing the matched values."""
    spans = F.col("spans")
    counts = (
        F.size(filter_spans(spans, k)).cast("long").alias(f"n_{k}")
        for k in _AUDITED_PII_TYPES
    )
    return find_personal_data(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *counts,
        F.sha2(format_spans(filter_spans(spans, *_AUDITED_PII_TYPES)), 256).alias(
            "base_sha256"
        ),
        format_spans(spans).alias("spans"),
    )


def shard_manifest(spark: SparkSession, data_dir: str, shards: int = 24) -> DataFrame:
    """Assign documents to shards of roughly equal byte size, co-locating identical texts.

    The `law` column names the balancing metric. Changing the shard count requires a full
    reassignment, so `grown_shard` (a document's shard after adding one more shard) is null.
    """
    text = sanitize_text()
    records = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(text).cast("long") + _RECORD_OVERHEAD_BYTES).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("text_hash"),
    )
    assignments = assign_shards(
        records,
        shards,
        group=F.col("text_hash"),
        size=F.col("size"),
        order=F.col("doc_id"),
    )
    return assignments.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def build_packing_plan(
    docs: DataFrame, tokenizer: Tokenizer, limits: SequenceLimits = SequenceLimits()
) -> DataFrame:
    """Return each document chunk's sequence and offset, with a checksum instead of token ids."""
    chunks = tokenize_documents(docs, tokenizer, min(limits.tokens, limits.loss_tokens))
    checksummed = chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack_examples(checksummed, ["doc_id", "start", "ids_crc32"], limits).select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        F.col("total_tokens").alias("doc_tokens"),
        "sequence_id",
        "offset",
    )


def packing_manifest(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 2,048-token sequences and return each chunk's position."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return build_packing_plan(docs, Tokenizer.from_file(folder=tokenizer_dir))


def instruction_packing_manifest(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    tokens: int = 2048,
    segments: int = 16,
    loss_tokens: int = 1536,
) -> DataFrame:
    """Pack all conversation exchanges within the token, segment and loss-token limits."""
    examples = extract_exchanges(read_corpus_table(spark, data_dir, "conversations"))
    tokenizer = Tokenizer.from_file(folder=tokenizer_dir)
    chunks = tokenize_instructions(
        examples, tokenizer, min(tokens, loss_tokens)
    ).select(
        "example_id.*",
        "start",
        "length",
        "loss_tokens",
        F.crc32("ids").alias("ids_crc32"),
    )
    key = ["conv_id", "turn", "start", "ids_crc32"]
    return pack_examples(chunks, key, SequenceLimits(tokens, segments, loss_tokens))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the article text from each web page."""
    pages = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's contamination flag and the benchmark item with highest containment."""
    flagged = flag_contamination(
        read_corpus_table(spark, data_dir, "documents"),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
    return flagged.select("doc_id", "contaminated", "n_items", "item_id", "containment")
