"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the corpus directory containing
the labels and the benchmark. Every stage except the last preserves its input columns. See
`ratechart.llm` for how null texts, duplicate rows, extra columns and empty tables are handled.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratechart.llm.decontamination import decontaminate
from ratechart.llm.jobs import build_packing_plan, quality_classifier
from ratechart.llm.line_dedup import remove_repeated_lines
from ratechart.llm.prefix_join import drop_near_duplicates
from ratechart.llm.quality import score_quality
from ratechart.llm.tables import read_corpus_table
from ratechart.llm.tokens import Tokenizer
from ratechart.sources.folders import output_folder
from ratechart.sources.inputs import Inputs
from ratechart.sources.tables import replace_table, table_is_complete

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the compression classifier, including null and empty texts."""
    scored_df = score_quality(
        _with_original_row(docs), quality_classifier(spark, sf_dir)
    )
    return scored_df.filter(F.col("predicted") == 1).select("row.*")


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate three-line spans, keeping the first, and drop documents left blank as a result.

    If present, n_chars is recomputed for modified texts.
    """
    is_modified = F.col("n_removed_lines") > 0
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        row = row.withField(
            "n_chars", F.when(is_modified, length).otherwise(F.col("row.n_chars"))
        )
    deduped_df = remove_repeated_lines(_with_original_row(docs))
    return (
        deduped_df.filter(~is_modified | F.col("text").rlike(r"\S"))
        .select(row.alias("row"))
        .select("row.*")
    )


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep a single row for the first document in each near-duplicate cluster.

    Documents are linked at a Jaccard similarity threshold of 0.8 over five-word shingles.
    """
    return drop_near_duplicates(docs, threshold=0.8, width=5)


def drop_benchmark_quotations(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain at least 80% of any benchmark item's five-word shingles."""
    return decontaminate(
        docs, read_corpus_table(spark, sf_dir, "benchmark"), threshold=0.8
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the tokens of all rows into 2,048-token sequences, returning one row per segment."""
    return build_packing_plan(docs, Tokenizer.from_file())


STAGES: list[tuple[str, Stage]] = [
    ("quality_classifier", keep_good_quality),
    ("line_dedup", cut_repeated_lines),
    ("ngram_jaccard_join", keep_one_of_near_copies),
    ("benchmark_decontamination", drop_benchmark_quotations),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in `sf_dir` and return the final stage's output.

    Each stage's output is written as Parquet under the stage name and read back by the next stage.
    Pass the `output_dir` of an interrupted run to resume after its last completed stage.
    """
    base_dir = output_folder(spark, output_dir)
    docs = Inputs(spark, sf_dir).whole_table("documents")
    for name, stage in STAGES:
        path = f"{base_dir}/{name}"
        if table_is_complete(spark, path):
            docs = spark.read.parquet(path)
        else:
            docs = replace_table(stage(spark, docs, sf_dir), path)
    return docs


def _with_original_row(docs: DataFrame) -> DataFrame:
    """Select doc_id and text, plus the original row as a struct so operators can't overwrite it."""
    return docs.select("doc_id", "text", F.struct("*").alias("row"))
