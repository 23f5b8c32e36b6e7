"""Helpers for building document keys and joining per-document results back to the input rows."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratechart.operators.joins import join_splittable


def sanitize_text(col_name: str = "text") -> Column:
    """Replace invalid UTF-8 in a text column and convert nulls to empty strings."""
    return F.coalesce(F.make_valid_utf8(F.col(col_name).cast("string")), F.lit(""))


def document_key() -> Column:
    """Build a non-null key that identifies a document and sorts in corpus order."""
    doc_id = F.col("doc_id")
    return F.struct(
        doc_id.isNull().alias("unnamed"),
        doc_id.alias("doc_id"),
        F.xxhash64(sanitize_text()).alias("version"),
    )


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select only the document key (as doc) and the sanitised text."""
    return docs.select(document_key().alias("doc"), sanitize_text().alias("text"))


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {name.lower() for name in df.columns}
    while base_name in existing_names:
        base_name = f"_{base_name}"
    return base_name


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to `value`, evaluating `value` only once per row.

    A column expression referenced directly inside a lambda is re-evaluated for every element.
    """
    return F.transform(F.array(value), lambda x: func(x))[0]


def annotate(
    docs: DataFrame, results_df: DataFrame, build_columns: Callable[[Column], Column]
) -> DataFrame:
    """Left-join per-document results to `docs` and add columns derived from them.

    Args:
        results_df: At most one row per document, keyed by the doc column.
        build_columns: Maps a document's result struct (null if unmatched) to a struct of new
            columns.
    """
    join_key = unique_column_name(docs, "key")
    result_col = unique_column_name(docs, "finding")
    lookup_df = results_df.select(
        F.col("doc").alias(join_key), F.struct("*").alias(result_col)
    )
    joined_df = docs.withColumn(join_key, document_key()).join(
        lookup_df, join_key, "left"
    )
    return with_struct_fields(joined_df, build_columns(F.col(result_col))).drop(
        join_key, result_col
    )


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Flatten a struct into top-level columns, overwriting any with the same name."""
    temp_col = unique_column_name(df, "fields")
    df = df.withColumn(temp_col, struct_col)
    field_names = df.schema[temp_col].dataType.names
    return df.withColumns(
        {field: F.col(temp_col)[field] for field in field_names}
    ).drop(temp_col)


def keep_documents(docs: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return one row per document whose key appears in the doc column of `keys_df`."""
    join_key = unique_column_name(docs, "key")
    keep_keys_df = keys_df.select(F.col("doc").alias(join_key))
    matched_df = docs.withColumn(join_key, document_key()).join(
        keep_keys_df, join_key, "left_semi"
    )
    return matched_df.dropDuplicates([join_key]).drop(join_key)


def drop_documents(docs: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Drop all rows whose document key appears in the doc column of `keys_df`."""
    join_key = unique_column_name(docs, "key")
    drop_keys_df = keys_df.select(F.col("doc").alias(join_key))
    return (
        docs.withColumn(join_key, document_key())
        .join(drop_keys_df, join_key, "left_anti")
        .drop(join_key)
    )


def find_duplicate_occurrences(
    df: DataFrame, keys: Sequence[str], position: Column
) -> DataFrame:
    """Return the rows that come after the first occurrence of their key, ordered by `position`.

    To find the first position, each task shuffles only one row per key. Only duplicated keys are
    joined back, using a join that lets Spark split a skewed key across multiple tasks.
    """
    duplicate_keys_df = (
        df.groupBy(*keys)
        .agg(F.min(position).alias("first_place"), F.count("*").alias("occurrences"))
        .filter(F.col("occurrences") > 1)
    )
    joined_df = join_splittable(df, duplicate_keys_df, keys)
    return joined_df.filter(position > F.col("first_place")).select(*df.columns)
