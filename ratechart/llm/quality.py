"""Score text quality by comparing compressed sizes under two Zstandard dictionaries.

One dictionary is trained on text labelled good and the other on text labelled bad. Each text is
compressed with both, block by block, so the dictionaries have equal influence throughout the text.
The difference in compressed size is normalised by text length and calibrated to a probability.

Dictionary pairs are trained at two sizes. Large dictionaries memorise vocabulary, so they are
biased by the topics and languages that happened to be labelled bad. Small ones capture only
patterns common to a whole class. The mean of the two differences is more robust than either.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratechart.llm.documents import bind, sanitize_text, with_struct_fields
from ratechart.llm.per_text import apply_text_udf, share
from ratechart.llm.scratch import scratch_tables

_BAD, _GOOD = 0, 1
_BLOCK_BYTES = 1024
_COMPRESSION_LEVEL = 3

# A small dictionary is a tenth the size of the smaller class's text, and at least one block.
_TEXT_PER_SMALL_DICTIONARY = 10

# Size of an empty Zstandard frame.
_FRAME_OVERHEAD_BYTES = 9

# Added to the text length when normalising, because very short texts carry little signal.
_SMOOTHING_BYTES = 64

_RIDGE_PENALTY = 0.1
_MAX_NEWTON_STEPS = 100


@dataclass(frozen=True)
class DictionaryPair:
    """Zstandard dictionary contents for the bad and good classes."""

    bad: bytes
    good: bytes

    def evidence(self, text: bytes) -> tuple[float, float]:
        """Return the normalised size difference and log compression ratio of a non-empty text.

        Repetitive text compresses well without either dictionary, which shrinks the difference.
        The log of the worse compression ratio lets calibration correct for this. The better ratio
        is unsuitable because it is also tiny for a text that a dictionary happens to contain.
        """
        offsets = range(0, len(text), _BLOCK_BYTES)
        bad_size, good_size = (
            sum(
                len(compressor.compress(text[i : i + _BLOCK_BYTES]))
                - _FRAME_OVERHEAD_BYTES
                for i in offsets
            )
            for compressor in self._packers
        )
        ratio = max(bad_size, good_size, 1) / len(text)
        return (bad_size - good_size) / (len(text) + _SMOOTHING_BYTES), float(
            np.log(ratio)
        )

    @cached_property
    def _packers(self) -> list[zstandard.ZstdCompressor]:
        return [
            zstandard.ZstdCompressor(
                level=_COMPRESSION_LEVEL,
                dict_data=zstandard.ZstdCompressionDict(content) if content else None,
                write_dict_id=False,
                write_content_size=False,
            )
            for content in (self.bad, self.good)
        ]

    def __getstate__(self) -> dict[str, bytes]:
        return {"bad": self.bad, "good": self.good}


@dataclass(frozen=True)
class MultiScaleDictionaries:
    """Large and small dictionary pairs trained on the same examples."""

    large: DictionaryPair
    small: DictionaryPair

    def evidence(self, text: bytes) -> tuple[float, ...]:
        """Return the mean size difference, followed by each pair's log compression ratio."""
        differences, log_ratios = zip(
            self.large.evidence(text), self.small.evidence(text)
        )
        return sum(differences) / 2, *log_ratios


@dataclass(frozen=True)
class CompressionClassifier:
    """Logistic regression classifier over dictionary compression features."""

    dictionaries: MultiScaleDictionaries
    intercept: float
    slopes: tuple[float, ...]

    def score(self, text: bytes) -> float:
        """Return the probability that a text is good. An empty text scores 0."""
        if not text:
            return 0.0
        features = self.dictionaries.evidence(text)
        return float(_logistic(self.intercept + np.dot(self.slopes, features)))


def fit_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 4000,
    max_blocks: int = 8000,
    dictionary_bytes: int = 2**18,
) -> CompressionClassifier:
    """Train the dictionaries on all examples and calibrate the score by two-fold cross-fitting.

    Calibration features for each fold are computed with the other fold's dictionaries. Identical
    texts are assigned to the same fold to prevent leakage. Labels are ignored if they are not 0
    or 1, refer to unknown or empty documents, or conflict with each other. If either class is
    missing, the score falls back to the smoothed proportion of good examples.

    Args:
        labels: Columns doc_id and quality (1 for good, 0 for bad).
        max_examples: Maximum number of labelled documents sampled per class.
        max_blocks: Maximum number of 1 KiB blocks per class used to train a dictionary.
        dictionary_bytes: Maximum size of each of the four dictionaries sent to executors.
    """
    valid_labels = (
        labels.filter(F.col("quality").isin(_BAD, _GOOD))
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"), F.max("quality").alias("highest"))
        .filter(F.col("quality") == F.col("highest"))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .select("doc_id", "quality")
    )
    with scratch_tables(docs.sparkSession) as store:
        valid_labels = store(valid_labels)
        sampled_labels = _sample_per_label(valid_labels, "doc_id", max_examples)
        examples = store(
            docs.select("doc_id", sanitize_text().cast("binary").alias("text"))
            .join(F.broadcast(sampled_labels), "doc_id")
            .filter(F.length("text") > 0)
        )
        fold_col = F.pmod(F.xxhash64("text"), F.lit(2))
        fold_blocks = [
            _sample_blocks(examples.filter(fold_col == fold), max_blocks // 2)
            for fold in range(2)
        ]
        fold_dictionaries = [
            _build_dictionaries(bad, good, dictionary_bytes)
            for bad, good in fold_blocks
        ]
        features = apply_text_udf(
            lambda text, fold: fold_dictionaries[1 - fold].evidence(text),
            "array<double>",
            "text",
            fold_col,
        )
        features_df = examples.select("quality", features.alias("evidence"))
        calibration_rows = sorted(
            _sample_per_label(features_df, "evidence", max_examples).collect()
        )
        label_counts = dict(valid_labels.groupBy("quality").count().collect())
    bad, good = (first + second for first, second in zip(*fold_blocks))
    dictionaries = _build_dictionaries(bad, good, dictionary_bytes)
    return CompressionClassifier(
        dictionaries, *_calibrate(calibration_rows, label_counts)
    )


def score_quality(
    docs: DataFrame, classifier: CompressionClassifier, threshold: float = 0.3
) -> DataFrame:
    """Add the columns score (0 to 1) and predicted (1 if score >= threshold, otherwise 0).

    The score depends only on the text and is 0 for null or empty text. No shuffle is required.
    """
    shared_model = share(docs.sparkSession, classifier)
    score = apply_text_udf(
        lambda text: shared_model.value.score(text),
        "double",
        sanitize_text().cast("binary"),
    )
    scored = with_struct_fields(docs, F.struct(score.alias("score")))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def _sample_per_label(df: DataFrame, key: str, max_rows: int) -> DataFrame:
    """Sample up to `max_rows` rows per label, deterministically regardless of partitioning."""
    bad, good = (
        df.filter(F.col("quality") == label)
        .orderBy(F.xxhash64(key), key)
        .limit(max_rows)
        for label in (_BAD, _GOOD)
    )
    return bad.union(good)


def _sample_blocks(examples: DataFrame, max_blocks: int) -> list[list[bytes]]:
    """Sample distinct text blocks per class and return them as [bad, good]."""
    blocks = examples.select(
        "quality", F.explode(bind(F.col("text"), _split_into_blocks)).alias("block")
    )
    sample = _sample_per_label(blocks.distinct(), "block", max_blocks).collect()
    return [
        [bytes(row.block) for row in sample if row.quality == label]
        for label in (_BAD, _GOOD)
    ]


def _build_dictionaries(
    bad: list[bytes], good: list[bytes], large_size: int
) -> MultiScaleDictionaries:
    def train_pair(size: int) -> DictionaryPair:
        return DictionaryPair(
            _train_dictionary(bad, size), _train_dictionary(good, size)
        )

    min_class_bytes = min(sum(map(len, blocks)) for blocks in (bad, good))
    small_size = max(min_class_bytes // _TEXT_PER_SMALL_DICTIONARY, _BLOCK_BYTES)
    return MultiScaleDictionaries(
        train_pair(large_size), train_pair(min(small_size, large_size // 4))
    )


def _split_into_blocks(text: Column) -> Column:
    starts = F.sequence(F.lit(1), F.length(text), F.lit(_BLOCK_BYTES))
    return F.transform(starts, lambda start: text.substr(start, F.lit(_BLOCK_BYTES)))


def _train_dictionary(blocks: list[bytes], size: int) -> bytes:
    try:
        dictionary = zstandard.train_dictionary(
            size, blocks, k=200, d=8, level=_COMPRESSION_LEVEL
        )
    except zstandard.ZstdError:
        # Too few blocks to train on, so fall back to a raw content dictionary.
        return b"".join(blocks)[:size]
    return dictionary.as_bytes()


def _calibrate(
    examples: Sequence[tuple[int, Sequence[float]]], label_counts: dict[int, int]
) -> tuple[float, tuple[float, ...]]:
    """Fit a logistic regression by Newton's method, weighting classes to match `label_counts`."""
    is_good = np.array([quality == _GOOD for quality, _ in examples], bool)
    prior = (label_counts.get(_GOOD, 0) + 1) / (sum(label_counts.values()) + 2)
    if is_good.all() or not is_good.any():
        return float(np.log(prior / (1 - prior))), (0.0, 0.0, 0.0)

    weights = np.where(
        is_good, prior / is_good.mean(), (1 - prior) / (1 - is_good.mean())
    )
    features = np.array([values for _, values in examples])
    mean = features.mean(axis=0)
    std = np.maximum(features.std(axis=0), 1e-9)
    design = np.column_stack([np.ones(len(is_good)), (features - mean) / std])
    coefficients = np.zeros(design.shape[1])
    for _ in range(_MAX_NEWTON_STEPS):
        scores = _logistic(design @ coefficients)
        gradient = (
            design.T @ (weights * (scores - is_good)) + _RIDGE_PENALTY * coefficients
        )
        hessian = (design.T * weights * scores * (1 - scores)) @ design
        step = np.linalg.solve(
            hessian + _RIDGE_PENALTY * np.eye(len(coefficients)), gradient
        )
        coefficients -= step
        if np.abs(step).max() < 1e-9:
            slopes = coefficients[1:] / std
            return float(coefficients[0] - slopes @ mean), tuple(slopes.tolist())
    raise ArithmeticError("the calibration of the quality score did not converge")


def _logistic(logit: np.ndarray | float) -> np.ndarray:
    return (1 + np.tanh(logit / 2)) / 2
