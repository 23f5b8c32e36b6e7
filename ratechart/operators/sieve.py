"""Bloom filter that drops non-matching rows before shuffling a join too large to broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bloom_prefilter(df: DataFrame, keys_df: DataFrame, words: int = 2**20) -> DataFrame:
    """Keep all rows with a null-safe match on the columns of `keys_df`, plus some false positives.

    Each key is hashed to one bit, so the key types must be the same on both sides. The bitmap is
    broadcast, so `df` is not shuffled.

    Args:
        words: The bitmap size in 64-bit words. The false positive rate rises as the bitmap fills.
    """
    key_hash = F.xxhash64(*keys_df.columns)
    word_index = F.pmod(F.shiftright(key_hash, 6), F.lit(words))
    mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), key_hash.bitwiseAND(63).cast("int")
    )
    bitmap = keys_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    is_set = (word_index == F.col("_word")) & (F.col("_bits").bitwiseAND(mask) != 0)
    return df.join(F.broadcast(bitmap), is_set, "left_semi")
