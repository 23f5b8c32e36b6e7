"""Represent texts as sets of hashed word shingles.

Each shingle is a 64-bit hash. Collisions matter only within the two texts being compared, so even
for texts of a million words each, the chance of a count being off by one is below 1 in 10 million.
"""

from __future__ import annotations

import string
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np
import xxhash

_PUNCTUATION = string.punctuation.encode()
_PUNCTUATION_TO_SPACE = bytes.maketrans(_PUNCTUATION, b" " * len(_PUNCTUATION))


def to_exact_fraction(threshold: float) -> Fraction:
    """Convert a threshold to an exact fraction, so that a similarity of exactly 9/10 meets 0.9."""
    if not 0 < threshold <= 1:
        raise ValueError("a threshold lies above 0 and is at most 1")
    return Fraction(threshold).limit_denominator(10_000)


def odd_multipliers(count: int, salt: str) -> np.ndarray:
    """Return pseudo-random odd 64-bit integers that are deterministic across machines."""
    hashes = [
        xxhash.xxh3_64_intdigest(f"{salt} {i}".encode()) | 1 for i in range(count)
    ]
    return np.array(hashes, np.uint64).view(np.int64)


def hash_words(words: list[bytes]) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    return np.frombuffer(b"".join(map(xxhash.xxh3_64_digest, words)), "<i8")


def digest_shingles(shingles: np.ndarray) -> bytes:
    """Return a 128-bit digest of a shingle array."""
    return xxhash.xxh3_128_digest(shingles.tobytes())


def overlap(first: np.ndarray, second: np.ndarray) -> int:
    """Return the intersection size of two sorted shingle sets."""
    smaller, larger = sorted((first, second), key=len)
    return int(
        np.count_nonzero(
            larger.take(larger.searchsorted(smaller), mode="clip") == smaller
        )
    )


@dataclass(frozen=True)
class Shingling:
    """Tokenizes UTF-8 text and converts it to hashed shingles.

    Words are split on ASCII whitespace, and ASCII letters are lowercased.

    Attributes:
        width: Number of words per shingle.
        loose: Also apply Unicode case folding and treat ASCII punctuation as whitespace.
    """

    width: int = 5
    loose: bool = False

    def __post_init__(self) -> None:
        if self.width < 1:
            raise ValueError("a shingle has at least one word")

    def split(self, text: bytes) -> list[bytes]:
        """Split a text into normalised words, preserving their order."""
        if self.loose:
            text = text.decode().casefold().encode().translate(_PUNCTUATION_TO_SPACE)
        return text.lower().split()

    def words(self, text: bytes) -> np.ndarray:
        """Return the hash of each word in a text."""
        return hash_words(self.split(text))

    def in_order(self, word_hashes: np.ndarray) -> np.ndarray:
        """Return the shingle hash at each position.

        Non-empty input shorter than `width` yields one shingle. Empty input yields none.
        """
        return (
            np.correlate(word_hashes, self._weights[: len(word_hashes)])
            if len(word_hashes)
            else word_hashes
        )

    def of_words(self, word_hashes: np.ndarray) -> np.ndarray:
        """Return the sorted, distinct shingles of a sequence of word hashes."""
        shingles = np.sort(self.in_order(word_hashes))
        distinct_mask = np.ones(len(shingles), bool)
        np.not_equal(shingles[1:], shingles[:-1], out=distinct_mask[1:])
        return shingles[distinct_mask]

    def of_text(self, text: bytes) -> np.ndarray:
        """Return the sorted, distinct shingles of a text."""
        return self.of_words(self.words(text))

    @cached_property
    def _weights(self) -> np.ndarray:
        return odd_multipliers(self.width, "position")
