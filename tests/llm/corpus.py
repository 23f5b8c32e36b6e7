"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Callable, Iterable, Sequence
from itertools import combinations, product
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ratechart.llm.tables import SCHEMAS
from tests.building import make_arrow_table, make_df

_SYLLABLES = "an ber co del en fa gi hol in jo ka lé mi nor os pe qui ra sü te".split()
_WORDS = [
    "".join(parts) for size in (2, 3) for parts in product(_SYLLABLES, repeat=size)
]

# Column names the operators use internally, included to test for name collisions.
COLLIDING_COLUMNS = (
    "doc",
    "key",
    "KEY_",
    "finding",
    "fields",
    "row",
    "id",
    "size",
    "hash",
    "start",
    "a.b",
)


def prose(seed: object, words: int) -> str:
    return " ".join(random.Random(str(seed)).choices(_WORDS, k=words))


def perturb_text(text: str, seed: object, n_edits: int) -> str:
    """Randomly replace, drop or duplicate words in the text."""
    rng = random.Random(str(seed))
    words = text.split(" ")
    for _ in range(n_edits):
        i = rng.randrange(len(words))
        words[i : i + 1] = rng.choice([[rng.choice(_WORDS)], [], [words[i]] * 2])
    return " ".join(words)


def shouting(seed: object, words: int) -> str:
    return prose(seed, words).upper().replace(" ", "!! ")


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a multi-partition DataFrame of (doc_id, text) rows plus `COLLIDING_COLUMNS`."""
    docs = make_df(spark, rows, "doc_id long, text string").repartition(3)
    return docs.withColumns({name: F.lit(name) for name in COLLIDING_COLUMNS})


def preserves_other_columns(rows: Iterable) -> bool:
    return all(row[name] == name for row in rows for name in COLLIDING_COLUMNS)


def write_corpus(corpus_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Write the corpus tables as Parquet files. Omitted tables are written empty."""
    schema_overrides = {
        "documents": f"{SCHEMAS['documents']}, lang string, source string, n_chars long"
    }
    for name, ddl in (SCHEMAS | schema_overrides).items():
        table = make_arrow_table(tables.get(name, []), StructType.fromDDL(ddl))
        pq.write_table(table, corpus_dir / f"{name}.parquet")
    return str(corpus_dir)


def words_of(text: str | None) -> list[str]:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lowercased)


def get_shingles(text: str | None, width: int) -> set[tuple[str, ...]]:
    words = words_of(text)
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_component_roots(
    items: Sequence, has_edge: Callable[[object, object], bool]
) -> list[int]:
    """Return the smallest index in each item's connected component."""
    roots = list(range(len(items)))
    for i, j in combinations(range(len(items)), 2):
        if roots[i] != roots[j] and has_edge(items[i], items[j]):
            min_root, max_root = sorted((roots[i], roots[j]))
            roots = [min_root if root == max_root else root for root in roots]
    return roots


def jaccard_at_least(percent: int) -> Callable[[set, set], bool]:
    return lambda left, right: bool(left) and 100 * len(left & right) >= percent * len(
        left | right
    )
