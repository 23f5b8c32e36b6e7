"""Tests that the grouped prefix join finds the same connected components as brute force."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pytest

from ratechart.llm.prefix_join import jaccard_join, find_similar_documents
from tests.llm.corpus import (
    documents,
    perturb_text,
    brute_force_component_roots,
    prose,
    jaccard_at_least,
    get_shingles,
)


def make_edge_case_texts() -> list[str]:
    """Generate near-threshold clusters, an edit chain, nested texts and small-vocabulary texts."""
    rng = random.Random(0)
    texts = [
        perturb_text(prose(n, n), (n, seed), seed % 4)
        for n in (30, 90, 400)
        for seed in range(50)
    ]
    chain_text = prose("chain", 120)
    texts += [chain_text := perturb_text(chain_text, seed, 1) for seed in range(25)]
    texts += [prose("nested", size) for size in range(1, 40)]
    texts += [" ".join(rng.choices("ab", k=rng.randrange(1, 60))) for _ in range(120)]
    rng.shuffle(texts)
    return texts


# With few frequency counters, shingle order is nearly random, so many distinct sets share a prefix.
@pytest.mark.parametrize(
    ("percent", "width", "counters"), [(90, 3, 2**7), (80, 5, 2**16)]
)
def test_components_match_brute_force(spark, percent, width, counters):
    texts = make_edge_case_texts()
    shingle_sets = [get_shingles(text, width) for text in texts]
    roots = brute_force_component_roots(shingle_sets, jaccard_at_least(percent))
    result_df = find_similar_documents(
        documents(spark, enumerate(texts)), percent / 100, width, counters
    )
    assert sorted(result_df.collect()) == list(
        zip(range(len(texts)), map(len, shingle_sets), roots)
    )


def test_jaccard_join_matches_brute_force(spark):
    texts = [*make_edge_case_texts(), None, "", " "]
    shingle_sets = [get_shingles(text, 3) for text in texts]
    is_similar = jaccard_at_least(90)
    class_ids = [
        shingle_sets.index(shingles) if shingles else doc_id
        for doc_id, shingles in enumerate(shingle_sets)
    ]
    rows = list(enumerate(texts))
    result = jaccard_join(
        documents(spark, rows + rows[:5]), 0.9, width=3, counters=2**7
    )

    assert sorted(result.documents.collect()) == [
        (
            doc_id,
            len(shingles),
            class_ids[doc_id],
            sum(is_similar(shingles, other) for other in shingle_sets) - bool(shingles),
        )
        for doc_id, shingles in enumerate(shingle_sets)
    ]
    assert sorted(result.pairs.collect()) == [
        (
            i,
            j,
            len(shingle_sets[i] & shingle_sets[j])
            / len(shingle_sets[i] | shingle_sets[j]),
        )
        for i, j in combinations(sorted(set(class_ids)), 2)
        if is_similar(shingle_sets[i], shingle_sets[j])
    ]


def test_jaccard_join_handles_empty_input(spark):
    assert all(df.isEmpty() for df in jaccard_join(documents(spark, []), counters=2**7))


def test_handles_edge_case_rows_and_pair_at_threshold(spark):
    long_text = prose("long", 200_000)
    cases = [
        (1, None, 0, 1),
        (2, "", 0, 2),
        (3, " \n", 0, 3),
        (4, "One two", 1, 4),
        (5, "one\tTWO", 1, 4),
        (None, "one two", 1, 4),
        (6, "É", 1, 6),
        (7, "é", 1, 7),
        (8, prose("edge", 12), 10, 8),
        (9, prose("edge", 11), 9, 8),
        (9, prose("edge", 10), 8, 9),
        (10, long_text, 199_998, 10),
        (11, f"{long_text} end", 199_999, 10),
        (12, f"{prose('long', 100_000)} {prose('other', 100_000)}", 199_998, 12),
    ]
    docs = documents(spark, [case[:2] for case in [*cases, cases[3]]])
    rows = find_similar_documents(docs, 0.9, width=3).collect()
    assert Counter(map(tuple, rows)) == Counter(
        (doc_id, *expected) for doc_id, _, *expected in cases
    )
