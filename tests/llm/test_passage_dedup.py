"""Tests that passage deduplication removes repeats but keeps first occurrences and other text."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from ratechart.llm.passage_dedup import cut_words, remove_repeated_passages
from ratechart.llm.shingles import Shingling
from ratechart.llm.similar_paragraphs import Banding
from tests.llm import corpus
from tests.llm.corpus import documents, perturb_text, prose, words_of


def brute_force_dedup(texts: list[str], min_words: int) -> list[list[str]]:
    removed, seen, paragraphs = set(), set(), []
    for doc_id, text in enumerate(texts):
        words = words_of(text)
        positions = [(doc_id, i) for i in range(len(words))]
        for i in range(len(words) - min_words + 1):
            if (window := tuple(words[i : i + min_words])) in seen:
                removed.update(positions[i : i + min_words])
            seen.add(window)
        for line in text.split("\n"):
            line_positions = positions[: len(words_of(line))]
            positions = positions[len(words_of(line)) :]
            if len(line_positions) >= min_words:
                paragraphs.append((corpus.get_shingles(line, 5), line_positions))
    roots = corpus.brute_force_component_roots(
        [shingles for shingles, _ in paragraphs], corpus.jaccard_at_least(80)
    )
    for paragraph_index, (root, (_, line_positions)) in enumerate(
        zip(roots, paragraphs)
    ):
        removed.update(line_positions if root != paragraph_index else ())
    return [
        [word for i, word in enumerate(words_of(text)) if (doc_id, i) not in removed]
        for doc_id, text in enumerate(texts)
    ]


def test_passage_dedup_matches_brute_force(spark):
    rng = random.Random(0)

    def make_paragraph(seed: tuple) -> str:
        original = prose(rng.randrange(5), rng.choice([55, 150]))
        excerpt = " ".join(
            prose("source", 400).split()[rng.randrange(300) :][: seed[0] % 80]
        )
        return rng.choice(
            [
                prose(seed, rng.randrange(90)),
                perturb_text(original, seed, rng.randrange(6)),
                f"{prose(seed, 30)} {excerpt.replace(' ', chr(10), 2)} {prose((seed, 1), 30)}",
                " ".join([prose(seed, rng.randrange(1, 9))] * 20),
            ]
        )

    texts = [
        "\n".join(make_paragraph((doc_id, i)) for i in range(doc_id % 5))
        for doc_id in range(200)
    ]
    rows = sorted(
        remove_repeated_passages(documents(spark, enumerate(texts))).collect()
    )
    assert [words_of(row.text) for row in rows] == brute_force_dedup(texts, 50)
    for row, text in zip(rows, texts):
        assert row.n_removed_words == len(words_of(text)) - len(words_of(row.text))
        for start, end in reversed(row.removed_spans):
            text = text[:start] + text[end:]
        assert text == row.text


def test_handles_edge_case_rows_and_minimum_passage_length(spark):
    passage = prose("passage", 50)
    short_text = prose("short", 49)
    long_text = prose("long", 150_000)
    cases = [
        (1, f"a {passage} b\n{short_text}", f"a {passage} b\n{short_text}"),
        (1, f"a {passage} b\n{short_text}", f"a {passage} b\n{short_text}"),
        # This line shares 46 of 50 shingles with doc 1's, so it is dropped. Doc 6 loses only the passage.
        (2, f"😀 {passage} c\n{short_text}", short_text),
        (
            6,
            f"😀 {prose('own', 20)} {passage} d\n{short_text}",
            f"😀 {prose('own', 20)} d\n{short_text}",
        ),
        (2, "other", "other"),
        (None, passage, ""),
        (3, None, None),
        (4, "", ""),
        (5, f"{long_text} {passage}", long_text),
    ]
    _, inputs, expected = zip(*cases[1:4])
    assert brute_force_dedup(inputs, 50) == list(map(words_of, expected))

    rows = remove_repeated_passages(
        documents(spark, [case[:2] for case in cases])
    ).collect()
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(
        case[::2] for case in cases
    )
    assert corpus.preserves_other_columns(rows)


def test_lsh_banding_meets_target_recall_at_threshold():
    banding = Banding.tuned(0.8, 0.999)
    shingling = Shingling(1)
    assert banding == Banding(bands=18, rows=5)
    n_matches = 0
    for seed in range(2000):
        words = [f"{seed}-{i}".encode() for i in range(50)]
        shingle_sets = (
            shingling.of_text(b" ".join(part)) for part in (words[:45], words[5:])
        )
        left_buckets, right_buckets = map(banding.buckets, shingle_sets)
        n_matches += (left_buckets == right_buckets).any()
    assert n_matches >= 1992
    with pytest.raises(ValueError, match="cannot reach"):
        Banding.tuned(0.01, 0.999)


@pytest.mark.parametrize(
    ("starts", "stops", "kept"),
    [
        ([0], [1], "b\nc d\n\ne"),
        ([1], [2], "a\nc d\n\ne"),
        ([2], [3], "a b\nd\n\ne"),
        ([2, 3], [3, 4], "a b\n\ne"),
        ([4], [5], "a b\nc d"),
        ([0, 1], [5, 2], ""),
    ],
)
def test_cut_words_preserves_line_and_paragraph_breaks(starts, stops, kept):
    assert cut_words("a b\nc d\n\ne", starts, stops)[0] == kept
