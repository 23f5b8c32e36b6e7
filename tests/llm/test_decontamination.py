"""Tests that the containment search matches a brute-force comparison of items and documents."""

from __future__ import annotations

import pytest

from ratechart.llm.decontamination import (
    decontaminate,
    find_contamination,
    flag_contamination,
)
from tests.building import make_df
from tests.llm.corpus import (
    documents,
    perturb_text,
    preserves_other_columns,
    prose,
    get_shingles,
)

ITEMS_SCHEMA = "item_id long, text string"


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_containment_matches_brute_force_across_item_sizes(spark, threshold):
    items = [
        (size, prose(size, size)) for size in (5, 6, 9, 14, 20, 21, 36, 37, 70, 300)
    ]
    texts = [
        f"{prose(seed, 40)} {perturb_text(text, seed, seed % 4 * size // 40 + seed % 2)} {prose(0, 9)}"
        for size, text in items
        for seed in range(1000, 1024)
    ]
    expected = {}
    for doc_id, text in enumerate(texts):
        for item_id, item in items:
            item_shingles = get_shingles(item, 5)
            if (
                containment := len(item_shingles & get_shingles(text, 5))
                / len(item_shingles)
            ) >= threshold:
                expected[doc_id, item_id] = containment
    docs = documents(spark, enumerate(texts))
    benchmark = make_df(spark, items, ITEMS_SCHEMA)
    matches = find_contamination(docs, benchmark, threshold).collect()
    assert 0 < len(matches) < len(texts)
    assert {(row.doc_id, row.item_id): row.containment for row in matches} == expected


def test_handles_edge_case_documents_and_items(spark):
    item = prose("item", 30)
    other_item = prose("other", 14)
    items = [
        (5, item),
        (4, item),
        (None, other_item),
        (6, None),
        (7, ""),
        (8, "yes no"),
        (8, "?!"),
    ]
    rows = [
        (1, f"{prose(1, 300_000)} {item.upper().replace(' ', ', ')}"),
        (2, f"{item}\n{other_item[: other_item.rindex(' ')]}"),
        (2, prose(2, 50)),
        (None, other_item),
        (3, "Yes, no."),
        (3, "Yes, no."),
        (4, "yes no or perhaps so ?!"),
        (5, None),
        (6, ""),
    ]
    docs = documents(spark, rows)
    benchmark = make_df(spark, items, ITEMS_SCHEMA)
    flagged_rows = flag_contamination(docs, benchmark).collect()
    flags_by_text = {
        row.text: (row.n_items, row.item_id, row.containment) for row in flagged_rows
    }
    no_match = (0, None, None)
    expected = [
        (1, 4, 1.0),
        (2, 4, 1.0),
        no_match,
        (1, None, 1.0),
        *[(1, 8, 1.0)] * 2,
        *[no_match] * 3,
    ]
    assert (
        len(flagged_rows) == len(rows)
        and [flags_by_text[text] for _, text in rows] == expected
    )

    clean_rows = decontaminate(docs, benchmark).collect()
    assert sorted(row.doc_id for row in clean_rows) == [2, 4, 5, 6]
    assert preserves_other_columns(flagged_rows + clean_rows)
    assert decontaminate(docs, benchmark.limit(0)).count() == len(rows)
