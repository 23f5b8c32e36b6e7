"""Tests that anchor-based PII detection matches reference regexes. All PII here is synthetic."""

from __future__ import annotations

import hashlib
import re

import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ratechart.llm import jobs
from ratechart.llm.personal_data import (
    PiiScanner,
    find_personal_data,
    redact_personal_data,
)
from tests.llm.corpus import documents, preserves_other_columns, prose

SCANNER = PiiScanner()


def extract_digits(text: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", text)]


def is_card(digits: list[int]) -> bool:
    products = (digit * (1 + i % 2) for i, digit in enumerate(reversed(digits)))
    return (
        14 <= len(digits) <= 19
        and sum(product - 9 * (product > 9) for product in products) % 10 == 0
    )


REFERENCE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda candidate: max(map(int, candidate.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda candidate: is_card(extract_digits(candidate)),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda candidate: 10 <= len(extract_digits(candidate)) <= 15,
    ),
}


def find_reference_spans(text: str) -> list[tuple[str, int, int]]:
    spans = [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in REFERENCE_DETECTORS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


TEXT_FRAGMENTS = [
    *"@@..+- ()_a07é😀\n٣",
    "25",
    "256",
    "1.2.",
    "x@y.z",
    "4111 1111",
    "11111111",
    "+44 20",
]


@settings(max_examples=1500, deadline=None, derandomize=True, database=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join))
def test_spans_match_reference_regexes(text):
    assert [
        span for span in SCANNER.spans(text) if span[0] in REFERENCE_DETECTORS
    ] == find_reference_spans(text)


@pytest.mark.parametrize(
    ("text", "redacted"),
    [
        ("😀 ann@example.com, 192.0.2.1.", "😀 <EMAIL>, <IP>."),
        ("4111-1111-1111-1111 or 4111-1111-1111-1112", "<CARD> or 4111-1111-1111-1112"),
        ("call +1 (555) 555-0100 now", "call <PHONE> now"),
        ("(see https://ann:pw@example.org/a?b=1).", "(see <URL>)."),
        ("IBAN: GB82 WEST 1234 5698 7654 32 only", "IBAN: <IBAN> only"),
        ("IBAN GB83WEST12345698765432", "IBAN GB83WEST12345698765432"),
        ("Account No. 12-345678, on account 7", "Account No. <ACCOUNT>, on account 7"),
        (
            'api_token = "abc123abc"; a token: friendly',
            'api_token = "<SECRET>"; a token: friendly',
        ),
        ("version 1.2.3, 999.1.1.1, me@home", "version 1.2.3, 999.1.1.1, me@home"),
        ("+1 (555) 555-0100 192.0.2.77 now", "<GROUPED_PHONE> <IP> now"),
        ("(555) 555-0100 or 555-555-0101.", "<GROUPED_PHONE> or <GROUPED_PHONE>."),
        ("4111111111111111 192.0.2.77", "<GROUPED_CARD> <IP>"),
        ("4111 1111 1111 1111 4111-1111-1111-1111", "<GROUPED_CARD> <GROUPED_CARD>"),
        ("from 2001:db8::8a2e:370:7334, then fe80::1.", "from <IPV6>, then <IPV6>."),
        ("at 12 Old Example Road, upstairs", "at <STREET>, upstairs"),
        (f"use AKIA{'X' * 16} or ghp_{'x' * 36}", "use <CREDENTIAL> or <CREDENTIAL>"),
        (
            "-----BEGIN PRIVATE KEY-----\nAAAA\n-----END PRIVATE KEY-----.",
            "<CREDENTIAL>.",
        ),
    ],
)
def test_redaction(text, redacted):
    assert SCANNER.redact(text) == redacted


@pytest.mark.parametrize(
    "text",
    [
        "12:30:45 on 2020-03-01",
        "rows[1::2], add::face",
        "12 Angry Stories",
        "978-123-456-7890-1",
    ],
)
def test_no_false_positives_on_pii_like_text(text):
    assert SCANNER.spans(text) == []


def test_fallback_detectors_do_not_duplicate_matches():
    spans = SCANNER.spans("+1 (555) 555-0100 and 4111 1111 1111 1111")
    assert [pii_type for pii_type, _, _ in spans] == ["phone", "card"]


@pytest.mark.parametrize(
    "unit",
    [
        "1",
        "1.",
        "a@",
        "+1 ",
        "a",
        "token=",
        "http://.",
        "1 ",
        "a:",
        "1-",
        "(1",
        "xoxb-",
    ],
)
def test_scans_anchor_dense_text_without_truncation(unit):
    text = unit * 100_000 + "\n ann@example.com"
    assert SCANNER.spans(text)[-1] == ("email", len(text) - 15, len(text))


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "a@b.c"),
        (3, "a@b.c"),
        (3, "a@b.c"),
        (4, prose(0, 50)),
    ]
    scanned_rows = find_personal_data(documents(spark, rows)).collect()
    assert sorted(len(row.spans) for row in scanned_rows) == [0, 0, 0, 1, 1, 1]
    redacted_rows = redact_personal_data(documents(spark, rows)).collect()
    assert {row.text for row in redacted_rows} == {None, "", "<EMAIL>", prose(0, 50)}
    assert preserves_other_columns(scanned_rows + redacted_rows)


def test_audit_matches_reference_regexes(spark, sample_dir):
    texts = pd.read_parquet(f"{sample_dir}/documents.parquet").set_index("doc_id").text
    audit_rows = jobs.personal_data_audit(spark, sample_dir).collect()
    assert len(audit_rows) == len(texts) and any(
        "secret" in row.spans for row in audit_rows
    )
    for row in audit_rows:
        spans = [
            ":".join(map(str, span)) for span in find_reference_spans(texts[row.doc_id])
        ]
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert [
            span
            for span in row.spans.split(",")
            if span.startswith(tuple(REFERENCE_DETECTORS))
        ] == spans
        assert all(
            row[f"n_{pii_type}"] == sum(pii_type in span for span in spans)
            for pii_type in REFERENCE_DETECTORS
        )
