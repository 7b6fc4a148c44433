"""Tests for PII detection. All addresses and numbers are synthetic or published test values."""

from __future__ import annotations

import hashlib
import random
import re
import time

import pytest

from fieldsieve.llm.pii import detect_pii, find_spans, redact
from fieldsieve.llm.queries import personal_data
from tests.llm.support import (
    table,
    collect_sorted_tuples,
    sort_rows,
    with_conflicting_columns,
)

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid_match(kind: str, value: str) -> bool:
    digits = [int(character) for character in value if character.isdigit()]
    luhn_sum = sum(
        d if n % 2 == 0 else 2 * d - 9 * (d > 4) for n, d in enumerate(reversed(digits))
    )
    if kind == "ip":
        return max(map(int, value.split("."))) <= 255
    if kind == "card":
        return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def find_reference_spans(text: str) -> list[tuple]:
    matches = (
        (kind, m)
        for kind, pattern in REFERENCE_PATTERNS.items()
        for m in re.finditer(pattern, text)
    )
    return [
        (kind, *match.span())
        for kind, match in matches
        if is_valid_match(kind, match[0])
    ]


def find_pii_values(text: str) -> list[tuple]:
    return [(kind, text[start:end]) for kind, start, end, _ in find_spans(text)]


def test_find_spans_matches_reference_patterns():
    rng = random.Random(1)
    fragments = [
        *"@@...+- (_é😀",
        "a",
        "b.c",
        "1",
        "0255",
        "256",
        "1.2.",
        "4111 1111",
        "11111111",
        " order ",
    ]
    seen_kinds = set()
    for _ in range(20_000):
        text = "".join(rng.choices(fragments, k=14))
        spans = [span[:3] for span in find_spans(text) if span[0] in REFERENCE_PATTERNS]
        assert spans == find_reference_spans(text), text
        seen_kinds |= {kind for kind, _, _ in spans}
    assert seen_kinds == set(REFERENCE_PATTERNS)


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("pay 4111-1111-1111-1111.", [("card", "4111-1111-1111-1111")]),
        ("pay 4111-1111-1111-1112.", []),
        (
            "to GB82 WEST 1234 5698 7654 32, please",
            [("iban", "GB82 WEST 1234 5698 7654 32")],
        ),
        ("to BE68 5390 0754 7034 EUR", [("iban", "BE68 5390 0754 7034")]),
        ("to GB83WEST12345698765432", []),
        ("身份证11010519491231002X", [("resident_id", "11010519491231002X")]),
        ("SSN: 219-09-9999", [("ssn", "219-09-9999")]),
        ("part 219-09-9999", []),
        ("call (202) 555-0123 now", [("local_phone", "(202) 555-0123")]),
        ("call +1 202 555 0123 now", [("phone", "+1 202 555 0123")]),
        ("rooms 202 555 0123", []),
    ],
)
def test_validates_matches_by_checksum_and_context(text, expected):
    assert find_pii_values(text) == expected


def test_only_nearby_context_affects_score():
    texts = [
        "server 192.0.2.1",
        "192.0.2.1",
        "version 192.0.2.1",
        f"server{' ' * 60}192.0.2.1",
    ]
    assert [find_spans(text)[0][3] for text in texts] == [1.0, 0.7, 0.55, 0.7]


def test_redact_merges_overlapping_spans():
    text = "😀 root@192.0.2.1 and a@example.org"
    assert redact(text, find_spans(text)) == "😀 <EMAIL> and <EMAIL>"


def test_scans_adversarial_input_in_linear_time():
    start_time = time.process_time()
    for fragment in ("a", "7", "7 ", "1.", "a@", "+1 ", "AB12 "):
        find_spans(fragment * 100_000)
    assert find_pii_values("0" * 10_000 + "1.2.3.4")[0][0] == "ip"
    assert time.process_time() - start_time < 20


def test_handles_edge_case_rows(spark):
    long_text = "word " * 300_000
    rows = [
        (None, None),
        (1, ""),
        *[(2, "é a@example.org")] * 2,
        (3, f"{long_text}192.0.2.1"),
    ]
    docs = with_conflicting_columns(table(spark, rows))
    result = detect_pii(docs).select("doc_id", "spans.start", "redacted")
    expected = [
        (None, [], ""),
        (1, [], ""),
        *[(2, [2], "é <EMAIL>")] * 2,
        (3, [len(long_text)], f"{long_text}<IP>"),
    ]
    assert collect_sorted_tuples(result) == sort_rows(expected)
    assert detect_pii(docs.limit(0)).count() == 0


def test_personal_data_query_counts_and_digests_match_reference(spark, data_dir):
    expected = []
    for doc in spark.read.parquet(f"{data_dir}/documents.parquet").collect():
        spans = find_reference_spans(doc.text or "")
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = (sum(span[0] == kind for span in spans) for kind in REFERENCE_PATTERNS)
        expected.append(
            (doc.doc_id, *counts, hashlib.sha256(serialized_spans.encode()).hexdigest())
        )
    assert collect_sorted_tuples(
        personal_data(spark, data_dir).drop("spans", "scores")
    ) == sort_rows(expected)
