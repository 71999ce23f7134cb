"""Test anchor-based PII detection against reference regexes. All addresses, numbers and credentials are fake."""

from __future__ import annotations

import hashlib
import re
import time
from collections import Counter

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetledger.llm.pii import PiiScanner, find_personal_data, redact_personal_data
from fleetledger.llm.queries import personal_data
from tests.llm.corpus import (
    to_multiset,
    create_df,
    generate_text,
    with_conflicting_columns,
)

SCANNER = PiiScanner()


def extract_digits(text: str) -> list[int]:
    return list(map(int, re.findall("[0-9]", text)))


def is_card(text: str) -> bool:
    weighted_digits = [
        digit * (1 + index % 2)
        for index, digit in enumerate(reversed(extract_digits(text)))
    ]
    return (
        16 <= len(weighted_digits) <= 19
        and sum(value - 9 * (value > 9) for value in weighted_digits) % 10 == 0
    )


REFERENCE_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 8 <= len(extract_digits(text)) <= 15,
    ),
}


def reference_spans(text: str) -> list[tuple]:
    matches = (
        (kind, is_valid, match)
        for kind, (pattern, is_valid) in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
    )
    return [
        (kind, *match.span()) for kind, is_valid, match in matches if is_valid(match[0])
    ]


FRAGMENTS = [
    *"@.+- ()0a_é😀\n٣",
    "1.",
    "255",
    "256.",
    "00",
    "x@y.z",
    "4111",
    "4111 1111 1111 1111",
    "+1 555",
    "token",
]


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
def test_spans_match_reference_regexes(text):
    assert [
        span for span in SCANNER.spans(text) if span[0] in REFERENCE_PATTERNS
    ] == reference_spans(text)


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("😀 write to ann.lee+x@mail.example.org.", "😀 write to [EMAIL]."),
        (
            "at 10.0.0.7, not 10.0.0.256 or 999.1.2.3.4",
            "at [IP], not 10.0.0.256 or 999.1.2.3.4",
        ),
        (
            "4111-1111-1111-1111 and 4111 1111 1111 1112",
            "[CARD] and 4111 1111 1111 1112",
        ),
        ("call +1 (555) 010-0199 or +1 23", "call [PHONE] or +1 23"),
        ("see postgres://ann:pw@db.example.org/x, then", "see [ADDRESS], then"),
        (
            "(https://example.org/~ann/cv) http://[2001:db8::1]/",
            "([ADDRESS]) [ADDRESS]",
        ),
        ("<tel:555-010-0199> hotel:5550100199", "<[ADDRESS]> hotel:5550100199"),
        (
            "IBAN: DE89 3704 0044 0532 0130 00 BIC follows",
            "IBAN: [ACCOUNT] BIC follows",
        ),
        (
            "Account no. 12345678, SSN 000-12-3456",
            "Account no. [ACCOUNT], SSN [ACCOUNT]",
        ),
        (
            'api_key = "a1b2c3d4e5" Bearer abc123def456.',
            'api_key = "[SECRET]" Bearer [SECRET].',
        ),
    ],
)
def test_redacts_pii(text, expected):
    assert SCANNER.redacted(text) == expected


@pytest.mark.parametrize(
    "text",
    [
        "https://example.org/docs?page=2",
        "IBAN DE00370400440532013000",
        "an account of 1984",
        "token: something",
        "a@b",
    ],
)
def test_no_false_positives_on_pii_like_text(text):
    assert SCANNER.spans(text) == []


@pytest.mark.parametrize(
    "unit", ["9", "a", "@", "a@", "1.", "+1 ", "+1(((", "token=", "http://", "iban "]
)
def test_scans_adversarial_input_in_linear_time(unit):
    start_time = time.process_time()
    SCANNER.spans(unit * 100_000 + "@")
    assert time.process_time() - start_time < 3


def test_handles_edge_case_rows(spark):
    long_text = generate_text(1, 400_000)
    rows = [
        (1, None),
        (2, ""),
        (None, "a@b.c"),
        (3, "1.2.3.4"),
        (3, "1.2.3.4"),
        (4, f"{long_text} a@b.c"),
    ]
    docs = with_conflicting_columns(create_df(spark, rows), "personal_spans")
    actual = Counter(
        (row.doc_id, *map(tuple, row.personal_spans))
        for row in find_personal_data(docs).collect()
    )
    trailing_span = ("email", len(long_text) + 1, len(long_text) + 6)
    assert actual == {
        (1,): 1,
        (2,): 1,
        (None, ("email", 0, 5)): 1,
        (3, ("ip", 0, 7)): 2,
        (4, trailing_span): 1,
    }
    redacted_df = redact_personal_data(docs)
    assert redacted_df.columns == docs.columns
    expected = [
        (1, None),
        (2, ""),
        (None, "[EMAIL]"),
        (3, "[IP]"),
        (3, "[IP]"),
        (4, f"{long_text} [EMAIL]"),
    ]
    assert to_multiset(redacted_df, "doc_id", "text") == Counter(expected)


def test_handles_empty_table_and_invalid_utf8(spark):
    assert find_personal_data(create_df(spark, [])).collect() == []
    invalid_utf8_df = spark.sql("SELECT concat(string(X'FF'), ' a@b.c') AS text")
    assert redact_personal_data(invalid_utf8_df).first().text == "� [EMAIL]"


def test_query_matches_reference_on_sample_data(spark, sample_dir):
    expected = Counter()
    for row in pq.read_table(f"{sample_dir}/documents.parquet").to_pylist():
        spans = reference_spans(row["text"])
        digest = hashlib.sha256(
            ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans).encode()
        ).hexdigest()
        expected[
            row["doc_id"],
            *(sum(span[0] == kind for span in spans) for kind in REFERENCE_PATTERNS),
            digest,
        ] += 1
    assert to_multiset(personal_data(spark, sample_dir).drop("spans")) == expected
