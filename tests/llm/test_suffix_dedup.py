"""Test suffix sorting against ``sorted`` and substring deduplication against a brute-force reference."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetledger.llm.queries import repeated_passages
from fleetledger.llm.suffix_dedup import remove_duplicate_substrings
from fleetledger.llm.suffix_sort import DIFFERENCE_COVER, PERIOD, SuffixSorter
from tests.llm.corpus import (
    to_multiset,
    create_df,
    generate_text,
    with_conflicting_columns,
)


def reference_dedup(rows: list[tuple], length: int) -> Counter:
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_by_window: dict[bytes, int] = {}
    for doc_id, data in sorted(row for row in encoded if row[0] is not None):
        for start in range(len(data) - length + 1):
            first_doc_by_window.setdefault(data[start : start + length], doc_id)
    results = Counter()
    for doc_id, data in encoded:
        removal_mask = bytearray(len(data))
        for start in range(len(data) - length + 1 if doc_id is not None else 0):
            if first_doc_by_window[data[start : start + length]] < doc_id:
                removal_mask[start : start + length] = b"x" * length
        spans = tuple(match.span() for match in re.finditer(b"x+", removal_mask))
        results[
            doc_id,
            len(data),
            spans,
            bytes(byte for byte, removed in zip(data, removal_mask) if not removed),
        ] += 1
    return results


def collect_results(df) -> Counter:
    return Counter(
        (row[0], row.n_bytes, tuple(map(tuple, row.removed)), bytes(row.kept))
        for row in df.collect()
    )


def test_difference_cover_generates_all_residues():
    assert {
        (a - b) % PERIOD for a in DIFFERENCE_COVER for b in DIFFERENCE_COVER
    } == set(range(PERIOD))


@settings(max_examples=150, deadline=None)
@given(
    st.lists(
        st.tuples(
            st.lists(st.sampled_from([0, 32, 97, 255]), max_size=5), st.integers(1, 70)
        ),
        max_size=6,
    )
)
def test_concatenated_buckets_equal_suffix_array(repeats):
    text = b"".join(bytes(pattern) * count for pattern, count in repeats)
    buckets = SuffixSorter(np.frombuffer(text, np.uint8)).buckets(
        np.arange(len(text)), bucket_size=40
    )
    assert [start for bucket in buckets for start in bucket] == sorted(
        range(len(text)), key=lambda i: text[i:]
    )


def test_bucket_size_is_bounded_for_single_repeated_byte():
    buckets = list(
        SuffixSorter(np.full(50_000, 97, np.uint8)).buckets(
            np.arange(50_000), bucket_size=1000
        )
    )
    assert np.concatenate(buckets).tolist() == list(range(49_999, -1, -1))
    assert max(map(len, buckets)) < 2500


@pytest.mark.parametrize(
    ("length", "block_bytes", "shard_bytes"),
    [(50, 2000, 3000), (9, 500, 4000), (70, 10**6, 10**6)],
)
def test_deduplicates_copies_boilerplate_and_overlapping_passages(
    spark, length, block_bytes, shard_bytes
):
    rng = random.Random(length)
    boilerplate = generate_text(-1, 25)
    quoted = generate_text(-2, 200) + " é漢😀" * 30
    rows = []
    for doc_id in rng.sample(range(-50, 1000), 150):
        start = rng.randrange(len(quoted))
        parts = [
            generate_text(doc_id + 100, 10),
            boilerplate,
            quoted[start : start + rng.randrange(40, 120)],
            "ab" * 40,
        ]
        rows.append((doc_id, "".join(rng.sample(parts, rng.randint(1, 4)))))
    result = remove_duplicate_substrings(
        create_df(spark, rows), length, block_bytes=block_bytes, shard_bytes=shard_bytes
    )
    assert collect_results(result) == reference_dedup(rows, length)


def test_handles_boundaries_and_edge_case_rows(spark):
    text_a = generate_text(1, 30)[:50]
    text_b = generate_text(2, 30)[:50]
    long_text = generate_text(3, 30_000)
    rows = [
        *[
            (1, text_a),
            (2, text_b),
            (3, text_a[:49]),
            (4, f"<{text_a}{text_b}>"),
            (5, text_a),
            (6, text_a[25:] + text_b[:25]),
        ],
        *[
            (7, None),
            (8, ""),
            (9, generate_text(9, 20)),
            (9, generate_text(9, 20)),
            (10, generate_text(10, 20) * 3),
        ],
        *[
            (None, text_a),
            (None, generate_text(11, 20)),
            (11, generate_text(11, 20)),
            (12, long_text),
            (13, f"[{long_text}]"),
        ],
        *[(14, "a" * 70_000), (15, "\0" * 60 + "a" * 70_000), (16, "\0" * 55)],
    ]
    docs = with_conflicting_columns(create_df(spark, rows), "kept", "n_bytes")
    actual = collect_results(
        remove_duplicate_substrings(docs, block_bytes=1000, shard_bytes=50_000)
    )
    assert actual == reference_dedup(rows, 50)
    assert (
        actual[4, 102, ((1, 101),), b"<>"]
        and actual[3, 49, (), text_a[:49].encode()]
        and actual[7, 0, (), b""]
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "short")]])
def test_handles_empty_input_and_texts_shorter_than_window(spark, rows):
    assert collect_results(
        remove_duplicate_substrings(create_df(spark, rows))
    ) == reference_dedup(rows, 50)


def test_repeated_passages_matches_reference_on_sample_data(spark, sample_dir):
    table = pq.read_table(f"{sample_dir}/documents.parquet", columns=["doc_id", "text"])
    expected = Counter(
        (
            doc_id,
            size,
            size - len(deduplicated),
            len(spans),
            hashlib.sha256(deduplicated).hexdigest(),
        )
        for doc_id, size, spans, deduplicated in reference_dedup(
            list(zip(*table.to_pydict().values())), 50
        )
    )
    assert to_multiset(repeated_passages(spark, sample_dir)) == expected
