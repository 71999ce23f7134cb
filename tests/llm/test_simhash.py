"""Test SimHash fingerprints against naive bit counting, and clusters against a brute-force pairwise comparison."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
import xxhash

from fleetledger.llm.queries import simhash_groups
from fleetledger.llm.simhash import (
    drop_near_duplicates,
    cluster_fingerprints,
    near_duplicates,
)
from fleetledger.llm.vantage_tree import find_nearby_pairs
from tests.llm.corpus import (
    to_multiset,
    connected_components,
    create_df,
    generate_text,
    with_conflicting_columns,
)


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, min(len(words), 1)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_cluster_ids(
    ids: list, fingerprints: list[int], max_distance: int = 4
) -> list:
    bits = np.array(fingerprints, np.uint64)
    components = connected_components(
        range(len(ids)),
        zip(*np.nonzero(np.bitwise_count(bits[:, None] ^ bits) <= max_distance)),
    )
    return [
        min((ids[i] for i in members if ids[i] is not None), default=None)
        for members in components.values()
    ]


def generate_clustered_fingerprints() -> np.ndarray:
    """Generate random fingerprints, chains with one to six bit flips per step, and a cluster sharing most bits."""
    rng = np.random.default_rng(5)
    values = rng.integers(2**64, size=600, dtype=np.uint64).tolist()
    for parent in range(500, 1200):
        values.append(
            values[parent]
            ^ sum(1 << int(bit) for bit in rng.choice(64, rng.integers(1, 7), False))
        )
    return np.array(
        values
        + [values[0] ^ int(low_bits) for low_bits in rng.integers(2**20, size=600)],
        np.uint64,
    )


@pytest.mark.parametrize(("mask", "reach"), [(2**64 - 1, 4), (2**21 - 1, 1)])
def test_vp_tree_finds_all_nearby_pairs_and_prunes_most_others(mask, reach):
    points, mask = generate_clustered_fingerprints()[:1300], np.uint64(mask)
    candidates = {
        pair
        for left, right in find_nearby_pairs(points, points, mask, reach)
        for pair in zip(left, right)
    }
    assert (
        set(
            zip(
                *np.nonzero(
                    np.bitwise_count((points[:, None] ^ points) & mask) <= reach
                )
            )
        )
        <= candidates
    )
    assert len(candidates) < len(points) ** 2 * reach / 12


@pytest.mark.parametrize(
    ("max_distance", "bands", "shard_size"), [(4, 3, 40), (5, 1, 200)]
)
def test_clusters_fingerprints_across_skewed_shards(
    spark, max_distance, bands, shard_size
):
    fingerprints = generate_clustered_fingerprints()
    df = create_df(
        spark, enumerate(fingerprints.view(np.int64).tolist()), "id BIGINT, node BIGINT"
    )
    expected = reference_cluster_ids(
        list(range(len(fingerprints))), fingerprints.tolist(), max_distance
    )
    clustered_df = cluster_fingerprints(df, max_distance, bands, shard_size)
    assert to_multiset(clustered_df, "id", "component_id") == Counter(
        enumerate(expected)
    )


EDGE_CASE_ROWS = [
    *[
        (1, None),
        (2, ""),
        (3, " \t\n"),
        (4, "One"),
        (5, "one"),
        (6, "É a b"),
        (7, "é a b"),
        (8, "a b c d e"),
    ],
    *[
        (9, generate_text(1, 200_000)),
        (10, generate_text(1, 200_000) + " and more"),
        (11, generate_text(2, 50)),
        (11, generate_text(2, 50)),
    ],
    *[
        (None, generate_text(2, 50).upper()),
        (None, generate_text(3, 50)),
        (None, generate_text(3, 50)),
        (12, generate_text(4, 50)),
        (12, generate_text(5, 50)),
    ],
]


def test_handles_edge_case_rows(spark):
    ids = [row[0] for row in EDGE_CASE_ROWS]
    fingerprints = [plain_fingerprint(row[1]) for row in EDGE_CASE_ROWS]
    result = near_duplicates(
        with_conflicting_columns(
            create_df(spark, EDGE_CASE_ROWS), "fingerprint", "component_id"
        )
    )
    actual = Counter(
        (doc_id, fingerprint % 2**64, component)
        for doc_id, fingerprint, component in result.collect()
    )
    assert actual == Counter(
        zip(ids, fingerprints, reference_cluster_ids(ids, fingerprints))
    )


def test_deduplication_keeps_one_row_per_cluster(spark):
    docs = with_conflicting_columns(create_df(spark, EDGE_CASE_ROWS))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert to_multiset(deduplicated_df, "doc_id") == Counter(
        (doc_id,) for doc_id in [1, 4, 6, 7, 8, 9, 11, None, 12, 12]
    )


def test_id_filter_false_positives_do_not_affect_deduplication(spark, monkeypatch):
    monkeypatch.setattr("fleetledger.operators.keyed._FILTER_WORD_BITS", 1)
    rows = [(doc_id, generate_text(doc_id % 100, 30)) for doc_id in range(400)] + [
        (399, generate_text(500, 30))
    ]
    assert to_multiset(drop_near_duplicates(create_df(spark, rows))) == Counter(
        [*rows[:100], rows[-1]]
    )


def test_handles_empty_table(spark):
    assert near_duplicates(create_df(spark, [])).collect() == []


def test_query_matches_reference_on_sample_data(spark, sample_dir):
    ids, texts = (
        pq.read_table(f"{sample_dir}/documents.parquet", columns=["doc_id", "text"])
        .to_pydict()
        .values()
    )
    fingerprints = list(map(plain_fingerprint, texts))
    expected = zip(
        ids,
        (f"{fingerprint:016x}" for fingerprint in fingerprints),
        reference_cluster_ids(ids, fingerprints),
    )
    assert to_multiset(simhash_groups(spark, sample_dir)) == Counter(expected)
