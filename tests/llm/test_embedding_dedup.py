"""Test embedding deduplication against a brute-force pairwise comparison."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest

from fleetledger.llm.embedding_dedup import (
    QuantisedVectors,
    cluster_embeddings,
    find_candidate_pairs,
)
from fleetledger.llm.queries import embedding_near_duplicates
from tests.comparison import assert_same_table
from tests.llm.corpus import (
    to_multiset,
    connected_components,
    run_reference_sql,
    create_df,
    with_conflicting_columns,
)

VECTORS_SCHEMA = "vec_id BIGINT, embedding ARRAY<DOUBLE>"


def generate_near_threshold_vectors(count: int, dimension: int) -> np.ndarray:
    """Generate clustered vectors with many cosine similarities just above and just below 0.95."""
    rng = np.random.default_rng(dimension)
    centres = rng.normal(size=(count // 10, dimension))
    return centres[rng.integers(len(centres), size=count)] + 0.23 * rng.normal(
        size=(count, dimension)
    )


def cosine_similarity_matrix(vectors: np.ndarray) -> np.ndarray:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return unit_vectors @ unit_vectors.T


@pytest.mark.parametrize("dimension", [2, 64, 1500])
def test_int8_prefilter_has_full_recall_and_bounded_error(dimension):
    vectors = generate_near_threshold_vectors(400, dimension)
    vectors[::7, 0] *= 30
    tile = QuantisedVectors.of(vectors)
    similarities = cosine_similarity_matrix(vectors)
    candidates = {
        pair
        for left, right in find_candidate_pairs(tile, tile, 0.95)
        for pair in zip(left, right)
    }
    assert tile.codes.dtype == np.int8
    assert set(zip(*np.nonzero(np.triu(similarities >= 0.95, 1)))) <= candidates
    assert all(
        similarities[pair] > 0.95 - 4.5 * tile.errors.max() for pair in candidates
    )


def test_finds_edges_and_components_across_tiles(spark):
    vectors = generate_near_threshold_vectors(300, 16)
    dense_cluster = vectors[0] + 1e-3 * np.random.default_rng(0).normal(size=(100, 16))
    vectors = np.concatenate([vectors, dense_cluster, np.tile(vectors[1], (100, 1))])
    adjacency = (cosine_similarity_matrix(vectors) >= 0.95) & ~np.eye(
        len(vectors), dtype=bool
    )
    components = connected_components(range(len(vectors)), zip(*np.nonzero(adjacency)))
    expected = Counter(
        (vec_id, adjacency[vec_id].sum(), min(members), min(members) == vec_id)
        for vec_id, members in components.items()
    )
    assert (
        to_multiset(
            cluster_embeddings(
                create_df(spark, enumerate(vectors.tolist()), VECTORS_SCHEMA),
                tile_values=500,
            )
        )
        == expected
    )


def test_handles_edge_case_vectors_and_ids(spark):
    def vector_with_cosine(cosine: float) -> list[float]:
        return [cosine, 0.0, 0.0, math.sqrt(1 - cosine**2)]

    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ]
    rows = [
        *enumerate(invalid_vectors * 2),
        *[
            (20, [1e300, 1e300]),
            (21, [1e-310, 1e-310]),
            (None, [2.0, 2.0]),
            (22, [1.0, 1.0, 0.0]),
        ],
        *[(30, [-1.0, 0.0]), (30, [-1.0, 0.0]), (None, [0.0, -1.0])],
        *[
            (40, vector_with_cosine(1)),
            (41, vector_with_cosine(0.95 + 1e-12)),
            (42, [0.95 - 1e-12, 0.0, math.sqrt(1 - 0.95**2), 0.0]),
        ],
    ]
    result = cluster_embeddings(
        with_conflicting_columns(
            create_df(spark, rows, VECTORS_SCHEMA), "vector", "kept"
        )
    )
    assert to_multiset(result) == Counter(
        [
            *((vec_id, 0, vec_id, True) for vec_id in range(12)),
            *[
                (20, 2, 20, True),
                (21, 2, 20, False),
                (None, 2, 20, False),
                (22, 0, 22, True),
            ],
            *[(30, 1, 30, True), (30, 1, 30, True), (None, 0, None, False)],
            *[(40, 1, 40, True), (41, 1, 40, False), (42, 0, 42, True)],
        ]
    )


def test_handles_empty_table(spark):
    assert cluster_embeddings(create_df(spark, [], VECTORS_SCHEMA)).collect() == []


def test_query_matches_reference_sql(spark, sample_dir):
    expected = run_reference_sql("embedding_near_duplicates", sample_dir)
    assert_same_table(embedding_near_duplicates(spark, sample_dir).toArrow(), expected)
