"""Exact near-duplicate detection for embeddings: int8 candidate filtering, then double-precision verification.

Identical vectors are deduplicated and the distinct ones are hash-partitioned into tiles. Only the quantised form of a
tile is shuffled to the tiles it is multiplied with. Each vector stores the norm of its quantisation error, which bounds
the difference between the approximate and true cosine, so the filter has no false negatives. Full-precision vectors are
fetched only for candidates.

Every pair of tiles is multiplied, so the cost is quadratic in the number of distinct vectors, split into evenly sized
tasks. Each task emits a count and one edge per vector instead of all matching pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exists,
    explode,
    expr,
    forall,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    when,
)

from fleetledger.llm.groups import UnionFind, label_components
from fleetledger.operators.keyed import lookup_join
from fleetledger.sources.scratch import materialize_with_metrics

_MAX_QUANTISED_CODE = 127
# Covers the single-precision rounding of the scaled products. The integer products themselves are exact.
_ROUNDING_TOLERANCE = 1e-5
_CELLS_PER_BATCH = 1 << 20
_TILE_PAIRS_PER_CORE = 4
_TILE_PAIR_KEYS = ("dimension", "low_tile", "high_tile")


@dataclass(frozen=True)
class QuantisedVectors:
    """Unit vectors approximated as ``scales * codes``, with the L2 norm of each residual in ``errors``."""

    codes: np.ndarray
    scales: np.ndarray
    errors: np.ndarray

    @classmethod
    def of(cls, vectors: np.ndarray) -> QuantisedVectors:
        """Normalise each vector to unit length and quantise it to the full int8 range."""
        unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        scales = np.abs(unit_vectors).max(axis=1) / _MAX_QUANTISED_CODE
        codes = np.rint(unit_vectors / scales[:, None]).astype(np.int8)
        return cls(
            codes,
            scales,
            np.linalg.norm(unit_vectors - scales[:, None] * codes, axis=1),
        )


def find_candidate_pairs(
    left: QuantisedVectors, right: QuantisedVectors, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of index pairs whose cosine may reach the threshold, each pair once if ``left is right``.

    With ``u = a + e`` and ``v = b + f``, ``u.v = a.b + e.v + a.f``, which is at most ``a.b + |e| + (1 + |e|) |f|``.
    """
    # Matrix multiplication is faster in floating point, and is exact as long as the sums fit in the mantissa.
    exact_dtype = (
        np.float32
        if left.codes.shape[1] * _MAX_QUANTISED_CODE**2 < 2**24
        else np.float64
    )
    right_codes_t = right.codes.astype(exact_dtype).T
    right_scales = right.scales.astype(exact_dtype)
    max_errors = left.errors + (1 + left.errors) * right.errors.max()
    row_thresholds = (
        (threshold - _ROUNDING_TOLERANCE - max_errors) / left.scales
    ).astype(exact_dtype)
    batch_size = max(1, _CELLS_PER_BATCH // len(right.codes))
    for start in range(0, len(left.codes), batch_size):
        products = (
            left.codes[start : start + batch_size].astype(exact_dtype) @ right_codes_t
        )
        products *= right_scales
        flat_idx = np.flatnonzero(
            products >= row_thresholds[start : start + batch_size, None]
        )
        left_idx, right_idx = np.divmod(
            flat_idx + start * len(right.codes), len(right.codes)
        )
        error_bounds = (
            left.errors[left_idx]
            + (1 + left.errors[left_idx]) * right.errors[right_idx]
            + _ROUNDING_TOLERANCE
        )
        is_candidate = (
            products.ravel()[flat_idx] * left.scales[left_idx] + error_bounds
            >= threshold
        )
        if left is right:
            is_candidate &= left_idx < right_idx
        yield left_idx[is_candidate], right_idx[is_candidate]


def cluster_embeddings(
    df: DataFrame,
    threshold: float = 0.95,
    *,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    tile_values: int = 1 << 21,
) -> DataFrame:
    """Cluster near duplicates and return each input row's id, ``n_links``, ``component_id`` and ``kept``.

    Two rows are linked if their cosine similarity is at least ``threshold``. ``n_links`` counts a row's neighbours,
    ``component_id`` is the smallest id in its connected component, and ``kept`` marks the rows with that id.

    Vectors that are null, empty or all zero, or contain a null or non-finite value, are never linked, nor are vectors
    of different dimensions. Duplicate rows link to each other. A row with a null id is linked as usual, but never
    supplies a component id and is never kept. Other columns are ignored, and empty input gives an empty result.
    ``tile_values`` is the approximate maximum number of values per tile. Larger tiles use more memory but shuffle less.
    """
    if not -1 <= threshold <= 1:
        raise ValueError(
            f"a cosine threshold lies between -1 and 1, unlike {threshold}"
        )
    vectors_df = df.select(
        df[id_column].alias("id"),
        _valid_vector_or_null(df[vector_column]).alias("vector"),
    )
    distinct_df, metrics = materialize_with_metrics(
        vectors_df.groupBy("vector")
        .agg(count("*").alias("copies"), F.min("id").alias("first_id"))
        .withColumn("node", monotonically_increasing_id())
        .filter("vector IS NOT NULL"),
        numbers="nvl(sum(size(vector)), 0)",
    )
    min_tiles = math.isqrt(
        2 * _TILE_PAIRS_PER_CORE * df.sparkSession.sparkContext.defaultParallelism
    )
    num_tiles = max(min_tiles, math.ceil(metrics["numbers"] / tile_values))
    tiled_df = distinct_df.selectExpr(
        "node",
        "vector",
        "copies",
        "size(vector) AS dimension",
        f"CAST(pmod(xxhash64(node), {num_tiles}) AS INT) AS tile",
    )
    verified_df, metrics = materialize_with_metrics(
        _verify_candidates(
            _find_candidate_nodes(tiled_df, num_tiles, threshold), tiled_df, threshold
        ),
        links="count_if(node <> root)",
    )
    components_df = label_components(
        distinct_df.select("node", "first_id"),
        verified_df.filter("node <> root"),
        metrics["links"],
    )
    neighbour_counts_df = verified_df.groupBy("node").agg(
        F.sum("partners").alias("partners")
    )
    clusters_df = distinct_df.join(components_df, "node").join(
        neighbour_counts_df, "node", "left"
    )
    component_id = coalesce("component_id", "id")
    return lookup_join(
        vectors_df,
        clusters_df.select("vector", "copies", "partners", "component_id"),
        ["vector"],
        "left",
    ).select(
        col("id").alias(id_column),
        expr("nvl(copies - 1, 0) + nvl(partners, 0)").alias("n_links"),
        component_id.alias("component_id"),
        coalesce(col("id") == component_id, lit(False)).alias("kept"),
    )


def _valid_vector_or_null(vector: Column) -> Column:
    values = vector.cast("array<double>")
    all_finite = forall(values, lambda x: F.abs(x) < math.inf)
    return when(all_finite & exists(values, lambda x: x != 0), values)


def _to_scaled_matrix(table: pa.Table) -> np.ndarray:
    """Stack the vectors, scaling each by a power of two so that squares stay in range and cosines are unchanged."""
    vectors = (
        table["vector"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(table.num_rows, -1)
    )
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _find_candidate_nodes(
    tiled_df: DataFrame, num_tiles: int, threshold: float
) -> DataFrame:
    """Return the nodes that belong to at least one candidate pair, for each pair of tiles."""

    def quantise_tile(table: pa.Table) -> pa.Table:
        arrays = vars(QuantisedVectors.of(_to_scaled_matrix(table))) | {
            "nodes": table["node"].to_numpy()
        }
        key_columns = {name: table[name][:1] for name in ("dimension", "tile")}
        return pa.table(
            key_columns | {name: [values.tobytes()] for name, values in arrays.items()}
        )

    def select_candidates(tile_pair: pa.Table) -> pa.Table:
        tiles = [
            _unpack_tile(**tile)
            for tile in tile_pair.drop_columns(["low_tile", "high_tile"]).to_pylist()
        ]
        masks = [np.zeros(len(nodes), bool) for nodes, _ in tiles]
        # A single tile is not always a self-pair: the other tile may have no vectors of this dimension.
        if len(tiles) == 2 or tile_pair["low_tile"][0] == tile_pair["high_tile"][0]:
            for left_idx, right_idx in find_candidate_pairs(
                tiles[0][1], tiles[-1][1], threshold
            ):
                masks[0][left_idx] = masks[-1][right_idx] = True
        candidates = np.concatenate(
            [nodes[mask] for (nodes, _), mask in zip(tiles, masks)]
        )
        key_columns = {
            name: pa.repeat(tile_pair[name][0], len(candidates))
            for name in ("low_tile", "high_tile")
        }
        return pa.table(key_columns | {"node": candidates})

    return (
        tiled_df.groupBy("dimension", "tile")
        .applyInArrow(
            quantise_tile,
            "dimension INT, tile INT, codes BINARY, scales BINARY, errors BINARY, nodes BINARY",
        )
        .withColumn("partner", explode(sequence(lit(0), lit(num_tiles - 1))))
        .withColumns(
            {
                "low_tile": least("tile", "partner"),
                "high_tile": greatest("tile", "partner"),
            }
        )
        .drop("tile", "partner")
        .groupBy(*_TILE_PAIR_KEYS)
        .applyInArrow(select_candidates, "low_tile INT, high_tile INT, node BIGINT")
    )


def _unpack_tile(
    dimension: int, codes: bytes, scales: bytes, errors: bytes, nodes: bytes
) -> tuple[np.ndarray, QuantisedVectors]:
    matrix = np.frombuffer(codes, np.int8).reshape(-1, dimension)
    return np.frombuffer(nodes, np.int64), QuantisedVectors(
        matrix, np.frombuffer(scales), np.frombuffer(errors)
    )


def _verify_candidates(
    candidates_df: DataFrame, tiled_df: DataFrame, threshold: float
) -> DataFrame:
    """Verify candidates per tile pair, returning each matched node's linked row count and local component ``root``."""

    def verify_tile_pair(table: pa.Table) -> pa.Table:
        table = table.sort_by("tile")
        tile_ids, nodes, copies = (
            table[name].to_numpy() for name in ("tile", "node", "copies")
        )
        union_find = UnionFind(len(nodes))
        neighbour_counts = np.zeros(len(nodes), np.int64)
        for left_idx, right_idx in _find_similar_pairs(
            _to_scaled_matrix(table),
            int(np.searchsorted(tile_ids, tile_ids[-1])),
            threshold,
        ):
            np.add.at(neighbour_counts, left_idx, copies[right_idx])
            np.add.at(neighbour_counts, right_idx, copies[left_idx])
            union_find.join(left_idx, right_idx)
        return pa.table(
            {
                "node": nodes,
                "root": nodes[union_find.roots],
                "partners": neighbour_counts,
            }
        ).filter(neighbour_counts > 0)

    candidate_vectors_df = lookup_join(candidates_df, tiled_df, ["node"])
    return candidate_vectors_df.groupBy(*_TILE_PAIR_KEYS).applyInArrow(
        verify_tile_pair, "node BIGINT, root BIGINT, partners BIGINT"
    )


def _find_similar_pairs(
    vectors: np.ndarray, split_idx: int, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield index pairs of similar vectors on opposite sides of ``split_idx``, or among all vectors if it is 0."""
    right = QuantisedVectors.of(vectors[split_idx:])
    left = QuantisedVectors.of(vectors[:split_idx]) if split_idx else right
    squared_norms = np.einsum("ij,ij->i", vectors, vectors)
    batch_size = max(1, _CELLS_PER_BATCH // (16 * vectors.shape[1]))
    for left_candidates, right_candidates in find_candidate_pairs(
        left, right, threshold
    ):
        for start in range(0, len(left_candidates), batch_size):
            left_idx = left_candidates[start : start + batch_size]
            right_idx = right_candidates[start : start + batch_size] + split_idx
            cosines = np.einsum(
                "ij,ij->i", vectors[left_idx], vectors[right_idx]
            ) / np.sqrt(squared_norms[left_idx] * squared_norms[right_idx])
            yield left_idx[cosines >= threshold], right_idx[cosines >= threshold]
