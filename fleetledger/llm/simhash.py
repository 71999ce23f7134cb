"""Near-duplicate detection with SimHash (Charikar, 2002) and exact neighbour search using vantage-point trees.

The top levels of a tree, fitted on a bounded sample, partition the distinct fingerprints into shards. Each fingerprint
is indexed in one shard and sent as a query to every shard its search radius overlaps. A task then builds the rest of
the tree for that shard and searches it. The sample only affects shard balance, never the result.

Hamming distances between 64-bit hashes concentrate around 32, so the triangle inequality prunes little at a radius of
four. The bits are therefore split into bands, each with its own tree: two fingerprints that differ in ``d`` bits differ
in at most ``d // bands`` bits of some band, and that smaller radius prunes far more. One band gives a standard tree.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    expr,
    md5,
    struct,
    to_json,
    unhex,
    xxhash64,
)

from fleetledger.llm.arrays import counts_to_offsets, mix_hash64, expand_ranges
from fleetledger.llm.columns import placeholder_column_names
from fleetledger.llm.groups import label_components, build_spanning_forest
from fleetledger.llm.vantage_tree import VantagePointTree, find_nearby_pairs
from fleetledger.operators.keyed import lookup_join, split_by_bloom_filter
from fleetledger.sources.scratch import materialize, materialize_with_metrics

# The sample used to fit the shards has at most SAMPLE_PER_SHARD * 2 ** MAX_SHARD_DEPTH fingerprints (16 MB).
SAMPLE_PER_SHARD = 32
MAX_SHARD_DEPTH = 16

_QUERIES_PER_INDEXED_POINT = 4
_BYTES_PER_BATCH = 1 << 19
_WHITE_SPACE = re.compile(rb"\s")


def fingerprint(text: Column, shingle_words: int = 4, seed: int = 42) -> Column:
    """Compute the text's 64-bit SimHash: a bit is set if it is set in more than half of the shingle hashes.

    The text is split on ASCII whitespace and A to Z are lowercased. A shingle is ``shingle_words`` words joined by
    spaces, or all words if there are fewer, and is hashed with XXH64. Returns 0 if the text is null or has no words.
    """
    if shingle_words < 1:
        raise ValueError(f"a shingle needs at least one word, not {shingle_words}")

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_simhash(value.as_py() or b"", shingle_words, seed) for value in texts],
            pa.int64(),
        )

    return arrow_udf(compute_fingerprints, "BIGINT")(text.cast("binary"))


def _simhash(text: bytes, shingle_words: int, seed: int) -> int:
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    for shingles in _iter_shingle_batches(text.lower(), shingle_words):
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(seed)), np.uint64
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
        n_shingles += len(hashes)
    return int(np.packbits(2 * bit_counts > n_shingles).view(np.int64)[0])


def _iter_shingle_batches(text: bytes, shingle_words: int) -> Iterator[Iterator[bytes]]:
    """Yield shingles in batches to avoid holding every word of a very long text in memory."""
    words, start, has_full_shingle = [], 0, False
    while start < len(text):
        separator = _WHITE_SPACE.search(text, start + _BYTES_PER_BATCH)
        stop = separator.end() if separator else len(text)
        words, start = words + text[start:stop].split(), stop
        if len(words) >= shingle_words:
            yield map(
                b" ".join, zip(*(words[shift:] for shift in range(shingle_words)))
            )
            words, has_full_shingle = words[len(words) - shingle_words + 1 :], True
    if words and not has_full_shingle:
        yield iter([b" ".join(words)])


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each document's id, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Documents are connected if their fingerprints differ in at most ``max_distance`` bits. Null and empty texts have
    fingerprint 0 and are matched like any other, and long texts are never truncated. Duplicate input rows are
    preserved. Documents with a null id are matched too; ``component_id`` is null only if every id in the component is
    null. Other columns are ignored, and empty input gives an empty result.
    """
    fingerprints = docs.select(
        docs[id_column].alias("id"),
        fingerprint(docs[text_column], shingle_words).alias("node"),
    )
    clustered = cluster_fingerprints(materialize(fingerprints), max_distance)
    return clustered.select(
        col("id").alias(id_column), col("node").alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep exactly one row per ``near_duplicates`` component, preserving all columns regardless of their names.

    The row with the smallest id is kept. Null ids sort last, ties are broken by a digest of the whole row, and
    identical rows are deduplicated. Only rows whose id may be dropped are joined against the selected representatives;
    the rest pass through without a shuffle. ``docs`` is scanned three times, so it should be materialized.
    """
    placeholders = placeholder_column_names(docs)
    id_placeholder, text_placeholder = (
        placeholders[docs.columns.index(name)] for name in (id_column, text_column)
    )
    rows = docs.toDF(*placeholders).withColumn("id", col(id_placeholder))
    digest_input = struct(
        *(
            md5(name).alias(name) if name == text_placeholder else name
            for name in placeholders
        )
    )
    digest = unhex(md5(to_json(digest_input))).alias("digest")
    fingerprints = materialize(
        rows.select(
            "id",
            digest,
            fingerprint(col(text_placeholder), shingle_words).alias("node"),
        )
    )
    representatives = materialize(
        cluster_fingerprints(fingerprints, max_distance)
        .groupBy("root")
        .agg(expr("min(struct(id IS NULL, id, digest)) AS first"))
        .select("first.id", "first.digest")
    )
    dropped_ids = materialize(
        fingerprints.select("id").exceptAll(representatives.select("id"))
    )
    candidates, passthrough = split_by_bloom_filter(rows, dropped_ids, ["id"])
    retained_digests = materialize(
        split_by_bloom_filter(representatives, dropped_ids, ["id"])[0].select("digest")
    )
    retained = lookup_join(
        candidates.select("*", digest), retained_digests, ["digest"]
    ).dropDuplicates(["digest"])
    return (
        passthrough.select(*placeholders)
        .union(retained.select(*placeholders))
        .toDF(*docs.columns)
    )


def cluster_fingerprints(
    fingerprints: DataFrame,
    max_distance: int,
    bands: int = 3,
    shard_size: int = 1 << 19,
) -> DataFrame:
    """Add ``root`` and ``component_id`` to a materialized DataFrame of ``id`` and ``node`` (the fingerprint).

    Fingerprints are deduplicated before the search. Each task holds about ``shard_size`` distinct fingerprints.
    """
    if max_distance < 0 or not 1 <= bands <= 64:
        raise ValueError(
            f"need a distance of at least 0 and 1 to 64 bands, not {max_distance} and {bands}"
        )
    distinct, metrics = materialize_with_metrics(
        fingerprints.groupBy("node").agg(F.min("id").alias("first_id")), size="count(1)"
    )
    nodes = distinct.select("node")
    layouts = _plan_shards(
        nodes, metrics["size"], bands, max_distance // bands, shard_size
    )
    edges, metrics = materialize_with_metrics(
        _search_shards(nodes, layouts, max_distance), size="count(1)"
    )
    return lookup_join(
        fingerprints,
        label_components(distinct, edges, metrics["size"]).drop("first_id"),
        ["node"],
    )


@dataclass(frozen=True)
class _ShardLayout:
    """Shard layout for one band. Skewed shards become cell grids: indexed points hash to a row, queries to a column."""

    tree: VantagePointTree
    reach: int
    rows: np.ndarray
    columns: np.ndarray

    @classmethod
    def fit(
        cls,
        sample: np.ndarray,
        mask: np.uint64,
        radius: int,
        depth: int,
        samples_per_cell: float,
    ) -> _ShardLayout:
        tree = VantagePointTree.fit(sample, mask, depth)
        index_shards, _, query_shards = _route_to_shards(tree, sample, radius)
        rows = np.bincount(index_shards, minlength=tree.leaves) / samples_per_cell
        columns = np.bincount(query_shards, minlength=tree.leaves) / (
            samples_per_cell * _QUERIES_PER_INDEXED_POINT
        )
        return cls(
            tree,
            radius,
            *(np.maximum(1, np.rint(dim)).astype(np.int64) for dim in (rows, columns)),
        )

    def route(
        self, points: np.ndarray
    ) -> Iterator[tuple[bool, np.ndarray, np.ndarray]]:
        """Yield ``(is_indexed, points, cells)`` assignments, first for indexing and then for querying."""
        cell_offsets = counts_to_offsets(self.rows * self.columns)
        salts = (mix_hash64(points) >> 1).astype(np.int64)
        index_shards, query_idx, query_shards = _route_to_shards(
            self.tree, points, self.reach
        )
        width = self.columns[index_shards]
        yield True, np.repeat(points, width), expand_ranges(
            cell_offsets[index_shards] + salts % self.rows[index_shards] * width, width
        )
        row = expand_ranges(np.zeros_like(query_shards), self.rows[query_shards])
        query_idx = np.repeat(query_idx, self.rows[query_shards])
        query_shards = np.repeat(query_shards, self.rows[query_shards])
        yield False, points[query_idx], cell_offsets[query_shards] + row * self.columns[
            query_shards
        ] + salts[query_idx] % self.columns[query_shards]


def _route_to_shards(
    tree: VantagePointTree, points: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the shard that indexes each point, and the point index and target shard of each query.

    A pair only needs to be found once, so points do not query shards numbered lower than their own.
    """
    index_shards = tree.leaf_of(points)
    query_idx, query_shards = tree.search(points, radius)
    is_needed = query_shards >= index_shards[query_idx]
    return index_shards, query_idx[is_needed], query_shards[is_needed]


def _plan_shards(
    nodes: DataFrame, n_nodes: int, bands: int, radius: int, shard_size: int
) -> list[_ShardLayout]:
    n_shards = max(
        nodes.sparkSession.sparkContext.defaultParallelism, -(-n_nodes // shard_size)
    )
    depth = min(
        (n_shards - 1).bit_length(),
        (n_nodes // SAMPLE_PER_SHARD).bit_length(),
        MAX_SHARD_DEPTH,
    )
    sample_table = (
        nodes.orderBy(xxhash64("node")).limit(SAMPLE_PER_SHARD << depth).toArrow()
    )
    sample = sample_table["node"].to_numpy().view(np.uint64)
    band_bounds = [64 * band // bands for band in range(bands + 1)]
    masks = [
        np.uint64((1 << high) - (1 << low))
        for low, high in zip(band_bounds, band_bounds[1:])
    ]
    return [
        _ShardLayout.fit(
            sample,
            mask,
            radius,
            depth,
            shard_size * max(1, len(sample)) / max(1, n_nodes),
        )
        for mask in masks
    ]


def _search_shards(
    nodes: DataFrame, layouts: list[_ShardLayout], max_distance: int
) -> DataFrame:
    search_params = [(layout.tree.mask, layout.reach) for layout in layouts]

    def route_to_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for band, layout in enumerate(layouts):
                for is_indexed, points, cells in layout.route(
                    batch["node"].to_numpy().view(np.uint64)
                ):
                    tag_columns = {
                        "band": np.full(len(cells), band, np.int32),
                        "resident": np.full(len(cells), is_indexed),
                    }
                    yield pa.record_batch(
                        tag_columns | {"cell": cells, "node": points.view(np.int64)}
                    )

    def search_cell(cell: pa.Table) -> pa.Table:
        points, point_ids = np.unique(
            cell["node"].to_numpy().view(np.uint64), return_inverse=True
        )
        is_indexed = cell["resident"].to_numpy()
        query_ids = point_ids[~is_indexed]
        indexed_ids = point_ids[is_indexed]

        def iter_edges() -> Iterator[tuple[np.ndarray, np.ndarray]]:
            query_points = points[query_ids]
            indexed_points = points[indexed_ids]
            for query_idx, match_idx in find_nearby_pairs(
                query_points, indexed_points, *search_params[cell["band"][0].as_py()]
            ):
                is_near = (
                    np.bitwise_count(
                        query_points[query_idx] ^ indexed_points[match_idx]
                    )
                    <= max_distance
                )
                yield query_ids[query_idx[is_near]], indexed_ids[match_idx[is_near]]

        return build_spanning_forest(points.view(np.int64), iter_edges())

    routed = nodes.mapInArrow(
        route_to_cells, "band INT, resident BOOLEAN, cell BIGINT, node BIGINT"
    )
    return routed.groupBy("band", "cell").applyInArrow(
        search_cell, "node BIGINT, root BIGINT"
    )
