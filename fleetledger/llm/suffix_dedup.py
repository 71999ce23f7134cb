"""Exact substring deduplication across documents (Lee et al., 2022) using a sharded suffix array.

Identical windows are adjacent in the suffix array and have the same anchor, so the array can be partitioned by anchor
into shards that are built independently, one bucket at a time (see ``suffix_sort``):

1. Count anchors to find those that occur in multiple blocks. A window whose anchor occurs in no other document cannot
   be a duplicate, so most text is never shuffled or sorted.
2. Deduplicate within each block by sorting its candidate suffixes and emitting only the first occurrence of each
   window. A passage is therefore shuffled once per block, however many documents contain it.
3. Sort the text pieces in each shard and report the later occurrences. To avoid skew, windows with a hot anchor are
   partitioned by a hash of all their bytes instead.
4. Remove the reported windows from the documents in each block.

Hashes only determine where a window is compared. Duplicates are confirmed by comparing bytes in suffix order.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from fleetledger.llm.arrays import (
    counts_to_offsets,
    pack_binary_column,
    run_offsets,
    mix_hash64,
    slices_by_weight,
    expand_ranges,
    unpack_binary_column,
)
from fleetledger.llm.text_blocks import WORD_BYTES, Block, pack_blocks
from fleetledger.llm.text_pieces import RUN_DTYPE, Pieces, Runs
from fleetledger.sources.scratch import materialize_with_metrics

_SHUFFLE_SCHEMA = pa.schema(
    {
        "shard": pa.int64(),
        "block": pa.int64(),
        "runs": pa.binary(),
        "n_bytes": pa.int64(),
        "text": pa.binary(),
    }
)
_WINDOWS_PER_BATCH = 1 << 20


def remove_duplicate_substrings(
    docs: DataFrame,
    length: int = 50,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_bytes: int = 2 << 20,
    shard_bytes: int = 4 << 20,
) -> DataFrame:
    """Remove every byte covered by a substring of ``length`` bytes that also occurs in a document with a smaller id.

    Returns one row per document: its integer id, ``n_bytes``, ``removed`` (the maximal removed spans, as byte offsets
    ``start`` and ``end``) and ``kept``, the remaining bytes. These may contain partial characters; use
    ``make_valid_utf8`` to convert them back to text. Matches are found in the original input and never span documents.

    Null text is treated as empty. Rows with the same id, including duplicate rows, are not deduplicated against each
    other, and rows with a null id are excluded from matching. Other columns are ignored, and empty input gives an empty
    result. Task memory scales with ``block_bytes`` and ``shard_bytes``, or with the longest text if that is larger.
    """
    if length < WORD_BYTES:
        raise ValueError(
            f"repeats must be at least {WORD_BYTES} bytes long, not {length}"
        )
    blocks, metrics = materialize_with_metrics(
        pack_blocks(docs, docs[id_column], docs[text_column], block_bytes),
        n_bytes="nvl(sum(n_bytes), 0)",
    )
    # A piece is the text of one run: its first window plus one byte for each additional window.
    pieces_per_shard = max(1, shard_bytes // (length + length // 4))
    anchor_counter = _AnchorCounter(
        length, 1 + metrics["n_bytes"] // (4 * shard_bytes), crowd=pieces_per_shard // 2
    )
    shared_anchors, metrics = materialize_with_metrics(
        anchor_counter.shared_anchors(blocks), n_runs="nvl(sum(n_runs), 0)"
    )
    pieces = _build_shard_pieces(
        blocks,
        shared_anchors,
        anchor_counter,
        shards=1 + metrics["n_runs"] // pieces_per_shard,
    )
    return _remove_duplicate_spans(
        blocks, _search_shards(pieces, length, shard_bytes), length
    ).withColumnRenamed("id", id_column)


@dataclass(frozen=True)
class _AnchorCounter:
    """Counts anchors by a compact key: a partition number plus 32 anchor bits. Collisions only cause extra sorting."""

    length: int
    parts: int
    crowd: int

    def keys(self, anchors: np.ndarray) -> np.ndarray:
        return (
            (anchors >> 32) % np.uint64(self.parts) << 32 | anchors & 0xFFFFFFFF
        ).astype(np.int64)

    def shared_anchors(self, blocks: DataFrame) -> DataFrame:
        """Return the ``keys`` each block shares with others. ``crowded`` flags hot keys (over ``crowd`` runs)."""

        def count_anchors(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in (
                Block.at(batch, row)
                for batch in batches
                for row in range(batch.num_rows)
            ):
                keys, run_counts = np.unique(
                    self.keys(block.anchored_runs(self.length)[2]), return_counts=True
                )
                bounds = run_offsets(keys >> 32)
                yield pa.record_batch(
                    {
                        "part": keys[bounds[:-1]] >> 32,
                        "block": np.full(len(bounds) - 1, block.number),
                        "keys": pack_binary_column(keys.astype(np.uint32), bounds),
                        "runs": pack_binary_column(
                            run_counts.astype(np.uint32), bounds
                        ),
                    }
                )

        def find_shared_keys(partition: pa.Table) -> pa.Table:
            (keys, sizes), (run_counts, _) = unpack_binary_column(
                partition["keys"], np.uint32
            ), unpack_binary_column(partition["runs"], np.uint32)
            _, key_ids, block_counts = np.unique(
                keys, return_inverse=True, return_counts=True
            )
            shared_idx = np.flatnonzero(block_counts[key_ids] > 1)
            bounds = np.searchsorted(shared_idx, counts_to_offsets(sizes))
            columns = {
                "block": partition["block"],
                "keys": pack_binary_column(
                    keys[shared_idx].astype(np.int64)
                    | partition["part"][0].as_py() << 32,
                    bounds,
                ),
                "crowded": pack_binary_column(
                    np.bincount(key_ids, run_counts)[key_ids[shared_idx]] > self.crowd,
                    bounds,
                ),
                "n_runs": np.diff(counts_to_offsets(run_counts[shared_idx])[bounds]),
            }
            return pa.table(columns).filter(columns["n_runs"] > 0)

        anchor_counts = blocks.mapInArrow(
            count_anchors, "part BIGINT, block BIGINT, keys BINARY, runs BINARY"
        )
        return anchor_counts.groupBy("part").applyInArrow(
            find_shared_keys, "block BIGINT, keys BINARY, crowded BINARY, n_runs BIGINT"
        )


def _build_shard_pieces(
    blocks: DataFrame,
    shared_anchors: DataFrame,
    anchor_counter: _AnchorCounter,
    shards: int,
) -> DataFrame:
    """Build the pieces for each shard. Duplicate runs already found within a block are included without their text."""
    length = anchor_counter.length

    def extract_pieces(block_table: pa.Table, anchor_table: pa.Table) -> pa.Table:
        block = Block.at(block_table)
        starts, counts, anchors = block.anchored_runs(length)
        local_duplicates = _search_block(block, starts, counts, anchors, length)
        is_unresolved = np.ones(len(block.data), bool)
        is_unresolved[
            expand_ranges(
                local_duplicates.runs["start"], local_duplicates.runs["count"]
            )
        ] = False
        local_table = pa.table(local_duplicates.by_block())
        tables = [
            local_table.append_column(
                "shard",
                [
                    _hash_to_shard(
                        mix_hash64(local_table["block"].to_numpy().view(np.uint64)),
                        shards,
                    )
                ],
            )
        ]

        keys = anchor_counter.keys(anchors)
        shared_keys = unpack_binary_column(anchor_table["keys"], np.int64)[0]
        is_hot = _is_in(
            keys, shared_keys[unpack_binary_column(anchor_table["crowded"], bool)[0]]
        )
        shared_runs = np.flatnonzero(_is_in(keys, shared_keys))
        for chunk in slices_by_weight(counts[shared_runs], _WINDOWS_PER_BATCH):
            chunk_runs = shared_runs[chunk]
            windows = expand_ranges(starts[chunk_runs], counts[chunk_runs])
            run_idx = np.repeat(chunk_runs, counts[chunk_runs])
            windows, run_idx = (
                windows[is_unresolved[windows]],
                run_idx[is_unresolved[windows]],
            )
            shard_keys = anchors[run_idx]
            shard_keys[is_hot[run_idx]] = block.window_hashes(
                windows[is_hot[run_idx]], length
            )
            bounds = run_offsets(windows - np.arange(len(windows)), run_idx, shard_keys)
            piece_starts = bounds[:-1]
            tables.append(
                _partition_by_shard(
                    block,
                    windows[piece_starts],
                    np.diff(bounds),
                    _hash_to_shard(shard_keys[piece_starts], shards),
                    length,
                )
            )
        return pa.concat_tables(
            [_SHUFFLE_SCHEMA.empty_table(), *tables], promote_options="default"
        )

    return (
        blocks.groupBy("block")
        .cogroup(shared_anchors.groupBy("block"))
        .applyInArrow(extract_pieces, from_arrow_schema(_SHUFFLE_SCHEMA))
    )


def _hash_to_shard(hashes: np.ndarray, shards: int) -> np.ndarray:
    return (hashes % np.uint64(shards)).astype(np.int64)


def _is_in(keys: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    return pc.is_in(pa.array(keys), pa.array(value_set)).to_numpy(zero_copy_only=False)


def _search_block(
    block: Block,
    starts: np.ndarray,
    counts: np.ndarray,
    anchors: np.ndarray,
    length: int,
) -> Runs:
    """Find windows that also occur under a smaller id in the same block. Adjacent runs are searched as one piece."""
    order = np.argsort(anchors)
    bounds = run_offsets(anchors[order])
    doc_idx = block.document_at(starts)[order]
    in_multiple_docs = np.minimum.reduceat(doc_idx, bounds[:-1]) != np.maximum.reduceat(
        doc_idx, bounds[:-1]
    )
    candidates = np.sort(order[np.repeat(in_multiple_docs, np.diff(bounds))])
    window_offsets = counts_to_offsets(counts[candidates])
    piece_bounds = run_offsets(starts[candidates] - window_offsets[:-1])
    return Pieces.cut(
        block,
        starts[candidates[piece_bounds[:-1]]],
        np.diff(window_offsets[piece_bounds]),
        length,
    ).search()[0]


def _partition_by_shard(
    block: Block,
    starts: np.ndarray,
    counts: np.ndarray,
    shard_ids: np.ndarray,
    length: int,
) -> pa.Table:
    order = np.argsort(shard_ids, kind="stable")
    bounds = run_offsets(shard_ids[order])
    rows = Pieces.cut(block, starts[order], counts[order], length).to_rows(bounds)
    return rows.append_column("shard", [shard_ids[order[bounds[:-1]]]])


def _search_shards(pieces: DataFrame, length: int, shard_bytes: int) -> DataFrame:
    """Return duplicate runs by block. An oversized shard flushes results early and keeps only the earliest pieces."""

    def search_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        buffered_bytes = 0
        flush_threshold = 2 * shard_bytes
        for batch in batches:
            yield batch.select(["block", "runs"]).filter(batch["text"].is_null())
            candidates = batch.drop_null()
            for chunk in slices_by_weight(
                candidates["n_bytes"].to_numpy(), shard_bytes // 2
            ):
                buffer.append(Pieces.from_rows(candidates[chunk], length))
                buffered_bytes += len(buffer[-1].text)
                if buffered_bytes > flush_threshold:
                    duplicates, remaining = Pieces.joined(buffer).search()
                    yield duplicates.by_block()
                    buffer = [remaining]
                    buffered_bytes = len(remaining.text)
                    flush_threshold = max(
                        flush_threshold,
                        buffered_bytes + shard_bytes,
                        buffered_bytes * 3 // 2,
                    )
        if buffer:
            yield Pieces.joined(buffer).search()[0].by_block()

    return pieces.groupBy("shard").applyInArrow(
        search_shard, "block BIGINT, runs BINARY"
    )


def _remove_duplicate_spans(
    blocks: DataFrame, duplicates: DataFrame, length: int
) -> DataFrame:
    def remove_spans(block_table: pa.Table, duplicate_table: pa.Table) -> pa.Table:
        block = Block.at(block_table)
        starts, ends = _merge_spans(
            block, unpack_binary_column(duplicate_table["runs"], RUN_DTYPE)[0], length
        )
        bounds = np.concatenate(
            [[0], np.column_stack([starts, ends]).ravel(), [len(block.data)]]
        )
        retained_bytes = block.data[
            np.repeat(np.arange(len(bounds) - 1) % 2 == 0, np.diff(bounds))
        ]
        span_offsets = np.searchsorted(starts, block.bounds)
        doc_starts = block.bounds[block.document_at(starts)]
        spans = pa.StructArray.from_arrays(
            [starts - doc_starts, ends - doc_starts], ["start", "end"]
        )
        return pa.table(
            {
                "id": block.ids,
                "n_bytes": np.diff(block.bounds),
                "removed": pa.ListArray.from_arrays(
                    span_offsets.astype(np.int32), spans
                ),
                "kept": pack_binary_column(
                    retained_bytes,
                    block.bounds - counts_to_offsets(ends - starts)[span_offsets],
                ),
            }
        )

    output_schema = "id BIGINT, n_bytes BIGINT, removed ARRAY<STRUCT<start: BIGINT, end: BIGINT>>, kept BINARY"
    return (
        blocks.groupBy("block")
        .cogroup(duplicates.groupBy("block"))
        .applyInArrow(remove_spans, output_schema)
    )


def _merge_spans(
    block: Block, runs: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent windows into maximal byte spans, without crossing document boundaries."""
    runs = runs[np.argsort(runs["start"])]
    starts = runs["start"].astype(np.int64)
    max_ends = np.maximum.accumulate(starts + runs["count"] + length - 1)
    bounds = run_offsets(
        np.cumsum(starts > np.roll(max_ends, 1)), block.document_at(starts)
    )
    return starts[bounds[:-1]], max_ends[bounds[1:] - 1]
