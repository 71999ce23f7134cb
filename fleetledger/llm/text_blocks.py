"""Packs documents into byte blocks and computes the anchors used to co-locate identical windows across blocks.

A window is ``length`` consecutive bytes of one document. Its anchor is the smallest hash among its substrings of about
half that length (a minimizer; Roberts et al., 2004). Identical windows have the same anchor, and adjacent windows
usually do too, so a block has far fewer anchors than bytes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit, monotonically_increasing_id

from fleetledger.llm.arrays import (
    counts_to_offsets,
    sliding_byte_view,
    run_offsets,
    mix_hash64,
    slices_by_weight,
    unpack_binary_column,
)

WORD_BYTES = 8

_WINDOWS_PER_BATCH = 1 << 15


def pack_blocks(
    docs: DataFrame, doc_id: Column, text: Column, block_bytes: int
) -> DataFrame:
    """Pack whole documents into blocks of about ``block_bytes`` and compress them.

    Materialize the result to keep the generated ``block`` ids stable.
    """

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = pc.binary_length(batch["text"]).to_numpy()
            target_bytes = lengths.sum() // (1 + lengths.sum() // block_bytes)
            for chunk in slices_by_weight(lengths, target_bytes + target_bytes // 16):
                data, sizes = unpack_binary_column(batch["text"][chunk])
                yield pa.record_batch(
                    {
                        "ids": pa.array(
                            [batch["id"][chunk].to_pylist()], pa.list_(pa.int64())
                        ),
                        "sizes": [sizes],
                        "n_bytes": [len(data)],
                        "data": [pa.compress(data, "zstd", asbytes=True)],
                    }
                )

    texts = docs.select(
        doc_id.cast("bigint").alias("id"),
        coalesce(text.cast("binary"), lit(b"")).alias("text"),
    )
    blocks = texts.mapInArrow(
        pack_batches,
        "ids ARRAY<BIGINT>, sizes ARRAY<BIGINT>, n_bytes BIGINT, data BINARY",
    )
    return blocks.withColumn("block", monotonically_increasing_id())


@dataclass(frozen=True)
class Block:
    """A block of documents, concatenated in ``data`` and delimited by the offsets in ``bounds``."""

    number: int
    ids: pa.Array
    bounds: np.ndarray
    data: np.ndarray

    @classmethod
    def at(cls, blocks: pa.Table | pa.RecordBatch, row: int = 0) -> Block:
        """Deserialize one row of ``pack_blocks`` output."""
        data = pa.decompress(
            blocks["data"][row].as_buffer(), blocks["n_bytes"][row].as_py(), "zstd"
        )
        bounds = counts_to_offsets(blocks["sizes"][row].values.to_numpy())
        return cls(
            blocks["block"][row].as_py(),
            blocks["ids"][row].values,
            bounds,
            np.frombuffer(data, np.uint8),
        )

    def document_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the index within the block of the document containing each byte position."""
        return np.searchsorted(self.bounds, positions, "right") - 1

    def id_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the id of the document containing each byte position."""
        return self.ids.take(self.document_at(positions)).to_numpy()

    def anchored_runs(self, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, window count and anchor of each run of windows sharing an anchor. Null ids are skipped."""
        sizes = np.diff(self.bounds)
        n_windows = np.maximum(0, sizes - length + 1) * self.ids.is_valid().to_numpy(
            zero_copy_only=False
        )
        is_window = np.repeat(
            np.tile([True, False], len(sizes)),
            np.column_stack([n_windows, sizes - n_windows]).ravel(),
        )
        runs = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64))]
        for batch_start in range(0, len(self.data) - length + 1, _WINDOWS_PER_BATCH):
            anchors = _anchors(
                self.data[batch_start : batch_start + _WINDOWS_PER_BATCH + length - 1],
                length,
            )
            is_valid = is_window[batch_start : batch_start + len(anchors)]
            bounds = run_offsets(anchors, is_valid)
            is_valid_run = is_valid[bounds[:-1]]
            starts = bounds[:-1][is_valid_run]
            runs.append(
                (
                    batch_start + starts,
                    np.diff(bounds)[is_valid_run],
                    mix_hash64(anchors[starts]),
                )
            )
        return tuple(map(np.concatenate, zip(*runs)))

    def window_hashes(self, windows: np.ndarray, length: int) -> np.ndarray:
        """Hash the full contents of each window."""
        words = sliding_byte_view(self.data, "<u8")
        return _hash(words[windows + offset] for offset in _word_offsets(length))


def _word_offsets(width: int) -> list[int]:
    return [*range(0, width - WORD_BYTES, WORD_BYTES), width - WORD_BYTES]


def _hash(words: Iterable[np.ndarray]) -> np.ndarray:
    state = np.uint64(1)
    for word in words:
        state = mix_hash64(word ^ state)
    return state


def _anchors(data: np.ndarray, length: int) -> np.ndarray:
    width = max(1, length // 2 // WORD_BYTES) * WORD_BYTES
    words = sliding_byte_view(data, "<u8").copy()
    n_substrings = len(data) - width + 1
    min_hashes = _hash(
        words[offset : offset + n_substrings] for offset in _word_offsets(width)
    )
    span, target_span = 1, length - width + 1
    while span < target_span:
        step = min(span, target_span - span)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        span = span + step
    return min_hashes
