"""Candidate text pieces for substring deduplication, and the suffix array search for duplicates among them."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from fleetledger.llm.arrays import (
    counts_to_offsets,
    pack_binary_column,
    run_offsets,
    slices_by_weight,
    expand_ranges,
    unpack_binary_column,
)
from fleetledger.llm.suffix_sort import window_equivalence_classes
from fleetledger.llm.text_blocks import Block

# A run of consecutive windows in one document: document id, start offset within the block, and window count.
RUN_DTYPE = np.dtype([("id", "<i8"), ("start", "<i4"), ("count", "<i4")])

_BYTES_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class Runs:
    """Runs of windows, with the block id of each run."""

    blocks: np.ndarray
    runs: np.ndarray

    def by_block(self) -> pa.RecordBatch:
        """Return one row of packed ``runs`` per ``block``."""
        order = np.argsort(self.blocks, kind="stable")
        bounds = run_offsets(self.blocks[order])
        return pa.record_batch(
            {
                "block": self.blocks[order[bounds[:-1]]],
                "runs": pack_binary_column(self.runs[order], bounds),
            }
        )


@dataclass(frozen=True)
class Pieces(Runs):
    """Runs of ``length``-byte windows, with the bytes they cover concatenated in ``text``."""

    text: np.ndarray
    length: int

    @classmethod
    def cut(
        cls, block: Block, starts: np.ndarray, counts: np.ndarray, length: int
    ) -> Pieces:
        """Copy the given runs and their text from a block."""
        runs = np.empty(len(starts), RUN_DTYPE)
        sizes = counts + length - 1
        runs["id"], runs["start"], runs["count"] = block.id_at(starts), starts, counts
        texts = [
            block.data[expand_ranges(starts[chunk], sizes[chunk])]
            for chunk in slices_by_weight(sizes, _BYTES_PER_BATCH)
        ]
        return cls(
            np.full(len(starts), block.number),
            runs,
            np.concatenate([block.data[:0], *texts]),
            length,
        )

    @classmethod
    def joined(cls, parts: list[Pieces]) -> Pieces:
        """Concatenate several ``Pieces`` into one."""
        fields = zip(*((part.blocks, part.runs, part.text) for part in parts))
        return cls(*map(np.concatenate, fields), parts[0].length)

    @classmethod
    def from_rows(cls, rows: pa.RecordBatch, length: int) -> Pieces:
        """Deserialize rows produced by ``to_rows``."""
        runs, sizes = unpack_binary_column(rows["runs"], RUN_DTYPE)
        texts = zip(rows["text"].to_pylist(), rows["n_bytes"].to_pylist())
        text = np.frombuffer(
            b"".join(pa.decompress(data, size, "zstd") for data, size in texts),
            np.uint8,
        )
        return cls(np.repeat(rows["block"].to_numpy(), sizes), runs, text, length)

    def to_rows(self, bounds: np.ndarray) -> pa.Table:
        """Serialize the pieces of a single block, with one compressed row per range in ``bounds``."""
        byte_offsets = counts_to_offsets(self.sizes)[bounds]
        texts = [
            pa.compress(self.text[start:stop], "zstd", asbytes=True)
            for start, stop in zip(byte_offsets, byte_offsets[1:])
        ]
        columns = {
            "block": self.blocks[bounds[:-1]],
            "runs": pack_binary_column(self.runs, bounds),
        }
        return pa.table(
            columns
            | {"n_bytes": np.diff(byte_offsets), "text": pa.array(texts, pa.binary())}
        )

    @property
    def sizes(self) -> np.ndarray:
        """The size of each piece in bytes."""
        return self.runs["count"] + self.length - 1

    def search(self) -> tuple[Runs, Pieces]:
        """Return the windows that also occur under a smaller id, and the pieces that may contain a first occurrence.

        Pieces with identical text are added to the suffix array only once, under their smallest id.
        """
        encoded = pack_binary_column(
            self.text, counts_to_offsets(self.sizes)
        ).dictionary_encode()
        text_idx, (text, sizes) = encoded.indices.to_numpy(), unpack_binary_column(
            encoded.dictionary
        )
        min_ids = _min_by_group(self.runs["id"], text_idx)
        counts = sizes - self.length + 1

        class_ids = window_equivalence_classes(
            text, expand_ranges(counts_to_offsets(sizes)[:-1], counts), self.length
        )
        doc_ids = np.repeat(min_ids, counts)
        run_bounds, offsets, lengths = _find_marked_runs(
            doc_ids > _min_by_group(doc_ids, class_ids)[class_ids], counts
        )

        is_earliest = self.runs["id"] == min_ids[text_idx]
        run_counts = np.diff(run_bounds)[text_idx] * is_earliest
        piece_idx = np.repeat(np.arange(len(text_idx)), run_counts)
        run_idx = expand_ranges(run_bounds[text_idx], run_counts)
        subruns = self.runs[piece_idx]
        subruns["start"], subruns["count"] = (
            subruns["start"] + offsets[run_idx],
            lengths[run_idx],
        )
        duplicates = Runs(
            np.append(self.blocks[~is_earliest], self.blocks[piece_idx]),
            np.append(self.runs[~is_earliest], subruns),
        )
        remaining_text = self.text[np.repeat(is_earliest, self.sizes)]
        return duplicates, Pieces(
            self.blocks[is_earliest],
            self.runs[is_earliest],
            remaining_text,
            self.length,
        )


def _min_by_group(values: np.ndarray, groups: np.ndarray) -> np.ndarray:
    min_values = np.full(groups.max(initial=-1) + 1, np.iinfo(np.int64).max)
    np.minimum.at(min_values, groups, values)
    return min_values


def _find_marked_runs(
    mask: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find runs of true values within consecutive segments of ``mask``, whose sizes are given by ``counts``.

    Returns the index of each segment's first run, each run's offset within its segment, and each run's length.
    """
    segment_offsets = counts_to_offsets(counts)
    bounds = np.sort(np.concatenate([run_offsets(mask), segment_offsets]))
    starts = bounds[:-1][np.diff(bounds) > 0]
    lengths = np.diff(bounds)[np.diff(bounds) > 0]
    starts, lengths = starts[mask[starts]], lengths[mask[starts]]
    return (
        np.searchsorted(starts, segment_offsets),
        starts - segment_offsets[np.searchsorted(segment_offsets, starts, "right") - 1],
        lengths,
    )
