"""Approximate passage matching using a q-gram filter (Rasmussen, Stoye and Myers, 2006) and banded alignment.

A passage of ``m`` characters has ``m - q + 1`` q-grams, and one edit affects at most ``q`` of them. A match with ``k``
edits therefore shares at least ``m - q + 1 - k q`` q-grams, on ``k + 1`` adjacent diagonals (text position minus
passage position). Only diagonal bands that reach this lower bound are aligned, so the filter has no false negatives.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fleetledger.llm.arrays import (
    counts_to_offsets,
    run_offsets,
    slices_by_weight,
    expand_ranges,
)
from fleetledger.llm.texts import all_characters, code_points

_SPACE = ord(" ")
_HITS_PER_STEP = 1 << 18
_BANDS_PER_BATCH = 1 << 13


class Normaliser:
    """Lowercases texts and collapses each run of non-alphanumeric characters into a single space."""

    def __init__(self):
        characters = all_characters()
        self._plain = np.where(
            np.strings.isalnum(characters),
            characters.view(np.uint32),
            np.uint32(_SPACE),
        )

    def __call__(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the code points of each normalised text. Leading and trailing spaces are not stripped."""
        points, sizes = code_points(pc.utf8_lower(texts))
        points = self._plain.take(points)
        bounds = counts_to_offsets(sizes)
        is_extra_space = np.append(
            False, (points[1:] == _SPACE) & (points[:-1] == _SPACE)
        )[: len(points)]
        is_extra_space[bounds[bounds < len(points)]] = False
        dropped_indices = np.flatnonzero(is_extra_space)
        return np.split(
            points[~is_extra_space],
            (bounds - np.searchsorted(dropped_indices, bounds))[1:-1],
        )


def edit_budgets(lengths: np.ndarray, error_rate: float, q: int) -> np.ndarray:
    """Return the edits allowed per passage: length times ``error_rate``, capped so at least one q-gram stays intact."""
    return np.minimum((lengths * error_rate + 1e-9).astype(np.int64), lengths // q - 1)


def passage_start_offsets(length: int, size: int, stride: int) -> list[int]:
    """Return sliding-window start offsets, ``stride`` apart, with the last window aligned to the end of the text."""
    return [*range(0, length - size, stride), max(0, length - size)]


class PassageIndex:
    """Hash index over the q-grams of normalised excerpts, each at least ``q`` characters long.

    Each excerpt is split into overlapping passages of ``size`` characters; a shorter excerpt is a single passage.
    Q-grams are indexed and counted once per excerpt, because an excerpt's hit count in a band is an upper bound on
    that of any of its passages.
    """

    def __init__(
        self, excerpts: pa.Array, size: int, stride: int, error_rate: float, q: int
    ):
        self._q = q
        self._points, lengths = code_points(excerpts)
        self._starts = counts_to_offsets(lengths)[:-1]
        self._longest = int(lengths.max())
        offsets = [
            passage_start_offsets(length, size, stride) for length in lengths.tolist()
        ]
        self._offsets = np.concatenate(offsets)
        self._first_passage = counts_to_offsets(np.array(list(map(len, offsets))))
        self._sizes = np.minimum(lengths, size)
        self._budgets = edit_budgets(self._sizes, error_rate, q)
        self._needed = self._sizes - q + 1 - q * self._budgets
        # Bands are two cells wide and start at every cell, so any alignment within the edit budget fits in one band.
        self._cell_bits = (max(1, int(self._budgets.max())) - 1).bit_length()
        self._band = 2 << self._cell_bits

        gram_counts = lengths - q + 1
        self._slot_bits = min(24, int(gram_counts.sum()).bit_length() + 4)
        positions = expand_ranges(self._starts, gram_counts)
        slots = self._slots(self._points)[positions]
        order = np.argsort(slots)
        self._gram_excerpt = np.repeat(np.arange(len(gram_counts)), gram_counts)[order]
        self._gram_offset = positions[order] - self._starts[self._gram_excerpt]
        self._slot_bounds = counts_to_offsets(
            np.bincount(slots, minlength=1 << self._slot_bits)
        ).astype(np.int32)
        self._occupied = np.diff(self._slot_bounds) > 0

    def matches(self, texts: list[np.ndarray]) -> Iterator[tuple[int, int, int]]:
        """Yield (text index, excerpt index, edit distance) per passage match within budget. May yield duplicates."""
        # Zero padding never matches, and is wide enough that no band can span two texts.
        padding = np.zeros(self._longest + self._band, np.uint32)
        points = np.concatenate(
            [padding, *(segment for text in texts for segment in (text, padding))]
        )
        text_ends = np.cumsum([len(padding) + len(text) for text in texts])
        for excerpts, diagonals in self._crowded_bands(points):
            passage_counts = (
                self._first_passage[excerpts + 1] - self._first_passage[excerpts]
            )
            for batch in slices_by_weight(passage_counts, _BANDS_PER_BATCH):
                excerpt_ids = np.repeat(excerpts[batch], passage_counts[batch])
                offsets = self._offsets[
                    expand_ranges(
                        self._first_passage[excerpts[batch]], passage_counts[batch]
                    )
                ]
                band_starts = (
                    np.repeat(diagonals[batch], passage_counts[batch]) + offsets
                )
                edits = self._align(
                    points,
                    self._starts[excerpt_ids] + offsets,
                    self._sizes[excerpt_ids],
                    band_starts,
                )
                is_match = edits <= self._budgets[excerpt_ids]
                text_ids = np.searchsorted(text_ends, band_starts[is_match], "right")
                yield from zip(
                    text_ids.tolist(),
                    excerpt_ids[is_match].tolist(),
                    edits[is_match].tolist(),
                )

    def _slots(self, points: np.ndarray) -> np.ndarray:
        """Hash each q-gram to a table slot. Collisions can only increase a band's hit count."""
        count = len(points) - self._q + 1
        hashes = np.zeros(count, np.uint32)
        for shift in range(self._q):
            hashes += points[shift : shift + count]
            hashes *= np.uint32(0x9E3779B1)
        return hashes >> 32 - self._slot_bits

    def _crowded_bands(
        self, points: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the excerpt indices and lowest diagonals of bands passing the filter, per overlapping text chunk."""
        slots = self._slots(points)
        positions = np.flatnonzero(
            self._occupied.take(slots) & (points[: len(slots)] != 0)
        )
        slot_starts = self._slot_bounds.take(slots[positions])
        counts = self._slot_bounds.take(slots[positions] + 1) - slot_starts
        for batch in slices_by_weight(counts, _HITS_PER_STEP):
            chunk = slice(batch.start, batch.stop + self._longest + self._band)
            gram_ids = expand_ranges(slot_starts[chunk], counts[chunk])
            yield self._count_hits(
                np.repeat(positions[chunk], counts[chunk]), gram_ids, len(points)
            )

    def _count_hits(
        self, positions: np.ndarray, gram_ids: np.ndarray, size: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return bands with enough hits. Hits are deduplicated per cell so a repeated word cannot inflate the count."""
        offsets = self._gram_offset[gram_ids]
        offset_bits = self._longest.bit_length()
        cell_id_bits = size.bit_length() + 1
        cells = (
            self._gram_excerpt[gram_ids] << cell_id_bits
            | positions - offsets >> self._cell_bits
        )
        hits = np.sort(cells << offset_bits | offsets)
        cells = hits[run_offsets(hits)[:-1]] >> offset_bits
        bounds = run_offsets(cells)
        cells = cells[bounds[:-1]]
        counts = np.diff(bounds)
        counts[:-1] += counts[1:] * (np.diff(cells) == 1)
        candidates = cells[counts >= self._needed[cells >> cell_id_bits]]
        return (
            candidates >> cell_id_bits,
            (candidates & (1 << cell_id_bits) - 1) << self._cell_bits,
        )

    def _align(
        self,
        points: np.ndarray,
        starts: np.ndarray,
        sizes: np.ndarray,
        band_starts: np.ndarray,
    ) -> np.ndarray:
        """Compute the minimum edit distance between each passage and any substring of the text within its band."""
        band_offsets = np.arange(self._band, dtype=np.int32)[:, None]
        num_rows = sizes.max()
        costs = np.zeros((self._band, len(starts)), np.int32)
        edits = np.zeros(len(starts), np.int64)
        text_chars = points.take(
            band_starts + np.arange(num_rows + self._band)[:, None], mode="clip"
        )
        passage_chars = self._points.take(
            starts + np.arange(num_rows)[:, None], mode="clip"
        )
        for row in range(num_rows):
            next_costs = costs + (
                text_chars[row : row + self._band] != passage_chars[row]
            )
            np.minimum(next_costs[:-1], costs[1:] + 1, out=next_costs[:-1])
            costs = np.minimum.accumulate(next_costs - band_offsets) + band_offsets
            if (is_complete := sizes == row + 1).any():
                edits[is_complete] = costs[:, is_complete].min(axis=0)
        return edits
