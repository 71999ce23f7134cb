"""Blockwise suffix sorting with a difference cover (Kärkkäinen, "Fast BWT in small space", 2007).

For any two positions, some common offset below ``PERIOD`` moves both onto sampled positions. Once the sampled suffixes
are ranked, comparing two suffixes takes only ``PERIOD`` bytes and one pair of ranks, however long their common prefix.
The suffix array can therefore be built one small bucket at a time, storing ranks for only a fifth of the positions.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from fleetledger.llm.arrays import sliding_byte_view, run_offsets

# Every residue modulo PERIOD is the difference of two members of DIFFERENCE_COVER.
PERIOD = 31
DIFFERENCE_COVER = (0, 1, 3, 8, 12, 18)

_MAX_BUCKETS = 256
_SAMPLES_PER_BUCKET = 16


def _build_cover_lookup() -> np.ndarray:
    """Map residues ``[a, b]`` to the sample index of ``a + k``, for the least ``k`` that moves both onto samples."""
    samples = [*DIFFERENCE_COVER, *(PERIOD + member for member in DIFFERENCE_COVER)]
    table = np.zeros((PERIOD, PERIOD), np.int64)
    for left, right in np.ndindex(table.shape):
        offset = next(
            step
            for step in range(PERIOD)
            if left + step in samples and right + step in samples
        )
        table[left, right] = samples.index(left + offset)
    return table


_COVER_LOOKUP = _build_cover_lookup()


class SuffixSorter:
    """Sorts selected suffixes of a byte array."""

    def __init__(self, text: np.ndarray):
        self._prefixes = sliding_byte_view(
            np.concatenate([text, np.zeros(PERIOD, np.uint8)]), f"S{PERIOD}"
        )
        self._random = np.random.default_rng(0)
        self._ranks = self._rank_samples(len(text))

    def buckets(
        self, suffixes: np.ndarray, bucket_size: int = 1 << 15
    ) -> Iterator[np.ndarray]:
        """Yield the sorted suffixes one bucket at a time. Buckets stay roughly balanced even for repetitive text."""
        n_buckets = min(_MAX_BUCKETS, -(-len(suffixes) // bucket_size))
        if not n_buckets:
            return
        sample = self._sorted(
            np.unique(self._random.choice(suffixes, n_buckets * _SAMPLES_PER_BUCKET))
        )
        splitters = sample[_SAMPLES_PER_BUCKET::_SAMPLES_PER_BUCKET]
        bucket_ids = np.concatenate(
            [
                self._bucket_of(chunk, splitters)
                for chunk in np.array_split(suffixes, n_buckets)
            ]
        )
        for bucket_id in range(len(splitters) + 1):
            yield self._sorted(suffixes[bucket_ids == bucket_id])

    def _rank_samples(self, length: int) -> np.ndarray:
        """Rank sampled suffixes by prefix doubling. A sample shifted by a multiple of ``PERIOD`` is also a sample."""
        positions = (np.arange(0, length, PERIOD)[:, None] + DIFFERENCE_COVER).ravel()
        samples, is_group_start = self._by_prefix(positions[positions < length])
        n_samples = len(samples)
        step = len(DIFFERENCE_COVER)
        ranks = np.empty(n_samples, np.int32)
        sorted_idx = np.arange(n_samples)
        while len(samples):
            ranks[samples] = np.maximum.accumulate(
                np.where(is_group_start, sorted_idx, 0)
            )
            is_tied = _tie_mask(is_group_start)
            samples = samples[is_tied]
            is_group_start = is_group_start[is_tied]
            sorted_idx = sorted_idx[is_tied]
            shifted = samples + step
            keys = np.where(
                shifted < n_samples,
                n_samples + ranks.take(shifted, mode="clip"),
                n_samples - 1 - samples,
            )
            samples, is_group_start = _split_groups(samples, is_group_start, keys)
            step *= 2
        # Append sentinel ranks for positions past the end, so that the shorter suffix sorts first.
        return np.concatenate(
            [ranks, -1 - np.arange(2 * len(DIFFERENCE_COVER), dtype=np.int32)]
        )

    def _by_prefix(self, suffixes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the suffixes' sort order by their first ``PERIOD`` bytes, and a mask of where tie groups start."""
        prefixes = self._prefixes[suffixes]
        order = np.argsort(prefixes)
        is_group_start = np.zeros(len(order), bool)
        is_group_start[run_offsets(prefixes[order])[:-1]] = True
        return order, is_group_start

    def _compare_tied(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compare pairs of suffixes that share their first ``PERIOD`` bytes, returning -1, 0 or 1 for each pair."""
        (left_period, left_residue), (right_period, right_residue) = np.divmod(
            left, PERIOD
        ), np.divmod(right, PERIOD)
        left_rank = self._ranks[
            left_period * len(DIFFERENCE_COVER)
            + _COVER_LOOKUP[left_residue, right_residue]
        ]
        return np.sign(
            left_rank
            - self._ranks[
                right_period * len(DIFFERENCE_COVER)
                + _COVER_LOOKUP[right_residue, left_residue]
            ]
        )

    def _sorted(self, suffixes: np.ndarray) -> np.ndarray:
        """Sort by prefix, then quicksort all tie groups at once by sample rank."""
        order, is_group_start = self._by_prefix(suffixes)
        suffixes = suffixes[order]
        sorted_idx = np.arange(len(order))
        while (is_tied := _tie_mask(is_group_start)).any():
            is_group_start = is_group_start[is_tied]
            sorted_idx = sorted_idx[is_tied]
            members = suffixes[sorted_idx]
            group_starts = np.flatnonzero(is_group_start)
            sizes = np.diff(group_starts, append=len(members))
            pivots = np.repeat(
                members[group_starts + self._random.integers(sizes)], sizes
            )
            suffixes[sorted_idx], is_group_start = _split_groups(
                members, is_group_start, self._compare_tied(members, pivots) + 1
            )
        return suffixes

    def _bucket_of(self, suffixes: np.ndarray, splitters: np.ndarray) -> np.ndarray:
        """Return each suffix's bucket id: the number of sorted splitters that precede it."""
        prefixes = self._prefixes[suffixes]
        splitter_prefixes = self._prefixes[splitters]
        bucket_ids = np.searchsorted(splitter_prefixes, prefixes)
        unresolved = np.flatnonzero(bucket_ids < len(splitter_prefixes))
        unresolved = unresolved[
            splitter_prefixes[bucket_ids[unresolved]] == prefixes[unresolved]
        ]
        high = np.searchsorted(splitter_prefixes, prefixes[unresolved], "right")
        while len(unresolved):
            middle = (bucket_ids[unresolved] + high) // 2
            is_greater = self._compare_tied(suffixes[unresolved], splitters[middle]) > 0
            bucket_ids[unresolved[is_greater]], high = middle[is_greater] + 1, np.where(
                is_greater, high, middle
            )
            is_active = bucket_ids[unresolved] < high
            unresolved = unresolved[is_active]
            high = high[is_active]
        return bucket_ids.astype(np.uint8)


def _tie_mask(is_group_start: np.ndarray) -> np.ndarray:
    """Return a mask of the items whose group has more than one member."""
    return ~(is_group_start & np.roll(is_group_start, -1))


def _split_groups(
    items: np.ndarray, is_group_start: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort each group by a 32-bit key and split it where the key changes."""
    composite_keys = np.cumsum(is_group_start) << 32 | keys
    order = np.argsort(composite_keys, kind="stable")
    return items[order], np.diff(composite_keys[order], prepend=0) != 0


def window_equivalence_classes(
    text: np.ndarray, windows: np.ndarray, length: int
) -> np.ndarray:
    """Return a class id for the ``length`` bytes at each position. Ids are equal if and only if the bytes are.

    Suffixes with a common prefix are adjacent in the suffix array, even across bucket boundaries.
    """
    substrings = sliding_byte_view(text, f"S{length}")
    class_by_position = np.empty(len(text), np.int32)
    last_suffix, last_class_id = None, 0
    for bucket in SuffixSorter(text).buckets(windows):
        sorted_substrings = substrings[
            np.concatenate([bucket[:1] if last_suffix is None else last_suffix, bucket])
        ]
        class_ids = last_class_id + np.cumsum(
            sorted_substrings[1:] != sorted_substrings[:-1]
        )
        class_by_position[bucket], last_suffix, last_class_id = (
            class_ids,
            bucket[-1:],
            class_ids[-1],
        )
    return class_by_position[windows]
