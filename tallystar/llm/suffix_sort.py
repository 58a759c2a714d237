"""Blockwise suffix sorting, with a difference cover to break ties on long common prefixes.

Follows Kärkkäinen, "Fast BWT in small space by blockwise suffix sorting" (2007). The suffixes at
the cover's positions are ranked first. For any two positions, some offset below ``PERIOD`` shifts
both into the cover. Suffixes that match up to that offset can therefore be ordered by comparing two
precomputed ranks, regardless of the length of their common prefix.
"""

from collections.abc import Callable, Iterator

import numpy as np

from tallystar.llm.arrays import run_start_mask

WORD_BYTES = 8

# A difference cover: every remainder modulo the period is the difference of two of its members.
PERIOD = 32
DIFFERENCE_COVER = (0, 1, 2, 3, 7, 11, 19)

_REMAINDERS = np.arange(PERIOD)
_COVERED_AFTER = np.isin(
    (_REMAINDERS[:, None] + _REMAINDERS) % PERIOD, DIFFERENCE_COVER
)
_STEPS_TO_COVER = (_COVERED_AFTER[:, None] & _COVERED_AFTER).argmax(axis=2)


class SuffixSorter:
    """Sorts the suffixes of one block of bytes."""

    def __init__(self, data: np.ndarray):
        self._size = len(data)
        padded = np.append(data, np.zeros(PERIOD + WORD_BYTES, np.uint8))
        self._words = np.ndarray(self._size + PERIOD, ">u8", padded, strides=1).astype(
            np.uint64
        )
        self._ranks = self._rank_sample()

    def buckets(
        self, suffixes: np.ndarray, bucket_size: int = 2**15
    ) -> Iterator[np.ndarray]:
        """Yield the suffix array of the given positions in consecutive buckets of about ``bucket_size``.

        Suffixes that share their first ``WORD_BYTES`` bytes are in the same bucket.
        """
        prefixes = self._words[suffixes]
        stride = max(bucket_size // 64, 1)
        splitters = np.sort(prefixes[::stride])[:: bucket_size // stride][1:]
        bucket_ids = np.searchsorted(splitters, prefixes)
        for bucket_id in np.flatnonzero(np.bincount(bucket_ids)):
            order = self._by_first_period(suffixes[bucket_ids == bucket_id])
            while order.has_ties():
                order.split_ties(self._side_of_pivot)
            yield order.positions

    def begins_new_prefix(self, suffix_array: np.ndarray, length: int) -> np.ndarray:
        """Return a mask of suffixes whose first ``length`` bytes differ from the previous suffix's."""
        matching = np.arange(1, len(suffix_array))
        for offset in [*range(0, length - WORD_BYTES, WORD_BYTES), length - WORD_BYTES]:
            words = self._words[offset:]
            matching = matching[
                words[suffix_array[matching]] == words[suffix_array[matching - 1]]
            ]
        is_new = np.ones(len(suffix_array), bool)
        is_new[matching] = False
        return is_new

    def _rank_sample(self) -> np.ndarray:
        """Compute 1-based ranks for the cover's suffixes by prefix doubling.

        This works because a cover position plus ``PERIOD`` is also in the cover.
        """
        sample = (np.arange(0, self._size, PERIOD)[:, None] + DIFFERENCE_COVER).ravel()
        order = self._by_first_period(sample[sample < self._size])
        ranks, prefix_length = np.zeros(self._size + 1, np.int32), PERIOD
        while True:
            ranks[order.positions] = np.cumsum(order.is_first)
            if not order.has_ties():
                return ranks
            order.split_ties(
                lambda positions, _: ranks.take(positions + prefix_length, mode="clip")
            )
            prefix_length *= 2

    def _by_first_period(self, suffixes: np.ndarray) -> "_Order":
        order = _Order(suffixes)
        for offset in range(0, PERIOD, WORD_BYTES):
            order.split_ties(lambda positions, _: self._words[offset:][positions])
        order.split_ties(
            lambda positions, _: np.minimum(self._size - positions, PERIOD)
        )
        return order

    def _side_of_pivot(
        self, positions: np.ndarray, group_ids: np.ndarray
    ) -> np.ndarray:
        """Compare each suffix with the middle element of its tie group, as one quicksort step."""
        group_sizes = np.bincount(group_ids)
        pivots = positions[np.cumsum(group_sizes) - group_sizes // 2 - 1][group_ids]
        offsets = _STEPS_TO_COVER[positions % PERIOD, pivots % PERIOD]
        return np.sign(self._ranks[positions + offsets] - self._ranks[pivots + offsets])


class _Order:
    """Partially sorted suffix positions, with a mask marking the start of each tie group."""

    def __init__(self, positions: np.ndarray):
        self.positions = positions.copy()
        self._tied = np.arange(len(positions))
        self.is_first = self._tied == 0

    def has_ties(self) -> bool:
        return len(self._tied) > 0

    def split_ties(self, key: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> None:
        """Sort within each tie group by ``key(positions, group_ids)``."""
        tied_indices = self._tied
        positions = self.positions[tied_indices]
        is_first = self.is_first[tied_indices]
        group_ids = np.cumsum(is_first) - 1
        keys = key(positions, group_ids)
        needs_sort = np.zeros(len(tied_indices), bool)
        needs_sort[group_ids[run_start_mask(keys) & ~is_first]] = True
        to_sort = np.flatnonzero(needs_sort[group_ids])
        by_key = to_sort[np.argsort(keys[to_sort])]
        sorted_indices = by_key[
            np.sort(group_ids[by_key] << 32 | np.arange(len(to_sort))) & 0xFFFFFFFF
        ]
        self.positions[tied_indices[to_sort]], keys[to_sort] = (
            positions[sorted_indices],
            keys[sorted_indices],
        )
        is_first |= run_start_mask(keys)
        self.is_first[tied_indices] = is_first
        self._tied = tied_indices[~(is_first & np.roll(is_first, -1))]
