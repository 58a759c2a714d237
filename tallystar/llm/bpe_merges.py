"""BPE merging as a monoid: encode both halves of a span, then re-encode around their boundary.

A token sequence is a valid encoding if and only if every adjacent pair is a valid encoding of its
own bytes, because the first merge to cross a boundary would also cross it for that pair alone. So
if re-encoding a window around the boundary leaves its first and last tokens unchanged, every
adjacent pair belongs to a valid encoding, and no token outside the window can change.

Multiple spans of one byte array are encoded together and in place: a token's id is stored at the
position of its first byte, and the sentinel :attr:`MergeTable.none` at its remaining bytes.
"""

import heapq
from collections.abc import Mapping

import numpy as np
import pandas as pd

_WIDTHS = (8, 16, 32, 64)
_SPANS_PER_BATCH = 2**14
_INITIAL_RADIUS = 3


class MergeTable:
    """BPE merge rules for a ranked vocabulary. The lowest-ranked adjacent pair merges first."""

    def __init__(self, ranks: Mapping[bytes, int], leaf_bytes: int):
        self.none = max(ranks.values()) + 1
        self.lengths = np.zeros(self.none + 1, np.int32)
        self.lengths[list(ranks.values())] = list(map(len, ranks))
        self._ranks = dict(ranks)
        self._leaf_bytes = leaf_bytes
        self._byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])
        pair_ranks = {
            ranks[token[:split]] * (self.none + 1) + ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        self._pairs = pd.Index(np.array(list(pair_ranks), np.int64))
        self._merged = np.array([*pair_ranks.values(), self.none])

    def encode(
        self, data: np.ndarray, ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ):
        """Encode the given spans of ``data``, writing their token ids into ``ids`` in place."""
        is_leaf = ends - starts <= self._leaf_bytes
        self._merge(data, ids, starts[is_leaf], ends[is_leaf])
        starts, ends = starts[~is_leaf], ends[~is_leaf]
        if len(starts):
            midpoints = (starts + ends) // 2
            self.encode(
                data, ids, np.append(starts, midpoints), np.append(midpoints, ends)
            )
            self._join(data, ids, starts, midpoints, ends)

    def _join(self, data, ids, starts, midpoints, ends) -> None:
        lows = midpoints
        highs = midpoints
        radius = _INITIAL_RADIUS
        while len(starts):
            lows = self._token_starts(ids, np.maximum(lows - radius, starts))
            last_starts = self._token_starts(ids, np.minimum(highs + radius, ends) - 1)
            first_ids, last_ids = ids[lows], ids[last_starts]
            highs = last_starts + self.lengths[last_ids]
            self._merge(data, ids, lows, highs)
            changed = (lows > starts) & (ids[lows] != first_ids)
            changed |= (highs < ends) & (ids[last_starts] != last_ids)
            starts = starts[changed]
            ends = ends[changed]
            lows = lows[changed]
            highs = highs[changed]
            radius *= 4

    def _token_starts(self, ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
        pending = np.arange(len(positions))
        while len(pending := pending[ids[positions[pending]] == self.none]):
            positions[pending] -= 1
        return positions

    def _merge(self, data, ids, starts, ends) -> None:
        """Encode leaf spans or boundary windows from their raw bytes."""
        size_buckets = np.searchsorted(_WIDTHS, ends - starts)
        for bucket, width in enumerate(_WIDTHS):
            bucket_spans = np.flatnonzero(size_buckets == bucket)
            for batch_start in range(0, len(bucket_spans), _SPANS_PER_BATCH):
                spans = bucket_spans[batch_start : batch_start + _SPANS_PER_BATCH]
                self._merge_side_by_side(
                    data, ids, starts[spans], ends[spans], width + 1
                )
        for span in np.flatnonzero(size_buckets == len(_WIDTHS)):
            span_slice = slice(starts[span], ends[span])
            ids[span_slice] = self._merge_by_heap(data[span_slice].tobytes())

    def _merge_side_by_side(self, data, ids, starts, ends, width: int) -> None:
        """Encode short spans as padded rows, applying one merge per row in each vectorized pass."""
        filled = np.flatnonzero(np.arange(width) < (ends - starts)[:, None])
        positions = (starts[:, None] + np.arange(width)).ravel()[filled]
        padded_ids, ranks = np.full((2, len(starts) * width), self.none)
        padded_ids[filled] = self._byte_ids[data[positions]]
        ranks[filled] = self._rank(padded_ids[filled], padded_ids[filled + 1])
        prev_pos = np.arange(-1, len(padded_ids) - 1)
        active_rows = np.arange(len(starts))
        while len(active_rows):
            merge_pos = active_rows * width + ranks.reshape(-1, width).take(
                active_rows, axis=0
            ).argmin(axis=1)
            can_merge = ranks[merge_pos] != self.none
            active_rows = active_rows[can_merge]
            merge_pos = merge_pos[can_merge]
            merged_ids = ranks[merge_pos]
            right_pos = merge_pos + self.lengths[padded_ids[merge_pos]]
            before_pos = prev_pos[merge_pos]
            after_pos = merge_pos + self.lengths[merged_ids]
            padded_ids[merge_pos], prev_pos[after_pos] = merged_ids, merge_pos
            padded_ids[right_pos] = ranks[right_pos] = self.none
            ranks[merge_pos] = self._rank(merged_ids, padded_ids[after_pos])
            ranks[before_pos] = self._rank(padded_ids[before_pos], merged_ids)
        ids[positions] = padded_ids[filled]

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._merged[self._pairs.get_indexer(left * (self.none + 1) + right)]

    def _merge_by_heap(self, text: bytes) -> list[int]:
        """Encode a long span using a min-heap of candidate merges.

        Long spans are rare (e.g. a run of one letter), but vectorized passes would be quadratic.
        """
        size = len(text)
        ids = self._byte_ids[list(text)].tolist()
        next_pos = list(range(1, size + 2))
        prev_pos = list(range(-1, size))
        heap: list[tuple[int, int, int]] = []

        def push_candidate(start: int, end: int) -> None:
            rank = (
                self._ranks.get(text[start:end]) if start >= 0 and end <= size else None
            )
            if rank is not None:
                heapq.heappush(heap, (rank, start, end))

        for start in range(size - 1):
            push_candidate(start, start + 2)
        while heap:
            rank, start, end = heapq.heappop(heap)
            if ids[start] != self.none and next_pos[next_pos[start]] == end:
                ids[start], ids[next_pos[start]] = rank, self.none
                next_pos[start], prev_pos[end] = end, start
                push_candidate(prev_pos[start], end)
                push_candidate(start, next_pos[end])
        return ids
