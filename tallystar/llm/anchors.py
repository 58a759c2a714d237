"""Anchor (minimizer) selection: find the substring with the lowest hash in each sliding window.

Identical windows have the same anchor at the same offset, and adjacent windows usually share one.
See Schleimer, Wilkerson and Aiken, "Winnowing" (2003).
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tallystar.llm.arrays import run_start_mask

WINDOWS_PER_BATCH = 120_000

_BYTE_HASHES = np.random.default_rng(0).integers(2**32, size=256, dtype=np.uint32)
_HASH_BASE = 0x9E3779B1


class AnchorRuns(NamedTuple):
    """Runs of consecutive windows that share an anchor occurrence, with each anchor's hash."""

    texts: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    anchors: np.ndarray


def iter_anchor_runs(
    data: np.ndarray, offsets: np.ndarray, window: int, width: int
) -> Iterator[AnchorRuns]:
    """Yield runs covering each text window exactly once, using anchors of ``width`` bytes."""
    hash_powers = np.cumprod(np.full(width, 0x9E3779B97F4A7C15, np.uint64))
    for chunk_start in range(0, len(data) - window + 1, WINDOWS_PER_BATCH):
        chunk = data[chunk_start : chunk_start + WINDOWS_PER_BATCH + window - 1]
        positions = _find_anchor_positions(chunk, window, width)
        starts = np.flatnonzero(run_start_mask(positions))
        ends, anchor_starts = np.append(starts[1:], len(positions)), positions[
            starts
        ].astype(np.int64)
        anchor_hashes = (
            sliding_window_view(chunk, width)[anchor_starts] @ hash_powers
        ).view(np.int64)

        # Exclude windows that cross a text boundary.
        text_indices = (
            np.searchsorted(offsets, chunk_start + anchor_starts, "right") - 1
        )
        starts = np.maximum(chunk_start + starts, offsets[text_indices])
        ends = np.minimum(chunk_start + ends, offsets[text_indices + 1] - window + 1)
        run_fields = (
            text_indices,
            starts - offsets[text_indices],
            ends - starts,
            anchor_hashes,
        )
        yield AnchorRuns(*(values[starts < ends] for values in run_fields))


def _find_anchor_positions(data: np.ndarray, window: int, width: int) -> np.ndarray:
    """Return the start position of each window's anchor, taking the leftmost on hash ties."""
    hashes = _BYTE_HASHES.take(data)
    for shift in _doubling_shifts(width):
        shifted = hashes[:-shift] * np.uint32(pow(_HASH_BASE, shift, 2**32))
        hashes = np.add(shifted, hashes[shift:], out=shifted)
    position_mask = np.uint32(2 ** (WINDOWS_PER_BATCH + window).bit_length() - 1)
    minima = hashes & ~position_mask | np.arange(len(hashes), dtype=np.uint32)
    for shift in _doubling_shifts(window - width + 1):
        minima = np.minimum(minima[:-shift], minima[shift:])
    return minima & position_mask


def _doubling_shifts(width: int) -> Iterator[int]:
    """Yield the shifts that build a rolling aggregate over ``width`` positions by doubling."""
    covered = 1
    while covered < width:
        yield min(covered, width - covered)
        covered *= 2
