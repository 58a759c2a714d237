"""Task-local shingling, circulant MinHash signatures and exact Jaccard similarity.

The signatures follow Li and Li, "C-MinHash: Improving Minwise Hashing with Circulant
Permutation" (2022). Each shingle is represented by a 64-bit hash of its words.
"""

import math
from collections.abc import Iterator, Sequence
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from tallystar.llm.arrays import run_start_mask, tokenize_lowercase

_UNIVERSE_SIZE = 2**20
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHINGLES_PER_BATCH = 512
_CELLS_PER_BATCH = 2**22


def iter_shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield each text's sorted, distinct ``width``-word shingles. Shorter texts form one shingle."""
    unique_words, word_indices, offsets = tokenize_lowercase(texts)
    word_bytes = unique_words.cast(pa.binary()).to_numpy(zero_copy_only=False)
    word_hashes = pd.util.hash_array(word_bytes, categorize=False)[word_indices]
    for start, end in pairwise(offsets.tolist()):
        shingle_size = max(min(width, end - start), 1)
        shingles = word_hashes[start : end - shingle_size + 1]
        for shift in range(1, shingle_size):
            shingles = (shingles ^ (shingles >> 29)) * _HASH_MULTIPLIER + word_hashes[
                start + shift :
            ][: len(shingles)]
        shingles = np.sort(shingles)
        yield shingles[run_start_mask(shingles)]


def required_band_count(
    similarity: float, rows_per_band: int, miss_probability: float
) -> int:
    """Return the LSH band count that limits the miss rate at ``similarity`` to ``miss_probability``."""
    band_miss_probability = 1 - similarity**rows_per_band
    return (
        math.ceil(math.log(miss_probability, band_miss_probability))
        if band_miss_probability
        else 1
    )


class CirculantMinHash:
    """MinHash using an initial permutation of the shingles, then circulant shifts of a second one.

    A shingle's ranks under all shifts are therefore contiguous in memory.
    """

    def __init__(self, bands: int, rows_per_band: int, seed: int = 0):
        rng = np.random.default_rng(seed)
        n_hashes = bands * rows_per_band
        self._scatter = rng.permutation(_UNIVERSE_SIZE).astype(np.uint32)
        ranks = rng.permutation(_UNIVERSE_SIZE).astype(np.uint32)
        self._shifted = sliding_window_view(
            np.append(ranks, ranks[: n_hashes - 1]), n_hashes
        )
        self._factors = (
            rng.integers(2**64, size=(bands, rows_per_band), dtype=np.uint64) | 1
        )

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Return the signature of a non-empty shingle set: its minimum rank under each shift."""
        indices = self._scatter.take((shingles & (_UNIVERSE_SIZE - 1)).view(np.int64))
        starts = range(0, len(indices), _SHINGLES_PER_BATCH)
        batch_minima = [
            self._shifted[indices[start : start + _SHINGLES_PER_BATCH]].min(axis=0)
            for start in starts
        ]
        return np.minimum.reduce(batch_minima)

    def buckets(self, shingles: np.ndarray) -> np.ndarray:
        """Return one LSH bucket hash per signature band, or an empty array for an empty set."""
        if not len(shingles):
            return np.empty(0, np.int64)
        bands = self.signature(shingles).reshape(self._factors.shape) + 1
        return (bands * self._factors).sum(axis=1).view(np.int64)


def find_similar_pairs(
    shingle_sets: Sequence[np.ndarray], threshold: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    """Return index pairs with Jaccard similarity >= ``threshold`` among a bounded number of sets."""
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    shingles = np.concatenate(shingle_sets)
    order = np.argsort(shingles)
    is_run_start = run_start_mask(shingles[order])
    is_shared = ~(is_run_start & np.roll(is_run_start, -1))
    set_indices = np.repeat(np.arange(len(shingle_sets)), sizes)[order[is_shared]]
    shingle_ids = np.cumsum(is_run_start[is_shared]) - 1

    intersection = np.zeros((len(shingle_sets), len(shingle_sets)), np.int64)
    n_shared = shingle_ids.max(initial=-1) + 1
    chunk_size = _CELLS_PER_BATCH // len(shingle_sets)
    for start in range(0, n_shared, chunk_size):
        chunk = slice(*np.searchsorted(shingle_ids, [start, start + chunk_size]))
        membership = np.zeros(
            (len(shingle_sets), min(chunk_size, n_shared - start)), np.float32
        )
        membership[set_indices[chunk], shingle_ids[chunk] - start] = 1
        intersection += (membership @ membership.T).astype(np.int64)
    union = sizes[:, None] + sizes - intersection
    is_similar = (
        threshold.denominator * intersection >= threshold.numerator * union
    ) & (intersection > 0)
    return np.nonzero(np.triu(is_similar, 1))
