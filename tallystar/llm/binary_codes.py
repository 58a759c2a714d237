"""Binary codes from iterative quantization (ITQ), split into keys for multi-index hashing.

See Gong and Lazebnik, "Iterative Quantization" (2011), and Norouzi, Punjani and Fleet, "Fast Search
in Hamming Space with Multi-Index Hashing" (2012). A rotation yields one bit per principal
component; longer codes use several rotations, each learned from its own random initialization.
"""

import math
from dataclasses import dataclass

import numpy as np

from tallystar.llm.vectors import normalize_rows

MAX_TABLES = 64

_COMPONENTS = 64
_ITERATIONS = 15
_PROBES = 4096
_TRIALS = 8


@dataclass(frozen=True)
class Coder:
    """Hashes a unit vector to one key of ``key_bits`` bits per hash table.

    Near duplicates share at least one key and have a total Hamming distance of at most ``radius``.
    """

    centre: np.ndarray
    projection: np.ndarray
    key_bits: int
    tables: int
    radius: int

    @classmethod
    def fit(
        cls, sample: np.ndarray, cosine: float, key_bits: int, miss_chance: float
    ) -> "Coder":
        """Fit the rotations on half of the sampled unit vectors and size the tables on the rest.

        A rotation moves its training points away from the quantization boundaries, so only
        held-out points show how it generalizes. Validation pairs have a similarity of exactly
        ``cosine``. Selects the longest keys, up to ``key_bits``, for which :data:`MAX_TABLES` tables
        keep the false negative rate within ``miss_chance``, with a margin of two standard errors.
        """
        rng = np.random.default_rng(0)
        centre = sample.mean(axis=0)
        train = sample[::2] - centre
        holdout = sample[1::2] if len(sample) > 1 else sample
        components = np.linalg.eigh(train.T @ train)[1][:, -_COMPONENTS:]
        reduced = train @ components
        rotations = range(math.ceil(MAX_TABLES * key_bits / components.shape[1]))
        projection = np.hstack(
            [components @ learn_rotation(reduced, rng) for _ in rotations]
        )

        def binarize(vectors: np.ndarray) -> np.ndarray:
            return (vectors - centre) @ projection > 0

        trials = (
            _sample_pairs_at_cosine(holdout, sample, cosine, rng)
            for _ in range(_TRIALS)
        )
        bit_diffs = np.vstack(
            [binarize(left) != binarize(right) for left, right in trials]
        )
        for bits in range(key_bits, 0, -1):
            distances = (
                bit_diffs[:, : MAX_TABLES * bits]
                .reshape(-1, MAX_TABLES, bits)
                .sum(axis=2)
            )
            miss_counts = np.logical_and.accumulate(distances > 0, axis=1).sum(axis=0)
            meets_recall = miss_counts + 2 * np.sqrt(miss_counts) <= miss_chance * len(
                distances
            )
            if meets_recall[-1]:
                num_tables = int(np.argmax(meets_recall)) + 1
                radius = math.ceil(1.1 * distances[:, :num_tables].sum(axis=1).max())
                return cls(centre, projection, bits, num_tables, radius)
        return cls(centre, projection, key_bits=0, tables=1, radius=0)

    @property
    def key_type(self) -> np.dtype:
        return np.min_scalar_type(2**self.key_bits - 1)

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        """Return the hash keys, with one row per unit vector and one column per table."""
        bits = (vectors - self.centre) @ self.projection[
            :, : self.tables * self.key_bits
        ] > 0
        bit_weights = (1 << np.arange(self.key_bits)).astype(self.key_type)
        return bits.reshape(len(vectors), self.tables, self.key_bits) @ bit_weights


def learn_rotation(centred: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Fit an ITQ rotation by alternating sign quantization and orthogonal Procrustes updates."""
    rotation = np.linalg.qr(rng.normal(size=(centred.shape[1],) * 2))[0]
    for _ in range(_ITERATIONS):
        u, _, vt = np.linalg.svd(centred.T @ np.sign(centred @ rotation))
        rotation = u @ vt
    return rotation


def _sample_pairs_at_cosine(
    source_pool: np.ndarray,
    target_pool: np.ndarray,
    cosine: float,
    rng: np.random.Generator,
) -> list[np.ndarray]:
    """Sample from ``source_pool`` and pair each vector with a copy rotated to similarity ``cosine``.

    Half are rotated in a random direction and half towards vectors from ``target_pool``.
    """
    sources = rng.choice(source_pool, _PROBES)
    targets = rng.choice(target_pool, _PROBES)
    targets[::2] = 0
    targets += 1e-9 * rng.normal(size=targets.shape)
    orthogonal = normalize_rows(
        targets - sources * (sources * targets).sum(axis=1, keepdims=True)
    )
    return [sources, cosine * sources + math.sqrt(1 - cosine**2) * orthogonal]
