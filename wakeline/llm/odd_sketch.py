"""LSH band keys and odd sketches from MinHash samples (Mitzenmacher, Pagh and Pham, 2014).

Each sample flips one bit of a set's sketch. Samples shared by two sets cancel in the XOR of their
sketches, so its population count reflects only the samples that differ. This makes a short bitmap
accurate at high similarities, where accuracy matters most.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from wakeline.llm.arrays import GOLDEN_GAMMA, mix64, parity_bitmaps

SKETCH_BITS = 512


def distance_distribution(similarity: float, n_samples: int) -> np.ndarray:
    """Return the distribution of sketch Hamming distances for two sets with this similarity."""
    set_bit_fraction = np.arange(SKETCH_BITS + 1) / SKETCH_BITS

    def flip_random_bit(probs: np.ndarray) -> np.ndarray:
        return np.roll(probs * (1 - set_bit_fraction), 1) + np.roll(
            probs * set_bit_fraction, -1
        )

    probs = np.eye(1, SKETCH_BITS + 1)[0]
    for _ in range(n_samples):
        probs = similarity * probs + (1 - similarity) * flip_random_bit(
            flip_random_bit(probs)
        )
    return probs


def hamming_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the row-wise Hamming distances between two arrays of sketches."""
    return np.bitwise_count((a ^ b).view(np.uint64)).sum(axis=1)


def hamming_distance_column(a: str, b: str) -> Column:
    """Return the Hamming distance between two sketch columns."""
    word_distances = F.zip_with(a, b, lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    return F.aggregate(word_distances, F.lit(0), lambda acc, x: acc + x)


@dataclass(frozen=True)
class Sketcher:
    """Computes ``n_bands`` bands of ``band_size`` MinHash samples, and their odd sketches.

    ``reach`` is the maximum Hamming distance at which two sketches count as similar.
    """

    n_bands: int
    band_size: int
    reach: int

    @classmethod
    def tuned(cls, similarity: float, max_samples: int, miss_rate: float) -> Sketcher:
        """Choose the largest band size and smallest ``reach`` that each stay within ``miss_rate``.

        The false negative rate is computed exactly at ``similarity`` and falls steeply above it.
        """
        if not (0 < similarity <= 1 and 0 < miss_rate < 1):
            raise ValueError(
                "The similarity and the miss rate must lie between 0 and 1."
            )
        for band_size in range(max_samples, 0, -1):
            n_bands = max_samples // band_size
            if (1 - similarity**band_size) ** n_bands <= miss_rate:
                tail_probs = distance_distribution(similarity, n_bands * band_size)[
                    ::-1
                ].cumsum()
                return cls(n_bands, band_size, int((tail_probs > miss_rate).sum()) - 1)
        raise ValueError(
            f"{max_samples} samples are too few for a miss rate of {miss_rate}."
        )

    def samples(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each set's MinHash value under each permutation, hashed with that permutation's seed."""
        permutation_ids = np.arange(
            1, self.n_bands * self.band_size + 1, dtype=np.uint64
        )
        seeds = mix64(permutation_ids * GOLDEN_GAMMA)
        elements = shingles.astype(np.uint32)
        non_empty = np.flatnonzero(np.diff(offsets))
        permuted = np.empty_like(elements)
        starts = offsets[non_empty]
        min_hashes = np.zeros((len(seeds), len(offsets) - 1), np.uint64)
        for row, multiplier in zip(min_hashes, seeds.astype(np.uint32) | 1):
            row[non_empty] = np.minimum.reduceat(
                np.multiply(elements, multiplier, out=permuted), starts
            )
        return mix64(np.ascontiguousarray(min_hashes.T) + seeds)

    def bands(self, samples: np.ndarray) -> np.ndarray:
        """Return each set's LSH bucket key for each band."""
        return (
            samples.reshape(-1, self.n_bands, self.band_size).sum(axis=2).view(np.int64)
        )

    def sketches(self, samples: np.ndarray) -> np.ndarray:
        """Return each set's parity bitmap as 64-bit words."""
        offsets = np.arange(len(samples) + 1) * samples.shape[1]
        return parity_bitmaps(samples.reshape(-1), offsets, SKETCH_BITS)

    def similarity(self, a: str, b: str) -> Column:
        """Estimate the Jaccard similarity from two sketch columns; 0 if they appear unrelated."""
        differing_samples = (
            -SKETCH_BITS
            / 4
            * F.log(1 - 2 * hamming_distance_column(a, b) / SKETCH_BITS)
        )
        return F.greatest(
            1 - differing_samples / (self.n_bands * self.band_size), F.lit(0.0)
        )
