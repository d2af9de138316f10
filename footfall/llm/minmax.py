"""Min-max hashing (Ji et al., ICDM 2013) with LSH banding.

Under a random permutation, the probability that two sets have the same minimum equals their Jaccard
similarity, and the same holds for the maximum. Using both halves the number of permutations needed.
Because the two are different set elements, the estimate also has lower variance than MinHash.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from footfall.llm.words import lengths_to_offsets, mix64


@dataclass(frozen=True)
class MinMaxHasher:
    """Computes signatures of `bands * band_rows` values using half as many permutations."""

    bands: int
    band_rows: int
    seed: int = 0

    @classmethod
    def for_similarity(
        cls, similarity: float, miss_rate: float, band_rows: int
    ) -> MinMaxHasher:
        """Create a hasher whose false negative rate at `similarity` is at most `miss_rate`."""
        band_miss_prob = 1 - similarity**band_rows
        min_bands = (
            math.log(miss_rate) / math.log(band_miss_prob) if band_miss_prob else 1
        )
        return cls(2 * math.ceil(min_bands / 2), band_rows)

    def signatures(self, sets: Sequence[np.ndarray]) -> np.ndarray:
        """Return one signature per set of hashes: minima, then maxima. Empty sets get zeros."""
        num_perms = self.bands * self.band_rows // 2
        multipliers = mix64(
            np.arange(1, num_perms + 1, dtype=np.uint64) + (self.seed << 32)
        )
        sizes = np.array([len(hashes) for hashes in sets])
        non_empty = sizes > 0
        starts = lengths_to_offsets(sizes)[:-1][non_empty]
        values = mix64(np.concatenate(sets)).astype(np.uint32)
        min_max = np.zeros((2, num_perms, len(sets)), np.uint32)
        for row, multiplier in enumerate(multipliers.astype(np.uint32) | 1):
            # Multiplying by an odd number permutes the 32-bit integers.
            values *= multiplier
            min_max[0, row, non_empty] = np.minimum.reduceat(values, starts)
            min_max[1, row, non_empty] = np.maximum.reduceat(values, starts)
        return min_max.reshape(2 * num_perms, len(sets)).T

    def buckets(self, sets: Sequence[np.ndarray]) -> np.ndarray:
        """Return LSH bucket keys, with one row per set and one column per band.

        Each band contains only minima or only maxima, so its rows collide independently.
        """
        banded = self.signatures(sets).reshape(len(sets), self.bands, self.band_rows)
        keys = np.arange(self.bands, dtype=np.uint64) << np.uint64(32)
        for row in range(self.band_rows):
            keys = mix64(keys + banded[:, :, row])
        return np.ascontiguousarray(keys).view(np.int64)
