"""A collision-counting LSH index over unit vectors (Huang et al., VLDB 2015).

Each hash function is a single random projection, stored as a sorted array. A vector *collides*
with a query in each projection where it falls inside a window centred on the query. Vectors with
enough collisions are verified by exact distance. Widening the windows replaces rehashing at a
larger radius (virtual rehashing).
"""

from __future__ import annotations

import math
from statistics import NormalDist

import numpy as np

PROJECTIONS = 192

# Window half-width as a multiple of the radius, chosen to best discriminate between distances.
_WINDOW = 1.5
# The threshold is this many standard deviations below the expected collision count at the radius.
_SAFETY_FACTOR = 2.0
_PROBES = 15
_MIN_RADIUS = 1 / 64
_LEAST_GROWTH, _MOST_GROWTH = 1.1, 4.0
_DIAMETER = 2.0
# Windows cover whole pages of a sorted array, so each vector only needs a one-byte page index.
_PAGES = 256


def random_directions(dimensions: int, count: int, seed: int = 0) -> np.ndarray:
    """Generate random rows in orthogonal blocks, scaled so unit vectors project with variance 1."""
    rng = np.random.default_rng(seed)
    width = min(dimensions, count)
    draws = [
        rng.standard_normal((dimensions, width)) for _ in range(-(-count // width))
    ]
    return np.vstack([np.linalg.qr(draw)[0].T for draw in draws])[:count] * math.sqrt(
        dimensions
    )


class CollisionIndex:
    """Sorted projections of one shard of vectors, tuned for finding about `k` nearest neighbours.

    The initial search radius is estimated from a sample of the shard's own vectors, which avoids
    most rounds of radius expansion.
    """

    def __init__(
        self, vectors: np.ndarray, k: int, projections: int = PROJECTIONS
    ) -> None:
        self._vectors = vectors
        count, dimensions = vectors.shape
        self._directions = random_directions(dimensions, projections)
        projected = self._directions @ vectors.T
        order = np.argsort(projected, axis=1)
        page_size = -(-count // _PAGES)
        self._pages, self._offsets, self._inside = np.empty(
            (3, projections, count), np.uint8
        )
        np.put_along_axis(self._pages, order, np.arange(count) // page_size, axis=1)
        # Offset the arrays into disjoint ranges and concatenate, so one binary search covers all.
        self._origins = (
            np.arange(projections) * 2 * (math.sqrt(dimensions) + _WINDOW * _DIAMETER)
        )
        page_bounds = np.take_along_axis(
            projected, order[:, page_size::page_size], axis=1
        )
        self._page_breaks = (page_bounds + self._origins[:, None]).ravel()
        self._starts = np.arange(projections) * page_bounds.shape[1]
        prob = 2 * NormalDist().cdf(_WINDOW) - 1
        expected = projections * prob
        self._threshold = math.floor(
            expected - _SAFETY_FACTOR * math.sqrt(expected * (1 - prob))
        )
        probes = vectors[:: -(-count // _PROBES)]
        radii = [self._search(probe, k + 1, _MIN_RADIUS)[1] for probe in probes]
        self._first_radius = float(np.median(radii))

    def candidates(self, query: np.ndarray, k: int) -> np.ndarray:
        """Return candidate indices, expanding the radius until `k` verified vectors are in it."""
        return self._search(query, k, self._first_radius)[0]

    def _search(
        self, query: np.ndarray, k: int, radius: float
    ) -> tuple[np.ndarray, float]:
        centres = self._directions @ query + self._origins
        distances = np.full(len(self._vectors), np.inf)
        while radius < _DIAMETER and k < len(distances):
            counts = self._collisions(centres, radius)
            unverified = np.flatnonzero(
                (counts >= self._threshold) & np.isinf(distances)
            )
            distances[unverified] = np.linalg.norm(
                self._vectors[unverified] - query, axis=1
            )
            verified = np.flatnonzero(np.isfinite(distances))
            kth_distance = (
                np.sort(distances[verified])[k - 1] if len(verified) >= k else np.inf
            )
            if kth_distance <= radius:
                return verified, radius
            radius = min(kth_distance, radius * self._growth(counts, k))
        return np.arange(len(distances)), radius

    def _collisions(self, centres: np.ndarray, radius: float) -> np.ndarray:
        bounds = centres + np.array([[-radius], [radius]]) * _WINDOW
        pages = np.searchsorted(self._page_breaks, bounds) - self._starts
        first_page, last_page = pages.astype(np.uint8)[:, :, None]
        # Unsigned subtraction wraps around, so pages below the window compare as past its end.
        np.subtract(self._pages, first_page, out=self._offsets)
        np.less_equal(
            self._offsets, last_page - first_page, out=self._inside.view(bool)
        )
        return self._inside.sum(axis=0, dtype=np.min_scalar_type(len(centres)))

    def _growth(self, counts: np.ndarray, k: int) -> float:
        """Estimate the radius growth factor from the k-th highest collision count."""
        tail_counts = np.cumsum(np.bincount(counts)[::-1])
        kth_rate = (len(tail_counts) - np.searchsorted(tail_counts, k)) / (
            len(self._origins) + 2
        )
        growth = _WINDOW / NormalDist().inv_cdf((1 + kth_rate) / 2)
        return min(max(growth, _LEAST_GROWTH), _MOST_GROWTH)
