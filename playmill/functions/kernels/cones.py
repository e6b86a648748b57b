"""Cluster vectors by direction into cones that give upper bounds on their dot products.

The angle between a query and any member is at least the query's angle to the cone's axis minus the
cone's half-angle (Ram and Gray, "Maximum inner-product search using cone trees", KDD 2012).
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

EXACT_COSINE = 1.0
# Approximate maximum ratio between the norms of vectors in the same cone.
BAND_RATIO = 1.25
SAMPLE_PER_AXIS = 32
CLUSTERING_STEPS = 6
# Dot products are computed in tiles that fit in the CPU cache.
SCORES_PER_TILE = 2**19
# Each normalisation step makes a copy, so chunks are sized to fit this many copies in a tile.
COPIES_PER_TILE = 8
# Tolerance for float32 error in the bounds: a sine derived from a cosine near 1 is imprecise.
BOUND_SLACK = 5e-3


@dataclass(frozen=True)
class Cones:
    """Each cone's axis, minimum member-to-axis cosine similarity and maximum member norm."""

    axes: np.ndarray
    cosines: np.ndarray
    lengths: np.ndarray

    def bounds(self, directions: np.ndarray, reach: float) -> np.ndarray:
        """Return a non-negative upper bound on cosine similarity for each direction and cone.

        Each cone's half-angle is scaled by ``reach``.
        """
        angles = (reach * np.arccos(self.cosines.clip(-1, 1))).astype(np.float32)
        axis_cos = directions.astype(np.float32) @ self.axes.astype(np.float32).T
        axis_cos = axis_cos.clip(-1, np.cos(angles), out=axis_cos)
        max_cos = axis_cos * np.cos(angles) + np.sqrt(1 - axis_cos * axis_cos) * np.sin(
            angles
        )
        return np.maximum(max_cos + np.float32(BOUND_SLACK), 0, out=max_cos)

    def in_reach(
        self, queries: np.ndarray, thresholds: np.ndarray, reach: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the query and cone indices whose score bound meets the query's threshold.

        Results are sorted by query index.
        """
        norms = np.linalg.norm(queries, axis=1, keepdims=True)
        candidates = []
        for rows in tiles(np.arange(len(queries)), len(self.axes)):
            max_scores = (
                self.bounds(normalize_rows(queries[rows]), reach)
                * self.lengths
                * norms[rows]
            )
            candidates.append(
                np.argwhere(max_scores >= thresholds[rows, None]) + [rows[0], 0]
            )
        return tuple(np.concatenate(candidates).T)


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm, leaving all-zero rows unchanged."""
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(norms > 0, norms, 1)


def tiles(rows: np.ndarray, width: int) -> Iterator[np.ndarray]:
    """Split ``rows`` into chunks sized for a tile with ``width`` columns."""
    chunk_size = max(1, SCORES_PER_TILE // max(width, 1))
    return (
        rows[start : start + chunk_size] for start in range(0, len(rows), chunk_size)
    )


def iter_double_chunks(vectors: np.ndarray, width: int = 0) -> Iterator[np.ndarray]:
    """Yield the vectors as float64 chunks that fit in a tile with ``width`` columns."""
    chunks = tiles(vectors, max(width, COPIES_PER_TILE * vectors.shape[1]))
    return (chunk.astype(np.float64) for chunk in chunks)


def fit_axes(vectors: np.ndarray, max_axes: int) -> np.ndarray:
    """Fit up to ``max_axes`` centroid directions using spherical k-means."""
    sample_idx = np.random.default_rng(0).permutation(len(vectors))[
        : SAMPLE_PER_AXIS * max_axes
    ]
    sample = normalize_rows(vectors[sample_idx].astype(np.float64))
    axes = sample[:max_axes]
    for _ in range(CLUSTERING_STEPS):
        sums = np.zeros_like(axes)
        np.add.at(sums, find_nearest_axis(sample, axes)[0], sample)
        axes = np.where(sums.any(axis=1, keepdims=True), normalize_rows(sums), axes)
    return axes


def sort_axes_by_locality(axes: np.ndarray) -> np.ndarray:
    """Sort the axes by recursively splitting at the median of the highest-variance dimension."""
    if len(axes) < 2:
        return axes
    halves = np.array_split(axes[np.argsort(axes[:, axes.var(axis=0).argmax()])], 2)
    return np.vstack([sort_axes_by_locality(half) for half in halves])


def find_nearest_axis(
    vectors: np.ndarray, axes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index and cosine similarity of each vector's nearest axis."""
    axes_t = axes.astype(np.float32).T
    assignments = []
    for directions in map(normalize_rows, iter_double_chunks(vectors, len(axes))):
        nearest_idx = (directions.astype(np.float32) @ axes_t).argmax(axis=1)
        assignments.append((nearest_idx, (directions * axes[nearest_idx]).sum(axis=1)))
    return tuple(map(np.concatenate, zip(*assignments)))
