"""Binary hashing of vectors by iterative quantisation (ITQ; Gong and Lazebnik, 2011)."""

from collections.abc import Callable
from dataclasses import dataclass
from math import acos, ceil, log, pi, sqrt

import numpy as np
import pyarrow as pa

from playmill.functions.kernels.cones import normalize_rows
from playmill.llm.batches import lists_to_matrix

# Maximum number of principal components, and therefore bits, per rotation.
ROTATION_BITS = 128
ROTATION_STEPS = 20
# Mean-centring balances the bits, but would scatter a corpus that is a single tight cluster.
# Capping the centre's norm at this value means no angle between unit vectors more than doubles.
MAX_CENTRE_LENGTH = 0.5
# The Hamming radius is the expected distance plus this many standard deviations.
RADIUS_STDDEVS = 6


@dataclass(frozen=True)
class Quantiser:
    """Encodes vectors as binary codes, split into one key per multi-index hash table."""

    centre: np.ndarray
    planes: np.ndarray
    key_bits: int
    radius: int

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        """Return the hash keys, with one row per vector and one column per table."""
        bits = (normalize_rows(vectors) - self.centre) @ self.planes > 0
        return bits.reshape(len(vectors), -1, self.key_bits) @ (
            1 << np.arange(self.key_bits)
        )

    def screen(
        self, batch: pa.RecordBatch
    ) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
        """Return a predicate that accepts row pairs whose codes are within the Hamming radius."""
        keys = lists_to_matrix(batch["keys"])
        return (
            lambda left, right: np.bitwise_count(keys[left] ^ keys[right]).sum(1)
            <= self.radius
        )


def fit_quantiser(
    sample: np.ndarray, cosine: float, key_bits: int, recall: float, seed: int
) -> Quantiser:
    """Fit a quantiser with enough hash tables to reach ``recall`` at similarity ``cosine``.

    Recall is the probability that two vectors exactly at the threshold share a key. A rotation
    yields at most one bit per dimension, so several randomly initialised ones are concatenated.
    """
    rng = np.random.default_rng(seed)
    sample = normalize_rows(sample)
    mean = sample.mean(axis=0)
    centre = mean * MAX_CENTRE_LENGTH / max(np.linalg.norm(mean), MAX_CENTRE_LENGTH)
    centred = sample - centre
    components = np.linalg.eigh(centred.T @ centred).eigenvectors[:, -ROTATION_BITS:]
    projected = centred @ components

    p_flip = _estimate_flip_probability(sample, centre, components, cosine, rng)
    n_tables = ceil(log(1 - recall) / log(1 - (1 - p_flip) ** key_bits))
    n_bits = n_tables * key_bits
    rotations = [
        learn_rotation(projected, rng) for _ in range(ceil(n_bits / projected.shape[1]))
    ]
    radius = ceil(
        n_bits * p_flip + RADIUS_STDDEVS * sqrt(n_bits * p_flip * (1 - p_flip))
    )
    return Quantiser(
        centre, components @ np.hstack(rotations)[:, :n_bits], key_bits, radius
    )


def learn_rotation(points: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Learn an ITQ rotation by alternating binarisation and orthogonal Procrustes updates."""
    rotation = np.linalg.qr(rng.normal(size=(points.shape[1],) * 2)).Q
    for _ in range(ROTATION_STEPS):
        u, _, vh = np.linalg.svd(points.T @ np.sign(points @ rotation))
        rotation = u @ vh
    return rotation


def _estimate_flip_probability(
    sample: np.ndarray,
    centre: np.ndarray,
    components: np.ndarray,
    cosine: float,
    rng: np.random.Generator,
) -> float:
    """Estimate the bit-flip probability after projection for vectors with similarity ``cosine``."""
    noise = rng.normal(size=sample.shape)
    noise = normalize_rows(noise - sample * (noise * sample).sum(axis=1, keepdims=True))
    neighbours = cosine * sample + sqrt(1 - cosine**2) * noise
    original, perturbed = (
        normalize_rows((points - centre) @ components)
        for points in (sample, neighbours)
    )
    angle = np.arccos((original * perturbed).sum(axis=1).clip(-1, 1)).mean()
    return max(angle, acos(cosine), 1e-3) / pi
