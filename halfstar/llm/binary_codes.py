"""Binary codes for unit vectors using iterative quantisation (ITQ; Gong and Lazebnik, 2011).

Vectors are centred and projected onto their principal components. A rotation that moves them close to the
vertices of the binary hypercube is then learned by alternating between taking signs and solving the orthogonal
Procrustes problem. The resulting bits are roughly balanced, and few vectors lie near a hyperplane.
"""

import math
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

MAX_COMPONENTS = 64
MIN_TRAINING_ROWS = 2 * MAX_COMPONENTS
ITERATIONS = 25


@dataclass(frozen=True)
class Quantiser:
    """Binary quantiser. Each bit indicates which side of a hyperplane through ``mean`` a vector lies on."""

    mean: np.ndarray
    planes: np.ndarray

    def bits(self, vectors: np.ndarray) -> np.ndarray:
        """Return the binary code of each row."""
        return (vectors - self.mean) @ self.planes > 0


def fit_quantiser(
    sample: np.ndarray, n_bits: int, seed: int, iterations: int = ITERATIONS
) -> Quantiser:
    """Fit an ``n_bits`` quantiser on ``sample``, concatenating rotations if there are more bits than components.

    Falls back to random hyperplanes if the sample is too small to generalise to unseen vectors.
    """
    rng = np.random.default_rng(seed)
    n_dims = sample.shape[1]
    if len(sample) < MIN_TRAINING_ROWS:
        return Quantiser(np.zeros(n_dims), rng.standard_normal((n_dims, n_bits)))
    mean = sample.mean(axis=0)
    centred = sample - mean
    components = np.linalg.eigh(centred.T @ centred).eigenvectors[:, -MAX_COMPONENTS:]
    projected = centred @ components
    rank = components.shape[1]
    initial_rotations = (
        np.linalg.qr(rng.standard_normal((rank, rank))).Q
        for _ in range(math.ceil(n_bits / rank))
    )
    rotations = np.hstack(
        [
            learn_rotation(projected, initial, iterations)
            for initial in initial_rotations
        ]
    )
    return Quantiser(mean, components @ rotations[:, :n_bits])


def learn_rotation(
    projected: np.ndarray, rotation: np.ndarray, iterations: int = ITERATIONS
) -> np.ndarray:
    """Refine ``rotation`` by alternating minimisation. The quantisation error never increases between iterations."""
    for _ in range(iterations):
        signs = np.where(projected @ rotation > 0, 1.0, -1.0)
        u, _, vt = np.linalg.svd(projected.T @ signs)
        rotation = u @ vt
    return rotation


def estimate_bit_flip_rate(samples: Iterable[np.ndarray], cosine: float) -> float:
    """Estimate the fraction of bits that differ between two vectors with similarity ``cosine``, capped at 0.5.

    Centring widens the angle between the vectors, so the sample with the lowest variance is used as the worst case.
    """
    variance = min(
        [
            1.0,
            *(
                sample.var(axis=0).sum()
                for sample in samples
                if len(sample) >= MIN_TRAINING_ROWS
            ),
        ]
    )
    return math.acos(1 - (1 - cosine) / max(variance, 1 - cosine)) / math.pi
