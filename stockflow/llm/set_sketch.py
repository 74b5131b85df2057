"""SetSketch (Ertl, 2021): registers that can be merged like HyperLogLog's and compared like MinHash values."""

from __future__ import annotations

import numpy as np

from stockflow.llm.batches import splitmix64_finalize

# With this base and rate, 16-bit registers support cardinalities from 1 to 10^18 and rarely collide by chance.
BASE = 1.001
_RATE = 20
_MAX_REGISTER_VALUE = np.iinfo(np.uint16).max

_MAX_POINTS = 1 << 20
_SIMILARITY_GRID = np.linspace(0, 1, 41)


def sketch_sets(
    elements: np.ndarray, offsets: np.ndarray, registers: int
) -> np.ndarray:
    """Return a row of registers per set of 64-bit hashes in ``elements``, split at ``offsets``; empty sets get zeros.

    Each element generates an ascending sequence of exponentially spaced points, each assigned to a random register.
    A register stores the truncated negative logarithm of its minimum point. An element stops once its points exceed
    all of its set's minima, so the cost per set is roughly its size plus ``registers * log(registers)``.
    """
    minima = np.full((len(offsets) - 1, registers), np.inf)
    set_ids = np.repeat(np.arange(len(minima)), np.diff(offsets))
    last_points, n_drawn = np.zeros(len(elements)), 0
    while len(elements):
        batch_size = int(
            np.clip(min(n_drawn // 4, _MAX_POINTS // len(elements)), 1, None)
        )
        bits = splitmix64_finalize(
            elements
            ^ splitmix64_finalize(
                np.arange(n_drawn + 1, n_drawn + batch_size + 1, dtype=np.uint64)
            )[:, None]
        )
        spacings = -np.log(
            ((bits >> np.uint64(11)).view(np.int64) + 0.5) / (1 << 53)
        ) / (_RATE * registers)
        points = last_points + (
            np.cumsum(spacings, axis=0) if batch_size > 1 else spacings
        )
        register_ids = (bits.view(np.int64) & 0xFFFFF) * registers >> 20
        np.minimum.at(
            minima.ravel(), (set_ids * registers + register_ids).ravel(), points.ravel()
        )
        active = np.flatnonzero(points[-1] < minima.max(axis=1)[set_ids])
        elements = elements[active]
        set_ids = set_ids[active]
        last_points = points[-1][active]
        n_drawn = n_drawn + batch_size
    return np.clip(
        np.floor(1 - np.log(minima) / np.log(BASE)), 0, _MAX_REGISTER_VALUE
    ).astype(np.uint16)


def merged(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge two sketches into the sketch of the union of their sets."""
    return np.maximum(left, right)


def estimate_similarity(
    left: np.ndarray,
    right: np.ndarray,
    left_size: np.ndarray,
    right_size: np.ndarray,
    threshold: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the maximum-likelihood Jaccard similarity of each sketch pair, given the sizes of their non-empty sets.

    Uses the joint likelihood of the number of ``left`` registers greater than, less than and equal to those of
    ``right``. Also returns the log-likelihood ratio of the estimate against ``threshold``.
    """
    n_greater, n_less = (
        np.count_nonzero(merged(left, right) != sketch, axis=1)[:, None]
        for sketch in (right, left)
    )
    left_fraction = (left_size / (left_size + right_size))[:, None]
    max_similarity = np.minimum(left_size, right_size) / np.maximum(
        left_size, right_size
    )
    similarity = np.minimum(
        np.append(_SIMILARITY_GRID, threshold), max_similarity[:, None]
    )

    def compute_prob_greater(size_fraction: np.ndarray) -> np.ndarray:
        exclusive_fraction = np.maximum(
            size_fraction - (1 - size_fraction) * similarity, 1e-12
        )
        return -np.log1p(-exclusive_fraction * (BASE - 1) / BASE) / np.log(BASE)

    p_greater = compute_prob_greater(left_fraction)
    p_less = compute_prob_greater(1 - left_fraction)
    log_likelihood = (
        n_greater * np.log(p_greater)
        + n_less * np.log(p_less)
        + (left.shape[1] - n_greater - n_less) * np.log1p(-p_greater - p_less)
    )
    best = np.arange(len(log_likelihood)), log_likelihood.argmax(axis=1)
    return similarity[best], log_likelihood[best] - log_likelihood[:, -1]
