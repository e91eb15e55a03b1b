"""Raking: weights for a sample whose totals match a population's, margin by margin."""

from __future__ import annotations

import numpy as np

#: The largest relative miss of any total that counts as met.
TOLERANCE = 1e-9
ROUNDS = 20_000


def rake(counts: np.ndarray, levels: list[np.ndarray], totals: list[np.ndarray]) -> np.ndarray:
    """Weight per cell of a cross table by iterative proportional fitting.

    counts: sampled records of each cell; levels[d]: each cell's level in margin d;
    totals[d]: the total wanted for each level. A cell's weight is a product of one
    factor per margin, and counts times weights add up to all totals. Each round scales
    the factors of one margin after the other. Raises ValueError if no such weights are
    found.
    """
    def shares(weights: np.ndarray) -> list[np.ndarray]:
        """For each margin what its levels have of their totals."""
        return [np.bincount(level, counts * weights, len(total)) / total for level, total in zip(levels, totals, strict=True)]

    weights, miss, before = np.ones(len(counts)), 0.0, np.inf
    for _ in range(ROUNDS if len(counts) else 0):
        for d, level in enumerate(levels):
            weights = weights / shares(weights)[d][level]
        miss = max(np.abs(share - 1).max() for share in shares(weights))
        if miss < TOLERANCE and miss >= before:
            break
        before = miss
    if not (miss < TOLERANCE and np.all(weights > 0)):
        raise ValueError(f"no weights found that meet the totals: one is still missed by {miss:.1g} of its value")
    return weights
