"""The E8 lattice: nearest points and nearest neighbouring cells of 8-dimensional points."""

from __future__ import annotations

from itertools import combinations, product

import numpy as np


def minimal_vectors() -> np.ndarray:
    """The 240 shortest vectors of E8: two entries of 1 or -1, or eight of 1/2 or -1/2 with an even number of minus signs."""
    whole = np.zeros((112, 8))
    for row, ((i, j), (a, b)) in enumerate(product(combinations(range(8), 2), product((1, -1), repeat=2))):
        whole[row, [i, j]] = a, b
    halves = np.array([s for s in product((0.5, -0.5), repeat=8) if s.count(-0.5) % 2 == 0])
    return np.vstack([whole, halves])


def _nearest_even(x: np.ndarray) -> np.ndarray:
    """Nearest integer points whose coordinates have an even sum."""
    point = np.rint(x)
    odd = np.flatnonzero(point.sum(1) % 2)
    miss = (x - point)[odd]
    worst = np.abs(miss).argmax(1)
    point[odd, worst] += np.where(miss[np.arange(len(odd)), worst] >= 0, 1, -1)
    return point


def nearest_points(x: np.ndarray) -> np.ndarray:
    """The nearest lattice point of every row."""
    whole, half = _nearest_even(x), _nearest_even(x - 0.5) + 0.5
    closer = ((x - half) ** 2).sum(1) < ((x - whole) ** 2).sum(1)
    return np.where(closer[:, None], half, whole)


def nearest_cells(x: np.ndarray, probes: int) -> np.ndarray:
    """For every row its nearest lattice point and the ``probes`` closest neighbours of it, shape (rows, 1 + probes, 8)."""
    point = nearest_points(x)
    if not probes:
        return point[:, None]
    vectors = minimal_vectors()
    towards = (x - point) @ vectors.T
    chosen = np.argsort(-towards, axis=1, kind="stable")[:, :probes]
    return np.concatenate([point[:, None], point[:, None] + vectors[chosen]], axis=1)
