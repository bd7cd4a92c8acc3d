"""Exact nearest rows within blocks of vectors."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

# Distances held at once, and pairs whose exact distance is computed at once.
TILE = 1 << 21
PAIRS = 1 << 17
# One in so many rows bounds the distance of candidates.
PART = 8


def near_distances(rows: np.ndarray, fit: np.ndarray, metric: str) -> tuple[np.ndarray, float]:
    """Values that order ``fit`` by distance from each row, up to rounding, and a bound of the rounding error."""
    if metric == "manhattan":
        apart = np.zeros((len(rows), len(fit)))
        for own, other in zip(rows.T, fit.T):
            apart += np.abs(own[:, None] - other)
        return apart, 1e-12 * (1 + float(np.nanmax(apart, initial=0)))
    # Squared distance less the row's own square, which does not change the order.
    squares = (fit**2).sum(1)
    error = 1e-12 * (1 + float(np.nanmax(rows**2, initial=0)) * rows.shape[1] + float(np.nanmax(squares, initial=0)))
    return np.column_stack([-2 * rows, np.ones(len(rows))]) @ np.column_stack([fit, squares]).T, error


def exact_distances(a: np.ndarray, b: np.ndarray, metric: str) -> np.ndarray:
    return np.abs(a - b).sum(1) if metric == "manhattan" else np.sqrt(((a - b) ** 2).sum(1))


def nearest(rows: np.ndarray, fit: np.ndarray, k: int, metric: str = "euclidean") -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For slices of ``rows`` in order: places in ``fit`` and distances of the ``k`` nearest, nearest first.

    Equal distances go to the lower place. Products of matrices find the candidates;
    their order comes from exact distances.
    """
    k = min(k, len(fit))
    step = max(1, TILE // max(len(fit), 1))
    for start in range(0, len(rows), step):
        own = rows[start : start + step]
        apart, error = near_distances(own, fit, metric)
        # The k-th nearest of a part of the rows is no nearer than the k-th nearest of all.
        part = apart[:, : max(k, len(fit) // PART)]
        bound = np.partition(part, k - 1, axis=1)[:, k - 1 : k] + 2 * error
        # Written so that missing distances, which order last, are candidates too.
        row, place = np.divmod(np.flatnonzero(~(apart > bound)), len(fit))
        exact = np.concatenate([exact_distances(own[row[i : i + PAIRS]], fit[place[i : i + PAIRS]], metric) for i in range(0, len(row), PAIRS)])
        order = np.lexsort((place, exact, row))
        first = np.searchsorted(row, np.arange(len(own)))
        chosen = order[first[:, None] + np.arange(k)]
        yield place[chosen], exact[chosen]
