"""Logistic regressions fitted together by Newton steps over distributed rows.

Each step is one Spark job. Chunks of rows add up loss, slope and curvature of all
models; these sums merge on the executors and do not grow with the number of rows.
A step solves the penalised quadratic problem they describe, so about ten passes
reach the optimum that a first-order method needs hundreds for. Models that differ
only in their row weights, such as those on bootstrap samples, share every pass.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

MAX_STEPS = 100


@dataclass
class Chunk:
    """Some rows: design with a last column of ones, labels, and one column of weights per model."""

    x: np.ndarray
    y: np.ndarray
    weights: np.ndarray

    def sizes(self) -> np.ndarray:
        """Total weight and weight of label 1 of each model."""
        return np.stack([self.weights.sum(0), self.y @ self.weights])

    def sums(self, models: list[int], theta: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Loss, slope and curvature of each of ``models`` at its row of ``theta``."""
        weights, margin = self.weights[:, models], self.x @ theta.T
        chance = 1 / (1 + np.exp(-np.clip(margin, -700, 700)))
        loss = (weights * (np.logaddexp(0, margin) - self.y[:, None] * margin)).sum(0)
        slope = (weights * (chance - self.y[:, None])).T @ self.x
        bend = weights * chance * (1 - chance)
        return loss, slope, np.stack([self.x.T @ (self.x * own[:, None]) for own in bend.T])


def added(a: tuple, b: tuple) -> tuple:
    return tuple(x + y for x, y in zip(a, b))


def packed_rows(train: DataFrame, features: str, label: str, weights: Column) -> DataFrame:
    """The rows as few large chunks of bytes."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                parts = [batch.column(i).flatten().to_numpy(zero_copy_only=False).astype(float) for i in (0, 2)]
                values = parts[0], batch.column(1).to_numpy(zero_copy_only=False), parts[1]
                yield pa.RecordBatch.from_arrays([pa.array([v.tobytes()], pa.binary()) for v in values], ["x", "y", "weights"])

    rows = train.select(features, train[label].cast("double").alias("y"), weights.alias("weights"))
    return rows.mapInArrow(pack, "x binary, y binary, weights binary")


def unpacked(row) -> Chunk:
    y = np.frombuffer(row.y)
    x = np.frombuffer(row.x).reshape(len(y), -1)
    return Chunk(np.column_stack([x, np.ones(len(y))]), y, np.frombuffer(row.weights).reshape(len(y), -1))


def penalised_minimum(theta: np.ndarray, slope: np.ndarray, bend: np.ndarray, l1: np.ndarray, l2: np.ndarray) -> np.ndarray:
    """Where the quadratic loss around ``theta`` plus penalties is least."""
    bend = bend + np.diag(l2)
    # Directions that change nothing, such as the sum of all indicators of a category, stay put.
    bend[np.diag_indices_from(bend)] += 1e-12 * max(bend.trace() / len(bend), 1e-300)
    slope = slope + l2 * theta
    if not l1.any():
        return theta - np.linalg.solve(bend, slope)
    found, slope, diagonal = theta.copy(), slope.copy(), bend.diagonal()
    for _ in range(10_000):
        largest = 0.0
        for i in range(len(found)):
            target = found[i] - slope[i] / diagonal[i]
            change = np.sign(target) * max(abs(target) - l1[i] / diagonal[i], 0.0) - found[i]
            if change:
                found[i] += change
                slope += change * bend[i]
                largest = max(largest, abs(change))
        if largest < 1e-10:
            break
    return found


def fit_logistics(train: DataFrame, weights: Column, l1: float = 0.0, l2: float = 0.0, alpha: float | None = None, label: str = "label", features: str = "features") -> np.ndarray:
    """Coefficients, then the intercept, of one model per element of the array ``weights``.

    Each minimises its weighted log loss plus l1 |w| + l2 |w|^2 / 2; ``alpha`` is an
    l2 per unit of total weight. The intercept is free. A model whose rows all
    have one label gives that label to every row.
    """
    chunks = packed_rows(train, features, label, weights).rdd.map(unpacked).persist()
    try:
        about = chunks.map(lambda chunk: (chunk.sizes(), chunk.x.shape[1])).collect()
        if not about:
            raise ValueError("no rows to fit on")
        (total, positive), width = np.sum([sizes for sizes, _ in about], axis=0), about[0][1]
        if not (np.isfinite(positive) & (total > 0)).all():
            raise ValueError("every row needs a label, and every model rows with weight")
        free = np.append(np.ones(width - 1), 0.0)
        l1s, l2s = l1 * free, [(l2 if alpha is None else alpha * own) * free for own in total]
        theta = np.zeros((len(total), width))
        with np.errstate(divide="ignore", invalid="ignore"):
            theta[:, -1] = np.log(positive / (total - positive))
        active = [i for i in range(len(total)) if np.isfinite(theta[i, -1])]
        best, step = np.full(len(total), np.inf), np.zeros_like(theta)
        for _ in range(MAX_STEPS):
            if not active:
                break
            asked = theta[active] + step[active]
            sums = chunks.map(lambda chunk, work=(active, asked): chunk.sums(*work)).treeReduce(added)
            still = []
            for i, at, loss, slope, bend in zip(active, asked, *sums):
                loss += l1s @ np.abs(at) + l2s[i] @ at**2 / 2
                if loss > best[i] + 1e-12 * abs(best[i]):
                    # Too far: half the way.
                    step[i] /= 2
                else:
                    theta[i], best[i] = at, loss
                    step[i] = penalised_minimum(at, slope, bend, l1s, l2s[i]) - at
                if np.abs(step[i]).max() > 1e-9 * max(1.0, np.abs(theta[i]).max()):
                    still.append(i)
            active = still
        return theta
    finally:
        chunks.unpersist()
