"""Fit one logistic model for each of many cut-off times, all in the same passes over the rows.

Retraining every week for a year fits nearly the same rows again and again. Here one pass adds
up, for every fit at once, what Newton's method needs: the loss, its gradient and its curvature.
These are a few dozen numbers for each fit, however many rows there are, and about ten passes
reach the optimum.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A fit is done when a further step would lower its loss by less than this share.
TOLERANCE = 1e-12


def _sums(rows: DataFrame, features: Sequence[str], label: str, first_fit: str, fits: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Loss, gradient and upper triangle of the curvature for each of ``fits``, one line each."""
    names = list(features)
    a, b = np.triu_indices(len(names) + 1)
    width = 1 + len(names) + 1 + len(a)

    def within_task(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((len(fits), width))
        for frame in frames:
            x = np.column_stack([frame[names].to_numpy(float), np.ones(len(frame))])
            y = frame[label].to_numpy(float)[:, None]
            used = frame[first_fit].to_numpy()[:, None] <= fits
            z = x @ weights.T
            p = np.exp(-np.logaddexp(0, -z))
            loss = np.where(used, np.logaddexp(0, z) - y * z, 0).sum(axis=0)
            gradient = np.where(used, p - y, 0).T @ x
            curvature = np.where(used, p * (1 - p), 0).T @ (x[:, a] * x[:, b])
            total += np.column_stack([loss, gradient, curvature])
        yield pd.DataFrame(total, columns=[f"s{i}" for i in range(width)]).assign(fit=fits)

    schema = ", ".join(f"s{i} double" for i in range(width)) + ", fit long"
    parts = rows.select(*(F.col(c).cast("double") for c in [*names, label]), F.col(first_fit).cast("long")).mapInPandas(within_task, schema)
    summed = parts.groupBy("fit").agg(*(F.sum(f"s{i}").alias(f"s{i}") for i in range(width))).collect()
    by_fit = {r.fit: r[1:] for r in summed}
    return np.array([by_fit.get(f, (0.0,) * width) for f in fits])


def fit_growing_history(
    rows: DataFrame, features: Sequence[str], label: str, first_fit: str, fits: Sequence[int], max_passes: int = 100
) -> dict[int, np.ndarray]:
    """Weights of each fit, in the order of ``features``, then the intercept.

    A row takes part in every fit numbered ``first_fit`` or higher. Each fit minimises the sum of
    the log loss and half the squared weights, the intercept left out, as :func:`model.fit_logistic`
    does. Every fit needs rows of both classes, and rows no missing values. ``rows`` are read once a
    pass, so they should be checkpointed.
    """
    size = len(features) + 1
    a, b = np.triu_indices(size)
    penalty = np.diag([1.0] * len(features) + [0.0])
    fits = np.array(sorted(fits), dtype=np.int64)
    best, step = np.zeros((len(fits), size)), np.zeros((len(fits), size))
    lowest = np.full(len(fits), np.inf)
    left = np.arange(len(fits))
    for _ in range(max_passes):
        if not len(left):
            return dict(zip(fits.tolist(), best))
        trial = best[left] + step[left]
        done = []
        for i, weights, sums in zip(left, trial, _sums(rows, features, label, first_fit, fits[left], trial)):
            loss = sums[0] + weights @ penalty @ weights / 2
            if not loss <= lowest[i] * (1 + TOLERANCE):  # too far: go back half the way
                step[i] /= 2
                continue
            curvature = np.zeros((size, size))
            curvature[a, b] = curvature[b, a] = sums[1 + size:]
            gradient = sums[1:1 + size] + penalty @ weights
            best[i], lowest[i] = weights, loss
            step[i] = -np.linalg.solve(curvature + penalty, gradient)
            if -gradient @ step[i] <= TOLERANCE * max(loss, 1):
                best[i] = weights + step[i]
                done.append(i)
        left = np.setdiff1d(left, done)
    raise RuntimeError(f"{len(left)} fits did not reach their optimum in {max_passes} passes")
