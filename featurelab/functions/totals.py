"""Additive confusion counts and loss, accumulated alongside gradients during training passes."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from featurelab.functions.metrics import THRESHOLD
from featurelab.functions.network import cross_entropy


class MetricTotals(NamedTuple):
    """Confusion counts and summed loss over a set of predictions."""

    n: int = 0
    tp: int = 0
    fp: int = 0
    tn: int = 0
    fn: int = 0
    loss_sum: float = 0.0

    @classmethod
    def of(cls, sums: Sequence[float]) -> MetricTotals:
        *counts, loss_sum = sums
        return cls(*map(int, counts), float(loss_sum))

    @property
    def counts(self) -> tuple[int, ...]:
        return self.n, self.tp, self.fp, self.tn, self.fn

    @property
    def loss(self) -> float | None:
        return self.loss_sum / self.n if self.n else None

    @property
    def accuracy(self) -> float | None:
        return (self.tp + self.tn) / self.n if self.n else None


TOTALS_SIZE = len(MetricTotals._fields)


def compute_totals(
    logits: np.ndarray, scores: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    """Return the `MetricTotals` fields as an array for one block of predictions."""
    predicted_positive = scores > THRESHOLD
    actual_positive = labels == 1
    tp = np.count_nonzero(predicted_positive & actual_positive)
    fp = np.count_nonzero(predicted_positive) - tp
    fn = np.count_nonzero(actual_positive) - tp
    loss = cross_entropy(logits, labels).sum()
    return np.array([labels.size, tp, fp, labels.size - tp - fp - fn, fn, loss])


def split_sums(sums: np.ndarray) -> list[np.ndarray]:
    """Split a pass's accumulated sums into views: training totals, holdout totals and the remaining values."""
    return np.split(sums, [TOTALS_SIZE, 2 * TOTALS_SIZE])
