"""L-BFGS (Liu and Nocedal, 1989) for convex objectives where each evaluation is a pass over the data.

It stores only the last few steps instead of a Hessian, so it scales to any number of features.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np

# A longer history saves data passes. It is shortened for very long vectors to stay within half a gigabyte.
REMEMBERED_STEPS, REMEMBERED_VALUES = 30, 2**25

# Armijo condition: a step must achieve this fraction of the decrease predicted by its initial slope.
SUFFICIENT_DECREASE = 1e-4


class Point(NamedTuple):
    """A weight vector with its objective value and gradient."""

    weights: np.ndarray
    objective: float
    gradient: np.ndarray


def minimize_lbfgs(
    evaluate: Callable[[np.ndarray], Point], x0: np.ndarray
) -> Iterator[Point]:
    """Run L-BFGS from `x0`, yielding every evaluated point until the caller stops iterating."""
    current = evaluate(x0)
    history = deque(maxlen=min(REMEMBERED_STEPS, REMEMBERED_VALUES // x0.size))
    yield current
    while True:
        step = -_newton_step(current.gradient, history)
        while True:
            trial = evaluate(current.weights + step)
            yield trial
            slope = current.gradient @ step
            trial_slope = trial.gradient @ step
            # By convexity, a non-positive trial slope implies a decrease, even when rounding hides it in the objective.
            if (
                trial_slope <= 0
                or trial.objective <= current.objective + SUFFICIENT_DECREASE * slope
            ):
                break
            step = step * np.clip(slope / (slope - trial_slope), 0.01, 0.9)
        gradient_delta = trial.gradient - current.gradient
        if step @ gradient_delta > 0:
            history.append((step, gradient_delta, step @ gradient_delta))
        current = trial


def _newton_step(gradient: np.ndarray, history: Sequence[tuple]) -> np.ndarray:
    """Multiply the gradient by the inverse Hessian approximated from `history`, using the two-loop recursion."""
    result, alphas = gradient.copy(), []
    for step, gradient_delta, curvature in reversed(history):
        alphas.append(step @ result / curvature)
        result -= alphas[-1] * gradient_delta
    if history:
        _, gradient_delta, curvature = history[-1]
        result *= curvature / (gradient_delta @ gradient_delta)
    for (step, gradient_delta, curvature), alpha in zip(history, reversed(alphas)):
        result += (alpha - gradient_delta @ result / curvature) * step
    return result
