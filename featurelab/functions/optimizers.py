"""Optimizers for continued training.

`update` uses only arithmetic operators, so the same code updates NumPy arrays and Spark columns. `drift` and
`idle_change` compute the effect of zero-gradient updates, needed because a batch uses few embedding rows.
A `stacked` array holds the weight matrix followed by one matrix per optimizer slot.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import lru_cache
from typing import Any, NamedTuple

import numpy as np

from featurelab.functions.network import Network

# Relative tolerance: this fraction of a step is below double precision.
NEGLIGIBLE = 1e-18


class Sgd(NamedTuple):
    """Plain gradient descent: subtract `rate` times the gradient."""

    rate: float

    @property
    def slot_names(self) -> tuple[str, ...]:
        return ()

    @property
    def slot_decays(self) -> tuple[float, ...]:
        return ()

    def update(
        self, weights: Any, gradient: Any, slots: tuple, step: int
    ) -> tuple[Any, tuple]:
        """Return the weights and slots after update number `step` (1-based)."""
        return weights - self.rate * gradient, slots

    def drift(self, slots: Sequence[np.ndarray], done: int, steps: int) -> float:
        """Return the weight component of `idle_change`."""
        return 0.0

    def idle_change(self, stacked: np.ndarray, done: int, steps: int) -> float:
        """Return the state delta from `steps` zero-gradient updates following `done` completed updates."""
        return 0.0


class Adam(NamedTuple):
    """Adam with bias-corrected moments (Kingma and Ba, 2015)."""

    rate: float
    beta1: float = 0.9
    beta2: float = 0.999
    epsilon: float = 1e-7

    @property
    def slot_names(self) -> tuple[str, ...]:
        return ("first_moment", "second_moment")

    @property
    def slot_decays(self) -> tuple[float, ...]:
        return (self.beta1, self.beta2)

    def update(
        self, weights: Any, gradient: Any, slots: tuple, step: int
    ) -> tuple[Any, tuple]:
        """Return the weights and slots after update number `step` (1-based)."""
        m = self.beta1 * slots[0] + (1.0 - self.beta1) * gradient
        v = self.beta2 * slots[1] + (1.0 - self.beta2) * (gradient * gradient)
        denom = (v / (1.0 - self.beta2**step)) ** 0.5 + self.epsilon
        return weights - self.rate / (1.0 - self.beta1**step) * m / denom, (m, v)

    def drift(self, slots: Sequence[np.ndarray], done: int, steps: int) -> np.ndarray:
        """Return the weight component of `idle_change`, exact up to rounding, in far fewer passes than `steps`."""
        (m, v), (step_sizes, scales, coeffs) = slots, _zero_gradient_terms(
            self, done, steps
        )
        sqrt_v = np.sqrt(v)
        if not coeffs:
            return -m * sum(
                step_size / (scale * sqrt_v + self.epsilon)
                for step_size, scale in zip(step_sizes, scales)
            )
        sqrt_v *= scales[0]
        denom = sqrt_v + self.epsilon
        ratio = np.divide(sqrt_v, denom, out=sqrt_v)
        delta = np.full_like(sqrt_v, -coeffs[-1])
        for coeff in coeffs[-2::-1]:
            delta *= ratio
            delta -= coeff
        delta *= m
        return np.divide(delta, denom, out=delta)

    def idle_change(self, stacked: np.ndarray, done: int, steps: int) -> np.ndarray:
        """Return the state delta from `steps` zero-gradient updates following `done` completed updates."""
        slot_deltas = [
            (decay**steps - 1.0) * slot
            for decay, slot in zip(self.slot_decays, stacked[1:])
        ]
        return np.stack([self.drift(stacked[1:], done, steps), *slot_deltas])


@lru_cache(maxsize=1_024)
def _zero_gradient_terms(
    adam: Adam, done: int, steps: int
) -> tuple[np.ndarray, np.ndarray, list[float]]:
    """Return `(step_sizes, scales, coeffs)` for a run of zero-gradient Adam updates.

    Update j subtracts `step_sizes[j]` * m / (`scales[j]` * sqrt(v) + epsilon), where m and v are the moments
    before the run. With denom = `scales[0]` * sqrt(v) + epsilon, the updates sum to m / denom times a power series
    in 1 - epsilon / denom. `coeffs` holds its coefficients, or is empty if they would outnumber the updates.
    """
    offsets = np.arange(1, steps + 1)
    offsets = offsets[adam.beta1**offsets > NEGLIGIBLE * adam.beta2 ** (offsets / 2)]
    step_sizes = (
        adam.rate * adam.beta1**offsets / (1.0 - adam.beta1 ** (done + offsets))
    )
    scales = np.sqrt(adam.beta2**offsets / (1.0 - adam.beta2 ** (done + offsets)))
    if len(offsets) and scales[0]:
        ratios = scales / scales[0]
        terms = step_sizes
        coeffs = []
        tolerance = NEGLIGIBLE * abs(step_sizes.sum()) * ratios
        while len(coeffs) < len(offsets):
            coeffs.append(float(terms.sum()))
            terms = terms * (1.0 - ratios)
            if (abs(terms) <= tolerance).all():
                return step_sizes, scales, coeffs
    return step_sizes, scales, []


Optimizer = Sgd | Adam
OPTIMIZERS = {"sgd": Sgd, "adam": Adam}


class TrainingState(NamedTuple):
    """State needed to resume training a network: weights, optimizer slots and step count."""

    network: Network
    optimizer: Optimizer
    slots: tuple[np.ndarray, ...]
    step: int

    @classmethod
    def start(cls, network: Network, optimizer: Optimizer) -> TrainingState:
        """Create the initial training state for a saved network."""
        if network.layers[-1].activation != "sigmoid":
            raise ValueError(
                f"{network.name} must end in a sigmoid to train as a classifier"
            )
        slots = tuple(np.zeros_like(network.weights) for _ in optimizer.slot_names)
        return cls(network, optimizer, slots, 0)

    def stacked(self) -> np.ndarray:
        """Stack the weights and optimizer slots as the rows of one matrix."""
        return np.stack([self.network.weights, *self.slots])

    def unstacked(self, matrix: np.ndarray, step: int) -> TrainingState:
        """Return a new state with the weights and slots from a `stacked` matrix."""
        return TrainingState(
            self.network.with_weights(matrix[0]),
            self.optimizer,
            tuple(matrix[1:]),
            step,
        )

    def after(self, gradient: np.ndarray) -> TrainingState:
        """Return the state after one optimizer step with `gradient`."""
        step = self.step + 1
        weights, slots = self.optimizer.update(
            self.network.weights, gradient, self.slots, step
        )
        return TrainingState(
            self.network.with_weights(weights), self.optimizer, slots, step
        )
