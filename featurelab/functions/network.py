"""Forward pass and backpropagation for a dense neural network in NumPy.

Inputs hold one example per column, which keeps NumPy's inner loops long when layers are narrow.
Every function also accepts leading dimensions, so that many replicas of a network, each with its own
weights and its own batch, can be processed in a single call.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np


def sigmoid(z: np.ndarray) -> np.ndarray:
    """Compute the logistic function, clipping the exponent to avoid overflow."""
    return 1.0 / (1.0 + np.exp(np.minimum(-z, 709.0)))


# (function, derivative) pairs. Each derivative takes the activation's output as its argument.
ACTIVATIONS = {
    "linear": (lambda z: z, lambda a: 1.0),
    "relu": (lambda z: np.maximum(z, 0.0), lambda a: a > 0.0),
    "tanh": (np.tanh, lambda a: 1.0 - a * a),
    "sigmoid": (sigmoid, lambda a: a * (1.0 - a)),
}


class Layer(NamedTuple):
    """One row of a saved model's layer table."""

    layer: int
    kind: str
    n_in: int
    n_out: int
    activation: str


class Network(NamedTuple):
    """Dense layers and a flat weight vector holding each layer's row-major kernel followed by its bias."""

    name: str
    layers: tuple[Layer, ...]
    weights: np.ndarray

    @classmethod
    def from_arrays(
        cls, name: str, layers: Sequence[tuple[np.ndarray, np.ndarray, str]]
    ) -> Network:
        """Build a pretrained network from each layer's kernel (n_in, n_out), bias and activation."""
        specs, weight_arrays = [], []
        for index, (kernel, bias, activation) in enumerate(layers):
            n_in, n_out = np.shape(kernel)
            if (
                np.shape(bias) != (n_out,)
                or activation not in ACTIVATIONS
                or (specs and specs[-1].n_out != n_in)
            ):
                raise ValueError(
                    f"Layer {index} of {name} has a wrong shape or an unknown activation"
                )
            specs.append(Layer(index, "dense", n_in, n_out, activation))
            weight_arrays += [np.ravel(kernel), bias]
        return cls(name, tuple(specs), np.concatenate(weight_arrays, dtype=np.float64))

    @property
    def n_in(self) -> int:
        return self.layers[0].n_in

    @property
    def n_out(self) -> int:
        return self.layers[-1].n_out

    def with_weights(self, weights: np.ndarray) -> Network:
        return Network(self.name, self.layers, weights)

    def require_width(self, n_columns: int) -> None:
        """Raise ValueError unless `n_columns` equals the number of inputs plus outputs."""
        if n_columns != self.n_in + self.n_out:
            raise ValueError(
                f"{self.name} needs {self.n_in} features and {self.n_out} labels, not {n_columns} columns"
            )


Parameters = list[tuple[np.ndarray, np.ndarray]]


def weight_count(layers: Sequence[Layer]) -> int:
    """Return the length of the flat weight vector."""
    return sum((layer.n_in + 1) * layer.n_out for layer in layers)


def unpack_parameters(layers: Sequence[Layer], flat: np.ndarray) -> Parameters:
    """Return each layer's kernel (n_in, n_out) and bias (n_out, 1) as views into a flat vector."""
    views, start = [], 0
    for layer in layers:
        bias_start = start + layer.n_in * layer.n_out
        end = bias_start + layer.n_out
        kernel = flat[..., start:bias_start].reshape(
            *flat.shape[:-1], layer.n_in, layer.n_out
        )
        views.append((kernel, flat[..., bias_start:end, None]))
        start = end
    return views


def forward(
    layers: Sequence[Layer], parameters: Parameters, x: np.ndarray
) -> tuple[list[np.ndarray], np.ndarray]:
    """Run the forward pass; return each layer's input and the logits (the last layer's pre-activations)."""
    inputs = [x]
    for layer, (kernel, bias) in zip(layers, parameters):
        z = kernel.swapaxes(-1, -2) @ inputs[-1]
        z += bias
        if len(inputs) < len(layers):
            inputs.append(ACTIVATIONS[layer.activation][0](z))
    return inputs, z


def backward(
    layers: Sequence[Layer],
    parameters: Parameters,
    inputs: list[np.ndarray],
    delta: np.ndarray,
    gradient: Parameters,
) -> None:
    """Backpropagate `delta`, the loss gradient with respect to the logits, filling `gradient` in place."""
    for index in reversed(range(len(layers))):
        kernel_gradient, bias_gradient = gradient[index]
        np.matmul(inputs[index], delta.swapaxes(-1, -2), out=kernel_gradient)
        np.add.reduce(delta, axis=-1, keepdims=True, out=bias_gradient)
        if index:
            delta = parameters[index][0] @ delta
            delta *= ACTIVATIONS[layers[index - 1].activation][1](inputs[index])


def cross_entropy(logits: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Compute element-wise binary cross-entropy from logits."""
    return np.maximum(logits, 0.0) - logits * labels + np.log1p(np.exp(-np.abs(logits)))
