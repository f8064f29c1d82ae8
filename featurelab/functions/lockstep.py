"""Vectorized training of many short chains (independent sequences of mini-batch updates) in one task.

A batch of ten rows is far too small to use NumPy efficiently. Stacking the chains' weights turns step t
of every chain into one set of array calls, so interpreter overhead is paid once per step rather
than once per step and chain.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np

from featurelab.functions.network import (
    backward,
    cross_entropy,
    forward,
    sigmoid,
    unpack_parameters,
)
from featurelab.functions.optimizers import TrainingState


class BatchLoss(NamedTuple):
    """The mean loss of one chain's batch of `n` rows, before its update."""

    chain: int
    batch: int
    n: int
    loss: float


def make_minibatches(
    features: np.ndarray, labels: np.ndarray, batch_size: int
) -> np.ndarray:
    """Split examples (one per column) into a chain of mini-batches with shape (batch, value, example).

    The value axis holds the features, the labels and a sample weight. The sample weight scales the
    example's contribution to its batch's mean loss, and is 0 for padding in the last batch.
    """
    n_examples = features.shape[1]
    sample_weights = np.full((1, n_examples), 1.0 / (batch_size * len(labels)))
    remainder = n_examples % batch_size
    if remainder:
        sample_weights[:, -remainder:] *= batch_size / remainder
    padded = np.pad(
        np.vstack([features, labels, sample_weights]),
        ((0, 0), (0, -n_examples % batch_size)),
    )
    return padded.reshape(len(padded), -1, batch_size).swapaxes(0, 1)


def train_chains(
    state: TrainingState,
    initial_vectors: np.ndarray,
    chains: Sequence[np.ndarray],
    start_step: int,
    tracked_chains: Mapping[int, Sequence[int]],
) -> tuple[np.ndarray, list[BatchLoss]]:
    """Apply one update per batch to every chain; return the final state vectors and the tracked losses.

    Row c of `initial_vectors`, and of the result, holds chain c's weights followed by its optimizer slots.
    `state` supplies the layers and the optimizer. `tracked_chains` maps a batch index to the chains whose
    loss is recorded at that batch.
    """
    layers = state.network.layers
    n_in = state.network.n_in
    # Sort by descending length so that the active chains are always a leading slice.
    order = np.argsort([-len(chain) for chain in chains], kind="stable")
    inverse_order = np.argsort(order)
    vectors = (
        initial_vectors[order]
        .reshape(len(chains), -1, state.network.weights.size)
        .swapaxes(0, 1)
        .copy()
    )
    losses, start = [], 0
    for n_active in range(len(chains), 0, -1):
        end = len(chains[order[n_active - 1]])
        if end == start:
            continue
        weights, *slots = vectors[:, :n_active]
        gradient = np.empty_like(weights)
        parameters = unpack_parameters(layers, weights)
        gradient_views = unpack_parameters(layers, gradient)
        stacked = np.stack(
            [chains[chain][start:end] for chain in order[:n_active]], axis=1
        )
        minibatches = zip(
            stacked[:, :, :n_in], stacked[:, :, n_in:-1], stacked[:, :, -1:]
        )
        for batch, (x, y, sample_weights) in enumerate(minibatches, start):
            inputs, logits = forward(layers, parameters, x)
            for chain in tracked_chains.get(batch, ()):
                position = inverse_order[chain]
                loss = (
                    cross_entropy(logits[position], y[position])
                    * sample_weights[position]
                ).sum()
                losses.append(
                    BatchLoss(
                        chain,
                        batch,
                        np.count_nonzero(sample_weights[position]),
                        float(loss),
                    )
                )
            backward(
                layers,
                parameters,
                inputs,
                (sigmoid(logits) - y) * sample_weights,
                gradient_views,
            )
            weights[:], new_slots = state.optimizer.update(
                weights, gradient, slots, start_step + batch + 1
            )
            for slot, new_slot in zip(slots, new_slots):
                slot[:] = new_slot
        start = end
    return vectors.swapaxes(0, 1).reshape(len(chains), -1)[inverse_order], losses
