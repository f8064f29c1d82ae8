"""Train dense networks with full-batch gradient descent, using one Spark job per epoch.

Multiple trials, such as different learning rates, folds or countries, share each pass over the data.
The pass that computes an epoch's gradient also evaluates that epoch's weights. Rows are cached
unscaled, which keeps flags and counts at one byte each, and each trial applies its own scaling.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import AbstractContextManager
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from featurelab.functions.arrays import stack_columns
from featurelab.functions.network import backward, forward, sigmoid, unpack_parameters
from featurelab.functions.optimizers import TrainingState
from featurelab.functions.totals import (
    TOTALS_SIZE,
    MetricTotals,
    split_sums,
    compute_totals,
)
from featurelab.operators.passes import Blocks, cached_blocks
from featurelab.operators.scaling import Scaling, standardizer


class Trial(NamedTuple):
    """A model's training state, with its training groups and its evaluation-only holdout groups.

    `scaling` lists the features in order; if it is None, features are left unscaled.
    """

    state: TrainingState
    scaling: Scaling | None = None
    train_on: Collection[int] = (0,)
    hold_out: Collection[int] = ()


class FitResult(NamedTuple):
    """A trial's state at a given epoch, with its training and holdout metrics."""

    state: TrainingState
    train: MetricTotals
    held_out: MetricTotals


def cache_training_blocks(
    df: DataFrame,
    features: Sequence[str],
    labels: Sequence[str],
    n_rows: int | None = None,
    group: Column | None = None,
) -> AbstractContextManager[Blocks]:
    """Cache non-null numeric data for `run_gradient_descent`, with one label column per network output.

    `group` assigns each row a low-cardinality integer ID. Pass `n_rows`, if known, to avoid a count.
    """
    columns = [*features, *labels]
    return cached_blocks(
        df, columns, (df.count() if n_rows is None else n_rows) * len(columns), group
    )


def run_gradient_descent(
    blocks: Blocks, trials: Sequence[Trial], epochs: int
) -> Iterator[list[FitResult]]:
    """Yield the results of all trials before training and after each epoch (one weight update).

    A trial with no training rows is left unchanged.
    """
    for trial in trials:
        trial.state.network.require_width(len(blocks.columns))
    for _ in range(epochs + 1):
        evaluations = _evaluate_trials(blocks, trials)
        yield [fit for fit, _ in evaluations]
        trials = [
            (
                trial._replace(state=trial.state.after(gradient / fit.train.n))
                if fit.train.n
                else trial
            )
            for trial, (fit, gradient) in zip(trials, evaluations)
        ]


def get_initial_and_final_fits(
    blocks: Blocks, trials: Sequence[Trial], epochs: int
) -> list[tuple[FitResult, FitResult]]:
    """Return each trial's results before training and after the last epoch."""
    if not trials:
        return []
    fits = run_gradient_descent(blocks, trials, epochs)
    initial_fits = next(fits)
    (final_fits,) = deque(fits, maxlen=1) or [initial_fits]
    return list(zip(initial_fits, final_fits))


def _evaluate_trials(
    blocks: Blocks, trials: Sequence[Trial]
) -> list[tuple[FitResult, np.ndarray]]:
    """Return each trial's fit result and its gradient summed over the training rows."""
    accumulators = [_make_trial_accumulator(trial) for trial in trials]
    end_offsets = np.cumsum(
        [2 * TOTALS_SIZE + trial.state.network.weights.size for trial in trials]
    )

    def accumulate(group: int, batch: pa.RecordBatch, total: np.ndarray) -> None:
        values = stack_columns(batch)
        for accumulate_trial, trial_sums in zip(
            accumulators, np.split(total, end_offsets)
        ):
            accumulate_trial(group, values, trial_sums)

    sums = map(
        split_sums, np.split(blocks.sum(accumulate, int(end_offsets[-1])), end_offsets)
    )
    return [
        (
            FitResult(
                trial.state,
                MetricTotals.of(train_totals),
                MetricTotals.of(holdout_totals),
            ),
            gradient,
        )
        for trial, (train_totals, holdout_totals, gradient) in zip(trials, sums)
    ]


def _make_trial_accumulator(
    trial: Trial,
) -> Callable[[int, np.ndarray, np.ndarray], None]:
    """Return a function that adds a block's metrics and gradient to the trial's sums in place."""
    layers = trial.state.network.layers
    weights = trial.state.network.weights
    train_groups = set(trial.train_on)
    holdout_groups = set(trial.hold_out)
    standardize = standardizer(trial.scaling)

    def accumulate(group: int, values: np.ndarray, sums: np.ndarray) -> None:
        if group not in train_groups and group not in holdout_groups:
            return
        train_totals, holdout_totals, gradient_sum = split_sums(sums)
        features, labels = np.split(values, [layers[0].n_in])
        parameters = unpack_parameters(layers, weights)
        inputs, logits = forward(layers, parameters, standardize(features))
        scores = sigmoid(logits)
        if group in holdout_groups:
            holdout_totals += compute_totals(logits, scores, labels)
            return
        train_totals += compute_totals(logits, scores, labels)
        gradient = np.empty_like(weights)
        backward(
            layers,
            parameters,
            inputs,
            scores - labels,
            unpack_parameters(layers, gradient),
        )
        gradient_sum += gradient

    return accumulate
