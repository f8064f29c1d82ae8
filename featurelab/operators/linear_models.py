"""Fit linear models to convergence. Tasks sum gradients and small matrices; only those are collected."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurelab.functions.arrays import stack_columns
from featurelab.functions.network import Layer, Network, cross_entropy, sigmoid
from featurelab.functions.quasi_newton import Point, minimize_lbfgs
from featurelab.operators.passes import Blocks, cached_blocks, sum_over_partitions
from featurelab.operators.scaling import Scaling, fit_scaling, standardizer
from featurelab.sources.models import MAX_DENSE_WEIGHTS

# Maximum dimension for which a task accumulates a full Gram or Hessian matrix.
MAX_TERMS = 2_000

NEWTON_PASSES, QUASI_NEWTON_PASSES = 60, 2_000
PADDING_TOKEN = 0

# Relative objective changes and singular values below this are treated as rounding error.
ROUNDING_TOLERANCE = 1e-12

# Conjugate gradient stops once the residual norm falls to this fraction of its initial value.
RELATIVE_RESIDUAL_TOLERANCE = 1e-10

# Maps (block, weights) to (logits, labels, a function that computes the gradient from per-row errors).
Terms = Callable[
    [pa.RecordBatch, np.ndarray],
    tuple[np.ndarray, np.ndarray, Callable[[np.ndarray], np.ndarray]],
]


class ConvergenceError(RuntimeError):
    """Raised when training does not converge within the maximum number of passes."""


class OptimizationResult(NamedTuple):
    """The fitted network, its objective value, and the number of training rows."""

    network: Network
    objective: float
    n: int


def fit_logistic(
    blocks: Blocks,
    network: Network,
    scaling: Scaling | None,
    penalty: float,
    tolerance: float = 1e-6,
    max_passes: int | None = None,
) -> OptimizationResult:
    """Fit logistic regression by Newton's method, minimizing mean loss + `penalty` * sum(weights ** 2).

    The objective is (2 * penalty)-strongly convex, so a gradient norm below 2 * penalty * tolerance
    guarantees that the weights are within `tolerance` of the minimizer. Falls back to L-BFGS when
    there are too many features for a full Hessian. Empty input leaves the weights unchanged.
    """
    if len(network.layers) != 1 or network.n_out != 1 or penalty <= 0:
        raise ValueError(
            "Logistic regression needs a single unit and a positive penalty"
        )
    network.require_width(len(blocks.columns))
    if network.weights.size > MAX_TERMS:
        return _fit_lbfgs(
            blocks, network, _dense_terms(scaling), penalty, tolerance, max_passes
        )
    max_passes = max_passes or NEWTON_PASSES
    weights = best_weights = network.weights
    best_objective, step = np.inf, 0.0
    for _ in range(max_passes):
        n, objective, gradient, hessian = _evaluate_logistic_objective(
            blocks, weights, scaling, penalty
        )
        if n == 0 or np.linalg.norm(gradient) <= 2 * penalty * tolerance:
            return OptimizationResult(network.with_weights(weights), objective, n)
        if objective <= best_objective * (1 + ROUNDING_TOLERANCE):
            best_weights = weights
            best_objective = objective
            step = np.linalg.solve(hessian, gradient)
        else:
            step = step / 2
        weights = best_weights - step
    raise ConvergenceError(f"{network.name} did not converge in {max_passes} passes")


def fit_token_counts(
    examples_df: DataFrame,
    vocab_size: int,
    penalty: float,
    name: str,
    tolerance: float = 1e-4,
    max_passes: int | None = None,
) -> OptimizationResult:
    """Like `fit_logistic`, using bag-of-words counts from valid examples (`tokens`, `label`).

    The result is a single sigmoid unit with one kernel row per token. Padding is ignored, so both
    the padding token and unseen tokens have a weight of 0.
    """
    if penalty <= 0 or vocab_size >= MAX_DENSE_WEIGHTS:
        raise ValueError(
            f"A fit on token counts needs a positive penalty and under {MAX_DENSE_WEIGHTS} tokens"
        )
    network = Network(
        name, (Layer(0, "dense", vocab_size, 1, "sigmoid"),), np.zeros(vocab_size + 1)
    )
    # Append an extra token to every example; its weight acts as the bias.
    df = examples_df.select(
        F.array_append(F.array_remove("tokens", PADDING_TOKEN), vocab_size).alias(
            "tokens"
        ),
        "label",
    )
    with cached_blocks(
        df, df.columns, df.agg(F.sum(F.size("tokens"))).first()[0] or 0
    ) as blocks:
        return _fit_lbfgs(blocks, network, _token_terms, penalty, tolerance, max_passes)


def fit_least_squares(
    df: DataFrame, features: Sequence[str], targets: Sequence[str], name: str
) -> Network:
    """Fit a linear layer with an intercept that minimizes the squared error for every target.

    Uses two scans: one fits the scaling, so the normal equations are well conditioned, and one
    accumulates them. With too many columns for a Gram matrix, falls back to conjugate gradient at one
    pass per iteration. For collinear features, such as one-hot columns, the minimum-norm solution is used.
    """
    columns = [*features, *targets]
    n_features = len(features)
    scaling = fit_scaling(df, columns)
    solve = (
        _solve_normal_equations
        if len(columns) <= MAX_TERMS
        else _solve_by_conjugate_gradients
    )
    solution = solve(df.select(*columns), scaling, n_features)
    means = np.array([scale.mean or 0.0 for scale in scaling.values()])
    stddevs = np.array([scale.stddev or 1.0 for scale in scaling.values()])
    kernel = solution * stddevs[n_features:] / stddevs[:n_features, None]
    bias = means[n_features:] - means[:n_features] @ kernel
    layer = Layer(0, "dense", n_features, len(targets), "linear")
    return Network(name, (layer,), np.concatenate([kernel.ravel(), bias]))


def _solve_normal_equations(
    rows: DataFrame, scaling: Scaling, split: int
) -> np.ndarray:
    """Solve for the kernel mapping the first `split` standardized columns to the rest, using the Gram matrix."""
    n_columns = len(rows.columns)
    standardize = standardizer(scaling)

    def compute_partition_gram(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        partial_gram = np.zeros((n_columns, n_columns))
        for batch in batches:
            matrix = standardize(stack_columns(batch))
            partial_gram += matrix @ matrix.T
        return partial_gram.ravel()

    gram = sum_over_partitions(
        rows, compute_partition_gram, n_columns * n_columns
    ).reshape(n_columns, n_columns)
    return (
        np.linalg.pinv(gram[:split, :split], ROUNDING_TOLERANCE, hermitian=True)
        @ gram[:split, split:]
    )


def _solve_by_conjugate_gradients(
    rows: DataFrame, scaling: Scaling, split: int
) -> np.ndarray:
    """Solve all targets together without forming the Gram matrix. Starting at zero gives the minimum-norm kernel."""
    n_columns = len(rows.columns)
    standardize = standardizer(scaling)
    n_targets = n_columns - split
    if split * n_targets > MAX_DENSE_WEIGHTS:
        raise ValueError(
            f"A kernel from {split} inputs to {n_targets} targets is too large to send to the tasks"
        )

    def multiply_by_gram(vectors: np.ndarray) -> np.ndarray:
        def accumulate(_: int, batch: pa.RecordBatch, total: np.ndarray) -> None:
            matrix = standardize(stack_columns(batch))
            total += (matrix[:split] @ (matrix[: len(vectors)].T @ vectors)).ravel()

        return blocks.sum(accumulate, split * n_targets).reshape(split, n_targets)

    with cached_blocks(rows, rows.columns, rows.count() * n_columns) as blocks:
        direction = residual = multiply_by_gram(np.eye(n_columns, n_targets, -split))
        kernel, squared_norms = np.zeros_like(residual), (residual**2).sum(axis=0)
        stop_threshold = squared_norms * RELATIVE_RESIDUAL_TOLERANCE**2
        for _ in range(QUASI_NEWTON_PASSES):
            unconverged = squared_norms > stop_threshold
            if not unconverged.any():
                return kernel
            gram_direction = multiply_by_gram(direction)
            step_size = squared_norms / np.where(
                unconverged, (direction * gram_direction).sum(axis=0), np.inf
            )
            kernel, residual = (
                kernel + step_size * direction,
                residual - step_size * gram_direction,
            )
            prev_squared_norms, squared_norms = squared_norms, (residual**2).sum(axis=0)
            direction = (
                residual
                + squared_norms
                / np.where(unconverged, prev_squared_norms, np.inf)
                * direction
            )
    raise ConvergenceError(
        f"Least squares did not converge in {QUASI_NEWTON_PASSES} passes"
    )


def _fit_lbfgs(
    blocks: Blocks,
    network: Network,
    compute_terms: Terms,
    penalty: float,
    tolerance: float,
    max_passes: int | None,
) -> OptimizationResult:
    """Fit with L-BFGS, aggregating the row count, loss and gradient in each pass."""
    n, max_passes = 0, max_passes or QUASI_NEWTON_PASSES

    def evaluate_objective(weights: np.ndarray) -> Point:
        def accumulate(_: int, rows: pa.RecordBatch, total: np.ndarray) -> None:
            logits, labels, compute_gradient = compute_terms(rows, weights)
            total[:2] += len(rows), cross_entropy(logits, labels).sum()
            total[2:] += compute_gradient(sigmoid(logits) - labels)

        nonlocal n
        total = blocks.sum(accumulate, 2 + weights.size)
        n, mean = int(total[0]), total / max(total[0], 1)
        return Point(
            weights,
            float(mean[1] + penalty * weights @ weights),
            mean[2:] + 2 * penalty * weights,
        )

    for point in islice(
        minimize_lbfgs(evaluate_objective, network.weights), max_passes
    ):
        if n == 0 or np.linalg.norm(point.gradient) <= 2 * penalty * tolerance:
            return OptimizationResult(
                network.with_weights(point.weights), point.objective, n
            )
    raise ConvergenceError(f"{network.name} did not converge in {max_passes} passes")


def _dense_terms(scaling: Scaling | None) -> Terms:
    standardize = standardizer(scaling)

    def compute_terms(rows: pa.RecordBatch, weights: np.ndarray) -> tuple:
        values = stack_columns(rows)
        design_matrix = np.vstack([standardize(values[:-1]), np.ones(len(rows))])
        return weights @ design_matrix, values[-1], design_matrix.dot

    return compute_terms


def _token_terms(rows: pa.RecordBatch, weights: np.ndarray) -> tuple:
    tokens = rows["tokens"].flatten().to_numpy().astype(np.intp)
    lengths = rows["tokens"].value_lengths().to_numpy()
    logits = np.add.reduceat(weights[tokens], np.cumsum(lengths) - lengths)
    return (
        logits,
        rows["label"].to_numpy(),
        lambda errors: np.bincount(tokens, errors.repeat(lengths), weights.size),
    )


def _evaluate_logistic_objective(
    blocks: Blocks, weights: np.ndarray, scaling: Scaling | None, penalty: float
) -> tuple[int, float, np.ndarray, np.ndarray]:
    """Return the row count, objective value, gradient and Hessian."""
    n_weights = weights.size
    standardize = standardizer(scaling)
    offsets = [1, 2, 2 + n_weights]

    def accumulate(_: int, rows: pa.RecordBatch, total: np.ndarray) -> None:
        n, loss, gradient, hessian = np.split(total, offsets)
        values = stack_columns(rows)
        design_matrix = np.vstack([standardize(values[:-1]), np.ones(len(rows))])
        labels = values[-1]
        logits = weights @ design_matrix
        scores = sigmoid(logits)
        n += len(rows)
        loss += cross_entropy(logits, labels).sum()
        gradient += design_matrix @ (scores - labels)
        hessian += ((design_matrix * (scores * (1 - scores))) @ design_matrix.T).ravel()

    total = blocks.sum(accumulate, offsets[-1] + n_weights * n_weights)
    n = int(total[0])
    _, (loss,), gradient, hessian = np.split(total / max(n, 1), offsets)
    objective = float(loss + penalty * weights @ weights)
    return (
        n,
        objective,
        gradient + 2 * penalty * weights,
        hessian.reshape(n_weights, n_weights) + 2 * penalty * np.eye(n_weights),
    )
