"""Score rows with a saved dense network. Scoring needs no shuffle and supports streaming DataFrames.

A single small layer is inlined as a SQL expression. Larger networks use an Arrow UDF, because their
generated code would exceed the JVM's method size limit for JIT compilation and run four times
slower. Both paths sum each row in a fixed order, so identical features produce identical scores.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featurelab.functions.metrics import predict_label
from featurelab.functions.network import ACTIVATIONS, Network, unpack_parameters
from featurelab.functions.sqltext import sql_literal, quoted
from featurelab.operators.examples import as_vector

MAX_INLINE_WEIGHTS = 32

ACTIVATION_SQL = {
    "linear": "{}",
    "relu": "greatest({}, 0D)",
    "tanh": "tanh({})",
    "sigmoid": "1D / (1D + exp(-({})))",
}

# Either the name of an array column, or one column name per input feature.
Features = str | Sequence[str]


def score_dense(
    df: DataFrame, network: Network, features: Features = "features", suffix: str = ""
) -> DataFrame:
    """Add `logit`, `score` and `predicted` columns, each with `suffix` appended, for a single-output network.

    All three are null for rows with missing features.
    """
    if network.n_out != 1:
        raise ValueError(
            f"{network.name} has {network.n_out} outputs; use score_outputs"
        )
    logits_df = df.withColumn(f"logit{suffix}", compute_logits(network, features)[0])
    return with_score(logits_df, network.layers[-1].activation, suffix)


def score_outputs(
    df: DataFrame, network: Network, features: Features = "features"
) -> DataFrame:
    """Return `logit`, `score` and `predicted` per input row and network `output`, dropping rows with missing features."""
    logits_df = df.select(
        "*", F.posexplode(compute_logits(network, features)).alias("output", "logit")
    )
    return with_score(
        logits_df.filter("logit IS NOT NULL"), network.layers[-1].activation
    )


def with_score(
    df: DataFrame, activation: str = "sigmoid", suffix: str = ""
) -> DataFrame:
    """Add `score` and `predicted` columns derived from `logit`."""
    logit_column = f"logit{suffix}"
    score_column = f"score{suffix}"
    score_sql = f"IF({logit_column} IS NULL, NULL, {ACTIVATION_SQL[activation].format(logit_column)})"
    return df.withColumn(score_column, F.expr(score_sql)).withColumn(
        f"predicted{suffix}", predict_label(score_column)
    )


def compute_logits(network: Network, features: Features = "features") -> Column:
    """Return the last layer's pre-activation values; the array or its elements are null if a feature is missing."""
    if isinstance(features, str):
        vector_sql = f"cast({quoted(features)} AS array<double>)"
    elif len(features) == network.n_in:
        vector_sql = as_vector(features)
    else:
        raise ValueError(
            f"{network.name} takes {network.n_in} features, not {len(features)}"
        )
    if len(network.layers) == 1 and network.weights.size <= MAX_INLINE_WEIGHTS:
        return _inline_logits(network, features)
    return _arrow_logits(network, F.expr(vector_sql))


def _inline_logits(network: Network, features: Features) -> Column:
    if isinstance(features, str):
        inputs = [f"get({quoted(features)}, {i})" for i in range(network.n_in)]
        size_check_sql = f"size({quoted(features)}) = {network.n_in}"
    else:
        inputs, size_check_sql = list(map(quoted, features)), "true"
    ((kernel, bias),) = unpack_parameters(network.layers, network.weights)
    logit_exprs = [
        " + ".join(
            [
                *(f"{x} * {sql_literal(w)}" for x, w in zip(inputs, weights)),
                sql_literal(intercept),
            ]
        )
        for weights, intercept in zip(kernel.T.tolist(), bias[:, 0].tolist())
    ]
    return F.expr(f"IF({size_check_sql}, array({', '.join(logit_exprs)}), NULL)")


def _arrow_logits(network: Network, vector: Column) -> Column:
    @F.arrow_udf("array<double>")
    def dense_logits(vectors: pa.Array) -> pa.Array:
        valid_mask = _is_complete(vectors, network.n_in)
        activations = (
            vectors.filter(valid_mask).flatten().to_numpy().reshape(-1, network.n_in)
        )
        for layer, (kernel, bias) in zip(
            network.layers, unpack_parameters(network.layers, network.weights)
        ):
            # Multiply row by row for determinism: one large matmul rounds differently at the matrix edges.
            logits = (activations[:, None, :] @ kernel)[:, 0, :] + bias[:, 0]
            activations = ACTIVATIONS[layer.activation][0](logits)
        offsets = np.concatenate([[0], np.cumsum(valid_mask) * network.n_out]).astype(
            np.int32
        )
        return pa.ListArray.from_arrays(
            offsets, logits.ravel(), mask=pa.array(~valid_mask)
        )

    return dense_logits(vector)


def _is_complete(vectors: pa.Array, num_features: int) -> np.ndarray:
    valid_mask = vectors.value_lengths().fill_null(0).to_numpy() == num_features
    values = vectors.flatten()
    if values.null_count:
        valid_mask[vectors.value_parent_indices().filter(values.is_null())] = False
    return valid_mask
