"""Validate and score texts represented as arrays of token IDs.

The head is linear, so a text's logit is the bias plus the mean of its token weights, each the dot
product of the token's embedding and the head kernel. Only these scalar weights are broadcast or joined.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featurelab.functions.arrays import mean_per_list
from featurelab.functions.network import Network
from featurelab.functions.sqltext import sql_literal, sql_literals, quoted
from featurelab.operators.lookups import Lookup, lookup_join
from featurelab.operators.scoring import with_score
from featurelab.sources.models import TextModel

SPLITS = ("train", "test")

# One double per token is broadcast: 16 MB at this limit.
MAX_BROADCAST_VOCABULARY = 2_000_000
MAX_TOKEN_ID = 2**63 - 1


def has_known_tokens(vocabulary: int) -> Column:
    """Check that `tokens` is non-empty and every element is a valid row index of the embedding matrix."""
    # array_contains returns null rather than false if the value is absent and the array contains a null.
    return F.expr(f"""
        coalesce(array_min(tokens) >= 0 AND array_max(tokens) < {vocabulary}
                 AND NOT array_contains(tokens, -1), false)""")


def has_label() -> Column:
    """Check that `label` is 0 or 1."""
    return F.expr("coalesce(label IN (0, 1), false)")


def filter_valid_examples(
    examples: DataFrame, vocabulary: int, splits: Sequence[str] = SPLITS
) -> DataFrame:
    """Return the examples in the given splits that are valid for training or evaluation."""
    return examples.filter(
        F.col("split").isin(*splits) & has_label() & has_known_tokens(vocabulary)
    )


def find_invalid_examples(examples: DataFrame, vocabulary: int) -> DataFrame:
    """The examples that cannot be trained on, with `n_tokens`, `n_unknown` and their `reasons`."""
    valid_split_sql = f"coalesce(split IN ({sql_literals(SPLITS)}), false)"
    invalid = examples.filter(
        ~(F.expr(valid_split_sql) & has_label() & has_known_tokens(vocabulary))
    )
    unknown_tokens_sql = (
        f"filter(tokens, token -> token IS NULL OR token < 0 OR token >= {vocabulary})"
    )
    with_counts = invalid.selectExpr(
        "*",
        "coalesce(array_size(tokens), 0) AS n_tokens",
        f"coalesce(array_size({unknown_tokens_sql}), 0) AS n_unknown",
    )
    failure_conditions = {
        "split": ~F.expr(valid_split_sql),
        "no_tokens": F.col("n_tokens") == 0,
        "unknown_token": F.col("n_unknown") > 0,
        "label": ~has_label(),
    }
    reasons = F.array(
        *(F.when(condition, reason) for reason, condition in failure_conditions.items())
    )
    return with_counts.withColumn("reasons", F.array_compact(reasons))


def is_broadcastable(model: TextModel) -> bool:
    """Return whether the weights can be broadcast, which allows scoring without a join, including on streams."""
    return not model.keyed and model.vocabulary <= MAX_BROADCAST_VOCABULARY


def token_weight(head: Network) -> Column:
    """Return the dot product of the embedding in `vector` and the head kernel."""
    return F.expr(
        " + ".join(
            f"vector[{i}] * {sql_literal(w)}"
            for i, w in enumerate(head.weights[:-1].tolist())
        )
    )


def token_weights(model: TextModel) -> DataFrame:
    """Return each `token` with its `weight`."""
    return model.embeddings.select("token", token_weight(model.head).alias("weight"))


def compute_token_frequencies(examples: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Return one row per example and distinct `token`, with its relative frequency as `share`.

    `keep` must uniquely identify an example. Padding fills most positions but yields only one row per example.
    """
    exploded = examples.selectExpr(
        *keep, "size(tokens) AS _length", "explode(tokens) AS token"
    )
    counts = exploded.groupBy(
        *keep, "_length", F.col("token").cast("bigint").alias("token")
    ).count()
    return counts.selectExpr(*keep, "token", "count / _length AS share")


def score_tokens(
    examples: DataFrame, model: TextModel, keys: Sequence[str], suffix: str = ""
) -> DataFrame:
    """Add `logit`, `score` and `predicted` columns, suffixed with `suffix`; null unless all tokens are known.

    Mean pooling includes padding and repeated tokens. `keys` uniquely identify an example and are needed
    only for a keyed model, or one so large that its weights are joined instead of broadcast.
    """
    is_scorable = has_known_tokens(MAX_TOKEN_ID if model.keyed else model.vocabulary)
    if is_broadcastable(model):
        pooled = examples.withColumn(
            "_mean", _mean_weight(model, F.when(is_scorable, F.col("tokens")))
        )
    else:
        frequencies = compute_token_frequencies(examples.filter(is_scorable), keys)
        weighted = lookup_join(
            frequencies, Lookup(token_weights(model), small=False), ["token"], "left"
        )
        means = weighted.groupBy(*keys).agg(
            F.expr("IF(every(weight IS NOT NULL), sum(share * weight), NULL) AS _mean")
        )
        pooled = examples.join(means, list(keys), "left")
    logit = f"_mean + {sql_literal(float(model.head.weights[-1]))} AS logit{suffix}"
    return with_score(
        pooled.selectExpr(*map(quoted, examples.columns), logit), suffix=suffix
    )


def _mean_weight(model: TextModel, tokens: Column) -> Column:
    table = token_weights(model).toArrow()
    weights_by_token = np.empty(model.vocabulary)
    weights_by_token[table["token"].to_numpy()] = table["weight"].to_numpy()
    broadcast_weights = model.embeddings.sparkSession.sparkContext.broadcast(
        weights_by_token
    )

    @F.arrow_udf("double")
    def mean_weight(token_lists: pa.Array) -> pa.Array:
        lengths = pc.list_value_length(token_lists).fill_null(0).to_numpy()
        non_empty = lengths > 0
        means = np.zeros(len(token_lists))
        means[non_empty] = mean_per_list(
            broadcast_weights.value[token_lists.flatten().to_numpy()],
            lengths[non_empty],
        )
        return pa.array(means, mask=~non_empty)

    return mean_weight(tokens)
