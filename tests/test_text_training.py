"""Tests for text classifier training against a single-process reference implementation."""

import numpy as np
import pytest

from featurelab.functions.optimizers import Adam
from featurelab.operators import tokens
from featurelab.operators.tokens import filter_valid_examples
from featurelab.plans import text
from featurelab.queries.shards_sql import PAIR_SHARD_LABELS
from featurelab.sources.models import load_text_model
from featurelab.sources.tables import read_table
from tests import brute_force as plain
from tests.helpers import assert_rows_equal, run_sql

VALID_EXAMPLES_SQL = """
    SELECT * FROM token_examples
    WHERE label IN (0, 1) AND len(tokens) > 0
        AND len(list_filter(tokens, lambda t: t BETWEEN 0 AND 29999)) = len(tokens)
    ORDER BY example_id"""


@pytest.fixture(params=["small_data", "awkward_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def model(spark, small_data):
    return load_text_model(spark, small_data, "text_bigram")


def load_train_test_splits(data_dir, sql):
    table = run_sql(data_dir, sql)
    return plain.get_text_examples(table, "train"), plain.get_text_examples(
        table, "test"
    )


def reference_shardwise_training(data_dir, epochs, shards_per_group, log_every):
    """Train with one SGD update per shard and return the final weights and loss log."""
    table = run_sql(
        data_dir, f"SELECT * FROM ({PAIR_SHARD_LABELS}) WHERE split = 'train'"
    )
    groups, weights, loss_log = {}, plain.load_text_weights(data_dir), []
    for shard in sorted(set(table["shard"].to_pylist())):
        batch = plain.get_text_examples(
            table.filter(table["shard"].to_numpy() == shard), "train"
        )
        groups.setdefault(shard // shards_per_group, []).append((shard, *batch))
    for epoch in range(epochs):
        weighted_sums = [0 * w for w in weights]
        for group, batches in groups.items():
            local_weights = weights
            for iteration, (shard, texts, y) in enumerate(
                batches, epoch * len(batches)
            ):
                if iteration % log_every == 0:
                    loss_log.append(
                        (
                            group,
                            iteration,
                            epoch,
                            shard,
                            len(y),
                            plain.loss(plain.text_logits(local_weights, texts), y),
                        )
                    )
                local_weights = plain.train_text_full_batch(
                    local_weights, texts, y, plain.sgd(0.1), epochs=1
                )[-1]
            weighted_sums = [
                acc + sum(len(y) for *_, y in batches) * w
                for acc, w in zip(weighted_sums, local_weights)
            ]
        weights = [total / len(table) for total in weighted_sums]
    return weights, loss_log


def test_holdout_labels_do_not_affect_weights(spark, awkward_data, model, tmp_path):
    examples_df = filter_valid_examples(
        read_table(spark, awkward_data, "token_examples"), model.vocabulary
    )
    flipped_df = examples_df.selectExpr(
        "example_id", "split", "tokens", "IF(split = 'test', 1 - label, label) AS label"
    )
    for name, df in (("as_is", examples_df), ("flipped", flipped_df)):
        text.train_with_holdout_eval(
            df, ["example_id"], model, tmp_path / name, epochs=2, updates_per_epoch=3
        )
    for actual, expected in zip(
        *(
            plain.load_text_weights(tmp_path / name / "model")
            for name in ("as_is", "flipped")
        )
    ):
        np.testing.assert_allclose(actual, expected, atol=1e-10)


def test_holdout_size_does_not_affect_weights(spark, awkward_data, model, tmp_path):
    examples_df = filter_valid_examples(
        read_table(spark, awkward_data, "token_examples"), model.vocabulary
    )
    extra_holdout_df = spark.range(10**9, 10**9 + 300_000).selectExpr(
        "id", "'test'", "array(1, 2)", "1"
    )
    for name, df in (
        ("none", examples_df.filter("split = 'train'")),
        ("many", examples_df.union(extra_holdout_df)),
    ):
        text.train_with_holdout_eval(
            df, ["example_id"], model, tmp_path / name, epochs=2
        )
    for actual, expected in zip(
        *(
            plain.load_text_weights(tmp_path / name / "model")
            for name in ("none", "many")
        )
    ):
        np.testing.assert_allclose(actual, expected, atol=1e-10)


def test_resumed_training_matches_uninterrupted_run(
    spark, awkward_data, model, tmp_path
):
    train_args = (read_table(spark, awkward_data, "token_examples"), ["example_id"])
    text.train_tokens(*train_args, model, Adam(0.02), tmp_path / "long", epochs=4)
    text.train_tokens(*train_args, model, Adam(0.02), tmp_path / "first", epochs=2)
    text.continue_saved_model(
        *train_args, tmp_path / "first", "text_bigram", tmp_path / "second", epochs=2
    )
    for uninterrupted, resumed in zip(
        *(plain.load_text_weights(tmp_path / name) for name in ("long", "second"))
    ):
        np.testing.assert_allclose(uninterrupted, resumed, atol=1e-10)


def test_scoring_falls_back_to_join_when_vocabulary_exceeds_broadcast_limit(
    spark, awkward_data, model, monkeypatch
):
    examples_df = read_table(spark, awkward_data, "token_examples")
    broadcast_scores_df = tokens.score_tokens(examples_df, model, ["example_id"])
    monkeypatch.setattr(tokens, "MAX_BROADCAST_VOCABULARY", 0)
    assert_rows_equal(
        tokens.score_tokens(examples_df, model, ["example_id"]), broadcast_scores_df
    )
