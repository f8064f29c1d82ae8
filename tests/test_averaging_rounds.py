"""Tests for training with multiple averaging rounds per epoch, against a reference loop and single-round averaging."""

import numpy as np
import pytest

from featurelab.functions.optimizers import Adam, Sgd, TrainingState
from featurelab.operators.mini_batch import assign_hash_groups
from featurelab.plans.retraining import train_in_rounds
from featurelab.queries.inputs import load_training_set
from featurelab.sources.models import load_network
from tests import brute_force as plain
from tests.helpers import collect_sorted_rows


def test_resumed_run_matches_reference(spark, small_data, tmp_path):
    data = load_training_set(spark, small_data)
    records = plain.load_valid_records(small_data)
    x = plain.standardize(records["x"])
    y = records["y"]
    groups = np.array(
        collect_sorted_rows(
            data.table.select("record_id", assign_hash_groups("record_id", len(y), 150))
        )
    )[:, 1]
    weights = plain.load_weights(small_data, "churn_mlp")
    velocity, losses = [0 * w for w in weights], [
        plain.loss(plain.logits(weights, x), y)
    ]
    for _ in range(3):
        for mask in (groups % 3 == round_index for round_index in range(3)):
            averaged, _ = plain.train_averaged_mini_batches(
                weights, x[mask], y[mask], groups[mask], epochs=1
            )
            velocity = [0.6 * v + a - w for v, a, w in zip(velocity, averaged, weights)]
            weights = [a + 0.6 * v for a, v in zip(averaged, velocity)]
        losses.append(plain.loss(plain.logits(weights, x), y))

    initial_state = TrainingState.start(
        load_network(spark, small_data, "churn_mlp"), Sgd(0.01)
    )
    settings = {"epochs": 3, "rounds": 3, "momentum": 0.6, "group_rows": 150}
    assert (
        train_in_rounds(
            data, "record_id", initial_state, tmp_path, **settings, stop_after=2
        ).count()
        == 3
    )
    curve = (
        train_in_rounds(data, "record_id", initial_state, tmp_path, **settings)
        .orderBy("epochs_done")
        .collect()
    )
    assert [row.loss for row in curve] == pytest.approx(losses) and [
        row.n_rounds for row in curve
    ] == [0, 3, 6, 9]
    for actual, expected in zip(plain.load_weights(tmp_path, "churn_mlp"), weights):
        np.testing.assert_allclose(actual, expected, atol=1e-10)
    with pytest.raises(ValueError, match="cannot fill"):
        train_in_rounds(
            data, "record_id", initial_state, tmp_path, epochs=1, rounds=500
        )


def test_rounds_and_momentum_each_reduce_loss_for_same_epoch_count(
    spark, data_root, tmp_path
):
    data_dir = str(data_root / "sf0.1")
    data = load_training_set(spark, data_dir)
    initial_state = TrainingState.start(
        load_network(spark, data_dir, "churn_mlp"), Adam(0.001)
    )
    single_round, multi_round, with_momentum = (
        train_in_rounds(data, "record_id", initial_state, tmp_path, 2, **settings)
        .filter("epochs_done = 2")
        .first()
        for settings in ({"rounds": 1, "momentum": 0.0}, {"momentum": 0.0}, {})
    )
    assert with_momentum.loss < multi_round.loss < single_round.loss - 0.02
    assert multi_round.n_steps > 9 * single_round.n_steps
