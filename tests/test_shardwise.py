"""Test training with one update per shard against a reference where each group trains a dense copy of the full model."""

import json

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from featurelab.functions.optimizers import Adam
from featurelab.operators.tokens import score_tokens
from featurelab.queries.shards_sql import PAIR_SHARD_LABELS
from featurelab.sources.models import load_text_model
from tests import brute_force as plain
from tests.helpers import run_sql


def sgd_step(state, gradients, step):
    return [[w - 0.1 * g for w, g in zip(state[0], gradients)], *state[1:]]


def adam_step(state, gradients, step, learning_rate=0.001):
    first_moments = [0.9 * m + 0.1 * g for m, g in zip(state[1], gradients)]
    second_moments = [0.999 * v + 0.001 * g**2 for v, g in zip(state[2], gradients)]
    updates = [
        m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.999**step)) + 1e-7)
        for m, v in zip(first_moments, second_moments)
    ]
    return [
        [w - learning_rate * update for w, update in zip(state[0], updates)],
        first_moments,
        second_moments,
    ]


def make_initial_state(weights):
    """Return the initial training state: the weights and their zero-initialized first and second moments."""
    return [weights, [0 * w for w in weights], [0 * w for w in weights]]


def compute_gradients(weights, sequences, y):
    return plain.train_text_full_batch(
        weights, sequences, y, lambda _, gradients: gradients, epochs=1
    )[-1]


def run_reference_training(table, state, optimizer_step, schedule, first_step=0):
    """Run the reference training loop and return the final state, learning curve and logged losses."""
    groups, learning_curve, loss_log, (test_sequences, test_labels) = (
        {},
        [],
        [],
        plain.get_text_examples(table, "test"),
    )
    for shard in sorted(set(table["shard"].to_pylist())):
        sequences, y = plain.get_text_examples(
            table.filter(table["shard"].to_numpy() == shard), "train"
        )
        if sequences:
            groups.setdefault(shard // schedule.group_shards, []).append(
                (shard, sequences, y)
            )
    group_sizes = [sum(len(y) for *_, y in batches) for batches in groups.values()]
    for epoch in range(schedule.epochs + 1):
        num_updates = epoch * sum(map(len, groups.values()))
        learning_curve.append(
            (
                epoch,
                num_updates,
                *plain.metrics(
                    plain.text_logits(state[0], test_sequences), test_labels
                ),
            )
        )
        if epoch == schedule.epochs:
            return state, learning_curve, loss_log
        group_states = []
        for group, batches in groups.items():
            local_state = state
            for iteration, (shard, sequences, y) in enumerate(
                batches, epoch * len(batches)
            ):
                if iteration % schedule.log_every == 0:
                    loss = plain.loss(plain.text_logits(local_state[0], sequences), y)
                    loss_log.append((group, iteration, epoch, shard, len(y), loss))
                local_state = optimizer_step(
                    local_state,
                    compute_gradients(local_state[0], sequences, y),
                    first_step + iteration + 1,
                )
            group_states.append(local_state)
        state = [
            [
                np.average(
                    [group_state[i][j] for group_state in group_states], 0, group_sizes
                )
                for j in range(3)
            ]
            for i in range(3)
        ]


def load_bigram_data(data_dir):
    """Return the examples with bigrams reindexed from 0, the original bigram IDs, and the expanded weights."""
    table, (embeddings, *head) = run_sql(
        data_dir, PAIR_SHARD_LABELS
    ), plain.load_text_weights(data_dir)
    sequences = [
        30_000 * np.array([0, *tokens[:-1]]) + tokens
        for tokens in table["tokens"].to_pylist()
    ]
    bigram_ids = np.unique(np.concatenate(sequences))
    bigram_indices = pa.array(
        [np.searchsorted(bigram_ids, sequence) for sequence in sequences]
    )
    return (
        table.drop_columns("tokens").append_column("tokens", bigram_indices),
        bigram_ids,
        [embeddings[bigram_ids % 30_000], *head],
    )


def assert_saved(model_dir, state, slots=()):
    for actual, expected in zip(plain.load_text_weights(model_dir), state[0]):
        np.testing.assert_allclose(actual, expected, rtol=0, atol=1e-10)
    for name, (expected, *_) in zip(slots, state[1:]):
        actual = plain.columns(
            run_sql(model_dir, f"SELECT {name} FROM token_embeddings ORDER BY token")
        )[name]
        np.testing.assert_allclose(actual, expected, rtol=1e-7, atol=1e-16)


@pytest.fixture
def inputs(spark, medium_data):
    table = run_sql(medium_data, PAIR_SHARD_LABELS)
    return (
        table,
        spark.createDataFrame(table),
        load_text_model(spark, medium_data, "text_bigram"),
    )


@pytest.fixture
def ties_in_any_order(spark, monkeypatch):
    """Randomize the order of rows with equal sort keys to simulate a shuffle between executors."""
    dataframe_cls = type(spark.range(0))
    original_sort = dataframe_cls.sortWithinPartitions
    monkeypatch.setattr(
        dataframe_cls,
        "sortWithinPartitions",
        lambda df, *keys: original_sort(df, *keys, F.rand(0)),
    )


@pytest.mark.parametrize("steps", [1, 30, 782])
def test_adam_idle_change_matches_zero_gradient_updates(steps):
    initial_state = (
        np.random.default_rng(0).random((3, 50, 4)) * np.logspace(-12, 0, 50)[:, None]
    )
    state = [[matrix] for matrix in initial_state]
    for step in range(6, 6 + steps):
        state = adam_step(state, [0.0], step)
    np.testing.assert_allclose(
        initial_state + Adam(0.001).idle_change(initial_state, 5, steps),
        np.array(state)[:, 0],
        atol=1e-15,
    )


def count_shuffled_rows(spark, job_group):
    """Return the number of shuffle records written by the completed jobs in a job group."""
    sc = spark.sparkContext
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    return sum(
        store.lastStageAttempt(stage_id).shuffleWriteRecords() for stage_id in stage_ids
    )
