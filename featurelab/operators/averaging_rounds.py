"""Mini-batch training with several model averaging rounds per epoch, to benefit from more data.

With one average per epoch, more rows only add more groups, and the model still takes only one group's
worth of steps. Here groups are assigned to rounds, and each round starts from the previous round's
result. This multiplies the steps per epoch by the number of rounds while still reading each row once.
Momentum on the averaged update compensates for the progress lost to averaging (Chen and Huo, 2016).
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import replace
from typing import NamedTuple

import numpy as np
from pyspark.sql import functions as F

from featurelab.functions.optimizers import TrainingState
from featurelab.operators.examples import TrainingSet
from featurelab.operators.mini_batch import (
    GROUP_ROWS,
    MiniBatches,
    assign_hash_groups,
    mini_batches,
)
from featurelab.operators.passes import choose_num_tasks
from featurelab.sources.storage import scratch_table


class OuterState(NamedTuple):
    """The shared training state and the `velocity` of its weights across rounds."""

    shared: TrainingState
    velocity: np.ndarray

    @classmethod
    def start(cls, shared: TrainingState) -> OuterState:
        return cls(shared, np.zeros_like(shared.network.weights))

    def after(self, averaged: TrainingState, momentum: float) -> OuterState:
        """Apply a Nesterov momentum step to a round's averaged weights. Optimizer slots keep their averaged values."""
        velocity = momentum * self.velocity + (
            averaged.network.weights - self.shared.network.weights
        )
        network = averaged.network.with_weights(
            averaged.network.weights + momentum * velocity
        )
        return OuterState(averaged._replace(network=network), velocity)


class RoundBatches(NamedTuple):
    """Mini-batch groups partitioned by round, so each round scans only its partition. Created by `averaging_rounds`."""

    batches: MiniBatches
    count: int

    def train_epoch(self, state: OuterState, momentum: float) -> OuterState:
        """Train for one pass over all rows. Round r trains the groups where `group % count == r`."""
        for round_index in range(self.count):
            blocks = self.batches.blocks.filter(F.col("round") == round_index).coalesce(
                self.batches.tasks
            )
            averaged, _ = replace(self.batches, blocks=blocks).train_epoch(
                state.shared, epoch=0
            )
            state = state.after(averaged, momentum)
        return state


def default_num_rounds(num_rows: int, group_rows: int = GROUP_ROWS) -> int:
    """Return the square root of the group count, so that both steps and parallelism grow with the data."""
    return max(math.isqrt(math.ceil(num_rows / group_rows)), 1)


@contextmanager
def averaging_rounds(
    data: TrainingSet,
    key: str,
    batch_size: int,
    rounds: int,
    group_rows: int = GROUP_ROWS,
) -> Iterator[RoundBatches]:
    """Hash rows by their unique numeric `key` into groups of about `group_rows`, assigned round-robin to `rounds` rounds."""
    if not 1 <= rounds <= max(math.ceil(data.fitted_rows / group_rows), 1):
        raise ValueError(
            f"{data.fitted_rows} rows in groups of {group_rows} cannot fill {rounds} rounds"
        )
    with mini_batches(
        data, assign_hash_groups(key, data.fitted_rows, group_rows), key, batch_size
    ) as batches:
        blocks_with_round = batches.blocks.withColumn("round", F.col("group") % rounds)
        with scratch_table(
            blocks_with_round.repartitionByRange(batches.tasks, "round", "group"),
            ["round"],
        ) as partitioned_blocks:
            batches.blocks.unpersist()
            num_tasks = choose_num_tasks(
                partitioned_blocks.sparkSession,
                data.fitted_rows * (batches.width + 1) // rounds,
            )
            yield RoundBatches(
                replace(batches, blocks=partitioned_blocks, tasks=num_tasks), rounds
            )
