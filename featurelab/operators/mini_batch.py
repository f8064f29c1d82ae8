"""Parallel mini-batch training by parameter averaging (McDonald, Hall and Mann, 2010).

In each epoch every group of rows starts from the global state and makes one ordered pass over its
rows, updating after each batch. The global state then becomes the mean of the group states,
weighted by row count. With a single group this is plain sequential training.

Updates within a group are sequential, so the largest group determines the epoch duration; when any
grouping will do, use `assign_hash_groups` to avoid skew. Large groups are split into segments (the
`leg` column), and no task holds more than one segment of a group. Segments run in order and pass
their state on through a materialized table. Small groups are sent to Python a few megabytes at a
time, so worker memory does not grow with the number of rows in a task.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featurelab.functions.arrays import matrix_to_lists, lists_to_matrix, stack_columns
from featurelab.functions.lockstep import make_minibatches, train_chains
from featurelab.functions.optimizers import TrainingState
from featurelab.operators.examples import TrainingSet
from featurelab.operators.ordering import add_row_numbers
from featurelab.operators.passes import (
    SMALL_ARROW_BATCHES,
    sum_partials,
    cached,
    choose_num_tasks,
)
from featurelab.operators.scaling import standardizer
from featurelab.session import default_settings
from featurelab.sources.runs import Fingerprint, checksum
from featurelab.sources.storage import ddl_to_arrow_schema, materialize

GROUP_ROWS = 1_000

# Values per segment: a 64 MB block, large enough that training time outweighs the cost of passing state on.
LEG_VALUES = 8_000_000

# By default Spark caches blocks in arrays of just over 4 MB. The JVM allocates whole heap regions for such arrays, up
# to twice the size Spark accounts for, so a large cache would exhaust the heap before spilling to disk.
CACHED_ARRAY_VALUES = 50_000

BLOCK_SCHEMA = "group bigint, leg bigint, group_rows bigint, block binary"
LOSS_SCHEMA = "group bigint, iteration bigint, epoch int, n int, loss double"

# A segment outputs three row types: a task's partial sum (`total`), state for the next segment (`carried`), and a loss.
SEGMENT_SCHEMA = f"total array<double>, carried array<double>, {LOSS_SCHEMA}"

# Offsets into the `total` vector: three counters, followed by the row-weighted sum of the group states.
LOGGED, ROWS, STEPS, STATES = 0, 1, 2, 3


def assign_hash_groups(key: str, rows: int, group_rows: int = GROUP_ROWS) -> Column:
    """Assign rows to groups of about `group_rows` rows, hashing a unique key to avoid skew."""
    return F.pmod(F.xxhash64(key), F.lit(max(math.ceil(rows / group_rows), 1)))


class EpochResult(NamedTuple):
    """The global state after an epoch, and its logged losses as zero or more DataFrames."""

    state: TrainingState
    losses: list[DataFrame]


@dataclass(frozen=True)
class MiniBatches:
    """Cached training examples, split into mini-batches per group. Created by `mini_batches`."""

    blocks: DataFrame
    tasks: int
    legs: int
    leg_batches: int
    batch_size: int
    width: int
    fingerprint: Fingerprint
    caches: ExitStack

    def train_epoch(
        self, state: TrainingState, epoch: int, log_every: int | None = None
    ) -> EpochResult:
        """Train for one epoch; `epoch` is its zero-based index.

        Each group numbers its batches from 0, continuing across epochs. A batch's pre-update loss
        is logged when that `iteration` is divisible by `log_every`. The losses stay cached until
        the `mini_batches` context exits.
        """
        state.network.require_width(self.width)
        global_state = state.stacked()
        output_schema = ddl_to_arrow_schema(SEGMENT_SCHEMA)
        total = np.zeros(STATES + global_state.size)
        carried_states = None
        losses = []
        for segment_index in range(self.legs):
            blocks = (
                self.blocks
                if self.legs == 1
                else self.blocks.filter(F.col("leg") == segment_index)
            )
            if carried_states is not None:
                blocks = blocks.join(carried_states, "group")
            segment = _EpochSegment(
                state,
                epoch,
                segment_index * self.leg_batches,
                self.batch_size,
                log_every,
                output_schema,
            )
            output_df = blocks.mapInArrow(segment.run, SEGMENT_SCHEMA)
            if segment_index + 1 < self.legs:
                output_df = materialize(output_df)
                carried_states = output_df.filter("carried IS NOT NULL").select(
                    "group", "carried"
                )
            elif log_every:
                self.caches.enter_context(cached(output_df))
            partials_df = output_df.filter("total IS NOT NULL").select("total")
            segment_total = sum_partials(
                partials_df, total.size, self.tasks if segment_index == 0 else None
            )
            total += segment_total
            if segment_total[LOGGED]:
                losses.append(
                    output_df.filter("iteration IS NOT NULL").drop("total", "carried")
                )

        if total[ROWS]:
            mean = total / total[ROWS]
            state = state.unstacked(
                mean[STATES:].reshape(global_state.shape),
                state.step + int(mean[STEPS] + 0.5),
            )
        return EpochResult(state, losses)


@contextmanager
def mini_batches(
    data: TrainingSet, group: Column, order_by: str, batch_size: int
) -> Iterator[MiniBatches]:
    """Standardize, serialize and cache a training set for `MiniBatches.train_epoch`.

    `group` must be a non-null integer, and `order_by` a numeric column that is unique within each
    group. Each group's final partial batch is kept.
    """
    if batch_size < 1:
        raise ValueError(f"The batch size must be at least 1, not {batch_size}")
    columns = [*data.features, data.label]
    scale_features = standardizer(data.scaling)
    values_per_row = len(columns) + 1
    batches_per_segment = max(LEG_VALUES // (values_per_row * batch_size), 1)
    rows_per_segment = batches_per_segment * batch_size

    df = data.table.select(
        group.cast("bigint").alias("_group"), F.col(order_by).alias("_place"), *columns
    )
    group_stats = df.groupBy("_group").agg(F.count("*").alias("n"), checksum(columns))
    summary = group_stats.selectExpr("sum(n)", "max(n)", "sum(checksum)").collect()[0]
    n_rows, max_group_rows, total_checksum = (int(value or 0) for value in summary)
    if max_group_rows > rows_per_segment:
        numbered_df = add_row_numbers(materialize(df), ["_group"], ["_place"])
        df = numbered_df.withColumn(
            "_leg", F.expr(f"position div {rows_per_segment}")
        ).drop("position")
    else:
        df = df.selectExpr("*", "bigint(NULL) AS group_rows", "0L AS _leg")

    def serialize_segment(segment: pa.Table) -> pa.Table:
        values = stack_columns(segment.select(columns))[
            :, np.argsort(segment["_place"].to_numpy())
        ]
        block = make_minibatches(
            scale_features(values[:-1]), values[-1:], batch_size
        ).tobytes()
        keys = {"group": segment["_group"][:1], "leg": segment["_leg"][:1]}
        return pa.table(
            {
                **keys,
                "group_rows": segment["group_rows"][:1].fill_null(len(segment)),
                "block": [block],
            }
        )

    num_tasks = choose_num_tasks(df.sparkSession, n_rows * values_per_row)
    segments = df.repartition(num_tasks, "_group", "_leg").groupBy("_group", "_leg")
    # Groups trained in one vectorized batch take as long as the largest, so sort to keep similar sizes together.
    serialized_df = segments.applyInArrow(
        serialize_segment, BLOCK_SCHEMA
    ).sortWithinPartitions("group_rows")
    cache_batch_size = max(
        CACHED_ARRAY_VALUES // (max(max_group_rows, batch_size) * values_per_row), 1
    )
    with default_settings(df.sparkSession, SMALL_ARROW_BATCHES), ExitStack() as caches:
        with default_settings(
            df.sparkSession,
            {"spark.sql.inMemoryColumnarStorage.batchSize": str(cache_batch_size)},
        ):
            blocks = caches.enter_context(cached(serialized_df))
        shape = (
            math.ceil(max_group_rows / rows_per_segment),
            batches_per_segment,
            batch_size,
            len(columns),
        )
        yield MiniBatches(
            blocks, num_tasks, *shape, Fingerprint(n_rows, total_checksum), caches
        )


class _EpochSegment(NamedTuple):
    """Executor-side training logic for one segment of an epoch."""

    state: TrainingState
    epoch: int
    first_batch: int
    batch_size: int
    log_every: int | None
    fields: pa.Schema

    def run(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(STATES + self.state.stacked().size)
        for blocks in batches:
            yield from self._train(blocks, total)
        yield self._rows(total=matrix_to_lists(total[None]))

    def _train(
        self, blocks: pa.RecordBatch, total: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        """Train a batch of groups. Add finished groups to `total`; yield unfinished states and logged losses."""
        shape = (
            -1,
            self.state.network.n_in + self.state.network.n_out + 1,
            self.batch_size,
        )
        chains = [
            np.frombuffer(block.as_buffer()).reshape(shape) for block in blocks["block"]
        ]
        chain_lengths = np.array([len(chain) for chain in chains])
        group_ids = blocks["group"].to_numpy()
        row_counts = blocks["group_rows"].to_numpy()
        batches_per_epoch = -(-row_counts // self.batch_size)
        first_iterations = self.epoch * batches_per_epoch + self.first_batch

        global_state = self.state.stacked().ravel()
        initial_states = (
            lists_to_matrix(blocks["carried"], global_state.size)
            if self.first_batch
            else np.tile(global_state, (len(chains), 1))
        )
        log_schedule = self._watched(first_iterations, chain_lengths)
        final_states, losses = train_chains(
            self.state,
            initial_states,
            chains,
            self.state.step + self.first_batch,
            log_schedule,
        )

        finished = self.first_batch + chain_lengths == batches_per_epoch
        weights = np.where(finished, row_counts, 0.0)
        total[LOGGED] += len(losses)
        total[ROWS] += weights.sum()
        total[STEPS] += weights @ batches_per_epoch
        total[STATES:] += weights @ final_states
        if not finished.all():
            yield self._rows(
                group=group_ids[~finished],
                carried=matrix_to_lists(final_states[~finished]),
            )
        if losses:
            chain_index, batch_index, n, loss = map(np.array, zip(*losses))
            iteration = first_iterations[chain_index] + batch_index
            yield self._rows(
                group=group_ids[chain_index],
                iteration=iteration,
                epoch=[self.epoch] * len(n),
                n=n,
                loss=loss,
            )

    def _watched(
        self, first_iterations: np.ndarray, chain_lengths: np.ndarray
    ) -> dict[int, list[int]]:
        """Map batch indices in the segment to the chains that log their loss at that batch."""
        log_schedule = defaultdict(list)
        if self.log_every:
            for chain_index, (first_iteration, length) in enumerate(
                zip(first_iterations.tolist(), chain_lengths.tolist())
            ):
                for batch_index in range(
                    -first_iteration % self.log_every, length, self.log_every
                ):
                    log_schedule[batch_index].append(chain_index)
        return log_schedule

    def _rows(self, **columns: np.ndarray | pa.Array | list) -> pa.RecordBatch:
        """Build an output batch from the given columns, filling the remaining columns with nulls."""
        nulls = [None] * len(next(iter(columns.values())))
        return pa.record_batch(
            [columns.get(name, nulls) for name in self.fields.names], self.fields
        )
