"""Shared training utilities: cached blocks of examples and distributed vector summation.

Examples are serialized once into binary blocks and cached, so each pass gives NumPy whole columns
without converting rows again. Weights are sent with each pass as plain arrays, so the query plan
does not grow with the number of epochs, and Spark recomputes a lost executor's blocks from lineage.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featurelab.functions.arrays import (
    matrix_to_lists,
    lists_to_matrix,
    deserialize_batch,
    iter_key_runs,
    serialize_batch,
)
from featurelab.functions.sqltext import quoted
from featurelab.session import default_settings

MIN_TASK_VALUES = 400_000
MAX_TASK_VALUES = 16_000_000
MAX_COLLECTED_VALUES = 4_000_000

# With Spark's default 64 MB batches, the Python worker idles while the JVM builds each one.
SMALL_ARROW_BATCHES = {"spark.sql.execution.arrow.maxBytesPerBatch": "8MB"}

PartitionAggregator = Callable[[Iterator[pa.RecordBatch]], np.ndarray]

# Adds one block's contribution to a running total in place. Arguments: (group, batch, total).
BlockAccumulator = Callable[[int, pa.RecordBatch, np.ndarray], None]


class Blocks(NamedTuple):
    """Serialized blocks of rows, each from a single group. A pass uses at most `tasks` tasks."""

    df: DataFrame
    columns: Sequence[str]
    tasks: int

    def only(self, group: int) -> Blocks:
        return self._replace(df=self.df.filter(F.col("group") == group))

    def sum(self, accumulate: BlockAccumulator, size: int) -> np.ndarray:
        """Apply `accumulate` to every block in one pass and sum the per-task results."""

        def aggregate_partition(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
            total = np.zeros(size)
            for batch in batches:
                for group, block in zip(batch["group"].to_pylist(), batch["block"]):
                    accumulate(group, deserialize_batch(block), total)
            return total

        return sum_over_partitions(
            self.df.coalesce(self.tasks), aggregate_partition, size, self.tasks
        )


@contextmanager
def cached_blocks(
    table: DataFrame, columns: Sequence[str], values: int, group: Column | None = None
) -> Iterator[Blocks]:
    """Serialize and cache `columns`, about `values` numbers in total; `group` is a low-cardinality group ID.

    A large table is serialized in its input partitions, without a shuffle. Each task in a pass sums
    partitions up to `MAX_TASK_VALUES`, so executors added later get work and task retries are cheap.
    A table too small for its files to occupy all cores is repartitioned first.
    """
    spark = table.sparkSession
    group_id = F.lit(0) if group is None else group
    df = table.select(group_id.cast("bigint").alias("_group"), *map(quoted, columns))
    num_tasks = choose_num_tasks(spark, values)
    num_cores = spark.sparkContext.defaultParallelism
    if num_tasks <= num_cores:
        df = df.repartition(num_tasks)
    if group is not None:
        df = df.sortWithinPartitions("_group")

    def serialize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, row_slice in iter_key_runs(batch["_group"].to_numpy()):
                yield pa.record_batch(
                    {
                        "group": [key],
                        "block": [
                            serialize_batch(batch[row_slice].drop_columns("_group"))
                        ],
                    }
                )

    with default_settings(spark, SMALL_ARROW_BATCHES):
        with cached(
            df.mapInArrow(serialize_partition, "group bigint, block binary")
        ) as blocks:
            yield Blocks(blocks, columns, num_tasks)


def choose_num_tasks(spark: SparkSession, values: int) -> int:
    """Return the task count for `values` numbers: up to one per core, or more if tasks would be too large."""
    parallelism = min(
        math.ceil(values / MIN_TASK_VALUES), spark.sparkContext.defaultParallelism
    )
    return max(parallelism, math.ceil(values / MAX_TASK_VALUES), 1)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist `df` to executor memory or disk, and unpersist it when the context exits."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def sum_over_partitions(
    df: DataFrame, aggregate: PartitionAggregator, size: int, tasks: int | None = None
) -> np.ndarray:
    """Run `aggregate` on each partition's Arrow batches and sum the resulting vectors."""

    def compute_partial_sum(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch({"total": matrix_to_lists(aggregate(batches)[None])})

    return sum_partials(
        df.mapInArrow(compute_partial_sum, "total array<double>"), size, tasks
    )


def sum_partials(
    partials_df: DataFrame, size: int, tasks: int | None = None
) -> np.ndarray:
    """Sum the per-task `total` vectors: on the driver if known to be small enough to collect, else by shuffle."""
    if tasks is not None and tasks * size <= MAX_COLLECTED_VALUES:
        return lists_to_matrix(
            partials_df.toArrow()["total"].combine_chunks(), size
        ).sum(axis=0)
    nonzero_df = partials_df.select(
        F.posexplode("total").alias("place", "value")
    ).filter("value != 0")
    sums = nonzero_df.groupBy("place").agg(F.sum("value").alias("value")).toArrow()
    total = np.zeros(size)
    total[sums["place"].to_numpy()] = sums["value"].to_numpy()
    return total
