"""Helpers for starting streaming queries, with idempotent sinks that make restarts safe.

Each job stores its offsets and state under `<output_dir>/checkpoint`. On restart, Spark replays the
uncommitted micro-batch with the same batch ID, which each sink uses for exactly-once writes.
No job sets a watermark, so late rows are never dropped.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from featurelab.session import default_settings
from featurelab.sources.storage import join
from featurelab.sources.upserts import UpsertTable

# Keyword arguments for `DataStreamWriter.trigger`. None processes the available data and stops (`availableNow`).
Trigger = Mapping[str, Any] | None

# State keyed by customer, prediction or line outgrows the heap, so store it on disk with RocksDB.
ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamJob(NamedTuple):
    """A group of running streaming queries and a callable that reads their committed output."""

    queries: Sequence[StreamingQuery]
    result: Callable[[], DataFrame]

    def finish(self) -> DataFrame:
        """Wait for all queries to terminate and return the final result. If one fails, all are stopped."""
        try:
            for query in self.queries:
                query.awaitTermination()
        finally:
            self.stop()
        return self.result()

    def stop(self) -> None:
        for query in self.queries:
            query.stop()


def deduplicate_stream(stream_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the first row for each key, regardless of how late duplicates arrive.

    Streaming deduplication has no map-side step before the shuffle, so a heavily duplicated row
    would overload one task. To avoid this skew, duplicates are first dropped within each Arrow
    batch. Only the key columns are sent to the Python worker.
    """

    def is_first_occurrence(batch: pa.Array) -> pa.Array:
        indexed_keys = pa.Table.from_struct_array(batch).append_column(
            "_row", pa.array(np.arange(len(batch)))
        )
        first_indices = indexed_keys.group_by(keys, use_threads=False).aggregate(
            [("_row", "min")]
        )
        return pa.array(
            np.bincount(first_indices["_row_min"].to_numpy(), minlength=len(batch)) > 0
        )

    is_first_udf = F.arrow_udf(is_first_occurrence, "boolean").asNondeterministic()
    return stream_df.filter(is_first_udf(F.struct(*keys))).dropDuplicates(list(keys))


def for_each_batch(
    stream_df: DataFrame,
    batch_fn: Callable[[DataFrame, int], None],
    output_dir: str,
    trigger: Trigger,
    large_state: bool = False,
) -> StreamingQuery:
    """Start a query that calls `batch_fn` with each micro-batch's new or updated rows and its batch ID."""
    writer = stream_df.writeStream.outputMode("update").foreachBatch(batch_fn)
    writer = writer.option("checkpointLocation", join(output_dir, "checkpoint"))
    # A query copies the session configuration when it starts.
    with default_settings(
        stream_df.sparkSession, ROCKSDB_STATE_CONF if large_state else {}
    ):
        return writer.trigger(**trigger or {"availableNow": True}).start()


def append_to_table(
    stream_df: DataFrame, output_dir: str, table_name: str, trigger: Trigger
) -> StreamJob:
    """Append a stream to a Parquet table. The file sink's metadata log ensures exactly-once writes."""
    path = join(output_dir, table_name)
    writer = stream_df.writeStream.format("parquet").option(
        "checkpointLocation", join(output_dir, "checkpoint", table_name)
    )
    query = writer.trigger(**trigger or {"availableNow": True}).start(path)
    return StreamJob(
        [query],
        lambda: stream_df.sparkSession.read.schema(stream_df.schema).parquet(path),
    )


def upsert_into_table(
    aggregated_df: DataFrame,
    keys: Sequence[str],
    output_dir: str,
    table_name: str,
    trigger: Trigger,
    large_state: bool = False,
) -> StreamJob:
    """Upsert a streaming aggregation into an `UpsertTable`, publishing batch n as version n + 1."""
    target_table = UpsertTable(
        aggregated_df.sparkSession, join(output_dir, table_name), keys
    )
    target_table.create(aggregated_df.schema)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if target_table.version() <= batch_id:
            target_table.upsert(batch_df, batch_id + 1)
        else:
            # The batch is already published, but Spark only commits its state if the rows are computed.
            batch_df.write.format("noop").mode("append").save()

    return StreamJob(
        [for_each_batch(aggregated_df, upsert_batch, output_dir, trigger, large_state)],
        target_table.read,
    )
