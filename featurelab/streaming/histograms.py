"""Incremental histograms over a stream whose value ranges are not known in advance."""

from __future__ import annotations

from pyspark.sql import DataFrame

from featurelab.operators.bins import (
    SUMMARY_SCHEMA,
    bin_summary,
    bucket_counts,
    merge_bins,
)
from featurelab.operators.columns import Columns
from featurelab.operators.passes import cached
from featurelab.sources.snapshots import SnapshotStore
from featurelab.sources.storage import join, create_local_df, write_table
from featurelab.streaming.running import StreamJob, Trigger, for_each_batch

SUMMARIES_TO_RETAIN = 10


def track_histograms(
    stream_df: DataFrame, columns: Columns, output_dir: str, trigger: Trigger = None
) -> StreamJob:
    """Maintain a running bin summary in `bins`. The job's result is the summary's `bucket_counts`.

    Batch n is published as snapshot n, so replays are idempotent. Earlier rows are never rescanned.
    The summary is bounded at about 2,048 rows per column and is independent of batch boundaries.
    """
    spark = stream_df.sparkSession
    summary_store = SnapshotStore(
        spark, join(output_dir, "bins"), keep=SUMMARIES_TO_RETAIN
    )

    def read_latest_summary() -> DataFrame:
        if latest := summary_store.latest():
            return spark.read.schema(SUMMARY_SCHEMA).parquet(
                join(latest.path, "summary")
            )
        return create_local_df(spark, [], SUMMARY_SCHEMA)

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        latest = summary_store.latest()
        if latest is None or latest.number < batch_id:
            with cached(batch_df), summary_store.publish(batch_id) as snapshot_dir:
                write_table(
                    merge_bins(
                        bin_summary(batch_df, columns).unionByName(
                            read_latest_summary()
                        )
                    ),
                    join(snapshot_dir, "summary"),
                )

    return StreamJob(
        [for_each_batch(stream_df, merge_batch, output_dir, trigger)],
        lambda: bucket_counts(read_latest_summary()),
    )
