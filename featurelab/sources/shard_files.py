"""Read and write sharded data and label files: `<root>/<split>/<kind>_<shard>.csv`."""

from __future__ import annotations

import json
from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession

from featurelab.operators.shards import KINDS, matrix_rows
from featurelab.sources.blocks import LINE_FEED, split_into_blocks, default_block_bytes
from featurelab.sources.shard_source import ShardDataSource, list_shard_files
from featurelab.sources.snapshots import SnapshotStore
from featurelab.sources.storage import (
    exists,
    create_local_df,
    make_folder,
    resolve_path,
)


def read_shard_lines(
    spark: SparkSession,
    root: str,
    split: str | None = None,
    kind: str | None = None,
    first_shard: int = 0,
    last_shard: int | None = None,
) -> DataFrame:
    """Read the shard files under `root` as rows of `path`, `line_no`, `written_at` and `line`.

    If `root` contains exports, the latest one is read. Files of another split or kind, or outside the
    inclusive shard range, are pruned without being opened; if none match, the result is empty. Only line
    feeds terminate lines, and all other bytes are preserved. Files larger than one block have their lines
    counted first, so that they can be read in parallel.
    """
    options = _build_reader_options(
        spark,
        root,
        split=split,
        kind=kind,
        first_shard=first_shard,
        last_shard=last_shard,
    )
    block_bytes = default_block_bytes(spark)
    lines_before = defaultdict(list)
    if large_files := [
        (file.uri, file.size)
        for file in list_shard_files(options)
        if file.size > block_bytes
    ]:
        # Safe to collect: one row per block is no larger than the scan's own partition list.
        blocks = split_into_blocks(
            create_local_df(spark, large_files, "file string, size bigint"),
            LINE_FEED,
            block_bytes,
        )
        for file, start, _, line_offset in sorted(blocks.collect()):
            lines_before[file].append((start, line_offset))
    spark.dataSource.register(ShardDataSource)
    partition_options = {
        "tasks": spark.sparkContext.defaultParallelism,
        "block_bytes": block_bytes,
    }
    lines = spark.read.load(
        format=ShardDataSource.name(),
        **options,
        **partition_options,
        lines_before=json.dumps(lines_before),
    )
    return lines.select("path", "line_no", "written_at", "line")


def stream_shard_lines(
    spark: SparkSession, root: str, split: str | None = None, kind: str | None = None
) -> DataFrame:
    """Stream the same rows as `read_shard_lines`. Each new file is read by a single task."""
    options = _build_reader_options(spark, root, split=split, kind=kind)
    num_tasks = spark.sparkContext.defaultParallelism
    spark.dataSource.register(ShardDataSource)
    lines = spark.readStream.load(
        format=ShardDataSource.name(), **options, tasks=num_tasks
    )
    return lines.select("path", "line_no", "written_at", "line")


def matrix_shard_scan(
    spark: SparkSession, root: str, split: str | None = None, kind: str | None = None
) -> DataFrame:
    """Read the shard files under `root` as numeric rows, each with its split, kind, shard and line."""
    return matrix_rows(read_shard_lines(spark, root, split, kind))


def write_shard_files(sharded_df: DataFrame, root: str) -> str:
    """Write the result of `assign_shards` as the latest export under `root`, and return its folder.

    Each run writes to a new folder that supersedes previous exports only once it is complete,
    so readers of `root` never see a stale or partially written shard.
    """
    spark = sharded_df.sparkSession
    stack_args = ", ".join(
        f"format_string('%s/{kind}_%s.csv', split, shard), {kind}_line"
        for kind in KINDS
    )
    lines = sharded_df.selectExpr(
        f"stack({len(KINDS)}, {stack_args}) AS (path, line)", "line_no"
    )
    make_folder(spark, root)
    spark.dataSource.register(ShardDataSource)
    partitioned_df = lines.repartition("path").sortWithinPartitions("path", "line_no")
    partitioned_df.write.save(
        resolve_path(spark, root), ShardDataSource.name(), "overwrite"
    )
    return SnapshotStore(spark, root).latest().path


def _build_reader_options(
    spark: SparkSession, root: str, **filters: object
) -> dict[str, str]:
    """Build the reader options that select files under `root`, which must exist."""
    if not exists(spark, root):
        raise FileNotFoundError(f"There are no shard files at {root}")
    return {"path": resolve_path(spark, root)} | {
        name: str(value) for name, value in filters.items() if value is not None
    }
