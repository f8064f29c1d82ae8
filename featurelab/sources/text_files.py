"""Exact line numbers for Spark's built-in text source, which handles compressed files and any line ending."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from featurelab.operators.lookups import lookup_join, materialize_lookup_to_disk
from featurelab.sources.storage import materialize


def add_line_numbers(text_df: DataFrame) -> DataFrame:
    """Materialize a text scan and return `file`, zero-based `line_no`, `modified_at` and `line`.

    Lines are numbered within each block during the scan. When a file is split across tasks, only
    the blocks after the first need a join to add their line offset.
    """
    file_path = F.col("_metadata.file_path")
    block_start = F.col("_metadata.file_block_start")
    lines_df = materialize(
        text_df.select(
            file_path.alias("file"),
            block_start.alias("block"),
            (F.col("_metadata.file_block_length") < F.col("_metadata.file_size")).alias(
                "is_split"
            ),
            F.arrow_udf(_row_numbers_within_runs, "bigint")
            .asNondeterministic()(F.xxhash64(file_path, block_start))
            .alias("line_no"),
            F.col("_metadata.file_modification_time").alias("modified_at"),
            F.col("value").alias("line"),
        )
    )
    columns = ["file", "line_no", "modified_at", "line"]
    later_blocks_df = lines_df.filter("block > 0")
    if later_blocks_df.isEmpty():
        return lines_df.select(*columns)
    block_counts_df = (
        lines_df.filter("is_split")
        .groupBy("file", "block")
        .agg(F.count("*").alias("n"))
    )
    line_offset = F.sum("n").over(Window.partitionBy("file").orderBy("block")) - F.col(
        "n"
    )
    later_blocks_df = lookup_join(
        later_blocks_df,
        materialize_lookup_to_disk(
            block_counts_df.select("file", "block", line_offset.alias("before"))
        ),
        ["file", "block"],
    )
    renumbered_df = later_blocks_df.withColumn(
        "line_no", F.col("line_no") + F.col("before")
    )
    return (
        lines_df.filter("block = 0")
        .select(*columns)
        .unionByName(renumbered_df.select(*columns))
    )


def _row_numbers_within_runs(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Yield zero-based row numbers within each run of equal keys, continuing across a task's batches."""
    last_key, last_row_number = None, -1
    for batch in filter(len, batches):
        keys = batch.to_numpy()
        indices = np.arange(len(batch))
        is_run_start = np.append(keys[0] != last_key, keys[1:] != keys[:-1])
        row_numbers = indices - np.maximum.accumulate(
            np.where(is_run_start, indices, -1 - last_row_number)
        )
        last_key = keys[-1]
        last_row_number = row_numbers[-1]
        yield pa.array(row_numbers)
