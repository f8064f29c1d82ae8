"""Parallel reads of a large text file, split into byte-range blocks.

Each task derives its starting state from the preceding blocks: the line feed count gives its first line
number, and quote parity shows whether it starts inside a quoted field. One scan counts the relevant byte
in each block, followed by a prefix sum over the counts, so no text is shuffled or copied.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featurelab.sources.task_files import READ_BYTES, open_file

LINE_FEED, QUOTE = b"\n", b'"'

# Read-ahead increment used to finish a record that crosses the end of a block.
OVERRUN_BYTES = 2**16


class Block(NamedTuple):
    """The byte range [`start`, `end`) of a file. `before` counts occurrences of the target byte before `start`."""

    file: str
    start: int
    end: int
    before: int = 0


def default_block_bytes(spark: SparkSession) -> int:
    """What `spark.sql.files.maxPartitionBytes` says."""
    return spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()


def split_into_blocks(
    files: DataFrame, target_byte: bytes, block_bytes: int
) -> DataFrame:
    """Split each (`file`, `size`) row into `Block` rows. The last block of each file is not read."""
    blocks = files.filter("size > 0").select(
        "*", F.expr(f"explode(sequence(0L, size - 1, {block_bytes})) AS start")
    )
    blocks = repartition_blocks(
        blocks.withColumn("end", F.least(F.col("start") + block_bytes, "size"))
    )

    def count_occurrences(
        paths: pa.Array, starts: pa.Array, ends: pa.Array
    ) -> pa.Array:
        spans = zip(paths.to_pylist(), starts.to_pylist(), ends.to_pylist())
        return pa.array(
            [
                _count_byte_occurrences(Block(*span), target_byte) if span[-1] else 0
                for span in spans
            ],
            pa.int64(),
        )

    occurrences = F.arrow_udf(count_occurrences, "bigint")(
        "file", "start", F.nullif("end", "size")
    )
    prefix_sum = F.sum("marks").over(
        Window.partitionBy("file").orderBy("start")
    ) - F.col("marks")
    return blocks.withColumn("marks", occurrences).select(
        "file", "start", "end", prefix_sum.alias("before")
    )


def repartition_blocks(blocks: DataFrame) -> DataFrame:
    """Repartition blocks across all cores, adding partitions if each would exceed the scan partition size."""
    spark, (num_blocks, total_bytes) = (
        blocks.sparkSession,
        blocks.selectExpr("count(*)", "coalesce(sum(end - start), 0)").first(),
    )
    num_tasks = max(
        spark.sparkContext.defaultParallelism, total_bytes // default_block_bytes(spark)
    )
    return blocks.repartition(max(min(num_blocks, num_tasks), 1))


def read_block_records(block: Block, quoted: bool = False) -> Iterator[pa.Array]:
    """Yield batches of the records whose preceding line feed is in the block, preserving their exact bytes.

    A file's first block also yields its first record. With `quoted`, `block.before` is a quote count,
    and a line feed after an odd number of quotes does not terminate a record.
    """
    with open_file(block.file) as file:
        offset, quote_count, pending, skip_first = (
            file.seek(block.start),
            block.before,
            [],
            block.start > 0,
        )
        while chunk := file.read(
            min(READ_BYTES, max(block.end - offset, 0) + OVERRUN_BYTES)
        ):
            data = np.frombuffer(chunk, np.uint8)
            ends = np.flatnonzero(data == ord(LINE_FEED))
            if quoted:
                quote_offsets = np.flatnonzero(data == ord(QUOTE))
                ends, quote_count = ends[
                    (quote_count + np.searchsorted(quote_offsets, ends)) % 2 == 0
                ], quote_count + len(quote_offsets)
            boundaries = [
                -1,
                *ends[: np.searchsorted(ends, block.end - offset) + 1].tolist(),
            ]
            if records := [
                chunk[prev_end + 1 : end]
                for prev_end, end in zip(boundaries, boundaries[1:])
            ]:
                records[0] = b"".join([*pending, records[0]])
                yield _to_string_array(records[skip_first:])
                pending, skip_first = [], False
                if offset + boundaries[-1] >= block.end:
                    return
            offset += len(chunk)
            if not skip_first:
                pending.append(chunk[boundaries[-1] + 1 :])
            elif offset >= block.end:
                return
        if any(pending):
            yield _to_string_array([b"".join(pending)])


def _to_string_array(records: list[bytes]) -> pa.Array:
    return pa.array(records, pa.binary()).view(pa.string())


def _count_byte_occurrences(block: Block, target_byte: bytes) -> int:
    with open_file(block.file) as file:
        starts = range(file.seek(block.start), block.end, READ_BYTES)
        return sum(
            file.read(min(READ_BYTES, block.end - start)).count(target_byte)
            for start in starts
        )
