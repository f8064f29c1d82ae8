"""Tables that grow by appending files, and incremental summaries that process each file only once."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from featurelab.sources.snapshots import SnapshotStore
from featurelab.sources.storage import join, materialize, write_table

FILE_METADATA_COLUMNS = ["path", "length", "modificationTime"]


class IncrementalTable(NamedTuple):
    """A Parquet file or folder, with a `prepare` transformation that is applied on read."""

    spark: SparkSession
    path: str
    schema: StructType | str
    prepare: Callable[[DataFrame], DataFrame]

    def rows(self, *files: str) -> DataFrame:
        """Read and prepare the given files, or the whole table if none are given."""
        return self.prepare(
            self.spark.read.schema(self.schema).parquet(*files or [self.path])
        )

    def files(self) -> DataFrame:
        """List the current files with their size and modification time, without opening them."""
        return self.spark.read.load(
            self.path, "binaryFile", recursiveFileLookup=True
        ).select(*FILE_METADATA_COLUMNS)


def update_summary(
    table: IncrementalTable,
    path: str,
    settings: object,
    summarize: Callable[[DataFrame], DataFrame],
    merge: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Update the summary under `path` with the files added since the last call, and return the full summary.

    `merge` combines summary rows from disjoint sets of files. The summary and its file list are
    published atomically, so no file is counted twice. The summary is rebuilt from scratch if a processed
    file was modified or deleted, or if `repr(settings)` has changed.
    """
    spark = table.spark
    snapshots = SnapshotStore(table.spark, path)
    latest = snapshots.latest()
    current_files = materialize(table.files())
    new_files, prev_summary = current_files, None
    if latest and latest.notes["settings"] == repr(settings):
        processed_files = spark.read.schema(current_files.schema).parquet(
            join(latest.path, "files")
        )
        if processed_files.join(
            current_files, FILE_METADATA_COLUMNS, "left_anti"
        ).isEmpty():
            new_files, prev_summary = current_files.join(
                processed_files, FILE_METADATA_COLUMNS, "left_anti"
            ), spark.read.parquet(join(latest.path, "summary"))
    # Collecting the paths is safe: Spark already holds the file listing of every scan on the driver.
    new_paths = [row.path for row in new_files.select("path").collect()]
    if prev_summary is not None and not new_paths:
        return prev_summary
    increment = summarize(
        table.rows(*new_paths) if new_paths else table.rows().limit(0)
    )
    with snapshots.publish(
        latest.number + 1 if latest else 0, settings=repr(settings)
    ) as folder:
        write_table(current_files, join(folder, "files"))
        return write_table(
            (
                increment
                if prev_summary is None
                else merge(prev_summary.unionByName(increment))
            ),
            join(folder, "summary"),
        )
