"""Store shard data and labels as bucketed tables that can be joined without shuffling the text.

Labels arrive days before or after their data and may be corrected, so the two tables are stored separately.
Each is bucketed and sorted by split, shard and line, which also distributes a large shard across all buckets.
The text is shuffled once, on write. Replacing either table costs only that write and a narrow shard status
index, and pairing data with labels is a sort-merge join of three co-bucketed tables. Later files are upserted
bucket by bucket, so only the incoming text is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurelab.operators.lookups import lookup_join, materialize_lookup_to_disk
from featurelab.operators.shards import (
    KINDS,
    LINE_KEYS,
    SHARD_KEYS,
    find_invalid_shards,
    matrix_lines,
    parse_pairs,
    shard_file_lines,
)
from featurelab.session import get_shuffle_partitions
from featurelab.sources.buckets import (
    read_bucketed_table,
    write_bucketed_table,
    write_prepartitioned_buckets,
)
from featurelab.sources.snapshots import Snapshot, SnapshotStore
from featurelab.sources.storage import join

LINE_SCHEMA = "split string, shard bigint, line_no bigint"


class BucketedShardTables:
    """The data and label tables under `root`. The first write fixes `buckets`; aim for about 1 GB of text per bucket."""

    def __init__(
        self, spark: SparkSession, root: str, buckets: int | None = None
    ) -> None:
        self._spark = spark
        self._tables = {
            name: SnapshotStore(spark, join(root, name)) for name in (*KINDS, "status")
        }
        snapshot = next(
            filter(None, (self._tables[kind].latest() for kind in KINDS)), None
        )
        self._buckets = (
            snapshot.notes["buckets"]
            if snapshot
            else buckets or get_shuffle_partitions(spark)
        )
        if buckets not in (None, self._buckets):
            raise ValueError(
                f"The halves in {root} have {self._buckets} buckets, not {buckets}"
            )

    def store(self, kind: str, lines: DataFrame) -> None:
        """Replace the `data` or `label` table with the deduplicated rows of that kind in `lines`."""
        if kind not in KINDS:
            raise ValueError(f"A half is one of {KINDS}, not {kind}")
        df = matrix_lines(lines).filter(F.col("kind") == kind)
        self._publish(kind, df.select(*LINE_KEYS, F.col("text").alias(f"{kind}_line")))

    def update(self, kind: str, lines: DataFrame) -> None:
        """Upsert the files of this kind in `lines`; each fully replaces any stored file with the same path.

        A file redelivered shorter or blank therefore loses its old rows, and updates are idempotent.
        Every update rewrites the table, so batch many files into each call.
        """
        snapshot = self._tables[kind].latest() if kind in KINDS else None
        if snapshot is None:
            self.store(kind, lines)
            return
        merged = upsert_files(
            self._read(snapshot, f"{kind}_line"), kind, lines, self._buckets
        )
        with self._tables[kind].publish_next(buckets=self._buckets) as snapshot_dir:
            write_prepartitioned_buckets(merged, snapshot_dir, LINE_KEYS, self._buckets)

    def pairs(self, vocab_size: int) -> DataFrame:
        """Return the `join_labels` output for the latest data and label snapshots, using a shuffle-free plan."""
        snapshots = {kind: self._tables[kind].latest() for kind in KINDS}
        if not all(snapshots.values()):
            raise FileNotFoundError(
                "Both halves must be stored before they can be paired"
            )
        data, labels = (
            self._read(snapshot, f"{kind}_line") for kind, snapshot in snapshots.items()
        )
        versions = [snapshot.number for snapshot in snapshots.values()]
        status = self._tables["status"].latest()
        if status is None or status.notes["halves"] != versions:
            status = self._publish(
                "status", _line_status(data, labels), halves=versions
            )
        paired = self._read(status, "status").join(
            labels.hint("merge"), LINE_KEYS, "left"
        )
        return parse_pairs(
            paired.join(data.hint("merge"), LINE_KEYS, "left"), vocab_size
        )

    def _publish(self, name: str, df: DataFrame, **metadata: object) -> Snapshot:
        with self._tables[name].publish_next(
            buckets=self._buckets, **metadata
        ) as snapshot_dir:
            write_bucketed_table(
                df, snapshot_dir, LINE_KEYS, self._buckets, unique=True
            )
        return self._tables[name].latest()

    def _read(self, snapshot: Snapshot, column: str) -> DataFrame:
        schema = f"{LINE_SCHEMA}, {column} string"
        return read_bucketed_table(
            self._spark, snapshot.path, schema, LINE_KEYS, snapshot.notes["buckets"]
        )


def upsert_files(
    target: DataFrame, kind: str, lines: DataFrame, buckets: int
) -> DataFrame:
    """Return the bucketed `target` with the files in `lines` upserted by path, shuffling only its keys and not its text."""
    column = f"{kind}_line"
    incoming = shard_file_lines(lines).filter(F.col("kind") == kind)
    stale_keys = lookup_join(
        target.select(*LINE_KEYS),
        materialize_lookup_to_disk(incoming.select(*SHARD_KEYS).distinct()),
        SHARD_KEYS,
        "semi",
    )
    # An empty string is a tombstone: it deletes the line unless the same key also has non-empty text.
    candidates = incoming.select(*LINE_KEYS, "text").unionByName(
        stale_keys.withColumn("text", F.lit(""))
    )
    changes = (
        candidates.groupBy(*LINE_KEYS)
        .agg(F.max("text").alias("text"))
        .repartition(buckets, *LINE_KEYS)
    )
    merged = target.join(changes.hint("merge"), LINE_KEYS, "full")
    return merged.select(*LINE_KEYS, F.coalesce("text", column).alias(column)).filter(
        F.col(column) != ""
    )


def _line_status(data: DataFrame, labels: DataFrame) -> DataFrame:
    """Return every line key in either table, with its shard's `status` if invalid. Text columns are not read."""
    sides = [
        df.select(*LINE_KEYS, F.lit(True).alias(f"has_{kind}"))
        for kind, df in zip(KINDS, (data, labels))
    ]
    lines = sides[0].join(sides[1].hint("merge"), LINE_KEYS, "full").fillna(False)
    return lookup_join(
        lines.select(*LINE_KEYS), find_invalid_shards(lines), SHARD_KEYS, "left"
    )
