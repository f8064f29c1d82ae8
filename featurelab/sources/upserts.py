"""A Parquet table with one current row per key and support for atomic upserts."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from featurelab.operators.latest import get_latest_per_key
from featurelab.sources.snapshots import Snapshot, SnapshotStore


class UpsertTable:
    """A merge-on-read table stored as a full snapshot plus subsequent deltas.

    For each key, the row with the greatest `order_by` is kept, with ties going to the later upsert.
    Each upsert writes a delta until `max_changes` deltas have accumulated; the next upsert then
    compacts them into a new full snapshot. With `max_changes=0`, every snapshot is full.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        order_by: Sequence[str] = (),
        max_changes: int = 15,
    ) -> None:
        self._spark = spark
        # Retain two compaction cycles so in-flight reads of the previous state can finish.
        self._snapshots = SnapshotStore(spark, path, keep=2 * (max_changes + 1))
        self._keys = list(keys)
        self._order_by = list(order_by)
        self._max_changes = max_changes

    def version(self) -> int | None:
        """Return the latest committed version, or None if the table does not exist."""
        latest = self._snapshots.latest()
        return latest and latest.number

    def create(self, schema: StructType) -> None:
        """Create an empty table at version 0 if the table does not exist."""
        if self.version() is None:
            with self._snapshots.publish(
                0, full=True, empty=True, schema=schema.jsonValue()
            ):
                pass

    def upsert(self, df: DataFrame, version: int | None = None) -> None:
        """Upsert `df` as the next version, or as `version`, which must be later than the current one.

        `df` may contain duplicate keys only if the table has an `order_by` to deduplicate them.
        """
        active_snapshots = self._current()
        if version is None:
            version = active_snapshots[0].number + 1 if active_snapshots else 0
        data_snapshots = [
            snapshot for snapshot in active_snapshots if not snapshot.notes.get("empty")
        ]
        is_full = not data_snapshots or len(data_snapshots) > self._max_changes
        versioned_dfs = [
            *map(self._part, data_snapshots if is_full else ()),
            (version, df),
        ]
        if len(versioned_dfs) > 1 or self._order_by:
            df = self._newest(versioned_dfs)
        with self._snapshots.publish(
            version, full=is_full, schema=df.schema.jsonValue()
        ) as snapshot_dir:
            df.write.parquet(snapshot_dir)

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        active_snapshots = self._current()
        if not active_snapshots:
            raise FileNotFoundError(f"There is no table at {self._snapshots.root}")
        versioned_dfs = [self._part(snapshot) for snapshot in active_snapshots]
        return (
            self._newest(versioned_dfs)
            if len(versioned_dfs) > 1
            else versioned_dfs[0][1]
        )

    def _current(self) -> list[Snapshot]:
        active_snapshots = []
        for snapshot in self._snapshots.newest_first():
            active_snapshots.append(snapshot)
            if snapshot.notes["full"]:
                break
        return active_snapshots

    def _part(self, snapshot: Snapshot) -> tuple[int, DataFrame]:
        schema = StructType.fromJson(snapshot.notes["schema"])
        return snapshot.number, self._spark.read.schema(schema).parquet(snapshot.path)

    def _newest(self, versioned_dfs: list[tuple[int, DataFrame]]) -> DataFrame:
        tagged_dfs = [
            df.withColumn("_version", F.lit(version)) for version, df in versioned_dfs
        ]
        combined_df = reduce(lambda left, right: left.unionByName(right), tagged_dfs)
        return get_latest_per_key(
            combined_df, self._keys, [*self._order_by, "_version"]
        ).drop("_version")
