"""Skew-tolerant joins against lookup tables that have one row per join key."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from featurelab.session import get_shuffle_partitions
from featurelab.sources.storage import materialize

BROADCAST_ROWS = 200_000
MAX_BROADCAST_BYTES = 32 * 2**20

# The minimum support that `freqItems` accepts.
MIN_HOT_KEY_FRACTION = 1e-4


class Lookup(NamedTuple):
    """A materialized lookup table and whether it is small enough to broadcast."""

    table: DataFrame
    small: bool


def can_broadcast(rows: int, size: int) -> bool:
    """Return whether the row count and size in bytes are within the broadcast limits."""
    return rows <= BROADCAST_ROWS and size <= MAX_BROADCAST_BYTES


def materialize_lookup(df: DataFrame) -> Lookup:
    """Materialize a lookup in memory if it is small enough to broadcast, otherwise in a scratch table."""
    head = df.limit(BROADCAST_ROWS + 1).toArrow()
    if can_broadcast(head.num_rows, head.nbytes):
        fields = [
            StructField(f.name, f.dataType, head[f.name].null_count > 0)
            for f in df.schema
        ]
        return Lookup(
            df.sparkSession.createDataFrame(head, StructType(fields)), small=True
        )
    return Lookup(materialize(df), small=False)


def materialize_lookup_to_disk(df: DataFrame) -> Lookup:
    """Write a potentially large lookup with a flat schema to a scratch table, then estimate its size."""
    table = materialize(df)
    byte_lengths = [
        F.coalesce(F.octet_length(name), F.lit(0))
        for name, dtype in table.dtypes
        if dtype in ("string", "binary")
    ]
    n_rows, n_bytes = table.agg(
        F.count("*"), F.sum(sum(byte_lengths, F.lit(8 * len(table.columns))))
    ).first()
    return Lookup(table, small=can_broadcast(n_rows, n_bytes or 0))


def lookup_join(
    rows: DataFrame, lookup: Lookup, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run an inner, left, semi or anti join, broadcasting a small lookup or salting a large one.

    Only hot keys, which exceed a fraction of the average shuffle partition's row count, are salted.
    There can be only a few per partition, and only their lookup rows are replicated. The join is
    null-safe: as in `groupBy`, null keys match each other.
    """
    if lookup.small:
        return _join(rows, F.broadcast(lookup.table), join_keys, how)

    n_partitions = get_shuffle_partitions(rows.sparkSession)
    key_hash = F.xxhash64(*join_keys)
    hot_keys_df = rows.select(key_hash.alias("key")).freqItems(
        ["key"], max(0.5 / n_partitions, MIN_HOT_KEY_FRACTION)
    )
    is_hot_key = key_hash.isin(hot_keys_df.collect()[0][0])
    # A retried task reads the same input partition, so the salt is deterministic across retries.
    salt = F.when(is_hot_key, F.spark_partition_id() % n_partitions).otherwise(0)
    salts = F.sequence(F.lit(0), F.when(is_hot_key, n_partitions - 1).otherwise(0))
    replicated_df = lookup.table.withColumn("_salt", F.explode(salts))
    return _join(
        rows.withColumn("_salt", salt),
        replicated_df.hint("merge"),
        [*join_keys, "_salt"],
        how,
    ).drop("_salt")


def _join(
    rows: DataFrame, table: DataFrame, join_keys: Sequence[str], how: str
) -> DataFrame:
    aliases = {key: f"_lookup_{key}" for key in join_keys}
    # Plain equality is faster than null-safe equality, and equivalent unless both sides are nullable.
    operators = {
        key: "<=>" if rows.schema[key].nullable and table.schema[key].nullable else "="
        for key in join_keys
    }
    conditions = [f"{key} {operators[key]} {alias}" for key, alias in aliases.items()]
    return rows.join(
        table.withColumnsRenamed(aliases), F.expr(" AND ".join(conditions)), how
    ).drop(*aliases.values())
