"""Parquet tables that are bucketed and sorted by a key, so that joins on that key need no shuffle.

Spark tracks bucketing only in its catalog. Each table is registered just long enough to be written or
opened, so it persists only as a folder of files and any later session can use it.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from featurelab.functions.sqltext import sql_literal, quoted
from featurelab.session import default_settings, get_shuffle_partitions
from featurelab.sources.storage import (
    SHUFFLE_CLEANUP_CONF,
    OwnedFolder,
    join,
    qualify_path,
    get_checkpoint_dir,
)


def write_bucketed_table(
    df: DataFrame,
    path: str,
    keys: Sequence[str],
    num_buckets: int,
    unique: bool = False,
) -> None:
    """Write a new table with one sorted file per bucket. With `unique`, deduplicate by key in the same shuffle."""
    partitioned_df = df.repartition(num_buckets, *keys)
    write_prepartitioned_buckets(
        partitioned_df.dropDuplicates(list(keys)) if unique else partitioned_df,
        path,
        keys,
        num_buckets,
    )


def write_prepartitioned_buckets(
    df: DataFrame, path: str, keys: Sequence[str], num_buckets: int
) -> None:
    """Write a bucketed table without a shuffle. `df` must already be partitioned by bucket, e.g. by a bucketed join."""
    writer = df.write.bucketBy(num_buckets, *keys).sortBy(*keys)
    with _temp_table_name(df.sparkSession) as name:
        writer.saveAsTable(name, "parquet", path=qualify_path(df.sparkSession, path))


def read_bucketed_table(
    spark: SparkSession, path: str, schema: str, keys: Sequence[str], num_buckets: int
) -> DataFrame:
    """Read a table written by `write_bucketed_table`. The keys and bucket count must match those of the write."""
    key_list = ", ".join(map(quoted, keys))
    bucket_spec = (
        f"CLUSTERED BY ({key_list}) SORTED BY ({key_list}) INTO {num_buckets} BUCKETS"
    )
    with _temp_table_name(spark) as name:
        spark.sql(
            f"CREATE TABLE {name} ({schema}) USING parquet {bucket_spec} LOCATION {sql_literal(qualify_path(spark, path))}"
        )
        return spark.table(name)


def materialize_bucketed_table(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Shuffle `df` once into a scratch table for repeated joins on `keys`. The table is deleted on application exit."""
    spark = df.sparkSession
    num_buckets = get_shuffle_partitions(df.sparkSession)
    folder = OwnedFolder(
        spark, join(get_checkpoint_dir(spark), "featurelab"), "scratch"
    )
    with default_settings(spark, SHUFFLE_CLEANUP_CONF):
        write_bucketed_table(df, folder.path, keys, num_buckets)
    folder.remove_at_exit()
    return read_bucketed_table(
        spark, folder.path, df.schema.toNullable().toDDL(), keys, num_buckets
    )


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique name for an external table, then drop the table. Its data files are not deleted."""
    name = f"featurelab_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
