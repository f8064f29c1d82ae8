"""Spark session defaults that jobs apply without overriding explicit configuration."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply the settings that are not already set on the session, and unset them on exit."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions, before adaptive query execution coalesces small ones."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
