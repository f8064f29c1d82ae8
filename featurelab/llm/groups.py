"""Skew-resistant group aggregations and joins for narrow tables where one key may hold most rows.

Each key is salted into as many buckets as there are shuffle partitions. Per-key results are computed
on one row per (key, salt), then joined back on the salted key. Nothing is broadcast, and hot keys
need not be known in advance. The input is read twice, so materialize it first.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from featurelab.session import get_shuffle_partitions

Measure = tuple[Callable[[Column | str], Column], Column | str]


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], salt_cols: Sequence[str], **measures: Measure
) -> DataFrame:
    """Add group-level aggregates to each row. Keys must not be null.

    Each measure pairs an aggregate function with its input column. The function must be able to merge
    its own partial results (sum, min or max). `salt_cols` should distinguish the rows within a group.
    """
    salted_df = _add_salt(df, salt_cols)
    salted_keys = [*keys, "_cell"]
    partial_aggs = salted_df.groupBy(*salted_keys).agg(
        *(agg_fn(col).alias(name) for name, (agg_fn, col) in measures.items())
    )
    window = Window.partitionBy(*keys)
    group_aggs = partial_aggs.select(
        *salted_keys,
        *(
            agg_fn(name).over(window).alias(name)
            for name, (agg_fn, _) in measures.items()
        ),
    )
    return salted_df.join(group_aggs.hint("merge"), salted_keys).drop("_cell")


def salted_left_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], salt_cols: Sequence[str]
) -> DataFrame:
    """Left-join a lookup table with one row per key, salting the join keys to mitigate skew."""
    salted_df = _add_salt(df, salt_cols)
    salted_keys = [*keys, "_cell"]
    salted_lookup_df = (
        salted_df.select(*salted_keys)
        .distinct()
        .join(lookup_df.hint("merge"), list(keys))
    )
    return salted_df.join(salted_lookup_df.hint("merge"), salted_keys, "left").drop(
        "_cell"
    )


def _add_salt(df: DataFrame, salt_cols: Sequence[str]) -> DataFrame:
    return df.withColumn(
        "_cell",
        F.pmod(F.xxhash64(*salt_cols), F.lit(get_shuffle_partitions(df.sparkSession))),
    )
