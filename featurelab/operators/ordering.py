"""Running aggregates and row numbers that stay parallel even when groups are heavily skewed.

A plain window sends an entire group to one task. Instead, rows are range-partitioned on the sort
key into slices of roughly equal size. Each slice of a group is aggregated, a window over one row
per slice accumulates those totals, and each slice uses the total of the preceding slices as its
starting offset.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from featurelab.functions.sqltext import quoted
from featurelab.operators.sketches import compute_range_boundaries
from featurelab.session import get_shuffle_partitions

SLICES_PER_PARTITION = 4

Measure = tuple[Callable[[str], Column], Column]


def running_totals(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    measures: Mapping[str, Measure],
    slice_by: Column | None = None,
) -> DataFrame:
    """Add `<name>_before` (over the group's preceding rows) and `<name>_total` for each measure.

    A measure pairs an aggregate function that can merge its own partial results (sum, min or max)
    with its input column; `_before` is null on a group's first row. `order_by` must be non-null and
    unique within a group. `slice_by` must be numeric and non-decreasing in that order, and defaults
    to the first sort column. `df` is scanned three times, so materialize it first if it is expensive.
    """
    slice_key = F.col(order_by[0]) if slice_by is None else slice_by
    inputs = {f"_{name}": column for name, (_, column) in measures.items()}
    aggregates = {name: agg_fn for name, (agg_fn, _) in measures.items()}
    sliced_df = with_slice(df.withColumns(inputs), slice_key)

    group_window = Window.partitionBy(*group_by or [F.lit(0)]).orderBy("_slice")
    preceding_slices = group_window.rowsBetween(Window.unboundedPreceding, -1)
    all_slices = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    slice_totals = sliced_df.groupBy(*group_by, "_slice").agg(
        *(agg_fn(f"_{name}").alias(f"_{name}") for name, agg_fn in aggregates.items())
    )
    # One sentinel row per slice holds its offsets and the group totals; its null sort key sorts first.
    offsets_df = slice_totals.select(
        *group_by,
        "_slice",
        *(
            agg_fn(f"_{name}").over(preceding_slices).alias(f"_{name}")
            for name, agg_fn in aggregates.items()
        ),
        *(
            agg_fn(f"_{name}").over(all_slices).alias(f"_{name}_all")
            for name, agg_fn in aggregates.items()
        ),
    )

    preceding_rows = (
        Window.partitionBy(*group_by, "_slice")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    result_columns = []
    for name, agg_fn in aggregates.items():
        result_columns.append(
            agg_fn(f"_{name}").over(preceding_rows).alias(f"{name}_before")
        )
        result_columns.append(
            F.max(f"_{name}_all").over(preceding_rows).alias(f"{name}_total")
        )
    combined_df = sliced_df.unionByName(offsets_df, allowMissingColumns=True)
    return combined_df.select(*map(quoted, df.columns), *result_columns).filter(
        F.col(order_by[0]).isNotNull()
    )


def add_row_numbers(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    slice_by: Column | None = None,
) -> DataFrame:
    """Add `position`, a consecutive zero-based row number per group, and the group size `group_rows`."""
    counts_df = running_totals(
        df, group_by, order_by, {"rows": (F.sum, F.lit(1))}, slice_by
    )
    return counts_df.select(
        *map(quoted, df.columns),
        F.coalesce("rows_before", F.lit(0)).alias("position"),
        F.col("rows_total").alias("group_rows"),
    )


def with_slice(df: DataFrame, key: Column) -> DataFrame:
    """Add `_slice`, an order-preserving bucket ID that splits rows into similarly sized ranges of a numeric key."""
    keyed_df = df.withColumn("_key", key.cast("double"))
    boundaries = compute_range_boundaries(
        keyed_df,
        F.col("_key"),
        SLICES_PER_PARTITION * get_shuffle_partitions(keyed_df.sparkSession),
    )
    # Bucketizer requires at least two buckets, even for empty input.
    splits = [-math.inf, *(boundaries or [0.0]), math.inf]
    sliced_df = Bucketizer(
        splits=splits, inputCol="_key", outputCol="_slice"
    ).transform(keyed_df)
    return sliced_df.withColumn("_slice", F.col("_slice").cast("int")).drop("_key")
