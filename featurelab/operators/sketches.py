"""Build mergeable KLL sketches of a `value` column and estimate quantiles from them."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featurelab.functions.sqltext import sql_literals

QUANTILE_LEVELS = (0.001, 0.01, 0.1, 0.5, 0.9, 0.99, 0.999)
MERGE_BUCKETS = 256

# With a sketch size of 8 / rank_error, the error bound is about seven standard deviations of the actual error.
SIZE_PER_PRECISION = 8
MIN_RANK_ERROR = SIZE_PER_PRECISION / 65_000


def level_name(level: float) -> str:
    """Return the column name for a quantile level, in thousandths, e.g. `q500` for the median."""
    return f"q{level * 1000:03.6g}".replace(".", "_")


def sketch_agg(rank_error: float) -> Column:
    """Aggregate `value` into a KLL `sketch`, whose size depends on `rank_error` rather than the row count."""
    return F.kll_sketch_agg_double("value", _sketch_size(rank_error)).alias("sketch")


def build_sketches(df: DataFrame, keys: Sequence[str], rank_error: float) -> DataFrame:
    """Build one sketch of `value` per key, in two stages so no single task merges every partial sketch."""
    non_null = df.filter("value IS NOT NULL")
    bucketed = non_null.withColumn("_lane", F.spark_partition_id() % MERGE_BUCKETS)
    return merge_sketches(
        bucketed.groupBy(*keys, "_lane").agg(sketch_agg(rank_error)), keys, rank_error
    )


def merge_sketches(
    sketches: DataFrame, keys: Sequence[str], rank_error: float
) -> DataFrame:
    """Merge stored sketches into one per key, e.g. to roll up daily sketches by month."""
    return sketches.groupBy(*keys).agg(
        F.kll_merge_agg_double("sketch", _sketch_size(rank_error)).alias("sketch")
    )


def sketch_quantiles(
    sketches: DataFrame, levels: Sequence[float] = QUANTILE_LEVELS
) -> DataFrame:
    """Replace the `sketch` column with its exact count `n` and one quantile estimate per level."""
    keys = [name for name in sketches.columns if name != "sketch"]
    estimates = sketches.selectExpr(
        *keys,
        "kll_sketch_get_n_double(sketch) AS n",
        f"{_quantile_estimates_sql(levels)} AS estimates",
    )
    quantile_exprs = [
        f"estimates[{i}] AS {level_name(level)}" for i, level in enumerate(levels)
    ]
    return estimates.selectExpr(*keys, "n", *quantile_exprs)


def compute_range_boundaries(
    df: DataFrame, key: Column, num_ranges: int
) -> list[float]:
    """Return ascending `key` boundaries for about `num_ranges` equal-sized ranges; empty if `df` is empty."""
    values = df.select(F.lit(0).alias("whole"), key.cast("double").alias("value"))
    sketches = build_sketches(values, ["whole"], max(1 / num_ranges, MIN_RANK_ERROR))
    rows = sketches.selectExpr(
        _quantile_estimates_sql([i / num_ranges for i in range(1, num_ranges)])
    ).collect()
    return sorted(set(rows[0][0])) if rows else []


def _sketch_size(rank_error: float) -> int:
    if not MIN_RANK_ERROR <= rank_error <= 1:
        raise ValueError(
            f"Sketches cannot keep a rank error of {rank_error}; ask for exact quantiles"
        )
    return math.ceil(SIZE_PER_PRECISION / rank_error)


def _quantile_estimates_sql(levels: Sequence[float]) -> str:
    return f"kll_sketch_get_quantile_double(sketch, array({sql_literals(map(float, levels))}))"
