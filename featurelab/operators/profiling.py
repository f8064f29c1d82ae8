"""Compute, merge and compare column profiles: moments, sign counts, min/max counts and histograms.

Null, NaN and infinite values count as missing and are excluded from all other statistics.
Regardless of the number of columns, moments take one scan, histograms a second and quantiles a
third, and only partial aggregates are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from featurelab.operators.columns import (
    Columns,
    explode_array_values,
    unpivot_columns,
    add_column_metadata,
)
from featurelab.operators.lookups import Lookup, lookup_join, materialize_lookup
from featurelab.operators.quantiles import RANK_ERROR
from featurelab.operators.sketches import (
    QUANTILE_LEVELS,
    sketch_quantiles,
    build_sketches,
)

BUCKETS = 10
METADATA_COLUMNS = ("column_name", "position", "column_type")
MOMENTS = ("n", "n_missing", "min", "max", "mean", "stddev", "variance")
SIGN_COUNTS = ("n_zero", "n_negative", "n_positive", "n_nonnegative")
EXTREME_COUNTS = ("n_at_min", "n_at_max")


def summarize(
    df: DataFrame, columns: Columns = None, by: Sequence[str] = ()
) -> DataFrame:
    """Compute moments and sign counts per group and column in one scan, using sample variance (n - 1)."""
    return add_column_metadata(
        _aggregate_summary(unpivot_columns(df, columns, by), [*by, "position"]),
        df,
        columns,
        by,
    )


def column_moments(df: DataFrame, columns: Columns = None) -> DataFrame:
    """Return each column's counts, min, max, mean, and sample standard deviation and variance."""
    return summarize(df, columns).select("column_name", *MOMENTS)


def sign_counts(df: DataFrame, columns: Columns = None) -> DataFrame:
    """Count the zero, negative, strictly positive and non-negative values in each column."""
    return summarize(df, columns).select("column_name", *SIGN_COUNTS)


def extreme_counts(df: DataFrame, columns: Columns = None) -> DataFrame:
    """Return each column's min and max, and the number of rows equal to each."""
    return exact_profile(df, columns, buckets=1).select(
        "column_name", "min", "max", *EXTREME_COUNTS
    )


def exact_profile(
    df: DataFrame,
    columns: Columns = None,
    by: Sequence[str] = (),
    buckets: int = BUCKETS,
) -> DataFrame:
    """Return the `summarize` statistics plus min/max counts, interior bucket `edges` and `histogram` counts.

    With step = (max - min) / buckets, edge i is min + i * step, and a value's bucket is the number
    of edges at or below it. A constant column has no edges and therefore a single bucket.
    """
    values_df = unpivot_columns(df, columns, by)
    keys = [*by, "position"]
    summary = materialize_lookup(
        _aggregate_summary(values_df, keys).withColumn("edges", interior_edges(buckets))
    )
    counts_df = _count_in_buckets(values_df, summary, keys, buckets).select(
        *keys, *EXTREME_COUNTS, "histogram"
    )
    return add_column_metadata(_with_summary(counts_df, summary, keys), df, columns, by)


def interior_edges(buckets: int) -> Column:
    """Return the interior edges of equal-width buckets from `min` to `max`; empty for a constant column."""
    edges_sql = ", ".join(
        f"min + {i} * ((max - min) / {buckets})" for i in range(1, buckets)
    )
    return F.expr(f"cast(IF(min < max, array({edges_sql}), array()) AS array<double>)")


def profile(
    df: DataFrame,
    columns: Columns = None,
    buckets: int = BUCKETS,
    levels: Sequence[float] = QUANTILE_LEVELS,
    rank_error: float = RANK_ERROR,
) -> DataFrame:
    """Return each column's full profile: `exact_profile` plus approximate quantiles."""
    sketches = build_sketches(unpivot_columns(df, columns), ["position"], rank_error)
    quantiles_df = sketch_quantiles(sketches, levels).drop("n")
    return _join_column_stats(exact_profile(df, columns, buckets=buckets), quantiles_df)


def histogram(
    df: DataFrame, columns: Columns = None, buckets: int = BUCKETS
) -> DataFrame:
    """Compute an equal-width histogram, including empty buckets, for each column with a finite value."""
    return histogram_rows(exact_profile(df, columns, buckets=buckets))


def histogram_rows(profile_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Explode a profile's histograms into one row per bucket, with the `keep` columns, `lower`, `upper` and count `n`."""
    keys = [*keep, "column_name", "position"]
    bounds_sql = "concat(array(min), edges, array(max)) AS bounds"
    buckets_df = profile_df.filter("n > 0").selectExpr(
        *keys, bounds_sql, "posexplode(histogram) AS (bucket, n)"
    )
    return buckets_df.selectExpr(
        *keys, "bucket", "bounds[bucket] AS lower", "bounds[bucket + 1] AS upper", "n"
    )


def compare_histograms(
    baseline_df: DataFrame,
    df: DataFrame,
    columns: Columns = None,
    buckets: int = BUCKETS,
) -> DataFrame:
    """Count new rows in the baseline's buckets, returning `n_old` and `n_new` per column and bucket.

    `baseline_df` is the `histogram_rows` output for the same columns. Bucket -1 counts new values
    below the baseline minimum, and bucket `buckets` counts those above the baseline maximum.
    """
    sorted_buckets_sql = "array_sort(collect_list(struct(bucket, lower, n)))"
    ranges_df = baseline_df.groupBy("column_name", "position").agg(
        F.min("lower").alias("min"),
        F.max("upper").alias("max"),
        F.expr(f"slice({sorted_buckets_sql}.lower, 2, {buckets}) AS edges"),
        F.expr(f"{sorted_buckets_sql}.n AS old"),
    )
    baseline = materialize_lookup(ranges_df)
    new_counts_df = _count_in_buckets(
        unpivot_columns(df, columns), baseline, ["position"], buckets
    )
    buckets_df = _join_column_stats(baseline.table, new_counts_df).withColumn(
        "bucket", F.expr(f"explode(sequence(-1, {buckets}))")
    )
    new_count_sql = f"CASE bucket WHEN -1 THEN n_below WHEN {buckets} THEN n_above ELSE get(histogram, bucket) END"
    return buckets_df.selectExpr(
        "column_name",
        "bucket",
        "coalesce(get(old, bucket), 0) AS n_old",
        f"coalesce({new_count_sql}, 0) AS n_new",
    )


def compare_summaries(
    baseline_df: DataFrame, df: DataFrame, columns: Columns = None
) -> DataFrame:
    """Measure the drift of new rows from a baseline `summarize` result, in one scan.

    `shift` is the change in the mean, in baseline standard deviations. `n_below` and `n_above`
    count new values outside the baseline range.
    """
    renamed_columns = [
        f"{name} AS {name}_old" for name in ("n", "min", "max", "mean", "stddev")
    ]
    baseline = materialize_lookup(
        baseline_df.selectExpr("column_name", "position", *renamed_columns)
    )
    out_of_range_counts = [
        F.expr("count_if(value < min_old) AS n_below"),
        F.expr("count_if(value > max_old) AS n_above"),
    ]
    new_summary_df = _aggregate_summary(
        lookup_join(unpivot_columns(df, columns), baseline, ["position"]),
        ["position"],
        out_of_range_counts,
    )
    return _join_column_stats(baseline.table, new_summary_df).selectExpr(
        "column_name",
        "n_old",
        "coalesce(n, 0) AS n_new",
        "mean_old",
        "mean AS mean_new",
        "stddev_old",
        "stddev AS stddev_new",
        "try_divide(mean - mean_old, stddev_old) AS shift",
        "coalesce(n_below, 0) AS n_below",
        "coalesce(n_above, 0) AS n_above",
    )


def matrix_profile(df: DataFrame, column: str) -> DataFrame:
    """Compute moments and sign counts per array position; elements absent from short or null arrays count as missing."""
    summary_df = _aggregate_summary(
        explode_array_values(df, f"cast({column} AS array<double>)"), ["position"]
    )
    return summary_df.withColumn(
        "n_missing", df.groupBy().count().scalar() - F.col("n")
    )


def merge_profiles(profiles_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Merge the profiles of disjoint sets of rows into one overall profile, or one per group.

    Variances are combined using the formula of Chan, Golub and LeVeque (1979), which is numerically
    stable for large means. Use `bins` to merge histograms and `sketches` to merge quantiles.
    """
    column_window = Window.partitionBy(*by, *METADATA_COLUMNS)
    windowed_df = profiles_df.withColumns(
        {
            "least": F.min("min").over(column_window),
            "greatest": F.max("max").over(column_window),
            "centre": F.try_divide(
                F.sum(F.col("n") * F.col("mean")).over(column_window),
                F.sum("n").over(column_window),
            ),
        }
    )
    sum_squares_sql = "sum((n - 1) * coalesce(variance, 0) + n * pow(mean - centre, 2))"
    merged_df = windowed_df.groupBy(*by, *METADATA_COLUMNS).agg(
        *(F.sum(name).alias(name) for name in ("n", "n_missing", *SIGN_COUNTS)),
        F.min("min").alias("min"),
        F.max("max").alias("max"),
        F.max("centre").alias("mean"),
        F.expr(f"IF(sum(n) > 1, {sum_squares_sql} / (sum(n) - 1), NULL) AS variance"),
        F.expr("sum(IF(min = least, n_at_min, 0)) AS n_at_min"),
        F.expr("sum(IF(max = greatest, n_at_max, 0)) AS n_at_max"),
    )
    return _finalize_summary(merged_df).select(
        *by, *METADATA_COLUMNS, *MOMENTS, *SIGN_COUNTS, *EXTREME_COUNTS
    )


def _aggregate_summary(
    values_df: DataFrame, keys: Sequence[str], extra_aggregates: Sequence[Column] = ()
) -> DataFrame:
    aggregates = [
        "count(value) AS n",
        "count(*) - count(value) AS n_missing",
        "min(value) AS min",
        "max(value) AS max",
        "avg(value) AS mean",
        "var_samp(value) AS variance",
        "count_if(value = 0) AS n_zero",
        "count_if(value < 0) AS n_negative",
        "count_if(value > 0) AS n_positive",
        "count_if(value >= 0) AS n_nonnegative",
    ]
    return _finalize_summary(
        values_df.groupBy(*keys).agg(*map(F.expr, aggregates), *extra_aggregates)
    )


def _finalize_summary(summary_df: DataFrame) -> DataFrame:
    """Add `stddev` and remove the floating-point error that merging introduces for constant columns."""
    variance_sql = "IF(min = max AND n > 1, 0D, variance)"
    corrected_exprs = {
        "mean": "IF(min = max, min, mean)",
        "variance": variance_sql,
        "stddev": f"sqrt({variance_sql})",
    }
    return summary_df.withColumns(
        {name: F.expr(sql) for name, sql in corrected_exprs.items()}
    )


def _join_column_stats(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    """Left-join two statistics tables. Each has at most one row per column, so broadcasting is safe."""
    return left_df.join(F.broadcast(right_df), "position", "left")


def _with_summary(
    counts_df: DataFrame, summary: Lookup, keys: Sequence[str]
) -> DataFrame:
    count_columns = [name for name in counts_df.columns if name not in keys]
    return lookup_join(counts_df, summary, keys).select(
        *summary.table.columns, *count_columns
    )


def _count_in_buckets(
    values_df: DataFrame, ranges: Lookup, keys: Sequence[str], buckets: int
) -> DataFrame:
    """Compute histogram, out-of-range and min/max counts from each key's `min`, `max` and `edges`."""
    tail_counts = [
        f"count_if(value >= {lower_bound} AND value <= max)"
        for lower_bound in ["min", *(f"get(edges, {i})" for i in range(buckets - 1))]
    ]
    counts_sql = ", ".join(
        f"{count} - {next_count}"
        for count, next_count in zip(tail_counts, [*tail_counts[1:], 0])
    )
    aggregates = [
        "count_if(value < min) AS n_below",
        "count_if(value > max) AS n_above",
        "count_if(value = min) AS n_at_min",
        "count_if(value = max) AS n_at_max",
        f"slice(array({counts_sql}), 1, max(size(edges)) + 1) AS histogram",
    ]
    return (
        lookup_join(values_df, ranges, keys)
        .groupBy(*keys)
        .agg(*map(F.expr, aggregates))
    )
