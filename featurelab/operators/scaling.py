"""Z-score standardization: fit, save and apply column means and sample standard deviations."""

from __future__ import annotations

from collections.abc import Callable, Collection, Hashable, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, NumericType

from featurelab.functions.sqltext import finite_or_null, sql_literal, quoted
from featurelab.operators.cleaning import require_columns
from featurelab.sources.storage import create_arrow_table, write_small_table

SCALING_SCHEMA = (
    "column_name string, position int, n bigint, mean double, stddev double"
)
MAX_GROUPS = 10_000


class ColumnStats(NamedTuple):
    """The count, mean and sample standard deviation of a column's finite values."""

    n: int
    mean: float | None
    stddev: float | None


Scaling = dict[str, ColumnStats]
UNFITTED = ColumnStats(0, None, None)


def numeric_columns(df: DataFrame, exclude: Collection[str] = ()) -> list[str]:
    """Return the names of the numeric columns, in schema order."""
    numeric_names = (
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    )
    return [name for name in numeric_names if name not in exclude]


def fit_scaling(df: DataFrame, columns: Sequence[str]) -> Scaling:
    """Compute scaling statistics from each column's finite values, in one pass that collects a single row."""
    return _build_scaling(
        df.agg(*_scaling_aggregates(df, columns)).collect()[0], columns
    )


def fit_scalings(
    df: DataFrame, columns: Sequence[str], by: str
) -> dict[Hashable, Scaling]:
    """Compute scaling statistics per group in one pass, for a low-cardinality key such as month or fold."""
    rows = df.groupBy(by).agg(*_scaling_aggregates(df, columns)).take(MAX_GROUPS + 1)
    if len(rows) > MAX_GROUPS:
        raise ValueError(f"Column {by} has more than {MAX_GROUPS} groups to fit")
    return {row[0]: _build_scaling(row[1:], columns) for row in rows}


def merge_scalings(scalings: Sequence[Scaling], columns: Sequence[str]) -> Scaling:
    """Merge scaling statistics fitted on disjoint sets of rows."""
    merged = dict.fromkeys(columns, UNFITTED)
    for name in columns:
        if partials := [scaling[name] for scaling in scalings if scaling[name].n]:
            # Center on one partial mean so that a constant column's standard deviation stays exactly 0.
            n, reference_mean = sum(stats.n for stats in partials), partials[0].mean
            mean = (
                reference_mean
                + sum(stats.n * (stats.mean - reference_mean) for stats in partials) / n
            )
            sum_squares = sum(
                (s.n - 1) * (s.stddev or 0.0) ** 2 + s.n * (s.mean - mean) ** 2
                for s in partials
            )
            merged[name] = ColumnStats(
                n, mean, (sum_squares / (n - 1)) ** 0.5 if n > 1 else None
            )
    return merged


def fitted_rows(scaling: Scaling) -> int:
    """Return the number of rows used to fit `scaling`, assuming they had no missing values."""
    return max(stats.n for stats in scaling.values())


def standardize(
    df: DataFrame, scaling: Scaling | None = None, exclude: Collection[str] = ()
) -> DataFrame:
    """Replace columns with their z-scores. If `scaling` is None, fit all numeric columns not in `exclude`.

    A column with a zero or undefined standard deviation becomes 0. Null, NaN and infinite values
    become null. The statistics are inlined as literals, so applying them is a single projection
    that also works on streaming DataFrames.
    """
    if scaling is None:
        scaling = fit_scaling(df, numeric_columns(df, exclude))
    z_scores = {
        name: z_score
        for name, z_score in _z_scores(df, scaling).items()
        if name not in exclude
    }
    return df.selectExpr(
        *(
            f"{z_scores.get(name, quoted(name))} AS {quoted(name)}"
            for name in df.columns
        )
    )


def with_features(
    df: DataFrame, scaling: Scaling, output_column: str = "features"
) -> DataFrame:
    """Add an array of z-scores in the column order of `scaling`, leaving the input columns unchanged."""
    return df.withColumn(
        output_column, F.expr(f"array({', '.join(_z_scores(df, scaling).values())})")
    )


def standardizer(scaling: Scaling | None) -> Callable[[np.ndarray], np.ndarray]:
    """Return an executor-side `standardize` for matrices with one row per feature; a no-op if `scaling` is None."""
    if scaling is None:
        return lambda values: values
    means = np.array([[stats.mean or 0.0] for stats in scaling.values()])
    # Dividing by infinity maps zero-variance features to 0.
    stddevs = np.array([[stats.stddev or np.inf] for stats in scaling.values()])
    return lambda values: (values - means) / stddevs


def save_scaling(spark: SparkSession, scaling: Scaling, path: str) -> None:
    """Write scaling statistics as a table with one row per column."""
    rows = [
        (name, position, *stats)
        for position, (name, stats) in enumerate(scaling.items())
    ]
    write_small_table(spark, create_arrow_table(rows, SCALING_SCHEMA), path)


def load_scaling(spark: SparkSession, path: str) -> Scaling:
    """Read saved scaling statistics. Also accepts a saved profile, which contains the same columns."""
    rows = spark.read.schema(SCALING_SCHEMA).parquet(path).collect()
    rows.sort(key=lambda row: row.position)
    return {row.column_name: ColumnStats(row.n, row.mean, row.stddev) for row in rows}


def standardize_with_stored_stats(
    df: DataFrame, stats_path: str, exclude: Collection[str] = ()
) -> DataFrame:
    """Standardize new rows with stored statistics, without refitting."""
    return standardize(df, load_scaling(df.sparkSession, stats_path), exclude)


def _z_scores(df: DataFrame, scaling: Scaling) -> dict[str, str]:
    require_columns(df, scaling)
    z_scores = {}
    for name, stats in scaling.items():
        value_sql = _finite_value_sql(df, name)
        if stats.stddev:
            z_scores[name] = (
                f"({value_sql} - {sql_literal(stats.mean)}) / {sql_literal(stats.stddev)}"
            )
        else:
            z_scores[name] = f"IF({value_sql} IS NULL, NULL, 0D)"
    return z_scores


def _finite_value_sql(df: DataFrame, name: str) -> str:
    is_integral = isinstance(df.schema[name].dataType, IntegralType)
    return f"double({quoted(name)})" if is_integral else finite_or_null(quoted(name))


def _scaling_aggregates(df: DataFrame, columns: Sequence[str]) -> list[Column]:
    require_columns(df, columns)
    value_exprs = [_finite_value_sql(df, name) for name in columns]
    return [
        F.expr(f"struct(count({v}), avg({v}), stddev({v}), min({v}), max({v}))")
        for v in value_exprs
    ]


def _build_scaling(statistics: Sequence[Row], columns: Sequence[str]) -> Scaling:
    scaling = {}
    for name, (n, mean, stddev, min_value, max_value) in zip(columns, statistics):
        # Merging partial sums can leave a constant column with a standard deviation of 1e-17 instead of 0.
        if n > 1 and min_value == max_value:
            mean, stddev = min_value, 0.0
        scaling[name] = ColumnStats(n, mean, stddev)
    return scaling
