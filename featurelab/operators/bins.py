"""Mergeable histograms, stored as summaries of bins with power-of-two widths.

A column's bins are at most 1/1,024 of its range wide and aligned to multiples of their width. As the
range grows the width doubles, and every old bin falls entirely within one new bin. A merged summary is
therefore identical to one computed over all the values, regardless of load order, and never has more
than about 2,048 rows per column. Each row holds a bin's count `n` and its `least` and `greatest` values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from featurelab.operators.columns import Columns, unpivot_columns, add_column_metadata
from featurelab.operators.lookups import lookup_join, materialize_lookup
from featurelab.operators.profiling import BUCKETS, histogram_rows, interior_edges

RANGE_BITS = 10
COLUMN_KEYS = ["column_name", "position"]
BIN_COLUMNS = ["least", "greatest", "n"]
SUMMARY_SCHEMA = (
    "column_name string, position int, least double, greatest double, n bigint"
)

# Bins are never narrower than the spacing of doubles at the column's magnitude, so the bin index fits in 64 bits.
BIN_WIDTH_SQL = f"""pow(2, greatest(floor(log2(max / 2 - min / 2)) + 1 - {RANGE_BITS},
                            floor(log2(greatest(abs(min), abs(max)))) - 54, -1074))"""


def bin_summary(
    df: DataFrame, columns: Columns = None, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the bins for each group and column in two scans. Null, NaN and infinite values are excluded."""
    values = unpivot_columns(df, columns, by).filter("value IS NOT NULL")
    keys = [*by, "position"]
    ranges = values.groupBy(*keys).agg(
        F.min("value").alias("min"), F.max("value").alias("max")
    )
    widths = materialize_lookup(
        ranges.select(*keys, F.expr(BIN_WIDTH_SQL).alias("width"))
    )
    singleton_bins = lookup_join(values, widths, keys).selectExpr(
        "*", "value AS least", "value AS greatest", "1 AS n"
    )
    return (
        add_column_metadata(_aggregate_bins(singleton_bins, keys), df, columns, by)
        .filter("n > 0")
        .select(*by, *COLUMN_KEYS, *BIN_COLUMNS)
    )


def merge_bins(summaries: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Merge the summaries of disjoint sets of rows into one overall summary, or one per group."""
    return _aggregate_bins(
        _with_range(summaries, by).withColumn("width", F.expr(BIN_WIDTH_SQL)),
        [*by, *COLUMN_KEYS],
    )


def bucket_counts(
    summary: DataFrame, by: Sequence[str] = (), buckets: int = BUCKETS
) -> DataFrame:
    """Convert a summary to `histogram_rows`, with each histogram's exact total as `n_total`.

    Bucket edges are exact. Each bin is assigned to the bucket of its minimum value, so only values within
    one bin width above an edge can be counted one bucket too low; with ten buckets, under 1% of a bucket's width.
    """
    bins_with_edges = _with_range(summary, by).withColumn(
        "edges", interior_edges(buckets)
    )
    bucket_sql = " + ".join(
        [
            "0",
            *(
                f"coalesce(int(least >= get(edges, {i})), 0)"
                for i in range(buckets - 1)
            ),
        ]
    )
    counts_sql = ", ".join(
        f"sum(IF(bucket = {bucket_index}, n, 0))" for bucket_index in range(buckets)
    )
    histograms = bins_with_edges.withColumn("bucket", F.expr(bucket_sql)).groupBy(
        *by, *COLUMN_KEYS, "min", "max"
    )
    histograms = histograms.agg(
        F.sum("n").alias("n_total"), F.expr(f"array({counts_sql}) AS counts")
    )
    histograms = histograms.withColumn("edges", interior_edges(buckets))
    histograms = histograms.selectExpr(
        "*", "n_total AS n", "slice(counts, 1, size(edges) + 1) AS histogram"
    )
    return histogram_rows(histograms, keep=[*by, "n_total"])


def _with_range(bins: DataFrame, by: Sequence[str]) -> DataFrame:
    column_window = Window.partitionBy(*by, *COLUMN_KEYS)
    return bins.withColumns(
        {
            "min": F.min("least").over(column_window),
            "max": F.max("greatest").over(column_window),
        }
    )


def _aggregate_bins(bins: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate rows with `BIN_COLUMNS` into bins sized by their `width` column."""
    grouped = bins.groupBy(*keys, F.floor(F.col("least") / F.col("width")))
    agg_exprs = (
        F.min("least").alias("least"),
        F.max("greatest").alias("greatest"),
        F.sum("n").alias("n"),
    )
    return grouped.agg(*agg_exprs).select(*keys, *BIN_COLUMNS)
