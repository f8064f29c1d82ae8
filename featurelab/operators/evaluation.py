"""Evaluate binary classifiers at a single threshold, across all thresholds, and by score bucket.

The operators expect one row per prediction, with a `score` in [0, 1] and a `label` of 0 or 1;
`explode_score_label_pairs` builds these rows from a prediction log. Partial aggregation before the
shuffle prevents task skew when one model serves most of the traffic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from featurelab.functions.metrics import (
    COUNT_COLUMNS,
    THRESHOLD,
    confusion_counts,
    log_loss,
    ratio_metrics,
)
from featurelab.functions.totals import MetricTotals
from featurelab.operators.lookups import lookup_join, materialize_lookup
from featurelab.operators.ordering import running_totals
from featurelab.operators.sketches import level_name, sketch_quantiles, build_sketches
from featurelab.sources.storage import create_local_df, materialize


def explode_score_label_pairs(
    log_df: DataFrame, passthrough_columns: Sequence[str]
) -> DataFrame:
    """Explode `scores` and `labels` into one row per valid pair, with `output`, `score` and `label`.

    Rows with mismatched array lengths are dropped. An invalid pair is dropped without affecting the others.
    """
    exploded_df = log_df.filter("size(scores) = size(labels)").selectExpr(
        *passthrough_columns, "labels", "posexplode(scores) AS (output, score)"
    )
    pairs_df = exploded_df.selectExpr(
        *passthrough_columns, "output", "score", "labels[output] AS label"
    )
    return pairs_df.filter("score BETWEEN 0 AND 1 AND label IN (0, 1)")


def compute_binary_metrics(
    scored_df: DataFrame,
    by: Sequence[str] = (),
    label: str = "label",
    threshold: float = THRESHOLD,
    extra: Sequence[Column] = (),
) -> DataFrame:
    """Compute confusion counts, accuracy, precision, recall, F1 and any `extra` aggregates per group."""
    counts_df = scored_df.groupBy(*by).agg(
        *confusion_counts("score", label, threshold), *extra
    )
    extra_names = counts_df.columns[len(by) + len(COUNT_COLUMNS) :]
    return counts_df.select(*by, *COUNT_COLUMNS, *ratio_metrics(), *extra_names)


def mean_loss(label: str = "label") -> Column:
    """Return the mean log loss as `loss`, for the `extra` argument of `compute_binary_metrics`."""
    return F.avg(log_loss("logit", label)).alias("loss")


def metrics_table(
    spark: SparkSession, rows: Sequence[tuple[Sequence, MetricTotals]], key_schema: str
) -> DataFrame:
    """Convert totals from training passes to a DataFrame of the `key_schema` columns, metrics and `loss`."""
    schema = ", ".join(
        [key_schema, *(f"{name} bigint" for name in COUNT_COLUMNS), "loss double"]
    )
    counts_df = create_local_df(
        spark, [(*key, *totals.counts, totals.loss) for key, totals in rows], schema
    )
    return counts_df.select(*counts_df.columns[:-1], *ratio_metrics(), "loss")


def threshold_sweep(
    scored_df: DataFrame, by: Sequence[str], steps: int = 100
) -> DataFrame:
    """Compute metrics at each threshold `step` / `steps` from a single histogram of the scores."""
    max_exceeded_step = _max_threshold_step("<", steps)
    buckets_df = _bucket_counts(scored_df, by, max_exceeded_step, -1, steps)
    window = Window.partitionBy(*by or [F.lit(0)]).orderBy("bucket")
    above_threshold = window.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    at_or_below_threshold = window.rowsBetween(Window.unboundedPreceding, -1)
    n_positive = F.col("n_positive")
    n_negative = F.col("n") - F.col("n_positive")
    confusion_df = buckets_df.select(
        *by,
        F.col("bucket").alias("step"),
        F.sum(n_positive).over(above_threshold).alias("tp"),
        F.sum(n_negative).over(above_threshold).alias("fp"),
        F.sum(n_negative).over(at_or_below_threshold).alias("tn"),
        F.sum(n_positive).over(at_or_below_threshold).alias("fn"),
    )
    totals_df = confusion_df.filter("step >= 0").withColumn(
        "n", F.expr("tp + fp + tn + fn")
    )
    return totals_df.select(*by, "step", *COUNT_COLUMNS, *ratio_metrics())


def calibration(
    scored_df: DataFrame, by: Sequence[str], n_buckets: int = 10
) -> DataFrame:
    """Compute the mean score and positive rate per equal-width score bucket, including empty buckets."""
    bucket = F.least(_max_threshold_step("<=", n_buckets), F.lit(n_buckets - 1))
    return _bucket_counts(scored_df, by, bucket, 0, n_buckets - 1).selectExpr(
        *by,
        "bucket",
        "n",
        "n_positive",
        "try_divide(score_sum, n) AS mean_score",
        "try_divide(n_positive, n) AS positive_rate",
    )


def roc_auc(scored_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the exact area under the ROC curve, counting ties as 0.5.

    A distributed running total gives the number of negatives ranked below the positives at each
    distinct score, which avoids a pairwise join.
    """
    score_counts_df = scored_df.groupBy(*by, "score").agg(
        F.expr("count_if(label = 1) AS positives"),
        F.expr("count_if(label = 0) AS negatives"),
    )
    measures = {"negatives": (F.sum, F.col("negatives"))}
    cumulative_df = running_totals(
        materialize(score_counts_df), by, ["score"], measures
    )
    u_statistic = "sum(positives * (coalesce(negatives_before, 0) + negatives / 2D))"
    return cumulative_df.groupBy(*by).agg(
        F.sum("positives").alias("n_positive"),
        F.sum("negatives").alias("n_negative"),
        F.expr(
            f"try_divide({u_statistic}, double(sum(positives)) * sum(negatives)) AS auc"
        ),
    )


def quantile_cutoff(
    scored_df: DataFrame,
    by: Sequence[str],
    level: float = 0.9,
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate a score cutoff at quantile `level`, then compute exact precision and recall for scores above it."""
    values_df = scored_df.select(*by, F.col("score").alias("value"))
    quantiles_df = sketch_quantiles(build_sketches(values_df, by, rank_error), [level])
    # Sketches are non-deterministic, so materialize the cutoffs before computing counts against them.
    cutoffs = materialize_lookup(
        quantiles_df.select(*by, F.col(level_name(level)).alias("cutoff"))
    )
    counts_df = (
        lookup_join(scored_df, cutoffs, by)
        .groupBy(*by, "cutoff")
        .agg(
            F.expr("count(*) AS n"),
            F.expr("count_if(label = 1) AS n_positive"),
            F.expr("count_if(score > cutoff) AS n_flagged"),
            F.expr("count_if(score > cutoff AND label = 1) AS tp"),
        )
    )
    return counts_df.selectExpr(
        *by,
        "n",
        "n_positive",
        "cutoff",
        "n_flagged",
        "tp",
        "try_divide(tp, n_flagged) AS precision",
        "try_divide(tp, n_positive) AS recall",
    )


def _max_threshold_step(comparison: str, steps: int) -> Column:
    """Return the largest k for which `k / steps <comparison> score` holds in double precision.

    Flooring score * steps is subject to floating-point error: 0.29 * 100 is just under 29.
    """
    nearest_step = f"int(rint(score * {steps}))"
    return F.expr(
        f"{nearest_step} - IF({nearest_step} / {steps}D {comparison} score, 0, 1)"
    )


def _bucket_counts(
    scored_df: DataFrame, by: Sequence[str], bucket: Column, first: int, last: int
) -> DataFrame:
    """Compute `n`, `n_positive` and `score_sum` per group for every bucket from `first` to `last`."""
    counts_df = scored_df.groupBy(*by, bucket.alias("bucket")).agg(
        F.expr(
            "struct(count(*) AS n, count_if(label = 1) AS positives, sum(score) AS total) AS found"
        )
    )
    # Each group's map is bounded: it has at most one entry per bucket.
    maps_df = counts_df.groupBy(*by).agg(
        F.expr("map_from_entries(collect_list(struct(bucket, found))) AS filled")
    )
    all_buckets_df = maps_df.selectExpr(
        *by, "filled", f"explode(sequence({first}, {last})) AS bucket"
    )
    return all_buckets_df.selectExpr(
        *by,
        "bucket",
        "coalesce(try_element_at(filled, bucket).n, 0) AS n",
        "coalesce(try_element_at(filled, bucket).positives, 0) AS n_positive",
        "try_element_at(filled, bucket).total AS score_sum",
    )
