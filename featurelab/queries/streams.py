"""Streaming jobs that run until all available files in their source table are processed.

When restarted with the same `output_dir`, a query processes only new files and reuses the
scaling and model that it saved there on its first run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from featurelab.customers import CUSTOMER_RECIPE
from featurelab.operators.profiling import EXTREME_COUNTS
from featurelab.operators.scaling import Scaling
from featurelab.queries.inputs import (
    CHURN_MODEL,
    TEXT_MODEL,
    resolve_output_dir,
    fit_records_scaling,
)
from featurelab.sources.models import load_text_model
from featurelab.sources.tables import stream_table
from featurelab.streaming import exports, histograms, predictions, shards


def stream_featurize(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the feature table from streamed export lines, using the scaling fitted on the stored records."""
    lines_df = stream_table(spark, data_dir, "churn_lines")
    folder = resolve_output_dir(spark, output_dir, "features")
    return exports.featurize_lines(
        lines_df, CUSTOMER_RECIPE, _get_stream_scaling(spark, data_dir, folder), folder
    ).finish()


def stream_latest_score(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain each customer's latest churn score as export lines arrive."""
    lines_df = stream_table(spark, data_dir, "churn_lines")
    folder = resolve_output_dir(spark, output_dir, "latest-scores")
    network = exports.load_pinned_network(spark, folder, data_dir, CHURN_MODEL)
    scaling = _get_stream_scaling(spark, data_dir, folder)
    return exports.track_latest_scores(
        lines_df, CUSTOMER_RECIPE, "customer_id", network, scaling, folder
    ).finish()


def stream_daily_rejects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count the streamed export lines that fail schema validation, per day."""
    lines_df = stream_table(spark, data_dir, "churn_lines")
    folder = resolve_output_dir(spark, output_dir, "rejects")
    return exports.track_daily_rejects(lines_df, CUSTOMER_RECIPE, folder).finish()


def stream_running_profile(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain a running profile of the clean columns over all valid records ingested so far."""
    records_df = stream_table(spark, data_dir, "customer_records")
    folder = resolve_output_dir(spark, output_dir, "profile")
    profile_df = exports.track_profile(records_df, CUSTOMER_RECIPE, folder).finish()
    return profile_df.select(
        "column_name",
        "n",
        "min",
        "max",
        "mean",
        "stddev",
        "n_zero",
        "n_negative",
        *EXTREME_COUNTS,
    )


def stream_running_histograms(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain ten-bucket histograms of the clean columns over all valid records ingested so far."""
    records_df = stream_table(spark, data_dir, "customer_records")
    folder = resolve_output_dir(spark, output_dir, "histograms")
    clean_df = CUSTOMER_RECIPE.clean_records(records_df).select(*CUSTOMER_RECIPE.titles)
    histograms_df = histograms.track_histograms(
        clean_df, CUSTOMER_RECIPE.titles, folder
    ).finish()
    return histograms_df.select(
        "column_name", "bucket", "lower", "upper", "n", "n_total"
    )


def stream_continue_training(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train the churn classifier incrementally on streamed export lines and return the updated weights."""
    lines_df = stream_table(spark, data_dir, "churn_lines")
    folder = resolve_output_dir(spark, output_dir, "online-model")
    network = exports.load_pinned_network(spark, folder, data_dir, CHURN_MODEL)
    return exports.train_on_lines(
        lines_df,
        CUSTOMER_RECIPE,
        network,
        _get_stream_scaling(spark, data_dir, folder),
        folder,
    ).finish()


def stream_daily_eval(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute each served model's daily metrics from the deduplicated prediction log."""
    log_df = stream_table(spark, data_dir, "prediction_log")
    folder = resolve_output_dir(spark, output_dir, "daily-metrics")
    return predictions.track_daily_metrics(log_df, folder).finish()


def stream_score_quantiles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate each served model's score quantiles, to detect drift before labels are available."""
    log_df = stream_table(spark, data_dir, "prediction_log")
    folder = resolve_output_dir(spark, output_dir, "score-quantiles")
    return predictions.track_score_quantiles(log_df, folder).finish()


def stream_pair_and_score(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join each data line to its label line once both have arrived, and score it with the text model."""
    lines_df = stream_table(spark, data_dir, "shard_lines")
    folder = resolve_output_dir(spark, output_dir, "pairs")
    return shards.pair_and_score(
        lines_df, load_text_model(spark, data_dir, TEXT_MODEL), folder
    ).finish()


def _get_stream_scaling(spark: SparkSession, data_dir: str, folder: str) -> Scaling:
    return exports.load_or_fit_scaling(
        spark, folder, lambda: fit_records_scaling(spark, data_dir)
    )
