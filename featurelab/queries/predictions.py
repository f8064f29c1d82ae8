"""Queries that evaluate served models from the prediction log, by release and output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from featurelab.operators import evaluation
from featurelab.sources.storage import materialize
from featurelab.sources.tables import read_table

MODEL_OUTPUT_KEYS = ["release_name", "output"]


def binary_eval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix, accuracy, precision, recall and F1, treating scores above 0.5 as positive."""
    return evaluation.compute_binary_metrics(
        _read_score_label_pairs(spark, data_dir), MODEL_OUTPUT_KEYS
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute classification metrics at each threshold from 0 to 100 `percent`, for choosing an operating point."""
    return evaluation.threshold_sweep(
        _read_score_label_pairs(spark, data_dir), MODEL_OUTPUT_KEYS
    ).withColumnRenamed("step", "percent")


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact area under the ROC curve."""
    return evaluation.roc_auc(
        _read_score_label_pairs(spark, data_dir), MODEL_OUTPUT_KEYS
    )


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean score and observed positive rate for each of 10 score buckets."""
    return evaluation.calibration(
        _read_score_label_pairs(spark, data_dir), MODEL_OUTPUT_KEYS
    )


def top_decile_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate 90th-percentile score and the exact precision and recall at that threshold."""
    return evaluation.quantile_cutoff(
        materialize(_read_score_label_pairs(spark, data_dir)),
        MODEL_OUTPUT_KEYS,
        level=0.9,
    )


def _read_score_label_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and deduplicate each prediction's valid score-label pairs.

    Duplicate log rows are exact copies, so `distinct` is sufficient.
    """
    pairs_df = evaluation.explode_score_label_pairs(
        read_table(spark, data_dir, "prediction_log"), ["prediction_id", "release_name"]
    )
    return pairs_df.distinct().drop("prediction_id")
