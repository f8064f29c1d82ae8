"""Queries that score data with the saved classifiers and evaluate them on labelled rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurelab.customers import CLEAN_COLUMNS, CUSTOMER_RECIPE, FEATURES, LABEL
from featurelab.functions.sqltext import INFINITY
from featurelab.operators import tokens
from featurelab.operators.evaluation import compute_binary_metrics, mean_loss
from featurelab.operators.scaling import fit_scaling, save_scaling
from featurelab.operators.scoring import score_outputs
from featurelab.operators.shards import (
    LINE_KEYS,
    SHARD_KEYS,
    join_labels,
    filter_valid_pairs,
)
from featurelab.plans import scoring
from featurelab.queries.inputs import (
    CHURN_MODEL,
    LINEAR_CHURN_MODEL,
    TEXT_MODEL,
    WIDE_MODEL,
    load_clean_export,
    read_export_lines,
    resolve_output_dir,
    read_customer_records,
    fit_records_scaling,
    load_training_set,
)
from featurelab.sources.models import load_network, load_text_model, scaling_path
from featurelab.sources.storage import materialize
from featurelab.sources.tables import read_table

TOP_CUSTOMERS = 100


def score_dense(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's churn score and prediction; both are null if the record cannot be scored."""
    scored_df = _score_records(
        spark,
        data_dir,
        read_customer_records(spark, data_dir).withColumn(
            "scorable", CUSTOMER_RECIPE.is_scorable()
        ),
    )
    output_cols = [
        F.when(F.col("scorable"), F.col(name)).alias(name)
        for name in ("score", "predicted")
    ]
    return scored_df.select("record_id", *output_cols)


def score_wide_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the wide model's three output scores for each complete vector of 64 finite values."""
    network = load_network(spark, data_dir, WIDE_MODEL)
    # Spark sorts NaN above infinity, so the upper bound also excludes NaN. Vectors containing nulls are not scored.
    is_finite = (
        f"array_min(embedding) > -{INFINITY} AND array_max(embedding) < {INFINITY}"
    )
    vectors_df = read_table(spark, data_dir, "embeddings").filter(is_finite)
    return score_outputs(vectors_df, network, "embedding").select(
        "vec_id", "output", "score", "predicted"
    )


def score_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each token example's score and prediction; both are null unless all its tokens are in the vocabulary."""
    model = load_text_model(spark, data_dir, TEXT_MODEL)
    scored_df = tokens.score_tokens(
        read_table(spark, data_dir, "token_examples"), model, ["example_id"]
    )
    return scored_df.select("example_id", "score", "predicted")


def score_new_exports_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the scaling fitted on stored records, score the exports with it, and write scores and quarantined lines."""
    scores_dir = resolve_output_dir(spark, output_dir, "scores")
    save_scaling(spark, fit_records_scaling(spark, data_dir), scaling_path(scores_dir))
    lines_df = read_export_lines(spark, data_dir)
    network = load_network(spark, data_dir, CHURN_MODEL)
    return scoring.score_export(
        lines_df,
        CUSTOMER_RECIPE,
        network,
        scaling_path(scores_dir),
        scores_dir,
        keep=["customer_id"],
    )


def eval_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the churn classifier's metrics, loss and mean score by country and gender."""
    valid_df = read_customer_records(spark, data_dir).filter(CUSTOMER_RECIPE.is_valid())
    scored_df = _score_records(
        spark,
        data_dir,
        valid_df.selectExpr("*", "geography AS country", "gender AS gender_name"),
    )
    extra_aggs = [mean_loss(LABEL), F.avg("score").alias("mean_score")]
    metrics_df = compute_binary_metrics(
        scored_df, ["country", "gender_name"], LABEL, extra=extra_aggs
    )
    return metrics_df.withColumnsRenamed(
        {"country": "geography", "gender_name": "gender"}
    )


def compare_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and mean absolute score difference of the two churn models, by label and prediction pair."""
    model_names = {"mlp": CHURN_MODEL, "linear": LINEAR_CHURN_MODEL}
    networks = {
        alias: load_network(spark, data_dir, name)
        for alias, name in model_names.items()
    }
    return scoring.compare_models(load_training_set(spark, data_dir), networks)


def refit_vs_stored_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare churn metrics on the exports with scaling fitted on the exports versus the stored records."""
    clean_df = materialize(load_clean_export(spark, data_dir).select(*CLEAN_COLUMNS))
    scalings = {
        "refit": fit_scaling(clean_df, FEATURES),
        "stored": fit_records_scaling(spark, data_dir),
    }
    return scoring.compare_scalings(
        clean_df, LABEL, load_network(spark, data_dir, CHURN_MODEL), scalings
    )


def top_risk_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 non-churned customers per country, ranked by the score of their latest scorable record."""
    scorable_df = read_customer_records(spark, data_dir).filter(
        CUSTOMER_RECIPE.is_scorable()
    )
    encoded_df = CUSTOMER_RECIPE.encode(
        scorable_df.withColumn("country", F.col("geography"))
    )
    network = load_network(spark, data_dir, CHURN_MODEL)
    scaling = fit_records_scaling(spark, data_dir)
    ranked_df = scoring.top_risks(
        encoded_df, "customer_id", LABEL, "country", network, scaling, TOP_CUSTOMERS
    )
    return ranked_df.withColumnRenamed("country", "geography")


def text_eval_by_shard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the text classifier's metrics and loss per valid shard, to detect mislabelled batches."""
    model = load_text_model(spark, data_dir, TEXT_MODEL)
    examples_df = filter_valid_pairs(
        join_labels(read_table(spark, data_dir, "shard_lines"), model.vocabulary)
    )
    return compute_binary_metrics(
        tokens.score_tokens(examples_df, model, LINE_KEYS),
        SHARD_KEYS,
        extra=[mean_loss()],
    )


def _score_records(spark: SparkSession, data_dir: str, rows: DataFrame) -> DataFrame:
    """Encode typed records and add their churn score, using the scaling fitted on the stored records."""
    network = load_network(spark, data_dir, CHURN_MODEL)
    return scoring.score_rows(
        CUSTOMER_RECIPE.encode(rows), network, fit_records_scaling(spark, data_dir)
    )
