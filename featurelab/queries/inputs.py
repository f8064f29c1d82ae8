"""Input loaders shared across queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from featurelab.customers import CUSTOMER_RECIPE, FEATURES, LABEL
from featurelab.operators.examples import TrainingSet
from featurelab.operators.scaling import Scaling
from featurelab.sources.growing import IncrementalTable
from featurelab.sources.storage import new_scratch_path
from featurelab.sources.tables import SCHEMAS, read_table, table_path

CHURN_MODEL = "churn_mlp"
LINEAR_CHURN_MODEL = "churn_linear"
WIDE_MODEL = "wide_mlp"
TEXT_MODEL = "text_bigram"


def read_customer_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored customer records, which are typed but not validated."""
    return read_table(spark, data_dir, "customer_records")


def read_export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the newer customer exports as raw lines."""
    return read_table(spark, data_dir, "churn_lines")


def clean_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned columns of the valid stored records, with their IDs and timestamps."""
    return CUSTOMER_RECIPE.clean_records(read_customer_records(spark, data_dir))


def load_incremental_records(spark: SparkSession, data_dir: str) -> IncrementalTable:
    """Return the same rows as `clean_records` for incremental, file-by-file ingestion."""
    table_name = "customer_records"
    return IncrementalTable(
        spark,
        table_path(data_dir, table_name),
        SCHEMAS[table_name],
        CUSTOMER_RECIPE.clean_records,
    )


def load_clean_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned columns of the valid export lines, with their IDs, file names and timestamps."""
    return CUSTOMER_RECIPE.clean_lines(read_export_lines(spark, data_dir))


def load_training_set(spark: SparkSession, data_dir: str) -> TrainingSet:
    """Build a training set from the valid stored records, with scaling fitted on the same records."""
    return TrainingSet.fit(clean_records(spark, data_dir), FEATURES, LABEL)


def fit_records_scaling(spark: SparkSession, data_dir: str) -> Scaling:
    """Compute each feature's mean and standard deviation over the valid stored records."""
    return load_training_set(spark, data_dir).scaling


def resolve_output_dir(
    spark: SparkSession, output_dir: str | None, purpose: str
) -> str:
    """Return `output_dir` if provided, otherwise a new path in the shared scratch directory."""
    return str(output_dir) if output_dir else new_scratch_path(spark, purpose)
