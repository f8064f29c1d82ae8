"""Queries that parse, validate, clean and scale raw customer exports and unvalidated records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurelab.customers import (
    CLEAN_COLUMNS,
    CUSTOMER_RECIPE,
    FEATURES,
    LABEL,
    NUMERIC_FIELDS,
    SCHEMA,
)
from featurelab.operators import cleaning, examples, scaling, state_lists, validation
from featurelab.plans import exports
from featurelab.plans.retraining import BATCH_SIZE
from featurelab.queries.inputs import (
    load_clean_export,
    clean_records,
    read_export_lines,
    resolve_output_dir,
    read_customer_records,
    fit_records_scaling,
    load_training_set,
)
from featurelab.schema import get_field_title
from featurelab.sources.delimited import csv_sink, read_csv
from featurelab.sources.models import scaling_path
from featurelab.sources.storage import join, materialize

# Inclusive range of cleaned columns used as regression targets.
FIRST_TARGET = "balance"
LAST_TARGET = "num_of_products"

HIGH_CARDINALITY_FIELDS = ("customer_id", "surname")


def csv_scan_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each export line into 14 string fields, keeping the raw text of malformed lines."""
    return cleaning.split_lines(
        read_export_lines(spark, data_dir), SCHEMA.names
    ).selectExpr(
        "line_id",
        "well_formed",
        f"IF(well_formed, array({', '.join(SCHEMA.names)}), NULL) AS fields",
        "IF(well_formed, NULL, line) AS corrupt_line",
    )


def bind_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the schema's column names and types to the data lines, keeping out-of-domain values."""
    parsed_df = cleaning.split_lines(
        read_export_lines(spark, data_dir), SCHEMA.names
    ).filter("well_formed")
    data_lines_df = cleaning.drop_rows(
        parsed_df, F.col(SCHEMA[0].name) == get_field_title(SCHEMA[0])
    )
    return cleaning.bind_schema(
        data_lines_df.select("line_id", *SCHEMA.names), SCHEMA, keys=["line_id"]
    )


def domain_violation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations in the exports by field and rule, and report the first failing line for each."""
    return validation.violation_counts(
        CUSTOMER_RECIPE.check(read_export_lines(spark, data_dir)), "line_id"
    )


def record_domain_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored records that fail schema validation, with all their failure reasons."""
    invalid_df = cleaning.drop_rows(
        read_customer_records(spark, data_dir), CUSTOMER_RECIPE.is_valid()
    )
    return validation.validate_domains(invalid_df, SCHEMA).select(
        "record_id", "reasons"
    )


def quarantine_bad_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the accepted and quarantined export lines; return the quarantined lines with their failure reasons."""
    run_dir = resolve_output_dir(spark, output_dir, "quarantine")
    return exports.split_export(
        read_export_lines(spark, data_dir), CUSTOMER_RECIPE, run_dir
    ).quarantined


def export_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return line counts by validation status and the churn rate for each export file."""
    return exports.audit_files(
        read_export_lines(spark, data_dir), CUSTOMER_RECIPE
    ).withColumnRenamed("label_mean", "exit_rate")


def clean_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid export lines as 13 unscaled numeric columns."""
    return load_clean_export(spark, data_dir).select("line_id", *CLEAN_COLUMNS)


def encode_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode country, index gender and count the unknown categories in each record."""
    records_df = read_customer_records(spark, data_dir).withColumn(
        "n_present", F.expr("int(geography IS NOT NULL) + int(gender IS NOT NULL)")
    )
    country_columns = CUSTOMER_RECIPE.flag_columns("geography")
    unknown_count_sql = (
        f"n_present - int({country_columns[0]} IS NOT NULL) - int(gender IS NOT NULL)"
    )
    return CUSTOMER_RECIPE.encode(records_df).selectExpr(
        "record_id",
        *country_columns,
        "gender AS gender_index",
        f"{unknown_count_sql} AS n_unknown",
    )


def encode_long_state_lists(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a category index of all records' customer IDs and surnames, then encode the data lines from it alone."""
    path = join(resolve_output_dir(spark, output_dir, "states"), "states")
    category_index = state_lists.write_category_index(
        read_customer_records(spark, data_dir), HIGH_CARDINALITY_FIELDS, path
    )
    values_df = materialize(
        bind_schema(spark, data_dir).select("line_id", *HIGH_CARDINALITY_FIELDS)
    )
    encoded_df = state_lists.encode_with_category_index(
        values_df, category_index, HIGH_CARDINALITY_FIELDS
    ).drop(*HIGH_CARDINALITY_FIELDS)
    return encoded_df.withColumnRenamed("customer_id_index", "customer_index")


def grow_long_state_lists(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Index the records' customer IDs and surnames, append unseen values from the exports and return the index."""
    index_dir = join(resolve_output_dir(spark, output_dir, "growing-states"), "states")
    state_lists.extend_category_index(
        read_customer_records(spark, data_dir), HIGH_CARDINALITY_FIELDS, index_dir
    )
    return state_lists.extend_category_index(
        bind_schema(spark, data_dir), HIGH_CARDINALITY_FIELDS, index_dir
    )


def standardize_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each numeric field except the label to a z-score over all records, preserving nulls."""
    numeric_df = read_customer_records(spark, data_dir).select(
        "record_id", *NUMERIC_FIELDS
    )
    return scaling.standardize(numeric_df, exclude=["record_id", LABEL])


def reapply_stored_stats(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the stored records' scaling statistics, then standardize the scorable export lines using only those."""
    path = scaling_path(resolve_output_dir(spark, output_dir, "scaling"))
    scaling.save_scaling(spark, fit_records_scaling(spark, data_dir), path)
    scaled_df = scaling.standardize_with_stored_stats(
        CUSTOMER_RECIPE.clean_lines(
            read_export_lines(spark, data_dir), need_label=False
        ),
        path,
    )
    return scaled_df.select(
        "line_id", *FEATURES, CUSTOMER_RECIPE.known_label().alias(LABEL)
    )


def csv_sink_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all records to headerless CSV files and read them back."""
    records_df = read_customer_records(spark, data_dir).select(
        "record_id", *SCHEMA.names
    )
    path = join(resolve_output_dir(spark, output_dir, "export"), "records")
    csv_sink(records_df, path)
    return read_csv(spark, path, records_df.schema)


def customer_feature_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each customer's latest valid record, upsert the exports and return the table."""
    path = join(resolve_output_dir(spark, output_dir, "customers"), "customers")
    feature_table = exports.LatestValuesTable(
        spark, path, CUSTOMER_RECIPE, "customer_id"
    )
    feature_table.merge_records(read_customer_records(spark, data_dir))
    feature_table.merge_lines(read_export_lines(spark, data_dir))
    return feature_table.read()


def label_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid records as training examples with 12 standardized features and one label."""
    return load_training_set(spark, data_dir).examples("record_id")


def target_range_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the valid records into targets (balance and product count) and features (the remaining columns)."""
    records_df = clean_records(spark, data_dir).select("record_id", *CLEAN_COLUMNS)
    return examples.target_range_split(
        records_df, FIRST_TARGET, LAST_TARGET, keys=["record_id"]
    )


def minibatch_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each file's valid lines to consecutive mini-batches of 10."""
    valid_df = materialize(
        load_clean_export(spark, data_dir).select("line_id", "file_name")
    )
    return examples.assign_mini_batches(valid_df, BATCH_SIZE, "line_id", "file_name")


def churn_featurize_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the exports' standardized feature file, quarantined lines, data profile and scaling statistics."""
    run_dir = resolve_output_dir(spark, output_dir, "featurize")
    training_set = exports.featurize_table(
        read_export_lines(spark, data_dir), CUSTOMER_RECIPE, run_dir
    )
    return scaling.standardize(training_set.table, training_set.scaling)
