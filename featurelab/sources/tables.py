"""Schemas and readers for the standard input tables, stored as `<data_dir>/<name>.parquet` files or directories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from featurelab.sources.storage import join

SCHEMAS = {
    "customer_records": """
        record_id bigint, extract_id bigint, updated_at timestamp, row_no string,
        customer_id string, surname string, credit_score int, geography string, gender string,
        age int, tenure int, balance double, num_of_products int, has_cr_card int,
        is_active_member int, estimated_salary double, exited int""",
    "churn_lines": "line_id bigint, file_name string, exported_at timestamp, line string",
    "token_examples": "example_id bigint, split string, tokens array<int>, label int",
    "shard_lines": "path string, line_no bigint, written_at timestamp, line string",
    "prediction_log": """
        prediction_id bigint, release_name string, customer_id string, scored_at timestamp,
        scores array<double>, labels array<int>""",
    "model_layers": """
        model_name string, layer int, kind string, n_in int, n_out int, activation string""",
    "model_weights": """
        model_name string, layer int, param string, row_index int, weights array<double>""",
    "token_embeddings": "token bigint, vector array<double>",
}

FILES_PER_BATCH = 1_000

# By default Spark skips files more than a week older than the latest file seen, which would miss backfills.
UNLIMITED_FILE_AGE = "365000d"


def table_path(data_dir: str, name: str) -> str:
    return join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table using its schema in `SCHEMAS`, or infer the schema if it is not listed."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(table_path(data_dir, name))


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read a standard table as a stream, processing each file once on arrival regardless of its age."""
    # The file source rejects a path to a single file, but accepts a glob that matches one.
    glob_pattern = join(data_dir, f"{{{name}.parquet}}")
    reader = spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge=UNLIMITED_FILE_AGE
    )
    return reader.schema(SCHEMAS[name]).parquet(glob_pattern)
