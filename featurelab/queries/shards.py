"""Queries that read, validate and write the token examples used to train the text classifier."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurelab.operators import shards
from featurelab.operators.lookups import lookup_join, materialize_lookup_to_disk
from featurelab.operators.tokens import find_invalid_examples
from featurelab.plans.halves import BucketedShardTables
from featurelab.plans.text import export_shards, store_examples
from featurelab.queries.inputs import resolve_output_dir
from featurelab.sources.models import vocabulary_size
from featurelab.sources.storage import join, write_table
from featurelab.sources.tables import read_table

# Evaluation reads the held-out shards from 0 to this number, inclusive.
LAST_EVALUATION_SHARD = 781

WEEK_MICROS = 7 * 86_400 * 10**6


def matrix_shard_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every numeric row in the data and label files, with its split, shard and line number."""
    return shards.matrix_rows(read_table(spark, data_dir, "shard_lines"))


def split_select(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the evaluation data rows in read order, and record any missing shards in `missing_shards`."""
    split_args = (
        read_table(spark, data_dir, "shard_lines"),
        "test",
        "data",
        LAST_EVALUATION_SHARD,
    )
    write_table(
        shards.missing_shards(*split_args),
        join(resolve_output_dir(spark, output_dir, "split"), "missing_shards"),
    )
    return shards.select_split(*split_args)


def shard_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each shard's status, row widths, invalid cell count and the number of shards missing directly before it."""
    return shards.audit_shards(read_table(spark, data_dir, "shard_lines"))


def pair_shard_labels(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the valid examples from valid shards to one typed table, and quarantine the rest."""
    lines_df = read_table(spark, data_dir, "shard_lines")
    examples_dir = resolve_output_dir(spark, output_dir, "examples")
    return store_examples(
        lines_df, _read_vocabulary_size(spark, data_dir), examples_dir
    ).examples


def pair_stored_halves(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write data and label rows to bucketed tables, and join them into valid examples without a shuffle."""
    bucketed_tables = BucketedShardTables(
        spark, resolve_output_dir(spark, output_dir, "halves")
    )
    for kind in shards.KINDS:
        bucketed_tables.store(kind, read_table(spark, data_dir, "shard_lines"))
    return shards.filter_valid_pairs(
        bucketed_tables.pairs(_read_vocabulary_size(spark, data_dir))
    )


def pair_updated_halves(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the data and label tables as of a week before the latest line, upsert files changed since, and join the tables."""
    lines_df = read_table(spark, data_dir, "shard_lines")
    written_at_micros = F.unix_micros("written_at")
    is_recent = (
        written_at_micros
        > (lines_df.agg(F.max(written_at_micros)).first()[0] or 0) - WEEK_MICROS
    )
    changed_df = lookup_join(
        lines_df,
        materialize_lookup_to_disk(
            lines_df.filter(is_recent).select("path").distinct()
        ),
        ["path"],
        "semi",
    )
    bucketed_tables = BucketedShardTables(
        spark, resolve_output_dir(spark, output_dir, "updated-halves")
    )
    for kind in shards.KINDS:
        bucketed_tables.store(kind, lines_df.filter(~is_recent))
        bucketed_tables.update(kind, changed_df)
    return shards.filter_valid_pairs(
        bucketed_tables.pairs(_read_vocabulary_size(spark, data_dir))
    )


def write_paired_shards(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write valid token examples to 256-line data and label files, and return each example's shard and line number."""
    examples_df = read_table(spark, data_dir, "token_examples")
    export_dir = resolve_output_dir(spark, output_dir, "shards")
    return export_shards(
        examples_df,
        "example_id",
        _read_vocabulary_size(spark, data_dir),
        join(export_dir, "shards"),
    )


def token_example_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the token examples that the saved text model cannot train on, with the rejection reasons."""
    invalid_df = find_invalid_examples(
        read_table(spark, data_dir, "token_examples"),
        _read_vocabulary_size(spark, data_dir),
    )
    return invalid_df.select("example_id", "n_tokens", "n_unknown", "reasons")


def _read_vocabulary_size(spark: SparkSession, data_dir: str) -> int:
    return vocabulary_size(read_table(spark, data_dir, "token_embeddings"))
