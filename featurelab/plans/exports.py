"""Batch jobs for raw exports: audit, quarantine, featurize, and upsert the latest values per key.

`lines` always has the columns `line_id`, `file_name`, `exported_at` and `line`. Jobs overwrite their
output tables, so a rerun, even after an interruption, produces a single complete result.
"""

from __future__ import annotations

import hashlib
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from featurelab.operators.examples import TrainingSet
from featurelab.operators.scaling import (
    UNFITTED,
    ColumnStats,
    load_scaling,
    save_scaling,
    standardize,
)
from featurelab.operators.validation import (
    HEADER,
    VALID,
    accepted,
    filter_rejected_lines,
    status_counts,
)
from featurelab.plans.reports import write_profile_report
from featurelab.recipe import Recipe
from featurelab.sources.delimited import csv_sink
from featurelab.sources.models import save_recipe, scaling_path
from featurelab.sources.runs import Fingerprint, checksum, fingerprint
from featurelab.sources.storage import (
    join,
    list_names,
    read_text,
    write_table,
    write_text,
)
from featurelab.sources.upserts import UpsertTable

QUARANTINE_COLUMNS = ("line_id", "file_name", "line", "reasons")
FEATURIZED_TABLES = (
    f"lines/status={VALID}",
    "quarantine",
    "profile",
    "histograms",
    "features",
)


class ExportTables(NamedTuple):
    """The accepted and quarantined tables written for an export; both exclude header lines."""

    accepted: DataFrame
    quarantined: DataFrame


def audit_files(lines: DataFrame, recipe: Recipe) -> DataFrame:
    """Return each file's line counts by status, whether it starts with a header, and its mean label."""
    return (
        recipe.check(lines)
        .groupBy("file_name")
        .agg(
            *status_counts(),
            F.min_by(F.col("status") == HEADER, "line_id").alias("starts_with_header"),
            F.avg(F.when(F.col("status") == VALID, F.col(recipe.label))).alias(
                "label_mean"
            ),
        )
    )


def split_export(
    lines: DataFrame, recipe: Recipe, output_dir: str, need_label: bool = True
) -> ExportTables:
    """Write accepted lines to the typed table `lines/status=valid` and rejected lines to `quarantine`.

    The input is read and parsed once, in a single write partitioned by status. Only the few rejected
    lines retain their raw text, and they are then copied to the quarantine table.
    """
    validated = recipe.check(lines, need_label).filter(F.col("status") != HEADER)
    pruned = validated.withColumn(
        "line", F.when(F.col("status") != VALID, F.col("line"))
    )
    stored = write_table(pruned, join(output_dir, "lines"), partition_by=["status"])
    quarantined = write_table(
        filter_rejected_lines(stored).select(*QUARANTINE_COLUMNS),
        join(output_dir, "quarantine"),
    )
    return ExportTables(accepted(stored), quarantined)


def featurize_table(lines: DataFrame, recipe: Recipe, output_dir: str) -> TrainingSet:
    """Convert an export to `features`, a headerless delimited file of z-scores with the label last.

    Also writes the outputs of `split_export` and `write_profile_report`, the scaling parameters and
    the recipe. Scaling parameters come from the profile to avoid another scan. Returns the cleaned
    columns keyed by `line_id`, along with those parameters.
    """
    spark, titles = lines.sparkSession, recipe.titles
    cleaned = _clean_columns(split_export(lines, recipe, output_dir).accepted, recipe)
    profile = write_profile_report(cleaned, output_dir, titles).select(
        "column_name", *ColumnStats._fields
    )
    stats_by_title = {title: ColumnStats(*stats) for title, *stats in profile.collect()}
    scaling = {
        name: stats_by_title.get(titles[name], UNFITTED) for name in recipe.features
    }
    save_scaling(spark, scaling, scaling_path(output_dir))
    save_recipe(spark, recipe, output_dir)
    csv_sink(
        standardize(cleaned, scaling).drop("line_id"), join(output_dir, "features")
    )
    return TrainingSet(cleaned, recipe.label, scaling)


def featurize_if_changed(
    lines: DataFrame, recipe: Recipe, output_dir: str
) -> TrainingSet:
    """Run `featurize_table` unless `output_dir` still holds this function's output for the same lines and recipe.

    The first run computes the input fingerprint during the parsing scan. Later runs hash the input
    once and skip all writes if it is unchanged.
    """
    spark = lines.sparkSession
    marker_path = join(output_dir, "source.sha256")

    def compute_digest(input_fingerprint: Fingerprint) -> str:
        # Spark generates new file names on every write, so they reveal whether another job overwrote the tables.
        files = [
            sorted(list_names(spark, join(output_dir, table)))
            for table in FEATURIZED_TABLES
        ]
        return hashlib.sha256(
            repr((recipe.to_json(), input_fingerprint, files)).encode()
        ).hexdigest()

    stored_digest = read_text(spark, marker_path)
    if stored_digest and stored_digest == compute_digest(fingerprint(lines)):
        stored = spark.read.schema(recipe.check(lines).schema).parquet(
            join(output_dir, "lines")
        )
        scaling = load_scaling(spark, scaling_path(output_dir))
        return TrainingSet(
            _clean_columns(accepted(stored), recipe), recipe.label, scaling
        )
    observation = Observation()
    observed_lines = lines.observe(
        observation, F.count("*").alias("rows"), checksum(lines.columns)
    )
    training_set = featurize_table(observed_lines, recipe, output_dir)
    write_text(
        spark,
        marker_path,
        compute_digest(
            Fingerprint.of(observation.get["rows"], observation.get["checksum"])
        ),
    )
    return training_set


def _clean_columns(valid_lines: DataFrame, recipe: Recipe) -> DataFrame:
    return recipe.clean(valid_lines).select("line_id", *recipe.features, recipe.label)


class LatestValuesTable:
    """A persistent table of the latest valid values per `key`, upserted from typed records and export lines.

    The latest timestamp wins, with nulls treated as oldest. Ties prefer lines over records, then the
    higher ID. This is a total order, so merges are order-independent and idempotent. Rows without
    a key are dropped. Each merge writes only its own rows instead of rewriting the table.
    """

    def __init__(
        self, spark: SparkSession, path: str, recipe: Recipe, key: str
    ) -> None:
        self._recipe = recipe
        self._key = key
        self._table = UpsertTable(spark, path, [key], ["as_of", "is_line", "source_id"])

    def merge_records(self, records: DataFrame) -> None:
        """Upsert the valid typed records, which must have `record_id` and `updated_at` columns."""
        self._merge(
            records.filter(self._recipe.is_valid()),
            "updated_at",
            "record_id",
            is_line=False,
        )

    def merge_lines(self, lines: DataFrame) -> None:
        """Upsert the valid lines of an export."""
        self._merge(
            accepted(self._recipe.check(lines)), "exported_at", "line_id", is_line=True
        )

    def read(self) -> DataFrame:
        """Return each key with the `source` and `source_id` of its latest values, and the cleaned columns."""
        source = F.when(F.col("is_line"), "line").otherwise("record").alias("source")
        return self._table.read().select(
            self._key, source, "source_id", *self._recipe.titles
        )

    def _merge(
        self, df: DataFrame, timestamp_col: str, id_col: str, is_line: bool
    ) -> None:
        changes = self._recipe.encode(df.filter(F.length(self._key) > 0)).select(
            self._key,
            F.col(timestamp_col).alias("as_of"),
            F.lit(is_line).alias("is_line"),
            F.col(id_col).alias("source_id"),
            *self._recipe.titles,
        )
        self._table.upsert(changes)
