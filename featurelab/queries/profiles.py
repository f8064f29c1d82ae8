"""Queries that profile the customer columns and measure drift between new and stored data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurelab.customers import (
    CLEAN_COLUMNS,
    CLEAN_TITLES,
    FEATURES,
    LABEL,
    NUMERIC_FIELDS,
)
from featurelab.operators import profiling
from featurelab.operators.profiling import EXTREME_COUNTS, SIGN_COUNTS
from featurelab.operators.quantiles import quantiles
from featurelab.operators.sketches import QUANTILE_LEVELS, level_name
from featurelab.plans import reports
from featurelab.queries.inputs import (
    load_clean_export,
    clean_records,
    load_incremental_records,
    resolve_output_dir,
    read_customer_records,
)
from featurelab.sources.storage import join, materialize, write_table
from featurelab.sources.tables import read_table

QUANTILE_COLUMNS = [level_name(level) for level in QUANTILE_LEVELS]
ORDER_LINE_MEASURES = ["l_quantity", "l_extendedprice", "l_discount", "l_tax"]
ROLLUP_FIELDS = ["credit_score", "age", "balance", "estimated_salary"]


def column_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each numeric field's count, min, max, mean, and sample stddev and variance over all records."""
    return profiling.column_moments(
        read_customer_records(spark, data_dir), NUMERIC_FIELDS
    )


def sign_and_extreme_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each numeric field's values by sign, and the values equal to its minimum and maximum."""
    profile_df = profiling.exact_profile(
        read_customer_records(spark, data_dir), NUMERIC_FIELDS, buckets=1
    )
    return profile_df.select("column_name", *SIGN_COUNTS, "min", "max", *EXTREME_COUNTS)


def exact_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each numeric field's exact interpolated quantiles at the report's seven levels."""
    return quantiles(
        read_customer_records(spark, data_dir), NUMERIC_FIELDS, exact=True
    ).select("column_name", "n", *QUANTILE_COLUMNS)


def approx_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the report's quantiles for the large `lineitem` fact table in one scan, with 0.05% rank error."""
    quantiles_df = quantiles(
        read_table(spark, data_dir, "lineitem"), ORDER_LINE_MEASURES
    )
    return quantiles_df.select("column_name", "n", *QUANTILE_COLUMNS)


def column_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a ten-bucket equi-width histogram of each numeric field over all records."""
    return profiling.histogram(
        read_customer_records(spark, data_dir), NUMERIC_FIELDS
    ).drop("position")


def profile_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's moments and exact median for churned and retained customers."""
    clean_df = clean_records(spark, data_dir)
    titles = {name: CLEAN_TITLES[name] for name in FEATURES}
    medians_df = quantiles(clean_df, titles, [0.5], by=[LABEL], exact=True).select(
        LABEL, "column_name", F.col(level_name(0.5)).alias("median")
    )
    summary_df = profiling.summarize(clean_df, titles, by=[LABEL]).join(
        medians_df, [LABEL, "column_name"]
    )
    return summary_df.select(
        LABEL, "column_name", "n", "min", "max", "mean", "stddev", "n_zero", "median"
    )


def wide_matrix_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column of a matrix stored as one array per row."""
    profile_df = profiling.matrix_profile(
        read_table(spark, data_dir, "embeddings"), "embedding"
    )
    return profile_df.select(
        "position",
        "n",
        "n_missing",
        "min",
        "max",
        "mean",
        "stddev",
        "n_negative",
        "n_zero",
    )


def churn_profile_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the full profile report for the cleaned exports and return one row per column."""
    clean_df = materialize(load_clean_export(spark, data_dir).select(*CLEAN_COLUMNS))
    profile_df = reports.write_profile_report(
        clean_df, resolve_output_dir(spark, output_dir, "profile"), CLEAN_TITLES
    )
    return profile_df.filter("n > 0").select(
        *profiling.METADATA_COLUMNS,
        *(
            "n",
            "min",
            "max",
            "mean",
            "stddev",
            "variance",
            "n_zero",
            "n_negative",
            "n_nonnegative",
        ),
        *EXTREME_COUNTS,
        "histogram",
        F.array(*QUANTILE_COLUMNS).alias("quantiles"),
    )


def profile_incremental_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge monthly batches of valid records into a stored profile and return a snapshot per month."""
    profile_dir = resolve_output_dir(spark, output_dir, "running-profile")
    history_df = reports.merge_monthly_loads(
        load_incremental_records(spark, data_dir),
        "updated_at",
        CLEAN_TITLES,
        profile_dir,
    )
    return history_df.select(
        "month",
        "column_name",
        "n",
        "min",
        "max",
        "mean",
        "variance",
        "n_zero",
        *EXTREME_COUNTS,
    )


def histogram_incremental_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge monthly batches of valid records into stored bins and return the ten-bucket histograms after each month."""
    histograms_dir = resolve_output_dir(spark, output_dir, "running-histograms")
    history_df = reports.merge_monthly_histograms(
        load_incremental_records(spark, data_dir),
        "updated_at",
        CLEAN_TITLES,
        histograms_dir,
    )
    return history_df.select(
        "month", "column_name", "bucket", "lower", "upper", "n", "n_total"
    )


def monthly_quantile_rollup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store a sketch per day and field, then estimate monthly quantiles from the sketches alone."""
    path = join(resolve_output_dir(spark, output_dir, "sketches"), "daily_sketches")
    return reports.monthly_quantiles(
        reports.store_daily_sketches(
            read_customer_records(spark, data_dir), "updated_at", ROLLUP_FIELDS, path
        )
    )


def new_data_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drift of each cleaned export column relative to the stored records."""
    baseline_df = profiling.summarize(clean_records(spark, data_dir), CLEAN_TITLES)
    return profiling.compare_summaries(
        baseline_df, load_clean_export(spark, data_dir), CLEAN_TITLES
    )


def histogram_on_stored_edges(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write baseline histograms of the stored records, then bin the exports with the same bucket edges."""
    path = join(resolve_output_dir(spark, output_dir, "histograms"), "histograms")
    baseline_df = write_table(
        profiling.histogram(clean_records(spark, data_dir), CLEAN_TITLES), path
    )
    return profiling.compare_histograms(
        baseline_df, load_clean_export(spark, data_dir), CLEAN_TITLES
    )
