"""Jobs that publish and maintain column profiles and quantile summaries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurelab.functions.dates import to_year_month, month_start, to_utc_date
from featurelab.operators.bins import bin_summary, bucket_counts, merge_bins
from featurelab.operators.columns import Columns, unpivot_columns, add_column_metadata
from featurelab.operators.profiling import (
    BUCKETS,
    exact_profile,
    histogram_rows,
    merge_profiles,
    profile,
)
from featurelab.operators.sketches import (
    QUANTILE_LEVELS,
    merge_sketches,
    sketch_quantiles,
    build_sketches,
)
from featurelab.sources.growing import IncrementalTable, update_summary
from featurelab.sources.snapshots import Snapshot, SnapshotStore
from featurelab.sources.storage import (
    join,
    create_local_df,
    scratch_table,
    write_small_table,
    write_table,
)

ROLLUP_RANK_ERROR = 0.02

RUNNING_PROFILE_SCHEMA = """
    column_name string, position int, column_type string, n bigint, n_missing bigint, min double,
    max double, mean double, stddev double, variance double, n_zero bigint, n_negative bigint,
    n_positive bigint, n_nonnegative bigint, n_at_min bigint, n_at_max bigint"""


def write_profile_report(
    df: DataFrame, output_dir: str, columns: Columns = None, buckets: int = BUCKETS
) -> DataFrame:
    """Overwrite the `profile` and `histograms` tables and return the profile."""
    # The report has only one row per column, so write it as a single file.
    profile_df = write_table(
        profile(df, columns, buckets).coalesce(1), join(output_dir, "profile")
    )
    write_table(histogram_rows(profile_df), join(output_dir, "histograms"))
    return profile_df


class RunningProfile:
    """A cumulative profile, stored as one snapshot per load with one row per column.

    Load IDs must increase. Each load is merged into the latest snapshot, so earlier loads are never
    reread. Adding a load is idempotent.
    """

    def __init__(self, spark: SparkSession, path: str, keep: int | None = None) -> None:
        self._spark = spark
        self._snapshots = SnapshotStore(spark, path, keep)

    def loads(self) -> list[int]:
        """Return the load IDs of the retained snapshots, newest first."""
        return [snapshot.number for snapshot in self._snapshots.newest_first()]

    def add(self, load_id: int, df: DataFrame, columns: Columns = None) -> None:
        """Profile one load and merge it into the cumulative profile."""
        if self._is_new(load_id):
            current_df = self.current()
            load_profile_df = exact_profile(df, columns, buckets=1).select(
                *current_df.columns
            )
            merged_df = merge_profiles(current_df.unionByName(load_profile_df))
            with self._snapshots.publish(load_id) as folder:
                write_small_table(
                    self._spark, merged_df.toArrow(), join(folder, "profile.parquet")
                )

    def current(self) -> DataFrame:
        """Return the profile of all merged loads, or an empty DataFrame if there are none."""
        return self._read(self._snapshots.latest())

    def _is_new(self, load_id: int) -> bool:
        latest = self._snapshots.latest()
        if latest is None or load_id > latest.number:
            return True
        if load_id != latest.number and load_id not in self.loads():
            raise ValueError(
                f"Load {load_id} comes after load {latest.number}; merge the oldest first"
            )
        return False

    def _read(self, snapshot: Snapshot | None) -> DataFrame:
        if snapshot is None:
            return create_local_df(self._spark, [], RUNNING_PROFILE_SCHEMA)
        return self._spark.read.schema(RUNNING_PROFILE_SCHEMA).parquet(snapshot.path)


def merge_monthly_loads(
    table: IncrementalTable, time_col: str, columns: Columns, output_dir: str
) -> DataFrame:
    """Update the `profile` table with the cumulative profile as of the end of each UTC `month`.

    Per-month profiles are stored, so only files added since the last run are read. Late-arriving
    rows, however late, are merged into their own month and therefore into every later month's
    cumulative profile. Rows with a null timestamp are excluded.
    """
    profile_cols = create_local_df(table.spark, [], RUNNING_PROFILE_SCHEMA).columns

    def profile_by_month(df: DataFrame) -> DataFrame:
        return exact_profile(
            _with_load_month(df, time_col), columns, by=["load"], buckets=1
        ).select("load", *profile_cols)

    monthly_df = update_summary(
        table,
        join(output_dir, "months"),
        (time_col, columns),
        profile_by_month,
        lambda partials_df: merge_profiles(partials_df, ["load"]),
    )
    cumulative_df = merge_profiles(_expand_to_later_loads(monthly_df), ["load"])
    return write_table(
        cumulative_df.withColumn("month", month_start("load")).drop("load"),
        join(output_dir, "profile"),
    )


def merge_monthly_histograms(
    table: IncrementalTable,
    time_col: str,
    columns: Columns,
    output_dir: str,
    buckets: int = BUCKETS,
) -> DataFrame:
    """Update `histograms` with cumulative histograms per UTC `month`, and `summary` with the latest bins.

    Each load is binned independently and its bins are stored, so a run reads only files added since
    the last run, no file is counted twice, and late-arriving rows are merged into their own month.
    Rows with a null timestamp are excluded.
    """
    monthly_df = update_summary(
        table,
        join(output_dir, "months"),
        ("bins", time_col, columns),
        lambda df: bin_summary(_with_load_month(df, time_col), columns, ["load"]),
        lambda partials_df: merge_bins(partials_df, ["load"]),
    )
    with scratch_table(
        merge_bins(_expand_to_later_loads(monthly_df), ["load"])
    ) as cumulative_df:
        is_latest = F.col("load") == cumulative_df.agg(F.max("load")).scalar()
        write_table(
            cumulative_df.filter(is_latest).drop("load").coalesce(1),
            join(output_dir, "summary"),
        )
        histograms_df = bucket_counts(cumulative_df, ["load"], buckets).withColumn(
            "month", month_start("load")
        )
        return write_table(histograms_df.drop("load"), join(output_dir, "histograms"))


def store_daily_sketches(
    df: DataFrame,
    time_col: str,
    columns: Columns,
    path: str,
    rank_error: float = ROLLUP_RANK_ERROR,
) -> DataFrame:
    """Store one quantile sketch of a few kilobytes per UTC `day` and column."""
    dated_df = df.filter(F.col(time_col).isNotNull()).withColumn(
        "day", to_utc_date(time_col)
    )
    sketches_df = build_sketches(
        unpivot_columns(dated_df, columns, by=["day"]), ["day", "position"], rank_error
    )
    with_metadata_df = add_column_metadata(sketches_df, dated_df, columns, by=["day"])
    return write_table(with_metadata_df.select("day", "column_name", "sketch"), path)


def monthly_quantiles(
    daily_df: DataFrame,
    levels: Sequence[float] = QUANTILE_LEVELS,
    rank_error: float = ROLLUP_RANK_ERROR,
) -> DataFrame:
    """Roll up stored daily sketches into an exact count and approximate quantiles per month."""
    with_month_df = daily_df.withColumn("month", F.trunc("day", "month"))
    return sketch_quantiles(
        merge_sketches(with_month_df, ["month", "column_name"], rank_error), levels
    )


def _with_load_month(df: DataFrame, time_col: str) -> DataFrame:
    return df.filter(F.col(time_col).isNotNull()).withColumn(
        "load", to_year_month(time_col)
    )


def _expand_to_later_loads(monthly_df: DataFrame) -> DataFrame:
    """Replicate each row for its own month and every later month that has a load."""
    loads = F.lit(
        [row.load for row in monthly_df.select("load").distinct().collect()]
    ).cast("array<int>")
    exploded_df = monthly_df.withColumn("later", F.explode(loads)).filter(
        "later >= load"
    )
    return exploded_df.withColumn("load", F.col("later")).drop("later")
