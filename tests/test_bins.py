"""Tests for incrementally merged histograms, against exact counts over the full dataset."""

from collections import defaultdict
from datetime import UTC, datetime

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from featurelab.customers import CLEAN_TITLES
from featurelab.operators.bins import bin_summary, bucket_counts, merge_bins
from featurelab.plans.reports import merge_monthly_histograms
from featurelab.queries import profiles, streams
from featurelab.sources.growing import IncrementalTable
from featurelab.streaming.histograms import track_histograms
from tests import brute_force as plain
from tests.helpers import assert_rows_equal, collect_sorted_rows


def assert_within_a_hundredth_of_a_bucket(buckets, values):
    values, buckets = np.sort(values), sorted(buckets, key=lambda row: row.bucket)
    width = (values[-1] - values[0]) / 10
    lower_bounds = [values[0] + i * width for i in range(10 if width else 1)]
    assert [(row.lower, row.upper) for row in buckets] == list(
        zip(lower_bounds, [*lower_bounds[1:], values[-1]])
    )
    assert (
        {row.n_total for row in buckets}
        == {sum(row.n for row in buckets)}
        == {len(values)}
    )
    for lower, cumulative_count in zip(
        lower_bounds[1:], np.cumsum([row.n for row in buckets])
    ):
        assert (
            np.searchsorted(values, lower)
            <= cumulative_count
            <= np.searchsorted(values, lower + width / 100)
        )


@pytest.mark.parametrize("tables", ["medium_data", "awkward_data"])
def test_cumulative_monthly_histograms_match_reference(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    histograms = defaultdict(list)
    records = plain.load_valid_records(data_dir)
    for row in profiles.histogram_incremental_merge(spark, data_dir).collect():
        histograms[str(row.month), row.column_name].append(row)
    months = records["month"]
    columns = dict(zip(CLEAN_TITLES.values(), [*records["x"].T, records["y"]]))
    assert set(histograms) == {
        (month, name) for month in set(months) - {""} for name in columns
    }
    for (month, name), buckets in histograms.items():
        assert_within_a_hundredth_of_a_bucket(
            buckets, columns[name][(months != "") & (months <= month)]
        )


def test_merged_bins_match_full_recompute_as_range_grows(spark):
    rng = np.random.default_rng(0)
    load_ids = np.repeat(np.arange(4), 5_000)
    noise = rng.normal(size=len(load_ids))
    columns = {
        "widening": noise * 50.0**load_ids,
        "narrow": 1e15 + np.rint(noise * load_ids),
        "tiny": noise * 1e-300,
    }
    columns |= {
        "huge": noise * 1e300,
        "zero": 0.0 * noise,
        "stepping": -1.5 * load_ids,
        "spiked": noise**9,
    }
    df = spark.createDataFrame(
        pa.table(
            {"load": load_ids, **columns, "missing": np.full(len(load_ids), np.nan)}
        )
    )
    names = [*columns, "missing"]
    merged = merge_bins(bin_summary(df, names, ["load"])).cache()
    assert_rows_equal(merged, bin_summary(df, names), 0)
    assert (
        max(n for _, n in collect_sorted_rows(merged.groupBy("column_name").count()))
        <= 2_049
    )
    buckets = bucket_counts(merged).collect()
    merged.unpersist()
    for name, values in columns.items():
        assert_within_a_hundredth_of_a_bucket(
            [row for row in buckets if row.column_name == name], values
        )


def test_loads_are_processed_exactly_once_including_late_arrivals(spark, tmp_path):
    def write_load(name, month, values):
        timestamps = pa.array([datetime(2024, month, 9, tzinfo=UTC)] * len(values))
        pq.write_table(
            pa.table({"at": timestamps, "x": values}),
            tmp_path / "loads" / f"{name}.parquet",
        )

    def record_input_files(df):
        files_read.extend(path.rpartition("/")[2] for path in df.inputFiles())
        return df

    (tmp_path / "loads").mkdir()
    files_read = []
    table = IncrementalTable(
        spark, str(tmp_path / "loads"), "at timestamp, x double", record_input_files
    )
    write_load("may", 5, [0.0, 1.0])
    merge_monthly_histograms(table, "at", ["x"], tmp_path / "out")
    write_load("april", 4, [100.0])
    for _ in range(2):
        merged = merge_monthly_histograms(table, "at", ["x"], tmp_path / "out").filter(
            "n > 0"
        )
        assert collect_sorted_rows(
            merged.selectExpr("month(month)", "bucket", "n")
        ) == [(4, 0, 1), (5, 0, 2), (5, 9, 1)]
    assert files_read == ["may.parquet", "april.parquet"]
    assert spark.read.parquet(str(tmp_path / "out" / "summary")).count() == 3


def test_streaming_histograms_match_reference(spark, awkward_data):
    records = plain.load_valid_records(awkward_data)
    buckets = streams.stream_running_histograms(spark, awkward_data)
    rows = buckets.collect()
    for name, values in zip(CLEAN_TITLES.values(), [*records["x"].T, records["y"]]):
        assert_within_a_hundredth_of_a_bucket(
            [row for row in rows if row.column_name == name], values
        )


def test_batch_replay_is_idempotent_and_new_batch_widens_range(spark, tmp_path):
    (tmp_path / "loads").mkdir()
    stream = spark.readStream.schema("x double").parquet(str(tmp_path / "loads"))
    pq.write_table(
        pa.table({"x": [0.0, 1.0, None]}), tmp_path / "loads" / "first.parquet"
    )
    track_histograms(stream, ["x"], tmp_path / "out").finish()
    for commit in (tmp_path / "out" / "checkpoint" / "commits").iterdir():
        commit.unlink()
    pq.write_table(pa.table({"x": [100.0]}), tmp_path / "loads" / "second.parquet")
    buckets = track_histograms(stream, ["x"], tmp_path / "out").finish()
    assert collect_sorted_rows(buckets.filter("n > 0").select("bucket", "n")) == [
        (0, 2),
        (9, 1),
    ]
