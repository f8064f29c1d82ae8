"""Tests for column profiles, histograms and quantiles."""

import os
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from featurelab.customers import CLEAN_TITLES
from featurelab.operators import profiling
from featurelab.operators.quantiles import quantiles
from featurelab.operators.sketches import level_name
from featurelab.plans.reports import RunningProfile, merge_monthly_loads
from featurelab.queries import predictions, profiles
from featurelab.queries.inputs import load_incremental_records
from featurelab.queries.inputs_sql import LABELED_PREDICTIONS_CTE, utc_date_sql
from featurelab.sources.storage import create_local_df
from tests import brute_force as plain
from tests import awkward
from tests.helpers import (
    assert_rows_equal,
    assert_within_rank_error,
    collect_sorted_rows,
    run_sql,
)

# Reference profile of 4,000 customers: each column's value frequencies, mean and sample variance.
EXPECTED_PROFILE = {
    "Geography[France]": ({0: 1999, 1: 2001}, 0.50025, 0.250062453113),
    "Geography[Germany]": ({0: 3022, 1: 978}, 0.2445, 0.184765941485),
    "Geography[Spain]": ({0: 2979, 1: 1021}, 0.25525, 0.190144973743),
    "Gender": ({0: 1804, 1: 2196}, 0.549, 0.247660915229),
    "Tenure": (
        dict(enumerate([180, 441, 408, 409, 392, 395, 377, 419, 412, 382, 185])),
        4.9515,
        8.438257314329,
    ),
    "NumOfProducts": ({1: 2028, 2: 1830, 3: 114, 4: 28}, 1.5355, 0.347826706677),
    "HasCrCard": ({0: 1218, 1: 2782}, 0.6955, 0.211832708177),
    "IsActiveMember": ({0: 1941, 1: 2059}, 0.51475, 0.249844898725),
    "Exited": ({0: 3199, 1: 801}, 0.20025, 0.160189984996),
}


@pytest.fixture(params=["medium_data", "awkward_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_profile_matches_reference_statistics(spark):
    columns = {
        name: np.repeat(list(counts), list(counts.values()))
        for name, (counts, _, _) in EXPECTED_PROFILE.items()
    }
    df = spark.createDataFrame(pa.table(columns)).repartition(3)
    report = {row.column_name: row for row in profiling.profile(df).collect()}
    for name, (counts, mean, variance) in EXPECTED_PROFILE.items():
        row = report[name]
        assert (row.n, row.n_nonnegative, row.n_negative, row.n_zero) == (
            4000,
            4000,
            0,
            counts.get(0, 0),
        )
        assert ((row.min, row.n_at_min), (row.max, row.n_at_max)) == (
            min(counts.items()),
            max(counts.items()),
        )
        assert (row.mean, row.variance, row.stddev**2) == pytest.approx(
            (mean, variance, variance), abs=1e-9
        )
    assert report["Exited"].histogram == [3199, 0, 0, 0, 0, 0, 0, 0, 0, 801]
    assert report["NumOfProducts"].histogram == [2028, 0, 0, 1830, 0, 0, 114, 0, 0, 28]
    assert report["Tenure"].histogram == [
        180,
        441,
        408,
        409,
        392,
        395,
        377,
        419,
        412,
        567,
    ]


@pytest.mark.parametrize(
    ("low", "high"),
    [(383.0, 850.0), (0.0, 216109.88), (96.27, 199992.48), (1.0, 1 + 2**-51)],
)
def test_histogram_counts_values_at_and_near_bucket_edges(spark, low, high):
    edges = [low + i * ((high - low) / 10) for i in range(10)]
    boundary_values = [
        np.nextafter(edge, direction)
        for edge in [*edges, high]
        for direction in (-np.inf, edge, np.inf)
    ]
    values = [value for value in boundary_values if low <= value <= high]
    counts = np.bincount(
        [sum(edge <= value for edge in edges[1:]) for value in values], minlength=10
    ).tolist()
    df = create_local_df(spark, [(value,) for value in values], "x double")
    actual_df = profiling.histogram(df).select("bucket", "lower", "upper", "n")
    assert collect_sorted_rows(actual_df) == list(
        zip(range(10), edges, [*edges[1:], high], counts)
    )


def test_profiles_constant_and_all_null_columns(spark):
    df = spark.range(0, 999, numPartitions=7).selectExpr(
        "0.1D AS same", "double(NULL) AS absent", "'x' AS text"
    )
    assert collect_sorted_rows(profiling.column_moments(df)) == [
        ("absent", 0, 999, None, None, None, None, None),
        ("same", 999, 0, 0.1, 0.1, 0.1, 0.0, 0.0),
    ]
    assert collect_sorted_rows(profiling.sign_counts(df)) == [
        ("absent", 0, 0, 0, 0),
        ("same", 0, 0, 999, 999),
    ]
    assert collect_sorted_rows(profiling.extreme_counts(df)) == [
        ("absent", None, None, 0, 0),
        ("same", 0.1, 0.1, 999, 999),
    ]
    assert collect_sorted_rows(profiling.histogram(df)) == [
        ("same", 0, 0, 0.1, 0.1, 999)
    ]


def test_exact_quantiles_by_group_with_a_dominant_value(spark):
    rng = np.random.default_rng(0)
    values = np.where(
        rng.random(5000) < 0.4,
        0.0,
        rng.lognormal(0, 4, 5000) * rng.choice([-1, 1], 5000),
    )
    groups = np.minimum(np.arange(5000), 2)
    levels = [0.0, 0.0005, 0.3, 0.5, 1.0]
    actual_df = quantiles(
        spark.createDataFrame(pa.table({"g": groups, "x": values})),
        ["x"],
        levels,
        by=["g"],
        exact=True,
    )
    expected = [
        (
            g,
            int((groups == g).sum()),
            *np.quantile(values[groups == g], levels).tolist(),
        )
        for g in range(3)
    ]
    assert_rows_equal(actual_df.select("g", "n", *map(level_name, levels)), expected)


def test_exact_quantiles_with_clustered_values_and_extreme_outliers(spark):
    extremes = [-1e308, -5e-324, -0.0, 0.0, 5e-324, 1e308]
    values = np.concatenate([1e9 + np.random.default_rng(1).random(20_000), extremes])
    levels = [0.0, 0.0001, 0.00015, 0.25, 0.999, 1.0]
    actual_df = quantiles(
        spark.createDataFrame(pa.table({"x": values})), ["x"], levels, exact=True
    )
    assert_rows_equal(
        actual_df.select(*map(level_name, levels)),
        [tuple(np.quantile(values, levels).tolist())],
        1e-14,
    )


def test_null_keys_form_their_own_group(spark):
    df = create_local_df(
        spark, [(None, 1.0), (None, 3.0), (None, 3.0), ("a", 7.0)], "g string, x double"
    )
    profile_df = profiling.exact_profile(df, ["x"], by=["g"], buckets=2)
    assert collect_sorted_rows(
        profile_df.select("g", "n", "n_at_max", "histogram")
    ) == [(None, 3, 2, [1, 2]), ("a", 1, 1, [1])]
    medians_df = quantiles(df, ["x"], [0.5], by=["g"], exact=True)
    assert collect_sorted_rows(medians_df.select("g", "q500")) == [
        (None, 3.0),
        ("a", 7.0),
    ]


def test_estimates_stay_within_rank_error_after_sketch_compaction(spark):
    df = spark.range(0, 1_000_000, numPartitions=6).selectExpr(
        "double(id) AS rising", "double(hash(id)) AS mixed"
    )
    values = df.toArrow()
    for row in quantiles(df).collect():
        assert row.n == 1_000_000
        assert_within_rank_error(row[4:], values[row.column_name].to_numpy(), 0.0005)


def test_approx_quantiles(spark, data_dir):
    for name, n, *estimates in profiles.approx_quantiles(spark, data_dir).collect():
        values = run_sql(
            data_dir, f"SELECT {name} FROM lineitem WHERE isfinite({name})"
        )[name].to_pylist()
        assert n == len(values)
        if values:
            assert_within_rank_error(estimates, values, 0.0005)
        else:
            assert set(estimates) == {None}


def test_profile_job(spark, data_dir, tmp_path):
    lines = plain.load_valid_lines(data_dir)
    matrix = np.column_stack([lines["x"], lines["y"]])
    for _ in range(2):
        report_df = profiles.churn_profile_job(spark, data_dir, tmp_path)
    expected = []
    for position, (title, v) in enumerate(zip(CLEAN_TITLES.values(), matrix.T)):
        low, high = float(v.min()), float(v.max())
        buckets = sum(
            (low + i * ((high - low) / 10) <= v).astype(int) for i in range(1, 10)
        )
        counts = [
            int(mask.sum()) for mask in (v == 0, v < 0, v >= 0, v == low, v == high)
        ]
        moments = [float(v.mean()), float(v.std(ddof=1)), float(v.var(ddof=1))]
        data_type = "Double" if title in ("Balance", "EstimatedSalary") else "Integer"
        histogram = (
            np.bincount(buckets, minlength=10).tolist() if low < high else [len(v)]
        )
        expected.append(
            (
                title,
                position,
                data_type,
                len(v),
                low,
                high,
                *moments,
                *counts,
                histogram,
            )
        )
    assert_rows_equal(report_df.drop("quantiles"), expected)
    for row in report_df.collect():
        assert_within_rank_error(row.quantiles, matrix[:, row.position], 0.0005)
    assert spark.read.parquet(str(tmp_path / "histograms")).count() == sum(
        len(row[-1]) for row in expected
    )


def test_monthly_quantiles_from_daily_sketches(spark, data_dir, tmp_path):
    month_expr = f"date_trunc('month', {utc_date_sql('updated_at')})::DATE"
    values = defaultdict(list)
    for name in profiles.ROLLUP_FIELDS:
        sql = f"SELECT {month_expr}, {name} FROM customer_records WHERE isfinite({name}::DOUBLE) AND updated_at IS NOT NULL"
        for month_start, value in collect_sorted_rows(run_sql(data_dir, sql)):
            values[month_start, name].append(value)
    rows = profiles.monthly_quantile_rollup(spark, data_dir, tmp_path).collect()
    assert sorted(row[:2] for row in rows) == sorted(values)
    for month_start, name, n, *estimates in rows:
        assert n == len(values[month_start, name])
        assert_within_rank_error(estimates, values[month_start, name], 0.02)
    assert (
        spark.read.parquet(str(tmp_path / "daily_sketches"))
        .selectExpr("max(length(sketch))")
        .first()[0]
        < 16_000
    )


def test_top_decile_cutoff_reports_exact_counts(spark, data_dir):
    scores_and_labels = defaultdict(list)
    labeled_predictions = run_sql(
        data_dir,
        f"WITH {LABELED_PREDICTIONS_CTE} SELECT release_name, output, score, label FROM judged",
    )
    for release, output, score, label in collect_sorted_rows(labeled_predictions):
        scores_and_labels[release, output].append((score, label))
    rows = predictions.top_decile_cutoff(spark, data_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(scores_and_labels)
    for row in rows:
        scores, labels = np.array(scores_and_labels[row[:2]]).T
        assert_within_rank_error([row.cutoff], scores, 0.001, levels=[0.9])
        n_flagged = (scores > row.cutoff).sum()
        tp = labels[scores > row.cutoff].sum()
        assert (row.n, row.n_positive, row.n_flagged, row.tp) == (
            len(scores),
            labels.sum(),
            n_flagged,
            tp,
        )
        assert row.precision == (tp / n_flagged if n_flagged else None)
        assert row.recall == (tp / labels.sum() if labels.any() else None)


def test_running_profile_merges_each_load_once(spark, tmp_path):
    offsets = ([1.0], [], [1.0, 4.0, 4.0], [2.0, 4.0])
    loads = [
        create_local_df(spark, [(1e9 + x,) for x in load_offsets], "x double")
        for load_offsets in offsets
    ]
    for load_id in (0, 1, 2, 2, 0, 5):
        RunningProfile(spark, tmp_path).add(load_id, loads[min(load_id, 3)])
    running_profile = RunningProfile(spark, tmp_path)
    expected_df = profiling.exact_profile(
        loads[0].union(loads[2]).union(loads[3])
    ).select(*running_profile.current().columns)
    assert_rows_equal(running_profile.current(), expected_df, 1e-6)
    with pytest.raises(ValueError, match="merge the oldest first"):
        running_profile.add(4, loads[0])


def test_monthly_merge_includes_late_rows_and_reads_only_new_files(spark, tmp_path):
    rows = awkward.customer_records()
    table_dir = tmp_path / "customer_records.parquet"

    def run_merge(name):
        return merge_monthly_loads(
            load_incremental_records(spark, tmp_path),
            "updated_at",
            ["age"],
            tmp_path / name,
        ).toArrow()

    awkward.write_rows(tmp_path, "customer_records", rows[::2], part=0)
    initial_profile = run_merge("steps")
    awkward.write_rows(tmp_path, "customer_records", rows[1::2], part=1)
    full_profile = run_merge("at_once")
    assert max(full_profile["n"].to_pylist()) > max(initial_profile["n"].to_pylist())

    # Corrupt the already merged file so that rereading it would fail, preserving its size and mtime.
    original_stat = (table_dir / "part-0.parquet").stat()
    (table_dir / "part-0.parquet").write_bytes(bytes(original_stat.st_size))
    os.utime(
        table_dir / "part-0.parquet",
        ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns),
    )
    for _ in range(2):
        assert_rows_equal(run_merge("steps"), full_profile)

    awkward.write_rows(tmp_path, "customer_records", [], part=0)
    assert_rows_equal(run_merge("steps"), run_merge("afresh"))
