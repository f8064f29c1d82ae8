"""Scalability tests: skewed keys are spread across partitions, and plans avoid unnecessary shuffles and reads."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from featurelab.operators import lookups, passes
from featurelab.operators.latest import get_top_k_per_group
from featurelab.operators.lookups import lookup_join, materialize_lookup
from featurelab.operators.ordering import add_row_numbers, running_totals
from featurelab.queries import get_queries_by_name, shards, shards_sql
from tests.helpers import assert_rows_equal, get_physical_plan, run_sql

ROW_WISE_QUERIES = [
    "csv_scan_fields",
    "bind_schema",
    "clean_table",
    "encode_categories",
    "standardize_columns",
    "label_split",
    "target_range_split",
    "token_example_check",
    "record_domain_check",
]


@pytest.fixture
def skewed(spark):
    """Return a DataFrame with 90% of its rows in one group and unique, unevenly spaced keys."""
    rng = np.random.default_rng(0)
    group_ids = pa.array(
        np.where(rng.random(20_000) < 0.9, 0, rng.integers(1, 50, 20_000))
    )
    table = pa.table(
        {
            "g": group_ids,
            "key": rng.permutation(20_000) ** 3 - 10**9,
            "x": rng.integers(-5, 9, 20_000),
        }
    )
    return (
        spark.createDataFrame(table)
        .withColumn("g", F.nullif("g", F.lit(7)))
        .repartition(5)
    )


@pytest.fixture
def no_coalescing(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def largest_partition_fraction(df):
    sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


def test_running_totals_match_window_functions(skewed):
    preceding_window = (
        Window.partitionBy("g")
        .orderBy("key")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    group_window = Window.partitionBy("g")
    expected_df = skewed.select(
        "*",
        F.sum("x").over(preceding_window).alias("x_before"),
        F.sum("x").over(group_window).alias("x_total"),
        F.max("key").over(preceding_window).alias("last_before"),
        F.max("key").over(group_window).alias("last_total"),
    )
    measures = {"x": (F.sum, F.col("x")), "last": (F.max, F.col("key"))}
    assert_rows_equal(running_totals(skewed, ["g"], ["key"], measures), expected_df)


def test_row_numbering_distributes_skewed_group_across_partitions(
    skewed, no_coalescing
):
    assert (
        largest_partition_fraction(
            add_row_numbers(skewed, ["g"], ["key"]).filter("position >= 0")
        )
        < 0.3
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_large_lookup_is_salted_instead_of_broadcast(
    spark, skewed, no_coalescing, monkeypatch, how
):
    monkeypatch.setattr(lookups, "BROADCAST_ROWS", 10)
    lookup_df = spark.range(30).selectExpr("id AS g", "id * 2 AS doubled")
    joined_df = lookup_join(skewed, materialize_lookup(lookup_df), ["g"], how)
    assert "Broadcast" not in get_physical_plan(joined_df)
    assert_rows_equal(joined_df, skewed.join(lookup_df, "g", how))
    if how == "left":
        assert largest_partition_fraction(joined_df) < 0.5


def test_label_join_matches_sql_when_invalid_shards_exceed_broadcast_threshold(
    spark, awkward_data, monkeypatch
):
    monkeypatch.setattr(lookups, "BROADCAST_ROWS", 1)
    assert_rows_equal(
        shards.pair_shard_labels(spark, awkward_data),
        run_sql(awkward_data, shards_sql.PAIR_SHARD_LABELS),
    )


def test_large_training_sets_are_cached_compactly_without_shuffle(spark):
    def count_rows(group, rows, acc):
        acc += len(rows)

    df = spark.range(0, 50_000, numPartitions=5).selectExpr(
        "id % 2 AS flag", "id AS large"
    )
    with passes.cached_blocks(df, ["flag", "large"], values=10**12) as blocks:
        assert "Exchange" not in get_physical_plan(blocks.df)
        assert blocks.df.selectExpr("sum(length(block))").first()[0] < 50_000 * 5.2
        assert blocks.sum(count_rows, 1).tolist() == [50_000]


def test_task_count_per_pass_scales_with_data_size(spark):
    def count_tasks_and_rows(group, rows, acc):
        acc[0] = 1
        acc[1] += len(rows)

    cores = spark.sparkContext.defaultParallelism
    df = spark.range(0, 1_200, numPartitions=5 * cores)
    for num_tasks in (2 * cores, 4 * cores):
        with passes.cached_blocks(
            df, ["id"], num_tasks * passes.MAX_TASK_VALUES, F.col("id") % 3
        ) as blocks:
            assert blocks.only(1).sum(count_tasks_and_rows, 2).tolist() == [
                num_tasks,
                400,
            ]


def test_top_k_applies_partial_limit_before_shuffle(skewed):
    plan = get_physical_plan(get_top_k_per_group(skewed, ["g"], [F.desc("key")], 100))
    assert "row_number(), 100, Partial" in plan
    with pytest.raises(ValueError, match="windowGroupLimitThreshold"):
        get_top_k_per_group(skewed, ["g"], [F.desc("key")], 5_000)


@pytest.mark.parametrize("name", ROW_WISE_QUERIES)
def test_row_wise_queries_run_in_jvm_without_shuffle(spark, small_data, name):
    plan = get_physical_plan(get_queries_by_name()[name](spark, small_data))
    assert not any(
        operator in plan for operator in ("Exchange", "Python", "Arrow", "Join")
    )


@pytest.mark.parametrize("name", ["score_dense", "score_wide_vectors", "score_tokens"])
def test_scoring_uses_single_arrow_eval_without_shuffle(spark, small_data, name):
    plan = get_physical_plan(get_queries_by_name()[name](spark, small_data))
    assert plan.count("ArrowEvalPython") == 1
    assert not any(
        operator in plan for operator in ("Exchange", "BatchEvalPython", "Join")
    )


def test_filter_on_validated_lines_does_not_reparse_them(spark, small_data):
    spark.conf.set("spark.sql.debug.maxToStringFields", 1_000)
    try:
        assert (
            get_physical_plan(
                get_queries_by_name()["clean_table"](spark, small_data).filter(
                    "age > 30"
                )
            ).count("regexp_extract_all(")
            == 1
        )
    finally:
        spark.conf.unset("spark.sql.debug.maxToStringFields")


def test_scans_prune_columns_and_push_down_domain_filters(spark, small_data):
    spark.conf.set("spark.sql.maxMetadataStringLength", 10_000)
    try:
        scan = get_physical_plan(
            get_queries_by_name()["label_split"](spark, small_data)
        ).split("FileScan")[1]
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "surname" not in scan and "In(geography, [France,Germany,Spain])" in scan
