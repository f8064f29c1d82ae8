"""Test that joining bucketed data and label tables matches joining the raw lines, without another shuffle."""

import re

import pytest

from featurelab.operators.shards import KINDS, LINE_KEYS, join_labels
from featurelab.plans.halves import LINE_SCHEMA, BucketedShardTables, upsert_files
from featurelab.sources.buckets import read_bucketed_table
from featurelab.sources.storage import create_local_df
from featurelab.sources.tables import read_table
from tests.helpers import assert_rows_equal, get_physical_plan, collect_sorted_rows

VOCABULARY_SIZE = 30_000


def test_bucketed_join_avoids_shuffle_and_label_overwrite_preserves_data_files(
    spark, awkward_data, tmp_path
):
    lines_df = read_table(spark, awkward_data, "shard_lines")
    tables = BucketedShardTables(spark, tmp_path, buckets=3)
    tables.store("data", lines_df)
    with pytest.raises(FileNotFoundError, match="Both halves"):
        tables.pairs(VOCABULARY_SIZE)
    tables.store("label", lines_df)
    joined_df = tables.pairs(VOCABULARY_SIZE)
    data_files = set(tmp_path.glob("data/*/part-*"))
    assert_rows_equal(joined_df, join_labels(lines_df, VOCABULARY_SIZE))
    assert "Exchange" not in get_physical_plan(joined_df) and len(data_files) == 3

    reopened_tables = BucketedShardTables(spark.newSession(), tmp_path)
    label_filter = "path NOT LIKE '%label%' OR line_no != 1"
    reopened_tables.store("label", lines_df.filter(label_filter))
    assert_rows_equal(
        reopened_tables.pairs(VOCABULARY_SIZE),
        join_labels(lines_df.filter(label_filter), VOCABULARY_SIZE),
    )
    assert set(tmp_path.glob("data/*/part-*")) == data_files
    assert spark.catalog.listTables("default", "featurelab*") == []
    with pytest.raises(ValueError, match="have 3 buckets"):
        BucketedShardTables(spark, tmp_path, buckets=4)


def test_large_shard_is_evenly_distributed_across_buckets(spark, tmp_path):
    tables = BucketedShardTables(spark, tmp_path, buckets=4)
    ids_df = spark.range(8_000)
    for kind in KINDS:
        tables.store(
            kind,
            ids_df.selectExpr(
                f"'train/{kind}_0.csv' AS path", "id AS line_no", "'1' AS line"
            ),
        )
    partition_sizes = (
        tables.pairs(VOCABULARY_SIZE)
        .selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .collect()
    )
    assert len(partition_sizes) == 4 and all(
        1_800 < row["count"] < 2_200 for row in partition_sizes
    )


def test_upsert_replaces_whole_files_without_shuffling_stored_rows(spark, tmp_path):
    def make_lines_df(lines_by_shard):
        rows = [
            (f"test/data_{shard}.csv", *line)
            for shard, lines in lines_by_shard.items()
            for line in enumerate(lines)
        ]
        return create_local_df(
            spark, rows * 2, "path string, line_no bigint, line string"
        )

    tables = BucketedShardTables(spark, tmp_path, buckets=3)
    updates_df = make_lines_df({1: ["", "5\r"], 2: [""], 3: ["6"]})
    tables.update("data", make_lines_df({0: ["1"] * 40, 1: ["7", "8", "9"], 2: ["4"]}))
    tables.update("data", updates_df)
    snapshot_dir = max(tmp_path.glob("data/v*"))
    stored_df = read_bucketed_table(
        spark, str(snapshot_dir), f"{LINE_SCHEMA}, data_line string", LINE_KEYS, 3
    )
    expected = [
        *(("test", 0, line_no, "1") for line_no in range(40)),
        ("test", 1, 1, "5"),
        ("test", 3, 0, "6"),
    ]
    assert (
        collect_sorted_rows(stored_df) == collect_sorted_rows(expected)
        and len(list(snapshot_dir.glob("part-*"))) == 3
    )

    upserted_df = upsert_files(stored_df, "data", updates_df, 3)
    assert re.search(
        r"FullOuter.*\n.*Sort.*\n.*Scan parquet", get_physical_plan(upserted_df)
    )
    assert collect_sorted_rows(upserted_df) == collect_sorted_rows(expected)
