"""Tests for block-based parallel file reads and the shard file source and sink. All file contents are synthetic."""

import random
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from featurelab.operators.shards import KINDS
from featurelab.operators.tokens import SPLITS
from featurelab.plans.shard_scores import read_scores, score_shard_files
from featurelab.session import default_settings
from featurelab.sources import blocks
from featurelab.sources.blocks import Block, read_block_records
from featurelab.sources.delimited import csv_sink, read_csv
from featurelab.sources.models import load_text_model
from featurelab.sources.shard_files import read_shard_lines
from featurelab.sources.shard_source import ShardDataSource
from featurelab.sources.snapshots import SnapshotStore
from featurelab.sources.storage import create_local_df
from tests.helpers import assert_rows_equal, collect_sorted_rows

LINES_SCHEMA = "path string, line_no bigint, line string"


def write(root, files):
    for name, content in files.items():
        (root / name).parent.mkdir(exist_ok=True)
        (root / name).write_bytes(content)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.sampled_from(b'\n\n"a\r')).map(bytes),
    st.integers(1, 9),
    st.integers(1, 5),
    st.booleans(),
)
def test_each_record_is_read_once_for_any_block_size(
    tmp_path_factory, data, block_size, read_bytes, quoted
):
    expected, in_quotes = [b""], False
    for byte in (data[i : i + 1] for i in range(len(data))):
        in_quotes ^= quoted and byte == b'"'
        expected[-1:] = (
            [expected[-1], b""]
            if byte == b"\n" and not in_quotes
            else [expected[-1] + byte]
        )
    path = tmp_path_factory.getbasetemp() / "records"
    actual = []
    path.write_bytes(data)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(blocks, "READ_BYTES", read_bytes)
        for start in range(0, len(data), block_size):
            block = Block(
                str(path),
                start,
                min(start + block_size, len(data)),
                data[:start].count(b'"'),
            )
            actual += [
                record.encode()
                for records in read_block_records(block, quoted)
                for record in records.to_pylist()
            ]
    assert actual == expected[: None if expected[-1] else -1]


@pytest.mark.parametrize("sep", [",", ";"])
def test_parallel_csv_read_handles_quoted_line_breaks(spark, tmp_path, sep):
    rng, fragments = random.Random(0), [
        '"',
        '""',
        "\n",
        "\r",
        "\r\n",
        ",",
        ";",
        " ",
        "#",
        "\\",
        "\0",
        "\ufeff",
        "é😀",
        "x",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(1, 9))) for _ in range(4_000)
    ] + ['long "\n' * 9_000, None]
    rows = [
        (text, i, [0.1, None, float("inf")][i % 3], texts[-i])
        for i, text in enumerate(texts)
    ]
    source_df = create_local_df(
        spark, rows, "first string, id int, x double, last string"
    )
    csv_sink(source_df.coalesce(1), tmp_path / "an export", sep)
    actual_df = read_csv(
        spark, tmp_path / "an export", source_df.schema, sep, block_bytes=1_000
    )
    assert_rows_equal(actual_df, source_df)
    assert (
        actual_df.select(F.spark_partition_id()).distinct().count()
        == spark.sparkContext.defaultParallelism
    )


@pytest.mark.parametrize(
    "row, reason",
    [("x,c", "CAST"), ("1,b,c", "Not a record"), ('1,"b', "Not a record")],
)
def test_parallel_csv_read_fails_on_malformed_row(spark, tmp_path, row, reason):
    (tmp_path / "export.csv").write_text('1,"a\nb"\n' * 50 + row)
    with pytest.raises(PySparkException, match=reason):
        read_csv(spark, tmp_path, "id int, text string", block_bytes=64).collect()


@pytest.mark.parametrize("block_bytes", ["97", "1m"])
def test_shard_read_preserves_bytes_and_line_numbers_without_checkpointing(
    spark, tmp_path, block_bytes
):
    lines = [
        "\ufeff1,2".encode(),
        b"",
        b"3\r",
        b"\xff\0",
        b"4," * 200,
        *(b"%d" % i for i in range(300)),
    ]
    write(
        tmp_path,
        {
            "train/data_7.csv": b"\n".join(lines),
            "train/label_7.csv": b"",
            "train/data_07.csv": b"stray\n",
        },
    )
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_checkpoints = set(checkpoint_dir.glob("*/*"))
    with default_settings(spark, {"spark.sql.files.maxPartitionBytes": block_bytes}):
        actual_df = read_shard_lines(spark, tmp_path).selectExpr(
            "path", "line_no", "binary(line)"
        )
    assert collect_sorted_rows(actual_df) == [
        ("train/data_7.csv", *numbered_line) for numbered_line in enumerate(lines)
    ]
    assert set(checkpoint_dir.glob("*/*")) <= existing_checkpoints


def test_byte_order_mark_yields_null_score_on_any_line(spark, small_data, tmp_path):
    write(tmp_path, {"test/data_0.csv": "\ufeff1,2\n\ufeff1,2\n1,2\n".encode()})
    score_shard_files(
        spark,
        tmp_path,
        "test",
        load_text_model(spark, small_data, "text_bigram"),
        tmp_path / "scores",
    )
    scores_df = read_scores(spark, tmp_path / "scores").selectExpr(
        "line_no", "score IS NULL"
    )
    assert collect_sorted_rows(scores_df) == [(0, True), (1, True), (2, False)]


def test_options_and_filter_pushdown_prune_files(spark, tmp_path):
    paths = [
        f"{split}/{kind}_{shard}.csv"
        for split in SPLITS
        for kind in KINDS
        for shard in (2, 9, 10, 11)
    ]
    write(tmp_path, dict.fromkeys(paths, b"1\n2\n"))
    spark.dataSource.register(ShardDataSource)
    with default_settings(spark, {"spark.sql.python.filterPushdown.enabled": "true"}):
        pushdown_df = spark.read.load(str(tmp_path), "shard_files", pushdown=True)
        pushdown_df = pushdown_df.filter(
            "split = 'test' AND kind IN ('data', 'other') AND shard BETWEEN 9 AND 10"
        )
        options_df = read_shard_lines(spark, tmp_path, "test", "data", 9, 10)
        scans = [scan.filter("line = '2'") for scan in (pushdown_df, options_df)]
        for scan in scans:
            scan._jdf.queryExecution().toRdd()
        expected_paths = {"test/data_9.csv", "test/data_10.csv"}
        for path in set(paths) - expected_paths:
            (tmp_path / path).unlink()
        assert [{row.path for row in scan.collect()} for scan in scans] == [
            expected_paths
        ] * 2


@pytest.mark.parametrize(
    "bad_row",
    [
        ("test/data_1.csv", 1, "gap"),
        ("../data_1.csv", 0, "1"),
        ("test/data_1.csv", 0, "two\nlines"),
    ],
)
def test_overwrite_is_atomic_and_replaces_all_files(spark, tmp_path, bad_row):
    def write_shards(rows):
        create_local_df(spark, rows, LINES_SCHEMA).coalesce(1).write.save(
            str(tmp_path), "shard_files", "overwrite"
        )

    def read_shards():
        return collect_sorted_rows(
            spark.read.load(str(tmp_path), "shard_files").select(
                "path", "line_no", "line"
            )
        )

    spark.dataSource.register(ShardDataSource)
    initial_rows = [
        ("test/data_0.csv", 0, "1,2"),
        ("test/data_0.csv", 1, ""),
        ("test/data_5.csv", 0, "3"),
    ]
    write_shards(initial_rows)
    with pytest.raises((PySparkException, Py4JJavaError), match="data_1.csv"):
        write_shards([("test/data_0.csv", 0, "new"), bad_row])
    assert read_shards() == initial_rows and list(tmp_path.iterdir()) == [
        Path(SnapshotStore(spark, tmp_path).latest().path)
    ]
    write_shards(initial_rows[-1:])
    assert read_shards() == initial_rows[-1:]
