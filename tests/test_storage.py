"""Tests for file and table storage: round trips and atomicity of interrupted writes."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from featurelab.customers import CUSTOMER_RECIPE
from featurelab.functions.optimizers import Adam
from featurelab.plans.exports import LatestValuesTable
from featurelab.plans.retraining import train_with_checkpoints
from featurelab.plans.shard_scores import read_scores, score_shard_files
from featurelab.plans.text import export_shards, store_examples
from featurelab.queries import exports_sql, shards
from featurelab.queries.inputs import (
    read_export_lines,
    read_customer_records,
    load_training_set,
)
from featurelab.queries.shards_sql import WRITE_PAIRED_SHARDS
from featurelab.session import default_settings
from featurelab.sources.delimited import LINES_PER_FILE, csv_scan, csv_sink, read_csv
from featurelab.sources.models import load_network, load_text_model
from featurelab.sources.shard_files import matrix_shard_scan, read_shard_lines
from featurelab.sources.snapshots import SnapshotStore
from featurelab.sources.storage import create_local_df, materialize, write_table
from featurelab.sources.tables import read_table
from featurelab.sources.upserts import UpsertTable
from tests.helpers import (
    assert_rows_equal,
    get_physical_plan,
    collect_sorted_rows,
    run_sql,
)

VOCABULARY_SIZE = 30_000


@pytest.fixture
def small_file_blocks(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", 500)
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


@pytest.fixture
def remote_folder(spark, tmp_path):
    """Simulate cluster storage with a Hadoop-only ViewFS URI backed by a temporary directory."""
    mount_key = "fs.viewfs.mounttable.cluster.link./shared"
    spark.conf.set(mount_key, tmp_path.as_uri())
    yield "viewfs://cluster/shared"
    spark.conf.unset(mount_key)


def test_training_resumes_from_checkpoint_on_hadoop_file_system(
    spark, small_data, remote_folder, tmp_path
):
    train_args = (
        load_training_set(spark, small_data),
        load_network(spark, small_data, "churn_mlp"),
        Adam(0.01),
    )
    train_with_checkpoints(
        *train_args, f"{remote_folder}/model", epochs=2, stop_after=1
    )
    trained_network = train_with_checkpoints(
        *train_args, f"{remote_folder}/model", epochs=2
    ).network
    assert (
        load_network(spark, f"{remote_folder}/model", "churn_mlp").weights.tolist()
        == trained_network.weights.tolist()
    )
    assert len(list(tmp_path.glob("model/runs/*/checkpoints/*/_COMPLETE"))) == 2


def test_csv_scan_preserves_line_order_across_partitions(
    spark, tmp_path, small_file_blocks
):
    (tmp_path / "a.csv").write_text(
        "".join(f'{i},"x, {i}"\r\n' for i in range(500)) + 'open,"quote\n1,2\n'
    )
    scanned_df = (
        csv_scan(spark, tmp_path, ["number", "text"])
        .orderBy("line_id")
        .select("well_formed", "number", "text")
    )
    expected = [(True, str(i), f"x, {i}") for i in range(500)] + [
        (False, None, None),
        (True, "1", "2"),
    ]
    assert [tuple(row) for row in scanned_df.collect()] == expected


def test_line_numbers_and_ids_are_independent_of_partition_size(spark, tmp_path):
    (tmp_path / "b.csv").write_bytes("\ufeffname\r\n\r\n\ufeffx\n".encode())
    (tmp_path / "a.csv").write_text("".join(f"{i}\n" for i in range(400)))
    second_file_rows = [
        (LINES_PER_FILE + i, i, name)
        for i, name in enumerate(["name", None, "\ufeffx"])
    ]
    for partition_bytes in ("300", "1m"):
        with default_settings(
            spark, {"spark.sql.files.maxPartitionBytes": partition_bytes}
        ):
            scanned_df = csv_scan(spark, tmp_path, ["name"]).select(
                "line_id", "line_no", "name"
            )
        assert collect_sorted_rows(scanned_df) == [
            *((i, i, str(i)) for i in range(400)),
            *second_file_rows,
        ]


def test_small_shard_scan_avoids_join_and_skips_unrelated_files(spark, tmp_path):
    (tmp_path / "test").mkdir()
    for shard in (1, 2, 10):
        (tmp_path / "test" / f"data_{shard}.csv").write_text(f"{shard}\n")
    # Deliberately invalid gzip file: any reader that opens it fails.
    (tmp_path / "test" / "data_3.csv.gz").write_text("not compressed")
    lines_df = read_shard_lines(spark, tmp_path, first_shard=2, last_shard=9)
    assert collect_sorted_rows(lines_df.select("path", "line")) == [
        ("test/data_2.csv", "2")
    ]
    assert "Join" not in get_physical_plan(
        lines_df
    ) and "Exchange" not in get_physical_plan(lines_df)


def test_shards_are_written_through_a_mount_table(spark, awkward_data, remote_folder):
    layout_df = export_shards(
        read_table(spark, awkward_data, "token_examples"),
        "example_id",
        VOCABULARY_SIZE,
        remote_folder,
    )
    assert read_shard_lines(spark, remote_folder).count() == 2 * layout_df.count() > 0


def test_rerun_overwrites_scores_only_in_its_shard_range(spark, small_data, tmp_path):
    model = load_text_model(spark, small_data, "text_bigram")
    split_dir = tmp_path / "test"
    split_dir.mkdir()
    for shard in range(4):
        (split_dir / f"data_{shard}.csv").write_text("1,2\n\nx\n")
    score_shard_files(spark, tmp_path, "test", model, tmp_path / "scores")
    (split_dir / "data_0.csv").write_text("")
    (split_dir / "data_1.csv").write_text("")
    (split_dir / "data_2.csv").write_text("3\n")
    score_shard_files(spark, tmp_path, "test", model, tmp_path / "scores", 1, 2)
    score_shard_files(spark, tmp_path, "train", model, tmp_path / "scores")
    scores_df = read_scores(spark, tmp_path / "scores").selectExpr(
        "shard", "line_no", "score IS NOT NULL"
    )
    assert collect_sorted_rows(scores_df) == [
        (0, 0, True),
        (0, 2, False),
        (2, 0, True),
        (3, 0, True),
        (3, 2, False),
    ]


def test_csv_sink_omits_header_and_overwrites_previous_export(spark, tmp_path):
    csv_sink(spark.range(100).repartition(4), tmp_path / "out")
    df = create_local_df(
        spark, [(1, 'a "b"; c', 0.1), (2, None, None)], "id int, text string, x double"
    ).coalesce(1)
    csv_sink(df, tmp_path / "out", sep=";")
    assert [path.read_text() for path in (tmp_path / "out").glob("part-*")] == [
        '1;"a ""b""; c";0.1\n2;;\n'
    ]
    assert_rows_equal(read_csv(spark, tmp_path / "out", df.schema, sep=";"), df)


@pytest.mark.parametrize(
    "write",
    [csv_sink, lambda df, path: write_table(df, str(path))],
    ids=["csv", "parquet"],
)
def test_writers_overwrite_only_previous_output(spark, tmp_path, write):
    (tmp_path / "stopped" / "_temporary").mkdir(parents=True)
    (tmp_path / "stopped" / "part-half").write_text("half")
    write(spark.range(3), tmp_path / "stopped")
    assert not (tmp_path / "stopped" / "part-half").exists()

    (tmp_path / "notes.txt").write_text("mine")
    for path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(FileExistsError, match="not an earlier result"):
            write(spark.range(3), path)
    assert (tmp_path / "notes.txt").read_text() == "mine"


def test_shard_scan_preserves_line_numbers_across_partitions(
    spark, tmp_path, small_file_blocks
):
    for split in ("train", "test"):
        (tmp_path / split).mkdir()
        (tmp_path / split / "data_10.csv").write_text(
            "".join(f"{i},0\r\n" if i != 7 else "\n" for i in range(600))
        )
        (tmp_path / split / "label_2.csv").write_text("1.0e+00")
        (tmp_path / split / "data_3.csv.tmp").write_text("1\n")
    expected_data = [
        ("test", "data", 10, i, [float(i), 0.0]) for i in range(600) if i != 7
    ]
    assert_rows_equal(
        matrix_shard_scan(spark, tmp_path, "test"),
        [*expected_data, ("test", "label", 2, 0, [1.0])],
    )
    expected_labels = [(split, "label", 2, 0, [1.0]) for split in ("train", "test")]
    assert_rows_equal(matrix_shard_scan(spark, tmp_path, kind="label"), expected_labels)


def test_shard_line_numbers_are_stable_when_partition_size_changes(spark, tmp_path):
    (tmp_path / "train").mkdir()
    (tmp_path / "train" / "data_0.csv").write_text(
        "".join(f"{i}\n" for i in range(600))
    )
    with default_settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        lines_df = read_shard_lines(spark, tmp_path)
    assert not any(name.endswith(".csv") for name in lines_df.inputFiles())
    assert collect_sorted_rows(lines_df.select("line_no", "line")) == [
        (i, str(i)) for i in range(600)
    ]


def test_exported_shards_match_examples_and_round_trip(spark, awkward_data, tmp_path):
    examples_df = read_table(spark, awkward_data, "token_examples")
    export_shards(
        examples_df, "example_id", VOCABULARY_SIZE, tmp_path / "shards", shard_rows=16
    )
    layout_df = shards.write_paired_shards(spark, awkward_data, tmp_path)
    snapshot_dir = Path(SnapshotStore(spark, tmp_path / "shards").latest().path)

    expected = {}
    for split, shard, _, _, *lines in collect_sorted_rows(
        run_sql(awkward_data, WRITE_PAIRED_SHARDS)
    ):
        for kind, line in zip(("data", "label"), lines):
            name = f"{split}/{kind}_{shard}.csv"
            expected[name] = f"{expected.get(name, '')}{line}\n"
    assert {
        str(path.relative_to(snapshot_dir)): path.read_text()
        for path in snapshot_dir.glob("*/*")
    } == expected

    stored = store_examples(
        read_shard_lines(spark, tmp_path / "shards"),
        VOCABULARY_SIZE,
        tmp_path / "stored",
    )
    expected_df = layout_df.join(examples_df.drop("split"), "example_id")
    assert_rows_equal(stored.examples, expected_df.select(*stored.examples.columns))
    assert stored.quarantined.isEmpty()


def test_invalid_shards_and_pairs_are_quarantined(spark, awkward_data, tmp_path):
    shards.pair_shard_labels(spark, awkward_data, tmp_path)
    quarantine_df = spark.read.parquet(str(tmp_path / "quarantine"))
    counts = dict(collect_sorted_rows(quarantine_df.groupBy("reason").count()))
    assert counts == {
        "mismatch": 6,
        "no_data": 1,
        "no_labels": 3,
        "unknown_token": 10,
        "label": 3,
    }
    split_dirs = (tmp_path / "pairs" / "valid=true").glob("split=*")
    assert sorted(path.name for path in split_dirs) == ["split=test", "split=train"]


def test_missing_evaluation_shards_are_reported(spark, awkward_data, tmp_path):
    shards.split_select(spark, awkward_data, tmp_path)
    expected_missing = [
        (shard,) for shard in range(782) if shard not in (5, 9, 10, 781)
    ]
    assert (
        collect_sorted_rows(spark.read.parquet(str(tmp_path / "missing_shards")))
        == expected_missing
    )


def test_materialize_writes_to_checkpoint_dir(spark):
    (file,) = materialize(spark.range(1, numPartitions=1)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file


def test_retention_deletes_only_snapshots_from_same_writer(spark, tmp_path):
    with SnapshotStore(spark, tmp_path).publish(1, author="earlier"):
        pass
    (tmp_path / "v00000009-abc").mkdir()
    store = SnapshotStore(spark, tmp_path, keep=1)
    for version in (2, 3, 4):
        with store.publish(version):
            pass
    assert [(s.number, s.notes) for s in store.newest_first()] == [
        (4, {}),
        (1, {"author": "earlier"}),
    ]
    assert (tmp_path / "v00000009-abc").exists()


def test_upserts_compact_and_keep_latest_row_per_key(spark, tmp_path):
    table = UpsertTable(spark, tmp_path, ["key"], max_changes=2)
    expected = {}
    for step in range(6):
        changes = {step: step, step % 2: step, None: step}
        table.upsert(create_local_df(spark, changes.items(), "key int, value int"))
        expected |= changes
        assert_rows_equal(table.read(), list(expected.items()))
    assert [s.notes["full"] for s in SnapshotStore(spark, tmp_path).newest_first()] == [
        False,
        False,
        True,
    ] * 2


def test_failed_upsert_leaves_table_unchanged(spark, tmp_path):
    table = UpsertTable(spark, tmp_path, ["id"], max_changes=0)
    table.upsert(spark.range(3).withColumn("value", F.lit(1)))
    with pytest.raises(PySparkException):
        table.upsert(
            spark.range(9).selectExpr(
                "id", "IF(id = 8, raise_error('stop'), 2) AS value"
            )
        )
    assert collect_sorted_rows(table.read()) == [(0, 1), (1, 1), (2, 1)]


def test_merges_are_order_independent_and_idempotent(spark, awkward_data, tmp_path):
    table = LatestValuesTable(spark, tmp_path, CUSTOMER_RECIPE, "customer_id")
    lines_df = read_export_lines(spark, awkward_data)
    table.merge_lines(lines_df.filter("file_name != 'a.csv'"))
    table.merge_records(read_customer_records(spark, awkward_data))
    table.merge_lines(lines_df.filter("file_name != 'A.csv'"))
    assert_rows_equal(
        table.read(), run_sql(awkward_data, exports_sql.CUSTOMER_FEATURE_UPSERT)
    )
