"""Tests for streaming reads from shard file directories."""

import os

import pytest

from featurelab.sources.shard_files import stream_shard_lines
from featurelab.sources.shard_source import ShardDataSource
from featurelab.sources.snapshots import COMPLETION_MARKER
from featurelab.streaming.running import append_to_table
from tests.helpers import collect_sorted_rows


def add_shard_files(root, *names, text="1\n"):
    for name in names:
        file = root / f"{name}.csv"
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_bytes(text.encode())
        os.utime(file, (1, 1))


def list_batch_paths(reader, start_offset, end_offset):
    return sorted(
        file.path
        for partition in reader.partitions(start_offset, end_offset)
        for file, _ in partition.value
    )


def test_restarted_stream_ingests_each_file_once_regardless_of_age(spark, tmp_path):
    root = tmp_path / "shards"

    def run_stream():
        lines_df = stream_shard_lines(spark, str(root), "train").drop("written_at")
        return collect_sorted_rows(
            append_to_table(lines_df, str(tmp_path / "out"), "lines", None).finish()
        )

    add_shard_files(
        root, "train/data_0", "train/data_2", "test/data_0", "train/data_03"
    )
    initial_rows = [("train/data_0.csv", 0, "1"), ("train/data_2.csv", 0, "1")]
    assert run_stream() == initial_rows
    add_shard_files(root, "train/data_1", text="\ufeff7\r\n8")
    assert run_stream() == sorted(
        [
            *initial_rows,
            ("train/data_1.csv", 0, "\ufeff7\r"),
            ("train/data_1.csv", 1, "8"),
        ]
    )


def test_offsets_encode_shard_ranges_and_batch_replay_is_deterministic(tmp_path):
    reader = ShardDataSource({"path": str(tmp_path)}).streamReader(None)
    assert reader.latestOffset() == reader.initialOffset()
    add_shard_files(
        tmp_path, *(f"train/data_{shard}" for shard in range(500) if shard != 7)
    )
    start_offset = reader.latestOffset()
    assert start_offset["edges"] == {"train/data": [0, 7, 8, 500]}
    add_shard_files(tmp_path, "train/data_7", "test/label_9")
    end_offset = reader.latestOffset()
    add_shard_files(tmp_path, "train/data_500")
    (tmp_path / "train/data_3.csv").unlink()
    assert list_batch_paths(reader, start_offset, end_offset) == [
        "test/label_9.csv",
        "train/data_7.csv",
    ]
    (tmp_path / "train/data_7.csv").unlink()
    with pytest.raises(FileNotFoundError, match="unfinished batch"):
        list_batch_paths(reader, start_offset, end_offset)


def test_export_is_visible_only_after_completion_marker_is_written(tmp_path):
    reader = ShardDataSource({"path": str(tmp_path)}).streamReader(None)
    export_dir = tmp_path / "v00000000-ab"
    add_shard_files(tmp_path, "test/data_0")
    start_offset = reader.latestOffset()
    add_shard_files(export_dir, "test/data_0", "test/label_0")
    assert list_batch_paths(reader, start_offset, reader.latestOffset()) == []
    (export_dir / COMPLETION_MARKER).write_text("{}")
    assert list_batch_paths(reader, start_offset, reader.latestOffset()) == [
        "test/data_0.csv",
        "test/label_0.csv",
    ]
