"""The `shard_files` Spark data source and sink for directories of `<split>/<kind>_<shard>.csv` files.

Reads return one row per line, with its exact bytes and line number. LF is the only line terminator.
If the directory contains exports, the latest complete one is read. These options prune files before any is opened:

- `split`, `kind`, `first_shard` and `last_shard`. The shard bounds are inclusive.
- `pushdown`: also prune files using the query's filters on `split`, `kind` and `shard`. Requires
  `spark.sql.python.filterPushdown.enabled`. Disabled by default because Spark 4.1 caches one plan per loaded
  DataFrame regardless of later filters, so the DataFrame must be reloaded for every scan.

`tasks` and `block_bytes` control partition size. A file is split into blocks if `lines_before` provides their
line counts, which `read_shard_lines` takes care of; otherwise a single task streams the whole file.

Streaming reads accept the same options, except `pushdown` and `lines_before`. Each micro-batch contains the files
added since the previous one, regardless of modification time; all files in a new export count as new. Each file
is read once, so it must be created by an atomic rename and remain in place until its micro-batch completes.

Writes require `overwrite` mode and the columns `path`, `line_no` and `line`, with each file's lines contiguous
and in order. The files become the current export when the job commits. A failed job publishes nothing.
"""

from __future__ import annotations

import json
import operator
import re
import uuid
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping
from contextlib import suppress
from datetime import datetime
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSelector
from pyspark.sql import datasource as api
from pyspark.sql.types import StructType

from featurelab.functions.arrays import iter_key_runs
from featurelab.operators.shards import KINDS, SHARD_PATH_PATTERN
from featurelab.operators.tokens import SPLITS
from featurelab.sources.blocks import Block, read_block_records
from featurelab.sources.snapshots import SNAPSHOT_FOLDER_PATTERN, COMPLETION_MARKER
from featurelab.sources.storage import join
from featurelab.sources.task_files import (
    READ_BYTES,
    resolve_filesystem,
    write_file_atomically,
)

LINE_SCHEMA = "path string, line_no bigint, written_at timestamp, line string, split string, kind string, shard bigint"

# Estimated cost of opening a file, in equivalent bytes read. Starting a task costs roughly `READ_BYTES`.
FILE_OPEN_COST_BYTES = 2**16
BLOCK_BYTES = 2**27

FILTER_OPERATORS = {
    api.EqualTo: operator.eq,
    api.GreaterThan: operator.gt,
    api.GreaterThanOrEqual: operator.ge,
    api.LessThan: operator.lt,
    api.LessThanOrEqual: operator.le,
    api.In: lambda value, values: value in values,
}


class ShardFile(NamedTuple):
    """Metadata for a shard file, including the fields parsed from its path."""

    uri: str
    size: int
    path: str
    written_at: datetime
    split: str
    kind: str
    shard: int


class ShardDataSource(api.DataSource):
    """Data source for shard files. Register it with `spark.dataSource.register(ShardDataSource)`."""

    @classmethod
    def name(cls) -> str:
        return "shard_files"

    def schema(self) -> str:
        return LINE_SCHEMA

    def reader(self, schema: StructType) -> api.DataSourceReader:
        return (
            _ShardPushdownReader
            if self.options.get("pushdown") == "true"
            else _ShardReader
        )(self.options)

    def streamReader(self, schema: StructType) -> api.DataSourceStreamReader:
        return _ShardStreamReader(self.options)

    def writer(self, schema: StructType, overwrite: bool) -> api.DataSourceArrowWriter:
        if not overwrite:
            raise ValueError(
                "An export takes the place of the one before it; write it in mode overwrite"
            )
        return _ShardWriter(self.options["path"])


def list_shard_files(options: Mapping[str, str]) -> list[ShardFile]:
    """List the shard files matching the options, skipping the directories of excluded splits."""
    return _list_files_under(_get_latest_export(options["path"])[1], options)


def _list_files_under(root: str, options: Mapping[str, str]) -> list[ShardFile]:
    file_system, folder = resolve_filesystem(root)
    first_shard = int(options.get("first_shard", 0))
    last_shard = int(options.get("last_shard", 2**63))
    files = []
    for split in (name for name in SPLITS if options.get("split", name) == name):
        for info in file_system.get_file_info(
            FileSelector(join(folder, split), allow_not_found=True)
        ):
            path = f"{split}/{info.base_name}"
            if info.is_file and re.fullmatch(SHARD_PATH_PATTERN, path):
                kind, shard = info.base_name.removesuffix(".csv").split("_")
                if (
                    options.get("kind", kind) == kind
                    and first_shard <= int(shard) <= last_shard
                ):
                    files.append(
                        ShardFile(
                            join(root, path),
                            info.size,
                            path,
                            info.mtime,
                            split,
                            kind,
                            int(shard),
                        )
                    )
    return sorted(files, key=operator.attrgetter("split", "shard", "kind"))


class _ShardReader(api.DataSourceReader):
    def __init__(self, options: Mapping[str, str]) -> None:
        if (
            options.get("split", SPLITS[0]) not in SPLITS
            or options.get("kind", KINDS[0]) not in KINDS
        ):
            raise ValueError(f"A split is one of {SPLITS}, and a kind one of {KINDS}")
        self._options, self._filters = options, []

    def partitions(self) -> list[api.InputPartition]:
        return self.dealt(
            file
            for file in list_shard_files(self._options)
            if all(
                FILTER_OPERATORS[type(pred)](getattr(file, *pred.attribute), pred.value)
                for pred in self._filters
            )
        )

    def dealt(self, files: Iterable[ShardFile]) -> list[api.InputPartition]:
        """Pack consecutive files and blocks into input partitions of roughly equal size."""
        block_bytes = int(self._options.get("block_bytes", BLOCK_BYTES))
        lines_before, blocks = json.loads(self._options.get("lines_before", "{}")), []
        for file in files:
            starts, line_counts = zip(*lines_before.get(file.uri, [(0, 0)]))
            blocks += [
                (file, Block(file.uri, *span))
                for span in zip(starts, [*starts[1:], file.size], line_counts)
            ]
        costs = np.array(
            [block.end - block.start + FILE_OPEN_COST_BYTES for _, block in blocks],
            np.int64,
        )
        target_bytes = min(
            max(costs.sum() // int(self._options.get("tasks", 1)) + 1, READ_BYTES),
            block_bytes + FILE_OPEN_COST_BYTES,
        )
        return [
            api.InputPartition(blocks[run])
            for _, run in iter_key_runs((costs.cumsum() - costs) // target_bytes)
        ]

    def read(self, partition: api.InputPartition | None) -> Iterator[pa.RecordBatch]:
        chunks, buffered_bytes = [], 0
        for file, block in partition.value if partition else ():
            line_no = block.before + (block.start > 0)
            for lines in filter(len, read_block_records(block)):
                chunks.append((file, line_no, lines))
                line_no = line_no + len(lines)
                buffered_bytes = buffered_bytes + lines.nbytes
                if buffered_bytes >= READ_BYTES:
                    yield _build_line_batch(chunks)
                    chunks, buffered_bytes = [], 0
        if chunks:
            yield _build_line_batch(chunks)


class _ShardPushdownReader(_ShardReader):
    def pushFilters(self, filters: list[api.Filter]) -> Iterable[api.Filter]:
        pushable_cols = [("split",), ("kind",), ("shard",)]
        self._filters = [
            pred
            for pred in filters
            if type(pred) in FILTER_OPERATORS and pred.attribute in pushable_cols
        ]
        return [pred for pred in filters if pred not in self._filters]


class _ShardStreamReader(api.DataSourceStreamReader):
    """Stream reader whose offsets store a `folder` and the shard range boundaries (`edges`) per split and kind.

    Offset size grows with gaps in the shard numbering rather than file count, and late-arriving files are still read.
    """

    def __init__(self, options: Mapping[str, str]) -> None:
        self._options = options
        self._reader = _ShardReader(options)

    def initialOffset(self) -> dict:
        return {"folder": self._options["path"], "edges": {}}

    def latestOffset(self) -> dict:
        (_, folder), bounds = _get_latest_export(self._options["path"]), defaultdict(
            set
        )
        for file in _list_files_under(folder, self._options):
            bounds[f"{file.split}/{file.kind}"] ^= {file.shard, file.shard + 1}
        return {
            "folder": folder,
            "edges": {key: sorted(bounds[key]) for key in sorted(bounds)},
        }

    def partitions(self, start: dict, end: dict) -> list[api.InputPartition]:
        processed = start["edges"] if start["folder"] == end["folder"] else {}
        available = end["edges"]

        def is_new(key: str, shard: int) -> bool:
            return (
                bisect_right(available.get(key, ()), shard) % 2
                > bisect_right(processed.get(key, ()), shard) % 2
            )

        all_files = _list_files_under(end["folder"], self._options)
        new_files = [
            file
            for file in all_files
            if is_new(f"{file.split}/{file.kind}", file.shard)
        ]
        expected_count = 0
        for key, bounds in available.items():
            shard_ranges = pairwise(sorted({*bounds, *processed.get(key, ())}))
            expected_count += sum(
                upper - lower for lower, upper in shard_ranges if is_new(key, lower)
            )
        if len(new_files) < expected_count:
            raise FileNotFoundError(
                f"{expected_count - len(new_files)} files of an unfinished batch have left {end['folder']}"
            )
        return self._reader.dealt(new_files) or [api.InputPartition([])]

    def read(self, partition: api.InputPartition) -> Iterator[pa.RecordBatch]:
        return self._reader.read(partition)


class _ShardWriter(api.DataSourceArrowWriter):
    """Writes to a new export directory under the root. Readers ignore it until it has a completion marker."""

    def __init__(self, root: str) -> None:
        self._folder = join(
            root, f"v{_get_latest_export(root)[0] + 1:08d}-{uuid.uuid4().hex[:12]}"
        )

    def write(self, iterator: Iterator[pa.RecordBatch]) -> api.WriterCommitMessage:
        for path, batches in group_lines_by_file(iterator):
            if not re.fullmatch(SHARD_PATH_PATTERN, path or ""):
                raise ValueError(f"{path} is not the name of a shard file")
            write_file_atomically(
                join(self._folder, path),
                map(as_file_bytes, _require_consecutive_lines(path, batches)),
            )
        return api.WriterCommitMessage()

    def commit(self, messages: list) -> None:
        write_file_atomically(join(self._folder, COMPLETION_MARKER), [b"{}"])

    def abort(self, messages: list) -> None:
        file_system, folder = resolve_filesystem(self._folder)
        # Cleanup may race with tasks that are still shutting down; any leftover files are never read.
        with suppress(OSError):
            file_system.delete_dir(folder)


def group_lines_by_file(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[str, Iterator[pa.RecordBatch]]]:
    """Group consecutive rows by `path`, returning each path with an iterator over its batches."""
    encoded = (
        (batch, batch["path"].dictionary_encode("encode").indices.to_numpy())
        for batch in batches
    )
    slices = (
        batch[rows]
        for batch, path_indices in encoded
        for _, rows in iter_key_runs(path_indices)
    )
    return groupby(slices, lambda batch_slice: batch_slice["path"][0].as_py())


def as_file_bytes(part: pa.RecordBatch) -> bytes:
    """Serialize the `line` column to bytes, terminating each line with LF."""
    return b"\n".join([*part["line"].cast(pa.binary()).to_pylist(), b""])


def _require_consecutive_lines(
    path: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the batches, raising if line numbers would not round-trip, e.g. when two tasks write the same file."""
    next_line_no = 0
    for batch in batches:
        in_order = np.array_equal(
            batch["line_no"].to_numpy(),
            np.arange(next_line_no, next_line_no + len(batch)),
        )
        if (
            not in_order
            or batch["line"].null_count
            or pc.any(pc.match_substring(batch["line"], "\n")).as_py()
        ):
            raise ValueError(
                f"The lines of {path} must come together, numbered from 0, and hold no line feed"
            )
        next_line_no += len(batch)
        yield batch


def _get_latest_export(root: str) -> tuple[int, str]:
    """Return the version and directory of the latest complete export, or `(-1, root)` if there is none."""
    file_system, folder = resolve_filesystem(root)
    names = (
        info.base_name
        for info in file_system.get_file_info(
            FileSelector(folder, allow_not_found=True)
        )
    )
    for match in sorted(
        filter(None, map(SNAPSHOT_FOLDER_PATTERN.fullmatch, names)),
        key=lambda match: -int(match[1]),
    ):
        if file_system.get_file_info(join(folder, match[0], COMPLETION_MARKER)).is_file:
            return int(match[1]), join(root, match[0])
    return -1, root


def _build_line_batch(chunks: list[tuple[ShardFile, int, pa.Array]]) -> pa.RecordBatch:
    """Combine `(file, first line number, lines)` chunks into a single record batch."""
    files, start_line_nos, lines = zip(*chunks)
    file_indices = np.repeat(np.arange(len(chunks)), list(map(len, lines)))
    line_nos = np.concatenate(
        [
            np.arange(start, start + len(chunk))
            for start, chunk in zip(start_line_nos, lines)
        ]
    )

    def build_file_columns(*names: str) -> dict[str, pa.Array]:
        return {
            name: pa.array([getattr(file, name) for file in files]).take(file_indices)
            for name in names
        }

    metadata = {
        **build_file_columns("path"),
        "line_no": line_nos,
        **build_file_columns("written_at"),
    }
    return pa.record_batch(
        {
            **metadata,
            "line": pa.concat_arrays(lines),
            **build_file_columns("split", "kind", "shard"),
        }
    )
