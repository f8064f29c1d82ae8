"""Fill-in-the-middle (FIM) transformation (Bavarian et al., 2022), implemented with a secondary sort.

`split_into_fragments` emits each document as fragments with a bounded number of units, keyed by document
and output position. Repartitioning by document and sorting by position within partitions lets a task
stream them into an incremental digest. To restore a document, its sentinels are used to recover each
fragment's original position, and a second sort reorders the fragments without a shuffle.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from itertools import groupby
from operator import itemgetter, or_
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featurelab.llm.batches import (
    CHUNK_BYTES,
    ROW_BYTES,
    WordIndex,
    rechunk_batches,
    column,
    get_offsets,
    encode_utf8,
)
from featurelab.sources.storage import ddl_to_arrow_schema

CHUNK_UNITS = 4_096

PREFIX, MIDDLE, SUFFIX = range(3)
PLAIN_FORMAT = "plain"
LAYOUTS = {"psm": (PREFIX, SUFFIX, MIDDLE), "spm": (SUFFIX, PREFIX, MIDDLE)}

# The sort key that restores the original fragment order is section * SECTION_STRIDE + output position.
SECTION_STRIDE = 2**40

# Document metadata (`facts`) is stored in a separate fragment, which has no text and sorts last.
LAST_POSITION = 3 * SECTION_STRIDE
METADATA_SCHEMA = "n bigint, form string, prefix_chars bigint, middle_chars bigint, output_sha256 string, restored_sha256 string"

Batches = Iterator[pa.RecordBatch]


class Sentinels(NamedTuple):
    """Sentinel tokens that mark the start of each section."""

    prefix: str = "<P>"
    middle: str = "<M>"
    suffix: str = "<S>"


class Fragment(NamedTuple):
    """Part of an output document. `lot` is the partition key, and `row` distinguishes documents that share it."""

    lot: int
    row: int
    position: int
    plain: bool
    text: bytes
    facts: dict | None = None


def split_into_fragments(
    docs: DataFrame,
    fim_percent: int = 50,
    spm_percent: int = 80,
    seed: int = 42,
    sentinels: Sentinels = Sentinels(),
    chunk_units: int = CHUNK_UNITS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Split each document's output into `Fragment` rows, each holding a sentinel or up to `chunk_units` units.

    A unit is a word with its leading whitespace, or the text's trailing whitespace. Four pseudorandom
    numbers are drawn from the SHA-256 of `<seed>:<id>`. Two pick split points among the n + 1 unit
    boundaries; if they coincide, the middle is empty. The third selects `fim_percent` of the documents to
    transform, and the fourth assigns `spm_percent` of those the `spm` format (suffix, prefix, middle) and
    the rest `psm`. Text that is null, empty or contains a sentinel stays `plain`. A null id is hashed as an
    empty string. Duplicate ids and duplicate rows remain separate documents. Other columns are ignored.
    """
    if chunk_units < 1 or len(set(sentinels) - {""}) < 3:
        raise ValueError(
            "A piece has at least one unit, and the three sentinels differ and are not empty"
        )
    doc_id = column(id_col)
    text = F.coalesce(column(text_col), F.lit(""))
    digest = F.sha2(
        F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256
    )
    draws = [
        F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("bigint")
        for i in range(4)
    ]
    is_plain = reduce(
        or_,
        map(text.contains, sentinels),
        (text == "") | (draws[2] % 100 >= fim_percent),
    )
    rows = docs.select(
        # The partition key is stable across retries regardless of row order, and never spans input partitions.
        F.xxhash64(doc_id, text, F.spark_partition_id()).alias("lot"),
        F.monotonically_increasing_id().alias("row"),
        doc_id.alias("id"),
        F.when(is_plain, PLAIN_FORMAT)
        .when(draws[3] % 100 < spm_percent, "spm")
        .otherwise("psm")
        .alias("form"),
        F.array(*draws[:2]).alias("draws"),
        encode_utf8(text).alias("text"),
    )
    sentinel_bytes = [sentinel.encode() for sentinel in sentinels]

    def generate_fragments(batches: Batches) -> Iterator[Fragment]:
        for batch in rechunk_batches(batches, "text"):
            for (partition_key, row_id, doc_id, fmt, draws, text), boundaries in zip(
                _rows(batch), _unit_boundaries(batch["text"])
            ):
                num_units = len(boundaries) - 1
                metadata = {"id": doc_id, "n": num_units, "form": fmt}
                if fmt == PLAIN_FORMAT:
                    parts = _split_into_chunks(text, boundaries, chunk_units)
                else:
                    middle_start, middle_end = sorted(
                        draw % (num_units + 1) for draw in draws
                    )
                    spans = (
                        boundaries[: middle_start + 1],
                        boundaries[middle_start : middle_end + 1],
                        boundaries[middle_end:],
                    )
                    sections = [
                        _split_into_chunks(text, span, chunk_units) for span in spans
                    ]
                    metadata["prefix_chars"], metadata["middle_chars"] = map(
                        _count_characters, sections[:SUFFIX]
                    )
                    parts = [
                        part
                        for section in LAYOUTS[fmt]
                        for part in (sentinel_bytes[section], *sections[section])
                    ]
                yield from (
                    Fragment(partition_key, row_id, position, fmt == PLAIN_FORMAT, part)
                    for position, part in enumerate(parts)
                )
                yield Fragment(
                    partition_key,
                    row_id,
                    LAST_POSITION,
                    fmt == PLAIN_FORMAT,
                    b"",
                    metadata,
                )

    metadata_ddl = f"facts struct<id {rows.schema['id'].dataType.simpleString()}, {METADATA_SCHEMA}>"
    return _map_partitions_to_fragments(
        rows,
        generate_fragments,
        f"lot bigint, row bigint, position bigint, plain boolean, text binary, {metadata_ddl}",
    )


def assemble_documents(fragments: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Return one row per document with its id, unit count `n`, `form`, `output_sha256` and transformed `output`.

    `prefix_chars` and `middle_chars` count code points, and are null for the plain format.
    """
    assembled = _map_sorted_documents(
        fragments.repartition("lot"),
        lambda document: _merge_fragments(document, "output_sha256", keep_text=True),
    )
    return _select_document_columns(
        assembled, id_col, F.col("text").cast("string").alias("output")
    ).drop("restored_sha256")


def round_trip(
    fragments: DataFrame,
    sentinels: Sentinels = Sentinels(),
    id_col: str = "doc_id",
    keep_text: bool = False,
) -> DataFrame:
    """Return the `assemble_documents` metadata plus `restored_sha256` of the text rebuilt from output and format alone.

    Whole documents are never buffered, unless `keep_text` is set to also return the `restored` text.
    """
    section_by_sentinel = {
        sentinel.encode(): section for section, sentinel in enumerate(sentinels)
    }

    def restore_positions(document: Iterator[Fragment]) -> Iterator[Fragment]:
        digest, section = hashlib.sha256(), PREFIX
        for fragment in document:
            digest.update(fragment.text)
            if fragment.facts:
                yield fragment._replace(
                    facts=fragment.facts | {"output_sha256": digest.hexdigest()}
                )
            elif not fragment.plain and fragment.text in section_by_sentinel:
                section = section_by_sentinel[fragment.text]
            else:
                yield fragment._replace(
                    position=section * SECTION_STRIDE + fragment.position
                )

    repositioned = _map_sorted_documents(
        fragments.repartition("lot"), restore_positions
    )
    restored = _map_sorted_documents(
        repositioned,
        lambda document: _merge_fragments(document, "restored_sha256", keep_text),
    )
    return _select_document_columns(
        restored,
        id_col,
        *([F.col("text").cast("string").alias("restored")] if keep_text else []),
    )


def _unit_boundaries(texts: pa.Array) -> Iterator[np.ndarray]:
    """Yield, for each text, the starting byte offset of every unit followed by the text's end offset."""
    words = WordIndex(texts)
    offsets = get_offsets(texts)
    offsets = (offsets - offsets[0]).tolist()
    bounds = words.bounds.tolist()
    for start, end, start_word, end_word in zip(
        offsets, offsets[1:], bounds, bounds[1:]
    ):
        boundaries = (
            np.concatenate([[start], words.ends[start_word:end_word], [end]]) - start
        )
        yield boundaries[:-1] if boundaries[-1] == boundaries[-2] else boundaries


def _split_into_chunks(
    text: bytes, boundaries: np.ndarray, chunk_units: int
) -> list[bytes]:
    offsets = [*boundaries[:-1:chunk_units].tolist(), int(boundaries[-1])]
    return [text[start:end] for start, end in zip(offsets, offsets[1:])]


def _count_characters(parts: list[bytes]) -> int:
    return sum(len(part.decode(errors="replace")) for part in parts)


def _merge_fragments(
    document: Iterator[Fragment], digest_name: str, keep_text: bool
) -> Iterator[Fragment]:
    """Merge a document's fragments into one, adding the digest of their text to its metadata."""
    digest, parts = hashlib.sha256(), []
    for fragment in document:
        digest.update(fragment.text)
        if keep_text:
            parts.append(fragment.text)
        if fragment.facts:
            yield fragment._replace(
                text=b"".join(parts),
                facts=fragment.facts | {digest_name: digest.hexdigest()},
            )


def _map_sorted_documents(
    fragments: DataFrame, transform: Callable[[Iterator[Fragment]], Iterable[Fragment]]
) -> DataFrame:
    """Sort within partitions and stream each document's fragments through `transform`."""

    def process_partition(batches: Batches) -> Iterator[Fragment]:
        rows = (
            Fragment(*row)
            for batch in rechunk_batches(batches, "text")
            for row in _rows(batch)
        )
        for _, document in groupby(rows, itemgetter(0, 1)):
            yield from transform(document)

    return _map_partitions_to_fragments(
        fragments.sortWithinPartitions("lot", "row", "position"),
        process_partition,
        fragments.schema.toDDL(),
    )


def _map_partitions_to_fragments(
    df: DataFrame,
    generate_fragments: Callable[[Batches], Iterator[Fragment]],
    schema: str,
) -> DataFrame:
    """Apply `generate_fragments` to each partition and emit the results in size-bounded Arrow batches."""
    arrow_schema = ddl_to_arrow_schema(schema)

    def generate_batches(batches: Batches) -> Batches:
        buffer, size = [], 0
        for fragment in generate_fragments(batches):
            buffer.append(fragment)
            size += len(fragment.text) + ROW_BYTES
            if size > CHUNK_BYTES:
                yield pa.record_batch(list(zip(*buffer)), arrow_schema)
                buffer, size = [], 0
        if buffer:
            yield pa.record_batch(list(zip(*buffer)), arrow_schema)

    return df.mapInArrow(generate_batches, schema)


def _rows(batch: pa.RecordBatch) -> Iterator[tuple]:
    return zip(*(values.to_pylist() for values in batch.columns))


def _select_document_columns(
    df: DataFrame, id_col: str, *extra_cols: Column
) -> DataFrame:
    return df.select("facts.*", *extra_cols).withColumnRenamed("id", id_col)
