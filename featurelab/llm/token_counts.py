"""Exact token counts using a two-tier map-side lookup.

The first tier is a broadcast hash table that holds the token counts of the corpus's frequent
pre-tokens. Table misses are encoded through a cache that each Python worker reuses across
tasks. Neither tier affects the counts, and no step requires a shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurelab.llm.batches import (
    GOLDEN_RATIO_64,
    LOW_BYTE_MASKS,
    BoundedCache,
    unpack_binary_array,
    rechunk_batches,
    column,
    apply_text_kernel,
    counts_to_offsets,
    splitmix64_finalize,
    encode_utf8,
)
from featurelab.llm.pre_tokens import PreTokenizer, require_byte_level
from featurelab.sources.storage import ScratchTable

TABLE_ENTRIES = 2**16

# A key packs a pre-token's bytes and length into two 64-bit words. Longer pre-tokens use the worker caches.
KEY_BYTES = 15

MERGED_SUMMARIES = 128
SUMMARY_SCHEMA = "pre_token binary, n bigint"
COUNTS_SCHEMA = "struct<n_tokens: bigint, n_pre_tokens: bigint, n_table_hits: bigint>"

Batches = Iterator[pa.RecordBatch]


class LengthTable(NamedTuple):
    """A tokenizer `definition` and an open-addressing hash table of token counts, where 0 marks an empty slot."""

    definition: str
    keys: np.ndarray
    lengths: np.ndarray

    @staticmethod
    def build(definition: str, pre_tokens: pa.Array) -> LengthTable:
        """Build a table from distinct pre-tokens of up to `KEY_BYTES` bytes, with a load factor of at most 0.5."""
        capacity = 1 << max(2 * len(pre_tokens) - 1, 1).bit_length()
        table = LengthTable(
            definition, np.zeros((2, capacity), np.uint64), np.zeros(capacity, np.uint8)
        )
        keys = _keys(pre_tokens)
        get_token_count = PreTokenizer(definition).length
        assigned_slots = []
        for pre_token, slot in zip(
            pre_tokens.to_pylist(), table._first_slots(keys).tolist()
        ):
            while table.lengths[slot]:
                slot = (slot + 1) % capacity
            table.lengths[slot] = get_token_count(pre_token)
            assigned_slots.append(slot)
        table.keys[:, assigned_slots] = keys
        return table

    def look_up(self, pre_tokens: pa.Array) -> np.ndarray:
        """Return each pre-token's token count, or 0 on a miss. Compares full keys, not hashes."""
        keys = _keys(pre_tokens)
        token_counts = np.zeros(len(pre_tokens), np.int64)
        rows = np.arange(len(pre_tokens))
        slots = self._first_slots(keys)
        while len(rows):
            lengths = self.lengths[slots]
            is_match = (self.keys[0, slots] == keys[0, rows]) & (
                self.keys[1, slots] == keys[1, rows]
            )
            token_counts[rows] = lengths * is_match
            collisions = np.flatnonzero(~is_match & (lengths > 0))
            rows = rows[collisions]
            slots = (slots[collisions] + 1) % len(self.lengths)
        return token_counts

    def _first_slots(self, keys: np.ndarray) -> np.ndarray:
        return (
            splitmix64_finalize(keys[0] + keys[1] * GOLDEN_RATIO_64)
            & (len(self.lengths) - 1)
        ).astype(np.intp)


def fit_length_table(
    docs: DataFrame,
    tokenizer_path: str,
    entries: int = TABLE_ENTRIES,
    text_col: str = "text",
) -> LengthTable:
    """Build a table of up to `entries` frequent pre-tokens in `docs` for a byte-level BPE `.json` tokenizer.

    Each task maintains one Misra-Gries summary of that size. The summaries are materialized and merged
    `MERGED_SUMMARIES` at a time, which retains every pre-token with a frequency above `1 / entries`
    (Agarwal et al., 2012). Counts do not depend on the corpus a table was fitted on, so it can be reused.
    """
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    require_byte_level(definition)

    def summarize_partition(batches: Batches) -> Batches:
        pre_tokenize = PreTokenizer(definition).cut
        value_counts = (
            pre_tokenize(batch["text"])[0].value_counts().flatten()
            for batch in rechunk_batches(batches, "text")
        )
        parts = (pa.record_batch(pair, ["pre_token", "n"]) for pair in value_counts)
        return _misra_gries_summary(
            (
                part.filter(pc.binary_length(part[0]).to_numpy() <= KEY_BYTES)
                for part in parts
            ),
            entries,
        )

    texts = docs.select(encode_utf8(F.make_valid_utf8(column(text_col))).alias("text"))
    summaries = ScratchTable(texts.mapInArrow(summarize_partition, SUMMARY_SCHEMA))
    while True:
        n_partitions = math.ceil(len(summaries.table.inputFiles()) / MERGED_SUMMARIES)
        merged = summaries.table.coalesce(n_partitions).mapInArrow(
            lambda parts: _misra_gries_summary(parts, entries), SUMMARY_SCHEMA
        )
        if n_partitions == 1:
            break
        previous_summaries = summaries
        summaries = ScratchTable(merged)
        previous_summaries.remove()
    frequent_pre_tokens = merged.toArrow()["pre_token"].combine_chunks()
    summaries.remove()
    return LengthTable.build(definition, frequent_pre_tokens)


def count_tokens(
    docs: DataFrame, table: LengthTable, text_col: str = "text"
) -> DataFrame:
    """Add `n_tokens`, `n_pre_tokens` and `n_table_hits` (the number of pre-tokens found in `table`).

    Texts of any length are counted in full, without truncation, padding or BOS/EOS tokens. A special
    token's string counts as one token, and invalid UTF-8 is treated as U+FFFD. Null and empty texts count
    as 0. Rows are counted independently, including duplicates. Existing columns with these names are replaced.
    """
    # Each worker deserializes a broadcast once and caches it, so the dictionary's contents persist across tasks.
    broadcast_state = docs.sparkSession.sparkContext.broadcast((tuple(table), {}))

    def make_kernel():
        table_fields, worker_state = broadcast_state.value
        length_table = LengthTable(*table_fields)
        if not worker_state:
            pre_tokenizer = PreTokenizer(length_table.definition)
            worker_state.update(
                cut=pre_tokenizer.cut, cache=BoundedCache(pre_tokenizer.length)
            )

        def kernel(texts: pa.Array) -> pa.Array:
            pre_tokens, bounds = worker_state["cut"](texts)
            lengths = length_table.look_up(pre_tokens)
            is_hit = lengths > 0
            misses = pre_tokens.filter(~is_hit).dictionary_encode()
            miss_lengths = np.fromiter(
                map(worker_state["cache"].__getitem__, misses.dictionary.to_pylist()),
                np.int64,
            )
            lengths[~is_hit] = miss_lengths[misses.indices.to_numpy()]
            counts = [
                np.diff(counts_to_offsets(lengths)[bounds]),
                np.diff(bounds),
                np.diff(counts_to_offsets(is_hit)[bounds]),
            ]
            return pa.StructArray.from_arrays(counts, output_cols)

        return kernel

    output_cols = ["n_tokens", "n_pre_tokens", "n_table_hits"]
    counts_struct = apply_text_kernel(
        F.make_valid_utf8(column(text_col)), make_kernel, COUNTS_SCHEMA
    )
    return docs.withColumns({name: counts_struct[name] for name in output_cols})


def _keys(pre_tokens: pa.Array) -> np.ndarray:
    """Pack each pre-token's first `KEY_BYTES` bytes and its length (capped at `KEY_BYTES + 1`) into two uint64s."""
    data, offsets = unpack_binary_array(pre_tokens)
    uint64_view = np.ndarray(
        len(data) + 9,
        "<u8",
        np.concatenate([data, np.zeros(16, np.uint8)]),
        strides=(1,),
    )
    starts = offsets[:-1]
    sizes = np.minimum(np.diff(offsets), KEY_BYTES + 1)
    low = uint64_view[starts] & LOW_BYTE_MASKS[np.minimum(sizes, 8)]
    high = uint64_view[starts + 8] & LOW_BYTE_MASKS[np.clip(sizes - 8, 0, 7)]
    return np.stack([low, high | sizes.astype(np.uint64) << 56])


def _misra_gries_summary(parts: Iterable[pa.RecordBatch], entries: int) -> Batches:
    """Merge a stream of partial counts into a Misra-Gries summary, buffering a small multiple of `entries` rows."""

    def merge_and_prune(counts: pa.Table) -> pa.Table:
        totals = counts.group_by("pre_token", use_threads=False).aggregate(
            [("n", "sum")]
        )
        n = totals["n_sum"].to_numpy()
        n = n - (np.partition(n, -entries - 1)[-entries - 1] if len(n) > entries else 0)
        return pa.table({"pre_token": totals["pre_token"], "n": n}).filter(n > 0)

    buffer = pa.schema({"pre_token": pa.binary(), "n": pa.int64()}).empty_table()
    for part in parts:
        buffer = pa.concat_tables([buffer, pa.table(part).cast(buffer.schema)])
        if len(buffer) > 8 * entries:
            buffer = merge_and_prune(buffer)
    yield from merge_and_prune(buffer).to_batches()
