"""Find all fingerprint pairs within a Hamming radius using hash tables keyed on masked bits.

A mask family guarantees that two fingerprints within the radius collide under at least one mask,
so only fingerprints in the same bucket are compared. Members of an oversized bucket can differ only
in the bits outside its mask, so the same family is applied to those bits to split it further.
Buckets that are still oversized after the last level are compared tile by tile. No pair is missed,
and no task holds more than two tiles of a bucket.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurelab.functions.sqltext import sql_literals
from featurelab.llm.batches import rechunk_batches, get_offsets
from featurelab.llm.groups import salted_left_join
from featurelab.sources.storage import materialize

MAX_BUCKET = 512
CHUNK_MEMBERS = 2**15

MaskFamily = Callable[[Sequence[int]], list[int]]
Pairs = Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]
PairSummarizer = Callable[[pa.StructArray, Pairs], Iterator[pa.RecordBatch]]


def covering_masks(positions: Sequence[int], radius: int) -> list[int]:
    """Return the 2^(radius + 1) - 1 covering LSH masks (Pagh, 2016), each selecting about half the positions.

    Non-zero vectors of radius + 1 bits are assigned to positions round-robin, and mask `v` selects those
    whose vector has an odd dot product with `v`. Any `radius` vectors are all orthogonal to some `v`,
    whose mask therefore excludes every differing bit.
    """
    vectors = range(1, 2 ** (radius + 1))
    return [
        sum(
            1 << bit
            for i, bit in enumerate(positions)
            if (vectors[i % len(vectors)] & v).bit_count() % 2
        )
        for v in vectors
    ]


def block_masks(
    positions: Sequence[int], radius: int, key_blocks: int = 1
) -> list[int]:
    """Return permuted-table masks (Manku et al., 2007), each selecting `key_blocks` of radius + key_blocks blocks.

    The differing bits affect at most `radius` blocks, so all key blocks match in at least one table.
    """
    blocks = [
        sum(1 << int(bit) for bit in block)
        for block in np.array_split(positions, radius + key_blocks)
    ]
    return [sum(selected) for selected in combinations(blocks, key_blocks)]


class MaskTable(NamedTuple):
    """A hash table's mask, plus the masks of earlier tables, used to skip pairs that those already report."""

    mask: int
    earlier: tuple[int, ...]

    def split(self, family: MaskFamily, n_bits: int) -> list[MaskTable]:
        masks = family([bit for bit in range(n_bits) if not self.mask >> bit & 1])
        return [
            MaskTable(self.mask | mask, (*self.earlier, *masks[:i]))
            for i, mask in enumerate(masks)
        ]


def search(
    fingerprints: DataFrame,
    n_bits: int,
    radius: int,
    family: MaskFamily,
    summarize: PairSummarizer,
    schema: str,
    levels: int,
    max_bucket: int = MAX_BUCKET,
) -> DataFrame:
    """Pass each fingerprint pair within `radius` to `summarize` exactly once and return its output.

    `fingerprints` must be materialized and distinct, with a `bits` column of 64-bit words, least significant
    first. `summarize` receives a subset of its rows and batches of (left index, right index, distance).
    """
    tables, parent_ids = [MaskTable(0, ())], [0]
    entries = fingerprints.select(
        F.struct(*fingerprints.columns).alias("member"), F.lit(0).alias("table")
    )
    cells = None
    for _ in range(levels):
        entries = _assign_to_subtables(entries, tables, parent_ids, family, n_bits)
        bucket_sizes = entries.groupBy("table", "bucket").agg(
            F.count("*").alias("size")
        )
        oversized = materialize(bucket_sizes.filter(F.col("size") > max_bucket))
        parent_ids = (
            []
            if oversized.isEmpty()
            else [row.table for row in oversized.select("table").distinct().collect()]
        )
        if parent_ids:
            sized_entries = materialize(
                salted_left_join(entries, oversized, ["table", "bucket"], ["member"])
            )
            entries = sized_entries.filter("size IS NOT NULL")
            small_bucket_entries = sized_entries.filter("size IS NULL")
        else:
            small_bucket_entries = entries
        untiled_cells = small_bucket_entries.selectExpr(
            "table", "bucket", "0 AS low", "0 AS high", "0 AS tile", "member"
        )
        cells = untiled_cells if cells is None else cells.unionByName(untiled_cells)
        if not parent_ids:
            break
    else:
        cells = cells.unionByName(_tile_buckets(entries, max_bucket))

    cell_members = F.collect_list(F.struct("tile", "member")).alias("cell")
    grouped_cells = cells.groupBy("table", "bucket", "low", "high").agg(cell_members)
    candidate_cells = grouped_cells.filter("size(cell) > 1").selectExpr(
        "table", "low = high AS diagonal", "cell"
    )
    masks, earlier_masks = _build_mask_arrays(tables, n_bits)

    def compare_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rechunk_batches(batches, "cell", CHUNK_MEMBERS):
            yield from summarize(
                batch["cell"].flatten().field("member"),
                _find_pairs_within_radius(batch, masks, earlier_masks, radius),
            )

    return candidate_cells.mapInArrow(compare_batches, schema)


def _assign_to_subtables(
    entries: DataFrame,
    tables: list[MaskTable],
    parent_ids: list[int],
    family: MaskFamily,
    n_bits: int,
) -> DataFrame:
    """Assign each member to a bucket in every subtable of its table. Appends the subtables to `tables` in place."""
    map_entries = []
    for parent_id in sorted(parent_ids):
        children = tables[parent_id].split(family, n_bits)
        indexed_masks = enumerate(
            (
                sql_literals(_words(c.mask, n_bits).view(np.int64).tolist())
                for c in children
            ),
            len(tables),
        )
        struct_template = (
            "named_struct('table', {}, 'mask', cast(array({}) AS array<bigint>))"
        )
        map_entries.append(
            f"{parent_id}, array({', '.join(struct_template.format(*child) for child in indexed_masks)})"
        )
        tables.extend(children)
    # There are at most (family size) ^ levels tables regardless of the data, so inline them as plan literals.
    exploded = entries.selectExpr(
        "member", f"inline(map({', '.join(map_entries)})[table])"
    )
    bucket = F.xxhash64(
        *(F.expr(f"member.bits[{i}] & mask[{i}]") for i in range(n_bits // 64))
    )
    return exploded.select("member", "table", bucket.alias("bucket"))


def _tile_buckets(entries: DataFrame, max_bucket: int) -> DataFrame:
    """Split each bucket into tiles and replicate members so that each pair of tiles forms one comparison cell."""
    n_tiles = F.ceil(F.col("size") / max_bucket).cast("int")
    tile = F.pmod(F.hash("member"), n_tiles).alias("tile")
    replicated = entries.select(
        "table",
        "bucket",
        "member",
        tile,
        F.explode(F.sequence(F.lit(0), n_tiles - 1)).alias("other"),
    )
    cell_keys = ["least(tile, other) AS low", "greatest(tile, other) AS high"]
    return replicated.selectExpr("table", "bucket", *cell_keys, "tile", "member")


def _words(mask: int, n_bits: int) -> np.ndarray:
    return np.frombuffer(mask.to_bytes(n_bits // 8, "little"), "<u8")


def _build_mask_arrays(
    tables: list[MaskTable], n_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each table's mask and earlier masks, padding the latter with all-ones masks, which never collide."""
    max_earlier = max(len(table.earlier) for table in tables)
    full_mask = 2**n_bits - 1
    padded = [
        [*table.earlier, *[full_mask] * (max_earlier + 1 - len(table.earlier))]
        for table in tables
    ]
    masks = np.array([_words(table.mask, n_bits) for table in tables])
    return masks, np.array([[_words(mask, n_bits) for mask in row] for row in padded])


def _find_pairs_within_radius(
    cells: pa.RecordBatch, masks: np.ndarray, earlier_masks: np.ndarray, radius: int
) -> Pairs:
    """Yield pairs within `radius` by comparing members at increasing offsets, vectorized across all cells."""
    offsets = get_offsets(cells["cell"])
    sizes = np.diff(offsets)
    members = cells["cell"].flatten()
    bits = (
        members.field("member")
        .field("bits")
        .flatten()
        .to_numpy()
        .view(np.uint64)
        .reshape(len(members), -1)
    )
    tile_ids = members.field("tile").to_numpy()
    table_ids = np.repeat(cells["table"].to_numpy(), sizes)
    is_diagonal = np.repeat(cells["diagonal"].to_numpy(zero_copy_only=False), sizes)
    cell_ends = np.repeat(offsets[1:] - offsets[0], sizes)
    active = np.arange(len(members))
    for step in range(1, sizes.max()):
        active = active[active + step < cell_ends[active]]
        distance = np.bitwise_count(bits[active] ^ bits[active + step]).sum(
            axis=1, dtype=np.int32
        )
        within_radius = distance <= radius
        left = active[within_radius]
        distance = distance[within_radius]
        diff_bits = bits[left] ^ bits[left + step]
        should_emit = (
            is_diagonal[left] | (tile_ids[left] != tile_ids[left + step])
        ) & ~(diff_bits & masks[table_ids[left]]).any(axis=1)
        should_emit &= (
            (diff_bits[:, None] & earlier_masks[table_ids[left]])
            .any(axis=2)
            .all(axis=1)
        )
        yield left[should_emit], left[should_emit] + step, distance[should_emit]
