"""Compress integer vectors to short codes with product quantization (Jegou et al., 2011).

Each vector is split into equal-length subvectors, and each subvector is replaced by the index of the nearest
entry in its codebook. Entries are found by equal-average search (Guan and Kamel, 1992): two d-dimensional
subvectors whose sums differ by g have a squared distance of at least g^2 / d, so most entries can be pruned.
All arithmetic uses integers, so results do not depend on how the rows are partitioned.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featurelab.functions.arrays import matrix_to_lists
from featurelab.llm.batches import (
    binary_array,
    unpack_binary_array,
    column,
    get_offsets,
    concat_ranges,
)

NUM_SUBVECTORS = 16
CODEBOOK_SIZE = 64
KMEANS_ITERATIONS = 2

# Codes use one byte per subvector.
MAX_CODEBOOK_SIZE = 256

# The codebooks are sent to every task, and their sums are collected to the driver.
MAX_CODEBOOK_VALUES = 2**22
CHUNK_VALUES = 2**20


def fit_codebooks(
    vectors: DataFrame,
    parts: int = NUM_SUBVECTORS,
    entries: int = CODEBOOK_SIZE,
    rounds: int = KMEANS_ITERATIONS,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> np.ndarray:
    """Fit codebooks, indexed by (subvector, entry, component), with `rounds` iterations of Lloyd's k-means on all rows.

    They are seeded from the `entries` rows with the smallest ids, or from all rows if there are fewer.
    Null ids sort last, and ties are broken by vector. Each iteration replaces an entry with the mean of its
    assigned subvectors, rounded down; duplicate rows each count, and unused entries are left unchanged.
    Vectors that are null or contain a null are ignored. The rest are zero-padded to the smallest multiple
    of `parts` that fits the longest. Components whose distances could overflow 64 bits are rejected.
    `vectors` is scanned `rounds` + 2 times, so materialize it first.
    """
    if parts < 1 or not 1 <= entries <= MAX_CODEBOOK_SIZE:
        raise ValueError(
            f"A code has at least one part, and a codebook 1 to {MAX_CODEBOOK_SIZE} entries"
        )
    valid_rows = (
        vectors.filter(_is_complete_vector(vectors, vector_col))
        .select(column(id_col), column(vector_col))
        .toDF("id", "vector")
    )
    subvector_dim = max(
        math.ceil((valid_rows.agg(F.max(F.size("vector"))).first()[0] or 0) / parts), 1
    )
    if parts * entries * subvector_dim > MAX_CODEBOOK_VALUES:
        raise ValueError(
            f"Codebooks of {entries} entries for {parts * subvector_dim} components are too large to send out"
        )
    seeds = (
        valid_rows.orderBy(F.asc_nulls_last("id"), "vector")
        .limit(entries)
        .toArrow()["vector"]
        .combine_chunks()
    )
    codebooks = _split_into_subvectors(seeds, parts, subvector_dim)
    for _ in range(rounds if len(seeds) else 0):
        codebooks = _update_codebooks(valid_rows.select("vector"), codebooks)
    return codebooks


def encode_vectors(
    vectors: DataFrame, codebooks: np.ndarray, vector_col: str = "embedding"
) -> DataFrame:
    """Add `code` (one byte per subvector) and `error` (the squared reconstruction error).

    Ties go to the lower index. Rows whose vector is null or contains a null are dropped, and short
    vectors are zero-padded. Existing columns with these names are replaced. Requires no shuffle.
    """
    parts, _, subvector_dim = codebooks.shape

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for subvectors in _iter_subvector_chunks(batches, parts, subvector_dim):
            indexes, distances, _ = zip(*map(nearest_entries, subvectors, codebooks))
            codes = np.stack(indexes, axis=1).astype(np.uint8)
            columns = [
                binary_array(codes.ravel(), parts * np.arange(len(codes) + 1)),
                sum(distances),
            ]
            yield pa.StructArray.from_arrays(columns, ["code", "error"])

    encoded = F.arrow_udf(encode, "struct<code: binary, error: bigint>")(
        column(vector_col)
    )
    valid_rows = vectors.filter(_is_complete_vector(vectors, vector_col))
    return valid_rows.withColumns({"code": encoded["code"], "error": encoded["error"]})


def decode_vectors(code: Column, codebooks: np.ndarray) -> Column:
    """Reconstruct the padded vector from its code. A null code decodes to null."""
    parts, _, subvector_dim = codebooks.shape

    def decode(codes: pa.Array) -> pa.Array:
        is_valid = codes.is_valid().to_numpy(zero_copy_only=False)
        indexes = unpack_binary_array(codes.drop_null())[0].reshape(-1, parts)
        vectors = matrix_to_lists(
            codebooks[np.arange(parts), indexes].reshape(-1, parts * subvector_dim)
        )
        return vectors.take(pa.array(np.cumsum(is_valid) - 1, mask=~is_valid))

    return F.arrow_udf(decode, "array<bigint>")(code)


def nearest_entries(
    points: np.ndarray, codebook: np.ndarray
) -> tuple[np.ndarray, np.ndarray, int]:
    """Return each point's nearest entry index and squared distance, plus the total number of distances computed.

    Entries are sorted by component sum, and the search expands outward from each point's sum, alternating
    up and down. A direction stops once the squared gap divided by the dimension strictly exceeds the best
    distance, so entries that could tie are still checked.
    """
    order = np.argsort(codebook.sum(axis=1), kind="stable")
    entries = codebook[order]
    entry_sums = codebook[order].sum(axis=1)
    point_sums = points.sum(axis=1)
    subvector_dim, num_computed = points.shape[1], 0
    nearest = np.zeros(len(points), np.int64)
    best_distances = np.full(len(points), np.iinfo(np.int64).max // subvector_dim)
    start_positions = np.searchsorted(entry_sums, point_sums)
    all_rows = np.arange(len(points))
    frontiers = {1: (all_rows, start_positions), -1: (all_rows, start_positions - 1)}
    while any(len(rows) for rows, _ in frontiers.values()):
        for step, (rows, positions) in frontiers.items():
            gap = entry_sums.take(positions, mode="clip") - point_sums[rows]
            bounds = best_distances[rows]
            active = np.flatnonzero(
                (positions >= 0)
                & (positions < len(entries))
                & (gap * gap <= subvector_dim * bounds)
            )
            rows, positions, bounds = rows[active], positions[active], bounds[active]
            diffs = points.take(rows, axis=0) - entries.take(positions, axis=0)
            distances = np.einsum("ij,ij->i", diffs, diffs)
            improved = np.flatnonzero(
                (distances < bounds)
                | ((distances == bounds) & (order[positions] < nearest[rows]))
            )
            best_distances[rows[improved]], nearest[rows[improved]] = (
                distances[improved],
                order[positions[improved]],
            )
            frontiers[step], num_computed = (
                rows,
                positions + step,
            ), num_computed + len(rows)
    return nearest, best_distances, num_computed


def _update_codebooks(vectors: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Run one k-means iteration. Each task pre-aggregates into a codebook-sized array to avoid hot keys."""
    parts, entries, subvector_dim = codebooks.shape
    shape = (parts, entries, subvector_dim + 1)

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(shape, np.int64)
        for chunk in _iter_subvector_chunks(
            (batch["vector"] for batch in batches), parts, subvector_dim
        ):
            for points, codebook, total in zip(chunk, codebooks, totals):
                points_with_count = np.pad(points, ((0, 0), (0, 1)), constant_values=1)
                np.add.at(
                    total, nearest_entries(points, codebook)[0], points_with_count
                )
        flat_indexes = np.flatnonzero(totals)
        yield pa.record_batch(
            {"place": flat_indexes, "value": totals.ravel()[flat_indexes]}
        )

    sums = (
        vectors.mapInArrow(compute_partial_sums, "place bigint, value bigint")
        .groupBy("place")
        .sum("value")
        .toArrow()
    )
    totals = np.zeros(shape, np.int64)
    totals.put(sums[0].to_numpy(), sums[1].to_numpy())
    counts = totals[:, :, -1:]
    return np.where(counts > 0, totals[:, :, :-1] // np.maximum(counts, 1), codebooks)


def _is_complete_vector(df: DataFrame, vector_col: str) -> Column:
    if dict(df.dtypes)[vector_col] not in (
        "array<tinyint>",
        "array<smallint>",
        "array<int>",
        "array<bigint>",
    ):
        raise TypeError(
            f"{vector_col} must hold whole numbers; pass it through `quantized` first"
        )
    # array_contains returns null if there is no match and the array contains a null; 0.5 never matches an integer.
    return F.array_contains(column(vector_col).cast("array<double>"), 0.5).isNotNull()


def _iter_subvector_chunks(
    batches: Iterator[pa.Array], parts: int, subvector_dim: int
) -> Iterator[np.ndarray]:
    rows_per_chunk = max(CHUNK_VALUES // (parts * subvector_dim), 1)
    for vectors in batches:
        for start in range(0, len(vectors), rows_per_chunk):
            yield _split_into_subvectors(
                vectors[start : start + rows_per_chunk], parts, subvector_dim
            )


def _split_into_subvectors(
    vectors: pa.Array, parts: int, subvector_dim: int
) -> np.ndarray:
    """Zero-pad the vectors and split them into an array indexed by (subvector, row, component)."""
    lengths = np.diff(get_offsets(vectors))
    values = vectors.flatten().to_numpy()
    if lengths.max(initial=0) > parts * subvector_dim:
        raise ValueError(
            f"A vector of {lengths.max()} components does not fit codebooks for {parts * subvector_dim}"
        )
    max_abs = max(-int(values.min(initial=0)), int(values.max(initial=0)))
    if (2 * max_abs) ** 2 * subvector_dim * max(subvector_dim, parts) >= 2**62:
        raise OverflowError(
            f"Distances between components as large as {max_abs} may not fit 64 bits"
        )
    matrix = np.zeros((len(lengths), parts, subvector_dim), np.int64)
    matrix.put(
        concat_ranges(np.arange(len(lengths)) * parts * subvector_dim, lengths), values
    )
    return np.ascontiguousarray(matrix.swapaxes(0, 1))
