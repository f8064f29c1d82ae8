"""Tests for product quantization against brute-force search over all codebook entries."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from featurelab.llm import queries, queries_sql
from featurelab.llm.vector_codes import (
    decode_vectors,
    encode_vectors,
    fit_codebooks,
    nearest_entries,
)
from tests.helpers import assert_rows_equal, run_sql
from tests.llm.corpus import add_conflicting_columns

VECTORS_SCHEMA = "vec_id bigint, embedding array<bigint>"


def pairwise_squared_distances(points, codebook):
    return ((points[:, None] - codebook[None]) ** 2).sum(axis=2)


def reference_codebooks(matrix, n_subspaces, n_entries, n_iterations):
    codebooks = []
    for points in np.split(matrix, n_subspaces, axis=1):
        codebook = points[:n_entries].copy()
        for _ in range(n_iterations):
            nearest = pairwise_squared_distances(points, codebook).argmin(axis=1)
            for entry in set(nearest):
                codebook[entry] = (
                    points[nearest == entry].sum(axis=0) // (nearest == entry).sum()
                )
        codebooks.append(codebook)
    return np.array(codebooks)


@pytest.mark.parametrize(
    "spread, width, entries",
    [(2, 1, 9), (2, 4, 64), (100, 4, 64), (100, 7, 1), (2**27, 2, 256)],
)
def test_search_returns_first_nearest_entry(spread, width, entries):
    rng = np.random.default_rng(0)
    points, codebook = (
        rng.integers(-spread, spread, (n, width)) for n in (2_000, entries)
    )
    nearest, min_distances, _ = nearest_entries(points, codebook)
    assert (
        nearest.tolist()
        == pairwise_squared_distances(points, codebook).argmin(axis=1).tolist()
    )
    assert (
        min_distances.tolist()
        == pairwise_squared_distances(points, codebook).min(axis=1).tolist()
    )


def test_search_prunes_by_coordinate_sum_but_keeps_ties_at_bound():
    nearest, min_distances, n_computed = nearest_entries(
        np.array([[0, 0]]), np.array([[-1, -1], [1, 1], [2, 1], [-5, 0]])
    )
    assert (nearest.tolist(), min_distances.tolist(), n_computed) == ([0], [2], 2)


def test_codes_match_brute_force_on_edge_case_rows(spark):
    vectors = [
        *np.random.default_rng(1).integers(-9, 9, (200, 7)).tolist(),
        *[[4] * 7] * 100,
        [],
        [3, -8],
    ]
    rows = [*enumerate(vectors), (250, [4] * 7), (None, [1] * 7)]
    vectors_df = add_conflicting_columns(
        spark.createDataFrame([*rows, (-1, None), (-2, [1, None])], VECTORS_SCHEMA)
    ).repartition(5)
    padded = np.array([vector + [0] * (9 - len(vector)) for _, vector in rows])
    codebooks = fit_codebooks(vectors_df, parts=3, entries=12, rounds=3)
    assert codebooks.tolist() == reference_codebooks(padded, 3, 12, 3).tolist()

    encoded_df = encode_vectors(
        vectors_df.withColumn("code", F.lit("extra")), codebooks
    )
    actual = encoded_df.withColumn(
        "decoded", decode_vectors(F.col("code"), codebooks)
    ).collect()
    assert len(actual) == len(rows)
    for row in actual:
        vector = np.pad(np.array(row.embedding, int), (0, 9 - len(row.embedding)))
        subspace_distances = [
            pairwise_squared_distances(subvector[None], codebook)[0]
            for subvector, codebook in zip(np.split(vector, 3), codebooks)
        ]
        assert list(row.code) == [
            distances.argmin() for distances in subspace_distances
        ]
        assert (
            row.error
            == sum(distances.min() for distances in subspace_distances)
            == ((vector - row.decoded) ** 2).sum()
        )
    assert (
        spark.range(1)
        .select(decode_vectors(F.lit(None).cast("binary"), codebooks))
        .first()[0]
        is None
    )


@pytest.mark.parametrize("rows", [0, 3, 90])
def test_query_handles_small_input_with_invalid_vectors_and_null_labels(
    spark, tmp_path, rows
):
    vectors = np.random.default_rng(2).normal(size=(rows, 32)).round(1).tolist()
    invalid_rows = [
        (-1, None, 0),
        (-2, [math.nan] * 32, 0),
        (-3, [None] * 32, None),
        (-4, [math.inf] * 32, 1),
    ]
    input_rows = [
        *((i, vector, [None, 0, 1][i % 3]) for i, vector in enumerate(vectors)),
        *invalid_rows,
    ]
    schema = "vec_id bigint, embedding array<float>, label int"
    spark.createDataFrame(input_rows, schema).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    expected = run_sql(tmp_path, queries_sql.COMPRESSED_EMBEDDINGS)
    assert len(expected) == rows
    assert_rows_equal(queries.compressed_embeddings(spark, str(tmp_path)), expected)


def test_raises_on_int64_distance_overflow(spark):
    with pytest.raises(OverflowError, match="64 bits"):
        fit_codebooks(spark.createDataFrame([(0, [2**40])], VECTORS_SCHEMA))
