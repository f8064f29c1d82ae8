"""Tests for ball-tree top-k search against brute-force pairwise scoring."""

import math

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from featurelab.llm import top_k
from featurelab.llm.ball_tree import HIGHEST, LOWEST, BallTree, TopKBuffer
from featurelab.llm.top_k import quantize_vector, top_k_inner_product
from tests.llm.corpus import add_conflicting_columns

VECTORS_SCHEMA = "vec_id bigint, embedding array<bigint>"


def reference_top_k(queries, vectors, k):
    results = []
    for query_id, query in queries.items():
        scores = [
            (sum(a * b for a, b in zip(query, vector)), i)
            for i, vector in vectors.items()
            if i != query_id
        ]
        top_hits = sorted(scores, key=lambda hit: (-hit[0], hit[1]))[:k]
        results += [
            (query_id, rank, i, score) for rank, (score, i) in enumerate(top_hits, 1)
        ]
    return sorted(results)


@pytest.mark.parametrize(
    "sizes",
    [{}, {"shard_rows": 20, "block_queries": 16, "leaf_rows": 2, "host_bytes": 9_000}],
)
def test_search_matches_brute_force_with_ties_and_duplicates(spark, sizes):
    rng = np.random.default_rng(0)
    vectors = dict(enumerate(rng.integers(-3, 4, (400, 5)).tolist()))
    vectors |= {i: [9, 9, 0, 0, 0] for i in range(400, 600)} | {
        600: [0] * 5,
        610: [],
        620: [5, -7],
        630: [2**30, 1, 1],
    }
    edge_case_rows = [(3, vectors[3]), (None, [1]), (700, None), (710, [None])]
    vectors_df = add_conflicting_columns(
        spark.createDataFrame([*vectors.items(), *edge_case_rows], VECTORS_SCHEMA)
    )
    result_df = top_k_inner_product(
        vectors_df.filter("vec_id % 10 = 0"), vectors_df, 4, **sizes
    )
    queries = {i: vector for i, vector in vectors.items() if i % 10 == 0}
    assert sorted(map(tuple, result_df.collect())) == reference_top_k(
        queries, vectors, 4
    )


@pytest.mark.parametrize("rows", [[], [(0, [1])], [(0, [1]), (1, [-2])]])
def test_fewer_than_k_candidates(spark, rows):
    vectors_df = spark.createDataFrame(rows, VECTORS_SCHEMA)
    assert sorted(
        map(tuple, top_k_inner_product(vectors_df, vectors_df, 5).collect())
    ) == reference_top_k(dict(rows), dict(rows), 5)


def test_duplicate_ids_do_not_skew_shards(spark, monkeypatch):
    make_builder = top_k._builder

    def make_checked_builder(leaf_rows):
        build = make_builder(leaf_rows)

        def build_with_size_check(rows):
            if len(rows) > 100:
                raise MemoryError("One shard got all rows of an id")
            return build(rows)

        return build_with_size_check

    monkeypatch.setattr(top_k, "_builder", make_checked_builder)
    rows = [
        *((0, [i % 7, 1]) for i in range(3_000)),
        *((i, [i, -i]) for i in range(1, 60)),
    ]
    vectors_df = spark.createDataFrame(rows, VECTORS_SCHEMA)
    vectors = dict(rows) | {0: [6, 1]}
    result_df = top_k_inner_product(vectors_df, vectors_df, 3)
    assert sorted(map(tuple, result_df.collect())) == reference_top_k(
        vectors, vectors, 3
    )


def test_quantization_rounds_down_and_returns_null_for_invalid_vectors(spark):
    rows = [([0.5, -0.001],), ([1.0, None],), ([math.nan],), ([-math.inf],), (None,)]
    actual = (
        spark.createDataFrame(rows, "v array<float>")
        .select(quantize_vector(F.col("v"), 256))
        .collect()
    )
    assert [row[0] for row in actual] == [[128, -1], None, None, None, None]


def test_bounds_and_shared_score_threshold_prune_search():
    rng = np.random.default_rng(1)
    tree = BallTree.build(
        np.arange(4_000), rng.integers(-1_000, 1_000, (4_000, 3)), leaf_rows=16
    )
    queries = rng.integers(-1_000, 1_000, (50, 3))
    sentinel_ids = np.full(50, HIGHEST)
    top_hits = TopKBuffer(np.full(50, LOWEST), sentinel_ids, 3)
    baseline_cost = tree.search(queries, None, top_hits)
    assert baseline_cost < 50 * 4_000 / 4
    assert (
        tree.search(
            queries, None, TopKBuffer(top_hits.scores[:, 0] * 2, sentinel_ids, 3)
        )
        < baseline_cost / 4
    )


@pytest.mark.parametrize("block_queries", [3, 1_000])
def test_each_tree_is_transferred_once_regardless_of_query_block_count(
    spark, monkeypatch, block_queries
):
    make_searcher = top_k._searcher
    trees_received = spark.sparkContext.accumulator(0)

    def make_counting_searcher(*args):
        search = make_searcher(*args)

        def count_trees(batch):
            trees_received.add(len(batch) - batch["tree"].null_count)
            return batch

        return lambda batches: search(map(count_trees, batches))

    monkeypatch.setattr(top_k, "_searcher", make_counting_searcher)
    vectors_df = spark.range(2_000).selectExpr(
        "id AS vec_id", "array(id % 17, id % 5) AS embedding"
    )
    result_df = top_k_inner_product(
        vectors_df.filter("vec_id % 20 = 0"),
        vectors_df,
        2,
        shard_rows=100,
        block_queries=block_queries,
    )
    assert result_df.count() == 200
    assert trees_received.value == max(20, spark.sparkContext.defaultParallelism)


def test_raises_on_int64_score_overflow(spark):
    vectors_df = spark.createDataFrame(
        [(i, [10**9 + i] * 64) for i in range(3)], VECTORS_SCHEMA
    )
    with pytest.raises(PySparkException, match="does not fit 64 bits"):
        top_k_inner_product(vectors_df, vectors_df, 1)
