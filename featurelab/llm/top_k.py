"""Exact top-k inner-product search over sharded ball trees.

Candidates are hash-partitioned into shards by id, so duplicate vectors are distributed evenly, and each
shard's tree is materialized once. Shards are searched in rounds of increasing size. Each round uses the
k-th best score from all previous rounds as its initial threshold, so later trees prune against earlier
results and return only candidates that improve on them.

Each tree is shuffled once, to a host: a task that loads as many trees as fit in memory and streams
serialized blocks of queries and thresholds through them. Only those blocks are replicated, once per host.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from featurelab.functions.arrays import deserialize_batch, serialize_batch
from featurelab.llm.ball_tree import HIGHEST, LOWEST, BallTree, TopKBuffer
from featurelab.llm.batches import column, get_offsets, concat_ranges
from featurelab.sources.storage import create_local_df, materialize

SHARD_ROWS = 32_768
BLOCK_QUERIES = 4_096
LEAF_ROWS = 64
HOST_BYTES = 2**28
WAVE_GROWTH = 16

TREES_SCHEMA = "shard bigint, size bigint, tree binary"
HITS_SCHEMA = "query_id bigint, id bigint, score bigint"


def quantize_vector(vector: Column, scale: float) -> Column:
    """Quantize each component to floor(scale * x); return null if the vector contains a null, NaN or infinity."""
    is_finite = F.forall(
        vector, lambda x: F.coalesce(F.abs(x.cast("double")) < math.inf, F.lit(False))
    )
    return F.when(
        is_finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    )


def top_k_inner_product(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    exclude_self: bool = True,
    shard_rows: int = SHARD_ROWS,
    block_queries: int = BLOCK_QUERIES,
    leaf_rows: int = LEAF_ROWS,
    host_bytes: int = HOST_BYTES,
) -> DataFrame:
    """Return each query's top `k` candidates (all, if fewer): `query_id`, 1-based `rank`, candidate id and `score`.

    Vectors must contain integers (see `quantize_vector`), so scores are exact; ties go to the smaller id.
    With `exclude_self`, a query skips the candidate with the same id. Rows with a null id, vector or
    component are dropped. Rows are deduplicated by id, keeping the greatest vector. Shorter vectors
    are zero-padded. A score that overflows 64 bits fails the job. The four size parameters limit
    per-task memory and do not affect the result.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = candidates.sparkSession
    n_ids, max_rows_per_id = _id_counts(candidates, id_col)
    parallelism = spark.sparkContext.defaultParallelism
    n_shards = max(math.ceil(n_ids / shard_rows), parallelism)
    valid_candidates = _filter_valid_vectors(candidates, id_col, vector_col)
    # Rows with the same id would all hash to one shard, so deduplicate them first.
    sharded = (
        _deduplicate_by_id(valid_candidates)
        if max_rows_per_id > 1
        else valid_candidates
    ).withColumn("shard", _hash_bucket("id", n_shards))
    trees = materialize(
        sharded.groupBy("shard").applyInArrow(_builder(leaf_rows), TREES_SCHEMA)
    )

    valid_queries = materialize(
        _deduplicate_by_id(
            _filter_valid_vectors(queries, id_col, vector_col)
        ).withColumnRenamed("id", "query_id")
    )
    n_blocks = max(1, math.ceil(valid_queries.count() / block_queries))
    max_tree_bytes = trees.agg(F.max("size")).first()[0] or 0
    top_k = create_local_df(spark, [], f"{HITS_SCHEMA}, rank int")
    next_shard = 0
    while next_shard < n_shards:
        round_shards = range(
            next_shard, min(n_shards, max(1, next_shard * WAVE_GROWTH))
        )
        n_hosts = min(
            len(round_shards),
            max(
                parallelism, math.ceil(len(round_shards) * max_tree_bytes / host_bytes)
            ),
        )
        thresholds = top_k.filter(F.col("rank") == k).selectExpr(
            "query_id", "score AS bar", "id AS bar_id"
        )
        with_thresholds = valid_queries.join(thresholds, "query_id", "left").withColumn(
            "lot", _hash_bucket("query_id", n_blocks)
        )
        query_blocks = (
            with_thresholds.groupBy("lot")
            .applyInArrow(_packed, "queries binary")
            .withColumn("host", _explode_range(range(n_hosts)))
        )
        round_trees = trees.filter(
            F.col("shard").between(round_shards[0], round_shards[-1])
        ).selectExpr(f"shard % {n_hosts} AS host", "tree")
        colocated = round_trees.unionByName(
            query_blocks, allowMissingColumns=True
        ).repartitionById(n_hosts, F.col("host").cast("int"))
        trees_first = colocated.sortWithinPartitions("host", F.col("tree").isNull())
        hits = trees_first.mapInArrow(
            _searcher(k, exclude_self), HITS_SCHEMA
        ).unionByName(top_k.drop("rank"))
        rank = F.row_number().over(
            Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
        )
        top_k = materialize(hits.withColumn("rank", rank).filter(F.col("rank") <= k))
        next_shard = round_shards.stop
    return top_k.select("query_id", "rank", F.col("id").alias(id_col), "score")


def _filter_valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    vectors = df.select(
        column(id_col).cast("bigint").alias("id"), column(vector_col).alias("vector")
    )
    if vectors.dtypes[1][1] not in (
        "array<tinyint>",
        "array<smallint>",
        "array<int>",
        "array<bigint>",
    ):
        raise TypeError(
            f"{vector_col} must hold whole numbers; pass it through `quantized` first"
        )
    return vectors.filter("id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)")


def _id_counts(df: DataFrame, id_col: str) -> tuple[int, int]:
    """Return the number of distinct ids and the maximum row count per id, without reading the vectors."""
    counts = (
        df.groupBy(column(id_col).cast("bigint").alias("id"))
        .count()
        .filter("id IS NOT NULL")
    )
    return counts.selectExpr("count(*)", "coalesce(max(count), 0)").first()


def _deduplicate_by_id(vectors: DataFrame) -> DataFrame:
    return vectors.groupBy("id").agg(F.max("vector").alias("vector"))


def _hash_bucket(name: str, n_buckets: int) -> Column:
    return F.pmod(F.xxhash64(name), F.lit(n_buckets))


def _explode_range(values: range) -> Column:
    return F.explode(
        F.sequence(
            F.lit(values.start).cast("bigint"), F.lit(values.stop - 1).cast("bigint")
        )
    )


def _to_padded_matrix(vectors: pa.Array) -> np.ndarray:
    """Stack the vectors as rows of a zero-padded matrix, using the narrowest dtype that fits their values."""
    lengths = np.diff(get_offsets(vectors))
    values = vectors.flatten().to_numpy()
    max_magnitude = max(-int(values.min(initial=0)), int(values.max(initial=0)) + 1)
    matrix = np.zeros((len(lengths), lengths.max()), np.min_scalar_type(-max_magnitude))
    matrix.reshape(-1)[
        concat_ranges(np.arange(len(lengths)) * matrix.shape[1], lengths)
    ] = values
    return matrix


def _builder(leaf_rows: int) -> Callable:
    def build_tree(shard):
        tree = BallTree.build(
            shard["id"].to_numpy(),
            _to_padded_matrix(shard["vector"].combine_chunks()),
            leaf_rows,
        ).to_bytes()
        return pa.table(
            {"shard": shard["shard"][:1], "size": [len(tree)], "tree": [tree]}
        )

    return build_tree


def _packed(queries: pa.Table) -> pa.Table:
    """Serialize queries and their thresholds into one value; a query with under `k` hits gets the lowest threshold."""
    thresholds = [
        queries["bar"].fill_null(LOWEST),
        queries["bar_id"].fill_null(HIGHEST),
    ]
    columns = [
        values.combine_chunks()
        for values in (queries["query_id"], queries["vector"], *thresholds)
    ]
    return pa.table(
        {
            "queries": [
                serialize_batch(
                    pa.record_batch(columns, ["id", "vector", "bar", "bar_id"])
                )
            ]
        }
    )


def _searcher(k: int, exclude_self: bool) -> Callable:
    def search_block(queries: pa.RecordBatch, trees: list[BallTree]) -> pa.RecordBatch:
        query_ids, thresholds, threshold_ids = (
            queries[name].to_numpy().astype(np.int64)
            for name in ("id", "bar", "bar_id")
        )
        top_k = TopKBuffer(thresholds, threshold_ids, k)
        vectors = _to_padded_matrix(queries["vector"])
        for tree in trees:
            tree.search(vectors, query_ids if exclude_self else None, top_k)
        hit_query_ids = np.repeat(query_ids, top_k.found.sum(axis=1))
        return pa.record_batch(
            {
                "query_id": hit_query_ids,
                "id": top_k.ids[top_k.found],
                "score": top_k.scores[top_k.found],
            }
        )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(batch["host"].to_pylist(), batch["tree"], batch["queries"])
        )
        for _, host_rows in groupby(rows, itemgetter(0)):
            trees = []
            for _, tree, queries in host_rows:
                if tree.is_valid:
                    trees.append(BallTree.from_bytes(tree.as_py()))
                else:
                    yield search_block(deserialize_batch(queries), trees)

    return search_partition
