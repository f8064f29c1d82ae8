"""Near-duplicate detection using SimHash fingerprints and covering locality-sensitive hashing (LSH)."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from featurelab.llm import hamming
from featurelab.llm.batches import column, apply_text_kernel
from featurelab.llm.components import connected_components, find_local_roots
from featurelab.llm.groups import salted_left_join, with_group_aggregates
from featurelab.sources.storage import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
SEED = 42

# Each level fixes 4/7 of the free bits, so after three levels too few remain to overflow a bucket.
LEVELS = 3


def simhash(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a 64-bit SimHash, setting each bit that is set in over half of the shingles' XXH64 hashes.

    ASCII letters are lowercased, and every occurrence of a shingle counts. A text with fewer than
    `shingle_words` words forms a single shingle, and a text without words has fingerprint zero.
    """

    def compute_fingerprint(text: bytes) -> int:
        words = text.lower().split()
        shingles = map(
            b" ".join, zip(*(words[i:] for i in range(min(shingle_words, len(words)))))
        )
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), "<u8")
        bit_counts = (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
        return np.packbits(bit_counts > len(hashes) // 2).view("<i8")[0]

    def kernel(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.fromiter(map(compute_fingerprint, texts.to_pylist()), np.int64)
        )

    return apply_text_kernel(text, lambda: kernel, "bigint")


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_col: str = "doc_id",
    text_col: str = "text",
    max_bucket: int = hamming.MAX_BUCKET,
) -> DataFrame:
    """Return each row's id, `fingerprint` and `component_id`, the smallest id in its connected component.

    Fingerprints within Hamming distance `max_distance` are connected, with no false negatives. Exact
    duplicates share a fingerprint, so they are searched once. Null and blank texts are grouped under
    fingerprint zero. Grouping depends only on text: ids may be null or duplicated, and a group with
    only null ids gets a null `component_id`. `max_bucket` bounds the work per comparison step and
    does not affect the result.
    """
    fingerprint = simhash(column(text_col), shingle_words).alias("fingerprint")
    fingerprints = materialize(docs.select(column(id_col).alias("id"), fingerprint))
    distinct_fingerprints = fingerprints.groupBy("fingerprint").agg(
        F.min("id").alias("least")
    )
    grouped = materialize(_with_groups(distinct_fingerprints, max_distance, max_bucket))
    components = with_group_aggregates(
        grouped, ["group"], ["fingerprint"], component_id=(F.min, "least")
    )
    labelled = salted_left_join(
        fingerprints,
        components.select("fingerprint", "component_id"),
        ["fingerprint"],
        ["id"],
    )
    return labelled.select(F.col("id").alias(id_col), "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Deduplicate each near-duplicate group to the row with the smallest id, preserving all columns.

    Null ids sort last, and ties are broken by text hash, so dissimilar texts with the same id or a null id
    are all kept. Rows with identical id and text are reduced to one. `docs` is read twice.
    """
    key_cols = [column(id_col).alias("id"), F.xxhash64(column(text_col)).alias("check")]
    fingerprints = docs.select(
        *key_cols, simhash(column(text_col), shingle_words).alias("fingerprint")
    )
    duplicate_counts = fingerprints.groupBy(*fingerprints.columns).agg(
        F.count("*").alias("copies")
    )
    sort_key = F.struct(F.isnull("id").alias("unnamed"), "id", "check", "copies")
    distinct_fingerprints = duplicate_counts.groupBy("fingerprint").agg(
        F.min(sort_key).alias("first")
    )
    first_per_group = (
        _with_groups(distinct_fingerprints, max_distance, hamming.MAX_BUCKET)
        .groupBy("group")
        .agg(F.min("first").alias("first"))
    )
    canonical_keys = first_per_group.selectExpr(
        "group", "first.id AS kept_id", "first.check AS kept_check", "first.copies"
    )
    canonical_keys = materialize(canonical_keys)

    # Nothing downstream relies on this join's partitioning, so Spark can split partitions skewed by duplicate rows.
    keyed_docs = docs.select(
        *key_cols, F.struct(*map(column, docs.columns)).alias("row")
    )
    deduplicated = keyed_docs.join(
        canonical_keys.hint("merge"), F.expr("check = kept_check AND id <=> kept_id")
    )
    if not canonical_keys.filter("copies > 1").isEmpty():
        deduplicated = deduplicated.filter("copies = 1").unionByName(
            deduplicated.filter("copies > 1").dropDuplicates(["group"])
        )
    return deduplicated.select("row.*")


def _with_groups(
    fingerprints: DataFrame, max_distance: int, max_bucket: int
) -> DataFrame:
    """Add `group`, the smallest fingerprint in each row's connected component. Expects one row per `fingerprint`."""
    fingerprints = materialize(fingerprints)
    edges = hamming.search(
        fingerprints.select(F.array("fingerprint").alias("bits")),
        n_bits=64,
        radius=max_distance,
        family=partial(hamming.covering_masks, radius=max_distance),
        summarize=_spanning_links,
        schema="node bigint, root bigint",
        levels=LEVELS,
        max_bucket=max_bucket,
    )
    # A retried task may emit different edges for the same groups, so materialize them before any shuffle.
    roots = connected_components(materialize(edges)).withColumnRenamed(
        "node", "fingerprint"
    )
    with_roots = fingerprints.join(roots, "fingerprint", "left")
    return with_roots.select(
        *fingerprints.columns, F.coalesce("root", "fingerprint").alias("group")
    )


def _spanning_links(
    members: pa.StructArray, pairs: hamming.Pairs
) -> Iterator[pa.RecordBatch]:
    """Reduce the pairs to a forest with the same connected components and at most one edge per fingerprint."""
    nodes = members.field("bits").flatten().dictionary_encode()
    node_ids = nodes.indices.to_numpy()
    roots = np.arange(len(nodes.dictionary))
    for left, right, _ in pairs:
        left_roots = roots[node_ids[left]]
        right_roots = roots[node_ids[right]]
        if (left_roots != right_roots).any():
            roots = find_local_roots(len(roots), left_roots, right_roots)[roots]
    non_roots = np.flatnonzero(roots != np.arange(len(roots)))
    yield pa.record_batch(
        [nodes.dictionary.take(non_roots), nodes.dictionary.take(roots[non_roots])],
        ["node", "root"],
    )
