"""Tests for SimHash grouping and fingerprint search against brute-force pairwise comparison."""

import random
import re
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from featurelab.llm import fingerprints, hamming
from featurelab.llm.components import connected_components
from featurelab.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_docs_df,
    generate_text,
    settings,
    add_conflicting_columns,
)


def plain_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hash_counts = Counter(
        xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(n for h, n in hash_counts.items() if h >> bit & 1) > len(shingles)
    )


def reference_connected_components(nodes, edges):
    labels = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def make_near_duplicates(count, seed=1):
    words = generate_text(seed, 400).split()
    return [
        " ".join([*words[: 2 * i], f"edit{i}", *words[2 * i + 1 :]])
        for i in range(count)
    ]


def make_near_duplicate_pair(seed):
    """Return two texts whose fingerprints have a Hamming distance of 1 or 2."""
    simhashes = {text: plain_simhash(text) for text in make_near_duplicates(30, seed)}
    return next(
        (a, b)
        for a, b in combinations(simhashes, 2)
        if 0 < (simhashes[a] ^ simhashes[b]).bit_count() <= 2
    )


@pytest.mark.parametrize("radius", [1, 2, 3])
def test_masks_cover_every_difference_within_radius(radius):
    mask_families = [
        hamming.covering_masks(range(24), radius),
        *(hamming.block_masks(range(24), radius, k) for k in (1, 2)),
    ]
    for bits in combinations(range(24), radius):
        difference = sum(1 << bit for bit in bits)
        assert all(
            any(mask & difference == 0 for mask in masks) for masks in mask_families
        )


@pytest.mark.parametrize("max_bucket", [512, 4])
def test_groups_match_brute_force(spark, max_bucket):
    duplicates = [*[generate_text(2, 50)] * 30, generate_text(2, 50).upper()]
    texts = [
        *EDGE_CASE_TEXTS,
        *make_near_duplicates(120),
        *duplicates,
        *(generate_text(i, 30) for i in range(40)),
    ]
    simhashes = dict(enumerate(map(plain_simhash, texts)))
    edges = [
        (a, b)
        for a, b in combinations(simhashes, 2)
        if (simhashes[a] ^ simhashes[b]).bit_count() <= 2
    ]
    assert any(simhashes[a] != simhashes[b] for a, b in edges)

    actual = collect_by_id(
        find_near_duplicate_groups(
            add_conflicting_columns(make_docs_df(spark, texts)), max_bucket=max_bucket
        )
    )
    assert {i: row.fingerprint % 2**64 for i, row in actual.items()} == simhashes
    assert {
        i: row.component_id for i, row in actual.items()
    } == reference_connected_components(simhashes, edges)


def test_connected_components_on_long_chain_and_star_graph(spark):
    chain = random.Random(0).sample(range(1_000), 120)
    edges = [
        *zip(chain, chain[1:]),
        *((5_000, leaf) for leaf in range(2_000, 2_300)),
        (7_000, 7_000),
    ]
    actual = dict(
        connected_components(
            spark.createDataFrame(edges, "a bigint, b bigint")
        ).collect()
    )
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert actual == {node: root for node, root in expected.items() if node != root}


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    rows = [
        (3, generate_text(1, 40)),
        (3, generate_text(1, 40)),
        (8, generate_text(1, 40)),
        (None, generate_text(2, 40)),
        (5, None),
        (6, ""),
        (9, "x"),
    ]
    docs_df = add_conflicting_columns(spark.createDataFrame(rows, DOCS_SCHEMA))
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert Counter(row.doc_id for row in deduped_df.collect()) == Counter(
        [3, 5, 9, None]
    )


def test_duplicate_and_null_ids_do_not_merge_groups_or_drop_texts(spark):
    first, second, third = (generate_text(i, 40) for i in range(3))
    rows = [
        (1, first),
        (5, first),
        (5, second),
        (5, third),
        (7, third),
        (None, second),
        (None, "x"),
        (None, "y"),
    ]
    docs_df = spark.createDataFrame(rows, DOCS_SCHEMA)
    assert Counter(map(tuple, drop_near_duplicates(docs_df).collect())) == Counter(
        [rows[i] for i in (0, 2, 3, 6, 7)]
    )

    # Two unrelated near-duplicate groups that share a doc_id.
    pair_a, pair_b = (make_near_duplicate_pair(seed) for seed in (1, 2))
    docs_df = spark.createDataFrame(
        [(1, pair_a[0]), (5, pair_a[1]), (5, pair_b[0]), (8, pair_b[1])], DOCS_SCHEMA
    )
    actual = (
        find_near_duplicate_groups(docs_df).select("doc_id", "component_id").collect()
    )
    assert sorted(map(tuple, actual)) == [(1, 1), (5, 1), (5, 5), (8, 5)]


def test_shared_placeholder_id_does_not_skew_partitions(spark):
    docs_df = spark.createDataFrame(
        [(0, generate_text(i, 20)) for i in range(400)], DOCS_SCHEMA
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        partition_sizes = [
            row["count"]
            for row in drop_near_duplicates(docs_df)
            .groupBy(F.spark_partition_id())
            .count()
            .collect()
        ]
    assert sum(partition_sizes) == 400 and max(partition_sizes) < 100


def test_empty_input(spark):
    assert find_near_duplicate_groups(make_docs_df(spark, [])).collect() == []
    fingerprints_df = make_docs_df(spark, []).withColumn(
        "fingerprint", fingerprints.fingerprint(F.col("text"))
    )
    assert fingerprints.count_near_duplicates(fingerprints_df).collect() == []


def test_fingerprints_depend_only_on_text(spark):
    texts = [
        generate_text(1, 300),
        generate_text(1, 300),
        generate_text(1, 290),
        generate_text(2, 300),
        *EDGE_CASE_TEXTS,
    ]
    dfs = [make_docs_df(spark, texts), make_docs_df(spark, texts[:4], partitions=1)]
    all_fingerprints, subset_fingerprints = (
        dict(df.select("doc_id", fingerprints.fingerprint(F.col("text"))).collect())
        for df in dfs
    )
    assert subset_fingerprints.items() <= all_fingerprints.items()
    assert all_fingerprints[4] == all_fingerprints[5] == all_fingerprints[6] == [0] * 4

    def compute_similarity(a, b):
        return (
            spark.range(1)
            .select(
                fingerprints.hamming_similarity(
                    *(F.lit(all_fingerprints[i]) for i in (a, b))
                )
            )
            .first()[0]
        )

    assert (
        compute_similarity(0, 1) == 1
        and compute_similarity(0, 2) > 0.88
        and compute_similarity(0, 3) < 0.65
    )


@pytest.mark.parametrize("max_bucket", [512, 6])
def test_block_table_radius_search_matches_brute_force(spark, max_bucket):
    rng = random.Random(3)
    # Two clusters; the second varies in so few bit positions that its buckets stay oversized.
    clusters = [(rng.getrandbits(128), range(128)), (0, range(0, 128, 16))] * 90
    values = [
        base ^ sum(1 << bit for bit in rng.sample(positions, rng.randrange(5)))
        for base, positions in clusters
    ]

    def to_int64_words(value):
        return [(value >> shift & 2**64 - 1 ^ 2**63) - 2**63 for shift in (0, 64)]

    rows = [*((i, to_int64_words(value)) for i, value in enumerate(values)), (-1, None)]
    fingerprints_df = add_conflicting_columns(
        spark.createDataFrame(rows, "doc_id bigint, fingerprint array<bigint>")
    )
    options = {"radius": 3, "bits": 128, "max_bucket": max_bucket}

    counts = {
        i: row.n_near
        for i, row in collect_by_id(
            fingerprints.count_near_duplicates(fingerprints_df, **options)
        ).items()
    }
    assert counts == {-1: None} | {
        i: sum((a ^ b).bit_count() <= 3 for b in values) - 1
        for i, a in enumerate(values)
    }
    expected_pairs = [
        (a, b) for a, b in combinations(set(values), 2) if (a ^ b).bit_count() <= 3
    ]
    actual_pairs = fingerprints.find_similar_fingerprints(
        fingerprints_df, **options
    ).collect()
    assert sorted(map(tuple, actual_pairs)) == sorted(
        (*sorted([to_int64_words(a), to_int64_words(b)]), (a ^ b).bit_count())
        for a, b in expected_pairs
    )
