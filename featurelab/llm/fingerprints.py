"""Weighted SimHash document fingerprints (Charikar, 2002) and near-duplicate search using permuted block tables."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featurelab.llm import hamming
from featurelab.llm.batches import (
    GOLDEN_RATIO_64,
    WordIndex,
    column,
    list_array,
    lower_ascii,
    apply_text_kernel,
    counts_to_offsets,
    splitmix64_finalize,
)
from featurelab.llm.groups import salted_left_join
from featurelab.sources.storage import materialize

FINGERPRINT_BITS = 256
HAMMING_RADIUS = 7
TERM_WORDS = 2

# Oversized buckets are split once more on blocks of the remaining bits; any that are still too large are tiled.
SEARCH_LEVELS = 2

# Term sort key layout: 20 bits for the text's index in the chunk, 39 for the term hash and 5 for its length.
TERM_BITS, LENGTH_BITS = 44, 5
MAX_LENGTH = 2**LENGTH_BITS - 1
BYTE_SIGNS = 2.0 * np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1) - 1


def fingerprint(
    text: Column, bits: int = FINGERPRINT_BITS, term_words: int = TERM_WORDS
) -> Column:
    """Compute the SimHash of a text as an array of `bits / 64` 64-bit integers.

    A term is a shingle of `term_words` ASCII-lowercased words, or fewer at the end of the text.
    Its weight is its byte length, since short terms are more common, times 1 + ln(term frequency).
    Length is capped at 31 so that one long URL or blob cannot dominate. Each bit of the term's hash
    adds or subtracts that weight, and fingerprint bits are set where the sum is positive.
    Weights are integers and depend only on the text, so identical texts get identical fingerprints in
    any corpus. Null and blank texts get an all-zero fingerprint.
    """
    if bits <= 0 or bits % 64:
        raise ValueError(f"A fingerprint has a multiple of 64 bits, not {bits}")

    def kernel(texts: pa.Array) -> pa.Array:
        text_idx, terms, weights = _weighted_terms(
            WordIndex(lower_ascii(texts)), term_words
        )
        signs = []
        for word_idx in range(bits // 64):
            hashes = (
                splitmix64_finalize(terms | np.uint64(word_idx + 1 << TERM_BITS))
                .view(np.uint8)
                .reshape(-1, 8)
            )
            for byte in hashes.T:
                # Aggregate weights by hash byte value, then compute all eight bit sums at once.
                byte_weights = np.bincount(
                    text_idx * 256 + byte, weights, len(texts) * 256
                ).reshape(-1, 256)
                signs.append(np.packbits(byte_weights @ BYTE_SIGNS > 0, axis=1))
        words = np.hstack(signs).view(np.int64)
        return list_array(
            words.ravel(), counts_to_offsets(np.full(len(texts), bits // 64))
        )

    return apply_text_kernel(text, lambda: kernel, "array<bigint>")


def fingerprint_to_hex(fingerprints: Column) -> Column:
    """Format each fingerprint as a lowercase hexadecimal string."""
    return F.array_join(
        F.transform(fingerprints, lambda word: F.lpad(F.lower(F.hex(word)), 16, "0")),
        "",
    )


def hamming_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching fingerprint bits: 1 for identical texts, about 0.5 for unrelated ones."""
    word_distances = F.zip_with(left, right, lambda a, b: F.bit_count(a.bitwiseXOR(b)))
    return 1 - F.aggregate(word_distances, F.lit(0), lambda acc, x: acc + x) / (
        64 * F.size(left)
    )


def find_similar_fingerprints(
    fingerprints: DataFrame,
    radius: int = HAMMING_RADIUS,
    bits: int = FINGERPRINT_BITS,
    fingerprint_col: str = "fingerprint",
    max_bucket: int = hamming.MAX_BUCKET,
) -> DataFrame:
    """Return each pair of distinct fingerprints within `radius` once: `fingerprint`, the larger `other`, and `distance`.

    Fingerprints are deduplicated first, so duplicate documents are not expanded into pairs.
    """

    def emit_pairs(
        members: pa.StructArray, pairs: hamming.Pairs
    ) -> Iterator[pa.RecordBatch]:
        for left, right, distance in pairs:
            pair_columns = [
                members.field("bits").take(indices) for indices in (left, right)
            ]
            yield pa.record_batch(
                [*pair_columns, pa.array(distance)], ["a", "b", "distance"]
            )

    schema = "a array<bigint>, b array<bigint>, distance int"
    pairs = _hamming_search(
        _count_by_fingerprint(fingerprints, fingerprint_col),
        bits,
        radius,
        emit_pairs,
        schema,
        max_bucket,
    )
    return pairs.selectExpr(
        "least(a, b) AS fingerprint", "greatest(a, b) AS other", "distance"
    )


def count_near_duplicates(
    fingerprints: DataFrame,
    radius: int = HAMMING_RADIUS,
    bits: int = FINGERPRINT_BITS,
    id_col: str = "doc_id",
    fingerprint_col: str = "fingerprint",
    max_bucket: int = hamming.MAX_BUCKET,
) -> DataFrame:
    """Add `n_near`, the number of other rows with a fingerprint within `radius`, including exact duplicates.

    Pairs are counted in the task that finds them, so large near-duplicate clusters are never materialized
    as pairs. A null fingerprint gets a null count. `fingerprints` is read three times; persist it first.
    """

    def count_neighbours(
        members: pa.StructArray, pairs: hamming.Pairs
    ) -> Iterator[pa.RecordBatch]:
        row_counts = members.field("rows").to_numpy()
        neighbour_counts = np.zeros(len(members), np.int64)
        for left, right, _ in pairs:
            neighbour_counts[left] += row_counts[right]
            neighbour_counts[right] += row_counts[left]
        matched_idx = np.flatnonzero(neighbour_counts)
        yield pa.record_batch(
            [
                members.field("bits").take(matched_idx),
                pa.array(neighbour_counts[matched_idx]),
            ],
            ["bits", "n"],
        )

    fingerprint_counts = _count_by_fingerprint(fingerprints, fingerprint_col)
    partial_counts = _hamming_search(
        fingerprint_counts,
        bits,
        radius,
        count_neighbours,
        "bits array<bigint>, n bigint",
        max_bucket,
    )
    totals = (
        partial_counts.unionByName(
            fingerprint_counts.selectExpr("bits", "rows - 1 AS n")
        )
        .groupBy("bits")
        .agg(F.sum("n").alias("n"))
    )
    passthrough_cols = [name for name in fingerprints.columns if name != "n_near"]
    row_struct = F.struct(*map(column, passthrough_cols)).alias("row")
    rows = fingerprints.select(
        column(fingerprint_col).alias("bits"), column(id_col).alias("id"), row_struct
    )
    return salted_left_join(rows, totals.filter("n > 0"), ["bits"], ["id"]).select(
        "row.*",
        F.when(F.col("bits").isNotNull(), F.coalesce("n", F.lit(0))).alias("n_near"),
    )


def _count_by_fingerprint(fingerprints: DataFrame, fingerprint_col: str) -> DataFrame:
    non_null = fingerprints.select(column(fingerprint_col).alias("bits")).filter(
        "bits IS NOT NULL"
    )
    return materialize(non_null.groupBy("bits").agg(F.count("*").alias("rows")))


def _hamming_search(
    fingerprint_counts: DataFrame,
    bits: int,
    radius: int,
    summarize: hamming.PairSummarizer,
    schema: str,
    max_bucket: int,
) -> DataFrame:
    mask_family = partial(hamming.block_masks, radius=radius)
    return hamming.search(
        fingerprint_counts,
        bits,
        radius,
        mask_family,
        summarize,
        schema,
        SEARCH_LEVELS,
        max_bucket,
    )


def _weighted_terms(
    words: WordIndex, term_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, hash and weight of each distinct term in each text."""
    text_idx = words.owners()
    hashes = words.hashes()
    lengths = words.ends - words.starts
    terms = hashes.copy()
    term_lengths = lengths.copy()
    for offset in range(1, term_words):
        same_text = text_idx[offset:] == text_idx[:-offset]
        terms[:-offset] = np.where(
            same_text,
            splitmix64_finalize(terms[:-offset] * GOLDEN_RATIO_64 + hashes[offset:]),
            terms[:-offset],
        )
        term_lengths[:-offset] += same_text * lengths[offset:]
    terms = terms >> (64 - TERM_BITS + LENGTH_BITS) << LENGTH_BITS
    terms |= np.minimum(term_lengths, MAX_LENGTH).astype(np.uint64)
    keys, counts = np.unique(
        text_idx.astype(np.uint64) << TERM_BITS | terms, return_counts=True
    )
    weights = (keys & MAX_LENGTH) * np.rint(16 * (1 + np.log(counts)))
    return (keys >> TERM_BITS).astype(np.int64), keys & (2**TERM_BITS - 1), weights
