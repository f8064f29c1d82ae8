"""Document quality scoring by k-nearest-neighbour voting in a latent semantic space.

Texts are featurized as hashed counts of words, word shapes and repetitions. A single pass over the
corpus aggregates document frequencies and a co-occurrence matrix, whose leading eigenvectors span the
space (Deerwester et al., 1990). A bounded set of labelled vectors is broadcast, and documents are
compared with all of them in blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurelab.llm.batches import (
    GOLDEN_RATIO_64,
    WordIndex,
    rechunk_batches,
    column,
    list_array,
    apply_text_kernel,
    counts_to_offsets,
    splitmix64_finalize,
    encode_utf8,
)
from featurelab.llm.labels import sample_labelled_examples

MAX_EXAMPLES = 10_000
DIMENSIONS = 48
NEIGHBOURS = 15

# Bucket counts for each feature group: words, word shapes, repetition patterns and word lengths.
WORD_SLOTS = 384
SHAPE_SLOTS = 96
REPEAT_SLOTS = 8
LENGTH_SLOTS = 24
NUM_FEATURES = WORD_SLOTS + SHAPE_SLOTS + REPEAT_SLOTS + LENGTH_SLOTS

BLOCK_PRODUCTS = 2**20
EPSILON = 1e-9
PRIOR_WEIGHT = 1e-3


class QualityModel(NamedTuple):
    """Projection from term counts into the latent space, plus the labelled unit vectors in that space."""

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_examples: int = MAX_EXAMPLES,
    dimensions: int = DIMENSIONS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> QualityModel:
    """Fit the latent space on all documents and embed at most `max_examples` labelled examples.

    All words are used, but words are hashed into 384 buckets and word shapes into 96, and lengths of
    24 bytes or more share one bucket. Rows with the same id are deduplicated into one example, which
    is labelled 1 if any of its labels is 1.
    """
    projection = _fit_latent_projection(
        docs.select(encode_utf8(column(text_col)).alias("text")),
        min(dimensions, NUM_FEATURES),
    )

    def embed(texts: pa.Array) -> pa.Array:
        vectors = _l2_normalize(term_vectors(texts) @ projection)
        return list_array(
            vectors.ravel(), counts_to_offsets(np.full(len(texts), projection.shape[1]))
        )

    sample = sample_labelled_examples(
        docs, labels, label_col, max_examples, id_col, text_col
    )
    vector = apply_text_kernel(F.col("text"), lambda: embed, "array<double>").alias(
        "vector"
    )
    examples = sample.select("id", vector, "label").toArrow().sort_by("id")
    vectors = (
        examples["vector"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, projection.shape[1])
    )
    return QualityModel(projection, vectors, examples["label"].to_numpy().astype(float))


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    neighbours: int = NEIGHBOURS,
    text_col: str = "text",
) -> DataFrame:
    """Add a `score` column: the mean label of the nearest examples, weighted by cosine similarity.

    Examples tied with the k-th neighbour are included, and those with cosine <= 0 are excluded.
    A text with no neighbours, such as a null or empty one, gets the mean label of all examples, or 0.5
    if there are none. The score depends only on the full text. An existing `score` column is overwritten.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def kernel(texts: pa.Array) -> pa.Array:
        projection, vectors, labels = broadcast_model.value
        return pa.array(
            knn_vote(
                _l2_normalize(term_vectors(texts) @ projection),
                vectors,
                labels,
                neighbours,
            )
        )

    return docs.withColumn(
        "score", apply_text_kernel(column(text_col), lambda: kernel, "double")
    )


def knn_vote(
    queries: np.ndarray, vectors: np.ndarray, labels: np.ndarray, neighbours: int
) -> np.ndarray:
    """Return the similarity-weighted vote of each query's nearest labelled unit vectors."""
    if len(labels) == 0:
        return np.full(len(queries), 0.5)
    scores = [np.zeros(0)]
    block_rows = max(1, BLOCK_PRODUCTS // len(labels))
    for start in range(0, len(queries), block_rows):
        cosines = queries[start : start + block_rows] @ vectors.T
        kth_cosine = np.partition(cosines, max(len(labels) - neighbours, 0))[
            :, max(len(labels) - neighbours, 0)
        ]
        query_idx, example_idx = np.divmod(
            np.flatnonzero(
                cosines >= np.maximum(kth_cosine - EPSILON, EPSILON)[:, None]
            ),
            len(labels),
        )
        weights = cosines[query_idx, example_idx]
        label_sums = (
            np.bincount(query_idx, weights * labels[example_idx], len(cosines))
            + PRIOR_WEIGHT * labels.mean()
        )
        scores.append(
            label_sums / (np.bincount(query_idx, weights, len(cosines)) + PRIOR_WEIGHT)
        )
    return np.concatenate(scores).round(9)


def term_vectors(texts: pa.Array) -> np.ndarray:
    """Return `NUM_FEATURES` values per text: the square roots of its length-normalized term frequencies."""
    words = WordIndex(texts)
    doc_idx = words.owners()
    hashes = words.hashes()
    lengths = words.ends - words.starts
    classes = _build_byte_class_table()
    shape = np.zeros(len(words), np.uint64)
    for positions in (
        words.starts,
        np.maximum(words.ends - 2, words.starts),
        words.ends - 1,
    ):
        shape = shape << 8 | classes[words.data[positions]]
    repeat_mask = np.zeros(len(words), np.int64)
    for lag in range(1, REPEAT_SLOTS.bit_length()):
        repeat_mask[lag:] |= (
            (hashes[lag:] == hashes[:-lag]) & (doc_idx[lag:] == doc_idx[:-lag])
        ) << (lag - 1)

    feature_groups = [
        ((hashes >> 32) * WORD_SLOTS >> 32, WORD_SLOTS),
        (
            (splitmix64_finalize(shape + GOLDEN_RATIO_64) >> 32) * SHAPE_SLOTS >> 32,
            SHAPE_SLOTS,
        ),
        (repeat_mask, REPEAT_SLOTS),
        (np.minimum(lengths, LENGTH_SLOTS) - 1, LENGTH_SLOTS),
    ]
    counts = [
        np.bincount(doc_idx * n + bucket.astype(np.int64), minlength=len(texts) * n)
        for bucket, n in feature_groups
    ]
    counts = np.hstack(
        [group_counts.reshape(len(texts), -1) for group_counts in counts]
    )
    return np.sqrt(counts / np.maximum(words.counts, 1)[:, None])


def _build_byte_class_table() -> np.ndarray:
    """Map bytes to uppercase, lowercase (including non-ASCII) and digit classes; other bytes map to themselves."""
    classes = np.arange(256, dtype=np.uint8)
    for first, last in ("AZ", "az", "09"):
        classes[ord(first) : ord(last) + 1] = ord(first)
    classes[0x80:] = ord("a")
    return classes


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), EPSILON)


def _fit_latent_projection(texts: DataFrame, dimensions: int) -> np.ndarray:
    """Return the leading right singular vectors of the corpus TF-IDF matrix, scaled by the IDF weights."""

    def compute_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The last row holds each term's document frequency, followed by the total document count.
        sums = np.zeros((NUM_FEATURES + 1, NUM_FEATURES + 1))
        for batch in rechunk_batches(batches, "text"):
            terms = term_vectors(batch["text"])
            sums[:NUM_FEATURES, :NUM_FEATURES] += terms.T @ terms
            sums[NUM_FEATURES] += np.append((terms > 0).sum(axis=0), len(terms))
        if sums.any():
            matrix_rows = list_array(
                sums.ravel(),
                counts_to_offsets(np.full(NUM_FEATURES + 1, NUM_FEATURES + 1)),
            )
            yield pa.record_batch(
                {"line": np.arange(NUM_FEATURES + 1), "sums": matrix_rows}
            )

    partial_sums = texts.mapInArrow(compute_moments, "line bigint, sums array<double>")
    # Repartition before exploding so that each task shuffles only one record per matrix row.
    cells = partial_sums.repartition("line").select("line", F.posexplode("sums"))
    totals = cells.groupBy("line", "pos").agg(F.sum("col").alias("sum")).toArrow()
    sums = np.zeros((NUM_FEATURES + 1, NUM_FEATURES + 1))
    sums[totals["line"].to_numpy(), totals["pos"].to_numpy()] = totals["sum"].to_numpy()
    idf = 1 + np.log(
        (1 + sums[NUM_FEATURES, NUM_FEATURES]) / (1 + sums[NUM_FEATURES, :NUM_FEATURES])
    )
    _, eigenvectors = np.linalg.eigh(
        sums[:NUM_FEATURES, :NUM_FEATURES] * np.outer(idf, idf)
    )
    return idf[:, None] * eigenvectors[:, -dimensions:]
