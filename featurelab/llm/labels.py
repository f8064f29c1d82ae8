"""Holdout splitting and bounded sampling of labelled training examples for the classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featurelab.llm.batches import column, encode_utf8


def in_fold(doc_id: Column, n_folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of the id string modulo `n_folds` equals `fold`. False for null ids."""
    return F.coalesce(
        F.crc32(doc_id.cast("string").cast("binary")) % n_folds == fold, F.lit(False)
    )


def sample_labelled_examples(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    max_examples: int,
    id_col: str,
    text_col: str,
) -> DataFrame:
    """Sample up to `max_examples` labelled ids by hash and return their `text` bytes and 0/1 `label`.

    Labels other than 0 and 1 are ignored, and an id with both counts as 1. The sampled labels are
    broadcast to avoid shuffling unsampled texts. One text is kept per id.
    """
    valid_labels = labels.select(
        column(id_col).alias("id"), column(label_col).cast("int").alias("label")
    )
    valid_labels = (
        valid_labels.filter("label IN (0, 1)")
        .groupBy("id")
        .agg(F.max("label").alias("label"))
    )
    matched_labels = valid_labels.join(
        docs.select(column(id_col).alias("id")), "id", "left_semi"
    )
    sampled_labels = matched_labels.orderBy(F.xxhash64("id"), "id").limit(max_examples)
    texts = docs.select(
        column(id_col).alias("id"), encode_utf8(column(text_col)).alias("text")
    )
    examples = texts.join(F.broadcast(sampled_labels), "id").groupBy("id")
    return examples.agg(F.min("text").alias("text"), F.max("label").alias("label"))
