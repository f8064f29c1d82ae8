"""Measure fingerprint sensitivity to edits on a corpus, to help choose a Hamming radius or similarity threshold."""

from __future__ import annotations

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from featurelab.llm.batches import column
from featurelab.llm.fingerprints import fingerprint, hamming_similarity
from featurelab.operators.ordering import with_slice

MIN_POSITION = -(2**63)


def compare_with_edits(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Compute each text's fingerprint and its similarity to a half-rewritten version and to an unrelated text.

    The edit replaces the second half of the text (rounded down) with up to as many leading characters of
    the next document, in ascending integer id order with wraparound. Returns the id, `n_chars`,
    `edited_sha256`, `fingerprint`, `edited_fingerprint`, `near_edited` and `near_next` for every row.
    Null text is treated as empty, and a lone document is paired with itself. Null ids sort first, and
    duplicate ids are ordered by the SHA-256 of their texts. Other columns are ignored.
    """
    texts = docs.select(
        column(id_col).alias("id"),
        F.coalesce(column(text_col), F.lit("")).alias("text"),
    )
    edited = F.arrow_udf(_replace_second_half, "string")("packed", "next.packed")
    fingerprints = (
        _with_next_document(texts)
        .withColumn("edited", edited)
        .select(
            F.col("id").alias(id_col),
            "n_chars",
            F.sha2("edited", 256).alias("edited_sha256"),
            "fingerprint",
            fingerprint(F.col("edited")).alias("edited_fingerprint"),
            hamming_similarity(F.col("fingerprint"), F.col("next.fingerprint")).alias(
                "near_next"
            ),
        )
    )
    return fingerprints.withColumn(
        "near_edited",
        hamming_similarity(F.col("fingerprint"), F.col("edited_fingerprint")),
    )


def _with_next_document(texts: DataFrame) -> DataFrame:
    """Return each document's length, compressed text and fingerprint, plus the latter two for the `next` document.

    Texts are shuffled once: ids are range-partitioned into slices, and the first id of each slice is
    replicated to the previous one so that `lead` works across slice boundaries.
    """
    with_position = texts.withColumn(
        "place", F.coalesce(F.col("id").cast("bigint"), F.lit(MIN_POSITION))
    )
    sliced = with_slice(with_position, F.col("place"))
    slice_starts = sorted(sliced.groupBy("_slice").agg(F.min("place")).collect())
    prev_slice_by_start = {
        start: slice_starts[i - 1][0] for i, (_, start) in enumerate(slice_starts)
    }
    starts = F.lit(list(prev_slice_by_start)).cast("array<bigint>")
    prev_slices = F.lit(list(prev_slice_by_start.values())).cast("array<int>")
    target_slices = F.array_compact(
        F.array(
            "_slice", F.try_element_at(F.map_from_arrays(starts, prev_slices), "place")
        )
    )
    rows = sliced.select(
        "id",
        F.unhex(F.sha2("text", 256)).alias("digest"),
        F.length("text").cast("bigint").alias("n_chars"),
        F.arrow_udf(_packed, "binary")(F.col("text").cast("binary")).alias("packed"),
        fingerprint(F.col("text")).alias("fingerprint"),
        target_slices.alias("homes"),
    )
    rows = rows.select("*", F.posexplode("homes").alias("visiting", "home")).drop(
        "homes"
    )
    window = Window.partitionBy("home").orderBy("visiting", "id", "digest")
    return rows.withColumn(
        "next", F.lead(F.struct("packed", "fingerprint")).over(window)
    ).filter("visiting = 0")


def _packed(texts: pa.Array) -> pa.Array:
    """Compress texts with Zstandard, which more than halves prose that the shuffle codec barely shrinks."""
    compressor = zstandard.ZstdCompressor(level=1)
    return pa.array(
        [compressor.compress(text.as_buffer()) for text in texts], pa.binary()
    )


def _replace_second_half(packed: pa.Array, following: pa.Array) -> pa.Array:
    """Decompress each text and replace its second half with the start of the following text."""
    decompress = zstandard.ZstdDecompressor().decompress
    edited = []
    for pair in zip(packed, following):
        text, next_text = (
            decompress(value.as_buffer()).decode(errors="replace") for value in pair
        )
        edited.append(text[: len(text) - len(text) // 2] + next_text[: len(text) // 2])
    return pa.array(edited, pa.string())
