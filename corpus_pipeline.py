"""Pipeline that turns raw documents into a tokenized training mix.

Each stage is a function of `(spark, docs, sf_dir)`, where `sf_dir` is the directory of the standard
tables. Every stage except the last preserves its input columns, whatever their names. Texts of any
length are processed in full. Null texts are treated as empty, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from featurelab.llm import (
    mixing,
    near_duplicates,
    pieces,
    queries,
    secret_scan,
    toxicity,
)
from featurelab.sources.storage import ScratchTable
from featurelab.sources.tables import read_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a toxicity model on the labelled documents in `sf_dir` and drop documents with any toxic window.

    The threshold is inclusive. Null and empty texts are kept, and duplicate rows are kept or dropped together.
    """
    model = toxicity.fit_toxicity_model(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    return toxicity.drop_toxic(docs, model)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster (3-word shingles, Hamming distance <= 2).

    Ties and duplicate rows are reduced to one row. Texts with no words form a single cluster.
    """
    return near_duplicates.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every secret with a placeholder, regardless of document frequency, preserving all rows and nulls."""
    return _refresh_char_counts(
        secret_scan.redact_secrets(docs, secret_scan.fit_dictionary(docs))
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target proportion; repeated documents keep their ids.

    A null source is treated as a separate source. Texts with no words add nothing to the mix and are dropped.
    """
    return _refresh_char_counts(mixing.mix_sources(docs, **queries.MIX_CONFIG))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each input row's token `ids`, token count, and digests of the ids and the decoded text."""
    return queries.token_digests(
        pieces.encode_pieces(docs, queries.load_piece_model(), decoded_col="decoded"),
        "ids",
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("secrets", redact_secrets),
    ("mixing", mix_sources),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result in the shared directory for the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    previous_scratch = None
    for _, stage in STAGES:
        scratch = ScratchTable(stage(spark, docs, sf_dir))
        if previous_scratch:
            previous_scratch.remove()
        docs, previous_scratch = scratch.table, scratch
    return docs


def _refresh_char_counts(docs: DataFrame) -> DataFrame:
    """Recompute `n_chars`, if the column exists, for rows where both it and `text` are non-null."""
    if "n_chars" not in docs.columns:
        return docs
    length = F.when(
        F.col("n_chars").isNotNull(), F.coalesce(F.length("text"), "n_chars")
    )
    return docs.withColumn("n_chars", length.cast(docs.schema["n_chars"].dataType))
