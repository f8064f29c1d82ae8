"""Predefined corpus queries over a directory of standard tables. Each takes `(spark, data_dir)`."""

from __future__ import annotations

import hashlib
import os
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from featurelab.llm import (
    edited_texts,
    fill_in_middle,
    fingerprints,
    mixing,
    near_duplicates,
    pieces,
    quality,
    secret_scan,
    substrings,
    token_counts,
    top_k,
    toxicity,
    vector_codes,
    warc,
)
from featurelab.llm.labels import in_fold
from featurelab.llm.piece_model import PieceModel
from featurelab.operators.lookups import lookup_join, materialize_lookup_to_disk
from featurelab.sources.storage import ScratchTable, materialize, new_scratch_path
from featurelab.sources.tables import read_table

PIECE_MODEL_FILE = "piece_bpe_32k.model"
BYTE_TOKENIZER_FILE = "byte_bpe_50k.json"
TOKEN_LIMIT = 512
MIX_CONFIG = {"weights": (5, 2, 1), "budget_share": 1.5, "max_epochs": 2}

# Pages have no capture timestamp, so use a fixed one to keep reruns deterministic.
CAPTURED_AT = datetime(2000, 1, 1, tzinfo=UTC)


def load_piece_model(tokenizer_dir: str | None = None) -> PieceModel:
    """Load the standard SentencePiece model from `tokenizer_dir`, defaulting to $TOKENIZER_DIR."""
    return PieceModel.load(_tokenizer_path(PIECE_MODEL_FILE, tokenizer_dir))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash over 3-word shingles and the minimum id in its connected component.

    Two documents are connected if their fingerprints are within Hamming distance 2.
    """
    groups = near_duplicates.find_near_duplicate_groups(
        read_table(spark, data_dir, "documents")
    )
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every 50th vector, return the top 5 other vectors by inner product, after quantizing to units of 1/256."""
    vectors = read_table(spark, data_dir, "embeddings")
    vectors = vectors.withColumn(
        "embedding", top_k.quantize_vector(F.col("embedding"), 256)
    )
    return top_k.top_k_inner_product(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC, with revisit records for duplicate payloads, and read back a summary per page."""
    archive_dir = output_dir or new_scratch_path(spark, "archives")
    warc.write_archives(read_table(spark, data_dir, "pages"), archive_dir, CAPTURED_AT)

    def get_page_id(metadata_col: str) -> Column:
        return F.get(metadata_col, 0)["fields"]["page-id"].cast("bigint")

    return warc.read_captures(spark, archive_dir, payloads=False).select(
        get_page_id("metadata").alias("page_id"),
        F.coalesce("original.payload_bytes", "content.payload_bytes").alias(
            "payload_bytes"
        ),
        F.coalesce("original.payload_digest", "content.payload_digest").alias(
            "payload_digest"
        ),
        "content.record_type",
        get_page_id("original.metadata").alias("refers_to"),
        "target_uri",
        F.get("requests", 0)["start_line"].alias("request_line"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out the labels of one of five folds from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(F.col("doc_id"), 5, 0)
    model = toxicity.fit_toxicity_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return _select_predictions(toxicity.score_toxicity(docs, model), held_out)


def edited_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint, similarity to an edited copy and to the next document, and `n_near`."""
    comparisons = materialize(
        edited_texts.compare_with_edits(read_table(spark, data_dir, "documents"))
    )
    hex_cols = [
        fingerprints.fingerprint_to_hex(F.col(name)).alias(name)
        for name in ("fingerprint", "edited_fingerprint")
    ]
    with_counts = fingerprints.count_near_duplicates(comparisons)
    return with_counts.select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        *hex_cols,
        "near_edited",
        "near_next",
        "n_near",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word allocation in a mix of 150% of the corpus, capped at two epochs per source."""
    return mixing.plan_mix(read_table(spark, data_dir, "documents"), **MIX_CONFIG).drop(
        "source"
    )


def repeats_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicated 35-word windows and return each document's removed word count and remaining text's digest."""
    cleaned = substrings.remove_duplicate_substrings(
        read_table(spark, data_dir, "documents")
    )
    return cleaned.select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out the labels of one of three folds from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(F.col("doc_id"), 3, 1)
    model = quality.fit_quality_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return _select_predictions(quality.score_quality(docs, model), held_out)


def piece_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded text."""
    docs = read_table(spark, data_dir, "documents")
    return token_digests(
        pieces.encode_pieces(
            docs, load_piece_model(tokenizer_dir), decoded_col="decoded"
        )
    )


def token_digests(encoded: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the token count and the SHA-256 digests of the `ids` and `decoded` columns."""
    return encoded.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        *extra_cols,
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as `kind:start:end`, plus counts and a digest of the fixed-pattern findings.

    A fixed-pattern span covers the full match, so an `assign` span includes the key name.
    """
    docs = read_table(spark, data_dir, "documents")
    scanned = secret_scan.scan_secrets(docs, secret_scan.fit_dictionary(docs))

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda finding: finding["kind"].isin(*kinds))

    def to_sortable_span(finding: Column) -> Column:
        kind = finding["kind"]
        start = finding["match_start"]
        kind_order = F.array_position(
            F.lit([*secret_scan.FIXED_PATTERNS, "password"]), kind
        )
        return F.struct(
            start,
            kind_order,
            F.concat_ws(":", kind, start, finding["end"]).alias("span"),
        )

    def format_spans(findings: Column) -> Column:
        return F.array_join(
            F.array_sort(F.transform(findings, to_sortable_span))["span"], ","
        )

    return scanned.select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in secret_scan.FIXED_PATTERNS
        ),
        F.sha2(format_spans(filter_by_kind(*secret_scan.FIXED_PATTERNS)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("secrets")).alias("spans"),
        F.array_max(F.col("secrets.guess_bits")).alias("max_guess_bits"),
    )


def document_lengths(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's length in bytes and byte-level BPE tokens, and whether it exceeds 512 tokens."""
    docs = read_table(spark, data_dir, "documents")
    length_table = token_counts.fit_length_table(
        docs, _tokenizer_path(BYTE_TOKENIZER_FILE, tokenizer_dir)
    )
    return token_counts.count_tokens(docs, length_table).selectExpr(
        "doc_id",
        "bigint(coalesce(octet_length(text), 0)) AS n_bytes",
        "n_tokens",
        f"n_tokens > {TOKEN_LIMIT} AS over_limit",
        "n_pre_tokens",
        "n_table_hits",
    )


def infilling_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply fill-in-the-middle to half the documents; return split points and digests of output and restored text."""
    return fill_in_middle.round_trip(
        fill_in_middle.split_into_fragments(read_table(spark, data_dir, "documents"))
    )


def compressed_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product-quantize each vector (in units of 1/256) to 16 bytes, with its error and the total error per label."""
    quantized = top_k.quantize_vector(F.col("embedding"), 256).alias("embedding")
    vectors = ScratchTable(
        read_table(spark, data_dir, "embeddings").select("vec_id", "label", quantized)
    )
    codebooks = vector_codes.fit_codebooks(vectors.table)
    codes = materialize(
        vector_codes.encode_vectors(vectors.table, codebooks).drop("embedding")
    )
    vectors.remove()
    label_errors = materialize_lookup_to_disk(
        codes.groupBy("label").agg(F.sum("error").alias("label_error"))
    )
    digest = hashlib.sha256(
        ",".join(map(str, codebooks.ravel().tolist())).encode()
    ).hexdigest()
    return lookup_join(codes, label_errors, ["label"]).select(
        "vec_id",
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        F.lit(digest).alias("codebooks_sha256"),
    )


def _tokenizer_path(filename: str, tokenizer_dir: str | None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def _select_predictions(scored: DataFrame, held_out: Column) -> DataFrame:
    predicted = (F.col("score") >= 0.5).cast("int")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )
