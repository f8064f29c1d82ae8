"""Tests that the fingerprint query matches its reference SQL edits and distinguishes edited from unrelated texts."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from featurelab.llm import queries, queries_sql
from featurelab.llm.batches import GOLDEN_RATIO_64, WordIndex, splitmix64_finalize
from featurelab.llm.fingerprints import fingerprint
from tests.helpers import assert_rows_equal, run_sql
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, make_docs_df, generate_text

EDGE_CASE_ROWS = [
    (-5, None),
    (0, ""),
    (2**62, "é😀 a b c"),
    (2**62 + 1, "x"),
    (7, "one two three four"),
    (9, "é😀 a b c"),
]
EDGE_CASE_ROWS += [
    (None, "no id"),
    (None, "nor this one"),
    (7, "the same id"),
    (7, "the same id"),
    (8, "la " * 50_000),
]


def run(spark, data_dir):
    result = queries.edited_fingerprints(spark, data_dir).toArrow()
    assert_rows_equal(
        result.select(["doc_id", "n_chars", "edited_sha256"]),
        run_sql(data_dir, queries_sql.EDITED_TEXTS),
    )
    return result.to_pandas()


def test_edited_text_is_more_similar_than_next_document(spark, medium_data):
    result = run(spark, medium_data)
    assert (result.near_edited > result.near_next).mean() > 0.98


@pytest.mark.parametrize("rows", [0, 1, len(EDGE_CASE_ROWS)])
def test_handles_empty_single_row_and_edge_case_tables(spark, tmp_path, rows):
    spark.createDataFrame(
        EDGE_CASE_ROWS[:rows], "doc_id bigint, text string"
    ).write.parquet(f"{tmp_path}/documents.parquet")
    assert len(run(spark, tmp_path.as_posix())) == rows


def reference_fingerprint(text):
    """Compute the weighted SimHash one term and bit at a time, reusing only the library's hash functions."""

    def hash64(value):
        return int(splitmix64_finalize(np.array([value % 2**64], np.uint64))[0])

    words = (text or "").encode().lower().split()
    word_hashes = dict(
        zip(words, WordIndex(pa.array([b" ".join(words)])).hashes().tolist())
    )
    votes = [0] * 256
    for term, count in Counter(
        tuple(words[i : i + 2]) for i in range(len(words))
    ).items():
        term_hash = (
            hash64(word_hashes[term[0]] * int(GOLDEN_RATIO_64) + word_hashes[term[1]])
            if len(term) == 2
            else word_hashes[term[0]]
        )
        length = min(sum(map(len, term)), 31)
        bits = sum(
            hash64(term_hash >> 25 << 5 | length | block_index + 1 << 44)
            << 64 * block_index
            for block_index in range(4)
        )
        for bit in range(256):
            votes[bit] += (
                (1 if bits >> bit & 1 else -1)
                * length
                * round(16 * (1 + math.log(count)))
            )
    return sum(1 << bit for bit in range(256) if votes[bit] > 0)


def test_fingerprints_match_reference_simhash(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(i, 20 * i, vocabulary=30).title() for i in range(1, 12)),
    ]
    rows_by_id = collect_by_id(
        make_docs_df(spark, texts).withColumn("bits", fingerprint(F.col("text")))
    )
    for i, text in enumerate(texts):
        assert sum(
            block % 2**64 << 64 * block_index
            for block_index, block in enumerate(rows_by_id[i].bits)
        ) == reference_fingerprint(text)
