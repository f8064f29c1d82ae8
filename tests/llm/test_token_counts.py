"""Tests for token counts against full-text encoding with the tokenizers library."""

import os
import random
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from featurelab.llm import queries, token_counts
from featurelab.llm.pre_tokens import PreTokenizer
from featurelab.llm.token_counts import LengthTable, count_tokens, fit_length_table
from featurelab.sources.tables import read_table
from tests.helpers import get_physical_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_docs_df,
    generate_text,
    add_conflicting_columns,
)

# Fragments that exercise every pre-tokenization rule, including multi-byte whitespace and a recently added Unicode letter.
TEXT_FRAGMENTS = [
    "'",
    "s",
    "t",
    "re",
    "ll",
    "D",
    " ",
    "  ",
    "\n",
    "\x1c",
    "\x85",
    "\u2003",
    "\ua7ce",
    "1",
    "٣",
    "é",
    "😀",
    "!",
]
TEXT_FRAGMENTS += ["\0", "<|endoftext|>", "<|", "abcdefgh"]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], queries.BYTE_TOKENIZER_FILE)


@pytest.fixture(scope="module")
def library(path):
    return Tokenizer.from_file(path)


@pytest.fixture(scope="module")
def cutter(path):
    return PreTokenizer(Path(path).read_text())


def lengths(tokenizer, texts):
    return [
        len(encoding)
        for encoding in tokenizer.encode_batch(
            [text or "" for text in texts], add_special_tokens=False
        )
    ]


@settings(deadline=None)
@given(
    texts=st.lists(
        st.lists(
            st.sampled_from(TEXT_FRAGMENTS[:-3]) | st.characters(codec="utf-8")
        ).map("".join)
    )
)
def test_pre_tokenization_matches_library(library, cutter, texts):
    pre_tokens, bounds = cutter.cut(
        pa.array([text.encode() for text in texts], pa.binary())
    )
    for text, token_start, token_end in zip(texts, bounds, bounds[1:]):
        expected = [
            text[start:end].encode()
            for _, (start, end) in library.pre_tokenizer.pre_tokenize_str(text)
        ]
        assert pre_tokens[token_start:token_end].to_pylist() == expected


@pytest.mark.parametrize("entries", [0, 5, 2**16])
def test_counts_match_library_for_any_table_size(spark, path, library, entries):
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        *[generate_text(1, 300)] * 3,
        *("".join(rng.choices(TEXT_FRAGMENTS, k=12)) for _ in range(3_000)),
    ]
    docs_df = add_conflicting_columns(make_docs_df(spark, texts)).selectExpr(
        "*", "'extra' AS n_tokens"
    )
    length_table = fit_length_table(docs_df, path, entries)
    actual = collect_by_id(count_tokens(docs_df, length_table))
    assert [actual[i].n_tokens for i in range(len(texts))] == lengths(library, texts)
    assert (length_table.lengths > 0).sum() <= entries and any(
        row.n_table_hits for row in actual.values()
    ) == (entries > 0)


def test_lookup_keys_distinguish_padding_and_long_pre_tokens(path):
    length_table = LengthTable.build(
        Path(path).read_text(), pa.array([b"!", b"a" * 15])
    )
    assert (
        length_table.look_up(pa.array([b"!", b"!\0", b"a" * 15, b"a" * 16, b"a" * 271]))
        > 0
    ).tolist() == [1, 0, 1, 0, 0]


def test_multi_level_merge_retains_frequent_pre_tokens(spark, path, monkeypatch):
    monkeypatch.setattr(token_counts, "MERGED_SUMMARIES", 2)
    docs_df = make_docs_df(
        spark, [generate_text(i, 40) + " common" * 10 for i in range(200)], partitions=7
    )
    assert (
        fit_length_table(docs_df, path, entries=8).look_up(pa.array([b" common"])).all()
    )


def test_invalid_utf8_and_empty_input(spark, path, library):
    length_table = fit_length_table(make_docs_df(spark, []), path)
    assert count_tokens(make_docs_df(spark, []), length_table).collect() == []
    # Synthetic text that is not valid UTF-8.
    invalid_df = spark.sql("SELECT cast(X'61ff62' AS string) AS text")
    assert [count_tokens(invalid_df, length_table).first().n_tokens] == lengths(
        library, ["a\ufffdb"]
    )


def test_rejects_non_byte_level_tokenizer(spark, path):
    with pytest.raises(ValueError, match="byte-level"):
        fit_length_table(
            make_docs_df(spark, []), str(Path(path).with_name("word_bpe_49k.json"))
        )


def test_query_matches_library_without_shuffle(spark, medium_data, library):
    texts = dict(
        read_table(spark, medium_data, "documents").select("doc_id", "text").collect()
    )
    result_df = queries.document_lengths(spark, medium_data)
    assert "Exchange" not in get_physical_plan(result_df)
    actual = collect_by_id(result_df)
    expected = [
        (i, len(texts[i].encode()), n, n > 512)
        for i, n in zip(texts, lengths(library, texts.values()))
    ]
    assert [actual[i][:4] for i in texts] == expected
