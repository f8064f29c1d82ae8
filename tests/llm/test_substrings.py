"""Tests for substring deduplication against a brute-force count of every window."""

import random
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from featurelab.llm import substrings
from featurelab.llm.batches import WordIndex
from featurelab.llm.substrings import remove_duplicate_substrings
from featurelab.llm.suffix_trees import anchor_length, sample_suffixes
from featurelab.operators import lookups
from featurelab.session import get_shuffle_partitions
from featurelab.sources import storage
from tests.helpers import get_physical_plan
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_docs_df,
    generate_text,
    settings,
    add_conflicting_columns,
)


def reference_substring_dedup(texts, window):
    words_per_text = [(text or "").encode().split() for text in texts]
    window_counts = Counter(
        tuple(words[i : i + window])
        for words in words_per_text
        for i in range(len(words) - window + 1)
    )
    results = []
    for words in words_per_text:
        starts = [
            i
            for i in range(len(words) - window + 1)
            if window_counts[tuple(words[i : i + window])] > 1
        ]
        removed = {i + offset for i in starts for offset in range(window)}
        results.append(
            (
                len(words),
                sorted(removed),
                b" ".join(
                    word for i, word in enumerate(words) if i not in removed
                ).decode(),
            )
        )
    return results


def check(spark, texts, window, **options):
    actual = collect_by_id(
        remove_duplicate_substrings(
            add_conflicting_columns(make_docs_df(spark, texts, 5)), window, **options
        )
    )
    for i, expected in enumerate(reference_substring_dedup(texts, window)):
        row = actual[i]
        removed_positions = [
            position for start, end in row.removed for position in range(start, end)
        ]
        assert (
            row.n_words,
            removed_positions,
            row.kept_text,
        ) == expected and row.n_removed == len(removed_positions)
        assert all(a.end < b.start for a, b in zip(row.removed, row.removed[1:]))


@pytest.fixture
def stored(monkeypatch):
    """Capture the scratch tables written during a test as Arrow tables."""
    tables, write_table = [], storage.write_table

    def write_and_capture(*args):
        df = write_table(*args)
        tables.append(df.toArrow())
        return df

    monkeypatch.setattr(storage, "write_table", write_and_capture)
    return tables


@pytest.mark.parametrize("group_suffixes", [30_000, 3])
def test_duplicate_passages_of_varying_lengths(spark, group_suffixes):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 90),
        generate_text(1, 90).replace(" ", "\n\t"),
        generate_text(1, 90).title(),
    ]
    for length in range(30, 60):
        passage = generate_text(length, length)
        texts += [
            f"{generate_text(100 * i + length, length % 9)} {passage} {generate_text(300 * i + length, 20)}"
            for i in (1, 2)
        ]
    texts += [
        f"{generate_text(900 + i, i)} {generate_text(7, 20 + i)} {generate_text(950 + i, 30)}"
        for i in range(40)
    ]
    texts.append(
        " ".join([generate_text(5, 40), generate_text(6, 10), generate_text(5, 40)])
    )
    check(spark, texts, 35, group_suffixes=group_suffixes)


@pytest.mark.parametrize(
    "window, group_suffixes", [(1, 30_000), (2, 30_000), (9, 30_000), (12, 25)]
)
def test_texts_with_small_vocabulary(spark, window, group_suffixes):
    rng = random.Random(window)
    texts = [
        " ".join(rng.choices(["a", "b", f"c{i}"], [9, 9, 1], k=rng.randrange(40)))
        for i in range(80)
    ]
    check(spark, texts, window, group_suffixes=group_suffixes)


@pytest.mark.parametrize("window", [*range(1, 14), 34, 35, 36, 50])
def test_each_window_has_one_suffix_and_equal_windows_share_anchor_offset(window):
    texts = [text or "" for text in EDGE_CASE_TEXTS] + [
        generate_text(i, 400, vocabulary=i) for i in (2, 3, 9)
    ]
    texts += [f"{generate_text(i, i)} {generate_text(99, 120)}" for i in range(20)]
    word_index = WordIndex(pa.array(texts, pa.binary()))
    suffixes = sample_suffixes(word_index, window)
    words = word_index.array().to_pylist()
    starts, offsets = [], {}
    for anchor, first, last in zip(suffixes.anchor, suffixes.first, suffixes.last):
        for start in range(first, last + 1):
            assert start <= anchor <= start + window - anchor_length(window)
            assert (
                offsets.setdefault(tuple(words[start : start + window]), anchor - start)
                == anchor - start
            )
            starts.append(start)
    assert starts == [
        start
        for a, b in zip(word_index.bounds, word_index.bounds[1:])
        for start in range(a, b - window + 1)
    ]
    assert suffixes.anchor.tolist() == sorted(set(suffixes.anchor.tolist()))


@pytest.mark.parametrize("window", [35, 50])
def test_samples_about_three_suffixes_per_window_length(window):
    word_index = WordIndex(pa.array([generate_text(1, 100_000)], pa.binary()))
    assert (
        len(sample_suffixes(word_index, window).anchor) < 3.2 * len(word_index) / window
    )


def test_duplicate_and_null_ids(spark):
    rows = [
        (1, generate_text(1, 40)),
        (1, generate_text(1, 40)),
        (1, generate_text(2, 41)),
    ]
    rows += [
        (None, generate_text(3, 42)),
        (None, generate_text(4, 43)),
        (2, generate_text(4, 43)),
    ]
    actual = (
        remove_duplicate_substrings(spark.createDataFrame(rows, DOCS_SCHEMA))
        .select("n_words", "n_removed")
        .collect()
    )
    assert sorted(map(tuple, actual)) == [
        (40, 40),
        (40, 40),
        (41, 0),
        (42, 0),
        (43, 43),
        (43, 43),
    ]


@pytest.mark.parametrize(
    "id_type, ids",
    [("int", [1, 2, 3]), ("string", ["a", "", "c"]), ("bigint", [None, 2, 3])],
)
def test_unique_ids_use_struct_key_only_when_an_id_is_null(spark, stored, id_type, ids):
    rows = list(zip(ids, [generate_text(1, 40), f"{generate_text(1, 40)} more", None]))
    result_df = remove_duplicate_substrings(
        spark.createDataFrame(rows, f"doc_id {id_type}, text string")
    )
    assert result_df.dtypes[0] == ("doc_id", id_type)
    assert {row.doc_id: row.n_removed for row in result_df.collect()} == dict(
        zip(ids, [40, 40, 0])
    )
    key_types = [table["doc"].type for table in stored if "doc" in table.column_names]
    assert set(map(pa.types.is_struct, key_types)) == {None in ids}


@pytest.mark.parametrize("texts_per_chunk", [1, 100])
def test_edge_case_texts_with_duplicate_and_null_ids(spark, texts_per_chunk):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 90),
        f"{generate_text(2, 50)} {generate_text(3, 60)}",
        f"{generate_text(3, 60)} {generate_text(4, 50)}",
    ]
    rows = [(i % 2 or None, text) for i, text in enumerate(texts)]
    rows += rows[:-2]
    with settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": texts_per_chunk}
    ):
        actual = (
            remove_duplicate_substrings(spark.createDataFrame(rows, DOCS_SCHEMA))
            .drop("removed")
            .collect()
        )
    ids, texts = zip(*rows)
    expected = [
        (i, n, len(removed), kept_text)
        for i, (n, removed, kept_text) in zip(ids, reference_substring_dedup(texts, 35))
    ]
    assert Counter(map(tuple, actual)) == Counter(expected)


@pytest.mark.parametrize("texts_per_chunk", [1, 100])
def test_long_passage_is_merged_into_one_span_before_join(
    spark, stored, texts_per_chunk
):
    with settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": texts_per_chunk}
    ):
        check(
            spark,
            [
                f"{generate_text(i, 50)} {generate_text(999, 2_000)} {generate_text(100 + i, 50)}"
                for i in range(6)
            ],
            35,
        )
    span_columns = [
        table["spans"].to_pylist() for table in stored if "spans" in table.column_names
    ]
    assert [[len(spans) for spans in column] for column in span_columns] == [
        [1] * 6
    ] * 2


def test_duplicates_within_a_text_are_not_stored_individually(spark, stored):
    check(spark, [" ".join([generate_text(1, 50)] * 400)], 35)
    assert max(map(len, stored)) < 50


def test_lookup_is_limited_to_boilerplate_regardless_of_duplicate_count(spark, stored):
    texts = [generate_text(i // 2, 500) for i in range(20)] + [
        generate_text(999, 35)
    ] * 150
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 1}):
        check(spark, [None, "", *texts], 35)
    (lookup_keys,) = (
        table["key"].to_pylist() for table in stored if table.column_names[0] == "key"
    )
    (boilerplate_key,) = sample_suffixes(
        WordIndex(pa.array(texts[-1:], pa.binary())), 35
    ).prefix_hashes(anchor_length(35))
    assert boilerplate_key in lookup_keys and len(
        lookup_keys
    ) <= 2 * get_shuffle_partitions(spark)


def test_merges_only_overlapping_or_adjacent_spans_within_a_document(spark):
    spans = [
        (1, 0, 9),
        (1, 0, 4),
        (1, 2, 3),
        (1, 9, 12),
        (1, 13, 20),
        (1, 13, 20),
        (1, 14, 15),
        (2, 5, 13),
    ]
    merged_df = substrings._merge_spans(
        spark.createDataFrame(spans, "doc int, start int, end int")
    )
    assert {doc: sorted(doc_spans) for doc, doc_spans in merged_df.collect()} == {
        1: [(0, 12), (13, 20)],
        2: [(5, 13)],
    }


@pytest.mark.parametrize(
    "shared_words, lengths",
    [(0, [1]), (1, [1, 3]), (3, [1, 3, 9]), (18, [1, 3, 9, 18])],
)
def test_longer_prefixes_are_counted_only_for_oversized_groups(
    spark, stored, shared_words, lengths
):
    prefixes = {
        f"prefix_{n}": F.expr(f"IF(id < 5 AND {n} <= {shared_words}, -1, id)")
        for n in (1, 3, 9, 18)
    }
    leaves_df = spark.range(8).selectExpr(
        "*", "id AS doc", "0 AS start", "0 AS lead", "'' AS context"
    )
    grouped_df, oversized_df = substrings._assign_prefix_groups(
        leaves_df.withColumns(prefixes), list(prefixes), limit=4
    )
    assert [table.column_names[0] for table in stored] == [
        f"prefix_{n}" for n in lengths
    ]
    n_ungrouped = 5 if shared_words == 18 else 0
    assert sorted(row.doc for row in oversized_df.collect()) == list(range(n_ungrouped))
    assert sorted(row.group for row in grouped_df.collect()) == list(
        range(n_ungrouped, 8)
    )


def test_hot_prefixes_exceeding_broadcast_threshold(spark, monkeypatch):
    monkeypatch.setattr(lookups, "BROADCAST_ROWS", 0)
    texts = [
        f"{generate_text(i, 6, 9)} a b c d e {generate_text(50 + i, 6)}"
        for i in range(30)
    ]
    check(spark, [None, "", *texts], 4, group_suffixes=3)


def test_final_join_shuffles_only_spans(spark):
    assert (
        get_physical_plan(
            remove_duplicate_substrings(make_docs_df(spark, [generate_text(1, 40)] * 2))
        ).count("Exchange")
        == 1
    )


def test_empty_input(spark):
    assert remove_duplicate_substrings(make_docs_df(spark, [])).collect() == []


def test_null_id_texts_keep_their_own_spans_on_32_bit_hash_collision(spark):
    texts_df = spark.range(300_000).selectExpr(
        "concat('w', id, ' ', md5(string(id))) AS text"
    )
    hash_groups_df = texts_df.groupBy(F.hash("text")).agg(
        F.min("text").alias("one"), F.max("text").alias("other")
    )
    _, unique_text, duplicate_text = hash_groups_df.filter("one < other").first()
    result_df = remove_duplicate_substrings(
        spark.createDataFrame(
            [(None, unique_text), (None, duplicate_text), (1, duplicate_text)],
            DOCS_SCHEMA,
        ),
        window=2,
    )
    assert sorted(row.kept_text for row in result_df.collect()) == ["", "", unique_text]


def test_salted_join_handles_passage_repeated_in_every_chunk(spark, monkeypatch):
    monkeypatch.setattr(lookups, "BROADCAST_ROWS", 0)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 1}):
        check(
            spark,
            [
                f"{generate_text(i, 5)} {generate_text(999, 36)} {generate_text(-i, 5)}"
                for i in range(1, 100)
            ],
            35,
        )
