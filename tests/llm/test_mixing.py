"""Tests for source mixing against a pure-Python reference implementation."""

from collections import Counter

import pytest

from featurelab.llm.mixing import mix_sources, plan_mix
from tests.helpers import get_physical_plan
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, add_conflicting_columns

SOURCE_DOCS_SCHEMA = "doc_id bigint, text string, source string"
MIX_OPTIONS = {"weights": (5, 2, 1), "budget_share": 1.5, "max_epochs": 2}


def count_words(text):
    return len((text or "").encode().split())


def reference_targets(source_sizes, weights, budget, max_epochs):
    targets, uncapped_sources = {}, set(source_sizes)
    while uncapped_sources:
        budget_per_weight = (budget - sum(targets.values())) / sum(
            weights[source] for source in uncapped_sources
        )
        capped_sources = {
            source
            for source in uncapped_sources
            if budget_per_weight * weights[source] > max_epochs * source_sizes[source]
        }
        if not capped_sources:
            return targets | {
                source: budget_per_weight * weights[source]
                for source in uncapped_sources
            }
        targets |= {
            source: max_epochs * source_sizes[source] for source in capped_sources
        }
        uncapped_sources -= capped_sources
    return targets


@pytest.fixture(scope="module")
def rows():
    sources = ["hot"] * 6 + ["Zed", "é", "😀", "￿", "", None]
    generated_rows = [
        (i, generate_text(i, 1 + i % 37), sources[i % 12]) for i in range(600)
    ]
    return [
        *generated_rows,
        *((1_000 + i, text, "odd") for i, text in enumerate(EDGE_CASE_TEXTS)),
        (2_000, None, "wordless"),
    ]


def test_plan_meets_target_word_count_for_each_source(spark, rows):
    plan_df = plan_mix(
        add_conflicting_columns(spark.createDataFrame(rows, SOURCE_DOCS_SCHEMA)),
        **MIX_OPTIONS,
    )
    assert "Python" not in get_physical_plan(
        plan_df
    ) and "Arrow" not in get_physical_plan(plan_df)
    plan_rows = plan_df.collect()
    source_sizes = Counter()
    sampled_word_counts = Counter()
    for _, text, source in rows:
        source_sizes[source] += count_words(text)
    sorted_sources = sorted(source_sizes, key=lambda source: (source is None, source))
    expected = reference_targets(
        source_sizes,
        {s: (5, 2, 1)[i % 3] for i, s in enumerate(sorted_sources)},
        1.5 * sum(source_sizes.values()),
        2,
    )

    assert {row.doc_id: row.size for row in plan_rows} == {
        i: count_words(text) for i, text, _ in rows
    }
    for row in plan_rows:
        assert row.source_size == source_sizes[
            row.source
        ] and row.target == pytest.approx(expected[row.source])
        assert 0 <= row.taken <= 2 * row.size
        sampled_word_counts[row.source] += row.taken
    assert all(
        abs(sampled_word_counts[source] - expected[source]) <= 0.5
        for source in source_sizes
    )
    assert sum(row.taken % max(row.size, 1) > 0 for row in plan_rows) <= len(
        source_sizes
    )


def test_mix_matches_planned_word_counts_regardless_of_partitioning(spark, rows):
    docs_df = add_conflicting_columns(spark.createDataFrame(rows, SOURCE_DOCS_SCHEMA))
    mixed_df = mix_sources(docs_df.repartition(5), **MIX_OPTIONS)
    sampled_word_counts = Counter()
    texts_by_id = {i: text for i, text, _ in rows}
    assert mixed_df.columns == docs_df.columns
    for row in mixed_df.collect():
        assert texts_by_id[row.doc_id].startswith(row.text)
        sampled_word_counts[row.doc_id] += count_words(row.text)
    assert sampled_word_counts == {
        row.doc_id: row.taken
        for row in plan_mix(docs_df, **MIX_OPTIONS).collect()
        if row.taken
    }


def test_supports_named_weights_duplicate_rows_and_epochs(spark):
    rows = [
        *[(1, "a b c d", "x")] * 4,
        (None, "e f g h", "y"),
        (3, "i j k l", None),
        (4, "m n o p", "unnamed"),
    ]
    mixed_df = mix_sources(
        spark.createDataFrame(rows, SOURCE_DOCS_SCHEMA),
        {"x": 2, "y": 4, None: 1},
        1,
        5,
        epoch_col="epoch",
    )
    assert Counter((row.text, row.epoch) for row in mixed_df.collect()) == {
        ("a b", 0): 4,
        ("i j k l", 0): 1,
        **{("e f g h", epoch): 1 for epoch in range(4)},
    }


def test_empty_input_returns_no_rows(spark):
    assert (
        plan_mix(spark.createDataFrame([], SOURCE_DOCS_SCHEMA), **MIX_OPTIONS).collect()
        == []
    )
