"""Tests for the fill-in-the-middle transform against a reference that processes each document without chunking."""

import hashlib
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from featurelab.llm.fill_in_middle import (
    Sentinels,
    assemble_documents,
    split_into_fragments,
    round_trip,
)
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

TEXTS = [
    *EDGE_CASE_TEXTS,
    "has <M> inside",
    "<P>",
    "< P> <S <",
    "  lead and trail \n",
    generate_text(1, 50),
]
ROWS = [*enumerate(TEXTS * 12), (-7, "a b c"), (2**62, "d e")]
ROWS += [(None, "no id at all"), (None, "nor this"), (3, "x y")] * 2


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def reference_fill_in_middle(doc_id, text):
    text = text or ""
    digest = sha256(f"42:{'' if doc_id is None else doc_id}")
    units = re.findall(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", text)
    draws = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text) or draws[2] % 100 >= 50:
        return doc_id, len(units), "plain", None, None, sha256(text), text
    start, end = sorted(draw % (len(units) + 1) for draw in draws[:2])
    prefix, middle, suffix = map(
        "".join, (units[:start], units[start:end], units[end:])
    )
    form = "spm" if draws[3] % 100 < 80 else "psm"
    output = (
        f"<S>{suffix}<P>{prefix}<M>{middle}"
        if form == "spm"
        else f"<P>{prefix}<S>{suffix}<M>{middle}"
    )
    return doc_id, len(units), form, len(prefix), len(middle), sha256(output), output


@pytest.mark.parametrize("chunk_units", [3, 4_096])
def test_assembly_and_round_trip_match_reference_regardless_of_fragment_order(
    spark, chunk_units
):
    docs_df = add_conflicting_columns(
        spark.createDataFrame(ROWS, DOCS_SCHEMA)
    ).selectExpr("*", "1 AS lot", "2 AS form")
    fragments_df = split_into_fragments(docs_df, chunk_units=chunk_units).orderBy(
        F.xxhash64("text", "position")
    )
    expected = [reference_fill_in_middle(*row) for row in ROWS]
    assert {row[2] for row in expected} == {"plain", "psm", "spm"}
    expected_restored = [
        (*row[:-1], sha256(text or ""), text or "")
        for row, (_, text) in zip(expected, ROWS)
    ]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 50}):
        assert Counter(
            map(tuple, assemble_documents(fragments_df).collect())
        ) == Counter(expected)
        assert Counter(
            map(tuple, round_trip(fragments_df, keep_text=True).collect())
        ) == Counter(expected_restored)


def test_supports_custom_sentinels_and_string_ids(spark):
    sentinels = Sentinels("<pre>", "<mid>", "<suf>")
    docs_df = spark.createDataFrame(
        [("a", "keeps <P> as text"), ("b", "holds <mid>")], "name string, body string"
    )
    fragments_df = split_into_fragments(
        docs_df,
        100,
        0,
        sentinels=sentinels,
        chunk_units=1,
        id_col="name",
        text_col="body",
    )
    rows_by_id = collect_by_id(assemble_documents(fragments_df, "name"), "name")
    assert (
        re.fullmatch("<pre>.*<suf>.*<mid>.*", rows_by_id["a"].output)
        and rows_by_id["b"].form == "plain"
    )
    assert dict(
        round_trip(fragments_df, sentinels, "name", True)
        .select("name", "restored")
        .collect()
    ) == dict(docs_df.collect())


def test_fragments_have_bounded_size_and_are_shuffled_once(spark):
    fragments_df = split_into_fragments(
        spark.range(4).selectExpr("id AS doc_id", "repeat('la ', 9000) AS text"),
        chunk_units=100,
    )
    assert fragments_df.agg(F.max(F.length("text"))).first()[0] == 300
    assert get_physical_plan(round_trip(fragments_df)).count("Exchange") == 1


def test_duplicate_rows_are_distributed_across_tasks(spark):
    duplicates_df = spark.range(0, 400, numPartitions=8).selectExpr(
        "1L AS doc_id", "'the same text' AS text"
    )
    assert split_into_fragments(duplicates_df).select("lot").distinct().count() == 8
    assert round_trip(split_into_fragments(duplicates_df)).count() == 400


def test_empty_input_returns_no_rows(spark):
    fragments_df = split_into_fragments(make_docs_df(spark, []))
    assert (
        assemble_documents(fragments_df).collect()
        == round_trip(fragments_df).collect()
        == []
    )
