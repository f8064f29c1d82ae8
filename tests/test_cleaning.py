"""Tests for parsing text into typed, encoded and scaled columns. All rows are synthetic."""

import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructType

from featurelab.customers import CUSTOMER_RECIPE
from featurelab.operators.cleaning import (
    bind_schema,
    drop_columns,
    drop_rows,
    split_lines,
)
from featurelab.operators.encoding import one_hot, ordinal_encode
from featurelab.operators.examples import (
    label_split,
    assign_mini_batches,
    target_range_split,
)
from featurelab.operators.scaling import (
    fit_scaling,
    standardize_with_stored_stats,
    save_scaling,
    standardize,
)
from featurelab.operators.validation import (
    validate_lines,
    satisfies_domains,
    validate_domains,
)
from featurelab.plans.reports import write_profile_report
from featurelab.schema import declare_field
from featurelab.sources.storage import create_local_df
from tests.awkward import INF, NAN, make_export_line
from tests.helpers import assert_rows_equal, collect_sorted_rows

MEASUREMENTS_SCHEMA = StructType(
    [
        declare_field("id", LongType(), title="Id"),
        declare_field("share", DoubleType(), minimum=0.0, maximum=1.0, allow_nan=True),
        declare_field("gain", DoubleType(), allow_infinite=True),
        declare_field("visits", IntegerType(), required=False, maximum=9),
        declare_field("it's a.kind", StringType(), states=["z", "a'b"]),
    ]
)


def make_lines_df(spark, lines):
    return create_local_df(spark, enumerate(lines), "line_id bigint, line string")


def reference_split_line(line, num_fields):
    """Parse a CSV line character by character. Return None if it is malformed or has the wrong field count."""
    fields, rest = [], line + ","
    while rest:
        if rest.startswith('"'):
            end = 1
            while end < len(rest) and (
                rest[end] != '"' or rest[end + 1 : end + 2] == '"'
            ):
                end += 2 if rest[end] == '"' else 1
            text, rest = rest[1:end].replace('""', '"'), rest[end + 1 :]
        else:
            end = min(index for index in (rest.find(","), rest.find('"')) if index >= 0)
            text, rest = rest[:end], rest[end:]
        if not rest.startswith(","):
            return None
        fields.append(text or None)
        rest = rest[1:]
    return fields if len(fields) == num_fields else None


@settings(max_examples=5, deadline=None, database=None)
@given(st.lists(st.text('a,,""\n é', max_size=9), min_size=300, max_size=300))
def test_split_lines_matches_reference_parser(spark, texts):
    expected = []
    for line_id, text in enumerate(texts):
        fields = reference_split_line(text, 3)
        expected.append((line_id, text, fields is not None, *(fields or [None] * 3)))
    assert_rows_equal(
        split_lines(make_lines_df(spark, texts), ["a", "b", "c"]), expected
    )


@pytest.mark.parametrize("sep", ["|", "\t", "^", "x", "§"])
def test_split_lines_supports_custom_delimiters(spark, sep):
    parsed_df = split_lines(
        make_lines_df(spark, [f"1,5{sep}2", f'"1{sep}"{sep}', "1"]), ["a", "b"], sep
    )
    assert collect_sorted_rows(parsed_df.drop("line")) == [
        (0, True, "1,5", "2"),
        (1, True, f"1{sep}", None),
        (2, False, None, None),
    ]


@pytest.mark.parametrize(
    ("changes", "reasons"),
    [
        ({}, None),
        ({"f5": "Italy"}, ["geography:state"]),
        ({"f9": "-0.01"}, ["balance:below_min"]),
        ({"f9": "NaN"}, ["balance:nan"]),
        ({"f9": "-Infinity"}, ["balance:infinite"]),
        ({"f9": "1e999"}, ["balance:infinite"]),
        (
            {"f7": "1.5", "f8": "", "f14": "2"},
            ["age:type", "tenure:missing", "exited:state"],
        ),
        ({"f3": "one,too many"}, ["malformed"]),
    ],
)
def test_export_line_rejection_reasons(spark, changes, reasons):
    assert (
        CUSTOMER_RECIPE.check(make_lines_df(spark, [make_export_line(**changes)]))
        .first()
        .reasons
        == reasons
    )


def test_validate_lines_supports_custom_schema(spark):
    lines = [
        "Id,,,,",
        "9999999999,NaN,-Infinity,,a'b",
        "1,1.5,NaN,x,z",
        "1,Infinity,0,10,y",
    ]
    validated_df = validate_lines(
        make_lines_df(spark, lines), MEASUREMENTS_SCHEMA
    ).select("line_id", "status", "reasons")
    assert collect_sorted_rows(validated_df) == [
        (0, "header", None),
        (1, "valid", None),
        (2, "invalid", ["share:above_max", "gain:nan", "visits:type"]),
        (3, "invalid", ["share:infinite", "visits:above_max", "it's a.kind:state"]),
    ]


def test_typed_rows_use_same_validation_rules(spark):
    rows = [(1, NAN, INF, None, "z"), (2, -0.5, None, 9, None)]
    typed_df = spark.createDataFrame(rows, MEASUREMENTS_SCHEMA.toNullable())
    assert collect_sorted_rows(
        validate_domains(typed_df, MEASUREMENTS_SCHEMA).select("id", "reasons")
    ) == [
        (1, []),
        (2, ["share:below_min", "gain:missing", "it's a.kind:missing"]),
    ]
    assert collect_sorted_rows(
        typed_df.filter(satisfies_domains(MEASUREMENTS_SCHEMA)).select("id")
    ) == [(1,)]


def test_apply_schema_propagates_categories_to_encoders(spark):
    raw_schema = "key int, a string, b string, c string, d string, e string"
    raw_df = create_local_df(spark, [(7, "3", "", "1e3", " 4", "a'b")], raw_schema)
    typed_df = bind_schema(raw_df, MEASUREMENTS_SCHEMA, keys=["key"])
    assert collect_sorted_rows(typed_df) == [(7, 3, None, 1000.0, None, "a'b")]
    assert one_hot(typed_df, "it's a.kind").columns[-2:] == [
        "it's a.kind[z]",
        "it's a.kind[a'b]",
    ]
    assert ordinal_encode(typed_df, "it's a.kind").first()[-1] == 1
    with pytest.raises(ValueError, match="declares 5 fields"):
        bind_schema(raw_df, MEASUREMENTS_SCHEMA)


def test_drop_rows_removes_matches_and_keeps_nulls(spark):
    df = create_local_df(spark, [("x",), ("y",), (None,)], "a string")
    assert collect_sorted_rows(drop_rows(df, F.col("a") == "x")) == [(None,), ("y",)]


def test_drop_columns_rejects_unknown_column(spark):
    df = create_local_df(spark, [], "a int, b int, c int")
    assert drop_columns(df, "b").columns == ["a", "c"]
    with pytest.raises(ValueError, match="No column named d"):
        drop_columns(df, "d")


@pytest.mark.parametrize("encode", [one_hot, ordinal_encode])
def test_unknown_categories_raise_unless_on_unknown_is_null(spark, encode):
    df = create_local_df(
        spark, [(1, "b", 5), (2, None, 5), (3, "B", 5)], "id int, kind string, last int"
    )
    known, null, unknown = collect_sorted_rows(
        encode(df, "kind", ["z", "b"], on_unknown="null")
    )
    assert known == ((1, 0, 1, 5) if encode is one_hot else (1, 1, 5))
    assert set(null[1:-1]) == set(unknown[1:-1]) == {None}
    assert collect_sorted_rows(encode(df.filter("id < 3"), "kind", ["z", "b"])) == [
        known,
        null,
    ]
    with pytest.raises(SparkRuntimeException, match="Unknown state of kind: B"):
        encode(df, "kind", ["z", "b"]).collect()


def test_constant_and_single_values_standardize_to_zero(spark):
    constant_df = spark.range(0, 999, numPartitions=7).selectExpr(
        "0.1D AS same", "IF(id = 5, 3D, NULL) AS once"
    )
    assert set(collect_sorted_rows(standardize(constant_df))) == {
        (0.0, None),
        (0.0, 0.0),
    }


def test_standardize_is_shift_and_scale_invariant_and_skips_null_and_non_finite_values(
    spark,
):
    df = create_local_df(
        spark,
        [(i, x) for i, x in enumerate([1.0, 2.0, 6.0, NAN, -INF, None])],
        "id int, x double",
    )
    scaled_df = standardize(df, exclude=["id"])
    stddev = math.sqrt(7)
    assert_rows_equal(
        scaled_df,
        [
            (0, -2 / stddev),
            (1, -1 / stddev),
            (2, 3 / stddev),
            (3, None),
            (4, None),
            (5, None),
        ],
    )
    assert_rows_equal(
        standardize(df.selectExpr("id", "1e6 + 8 * x AS x"), exclude=["id"]), scaled_df
    )


def test_stored_scaling_or_profile_scales_new_rows(spark, tmp_path):
    train_df = create_local_df(spark, [(1.0,), (3.0,), (5.0,)], "x double")
    new_df = create_local_df(spark, [(9.0, "kept")], "x double, other string")
    save_scaling(spark, fit_scaling(train_df, ["x"]), str(tmp_path / "scaling"))
    write_profile_report(train_df, tmp_path)
    for stats_dir in ("scaling", "profile"):
        assert collect_sorted_rows(
            standardize_with_stored_stats(new_df, str(tmp_path / stats_dir))
        ) == [(3.0, "kept")]


def test_selects_labels_and_targets_by_name_or_position(spark):
    df = create_local_df(
        spark, [(1, 99, 2.5, 3, 4)], "a int, key int, b double, c int, d int"
    )
    for label in (2, "c"):
        assert collect_sorted_rows(label_split(df, label, ["key"])) == [
            (99, [1.0, 2.5, 4.0], [3.0])
        ]
    assert collect_sorted_rows(target_range_split(df, "b", 2, ["key"])) == [
        (99, [1.0, 4.0], [2.5, 3.0])
    ]
    for first, last in ((2, 1), (0, 4), ("key", "c")):
        with pytest.raises(ValueError, match="not a range"):
            target_range_split(df, first, last, ["key"])


def test_mini_batches_stay_within_shards_and_keep_final_partial_batch(spark):
    df = create_local_df(
        spark, [(9, "a"), (1, "a"), (5, "a"), (3, None)], "id int, shard string"
    )
    expected = [
        (1, "a", 0, 0, 2),
        (3, None, 0, 0, 1),
        (5, "a", 0, 1, 2),
        (9, "a", 1, 0, 1),
    ]
    assert collect_sorted_rows(assign_mini_batches(df, 2, "id", "shard")) == expected
