"""Tests for categorical encoding with a category index stored as a table."""

import re

import pytest

from featurelab.operators import lookups
from featurelab.operators.state_lists import (
    encode_with_category_index,
    extend_category_index,
    write_category_index,
)
from featurelab.session import default_settings
from featurelab.sources.storage import create_local_df
from tests.helpers import get_physical_plan, collect_sorted_rows


def test_categories_are_indexed_in_byte_order_and_match_exactly(spark, tmp_path):
    categories = ["a", "A", " a", "a\0", "é", "e\u0301", "\uffff", "😀", "10", "9"]
    train_df = create_local_df(
        spark,
        [(category, None) for category in [*categories, *["a"] * 9, "", None]],
        "x string, y string",
    )
    category_index = write_category_index(train_df, ["y", "x"], str(tmp_path))
    sorted_categories = sorted(categories, key=str.encode)
    new_df = create_local_df(
        spark,
        [(category, "new") for category in [*categories, "a ", None]],
        "x string, y string",
    )
    expected = [
        (category, "new", None, index, 1, 10, [index])
        for index, category in enumerate(sorted_categories)
    ]
    expected += [
        ("a ", "new", None, None, 2, 10, []),
        (None, "new", None, None, 1, 10, []),
    ]
    assert collect_sorted_rows(
        encode_with_category_index(new_df, category_index, ["y", "x"])
    ) == collect_sorted_rows(expected)


@pytest.mark.parametrize("broadcast_rows", [200_000, 0], ids=["broadcast", "salted"])
def test_plan_size_does_not_grow_with_cardinality(
    spark, tmp_path, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(lookups, "BROADCAST_ROWS", broadcast_rows)
    plans = []
    for n in (5, 50_000):
        # Skew a third of the rows onto one category. All categories share a long prefix.
        category_expr = f"IF(id < 100000, id % {n}, 3)"
        df = spark.range(150_000).selectExpr(
            f"{category_expr} AS number",
            f"lpad({category_expr}, 30, '0') AS x",
            "id % 2 AS y",
        )
        with default_settings(
            spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
        ):
            encoded_df = encode_with_category_index(
                df,
                write_category_index(df, ["x", "y"], str(tmp_path / str(n))),
                ["x", "y"],
            )
        assert (
            encoded_df.filter(
                f"hot_positions = array(number, {n} + y) AND width = {n + 2}"
            ).count()
            == 150_000
        )
        plans.append(
            re.sub(
                r"IN(SET)? [-\d(), ]+|\d+|Location.*", "", get_physical_plan(encoded_df)
            )
        )
    assert len(plans[1]) <= len(plans[0])


def test_extend_category_index_preserves_existing_indexes_and_is_idempotent(
    spark, tmp_path
):
    extend_category_index(
        create_local_df(spark, [("m", None), ("z", "")], "x string, y string"),
        ["x", "y"],
        tmp_path,
    )
    batch_df = create_local_df(
        spark, [("z", "k"), ("n", "k"), ("a", None)], "x string, y string"
    )
    expected = [
        *(("x", category, index) for index, category in enumerate("mzan")),
        ("y", "k", 0),
    ]
    for columns in (["x", "y"], ["x"]):
        assert collect_sorted_rows(
            extend_category_index(batch_df, columns, tmp_path)
        ) == collect_sorted_rows(expected)
