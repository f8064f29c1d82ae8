"""Encode categorical columns using their declared categories, so encodings never depend on the data."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Literal

from pyspark.sql import DataFrame

from featurelab.functions.sqltext import sql_literal, sql_literals, quoted
from featurelab.operators.cleaning import require_columns

OnUnknown = Literal["error", "null"]


def one_hot(
    df: DataFrame,
    column: str,
    states: Sequence[str] | None = None,
    names: Sequence[str] | None = None,
    on_unknown: OnUnknown = "error",
) -> DataFrame:
    """Replace a categorical column with a 0/1 indicator for every category, at the same position.

    `states` defaults to the categories in the column's metadata, and `names` to `column[state]`.
    Nulls are preserved. Unknown categories fail the job, or become null if `on_unknown="null"`.
    """
    states = _resolve_categories(df, column, states)
    names = names or [f"{column}[{category}]" for category in states]
    quoted_column = quoted(column)
    is_known = f"{quoted_column} IN ({sql_literals(states)})"
    fallback_expr = _unknown(column, on_unknown)
    indicator_exprs = {
        name: f"IF({is_known}, int({quoted_column} = {sql_literal(category)}), {fallback_expr})"
        for name, category in zip(names, states, strict=True)
    }
    return _replace(df, column, indicator_exprs)


def ordinal_encode(
    df: DataFrame,
    column: str,
    states: Sequence[str] | None = None,
    on_unknown: OnUnknown = "error",
) -> DataFrame:
    """Replace each category with its zero-based index in `states`; otherwise behaves like `one_hot`."""
    cases = [
        f"WHEN {sql_literal(s)} THEN {i}"
        for i, s in enumerate(_resolve_categories(df, column, states))
    ]
    case_expr = f"CASE {quoted(column)} {' '.join(cases)} ELSE {_unknown(column, on_unknown)} END"
    return _replace(df, column, {column: case_expr})


def _resolve_categories(
    df: DataFrame, column: str, states: Sequence[str] | None
) -> Sequence[str]:
    require_columns(df, [column])
    states = states or df.schema[column].metadata.get("states")
    if not states:
        raise ValueError(f"Column {column} has no declared states")
    return states


def _unknown(column: str, on_unknown: OnUnknown) -> str:
    if on_unknown == "null":
        return "NULL"
    if on_unknown != "error":
        raise ValueError(f"on_unknown must be 'error' or 'null', not {on_unknown!r}")
    message = f"concat({sql_literal(f'Unknown state of {column}: ')}, {quoted(column)})"
    return f"IF({quoted(column)} IS NULL, NULL, raise_error({message}))"


def _replace(df: DataFrame, column: str, replacements: Mapping[str, str]) -> DataFrame:
    select_exprs = [quoted(name) for name in df.columns]
    index = df.columns.index(column)
    select_exprs[index : index + 1] = [
        f"{sql} AS {quoted(name)}" for name, sql in replacements.items()
    ]
    return df.selectExpr(*select_exprs)
