"""Row-level transformations from raw lines to a typed DataFrame. None of them requires a shuffle."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from featurelab.functions.parsing import unescape_field, split_fields, parse_as_type
from featurelab.functions.sqltext import quoted

Step = Callable[[DataFrame], DataFrame]


def with_column_once(df: DataFrame, name: str, expression: str) -> DataFrame:
    """Add a column for an expensive expression, ensuring it is evaluated only once per row.

    Catalyst pushes a filter below a projection by inlining the projected expression at every
    reference in the filter. It cannot push a filter below the generator that produces the
    column, and a single-element `explode` stays inside whole-stage code generation.
    """
    return df.selectExpr("*", f"explode(array({expression})) AS {quoted(name)}")


def split_lines(lines_df: DataFrame, names: Sequence[str], sep: str = ",") -> DataFrame:
    """Split the `line` column, adding a `well_formed` flag and one string column per name.

    A line is well formed if it has exactly one field per name, each either unquoted or fully
    double-quoted. Malformed lines are kept with all fields null. Whitespace is not trimmed.
    """
    split_df = with_column_once(
        lines_df, "_fields", split_fields("line", len(names), sep)
    )
    field_exprs = [
        f"{unescape_field(f'get(_fields, {i})')} AS {quoted(name)}"
        for i, name in enumerate(names)
    ]
    return split_df.selectExpr(
        *map(quoted, lines_df.columns),
        "_fields IS NOT NULL AS well_formed",
        *field_exprs,
    )


def bind_schema(
    df: DataFrame, schema: StructType, keys: Sequence[str] = ()
) -> DataFrame:
    """Rename and cast the non-key string columns by position, passing `keys` through unchanged.

    Values that cannot be parsed as the field's type become null. Values outside a declared domain are kept.
    """
    raw_columns = [name for name in df.columns if name not in keys]
    if len(raw_columns) != len(schema):
        raise ValueError(
            f"The schema declares {len(schema)} fields, but there are {len(raw_columns)}"
        )
    typed_columns = [
        F.expr(parse_as_type(quoted(name), field.dataType)).alias(
            field.name, metadata=field.metadata
        )
        for name, field in zip(raw_columns, schema)
    ]
    return df.select(*map(quoted, keys), *typed_columns)


def drop_rows(df: DataFrame, condition: Column) -> DataFrame:
    """Drop rows that match the condition, keeping those where it evaluates to null."""
    return df.filter(~condition.eqNullSafe(True))


def drop_columns(df: DataFrame, *names: str) -> DataFrame:
    """Drop columns, preserving the order of the rest. Unlike `drop`, raise if a column is missing."""
    require_columns(df, names)
    return df.drop(*names)


def apply_steps(df: DataFrame, steps: Iterable[Step]) -> DataFrame:
    """Apply cleaning steps in order; Catalyst fuses them into one pass."""
    return reduce(lambda acc, step: acc.transform(step), steps, df)


def require_columns(df: DataFrame, names: Iterable[str]) -> None:
    """Raise a descriptive `ValueError` if any of the columns is missing."""
    available = df.columns
    missing = [name for name in names if name not in available]
    if missing:
        raise ValueError(
            f"No column named {', '.join(missing)} among {', '.join(available)}"
        )
