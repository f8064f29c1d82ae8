"""Unpivot numeric columns to long format for the profile and quantile operators.

With one row per value, every statistic is a single grouped aggregate whose plan does not grow with
the number of columns. After partial aggregation, each task shuffles only one row per column.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from featurelab.functions.sqltext import finite_or_null, quoted
from featurelab.operators.cleaning import require_columns
from featurelab.operators.scaling import numeric_columns
from featurelab.sources.storage import create_local_df

# Column names, or a mapping from column name to display name; None selects all numeric columns.
Columns = Sequence[str] | Mapping[str, str] | None


def titles(df: DataFrame, columns: Columns, by: Sequence[str] = ()) -> dict[str, str]:
    """Return an ordered mapping from each selected column to its display name."""
    if columns is None:
        columns = numeric_columns(df, exclude=by)
    require_columns(df, columns)
    return (
        dict(columns)
        if isinstance(columns, Mapping)
        else {name: name for name in columns}
    )


def unpivot_columns(
    df: DataFrame, columns: Columns, by: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to rows of `by`, column `position` and `value`. Non-finite values become null."""
    values_sql = ", ".join(
        f"double({quoted(name)})" for name in titles(df, columns, by)
    )
    return explode_array_values(df, f"array({values_sql})", by)


def explode_array_values(
    df: DataFrame, array_expr: str, by: Sequence[str] = ()
) -> DataFrame:
    """Explode an array expression into the same long format as `unpivot_columns`."""
    group_columns = [quoted(name) for name in by]
    exploded_df = df.selectExpr(
        *group_columns, f"posexplode({array_expr}) AS (position, value)"
    )
    return exploded_df.selectExpr(
        *group_columns, "position", f"{finite_or_null('value')} AS value"
    )


def add_column_metadata(
    stats_df: DataFrame, df: DataFrame, columns: Columns, by: Sequence[str] = ()
) -> DataFrame:
    """Add `column_name` and `column_type` to statistics keyed by `by` and `position`.

    Without grouping keys, every column gets a row, with counts of 0 if it had no values. In both
    cases the broadcast side of the join has only one row per column.
    """
    metadata_rows = [
        (
            title,
            position,
            (
                "Integer"
                if isinstance(df.schema[name].dataType, IntegralType)
                else "Double"
            ),
        )
        for position, (name, title) in enumerate(titles(df, columns, by).items())
    ]
    metadata_df = create_local_df(
        df.sparkSession,
        metadata_rows,
        "column_name string, position int, column_type string",
    )
    if by:
        joined_df = stats_df.join(F.broadcast(metadata_df), "position")
    else:
        count_columns = [
            name for name in stats_df.columns if name == "n" or name.startswith("n_")
        ]
        joined_df = metadata_df.join(F.broadcast(stats_df), "position", "left").fillna(
            0, count_columns
        )
    stat_columns = [name for name in stats_df.columns if name not in (*by, "position")]
    return joined_df.select(*by, *metadata_df.columns, *stat_columns)
