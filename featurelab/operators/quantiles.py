"""Quantiles of numeric columns, either exact or approximate with a bounded rank error."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from featurelab.functions.sqltext import sql_literal
from featurelab.operators.columns import Columns, unpivot_columns, add_column_metadata
from featurelab.operators.lookups import lookup_join, materialize_lookup
from featurelab.operators.ordering import running_totals
from featurelab.operators.sketches import (
    QUANTILE_LEVELS,
    level_name,
    sketch_quantiles,
    build_sketches,
)
from featurelab.sources.storage import materialize

RANK_ERROR = 0.0005

# A band is a log-scale bucket of values within 0.4% of each other; band 0 contains only zero. Band IDs are
# non-decreasing in the value, since the log of a positive double exceeds -746. There are under 750,000 bands.
BAND_SQL = "coalesce(int(signum(value) * 256 * (ln(abs(value)) + 746)), 0)"


def quantiles(
    df: DataFrame,
    columns: Columns = None,
    levels: Sequence[float] = QUANTILE_LEVELS,
    by: Sequence[str] = (),
    exact: bool = False,
    rank_error: float = RANK_ERROR,
) -> DataFrame:
    """Return the finite value count `n` and one quantile column per level, for each group and column.

    Exact quantiles interpolate between the two values adjacent to position level * (n - 1).
    Approximate quantiles are values from the column with a rank error of at most `rank_error` * n.
    """
    values_df = unpivot_columns(df, columns, by)
    keys = [*by, "position"]
    if exact:
        quantiles_df = exact_quantiles(values_df, keys, levels)
    else:
        quantiles_df = sketch_quantiles(
            build_sketches(values_df, keys, rank_error), levels
        )
    return add_column_metadata(quantiles_df, df, columns, by)


def exact_quantiles(
    values_df: DataFrame, keys: Sequence[str], levels: Sequence[float]
) -> DataFrame:
    """Compute interpolated quantiles of the `value` column per key, in two scans and without a full sort.

    The first scan counts values per band to find the few bands that contain a target rank. The
    second shuffles only those bands' distinct values and ranks them with a distributed running
    total, so neither ties nor a dense band cause task skew.
    """
    ranks = {
        level_name(level): f"({sql_literal(float(level))} * (n - 1))"
        for level in levels
    }
    banded_df = values_df.filter("value IS NOT NULL").withColumn(
        "band", F.expr(BAND_SQL)
    )
    band_keys = [*keys, "band"]

    key_window = Window.partitionBy(*keys)
    band_counts = (
        banded_df.groupBy(*band_keys)
        .count()
        .withColumns(
            {
                "rows_below": F.sum("count").over(key_window.orderBy("band"))
                - F.col("count"),
                "n": F.sum("count").over(key_window),
            }
        )
    )
    contains_rank_sql = " OR ".join(
        f"rows_below <= ceil({r}) AND floor({r}) < rows_below + count"
        for r in ranks.values()
    )
    target_bands = materialize_lookup(
        band_counts.filter(contains_rank_sql).drop("count")
    )

    value_counts = (
        lookup_join(banded_df, target_bands, band_keys)
        .groupBy(*band_keys, "rows_below", "n", "value")
        .count()
    )
    ranked_df = running_totals(
        materialize(value_counts),
        band_keys,
        ["value"],
        {"rows": (F.sum, F.col("count"))},
    )
    first_rank_sql = "rows_below + coalesce(rows_before, 0)"
    interpolation_bounds = [
        F.expr(
            f"max(IF({first_rank_sql} <= {round_fn}({rank}), value, NULL)) AS {name}_{round_fn}"
        )
        for name, rank in ranks.items()
        for round_fn in ("floor", "ceil")
    ]
    quantile_exprs = [
        f"{name}_floor + ({rank} - floor({rank})) * ({name}_ceil - {name}_floor) AS {name}"
        for name, rank in ranks.items()
    ]
    return (
        ranked_df.groupBy(*keys, "n")
        .agg(*interpolation_bounds)
        .selectExpr(*keys, "n", *quantile_exprs)
    )
