"""Select the latest or top-k rows per key without shuffling all of a key's rows to one partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from featurelab.functions.sqltext import quoted


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest `order_by` for each key. Nulls sort lowest.

    Uses an aggregate instead of a window, so each task shuffles at most one row per key.
    """
    values_sql = ", ".join(quoted(name) for name in df.columns if name not in keys)
    order_sql = ", ".join(map(quoted, order_by))
    latest_df = df.groupBy(*keys).agg(
        F.expr(f"max_by(struct({values_sql}), struct({order_sql})) AS _newest")
    )
    return latest_df.select(*keys, "_newest.*").select(*map(quoted, df.columns))


def get_top_k_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column],
    k: int,
    rank_column: str = "rank",
) -> DataFrame:
    """Return the top `k` rows of each group, with their one-based rank in `rank_column`.

    As long as `k` is within `windowGroupLimitThreshold`, Spark limits each task to `k` rows per
    group before the shuffle, so the ranking window never processes a large group in full.
    """
    max_k = int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    if k > max_k:
        raise ValueError(
            f"Raise spark.sql.optimizer.windowGroupLimitThreshold to rank {k} rows"
        )
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn(rank_column, row_number).filter(F.col(rank_column) <= k)
