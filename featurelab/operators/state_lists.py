"""Encode categorical columns whose cardinality is too high for dummy columns or literals in the query plan.

The category index is a table (`column_name`, `state`, `index`) that stays distributed during fitting and
encoding. Plan size is independent of cardinality, and one-hot vectors store only their non-zero positions.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from featurelab.functions.sqltext import sql_literal, quoted
from featurelab.operators.cleaning import require_columns
from featurelab.operators.lookups import (
    Lookup,
    can_broadcast,
    lookup_join,
    materialize_lookup,
)
from featurelab.sources.snapshots import SnapshotStore
from featurelab.sources.storage import join, scratch_table, write_table

CATEGORY_INDEX_SCHEMA = "column_name string, state string, index bigint"


def write_category_index(
    df: DataFrame,
    columns: Sequence[str],
    path: str,
    existing_index: DataFrame | None = None,
) -> DataFrame:
    """Write and return each column's distinct values as strings, indexed from 0 in UTF-8 byte order.

    Nulls and empty strings are excluded, and frequency is ignored. Categories are range-partitioned and
    sorted, however long their common prefix, and each partition is offset by the preceding row counts.

    If `existing_index` is given (stored at a different path), its indexes are preserved and new categories
    are appended. One-hot positions still shift for any column that follows one with new categories.
    """
    require_columns(df, columns)
    stack_args = ", ".join(
        f"{sql_literal(name)}, string({quoted(name)})" for name in columns
    )
    categories = (
        df.selectExpr(f"stack({len(columns)}, {stack_args}) AS (column_name, state)")
        .filter("state != ''")
        .distinct()
    )
    if existing_index is not None:
        categories = categories.join(existing_index, ["column_name", "state"], "anti")
    ordered = categories.repartitionByRange(
        "column_name", "state"
    ).sortWithinPartitions("column_name", "state")
    id_columns = {
        "range": F.spark_partition_id(),
        "serial": F.monotonically_increasing_id(),
    }
    # Materialize so that both reads see the same partition IDs and row IDs.
    with scratch_table(ordered.withColumns(id_columns)) as numbered:
        range_stats = numbered.groupBy("column_name", "range").agg(
            F.count("*").alias("n"), F.max("serial").alias("last")
        )
        if existing_index is not None:
            existing_counts = (
                existing_index.groupBy("column_name")
                .agg(F.count("*").alias("n"))
                .withColumn("range", F.lit(-1))
            )
            range_stats = range_stats.unionByName(
                existing_counts, allowMissingColumns=True
            )
        last_index = (
            F.sum("n").over(Window.partitionBy("column_name").orderBy("range")) - 1
        )
        offsets = materialize_lookup(
            range_stats.select(
                "column_name", "range", (last_index - F.col("last")).alias("shift")
            )
        )
        indexed = lookup_join(numbered, offsets, ["column_name", "range"])
        indexed = indexed.selectExpr("column_name", "state", "serial + shift AS index")
        return write_table(
            indexed if existing_index is None else existing_index.unionByName(indexed),
            path,
        )


def extend_category_index(
    df: DataFrame, columns: Sequence[str], root: str
) -> DataFrame:
    """Publish a new snapshot of the category index under `root`, appending unseen values from `df`.

    The first call creates the index. Loads are idempotent, and an interrupted run leaves the last snapshot current.
    """
    spark = df.sparkSession
    snapshots = SnapshotStore(spark, root)
    latest = snapshots.latest()
    existing_index = (
        spark.read.schema(CATEGORY_INDEX_SCHEMA).parquet(join(latest.path, "states"))
        if latest
        else None
    )
    with snapshots.publish_next() as snapshot_dir:
        return write_category_index(
            df, columns, join(snapshot_dir, "states"), existing_index
        )


def encode_with_category_index(
    df: DataFrame, category_index: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Add `<column>_index` for each column, `n_unknown`, and a sparse one-hot vector (`width`, `hot_positions`).

    The vector has one position per category, in column order. Null and unseen values get a null index
    and no position; `n_unknown` counts the unseen ones. A column's index is broadcast if small enough.
    Otherwise the join salts frequent categories, which costs one extra scan of `df` per such column.
    """
    require_columns(df, columns)
    categories = category_index.filter(F.col("column_name").isin(*columns))
    size_stats = (
        categories.groupBy("column_name")
        .agg(F.count("*"), F.sum(F.octet_length("state") + 16))
        .collect()
    )
    sizes = dict.fromkeys(columns, (0, 0)) | {
        name: (num_rows, num_bytes) for name, num_rows, num_bytes in size_stats
    }
    *offsets, width = accumulate(
        (num_rows for num_rows, _ in sizes.values()), initial=0
    )

    encoded = df
    positions = []
    unknown_count = F.lit(0)
    for name, offset in zip(columns, offsets):
        value = F.col(quoted(name))
        index_col = f"{name}_index"
        lookup_df = (
            categories.filter(F.col("column_name") == name)
            .select("state", "index")
            .toDF("_state", index_col)
        )
        keyed = encoded.drop(index_col).withColumn("_state", value.cast("string"))
        encoded = lookup_join(
            keyed, Lookup(lookup_df, can_broadcast(*sizes[name])), ["_state"], "left"
        ).drop("_state")
        positions.append(F.col(quoted(index_col)) + offset)
        unknown_count += (value.isNotNull() & F.col(quoted(index_col)).isNull()).cast(
            "int"
        )
    one_hot_columns = {
        "width": F.lit(width).cast("bigint"),
        "hot_positions": F.array_compact(F.array(*positions)),
    }
    return encoded.withColumns({"n_unknown": unknown_count, **one_hot_columns})
