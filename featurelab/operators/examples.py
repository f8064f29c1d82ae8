"""Build training examples from a numeric table: features, labels or targets, and mini-batches."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from featurelab.functions.sqltext import quoted
from featurelab.operators.cleaning import require_columns
from featurelab.operators.ordering import add_row_numbers
from featurelab.operators.scaling import Scaling, fit_scaling, fitted_rows, standardize


class TrainingSet(NamedTuple):
    """Unscaled numeric data without missing values, with its label column and feature scaling."""

    table: DataFrame
    label: str
    scaling: Scaling

    @classmethod
    def fit(cls, df: DataFrame, features: Sequence[str], label: str) -> TrainingSet:
        """Create a training set with feature scaling fitted on the same data."""
        return cls(df, label, fit_scaling(df, features))

    @property
    def features(self) -> list[str]:
        return list(self.scaling)

    @property
    def fitted_rows(self) -> int:
        return fitted_rows(self.scaling)

    def examples(self, *keys: str) -> DataFrame:
        """Return `keys`, a standardized `features` array, and `labels`."""
        scaled_df = standardize(
            self.table.select(*keys, *self.features, self.label), self.scaling
        )
        return label_split(scaled_df, self.label, keys)


def label_split(df: DataFrame, label: str | int, keys: Sequence[str] = ()) -> DataFrame:
    """Return `keys`, a `features` array of the non-label columns, and the label column as `labels`.

    `label` is a name or a zero-based index among the non-key columns. It is not one-hot encoded.
    """
    return target_range_split(df, label, label, keys).withColumnRenamed(
        "targets", "labels"
    )


def target_range_split(
    df: DataFrame, first: str | int, last: str | int, keys: Sequence[str] = ()
) -> DataFrame:
    """Return `keys`, the columns from `first` to `last` inclusive as `targets`, and the rest as `features`."""
    require_columns(df, keys)
    columns = [name for name in df.columns if name not in keys]
    start, end = (
        columns.index(bound) if bound in columns else bound for bound in (first, last)
    )
    if not (
        isinstance(start, int)
        and isinstance(end, int)
        and 0 <= start <= end < len(columns)
    ):
        raise ValueError(
            f"{first!r} to {last!r} is not a range of {', '.join(columns)}"
        )
    return df.selectExpr(
        *map(quoted, keys),
        f"{as_vector(columns[:start] + columns[end + 1 :])} AS features",
        f"{as_vector(columns[start : end + 1])} AS targets",
    )


def as_vector(columns: Sequence[str]) -> str:
    """Return a SQL expression that combines the columns into an array of doubles."""
    return f"array({', '.join(f'double({quoted(name)})' for name in columns)})"


def assign_mini_batches(
    examples_df: DataFrame, batch_size: int, order_by: str, shard_column: str
) -> DataFrame:
    """Split each shard into consecutive mini-batches, adding `batch`, `row_in_batch` and `batch_size`.

    `order_by` must be a numeric column that is unique within a shard. Batches never span shards, and
    a final partial batch is kept. No single task has to process an entire shard.
    """
    if batch_size < 1:
        raise ValueError(f"The batch size must be at least 1, not {batch_size}")
    return add_row_numbers(examples_df, [shard_column], [order_by]).selectExpr(
        *map(quoted, examples_df.columns),
        f"position div {batch_size} AS batch",
        f"int(position % {batch_size}) AS row_in_batch",
        f"int(least({batch_size}, group_rows - position + position % {batch_size})) AS batch_size",
    )
