"""Helpers for declaring Spark schema fields with value constraints stored in their metadata."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql.types import DataType, StructField


def declare_field(
    name: str,
    data_type: DataType,
    *,
    title: str | None = None,
    required: bool = True,
    states: Sequence[str] | Sequence[int] | None = None,
    minimum: float | None = None,
    maximum: float | None = None,
    allow_nan: bool = False,
    allow_infinite: bool = False,
) -> StructField:
    """Build the `StructField` for one column of a delimited file.

    `title` is the column's display name in headers and reports. `states` lists all allowed
    values; its order determines the codes the encoders assign. Both bounds are inclusive.
    """
    metadata = {
        "title": title or name,
        "states": None if states is None else list(states),
        "minimum": minimum,
        "maximum": maximum,
        "allow_nan": allow_nan or None,
        "allow_infinite": allow_infinite or None,
    }
    non_null_metadata = {
        key: value for key, value in metadata.items() if value is not None
    }
    return StructField(
        name, data_type, nullable=not required, metadata=non_null_metadata
    )


def get_field_title(field: StructField) -> str:
    """Return the field's display name for headers and reports."""
    return field.metadata.get("title", field.name)
