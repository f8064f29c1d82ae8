"""Quoting helpers for expressions generated as SQL strings.

Projections with one expression per declared field or per model weight are built as strings: Spark
parses them in one call, whereas the Column API would make several thousand calls into the JVM.
"""

from __future__ import annotations

import math
from collections.abc import Iterable

INFINITY = "double('Infinity')"


def quoted(name: str) -> str:
    """Quote a column name with backticks so it can safely contain dots, brackets or spaces."""
    return "`" + name.replace("`", "``") + "`"


def sql_literal(value: str | int | float | None) -> str:
    """Format a value as a SQL literal. Floats become doubles with no loss of precision."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    if isinstance(value, float):
        return f"{float(value)!r}D" if math.isfinite(value) else f"double('{value}')"
    return str(value)


def sql_literals(values: Iterable[str | int | float | None]) -> str:
    """Format values as comma-separated SQL literals for `IN (...)` or `array(...)`."""
    return ", ".join(sql_literal(value) for value in values)


def finite_or_null(value: str) -> str:
    """Cast `value` to double, returning null if it is NaN or infinite (Spark sorts NaN above infinity)."""
    return f"IF(abs(double({value})) < {INFINITY}, double({value}), NULL)"
