"""Date and month expressions in UTC, independent of the session time zone."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400


def to_utc_date(timestamp_col: str) -> Column:
    """Return the UTC date of a timestamp column."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp_col) / SECONDS_PER_DAY).cast("int")
    )


def to_year_month(timestamp_col: str) -> Column:
    """Return the UTC month of a timestamp column as a sortable YYYYMM integer, such as 202403."""
    utc_date = to_utc_date(timestamp_col)
    return F.year(utc_date) * 100 + F.month(utc_date)


def since_month(timestamp_col: str, year_month: int) -> Column:
    """Return a filter for timestamps in or after `year_month` that supports Parquet predicate pushdown."""
    start = datetime(*divmod(year_month, 100), 1, tzinfo=UTC)
    return F.col(timestamp_col) >= F.timestamp_seconds(F.lit(int(start.timestamp())))


def month_start(year_month_col: str) -> Column:
    """Return the first day of the month for a column of `to_year_month` values."""
    return F.expr(
        f"make_date(int({year_month_col} div 100), int({year_month_col} % 100), 1)"
    )
