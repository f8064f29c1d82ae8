"""Helpers for comparing results and querying tables without Spark."""

import math
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa

from featurelab.operators.sketches import QUANTILE_LEVELS


def run_sql(data_dir, sql):
    """Run a DuckDB query over the Parquet tables in `data_dir` and return an Arrow table."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            files = f"{table_path}/*.parquet" if table_path.is_dir() else table_path
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{files}'"
            )
        return pa.table(connection.sql(sql))


def collect_sorted_rows(result):
    """Return the rows of a DataFrame, Arrow table or list, sorted on a key that tolerates rounding error."""
    if not isinstance(result, list):
        table = result if isinstance(result, pa.Table) else result.toArrow()
        result = zip(*(column.to_pylist() for column in table.columns))
    return sorted(result, key=lambda row: [_sort_key(value) for value in row])


def assert_rows_equal(actual, expected, tolerance=1e-9):
    """Assert that rows match within `tolerance`, in any order. Also check column names unless `expected` is a list."""
    if not isinstance(expected, list):
        assert list(actual.schema.names) == list(expected.schema.names)
    actual_rows = collect_sorted_rows(actual)
    expected_rows = collect_sorted_rows(expected)
    assert len(actual_rows) == len(expected_rows)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _is_close(
            actual_row, expected_row, tolerance
        ), f"{actual_row} != {expected_row}"


def assert_within_rank_error(estimates, values, rank_error, levels=QUANTILE_LEVELS):
    """Assert that each estimate's normalized rank in `values` is within `rank_error` of its quantile level."""
    sorted_values = np.sort(np.asarray(values, dtype=float))
    n = len(values)
    assert list(estimates) == sorted(estimates)
    assert sorted_values[0] <= estimates[0] and estimates[-1] <= sorted_values[-1]
    for level, estimate in zip(levels, estimates, strict=True):
        assert (
            np.searchsorted(sorted_values, estimate, "left")
            <= (level + rank_error) * n + 1
        )
        assert (
            np.searchsorted(sorted_values, estimate, "right")
            >= (level - rank_error) * n - 1
        )


def get_physical_plan(df):
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def _sort_key(value):
    if isinstance(value, list):
        return (3, [_sort_key(item) for item in value])
    if isinstance(value, float):
        return (2, 0) if math.isnan(value) else (1, float(f"{value:.6g}"))
    return (0, 0) if value is None else (1, value)


def _is_close(actual, expected, tolerance):
    if isinstance(expected, (list, tuple)) and isinstance(actual, (list, tuple)):
        return len(actual) == len(expected) and all(
            _is_close(*pair, tolerance) for pair in zip(actual, expected)
        )
    if isinstance(expected, float) and isinstance(actual, float):
        both_nan = math.isnan(expected) and math.isnan(actual)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    return type(actual) is type(expected) and actual == expected
