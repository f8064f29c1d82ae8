"""Parse sharded matrix files, `<split>/<kind>_<shard>.csv`, into matrix rows and labeled examples.

The input has one row per line (`path`, `line_no`, `line`); a redelivered file produces duplicates.
Line i of a shard's data file corresponds to line i of its label file. All operations are keyed by
line rather than by file, so a single large file is distributed across all tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from featurelab.functions.parsing import (
    invalid_cell_count,
    cell_count,
    parse_integer_cells,
    full_match,
    parse_numeric_cells,
)
from featurelab.operators.cleaning import with_column_once
from featurelab.operators.lookups import Lookup, lookup_join, materialize_lookup_to_disk
from featurelab.operators.ordering import add_row_numbers, running_totals
from featurelab.operators.tokens import SPLITS, has_known_tokens, has_label
from featurelab.sources.storage import materialize

KINDS = ("data", "label")
SHARD_PATH_PATTERN = (
    rf"(?:{'|'.join(SPLITS)})/(?:{'|'.join(KINDS)})_(?:0|[1-9][0-9]{{0,17}})\.csv"
)
SHARD_KEYS = ["split", "shard"]
LINE_KEYS = [*SHARD_KEYS, "line_no"]
VALID_SHARD_STATUS = "sound"

# Aggregate expression that derives a shard's status from the per-line `has_data` and `has_label` flags.
SHARD_STATUS_SQL = f"""
    CASE WHEN count_if(has_data) = 0 THEN 'no_data'
         WHEN count_if(has_label) = 0 THEN 'no_labels'
         WHEN count_if(has_data != has_label) > 0 THEN 'mismatch'
         ELSE '{VALID_SHARD_STATUS}' END AS status"""


def shard_file_lines(lines: DataFrame) -> DataFrame:
    """Return shard file lines as `split`, `kind`, `shard`, `line_no` and `text`, stripping a trailing CR."""
    file_name_sql = "substring_index(path, '/', -1)"
    return lines.filter(full_match("path", SHARD_PATH_PATTERN)).selectExpr(
        "substring_index(path, '/', 1) AS split",
        f"substring_index({file_name_sql}, '_', 1) AS kind",
        f"try_cast(substring_index(substring_index({file_name_sql}, '_', -1), '.', 1) AS bigint) AS shard",
        "line_no",
        r"IF(endswith(line, '\r'), left(line, length(line) - 1), line) AS text",
    )


def matrix_lines(lines: DataFrame) -> DataFrame:
    """Return the non-empty lines of shard files, including duplicates."""
    return shard_file_lines(lines.filter(r"line NOT IN ('', '\r')"))


def matrix_rows(lines: DataFrame) -> DataFrame:
    """Return deduplicated matrix rows with `cells` parsed as doubles; non-numeric cells are null."""
    deduplicated = matrix_lines(lines).distinct()
    return deduplicated.selectExpr(
        "split", "kind", "shard", "line_no", f"{parse_numeric_cells('text')} AS cells"
    )


def select_split(lines: DataFrame, split: str, kind: str, last_shard: int) -> DataFrame:
    """Return a split's matrix rows for shards 0 through `last_shard`, with a zero-based `read_order`."""
    selected = matrix_lines(_filter_split_files(lines, split, kind)).filter(
        F.col("shard") <= last_shard
    )
    deduplicated = materialize(selected.select(*LINE_KEYS, "text").distinct())
    range_key = F.expr("shard * 1e12D + least(line_no, 1e12D)")
    numbered = add_row_numbers(
        deduplicated, ["split"], ["shard", "line_no"], slice_by=range_key
    )
    return numbered.selectExpr(
        "shard",
        "line_no",
        f"{parse_numeric_cells('text')} AS cells",
        "position AS read_order",
    )


def missing_shards(
    lines: DataFrame, split: str, kind: str, last_shard: int
) -> DataFrame:
    """Return the shard numbers from 0 through `last_shard` that have no file for this split and kind."""
    present = shard_file_lines(_filter_split_files(lines, split, kind)).filter(
        F.col("shard") <= last_shard
    )
    expected = lines.sparkSession.range(last_shard + 1).toDF("shard")
    return expected.join(present.select("shard").distinct(), "shard", "left_anti")


def shard_status(lines: DataFrame) -> DataFrame:
    """Return each shard's row counts, `status`, minimum and maximum data width, and invalid cell count.

    The status is `sound` if the data and label files have the same line numbers; otherwise it is
    `no_data`, `no_labels` or `mismatch`.
    """
    per_line = (
        matrix_lines(lines)
        .groupBy(*LINE_KEYS)
        .agg(
            F.expr("bool_or(kind = 'data') AS has_data"),
            F.expr("bool_or(kind = 'label') AS has_label"),
            F.expr(f"max(IF(kind = 'data', {cell_count('text')}, NULL)) AS width"),
            *(
                F.expr(
                    f"max(IF(kind = '{k}', {invalid_cell_count('text')}, 0)) AS bad_{k}"
                )
                for k in KINDS
            ),
        )
    )
    return per_line.groupBy(*SHARD_KEYS).agg(
        F.expr("count_if(has_data) AS n_data"),
        F.expr("count_if(has_label) AS n_labels"),
        F.expr(SHARD_STATUS_SQL),
        F.min("width").alias("min_width"),
        F.max("width").alias("max_width"),
        F.expr("sum(bad_data + bad_label) AS n_bad_cells"),
    )


def audit_shards(lines: DataFrame) -> DataFrame:
    """Return `shard_status` plus `missing_before`, the number of shards missing immediately before each shard."""
    shards = materialize(shard_status(lines))
    ordered = running_totals(
        shards, ["split"], ["shard"], {"shard": (F.max, F.col("shard"))}
    )
    return ordered.selectExpr(
        *shards.columns, "shard - coalesce(shard_before, -1) - 1 AS missing_before"
    )


def join_labels(lines: DataFrame, vocab_size: int) -> DataFrame:
    """Return one row per shard and line number, with `tokens`, `label` and a rejection `reason`.

    All rows of an invalid shard are rejected because its line alignment is unreliable; the reason is
    then the shard's status. Otherwise it is `unknown_token`, `label`, or null for a valid example.
    A single aggregation both deduplicates lines and pairs the data and label files.
    """
    grouped = matrix_lines(lines).groupBy(*LINE_KEYS)
    invalid_shards = find_invalid_shards(
        grouped.agg(
            *(F.expr(f"bool_or(kind = '{kind}') AS has_{kind}") for kind in KINDS)
        )
    )
    paired = grouped.agg(
        *(
            F.expr(f"max(IF(kind = '{kind}', text, NULL)) AS {kind}_line")
            for kind in KINDS
        )
    )
    return parse_pairs(
        lookup_join(paired, invalid_shards, SHARD_KEYS, "left"), vocab_size
    )


def find_invalid_shards(per_line: DataFrame) -> Lookup:
    """Build a lookup of each invalid shard's `status` from per-line `has_data` and `has_label` flags."""
    return materialize_lookup_to_disk(
        per_line.groupBy(*SHARD_KEYS)
        .agg(F.expr(SHARD_STATUS_SQL))
        .filter(F.col("status") != VALID_SHARD_STATUS)
    )


def parse_pairs(paired: DataFrame, vocab_size: int) -> DataFrame:
    """Build the `join_labels` output from `data_line`, `label_line` and `status` (null for a valid shard)."""
    parsed = with_label(with_tokens(paired, "data_line"), "label_line")
    reason = (
        F.when(F.col("status").isNotNull(), F.col("status"))
        .when(~has_known_tokens(vocab_size), "unknown_token")
        .when(~has_label(), "label")
    )
    return parsed.select(
        *LINE_KEYS, "tokens", "label", reason.alias("reason"), "data_line", "label_line"
    )


def filter_valid_pairs(pairs: DataFrame) -> DataFrame:
    """Return the valid examples from the output of `join_labels`."""
    return pairs.filter("reason IS NULL").select(*LINE_KEYS, "tokens", "label")


def with_tokens(df: DataFrame, text_col: str) -> DataFrame:
    """Add `tokens` by parsing the cells of a data row; non-integer cells are null."""
    return with_column_once(df, "tokens", parse_integer_cells(text_col))


def with_label(df: DataFrame, text_col: str) -> DataFrame:
    """Add `label` by parsing a label row; null unless the row is a single integer cell."""
    return with_column_once(
        df,
        "label",
        f"IF(contains({text_col}, ','), NULL, get({parse_integer_cells(text_col)}, 0))",
    )


def assign_shards(examples: DataFrame, order_by: str, rows_per_shard: int) -> DataFrame:
    """Assign each example a `shard` and `line_no` within its split, and serialize its data and label lines."""
    line_exprs = [
        "array_join(cast(tokens AS array<string>), ',') AS data_line",
        "string(label) AS label_line",
    ]
    # These text columns are pruned from the scans that only compute range boundaries and counts.
    lines = examples.selectExpr("split", order_by, *line_exprs)
    position_exprs = [
        f"position div {rows_per_shard} AS shard",
        f"int(position % {rows_per_shard}) AS line_no",
    ]
    return add_row_numbers(lines, ["split"], [order_by]).selectExpr(
        "split", *position_exprs, order_by, "data_line", "label_line"
    )


def _filter_split_files(lines: DataFrame, split: str, kind: str) -> DataFrame:
    """Filter by path prefix, so Parquet predicate pushdown can skip the row groups of other files."""
    if split not in SPLITS or kind not in KINDS:
        raise ValueError(f"There are no {kind} files of a split {split}")
    return lines.filter(F.col("path").startswith(f"{split}/{kind}_"))
