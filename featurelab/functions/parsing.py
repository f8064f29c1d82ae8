"""Strict parsing of delimited text. Functions take and return SQL expression strings.

Spark's casts and its CSV reader are permissive: they trim spaces, accept `1d` as a number and let
an unclosed quote consume the following fields. These expressions accept only the documented formats
and return null for everything else, so that malformed input is reported instead of silently coerced.
"""

from __future__ import annotations

from pyspark.sql.types import DataType, DoubleType, IntegerType, LongType, StringType

from featurelab.functions.sqltext import sql_literal

# Quantifiers are possessive, so matching takes linear time and constant stack space on any line.
INTEGER_PATTERN = r"[+-]?[0-9]++"
DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
DOUBLE_PATTERN = rf"{DECIMAL_PATTERN}|NaN|-?Infinity"
QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'

# Fast path: matching lines contain only valid cells, so they can be cast without per-cell checks.
INTEGER_ROW_PATTERN = r"[0-9]{1,9}+(?:,[0-9]{1,9}+)*+"
DECIMAL_ROW_PATTERN = rf"{DECIMAL_PATTERN}(?:,{DECIMAL_PATTERN})*+"

NUMERIC_PATTERNS = {
    IntegerType(): INTEGER_PATTERN,
    LongType(): INTEGER_PATTERN,
    DoubleType(): DOUBLE_PATTERN,
}


def full_match(text: str, pattern: str) -> str:
    """Return a predicate that checks whether all of `text` matches `pattern`."""
    anchored = rf"\A(?:{pattern})\z"
    return f"{text} RLIKE {sql_literal(anchored)}"


def split_fields(line: str, n_fields: int, sep: str = ",") -> str:
    """Split a line into fields; null unless it has exactly `n_fields` unquoted or fully quoted fields.

    Enclosing quotes are removed; apply `unescape_field` to each field afterwards. Lines without
    quotes, by far the most common case, skip regex matching.
    """
    if len(sep) != 1 or sep == '"':
        raise ValueError(
            f"The separator must be one character other than a quote, not {sep!r}"
        )
    escaped_sep = sep if sep.isalnum() else "\\" + sep
    unquoted_pattern = f'[^"{escaped_sep}]*+'
    field_pattern = f'(?:"{QUOTED_CONTENT_PATTERN}"|{unquoted_pattern})'
    line_pattern = f"{field_pattern}(?:{escaped_sep}{field_pattern}){{{n_fields - 1}}}"
    next_field_pattern = (
        rf'\G"?+((?<="){QUOTED_CONTENT_PATTERN}|{unquoted_pattern})"?{escaped_sep}'
    )
    separator_bytes = (
        f"octet_length({line}) - octet_length(replace({line}, {sql_literal(sep)}))"
    )
    return f"""
        CASE WHEN NOT contains({line}, '"')
             THEN IF({separator_bytes} = {(n_fields - 1) * len(sep.encode())},
                     split({line}, {sql_literal(escaped_sep)}), NULL)
             WHEN {full_match(line, line_pattern)}
             THEN regexp_extract_all(concat({line}, {sql_literal(sep)}), {sql_literal(next_field_pattern)}, 1)
        END"""


def unescape_field(raw_field: str) -> str:
    """Unescape doubled quotes in a field from `split_fields`; empty strings become null."""
    return f"""IF({raw_field} = '', NULL, replace({raw_field}, '""', '"'))"""


def parse_as_type(text: str, data_type: DataType) -> str:
    """Parse `text` as `data_type`; null if it is malformed or out of range."""
    if data_type == StringType():
        return text
    if data_type not in NUMERIC_PATTERNS:
        raise TypeError(
            f"Delimited fields cannot be read as {data_type.simpleString()}"
        )
    value = f"try_cast({text} AS {data_type.simpleString()})"
    return f"IF({full_match(text, NUMERIC_PATTERNS[data_type])}, {value}, NULL)"


def parse_numeric_cells(line: str) -> str:
    """Parse the comma-separated cells of a matrix row as doubles; non-numeric cells become null."""
    return f"""
        IF({_all_cells_valid(line)}, cast(split({line}, ',') AS array<double>),
           transform(split({line}, ','), cell -> IF({full_match("cell", DECIMAL_PATTERN)}, double(cell), NULL)))"""


def parse_integer_cells(line: str) -> str:
    """Parse the cells of a matrix row as ints, accepting both `12` and `1.2e+01`; other cells become null."""
    return f"""
        IF({full_match(line, INTEGER_ROW_PATTERN)}, cast(split({line}, ',') AS array<int>),
           transform({parse_numeric_cells(line)}, x -> IF(x % 1 = 0, try_cast(x AS int), NULL)))"""


def cell_count(line: str) -> str:
    """Count the cells in a matrix row."""
    return f"octet_length({line}) - octet_length(replace({line}, ',')) + 1"


def invalid_cell_count(line: str) -> str:
    """Count the cells in a matrix row that are not decimal numbers."""
    valid_cell_pattern = sql_literal(f"(?<![^,]){DECIMAL_PATTERN}(?![^,])")
    return f"IF({_all_cells_valid(line)}, 0, {cell_count(line)} - regexp_count({line}, {valid_cell_pattern}))"


def _all_cells_valid(line: str) -> str:
    return f"({full_match(line, INTEGER_ROW_PATTERN)} OR {full_match(line, DECIMAL_ROW_PATTERN)})"
