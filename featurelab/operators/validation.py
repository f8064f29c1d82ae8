"""Validate rows against a declared schema and report failure reasons.

Only the first violated rule is reported per field, in this order: `missing`, `type`, `nan`, `infinite`,
`below_min`, `above_max`, `state`. Reasons are formatted as `field:rule`, e.g. `balance:nan`.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from featurelab.functions.parsing import parse_as_type
from featurelab.functions.sqltext import INFINITY, sql_literal, sql_literals, quoted
from featurelab.operators.cleaning import split_lines, with_column_once
from featurelab.schema import get_field_title

HEADER = "header"
MALFORMED = "malformed"
INVALID = "invalid"
VALID = "valid"


def satisfies_domains(fields: Iterable[StructField]) -> Column:
    """Check that a typed row satisfies every field's domain constraints. Supports Parquet predicate pushdown."""
    return F.expr(_all_valid_sql(fields, {}))


def validate_domains(df: DataFrame, fields: Iterable[StructField]) -> DataFrame:
    """Add `reasons` to typed rows, with one entry per invalid field in field order."""
    return df.withColumn("reasons", F.expr(_failure_reasons_sql(fields, {})))


def validate_lines(
    lines: DataFrame,
    schema: StructType,
    unchecked: Collection[str] = (),
    sep: str = ",",
) -> DataFrame:
    """Parse and validate the `line` column against a schema; supports batch and streaming input.

    Every row is retained, with the typed fields, a `status` and, if it is malformed or invalid,
    its `reasons` added. A header is any well-formed line that starts with the first field's title,
    regardless of its position. Fields named in `unchecked` are parsed but not validated.
    """
    raw_columns = {field.name: f"_text_{i}" for i, field in enumerate(schema)}
    fields = [field for field in schema if field.name not in unchecked]
    parse_exprs = [
        f"{parse_as_type(raw_columns[f.name], f.dataType)} AS {quoted(f.name)}"
        for f in schema
    ]
    parsed = split_lines(lines, list(raw_columns.values()), sep).selectExpr(
        "*", *parse_exprs
    )
    status = f"""
        CASE WHEN NOT well_formed THEN '{MALFORMED}'
             WHEN _text_0 = {sql_literal(get_field_title(schema[0]))} THEN '{HEADER}'
             WHEN {_all_valid_sql(fields, raw_columns)} THEN '{VALID}'
             ELSE '{INVALID}' END"""
    reasons = f"""
        CASE status WHEN '{MALFORMED}' THEN array('{MALFORMED}')
                    WHEN '{INVALID}' THEN {_failure_reasons_sql(fields, raw_columns)} END AS reasons"""
    output_columns = map(quoted, [*lines.columns, *schema.names])
    return with_column_once(parsed, "status", status).selectExpr(
        *output_columns, "status", reasons
    )


def accepted(validated: DataFrame) -> DataFrame:
    """Return the valid lines, dropping the raw text and validation columns."""
    return validated.filter(f"status = '{VALID}'").drop("line", "status", "reasons")


def filter_rejected_lines(validated: DataFrame) -> DataFrame:
    """Return the malformed and invalid lines. Headers do not count as rejected."""
    return validated.filter(f"status IN ('{MALFORMED}', '{INVALID}')")


def status_counts() -> list[Column]:
    """Return aggregate expressions over validated lines: the total `n_lines` and one count per status."""
    statuses = {
        "n_headers": HEADER,
        "n_malformed": MALFORMED,
        "n_invalid": INVALID,
        "n_valid": VALID,
    }
    counts = [
        F.expr(f"count_if(status = '{status}') AS {name}")
        for name, status in statuses.items()
    ]
    return [F.expr("count(*) AS n_lines"), *counts]


def violation_counts(validated: DataFrame, key: str) -> DataFrame:
    """Return the number of violating rows `n` and their minimum key, per column and rule."""
    violations = validated.select(key, F.explode("reasons").alias("reason"))
    counts = violations.groupBy("reason").agg(
        F.count("*").alias("n"), F.min(key).alias(f"first_{key}")
    )
    return counts.filter(F.col("reason") != MALFORMED).select(
        F.regexp_replace("reason", r":\w+\z", "").alias("column_name"),
        F.substring_index("reason", ":", -1).alias("rule"),
        "n",
        f"first_{key}",
    )


def _domain_rules(field: StructField) -> list[tuple[str, str]]:
    """Return the (rule name, SQL violation condition) pairs that apply to a field's non-null values."""
    value, domain = quoted(field.name), field.metadata
    is_double = field.dataType == DoubleType()
    rules = []
    if is_double and not domain.get("allow_nan"):
        rules.append(("nan", f"isnan({value})"))
    if is_double and not domain.get("allow_infinite"):
        rules.append(("infinite", f"abs({value}) = {INFINITY}"))
    if "minimum" in domain:
        rules.append(("below_min", f"{value} < {sql_literal(domain['minimum'])}"))
    if "maximum" in domain:
        above_max = f"{value} > {sql_literal(domain['maximum'])}"
        rules.append(
            (
                "above_max",
                f"{above_max} AND NOT isnan({value})" if is_double else above_max,
            )
        )
    if "states" in domain:
        rules.append(("state", f"{value} NOT IN ({sql_literals(domain['states'])})"))
    return rules


def _needs_validation(field: StructField) -> bool:
    """Return False for unconstrained nullable strings, which are always valid and must not be read by validation."""
    return not (
        field.nullable and field.dataType == StringType() and not _domain_rules(field)
    )


def _all_valid_sql(
    fields: Iterable[StructField], raw_columns: Mapping[str, str]
) -> str:
    conditions = ["true"]
    for field in filter(_needs_validation, fields):
        value = quoted(field.name)
        rule_checks = [f"NOT ({violation})" for _, violation in _domain_rules(field)]
        valid_sql = " AND ".join([f"{value} IS NOT NULL", *rule_checks])
        raw_value = raw_columns.get(field.name, value)
        conditions.append(
            f"({raw_value} IS NULL OR {valid_sql})" if field.nullable else valid_sql
        )
    return " AND ".join(conditions)


def _failure_reasons_sql(
    fields: Iterable[StructField], raw_columns: Mapping[str, str]
) -> str:
    entries = ["string(NULL)"]
    for field in filter(_needs_validation, fields):
        value = quoted(field.name)
        rules = [
            (
                None if field.nullable else "missing",
                f"{raw_columns.get(field.name, value)} IS NULL",
            ),
            ("type", f"{value} IS NULL"),
            *_domain_rules(field),
        ]
        cases = [
            f"WHEN {violation} THEN {sql_literal(rule and f'{field.name}:{rule}')}"
            for rule, violation in rules
        ]
        entries.append(f"CASE {' '.join(cases)} END")
    return f"array_compact(array({', '.join(entries)}))"
