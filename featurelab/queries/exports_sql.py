"""DuckDB reference SQL for the export queries."""

from collections.abc import Callable

from featurelab.queries.inputs_sql import (
    CLEAN_COLUMNS,
    FEATURE_NAMES,
    FIELD_COLUMNS,
    LINE_COUNT_AGGREGATES,
    LINES_CTES,
    RECORDS_CTES,
    standardize_sql,
)

SCALED_COLUMNS = ", ".join(
    f"x[{i}] AS {name}" for i, name in enumerate(FEATURE_NAMES, 1)
)


def _rule_violations_sql(is_missing_sql: Callable[[int, str], str]) -> str:
    """Build SQL listing a row's rule violations; `is_missing_sql(position, name)` returns a field's null check."""
    amount_checks = "WHEN isnan({0}) THEN 'nan' WHEN isinf({0}) THEN 'infinite' WHEN {0} < 0 THEN 'below_min'"
    domain_checks = {
        "credit_score": "",
        "geography": "WHEN geography NOT IN ('France', 'Germany', 'Spain') THEN 'state'",
        "gender": "WHEN gender NOT IN ('Female', 'Male') THEN 'state'",
        "age": "",
        "tenure": "",
        "balance": amount_checks.format("balance"),
        "num_of_products": "",
        "has_cr_card": "",
        "is_active_member": "",
        "estimated_salary": amount_checks.format("estimated_salary"),
        "exited": "WHEN exited NOT IN (0, 1) THEN 'state'",
    }
    rules = [
        f"""{{'column_name': '{name}', 'rule':
            CASE WHEN {is_missing_sql(position, name)} THEN 'missing' WHEN {name} IS NULL THEN 'type' {domain_check} END}}"""
        for position, (name, domain_check) in enumerate(domain_checks.items(), 4)
    ]
    return f"list_filter([{', '.join(rules)}], lambda r: r.rule IS NOT NULL)"


def _z_score_sql(name: str) -> str:
    value = f"CASE WHEN isfinite({name}::DOUBLE) THEN {name}::DOUBLE END"
    z_score = (
        f"({value} - avg({value}) OVER ()) / nullif(stddev_samp({value}) OVER (), 0)"
    )
    return (
        f"CASE WHEN isfinite({name}::DOUBLE) THEN coalesce({z_score}, 0) END AS {name}"
    )


LINE_RULE_VIOLATIONS = _rule_violations_sql(
    lambda position, _: f"fields[{position}] IS NULL"
)
RECORD_RULE_VIOLATIONS = _rule_violations_sql(lambda _, name: f"{name} IS NULL")

CSV_SCAN_FIELDS = f"""
    WITH {LINES_CTES}
    SELECT line_id, well_formed, fields, CASE WHEN NOT well_formed THEN line END AS corrupt_line
    FROM split_lines"""

BIND_SCHEMA = f"WITH {LINES_CTES} SELECT line_id, {FIELD_COLUMNS} FROM data_lines"

ENCODED_BY_STATE_LISTS = f"""
    WITH {LINES_CTES},
    ids AS (
        SELECT customer_id, row_number() OVER (ORDER BY encode(customer_id)) - 1 AS customer_index
        FROM customer_records WHERE customer_id <> '' GROUP BY customer_id),
    surnames AS (
        SELECT surname, row_number() OVER (ORDER BY encode(surname)) - 1 AS surname_index
        FROM customer_records WHERE surname <> '' GROUP BY surname)
    SELECT line_id, customer_index, surname_index,
        (customer_id IS NOT NULL AND customer_index IS NULL)::INT
            + (surname IS NOT NULL AND surname_index IS NULL)::INT AS n_unknown,
        (SELECT count(*) FROM ids) + (SELECT count(*) FROM surnames) AS width,
        list_filter([customer_index, surname_index + (SELECT count(*) FROM ids)], lambda x: x IS NOT NULL)
            AS hot_positions
    FROM data_lines LEFT JOIN ids USING (customer_id) LEFT JOIN surnames USING (surname)"""

GROWN_STATE_LISTS = f"""
    WITH {LINES_CTES},
    loads AS (
        SELECT customer_id, surname, 0 AS arrival FROM customer_records
        UNION ALL SELECT customer_id, surname, 1 FROM data_lines),
    cells AS (
        SELECT unnest(['customer_id', 'surname']) AS column_name, unnest([customer_id, surname]) AS state, arrival
        FROM loads)
    SELECT column_name, state,
        row_number() OVER (PARTITION BY column_name ORDER BY min(arrival), encode(state)) - 1 AS index
    FROM cells WHERE state <> '' GROUP BY column_name, state"""

DOMAIN_VIOLATION_COUNTS = f"""
    WITH {LINES_CTES}
    SELECT broken.column_name AS column_name, broken.rule AS rule, count(*) AS n,
        min(line_id) AS first_line_id
    FROM (SELECT line_id, unnest({LINE_RULE_VIOLATIONS}) AS broken FROM data_lines)
    GROUP BY ALL"""

RECORD_DOMAIN_CHECK = f"""
    SELECT record_id,
        list_transform({RECORD_RULE_VIOLATIONS}, lambda r: r.column_name || ':' || r.rule) AS reasons
    FROM customer_records WHERE len(reasons) > 0"""

QUARANTINE_BAD_LINES = f"""
    WITH {LINES_CTES}
    SELECT line_id, file_name, line,
        CASE WHEN kind = 'malformed' THEN ['malformed']
             ELSE list_transform({LINE_RULE_VIOLATIONS}, lambda r: r.column_name || ':' || r.rule) END AS reasons
    FROM lines WHERE kind IN ('malformed', 'invalid')"""

EXPORT_FILE_AUDIT = f"""
    WITH {LINES_CTES}
    SELECT file_name, {LINE_COUNT_AGGREGATES}, arg_min(kind, line_id) = 'header' AS starts_with_header,
        avg(exited) FILTER (kind = 'valid') AS exit_rate
    FROM lines GROUP BY file_name"""

CLEAN_TABLE = f"WITH {LINES_CTES} SELECT line_id, {CLEAN_COLUMNS} FROM valid_lines"

ENCODE_CATEGORIES = """
    SELECT record_id, (country = 1)::INT AS geography_france, (country = 2)::INT AS geography_germany,
        (country = 3)::INT AS geography_spain, (gender_place - 1)::INT AS gender_index,
        (geography IS NOT NULL AND country IS NULL)::INT
            + (gender IS NOT NULL AND gender_place IS NULL)::INT AS n_unknown
    FROM (SELECT *, list_position(['France', 'Germany', 'Spain'], geography) AS country,
                 list_position(['Female', 'Male'], gender) AS gender_place
          FROM customer_records)"""

STANDARDIZE_COLUMNS = f"""
    SELECT record_id, {_z_score_sql("credit_score")}, {_z_score_sql("age")}, {_z_score_sql("tenure")},
        {_z_score_sql("balance")}, {_z_score_sql("num_of_products")}, {_z_score_sql("has_cr_card")},
        {_z_score_sql("is_active_member")}, {_z_score_sql("estimated_salary")}, exited
    FROM customer_records"""

REAPPLY_STORED_STATS = f"""
    WITH {LINES_CTES}, {RECORDS_CTES}
    SELECT line_id, {SCALED_COLUMNS}, CASE WHEN exited IN (0, 1) THEN exited END AS exited
    FROM {standardize_sql("scorable_lines", "valid_records")}"""

CSV_SINK_ROUND_TRIP = f"""
    SELECT * REPLACE (
        nullif(row_no, '') AS row_no, nullif(customer_id, '') AS customer_id,
        nullif(surname, '') AS surname, nullif(geography, '') AS geography, nullif(gender, '') AS gender)
    FROM (SELECT record_id, {FIELD_COLUMNS} FROM customer_records)"""

CUSTOMER_FEATURE_UPSERT = f"""
    WITH {LINES_CTES}, {RECORDS_CTES},
    candidates AS (
        SELECT customer_id, 'record' AS source, record_id AS source_id, updated_at AS as_of, {CLEAN_COLUMNS}
        FROM valid_records
        UNION ALL
        SELECT customer_id, 'line', line_id, exported_at, {CLEAN_COLUMNS} FROM valid_lines)
    SELECT * EXCLUDE (as_of) FROM candidates WHERE customer_id <> ''
    QUALIFY row_number() OVER (
        PARTITION BY customer_id ORDER BY as_of DESC NULLS LAST, source = 'line' DESC, source_id DESC) = 1"""

LABEL_SPLIT = f"""
    WITH {RECORDS_CTES}
    SELECT record_id, x AS features, [exited::DOUBLE] AS labels
    FROM {standardize_sql("valid_records", "valid_records")}"""

TARGET_RANGE_SPLIT = f"""
    WITH {RECORDS_CTES}
    SELECT record_id, x[1:7] || x[10:12] || [exited::DOUBLE] AS features, x[8:9] AS targets
    FROM valid_records"""

MINIBATCH_ASSIGNMENT = f"""
    WITH {LINES_CTES},
    numbered AS (
        SELECT line_id, file_name, row_number() OVER (PARTITION BY file_name ORDER BY line_id) - 1 AS place
        FROM valid_lines)
    SELECT line_id, file_name, place // 10 AS batch, (place % 10)::INT AS row_in_batch,
        (count(*) OVER (PARTITION BY file_name, place // 10))::INT AS batch_size
    FROM numbered"""

FEATURIZED_LINES = f"""
    WITH {LINES_CTES}
    SELECT line_id, {SCALED_COLUMNS}, exited FROM {standardize_sql("valid_lines", "valid_lines")}"""
