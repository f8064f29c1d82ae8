"""DuckDB reference SQL for the exact profile queries."""

from featurelab.queries.inputs_sql import (
    LINES_CTES,
    RECORDS_CTES,
    TITLE_LIST,
    utc_date_sql,
)

NUMERIC_FIELDS = [
    "credit_score",
    "age",
    "tenure",
    "balance",
    "num_of_products",
    "has_cr_card",
    "is_active_member",
    "estimated_salary",
    "exited",
]

FIELD_VALUES_CTE = f"""
    cells AS (
        SELECT column_name, CASE WHEN isfinite(raw) THEN raw END AS v,
            min(v) OVER (PARTITION BY column_name) AS lo, max(v) OVER (PARTITION BY column_name) AS hi
        FROM (SELECT unnest({NUMERIC_FIELDS}) AS column_name,
                     unnest([{", ".join(NUMERIC_FIELDS)}]::DOUBLE[]) AS raw
              FROM customer_records))"""


def unpivot_clean_columns_sql(relation: str) -> str:
    """Build a subquery that unpivots the clean columns of `relation` into `column_name` and value `v`."""
    return f"(SELECT *, unnest({TITLE_LIST}) AS column_name, unnest(x || [exited::DOUBLE]) AS v FROM {relation})"


BUCKET_EXPR = """
    CASE WHEN lo = hi THEN 0
         ELSE len(list_filter(range(1, 10), lambda i: lo + i * ((hi - lo) / 10) <= v)) END"""

COLUMN_MOMENTS = f"""
    WITH {FIELD_VALUES_CTE}
    SELECT column_name, count(v) AS n, count(*) - count(v) AS n_missing, min(v) AS "min",
        max(v) AS "max", avg(v) AS mean, stddev_samp(v) AS stddev, var_samp(v) AS variance
    FROM cells GROUP BY column_name"""

SIGN_AND_EXTREME_COUNTS = f"""
    WITH {FIELD_VALUES_CTE}
    SELECT column_name, count(*) FILTER (v = 0) AS n_zero, count(*) FILTER (v < 0) AS n_negative,
        count(*) FILTER (v > 0) AS n_positive, n_zero + n_positive AS n_nonnegative,
        min(v) AS "min", max(v) AS "max", count(*) FILTER (v = lo) AS n_at_min,
        count(*) FILTER (v = hi) AS n_at_max
    FROM cells GROUP BY column_name"""

EXACT_QUANTILES = f"""
    WITH {FIELD_VALUES_CTE}
    SELECT column_name, n, q[1] AS q001, q[2] AS q010, q[3] AS q100, q[4] AS q500, q[5] AS q900,
        q[6] AS q990, q[7] AS q999
    FROM (SELECT column_name, count(v) AS n,
                 quantile_cont(v, [0.001, 0.01, 0.1, 0.5, 0.9, 0.99, 0.999]) AS q
          FROM cells GROUP BY column_name)"""

COLUMN_HISTOGRAMS = f"""
    WITH {FIELD_VALUES_CTE},
    counted AS (SELECT column_name, {BUCKET_EXPR} AS bucket, count(*) AS n FROM cells WHERE v IS NOT NULL GROUP BY ALL),
    grid AS (
        SELECT *, unnest(range(CASE WHEN lo = hi THEN 1 ELSE 10 END)) AS bucket
        FROM (SELECT DISTINCT column_name, lo, hi FROM cells WHERE v IS NOT NULL))
    SELECT column_name, bucket::INT AS bucket, lo + bucket * ((hi - lo) / 10) AS "lower",
        CASE WHEN bucket = 9 THEN hi ELSE lo + (bucket + 1) * ((hi - lo) / 10) END AS "upper",
        coalesce(n, 0) AS n
    FROM grid LEFT JOIN counted USING (column_name, bucket)"""

PROFILE_BY_LABEL = f"""
    WITH {RECORDS_CTES}
    SELECT exited, column_name, count(*) AS n, min(v) AS "min", max(v) AS "max", avg(v) AS mean,
        stddev_samp(v) AS stddev, count(*) FILTER (v = 0) AS n_zero, median(v) AS median
    FROM {unpivot_clean_columns_sql("valid_records")} WHERE column_name <> 'Exited'
    GROUP BY exited, column_name"""

WIDE_MATRIX_PROFILE = """
    SELECT "position", count(v) AS n, (SELECT count(*) FROM embeddings) - count(v) AS n_missing,
        min(v) AS "min", max(v) AS "max", avg(v) AS mean, stddev_samp(v) AS stddev,
        count(*) FILTER (v < 0) AS n_negative, count(*) FILTER (v = 0) AS n_zero
    FROM (SELECT *, CASE WHEN isfinite(raw) THEN raw::DOUBLE END AS v
          FROM (SELECT (generate_subscripts(embedding, 1) - 1)::INT AS "position", unnest(embedding) AS raw
                FROM embeddings))
    GROUP BY "position\""""

PROFILE_AFTER_EACH_MONTH = f"""
    WITH {RECORDS_CTES},
    loads AS (
        SELECT date_trunc('month', {utc_date_sql("updated_at")})::DATE AS loaded, column_name, v
        FROM {unpivot_clean_columns_sql("valid_records")} WHERE updated_at IS NOT NULL),
    so_far AS (
        SELECT "month", column_name, v, min(v) OVER w AS lo, max(v) OVER w AS hi
        FROM loads JOIN (SELECT DISTINCT loaded AS "month" FROM loads) ON loaded <= "month"
        WINDOW w AS (PARTITION BY "month", column_name))
    SELECT "month", column_name, count(*) AS n, min(v) AS "min", max(v) AS "max", avg(v) AS mean,
        var_samp(v) AS variance, count(*) FILTER (v = 0) AS n_zero,
        count(*) FILTER (v = lo) AS n_at_min, count(*) FILTER (v = hi) AS n_at_max
    FROM so_far GROUP BY "month", column_name"""

BASELINE_RANGE_CTES = f"""
    old_values AS (SELECT column_name, v FROM {unpivot_clean_columns_sql("valid_records")}),
    new_values AS (SELECT column_name, v FROM {unpivot_clean_columns_sql("valid_lines")}),
    ranges AS (
        SELECT column_name, count(*) AS n_old, min(v) AS lo, max(v) AS hi, avg(v) AS mean_old,
            stddev_samp(v) AS stddev_old
        FROM old_values GROUP BY column_name)"""

NEW_DATA_SHIFT = f"""
    WITH {LINES_CTES}, {RECORDS_CTES}, {BASELINE_RANGE_CTES}
    SELECT column_name, coalesce(n_old, 0) AS n_old, count(v) AS n_new, mean_old, avg(v) AS mean_new,
        stddev_old, stddev_samp(v) AS stddev_new, (avg(v) - mean_old) / nullif(stddev_old, 0) AS shift,
        count(*) FILTER (v < lo) AS n_below, count(*) FILTER (v > hi) AS n_above
    FROM (SELECT unnest({TITLE_LIST}) AS column_name)
    LEFT JOIN ranges USING (column_name) LEFT JOIN new_values USING (column_name)
    GROUP BY column_name, ranges.n_old, mean_old, stddev_old"""

HISTOGRAM_ON_STORED_EDGES = f"""
    WITH {LINES_CTES}, {RECORDS_CTES}, {BASELINE_RANGE_CTES},
    placed AS (
        SELECT column_name, is_new, CASE WHEN v < lo THEN -1 WHEN v > hi THEN 10 ELSE {BUCKET_EXPR} END AS bucket
        FROM (SELECT *, false AS is_new FROM old_values UNION ALL SELECT *, true FROM new_values)
        JOIN ranges USING (column_name))
    SELECT column_name, bucket::INT AS bucket, count(*) FILTER (NOT is_new) AS n_old,
        count(*) FILTER (is_new) AS n_new
    FROM (SELECT column_name, unnest(range(-1, 11)) AS bucket FROM ranges)
    LEFT JOIN placed USING (column_name, bucket)
    GROUP BY column_name, bucket"""
