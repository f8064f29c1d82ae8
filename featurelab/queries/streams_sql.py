"""DuckDB reference SQL for the results of the exact streaming queries after all input is processed."""

from featurelab.queries.inputs_sql import (
    LABELED_PREDICTIONS_CTE,
    LINE_COUNT_AGGREGATES,
    LINES_CTES,
    RECORDS_CTES,
    SHARD_CTES,
    churn_scores_sql,
    metrics_sql,
    standardize_sql,
    text_scores_sql,
    utc_date_sql,
)
from featurelab.queries.profiles_sql import unpivot_clean_columns_sql

FEATURE_TABLE = f"""
    WITH {LINES_CTES}, {RECORDS_CTES}
    SELECT line_id, file_name, x AS features, exited FROM {standardize_sql("valid_lines", "valid_records")}"""

LATEST_SCORES = f"""
    WITH {LINES_CTES}, {RECORDS_CTES}
    SELECT customer_id, line_id, score, count(*) OVER (PARTITION BY customer_id) AS n_lines
    FROM {churn_scores_sql("scorable_lines", "valid_records")} WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY exported_at DESC, line_id DESC) = 1"""

DAILY_REJECTS = f"""
    WITH {LINES_CTES}
    SELECT {utc_date_sql("exported_at")} AS "day", {LINE_COUNT_AGGREGATES},
        (n_malformed + n_invalid) / nullif(n_lines - n_headers, 0) AS reject_rate
    FROM lines GROUP BY 1"""

RUNNING_PROFILE = f"""
    WITH {RECORDS_CTES}
    SELECT column_name, count(*) AS n, min(v) AS "min", max(v) AS "max", avg(v) AS mean,
        stddev_samp(v) AS stddev, count(*) FILTER (v = 0) AS n_zero, count(*) FILTER (v < 0) AS n_negative,
        count(*) FILTER (v = lo) AS n_at_min, count(*) FILTER (v = hi) AS n_at_max
    FROM (SELECT column_name, v, min(v) OVER w AS lo, max(v) OVER w AS hi
          FROM {unpivot_clean_columns_sql("valid_records")} WINDOW w AS (PARTITION BY column_name))
    GROUP BY column_name"""

DAILY_METRICS = f"""
    WITH {LABELED_PREDICTIONS_CTE}
    SELECT {utc_date_sql("scored_at")} AS "day", release_name, output, {metrics_sql()}
    FROM judged WHERE scored_at IS NOT NULL GROUP BY 1, 2, 3"""

SCORED_PAIRS = f"""
    WITH {SHARD_CTES}
    SELECT split, shard, line_no, label, score
    FROM {text_scores_sql("line_pairs", "split, shard, line_no, label")} WHERE label IS NOT NULL"""
