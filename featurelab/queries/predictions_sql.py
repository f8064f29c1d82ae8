"""DuckDB reference SQL for the prediction log queries that have exact results."""

from featurelab.queries.inputs_sql import LABELED_PREDICTIONS_CTE, metrics_sql

BINARY_EVAL = f"""
    WITH {LABELED_PREDICTIONS_CTE}
    SELECT release_name, output, {metrics_sql()} FROM judged GROUP BY release_name, output"""

THRESHOLD_SWEEP = f"""
    WITH {LABELED_PREDICTIONS_CTE}
    SELECT release_name, output, "percent", {metrics_sql('score > "percent" / 100')}
    FROM (SELECT *, unnest(range(101))::INT AS "percent" FROM judged)
    GROUP BY release_name, output, "percent\""""

ROC_AUC = f"""
    WITH {LABELED_PREDICTIONS_CTE},
    ranked AS (
        SELECT *, rank() OVER (PARTITION BY release_name, output ORDER BY score)
            + (count(*) OVER (PARTITION BY release_name, output, score) - 1) / 2 AS mid_rank
        FROM judged)
    SELECT release_name, output, count(*) FILTER (label = 1) AS n_positive,
        count(*) FILTER (label = 0) AS n_negative,
        (sum(mid_rank) FILTER (label = 1) - n_positive * (n_positive + 1) / 2)
            / nullif(n_positive * n_negative, 0) AS auc
    FROM ranked GROUP BY release_name, output"""

SCORE_CALIBRATION = f"""
    WITH {LABELED_PREDICTIONS_CTE}
    SELECT release_name, output, bucket::INT AS bucket, count(score) AS n,
        count(*) FILTER (label = 1) AS n_positive, avg(score) AS mean_score, avg(label) AS positive_rate
    FROM (SELECT *, unnest(range(10)) AS bucket FROM (SELECT DISTINCT release_name, output FROM judged))
    LEFT JOIN (SELECT *, len(list_filter(range(1, 10), lambda i: i / 10 <= score)) AS bucket FROM judged)
        USING (release_name, output, bucket)
    GROUP BY release_name, output, bucket"""
