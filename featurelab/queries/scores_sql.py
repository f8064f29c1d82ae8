"""DuckDB reference SQL for the scoring queries."""

from featurelab.queries.inputs_sql import (
    LINES_CTES,
    LOSS,
    RECORDS_CTES,
    SHARD_CTES,
    churn_scores_sql,
    forward_pass_sql,
    metrics_sql,
    text_scores_sql,
)

PREDICTED_LABEL_EXPR = "(score > 0.5)::INT AS predicted"

SCORE_DENSE = f"""
    WITH {RECORDS_CTES}
    SELECT record_id, score, {PREDICTED_LABEL_EXPR}
    FROM customer_records LEFT JOIN {churn_scores_sql("scorable_records", "valid_records")} USING (record_id)"""

SCORE_WIDE_VECTORS = f"""
    WITH complete AS (
        SELECT vec_id, embedding::DOUBLE[] AS x FROM embeddings
        WHERE len(embedding) = 64 AND len(list_filter(embedding, lambda v: isfinite(v))) = 64)
    SELECT *, {PREDICTED_LABEL_EXPR} FROM (
        SELECT vec_id, (generate_subscripts(x, 1) - 1)::INT AS output, unnest(x) AS score
        FROM {forward_pass_sql("complete", "wide_mlp", 4)})"""

SCORE_TOKENS = f"""
    SELECT example_id, score, {PREDICTED_LABEL_EXPR}
    FROM token_examples LEFT JOIN {text_scores_sql("token_examples", "example_id")} USING (example_id)"""

SCORED_EXPORT_LINES = f"""
    WITH {LINES_CTES}, {RECORDS_CTES}
    SELECT line_id, file_name, customer_id, score, {PREDICTED_LABEL_EXPR}
    FROM {churn_scores_sql("scorable_lines", "valid_records")}"""

EVAL_BY_SEGMENT = f"""
    WITH {RECORDS_CTES}
    SELECT geography, gender, {metrics_sql()}, {LOSS} AS loss, avg(score) AS mean_score
    FROM (SELECT *, exited AS label FROM {churn_scores_sql("valid_records", "valid_records")})
    GROUP BY geography, gender"""

COMPARE_SAVED_MODELS = f"""
    WITH {RECORDS_CTES},
    both_scores AS (
        SELECT mlp.exited, (mlp.score > 0.5)::INT AS predicted_mlp,
            (linear.score > 0.5)::INT AS predicted_linear, abs(mlp.score - linear.score) AS gap
        FROM {churn_scores_sql("valid_records", "valid_records")} mlp
        JOIN {churn_scores_sql("valid_records", "valid_records", "churn_linear", 1)} linear USING (record_id))
    SELECT exited, predicted_mlp, predicted_linear, count(gap) AS n, avg(gap) AS mean_abs_gap
    FROM (SELECT (i // 4)::INT AS exited, (i // 2 % 2)::INT AS predicted_mlp, (i % 2)::INT AS predicted_linear
          FROM range(8) t(i))
    LEFT JOIN both_scores USING (exited, predicted_mlp, predicted_linear)
    GROUP BY exited, predicted_mlp, predicted_linear"""

REFIT_VS_STORED_SCALING = f"""
    WITH {LINES_CTES}, {RECORDS_CTES},
    both_scores AS (
        SELECT refit.exited AS label, unnest(['refit', 'stored']) AS scaling,
            unnest([refit.score, stored.score]) AS score, unnest([stored.score, refit.score]) AS other
        FROM {churn_scores_sql("valid_lines", "valid_lines")} refit
        JOIN {churn_scores_sql("valid_lines", "valid_records")} AS "stored" USING (line_id))
    SELECT scaling, {metrics_sql()}, {LOSS} AS loss,
        count(*) FILTER (score > 0.5 AND other <= 0.5) AS n_only_here
    FROM (SELECT unnest(['refit', 'stored']) AS scaling) LEFT JOIN both_scores USING (scaling)
    GROUP BY scaling"""

TOP_RISK_CUSTOMERS = f"""
    WITH {RECORDS_CTES},
    newest AS (
        SELECT * FROM scorable_records WHERE customer_id <> ''
        QUALIFY row_number() OVER (
            PARTITION BY customer_id ORDER BY updated_at DESC NULLS LAST, record_id DESC) = 1)
    SELECT geography,
        (row_number() OVER (PARTITION BY geography ORDER BY score DESC, record_id))::INT AS risk_rank,
        customer_id, record_id, score
    FROM {churn_scores_sql("newest", "valid_records")} WHERE exited IS DISTINCT FROM 1
    QUALIFY risk_rank <= 100"""

TEXT_EVAL_BY_SHARD = f"""
    WITH {SHARD_CTES}
    SELECT split, shard, {metrics_sql()}, {LOSS} AS loss
    FROM {text_scores_sql("sound_pairs", "split, shard, line_no, label")} WHERE label IS NOT NULL
    GROUP BY split, shard"""
