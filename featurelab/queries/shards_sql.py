"""DuckDB reference SQL for the shard and token example queries."""

from featurelab.queries.inputs_sql import SHARD_CTES


def _unknown_token_counts_sql(relation: str, keys: str) -> str:
    return f"""(
        SELECT {keys}, count(*) - count(known.token) AS n_unknown
        FROM (SELECT {keys}, unnest(tokens) AS token FROM {relation}) places
        LEFT JOIN token_embeddings known ON places.token = known.token
        GROUP BY {keys})"""


MATRIX_SHARD_SCAN = (
    f"WITH {SHARD_CTES} SELECT split, kind, shard, line_no, cells FROM matrix_rows"
)

SPLIT_SELECT = f"""
    WITH {SHARD_CTES}
    SELECT shard, line_no, cells, row_number() OVER (ORDER BY shard, line_no) - 1 AS read_order
    FROM matrix_rows WHERE split = 'test' AND kind = 'data' AND shard <= 781"""

SHARD_AUDIT = f"""
    WITH {SHARD_CTES}
    SELECT split, shard, count(tokens) AS n_data, count(label_cells) AS n_labels,
        CASE WHEN n_data = 0 THEN 'no_data' WHEN n_labels = 0 THEN 'no_labels'
             WHEN n_data = count(*) AND n_labels = count(*) THEN 'sound' ELSE 'mismatch' END AS status,
        min(len(tokens))::INT AS min_width, max(len(tokens))::INT AS max_width,
        sum(len(list_filter(list_concat(tokens, label_cells), lambda c: c IS NULL)))::BIGINT AS n_bad_cells,
        shard - lag(shard, 1, -1) OVER (PARTITION BY split ORDER BY shard) - 1 AS missing_before
    FROM line_pairs GROUP BY split, shard"""

PAIR_SHARD_LABELS = f"""
    WITH {SHARD_CTES}
    SELECT split, shard, line_no, tokens::INT[] AS tokens, label
    FROM sound_pairs JOIN {_unknown_token_counts_sql("sound_pairs", "split, shard, line_no")} USING (split, shard, line_no)
    WHERE n_unknown = 0 AND label IS NOT NULL"""

WRITE_PAIRED_SHARDS = f"""
    WITH numbered AS (
        SELECT *, row_number() OVER (PARTITION BY split ORDER BY example_id) - 1 AS place
        FROM token_examples JOIN {_unknown_token_counts_sql("token_examples", "example_id")} USING (example_id)
        WHERE n_unknown = 0 AND label IN (0, 1) AND split IN ('train', 'test'))
    SELECT split, place // 256 AS shard, (place % 256)::INT AS line_no, example_id,
        array_to_string(tokens, ',') AS data_line, label::VARCHAR AS label_line
    FROM numbered"""

TOKEN_EXAMPLE_CHECK = f"""
    SELECT * FROM (
        SELECT example_id, coalesce(len(tokens), 0)::INT AS n_tokens, coalesce(n_unknown, 0)::INT AS n_unknown,
            list_filter([
                CASE WHEN split IS NULL OR split NOT IN ('train', 'test') THEN 'split' END,
                CASE WHEN n_tokens = 0 THEN 'no_tokens' END,
                CASE WHEN counts.n_unknown > 0 THEN 'unknown_token' END,
                CASE WHEN label IS NULL OR label NOT IN (0, 1) THEN 'label' END],
                lambda reason: reason IS NOT NULL) AS reasons
        FROM token_examples LEFT JOIN {_unknown_token_counts_sql("token_examples", "example_id")} counts USING (example_id))
    WHERE len(reasons) > 0"""
