"""DuckDB common table expressions (CTEs) for the inputs shared across queries.

The SQL is written from the definitions, without reusing the library's expressions or column
lists, so that it provides an independent check of the library's results.
"""

FEATURE_NAMES = [
    "credit_score",
    "geography_france",
    "geography_germany",
    "geography_spain",
    "gender",
    "age",
    "tenure",
    "balance",
    "num_of_products",
    "has_cr_card",
    "is_active_member",
    "estimated_salary",
]
TITLE_LIST = """[
    'CreditScore', 'Geography[France]', 'Geography[Germany]', 'Geography[Spain]', 'Gender', 'Age',
    'Tenure', 'Balance', 'NumOfProducts', 'HasCrCard', 'IsActiveMember', 'EstimatedSalary', 'Exited']"""
FIELD_COLUMNS = """
    row_no, customer_id, surname, credit_score, geography, gender, age, tenure, balance,
    num_of_products, has_cr_card, is_active_member, estimated_salary, exited"""

DECIMAL = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
CSV_FIELD = '("(?:[^"]|"")*"|[^,"]*)'

SCORABLE = """coalesce(
    geography IN ('France', 'Germany', 'Spain') AND gender IN ('Female', 'Male')
    AND isfinite(balance) AND balance >= 0 AND isfinite(estimated_salary) AND estimated_salary >= 0
    AND credit_score IS NOT NULL AND age IS NOT NULL AND tenure IS NOT NULL
    AND num_of_products IS NOT NULL AND has_cr_card IS NOT NULL AND is_active_member IS NOT NULL,
    false)"""
VALID = f"({SCORABLE} AND coalesce(exited IN (0, 1), false))"

FEATURE_LIST = """[
    credit_score, (geography = 'France')::INT, (geography = 'Germany')::INT,
    (geography = 'Spain')::INT, (gender = 'Male')::INT, age, tenure, balance, num_of_products,
    has_cr_card, is_active_member, estimated_salary]::DOUBLE[]"""
CLEAN_COLUMNS = """
    credit_score, (geography = 'France')::INT AS geography_france,
    (geography = 'Germany')::INT AS geography_germany, (geography = 'Spain')::INT AS geography_spain,
    (gender = 'Male')::INT AS gender, age, tenure, balance, num_of_products, has_cr_card,
    is_active_member, estimated_salary, exited"""

LOSS = "avg(-ln(CASE WHEN label = 1 THEN score ELSE 1 - score END))"


def _parse_int_sql(position: int) -> str:
    field = f"fields[{position}]"
    return f"CASE WHEN regexp_full_match({field}, '[+-]?[0-9]+') THEN try_cast({field} AS INT) END"


def _parse_double_sql(position: int) -> str:
    field = f"fields[{position}]"
    pattern = f"{DECIMAL}|NaN|Infinity|-Infinity"
    return f"CASE WHEN regexp_full_match({field}, '{pattern}') THEN try_cast({field} AS DOUBLE) END"


def utc_date_sql(timestamp: str) -> str:
    return f"make_timestamp(epoch_us({timestamp}))::DATE"


def metrics_sql(predicted_positive: str = "score > 0.5") -> str:
    """Build SQL aggregates for binary classification metrics over rows with a `label` column."""
    outcomes = {
        "tp": f"{predicted_positive} AND label = 1",
        "fp": f"{predicted_positive} AND label = 0",
        "tn": f"NOT {predicted_positive} AND label = 0",
        "fn": f"NOT {predicted_positive} AND label = 1",
    }
    counts = ", ".join(
        f"count(*) FILTER ({condition}) AS {name}"
        for name, condition in outcomes.items()
    )
    return f"""
        count(label) AS n, {counts}, (tp + tn) / nullif(n, 0) AS accuracy,
        tp / nullif(tp + fp, 0) AS "precision", tp / nullif(tp + fn, 0) AS recall,
        2 * tp / nullif(2 * tp + fp + fn, 0) AS f1"""


def standardize_sql(relation: str, fit_relation: str) -> str:
    """Build a subquery that standardizes the feature vector `x` in `relation` using statistics from `fit_relation`."""
    means = ", ".join(f"avg(x[{i}])" for i in range(1, 13))
    stddevs = ", ".join(f"stddev_samp(x[{i}])" for i in range(1, 13))
    return f"""(
        SELECT * EXCLUDE (x, means, spreads), list_transform(x, lambda v, i:
            CASE WHEN spreads[i] > 0 THEN (v - means[i]) / spreads[i] ELSE 0 END) AS x
        FROM (SELECT *, (SELECT [{means}] FROM {fit_relation}) AS means,
                        (SELECT [{stddevs}] FROM {fit_relation}) AS spreads FROM {relation}))"""


def forward_pass_sql(relation: str, model_name: str, num_layers: int) -> str:
    """Build a subquery that replaces the feature vector `x` in `relation` with a saved dense model's output."""
    for layer in range(num_layers):
        layer_filter = f"model_name = '{model_name}' AND layer = {layer}"
        units_sql = f"""
            SELECT list(unit ORDER BY place) FROM (
                SELECT place, {{
                    'kernel': list(w ORDER BY row_index) FILTER (param = 'kernel'),
                    'bias': max(w) FILTER (param = 'bias')}} AS unit
                FROM (SELECT param, row_index, unnest(weights) AS w,
                             generate_subscripts(weights, 1) AS place
                      FROM model_weights WHERE {layer_filter})
                GROUP BY place)"""
        relation = f"""(
            SELECT * EXCLUDE (x, units, activation), list_transform(
                list_transform(units, lambda u: list_inner_product(x, u.kernel) + u.bias),
                lambda z: CASE activation WHEN 'relu' THEN greatest(z, 0) WHEN 'tanh' THEN tanh(z)
                          WHEN 'sigmoid' THEN 1 / (1 + exp(least(-z, 700))) ELSE z END) AS x
            FROM (SELECT *, ({units_sql}) AS units,
                         (SELECT activation FROM model_layers WHERE {layer_filter}) AS activation
                  FROM {relation}))"""
    return relation


def churn_scores_sql(
    relation: str, fit_relation: str, model_name: str = "churn_mlp", num_layers: int = 3
) -> str:
    """Build a subquery that adds a churn `score` to `relation`, with feature scaling fitted on `fit_relation`."""
    return f"(SELECT *, x[1] AS score FROM {forward_pass_sql(standardize_sql(relation, fit_relation), model_name, num_layers)})"


def text_scores_sql(relation: str, keys: str) -> str:
    """Build a subquery that returns `keys` and `score` for rows whose `tokens` are all in the vocabulary."""
    head_weights_sql = "FROM model_weights WHERE model_name = 'text_bigram' AND param"
    return f"""(
        SELECT {keys}, 1 / (1 + exp(-avg(weight) - (SELECT weights[1] {head_weights_sql} = 'bias'))) AS score
        FROM (SELECT {keys}, unnest(tokens) AS token FROM {relation})
        LEFT JOIN (
            SELECT token, list_inner_product(
                vector, (SELECT list(weights[1] ORDER BY row_index) {head_weights_sql} = 'kernel')) AS weight
            FROM token_embeddings) USING (token)
        GROUP BY {keys} HAVING count(weight) = count(*))"""


RECORDS_CTES = f"""
    scorable_records AS (SELECT *, {FEATURE_LIST} AS x FROM customer_records WHERE {SCORABLE}),
    valid_records AS (SELECT * FROM scorable_records WHERE exited IN (0, 1))"""

LINES_CTES = f"""
    split_lines AS (
        SELECT *, regexp_full_match(line, '{CSV_FIELD}(,{CSV_FIELD}){{13}}') AS well_formed,
            CASE WHEN well_formed THEN list_transform(
                regexp_extract_all(line || ',', '{CSV_FIELD},', 1),
                lambda f: nullif(CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END, ''))
            END AS fields
        FROM churn_lines),
    typed_lines AS (
        SELECT *, fields[1] AS row_no, fields[2] AS customer_id, fields[3] AS surname,
            {_parse_int_sql(4)} AS credit_score, fields[5] AS geography, fields[6] AS gender,
            {_parse_int_sql(7)} AS age, {_parse_int_sql(8)} AS tenure, {_parse_double_sql(9)} AS balance,
            {_parse_int_sql(10)} AS num_of_products, {_parse_int_sql(11)} AS has_cr_card,
            {_parse_int_sql(12)} AS is_active_member, {_parse_double_sql(13)} AS estimated_salary,
            {_parse_int_sql(14)} AS exited
        FROM split_lines),
    lines AS (
        SELECT *, CASE WHEN NOT well_formed THEN 'malformed' WHEN row_no = 'RowNumber' THEN 'header'
                       WHEN {VALID} THEN 'valid' ELSE 'invalid' END AS kind
        FROM typed_lines),
    data_lines AS (SELECT * FROM lines WHERE kind IN ('valid', 'invalid')),
    scorable_lines AS (SELECT *, {FEATURE_LIST} AS x FROM data_lines WHERE {SCORABLE}),
    valid_lines AS (SELECT * FROM scorable_lines WHERE kind = 'valid')"""

LINE_COUNT_AGGREGATES = """
    count(*) AS n_lines, count(*) FILTER (kind = 'header') AS n_headers,
    count(*) FILTER (kind = 'malformed') AS n_malformed, count(*) FILTER (kind = 'invalid') AS n_invalid,
    count(*) FILTER (kind = 'valid') AS n_valid"""

SHARD_CTES = f"""
    shard_texts AS (
        SELECT DISTINCT path, line_no,
            CASE WHEN ends_with(line, chr(13)) THEN line[:-2] ELSE line END AS text
        FROM shard_lines
        WHERE regexp_full_match(path, '(train|test)/(data|label)_(0|[1-9][0-9]{{0,17}})[.]csv')),
    matrix_rows AS (
        SELECT split_part(path, '/', 1) AS split, regexp_extract(path, 'data|label') AS kind,
            regexp_extract(path, '[0-9]+')::BIGINT AS shard, line_no,
            list_transform(string_split(text, ','),
                lambda c: CASE WHEN regexp_full_match(c, '{DECIMAL}') THEN c::DOUBLE END) AS cells
        FROM shard_texts WHERE text <> ''),
    line_pairs AS (
        SELECT split, shard, line_no, d.cells AS tokens, l.cells AS label_cells,
            CASE WHEN len(l.cells) = 1 AND l.cells[1] IN (0, 1) THEN l.cells[1]::INT END AS label
        FROM (FROM matrix_rows WHERE kind = 'data') d
        FULL JOIN (FROM matrix_rows WHERE kind = 'label') l USING (split, shard, line_no)),
    sound_pairs AS (
        SELECT * FROM line_pairs
        QUALIFY bool_and(tokens IS NOT NULL AND label_cells IS NOT NULL) OVER (PARTITION BY split, shard))"""

LABELED_PREDICTIONS_CTE = """
    judged AS (
        SELECT * FROM (
            SELECT release_name, scored_at, (generate_subscripts(scores, 1) - 1)::INT AS output,
                unnest(scores) AS score, unnest(labels) AS label
            FROM (SELECT DISTINCT ON (prediction_id) * FROM prediction_log)
            WHERE len(scores) = len(labels))
        WHERE score BETWEEN 0 AND 1 AND label IN (0, 1))"""
