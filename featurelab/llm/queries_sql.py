"""Brute-force DuckDB SQL implementations of the corpus queries, used as reference results in tests."""

NEAREST_EMBEDDINGS = """
    WITH vectors AS (
        SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector
        FROM embeddings
        WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
    ),
    scored AS (
        SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.vector, c.vector)::BIGINT AS score
        FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id
        WHERE q.vec_id % 50 = 0
    )
    SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank, vec_id, score
    FROM scored
    QUALIFY rank <= 5
"""

EDITED_TEXTS = """
    WITH texts AS (SELECT doc_id, coalesce(text, '') AS text FROM documents),
    paired AS (
        SELECT *, length(text) AS n_chars, coalesce(lead(text) OVER by_id, first_value(text) OVER by_id) AS following
        FROM texts
        WINDOW by_id AS (ORDER BY doc_id NULLS FIRST, sha256(text))
    )
    SELECT doc_id, n_chars, sha256(left(text, n_chars - n_chars // 2) || left(following, n_chars // 2)) AS edited_sha256
    FROM paired
"""

REPEATS_REMOVED = r"""
    WITH texts AS (SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents),
    places AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
    windows AS (
        SELECT *, CASE WHEN count(*) OVER ahead = 35 THEN string_agg(word, ' ') OVER ahead END AS sequence
        FROM places
        WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
    ),
    repeated AS (SELECT *, count(sequence) OVER (PARTITION BY sequence) > 1 AS repeats FROM windows),
    covered AS (
        SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) AS removed
        FROM repeated
    )
    SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
        sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
    FROM texts LEFT JOIN covered USING (doc_id)
    GROUP BY doc_id
"""

INFILLING_ROUND_TRIP = r"""
    WITH drawn AS (
        SELECT doc_id, coalesce(text, '') AS whole,
            regexp_extract_all(whole, '[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+') AS units, len(units) AS n,
            list_transform([1, 9, 17, 25], lambda i: ('0x' || substr(sha256('42:' || doc_id), i, 8))::BIGINT) AS h
        FROM documents
    ),
    sections AS (
        SELECT doc_id, whole, n,
            least(h[1] % (n + 1), h[2] % (n + 1)) AS a, greatest(h[1] % (n + 1), h[2] % (n + 1)) AS b,
            coalesce(array_to_string(units[1:a], ''), '') AS prefix,
            coalesce(array_to_string(units[a + 1:b], ''), '') AS middle,
            coalesce(array_to_string(units[b + 1:n], ''), '') AS suffix,
            CASE WHEN whole = '' OR regexp_matches(whole, '<[PSM]>') OR h[3] % 100 >= 50 THEN 'plain'
                 WHEN h[4] % 100 < 80 THEN 'spm' ELSE 'psm' END AS form
        FROM drawn
    )
    SELECT doc_id, n, form,
        CASE WHEN form <> 'plain' THEN length(prefix) END AS prefix_chars,
        CASE WHEN form <> 'plain' THEN length(middle) END AS middle_chars,
        sha256(CASE form WHEN 'psm' THEN '<P>' || prefix || '<S>' || suffix || '<M>' || middle
                         WHEN 'spm' THEN '<S>' || suffix || '<P>' || prefix || '<M>' || middle
                         ELSE whole END) AS output_sha256,
        sha256(whole) AS restored_sha256
    FROM sections
"""


def _assignment_cte(iteration: int) -> str:
    return f"""
    assigned_{iteration} AS (
        SELECT vec_id, part, entry, sum((x - c) * (x - c))::BIGINT AS distance
        FROM cells JOIN codebooks_{iteration} USING (part, place)
        GROUP BY vec_id, part, entry
        QUALIFY row_number() OVER (PARTITION BY vec_id, part ORDER BY distance, entry) = 1
    )"""


def _codebook_update_ctes(iteration: int) -> str:
    return f"""{_assignment_cte(iteration)},
    codebooks_{iteration + 1} AS (
        SELECT part, entry, place, coalesce(mean, c) AS c
        FROM codebooks_{iteration} LEFT JOIN (
            SELECT part, entry, place, floor(sum(x) / count(*))::BIGINT AS mean
            FROM cells JOIN assigned_{iteration} USING (vec_id, part) GROUP BY ALL
        ) USING (part, entry, place)
    )"""


COMPRESSED_EMBEDDINGS = f"""
    WITH kept AS (
        SELECT * FROM embeddings WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
    ),
    cells AS (
        SELECT vec_id, (place - 1) // width AS part, place, floor(256 * component::DOUBLE)::BIGINT AS x
        FROM (SELECT vec_id, len(embedding) // 16 AS width, unnest(embedding) AS component,
                  generate_subscripts(embedding, 1) AS place FROM kept)
    ),
    codebooks_0 AS (
        SELECT part, dense_rank() OVER (ORDER BY vec_id) - 1 AS entry, place, x AS c FROM cells QUALIFY entry < 64
    ),{_codebook_update_ctes(0)},{_codebook_update_ctes(1)},{_assignment_cte(2)},
    codes AS (
        SELECT vec_id, string_agg(printf('%02x', entry), '' ORDER BY part) AS code, sum(distance)::BIGINT AS error
        FROM assigned_2 GROUP BY vec_id
    )
    SELECT vec_id, code, error, (sum(error) OVER (PARTITION BY label))::BIGINT AS label_error,
        (SELECT sha256(string_agg(c::VARCHAR, ',' ORDER BY part, entry, place)) FROM codebooks_2) AS codebooks_sha256
    FROM codes JOIN kept USING (vec_id)
"""
