"""Brute-force DuckDB reference implementations of the queries that can be expressed in SQL."""

_WORD_PATTERN = r"'[^\x20\x09-\x0D]+'"

# Connected components: map each id to the smallest id reachable via the (a, b) edges in `links`.
_COMPONENTS_CTE = """
reached(id, other) AS (
    SELECT a, a FROM links
    UNION
    SELECT id, b FROM reached JOIN links ON other = a
),
components AS (SELECT id, min(other) AS component FROM reached GROUP BY id)
"""

NEAR_DUPLICATE_COMPONENTS = f"""
WITH RECURSIVE
split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        {_WORD_PATTERN}
    ) AS words
    FROM documents
),
shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', first, second) AS shingle
    FROM (
        SELECT doc_id, unnest(words[:greatest(len(words) - 1, 1)]) AS first,
            unnest(words[2:]) AS second
        FROM split
    )
),
sizes AS (SELECT doc_id, count(*) AS n FROM shingles GROUP BY doc_id),
intersections AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS common
    FROM shingles x JOIN shingles y USING (shingle)
    GROUP BY ALL
),
links AS (
    SELECT a, b
    FROM intersections JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * common >= 80 * (x.n + y.n - common)
),
{_COMPONENTS_CTE}
SELECT doc_id, coalesce(n, 0) AS n_shingles, coalesce(component, doc_id) AS component_id,
    doc_id = component_id AS kept
FROM documents LEFT JOIN sizes USING (doc_id) LEFT JOIN components ON id = doc_id
"""

_FINITE_VECTORS_CTE = """
finite AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
)
"""

HIGHEST_INNER_PRODUCTS = f"""
WITH {_FINITE_VECTORS_CTE},
whole AS (SELECT vec_id, list_transform(vector, lambda x: floor(256 * x)) AS vector FROM finite),
scored AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.vector, c.vector)::BIGINT AS score
    FROM whole q JOIN whole c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id,
    (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank,
    vec_id, score
FROM scored
QUALIFY rank <= 5
"""

EMBEDDING_COMPONENTS = f"""
WITH RECURSIVE {_FINITE_VECTORS_CTE},
directed AS (SELECT *, sqrt(list_dot_product(vector, vector)) AS norm FROM finite WHERE norm > 0),
links AS (
    SELECT x.vec_id AS a, y.vec_id AS b
    FROM directed x JOIN directed y USING (label)
    WHERE a <> b AND list_dot_product(x.vector, y.vector) / (x.norm * y.norm) >= 0.98
),
degrees AS (SELECT a AS vec_id, count(*) AS n FROM links GROUP BY a),
{_COMPONENTS_CTE}
SELECT vec_id, coalesce(n, 0) AS n_links, coalesce(component, vec_id) AS component_id,
    vec_id = component_id AS kept
FROM embeddings LEFT JOIN degrees USING (vec_id) LEFT JOIN components ON id = vec_id
"""
