"""Brute-force DuckDB reference queries for checking the exact corpus jobs on small tables."""


def _build_components_sql(nodes_table: str, id_column: str) -> str:
    """Build CTEs that compute each node's ``component_id`` from the edges ``links(one, other)``."""
    return f"""
reach({id_column}, reached) AS (
    SELECT {id_column}, {id_column} FROM {nodes_table}
    UNION
    SELECT {id_column}, other FROM reach JOIN links ON one = reached
),
components AS (SELECT {id_column}, min(reached) AS component_id FROM reach GROUP BY {id_column})"""


SHINGLE_COMPONENTS_SQL = rf"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
placed AS (
    SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM worded
),
shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word, 1) OVER text, lead(word, 2) OVER text,
                                      lead(word, 3) OVER text, lead(word, 4) OVER text) AS shingle
    FROM placed
    WINDOW text AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place <= greatest(n - 4, 1)
),
sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
),
shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id GROUP BY ALL
),
links AS (
    SELECT one, other FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * n >= 75 * (a.n_shingles + b.n_shingles - n)
),{_build_components_sql("documents", "doc_id")}
SELECT doc_id, n_shingles, component_id, doc_id = component_id AS kept
FROM sizes JOIN components USING (doc_id)
"""

COSINE_COMPONENTS_SQL = f"""
WITH RECURSIVE usable AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
      AND len(list_filter(embedding, lambda x: x <> 0)) > 0
),
links AS (
    SELECT a.vec_id AS one, b.vec_id AS other FROM usable a JOIN usable b USING (label)
    WHERE a.vec_id <> b.vec_id AND list_cosine_similarity(a.vector, b.vector) >= 0.98
),{_build_components_sql("embeddings", "vec_id")}
SELECT vec_id, count(other) AS n_links, component_id, vec_id = component_id AS kept
FROM components LEFT JOIN links ON one = vec_id GROUP BY vec_id, component_id
"""
