"""DuckDB SQL that clusters near-duplicate embeddings by comparing all pairs. Suitable for small tables only."""

EMBEDDING_CLASSES_SQL = """
WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, vec_id, label, embedding::DOUBLE[] AS vector FROM embeddings
), usable AS (
    FROM numbered
    WHERE len([x FOR x IN vector IF isfinite(x)]) = len(vector) AND len([x FOR x IN vector IF x != 0]) > 0
), links AS MATERIALIZED (
    SELECT a.row_no, b.row_no AS partner
    FROM usable a JOIN usable b ON a.label = b.label AND a.row_no != b.row_no
    WHERE CASE WHEN len(a.vector) = len(b.vector) THEN list_cosine_similarity(a.vector, b.vector) >= 0.98 END
), reached(row_no, id) AS (
    SELECT row_no, vec_id FROM numbered
    UNION
    SELECT partner, id FROM reached JOIN links USING (row_no)
)
SELECT vec_id, coalesce(n_links, 0) AS n_links, component_id, coalesce(vec_id = component_id, false) AS kept
FROM numbered
JOIN (SELECT row_no, min(id) AS component_id FROM reached GROUP BY row_no) USING (row_no)
LEFT JOIN (SELECT row_no, count(*) AS n_links FROM links GROUP BY row_no) USING (row_no)
"""
