"""DuckDB reference query that computes each page's expected archive record directly from the pages table."""

PAGE_RECORDS_SQL = """
WITH measured AS (
    SELECT page_id, url, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest
    FROM pages
), compared AS (
    SELECT *, min(page_id) OVER (PARTITION BY payload_digest) AS first_id,
        payload_bytes >= 100 AND page_id IS DISTINCT FROM first_id AS is_revisit
    FROM measured
)
SELECT page_id, payload_bytes, payload_digest, if(is_revisit, 'revisit', 'response') AS record_type,
    if(is_revisit, first_id, NULL) AS refers_to, coalesce(url, 'about:blank') AS url
FROM compared
"""
