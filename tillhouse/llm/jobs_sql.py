"""DuckDB reference queries for the jobs that can be expressed in SQL."""

EXACT_DUPLICATE_GROUPS = r"""
WITH texts AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS text FROM documents
)
SELECT doc_id, min(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size,
    row_number() OVER (PARTITION BY text ORDER BY doc_id NULLS LAST) = 1 AS kept, sha256(text) AS text_sha256
FROM texts WINDOW equal AS (PARTITION BY text)
"""

ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id, strlen(html) AS payload_bytes, sha256(html) AS payload_digest,
        min(page_id) OVER (PARTITION BY html) AS first_id,
        strlen(html) >= 100 AND row_number() OVER (PARTITION BY html ORDER BY page_id NULLS LAST) > 1 AS revisits
    FROM (SELECT DISTINCT page_id, url, coalesce(html, '') AS html FROM pages)
)
SELECT page_id, payload_bytes, payload_digest, IF(revisits, 'revisit', 'response') AS record_type,
    IF(revisits, first_id, NULL) AS refers_to
FROM payloads
"""
