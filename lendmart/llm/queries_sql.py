"""DuckDB equivalents of the queries in :mod:`lendmart.llm.queries` that can be expressed in SQL."""

EXACT_COPIES = """
WITH texts AS (SELECT doc_id, coalesce(text, '') AS text FROM documents)
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = max(doc_id) OVER copies AS kept, sha256(text) AS text_sha256
FROM texts
WINDOW copies AS (PARTITION BY text)
"""

ARCHIVED_PAGES = """
WITH payloads AS (SELECT page_id, coalesce(html, '') AS html FROM pages),
held AS (
    SELECT *, CASE WHEN strlen(html) >= 1000 THEN nullif(max(page_id) OVER (PARTITION BY html), page_id) END AS holder
    FROM payloads
)
SELECT page_id, strlen(html) AS payload_bytes, sha1(html) AS payload_digest,
       CASE WHEN holder IS NULL THEN 'response' ELSE 'revisit' END AS record_type, holder AS refers_to
FROM held
"""
