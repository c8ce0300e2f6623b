"""DuckDB equivalents of the queries in `ratewood.llm.queries` that can be expressed in SQL."""

from string import ascii_lowercase, ascii_uppercase

EXACT_DUPLICATES_SQL = f"""
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = keep_id AS kept, sha256(content) AS text_sha256
FROM (SELECT doc_id,
             translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}') AS content
      FROM documents)
WINDOW copies AS (PARTITION BY content)
"""
