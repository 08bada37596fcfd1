"""DuckDB reference queries for the corpus jobs expressible in SQL. Tests compare job output against them."""

from string import ascii_lowercase, ascii_uppercase

_TEXTS = "(SELECT doc_id, coalesce(text, '') AS text FROM documents)"
_STRIPPED_LINE = r"regexp_replace(line, '^[ \x09-\x0D]+|[ \x09-\x0D]+$', '', 'g')"


def _ascii_lower_sql(expr: str) -> str:
    return f"translate({expr}, '{ascii_uppercase}', '{ascii_lowercase}')"


LINE_DEDUP_SQL = rf"""
WITH lines AS (
    SELECT doc_id, line, position, {_ascii_lower_sql(_STRIPPED_LINE)} AS key
    FROM (
        SELECT doc_id, unnest(parts) AS line, unnest(range(len(parts))) AS position
        FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM {_TEXTS})
    )
), common AS (
    SELECT key, true AS is_common FROM lines WHERE key <> '' GROUP BY key HAVING count(DISTINCT doc_id) >= 10
)
SELECT doc_id, count(*) AS n_lines, count(is_common) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (is_common IS NULL), '')) AS kept_sha256
FROM lines LEFT JOIN common USING (key) GROUP BY doc_id
"""

EXACT_DEDUP_SQL = f"""
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size, doc_id = keep_id AS kept,
    sha256(text) AS text_sha256
FROM {_TEXTS} WINDOW copies AS (PARTITION BY text)
"""

JACCARD_LINK_COUNTS_SQL = rf"""
WITH RECURSIVE shingles AS (
    SELECT DISTINCT doc_id, unnest([words[i:i + 3] FOR i IN range(1, greatest(len(words) - 2, 2))]) AS shingle
    FROM (SELECT doc_id, regexp_extract_all({_ascii_lower_sql("text")}, '[^ \x09-\x0D]+') AS words FROM {_TEXTS})
    WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS size FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), links AS (
    SELECT one, other
    FROM (
        SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
        FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id GROUP BY ALL
    ) JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 85 * (a.size + b.size - shared)
), reached (doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, links.other FROM reached JOIN links ON one = reached.other
)
SELECT doc_id, size AS n_shingles, min(other) AS component_id,
    (SELECT count(*) FROM links WHERE one = doc_id) AS n_links
FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, size
"""

JACCARD_COMPONENTS_SQL = f"SELECT * EXCLUDE (n_links) FROM ({JACCARD_LINK_COUNTS_SQL})"
