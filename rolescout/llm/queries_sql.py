"""Brute-force DuckDB reference queries for the benchmark contamination and n-gram Jaccard jobs."""

_SHINGLES = r"""
SELECT DISTINCT id,
       unnest(list_transform(range(1, len(words) - 3), lambda i: array_to_string(words[i:i + 4], ' '))) AS shingle
FROM (SELECT {key} AS id, regexp_extract_all(lower(text), '[\pL\pM\pN]+') AS words FROM {table})
"""

BENCHMARK_CONTAMINATION = f"""
WITH held AS ({_SHINGLES.format(key="doc_id", table="documents")}),
wanted AS (
    SELECT *, count(*) OVER (PARTITION BY id) AS size FROM ({_SHINGLES.format(key="item_id", table="benchmark")})
),
leaks AS (
    SELECT held.id AS doc_id, count(*) / size AS containment
    FROM held JOIN wanted USING (shingle)
    GROUP BY held.id, wanted.id, size
    HAVING containment >= 0.8
)
SELECT doc_id, count(containment) > 0 AS contaminated, count(containment) AS n_items,
       coalesce(max(containment), 0) AS containment
FROM documents LEFT JOIN leaks USING (doc_id)
GROUP BY doc_id
"""

NGRAM_JACCARD_CLASSES = rf"""
WITH RECURSIVE held AS (
    {_SHINGLES.format(key="doc_id", table="documents")}
    UNION ALL
    SELECT doc_id, CASE WHEN len(words) > 0 THEN array_to_string(words, ' ') ELSE coalesce(text, '') END
    FROM (SELECT doc_id, text, regexp_extract_all(lower(text), '[\pL\pM\pN]+') AS words FROM documents)
    WHERE coalesce(len(words), 0) < 5
),
sized AS (SELECT *, count(*) OVER (PARTITION BY id) AS size FROM held),
links AS (
    SELECT a.id AS doc_id, b.id AS partner
    FROM sized a JOIN sized b USING (shingle)
    GROUP BY a.id, b.id, a.size, b.size
    HAVING count(*) / (a.size + b.size - count(*)) >= 0.8
),
reached AS (
    SELECT doc_id, partner FROM links
    UNION
    SELECT reached.doc_id, links.partner FROM reached JOIN links ON links.doc_id = reached.partner
)
SELECT doc_id, class_id, n_links
FROM (SELECT doc_id, min(partner) AS class_id FROM reached GROUP BY doc_id)
JOIN (SELECT doc_id, count(*) - 1 AS n_links FROM links GROUP BY doc_id) USING (doc_id)
"""
