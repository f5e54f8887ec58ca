"""DuckDB reference implementations for independently validating the queries that can be expressed in SQL."""

URL_VERDICTS = """
WITH rules(verdict, host, path) AS (
    VALUES ('allow', 'org', '/'), ('block', 'example.org', '/es/'), ('block', 'example.org', '/en/1'),
           ('allow', 'com', '/fr/'), ('block', 'com', '/de/')
), parsed AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, p.host, p.path, r.host || r.path AS rule, coalesce(r.verdict, 'allow') AS verdict
FROM parsed p
LEFT JOIN rules r ON ends_with('.' || p.host, '.' || r.host) AND starts_with(p.path, r.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(r.host || r.path) DESC) = 1
"""

ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS payload_digest,
           max(page_id) OVER (PARTITION BY coalesce(html, '')) AS last_id
    FROM pages
)
SELECT page_id, payload_bytes, payload_digest,
       CASE WHEN payload_bytes >= 1000 AND page_id < last_id THEN 'revisit' ELSE 'response' END AS record_type,
       CASE WHEN record_type = 'revisit' THEN last_id END AS refers_to
FROM payloads
"""

BENCHMARK_LEAKS = r"""
WITH items AS (
    SELECT DISTINCT item_id, regexp_extract_all(lower(text), '[\pL\pM\pN]+') AS words, least(len(words), 5) AS width
    FROM benchmark WHERE len(words) > 0
), wanted AS (
    SELECT DISTINCT item_id, words,
           unnest([array_to_string(words[i : i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)]) AS shingle
    FROM items
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY item_id, words) AS n_item_shingles FROM wanted
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM (SELECT doc_id, regexp_extract_all(lower(text), '[\pL\pM\pN]+') AS words FROM documents)
), found AS (
    SELECT DISTINCT doc_id, array_to_string(ahead[:width], ' ') AS shingle
    FROM (
        SELECT doc_id,
               list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS ahead
        FROM placed
    ), (SELECT DISTINCT width FROM items)
)
SELECT DISTINCT doc_id, item_id, n_item_shingles, count(*) AS n_shared, n_shared / n_item_shingles AS containment
FROM found JOIN sized USING (shingle)
GROUP BY doc_id, item_id, words, n_item_shingles
HAVING 5 * n_shared >= 4 * n_item_shingles
"""
