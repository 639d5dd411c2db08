"""DuckDB reference implementations of selected queries, used for expected results in tests."""

URL_VERDICTS_SQL = """
WITH rules(verdict, host, path) AS (
    VALUES ('allow', 'org', '/'), ('block', 'example.org', '/es/'),
           ('block', 'example.org', '/en/1'), ('allow', 'com', '/fr/'), ('block', 'com', '/de/')
), parts AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, p.host, p.path, r.host || r.path AS rule, coalesce(r.verdict, 'allow') AS verdict
FROM parts p
LEFT JOIN rules r ON ends_with('.' || p.host, '.' || r.host) AND starts_with(p.path, r.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(r.host || r.path) DESC) = 1
"""

REPEATED_PASSAGES_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), windows AS (
    SELECT doc_id, place, word, count(*) OVER ahead = 35 AS is_whole,
           md5(array_to_string(list(word) OVER ahead, ' ')) AS digest
    FROM (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts)
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING)
), judged AS (
    SELECT doc_id, place, word,
           bool_or(is_repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) AS goes
    FROM (SELECT *, is_whole AND count(*) OVER (PARTITION BY digest) > 1 AS is_repeated
          FROM windows)
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (goes) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT goes), '')) AS kept_sha256
FROM texts LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
"""

ARCHIVED_RECORDS_SQL = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS digest,
           max(page_id) OVER (PARTITION BY coalesce(html, '')) AS response
    FROM pages
)
SELECT page_id, payload_bytes,
       array_to_string([
           'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[
               1 + ((('0x' || substr(digest, n // 4 * 5 + 1, 5))::INT >> 15 - n % 4 * 5) & 31)
           ] FOR n IN range(32)
       ], '') AS payload_digest,
       CASE WHEN page_id = response THEN 'response' ELSE 'revisit' END AS record_type,
       nullif(response, page_id) AS refers_to
FROM payloads
"""

BENCHMARK_CONTAINMENT_SQL = r"""
WITH texts AS (
    SELECT false AS is_item, doc_id AS id, text FROM documents
    UNION SELECT true, item_id, text FROM benchmark
), shingles AS (
    SELECT DISTINCT is_item, id, version,
           unnest([array_to_string(words[i:i + 4], ' ') FOR i IN range(1, len(words) - 3)]) AS run
    FROM (SELECT is_item, id, md5(text) AS version,
                 regexp_extract_all(lower(text), '[\pL\pM\pN]+') AS words FROM texts)
), items AS (
    SELECT *, count(*) OVER (PARTITION BY id, version) AS size FROM shingles WHERE is_item
), matches AS (
    SELECT d.id AS doc_id, i.id AS item_id, count(*) / i.size AS share
    FROM shingles d JOIN items i USING (run)
    WHERE NOT d.is_item
    GROUP BY d.id, i.id, i.version, i.size
    HAVING share >= 0.8
)
SELECT doc_id, count(share) > 0 AS contaminated, count(share) AS n_items,
       coalesce(max(share), 0) AS containment,
       coalesce(string_agg(item_id, ',' ORDER BY item_id), '') AS items
FROM documents LEFT JOIN matches USING (doc_id)
GROUP BY doc_id
"""
