"""Reference implementations of corpus queries in DuckDB SQL, for independent validation."""

ARCHIVED_PAGES_SQL = """
WITH payloads AS (
  SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
         sha256(coalesce(html, '')) AS payload_digest
  FROM pages),
linked AS (
  SELECT *, CASE WHEN payload_bytes >= 100
                 THEN nullif(min(page_id) OVER (PARTITION BY payload_digest), page_id)
            END AS refers_to
  FROM payloads)
SELECT page_id, payload_bytes, payload_digest,
       if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM linked
"""

SIMILAR_DOCUMENTS_SQL = r"""
WITH RECURSIVE split AS (
  SELECT doc_id, regexp_extract_all(
           translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
           '[^\x20\x09-\x0D]+') AS words
  FROM documents),
shingles AS (
  SELECT DISTINCT doc_id, unnest([array_to_string(words[i:i + 3], ' ')
                                  FOR i IN range(1, greatest(len(words) - 3, 1) + 1)]) AS shingle
  FROM split WHERE len(words) > 0),
sizes AS (
  SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY ALL),
shared AS (
  SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS n
  FROM shingles x JOIN shingles y ON x.shingle = y.shingle AND x.doc_id != y.doc_id GROUP BY ALL),
links AS (
  SELECT a, b FROM shared JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
  WHERE 100 * shared.n >= 85 * (x.n + y.n - shared.n)),
reached(doc_id, other) AS (
  SELECT doc_id, doc_id FROM documents
  UNION
  SELECT doc_id, b FROM reached JOIN links ON a = other)
SELECT doc_id, n AS n_shingles,
       (SELECT min(other) FROM reached WHERE reached.doc_id = sizes.doc_id) AS component_id,
       (SELECT count(*) FROM links WHERE a = doc_id) AS n_links
FROM sizes
"""

# Covers only the rule-based URL verdicts. The verdict is null when no rule matches.
URL_RULE_MATCHES_SQL = """
WITH rules(verdict, host, path) AS (
  VALUES ('block', 'net', '/'), ('allow', 'example.net', '/en/'),
         ('block', 'example.com', '/de/'), ('allow', 'org', '/fr/')),
parts AS (
  SELECT page_id,
         translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                   'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
         regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
  FROM pages)
SELECT page_id, parts.host, parts.path, rules.host || rules.path AS rule, verdict
FROM parts LEFT JOIN rules
  ON ends_with('.' || parts.host, '.' || rules.host) AND starts_with(parts.path, rules.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""

# Ground truth for the approximate nearest neighbour search: its result at a recall of 1.
EXACT_NEIGHBOURS_SQL = """
WITH usable AS MATERIALIZED (
  SELECT vec_id, embedding::DOUBLE[] AS vector FROM embeddings
  WHERE list_bool_and([coalesce(isfinite(x), false) FOR x IN embedding])
    AND list_bool_or([x != 0 FOR x IN embedding]))
SELECT q.vec_id AS query_id, c.vec_id
FROM usable q JOIN usable c ON q.vec_id != c.vec_id
WHERE q.vec_id % 50 = 0
QUALIFY row_number() OVER (
  PARTITION BY q.vec_id ORDER BY list_cosine_similarity(q.vector, c.vector) DESC, c.vec_id) <= 5
"""
