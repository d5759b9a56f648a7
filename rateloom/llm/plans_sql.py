"""DuckDB reference queries for the corpus plans. Outputs not expressible in SQL are tested by brute force."""

EMBEDDING_DUPLICATES = """
WITH RECURSIVE usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE list_bool_and([coalesce(isfinite(x), false) FOR x IN embedding])
        AND list_bool_or([x <> 0 FOR x IN embedding])),
links AS (
    SELECT one.vec_id, other.vec_id AS other_id FROM usable one JOIN usable other ON len(one.vector) = len(other.vector)
    WHERE one.vec_id <> other.vec_id AND list_cosine_similarity(one.vector, other.vector) >= 0.95),
reach(vec_id, reached) AS (
    SELECT vec_id, vec_id FROM embeddings
    UNION SELECT reach.vec_id, other_id FROM reach JOIN links ON links.vec_id = reached)
SELECT vec_id, (SELECT count(*) FROM links WHERE links.vec_id = reach.vec_id) AS n_links,
    min(reached) AS component_id, vec_id = min(reached) AS kept
FROM reach GROUP BY vec_id"""

# Covers only the URL verdict columns determined by the listed rules.
LISTED_URL_RULES = """
WITH rules(rule_host, rule_path) AS (
    VALUES ('org', '/'), ('example.org', '/es/'), ('example.org', '/en/1'), ('com', '/fr/'), ('com', '/de/')),
parts AS (
    SELECT page_id, translate(part[1], 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
        part[2] AS path
    FROM (SELECT *, [regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1)] AS part FROM pages))
SELECT page_id, host, path, arg_max(rule_host || rule_path, length(rule_host || rule_path)) AS rule
FROM parts LEFT JOIN rules ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
GROUP BY ALL"""
