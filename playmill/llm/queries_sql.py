"""DuckDB reference queries for the parts of :mod:`playmill.llm.queries` expressible in SQL."""

from string import ascii_lowercase, ascii_uppercase

from playmill.llm.queries import URL_RULES

_WORDS = rf"""regexp_extract_all(
    translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}'), '[^\x20\x09-\x0D]+')"""

EXACT_DEDUP = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
    row_number() OVER (same ORDER BY doc_id DESC NULLS LAST) = 1 AS kept,
    sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same AS (PARTITION BY coalesce(text, ''))"""

# Language model output, excluding the trigram model's score.
BASE_SCORES = f"""
WITH RECURSIVE checksums(doc_id, bit, crc) AS (
    SELECT doc_id, 0, 4294967295::BIGINT FROM documents
    UNION ALL
    SELECT doc_id, bit + 1, xor(crc >> 1, 3988292384
        * (xor(crc, ascii((doc_id::VARCHAR)[bit // 8 + 1]) >> (bit % 8)) & 1))
    FROM checksums WHERE bit < 8 * length(doc_id::VARCHAR)),
tokens AS (
    SELECT doc_id, xor(crc, 4294967295) % 10 = 0 AS held_out, unnest({_WORDS} || [' ']) AS token
    FROM documents JOIN checksums USING (doc_id) WHERE bit = 8 * length(doc_id::VARCHAR)),
counts AS (SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token),
totals AS (SELECT coalesce(sum(c), 0)::BIGINT AS n, count(*) AS v FROM counts)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, n AS train_tokens,
    sum(log10((coalesce(c, 0) + 0.1) / (n + 0.1 * (v + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY doc_id, held_out, n"""

# Substring deduplication output, excluding the digest of the retained bytes.
REMOVED_BYTES = """
WITH texts AS (
    SELECT doc_id, strlen(coalesce(text, '')) AS n_bytes, hex(encode(text)) AS digits
    FROM documents),
repeats AS (
    SELECT doc_id, start
    FROM (SELECT doc_id, digits, unnest(range(n_bytes - 399)) AS start FROM texts)
    QUALIFY count(*) OVER (PARTITION BY md5(substring(digits, 2 * start + 1, 800))) > 1),
steps AS (
    SELECT doc_id,
        coalesce(start - lag(start) OVER (PARTITION BY doc_id ORDER BY start), 401) AS step
    FROM repeats)
SELECT doc_id, n_bytes, coalesce(sum(least(step, 400)) FILTER (step > 0), 0)::BIGINT AS n_removed,
    count(*) FILTER (step > 400) AS n_spans
FROM texts LEFT JOIN steps USING (doc_id)
GROUP BY doc_id, n_bytes"""

NEAR_DEDUP = f"""
WITH RECURSIVE sets AS (
    SELECT doc_id, list_distinct([array_to_string(words[i + 1:i + 3], ' ')
        FOR i IN range(greatest(len(words) - 2, sign(len(words))))]) AS shingles
    FROM (SELECT doc_id, {_WORDS} AS words FROM documents)),
members AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS MATERIALIZED (
    SELECT a.doc_id AS one, b.doc_id AS other
    FROM members a JOIN members b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))),
reach(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM sets
    UNION
    SELECT doc_id, other FROM reach JOIN links ON reached = one)
SELECT doc_id, any_value(len(shingles)) AS n_shingles, min(reached) AS component_id,
    doc_id = min(reached) AS kept
FROM sets JOIN reach USING (doc_id)
GROUP BY doc_id"""

URL_VERDICTS = f"""
WITH rules(rule_host, rule_path, verdict) AS (VALUES {", ".join(map(str, URL_RULES))}),
parts AS MATERIALIZED (
    SELECT row_number() OVER () AS page_row, page_id,
        translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
            '{ascii_uppercase}', '{ascii_lowercase}') AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages)
SELECT page_id, host, path, rule_host || rule_path AS "rule", coalesce(verdict, 'allow') AS verdict
FROM parts LEFT JOIN rules
    ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY page_row ORDER BY length("rule") DESC) = 1"""
