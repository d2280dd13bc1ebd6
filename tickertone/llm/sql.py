"""DuckDB SQL reference implementations of selected corpus queries, used as test oracles."""

from string import ascii_lowercase, ascii_uppercase

REPEATED_PASSAGES = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents),
windows AS (
    SELECT doc_id, place, word, string_agg(word, ' ') OVER ahead AS passage,
           count(*) OVER ahead = 20 AS is_whole
    FROM (SELECT doc_id, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM texts)
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)),
judged AS (
    SELECT *, is_whole AND row_number() OVER (PARTITION BY passage ORDER BY doc_id, place) > 1
                  AS repeats
    FROM windows),
marked AS (
    SELECT *, bool_or(repeats) OVER (along ROWS 19 PRECEDING) AS removed,
           bool_or(repeats) OVER (along ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING) AS continues
    FROM judged WINDOW along AS (PARTITION BY doc_id ORDER BY place))
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), ''))
           AS kept_sha256,
       count(*) FILTER (removed AND continues IS NOT TRUE) AS n_spans
FROM (SELECT doc_id FROM documents) LEFT JOIN marked USING (doc_id) GROUP BY doc_id"""

NEAR_DUPLICATE_GROUPS = rf"""
WITH RECURSIVE texts AS (
    SELECT doc_id,
           regexp_extract_all(translate(text, '{ascii_uppercase}', '{ascii_lowercase}'),
                              '[^\x20\x09-\x0D]+') AS words
    FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER ahead AS shingle
    FROM (SELECT doc_id, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM texts)
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY place = 1 OR count(*) OVER ahead = 5),
sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM (SELECT doc_id FROM documents) LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
links AS (
    SELECT one, other, n_both = a.n_shingles AND n_both = b.n_shingles AS is_equal
    FROM (SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n_both
          FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL)
    JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * n_both >= 80 * (a.n_shingles + b.n_shingles - n_both)),
reached(doc_id, member) AS (
    SELECT doc_id, doc_id FROM sizes
    UNION
    SELECT doc_id, other FROM reached JOIN links ON one = member)
SELECT doc_id, n_shingles,
       (SELECT min(member) FROM reached WHERE doc_id = s.doc_id) AS component_id,
       coalesce((SELECT min(other) FROM links WHERE one = doc_id AND is_equal), doc_id) AS class_id
FROM sizes s"""

ARCHIVED_PAGES = """
SELECT page_id, payload_bytes, payload_digest,
       if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM (SELECT page_id, strlen(payload) AS payload_bytes, sha256(payload) AS payload_digest,
             if(payload_bytes < 100, NULL,
                nullif(min(page_id) OVER (PARTITION BY payload), page_id)) AS refers_to
      FROM (SELECT page_id, coalesce(html, '') AS payload FROM pages))"""

FILTER_EFFECTS = r"""
WITH RECURSIVE letters AS (SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS letter),
orders(filter_order) AS (
    SELECT ''
    UNION ALL
    SELECT filter_order || letter FROM orders JOIN letters ON NOT contains(filter_order, letter)),
steps AS (
    SELECT filter_order, step::INT AS step, filter_order[step] AS letter,
           string_split(filter_order, '')[:step - 1] AS earlier
    FROM orders, range(1, 6) AS numbers(step) WHERE length(filter_order) = 5),
texts AS (
    SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents),
judged AS (
    SELECT part, quality = 1 AS is_good, toxic = 1 AS is_toxic, list_distinct([
        if(len(words) < 50, 'A', NULL),
        if(100 * len(list_distinct(words)) < 65 * len(words), 'B', NULL),
        if(100 * len(regexp_extract_all(body, '[A-Z]')) > 5 * length(body), 'C', NULL),
        if(regexp_matches(body, '[#$%&*|]'), 'D', NULL),
        if(doc_id > min(doc_id) OVER (PARTITION BY body), 'E', NULL)]) AS failed
    FROM texts LEFT JOIN labels USING (doc_id))
SELECT part, filter_order, step, count(*) FILTER (NOT fails AND NOT is_gone) AS kept,
       count(*) FILTER (fails AND NOT is_gone) AS removed,
       count(*) FILTER (fails AND is_gone) AS redundant,
       count(*) FILTER (failed = [letter]) AS unique_fails,
       count(*) FILTER (fails AND NOT is_gone AND is_good) AS good_lost,
       count(*) FILTER (fails AND NOT is_gone AND is_toxic) AS toxic_lost,
       (sum(removed) OVER (PARTITION BY part, letter))::BIGINT AS shapley
FROM (SELECT *, list_contains(failed, letter) AS fails, list_has_any(failed, earlier) AS is_gone
      FROM judged, steps)
GROUP BY part, filter_order, step, letter"""
