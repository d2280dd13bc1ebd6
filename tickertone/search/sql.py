"""DuckDB SQL reference implementations of the search queries, used to verify results in tests."""

from tickertone.models.sql import scoring_subquery

# Shared CTEs: deduplicated `pages`, their posts (`found`) and their author records (`listed`).
SEARCH_PAGES = r"""
pages AS (
    SELECT * REPLACE (timezone('UTC', fetched_at) AS fetched_at),
           coalesce(status = 200 AND json_type(TRY_CAST(body AS JSON)) = 'OBJECT', false) AS good,
           if(good, TRY_CAST(body AS JSON), NULL) AS doc,
           json_extract(doc, '$.data[*]') AS data,
           json_extract(doc, '$.includes.users[*]') AS users,
           json_extract_string(doc, '$.meta.next_token') AS next_token
    FROM (SELECT *, count(*) AS n_landed FROM search_responses GROUP BY ALL)),
found AS (
    SELECT *, post ->> 'id' AS id_text, post ->> 'author_id' AS auth_id,
           post ->> 'created_at' AS time_text, post ->> 'text' AS tweet, post ->> 'lang' AS lang,
           nullif((post -> '$.public_metrics.retweet_count')::TEXT, 'null') AS retweet_text,
           nullif((post -> '$.public_metrics.like_count')::TEXT, 'null') AS like_text,
           TRY_CAST(regexp_extract(id_text, '^-?\d+$') AS BIGINT) AS signed_id,
           TRY_CAST(regexp_extract(id_text, '^\d+$') AS BIGINT) AS tweet_id,
           date_trunc('second', timezone('UTC', TRY_CAST(
               regexp_extract(time_text, '^[\d-]{10}T[\d:.]+(Z|[+-][\d:]+)$') AS TIMESTAMPTZ)))
               AS created_at,
           TRY_CAST(regexp_extract(retweet_text, '^-?\d+$') AS INT) AS retweet_cnt,
           TRY_CAST(regexp_extract(like_text, '^-?\d+$') AS INT) AS like_cnt
    FROM (SELECT run_id, page_no, fetched_at, (generate_subscripts(data, 1) - 1)::INT AS pos,
                 unnest(data) AS post FROM pages)),
listed AS (
    SELECT run_id, page_no, fetched_at, author_pos, author ->> 'id' AS auth_id,
           author ->> 'username' AS username, TRY_CAST(author ->> 'verified' AS BOOLEAN) AS verified
    FROM (SELECT *, (generate_subscripts(users, 1) - 1)::INT AS author_pos, unnest(users) AS author
          FROM pages)
    WHERE auth_id IS NOT NULL)"""

POST_COLUMNS = "tweet_id, created_at, tweet, lang, retweet_cnt, like_cnt"

PAGE_POSTS = f"""
WITH {SEARCH_PAGES} SELECT run_id, page_no, pos, fetched_at, auth_id, {POST_COLUMNS} FROM found"""

PAGE_AUTHORS = f"WITH {SEARCH_PAGES} SELECT * FROM listed"

FIRST_SEEN_AUTHORS = f"""
WITH {SEARCH_PAGES}
SELECT run_id, auth_id, username, verified, page_no AS first_page_no,
       count(*) OVER (PARTITION BY run_id, auth_id) AS n_entries
FROM listed
QUALIFY row_number() OVER (PARTITION BY run_id, auth_id ORDER BY page_no, author_pos) = 1"""

AUTHOR_HISTORY = f"""
WITH {SEARCH_PAGES},
ordered AS (
    SELECT *, row_number() OVER along AS place,
           place = 1 OR username IS DISTINCT FROM lag(username) OVER along
                     OR verified IS DISTINCT FROM lag(verified) OVER along AS starts
    FROM listed
    WINDOW along AS (PARTITION BY auth_id ORDER BY fetched_at, run_id, page_no, author_pos)),
versions AS (
    SELECT auth_id, version_no, username, verified, min(fetched_at) AS valid_from, count(*) AS n
    FROM (SELECT *, count(*) FILTER (starts) OVER (PARTITION BY auth_id ORDER BY place)
                        AS version_no
          FROM ordered)
    GROUP BY ALL)
SELECT * EXCLUDE (n), lead(valid_from) OVER (PARTITION BY auth_id ORDER BY version_no) AS valid_to,
       n AS n_entries
FROM versions"""

ENGAGED_SEARCH_POSTS = f"""
WITH {SEARCH_PAGES}
SELECT run_id, {POST_COLUMNS}, username, verified
FROM found LEFT JOIN listed USING (run_id, auth_id)
WHERE (verified OR like_cnt >= 20) AND run_id NOT IN (SELECT run_id FROM pages WHERE NOT good)"""

FIELD_VALIDATION_ERRORS = f"""
WITH {SEARCH_PAGES},
checks AS (
    SELECT run_id, page_no, pos,
           unnest(['id', 'author_id', 'created_at', 'text', 'lang', 'retweet_count', 'like_count'])
               AS field,
           unnest([id_text, auth_id, time_text, tweet, lang, retweet_text, like_text]) AS given,
           unnest([tweet_id IS NULL, known IS NULL, created_at IS NULL, false, length(lang) > 15,
                   retweet_cnt IS NULL, like_cnt IS NULL]) AS faulty
    FROM found
    LEFT JOIN (SELECT DISTINCT run_id, auth_id, true AS known FROM listed) USING (run_id, auth_id))
SELECT run_id, page_no, pos, field,
       CASE WHEN given IS NULL THEN 'missing' WHEN field = 'author_id' THEN 'unlisted'
            WHEN field = 'lang' THEN 'too_long' ELSE 'unreadable' END AS problem
FROM checks WHERE given IS NULL OR faulty"""

REQUEST_URLS = f"""
WITH {SEARCH_PAGES},
requests AS (
    SELECT *, 1::BIGINT AS page_no, '' AS cursor FROM search_runs
    UNION ALL
    SELECT search_runs.*, page_no + 1, '&pagination_token=' || next_token
    FROM search_runs JOIN pages USING (run_id) WHERE all_results AND next_token IS NOT NULL)
SELECT run_id, page_no, timezone('UTC', run_at)::DATE AS run_date,
       strftime(timezone('UTC', run_at) - INTERVAL 24 HOUR, '%Y-%m-%dT%H:%M:%S.000Z') AS start_time,
       'https://search.example/recent?query=' || url_encode(query_text) || '&start_time='
       || start_time || '&max_results=10' || cursor
       || '&tweet.fields=context_annotations,created_at,lang,public_metrics'
       || '&expansions=author_id&user.fields=verified' AS url
FROM requests"""

RUN_COUNTS = f"""
WITH {SEARCH_PAGES}
SELECT run_id,
       (SELECT count(*) FROM pages WHERE run_id = r.run_id) AS n_pages,
       (SELECT count(*) FROM pages WHERE run_id = r.run_id AND NOT good) AS n_bad_pages,
       (SELECT count(*) FROM found WHERE run_id = r.run_id) AS n_posts,
       (SELECT count(DISTINCT id_text) FROM found WHERE run_id = r.run_id) AS n_distinct_posts,
       (SELECT coalesce(sum(len(users)), 0)::BIGINT FROM pages WHERE run_id = r.run_id)
           AS n_author_entries,
       (SELECT count(DISTINCT auth_id) FROM listed WHERE run_id = r.run_id) AS n_authors
FROM search_runs r"""

RESUME_POINTS = f"""
WITH {SEARCH_PAGES},
unbroken AS (
    SELECT * FROM pages WHERE good AND page_no >= 1
    QUALIFY page_no = row_number() OVER (PARTITION BY run_id ORDER BY page_no)),
progress AS (
    SELECT run_id, all_results, count(page_no) + 1 AS next_page_no,
           last(next_token ORDER BY page_no) AS resume_token,
           coalesce(sum(len(data)), 0)::BIGINT AS n_posts_done
    FROM search_runs LEFT JOIN unbroken USING (run_id) GROUP BY ALL)
SELECT p.run_id, next_page_no, resume_token, if(good IS NULL, 'missing', 'failed') AS reason,
       n_posts_done
FROM progress p LEFT JOIN pages ON pages.run_id = p.run_id AND page_no = next_page_no
WHERE next_page_no = 1 OR (all_results AND resume_token IS NOT NULL)"""

CURSOR_HOPS = f"""
WITH RECURSIVE {SEARCH_PAGES},
sized AS (
    SELECT run_id, page_no, request_token, next_token, count(*) OVER (PARTITION BY run_id) AS size
    FROM pages),
walks AS (
    SELECT run_id, page_no, next_token, 0 AS hops FROM sized WHERE request_token IS NULL
    UNION
    SELECT p.run_id, p.page_no, p.next_token, hops + 1
    FROM walks w JOIN sized p ON p.run_id = w.run_id AND p.request_token = w.next_token
    WHERE hops < size)
SELECT run_id, page_no,
       (SELECT min(hops) FROM walks WHERE run_id = p.run_id AND page_no = p.page_no) AS hops,
       next_token IS NOT NULL AND NOT EXISTS (
           SELECT * FROM sized WHERE run_id = p.run_id AND request_token = p.next_token) AS dangling
FROM sized p"""

LIKE_GROWTH = f"""
WITH {SEARCH_PAGES},
moments AS (
    SELECT signed_id AS tweet_id, fetched_at, max(like_cnt) AS likes FROM found
    WHERE signed_id IS NOT NULL AND like_cnt IS NOT NULL GROUP BY ALL)
SELECT tweet_id, count(*) AS n_sightings, min(fetched_at) AS first_seen_at,
       max(fetched_at) AS last_seen_at, arg_min(likes, fetched_at) AS first_likes,
       arg_max(likes, fetched_at) AS last_likes,
       (last_likes::BIGINT - first_likes) / (epoch(last_seen_at - first_seen_at) / 3600)
           AS likes_per_hour
FROM moments GROUP BY tweet_id HAVING count(*) >= 2"""

TOPIC_SENTIMENT = f"""
WITH {SEARCH_PAGES},
firsts AS (
    SELECT * FROM found WHERE id_text IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id_text ORDER BY run_id, page_no, pos) = 1),
annotations AS (
    SELECT id_text, model_tone, unnest(json_extract(post, '$.context_annotations[*].entity')) AS e
    FROM {scoring_subquery("firsts", "tweet", "social")} WHERE tweet IS NOT NULL)
SELECT e ->> 'id' AS entity_id, min(e ->> 'name') AS entity_name,
       count(DISTINCT id_text) AS n_posts,
       count(DISTINCT id_text) FILTER (model_tone < 0) AS n_negative,
       count(DISTINCT id_text) FILTER (model_tone > 0) AS n_positive,
       (n_positive - n_negative) / n_posts AS net
FROM annotations WHERE entity_id IS NOT NULL GROUP BY entity_id"""
