"""DuckDB reference queries that the tests compare job output against."""

from tickertone.models.sql import rounded_probability_columns, scoring_subquery
from tickertone.news.sql import CLEANED, CURRENT_ARTICLES
from tickertone.posts.sql import RAW, IN_VALID_POLARITIES
from tickertone.search.sql import POST_COLUMNS, RESUME_POINTS, SEARCH_PAGES

WITHIN_LENGTH_LIMITS = (
    "coalesce(length(lang), 0) <= 15 AND coalesce(length(username), 0) <= 50"
)
LABELLED_COLUMNS = """
    tweet_id, created_at, tweet, model_label AS polarity, retweet_cnt, like_cnt, username,
    verified"""

_IS_RECENT = "created_at > '2024-01-29 00:00:00'"
_RUN_DATES = (
    "(SELECT run_id, timezone('UTC', run_at)::DATE AS run_date FROM search_runs)"
)

_CANDIDATES = f"""{SEARCH_PAGES}, {RAW},
candidates AS (
    SELECT run_id, found.page_no, pos, {POST_COLUMNS}, username, verified
    FROM found LEFT JOIN (
        SELECT * FROM listed
        QUALIFY row_number() OVER (PARTITION BY run_id, auth_id ORDER BY page_no, author_pos) = 1
    ) USING (run_id, auth_id)
    WHERE {WITHIN_LENGTH_LIMITS} AND run_id NOT IN (SELECT run_id FROM pages WHERE NOT good))"""

_SELECT_RAW_ROWS = f"""
SELECT (SELECT coalesce(max(id), 0) FROM raw_tweets)
           + row_number() OVER (ORDER BY run_id, page_no, pos) AS id,
       {POST_COLUMNS}, username, verified"""

_SELECT_LABELLED_ROWS = f"""
SELECT (SELECT coalesce(max(id), 0) FROM polar_tweets) + row_number() OVER (ORDER BY id) AS id,
       {LABELLED_COLUMNS}
FROM {scoring_subquery("chosen", "tweet", "social")}"""

PAGE_VERDICTS = f"""
WITH {SEARCH_PAGES}
SELECT run_id, page_no, status, n_landed,
       CASE WHEN status IS NULL THEN 'no_response' WHEN status <> 200 THEN 'bad_status'
            WHEN NOT good THEN 'bad_json' WHEN len(data) = 0 THEN 'empty' ELSE 'ok' END AS verdict,
       len(data)::INT AS n_posts, if(good, NULL, body) AS error_body
FROM pages"""

INGESTED_POSTS = f"WITH {_CANDIDATES} {_SELECT_RAW_ROWS} FROM candidates"

INGESTED_NEW_POSTS = f"""
WITH {_CANDIDATES} {_SELECT_RAW_ROWS}
FROM (SELECT * FROM candidates ANTI JOIN raw USING (tweet_id) WHERE tweet_id IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY tweet_id ORDER BY run_id, page_no, pos) = 1)"""

INGESTED_FIRST_PAGES = f"""
WITH {SEARCH_PAGES}
SELECT row_number() OVER (ORDER BY run_id, pos, author_pos) AS id, {POST_COLUMNS}, username,
       verified
FROM found LEFT JOIN listed USING (run_id, page_no, auth_id) WHERE page_no = 1 AND {WITHIN_LENGTH_LIMITS}"""

RECENT_LABELS = f"WITH {RAW}, chosen AS (SELECT * FROM raw WHERE {_IS_RECENT}) {_SELECT_LABELLED_ROWS}"

MISSING_LABELS = f"""
WITH {RAW},
chosen AS (
    SELECT * FROM current_raw
    ANTI JOIN (SELECT * FROM polar_tweets WHERE polarity {IN_VALID_POLARITIES}) USING (tweet_id)
    WHERE tweet IS NOT NULL)
{_SELECT_LABELLED_ROWS}"""

_ADDED_TODAY = f"""
added AS (
    {_SELECT_RAW_ROWS} FROM candidates JOIN {_RUN_DATES} USING (run_id)
    WHERE run_date = '2024-01-30')"""

DAILY_LABELS = f"""
WITH {_CANDIDATES}, {_ADDED_TODAY},
chosen AS (SELECT * FROM (FROM raw UNION ALL FROM added) WHERE {_IS_RECENT})
{_SELECT_LABELLED_ROWS}"""

# The inner CTEs shadow the stored tables of the same names.
DATABASE_LABELS = f"""
WITH fitting_raw AS (SELECT * FROM raw_tweets WHERE {WITHIN_LENGTH_LIMITS}),
     fitting_labels AS (SELECT * FROM polar_tweets WHERE coalesce(length(username), 0) <= 50)
SELECT * REPLACE (timezone('UTC', created_at) AS created_at) FROM fitting_labels
UNION ALL
FROM (WITH raw_tweets AS (FROM fitting_raw), polar_tweets AS (FROM fitting_labels)
      FROM ({DAILY_LABELS}))"""

NAMED_TABLES = f"""
WITH fitting_raw AS (SELECT * FROM raw_tweets WHERE {WITHIN_LENGTH_LIMITS})
SELECT table_name, id, tweet_id, created_at, tweet, lang, polarity, retweet_cnt, like_cnt, username,
       verified
FROM (SELECT 'polar_tweets' AS table_name, * FROM ({DATABASE_LABELS})
      UNION ALL BY NAME
      SELECT 'raw_tweets' AS table_name, *
      FROM (WITH raw_tweets AS (FROM fitting_raw)
            FROM (WITH {_CANDIDATES}, {_ADDED_TODAY} FROM raw UNION ALL FROM added)))"""

BACKFILLED_POSTS = f"""
WITH {_CANDIDATES}
SELECT row_number() OVER (ORDER BY run_date, run_id, page_no, pos) AS id, {POST_COLUMNS}, username,
       verified
FROM candidates JOIN {_RUN_DATES} USING (run_id)"""

_API_RESPONSES = """
answers AS (
    SELECT DISTINCT *, if(status = 200 AND json_type(TRY_CAST(body AS JSON)) = 'OBJECT',
                          TRY_CAST(body AS JSON) ->> '$.meta.next_token', NULL) AS next_token
    FROM search_answers),
asked AS (
    SELECT run_id, page_no, request_token, [request_token] AS sent FROM starts
    UNION ALL
    SELECT a.run_id, page_no + 1, next_token, list_append(sent, next_token)
    FROM asked a JOIN search_runs r ON r.run_id = a.run_id
    JOIN answers s ON s.run_id = a.run_id AND token = coalesce(request_token, '')
    WHERE all_results AND NOT list_contains(sent, next_token)),
paged AS (
    SELECT a.run_id, page_no, request_token, status, body
    FROM asked a
    LEFT JOIN answers s ON s.run_id = a.run_id AND token = coalesce(request_token, ''))"""

RESUMED_PAGES = f"""
WITH RECURSIVE
starts AS (
    SELECT run_id, next_page_no AS page_no, resume_token AS request_token FROM ({RESUME_POINTS})),
{_API_RESPONSES}
SELECT *, true AS is_new FROM paged
UNION ALL
SELECT DISTINCT run_id, r.page_no, r.request_token, status, body, false
FROM search_responses r JOIN starts USING (run_id) WHERE r.page_no < starts.page_no"""

SEARCHED_LABELS = f"""
WITH RECURSIVE
starts AS (
    SELECT run_id, 1::BIGINT AS page_no, NULL::TEXT AS request_token
    FROM {_RUN_DATES} WHERE run_date = '2024-01-30'),
{_API_RESPONSES},
no_posts AS (FROM raw_tweets LIMIT 0), no_labels AS (FROM polar_tweets LIMIT 0)
FROM (WITH search_responses AS (SELECT *, now() AS fetched_at FROM paged),
           raw_tweets AS (FROM no_posts), polar_tweets AS (FROM no_labels)
      FROM ({DAILY_LABELS}))"""

REPLAY_REPORT = f"""
WITH {_CANDIDATES},
replays(run_no, run_date) AS (
    VALUES (1, DATE '2024-01-28'), (2, DATE '2024-01-29'), (3, DATE '2024-01-30'),
           (4, DATE '2024-01-30')),
stored AS (
    SELECT 0 AS added_by, created_at, tweet FROM raw
    UNION ALL
    SELECT run_no, created_at, tweet
    FROM candidates JOIN {_RUN_DATES} USING (run_id) JOIN replays USING (run_date))
SELECT run_no, run_date, (SELECT count(*) FROM stored WHERE added_by = run_no) AS raw_added,
       count(added_by) AS labelled_added,
       count(*) FILTER (model_tone < 0) AS n_negative,
       count(*) FILTER (model_tone = 0) AS n_neutral,
       count(*) FILTER (model_tone > 0) AS n_positive,
       (SELECT count(*) FROM stored WHERE added_by <= run_no) AS raw_total,
       ((SELECT count(*) FROM polar_tweets) + sum(count(added_by)) OVER (ORDER BY run_no))::BIGINT
           AS labelled_total
FROM replays LEFT JOIN {scoring_subquery("stored", "tweet", "social")}
    ON added_by <= run_no AND created_at > run_date - INTERVAL 1 DAY
GROUP BY run_no, run_date"""

MERGED_ENGAGEMENT = f"""
WITH {SEARCH_PAGES}, {RAW},
sightings AS (
    SELECT * FROM (SELECT * REPLACE (signed_id AS tweet_id) FROM found) WHERE tweet_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY tweet_id ORDER BY fetched_at DESC, run_id DESC, page_no DESC, pos DESC) = 1)
SELECT tweet_id, if(id IS NULL, s.created_at, t.created_at) AS created_at,
       if(id IS NULL, s.tweet, t.tweet) AS tweet,
       coalesce(s.retweet_cnt, t.retweet_cnt) AS retweet_cnt,
       coalesce(s.like_cnt, t.like_cnt) AS like_cnt,
       CASE WHEN id IS NULL THEN 'inserted'
            WHEN coalesce(s.retweet_cnt, t.retweet_cnt) IS DISTINCT FROM t.retweet_cnt
              OR coalesce(s.like_cnt, t.like_cnt) IS DISTINCT FROM t.like_cnt THEN 'updated'
            ELSE 'unchanged' END AS action
FROM current_raw t FULL JOIN sightings s USING (tweet_id)"""

COMPACTED_POSTS = f"""
WITH {RAW}
SELECT *, min(id) OVER copies AS first_id, count(*) OVER copies AS n_copies,
       created_at::DATE AS created_date
FROM raw
WINDOW copies AS (PARTITION BY tweet_id, if(tweet_id IS NULL, id, NULL))
QUALIFY id = max(id) OVER copies"""

RECENT_DATABASE_POSTS = (
    f"WITH {RAW} SELECT * FROM raw WHERE {_IS_RECENT} AND {WITHIN_LENGTH_LIMITS}"
)

ARCHIVE_DAYS = r"""
WITH ranges AS (
    SELECT crawl_id, site,
           TRY_CAST(regexp_extract(coalesce(start_date, '2008-01-01'), '^\d{4}-\d\d-\d\d$') AS DATE)
               AS first_day,
           if(end_date IS NULL, timezone('UTC', requested_at)::DATE,
              TRY_CAST(regexp_extract(end_date, '^\d{4}-\d\d-\d\d$') AS DATE)) AS last_day
    FROM crawl_requests)
SELECT crawl_id, dt, (dt - DATE '1899-12-30')::INT AS serial,
       format('{}/archivelist/year-{},month-{},starttime-{}.cms', site, year(dt), month(dt), serial)
           AS url
FROM (SELECT *, first_day + unnest(range(last_day - first_day + 1))::INT AS dt
      FROM ranges WHERE first_day >= '2008-01-01')"""

CLEANED_ARTICLES = f"WITH {CLEANED} SELECT * FROM cleaned"

MERGED_ARTICLES = f"""
WITH {CLEANED}, {CURRENT_ARTICLES},
newest AS (SELECT * FROM cleaned QUALIFY result_id = max(result_id) OVER (PARTITION BY dt, href))
SELECT dt, href, coalesce(n.synopsis, t.synopsis) AS synopsis, coalesce(n.news, t.news) AS news,
       CASE WHEN article_id IS NULL THEN 'inserted' WHEN result_id IS NULL THEN 'unchanged'
            WHEN n.synopsis = t.synopsis AND n.news = t.news THEN 'unchanged'
            ELSE 'updated' END AS action
FROM current_articles t FULL JOIN newest n USING (dt, href)"""

CORPUS_TEXTS = "SELECT dt, href, synopsis, news FROM news_corpus"

LATEST_FETCHES = """
SELECT url, if(contains(url, '/archivelist/'), 'archive', 'article') AS kind, fetch_id,
       timezone('UTC', fetched_at) AS fetched_at, status, html,
       count(*) OVER (PARTITION BY url) AS n_fetches
FROM page_store QUALIFY fetch_id = max(fetch_id) OVER (PARTITION BY url)"""

TEXT_SCORES = f"""
WITH {RAW}
SELECT source, row_id, model_label AS label, {rounded_probability_columns("negative", "neutral", "positive")},
       if(model_text IS NULL, NULL, min(if(is_early, 1, 2)) OVER (PARTITION BY source, model_text))
           AS scored_in
FROM (SELECT 'post' AS source, id AS row_id, created_at < '2024-01-30' AS is_early, *
      FROM {scoring_subquery("raw", "tweet", "social")}
      UNION ALL BY NAME
      SELECT 'article' AS source, article_id AS row_id, dt < '2024-01-30' AS is_early, *
      FROM {scoring_subquery("news_corpus", "news", "finance")})"""
