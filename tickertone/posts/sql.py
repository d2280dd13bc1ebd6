"""DuckDB reference SQL for the post queries, used to compute expected results in tests."""

from tickertone.models.sql import rounded_probability_columns, scoring_subquery

TIER = """
    CASE WHEN verified AND like_cnt >= 10 THEN 'primary' WHEN like_cnt >= 100 THEN 'reserve' END"""
IN_VALID_POLARITIES = "IN ('negative', 'neutral', 'positive')"

# CTEs that convert each table's timestamps to UTC and select the latest row per post.
RAW = """
raw AS (SELECT * REPLACE (timezone('UTC', created_at) AS created_at) FROM raw_tweets),
current_raw AS (
    SELECT * FROM raw WHERE tweet_id IS NOT NULL
    QUALIFY id = max(id) OVER (PARTITION BY tweet_id))"""

LABELLED = f"""
labelled AS (SELECT * REPLACE (timezone('UTC', created_at) AS created_at) FROM polar_tweets),
posts AS (
    SELECT *, created_at::DATE AS day,
           (polarity = 'positive')::INT - (polarity = 'negative')::INT AS tone
    FROM labelled WHERE tweet_id IS NOT NULL
    QUALIFY id = max(id) OVER (PARTITION BY tweet_id)
        AND created_at IS NOT NULL AND polarity {IN_VALID_POLARITIES})"""

_SCRAPED = f"""
scraped AS (
    SELECT *, {TIER} AS tier, row_number() OVER (PARTITION BY scan_id ORDER BY seq) <= 1000 AS seen
    FROM (SELECT * EXCLUDE (author) REPLACE (timezone('UTC', posted_at) AS posted_at),
                 author.username, author.verified
          FROM scraped_posts)),
matches AS (
    SELECT * FROM scraped WHERE lang = 'en' AND retweet_of IS NULL
        AND regexp_matches(content, '[Ss]&[Pp]500'))"""

MASKED_TEXTS = """
SELECT id,
       array_to_string([if(p LIKE '@_%', '@user', if(p LIKE 'http%', 'http', p)) FOR p IN pieces],
                       ' ') AS masked,
       len([p FOR p IN pieces IF p LIKE '@_%'])::INT AS n_mentions,
       len([p FOR p IN pieces IF p LIKE 'http%'])::INT AS n_links
FROM (SELECT id, string_split(tweet, ' ') AS pieces FROM raw_tweets)"""

ENGAGED_LABELLED_POSTS = f"""
WITH {LABELLED}
SELECT row_number() OVER (ORDER BY id) - 1 AS row_no, * FROM labelled
WHERE verified OR like_cnt >= 10"""

POST_PROBABILITIES = f"""
SELECT id, tweet_id, {rounded_probability_columns("negative", "neutral", "positive")}
FROM {scoring_subquery("polar_tweets", "tweet", "social")}"""

RETWEETED_ORIGINALS = f"""
WITH {RAW}
SELECT tweet_id, n_requests, id IS NOT NULL AS found, created_at, tweet, username, verified
FROM (SELECT retweet_of AS tweet_id, count(*) AS n_requests FROM scraped_posts
      WHERE retweet_of IS NOT NULL GROUP BY retweet_of)
LEFT JOIN current_raw USING (tweet_id)"""

COMBINED_SOURCES = f"""
WITH {RAW}, {_SCRAPED}
SELECT *, coalesce(tweet_id IN (SELECT tweet_id FROM raw INTERSECT SELECT tweet_id FROM scraped),
                   false) AS in_both
FROM (SELECT 'stored' AS source, * EXCLUDE (id) FROM raw
      UNION ALL
      SELECT 'scraped', tweet_id, posted_at, content, lang, retweet_cnt, like_cnt, username,
             verified
      FROM scraped)"""

SEARCH_MATCHES = f"""
WITH {_SCRAPED}
SELECT scan_id, seq, tweet_id, posted_at, username, verified, content, retweet_cnt, like_cnt
FROM matches WHERE posted_at::DATE = '2024-01-29'"""

LIKE_RANKS = """
SELECT row_number() OVER (ORDER BY like_cnt DESC NULLS LAST, scan_id, seq) AS like_rank,
       scan_id, seq, tweet_id, like_cnt
FROM scraped_posts"""

MOST_LIKED_POSTS = f"""
WITH {_SCRAPED}
SELECT * EXCLUDE (tier, seen) FROM scraped
ORDER BY like_cnt DESC NULLS LAST, scan_id, seq LIMIT 100"""

INFLUENTIAL_POSTS = f"""
WITH {_SCRAPED},
kept AS (
    SELECT * FROM scraped WHERE seen AND tier IS NOT NULL
    QUALIFY tier = 'primary'
        OR row_number() OVER (PARTITION BY scan_id, tier ORDER BY like_cnt, seq DESC)
           <= 10 - count(*) FILTER (tier = 'primary') OVER (PARTITION BY scan_id))
SELECT scan_id, seq,
       (row_number() OVER (PARTITION BY scan_id
                           ORDER BY tier, if(tier = 'reserve', -like_cnt, 0), seq) - 1)::INT
           AS list_no,
       tier, posted_at, tweet_id, username, verified, retweet_cnt, like_cnt, content
FROM kept"""

TIER_COUNTS = f"""
WITH {_SCRAPED}
SELECT scan_id, count(*) AS n_posts, count(*) FILTER (seen) AS n_examined,
       count(*) FILTER (seen AND tier = 'primary') AS n_primary,
       count(*) FILTER (seen AND tier = 'reserve') AS n_reserve,
       count(*) FILTER (seen AND tier IS NULL) AS n_dropped,
       greatest(0, least(n_reserve, 10 - n_primary)) AS n_backfill
FROM scraped GROUP BY scan_id"""

SENTIMENT_DIGEST = f"""
WITH {_SCRAPED},
firsts AS (SELECT * FROM matches QUALIFY seq = min(seq) OVER (PARTITION BY scan_id, tweet_id)),
kept AS (
    SELECT * FROM firsts WHERE tier IS NOT NULL
    QUALIFY tier = 'primary'
        OR row_number() OVER (PARTITION BY scan_id, tier ORDER BY like_cnt DESC, seq)
           <= 10 - count(*) FILTER (tier = 'primary') OVER (PARTITION BY scan_id))
SELECT scan_id, tweet_id, tier, username, like_cnt, content, model_label AS polarity
FROM {scoring_subquery("kept", "content", "social")}"""
