"""DuckDB reference queries used by the tests to verify each stream's final table."""

from tickertone.models.sql import scoring_subquery
from tickertone.plans.sql import WITHIN_LENGTH_LIMITS, LABELLED_COLUMNS
from tickertone.posts.sql import LABELLED, RAW, TIER, IN_VALID_POLARITIES
from tickertone.reports.sql import CASHTAGS
from tickertone.search.sql import POST_COLUMNS, SEARCH_PAGES

STORED_PAGE_POSTS = f"""
WITH {SEARCH_PAGES}
SELECT run_id, page_no, pos, {POST_COLUMNS}, username, verified
FROM found LEFT JOIN listed USING (run_id, page_no, auth_id)
QUALIFY row_number() OVER (PARTITION BY run_id, page_no, pos ORDER BY author_pos) = 1 AND {WITHIN_LENGTH_LIMITS}"""

EVERY_ROW_LABELLED = f"""
WITH {RAW} SELECT id AS raw_id, {LABELLED_COLUMNS} FROM {scoring_subquery("raw", "tweet", "social")}"""

FIVE_MINUTE_SENTIMENT = f"""
WITH {LABELLED}
SELECT time_bucket(INTERVAL 5 MINUTE, created_at) AS window_start,
       count(*) FILTER (polarity = 'negative') AS n_negative,
       count(*) FILTER (polarity = 'neutral') AS n_neutral,
       count(*) FILTER (polarity = 'positive') AS n_positive,
       (n_positive - n_negative) / count(*) AS net
FROM (SELECT DISTINCT tweet_id, created_at, polarity FROM labelled)
WHERE tweet_id IS NOT NULL AND created_at IS NOT NULL AND polarity {IN_VALID_POLARITIES}
GROUP BY window_start"""

TRAILING_DAY_CASHTAGS = f"""
WITH {RAW}
SELECT time_bucket(INTERVAL 6 HOUR, created_at) - to_hours(hours_back) AS window_start, ticker,
       count(DISTINCT (tweet_id, created_at)) AS n_posts
FROM (SELECT *, unnest([0, 6, 12, 18]) AS hours_back
      FROM (SELECT *, unnest({CASHTAGS}) AS ticker FROM raw))
WHERE tweet_id IS NOT NULL AND created_at IS NOT NULL GROUP BY ALL"""

INFLUENTIAL_LIST = f"""
WITH {RAW}
SELECT tweet_id, tier, like_cnt, username,
       min(id) FILTER (tier IS NOT NULL) OVER copies AS first_qualified_id, id AS last_id
FROM (SELECT *, {TIER} AS tier FROM raw WHERE tweet_id IS NOT NULL)
WINDOW copies AS (PARTITION BY tweet_id)
QUALIFY id = max(id) OVER copies AND tier IS NOT NULL"""

LABEL_BACKLOG = f"""
WITH {RAW}, {LABELLED}
SELECT tweet_id, created_at, min(id) AS first_raw_id, count(*) AS n_raw_rows
FROM raw ANTI JOIN (SELECT * FROM labelled WHERE polarity {IN_VALID_POLARITIES}) USING (tweet_id, created_at)
WHERE tweet_id IS NOT NULL AND created_at IS NOT NULL GROUP BY ALL"""

AUTHOR_SESSIONS = f"""
WITH {RAW},
gaps AS (
    SELECT *, created_at - lag(created_at) OVER (PARTITION BY username ORDER BY created_at) AS gap
    FROM (SELECT DISTINCT username, tweet_id, created_at FROM raw)
    WHERE username IS NOT NULL AND tweet_id IS NOT NULL AND created_at IS NOT NULL)
SELECT username, min(created_at) AS first_at, max(created_at) AS last_at, count(*) AS n_posts
FROM (SELECT *, count(*) FILTER (gap > INTERVAL 30 MINUTE)
                    OVER (PARTITION BY username ORDER BY created_at) AS session_no
      FROM gaps)
GROUP BY username, session_no"""
