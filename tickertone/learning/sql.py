"""DuckDB reference SQL that the tests use to verify the fitted token weights."""

from tickertone.posts.sql import LABELLED
from tickertone.reports.sql import MASKED_TOKENS

LIKELIHOOD_WEIGHTS = f"""
WITH {LABELLED},
counts AS (
    SELECT token, count(DISTINCT tweet_id) AS n_posts, count(*) FILTER (tone < 0) + 1 AS negative,
           count(*) FILTER (tone = 0) + 1 AS neutral, count(*) FILTER (tone > 0) + 1 AS positive
    FROM (SELECT tweet_id, tone, unnest({MASKED_TOKENS}) AS token FROM posts)
    GROUP BY token HAVING n_posts >= 5)
SELECT token, n_posts, ln(negative / sum(negative) OVER ()) AS w_negative,
       ln(neutral / sum(neutral) OVER ()) AS w_neutral,
       ln(positive / sum(positive) OVER ()) AS w_positive
FROM counts"""
