"""DuckDB reference queries that tests use to verify the report output."""

from tickertone.models.sql import scoring_subquery
from tickertone.news.sql import CURRENT_ARTICLES
from tickertone.posts.sql import LABELLED, RAW, TIER, IN_VALID_POLARITIES

# A post's distinct tickers, and the tokens of its masked text.
CASHTAGS = r"""list_distinct([
    upper(tag) FOR tag IN regexp_extract_all(tweet, '\B\$([A-Za-z]{1,6})\b', 1)])"""

MASKED_TOKENS = r"""[lower(word) FOR word IN regexp_extract_all(
    regexp_replace(regexp_replace(tweet, '(^| )@[^ ]+', '\1@user', 'g'),
                   '(^| )http[^ ]*', '\1http', 'g'), '[A-Za-z]+')]"""

_POLARITIES = "(SELECT unnest(['negative', 'neutral', 'positive']))"
_NON_NEUTRAL_COUNTS = (
    "count(*) FILTER (tone < 0) AS n_negative, count(*) FILTER (tone > 0) AS n_positive"
)
_POLARITY_COUNTS = """
    count(*) FILTER (tone < 0) AS n_negative, count(*) FILTER (tone = 0) AS n_neutral,
    count(*) FILTER (tone > 0) AS n_positive"""
_TOTAL_LIKES = "coalesce(sum(like_cnt), 0)::BIGINT AS total_likes"

_ARTICLES = f"""{CURRENT_ARTICLES},
articles AS (
    SELECT *, model_tone AS tone FROM {scoring_subquery("current_articles", "news", "finance")}
    WHERE news IS NOT NULL)"""

_DAILY_SERIES = f"""{LABELLED}, {_ARTICLES},
post_days AS (SELECT day, count(*) AS n_posts, avg(tone) AS post_net FROM posts GROUP BY day),
news_days AS (
    SELECT dt AS day, count(*) AS n_articles, avg(tone) AS news_net FROM articles GROUP BY dt)"""

_TICKER_POSTS = (
    f"{LABELLED}, tagged AS (SELECT *, unnest({CASHTAGS}) AS ticker FROM posts)"
)

DAILY_INDEX = f"""
WITH {LABELLED},
days AS (
    SELECT day, count(tone) AS n_posts, {_POLARITY_COUNTS}, avg(tone) AS net
    FROM (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day
          FROM posts)
    LEFT JOIN posts USING (day) GROUP BY day)
SELECT *, net - lag(net) OVER (ORDER BY day) AS net_change,
       sum(n_positive - n_negative) OVER week / nullif(sum(n_posts) OVER week, 0) AS net_7d
FROM days WINDOW week AS (ORDER BY day ROWS 6 PRECEDING)"""

HOURLY_WEIGHTED = f"""
WITH {LABELLED},
weighted AS (
    SELECT *, date_trunc('hour', created_at) AS hour_start,
           1::BIGINT + greatest(like_cnt, 0) + greatest(retweet_cnt, 0) AS weight,
           nullif(count(username) OVER (PARTITION BY hour_start, username), 0) AS n_by_author
    FROM posts)
SELECT hour_start, count(*) AS n_posts, sum(weight)::BIGINT AS total_weight, avg(tone) AS net,
       sum(weight * tone) / sum(weight) AS weighted_net,
       round(sum(tone / n_by_author) / count(DISTINCT username), 14) + 0 AS author_net
FROM weighted GROUP BY hour_start"""

WEEKLY_BY_TIER = f"""
WITH {LABELLED}
SELECT coalesce(monday, 'all') AS week, coalesce(kind, 'all') AS tier, count(*) AS n_posts,
       {_NON_NEUTRAL_COUNTS}, avg(tone) AS net, {_TOTAL_LIKES}
FROM (SELECT *, strftime(date_trunc('week', day), '%Y-%m-%d') AS monday,
             coalesce({TIER}, 'other') AS kind FROM posts)
GROUP BY CUBE (monday, kind) HAVING count(*) > 0"""

MOST_LIKED_BY_DAY = f"""
WITH {LABELLED}
SELECT day, polarity,
       row_number() OVER (PARTITION BY day, polarity
                          ORDER BY like_cnt DESC NULLS LAST, tweet_id)::INT AS like_rank,
       tweet_id, username, like_cnt, tweet
FROM posts QUALIFY like_rank <= 10"""

NEGATIVE_SPIKES = f"""
WITH {LABELLED},
hours AS (
    SELECT date_trunc('hour', created_at) AS hour_start, count(*) AS n_posts, {_NON_NEUTRAL_COUNTS},
           first(tweet_id ORDER BY like_cnt DESC NULLS LAST, tweet_id) FILTER (tone < 0)
               AS top_tweet_id
    FROM posts GROUP BY hour_start),
judged AS (
    SELECT *, coalesce(sum(n_negative) OVER (ORDER BY hour_start
        RANGE BETWEEN INTERVAL 168 HOUR PRECEDING AND INTERVAL 1 HOUR PRECEDING), 0) AS n_before
    FROM hours QUALIFY hour_start >= min(hour_start) OVER () + INTERVAL 168 HOUR)
SELECT hour_start, n_posts, n_negative, n_before / 168 AS baseline, top_tweet_id
FROM judged WHERE n_negative >= 3 AND n_negative * 168 > 5 * n_before"""

AUTHOR_PROFILES = f"""
WITH {LABELLED},
ordered AS (
    SELECT *, row_number() OVER along
              - row_number() OVER (PARTITION BY username, tone ORDER BY created_at, tweet_id)
                  AS streak,
           lag(nullif(tone, 0) IGNORE NULLS) OVER along AS view_before
    FROM posts WHERE username IS NOT NULL
    WINDOW along AS (PARTITION BY username ORDER BY created_at, tweet_id))
SELECT username, count(*) AS n_posts, min(created_at) AS first_at, max(created_at) AS last_at,
       {_TOTAL_LIKES}, avg(tone) AS net,
       last(polarity ORDER BY created_at, tweet_id) AS last_polarity,
       count(*) FILTER (tone * view_before < 0) AS n_turns, max(size) AS longest_streak
FROM (SELECT *, count(*) OVER (PARTITION BY username, tone, streak) AS size FROM ordered)
GROUP BY username"""

DAILY_BY_CASHTAG = f"""
WITH {_TICKER_POSTS}
SELECT day, ticker, count(*) AS n_posts, {_NON_NEUTRAL_COUNTS}, count(DISTINCT username) AS n_authors,
       avg(tone) AS net,
       count(*) / (SELECT count(DISTINCT tweet_id) FROM tagged WHERE day = t.day) AS share
FROM tagged t GROUP BY day, ticker"""

NEWS_REACTION = rf"""
WITH {_TICKER_POSTS}, {_ARTICLES},
named AS (
    SELECT ticker, dt, count(*) AS n_articles, avg(tone) AS news_net
    FROM (SELECT *, unnest(list_distinct(regexp_extract_all(news, '\(([A-Z]{{1,6}})\)', 1)))
                        AS ticker
          FROM articles)
    GROUP BY ALL)
SELECT named.*,
       count(*) FILTER (day < dt) AS n_before, avg(tone) FILTER (day < dt) AS net_before,
       count(*) FILTER (day >= dt) AS n_after, avg(tone) FILTER (day >= dt) AS net_after
FROM named LEFT JOIN tagged ON tagged.ticker = named.ticker AND day BETWEEN dt - 3 AND dt + 2
GROUP BY ALL"""

MONTHLY_BY_SECTION = f"""
WITH {_ARTICLES}
SELECT date_trunc('month', dt)::DATE AS month,
       coalesce(nullif(regexp_extract(href, '/markets/([^/]*)/', 1), ''), 'other') AS section,
       count(*) AS n_articles, {_POLARITY_COUNTS}, avg(tone) AS net,
       avg(q_positive) AS mean_p_positive, avg(q_negative) AS mean_p_negative
FROM articles GROUP BY month, section"""

DAILY_POSTS_VS_NEWS = f"""
WITH {_DAILY_SERIES}
SELECT day, coalesce(n_posts, 0) AS n_posts, post_net, coalesce(n_articles, 0) AS n_articles,
       news_net, post_net * news_net < 0 AS opposed
FROM post_days FULL JOIN news_days USING (day)"""

LEAD_LAG = f"""
WITH {_DAILY_SERIES},
pairs AS (
    SELECT n.day - p.day AS lag_days, post_net, news_net
    FROM post_days p JOIN news_days n ON n.day BETWEEN p.day - 7 AND p.day + 7)
SELECT lag_days::INT AS lag_days, count(post_net) AS n_days,
       if(n_days >= 3 AND count(DISTINCT post_net) > 1 AND count(DISTINCT news_net) > 1,
          corr(post_net, news_net), NULL) AS correlation
FROM range(-7, 8) lags(lag_days) LEFT JOIN pairs USING (lag_days) GROUP BY lags.lag_days"""

SHARED_ARTICLES = rf"""
WITH {LABELLED},
links AS (
    SELECT *, unnest(list_distinct(
        regexp_extract_all(tweet, 'https?://[^?#\p{{Z}}\x09-\x0D\x85]*'))) AS href
    FROM posts),
latest AS (SELECT * FROM news_corpus QUALIFY article_id = max(article_id) OVER (PARTITION BY href))
SELECT href, model_label AS news_label, count(*) AS n_posts, {_NON_NEUTRAL_COUNTS}, {_TOTAL_LIKES},
       min(created_at) AS first_shared_at
FROM links JOIN {scoring_subquery("latest", "news", "finance")} USING (href) GROUP BY href, model_label"""

DISTINCTIVE_TERMS = f"""
WITH {LABELLED},
counts AS (
    SELECT polarity, term, count(*) AS n_with,
           (sum(count(*)) OVER (PARTITION BY term) - count(*))::BIGINT AS n_other
    FROM (SELECT polarity, unnest(list_distinct({MASKED_TOKENS})) AS term FROM posts)
    GROUP BY polarity, term)
SELECT polarity, row_number() OVER (PARTITION BY polarity ORDER BY ratio DESC, term)::INT
           AS term_rank,
       term, n_with, n_other, ratio
FROM (SELECT *, (n_with + 1) / (n_other + 1) AS ratio FROM counts WHERE n_with >= 5)
QUALIFY term_rank <= 25"""

FREQUENT_TERMS = f"""
WITH {CURRENT_ARTICLES}
SELECT year, term, count(*) AS approx_count,
       sum(count(*)) OVER (PARTITION BY year)::BIGINT AS n_terms
FROM (SELECT year(dt)::INT AS year, lower(unnest(regexp_extract_all(news, '[A-Za-z]+'))) AS term
      FROM current_articles)
WHERE length(term) >= 4 GROUP BY year, term QUALIFY approx_count >= 0.0045::DOUBLE * n_terms"""

LABEL_COVERAGE = f"""
WITH {RAW}, {LABELLED},
stored AS (SELECT created_at::DATE AS day, tweet_id, count(*) AS n_raw FROM raw GROUP BY ALL),
labels AS (
    SELECT created_at::DATE AS day, tweet_id, count(*) AS n_labels,
           count(DISTINCT polarity) FILTER (polarity {IN_VALID_POLARITIES}) AS n_usable
    FROM labelled GROUP BY ALL)
SELECT day, coalesce(sum(n_raw), 0)::BIGINT AS n_raw_rows,
       coalesce(sum(n_labels), 0)::BIGINT AS n_label_rows, count(n_raw) AS n_posts,
       count(n_raw) FILTER (coalesce(n_usable, 0) = 0) AS n_unlabelled,
       count(*) FILTER (n_usable > 1) AS n_conflicting, count(*) - count(n_raw) AS n_orphans
FROM stored FULL JOIN labels USING (day, tweet_id)
WHERE day IS NOT NULL AND tweet_id IS NOT NULL GROUP BY day"""

STORED_VS_MODEL_LABELS = f"""
WITH {LABELLED}
SELECT stored_label, cell AS model_label, count(id) AS n_posts,
       count(id) / nullif(sum(count(id)) OVER (PARTITION BY stored_label), 0) AS share,
       avg(greatest(q_negative, q_neutral, q_positive)) AS mean_confidence
FROM (SELECT *, unnest(['negative', 'neutral', 'positive']) AS cell
      FROM {_POLARITIES} labels(stored_label))
LEFT JOIN {scoring_subquery("posts", "tweet", "social")} ON polarity = stored_label AND model_label = cell
GROUP BY stored_label, cell"""

SYNOPSIS_VS_BODY_LABELS = f"""
WITH {_ARTICLES},
bodies AS (
    SELECT synopsis, model_label AS of_body FROM articles
    WHERE synopsis <> '' AND news <> '' AND synopsis <> news)
SELECT news_label, synopsis_label, count(synopsis) AS n_articles,
       count(synopsis) / nullif(sum(count(synopsis)) OVER (PARTITION BY news_label), 0) AS share
FROM (SELECT *, unnest(['negative', 'neutral', 'positive']) AS synopsis_label
      FROM {_POLARITIES} labels(news_label))
LEFT JOIN {scoring_subquery("bodies", "synopsis", "finance")}
    ON of_body = news_label AND model_label = synopsis_label
GROUP BY news_label, synopsis_label"""

CLASSIFICATION_METRICS = f"""
WITH cases AS (
    SELECT label AS truth, model_label AS predicted
    FROM {scoring_subquery("news_corpus", "news", "finance")} JOIN news_labels USING (article_id)
    WHERE news IS NOT NULL AND label {IN_VALID_POLARITIES})
SELECT label, count(*) FILTER (truth = label) AS n_true,
       count(*) FILTER (predicted = label) AS n_predicted,
       count(*) FILTER (truth = predicted) AS n_correct,
       n_correct / nullif(n_predicted, 0) AS "precision", n_correct / nullif(n_true, 0) AS recall,
       2 * n_correct / nullif(n_true + n_predicted, 0) AS f1
FROM {_POLARITIES} labels(label) LEFT JOIN cases ON label IN (truth, predicted) GROUP BY label"""
