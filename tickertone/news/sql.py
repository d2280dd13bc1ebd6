"""DuckDB reference SQL that tests compare the news scoring queries against."""

from tickertone.models.sql import rounded_probability_columns, scoring_subquery

_SPACE = r"[\p{Z}\x09-\x0D\x1C-\x1F\x85]"

# CTEs for the latest stored row of each article and for the cleaned raw articles.
CURRENT_ARTICLES = """
current_articles AS (
    SELECT * FROM news_corpus QUALIFY article_id = max(article_id) OVER (PARTITION BY dt, href))"""

CLEANED = f"""
cleaned AS (
    SELECT result_id, dt, href,
           regexp_replace(kept[1][9:], '^{_SPACE}+|{_SPACE}+$', '', 'g') AS synopsis,
           if(len(kept) = 1 OR kept[2] = 'ERR-RTF', synopsis,
              trim(regexp_replace(kept[2], '{_SPACE}+', ' ', 'g'), ' ')) AS news
    FROM (SELECT *, [b FOR b IN blocks IF NOT regexp_full_match(b, '{_SPACE}*')] AS kept
          FROM raw_articles)
    WHERE len(kept) > 0)"""

ARTICLE_SCORES = f"""
SELECT article_id, dt, href, model_label AS label,
       {rounded_probability_columns("positive", "negative", "neutral")}
FROM {scoring_subquery("news_corpus", "news", "finance")}"""

CLASS_RANKING = f"""
SELECT article_id,
       row_number() OVER (PARTITION BY article_id ORDER BY logit DESC, class_index DESC)::INT
           AS class_rank,
       class_index, label, round_even(exact * 10000, 0) / 10000 AS probability
FROM (SELECT article_id, unnest([0, 1, 2]) AS class_index,
             unnest(['positive', 'negative', 'neutral']) AS label,
             unnest([l_positive, l_negative, l_neutral]) AS logit,
             unnest([q_positive, q_negative, q_neutral]) AS exact
      FROM {scoring_subquery("news_corpus", "news", "finance")} WHERE news IS NOT NULL)"""

CHUNKED_SCORES = f"""
WITH words AS (
    SELECT article_id, unnest(found) AS word, (generate_subscripts(found, 1) - 1) // 512 AS place
    FROM (SELECT article_id, regexp_extract_all(news, '[A-Za-z]+') AS found FROM news_corpus)),
pieces AS (
    SELECT article_id, place, string_agg(word, ' ') AS piece, count(*) AS size
    FROM words GROUP BY ALL)
SELECT article_id, sum(size)::BIGINT AS n_tokens, count(*) AS n_pieces,
       sum(q_positive * size) / n_tokens AS p_positive,
       sum(q_negative * size) / n_tokens AS p_negative,
       sum(q_neutral * size) / n_tokens AS p_neutral,
       count(*) FILTER (model_label <> first_label) AS n_differing
FROM (SELECT *, first(model_label) OVER (PARTITION BY article_id ORDER BY place) AS first_label
      FROM {scoring_subquery("pieces", "piece", "finance")})
GROUP BY article_id"""
