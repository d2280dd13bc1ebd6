"""Explicit schemas for the stored tables. Schema inference is never used."""

SEARCH_RUNS = "run_id BIGINT, run_at TIMESTAMP, query_text STRING, all_results BOOLEAN"

SEARCH_RESPONSES = """
    run_id BIGINT, page_no BIGINT, fetched_at TIMESTAMP, request_token STRING, status INT,
    body STRING"""

# Identifies an ingested response, distinguishing it from later responses to the same request.
RESPONSE_KEY = ("run_id", "page_no", "fetched_at")

# Recorded responses from the search API and news sites, for running the collectors offline.
RECORDED_SEARCH_RESPONSES = "run_id BIGINT, token STRING, status INT, body STRING"
RECORDED_WEB_RESPONSES = "url STRING, status INT, content_type STRING, body BINARY"

# A collected post with its author, before it is assigned a row ID.
POST = """
    tweet_id BIGINT, created_at TIMESTAMP, tweet STRING, lang STRING, retweet_cnt INT,
    like_cnt INT, username STRING, verified BOOLEAN"""

LABELLED_POST = """
    tweet_id BIGINT, created_at TIMESTAMP, tweet STRING, polarity STRING, retweet_cnt INT,
    like_cnt INT, username STRING, verified BOOLEAN"""

RAW_POSTS = f"id BIGINT, {POST}"
LABELLED_POSTS = f"id BIGINT, {LABELLED_POST}"

POST_ENGAGEMENT = """
    tweet_id BIGINT, created_at TIMESTAMP, tweet STRING, retweet_cnt INT, like_cnt INT"""

# A post with its source search page and its position on that page.
PAGE_POSTS = f"run_id BIGINT, page_no BIGINT, pos INT, {POST}"
REJECTED_POSTS = f"{PAGE_POSTS}, problem STRING"
REJECTED_PAGES = (
    "run_id BIGINT, page_no BIGINT, status INT, failure STRING, error_body STRING"
)

# Maximum column lengths in the raw table, in characters. Longer values are never truncated.
MAX_LENGTHS = {"lang": 15, "username": 50}

SCRAPED_POSTS = """
    scan_id BIGINT, seq INT, tweet_id BIGINT, posted_at TIMESTAMP,
    author STRUCT<username: STRING, verified: BOOLEAN>, content STRING, lang STRING,
    retweet_of BIGINT, retweet_cnt INT, like_cnt INT"""

CRAWL_REQUESTS = """
    crawl_id BIGINT, site STRING, start_date STRING, end_date STRING, requested_at TIMESTAMP"""

PAGE_STORE = (
    "fetch_id BIGINT, url STRING, fetched_at TIMESTAMP, status INT, html STRING"
)
# Jobs also record the error when a request got no response, and how many fetches a row represents.
FETCHED_PAGES = f"{PAGE_STORE}, error STRING, n_fetches BIGINT"

RAW_ARTICLES = "result_id BIGINT, dt DATE, href STRING, blocks ARRAY<STRING>"
ARTICLE = "dt DATE, href STRING, synopsis STRING, news STRING"
NEWS_CORPUS = f"article_id BIGINT, {ARTICLE}"
SCORED_ARTICLES = f"""
    {ARTICLE}, label STRING, p_positive DOUBLE, p_negative DOUBLE, p_neutral DOUBLE,
    added_by STRING"""
NEWS_LABELS = "article_id BIGINT, label STRING"
CORPUS_FILES = "file_name STRING, content STRING"

MODEL_WEIGHTS = """
    model_name STRING, token STRING, w_negative DOUBLE, w_neutral DOUBLE, w_positive DOUBLE"""

# Schemas of the tables in a data directory, keyed by table name.
TABLES = {
    "search_runs": SEARCH_RUNS,
    "search_responses": SEARCH_RESPONSES,
    "raw_tweets": RAW_POSTS,
    "polar_tweets": LABELLED_POSTS,
    "scraped_posts": SCRAPED_POSTS,
    "crawl_requests": CRAWL_REQUESTS,
    "page_store": PAGE_STORE,
    "raw_articles": RAW_ARTICLES,
    "news_corpus": NEWS_CORPUS,
    "news_labels": NEWS_LABELS,
    "corpus_files": CORPUS_FILES,
    "model_weights": MODEL_WEIGHTS,
    "search_answers": RECORDED_SEARCH_RESPONSES,
    "web_answers": RECORDED_WEB_RESPONSES,
}
