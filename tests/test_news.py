"""Test the news queries against a pure-Python reference built on the stdlib HTML parser."""

import re
from collections import Counter
from datetime import date
from random import Random

import pytest
from pyspark.sql.functions import col

from tests import awkward, by_hand
from tests.support import (
    assert_rows,
    generate_terms,
    read_stored_rows,
    utc,
    write_tables,
)
from tickertone import schemas
from tickertone.functions.markup import anchors
from tickertone.news import articles, queries, summaries
from tickertone.plans import queries as plans
from tickertone.streaming.queries import stream_news_articles


@pytest.fixture(scope="module")
def crawls(data_dir):
    return by_hand.ReferenceCrawler(data_dir)


@pytest.fixture(scope="module")
def model(data_dir):
    return by_hand.ReferenceModel(data_dir, "finance", by_hand.NEWS_LABELS)


def parse_pages(spark, pages):
    df = spark.createDataFrame([(page,) for page in pages], "html STRING")
    return articles.extract_blocks(
        df.withColumn("anchors", anchors(col("html")))
    ).collect()


def test_random_markup_parsing_matches_stdlib_parser(spark):
    pages = [awkward.random_markup(Random(seed)) for seed in range(3_000)]
    for html, row in zip(pages, parse_pages(spark, pages)):
        expected = by_hand.ReferencePageParser(html)
        assert row.blocks == expected.blocks, html
        assert row.anchors == [
            (a["href"], len(a)) for a in expected.anchors if "href" in a
        ], html


def test_ambiguous_markup_parsing_follows_html_standard(spark):
    expected = {
        '<div class="artText">a<!-- never closed </div>b': ["a"],
        '<div class="artText">a<img alt="never closed>b': ["a"],
        '<div class="artText">a<script>1 < 2 &amp;': ["a1 < 2 &amp;"],
        '<div class="artText">a<textarea></div>&lt;</textarea>b</div>c': ["a</div><b"],
        '<div class="artText"/>a<!--->b&am<b>p;': ["ab&amp;"],
        '<div class="x" class="artText">a': [],
        '<div class="art&#84;ext">a': ["a"],
    }
    assert [row.blocks for row in parse_pages(spark, expected)] == list(
        expected.values()
    )
    (row,) = parse_pages(
        spark, ["<a href=?a&copy=1&notit;&copy href=b><a href><a href='/cut"]
    )
    assert row.anchors == [("?a&copy=1&notit;©", 1), ("", 1)]


def test_large_malformed_pages_are_parsed_without_truncation(spark):
    pages = [
        '<div class="artText">' + filler * 200_000 + ">end"
        for filler in ("<b>x", "<", "<a ")
    ]
    assert [len(row.blocks[0]) for row in parse_pages(spark, pages)] == [
        200_004,
        200_004,
        3,
    ]


def test_clean_articles_extracts_synopsis_and_body_by_position(spark):
    cases = [
        (["Synopsis A  b "], "A  b", "A  b"),
        ([None, " ", "SynopsisUp", " x\n\n y z "], "Up", "x y z"),
        (["SynopsisUp", "ERR-RTF"], "Up", "Up"),
        (["SynopsisUp", " ERR-RTF "], "Up", "ERR-RTF"),
        (["Markets fell"], "fell", "fell"),
        (["short"], "", ""),
        (["SynopsisUp", "b", "c"], "Up", "b"),
    ]
    rows = [(blocks,) for blocks, *_ in cases] + [([],), (None,), (["\n"],)]
    cleaned_df = articles.clean_articles(
        spark.createDataFrame(rows, "blocks ARRAY<STRING>")
    )
    assert cleaned_df.collect() == [case[1:] for case in cases]


def test_extract_article_blocks(spark, data_dir, crawls):
    expected = [
        (fetch["fetch_id"], fetch["url"], *indexed_block)
        for fetch in crawls.fetches
        for indexed_block in enumerate(
            by_hand.ReferencePageParser(fetch["html"]).blocks
        )
    ]
    assert_rows(queries.extract_article_blocks(spark, data_dir), expected)


def test_extract_links(spark, data_dir, crawls):
    expected = []
    for fetch in crawls.fetches:
        links = [
            anchor
            for anchor in by_hand.ReferencePageParser(fetch["html"]).anchors
            if "href" in anchor
        ]
        for link_no, anchor in enumerate(links, 1):
            expected.append(
                (fetch["fetch_id"], fetch["url"], link_no, anchor["href"], len(anchor))
            )
    assert_rows(queries.extract_links(spark, data_dir), expected)


def test_collect_market_links(spark, data_dir, crawls):
    assert_rows(queries.collect_market_links(spark, data_dir), crawls.links)


def test_build_news_corpus(spark, data_dir, crawls):
    pages = [
        (day, href, by_hand.ReferencePageParser(crawls.html(href)))
        for _, day, _, href in crawls.links
    ]
    expected = [
        (day, href, *page.article()) for day, href, page in pages if page.blocks
    ]
    assert_rows(plans.build_news_corpus(spark, data_dir), expected)


def test_crawl_stage_counts(spark, data_dir, crawls):
    expected = []
    for crawl_id in (request["crawl_id"] for request in crawls.requests):
        days = [
            crawls.html(url)
            for request_id, _, url in crawls.days
            if request_id == crawl_id
        ]
        links = [
            href for request_id, *_, href in crawls.links if request_id == crawl_id
        ]
        pages = [crawls.html(href) for href in links if crawls.html(href) is not None]
        n_articles = sum(
            bool(by_hand.ReferencePageParser(html).blocks) for html in pages
        )
        counts = (
            len(days),
            len(days) - days.count(None),
            len(links),
            len(set(links)),
            len(pages),
        )
        expected.append((crawl_id, bool(days), *counts, n_articles))
    assert_rows(queries.crawl_stage_counts(spark, data_dir), expected)


def test_resume_news_crawl_returns_pending_urls(spark, data_dir, crawls):
    targets = [(day, "archive", url) for _, day, url in crawls.days]
    targets += [(day, "article", href) for _, day, _, href in crawls.links]
    first_days = {(kind, url): day for day, kind, url in sorted(targets, reverse=True)}
    attempts = Counter(fetch["url"] for fetch in crawls.fetches)
    statuses = {url: fetch["status"] for url, fetch in crawls.latest.items()}
    expected = [
        (kind, url, day, attempts[url], statuses.get(url))
        for (kind, url), day in first_days.items()
        if statuses.get(url) != 200 or crawls.html(url) is None
    ]
    assert_rows(plans.resume_news_crawl(spark, data_dir), expected)


def test_article_revisions(spark, data_dir, crawls, model, many_partitions):
    versions = sorted(crawls.versions())
    expected = [
        (
            *new[:2],
            old[1],
            len(new[3]) - len(old[3]),
            model.label(old[3]),
            model.label(new[3]),
        )
        for old, new in zip(versions, versions[1:])
        if old[0] == new[0] and old[2:] != new[2:]
    ]
    assert_rows(queries.article_revisions(spark, data_dir), expected)


def test_read_corpus_files_quarantines_invalid_records(spark, data_dir, tmp_path):
    valid, invalid = by_hand.load_exported_articles(data_dir)
    quarantine = str(tmp_path / "quarantine")
    assert_rows(plans.read_corpus_files(spark, data_dir, output=quarantine), valid)
    assert_rows(
        spark.read.parquet(quarantine).filter("record <> ''").select("file_name"),
        invalid,
    )


def test_score_csv_corpus(spark, data_dir, model):
    expected = [
        (*row[:3], *model.scores(row[4]))
        for row in by_hand.load_exported_articles(data_dir)[0]
    ]
    assert_rows(plans.score_csv_corpus(spark, data_dir), expected)


def test_every_article_gets_extractive_summary(spark, data_dir):
    actual = dict(
        queries.summarize_news(spark, data_dir)
        .select("article_id", "summary")
        .collect()
    )
    corpus = read_stored_rows(data_dir, "news_corpus")
    assert len(actual) == len(corpus)
    for article in corpus:
        words = (article["news"] or "").split() or (article["synopsis"] or "").split()
        summary = actual[article["article_id"]]
        assert (summary is None) == (not words)
        if summary:
            assert len(summary.split()) <= len(words) and set(summary.split()) <= set(
                words
            )


def test_summary_does_not_truncate_sentences(spark):
    sentence = f"Shares of {'very ' * 200}large banks did not rise."
    df = spark.createDataFrame(
        [(0, date(2024, 1, 1), "", None, sentence)], schemas.NEWS_CORPUS
    )
    assert summaries.summarize(df).first().summary == sentence


def test_sentence_selection_uses_rare_terms_in_large_vocabulary(spark):
    filler = " ".join(generate_terms(60_000))
    body = "Tariffs tighten. Cobalt crashes. Tariffs tighten. Cobalt crashes."
    bodies = [body, *["Tariffs tighten."] * 7, *[filler] * 9]
    rows = [
        (index, date(2024, 1, 1), "", None, news) for index, news in enumerate(bodies)
    ]
    result_df = summaries.summarize(
        spark.createDataFrame(rows, schemas.NEWS_CORPUS), n_sentences=1
    )
    assert result_df.filter("article_id = 0").first().summary == "Cobalt crashes."


def test_summaries_match_synopses_at_least_as_well_as_lead_baseline(spark, large_dir):
    def dice_similarity(text, synopsis):
        words, ref_words = (
            set(re.findall("[a-z]+", doc.lower())) for doc in (text, synopsis)
        )
        return 2 * len(words & ref_words) / max(1, len(words) + len(ref_words))

    actual = dict(
        queries.summarize_news(spark, large_dir)
        .select("article_id", "summary")
        .collect()
    )
    summary_score = baseline_score = 0
    for article in read_stored_rows(large_dir, "news_corpus"):
        if article["synopsis"] and (article["news"] or "").strip():
            lead = " ".join(re.split(r"(?<=[.!?])\s+", article["news"])[:2])
            baseline_score += dice_similarity(lead, article["synopsis"])
            summary_score += dice_similarity(
                actual[article["article_id"]], article["synopsis"]
            )
    assert summary_score >= baseline_score > 0


def test_markup_jobs_handle_oversized_character_references(spark, tmp_path):
    # Deliberately corrupt references with thousands of digits: "A" and an out-of-range code point.
    char_refs = f"&#{'0' * 5000}65;&#{'7' * 5000};"
    site, now = "https://a.example", utc("2024-01-30")
    archive_url = f"{site}/archivelist/year-2012,month-1,starttime-40909.cms"
    html = f'<a href="/markets/{char_refs}"><div class="artSyn" title="{char_refs}">Synopsis {char_refs}'
    data_dir = write_tables(
        tmp_path,
        crawl_requests=[(1, site, "2012-01-01", "2012-01-01", now)],
        page_store=[(1, archive_url, now, 200, html)],
    )
    decoded = "A\N{REPLACEMENT CHARACTER}"
    blocks_df = queries.extract_article_blocks(spark, data_dir)
    assert_rows(blocks_df.select("block_text"), [(f"Synopsis {decoded}",)])
    links_df = queries.collect_market_links(spark, data_dir)
    assert_rows(links_df.select("href"), [(f"{site}/markets/{decoded}",)])
    assert_rows(stream_news_articles(spark, data_dir).select("news"), [(decoded,)])


def test_summary_selects_key_sentence_at_end_of_long_article(spark):
    filler = " ".join(f"The {'x' * length} is there." for length in range(1, 300))
    key_sentence = "Copper smelters cut copper output."
    body = f"{filler} Copper is there. Smelters are there. The output is there. {key_sentence}"
    bodies = [body, *["The day is there."] * 29]
    rows = [
        (index, date(2024, 1, 1), "", None, news) for index, news in enumerate(bodies)
    ]
    result_df = summaries.summarize(
        spark.createDataFrame(rows, schemas.NEWS_CORPUS), n_sentences=1
    )
    assert result_df.filter("article_id = 0").first().summary == key_sentence


def test_summarize_handles_empty_vocabulary(spark):
    rows = [
        (n, date(2024, 1, 1), "", None, news)
        for n, news in enumerate([None, "指数 1. 2."])
    ]
    result_df = summaries.summarize(spark.createDataFrame(rows, schemas.NEWS_CORPUS))
    assert_rows(result_df.select("article_id", "summary"), [(0, None), (1, "指数 1.")])
