"""Tests for URL filter rules and host reputation, using synthetic hosts and pages."""

import re
from random import Random

import numpy as np
import pytest

from tests.llm.corpora import write_corpus
from tests.support import assert_rows, read_stored_rows
from tickertone.llm import queries
from tickertone.llm.url_filters import (
    RULES_SCHEMA,
    PropagationConfig,
    filter_urls,
    host_reputation,
)
from tickertone.session import run_concurrently

EDGE_CASE_URLS = [
    *[
        None,
        "",
        "no-scheme.net/",
        "://",
        "http://net/",
        "http://a.net",
        "http://a.net?q=/",
    ],
    *[
        "HTTP://WWW.Example.NET/en/A?b#c",
        "http://example.net/EN/",
        "http://badexample.net/en/",
    ],
    *["http://example.com:80/de/", "http://a.example.com/de/#x", "http://planet/"],
    *["x://NET/É", "a://b.org/fr/\n"],
    *[
        "http://a.com/?next=http://b.net/",
        "http://" + "a." * 20_000 + "org/fr/" + "x" * 100_000,
    ],
]


def reference_rule_match(url):
    host, path = re.search(
        "://([^/?#]*)([^?#]*)", url if "://" in (url or "") else "://"
    ).groups()
    host = host.encode().lower().decode()
    matches = [
        (len(domain + prefix), domain + prefix, verdict)
        for verdict, domain, prefix in queries.URL_RULES
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    return host, path, *max(matches, default=(0, None, None))[1:]


def test_longest_matching_rule_takes_precedence(
    spark, small_corpus, empty_corpus, tmp_path
):
    def check(corpus_dir):
        verdicts = queries.url_filters(spark, corpus_dir).filter(
            "verdict IN ('allow', 'block')"
        )
        actual = verdicts.selectExpr(
            "page_id", "host", "path", "rule", "nvl2(rule, verdict, NULL)"
        )
        pages = read_stored_rows(corpus_dir, "pages")
        assert_rows(
            actual,
            [(page["page_id"], *reference_rule_match(page["url"])) for page in pages],
        )

    html_samples = ['<a href="//a.net/">' * 5000, None, "", "<a href>"]
    pages = [
        (n % 7 or None, url, html_samples[n % 4], 1)
        for n, url in enumerate(EDGE_CASE_URLS * 2)
    ]
    corpus_dirs = small_corpus, empty_corpus, write_corpus(tmp_path, pages=pages)
    run_concurrently(
        spark,
        *[
            lambda corpus_dir=corpus_dir: check(corpus_dir)
            for corpus_dir in corpus_dirs
        ],
    )


def test_trust_propagates_forward_and_distrust_backward_along_links(spark):
    outlinks = {
        "trusted": ["endorsed", "watchdog"],
        "endorsed": [],
        "watchdog": ["spam"],
        "spam": ["victim"],
        "victim": [],
        "farm": ["spam", "trusted"],
        "second-farm": ["spam"],
        "feeder": ["farm"],
        "loner": [],
    }
    pages = [
        (
            0,
            f"http://{host}/",
            "".join(f'<a href="HTTPS://{target.upper()}/x">' for target in targets),
        )
        for host, targets in outlinks.items()
    ]
    verdicts = filter_urls(
        spark.createDataFrame(pages, "page_id LONG, url STRING, html STRING"),
        spark.createDataFrame(
            [("allow", "trusted", None), ("block", "spam", "/")], RULES_SCHEMA
        ),
        PropagationConfig(tolerance=0.05),
    )
    blocked = verdicts.filter("verdict = 'block'").select("host", "rule")
    blocked_by_reputation = dict.fromkeys(["farm", "second-farm", "feeder"])
    assert_rows(blocked, [("spam", "spam/"), *blocked_by_reputation.items()])


def solve_personalized_pagerank(n, edges, seeds, damping=0.85):
    """Return (trust, distrust) for each host by solving the personalized PageRank linear system."""
    adjacency, scores = np.zeros((n, n)), []
    adjacency[*zip(*edges)] = 1
    np.fill_diagonal(adjacency, 0)
    for matrix, weights in zip((adjacency, adjacency.T), np.transpose(seeds)):
        restart = weights / weights.sum()
        degrees = matrix.sum(axis=1, keepdims=True)
        transitions = np.where(degrees > 0, matrix / np.maximum(degrees, 1), restart)
        scores.append(
            n
            * np.linalg.solve(
                np.eye(n) - damping * transitions.T, (1 - damping) * restart
            )
        )
    return np.transpose(scores)


def run_host_reputation(spark, edges, seeds, *args):
    rows = [(host, *map(float, weights)) for host, weights in enumerate(seeds)]
    reputation = host_reputation(
        spark.createDataFrame(edges, "source INT, target INT"),
        spark.createDataFrame(rows, "host INT, trust DOUBLE, distrust DOUBLE"),
        *args,
    )
    return np.array(sorted(reputation.collect()))[:, 1:]


def test_reputation_matches_personalized_pagerank(spark):
    rng, n = Random(8), 25
    edges = [(rng.randrange(n), rng.randrange(n // 2)) for _ in range(50)]
    seeds = [[rng.choice([0, 0, 0.5, 1]) for _ in range(2)] for _ in range(n)]
    actual = run_host_reputation(spark, edges, seeds, PropagationConfig(0.5))
    assert actual == pytest.approx(
        solve_personalized_pagerank(n, edges, seeds, 0.5), abs=0.001
    )


def test_reputation_propagates_to_end_of_long_chain(spark):
    edges = [(n, n + 1) for n in range(30)]
    seeds = [(1, 0), *[(0, 0)] * 29, (0, 1)]
    assert run_host_reputation(spark, edges, seeds) == pytest.approx(
        solve_personalized_pagerank(31, edges, seeds), abs=1e-8
    )


def test_linked_page_verdicts_match_exact_pagerank_solution(spark, tmp_path):
    rng = Random(5)
    hosts = [
        f"h{n}.example.{rng.choice(['com', 'org', 'org', 'net', 'io'])}"
        for n in range(30)
    ]

    def generate_url(host_id):
        return f"http://{hosts[host_id]}/{rng.choice(['en', 'de', 'fr'])}/"

    edges = [(n, rng.randrange(n + 1)) for n in range(30) for _ in range(2)]
    links = [(generate_url(source), generate_url(target)) for source, target in edges]
    known_urls = [url for url, _ in links] + [
        href for (_, href), (a, b) in zip(links, edges) if a != b
    ]
    rule_verdicts = [
        [
            reference_rule_match(url)[3]
            for url in known_urls
            if reference_rule_match(url)[0] == host
        ]
        for host in hosts
    ]
    seeds = [
        [
            host_verdicts.count(verdict) / len(host_verdicts)
            for verdict in ("allow", "block")
        ]
        for host_verdicts in rule_verdicts
    ]
    trust, distrust = solve_personalized_pagerank(30, edges, seeds).T
    reputation_verdicts = np.where(
        (distrust >= 0.25) & (distrust > trust), "block", "allow"
    )
    expected = [
        reference_rule_match(url)[3] or reputation_verdicts[host_id]
        for (url, _), (host_id, _) in zip(links, edges)
    ]

    pages = [(n, url, f'<a href="{href}">') for n, (url, href) in enumerate(links)]
    actual = queries.url_filters(spark, write_corpus(tmp_path, pages=pages)).collect()
    assert [row.verdict for row in sorted(actual)] == expected
    assert {row.verdict for row in actual if row.host.endswith(".io")} == {
        "allow",
        "block",
    }


def test_reputation_propagates_within_registered_domain_but_not_across_public_suffix(
    spark,
):
    hosts = [
        "www.spam.co.uk",
        "shop.spam.co.uk",
        "library.co.uk",
        "a.hospital.co.uk",
        "co.uk",
    ]
    pages = [(0, f"http://{host}/", None) for host in hosts]
    verdicts = filter_urls(
        spark.createDataFrame(pages, "page_id LONG, url STRING, html STRING"),
        spark.createDataFrame([("block", hosts[0], "/")], RULES_SCHEMA),
        PropagationConfig(tolerance=2.0),
        spark.createDataFrame([("uk",), ("CO.UK",), (None,)], "suffix STRING"),
    )
    assert_rows(
        verdicts.filter("distrust > 0").select("host", "verdict"),
        zip(hosts, ["block"] * 2),
    )
