"""Generators for small test tables made up mostly of edge cases.

All posts, names, pages and malformed bodies are synthetic. Values are sampled with a fixed seed
from short lists of edge cases, so that ties, duplicates and nulls often occur together.
"""

import json
from datetime import date, timedelta
from random import Random

from tests.support import utc

BIG_ID = 9_223_372_036_854_775_000

TOKEN_WEIGHTS = [
    (model, token, *weights)
    for model in ("social", "finance")
    for token, weights in {
        "gain": (0.0, 0.25, 1.0),
        "loss": (1.0, 0.25, 0.0),
        "flat": (0.0, 1.0, 0.0),
        "user": (0.015625, 0.0, 0.0),
        "http": (0.0, 0.015625, 0.0),
        "k": (2.0, 0.0, 0.0),
    }.items()
]

_WORDS = [
    *[
        "gain",
        "GAIN",
        "loss",
        "loss",
        "flat",
        "S&P500",
        "#s&p500",
        "ſ&p500",
        "S&amp;P500",
        "",
        "@",
    ],
    *[
        "@ann",
        "@Bob,",
        "@cy_1",
        "a@ann",
        "@@dee",
        "@gain\nloss",
        "httpd",
        "HTTP://loss",
        "😀",
    ],
    *[
        "$ABC",
        "$abc$XY",
        "$$XY",
        "US$BN",
        "$100",
        "$TOOLONG",
        "é$Q",
        "$Q\u0301",
        "x\u0301$Q",
    ],
    *[
        "(ABC)",
        "(XY)",
        "(abc)",
        "\N{KELVIN SIGN}",
        "İgain",
        "gain\u00a0loss",
        "\t",
        "\r\n",
        "\\N",
    ],
    *[
        "https://a.example/markets/x/1?q=1",
        "(https://a.example/markets/y/2\u2003",
        '"a,b"\\',
    ],
]
_NAMES = ["ann", "Ann", "bob", "cy_1", "dee", "ann ", "", None, "😀" * 50, "n" * 51]
_LIKES = [None, -5, 0, 9, 10, 19, 20, 99, 100, 100, 500, 2**31 - 1]
_HREFS = [
    *[f"https://a.example/markets/{path}" for path in ("x/1", "y/2", "/3", "last")],
    "https://A.example/markets/x/1",
]


def _random_text(rng: Random) -> str | None:
    if rng.random() < 0.02:
        return "gain " * 700 + "loss " * rng.choice([300, 1_400])
    return rng.choice([None, *[" ".join(rng.choices(_WORDS, k=k)) for k in range(8)]])


def _random_timestamp(rng: Random):
    start = utc(
        rng.choice(["2024-01-29", "2024-01-29", "2024-01-30", "2024-01-21 23:00"])
    )
    seconds = rng.choice([-1, 0, 0, 1e-6, 1, 299, 300, 1_800, 3_600, 5_400.5, 21_600])
    days = rng.choice([0, 0, 0, 0, -1, -2, -3, -20])
    return None if rng.random() < 0.05 else start + timedelta(days, seconds)


def _generate_posts(rng: Random, langs_or_labels: list) -> list[tuple]:
    return [
        (
            index * 3 - 10,
            rng.choice([None, BIG_ID, *[BIG_ID + rng.randrange(400)] * 8]),
            _random_timestamp(rng),
            _random_text(rng),
            rng.choice(langs_or_labels),
            rng.choice(_LIKES),
            rng.choice(_LIKES),
            rng.choice(_NAMES),
            rng.choice([True, False, None]),
        )
        for index in rng.sample(range(600), 600)
    ]


def _sample_fields(rng: Random, **choices: list) -> dict:
    return {
        name: rng.choice(values)
        for name, values in choices.items()
        if rng.random() < 0.9
    }


def _random_api_post(rng: Random):
    counts = [*_LIKES, 2**31, "many", 1.5]
    entities = [
        {
            "entity": _sample_fields(
                rng, id=["1", "2", None], name=["Oil", "oil", "Ä", None]
            )
        }
        for _ in range(3)
    ]
    post = _sample_fields(
        rng,
        id=[
            *[str(BIG_ID + rng.randrange(380, 420))] * 9,
            "9" * 19,
            "-1",
            " 7",
            "007",
            "",
            None,
        ],
        author_id=["1", "2", "3", "01", "", None],
        created_at=[
            *[
                "2024-01-29T00:00:00.999Z",
                "2024-01-28T19:00:01-05:00",
                "2024-01-27T01:00:00+0100",
            ],
            *[
                "2024-02-30T00:00:00Z",
                "2024-01-29T10:00:00",
                "2024-01-29",
                "today",
                "",
                None,
            ],
        ],
        text=[_random_text(rng)],
        lang=["en", "en", "en", "", None, "😀" * 15, "x" * 16],
        public_metrics=[
            *[_sample_fields(rng, retweet_count=counts, like_count=counts)] * 20,
            3,
        ],
        context_annotations=[entities, entities[:1], [], None],
    )
    return rng.choice([*[post] * 40, None, 7])


def _random_response_body(rng: Random) -> str:
    users = [
        _sample_fields(
            rng, id=["1", "2", "", None], username=_NAMES, verified=[True, False, None]
        )
        for _ in range(rng.randrange(5))
    ]
    posts = [_random_api_post(rng) for _ in range(rng.randrange(8))]
    page = _sample_fields(
        rng,
        data=[*[posts] * 12, None, {"id": "1"}, "none"],
        includes=[*[{"users": users}] * 8, None, []],
        meta=[{"next_token": token} for token in ("a", "b", "c", "d", "", None)],
    )
    return json.dumps(page, ensure_ascii=rng.random() < 0.5) + rng.choice(["", " \n"])


def _generate_search_responses(rng: Random) -> list[tuple]:
    rows = []
    for run_id in range(2, 60):
        for page_no in rng.choice(
            [[1], [1, 2], [1, 2, 3, 4], [1, 2, 4], [2, 3], [0, 1]]
        ):
            status, body = 200, _random_response_body(rng)
            if rng.random() < 0.2:
                malformed = [
                    body[:-4],
                    body + "}",
                    body + " junk",
                    f"[{body}]",
                    f"{body},{body}",
                ]
                status = rng.choice([200, 200, 200, 429, None])
                body = rng.choice(
                    [*malformed, body, "{'data': []}", "null", "", "<html>", None]
                )
            token = rng.choice([None, None if page_no == 1 else "a", "a", "b", "c", ""])
            fetched_at = utc("2024-01-30") + timedelta(
                seconds=rng.choice([0, 0.5, 60, 7_200])
            )
            rows += [(run_id, page_no, fetched_at, token, status, body)] * rng.choice(
                [1, 1, 3]
            )
    return rng.sample(rows, len(rows))


def _generate_search_runs(rng: Random) -> list[tuple]:
    starts = [
        "2024-01-30",
        "2024-01-30 23:59:59.999",
        "2024-01-29 23:59:59.9",
        "2024-01-28 02:00",
    ]
    queries = ['lang:en "S&P500"', "", "~a*b+c %7E/é指😀"]
    return [
        (run_id, utc(rng.choice(starts)), rng.choice(queries), rng.random() < 0.8)
        for run_id in range(55)
    ]


def _generate_scans(rng: Random) -> list[tuple]:
    sizes = {1: 3, 2: 40, 3: 999, 4: 1_000, 5: 1_001, 6: 1_300, 7: 60}
    return [
        (
            scan_id,
            seq,
            BIG_ID + rng.randrange(300, 700),
            _random_timestamp(rng),
            rng.choice([None, ("ann", rng.random() < scan_id % 3 / 30)]),
            _random_text(rng),
            rng.choice(["en", "en", "EN", None]),
            rng.choice([None, None, None, BIG_ID + rng.randrange(350, 450)]),
            rng.choice(_LIKES),
            rng.choice(_LIKES),
        )
        for scan_id, size in sizes.items()
        for seq in rng.sample(range(-70, size * scan_id), size)
    ]


_MARKUP_FRAGMENTS = [
    *[
        '<div class="artSyn">',
        "<DIV id=b CLASS='x\tartText'>",
        "<div class=artText>",
        "<div>",
    ],
    *[
        '<div class="arttext artTextual">',
        '<span class="artText">',
        '<div title="artSyn>">',
    ],
    *[
        "</div>",
        "</div>",
        "</DIV >",
        "<p>",
        "<br/>",
        '<img alt="a > b">',
        "<divider>",
        "1 < 2 ",
    ],
    *[
        "<!-- </div> <a href=/markets/c> -->",
        "<script>x='<div class=artSyn>&amp;'</script>",
    ],
    *[
        "Synopsis gain ",
        " loss\n\n flat ",
        "ERR-RTF",
        "&nbsp;",
        "&#x20AC;&amp;lt;",
        "\u200b",
    ],
    "\x1c",
    *[
        '<a href="/markets/x/1">',
        "<A\nHREF=/markets/y/2>",
        "<a href='/marketsX?a=1&amp;b=2' >",
    ],
    *[
        '<a href="/markets/x/1" download>',
        '<a href="/Markets/z">',
        "<a name=top>",
        "<abbr>",
    ],
    *[
        "</a>",
        '<a href="/markets/stocks/recos/9">',
        '<a href="https://a.example/markets/x/1">',
    ],
]


def random_markup(rng: Random) -> str:
    return "".join(rng.choices(_MARKUP_FRAGMENTS, k=rng.randrange(40)))


def _generate_pages(rng: Random) -> list[tuple]:
    template = "https://a.example/archivelist/year-2012,month-{},starttime-{}.cms"
    day_urls = [
        template.format(2 if serial < 40969 else 3, serial)
        for serial in range(40960, 40975)
    ]
    urls = [*day_urls, *_HREFS * 3, "https://a.example/marketsX?a=1&b=2"]
    duplicate_html = '<div class="artSyn">Synopsis gain</div>'
    return [
        (
            fetch_id,
            rng.choice(urls),
            utc("2024-01-30") - timedelta(seconds=fetch_id),
            rng.choice([200, 200, 200, 200, 404, None]),
            rng.choice(
                [
                    *[random_markup(rng)] * 5,
                    duplicate_html,
                    duplicate_html + "<p>",
                    "",
                    None,
                ]
            ),
        )
        for fetch_id in rng.sample(range(1, 500), 160)
    ]


def _generate_crawl_requests() -> list[tuple]:
    ranges = [
        *[
            ("2012-02-20", "2012-03-08"),
            ("2012-02-29", "2012-02-29"),
            (None, "2008-01-02"),
        ],
        *[
            ("2024-01-28", None),
            ("2007-12-31", "2008-01-02"),
            ("2012-03-02", "2012-03-01"),
        ],
        *[
            ("2012-2-28", "2012-03-01"),
            ("2012-02-28", "2012-02-30"),
            ("", None),
            ("2012", "2013"),
        ],
        *[
            ("2012-02-28\n", "2012-03-01"),
            ("2012-02-28", "2012-03-01T00:00"),
            ("2024-01-31", None),
        ],
    ]
    return [
        (i, "https://a.example", *dates, utc("2024-01-30"))
        for i, dates in enumerate(ranges)
    ]


def _generate_raw_articles(rng: Random) -> list[tuple]:
    blocks = [
        None,
        "",
        " \u3000\x1f",
        "\u200b",
        "short",
        "Synopsis A  b \x85",
        "😀" * 9,
        "ERR-RTF",
    ]
    blocks += [" ERR-RTF ", "\u2028x\n\n y\u00a0z \n", "Synopsisgain", "gain"]
    return [
        (
            result_id,
            date(2024, 1, rng.randrange(1, 31)),
            rng.choice(_HREFS),
            rng.choice([None, *[rng.choices(blocks, k=k) for k in range(5)]]),
        )
        for result_id in rng.sample(range(300), 200)
    ]


def _generate_corpus(rng: Random) -> list[tuple]:
    return [
        (
            article_id,
            date(2024, 1, 30) - timedelta(rng.randrange(40)),
            rng.choice(_HREFS),
            rng.choice([_random_text(rng), "gain"]),
            rng.choice([_random_text(rng), _random_text(rng), "gain"]),
        )
        for article_id in rng.sample(range(400), 300)
    ]


def _generate_export_files(rng: Random) -> list[tuple]:
    days = ["2012-02-29"] * 8 + [
        '"2012-02-29"',
        "",
        '""',
        "2013-02-29",
        "2012-2-9",
        " 2012-02-29",
    ]
    fields = [
        "gain",
        " loss ",
        "",
        '""',
        '"a,\n\nb"',
        r'"say \"gain\""',
        r'"\\"',
        r"a\b",
        r'"a\b"',
    ]
    fields += ['" "', "#", "😀", r"\N", "null", '"a\r\nb"', r'"\\\""']

    def random_record() -> str:
        day = rng.choice(days)
        n_fields = rng.choice([2, 3, 3, 4])
        return ",".join([day, *rng.choices(fields, k=n_fields)])

    def random_csv() -> str:
        lines = [
            "Dt,href,Synopsis,News",
            *[random_record() for _ in range(rng.randrange(12))],
        ]
        ending = rng.choice(
            ["", "\n", '\n2012-02-29,a,b,"open\n', '\n2012-02-29,a,b,"c\\"']
        )
        return rng.choice(["", "\n"]) + rng.choice(["\n", "\n\n"]).join(lines) + ending

    names = [f"export/part-{number}.csv" for number in range(40)] + [
        "export/a.CSV",
        "a.csv.crc",
    ]
    return [(name, random_csv()) for name in names] + [
        ("export/_SUCCESS", ""),
        ("empty.csv", ""),
    ]


def _generate_recorded_search_responses(rng: Random) -> list[tuple]:
    """Generate responses whose pagination tokens quickly form a cycle or point to a missing row."""
    return [
        (run_id, token, rng.choice([*[200] * 20, 429, None]), body)
        for run_id in range(2, 60)
        for token in ("", "a", "b", "c", "d")
        for body in [
            rng.choice([*[_random_response_body(rng)] * 20, '{"data": [', None])
        ]
        if rng.random() < 0.95
    ]


def _generate_recorded_web_responses(rng: Random) -> list[tuple]:
    latest_by_url = {
        url: (status, html) for _, url, _, status, html in _generate_pages(rng)
    }
    return [
        (url, status, f"text/html; charset={charset}", body)
        for url, (status, html) in latest_by_url.items()
        for charset in [rng.choice(["utf-8", "utf-16"])]
        for body in [None if html is None else html.encode(charset)]
    ]


def generate_tables(seed: int = 1) -> dict[str, list[tuple]]:
    rng = Random(seed)
    labels = ["negative", "neutral", "positive"] * 3 + ["Positive", "unclear", None]
    return {
        "search_runs": _generate_search_runs(rng),
        "search_responses": _generate_search_responses(rng),
        "raw_tweets": _generate_posts(rng, ["en", "en", None, "😀" * 15, "x" * 16]),
        "polar_tweets": _generate_posts(rng, labels),
        "scraped_posts": _generate_scans(rng),
        "crawl_requests": _generate_crawl_requests(),
        "page_store": _generate_pages(rng),
        "raw_articles": _generate_raw_articles(rng),
        "news_corpus": _generate_corpus(rng),
        "news_labels": [
            (article_id, rng.choice(labels)) for article_id in range(100, 450)
        ],
        "corpus_files": _generate_export_files(rng),
        "model_weights": TOKEN_WEIGHTS,
        "search_answers": _generate_recorded_search_responses(rng),
        "web_answers": _generate_recorded_web_responses(rng),
    }
