"""Naive pure-Python reference implementations for results that cannot be expressed in SQL."""

import math
import re
from collections import Counter
from datetime import date, timedelta
from html.parser import HTMLParser

from tests.support import read_stored_rows

NEWS_LABELS = ["positive", "negative", "neutral"]
POST_LABELS = ["negative", "neutral", "positive"]


class ReferencePageParser(HTMLParser):
    """Extract a page's links and text blocks with the standard library's HTML parser."""

    def __init__(self, html):
        super().__init__()
        self.anchors = []
        self._blocks = []
        self._open_divs = []
        self.feed(html or "")
        self.close()
        self.blocks = [text for text in map("".join, self._blocks) if text.strip()]
        self.story_paths = [
            anchor["href"]
            for anchor in self.anchors
            if list(anchor) == ["href"]
            and re.search("/markets", anchor["href"] or "")
            and "/markets/stocks/recos" not in anchor["href"]
        ]

    def handle_starttag(self, tag, attrs):
        if tag == "a":
            self.anchors.append(dict(attrs))
        if tag == "div":
            self._open_divs.append([])
            if {"artText", "artSyn"} & set((dict(attrs).get("class") or "").split()):
                self._blocks.append(self._open_divs[-1])

    def handle_endtag(self, tag):
        if tag == "div" and self._open_divs:
            self._open_divs.pop()

    def handle_data(self, data):
        for fragments in self._open_divs:
            fragments.append(data)

    def article(self):
        """Return (synopsis, news), or None if the page has no text blocks."""
        match self.blocks:
            case []:
                return None
            case [summary] | [summary, "ERR-RTF", *_]:
                return (summary[len("Synopsis") :].strip(),) * 2
            case [summary, body, *_]:
                return (
                    summary[len("Synopsis") :].strip(),
                    re.sub(r"\s+", " ", body).strip(),
                )


def parse_strict_date(text):
    try:
        parsed = date.fromisoformat(text)
    except ValueError:
        return None
    return parsed if parsed.isoformat() == text else None


def load_recorded_pages(data_dir):
    """Return each recorded response with its status and decoded HTML, keyed by URL."""

    def decode_body(content_type, body):
        if body[:2] in (b"\xff\xfe", b"\xfe\xff"):
            return body.decode("utf-16", "replace")
        charset_hints = f"{content_type} {body[:1024].decode('latin-1')}".lower()
        charset = re.search("utf-8|windows-1252|iso-8859-15?|euc-jp", charset_hints)
        is_utf8 = body.startswith(b"\xef\xbb\xbf") or not charset
        return body.decode("utf-8-sig" if is_utf8 else charset[0], "replace")

    return {
        row["url"]: row
        | {"html": None if body is None else decode_body(row["content_type"], body)}
        for row in read_stored_rows(data_dir, "web_answers")
        for body in [row["body"]]
    }


class ReferenceCrawler:
    """Compute the expected archive days and links for all crawl requests in a data directory."""

    def __init__(self, data_dir, latest=None):
        self.fetches = sorted(
            read_stored_rows(data_dir, "page_store"), key=lambda row: row["fetch_id"]
        )
        self.latest = (
            {fetch["url"]: fetch for fetch in self.fetches}
            if latest is None
            else latest
        )
        self.requests = read_stored_rows(data_dir, "crawl_requests")
        self.days, self.links = [], []
        for request in self.requests:
            for day in self._range(request):
                serial = (day - date(1899, 12, 30)).days
                page = f"year-{day.year},month-{day.month},starttime-{serial}.cms"
                url = f"{request['site']}/archivelist/{page}"
                self.days.append((request["crawl_id"], day, url))
                for position, path in enumerate(
                    ReferencePageParser(self.html(url)).story_paths, 1
                ):
                    self.links.append(
                        (request["crawl_id"], day, position, request["site"] + path)
                    )

    def html(self, url):
        return self.latest.get(url, {}).get("html")

    def versions(self):
        """Return (url, fetch_id, synopsis, news) tuples in fetch order."""
        pages = [
            (f, ReferencePageParser(f["html"]).article())
            for f in self.fetches
            if f["status"] == 200
        ]
        return [
            (fetch["url"], fetch["fetch_id"], *article)
            for fetch, article in pages
            if article
        ]

    @staticmethod
    def _range(request):
        start = request["start_date"]
        end = request["end_date"]
        first_day = date(2008, 1, 1) if start is None else parse_strict_date(start)
        last_day = (
            request["requested_at"].date() if end is None else parse_strict_date(end)
        )
        if not first_day or not last_day or first_day.year < 2008:
            return []
        return [
            first_day + timedelta(offset)
            for offset in range((last_day - first_day).days + 1)
        ]


def parse_csv_records(content):
    """Parse CSV character by character into field lists. An unclosed quote yields a None record."""
    records, fields, in_quotes, is_blank = [], [""], False, True
    characters = iter(content + "\n")
    for character in characters:
        if character == "\n" and not in_quotes:
            records += [] if is_blank else [[field or None for field in fields]]
            fields, is_blank = [""], True
            continue
        is_blank = False
        if in_quotes and character == "\\":
            escaped = next(characters)
            fields[-1] += escaped if escaped in '"\\' else character + escaped
        elif character == '"':
            in_quotes = not in_quotes
        elif character == "," and not in_quotes:
            fields.append("")
        else:
            fields[-1] += character
    return records + [None] * in_quotes


def load_exported_articles(data_dir):
    """Return valid (file_name, dt, href, synopsis, news) rows and each invalid row's file name."""
    valid_rows, invalid_rows = [], []
    for file in read_stored_rows(data_dir, "corpus_files"):
        name = file["file_name"]
        for fields in (
            parse_csv_records(file["content"])[1:] if name.endswith(".csv") else []
        ):
            if (
                fields
                and len(fields) == 4
                and (fields[0] is None or parse_strict_date(fields[0]))
            ):
                valid_rows.append(
                    (name, fields[0] and parse_strict_date(fields[0]), *fields[1:])
                )
            else:
                invalid_rows.append((name,))
    return valid_rows, invalid_rows


class ReferenceModel:
    def __init__(self, data_dir, name, labels):
        rows = [
            row
            for row in read_stored_rows(data_dir, "model_weights")
            if row["model_name"] == name
        ]
        self.weights = {row["token"]: row for row in rows}
        self.labels = labels

    def logits(self, text):
        words = [word.lower() for word in re.findall("[A-Za-z]+", text)]
        weight_rows = [self.weights[word] for word in words if word in self.weights]
        return [sum(row[f"w_{label}"] for row in weight_rows) for label in self.labels]

    def label(self, text):
        return max(zip(self.logits(text), range(3), self.labels))[2]

    def scores(self, text):
        if text is None:
            return (None,) * 4
        exps = [math.exp(logit - max(self.logits(text))) for logit in self.logits(text)]
        return self.label(text), *[
            round(value / sum(exps) * 1e4) / 1e4 for value in exps
        ]


def build_mention_edges(data_dir):
    rows = sorted(read_stored_rows(data_dir, "raw_tweets"), key=lambda row: row["id"])
    edges = Counter()
    for post in {row["tweet_id"]: row for row in rows}.values():
        if None not in (post["tweet_id"], post["username"], post["tweet"]):
            author = post["username"].encode().lower().decode()
            mentions = {
                name.lower()
                for name in re.findall(r"\B@(\w+)", post["tweet"], re.ASCII)
            }
            edges.update((author, name) for name in mentions - {author})
    return edges


def pagerank(edges):
    nodes = {node for edge in edges for node in edge}
    out_weight = Counter()
    for (source, _), weight in edges.items():
        out_weight[source] += weight
    ranks = {node: 1 / len(nodes) for node in nodes}
    for _ in range(200):
        teleport_mass = 0.15 + 0.85 * sum(
            ranks[node] for node in nodes if node not in out_weight
        )
        next_ranks = {node: teleport_mass / len(nodes) for node in nodes}
        for (source, target), weight in edges.items():
            next_ranks[target] += 0.85 * ranks[source] * weight / out_weight[source]
        ranks = next_ranks
    return ranks


def find_connected_components(edges):
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for edge in edges for node in edge}
    for source, target in edges:
        merged = components[source] | components[target]
        components.update(dict.fromkeys(merged, merged))
    return components
