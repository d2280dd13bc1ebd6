"""HTTP transport: sending requests, decoding response bodies and parsing Retry-After headers."""

import codecs
import re
import urllib.request
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from datetime import UTC, datetime
from email.utils import parsedate_to_datetime
from typing import Any, NamedTuple
from urllib.error import HTTPError
from urllib.parse import quote, urlsplit

from tickertone.functions.markup import iter_start_tags

_CHARSET_PATTERN = re.compile(r"""charset\s*=\s*["']?([\w.:-]+)""", re.IGNORECASE)
_BYTE_ORDER_MARKS = {
    codecs.BOM_UTF8: "utf-8-sig",
    codecs.BOM_UTF16_LE: "utf-16",
    codecs.BOM_UTF16_BE: "utf-16",
}
# Pages that declare these charsets use their supersets in practice, so decode them as browsers do.
_CHARSET_SUPERSETS = {"ascii": "cp1252", "iso8859-1": "cp1252", "gb2312": "gb18030"}


class Response(NamedTuple):
    """An HTTP response. `retry_after` holds the Retry-After header, if present.

    A recorded response may be missing its status or body.
    """

    status: int | None
    content_type: str
    body: bytes | None
    retry_after: str = ""


# A row from a requests DataFrame. Must contain at least `url`.
Request = Mapping[str, Any]

# Returns the response to a request, or raises OSError if none is received.
Transport = Callable[[Request], Response]


@dataclass(frozen=True)
class HttpTransport:
    """Sends HTTP(S) GET requests. Headers may contain secrets, so they are dropped on redirects."""

    headers: Mapping[str, str] = field(default_factory=dict, repr=False)
    timeout_seconds: float = 30.0

    def __call__(self, request: Request) -> Response:
        url = quote(request["url"], safe="%/:?#[]@!$&'()*+,;=")
        if urlsplit(url).scheme not in ("http", "https"):
            raise ValueError(f"Not a web address: {url}")
        http_request = urllib.request.Request(url)
        for name, value in self.headers.items():
            http_request.add_unredirected_header(name, value)
        try:
            response = urllib.request.urlopen(
                http_request, timeout=self.timeout_seconds
            )
        except HTTPError as error:
            response = error
        with response:
            content_type, retry_after = (
                response.headers.get(name, "")
                for name in ("Content-Type", "Retry-After")
            )
            return Response(response.status, content_type, response.read(), retry_after)


def decode_body(response: Response) -> str:
    """Decode the body to valid Unicode, tolerating malformed bytes and invalid charsets.

    Charset precedence is the byte order mark, the Content-Type header, meta tags, then UTF-8.
    """
    try:
        text = response.body.decode(_detect_charset(response), "replace")
    except (LookupError, UnicodeError):
        text = response.body.decode("utf-8", "replace")
    # Some decoders emit lone surrogates, which cannot be stored in a string column.
    return text.encode("utf-16", "surrogatepass").decode("utf-16", "replace")


def _detect_charset(response: Response) -> str:
    for bom, charset in _BYTE_ORDER_MARKS.items():
        if response.body.startswith(bom):
            return charset
    if header_charset := _parse_declared_charset(response.content_type):
        return header_charset
    meta_charset = next(
        filter(
            None,
            map(
                _parse_declared_charset, _iter_meta_charset_declarations(response.body)
            ),
        ),
        "utf-8",
    )
    # If the declaration was readable as ASCII, the document cannot be UTF-16 or UTF-32.
    return "utf-8" if meta_charset.startswith("utf-") else meta_charset


def _iter_meta_charset_declarations(body: bytes) -> Iterator[str]:
    for meta in iter_start_tags(body.decode("latin-1"), "meta"):
        if "charset" in meta:
            yield f"charset={meta['charset']}"
        elif meta.get("http-equiv", "").lower() == "content-type":
            yield meta.get("content", "")


def _parse_declared_charset(text: str) -> str | None:
    """Return the charset declared in `text`, or None if it is missing or unknown."""
    match = _CHARSET_PATTERN.search(text)
    if not match:
        return None
    try:
        charset = codecs.lookup(match[1]).name
    except LookupError:
        return None
    return _CHARSET_SUPERSETS.get(charset, charset)


def parse_retry_after(retry_after: str, now: datetime) -> float:
    """Parse a Retry-After header (seconds or date) into a delay in seconds, or 0 if invalid."""
    if retry_after.strip().isdecimal():
        return float(retry_after)
    try:
        retry_at = parsedate_to_datetime(retry_after)
    except (ValueError, OverflowError):
        return 0.0
    return max(
        (retry_at.replace(tzinfo=retry_at.tzinfo or UTC) - now).total_seconds(), 0.0
    )
