"""Extract anchors and text blocks from HTML pages.

Spark's XML functions require well-formed markup, which crawled pages lack, so both extractors
run in Python as Arrow UDFs. They follow HTML's rules for tag, comment and script boundaries
without building a DOM tree: each regex match consumes everything up to the next target tag.
"""

import re
from collections.abc import Collection, Iterator
from html import unescape
from html.entities import html5

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

_FLAGS = re.ASCII | re.DOTALL | re.IGNORECASE

# Elements whose content is text rather than markup. Entities are decoded only in RCDATA elements.
_RAW_TEXT_ELEMENTS = ("script", "style")
_RCDATA_ELEMENTS = ("title", "textarea")

_TAG_NAME_END = r"(?=[\s/>])"
_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?|[^\s>]*+))*+"""
_TAG = rf"</?[a-z]{_ATTRIBUTES}>?"
_COMMENT = r"<!--(?:-?>|.*?(?:--!?>|\Z))|<(?:[!?]|/(?=[^a-z]))[^>]*+>?"

_ATTRIBUTE = re.compile(
    r"""([^\s/][^\s/=]*)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", _FLAGS
)
_ATTRIBUTE_ENTITY = re.compile(r"&(?:#\w+;?|([a-z0-9]++(?:;|(?!=))))", _FLAGS)
_CLASS_NAME = re.compile(r"\S+", _FLAGS)
_LONG_CHAR_REFERENCE = re.compile(r"&#(\d{9,})", _FLAGS)


def _build_text_element_pattern(names: Collection[str], content: str) -> str:
    return "|".join(
        rf"<{name}{_TAG_NAME_END}{_ATTRIBUTES}>{content}(?=</{name}{_TAG_NAME_END}|\Z)"
        for name in names
    )


_HTML_TOKEN = re.compile(
    rf"{_build_text_element_pattern(_RAW_TEXT_ELEMENTS + _RCDATA_ELEMENTS, '(.*?)')}|{_COMMENT}|{_TAG}|(.[^<]*)",
    _FLAGS,
)


def _compile_tag_scanner(name: str) -> re.Pattern:
    """Compile a regex capturing (preceding markup, `<` or `</`, attributes) for each `name` tag.

    The final match contains the rest of the page and no tag.
    """
    name = re.escape(name) + _TAG_NAME_END
    skip_pattern = rf"{_build_text_element_pattern(_RAW_TEXT_ELEMENTS + _RCDATA_ELEMENTS, '.*?')}|{_COMMENT}|{_TAG}|<"
    return re.compile(
        rf"((?:[^<]++|(?!</?{name})(?:{skip_pattern}))*+)(?:(</?){name}({_ATTRIBUTES})>|.*)",
        _FLAGS,
    )


def _decode_references(text: str) -> str:
    # Python rejects integer strings with thousands of digits. Truncating to eight significant
    # digits is safe because such a value is already outside the Unicode range.
    return unescape(
        _LONG_CHAR_REFERENCE.sub(lambda match: "&#0" + match[1].lstrip("0")[:8], text)
    )


def _decode_entity(match: re.Match) -> str:
    # In attributes, only complete entity names are decoded, so `?a=1&copy=2` is left unchanged.
    return (
        _decode_references(match[0])
        if match[1] is None or match[1] in html5
        else match[0]
    )


def _parse_attributes(raw_attrs: str) -> dict[str, str]:
    attrs: dict[str, str] = {}
    for name, double_quoted, single_quoted, unquoted in _ATTRIBUTE.findall(raw_attrs):
        value = double_quoted or single_quoted or unquoted
        attrs.setdefault(name.lower(), _ATTRIBUTE_ENTITY.sub(_decode_entity, value))
    return attrs


def iter_start_tags(page: str, name: str) -> Iterator[dict[str, str]]:
    """Lazily yield the attributes of each start tag with the given name."""
    return (
        _parse_attributes(match[3])
        for match in _compile_tag_scanner(name).finditer(page)
        if match[2] == "<"
    )


def _extract_text(markup: str) -> str:
    return "".join(
        script or style or _decode_references(title or textarea or text)
        for script, style, title, textarea, text in _HTML_TOKEN.findall(markup)
    )


def _anchors(page: str, scanner: re.Pattern) -> list[tuple[str, int]]:
    start_tags = (
        _parse_attributes(raw_attrs)
        for _, bracket, raw_attrs in scanner.findall(page)
        if bracket == "<"
    )
    return [(attrs["href"], len(attrs)) for attrs in start_tags if "href" in attrs]


def _blocks(page: str, scanner: re.Pattern, classes: frozenset[str]) -> list[str]:
    blocks: list[list[str]] = []
    open_blocks: dict[int, list[str]] = {}
    depth = 0
    for preceding_markup, bracket, raw_attrs in scanner.findall(page):
        if open_blocks and preceding_markup:
            text = _extract_text(preceding_markup)
            for fragments in open_blocks.values():
                fragments.append(text)
        if bracket == "<":
            depth += 1
            if not classes.isdisjoint(
                _CLASS_NAME.findall(_parse_attributes(raw_attrs).get("class", ""))
            ):
                open_blocks[depth] = []
                blocks.append(open_blocks[depth])
        elif bracket == "</":
            open_blocks.pop(depth, None)
            depth -= 1
    return ["".join(fragments) for fragments in blocks]


def anchors(html: Column) -> Column:
    """Extract a page's links in document order, as structs of (href, n_attributes)."""
    scanner = _compile_tag_scanner("a")
    return_type = pa.list_(
        pa.struct([("href", pa.string()), ("n_attributes", pa.int32())])
    )

    @arrow_udf("ARRAY<STRUCT<href: STRING, n_attributes: INT>>")
    def page_anchors(pages: pa.Array) -> pa.Array:
        return pa.array(
            [_anchors(page or "", scanner) for page in pages.to_pylist()], return_type
        )

    # Mark the UDF nondeterministic so the optimizer cannot duplicate it into a filter and parse
    # each page twice.
    return page_anchors.asNondeterministic()(html)


def extract_text_blocks(html: Column, tag: str, classes: Collection[str]) -> Column:
    """Extract the text of each `tag` element with any of the given classes, in document order.

    A block contains the text of all its descendants, including scripts but excluding comments.
    Each nested match produces its own block, and an unclosed element runs to the end of the page.
    """
    scanner = _compile_tag_scanner(tag)
    target_classes = frozenset(classes)

    @arrow_udf("ARRAY<STRING>")
    def page_blocks(pages: pa.Array) -> pa.Array:
        blocks_per_page = [
            _blocks(page or "", scanner, target_classes) for page in pages.to_pylist()
        ]
        return pa.array(blocks_per_page, pa.list_(pa.string()))

    return page_blocks.asNondeterministic()(html)
