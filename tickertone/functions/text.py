"""Text masking, cleaning, tokenization and entity extraction for posts and articles."""

import re
import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_size,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    transform,
    translate,
    trim,
    url_encode,
    when,
)

# Fragments for use inside regex character classes. Article cleaning also treats the separators
# U+001C to U+001F as whitespace.
_UNICODE_SPACE = r"\p{Z}\t\n\x0B\f\r\x85"
_SPACE = _UNICODE_SPACE + r"\x1C\x1D\x1E\x1F"

# Each pattern puts a literal prefix before its lookbehind so the regex engine can skip ahead.
# Texts that do not contain the literal bypass the regex entirely.
_MENTION_TOKEN = r"@(?<![^ ]@)[^ ]+"
_LINK_TOKEN = r"http(?<![^ ]http)[^ ]*"
_CASHTAG = r"\$(?<!\w\$)([A-Za-z]{1,6})(?!\w)"
_MENTIONED_NAME = r"@(?<!\w@)(\w+)"


def mask(text: Column) -> Column:
    """Replace mentions and links with the placeholders that social sentiment models expect.

    Tokens are delimited by ASCII spaces. `@something` becomes `@user`, and any token starting
    with `http` becomes `http`.
    """
    masked = text
    for literal, pattern, placeholder in (
        ("@", _MENTION_TOKEN, "@user"),
        ("http", _LINK_TOKEN, "http"),
    ):
        replaced = regexp_replace(masked, pattern, placeholder)
        masked = when(text.contains(literal), replaced).otherwise(masked)
    return masked


def _extract_matches(text: Column, literal: str, pattern: str, group: int) -> Column:
    """Extract `group` from every match of a pattern that requires `literal`; null for null text."""
    matches = regexp_extract_all(text, lit(pattern), group)
    return when(text.contains(literal), matches).when(text.isNotNull(), array())


def count_masked_mentions(text: Column) -> Column:
    """Count the tokens that `mask` replaces with `@user`."""
    return array_size(_extract_matches(text, "@", _MENTION_TOKEN, 0))


def count_masked_links(text: Column) -> Column:
    """Count the tokens that `mask` replaces with `http`."""
    return array_size(_extract_matches(text, "http", _LINK_TOKEN, 0))


def tokens(text: Column, min_letters: int = 1) -> Column:
    """Extract all maximal runs of at least `min_letters` ASCII letters, lowercased and in order."""
    return regexp_extract_all(ascii_lower(text), lit(f"[a-z]{{{min_letters},}}"), 0)


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def ascii_upper(text: Column) -> Column:
    """Uppercase ASCII letters only."""
    return translate(text, string.ascii_lowercase, string.ascii_uppercase)


def contains_phrase(text: Column, phrase: str) -> Column:
    """Check whether the text contains the literal phrase, ignoring case for ASCII letters only."""
    return text.rlike("(?i)" + re.escape(phrase))


def is_blank(text: Column) -> Column:
    """Check whether the text is null, empty or whitespace-only."""
    return text.isNull() | ~text.rlike(f"[^{_SPACE}]")


def trim_space(text: Column) -> Column:
    """Strip leading and trailing whitespace, including Unicode whitespace."""
    trailing = rf"[{_SPACE}](?<![{_SPACE}]{{2}})[{_SPACE}]*+\z"
    return regexp_replace(text, rf"\A[{_SPACE}]+|{trailing}", "")


def collapse_space(text: Column) -> Column:
    """Collapse each run of whitespace to a single ASCII space and trim both ends."""
    # The pattern skips single ASCII spaces to avoid a no-op replacement per word.
    return trim(regexp_replace(text, f"[{_SPACE}](?:[{_SPACE}]+|(?<! ))", " "))


def cashtags(text: Column) -> Column:
    """Extract the distinct tickers written as `$ABC` in a post, uppercased."""
    return array_distinct(
        transform(_extract_matches(text, "$", _CASHTAG, 1), ascii_upper)
    )


def extract_article_tickers(text: Column) -> Column:
    """Extract the distinct tickers written as `Name (ABC)` in an article."""
    return array_distinct(regexp_extract_all(text, lit(r"\(([A-Z]{1,6})\)")))


def extract_mentions(text: Column) -> Column:
    """Extract the distinct usernames written as `@name` in a post, lowercased."""
    return array_distinct(
        transform(_extract_matches(text, "@", _MENTIONED_NAME, 1), ascii_lower)
    )


def extract_urls(text: Column) -> Column:
    """Extract the distinct URLs in a post, without query strings or fragments."""
    return array_distinct(
        _extract_matches(text, "http", f"https?://[^?#{_UNICODE_SPACE}]*", 0)
    )


def percent_encode(text: Column) -> Column:
    """Percent-encode every UTF-8 byte except the unreserved characters of RFC 3986."""
    encoded = url_encode(text)
    for form_encoding, replacement in (("+", "%20"), ("*", "%2A"), ("%7E", "~")):
        encoded = replace(encoded, lit(form_encoding), lit(replacement))
    return encoded
