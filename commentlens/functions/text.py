"""Comment text cleaning as Spark column expressions.

The cleaner decodes HTML entities, strips tags, links, @mentions and #hashtags,
squashes white space and lower-cases, in that order.  Everything but entity
decoding is a JVM regular expression, so it stays inside whole-stage codegen.
Entity decoding follows the HTML5 rules of Python's ``html.unescape``; it runs in
an Arrow-batched pandas UDF that only receives texts containing ``&``.

The patterns spell character classes out instead of using ``\\s`` and ``\\w``,
whose meaning differs between Java and Python regular expressions.
"""

from __future__ import annotations

import html

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# White space: U+0009..U+000D, U+001C..U+001F, U+0085 and Unicode separators.
WHITE_SPACE = r"\t-\r\x1c-\x1f\x85\p{Z}"

# Tags: '<', one or more characters other than '>', then '>'.
TAG_PATTERN = r"<[^>]+>"
# Links: 'http', or 'www' plus any character but a line feed, then non-space run.
URL_PATTERN = r"(?i)(?:http|www[^\n])[^" + WHITE_SPACE + r"]+"
# Mentions and hashtags: '@' or '#' then letters, digits or underscores.
MENTION_PATTERN = r"[@#][\p{L}\p{N}_]+"
# A raw text holds a link when a lower-case scheme is followed by one of
# '!', U+0024..U+005F or 'a'..'z'.
HAS_URL_PATTERN = r"https?://[!$-_a-z]"
WHITE_RUN_PATTERN = "[" + WHITE_SPACE + "]+"


def _as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _unescape_series(texts: pd.Series) -> pd.Series:
    return texts.map(lambda t: t if t is None else html.unescape(t))


_unescape_udf = F.pandas_udf(_unescape_series, StringType())


def decode_entities(c) -> Column:
    """Replace every HTML5 character reference once; null stays null.

    Only texts holding '&' cross into Python; the rest pass through unchanged.
    """
    c = _as_col(c)
    decoded = _unescape_udf(F.when(c.contains("&"), c))
    return F.coalesce(decoded, c)


def strip_tags(c) -> Column:
    """Replace each HTML-like tag with one space."""
    return F.regexp_replace(_as_col(c), TAG_PATTERN, " ")


def strip_urls(c) -> Column:
    """Delete link-like runs that start with http or www, in any letter case."""
    return F.regexp_replace(_as_col(c), URL_PATTERN, "")


def strip_mentions(c) -> Column:
    """Delete @mentions and #hashtags."""
    return F.regexp_replace(_as_col(c), MENTION_PATTERN, "")


def squash_whitespace(c) -> Column:
    """Collapse white-space runs to one space and trim both ends."""
    return F.trim(F.regexp_replace(_as_col(c), WHITE_RUN_PATTERN, " "))


def lowercase(c) -> Column:
    """Full Unicode default lower-case mapping."""
    return F.lower(_as_col(c))


def fill_text(c) -> Column:
    """Null text becomes the empty string."""
    return F.coalesce(_as_col(c), F.lit(""))


def clean_text(c) -> Column:
    """The whole cleaner: never null, trimmed, single-spaced, lower-case."""
    c = _as_col(c)
    cleaned = lowercase(squash_whitespace(strip_mentions(strip_urls(strip_tags(decode_entities(c))))))
    return fill_text(cleaned)


def has_url(c) -> Column:
    """Whether the raw text holds an http(s) link; null text gives false."""
    return F.coalesce(_as_col(c).rlike(HAS_URL_PATTERN), F.lit(False))


def text_length(c) -> Column:
    """Length in Unicode code points."""
    return F.length(_as_col(c)).cast("int")


# Equivalent SQL (DuckDB, RE2 patterns) over the bronze table, for checking the
# column expressions above.  Entity decoding has no SQL counterpart.
_SQL_WHITE = r"\t-\r\x{1c}-\x{1f}\x{85}\p{Z}"
HAS_URL_SQL = r"""
SELECT comment_id, text, coalesce(regexp_matches(text, 'https?://[!$-_a-z]'), false) AS has_url
FROM bronze_comments
"""
STRIP_TAGS_SQL = r"""
SELECT comment_id, text, regexp_replace(text, '<[^>]+>', ' ', 'g') AS stripped FROM bronze_comments
"""
STRIP_URLS_SQL = r"""
SELECT comment_id, text, regexp_replace(text, '(?i)(?:http|www[^\n])[^""" + _SQL_WHITE + r"""]+', '', 'g') AS stripped
FROM bronze_comments
"""
STRIP_MENTIONS_SQL = r"""
SELECT comment_id, text, regexp_replace(text, '[@#][\p{L}\p{N}_]+', '', 'g') AS stripped FROM bronze_comments
"""
SQUASH_WHITESPACE_SQL = r"""
SELECT comment_id, text, trim(regexp_replace(text, '[""" + _SQL_WHITE + r"""]+', ' ', 'g'), ' ') AS squashed
FROM bronze_comments
"""
FILL_DEFAULTS_SQL = """
SELECT comment_id, coalesce(text, '') AS text_filled, like_count FROM bronze_comments
"""
