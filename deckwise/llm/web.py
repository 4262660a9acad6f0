"""Column expressions for parsing HTML and URLs."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
)

_HIDDEN_CONTENT_PATTERN = r"(?is)<(script|style)\b.*?(?:</\1\s*>|\z)|<!--.*?(?:-->|\z)"
_TAG_OR_ENTITY_PATTERN = r"<[^<>]*+>|&#?\w{1,10};"
_LANGUAGE_CODE_PATTERN = r"""\s*=\s*["']?\s*([a-z]{2,3})(?![a-z])"""
_LANGUAGE_DECLARATION_PATTERNS = (
    rf"(?i)<html\b[^<>]*?[\s:]lang{_LANGUAGE_CODE_PATTERN}",
    rf"(?i)<meta\b(?=[^<>]*content-language)[^<>]*?\scontent{_LANGUAGE_CODE_PATTERN}",
)
_HOST_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:\s]+)"
# Many country-code TLDs only allow registration under one of these second-level domains.
_PUBLIC_SUFFIX_PATTERN = r"(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[^.]++)$"


def _extract_lower_or_null(text: Column, pattern: str) -> Column:
    return nullif(lower(regexp_extract(text, pattern, 1)), lit(""))


def extract_visible_text(html: Column) -> Column:
    """Strip scripts, styles, comments, tags and character references from HTML."""
    return regexp_replace(
        regexp_replace(html, _HIDDEN_CONTENT_PATTERN, " "), _TAG_OR_ENTITY_PATTERN, " "
    )


def extract_declared_language(html: Column) -> Column:
    """Return the language code, without region, from the ``html`` or a ``meta`` tag, or null."""
    return coalesce(
        *(
            _extract_lower_or_null(html, pattern)
            for pattern in _LANGUAGE_DECLARATION_PATTERNS
        )
    )


def extract_host(url: Column) -> Column:
    """Return the lowercase hostname of a URL, or null."""
    return _extract_lower_or_null(url, _HOST_PATTERN)


def extract_domain(host: Column) -> Column:
    """Return the registered domain, such as ``example.co.uk``, or null for a host without dots."""
    return _extract_lower_or_null(host, rf"(?:^|\.)([^.]++\.{_PUBLIC_SUFFIX_PATTERN})")


def extract_tld(host: Column) -> Column:
    """Return the top-level domain, such as ``uk``, or null for a host without dots."""
    return _extract_lower_or_null(host, r"\.([^.]++)$")
