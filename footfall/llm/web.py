"""Column expressions that extract a web page's visible text, declared language and URL parts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
)

# Matches comments, scripts, styles, menus, footers, tags and character references. Unclosed markup
# matches to the end of a malformed page, which keeps the search linear.
_NON_CONTENT_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|(script|style|nav|footer)\b.*?(?:</\1\s*>|\z)|[a-z/!?][^>]*>?)"
    r"|&#?\w{1,31};"
)
_LANGUAGE_VALUE = r"""\s*=\s*["']?([a-z]{2,3})(?![a-z])"""
_HTML_LANG = rf"(?i)<html\b[^<>]*?[\s:]lang{_LANGUAGE_VALUE}"
_META_LANG = rf"(?i)<meta\b[^<>]*?content-language[^<>]*?content{_LANGUAGE_VALUE}"
_HOST = r"^\s*(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/@]*@)?([^/:?#\s]*)"
# The last two labels of a host, or three for second-level domains such as co.uk.
_DOMAIN = r"(?:^|\.)([^.]+\.(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[a-z][^.]*))$"


def _extract_lowercase(text: Column, pattern: str) -> Column:
    return nullif(lower(regexp_extract(text, pattern, 1)), lit(""))


def visible_text(html: Column) -> Column:
    """Strip markup and boilerplate; accurate enough for language detection, but not for display."""
    return regexp_replace(html, _NON_CONTENT_PATTERN, " ")


def declared_language(html: Column) -> Column:
    """Extract the language code declared in the markup, without its region; null if absent."""
    return coalesce(
        _extract_lowercase(html, _HTML_LANG), _extract_lowercase(html, _META_LANG)
    )


def host_of(url: Column) -> Column:
    """Extract the lowercase host from a URL or bare hostname."""
    return _extract_lowercase(lower(url), _HOST)


def domain_of(host: Column) -> Column:
    """Extract a host's registered domain; null for single-label hosts and IP addresses."""
    return _extract_lowercase(host, _DOMAIN)


def suffix_of(host: Column) -> Column:
    """Extract a host's top-level domain; null for single-label hosts and IP addresses."""
    return _extract_lowercase(host, r"\.([a-z][^.]*)$")
