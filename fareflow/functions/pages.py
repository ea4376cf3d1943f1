"""Fields of stored search pages, read with native regular expressions.

A page is scanned for start tags (attribute values may hold ``>``), after
removing scripts, styles and comments, so text inside them is never taken
for an element. An element has a class when its class attribute, split on
blanks, holds that token; attribute order does not matter.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

DATE_CLASS = "date-cell"
PRICE_CLASS = "price-chip"

_ATTR_VALUE = r"""(?:"[^"]*"|'[^']*'|[^\s"'=<>`]+)"""
_ATTRIBUTE = r"(?:\s+[^\s=>/\"']+(?:\s*=\s*" + _ATTR_VALUE + r")?)"
# Whole attributes before the one looked for, so text inside another value never counts.
_BEFORE = r"^<[a-zA-Z][a-zA-Z0-9-]*" + _ATTRIBUTE + r"*?\s+"
START_TAG = r"<[a-zA-Z][a-zA-Z0-9-]*(?:\s+[^\s=>/\"']+(?:\s*=\s*" + _ATTR_VALUE + r")?)*\s*/?>"
HIDDEN = r"(?is)<script\b.*?</script\s*>|<style\b.*?</style\s*>|<!--.*?-->"


def attribute(tag: Column, name: str) -> Column:
    """Value of one attribute of a start tag (quotes removed); NULL when absent."""
    pattern = _BEFORE + r"(?i:" + name + r""")\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'=<>`]+))"""
    present = tag.rlike(pattern)
    value = F.concat(
        F.regexp_extract(tag, pattern, 1), F.regexp_extract(tag, pattern, 2), F.regexp_extract(tag, pattern, 3)
    )
    return F.when(present, value)


def start_tags(html: Column) -> Column:
    """All start tags of the visible document, in document order."""
    visible = F.regexp_replace(html, HIDDEN, " ")
    return F.regexp_extract_all(visible, F.lit(START_TAG), 0)


def has_class(tag: Column, token: str) -> Column:
    """Whether the tag's class attribute, split on blanks, holds ``token`` (one regex test)."""
    t = re.escape(token)
    pattern = (
        _BEFORE + r"(?i:class)\s*=\s*(?:\"(?:[^\"]*\s)?" + t + r"(?:\s[^\"]*)?\""
        r"|'(?:[^']*\s)?" + t + r"(?:\s[^']*)?'"
        r"|" + t + r"(?=[\s/>]))"
    )
    return tag.rlike(pattern)


def elements_with_class(tags: Column, token: str) -> Column:
    return F.filter(tags, lambda t: has_class(t, token))


def blank_to_null(c: Column) -> Column:
    t = F.trim(c)
    return F.when(t != "", t)
