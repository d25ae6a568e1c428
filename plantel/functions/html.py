"""Markup tests that run as JVM regular expressions over the raw page.

The patterns avoid look-around and back-references, so that the same text works in
the engines of Java, Python and RE2.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text in which tags are no elements: comments, scripts and styles, closed or not.
NO_ELEMENTS_PATTERN = r"(?is)<!--.*?(-->|$)|<script[\s/>].*?(</script|$)|<style[\s/>].*?(</style|$)"
_ATTRIBUTE = r"[\s/]+[^\s=>\"'/]+(\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s\"'>]+))?"


def class_token_pattern(token: str) -> str:
    """A pattern matching a start tag whose class attribute holds ``token`` as a whole
    whitespace-separated token. Earlier attributes are read whole, so a ``>`` in one
    does not end the tag."""
    t = re.escape(token)
    return (r"<[A-Za-z][^\s/>]*(" + _ATTRIBUTE + r")*?[\s/]+(?i:class)\s*=\s*(\"([^\"]*\s)?" + t + r"(\s[^\"]*)?\"|'([^']*\s)?"
            + t + r"(\s[^']*)?'|" + t + r"[\s/>])")


DATA_HEADER_PATTERN = class_token_pattern("data-header")


def has_class_token(html: Column, token: str = "data-header") -> Column:
    """True when the page holds an element with class token ``token``;
    false for a missing page."""
    elements = F.regexp_replace(html, NO_ELEMENTS_PATTERN, " ")
    return F.coalesce(elements.rlike(class_token_pattern(token)), F.lit(False))
