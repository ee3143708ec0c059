"""Small HTML and JSON readers as Column expressions."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_TITLE = r"(?is)<title(?:\s[^>]*)?>(.*?)</title>"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def title_text(html) -> Column:
    """Text of the first ``<title>`` element, not unescaped; NULL without one."""
    h = _col(html)
    return F.when(h.rlike(_TITLE), F.regexp_extract(h, _TITLE, 1))


def page_title(html) -> Column:
    """The title reduced to its first two ``|``-separated parts, joined by ``-``."""
    parts = F.split(title_text(html), r"\|")
    return F.array_join(F.slice(parts, 1, 2), "-")


def embedded_json(html, variable: str) -> Column:
    """The JSON object literal assigned to script variable ``variable``.

    NULL when the page has no such assignment or the text is not valid JSON.
    """
    name = re.escape(variable)
    end = r"\s*(?:;|</script>)"
    # Strings are passed over whole, so an ending inside one does not count.
    inside = rf'(?:"(?:[^"\\]++|\\.)*+"|[^"}}]++|\}}(?!{end}))*+'
    pattern = rf"(?s)\b(?:var|let|const)?\s*{name}\s*=\s*(\{{{inside}\}}){end}"
    h = _col(html)
    text = F.when(h.rlike(pattern), F.regexp_extract(h, pattern, 1))
    return F.when(F.try_parse_json(text).isNotNull(), text)
