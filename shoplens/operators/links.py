"""Link extraction from raw HTML pages.

Spark's XPath functions need well-formed XML and fail on real pages
(unclosed tags, scripts holding markup), so pages are parsed by Python's
tolerant ``html.parser`` inside ``mapInPandas``: one Arrow batch of pages per
call, only the key and HTML columns shipped to Python.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LINK_SCHEMA = "pos int, href string, title string, text string"


@dataclass(frozen=True)
class Selector:
    """A simple CSS selector: ``tag``, ``tag#id`` or ``tag.class``."""

    tag: str
    attr: str | None = None
    value: str | None = None

    @classmethod
    def parse(cls, text: str) -> "Selector":
        if "#" in text:
            tag, value = text.split("#", 1)
            return cls(tag.lower(), "id", value)
        if "." in text:
            tag, value = text.split(".", 1)
            return cls(tag.lower(), "class", value)
        return cls(text.lower())

    def matches(self, tag: str, attrs: list[tuple[str, str | None]]) -> bool:
        if tag != self.tag:
            return False
        if self.attr is None:
            return True
        found = dict(attrs).get(self.attr) or ""
        return self.value in found.split() if self.attr == "class" else found == self.value


class _Links(HTMLParser):
    """Collects links inside the first element matching ``container``."""

    def __init__(self, container: Selector, item: Selector | None):
        super().__init__(convert_charrefs=True)
        self.container, self.item = container, item
        self.depth = 0  # nesting of the container tag while inside it
        self.done = False
        self.lists = 0  # nesting of lists while inside the container
        self.open_items: list[list] = []  # [list nesting, has a link] of each open item
        self.links: list[dict] = []  # every link in the container, in order
        self.item_links: list[dict] = []  # first link of each item
        self.current: dict | None = None

    def handle_starttag(self, tag, attrs):
        if self.done:
            return
        if self.depth == 0:
            if self.container.matches(tag, attrs):
                self.depth = 1
            return
        if tag == self.container.tag:
            self.depth += 1
        if self.item is not None and self.item.matches(tag, attrs):
            # An item of the same list ends the one before it, closed or not.
            while self.open_items and tag == "li" and self.open_items[-1][0] == self.lists:
                self.open_items.pop()
            self.open_items.append([self.lists, False])
        if tag in ("ul", "ol"):
            self.lists += 1
        if tag == "a":
            a = dict(attrs)
            self.current = {"href": a.get("href"), "title": a.get("title"), "text": []}
            self.links.append(self.current)
            if self.open_items and not self.open_items[-1][1]:
                self.open_items[-1][1] = True
                self.item_links.append(self.current)

    def handle_endtag(self, tag):
        if self.done or self.depth == 0:
            return
        if tag == "a":
            self.current = None
        if tag in ("ul", "ol"):
            self.lists -= 1
            while self.open_items and self.open_items[-1][0] > self.lists:
                self.open_items.pop()
        if self.item is not None and tag == self.item.tag and self.open_items:
            self.open_items.pop()
        if tag == self.container.tag:
            self.depth -= 1
            if self.depth == 0:
                self.done = True

    def handle_data(self, data):
        if self.current is not None:
            self.current["text"].append(data)


def links_of(html: str | None, container: str, item: str | None, pick: str = "first") -> list[dict]:
    """Links of one page: each item's first link, or the container's last link."""
    if not isinstance(html, str):
        return []
    parser = _Links(Selector.parse(container), Selector.parse(item) if item else None)
    parser.feed(html)
    parser.close()
    if pick == "last":
        chosen = parser.links[-1:]
    elif item is None:
        chosen = parser.links
    else:
        chosen = parser.item_links
    return [
        {"pos": i, "href": link["href"], "title": link["title"], "text": "".join(link["text"]).strip()}
        for i, link in enumerate(chosen)
    ]


def extract_links(
    pages: DataFrame, keys: str | Sequence[str], html: str, container: str, item: str | None = None, pick: str = "first"
) -> DataFrame:
    """``keys, pos, href, title, text`` for the links of each page.

    Inside the first element matching ``container``, each ``item``'s first
    link is taken (or every link when ``item`` is None); ``pick="last"``
    takes only the container's last link.  Pages without the container give
    no rows.
    """
    names = [keys] if isinstance(keys, str) else list(keys)
    schema = ", ".join([*(f"{k} {pages.schema[k].dataType.simpleString()}" for k in names), LINK_SCHEMA])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for h, *known in zip(batch[html], *[batch[k] for k in names]):
                for link in links_of(h, container, item, pick):
                    rows.append(dict(zip(names, known)) | link)
            yield pd.DataFrame(rows, columns=[*names, "pos", "href", "title", "text"])

    return pages.select(*names, html).mapInPandas(run, schema)


def resolve_url(base, href) -> F.Column:
    """``href`` made absolute against ``base`` for root-relative and absolute links."""
    b = F.col(base) if isinstance(base, str) else base
    h = F.col(href) if isinstance(href, str) else href
    origin = F.regexp_extract(b, r"^([a-zA-Z][a-zA-Z0-9+.-]*://[^/?#]*)", 1)
    return (
        F.when(h.rlike(r"^[a-zA-Z][a-zA-Z0-9+.-]*://"), h)
        .when(h.startswith("//"), F.concat(F.regexp_extract(b, r"^([a-zA-Z][a-zA-Z0-9+.-]*:)", 1), h))
        .when(h.startswith("/"), F.concat(origin, h))
        .otherwise(F.concat(F.regexp_replace(b, r"[^/]*$", ""), h))
    )
