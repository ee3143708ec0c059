"""Main text of web pages, from containers that the pages of a host agree on.

Every page scores its containers by the text they hold and names the best by
its path of tags and classes, numbers generalised. The pages of a host vote,
and all of them are then read again along the winning path. A page that has no
such container (another template) keeps its own best one.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Elements whose content is never text of the page.
RAW = "script|style|noscript|template|textarea|title|svg|iframe|select|math|canvas|object"
# Elements that hold navigation, furniture or input.
FURNITURE = frozenset(("nav", "footer", "aside", "form", "button", "menu", "dialog", "head"))
# Words in a class or id that mark such parts.
MARKS = frozenset(
    (
        "ad", "ads", "advert", "adverts", "advertisement", "advertising", "banner", "breadcrumb", "breadcrumbs",
        "comment", "comments", "consent", "cookie", "cookies", "disqus", "footer", "gdpr", "masthead", "menu",
        "modal", "nav", "navbar", "navigation", "newsletter", "notice", "notices", "pagination", "popup", "promo",
        "promotion", "recommended", "related", "replies", "respond", "share", "sharing", "sidebar", "social",
        "sponsor", "sponsored", "subscribe", "subscription", "toolbar", "widget", "widgets",
    )
)
# With one of these before it, such a word only says what else the page has.
MENTIONS = frozenset(("with", "has", "no", "without"))
# Elements that can be the container of an article.
CONTAINERS = frozenset(("html", "body", "main", "article", "section", "div", "td", "table", "center", "header"))
# Elements that stand inside a line; any other tag ends a block.
INLINE = frozenset(
    (
        "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font",
        "i", "img", "ins", "kbd", "label", "mark", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike",
        "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
    )
)

# Elements without content, and those that a new block of text ends.
VOID = frozenset(("area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"))
LISTS = frozenset(("ul", "ol"))
CLOSES_PARAGRAPH = frozenset(
    (
        "address", "article", "aside", "blockquote", "div", "dl", "fieldset", "figure", "footer", "form", "h1", "h2", "h3",
        "h4", "h5", "h6", "header", "hr", "main", "nav", "ol", "p", "pre", "section", "table", "ul",
    )
)

TAG = re.compile(
    rf"<!--.*?(?:-->|\Z)|<({RAW})\b[^>]*+>.*?(?:</\1\s*>|\Z)|<[!?][^>]*+>"
    r"|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+>|[^>]*+>)",
    re.IGNORECASE | re.DOTALL,
)
NAMES = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.IGNORECASE)
WHOLE = re.compile(r".*/article(?:\.[^/]*)?(?=/|$)|.*?/main(?:\.[^/]*)?(?=/|$)")
PARTS = re.compile(r"[a-z]+")
DIGITS = re.compile(r"\d+")

Block = tuple[str, str, int]


def _marked(name: str) -> bool:
    """Whether a class or id names furniture: by its first or last part, as in ``nav-top`` or ``site-footer``."""
    parts = PARTS.findall(name)
    return bool(parts) and (parts[0] in MARKS or parts[-1] in MARKS) and MENTIONS.isdisjoint(parts)


def _opened(tag: str, attributes: str) -> tuple[str, bool]:
    """Path step of an opened element and whether it is furniture."""
    names: list[str] = []
    furniture = tag in FURNITURE
    if len(attributes) > 3:
        for kind, *values in NAMES.findall(attributes):
            value = "".join(values).lower()
            if kind.lower() != "role":
                furniture = furniture or any(map(_marked, value.split()))
                names += [DIGITS.sub("#", x) for x in value.split()] if kind.lower() == "class" else []
            else:
                furniture = furniture or value in ("navigation", "banner", "contentinfo", "complementary", "search")
    return ".".join([tag, *sorted(names)]), furniture


class _Open:
    """The open elements that matter: containers, lists, and whatever is hidden."""

    def __init__(self) -> None:
        self.stack: list[tuple[str, str, bool]] = []
        self.path, self.hidden = "", False

    def push(self, tag: str, step: str = "", hidden: bool = False) -> None:
        self.stack.append((tag, self.path, self.hidden))
        self.path, self.hidden = f"{self.path}/{step}" if step else self.path, self.hidden or hidden

    def close(self, tag: str, within: frozenset[str] = frozenset()) -> None:
        """End the innermost ``tag`` and all inside it, unless it lies outside an element of ``within``."""
        for depth in range(len(self.stack) - 1, -1, -1):
            if self.stack[depth][0] == tag:
                self.path, self.hidden = self.stack[depth][1:]
                del self.stack[depth:]
                return
            if self.stack[depth][0] in within:
                return

    def inline(self, tag: str, closing: bool, attributes: str) -> None:
        """Hide marked elements inside a line, and keep count of what stands in them."""
        inside = bool(self.stack) and self.stack[-1][0] in INLINE
        if closing:
            if inside:
                self.close(tag, CONTAINERS)
        elif tag not in VOID and (inside or len(attributes) > 5 and _opened(tag, attributes)[1]):
            self.push(tag, hidden=True)

    def block(self, tag: str, closing: bool, attributes: str) -> None:
        if tag in CLOSES_PARAGRAPH or tag == "li":
            while self.stack and self.stack[-1][0] in INLINE and (closing or tag in ("p", "li")):
                self.close(self.stack[-1][0])
        if closing:
            self.close(tag)
            return
        if tag in CLOSES_PARAGRAPH:
            self.close("p", CONTAINERS)
        elif tag == "li":
            self.close("li", LISTS)
        if tag in VOID or attributes[-2:] == "/>":
            return
        if tag in LISTS or tag in CONTAINERS or tag in FURNITURE or len(attributes) > 5:
            step, furniture = _opened(tag, attributes)
            # What holds the whole text is never furniture, and a header inside an article holds its title.
            furniture = furniture and tag not in ("html", "body", "main", "article") or tag == "header" and "/article" not in self.path
            if tag in CONTAINERS or furniture:
                self.push(tag, step, furniture)
            elif tag in LISTS:
                self.push(tag)


def blocks(page: str) -> Iterator[Block]:
    """Blocks of visible text in page order: (container path, text, characters inside links)."""
    at = _Open()
    parts: list[str] = []
    linked, in_link, last = 0, False, 0
    for match in TAG.finditer(page):
        if match.start() > last and not at.hidden:
            piece = page[last : match.start()]
            parts.append(piece)
            linked += len(piece) if in_link else 0
        last = match.end()
        tag = match[3]
        if tag is None:
            continue
        tag = tag.lower()
        if tag in INLINE:
            if tag == "br":
                parts.append(" ")
            elif tag == "a":
                in_link = not match[2]
            at.inline(tag, bool(match[2]), match[4])
            continue
        if parts:
            text = " ".join(html.unescape("".join(parts)).split())
            if text:
                yield at.path, text, linked
            parts, linked = [], 0
        at.block(tag, bool(match[2]), match[4])
    if last < len(page) and not at.hidden:
        parts.append(page[last:])
    text = " ".join(html.unescape("".join(parts)).split())
    if text:
        yield at.path, text, linked


def best_path(found: list[Block]) -> str | None:
    """Path of the container with most text outside links; outer ones count for less.

    An ``article`` or ``main`` around it is taken instead, as it also holds title and lead.
    """
    scores: dict[str, float] = {}
    for path, text, linked in found:
        own, share = max(len(text) - 2 * linked, 0), 1.0
        while path:
            scores[path] = scores.get(path, 0.0) + own * share
            path, share = path.rpartition("/")[0], share / 2
    best = max(scores, key=lambda p: (scores[p], p)) if scores else None
    whole = WHOLE.match(best or "")
    return whole[0] if whole else best


def article_text(found: list[Block], path: str | None) -> str:
    """Text of the containers at ``path``, or at the page's own best one."""
    for at in (path, best_path(found)):
        if at is not None:
            inner = f"{at}/"
            inside = [text for place, text, _ in found if place == at or place.startswith(inner)]
            if inside:
                return "\n".join(inside)
    return "\n".join(text for _, text, _ in found)


def host_of(url: Column) -> Column:
    """Lower-case host of a URL, '' if it has none."""
    return F.coalesce(F.lower(F.regexp_extract(url, "^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1)), F.lit(""))


def extract_articles(pages: DataFrame, url_col: str = "url", html_col: str = "html", result: str = "article") -> DataFrame:
    """Add the main text of every page.

    Character references are decoded, white space inside a block becomes one
    space, and blocks are joined by line ends in page order. Pages without
    text, and NULL pages, have ''. Pages without a URL vote together. Repeated
    rows are read like any other. An existing column ``result`` is replaced.
    """
    names = [c for c in pages.columns if c.lower() != result.lower()]
    pages = pages.select(*[F.col(f"`{c}`") for c in names])

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths = [best_path(list(blocks(page.as_py() or ""))) for page in batch["html"]]
            yield pa.RecordBatch.from_arrays([batch["host"], pa.array(paths, pa.string())], ["host", "path"])

    ballots = pages.select(host_of(F.col(url_col)).alias("host"), F.col(html_col).alias("html"))
    counted = ballots.mapInArrow(vote, "host string, path string").where("path is not null").groupBy("host", "path").count()
    winners = counted.groupBy("host").agg(F.max(F.struct("count", "path"))["path"].alias("path"))
    winners = winners.select(F.struct("host", "path").alias("_winner"))
    read = pages.join(winners, host_of(F.col(url_col)) == F.col("_winner.host"), "left").select(
        F.struct(*[F.col(f"`{c}`") for c in names]).alias("page"), F.col("_winner.path").alias("path")
    )
    schema = pages.withColumn(result, F.lit("")).schema

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = batch["page"].flatten()
            sources, paths = columns[names.index(html_col)], batch["path"]
            texts = [
                article_text(list(blocks(page.as_py() or "")), path.as_py())
                for page, path in zip(sources, paths, strict=True)
            ]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(texts, pa.string())], [*names, result])

    return read.mapInArrow(extract, schema)
