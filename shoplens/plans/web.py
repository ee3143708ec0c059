"""Extraction from tables of web pages: titles, decoded text, links,
embedded data, numbered links, listing assets and playlist segments."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.html import embedded_json as _embedded_json
from shoplens.functions.html import page_title as _page_title
from shoplens.functions.text import unescape_html
from shoplens.operators.links import extract_links, resolve_url

Tables = Mapping[str, DataFrame]


def page_urls(spark, base: str, first: int, last: int) -> DataFrame:
    """``page, url`` of the listing pages ``first`` to ``last`` of a site:
    ``base/?page=n``, page 1 being the bare ``base``."""
    pages = spark.range(first, last + 1).select(F.col("id").cast("int").alias("page"))
    root = base.rstrip("/")
    return pages.select(
        "page",
        F.when(F.col("page") == 1, F.lit(base)).otherwise(F.concat(F.lit(root + "/?page="), F.col("page").cast("string"))).alias("url"),
    )


def listing_page_urls(pages: DataFrame, first: int, last: int) -> DataFrame:
    """``site, page, url``: the listing pages ``first`` to ``last`` of every site that ``pages`` come from."""
    site = F.regexp_extract("url", r"(?s)^(.*?://[^/?#]*)", 1)
    sites = pages.select(site.alias("site")).where("site <> ''").distinct()
    page = F.explode(F.sequence(F.lit(first), F.lit(last))).alias("page")
    numbered = F.concat("site", F.lit("/?page="), F.col("page").cast("string"))
    return sites.select("site", page).withColumn("url", F.when(F.col("page") == 1, F.col("site")).otherwise(numbered))


def page_title(pages: DataFrame) -> DataFrame:
    """``page_id, title``: first two ``|``-separated parts of each page's title."""
    return pages.select("page_id", _page_title(F.col("html")).alias("title"))


def unescape_pages(pages: DataFrame) -> DataFrame:
    """``page_id, text``: page HTML with character references decoded once."""
    return pages.select("page_id", unescape_html(F.col("html")).alias("text"))


def page_links(pages: DataFrame, container: str = "nav", item: str | None = "li", pick: str = "first") -> DataFrame:
    """``page_id, pos, href, title, text, url``: links of the items inside a
    chosen container of each page, with ``url`` resolved against the page."""
    links = extract_links(pages, ["page_id", "url"], "html", container, item, pick)
    return links.select("page_id", "pos", "href", "title", "text", resolve_url("url", "href").alias("url"))


def embedded_json(pages: DataFrame, variable: str) -> DataFrame:
    """``page_id, json``: the object literal assigned to ``variable`` in a
    page's scripts, NULL when absent or not valid JSON."""
    return pages.select("page_id", _embedded_json(F.col("html"), variable).alias("json"))


def numbered_links(links: DataFrame, low: int, high: int, pattern: str = r"第(\d+)集") -> DataFrame:
    """Links whose text carries an episode number ``n`` with ``low < n <= high``.

    ``links`` comes from :func:`page_links`; ``pattern`` has one group
    holding the number.  Adds ``episode``.
    """
    number = F.regexp_extract(F.col("text"), pattern, 1).try_cast("bigint")
    return links.withColumn("episode", number).where(
        (F.col("episode") > low) & (F.col("episode") <= high)
    )


def listing_assets(
    listings: DataFrame,
    details: DataFrame,
    listing_container: str,
    listing_item: str | None,
    detail_container: str,
    base: str = "",
) -> DataFrame:
    """Follow listing items to their detail pages and name the image to fetch.

    Each listing item's first link is resolved against the listing page and
    joined to the detail page with that URL (items without one are dropped).
    The detail page's last link in ``detail_container`` is the image:
    ``title, image_url, file_name`` with ``file_name = title + '.jpg'``.
    """
    items = page_links(listings, listing_container, listing_item).select(
        F.coalesce(F.col("title"), F.col("text")).alias("title"), F.col("url").alias("detail_url")
    )
    images = extract_links(details, "page_id", "html", detail_container, None, "last").join(
        details.select("page_id", F.col("url").alias("detail_url")), "page_id"
    ).select("detail_url", F.col("href").alias("image_href"))
    joined = items.join(images, "detail_url")
    return joined.select(
        "title",
        F.concat(F.lit(base), F.col("image_href")).alias("image_url"),
        F.concat(F.col("title"), F.lit(".jpg")).alias("file_name"),
    )


def playlist_segments(masters: DataFrame, bodies: DataFrame) -> DataFrame:
    """Segment URLs listed by media playlists, in order.

    ``masters`` has ``key, url, body``: a master playlist whose last
    non-empty line names the media playlist, relative to the master's folder.
    ``bodies`` has ``url, body`` for fetched media playlists.  Each
    ``name.ts`` word of the media playlist, in order, is appended to the
    media playlist's folder: ``key, pos, segment_url``.
    """
    lines = F.filter(F.split(F.col("body"), r"\r?\n"), lambda x: F.trim(x) != "")
    last = F.trim(F.element_at(lines, -1))
    folder = F.regexp_replace(F.col("url"), r"[^/]*$", "")
    media = masters.select("key", F.concat(folder, last).alias("media_url"))
    media_folder = F.regexp_replace(F.col("media_url"), r"[^/]*$", "")
    segments = media.join(bodies.select(F.col("url").alias("media_url"), "body"), "media_url").select(
        "key", media_folder.alias("_folder"),
        F.posexplode(F.regexp_extract_all(F.col("body"), F.lit(r"\b(\w+\.ts)\b"), 1)).alias("pos", "seg"),
    )
    return segments.select("key", "pos", F.concat("_folder", "seg").alias("segment_url"))


PAGE_TITLE_SQL = """
SELECT page_id,
       CASE WHEN regexp_matches(html, '(?is)<title(\\s[^>]*)?>(.*?)</title>')
            THEN array_to_string(
                   (string_split(regexp_extract(html, '(?is)<title(\\s[^>]*)?>(.*?)</title>', 2), '|'))[1:2], '-')
       END AS title
FROM pages
"""
