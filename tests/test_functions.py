"""Column functions on hand-made edge cases."""

from __future__ import annotations

import decimal
import html

from pyspark.sql import functions as F

from shoplens.functions.html import embedded_json, page_title
from shoplens.functions.text import (
    convert_price,
    normalize_numbered_name,
    strip_bracketed,
    unescape_html,
    url_file,
    url_parent,
)

D = decimal.Decimal


def _one_col(spark, values, ddl="v string"):
    return spark.createDataFrame([(v,) for v in values], ddl)


def test_convert_price(spark):
    cases = {
        "¥12.50": (D("0.12"), None),
        "12,50 ₽": (D("0.12"), None),
        "1,000": (D("0.01"), None),
        "-5": (D("-0.05"), None),
        "1.2.3": (None, "unparsable"),
        "n/a": (None, None),
        "": (None, None),
        "１２": (D("0.12"), None),
        "٣,٥": (D("0.03"), None),
    }
    df = _one_col(spark, list(cases) + [None])
    amount, error = convert_price(F.col("v"), "0.0096")
    got = {r.v: (r.a, r.e) for r in df.select("v", amount.alias("a"), error.alias("e")).collect()}
    for raw, want in cases.items():
        assert got[raw] == want, raw
    assert got[None] == (None, None)


def test_unescape_html_matches_python(spark):
    samples = ["&amp;lt;", "&apos;x&apos;", "&copy 2024", "&notit;", "&zzz; &#65;&#x42;", "plain", "&#0;", None]
    df = _one_col(spark, samples)
    got = {r.v: r.t for r in df.select("v", unescape_html(F.col("v")).alias("t")).collect()}
    for s in samples:
        assert got[s] == (html.unescape(s) if s is not None else None), s


def test_unescape_html_takes_pages_in_small_batches(spark, capsys):
    """Arrow batches hold thousands of rows, so a worker's memory would grow with the size of the pages."""
    _one_col(spark, ["&amp;"]).select(unescape_html(F.col("v"))).explain()
    plan = capsys.readouterr().out
    assert "BatchEvalPython" in plan and "ArrowEvalPython" not in plan


def test_page_title(spark):
    cases = {
        "<html><TITLE lang=en>A|B|C</title></html>": "A-B",
        "<title>\nOnly one\n</title>": "\nOnly one\n",
        "<title>x &amp; y | z</title>": "x &amp; y - z",
        "<p>no title</p>": None,
        "<titles>no</titles>": None,
    }
    df = _one_col(spark, list(cases))
    got = {r.v: r.t for r in df.select("v", page_title(F.col("v")).alias("t")).collect()}
    assert got == cases


def test_numbered_names(spark):
    cases = {
        "[1.2]--Intro.mp4": "1-2【Intro】.mp4",
        "series 12.3 the end .mp4.mp4": "12-3【the end】.mp4",
        "[5.10]-5-10- Tools 2.mp4": "5-10【Tools 2】.mp4",
        "[1.2]--Intro.MP4": "[1.2]--Intro.MP4",
        "1.2.mp4": "1.2.mp4",
        "1-2【Intro】.mp4": "1-2【Intro】.mp4",
        "no number.mp4": "no number.mp4",
        None: None,
    }
    df = _one_col(spark, list(cases))
    got = {r.v: r.n for r in df.select("v", normalize_numbered_name(F.col("v")).alias("n")).collect()}
    assert got == cases


def test_strip_bracketed(spark):
    cases = {"a【b】c【d】  ": "ac", "【only】": "", "none": "none", "x 【y】 z ": "x  z"}
    df = _one_col(spark, list(cases))
    got = {r.v: r.n for r in df.select("v", strip_bracketed(F.col("v")).alias("n")).collect()}
    assert got == cases


def test_url_parts(spark):
    cases = {"https://h/a/b.jpg?x=1": ("b.jpg?x=1", "https://h/a"), "file.png": ("file.png", None), None: (None, None)}
    df = _one_col(spark, list(cases))
    got = {r.v: (r.f, r.p) for r in df.select("v", url_file("v").alias("f"), url_parent("v").alias("p")).collect()}
    assert got == cases


def test_embedded_json(spark):
    cases = {
        '<script>var player = {"a": {"b": 1}};</script>': '{"a": {"b": 1}}',
        "<script>player = {bad json};</script>": None,
        "<script>var other = {};</script>": None,
        '<script>const player={"k":"v"}</script>': '{"k":"v"}',
    }
    df = _one_col(spark, list(cases))
    got = {r.v: r.j for r in df.select("v", embedded_json(F.col("v"), "player").alias("j")).collect()}
    assert got == cases


def test_embedded_json_passes_over_strings(spark):
    page = 'x<script>var player = {"a": "one };", "b": {"c": "\\"};"}} ; var z = {};</script>'
    df = _one_col(spark, [page])
    assert df.select(embedded_json(F.col("v"), "player").alias("j")).first().j == '{"a": "one };", "b": {"c": "\\"};"}}'
