"""Translation operators: exact round trips and brute force on small frames."""

from __future__ import annotations

import sys

import json

from pyspark.sql import functions as F

from shoplens.operators.translate import (
    first_errors,
    html_tokens,
    translate_column,
    translate_html,
    translate_json_field,
)

from pyspark import cloudpickle

# Callables defined here run on Spark's Python workers; ship them by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def shout(text: str) -> str:
    """Made up for the test: upper-cases, and refuses any text containing 'x'."""
    if "x" in text:
        raise ValueError("refused")
    return "  " + text.upper() + " "


HTML = [
    (1, '<html><head><title>a &amp; b</title><style>p{x:1}</style></head><body><p>hello <b>world</b></p>'
        '<script>var s = "<p>no</p>";</script><!-- note --><div> </div>tail words < 3</body></html>'),
    (2, None),
    (3, ""),
    (4, "plain words only"),
    (5, "<p>fix this</p><p>keep</p>"),
    (6, "<p>< 3 apples</p><a"),
]


def test_tokens_cover_every_character(spark):
    pages = spark.createDataFrame(HTML, "id long, html string")
    joined = html_tokens(pages, "id", "html").groupBy("id").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("pos", "token"))), lambda x: x["token"]), "").alias("back")
    )
    got = {r.id: r.back for r in joined.collect()}
    for key, html in HTML:
        if html:
            assert got[key] == html


def test_tokens_on_table_pages(spark, tables):
    pages = tables["pages"].select("page_id", "html").where(F.col("html").isNotNull())
    back = html_tokens(pages, "page_id", "html").groupBy("page_id").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("pos", "token"))), lambda x: x["token"]), "").alias("back")
    )
    bad = pages.join(back, "page_id").where(F.col("back") != F.col("html")).count()
    assert bad == 0


def test_translate_column_matches_brute_force(spark):
    rows = [(1, "abc"), (2, None), (3, "box"), (4, "abc"), (5, "  padded  "), (6, "")]
    df = spark.createDataFrame(rows, "id long, text string")
    got = {r.id: (r.out, r.error) for r in translate_column(df, "text", "out", shout).collect()}
    for key, text in rows:
        if text is None:
            assert got[key] == ("", None)
        elif "x" in text:
            assert got[key][0] == text and got[key][1].startswith("ValueError")
        else:
            assert got[key] == (shout(text).strip(), None)


def test_translate_html_changes_only_visible_text(spark):
    pages = spark.createDataFrame(HTML, "id long, html string")
    got = {r.id: (r.out, r.errors) for r in translate_html(pages, "id", "html", "out", shout).collect()}
    out, errors = got[1]
    assert "<title>A &amp; B</title>" in out
    assert "<style>p{x:1}</style>" in out
    assert '<script>var s = "<p>no</p>";</script>' in out
    assert "<!-- note -->" in out and "<div> </div>" in out
    assert "<p>HELLO<b>WORLD</b></p>" in out
    assert "TAIL WORDS &lt; 3" in out
    assert errors == 0
    assert got[2] == (None, None)
    assert got[3] == ("", 0)
    assert got[4] == ("PLAIN WORDS ONLY", 0)
    assert got[5] == ("<p>fix this</p><p>KEEP</p>", 1)
    assert got[6] == ("<p>&lt; 3 APPLES</p><a", 0)


def test_translate_json_field_passes_other_documents_through(spark):
    docs = [
        (1, json.dumps({"id": 1, "data": "<p>hi</p>", "z": [1, 2]})),
        (2, "{not json"),
        (3, json.dumps({"id": 3, "data": 7})),
        (4, json.dumps({"id": 4})),
        (5, None),
    ]
    df = spark.createDataFrame(docs, "id long, doc string")
    got = {r.id: r.out for r in translate_json_field(df, "id", "doc", "out", shout).collect()}
    first = json.loads(got[1])
    assert list(first) == ["id", "data", "z"] and first["data"] == "<p>HI</p>" and first["z"] == [1, 2]
    assert got[2] == "{not json"
    assert got[3] == docs[2][1]
    assert got[4] == docs[3][1]
    assert got[5] is None


def test_first_errors_matches_brute_force(spark):
    rows = [(i * 3, f"e{i}" if i % 4 == 1 else None) for i in range(40)]
    df = spark.createDataFrame(rows, "row long, error string")
    got = first_errors(df, "row", "error", k=5).collect()[0]
    ordered = sorted(rows)
    failures = [(pos, err) for pos, (_, err) in enumerate(ordered) if err is not None]
    want = "; ".join(f"Row: {pos + 2}, Error: {err}" for pos, err in failures[:5])
    assert got.errors == len(failures)
    assert got.message == want


def test_first_errors_without_failures(spark):
    df = spark.createDataFrame([(1, None), (2, None)], "row long, error string")
    got = first_errors(df, "row", "error").collect()[0]
    assert got.errors == 0 and got.message is None


def test_json_field_is_written_in_small_batches(spark, capsys):
    """Arrow batches hold thousands of rows, so a worker's memory would grow with the size of the pages."""
    df = spark.createDataFrame([(1, json.dumps({"data": "<p>hi</p>"}))], "id long, doc string")
    out = translate_json_field(df, "id", "doc", "out", shout)
    out.explain()
    plan = capsys.readouterr().out
    assert "BatchEvalPython" in plan and "ArrowEvalPython" not in plan
    assert json.loads(out.first()["out"]) == {"data": "<p>HI</p>"}
