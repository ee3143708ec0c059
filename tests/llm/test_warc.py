"""Archives read back whole, and the merged index in order. Pages are made up for the tests."""

from __future__ import annotations

import gzip
import hashlib
import os
import random
import tempfile

from pyspark.sql import functions as F

from shoplens.llm import warc


def test_merge_equals_sorting():
    rng = random.Random(1)
    for k in (0, 1, 2, 3, 7, 40):
        runs = [sorted((rng.randrange(30), i) for _ in range(rng.choice((0, 1, 5, 60)))) for i in range(k)]
        assert list(warc.merge_runs(runs)) == sorted(x for run in runs for x in run)


def test_url_keys(spark):
    urls = {
        "https://www.Example.com:443/A/b?Q=1#top": "com,example)/a/b?q=1",
        "http://user@news.example.co.uk": "uk,co,example,news)/",
        "HTTP://a.b/?x=http://c.d/": "b,a)/?x=http://c.d/",
        "no url": "no url)/",
        "": ")/",
        None: "",
    }
    found = spark.createDataFrame([(u,) for u in urls], "url string").select("url", warc.url_key("url").alias("k")).collect()
    assert {r["url"]: r["k"] for r in found} == urls


def pages(n: int) -> list[tuple]:
    rng = random.Random(2)
    texts = ["", None, "<p>short", "é" * 50, "x" * 99, "y" * 100, "<html>" + "long " * 50_000, "\r\n\r\n" * 40]
    rows = []
    for i in range(n):
        html = rng.choice(texts) if rng.random() < 0.6 else f"<p>{i}</p>" * rng.randrange(1, 30)
        rows.append((i, rng.choice([None, "", f"http://h{i % 7}.org/p {i % 5}\r\nX: y", f"https://www.h{i % 3}.org/"]), html, f"2024-01-{i % 9 + 1:02} 00:00:00", 1))
    return rows


def test_archives_read_back_whole(spark):
    rows = pages(400)
    folder = tempfile.mkdtemp(prefix="archives-")
    made = spark.createDataFrame(rows, "page_id long, url string, html string, time string, offset int").repartition(6)
    index = warc.write_archives(made, folder, F.col("time"))
    found = {r["page_id"]: r for r in warc.read_records(index, folder).collect()}
    assert set(found) == set(range(400))
    first: dict[bytes, int] = {}
    for i, url, html, time, _ in rows:
        payload, row = (html or "").encode(), found[i]
        other = first.setdefault(payload, i) if len(payload) >= 100 else i
        assert (row["record_type"], row["refers_to"]) == (("response", None) if other == i else ("revisit", other))
        assert (row["payload_bytes"], row["payload_digest"]) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert row["payload"] == (payload if other == i else None)
        assert row["captured_at"] == time.replace(" ", "T") + "Z"
    captures = index.orderBy("capture").collect()
    order = [(r["url_key"], r["captured_at"], r["page_id"]) for r in captures]
    assert order == sorted(order)
    # Any reader of compressed archives sees one record after the other.
    records = 0
    for name in os.listdir(folder):
        if name.endswith(".warc.gz"):
            with gzip.open(os.path.join(folder, name)) as archive:
                records += archive.read().count(b"WARC/1.1\r\nWARC-Type: ")
    assert records == 400


def test_odd_pages(spark):
    same = "z" * 200
    rows = [(None, None, None), (None, "u", same), (3, "u", same), (3, "u", same), (5, "u", same)]
    folder = tempfile.mkdtemp(prefix="archives-")
    made = spark.createDataFrame(rows, "page_id long, url string, html string")
    read = warc.read_records(warc.write_archives(made, folder, F.lit(None)), folder, payloads=False).orderBy("capture").collect()
    assert [(r["page_id"], r["record_type"], r["refers_to"]) for r in read] == [
        (None, "response", None), (None, "response", None), (3, "response", None), (3, "response", None), (5, "revisit", 3),
    ]
    assert warc.read_records(warc.write_archives(made.limit(0), folder, F.lit(None)), folder).count() == 0
