"""Workbooks, blobs, fetching and partitioned writes: exact round trips."""

from __future__ import annotations

import sys

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from shoplens.sinks.blobs import fetch_to_files, safe_relative_path, write_blobs
from shoplens.sinks.workbooks import write_workbooks
from shoplens.sources.fetch import fetch_urls
from shoplens.sources.workbooks import list_sheets, read_workbooks

from pyspark import cloudpickle

# Callables defined here run on Spark's Python workers; ship them by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def test_workbook_round_trip(spark):
    rows = [
        (1, "alpha", 1.5, "x"),
        (2, None, None, "x"),
        (3, "名字 & <tag>", 2.0, "y"),
        (4, "line\nbreak", -3.25, None),
        (5, "a" * 5000, 0.0, "y"),
    ]
    df = spark.createDataFrame(rows, "id long, name string, amount double, part string")
    root = tempfile.mkdtemp(prefix="wb-")
    files = write_workbooks(df, root, sheet="data", split_by="part", max_rows=2).collect()
    assert sum(f.rows for f in files) == len(rows)
    sheets = list_sheets(spark, root).select("sheet").distinct().collect()
    assert [s.sheet for s in sheets] == ["data"]
    back = read_workbooks(spark, root, sheet="data").collect()
    got = sorted((r.id, r.name, r.amount) for r in back)
    want = sorted(
        (str(i), n, None if a is None else (str(int(a)) if a == int(a) else str(a))) for i, n, a, _ in rows
    )
    assert got == want
    assert all(r.row_no >= 2 for r in back)


def test_workbook_by_sheet_name_and_skip(spark):
    df = spark.createDataFrame([("title row",), ("h",), ("v1",)], "c string")
    root = tempfile.mkdtemp(prefix="wb-")
    write_workbooks(df.coalesce(1), root, sheet="first").collect()
    got = read_workbooks(spark, root, sheet="first", skip_rows=2)
    assert got.columns == ["path", "row_no", "h"]
    assert [(r.row_no, r.h) for r in got.collect()] == [(4, "v1")]
    assert read_workbooks(spark, root, sheet="missing", columns=["c"]).count() == 0


def test_safe_paths():
    assert safe_relative_path("a/b.jpg")
    for bad in ("/a.jpg", "a/../b", "a//b", " /x", "", None, "a/ /b"):
        assert not safe_relative_path(bad)


class Flaky:
    """Made up for the test: fails the first call per URL ending in '1',
    always fails URLs ending in '9', else returns the URL's bytes."""

    def __init__(self):
        self.seen = set()

    def __call__(self, url):
        if url.endswith("9"):
            raise OSError("gone")
        if url.endswith("1") and url not in self.seen:
            self.seen.add(url)
            raise TimeoutError("slow")
        return url.encode()


def test_fetch_to_files(spark):
    plan = spark.createDataFrame(
        [
            ("http://h/1", "a/one.bin", False),
            ("http://h/2", "a/two.bin", False),
            ("http://h/9", "b/nine.bin", False),
            ("http://h/3", "../escape.bin", False),
            ("http://h/4", "c/same.bin", True),
            ("http://h/5", "c/same.bin", True),
            ("http://h/2", "a/two.bin", False),
        ],
        "url string, path string, clash boolean",
    )
    root = tempfile.mkdtemp(prefix="blobs-")
    got = {(r.url, r.path): r for r in fetch_to_files(plan, Flaky(), root, attempts=3, delay=0.0).collect()}
    assert len(got) == 6
    assert got[("http://h/1", "a/one.bin")].status == "written"
    assert got[("http://h/1", "a/one.bin")].attempts == 2
    assert got[("http://h/9", "b/nine.bin")].status == "failed"
    assert got[("http://h/3", "../escape.bin")].status == "unsafe"
    assert got[("http://h/4", "c/same.bin")].status == "clash"
    with open(os.path.join(root, "a", "two.bin"), "rb") as fh:
        assert fh.read() == b"http://h/2"
    assert not os.path.exists(os.path.join(root, "c"))
    assert not [f for _, _, fs in os.walk(root) for f in fs if f.endswith(".part")]


def test_fetch_urls_and_write_blobs(spark):
    df = spark.createDataFrame([("http://h/2",), ("http://h/9",), (None,), ("http://h/2",)], "url string")
    fetched = fetch_urls(df, "url", Flaky(), attempts=2, delay=0.0)
    got = {r.url: (r.status, r.content) for r in fetched.collect()}
    assert got == {"http://h/2": ("ok", bytearray(b"http://h/2")), "http://h/9": ("failed", None)}
    root = tempfile.mkdtemp(prefix="blobs-")
    write_blobs(fetched.withColumn("path", F.concat(F.lit("x/"), F.col("status"))), "path", "content", root)
    assert os.listdir(os.path.join(root, "x")) == ["ok"]


def test_profit_sheets_one_per_channel_total_last(spark, tables):
    from shoplens.plans import category_profit as cp

    report = cp.category_profit_report(tables, dt.date(2024, 7, 15))
    root = tempfile.mkdtemp(prefix="sheets-")
    cp.write_category_profit_sheets(report, root)
    folder = os.path.join(root, "category_profit")
    assert {name for name in os.listdir(folder) if "=" in name} == {"channel=trader", "channel=terminal"}
    for channel in ("trader", "terminal"):
        back = spark.read.option("header", "true").csv(os.path.join(folder, f"channel={channel}"))
        rows = back.select("*", "_metadata.file_name").collect()
        # Files are numbered in the order of the sheet.
        rows.sort(key=lambda r: r["file_name"])
        assert rows[-1].bucket == "合计"
        want = {(r.bucket, str(r.gross_profit)) for r in report.where(F.col("channel") == channel).collect()}
        assert {(r.bucket, r.gross_profit) for r in rows} == want


def test_labelled_export_is_one_ordered_file(spark, tables):
    from shoplens.plans import order_profit as op

    export = op.order_profit_export(tables, dt.datetime(2024, 1, 1))
    path = os.path.join(tempfile.mkdtemp(prefix="export-"), "out")
    op.write_order_profit_export(export, path)
    files = [f for f in os.listdir(path) if f.endswith(".csv")]
    assert len(files) == 1
    back = spark.read.option("header", "true").csv(os.path.join(path, files[0]))
    assert back.columns == [op.ORDER_PROFIT_LABELS[c] for c in export.columns if c != "id"]
    dates = [r[0] for r in back.select(op.ORDER_PROFIT_LABELS["order_date"]).collect()]
    assert dates == sorted(dates, reverse=True)
    assert back.count() == export.count()


def test_read_documents_with_declared_schema(spark):
    from shoplens.schemas import schema_of
    from shoplens.sources.tables import read_documents

    folder = tempfile.mkdtemp(prefix="docs-")
    # Made up for the test: two exported log documents of different shapes.
    with open(os.path.join(folder, "part-0.json"), "w", encoding="utf-8") as fh:
        fh.write('{"_id": "a1", "customerId": 7, "operatorName": "张三\\u3000", "extra": 1}\n')
        fh.write('{"_id": "a2", "operationTime": "2024-03-01T10:00:00"}\n')
    rows = {r["_id"]: r for r in read_documents(spark, folder, schema_of("crm_oplog")).collect()}
    assert rows["a1"].customerId == 7 and rows["a1"].operatorName == "张三　"
    assert rows["a2"].customerId is None and rows["a2"].operationTime == dt.datetime(2024, 3, 1, 10, 0)
    assert "extra" not in rows["a1"].asDict()


def test_page_urls(spark):
    from shoplens.plans.web import page_urls

    got = [tuple(r) for r in page_urls(spark, "https://site.test/list/", 1, 3).orderBy("page").collect()]
    assert got == [
        (1, "https://site.test/list/"),
        (2, "https://site.test/list/?page=2"),
        (3, "https://site.test/list/?page=3"),
    ]


def test_workbook_cells_keep_numbers_and_booleans_typed(spark):
    import zipfile

    df = spark.createDataFrame([(7, True, 2.5, "x")], "n long, flag boolean, amount double, s string")
    root = tempfile.mkdtemp(prefix="wb-types-")
    files = write_workbooks(df, root, sheet="t").collect()
    with zipfile.ZipFile(files[0].path) as zf:
        sheet = zf.read("xl/worksheets/sheet1.xml").decode("utf-8")
    assert '<c r="A2"><v>7</v></c>' in sheet
    assert '<c r="B2" t="b"><v>1</v></c>' in sheet
    assert '<c r="C2"><v>2.5</v></c>' in sheet
    assert 't="inlineStr"' in sheet.split('<row r="2">')[1]


def test_backfill_rerun_replaces_only_its_months(spark, tables, scale):
    from shoplens.plans import category_profit as cp

    if scale != "sf0.001":
        return
    path = os.path.join(tempfile.mkdtemp(prefix="backfill-"), "profit")
    cp.write_category_profit_backfill(cp.category_profit_backfill(tables, dt.date(2024, 1, 1), dt.date(2024, 3, 1)), path)
    before = {r.month for r in spark.read.parquet(path).select("month").distinct().collect()}
    cp.write_category_profit_backfill(cp.category_profit_backfill(tables, dt.date(2024, 2, 1), dt.date(2024, 2, 1)), path)
    after = spark.read.parquet(path)
    assert {r.month for r in after.select("month").distinct().collect()} == before
    assert after.where(F.col("month") == dt.date(2024, 2, 1)).count() == cp.category_profit_backfill(
        tables, dt.date(2024, 2, 1), dt.date(2024, 2, 1)
    ).count()


def test_cohort_export_has_month_named_headers(spark, tables, scale):
    from shoplens.plans import cohort

    if scale != "sf0.01":
        return
    as_of = dt.date(2024, 7, 15)
    path = os.path.join(tempfile.mkdtemp(prefix="cohort-"), "out")
    cohort.write_first_order_cohort(cohort.first_order_cohort(tables, as_of), path, as_of)
    files = [f for f in os.listdir(path) if f.endswith(".csv")]
    assert len(files) == 1
    with open(os.path.join(path, files[0]), encoding="utf-8") as fh:
        header = fh.readline().strip().split(",")
    assert header == ["公司名称", "客户类型", "首单日期", "2024年05月金额", "2024年06月金额", "顾问"]
