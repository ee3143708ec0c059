"""Writing a result twice leaves what one run writes, and listings find every file."""

from __future__ import annotations

import os

from pyspark.sql import functions as F
from shoplens.plans.category_profit import write_category_profit_sheets
from shoplens.plans.files import list_source_files


def test_report_rerun_replaces_its_sheets(spark, tmp_path):
    rows = [("trader", "合计", 3), ("trader", "刀具", 1), ("terminal", "合计", 2), ("trader", "其他", 2)]
    report = spark.createDataFrame(rows, "channel string, bucket string, sales int")
    for _ in range(2):
        write_category_profit_sheets(report, str(tmp_path))
    sheets = spark.read.option("header", "true").csv(f"{tmp_path}/category_profit")
    assert sorted((r.channel, r.bucket, int(r.sales)) for r in sheets.collect()) == sorted(rows)
    trader = spark.read.option("header", "true").csv(f"{tmp_path}/category_profit/channel=trader").collect()
    assert trader[-1].bucket == "合计"


def test_listing_finds_empty_and_underscored_files(spark, tmp_path):
    (tmp_path / "a b" / "_c").mkdir(parents=True)
    (tmp_path / "empty").mkdir()
    for name, text in (("x.CSV", "1"), ("a b/_y.csv", "22"), ("a b/_c/z.csv", ""), ("a b/w.txt", "3")):
        (tmp_path / name).write_text(text)
    found = list_source_files(spark, [str(tmp_path)], [".csv"]).collect()
    assert {(r.path, r.size) for r in found} == {
        (f"file:{tmp_path}/{name}", size) for name, size in (("x.CSV", 1), ("a b/_y.csv", 2), ("a b/_c/z.csv", 0))
    }
