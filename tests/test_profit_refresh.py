"""Monthly profits kept current from changes equal those computed whole."""

import datetime as dt
import os
import tempfile
from collections import Counter

from pyspark.sql import functions as F

from shoplens.operators.changes import changed_rows
from shoplens.plans import category_profit as cp
from shoplens.plans import profit_refresh
from shoplens.sources.tables import Tables
from tests.compare import assert_same_rows


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_changed_rows(spark):
    old = spark.createDataFrame([(1, "a", [1]), (2, "b", [2]), (3, None, None)], "id int, v string, l array<int>")
    new = spark.createDataFrame([(1, "a", [1]), (2, "b", [2, 3]), (4, None, None)], "id int, v string, l array<int>")
    removed, added = changed_rows(old, new, "id", ["l"])
    assert (rows(removed.select("id")), rows(added.select("id"))) == (Counter([(2,), (3,)]), Counter([(2,), (4,)]))


def test_changed_rows_are_compared_once(spark, capsys):
    old = spark.createDataFrame([(1, "a"), (2, "b")], "id long, l string")
    new = spark.createDataFrame([(1, "a"), (2, "c")], "id long, l string")
    for rows in changed_rows(old, new, "id", ["l"]):
        rows.explain()
        assert "Exchange" not in capsys.readouterr().out


def test_history_spans_all_months_with_rows(tables, duck):
    history = cp.category_profit_history(tables)
    first, last = history.select(F.min("month"), F.max("month")).first()
    assert_same_rows(history, duck, cp.report_backfill_sql(first, last))
    outside = cp.legs_by_month(tables, dt.date(2000, 1, 1), dt.date(2100, 1, 1)).where(~F.col("month").between(first, last))
    assert outside.isEmpty()


def test_refreshed_profits_equal_a_full_run(spark, tables, scale):
    """Every kind of row changes at once: orders, lines, refunds, purchases and where a product is filed."""
    if scale == "sf0.01":
        return
    odd_day = F.dayofmonth("deliver_time") == 7
    filed = F.transform("categories", lambda c: c.withField("record_status", F.lit(1)))
    old = Tables(spark, tables.root, {
        "trade_order": tables["trade_order"].where("id % 11 <> 0").withColumn("deliver_time", F.when(~odd_day, F.col("deliver_time"))),
        "trade_order_line": tables["trade_order_line"].withColumn("quantity", F.when(F.col("id") % 13 == 0, 5).otherwise(F.col("quantity"))),
        "after_sale": tables["after_sale"].where("id % 3 <> 0"),
        "purchase_order": tables["purchase_order"].withColumn("shipments", F.slice("shipments", 1, 1)),
        "spu": tables["spu"].withColumn("categories", F.when(F.col("id") % 17 == 0, filed).otherwise(F.col("categories"))),
    })
    folder = tempfile.mkdtemp(prefix="profits-")
    profit_refresh.start_profits(old, folder)
    before = profit_refresh.read_profits(spark, folder)
    assert rows(before) == rows(cp.category_profit_history(old))
    assert profit_refresh.refresh_profits(old, tables, folder)
    assert rows(profit_refresh.read_profits(spark, folder)) == rows(cp.category_profit_history(tables))
    assert profit_refresh.refresh_profits(tables, tables, folder) == []


def test_only_months_with_changes_are_written(spark, tables, scale):
    if scale != "sf0.001":
        return
    march = tables["trade_order"].where("deliver_time >= '2024-03-01' and deliver_time < '2024-04-01'").select(F.col("id").alias("order_id"))
    lines = tables["trade_order_line"].join(march, "order_id", "left_anti").select(*tables["trade_order_line"].columns)
    shared = {name: tables[name] for name in ("sku", "spu", "category")}
    old = Tables(spark, tables.root, {"trade_order_line": lines, **shared})
    folder = tempfile.mkdtemp(prefix="profits-")
    profit_refresh.start_profits(old, folder)

    def written():
        root = os.path.join(folder, "profits")
        return {m: os.stat(os.path.join(root, m)).st_mtime_ns for m in os.listdir(root) if "=" in m}

    earlier = written()
    before = spark.createDataFrame(profit_refresh.read_profits(spark, folder).collect(), profit_refresh.read_profits(spark, folder).schema)
    assert profit_refresh.refresh_profits(old, Tables(spark, tables.root, shared), folder) == [dt.date(2024, 3, 1)]
    assert {m for m, at in written().items() if earlier.get(m) != at} == {"month=2024-03-01"}
    marked = profit_refresh.mark_changed_months(before, profit_refresh.read_profits(spark, folder))
    assert {r["month"] for r in marked.where("changed").collect()} == {dt.date(2024, 3, 1)}
