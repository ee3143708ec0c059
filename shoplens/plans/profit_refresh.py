"""The table of monthly category profits, kept current from changed rows.

The report adds up order lines, refunds and purchases, each joined with sales
orders. Such sums can be kept current: when a snapshot differs from the one
before, only the rows that changed are joined again, once as they were and once
as they are, and the difference is added to what was known. A row may change
a month long past, for instance when a delivery is recorded late; only months
with a difference are computed and written again.

Two tables are kept under one folder, both by month: ``amounts`` per item,
exact, and ``profits``, the report. Amounts per item are kept because the report
rounds its sums, and rounded sums can't be corrected.
"""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.dates import months_between
from shoplens.operators.changes import changed_rows
from shoplens.plans import category_profit as cp
from shoplens.session import ensure_checkpoint_dir
from shoplens.sinks.tables import write_partitioned

Tables = Mapping[str, DataFrame]

# What the report reads of each table whose rows change.
LINES = ["order_id", "goods_id", "price", "quantity", "p_order_item_id", "record_status"]
ORDERS = ["sn", "deliver_time", "order_status"]
REFUNDS = ["order_id", "after_sale_status", "modify_time", "items"]
PURCHASES = ["sn", "order_sn", "lines", "refunds", "shipments"]

ITEM = ["month", "channel", "measure", "item_id"]
SUMS = ["amount", "rows"]
CATALOG = ("sku", "spu", "category")


def _paths(folder: str) -> tuple[str, str]:
    return os.path.join(folder, "amounts"), os.path.join(folder, "profits")


def start_profits(t: Tables, folder: str) -> None:
    """Compute both tables from a first snapshot."""
    amounts, profits = _paths(folder)
    write_partitioned(cp.item_amounts(t), amounts, ["month"])
    known = t["trade_order"].sparkSession.read.parquet(amounts)
    legs = cp.legs_of_amounts(t, known)
    first, last = legs.select(F.min("month"), F.max("month")).first()
    write_partitioned(cp.combine_legs(legs, months_between(first, last) if first else []), profits, ["month"])


def amount_changes(old: Tables, new: Tables) -> DataFrame:
    """What the new snapshot adds to each item's amounts: as :func:`item_amounts` gives them.

    Every leg is a join of two tables. Its change is that of the first table
    joined with the new second one, plus the old first table joined with the
    change of the second.
    """
    order_removed, order_added = changed_rows(old["trade_order"], new["trade_order"], "id", ORDERS)
    facts = {"trade_order_line": LINES, "after_sale": REFUNDS, "purchase_order": PURCHASES}
    removed, added = {}, {}
    for name, columns in facts.items():
        removed[name], added[name] = changed_rows(old[name], new[name], "id", columns)
    before = {name: old[name] for name in facts}
    signed = [
        (1, added | {"trade_order": new["trade_order"]}),
        (-1, removed | {"trade_order": new["trade_order"]}),
        (1, before | {"trade_order": order_added}),
        (-1, before | {"trade_order": order_removed}),
    ]
    parts = [cp.item_amounts(tables).select(*ITEM, *[(F.col(c) * sign).alias(c) for c in SUMS]) for sign, tables in signed]
    changes = parts[0]
    for part in parts[1:]:
        changes = changes.unionByName(part)
    return changes


def _refiled_items(old: Tables, new: Tables) -> DataFrame:
    """``sold, item_id`` of items whose root categories changed."""

    def filed(t: Tables, sign: int) -> DataFrame:
        goods = cp.goods_fanout(t).select(F.lit(True).alias("sold"), F.col("goods_id").alias("item_id"), "root_id", "root_name")
        skus = cp.sku_fanout(t).select(F.lit(False).alias("sold"), F.col("sku_id").alias("item_id"), "root_id", "root_name")
        return goods.unionByName(skus).withColumn("sign", F.lit(sign))

    both = filed(old, -1).unionByName(filed(new, 1))
    return both.groupBy("sold", "item_id", "root_id", "root_name").agg(F.sum("sign").alias("sign")).where("sign <> 0").select("sold", "item_id").distinct()


def _summed(amounts: DataFrame) -> DataFrame:
    return amounts.groupBy(*ITEM).agg(F.sum("amount").cast("decimal(38,8)").alias("amount"), F.sum("rows").alias("rows"))


def refresh_profits(old: Tables, new: Tables, folder: str) -> list:
    """Bring the tables under ``folder`` from snapshot ``old`` to ``new``; returns the months rewritten.

    Months are rewritten if an item's amount in them changed or one of their
    items is filed elsewhere now. New months, and those between them and the
    known ones, are added; a month once in the table stays. The same snapshot again changes nothing.
    """
    spark = new["trade_order"].sparkSession
    ensure_checkpoint_dir(spark)
    amounts, profits = _paths(folder)
    known = spark.read.parquet(amounts).select(*ITEM, *SUMS)
    changes = _summed(amount_changes(old, new)).where("amount <> 0 or rows <> 0").checkpoint()
    touched = changes.select("month")
    if any(new[name] is not old[name] for name in CATALOG):
        refiled = _refiled_items(old, new)
        sold = F.col("measure").startswith("sales")
        touched = touched.unionByName(known.withColumn("sold", sold).join(refiled, ["sold", "item_id"], "left_semi").select("month"))
    months = sorted(r["month"] for r in touched.distinct().collect())
    if not months:
        return []
    # An item without rows left stays with zeros, so that its month is replaced even when it is the last.
    current = _summed(known.where(F.col("month").isin(months)).unionByName(changes)).checkpoint()
    write_partitioned(current, amounts, ["month"])

    legs = cp.legs_of_amounts(new, current).checkpoint()
    there = spark.read.parquet(profits).select("month")
    first, last = there.unionByName(legs.select("month")).select(F.min("month"), F.max("month")).first()
    span = months_between(first, last) if first else []
    held = {r["month"] for r in there.distinct().collect()}
    rewritten = [m for m in span if m in months or m not in held]
    write_partitioned(cp.combine_legs(legs, rewritten), profits, ["month"])
    return rewritten


def read_profits(spark, folder: str) -> DataFrame:
    """The report of all months."""
    return spark.read.parquet(_paths(folder)[1]).select("month", "channel", "bucket", *cp.MEASURES, "gross_profit")


def mark_changed_months(before: DataFrame, after: DataFrame) -> DataFrame:
    """``after`` plus ``changed``: whether any row of the month differs from ``before``."""
    differing = before.exceptAll(after).unionByName(after.exceptAll(before)).select("month").distinct()
    marked = after.join(differing.withColumn("changed", F.lit(True)), "month", "left")
    return marked.withColumn("changed", F.coalesce("changed", F.lit(False)))
