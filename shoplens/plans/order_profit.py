"""Amount, cost and profit of terminal (end-customer) orders.

A terminal order points at a parent sales order (``mall_order_id`` matches
``p_order_id``).  Its amount is what the child sales orders receive less
their completed refunds; its cost is what the purchases linked to those
children cost less all their refunds.

Scale notes.  Purchase net cost is computed inside each purchase row from
its nested refund list, with no shuffle.  Refunds, costs and children are
summed per order and per parent before each join, so every join is
one-to-one on a unique key and the hot customers of the shop cannot skew it.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.dates import format_date, month_of, ts_literal
from shoplens.functions.labels import TERMINAL_ORDER_STATUS, TERMINAL_ORDER_STATUS_DEFAULT, decode_labels
from shoplens.operators.filters import is_live
from shoplens.sinks.tables import write_export

Tables = Mapping[str, DataFrame]

MONEY = "decimal(18,4)"
REFUND_DONE = 8
# Purchases in status 2 carry no cost; terminal orders in status 2 are cancelled.
PURCHASE_EXCLUDED_STATUS = 2
TERMINAL_CANCELLED = 2


def order_net_amount(t: Tables) -> DataFrame:
    """``order_id, p_order_id, net_amount`` for every live sales order.

    ``net_amount`` is the receivable (NULL as 0) less the live completed
    refunds of the order.  Refunds of deleted orders are ignored.
    """
    refunds = (
        t["after_sale"]
        .where(is_live() & (F.col("after_sale_status") == REFUND_DONE))
        .groupBy("order_id")
        .agg(F.sum("amount").alias("_refunded"))
    )
    orders = t["trade_order"].where(is_live()).select(F.col("id").alias("order_id"), "p_order_id", "receivable")
    return orders.join(refunds, "order_id", "left").select(
        "order_id",
        "p_order_id",
        (F.coalesce(F.col("receivable"), F.lit(0)) - F.coalesce(F.col("_refunded"), F.lit(0))).cast(MONEY).alias("net_amount"),
    )


def _live_refund_total(refunds: str = "refunds"):
    """Sum of the amounts of a purchase's live refunds, whatever their status."""
    live = F.filter(F.col(refunds), lambda r: r["record_status"] == 1)
    zero = F.lit(0).cast("decimal(38,4)")
    return F.aggregate(live, zero, lambda acc, r: (acc + F.coalesce(r["amount"], F.lit(0))).cast("decimal(38,4)"))


def purchase_net_cost(t: Tables) -> DataFrame:
    """``purchase_id, order_id, net_cost``: one row per live order link of a
    live purchase not in status 2 (NULL fails).

    ``net_cost`` is the payable (NULL as 0) less all live refunds.  A purchase
    linked to two orders is charged in full to each; a repeated link repeats
    the row.
    """
    purchases = t["purchase_order"].where(
        is_live() & F.col("purchase_status").isNotNull() & (F.col("purchase_status") != PURCHASE_EXCLUDED_STATUS)
    ).select(
        F.col("id").alias("purchase_id"),
        (F.coalesce(F.col("payable"), F.lit(0)) - _live_refund_total()).cast(MONEY).alias("net_cost"),
        F.explode("order_links").alias("k"),
    )
    return purchases.where(is_live(F.col("k.record_status"))).select(
        "purchase_id", F.col("k.order_id").alias("order_id"), "net_cost"
    )


def parent_order_amounts(t: Tables, parents: DataFrame | None = None) -> DataFrame:
    """``p_order_id, order_amount, cost`` summed over the children of each parent.

    ``parents`` (a ``p_order_id`` column) limits the work to the parents a
    job asks about: children of other parents, and purchases made for them,
    are dropped by semi joins before anything is aggregated.
    """
    costs = purchase_net_cost(t)
    children = order_net_amount(t)
    if parents is not None:
        wanted = parents.select("p_order_id").distinct()
        children = children.join(wanted, "p_order_id", "left_semi")
        asked = t["trade_order"].where(is_live()).select(F.col("id").alias("order_id"), "p_order_id")
        costs = costs.join(asked.join(wanted, "p_order_id", "left_semi"), "order_id", "left_semi")
    cost = costs.groupBy("order_id").agg(F.sum("net_cost").alias("_cost"))
    children = children.join(cost, "order_id", "left")
    return children.where(F.col("p_order_id").isNotNull()).groupBy("p_order_id").agg(
        F.sum("net_amount").alias("order_amount"),
        F.sum(F.coalesce(F.col("_cost"), F.lit(0))).alias("cost"),
    )


def order_profit_export(t: Tables, since) -> DataFrame:
    """``id, terminal_name, order_date, sn, mall_order_id, order_status,
    order_amount, cost, profit`` for live terminal orders since ``since``,
    newest first.

    Rows: live, ``mall_order_id`` set, status not 2, created at or after
    ``since``.  An order whose parent has no live children gets zeros.
    """
    if since is None:
        raise ValueError("since is required")
    orders = t["terminal_order"].where(
        is_live()
        & F.col("mall_order_id").isNotNull()
        & (F.col("order_status") != TERMINAL_CANCELLED)
        & (F.col("create_time") >= ts_literal(since))
    )
    parents = parent_order_amounts(t, orders.select(F.col("mall_order_id").alias("p_order_id")))
    joined = orders.join(parents, orders.mall_order_id == parents.p_order_id, "left")
    amount = F.coalesce(F.col("order_amount"), F.lit(0)).cast(MONEY)
    cost = F.coalesce(F.col("cost"), F.lit(0)).cast(MONEY)
    return joined.select(
        F.col("id"),
        F.col("terminal_name"),
        format_date("create_time").alias("order_date"),
        F.col("sn"),
        F.col("mall_order_id").cast("string").alias("mall_order_id"),
        decode_labels("order_status", TERMINAL_ORDER_STATUS, TERMINAL_ORDER_STATUS_DEFAULT).alias("order_status"),
        amount.alias("order_amount"),
        cost.alias("cost"),
        (amount - cost).cast(MONEY).alias("profit"),
        F.col("create_time").alias("_t"),
    ).orderBy(F.col("_t").desc(), F.col("id").desc()).drop("_t")


def terminal_order_status_mix(t: Tables) -> DataFrame:
    """``month, order_status, order_count, amount``: live terminal orders per
    month of creation and labelled status (the labels of the order profit
    export), with the sum of their receivables (NULL skipped, 0 if none).
    Orders without a creation time are not counted."""
    orders = t["terminal_order"].where(is_live() & F.col("create_time").isNotNull())
    label = decode_labels("order_status", TERMINAL_ORDER_STATUS, TERMINAL_ORDER_STATUS_DEFAULT)
    return orders.groupBy(month_of("create_time").alias("month"), label.alias("order_status")).agg(
        F.count(F.lit(1)).alias("order_count"),
        F.coalesce(F.sum("receivable"), F.lit(0)).cast(MONEY).alias("amount"),
    )


# Export labels of the order profit sheet (terminal, date, serial, mall
# order, status, amount, cost, profit).
ORDER_PROFIT_LABELS = {
    "terminal_name": "终端名称",
    "order_date": "下单日期",
    "sn": "订单编号",
    "mall_order_id": "商城订单ID",
    "order_status": "订单状态",
    "order_amount": "订单金额",
    "cost": "成本",
    "profit": "利润",
}


def write_order_profit_export(export: DataFrame, path: str) -> None:
    """Write the export as one CSV file with labelled columns, newest first."""
    write_export(export.drop("id"), path, ORDER_PROFIT_LABELS)


ORDER_NET_AMOUNT_SQL = """
SELECT o.id AS order_id, o.p_order_id,
       CAST(COALESCE(o.receivable, 0)
            - COALESCE((SELECT SUM(r.amount) FROM after_sale r
                        WHERE r.order_id = o.id AND r.record_status = 1 AND r.after_sale_status = 8), 0)
            AS DECIMAL(18,4)) AS net_amount
FROM trade_order o WHERE o.record_status = 1
"""

PURCHASE_NET_COST_SQL = """
SELECT p.id AS purchase_id, p.k.order_id AS order_id,
       CAST(COALESCE(p.payable, 0)
            - COALESCE((SELECT SUM(u.r.amount) FROM (SELECT UNNEST(p.refunds) AS r) u
                        WHERE u.r.record_status = 1), 0) AS DECIMAL(18,4)) AS net_cost
FROM (SELECT *, UNNEST(order_links) AS k FROM purchase_order) p
WHERE p.record_status = 1 AND p.purchase_status <> 2 AND p.k.record_status = 1
"""

ORDER_PROFIT_EXPORT_SQL = """
WITH net AS ({net}), pc AS ({cost}),
child AS (
  SELECT n.order_id, n.p_order_id, n.net_amount,
         COALESCE((SELECT SUM(pc.net_cost) FROM pc WHERE pc.order_id = n.order_id), 0) AS cost
  FROM net n
)
SELECT t.id, t.terminal_name, strftime(t.create_time, '%Y-%m-%d') AS order_date, t.sn,
       CAST(t.mall_order_id AS VARCHAR) AS mall_order_id,
       CASE t.order_status WHEN 0 THEN '待确认' WHEN 1 THEN '待发货' WHEN 2 THEN '已取消'
            WHEN 3 THEN '已发货' WHEN 4 THEN '已完成' WHEN 5 THEN '已完成' ELSE '待确认' END AS order_status,
       CAST(COALESCE((SELECT SUM(c.net_amount) FROM child c WHERE c.p_order_id = t.mall_order_id), 0) AS DECIMAL(18,4)) AS order_amount,
       CAST(COALESCE((SELECT SUM(c.cost) FROM child c WHERE c.p_order_id = t.mall_order_id), 0) AS DECIMAL(18,4)) AS cost,
       CAST(COALESCE((SELECT SUM(c.net_amount) FROM child c WHERE c.p_order_id = t.mall_order_id), 0)
          - COALESCE((SELECT SUM(c.cost) FROM child c WHERE c.p_order_id = t.mall_order_id), 0) AS DECIMAL(18,4)) AS profit
FROM terminal_order t
WHERE t.record_status = 1 AND t.mall_order_id IS NOT NULL AND t.order_status <> 2
  AND t.create_time >= TIMESTAMP '{since}'
"""


def order_profit_export_sql(since: str) -> str:
    return ORDER_PROFIT_EXPORT_SQL.format(net=ORDER_NET_AMOUNT_SQL, cost=PURCHASE_NET_COST_SQL, since=since)

TERMINAL_ORDER_STATUS_MIX_SQL = """
SELECT CAST(date_trunc('month', create_time) AS DATE) AS month,
       CASE order_status WHEN 0 THEN '待确认' WHEN 1 THEN '待发货' WHEN 2 THEN '已取消'
            WHEN 3 THEN '已发货' WHEN 4 THEN '已完成' WHEN 5 THEN '已完成' ELSE '待确认' END AS order_status,
       COUNT(*) AS order_count, CAST(COALESCE(SUM(receivable), 0) AS DECIMAL(18,4)) AS amount
FROM terminal_order WHERE record_status = 1 AND create_time IS NOT NULL
GROUP BY 1, 2
"""
