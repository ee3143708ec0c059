"""How sales orders run: lead times per stage, and goods bought together.

Scale notes.  Percentiles come from a histogram by hours, and only the hour
that holds one is put in order, so no task sorts a whole month.  A goods
is counted once per basket before baskets are paired with themselves.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.dates import month_of
from shoplens.operators.filters import ORDER_CHANNEL_LETTERS, channels_of, is_live
from shoplens.operators.percentiles import group_percentiles
from shoplens.plans.customers import sold_orders

Tables = Mapping[str, DataFrame]

MICROS_PER_DAY = 24 * 60 * 60 * 1_000_000


def _first_shipments(purchase_order: DataFrame) -> DataFrame:
    """``order_id, shipped``: earliest live shipment of the purchases linked to an order."""
    live = F.filter("shipments", lambda s: is_live(s["record_status"]))
    return (
        purchase_order.select(
            F.array_min(F.transform(live, lambda s: s["start_time"])).alias("shipped"), F.explode("order_links").alias("k")
        )
        .where(is_live(F.col("k.record_status")) & F.col("shipped").isNotNull())
        .groupBy(F.col("k.order_id").alias("order_id"))
        .agg(F.min("shipped").alias("shipped"))
    )


def fulfilment_lead_times(t: Tables) -> DataFrame:
    """``month, channel, stage, orders, median_days, p90_days`` from creation
    to payment (``pay``), first shipment (``ship``) and delivery (``deliver``).

    An order without an end time is left out of that stage only. A percentile
    is the smallest lead time that enough orders do not exceed.
    """
    orders = sold_orders(t["trade_order"]).where("create_time is not null")
    orders = orders.join(_first_shipments(t["purchase_order"]), orders["id"] == F.col("order_id"), "left")
    ends = {"pay": "payment_date", "ship": "shipped", "deliver": "deliver_time"}
    timed = orders.select(
        month_of("create_time").alias("month"), "create_time",
        F.explode(channels_of("sn", ORDER_CHANNEL_LETTERS)).alias("channel"),
        F.array(*[F.struct(F.lit(stage).alias("stage"), F.col(end).alias("end")) for stage, end in ends.items()]).alias("ends"),
    ).select("month", "channel", "create_time", F.inline("ends")).where("end is not null")
    group = ["month", "channel", "stage"]
    took = timed.select(*group, F.timestamp_diff("MICROSECOND", "create_time", "end").alias("took"))
    found = group_percentiles(took, group, "took", {"median": 50, "p90": 90}, MICROS_PER_DAY // 24)
    return found.select(
        *group,
        F.col("total").alias("orders"),
        (F.col("median") / MICROS_PER_DAY).alias("median_days"),
        (F.col("p90") / MICROS_PER_DAY).alias("p90_days"),
    )


def goods_bought_together(t: Tables) -> DataFrame:
    """``goods_a, goods_b, baskets, baskets_a, baskets_b, lift`` for every pair
    of goods that shares a basket.

    A basket is the sold lines under one parent order. ``lift`` says how much
    more often both are bought together than by chance.
    """
    orders = sold_orders(t["trade_order"]).select(
        F.col("id").alias("order_id"), F.coalesce("p_order_id", "id").alias("basket")
    )
    lines = t["trade_order_line"].where(is_live() & F.col("goods_id").isNotNull() & (F.col("p_order_item_id") != 0))
    held = lines.join(orders, "order_id").select("basket", "goods_id").distinct()
    bought = held.groupBy("goods_id").agg(F.count("*").alias("baskets"))
    total = held.select(F.count_distinct("basket")).scalar()
    a, b = (held.select("basket", F.col("goods_id").alias(f"goods_{x}")) for x in "ab")
    pairs = a.join(b, "basket").where("goods_a < goods_b").groupBy("goods_a", "goods_b").agg(F.count("*").alias("baskets"))
    for x in "ab":
        pairs = pairs.join(bought.select(F.col("goods_id").alias(f"goods_{x}"), F.col("baskets").alias(f"baskets_{x}")), f"goods_{x}")
    lift = F.col("baskets") * total / (F.col("baskets_a") * F.col("baskets_b"))
    return pairs.select("goods_a", "goods_b", "baskets", "baskets_a", "baskets_b", lift.alias("lift"))


FULFILMENT_LEAD_TIMES_SQL = """
WITH s AS (
  SELECT k.order_id, MIN(h.start_time) AS shipped
  FROM (SELECT id, UNNEST(order_links) AS k FROM purchase_order) p
  JOIN (SELECT id, UNNEST(shipments) AS h FROM purchase_order) q ON p.id = q.id
  WHERE k.record_status = 1 AND h.record_status = 1 GROUP BY 1
), o AS (
  SELECT o.*, s.shipped FROM trade_order o LEFT JOIN s ON s.order_id = o.id
  WHERE record_status = 1 AND order_status NOT IN (0, 4, 6) AND create_time IS NOT NULL
), e AS (
  SELECT sn, create_time, 'pay' AS stage, payment_date AS done FROM o
  UNION ALL SELECT sn, create_time, 'ship', shipped FROM o
  UNION ALL SELECT sn, create_time, 'deliver', deliver_time FROM o
), c AS (
  SELECT 'trader' AS channel, * FROM e WHERE sn ILIKE '%D%' UNION ALL SELECT 'terminal', * FROM e WHERE sn ILIKE '%G%'
), d AS (
  SELECT CAST(date_trunc('month', create_time) AS DATE) AS month, channel, stage,
         date_diff('microsecond', create_time, done) / 86400000000 AS days
  FROM c WHERE done IS NOT NULL
)
SELECT month, channel, stage, COUNT(*) AS orders, quantile_disc(days, 0.5) AS median_days, quantile_disc(days, 0.9) AS p90_days
FROM d GROUP BY ALL
"""

GOODS_BOUGHT_TOGETHER_SQL = """
WITH h AS (
  SELECT DISTINCT COALESCE(o.p_order_id, o.id) AS basket, l.goods_id AS g
  FROM trade_order_line l JOIN trade_order o ON o.id = l.order_id
  WHERE l.record_status = 1 AND l.goods_id IS NOT NULL AND l.p_order_item_id <> 0
    AND o.record_status = 1 AND o.order_status NOT IN (0, 4, 6)
), n AS (SELECT g, COUNT(*) AS baskets FROM h GROUP BY g),
p AS (SELECT a.g AS goods_a, b.g AS goods_b, COUNT(*) AS baskets FROM h a JOIN h b ON a.basket = b.basket AND a.g < b.g GROUP BY ALL)
SELECT goods_a, goods_b, p.baskets, x.baskets AS baskets_a, y.baskets AS baskets_b,
       p.baskets * (SELECT COUNT(DISTINCT basket) FROM h) / (x.baskets * y.baskets) AS lift
FROM p JOIN n x ON x.g = goods_a JOIN n y ON y.g = goods_b
"""
