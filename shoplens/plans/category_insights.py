"""Where the money of a category comes from and goes: sales per category a
product is filed under, and refunds as a share of sales per root.

Both build on the sums per listing of :mod:`shoplens.plans.category_profit`,
so a listing with a large share of all lines is one row per month and channel
before it meets its categories.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.dates import month_bounds
from shoplens.operators.catalog import goods_category_fanout
from shoplens.plans.category_profit import MONEY2, goods_fanout, sales_per_goods, sales_refunds_per_goods

Tables = Mapping[str, DataFrame]

# Every date that the tables can hold.
ALL_TIME = (dt.date(1, 1, 1), dt.date(9999, 12, 31))


def category_sales_by_leaf(t: Tables, as_of) -> DataFrame:
    """``channel, root_id, root_name, category_id, category_name, sales`` for
    the month before ``as_of``, per category that products are filed under."""
    sold = sales_per_goods(t, *month_bounds(as_of))
    paths = goods_category_fanout(t["sku"], t["spu"], t["category"])
    per_category = sold.join(paths, "goods_id").groupBy("channel", "root_id", "root_name", "category_id").agg(
        F.round(F.sum("_amt"), 2).cast(MONEY2).alias("sales")
    )
    names = t["category"].groupBy(F.col("id").alias("category_id")).agg(F.min("name").alias("category_name"))
    return per_category.join(names, "category_id", "left").select(
        "channel", "root_id", "root_name", "category_id", "category_name", "sales"
    )


def refund_rate_by_root(t: Tables) -> DataFrame:
    """``month, channel, root_id, root_name, sales, refunds, refund_rate`` over all months.

    The rate is NULL without sales, and above 1 where a month refunds more than it sells.
    """
    moved = sales_per_goods(t, *ALL_TIME).unionByName(sales_refunds_per_goods(t, *ALL_TIME))

    def total(measure: str):
        amount = F.sum(F.when(F.col("measure") == measure, F.col("_amt")))
        return F.coalesce(F.round(amount, 2), F.lit(0)).cast(MONEY2)

    sums = moved.join(goods_fanout(t), "goods_id").groupBy("month", "channel", "root_id", "root_name").agg(
        total("sales").alias("sales"), total("sales_refunds").alias("refunds")
    )
    rate = F.when(F.col("sales") != 0, F.col("refunds").cast("double") / F.col("sales").cast("double"))
    return sums.withColumn("refund_rate", rate)


_PATHS = """
roots AS (
  SELECT c.id, r.id AS root_id, r.name AS root_name
  FROM category c LEFT JOIN category r
    ON r.id = CASE WHEN c.parent_id = 0 THEN c.id ELSE TRY_CAST(split_part(c.path, ',', 1) AS BIGINT) END
), paths AS (
  SELECT g.goods_id, l.category_id, roots.root_id, roots.root_name
  FROM (SELECT spu_id, UNNEST(goods) AS g FROM sku) s
  JOIN (SELECT id, UNNEST(categories) AS l FROM spu) p ON p.id = s.spu_id
  LEFT JOIN roots ON roots.id = l.category_id
  WHERE g.link_status = 1 AND l.record_status = 1
), orders AS (
  SELECT id, deliver_time, 'trader' AS channel FROM trade_order WHERE sn ILIKE '%D%'
  UNION ALL SELECT id, deliver_time, 'terminal' FROM trade_order WHERE sn ILIKE '%G%'
), sold AS (
  SELECT o.channel, o.deliver_time AS at_time, l.goods_id, l.price * l.quantity AS amount
  FROM trade_order_line l JOIN orders o ON o.id = l.order_id
  WHERE l.record_status = 1 AND l.p_order_item_id <> 0 AND o.deliver_time IS NOT NULL
)"""

CATEGORY_SALES_BY_LEAF_SQL = f"""
WITH {_PATHS}
SELECT channel, root_id, root_name, category_id, (SELECT MIN(name) FROM category WHERE id = category_id) AS category_name,
       CAST(ROUND(SUM(amount), 2) AS DECIMAL(18,2)) AS sales
FROM sold JOIN paths USING (goods_id)
WHERE at_time >= TIMESTAMP '{{start}}' AND at_time < TIMESTAMP '{{end}}'
GROUP BY channel, root_id, root_name, category_id
"""

REFUND_RATE_BY_ROOT_SQL = f"""
WITH {_PATHS}, refunded AS (
  SELECT o.channel, GREATEST(o.deliver_time, a.modify_time) AS at_time, a.i.goods_id AS goods_id, a.i.total_price AS amount
  FROM (SELECT order_id, modify_time, UNNEST(items) AS i FROM after_sale WHERE after_sale_status = 8) a
  JOIN orders o ON o.id = a.order_id
  WHERE a.i.record_status = 1 AND o.deliver_time IS NOT NULL AND a.modify_time IS NOT NULL
), moved AS (
  SELECT channel, at_time, goods_id, amount AS sale, NULL AS refund FROM sold
  UNION ALL SELECT channel, at_time, goods_id, NULL, amount FROM refunded
), sums AS (
  SELECT CAST(date_trunc('month', at_time) AS DATE) AS month, channel, root_id, root_name,
         CAST(COALESCE(ROUND(SUM(sale), 2), 0) AS DECIMAL(18,2)) AS sales,
         CAST(COALESCE(ROUND(SUM(refund), 2), 0) AS DECIMAL(18,2)) AS refunds
  FROM moved JOIN paths USING (goods_id) GROUP BY ALL
)
SELECT *, CASE WHEN sales <> 0 THEN CAST(refunds AS DOUBLE) / CAST(sales AS DOUBLE) END AS refund_rate FROM sums
"""
