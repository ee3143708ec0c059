"""How many different customers bought in any span of months.

Distinct customers don't add up, so every span would need its orders again.
Instead, each day and channel keeps a small sketch of who bought. Sketches
merge without losing anything, and any span is answered from them.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.operators.filters import ORDER_CHANNEL_LETTERS, channels_of
from shoplens.plans.customers import sold_orders

Tables = Mapping[str, DataFrame]

# 2^14 registers: a standard error of 0.8%, in 16 KB at most.
SKETCH_BITS = 14


def daily_customers(t: Tables) -> DataFrame:
    """``channel, day, customers``: a sketch of the customers whose orders were paid that day."""
    orders = sold_orders(t["trade_order"]).where("customer_id is not null and payment_date is not null")
    return (
        orders.select("customer_id", F.to_date("payment_date").alias("day"), F.explode(channels_of("sn", ORDER_CHANNEL_LETTERS)).alias("channel"))
        .groupBy("channel", "day")
        .agg(F.hll_sketch_agg("customer_id", SKETCH_BITS).alias("customers"))
    )


def customers_by_period(daily: DataFrame) -> DataFrame:
    """``channel, first_month, last_month, customers`` for every span of months, from the daily sketches alone.

    Months run from the first to the last of any channel; a span without customers has 0.
    """
    month = F.trunc("day", "month").alias("month")
    monthly = daily.groupBy("channel", month).agg(F.hll_union_agg("customers").alias("customers"))
    bounds = daily.select(F.trunc(F.min("day"), "month").alias("low"), F.trunc(F.max("day"), "month").alias("high")).where("low is not null")
    step = F.expr("interval 1 month")
    spans = (
        bounds.select("high", F.explode(F.sequence("low", "high", step)).alias("first_month"))
        .select("first_month", F.explode(F.sequence("first_month", "high", step)).alias("last_month"))
        .withColumn("channel", F.explode(F.array(*[F.lit(c) for c in ORDER_CHANNEL_LETTERS])))
        .withColumn("month", F.explode(F.sequence("first_month", "last_month", step)))
    )
    merged = spans.join(monthly, ["channel", "month"], "left").groupBy("channel", "first_month", "last_month").agg(F.hll_union_agg("customers").alias("all"))
    return merged.select(
        "channel", "first_month", "last_month", F.coalesce(F.hll_sketch_estimate("all"), F.lit(0)).cast("double").alias("customers")
    )


CUSTOMERS_BY_PERIOD_SQL = """
WITH o AS (
  SELECT customer_id, date_trunc('month', payment_date)::DATE AS m, sn FROM trade_order
  WHERE record_status = 1 AND order_status NOT IN (0, 4, 6) AND customer_id IS NOT NULL AND payment_date IS NOT NULL
), c AS (
  SELECT 'trader' AS channel, * FROM o WHERE sn ILIKE '%D%' UNION ALL SELECT 'terminal', * FROM o WHERE sn ILIKE '%G%'
), s AS (
  SELECT a::DATE AS first_month, b::DATE AS last_month, channel
  FROM (SELECT unnest(generate_series((SELECT MIN(m) FROM c), (SELECT MAX(m) FROM c), INTERVAL 1 MONTH)) AS a),
       (SELECT unnest(generate_series((SELECT MIN(m) FROM c), (SELECT MAX(m) FROM c), INTERVAL 1 MONTH)) AS b),
       (VALUES ('trader'), ('terminal')) v(channel) WHERE a <= b
)
SELECT s.channel, first_month, last_month, COUNT(DISTINCT customer_id)::DOUBLE AS customers
FROM s LEFT JOIN c ON c.channel = s.channel AND m BETWEEN first_month AND last_month GROUP BY ALL
"""
