"""What to expect next: demand per goods, and customers who are overdue.

Scale notes.  Orders are first summed per month or day, so a goods or customer
with a third of all lines is a few hundred numbers, however many lines it has.
Histories are then followed inside one row, without a window.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.dates import add_months, as_date, month_of, month_start, ts_literal
from shoplens.operators.filters import is_live
from shoplens.plans.customers import MONEY, sold_orders

Tables = Mapping[str, DataFrame]


def goods_demand_forecast(t: Tables, as_of, alpha: float = 0.25) -> DataFrame:
    """``goods_id, first_month, months, forecast, mean_error`` for the month of ``as_of``.

    Demand is the quantity paid per month, from a goods' first month on, 0 in
    months without orders. The forecast is its exponential average, in which the
    newest month weighs ``alpha``. ``mean_error`` says how far the forecasts made
    for the earlier months were off, NULL if there was none.
    """
    end = month_start(as_of)
    orders = sold_orders(t["trade_order"]).where(F.col("payment_date") < ts_literal(end))
    lines = t["trade_order_line"].where(is_live() & F.col("goods_id").isNotNull() & (F.col("p_order_item_id") != 0))
    monthly = (
        lines.join(orders.select(F.col("id").alias("order_id"), month_of("payment_date").alias("month")), "order_id")
        .groupBy("goods_id", "month")
        .agg(F.coalesce(F.sum("quantity"), F.lit(0)).cast("double").alias("sold"))
    )
    history = monthly.groupBy("goods_id").agg(
        F.min("month").alias("first_month"), F.map_from_entries(F.collect_list(F.struct("month", "sold"))).alias("sold")
    )
    months = F.sequence("first_month", F.lit(add_months(end, -1)), F.expr("interval 1 month"))
    demand = F.transform(months, lambda m: F.coalesce(F.try_element_at("sold", m), F.lit(0.0)))
    followed = F.aggregate(
        F.slice("demand", 2, F.size("demand")),
        F.struct(F.col("demand")[0].alias("level"), F.lit(0.0).alias("off")),
        lambda s, d: F.struct((alpha * d + (1 - alpha) * s["level"]).alias("level"), (s["off"] + F.abs(d - s["level"])).alias("off")),
    )
    found = history.withColumn("demand", demand).select("goods_id", "first_month", F.size("demand").alias("months"), followed.alias("f"))
    error = F.when(F.col("months") > 1, F.col("f.off") / (F.col("months") - 1))
    return found.select("goods_id", "first_month", "months", F.col("f.level").alias("forecast"), error.alias("mean_error"))


def overdue_customers(t: Tables, as_of, factor: float = 2, min_gaps: int = 3) -> DataFrame:
    """``customer_id, last_order, usual_gap, silent_days, amount, consultants``:
    customers silent for more than ``factor`` times their usual gap.

    The usual gap is the median of the days between buying days, and takes at
    least ``min_gaps`` gaps to tell. ``consultants`` own the customer's live CRM accounts.
    """
    day = as_date(as_of)
    orders = sold_orders(t["trade_order"]).where(F.col("customer_id").isNotNull() & (F.col("payment_date") < ts_literal(day)))
    daily = orders.groupBy("customer_id", F.to_date("payment_date").alias("day")).agg(F.sum("receivable").alias("amount"))
    bought = daily.groupBy("customer_id").agg(
        F.sort_array(F.collect_list("day")).alias("days"), F.coalesce(F.sum("amount"), F.lit(0)).cast(MONEY).alias("amount")
    ).where(F.size("days") > min_gaps)
    gaps = F.array_sort(F.transform(F.slice("days", 2, F.size("days")), lambda d, i: F.datediff(d, F.get("days", i))))
    timed = bought.select("customer_id", "amount", F.element_at("days", -1).alias("last_order"), gaps.alias("gaps")).select(
        "customer_id", "last_order", F.get("gaps", F.floor((F.size("gaps") - 1) / 2).cast("int")).alias("usual_gap"),
        F.datediff(F.lit(day), "last_order").alias("silent_days"), "amount",
    )
    owners = t["crm_account"].where((F.col("record_status") != 0) & F.col("owner").isNotNull())
    owners = owners.groupBy(F.col("platform_account").alias("customer_id")).agg(F.sort_array(F.collect_set("owner")).alias("consultants"))
    late = timed.where(F.col("silent_days") > factor * F.col("usual_gap")).join(owners, "customer_id", "left")
    return late.withColumn("consultants", F.coalesce("consultants", F.array().cast("array<bigint>")))


OVERDUE_CUSTOMERS_SQL = """
WITH o AS (
  SELECT customer_id, payment_date::DATE AS day, receivable FROM trade_order
  WHERE record_status = 1 AND order_status NOT IN (0, 4, 6) AND customer_id IS NOT NULL AND payment_date < TIMESTAMP '{as_of}'
), g AS (
  SELECT customer_id, day, day - lag(day) OVER (PARTITION BY customer_id ORDER BY day) AS gap FROM (SELECT DISTINCT customer_id, day FROM o)
), u AS (
  SELECT customer_id, MAX(day) AS last_order, quantile_disc(gap, 0.5)::INT AS usual_gap, COUNT(gap) AS gaps FROM g GROUP BY 1
)
SELECT customer_id, last_order, usual_gap, (DATE '{as_of}' - last_order)::INT AS silent_days,
       (SELECT COALESCE(SUM(receivable), 0)::DECIMAL(18, 4) FROM o WHERE o.customer_id = u.customer_id) AS amount,
       COALESCE((SELECT list_sort(list(DISTINCT owner)) FROM crm_account a
                 WHERE a.platform_account = u.customer_id AND record_status <> 0 AND owner IS NOT NULL), []) AS consultants
FROM u WHERE gaps >= 3 AND DATE '{as_of}' - last_order > 2 * usual_gap
"""
