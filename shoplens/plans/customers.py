"""Customers over time: retention, win-back after a return to the pool, and
CRM accounts that belong to one customer.

Scale notes.  A customer may hold a large share of all orders, so orders are
summed per customer and month before anything else, and orders that may
follow a return are joined per customer and stretch of time.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.dates import left_open_month_of, month_of
from shoplens.operators.filters import is_live
from shoplens.operators.graph import linked_groups
from shoplens.plans.cohort import qualifying_orders

Tables = Mapping[str, DataFrame]

MONEY = "decimal(18,4)"
# Sales orders that never became a purchase: open, closed and cancelled ones.
UNSOLD_STATUSES = (0, 4, 6)


def sold_orders(trade_order: DataFrame) -> DataFrame:
    """Live sales orders whose status is known and counts as sold."""
    return trade_order.where(is_live() & ~F.col("order_status").isin(*UNSOLD_STATUSES))


def _order_month():
    """Month an order counts in; midnight on the 1st belongs to the month before."""
    at = F.col("create_time")
    on_the_first = (F.dayofmonth(at) == 1) & (F.date_trunc("day", at) == at)
    return F.when(on_the_first, left_open_month_of(at)).otherwise(month_of(at))


def customer_retention(t: Tables) -> DataFrame:
    """``cohort, month, customers, active, amount, retention``.

    A cohort is the customers whose first qualifying order is in one month.
    It has a row for every month from its own to the last month with orders,
    with zeros where nobody ordered.
    """
    orders = qualifying_orders(t["terminal_order"]).where("user_terminal_info_id is not null and create_time is not null")
    per_month = orders.groupBy("user_terminal_info_id", _order_month().alias("month")).agg(
        F.sum("receivable").alias("_spent")
    )
    cohorts = per_month.groupBy("user_terminal_info_id").agg(F.min("month").alias("cohort"))
    cells = (
        per_month.join(cohorts, "user_terminal_info_id")
        .groupBy("cohort", "month")
        .agg(F.count("*").alias("active"), F.sum("_spent").alias("amount"))
    )
    # One row per cohort with all its months, so months without orders appear.
    last = per_month.select(F.max("month")).scalar()
    grid = cohorts.groupBy("cohort").agg(F.count("*").alias("customers")).select(
        "cohort", "customers", F.explode(F.sequence("cohort", last, F.expr("INTERVAL 1 MONTH"))).alias("month")
    )
    active = F.coalesce("active", F.lit(0))
    return grid.join(cells, ["cohort", "month"], "left").select(
        "cohort", "month", "customers", active.alias("active"),
        F.coalesce("amount", F.lit(0)).cast(MONEY).alias("amount"),
        (active / F.col("customers")).alias("retention"),
    )


def duplicate_customers(t: Tables) -> DataFrame:
    """``customer_id, group_id, accounts``: live accounts that share a shop
    account or the digits of a phone number, directly or through others.

    Every account is linked to the smallest id with the same value, never to
    all others, so a value shared by very many accounts stays cheap.
    """
    digits = F.regexp_replace("phone", "[^0-9]", "")
    accounts = t["crm_account"].where(is_live()).select(
        "id",
        F.explode(
            F.array(
                F.concat(F.lit("account "), F.col("platform_account").cast("string")),
                F.when(digits != "", F.concat(F.lit("phone "), digits)),
            )
        ).alias("value"),
    )
    accounts = accounts.where("value is not null")
    smallest = accounts.groupBy("value").agg(F.min("id").alias("b"), F.max("id").alias("_high")).where("b < _high")
    groups = linked_groups(accounts.join(smallest, "value").select(F.col("id").alias("a"), "b"))
    sizes = groups.groupBy("group").agg(F.count("*").alias("accounts"))
    return groups.join(sizes, "group").select(
        F.col("node").alias("customer_id"), F.col("group").alias("group_id"), "accounts"
    )


def returned_customer_winback(t: Tables, days: int = 90) -> DataFrame:
    """``month, remark, returns, won_back, amount`` of customers returned to the shared pool.

    A return is won back if the customer pays an order within ``days`` days
    after it; an order that follows two returns counts for both.
    """
    returns = (
        t["crm_account"]
        .select("platform_account", F.explode("returns").alias("r"))
        .where("r.create_time is not null")
        .groupBy("platform_account", F.col("r.create_time").alias("at"), F.col("r.remark").alias("remark"))
        .agg(F.count("*").alias("n"))
    )
    # Time is cut into stretches of ``days`` days: an order that follows a
    # return lies in the same stretch or the next one.
    def stretch(at: str):
        return F.floor(F.unix_date(F.to_date(at)) / days)

    asked = returns.withColumn("stretch", F.explode(F.array(*[stretch("at") + i for i in (0, 1)])))
    orders = (
        sold_orders(t["trade_order"])
        .where("payment_date is not null and customer_id is not null")
        .groupBy("customer_id", "payment_date")
        .agg(F.sum("receivable").alias("receivable"))
        .withColumn("_stretch", stretch("payment_date"))
    )
    follows = (
        (F.col("platform_account") == F.col("customer_id"))
        & (F.col("stretch") == F.col("_stretch"))
        & (F.col("payment_date") > F.col("at"))
        & (F.col("payment_date") <= F.col("at") + F.make_dt_interval(F.lit(days)))
    )
    per_return = (
        asked.join(orders, follows, "left")
        .groupBy("platform_account", "at", "remark")
        .agg(F.first("n").alias("n"), F.count("customer_id").alias("followed"), F.sum("receivable").alias("receivable"))
    )
    return per_return.groupBy(month_of("at").alias("month"), "remark").agg(
        F.sum("n").alias("returns"),
        F.sum(F.when(F.col("followed") > 0, F.col("n")).otherwise(0)).alias("won_back"),
        F.coalesce(F.sum(F.col("receivable") * F.col("n")), F.lit(0)).cast(MONEY).alias("amount"),
    )


CUSTOMER_RETENTION_SQL = """
WITH o AS (
  SELECT user_terminal_info_id AS c, receivable,
         CAST(date_trunc('month', CASE WHEN create_time = date_trunc('month', create_time)
              THEN create_time - INTERVAL 1 DAY ELSE create_time END) AS DATE) AS month
  FROM terminal_order
  WHERE record_status = 1 AND order_type = 2 AND order_status NOT IN (0, 2)
    AND user_terminal_info_id IS NOT NULL AND create_time IS NOT NULL
), f AS (SELECT c, MIN(month) AS cohort FROM o GROUP BY c),
g AS (
  SELECT cohort, COUNT(*) AS customers,
         UNNEST(generate_series(cohort, (SELECT MAX(month) FROM o), INTERVAL 1 MONTH)) AS month
  FROM f GROUP BY cohort
)
SELECT g.cohort, CAST(g.month AS DATE) AS month, g.customers, COUNT(DISTINCT o.c) AS active,
       CAST(COALESCE(SUM(o.receivable), 0) AS DECIMAL(18,4)) AS amount, COUNT(DISTINCT o.c) / g.customers AS retention
FROM g LEFT JOIN (o JOIN f USING (c)) ON f.cohort = g.cohort AND o.month = g.month
GROUP BY g.cohort, g.month, g.customers
"""

DUPLICATE_CUSTOMERS_SQL = """
WITH RECURSIVE a AS (
  SELECT id, platform_account AS p, NULLIF(regexp_replace(phone, '[^0-9]', '', 'g'), '') AS d
  FROM crm_account WHERE record_status = 1
), e AS (
  SELECT x.id AS a, y.id AS b FROM a x JOIN a y ON x.p = y.p
  UNION SELECT x.id, y.id FROM a x JOIN a y ON x.d = y.d
), reach AS (
  SELECT a, b FROM e
  UNION SELECT r.a, e.b FROM reach r JOIN e ON r.b = e.a
), g AS (SELECT a AS customer_id, MIN(b) AS group_id, COUNT(DISTINCT b) AS accounts FROM reach GROUP BY a)
SELECT * FROM g WHERE accounts > 1
"""

RETURNED_CUSTOMER_WINBACK_SQL = """
WITH r AS (
  SELECT row_number() OVER () AS k, c, r.create_time AS returned, r.remark AS remark
  FROM (SELECT platform_account AS c, UNNEST(returns) AS r FROM crm_account)
  WHERE r.create_time IS NOT NULL
), f AS (
  SELECT r.k, r.returned, r.remark, COUNT(o.id) AS n, SUM(o.receivable) AS amount
  FROM r LEFT JOIN trade_order o ON o.customer_id = r.c AND o.record_status = 1 AND o.order_status NOT IN (0, 4, 6)
    AND o.payment_date > r.returned AND o.payment_date <= r.returned + INTERVAL 90 DAY
  GROUP BY ALL
)
SELECT CAST(date_trunc('month', returned) AS DATE) AS month, remark, COUNT(*) AS returns,
       COUNT(*) FILTER (n > 0) AS won_back, CAST(COALESCE(SUM(amount), 0) AS DECIMAL(18,4)) AS amount
FROM f GROUP BY ALL
"""
