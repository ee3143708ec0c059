"""Monthly consultant sales: paid parent orders and completed refunds per
consultant (the CRM account owner) and CRM customer, plus a summary.

Orders are counted as *parent* orders: child orders of one checkout are
summed under their ``p_order_id`` first.  A CRM account reaches the shop
through ``platform_account``; two accounts sharing one shop customer each
get the full amount.

Scale notes.  A few shop customers are far more active than the rest, so
parent orders and refunds are summed per shop customer (and month) *before*
the join to CRM accounts; the join then sees one row per customer, whatever
the skew.  Staff is a fixed-size dimension and is broadcast.  The monthly
functions and the backfill share one month-keyed plan, so a backfill over
many months is still one scan of each table.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.dates import add_months, month_bounds, month_of, month_start, months_between, ts_literal
from shoplens.operators.filters import is_live
from shoplens.sinks.tables import write_partitioned, write_report

Tables = Mapping[str, DataFrame]

# Order statuses that do not count as paid: 0, 4 and 6.
UNPAID_ORDER_STATUSES = (0, 4, 6)
REFUND_DONE = 8
MONEY = "decimal(18,4)"


def _range(first_month, last_month) -> tuple[dt.date, dt.date]:
    return month_start(first_month), add_months(month_start(last_month), 1)


def _month_of_as_of(as_of) -> dt.date:
    if as_of is None:
        raise ValueError("as_of is required")
    return month_bounds(as_of)[0]


def owned_accounts(crm_account: DataFrame) -> DataFrame:
    """CRM accounts with an owner and a shop customer, not deleted.

    ``record_status`` counts as a flag here: any value but 0 or NULL passes.
    """
    return crm_account.where(
        is_live(truthy=True) & F.col("owner").isNotNull() & F.col("platform_account").isNotNull()
    ).select(
        F.col("owner").alias("consultant_id"),
        F.col("id").alias("customer_id"),
        F.col("name").alias("customer"),
        F.col("platform_account").alias("shop_customer"),
    )


def parent_orders_by_month(t: Tables, first_month, last_month) -> DataFrame:
    """Paid parent orders per month of payment: ``month, p_order_id, child_count,
    amount, customer_id, first_payment``.

    Live orders whose status is not 0, 4 or 6 (NULL fails).  NULL
    ``p_order_id`` is one group.  ``customer_id`` is the smallest non-null one.
    """
    lo, hi = _range(first_month, last_month)
    orders = t["trade_order"].where(
        is_live()
        & F.col("order_status").isNotNull()
        & ~F.col("order_status").isin(list(UNPAID_ORDER_STATUSES))
        & (F.col("payment_date") >= ts_literal(lo))
        & (F.col("payment_date") < ts_literal(hi))
    )
    return orders.groupBy(month_of("payment_date").alias("month"), "p_order_id").agg(
        F.count(F.lit(1)).alias("child_count"),
        F.sum("receivable").cast(MONEY).alias("amount"),
        F.min("customer_id").alias("customer_id"),
        F.min("payment_date").alias("first_payment"),
    )


def parent_order_totals(t: Tables) -> DataFrame:
    """Child count, amount, customer and first payment of every parent order
    among live paid orders, over all time: ``p_order_id, child_count, amount,
    customer_id, first_payment``."""
    orders = t["trade_order"].where(
        is_live() & F.col("order_status").isNotNull() & ~F.col("order_status").isin(list(UNPAID_ORDER_STATUSES))
    )
    return orders.groupBy("p_order_id").agg(
        F.count(F.lit(1)).alias("child_count"),
        F.sum("receivable").cast(MONEY).alias("amount"),
        F.min("customer_id").alias("customer_id"),
        F.min("payment_date").alias("first_payment"),
    )


def _staff_names(t: Tables) -> DataFrame:
    return t["staff"].select(F.col("id").alias("consultant_id"), F.col("username").alias("consultant"))


def consultant_orders_by_month(t: Tables, first_month, last_month) -> DataFrame:
    """``month, consultant_id, consultant, customer_id, customer, order_count,
    order_amount`` for each month of the range."""
    parents = parent_orders_by_month(t, first_month, last_month)
    per_shop_customer = parents.groupBy("month", F.col("customer_id").alias("shop_customer")).agg(
        F.count(F.lit(1)).alias("order_count"), F.sum("amount").alias("order_amount")
    )
    rows = per_shop_customer.join(owned_accounts(t["crm_account"]), "shop_customer")
    per_account = rows.groupBy("month", "consultant_id", "customer_id", "customer").agg(
        F.sum("order_count").alias("order_count"), F.sum("order_amount").cast(MONEY).alias("order_amount")
    )
    return per_account.join(_staff_names(t), "consultant_id", "left").select(
        "month", "consultant_id", "consultant", "customer_id", "customer", "order_count", "order_amount"
    )


def consultant_refunds_by_month(t: Tables, first_month, last_month) -> DataFrame:
    """``month, consultant_id, consultant, customer_id, customer, refund_count,
    refund_amount``: live completed refunds by month of modification, whenever
    the order was placed."""
    lo, hi = _range(first_month, last_month)
    refunds = t["after_sale"].where(
        is_live()
        & (F.col("after_sale_status") == REFUND_DONE)
        & (F.col("modify_time") >= ts_literal(lo))
        & (F.col("modify_time") < ts_literal(hi))
    )
    per_shop_customer = refunds.groupBy(month_of("modify_time").alias("month"), F.col("customer_id").alias("shop_customer")).agg(
        F.count(F.lit(1)).alias("refund_count"), F.sum("amount").alias("refund_amount")
    )
    rows = per_shop_customer.join(owned_accounts(t["crm_account"]), "shop_customer")
    per_account = rows.groupBy("month", "consultant_id", "customer_id", "customer").agg(
        F.sum("refund_count").alias("refund_count"), F.sum("refund_amount").cast(MONEY).alias("refund_amount")
    )
    return per_account.join(_staff_names(t), "consultant_id", "left").select(
        "month", "consultant_id", "consultant", "customer_id", "customer", "refund_count", "refund_amount"
    )


def _summary(orders: DataFrame, refunds: DataFrame, t: Tables) -> DataFrame:
    per_owner = orders.groupBy("month", "consultant_id").agg(
        F.count(F.lit(1)).alias("customer_count"),
        F.sum("order_count").alias("order_count"),
        F.sum("order_amount").cast(MONEY).alias("order_amount"),
    )
    refunded = refunds.groupBy("month", "consultant_id").agg(F.sum("refund_amount").alias("_refunds"))
    return (
        per_owner.join(_staff_names(t), "consultant_id")
        .join(refunded, ["month", "consultant_id"], "left")
        .select(
            "month", "consultant_id", "consultant", "customer_count", "order_count", "order_amount",
            F.coalesce(F.col("_refunds"), F.lit(0)).cast(MONEY).alias("refund_amount"),
        )
    )


def consultant_orders(t: Tables, as_of) -> DataFrame:
    """Paid parent orders of the month before ``as_of`` per consultant and
    CRM customer.  Owners missing from staff keep a NULL name."""
    m = _month_of_as_of(as_of)
    return consultant_orders_by_month(t, m, m).drop("month")


def consultant_refunds(t: Tables, as_of) -> DataFrame:
    """Completed refunds booked in the month before ``as_of`` per consultant
    and CRM customer.  Owners missing from staff keep a NULL name."""
    m = _month_of_as_of(as_of)
    return consultant_refunds_by_month(t, m, m).drop("month")


def consultant_summary(t: Tables, as_of) -> DataFrame:
    """Per consultant in staff with at least one ordering customer: customers,
    parent orders, sales and refunds of the month before ``as_of``.

    Consultants with refunds but no orders are absent, and owners missing
    from staff are dropped, so the details need not add up to the summary.
    """
    m = _month_of_as_of(as_of)
    return _summary(consultant_orders_by_month(t, m, m), consultant_refunds_by_month(t, m, m), t).drop("month")


def consultant_trade_report(t: Tables, as_of) -> dict[str, DataFrame]:
    """The monthly workbook: sheets ``summary``, ``orders`` and ``refunds``."""
    return {
        "summary": consultant_summary(t, as_of),
        "orders": consultant_orders(t, as_of),
        "refunds": consultant_refunds(t, as_of),
    }


def consultant_report_backfill(t: Tables, first_month, last_month) -> DataFrame:
    """The consultant summary for every month of a range, tagged ``month``.

    One month-keyed pass over orders and refunds, however many months.
    """
    months = months_between(first_month, last_month)
    orders = consultant_orders_by_month(t, months[0], months[-1])
    refunds = consultant_refunds_by_month(t, months[0], months[-1])
    return _summary(orders, refunds, t)


# Reference SQL (DuckDB) for the monthly tables; {start} and {end} bound M.
CONSULTANT_ORDERS_SQL = """
WITH parents AS (
  SELECT p_order_id, SUM(receivable) AS amount, MIN(customer_id) AS customer_id
  FROM trade_order
  WHERE record_status = 1 AND order_status NOT IN (0, 4, 6)
    AND payment_date >= TIMESTAMP '{start}' AND payment_date < TIMESTAMP '{end}'
  GROUP BY p_order_id
)
SELECT a.owner AS consultant_id, s.username AS consultant, a.id AS customer_id, a.name AS customer,
       COUNT(*) AS order_count, CAST(SUM(p.amount) AS DECIMAL(18,4)) AS order_amount
FROM parents p
JOIN crm_account a ON a.platform_account = p.customer_id
LEFT JOIN staff s ON s.id = a.owner
WHERE a.record_status <> 0 AND a.owner IS NOT NULL
GROUP BY a.owner, s.username, a.id, a.name
"""

CONSULTANT_REFUNDS_SQL = """
SELECT a.owner AS consultant_id, s.username AS consultant, a.id AS customer_id, a.name AS customer,
       COUNT(*) AS refund_count, CAST(SUM(r.amount) AS DECIMAL(18,4)) AS refund_amount
FROM after_sale r
JOIN crm_account a ON a.platform_account = r.customer_id
LEFT JOIN staff s ON s.id = a.owner
WHERE r.record_status = 1 AND r.after_sale_status = 8
  AND r.modify_time >= TIMESTAMP '{start}' AND r.modify_time < TIMESTAMP '{end}'
  AND a.record_status <> 0 AND a.owner IS NOT NULL
GROUP BY a.owner, s.username, a.id, a.name
"""

CONSULTANT_SUMMARY_SQL = """
WITH o AS ({orders}), r AS ({refunds})
SELECT s.id AS consultant_id, s.username AS consultant,
       (SELECT COUNT(*) FROM o WHERE o.consultant_id = s.id) AS customer_count,
       (SELECT CAST(SUM(order_count) AS BIGINT) FROM o WHERE o.consultant_id = s.id) AS order_count,
       (SELECT CAST(SUM(order_amount) AS DECIMAL(18,4)) FROM o WHERE o.consultant_id = s.id) AS order_amount,
       CAST(COALESCE((SELECT SUM(refund_amount) FROM r WHERE r.consultant_id = s.id), 0) AS DECIMAL(18,4))
         AS refund_amount
FROM staff s
WHERE EXISTS (SELECT 1 FROM o WHERE o.consultant_id = s.id)
"""

PARENT_ORDER_TOTALS_SQL = """
SELECT p_order_id, COUNT(*) AS child_count, CAST(SUM(receivable) AS DECIMAL(18,4)) AS amount,
       MIN(customer_id) AS customer_id, MIN(payment_date) AS first_payment
FROM trade_order
WHERE record_status = 1 AND order_status NOT IN (0, 4, 6)
GROUP BY p_order_id
"""


def consultant_summary_sql(start: str, end: str) -> str:
    """Reference SQL for the summary of month ``[start, end)``."""
    return CONSULTANT_SUMMARY_SQL.format(
        orders=CONSULTANT_ORDERS_SQL.format(start=start, end=end),
        refunds=CONSULTANT_REFUNDS_SQL.format(start=start, end=end),
    )


def consultant_backfill_sql(first_month, last_month) -> str:
    """Reference SQL for the backfill: the summary statement once per month."""
    parts = []
    for month in months_between(first_month, last_month):
        start, end = month.isoformat(), add_months(month, 1).isoformat()
        parts.append(f"SELECT DATE '{start}' AS month, * FROM ({consultant_summary_sql(start, end)})")
    return "\nUNION ALL\n".join(parts)


def write_consultant_workbook(sheets: dict[str, DataFrame], root: str, fmt: str = "csv") -> None:
    """Write the sheets of :func:`consultant_trade_report` (summary, orders,
    refunds), each in its own folder under ``root``."""
    write_report(sheets, root, fmt=fmt, order_by=["consultant_id"])


def write_consultant_backfill(backfill: DataFrame, path: str) -> None:
    """Write the backfill partitioned by month; rerunning a month replaces
    only that month."""
    write_partitioned(backfill, path, ["month"])
