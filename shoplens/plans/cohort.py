"""New terminal customers: first qualifying order, monthly spend, cohorts.

A qualifying order is a live terminal order of type 2 whose status is not 0
or 2.  Months here are *left-open*: an order at time t belongs to the month
``(m, next m]``, so midnight on the 1st counts in the month before.

Scale notes.  The first order is picked with a grouped ``min`` over a
struct ``(create_time NULL last, create_time, id, ...)`` instead of a
window: partial aggregation keeps a hot terminal customer from landing in a
single task with all its rows.  Period sums are one pass of conditional
sums.  Staff is a fixed-size dimension and is broadcast.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.dates import add_months, left_open_month_of, month_start, months_between, ts_literal
from shoplens.functions.labels import CUSTOMER_TYPES, decode_labels
from shoplens.operators.filters import is_live
from shoplens.sinks.tables import write_export

Tables = Mapping[str, DataFrame]

MONEY = "decimal(18,4)"
QUALIFYING_TYPE = 2
# Terminal order statuses that never qualify: to confirm (0) and cancelled (2).
EXCLUDED_STATUSES = (0, 2)


def qualifying_orders(terminal_order: DataFrame) -> DataFrame:
    """Live terminal orders of type 2 with a status other than 0 or 2."""
    return terminal_order.where(
        is_live()
        & (F.col("order_type") == QUALIFYING_TYPE)
        & F.col("order_status").isNotNull()
        & ~F.col("order_status").isin(list(EXCLUDED_STATUSES))
    )


def _first_orders(t: Tables) -> DataFrame:
    q = qualifying_orders(t["terminal_order"])
    first = q.groupBy("user_terminal_info_id").agg(
        F.min(
            F.struct(
                F.col("create_time").isNull().alias("late"),
                F.col("create_time").alias("create_time"),
                F.col("id").alias("id"),
                F.col("mall_order_id").alias("mall_order_id"),
                F.col("company_name").alias("company_name"),
                F.col("customer_type").alias("customer_type"),
            )
        ).alias("f")
    )
    return first.select(
        "user_terminal_info_id",
        F.col("f.id").alias("order_id"),
        F.col("f.create_time").alias("create_time"),
        F.col("f.mall_order_id").alias("mall_order_id"),
        F.col("f.company_name").alias("company_name"),
        F.col("f.customer_type").alias("customer_type"),
    )


def customer_first_order(t: Tables) -> DataFrame:
    """``user_terminal_info_id, order_id, create_time, mall_order_id``: the
    earliest qualifying order of every terminal customer (ties to the smaller
    id, NULL times last)."""
    return _first_orders(t).select("user_terminal_info_id", "order_id", "create_time", "mall_order_id")


def customer_period_spend(t: Tables) -> DataFrame:
    """``user_terminal_info_id, month, order_count, amount`` over qualifying
    orders, by left-open month.  Orders without a time have no month."""
    q = qualifying_orders(t["terminal_order"]).where(F.col("create_time").isNotNull())
    return q.groupBy("user_terminal_info_id", left_open_month_of("create_time").alias("month")).agg(
        F.count(F.lit(1)).alias("order_count"),
        F.coalesce(F.sum("receivable"), F.lit(0)).cast(MONEY).alias("amount"),
    )


def advisor_lookup(t: Tables) -> DataFrame:
    """``customer_id, advisor_id, advisor``: live advisors of each shop customer.

    One row per distinct (shop customer, advisor id) over all CRM accounts of
    that customer; the advisor must be a live staff row.
    """
    links = (
        t["crm_account"]
        .where(F.col("platform_account").isNotNull())
        .select(F.col("platform_account").alias("customer_id"), F.explode("advisor_ids").alias("advisor_id"))
        .where(F.col("advisor_id").isNotNull())
        .distinct()
    )
    staff = t["staff"].where(is_live()).select(F.col("id").alias("advisor_id"), F.col("first_name").alias("advisor"))
    return links.join(staff, "advisor_id").select("customer_id", "advisor_id", "advisor")


def first_order_cohort(t: Tables, as_of) -> DataFrame:
    """Terminal customers whose first qualifying order lies in ``(m0, m2]``,
    with spend in ``(m0, m1]`` and ``(m1, m2]`` and their advisors.

    ``m2`` is the first day of ``as_of``'s month, ``m1`` and ``m0`` one and two
    months earlier.  The first order is taken over all history before the
    window test.  Several advisors give several rows; none gives one row with
    a NULL advisor.
    """
    if as_of is None:
        raise ValueError("as_of is required")
    m2 = month_start(as_of)
    m1, m0 = add_months(m2, -1), add_months(m2, -2)
    lo, mid, hi = ts_literal(m0), ts_literal(m1), ts_literal(m2)
    first = _first_orders(t).where((F.col("create_time") > lo) & (F.col("create_time") <= hi))
    spend = (
        qualifying_orders(t["terminal_order"])
        .where((F.col("create_time") > lo) & (F.col("create_time") <= hi))
        .groupBy("user_terminal_info_id")
        .agg(
            F.sum(F.when(F.col("create_time") <= mid, F.col("receivable"))).alias("_a0"),
            F.sum(F.when(F.col("create_time") > mid, F.col("receivable"))).alias("_a1"),
        )
    )
    parents = t["trade_order"].where(is_live()).select(
        F.col("id").alias("mall_order_id"), F.col("customer_id").alias("_shop_customer")
    )
    advisors = advisor_lookup(t).select(F.col("customer_id").alias("_shop_customer"), "advisor")
    # Orders without a customer are one customer here, as in the first orders.
    spend = spend.withColumnRenamed("user_terminal_info_id", "_spender")
    cohort = first.join(spend, F.col("user_terminal_info_id").eqNullSafe(F.col("_spender")), "left")
    # Only the sales orders behind the cohort are needed.
    parents = parents.join(first.select("mall_order_id").distinct(), "mall_order_id", "left_semi")
    cohort = cohort.join(parents, "mall_order_id", "left")
    return cohort.join(advisors, "_shop_customer", "left").select(
        "user_terminal_info_id",
        F.col("company_name").alias("company"),
        decode_labels("customer_type", CUSTOMER_TYPES).alias("customer_type"),
        F.to_date("create_time").alias("first_order_date"),
        F.coalesce(F.col("_a0"), F.lit(0)).cast(MONEY).alias("two_months_ago_amount"),
        F.coalesce(F.col("_a1"), F.lit(0)).cast(MONEY).alias("last_month_amount"),
        "advisor",
    )


def cohort_headers(as_of) -> dict[str, str]:
    """Export labels of the cohort sheet; the two spend columns carry month names."""
    m2 = month_start(as_of)
    m1, m0 = add_months(m2, -1), add_months(m2, -2)
    return {
        "company": "公司名称",
        "customer_type": "客户类型",
        "first_order_date": "首单日期",
        "two_months_ago_amount": f"{m0.year}年{m0.month:02d}月金额",
        "last_month_amount": f"{m1.year}年{m1.month:02d}月金额",
        "advisor": "顾问",
    }


def write_first_order_cohort(cohort: DataFrame, path: str, as_of) -> None:
    """Write the cohort as one CSV file whose spend columns are headed with
    the names of their months."""
    write_export(cohort.drop("user_terminal_info_id"), path, cohort_headers(as_of), order_by=["first_order_date", "company"])


def _cohort_label(col: str):
    """End of the left-open month holding ``col``: the cohort month it counts in."""
    return F.add_months(left_open_month_of(col), 1)


def first_order_cohort_backfill(t: Tables, first_month, last_month) -> DataFrame:
    """``month, new_customers, first_month_amount`` for every month of a range.

    For month m the cohort is the customers whose first qualifying order lies
    in ``(m - 1 month, m]``; the amount is their qualifying spend in that same
    interval.  One pass: each order is labelled with the end of its
    left-open month and compared with the label of the customer's first order.
    """
    months = months_between(first_month, last_month)
    first = _first_orders(t).where(F.col("create_time").isNotNull()).select(
        "user_terminal_info_id", _cohort_label("create_time").alias("month")
    ).where(F.col("month").between(months[0], months[-1]))
    # Spend is summed per customer and month before the join, so a very
    # active customer is one row per month by the time it meets the cohort.
    orders = (
        qualifying_orders(t["terminal_order"])
        .where(F.col("create_time").isNotNull())
        .groupBy("user_terminal_info_id", _cohort_label("create_time").alias("month"))
        .agg(F.sum("receivable").alias("receivable"))
    )
    # A NULL customer id is one group, as in the first-order table, so the
    # join is null-safe and customers are counted from the first orders.
    sizes = first.groupBy("month").agg(F.count(F.lit(1)).alias("new_customers"))
    spend = (
        first.alias("f")
        .join(
            orders.alias("o"),
            F.col("f.user_terminal_info_id").eqNullSafe(F.col("o.user_terminal_info_id"))
            & (F.col("f.month") == F.col("o.month")),
        )
        .groupBy(F.col("f.month").alias("month"))
        .agg(F.sum("o.receivable").alias("_amt"))
    )
    per_month = sizes.join(spend, "month", "left")
    grid = t["terminal_order"].sparkSession.createDataFrame([(m,) for m in months], "month date")
    return F.broadcast(grid).join(per_month, "month", "left").select(
        "month",
        F.coalesce(F.col("new_customers"), F.lit(0)).cast("bigint").alias("new_customers"),
        F.coalesce(F.col("_amt"), F.lit(0)).cast(MONEY).alias("first_month_amount"),
    ).orderBy("month")


QUALIFYING_SQL = """
SELECT * FROM terminal_order
WHERE record_status = 1 AND order_type = 2 AND order_status NOT IN (0, 2)
"""

CUSTOMER_FIRST_ORDER_SQL = """
SELECT user_terminal_info_id, id AS order_id, create_time, mall_order_id FROM (
  SELECT *, row_number() OVER (PARTITION BY user_terminal_info_id
                               ORDER BY create_time ASC NULLS LAST, id) AS rn
  FROM ({q})
) WHERE rn = 1
""".format(q=QUALIFYING_SQL)

CUSTOMER_PERIOD_SPEND_SQL = """
SELECT user_terminal_info_id,
       CAST(date_trunc('month', create_time - INTERVAL 1 MICROSECOND) AS DATE) AS month,
       COUNT(*) AS order_count, CAST(COALESCE(SUM(receivable), 0) AS DECIMAL(18,4)) AS amount
FROM ({q}) WHERE create_time IS NOT NULL
GROUP BY 1, 2
""".format(q=QUALIFYING_SQL)

ADVISOR_LOOKUP_SQL = """
SELECT DISTINCT l.customer_id, l.advisor_id, s.first_name AS advisor
FROM (SELECT platform_account AS customer_id, UNNEST(advisor_ids) AS advisor_id
      FROM crm_account WHERE platform_account IS NOT NULL) l
JOIN staff s ON s.id = l.advisor_id AND s.record_status = 1
"""

FIRST_ORDER_COHORT_SQL = """
WITH q AS ({q}),
f AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY user_terminal_info_id
                                 ORDER BY create_time ASC NULLS LAST, id) AS rn FROM q
  ) WHERE rn = 1 AND create_time > TIMESTAMP '{m0}' AND create_time <= TIMESTAMP '{m2}'
),
adv AS ({adv})
SELECT f.user_terminal_info_id, f.company_name AS company,
       CASE f.customer_type WHEN '1' THEN '终端' WHEN '2' THEN '贸易商' END AS customer_type,
       CAST(f.create_time AS DATE) AS first_order_date,
       CAST(COALESCE((SELECT SUM(receivable) FROM q WHERE q.user_terminal_info_id IS NOT DISTINCT FROM f.user_terminal_info_id
               AND q.create_time > TIMESTAMP '{m0}' AND q.create_time <= TIMESTAMP '{m1}'), 0)
            AS DECIMAL(18,4)) AS two_months_ago_amount,
       CAST(COALESCE((SELECT SUM(receivable) FROM q WHERE q.user_terminal_info_id IS NOT DISTINCT FROM f.user_terminal_info_id
               AND q.create_time > TIMESTAMP '{m1}' AND q.create_time <= TIMESTAMP '{m2}'), 0)
            AS DECIMAL(18,4)) AS last_month_amount,
       a.advisor
FROM f
LEFT JOIN trade_order o ON o.id = f.mall_order_id AND o.record_status = 1
LEFT JOIN adv a ON a.customer_id = o.customer_id
"""


def first_order_cohort_sql(as_of) -> str:
    m2 = month_start(as_of)
    m1, m0 = add_months(m2, -1), add_months(m2, -2)
    return FIRST_ORDER_COHORT_SQL.format(q=QUALIFYING_SQL, adv=ADVISOR_LOOKUP_SQL, m0=m0, m1=m1, m2=m2)


FIRST_ORDER_COHORT_BACKFILL_SQL = """
WITH q AS ({q}),
f AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY user_terminal_info_id
                                 ORDER BY create_time ASC NULLS LAST, id) AS rn FROM q
  ) WHERE rn = 1
),
months AS (SELECT CAST(m AS DATE) AS month FROM range(DATE '{first}', DATE '{last}' + INTERVAL 1 MONTH, INTERVAL 1 MONTH) r(m))
SELECT m.month,
       (SELECT COUNT(*) FROM f WHERE f.create_time > m.month - INTERVAL 1 MONTH AND f.create_time <= m.month)
         AS new_customers,
       CAST(COALESCE((SELECT SUM(q.receivable) FROM q
          JOIN f ON f.user_terminal_info_id IS NOT DISTINCT FROM q.user_terminal_info_id
          WHERE f.create_time > m.month - INTERVAL 1 MONTH AND f.create_time <= m.month
            AND q.create_time > m.month - INTERVAL 1 MONTH AND q.create_time <= m.month), 0) AS DECIMAL(18,4))
         AS first_month_amount
FROM months m
"""


def first_order_cohort_backfill_sql(first_month, last_month) -> str:
    return FIRST_ORDER_COHORT_BACKFILL_SQL.format(
        q=QUALIFYING_SQL, first=month_start(first_month), last=month_start(last_month)
    )
