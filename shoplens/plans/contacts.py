"""What the CRM operation log says about sales: who earned an order, which
contacts led to orders, and what happens before a customer is given up.

Scale notes.  A few customers have far more log entries and orders than the
rest.  Orders meet the log through :func:`latest_before`, which spreads one
customer over the days of the log.
"""

from __future__ import annotations

from collections.abc import Mapping
from fractions import Fraction
from math import ceil

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.dates import month_of
from shoplens.operators.timeline import latest_before
from shoplens.plans.customers import MONEY, sold_orders
from shoplens.sinks.tables import write_partitioned

Tables = Mapping[str, DataFrame]

NOBODY = "-"
STEP = " > "


def _paid_orders(t: Tables) -> DataFrame:
    return sold_orders(t["trade_order"]).where("payment_date is not null").select(
        F.col("id").alias("order_id"), "customer_id", "payment_date", "receivable"
    )


def _accounts(t: Tables) -> DataFrame:
    """CRM account and the shop customer it stands for."""
    return t["crm_account"].where("platform_account is not null").select(
        F.col("id").alias("customerId"), F.col("platform_account").alias("customer_id")
    )


def credited_orders(t: Tables) -> DataFrame:
    """``month, order_id, operator, amount``: every paid order with whoever
    last handled its customer before payment.

    The log entries of all CRM accounts of the customer count, whatever the
    operation. The operator is ``-`` if there is none and NULL if the newest
    entry has no name.
    """
    log = t["crm_oplog"].where("operationTime is not null").join(_accounts(t), "customerId")
    entry = F.struct("operationTime", "_id", "operatorName")
    credited = latest_before(_paid_orders(t), log, "customer_id", "payment_date", entry)
    return credited.select(
        month_of("payment_date").alias("month"),
        "order_id",
        F.when(F.col("latest").isNull(), NOBODY).otherwise(F.col("latest.operatorName")).alias("operator"),
        F.coalesce("receivable", F.lit(0)).cast(MONEY).alias("amount"),
    )


def write_credited_orders(t: Tables, path: str) -> None:
    """Write the operator credited with each order, by month."""
    write_partitioned(credited_orders(t), path, ["month"])


def operator_sales_credit(credited: DataFrame) -> DataFrame:
    """``month, operator, orders, amount`` from the table of credited orders."""
    return credited.groupBy("month", "operator").agg(
        F.count("*").alias("orders"), F.sum("amount").cast(MONEY).alias("amount")
    )


def contact_episodes(t: Tables, gap_days: int = 30) -> DataFrame:
    """``customer_id, started_at, ended_at, entries, outcome, orders``: the log
    of each CRM customer cut wherever nothing happened for ``gap_days``.

    ``outcome`` is the last operation. ``orders`` counts the paid orders of the
    customer's shop account from the start of the episode until ``gap_days``
    after its end, so that an order belongs to one episode of an account.
    """
    gap = F.make_dt_interval(days=F.lit(gap_days))
    log = t["crm_oplog"].where("customerId is not null and operationTime is not null").dropDuplicates(["_id"])
    # A session window also takes in what follows after exactly its gap.
    sessions = F.session_window("operationTime", f"{gap_days * 86_400_000_000 - 1} microseconds")
    episodes = log.groupBy(F.col("customerId").alias("customer_id"), sessions.alias("s")).agg(
        F.min("operationTime").alias("started_at"),
        F.max("operationTime").alias("ended_at"),
        F.count("*").alias("entries"),
        F.max(F.struct("operationTime", "_id", "operation"))["operation"].alias("outcome"),
    ).drop("s")
    orders = _paid_orders(t).join(_accounts(t), "customer_id").select(F.col("customerId").alias("customer_id"), "payment_date")
    met = latest_before(orders, episodes, "customer_id", "payment_date", F.struct("started_at", "ended_at"), inclusive=True)
    counted = (
        met.where(F.col("payment_date") < F.col("latest.ended_at") + gap)
        .groupBy("customer_id", "latest.started_at")
        .agg(F.count("*").alias("orders"))
    )
    return episodes.join(counted, ["customer_id", "started_at"], "left").select(
        "customer_id", "started_at", "ended_at", "entries", "outcome", F.coalesce("orders", F.lit(0)).alias("orders")
    )


def return_histories(t: Tables) -> DataFrame:
    """``steps`` of every return to the shared pool: the operations since the return before it, in order."""
    created = F.array_distinct(F.filter(F.transform("returns", lambda r: r["create_time"]), lambda c: c.isNotNull()))
    returns = t["crm_account"].select(
        F.col("id").alias("customerId"), F.explode(F.filter("returns", lambda r: r["create_time"].isNotNull())).alias("r"), created.alias("created")
    ).select(
        "customerId",
        F.col("r.create_time").alias("until"),
        F.array_max(F.filter("created", lambda c: c < F.col("r.create_time"))).alias("since"),
    )
    counted = returns.groupBy("customerId", "until", "since").agg(F.count("*").alias("times"))
    log = t["crm_oplog"].where("operationTime is not null and operation is not null").dropDuplicates(["_id"])
    within = (F.col("operationTime") < F.col("until")) & (F.col("since").isNull() | (F.col("operationTime") >= F.col("since")))
    steps = (
        counted.join(log.select("customerId", "operationTime", "_id", "operation"), "customerId")
        .where(within)
        .groupBy("customerId", "until")
        .agg(F.sort_array(F.collect_list(F.struct("operationTime", "_id", "operation")))["operation"].alias("steps"))
    )
    whole = counted.join(steps, ["customerId", "until"], "left")
    return whole.select(F.coalesce("steps", F.array().cast("array<string>")).alias("steps"), F.explode(F.array_repeat(F.lit(0), F.col("times").cast("int"))).alias("_")).drop("_")


def steps_before_return(t: Tables, min_share: float = 0.05) -> DataFrame:
    """``pattern, returns, share``: sequences of operations that at least
    ``min_share`` of all returns to the shared pool have in their history.

    Other operations may lie between the steps of a pattern. Returns without
    history count in the total. Patterns grow step by step, each from the
    histories that hold what came before (prefix projection).
    """
    histories = return_histories(t).persist()
    total, longest = histories.select(F.count("*"), F.max(F.size("steps"))).first()
    least = max(1, ceil(Fraction(str(min_share)) * total))
    if not longest:
        return histories.sparkSession.createDataFrame([], "pattern string, returns bigint, share double")
    # Half a return less than needed keeps rounding from moving the threshold.
    mined = PrefixSpan(minSupport=(least - 0.5) / total, maxPatternLength=longest).findFrequentSequentialPatterns(
        histories.select(F.transform("steps", lambda s: F.array(s)).alias("sequence"))
    )
    return mined.select(
        F.array_join(F.flatten("sequence"), STEP).alias("pattern"), F.col("freq").alias("returns"), (F.col("freq") / total).alias("share")
    )


CREDITED_SQL = """
WITH o AS (
  SELECT * FROM trade_order WHERE record_status = 1 AND order_status NOT IN (0, 4, 6) AND payment_date IS NOT NULL
), e AS (
  SELECT o.id, arg_max(row(l.operatorName), row(l.operationTime, l._id)) AS newest
  FROM o JOIN crm_account a ON a.platform_account = o.customer_id
  JOIN crm_oplog l ON l.customerId = a.id AND l.operationTime < o.payment_date GROUP BY o.id
)
"""

OPERATOR_SALES_CREDIT_SQL = CREDITED_SQL + """
SELECT CAST(date_trunc('month', payment_date) AS DATE) AS month,
       CASE WHEN newest IS NULL THEN '-' ELSE newest[1] END AS operator,
       COUNT(*) AS orders, CAST(SUM(COALESCE(receivable, 0)) AS DECIMAL(18, 4)) AS amount
FROM o LEFT JOIN e USING (id) GROUP BY 1, 2
"""

CONTACT_EPISODES_SQL = """
WITH l AS (
  SELECT DISTINCT _id, customerId AS c, operationTime AS ts, operation FROM crm_oplog
  WHERE customerId IS NOT NULL AND operationTime IS NOT NULL
), m AS (
  SELECT *, COALESCE(ts >= lag(ts) OVER w + INTERVAL 720 HOURS, TRUE) AS opens FROM l WINDOW w AS (PARTITION BY c ORDER BY ts, _id)
), n AS (
  SELECT *, SUM(opens::INT) OVER (PARTITION BY c ORDER BY ts, _id) AS episode FROM m
), p AS (
  SELECT c, MIN(ts) AS started_at, MAX(ts) AS ended_at, COUNT(*) AS entries, last(operation ORDER BY ts, _id) AS outcome
  FROM n GROUP BY c, episode
)
SELECT c AS customer_id, started_at, ended_at, entries, outcome, (
  SELECT COUNT(*) FROM trade_order o JOIN crm_account a ON a.platform_account = o.customer_id
  WHERE a.id = c AND o.record_status = 1 AND o.order_status NOT IN (0, 4, 6)
    AND o.payment_date >= started_at AND o.payment_date < ended_at + INTERVAL 720 HOURS
) AS orders FROM p
"""
