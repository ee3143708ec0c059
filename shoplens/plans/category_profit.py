"""Monthly gross profit per channel and category bucket.

Four legs feed the report, each for the calendar month M before ``as_of``
and for both channels at once:

* sales          order lines delivered in M,
* sales refunds  completed refund items recognised in M,
* purchase cost  purchase lines whose first shipment started in M,
* purchase refunds  purchase refund items recognised in M.

Each leg is summed per (channel, root category) and rounded to 2 places
there, then the report buckets roots by name and adds a total row per
channel.

Scale notes.  Order lines are the largest table and one goods id holds about
a tenth of them, so every leg sums its facts per (channel, goods or variant)
*before* joining the category fan-out: partial aggregation collapses the hot
key map-side and the fan-out join then sees one row per listing, not one per
line.  The fan-out multiplies each row in full, and decimal sums are exact,
so summing before or after the fan-out gives the same totals.  Purchase
first shipments come from the nested shipment list of each purchase row, so
no window or shuffle is needed to pick them.  Sales orders matching a
purchase serial are counted per serial first, so the purchase join carries a
multiplicity instead of repeating rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.dates import (
    add_months,
    as_date,
    month_bounds,
    month_of,
    month_start,
    months_between,
    ts_literal,
)
from shoplens.functions.labels import OTHER_BUCKET, PROFIT_BUCKETS, TOTAL_LABEL, decode_labels
from shoplens.operators.catalog import goods_category_fanout, sku_category_fanout
from shoplens.session import ensure_checkpoint_dir
from shoplens.sinks.tables import write_partitioned, write_report
from shoplens.operators.filters import (
    ORDER_CHANNEL_LETTERS,
    PURCHASE_CHANNEL_LETTERS,
    channels_of,
    is_live,
    with_channel,
)

Tables = Mapping[str, DataFrame]

CHANNELS = ("trader", "terminal")
# Order statuses under which a purchase's sales order counts toward cost.
COST_ORDER_STATUSES = (2, 3, 5)
# Completed sales refund status; purchase refunds in status 3 are excluded.
REFUND_DONE = 8
PURCHASE_REFUND_EXCLUDED = 3

MEASURES = ("sales", "sales_refunds", "purchase_cost", "purchase_refunds")
MONEY2 = "decimal(18,2)"



def _require(as_of) -> dt.date:
    if as_of is None:
        raise ValueError("as_of is required")
    return as_date(as_of)


def _month_range(first_month, last_month) -> tuple[dt.date, dt.date]:
    """``[first day of first_month, first day after last_month)``."""
    first = month_start(first_month)
    last = month_start(last_month)
    if last < first:
        raise ValueError("last_month is before first_month")
    return first, add_months(last, 1)


def _per_root(fanned: DataFrame) -> DataFrame:
    """Sum per (month, channel, measure, root), rounded half up to 2 places."""
    return fanned.groupBy("month", "channel", "measure", "root_id", "root_name").agg(
        F.round(F.sum("_amt"), 2).cast(MONEY2).alias("amount"),
    )


def goods_fanout(t: Tables) -> DataFrame:
    return goods_category_fanout(t["sku"], t["spu"], t["category"]).select("goods_id", "root_id", "root_name")


def sku_fanout(t: Tables) -> DataFrame:
    return sku_category_fanout(t["sku"], t["spu"], t["category"]).select("sku_id", "root_id", "root_name")


def _between(col, lo: dt.date, hi: dt.date):
    c = F.col(col) if isinstance(col, str) else col
    return (c >= ts_literal(lo)) & (c < ts_literal(hi))


def sales_per_goods(t: Tables, lo: dt.date, hi: dt.date) -> DataFrame:
    """Sales per (month, channel, goods) for deliveries in ``[lo, hi)``.

    Lines are live with ``p_order_item_id`` neither NULL nor 0; the order's
    own status is not checked.
    """
    lines = t["trade_order_line"].where(
        is_live() & (F.col("p_order_item_id") != 0)
    ).select("order_id", "goods_id", (F.col("price") * F.col("quantity")).alias("_amt"))
    orders = t["trade_order"].where(_between("deliver_time", lo, hi)).select(
        F.col("id").alias("order_id"),
        month_of("deliver_time").alias("month"),
        F.explode(channels_of("sn", ORDER_CHANNEL_LETTERS)).alias("channel"),
    )
    return (
        lines.join(orders, "order_id")
        .groupBy("month", "channel", "goods_id")
        .agg(F.sum("_amt").alias("_amt"), F.count("*").alias("_rows"))
        .withColumn("measure", F.lit("sales"))
    )


def sales_refunds_per_goods(t: Tables, lo: dt.date, hi: dt.date) -> DataFrame:
    """Completed sales refunds per (booked month, channel, goods).

    A refund is booked in the month of the later of the order's delivery and
    the refund's modification; both must be known.  This is the same as the
    two-branch rule "delivered in M and modified before M ends, or modified in
    M and delivered before M starts", and books each refund in one month only.
    Items must be live; only the refund's completion status is checked.
    """
    refunds = t["after_sale"].where(
        (F.col("after_sale_status") == REFUND_DONE) & (F.col("modify_time") < ts_literal(hi))
    ).select("order_id", "modify_time", F.explode("items").alias("i"))
    items = refunds.where(is_live(F.col("i.record_status"))).select(
        "order_id", "modify_time", F.col("i.goods_id").alias("goods_id"), F.col("i.total_price").alias("_amt")
    )
    orders = t["trade_order"].where(F.col("deliver_time") < ts_literal(hi)).select(
        F.col("id").alias("order_id"), "deliver_time",
        F.explode(channels_of("sn", ORDER_CHANNEL_LETTERS)).alias("channel"),
    )
    booked = F.greatest("deliver_time", "modify_time")
    if add_months(lo, 1) >= hi:
        # One month: each branch filters one table to the month before it joins.
        delivered = items.join(orders.where(F.col("deliver_time") >= ts_literal(lo)), "order_id")
        refunded = items.where(F.col("modify_time") >= ts_literal(lo)).join(
            orders.where(F.col("deliver_time") < ts_literal(lo)), "order_id"
        )
        matched = delivered.unionByName(refunded)
    else:
        matched = items.join(orders, "order_id").where(_between(booked, lo, hi))
    return (
        matched.groupBy(month_of(booked).alias("month"), "channel", "goods_id")
        .agg(F.sum("_amt").alias("_amt"), F.count("*").alias("_rows"))
        .withColumn("measure", F.lit("sales_refunds"))
    )


def sales_legs_by_month(t: Tables, first_month, last_month) -> DataFrame:
    """Sales and sales refunds per (month, channel, measure, root).

    Both legs are summed per listing first, so the hot goods id is one row
    per month and channel by the time it meets the category fan-out, and the
    two small per-listing tables share one fan-out join.  A row counts in full
    per live goods link and category link of its listing.
    """
    lo, hi = _month_range(first_month, last_month)
    per_goods = sales_per_goods(t, lo, hi).unionByName(sales_refunds_per_goods(t, lo, hi))
    return _per_root(per_goods.join(goods_fanout(t), "goods_id"))


def first_shipment_struct(shipments: str = "shipments"):
    """Earliest live shipment with a start time, by ``(start_time, shipping_id)``.

    Evaluated on the nested list of one purchase row, so it needs no shuffle.
    NULL when the purchase has no such shipment.
    """
    live = F.filter(
        F.col(shipments), lambda s: (s["record_status"] == 1) & s["start_time"].isNotNull()
    )
    keyed = F.transform(
        live, lambda s: F.struct(s["start_time"].alias("start_time"), s["shipping_id"].alias("shipping_id"))
    )
    return F.array_min(keyed)


def purchase_first_shipment(t: Tables) -> DataFrame:
    """The shipment that dates each purchase: ``purchase_id, shipping_id, start_time``.

    Purchases without a live shipment with a start time are absent; the
    purchase's own status is not checked.
    """
    first = t["purchase_order"].select(F.col("id").alias("purchase_id"), first_shipment_struct().alias("s"))
    return first.where(F.col("s").isNotNull()).select(
        "purchase_id", F.col("s.shipping_id").alias("shipping_id"), F.col("s.start_time").alias("start_time")
    )


def _cost_orders(t: Tables) -> DataFrame:
    """Sales order serials whose status lets purchase cost count, with their
    multiplicity (a purchase counts once per matching order)."""
    return (
        t["trade_order"]
        .where(F.col("order_status").isin(list(COST_ORDER_STATUSES)) & F.col("sn").isNotNull())
        .groupBy(F.col("sn").alias("order_sn"))
        .agg(F.count(F.lit(1)).alias("_n"))
    )


def purchases_per_sku(
    t: Tables, lo: dt.date, hi: dt.date, measures=("purchase_cost", "purchase_refunds")
) -> DataFrame:
    """Purchase cost and purchase refunds per (month, channel, measure, variant) in ``[lo, hi)``.

    A purchase is dated by its first live shipment with a start time, chosen
    before any period test.  Cost: live lines of purchases shipped in the
    month.  Refunds: live items of refunds not in status 3 (NULL fails),
    booked in the month of the later of the shipment and the refund's
    creation.  The purchase's sales order, found by serial, must be in status
    2, 3 or 5, and a purchase counts once per such order.

    Both legs come from one scan of the purchases and one join with the
    orders: each purchase row turns its lines and refund items into
    ``(measure, month, sku, amount)`` entries with array expressions, and a
    single explode emits them.  Entries are summed per variant before the
    category fan-out join.  ``measures`` limits the work to one leg: only
    purchases shipped in the range are then read for the cost leg.
    """
    start = F.col("s.start_time")
    cost_entries = F.transform(
        F.filter(F.col("lines"), lambda l: is_live(l["record_status"]) & _between(start, lo, hi)),
        lambda l: F.struct(
            F.lit("purchase_cost").alias("measure"),
            month_of(start).alias("month"),
            l["sku_id"].alias("sku_id"),
            l["total_purchase_price"].alias("amount"),
        ),
    )

    def refund_entries(r):
        booked = F.greatest(start, r["create_time"])
        return F.transform(
            F.filter(r["items"], lambda i: is_live(i["record_status"])),
            lambda i: F.struct(
                F.lit("purchase_refunds").alias("measure"),
                month_of(booked).alias("month"),
                i["sku_id"].alias("sku_id"),
                i["total_price"].alias("amount"),
            ),
        )

    counted_refunds = F.filter(
        F.col("refunds"),
        lambda r: (r["after_sale_status"] != PURCHASE_REFUND_EXCLUDED)
        & r["create_time"].isNotNull()
        & _between(F.greatest(start, r["create_time"]), lo, hi),
    )
    entry_type = "array<struct<measure: string, month: date, sku_id: bigint, amount: decimal(18,4)>>"
    parts = []
    if "purchase_cost" in measures:
        parts.append(cost_entries.cast(entry_type))
    if "purchase_refunds" in measures:
        parts.append(F.flatten(F.transform(counted_refunds, refund_entries)).cast(entry_type))
    if not parts:
        raise ValueError(f"no purchase measure among {measures!r}")
    entries = F.concat(*parts) if len(parts) > 1 else parts[0]
    # Refunds may be booked after the shipment's month; cost needs the month itself.
    shipped = _between(start, lo, hi) if "purchase_refunds" not in measures else start < ts_literal(hi)
    purchases = (
        t["purchase_order"]
        .select("sn", "order_sn", "lines", "refunds", first_shipment_struct().alias("s"))
        .where(shipped)
        .select(
            "order_sn",
            F.explode(channels_of("sn", PURCHASE_CHANNEL_LETTERS)).alias("channel"),
            entries.alias("entries"),
        )
        .where(F.size("entries") > 0)
    )
    matched = purchases.join(_cost_orders(t), "order_sn").select("channel", "_n", F.explode("entries").alias("e"))
    return matched.groupBy("e.measure", "e.month", "channel", F.col("e.sku_id").alias("sku_id")).agg(
        F.sum(F.col("e.amount") * F.col("_n")).alias("_amt"), F.sum("_n").alias("_rows")
    )


def purchase_legs_by_month(
    t: Tables, first_month, last_month, measures=("purchase_cost", "purchase_refunds")
) -> DataFrame:
    """Purchase cost and purchase refunds per (month, channel, measure, root)."""
    per_sku = purchases_per_sku(t, *_month_range(first_month, last_month), measures)
    return _per_root(per_sku.join(sku_fanout(t), "sku_id"))


def legs_by_month(t: Tables, first_month, last_month) -> DataFrame:
    """All four legs, long: ``month, channel, measure, root_id, root_name, amount``."""
    return sales_legs_by_month(t, first_month, last_month).unionByName(
        purchase_legs_by_month(t, first_month, last_month)
    )


def _leg(t: Tables, as_of, measure: str) -> DataFrame:
    month, _ = month_bounds(_require(as_of))
    if measure.startswith("sales"):
        legs = sales_legs_by_month(t, month, month)
    else:
        legs = purchase_legs_by_month(t, month, month, measures=(measure,))
    return legs.where(F.col("measure") == measure).select(
        "channel", "root_id", "root_name", F.col("amount").alias(measure)
    )


def category_sales(t: Tables, as_of) -> DataFrame:
    """Sales delivered in the month before ``as_of``, per channel and root:
    ``channel, root_id, root_name, sales``."""
    return _leg(t, as_of, "sales")


def category_sales_refunds(t: Tables, as_of) -> DataFrame:
    """Completed sales refunds recognised in the month before ``as_of``, per
    channel and root: ``channel, root_id, root_name, sales_refunds``."""
    return _leg(t, as_of, "sales_refunds")


def category_purchase_cost(t: Tables, as_of) -> DataFrame:
    """Purchase cost shipped in the month before ``as_of``, per channel and
    root: ``channel, root_id, root_name, purchase_cost``."""
    return _leg(t, as_of, "purchase_cost")


def category_purchase_refunds(t: Tables, as_of) -> DataFrame:
    """Purchase refunds recognised in the month before ``as_of``, per channel
    and root: ``channel, root_id, root_name, purchase_refunds``."""
    return _leg(t, as_of, "purchase_refunds")


def bucket_of(root_name) -> F.Column:
    """Report bucket of a root category name."""
    return decode_labels(root_name, PROFIT_BUCKETS, OTHER_BUCKET)


def combine_legs(legs: DataFrame, months: list[dt.date], channels=CHANNELS) -> DataFrame:
    """Bucket rows plus one total row per (month, channel) from the rounded legs.

    ``legs`` is the long table of :func:`legs_by_month`.  Legs are stacked,
    not joined, so a root present in some legs only gets 0 for the others and
    two roots with one name each count once.  One aggregation with two
    grouping sets yields the bucket rows and the total rows in the same pass.
    A grid of zero rows, one per (month, channel) of the request, is stacked
    in too: it makes the total row exist even for a month and channel with no
    rows, and adds nothing to any sum.
    """
    stacked = legs.select("month", "channel", bucket_of(F.col("root_name")).alias("bucket"), "measure", "amount")
    spark = stacked.sparkSession
    # Bounded by the parameters, not by the data.
    grid = spark.createDataFrame(
        [(m, c) for m in months for c in channels], "month date, channel string"
    ).select("month", "channel", F.lit(None).cast("string").alias("bucket"),
             F.lit(None).cast("string").alias("measure"), F.lit(None).cast(MONEY2).alias("amount"))
    stacked = stacked.unionByName(grid)
    sums = [
        F.coalesce(F.sum(F.when(F.col("measure") == m, F.col("amount"))), F.lit(0)).cast(MONEY2).alias(m)
        for m in MEASURES
    ]
    grouped = stacked.groupingSets(
        [["month", "channel", "bucket"], ["month", "channel"]], "month", "channel", "bucket"
    ).agg(F.grouping_id().alias("_t"), *sums)
    # Grid rows form a NULL bucket in the first grouping set; drop it.
    rows = grouped.where((F.col("_t") == 1) | F.col("bucket").isNotNull()).withColumn(
        "bucket", F.when(F.col("_t") == 1, F.lit(TOTAL_LABEL)).otherwise(F.col("bucket"))
    )
    channel_order = F.array_position(F.array(*[F.lit(c) for c in channels]), F.col("channel"))
    profit = (F.col("sales") - F.col("sales_refunds") - (F.col("purchase_cost") - F.col("purchase_refunds"))).cast(MONEY2)
    return (
        rows.where(channel_order > 0)
        .withColumn("gross_profit", profit)
        .orderBy("month", channel_order, "_t", "bucket")
        .select("month", "channel", "bucket", *MEASURES, "gross_profit")
    )


def category_profit_report(t: Tables, as_of) -> DataFrame:
    """``channel, bucket, sales, sales_refunds, purchase_cost, purchase_refunds,
    gross_profit`` for the month before ``as_of``, total row last per channel.

    ``gross_profit = sales - sales_refunds - (purchase_cost - purchase_refunds)``.
    """
    month, _ = month_bounds(_require(as_of))
    return combine_legs(legs_by_month(t, month, month), [month]).drop("month")


def category_profit_backfill(t: Tables, first_month, last_month) -> DataFrame:
    """The report for every month from ``first_month`` to ``last_month``.

    One pass: every leg groups by the month it books a row in, so the cost
    does not grow with the number of months.  Each month applies its own
    recognition rule, so a refund counts in exactly one month per leg.
    """
    months = months_between(first_month, last_month)
    return combine_legs(legs_by_month(t, months[0], months[-1]), months)


# Bounds wider than any date in the data.
EVER = (dt.date(1900, 1, 1), dt.date(9000, 1, 1))


def item_amounts(t: Tables) -> DataFrame:
    """All four legs before they meet the catalog: ``month, channel, measure, item_id, amount, rows``.

    An item is a goods listing for the sales legs and a variant for the
    purchase legs. Amounts are exact, and ``rows`` says how many rows they add up.
    """
    sales = sales_per_goods(t, *EVER).unionByName(sales_refunds_per_goods(t, *EVER)).withColumnRenamed("goods_id", "item_id")
    amounts = sales.unionByName(purchases_per_sku(t, *EVER).withColumnRenamed("sku_id", "item_id"))
    return amounts.select("month", "channel", "measure", "item_id", F.coalesce("_amt", F.lit(0)).cast("decimal(38,8)").alias("amount"), F.col("_rows").alias("rows"))


def legs_of_amounts(t: Tables, amounts: DataFrame) -> DataFrame:
    """The long table of :func:`legs_by_month` from :func:`item_amounts`."""
    sold = F.col("measure").startswith("sales")
    amounts = amounts.where("rows > 0").select("month", "channel", "measure", "item_id", F.col("amount").alias("_amt"))
    sales = amounts.where(sold).withColumnRenamed("item_id", "goods_id").join(goods_fanout(t), "goods_id").drop("goods_id")
    purchases = amounts.where(~sold).withColumnRenamed("item_id", "sku_id").join(sku_fanout(t), "sku_id").drop("sku_id")
    return _per_root(sales.unionByName(purchases))


def category_profit_history(t: Tables) -> DataFrame:
    """The report for every month from the first to the last in which any leg has a row."""
    ensure_checkpoint_dir(t["trade_order"].sparkSession)
    legs = legs_of_amounts(t, item_amounts(t)).checkpoint()
    first, last = legs.select(F.min("month"), F.max("month")).first()
    return combine_legs(legs, months_between(first, last) if first else [])


def write_category_profit_sheets(report: DataFrame, root: str, fmt: str = "csv") -> None:
    """Write the report as one sheet per channel, bucket rows first and the
    total row last."""
    total_last = (F.col("bucket") == TOTAL_LABEL).cast("int")
    write_report({"category_profit": report}, root, fmt=fmt, split_by="channel", order_by=[total_last, F.col("bucket")])


def write_category_profit_backfill(backfill: DataFrame, path: str) -> None:
    """Write the backfill partitioned by month; rerunning a month replaces
    only that month."""
    write_partitioned(backfill, path, ["month"])


def recognized_sales_refunds(t: Tables) -> DataFrame:
    """Completed sales refunds with the month they are booked in.

    ``booked_month`` is the month of the later of the order's delivery and the
    refund's modification; both must be known.  This is the month in which
    :func:`category_sales_refunds` counts the refund.
    """
    refunds = t["after_sale"].where(
        (F.col("after_sale_status") == REFUND_DONE) & F.col("modify_time").isNotNull()
    ).select(F.col("id").alias("refund_id"), "order_id", "modify_time")
    orders = t["trade_order"].where(F.col("deliver_time").isNotNull()).select(
        F.col("id").alias("order_id"), "deliver_time"
    )
    return refunds.join(orders, "order_id").select(
        "refund_id",
        "order_id",
        F.trunc(F.to_date(F.greatest("deliver_time", "modify_time")), "month").alias("booked_month"),
    )


def purchase_refund_month(t: Tables) -> DataFrame:
    """Each purchase refund that the purchase-refund leg can count, with the
    month it is booked in: ``purchase_id, refund_id, booked_month``.

    A refund counts when its status is not 3 (NULL fails) and it has a
    creation time, and its purchase has a first shipment; it is booked in
    the month of the later of the two.  The leg counts it in month M exactly
    when ``booked_month = M``.  Statuses of the purchase and of the refund
    row are not checked, as in the leg.
    """
    rows = t["purchase_order"].select(
        F.col("id").alias("purchase_id"), first_shipment_struct().alias("s"), F.explode("refunds").alias("r")
    )
    booked = F.greatest(F.col("s.start_time"), F.col("r.create_time"))
    return rows.where(
        F.col("s").isNotNull()
        & (F.col("r.after_sale_status") != PURCHASE_REFUND_EXCLUDED)
        & F.col("r.create_time").isNotNull()
    ).select("purchase_id", F.col("r.id").alias("refund_id"), month_of(booked).alias("booked_month"))


def order_channel(t: Tables) -> DataFrame:
    """``kind, id, channel``: channel membership of sales orders and purchases."""
    orders = with_channel(
        t["trade_order"].select(F.lit("order").alias("kind"), "id", "sn"), "sn", ORDER_CHANNEL_LETTERS
    )
    purchases = with_channel(
        t["purchase_order"].select(F.lit("purchase").alias("kind"), "id", "sn"), "sn", PURCHASE_CHANNEL_LETTERS
    )
    return orders.unionByName(purchases).select("kind", "id", "channel")


# Reference SQL (DuckDB dialect) stating what each leg returns, written
# row by row without the pre-aggregation of the Spark plans.  Parameters:
# {start} and {end} are the bounds of M as 'YYYY-MM-DD'.
CATEGORY_FANOUT_SQL = """
cat_root AS (
  SELECT c.id AS category_id, r.id AS root_id, r.name AS root_name
  FROM category c LEFT JOIN category r
    ON r.id = CASE WHEN c.parent_id = 0 THEN c.id
                   ELSE TRY_CAST(split_part(c.path, ',', 1) AS BIGINT) END
),
spu_cat AS (SELECT id AS spu_id, UNNEST(categories) AS c FROM spu),
sku_root AS (
  SELECT s.id AS sku_id, cr.root_id, cr.root_name
  FROM sku s JOIN spu_cat sc ON sc.spu_id = s.spu_id
  LEFT JOIN cat_root cr ON cr.category_id = sc.c.category_id
  WHERE sc.c.record_status = 1
),
goods_link AS (SELECT id AS sku_id, spu_id, UNNEST(goods) AS g FROM sku),
goods_root AS (
  SELECT gl.g.goods_id AS goods_id, cr.root_id, cr.root_name
  FROM goods_link gl JOIN spu_cat sc ON sc.spu_id = gl.spu_id
  LEFT JOIN cat_root cr ON cr.category_id = sc.c.category_id
  WHERE gl.g.link_status = 1 AND sc.c.record_status = 1
),
order_ch AS (
  SELECT o.*, ch.channel FROM trade_order o
  JOIN (VALUES ('trader', 'D'), ('terminal', 'G')) ch(channel, letter)
    ON o.sn ILIKE '%' || ch.letter || '%'
),
purchase_ch AS (
  SELECT p.*, ch.channel FROM purchase_order p
  JOIN (VALUES ('trader', 'C'), ('terminal', 'Z')) ch(channel, letter)
    ON p.sn ILIKE '%' || ch.letter || '%'
),
first_ship AS (
  SELECT id AS purchase_id, start_time FROM (
    SELECT p.id, u.s.start_time AS start_time,
           row_number() OVER (PARTITION BY p.id ORDER BY u.s.start_time, u.s.shipping_id) AS rn
    FROM purchase_order p, (SELECT UNNEST(p.shipments) AS s) u
    WHERE u.s.record_status = 1 AND u.s.start_time IS NOT NULL
  ) WHERE rn = 1
)
"""

CATEGORY_SALES_SQL = """
SELECT o.channel, f.root_id, f.root_name,
       CAST(ROUND(SUM(l.price * l.quantity), 2) AS DECIMAL(18,2)) AS sales
FROM trade_order_line l
JOIN order_ch o ON o.id = l.order_id
JOIN goods_root f ON f.goods_id = l.goods_id
WHERE l.record_status = 1 AND l.p_order_item_id <> 0
  AND o.deliver_time >= TIMESTAMP '{start}' AND o.deliver_time < TIMESTAMP '{end}'
GROUP BY o.channel, f.root_id, f.root_name
"""

CATEGORY_SALES_REFUNDS_SQL = """
SELECT o.channel, f.root_id, f.root_name,
       CAST(ROUND(SUM(r.i.total_price), 2) AS DECIMAL(18,2)) AS sales_refunds
FROM (SELECT order_id, after_sale_status, modify_time, UNNEST(items) AS i FROM after_sale) r
JOIN order_ch o ON o.id = r.order_id
JOIN goods_root f ON f.goods_id = r.i.goods_id
WHERE r.i.record_status = 1 AND r.after_sale_status = 8
  AND ((o.deliver_time >= TIMESTAMP '{start}' AND o.deliver_time < TIMESTAMP '{end}'
        AND r.modify_time < TIMESTAMP '{end}')
    OR (r.modify_time >= TIMESTAMP '{start}' AND r.modify_time < TIMESTAMP '{end}'
        AND o.deliver_time < TIMESTAMP '{start}'))
GROUP BY o.channel, f.root_id, f.root_name
"""

CATEGORY_PURCHASE_COST_SQL = """
SELECT p.channel, f.root_id, f.root_name,
       CAST(ROUND(SUM(p.l.total_purchase_price), 2) AS DECIMAL(18,2)) AS purchase_cost
FROM (SELECT id, channel, order_sn, UNNEST(lines) AS l FROM purchase_ch) p
JOIN trade_order o ON o.sn = p.order_sn
JOIN first_ship fs ON fs.purchase_id = p.id
JOIN sku_root f ON f.sku_id = p.l.sku_id
WHERE p.l.record_status = 1 AND o.order_status IN (2, 3, 5)
  AND fs.start_time >= TIMESTAMP '{start}' AND fs.start_time < TIMESTAMP '{end}'
GROUP BY p.channel, f.root_id, f.root_name
"""

CATEGORY_PURCHASE_REFUNDS_SQL = """
SELECT p.channel, f.root_id, f.root_name,
       CAST(ROUND(SUM(p.i.total_price), 2) AS DECIMAL(18,2)) AS purchase_refunds
FROM (SELECT id, channel, order_sn, r, UNNEST(r.items) AS i
      FROM (SELECT id, channel, order_sn, UNNEST(refunds) AS r FROM purchase_ch)) p
JOIN trade_order o ON o.sn = p.order_sn
JOIN first_ship fs ON fs.purchase_id = p.id
JOIN sku_root f ON f.sku_id = p.i.sku_id
WHERE p.i.record_status = 1 AND p.r.after_sale_status <> 3 AND o.order_status IN (2, 3, 5)
  AND ((fs.start_time >= TIMESTAMP '{start}' AND fs.start_time < TIMESTAMP '{end}'
        AND p.r.create_time < TIMESTAMP '{end}')
    OR (p.r.create_time >= TIMESTAMP '{start}' AND p.r.create_time < TIMESTAMP '{end}'
        AND fs.start_time < TIMESTAMP '{start}'))
GROUP BY p.channel, f.root_id, f.root_name
"""

CATEGORY_PROFIT_REPORT_SQL = """
legs AS (
  SELECT channel, root_name, sales, 0 AS sales_refunds, 0 AS purchase_cost, 0 AS purchase_refunds FROM leg_sales
  UNION ALL SELECT channel, root_name, 0, sales_refunds, 0, 0 FROM leg_sales_refunds
  UNION ALL SELECT channel, root_name, 0, 0, purchase_cost, 0 FROM leg_purchase_cost
  UNION ALL SELECT channel, root_name, 0, 0, 0, purchase_refunds FROM leg_purchase_refunds
),
buckets AS (
  SELECT channel,
         CASE WHEN root_name IN ('刀具', '量具') THEN '刀具'
              WHEN root_name = '电气控制' THEN '电气控制' ELSE '其他' END AS bucket,
         CAST(COALESCE(SUM(sales), 0) AS DECIMAL(18,2)) AS sales,
         CAST(COALESCE(SUM(sales_refunds), 0) AS DECIMAL(18,2)) AS sales_refunds,
         CAST(COALESCE(SUM(purchase_cost), 0) AS DECIMAL(18,2)) AS purchase_cost,
         CAST(COALESCE(SUM(purchase_refunds), 0) AS DECIMAL(18,2)) AS purchase_refunds
  FROM legs GROUP BY 1, 2
),
with_total AS (
  SELECT * FROM buckets
  UNION ALL
  SELECT c.channel, '合计',
         CAST(COALESCE(SUM(b.sales), 0) AS DECIMAL(18,2)),
         CAST(COALESCE(SUM(b.sales_refunds), 0) AS DECIMAL(18,2)),
         CAST(COALESCE(SUM(b.purchase_cost), 0) AS DECIMAL(18,2)),
         CAST(COALESCE(SUM(b.purchase_refunds), 0) AS DECIMAL(18,2))
  FROM (VALUES ('trader'), ('terminal')) c(channel) LEFT JOIN buckets b ON b.channel = c.channel
  GROUP BY c.channel
)
SELECT channel, bucket, sales, sales_refunds, purchase_cost, purchase_refunds,
       CAST(sales - sales_refunds - (purchase_cost - purchase_refunds) AS DECIMAL(18,2)) AS gross_profit
FROM with_total
"""


def leg_sql(leg_sql_text: str, start: str, end: str) -> str:
    """A complete statement for one leg."""
    return "WITH " + CATEGORY_FANOUT_SQL + leg_sql_text.format(start=start, end=end)


def report_sql(start: str, end: str) -> str:
    """A complete statement for the report of month ``[start, end)``."""
    legs = {
        "leg_sales": CATEGORY_SALES_SQL,
        "leg_sales_refunds": CATEGORY_SALES_REFUNDS_SQL,
        "leg_purchase_cost": CATEGORY_PURCHASE_COST_SQL,
        "leg_purchase_refunds": CATEGORY_PURCHASE_REFUNDS_SQL,
    }
    parts = [CATEGORY_FANOUT_SQL.rstrip()]
    for name, text in legs.items():
        parts.append(f"{name} AS ({text.format(start=start, end=end)})")
    parts.append(CATEGORY_PROFIT_REPORT_SQL)
    return "WITH " + ",\n".join(parts)


PURCHASE_FIRST_SHIPMENT_SQL = """
SELECT purchase_id, shipping_id, start_time FROM (
  SELECT p.id AS purchase_id, u.s.shipping_id AS shipping_id, u.s.start_time AS start_time,
         row_number() OVER (PARTITION BY p.id ORDER BY u.s.start_time, u.s.shipping_id) AS rn
  FROM purchase_order p, (SELECT UNNEST(p.shipments) AS s) u
  WHERE u.s.record_status = 1 AND u.s.start_time IS NOT NULL
) WHERE rn = 1
"""

ORDER_CHANNEL_SQL = """
SELECT 'order' AS kind, id, 'trader' AS channel FROM trade_order WHERE sn ILIKE '%D%'
UNION ALL SELECT 'order', id, 'terminal' FROM trade_order WHERE sn ILIKE '%G%'
UNION ALL SELECT 'purchase', id, 'trader' FROM purchase_order WHERE sn ILIKE '%C%'
UNION ALL SELECT 'purchase', id, 'terminal' FROM purchase_order WHERE sn ILIKE '%Z%'
"""

RECOGNIZED_SALES_REFUNDS_SQL = """
SELECT r.id AS refund_id, r.order_id,
       CAST(date_trunc('month', greatest(o.deliver_time, r.modify_time)) AS DATE) AS booked_month
FROM after_sale r JOIN trade_order o ON o.id = r.order_id
WHERE r.after_sale_status = 8 AND r.modify_time IS NOT NULL AND o.deliver_time IS NOT NULL
"""


def report_backfill_sql(first_month, last_month) -> str:
    """Reference SQL for the backfill: the monthly report statement once per
    month, each tagged with its month."""
    parts = []
    for month in months_between(first_month, last_month):
        start, end = month.isoformat(), add_months(month, 1).isoformat()
        parts.append(f"SELECT DATE '{start}' AS month, * FROM ({report_sql(start, end)})")
    return "\nUNION ALL\n".join(parts)

PURCHASE_REFUND_MONTH_SQL = """
WITH first_ship AS (""" + PURCHASE_FIRST_SHIPMENT_SQL + """)
SELECT p.id AS purchase_id, u.r.id AS refund_id,
       CAST(date_trunc('month', greatest(f.start_time, u.r.create_time)) AS DATE) AS booked_month
FROM purchase_order p JOIN first_ship f ON f.purchase_id = p.id, (SELECT UNNEST(p.refunds) AS r) u
WHERE u.r.after_sale_status <> 3 AND u.r.create_time IS NOT NULL
"""
