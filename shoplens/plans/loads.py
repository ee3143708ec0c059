"""Validated loads of raw extracts into tables.

Each load returns the rows it would write, so a job can inspect, test or
write them; the ``write_*`` functions write with Spark's own overwrite
modes, so a rerun replaces a table or partition instead of appending.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.dates import month_of
from shoplens.operators.filters import ORDER_CHANNEL_LETTERS
from shoplens.schemas import schema_of


def load_crm_oplog(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The exported CRM operation log, one row per distinct ``_id``.

    The export is read with the declared schema (extra fields ignored,
    missing ones NULL), so a document-store dump in JSON reads the same as a
    Parquet snapshot.  Rows with equal ``_id`` are one entry exported twice
    and are kept once; every other row is kept.  ``op_date`` is the date of
    ``operationTime``.
    """
    raw = spark.read.schema(schema_of("crm_oplog")).format(fmt).load(path)
    return raw.dropDuplicates(["_id"]).withColumn("op_date", F.to_date("operationTime"))


def write_crm_oplog(df: DataFrame, path: str) -> None:
    """Write the log partitioned by ``op_date``, replacing what is there."""
    df.write.mode("overwrite").partitionBy("op_date").parquet(path)


def _blank(col: str):
    return F.col(col).isNull() | (F.regexp_replace(F.col(col), r"(?U)^\s+|\s+$", "") == "")


def validate_sales_orders(trade_order: DataFrame) -> dict[str, DataFrame]:
    """Split sales orders into ``good`` rows and ``quarantine`` rows with a reason.

    A row is bad when its serial is NULL or blank, or it has no creation
    time.  Good rows gain ``month`` (first day of the creation month) and
    ``channels`` (the channel letters D and G found in the serial, ignoring
    case, sorted, upper case).  Values are not repaired.
    """
    reasons = F.concat_ws(
        "; ",
        F.when(_blank("sn"), F.lit("missing serial")),
        F.when(F.col("create_time").isNull(), F.lit("missing create_time")),
    )
    tagged = trade_order.withColumn("reason", F.when(reasons != "", reasons))
    letters = sorted(ORDER_CHANNEL_LETTERS.values())
    channels = F.filter(
        F.array(*[F.when(F.col("sn").ilike(f"%{ch}%"), F.lit(ch)) for ch in letters]),
        lambda x: x.isNotNull(),
    )
    good = tagged.where(F.col("reason").isNull()).drop("reason").withColumns(
        {"month": month_of("create_time"), "channels": channels}
    )
    return {"good": good, "quarantine": tagged.where(F.col("reason").isNotNull())}


def load_sales_orders(spark: SparkSession, path: str) -> dict[str, DataFrame]:
    """Read sales orders with the declared schema and validate them."""
    return validate_sales_orders(spark.read.schema(schema_of("trade_order")).parquet(path))


def write_sales_orders(loaded: dict[str, DataFrame], path: str, quarantine_path: str) -> None:
    """Write good rows partitioned by month and quarantined rows with their
    reason; both replace what a previous run wrote."""
    loaded["good"].write.mode("overwrite").partitionBy("month").parquet(path)
    loaded["quarantine"].write.mode("overwrite").parquet(quarantine_path)


def flatten_purchase_links(purchase_order: DataFrame) -> DataFrame:
    """Bridge rows of purchases as one table: ``purchase_id, kind, ref_id,
    amount, at, record_status``.

    Lines, order links and shipments are turned into one array per purchase
    and exploded once, so the table is a single pass over the purchases.
    """
    empty = F.array()

    def as_rows(col: str, kind: str, ref: str, amount: str | None, at: str | None):
        return F.transform(
            F.coalesce(F.col(col), empty),
            lambda e: F.struct(
                F.lit(kind).alias("kind"),
                e[ref].alias("ref_id"),
                (e[amount] if amount else F.lit(None)).cast("decimal(18,4)").alias("amount"),
                (e[at] if at else F.lit(None)).cast("timestamp_ntz").alias("at"),
                e["record_status"].alias("record_status"),
            ),
        )

    rows = F.concat(
        as_rows("lines", "line", "sku_id", "total_purchase_price", None),
        as_rows("order_links", "order_link", "order_id", None, None),
        as_rows("shipments", "shipment", "shipping_id", None, "start_time"),
    )
    return purchase_order.select(F.col("id").alias("purchase_id"), F.explode(rows).alias("r")).select(
        "purchase_id", "r.kind", "r.ref_id", "r.amount", "r.at", "r.record_status"
    )


def write_purchase_links(df: DataFrame, path: str) -> None:
    """One table per kind (a ``kind=...`` folder each), replacing old output."""
    df.write.mode("overwrite").partitionBy("kind").parquet(path)


LOAD_SALES_ORDERS_SQL = """
SELECT *, CAST(date_trunc('month', create_time) AS DATE) AS month,
       list_filter([CASE WHEN sn ILIKE '%D%' THEN 'D' END, CASE WHEN sn ILIKE '%G%' THEN 'G' END],
                   lambda x: x IS NOT NULL) AS channels
FROM trade_order
WHERE sn IS NOT NULL AND trim(sn) <> '' AND create_time IS NOT NULL
"""

LOAD_CRM_OPLOG_SQL = """
SELECT DISTINCT ON (_id) *, CAST(operationTime AS DATE) AS op_date FROM crm_oplog
"""

FLATTEN_PURCHASE_LINKS_SQL = """
SELECT id AS purchase_id, 'line' AS kind, l.sku_id AS ref_id, l.total_purchase_price AS amount,
       CAST(NULL AS TIMESTAMP) AS at, l.record_status
FROM (SELECT id, UNNEST(lines) AS l FROM purchase_order)
UNION ALL
SELECT id, 'order_link', k.order_id, NULL, NULL, k.record_status
FROM (SELECT id, UNNEST(order_links) AS k FROM purchase_order)
UNION ALL
SELECT id, 'shipment', s.shipping_id, NULL, s.start_time, s.record_status
FROM (SELECT id, UNNEST(shipments) AS s FROM purchase_order)
"""
