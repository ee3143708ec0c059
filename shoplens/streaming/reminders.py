"""Reminders to call customers whom nobody has contacted for a while.

The operation log arrives out of order, up to a month late. Each customer's
entries are kept as stretches of contact: entries with no more than ``days``
between them. A late entry can lengthen a stretch or join two, which withdraws
the reminder that stood between them; it never leaves a wrong one behind.

Each micro-batch is summed up per customer and day, and merged with the known
stretches of the customers it names. The result is a new version of the table,
numbered by the batch, so a batch that runs again after a failure replaces its
own version, and nobody is reminded twice of one silence.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shoplens.schemas import schema_of
from shoplens.streaming.oplog import latest_version

STRETCHES = "customer_id bigint, started timestamp_ntz, last struct<at: timestamp_ntz, id: string, operator: string>"


def contact_stretches(parts: DataFrame, days: int) -> DataFrame:
    """Join the stretches of each customer that lie at most ``days`` apart."""
    gap = F.make_dt_interval(days=F.lit(days))
    in_order = Window.partitionBy("customer_id").orderBy("started", "last")
    before = F.max("last.at").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    opened = parts.withColumn("_opens", F.coalesce(F.col("started") > before + gap, F.lit(True)).cast("int"))
    numbered = opened.withColumn("_number", F.sum("_opens").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("customer_id", "_number").agg(F.min("started").alias("started"), F.max("last").alias("last")).drop("_number")


def daily_contacts(log: DataFrame) -> DataFrame:
    """One stretch per customer and day, so that a busy customer is a few rows."""
    known = log.where("customerId is not null and operationTime is not null")
    entry = F.struct(F.col("operationTime").alias("at"), F.col("_id").alias("id"), F.col("operatorName").alias("operator"))
    days = known.groupBy(F.col("customerId").alias("customer_id"), F.to_date("operationTime").alias("_day"))
    return days.agg(F.min("operationTime").alias("started"), F.max(entry).alias("last")).drop("_day")


def read_stretches(spark: SparkSession, output: str, below: int | None = None) -> DataFrame:
    """The latest version of the table (below version ``below`` if given)."""
    version = latest_version(spark, output, below=below)
    if version is None:
        return spark.createDataFrame([], STRETCHES)
    return spark.read.schema(STRETCHES).parquet(os.path.join(output, f"version={version}"))


def _merge(output: str, days: int) -> Callable[[DataFrame, int], None]:
    def run(batch: DataFrame, batch_id: int) -> None:
        arrived = daily_contacts(batch).persist()  # read twice: to find the customers, and to merge
        known = read_stretches(batch.sparkSession, output, below=batch_id)
        named = arrived.select("customer_id").distinct()
        merged = contact_stretches(known.join(named, "customer_id", "left_semi").unionByName(arrived), days)
        whole = known.join(named, "customer_id", "left_anti").unionByName(merged)
        whole.write.mode("overwrite").parquet(os.path.join(output, f"version={batch_id}"))
        arrived.unpersist()

    return run


def run_follow_up_stream(
    spark: SparkSession, landing: str, output: str, checkpoint: str, days: int = 30, files_per_batch: int | None = None
) -> None:
    """Take in the log files in ``landing`` not yet seen by ``checkpoint``, then stop."""
    reader = spark.readStream.schema(schema_of("crm_oplog"))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    query = (
        reader.parquet(landing)
        .writeStream.foreachBatch(_merge(output, days))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def follow_up_reminders(stretches: DataFrame, days: int = 30) -> DataFrame:
    """``customer_id, last_contact, due_at, operator``: one reminder per silence
    that has lasted ``days`` by the time of the newest log entry."""
    newest = stretches.select(F.max("last.at").alias("_now"))
    due = F.col("last.at") + F.make_dt_interval(days=F.lit(days))
    silences = stretches.select("customer_id", F.col("last.at").alias("last_contact"), due.alias("due_at"), "last.operator")
    return silences.join(F.broadcast(newest), F.col("due_at") <= F.col("_now")).drop("_now")


FOLLOW_UP_REMINDERS_SQL = """
WITH l AS (
  SELECT customerId AS c, operationTime AS t, arg_max(row(operatorName), _id)[1] AS operator
  FROM crm_oplog WHERE customerId IS NOT NULL AND operationTime IS NOT NULL GROUP BY 1, 2
), n AS (SELECT *, lead(t) OVER (PARTITION BY c ORDER BY t) AS later FROM l)
SELECT c AS customer_id, t AS last_contact, t + INTERVAL 720 HOURS AS due_at, operator
FROM n WHERE (later IS NULL OR later > t + INTERVAL 720 HOURS) AND t + INTERVAL 720 HOURS <= (SELECT MAX(t) FROM l)
"""
