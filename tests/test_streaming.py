"""Streaming jobs: results after a restart equal the batch results."""

from __future__ import annotations

import sys

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from shoplens.plans.category_profit import recognized_sales_refunds
from shoplens.plans.crm import newest_log_entries
from shoplens.schemas import schema_of
from shoplens.streaming.oplog import read_snapshot, run_last_operator_stream
from shoplens.streaming.products import changed_bodies, read_published, run_changed_product_stream
from shoplens.streaming.refunds import read_booked_refunds, run_refund_booking_stream
from shoplens.streaming.reminders import (
    FOLLOW_UP_REMINDERS_SQL,
    contact_stretches,
    daily_contacts,
    follow_up_reminders,
    read_stretches,
    run_follow_up_stream,
)
from tests.compare import assert_same_rows

from pyspark import cloudpickle

# Callables defined here run on Spark's Python workers; ship them by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def test_last_operator_stream_equals_batch(spark, tables):
    log = tables["crm_oplog"]
    run = tempfile.mkdtemp(prefix="oplog-")
    landing, output, checkpoint = (os.path.join(run, p) for p in ("in", "out", "ck"))
    split = F.lit("2024-01-01").cast("timestamp_ntz")
    waves = [log.where(F.col("ingestTime") < split), log.where(~(F.col("ingestTime") < split) | F.col("ingestTime").isNull())]
    for wave in waves:
        wave.repartition(3).write.mode("append").parquet(landing)
        run_last_operator_stream(spark, landing, output, checkpoint, files_per_batch=2)
    # A run with nothing new changes nothing.
    run_last_operator_stream(spark, landing, output, checkpoint)
    got = sorted(tuple(r) for r in read_snapshot(spark, output).collect())
    want = sorted(tuple(r) for r in newest_log_entries(log).collect())
    assert got == want


def test_refunds_are_booked_once_in_any_order_of_arrival(spark, tables):
    orders, refunds = tables["trade_order"], tables["after_sale"]
    run = tempfile.mkdtemp(prefix="refunds-")
    landing = {name: os.path.join(run, name) for name in ("orders", "refunds", "out", "ck")}
    # First late orders with early refunds, then the rest; the stream starts again in between.
    for some_orders, some_refunds in (("id % 3 = 0", "id % 2 = 0"), ("id % 3 <> 0", "id % 2 <> 0")):
        orders.where(some_orders).repartition(2).write.mode("append").parquet(landing["orders"])
        refunds.where(some_refunds).repartition(2).write.mode("append").parquet(landing["refunds"])
        run_refund_booking_stream(spark, landing["orders"], landing["refunds"], landing["out"], landing["ck"], files_per_batch=1)
    got = sorted(tuple(r) for r in read_booked_refunds(spark, landing["out"]).collect())
    assert got == sorted(tuple(r) for r in recognized_sales_refunds(tables).collect())


def test_reminders_follow_late_entries(spark, tables, duck):
    log = tables["crm_oplog"]
    run = tempfile.mkdtemp(prefix="reminders-")
    landing, output, checkpoint = (os.path.join(run, p) for p in ("in", "out", "ck"))
    # The second wave holds entries from before and between those of the first.
    for wave in ("crc32(_id) % 3 <> 0", "crc32(_id) % 3 = 0 or crc32(_id) % 10 = 1"):
        log.where(wave).repartition(2).write.mode("append").parquet(landing)
        run_follow_up_stream(spark, landing, output, checkpoint, files_per_batch=1)
    assert assert_same_rows(follow_up_reminders(read_stretches(spark, output)), duck, FOLLOW_UP_REMINDERS_SQL) > 0


def test_an_entry_exactly_days_later_still_follows(spark):
    start = dt.datetime(2024, 1, 1)
    for extra, reminders in ((0, []), (1, [start])):
        moments = [start, start + dt.timedelta(days=30, microseconds=extra)]
        log = spark.createDataFrame([(str(i), 1, m, "A") for i, m in enumerate(moments)], "_id string, customerId long, operationTime timestamp_ntz, operatorName string")
        assert [r["last_contact"] for r in follow_up_reminders(contact_stretches(daily_contacts(log), 30)).collect()] == reminders


class FileSpool:
    """Made up for the test: a publisher that appends bodies to a spool file."""

    def __init__(self, folder):
        self.path = os.path.join(folder, f"{os.getpid()}.txt")

    def publish(self, exchange, routing_key, body, persistent=True):
        assert persistent
        with open(self.path, "a", encoding="utf-8") as fh:
            fh.write(body + "\n")

    def close(self):
        pass


def test_changed_product_stream_publishes_each_id(spark):
    schema = schema_of("sku")
    rows = [
        (1, "a", 10, 1, "2024-06-02 00:00:00"),
        (2, "b", 10, 1, "2024-05-01 00:00:00"),
        (3, "c", 11, 0, "2024-07-01 00:00:00"),
        (1, "a", 10, 1, "2024-08-01 00:00:00"),
        (4, "d", 12, 1, None),
    ]
    df = spark.createDataFrame(rows, "id long, name string, spu_id long, record_status int, t string").select(
        "id", "name", "spu_id", "record_status", F.col("t").cast("timestamp_ntz").alias("modify_time"),
        F.array().cast(schema["goods"].dataType).alias("goods"), F.array().cast(schema["images"].dataType).alias("images"),
    )
    run = tempfile.mkdtemp(prefix="sku-")
    spool = tempfile.mkdtemp(prefix="spool-")
    landing, output, checkpoint = (os.path.join(run, p) for p in ("in", "out", "ck"))
    for part in (df.where("id < 3"), df.where("id >= 3")):
        part.write.mode("append").parquet(landing)
        run_changed_product_stream(
            spark, landing, output, checkpoint, "2024-06-01", "ex", "rk", lambda: FileSpool(spool), files_per_batch=1
        )
    got = sorted(r.body for r in read_published(spark, output).collect())
    assert got == ["1", "3"]
    batch = sorted(r.body for r in changed_bodies(df, "2024-06-01", "ex", "rk").distinct().collect())
    assert got == batch
    published = set()
    for name in os.listdir(spool):
        with open(os.path.join(spool, name), encoding="utf-8") as fh:
            published.update(line.strip() for line in fh)
    assert published == {"1", "3"}

