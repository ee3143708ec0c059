"""Refunds booked while deliveries and refunds arrive.

A refund belongs to the month of the later of its own completion and the
order's delivery, and either may be known first, months apart. The two arrivals
are streams joined on the order. What has arrived on one side waits in the
state of the join until the other side comes, so no refund is too late to be
booked. The state is a few numbers per order and refund; on a cluster it lies in
RocksDB (``CLUSTER_CONF``).

Each match is emitted once, and the file sink commits each batch once, so a
restart from the checkpoint neither loses nor repeats a refund.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplens.plans.category_profit import recognized_sales_refunds
from shoplens.schemas import schema_of


def run_refund_booking_stream(
    spark: SparkSession, orders: str, refunds: str, output: str, checkpoint: str, files_per_batch: int | None = None
) -> None:
    """Book what the files in the folders ``orders`` and ``refunds`` add to
    those already seen by ``checkpoint``, then stop."""

    def arriving(table: str, folder: str) -> DataFrame:
        reader = spark.readStream.schema(schema_of(table))
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        return reader.parquet(folder)

    booked = recognized_sales_refunds({"trade_order": arriving("trade_order", orders), "after_sale": arriving("after_sale", refunds)})
    query = (
        booked.writeStream.format("parquet")
        .option("path", output)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_booked_refunds(spark: SparkSession, output: str) -> DataFrame:
    """``refund_id, order_id, booked_month`` of all refunds booked so far."""
    return spark.read.schema("refund_id bigint, order_id bigint, booked_month date").parquet(output)
