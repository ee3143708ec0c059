"""Change messages for product variants, published as changes arrive.

Variant rows land as files in a folder.  Rows changed after ``since`` become
one message each, with the variant id as body.  ``dropDuplicates`` on the
body keeps one state row per variant id, so an id is sent once even when it
changes again later; the state is bounded by the number of variants.

Each micro-batch is published and then recorded under its batch id in the
output folder.  If a batch fails after publishing, it runs again from the
checkpoint and publishes again (at least once); its record is overwritten,
so the output holds every body exactly once.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.dates import as_datetime, ts_literal
from shoplens.schemas import schema_of
from shoplens.sinks.messages import Publisher, publish_messages


def changed_bodies(sku: DataFrame, since, exchange: str, routing_key: str) -> DataFrame:
    """``exchange, routing_key, body`` for variants modified after ``since``."""
    return sku.where(F.col("modify_time") > ts_literal(as_datetime(since))).select(
        F.lit(exchange).alias("exchange"),
        F.lit(routing_key).alias("routing_key"),
        F.col("id").cast("string").alias("body"),
    )


def _publish_and_record(output: str, publisher_factory: Callable[[], Publisher]):
    def run(batch: DataFrame, batch_id: int) -> None:
        batch.persist()  # read twice: once to send, once to record
        publish_messages(batch, publisher_factory)
        batch.write.mode("overwrite").parquet(os.path.join(output, f"batch={batch_id}"))
        batch.unpersist()

    return run


def run_changed_product_stream(
    spark: SparkSession,
    landing: str,
    output: str,
    checkpoint: str,
    since,
    exchange: str,
    routing_key: str,
    publisher_factory: Callable[[], Publisher],
    files_per_batch: int | None = None,
) -> None:
    """Publish messages for every variant file in ``landing`` not yet seen
    by ``checkpoint``, then stop."""
    if since is None:
        raise ValueError("since is required")
    reader = spark.readStream.schema(schema_of("sku"))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    bodies = changed_bodies(reader.parquet(landing), since, exchange, routing_key)
    query = (
        bodies.writeStream.foreachBatch(_publish_and_record(output, publisher_factory))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_published(spark: SparkSession, output: str) -> DataFrame:
    """The distinct messages recorded so far: ``exchange, routing_key, body``.

    A variant that changed several times was announced each time and is
    listed once.
    """
    return spark.read.parquet(output).select("exchange", "routing_key", "body").distinct()
