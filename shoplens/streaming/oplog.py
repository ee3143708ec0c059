"""Last operator of every CRM customer, kept current from the operation log.

Log entries arrive as files in a landing folder, in ingestion order, up to a
month after the operation they record.  The newest entry of a customer is
the one with the greatest ``(operationTime, _id)``, which is an ordinary
``max`` of a struct, the same aggregation the batch job uses
(:func:`shoplens.plans.crm.newest_log_entries`): the streaming aggregation
keeps one state row per
customer, so late entries are compared with what is already known instead
of being dropped, and repeated entries change nothing.  No watermark is
needed because the state is bounded by the number of customers, not by time.

Each micro-batch emits only the customers it changed (update mode), and the
batch is upserted by ``customer_id`` into the output table: the output is a
series of snapshot versions, version ``n`` being version ``n - 1`` with the
changed customers replaced.  A batch that runs again after a failure rewrites
its own version from the same inputs, so a restart from the checkpoint
neither loses nor double counts entries.  (With a table format that supports
``MERGE``, the snapshot rewrite becomes a ``MERGE`` on ``customer_id``.)
"""

from __future__ import annotations

import os
import re

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from shoplens.plans.crm import newest_log_entries
from shoplens.schemas import schema_of

OUTPUT_SCHEMA = "customer_id bigint, last_operator string, operation_time timestamp_ntz"


def latest_version(spark: SparkSession, output: str, below: int | None = None) -> int | None:
    """The highest snapshot version in ``output`` (below ``below`` if given).

    Versions are read from the file listing of the table, which needs no
    Spark job.
    """
    try:
        files = spark.read.parquet(output).inputFiles()
    except AnalysisException:
        return None
    found = {int(m.group(1)) for f in files if (m := re.search(r"/version=(\d+)/", f))}
    if below is not None:
        found = {v for v in found if v < below}
    return max(found) if found else None


def read_snapshot(spark: SparkSession, output: str, version: int | None = None) -> DataFrame:
    """One version of the output table (the latest by default)."""
    v = latest_version(spark, output) if version is None else version
    if v is None:
        return spark.createDataFrame([], OUTPUT_SCHEMA)
    return spark.read.parquet(os.path.join(output, f"version={v}")).select("customer_id", "last_operator", "operation_time")


def _upsert(output: str):
    def run(updates: DataFrame, batch_id: int) -> None:
        spark = updates.sparkSession
        previous = latest_version(spark, output, below=batch_id)
        # Read twice: once to find the rows that stay, once to write.
        changed = updates.select("customer_id", "last_operator", "operation_time").persist()
        snapshot = changed
        if previous is not None:
            old = read_snapshot(spark, output, previous)
            snapshot = old.join(changed.select("customer_id"), "customer_id", "left_anti").unionByName(changed)
        snapshot.write.mode("overwrite").parquet(os.path.join(output, f"version={batch_id}"))
        changed.unpersist()

    return run


def run_last_operator_stream(
    spark: SparkSession,
    landing: str,
    output: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    fmt: str = "parquet",
) -> None:
    """Process every log file in ``landing`` not yet seen by ``checkpoint``
    and stop; a scheduler calls this again for new files."""
    reader = spark.readStream.schema(schema_of("crm_oplog")).format(fmt)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    query = (
        newest_log_entries(reader.load(landing))
        .writeStream.outputMode("update")
        .foreachBatch(_upsert(output))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
