"""Positions within groups that do not sort a whole group in one task.

``row_number()`` over a window partitioned by the group sorts every group in
a single task, so a group holding a large share of the rows becomes the long
pole of the job.  Here rows are range-partitioned by ``(group, order)``,
which splits a large group over several tasks; each task numbers its piece
of every group, and the pieces are shifted by the sizes of the pieces before
them, taken from a small table of per-piece counts.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.session import scratch_dir


def position_within(
    df: DataFrame, group: str, order: Sequence[Column], name: str = "position", partitions: int | None = None
) -> DataFrame:
    """``df`` plus ``name``, the 1-based position of each row within its
    ``group`` when sorted by ``order`` (which should make rows unique within
    a group; equal rows get distinct, arbitrary positions)."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Range bounds are sampled anew whenever a plan runs, so the pieces are
    # written once and both branches below read the same ones.
    path = scratch_dir(spark, f"positions-{uuid.uuid4().hex}")
    pieces = df.repartitionByRange(n, F.col(group), *order).withColumn("_piece", F.spark_partition_id())
    pieces.write.parquet(path)
    ranged = spark.read.schema(pieces.schema).parquet(path)
    local = ranged.withColumn("_local", F.row_number().over(Window.partitionBy("_piece", group).orderBy(*order)))
    sizes = ranged.groupBy("_piece", F.col(group).alias("_g")).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("_g").orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_piece", "_g", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    joined = local.join(
        offsets, (local["_piece"] == offsets["_piece"]) & local[group].eqNullSafe(offsets["_g"])
    )
    return joined.select(
        *[local[c] for c in df.columns], (F.col("_offset") + F.col("_local")).cast("int").alias(name)
    )
