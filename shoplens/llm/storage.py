"""Intermediate tables in the session's shared checkpoint folder.

A table written there survives the loss of any executor, cuts the lineage of
iterative jobs, and tells Spark its real size, so broadcasts are decided on
measured bytes.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.session import ensure_checkpoint_dir


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` to a new folder of the shared location and read it back."""
    spark = df.sparkSession
    path = f"{ensure_checkpoint_dir(spark).rstrip('/')}/table-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


# Rows of a few numbers each that may be sent to every task: some tens of MB.
SMALL = 1_000_000


def join_stored(large: DataFrame, other: DataFrame, on: str | list[str], how: str = "inner") -> DataFrame:
    """Join ``large`` with a stored table of narrow rows.

    The stored table is counted first. Up to ``SMALL`` rows it is broadcast,
    so that texts need no shuffle; beyond that, both sides are shuffled.
    """
    return large.join(F.broadcast(other) if other.count() <= SMALL else other, on, how)
