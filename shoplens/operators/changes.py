"""Rows that differ between two snapshots of a table."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplens.session import scratch_dir


def changed_rows(old: DataFrame, new: DataFrame, key: str, columns: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """``(removed, added)``: rows of ``old`` and ``new`` that the other lacks.

    A changed row is in both, as it was and as it is. Only ``columns`` are
    compared and returned; ``key`` is unique in each. Both snapshots are shuffled
    once, by key. The rows found are written to the shared scratch folder:
    whatever uses them does not compare the snapshots again, and Spark knows how
    few they are when it joins them.
    """
    names = list(dict.fromkeys([key, *columns]))

    def signed(df: DataFrame, sign: int) -> DataFrame:
        return df.where(F.col(key).isNotNull()).select(*names, F.lit(sign).alias("_sign"))

    both = signed(old, -1).unionByName(signed(new, 1)).repartition(key).withColumn("_hash", F.xxhash64(*names))
    both = both.withColumn("_excess", F.sum("_sign").over(Window.partitionBy(key, "_hash")))
    of_key = Window.partitionBy(key)
    both = both.withColumns({"_least": F.min("_excess").over(of_key), "_most": F.max("_excess").over(of_key)})
    differing = both.where("_sign < 0 AND _least < 0 OR _sign > 0 AND _most > 0").select(*names, "_sign")
    path = scratch_dir(old.sparkSession, f"changes-{uuid.uuid4().hex}")
    differing.write.parquet(path)
    found = old.sparkSession.read.schema(differing.schema).parquet(path)
    return found.where("_sign < 0").select(*names), found.where("_sign > 0").select(*names)
