"""Positions within groups equal those of a plain window, hot groups included."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from shoplens.operators.ranking import position_within


def test_positions_equal_row_number(spark):
    rows = [("hot", i % 7 if i % 5 else None, f"n{i:05d}") for i in range(3000)]
    rows += [(f"d{i % 40}", i % 3, f"m{i}") for i in range(400)] + [(None, 1, "x"), (None, 0, "y")]
    df = spark.createDataFrame(rows, "g string, k int, name string")
    order = [F.col("k").asc_nulls_last(), F.col("name")]
    got = position_within(df, "g", order, "pos", partitions=13)
    want = df.withColumn("pos", F.row_number().over(Window.partitionBy("g").orderBy(*order)))
    assert sorted(map(repr, map(tuple, got.collect()))) == sorted(map(repr, map(tuple, want.collect())))


def test_large_folder_keeps_every_row(spark):
    # Large enough that range bounds are sampled instead of read in full.
    files = spark.range(420_000).select(
        F.when(F.col("id") % 3 == 0, "hot").otherwise(F.concat(F.lit("d"), F.col("id") % 500)).alias("g"),
        F.xxhash64("id").alias("name"),
    )
    got = position_within(files, "g", [F.col("name")], "pos", partitions=8)
    want = files.withColumn("pos", F.row_number().over(Window.partitionBy("g").orderBy("name")))
    assert got.count() == 420_000
    assert got.exceptAll(want).isEmpty()
