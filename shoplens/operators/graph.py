"""Groups of rows that belong together, directly or through others."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.session import scratch_dir


def _written(df: DataFrame) -> DataFrame:
    spark = df.sparkSession
    path = scratch_dir(spark, f"links-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def linked_groups(links: DataFrame) -> DataFrame:
    """``node, group``: the smallest node that each node of ``links`` (``a, b``) reaches.

    Each pass lets every node take the smallest label among its neighbours
    and then the label of that label, so long chains shrink quickly. Passes
    are written to the shared checkpoint folder. Links with a NULL end, links
    of a node to itself and repeats change nothing.
    """
    ends = links.where("a <> b").select("a", "b")
    both = _written(ends.unionByName(ends.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct())
    labels = _written(both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("group")))
    while True:
        offered = both.join(labels, both["b"] == labels["node"]).groupBy("a").agg(F.min("group").alias("near"))
        taken = labels.join(offered, labels["node"] == offered["a"]).select(
            "node", F.col("group").alias("before"), F.least("group", "near").alias("label")
        )
        further = labels.select(F.col("node").alias("label"), F.col("group").alias("further"))
        moved = _written(taken.join(further, "label").select("node", "before", F.least("label", "further").alias("group")))
        labels = moved.select("node", "group")
        if moved.where("before <> group").isEmpty():
            return labels
