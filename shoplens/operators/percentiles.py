"""Exact percentiles without sorting a group in one task.

A histogram per group says which bucket holds a percentile and how many values
lie before it; only the values of that bucket are then put in order.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def group_percentiles(df: DataFrame, group: Sequence[str], value: str, percents: Mapping[str, int], width: int) -> DataFrame:
    """``group``, ``total`` and a column per entry of ``percents``: the smallest
    value that at least so many percent of the group's values do not exceed.

    ``value`` is a whole number and ``width`` that of a bucket. Rows
    with a NULL among them or in ``group`` have no part.
    """
    keys = list(group)
    bucket = F.floor(F.col(value) / F.lit(width).cast("double")).alias("_bucket")
    valued = df.select(*keys, F.col(value).alias("_value"), bucket)
    whole = Window.partitionBy(*keys)
    histogram = valued.groupBy(*keys, "_bucket").agg(F.count("*").alias("_n")).withColumns(
        {
            "_before": F.sum("_n").over(whole.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, 0)) - F.col("_n"),
            "total": F.sum("_n").over(whole),
        }
    )
    wanted = F.explode(F.array(*[F.struct(F.lit(name).alias("name"), F.lit(p).alias("percent")) for name, p in percents.items()]))
    # The place of the percentile among all values, from 1.
    place = F.greatest(F.ceil(F.col("total") * F.col("_w.percent") / 100), F.lit(1))
    spots = histogram.withColumn("_w", wanted).withColumn("_place", place - F.col("_before")).where("_place between 1 and _n")
    spots = spots.select(*keys, "_bucket", "total", "_w.name", "_place")

    matching = valued.join(spots.select(*keys, "_bucket").distinct(), [*keys, "_bucket"], "left_semi")
    counts = matching.groupBy(*keys, "_bucket", "_value").agg(F.count("*").alias("_n"))
    inside = Window.partitionBy(*keys, "_bucket").orderBy("_value").rowsBetween(Window.unboundedPreceding, 0)
    ranked = counts.withColumn("_upto", F.sum("_n").over(inside))
    found = ranked.join(spots, [*keys, "_bucket"]).where("_upto >= _place")
    return found.groupBy(*keys).agg(
        F.first("total").alias("total"), *[F.min(F.when(F.col("name") == name, F.col("_value"))).alias(name) for name in percents]
    )
