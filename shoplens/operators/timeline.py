"""As-of joins: what was the newest entry when something happened?

A plain join pairs every event with all earlier entries of its key, and a
window over the key sorts a busy one in a single task. Here each day of a key is
a group of its own: inside it, entries and events are put in order once, and
what was newest when the day began comes from a table of one row per key and day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_before(
    events: DataFrame, entries: DataFrame, key: str, event_time: str, entry: Column, inclusive: bool = False, name: str = "latest"
) -> DataFrame:
    """``events`` plus ``name``: the greatest ``entry`` of the same key before ``event_time``.

    ``entry`` is a struct of columns of ``entries`` whose first field is the
    entry's time; its other fields break ties. With ``inclusive``, an entry at
    the event's own time counts. It is NULL where there is none, which
    includes events without key or time.
    """
    day = F.to_date("_at").alias("_day")
    seen = entries.select(F.col(key).alias("_key"), entry.alias("_entry"))
    seen = seen.select("_key", "_entry", F.col(f"_entry.{seen.schema['_entry'].dataType.names[0]}").alias("_at"))
    seen = seen.where("_key is not null and _at is not null").select("*", day)
    asked = events.select(F.col(key).alias("_key"), F.struct("*").alias("_event"), F.col(event_time).alias("_at")).select("*", day)

    per_day = seen.groupBy("_key", "_day").agg(F.max("_entry").alias("_newest"))
    days = per_day.unionByName(asked.select("_key", "_day").distinct(), allowMissingColumns=True)
    begun = days.withColumn("_number", F.datediff("_day", F.lit("1970-01-01").cast("date")))
    earlier = Window.partitionBy("_key").orderBy("_number").rangeBetween(Window.unboundedPreceding, -1)
    begun = begun.withColumn("_begun", F.max("_newest").over(earlier)).where("_begun is not null")
    begun = begun.groupBy("_key", "_day").agg(F.max("_begun").alias("_begun"))

    both = seen.withColumn("_asks", F.lit(False)).unionByName(asked.withColumn("_asks", F.lit(True)), allowMissingColumns=True)
    first = F.col("_asks") if inclusive else ~F.col("_asks")
    so_far = Window.partitionBy("_key", "_day").orderBy("_at", first).rowsBetween(Window.unboundedPreceding, 0)
    answered = both.withColumn("_today", F.max("_entry").over(so_far)).where("_asks")
    return answered.join(begun, ["_key", "_day"], "left").select("_event.*", F.coalesce("_today", "_begun").alias(name))
