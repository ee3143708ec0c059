"""References between the tables that lead nowhere.

Reports drop such rows or book them under no category, so they are counted
per reference and can be written out for repair.  Every value is counted once
per reference before it meets the table it points at.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from shoplens.sinks.tables import write_report

Tables = Mapping[str, DataFrame]

# Column that is referred to, and the columns that refer to it.
REFERENCES = {
    "category.id": ("category.parent_id", "spu.categories.category_id"),
    "spu.id": ("sku.spu_id",),
    "sku.id": ("purchase_order.lines.sku_id", "purchase_order.refunds.items.sku_id"),
    "sku.goods.goods_id": ("trade_order_line.goods_id", "after_sale.items.goods_id"),
    "trade_order.id": ("trade_order_line.order_id", "after_sale.order_id", "purchase_order.order_links.order_id"),
    "trade_order.p_order_id": ("terminal_order.mall_order_id",),
    "trade_order.sn": ("purchase_order.order_sn",),
    "staff.id": ("crm_account.owner", "crm_account.follow_up_user", "crm_account.advisor_ids"),
    "crm_account.id": ("crm_oplog.customerId",),
}


def _values(t: Tables, column: str) -> DataFrame:
    """``row_id, value``: values of a column as text, one row per nested element."""
    table, *path = column.split(".")
    df = t[table]
    row_id = F.col("_id" if "_id" in df.columns else "id").cast("string").alias("row_id")
    df = df.select(row_id, F.col(path[0]).alias("value"))
    for step in [*path[1:], None]:
        if isinstance(df.schema["value"].dataType, ArrayType):
            df = df.select("row_id", F.explode("value").alias("value"))
        if step:
            df = df.select("row_id", F.col(f"value.{step}").alias("value"))
    df = df.where("value is not null")
    if column == "category.parent_id":
        df = df.where("value <> 0")  # a root has no parent
    return df.select("row_id", F.col("value").cast("string").alias("value"))


def _referring(t: Tables) -> DataFrame:
    found = [
        _values(t, column).select(F.lit(target).alias("target"), F.lit(column).alias("reference"), "row_id", "value")
        for target, columns in REFERENCES.items()
        for column in columns
    ]
    return reduce(DataFrame.unionByName, found)


def _existing(t: Tables) -> DataFrame:
    found = [_values(t, target).select(F.lit(target).alias("target"), "value") for target in REFERENCES]
    return reduce(DataFrame.unionByName, found).distinct()


def broken_references(t: Tables) -> DataFrame:
    """``reference, used, broken, broken_values``: one row per reference, also unused ones.

    ``used`` counts the values of the referring column, ``broken`` those that
    the table referred to does not hold, ``broken_values`` their distinct values.
    """
    counted = _referring(t).groupBy("target", "reference", "value").agg(F.count("*").alias("n"))
    known = _existing(t).withColumn("known", F.lit(True))
    missing = F.col("known").isNull()
    counts = counted.join(known, ["target", "value"], "left").groupBy("reference").agg(
        F.sum("n").alias("used"), F.sum(F.when(missing, F.col("n"))).alias("broken"), F.count_if(missing).alias("broken_values")
    )
    names = [(column,) for columns in REFERENCES.values() for column in columns]
    every = counted.sparkSession.createDataFrame(names, "reference string")
    return every.join(counts, "reference", "left").na.fill(0)


def broken_rows(t: Tables) -> DataFrame:
    """``reference, row_id, value``: every broken reference with the id of its row."""
    return _referring(t).join(_existing(t), ["target", "value"], "left_anti").select("reference", "row_id", "value")


def write_broken_references(t: Tables, root: str) -> None:
    """Write the counts and the rows to repair, replacing an earlier run's."""
    write_report({"counts": broken_references(t), "rows": broken_rows(t)}, root)


def broken_references_sql() -> str:
    """The counts in SQL: each reference on its own, with a plain lookup."""

    def values(column: str) -> str:
        table, *path = column.split(".")
        query, name = f"SELECT {path[0]} AS v FROM {table}", path[0]
        for step in path[1:]:
            query, name = f"SELECT e.{step} AS v FROM (SELECT UNNEST(v) AS e FROM ({query}))", step
        if name == "advisor_ids":
            query = f"SELECT UNNEST(v) AS v FROM ({query})"
        return f"SELECT v FROM ({query}) WHERE v IS NOT NULL" + (" AND v <> 0" if name == "parent_id" else "")

    return " UNION ALL ".join(
        f"SELECT '{column}' AS reference, COUNT(*) AS used, COUNT(*) FILTER (v NOT IN ({values(target)})) AS broken, "
        f"COUNT(DISTINCT v) FILTER (v NOT IN ({values(target)})) AS broken_values FROM ({values(column)})"
        for target, columns in REFERENCES.items()
        for column in columns
    )
