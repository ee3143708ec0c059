"""Reading tables or query results from a relational database over JDBC.

Large tables are read in parallel: give a numeric or date ``partition_column``
with its ``lower`` and ``upper`` bounds and ``partitions``, and Spark issues
one range query per partition.  Filters and column selections applied to the
returned DataFrame are pushed into the database's SQL where the dialect
allows.  For the reports, a Parquet snapshot of each table is the better
source at scale; this reader is how such snapshots are taken.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def read_sql(
    spark: SparkSession,
    url: str,
    table_or_query: str,
    partition_column: str | None = None,
    lower: int | str | None = None,
    upper: int | str | None = None,
    partitions: int | None = None,
    properties: Mapping[str, str] | None = None,
    fetch_size: int = 10_000,
) -> DataFrame:
    """A table (a name) or a query (text starting with ``SELECT``) as a DataFrame.

    ``properties`` carries the driver class, user and password and any
    dialect options.  Without a partition column the read is one task, which
    suits small dimension tables only.
    """
    reader = spark.read.format("jdbc").option("url", url).option("fetchsize", str(fetch_size))
    is_query = table_or_query.lstrip().lower().startswith(("select", "with"))
    if partition_column is not None:
        if lower is None or upper is None or not partitions:
            raise ValueError("a partitioned read needs lower, upper and partitions")
        source = f"({table_or_query}) AS q" if is_query else table_or_query
        reader = (
            reader.option("dbtable", source)
            .option("partitionColumn", partition_column)
            .option("lowerBound", str(lower))
            .option("upperBound", str(upper))
            .option("numPartitions", str(partitions))
        )
    elif is_query:
        reader = reader.option("query", table_or_query)
    else:
        reader = reader.option("dbtable", table_or_query)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return reader.load()
