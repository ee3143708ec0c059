"""Parquet snapshots of the shop extracts, read with declared schemas."""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from shoplens.schemas import TABLE_DDL, schema_of


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root`` (one Parquet file or folder)."""
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table with its declared schema.

    Declaring the schema keeps the column types fixed whatever the writer
    did, and lets Parquet push filters and prune columns at the scan.
    """
    reader = spark.read
    if name in TABLE_DDL:
        reader = reader.schema(schema_of(name))
    return reader.parquet(table_path(root, name))


def read_documents(spark: SparkSession, path: str, schema, fmt: str = "json") -> DataFrame:
    """Read an export of a document store (JSON Lines by default) with a
    declared schema: fields not in the schema are ignored and missing ones
    read as NULL, so documents of differing shapes load into one table.
    ``fmt`` may name any Spark source, so a connector can replace the export.
    """
    return spark.read.schema(schema).format(fmt).load(path)


class Tables(Mapping[str, DataFrame]):
    """Lazy mapping from table name to DataFrame under one root folder.

    Reports take a ``Tables`` (or any mapping of names to DataFrames), so a
    test can hand in small frames and a job can hand in Parquet or JDBC
    sources without the report knowing the difference.
    """

    def __init__(self, spark: SparkSession, root: str, overrides: Mapping[str, DataFrame] | None = None):
        self._spark = spark
        self._root = root
        self._cache: dict[str, DataFrame] = dict(overrides or {})

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self._spark, self._root, name)
        return self._cache[name]

    def __iter__(self):
        return iter(TABLE_DDL)

    def __len__(self) -> int:
        return len(TABLE_DDL)

    @property
    def spark(self) -> SparkSession:
        return self._spark

    @property
    def root(self) -> str:
        return self._root
