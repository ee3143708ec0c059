"""Multiset comparison of a Spark result with a DuckDB statement."""

from __future__ import annotations

import datetime as dt
import decimal
from collections import Counter


def _norm(value):
    if isinstance(value, decimal.Decimal):
        return value
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, _norm(v)) for k, v in value.items()))
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def rows_of_spark(df, columns=None):
    cols = columns or df.columns
    return [tuple(_norm(r[c]) for c in cols) for r in df.select(*cols).collect()]


def rows_of_duck(con, sql, columns):
    rel = con.sql(sql)
    names = rel.columns
    index = [names.index(c) for c in columns]
    return [tuple(_norm(row[i]) for i in index) for row in rel.fetchall()]


def assert_same_rows(df, con, sql, columns=None):
    """Spark rows equal DuckDB rows as multisets, column by column."""
    cols = list(columns or df.columns)
    got = Counter(rows_of_spark(df, cols))
    want = Counter(rows_of_duck(con, sql, cols))
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} extra; "
        f"missing sample {list(missing)[:3]}, extra sample {list(extra)[:3]}"
    )
    return sum(got.values())
