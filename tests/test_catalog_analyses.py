"""Category sales, refund rates, search documents and broken references against reference SQL."""

import datetime as dt
import json

from shoplens.functions.dates import month_bounds
from shoplens.plans import category_insights, quality
from tests.compare import assert_same_rows

AS_OF = dt.date(2024, 7, 15)


def test_sales_by_leaf_match_sql(tables, duck):
    start, end = month_bounds(AS_OF)
    sql = category_insights.CATEGORY_SALES_BY_LEAF_SQL.format(start=start, end=end)
    assert_same_rows(category_insights.category_sales_by_leaf(tables, AS_OF), duck, sql)


def test_refund_rates_match_sql(tables, duck):
    assert assert_same_rows(category_insights.refund_rate_by_root(tables), duck, category_insights.REFUND_RATE_BY_ROOT_SQL)


def test_broken_references_match_sql(tables, duck):
    counts = quality.broken_references(tables)
    assert assert_same_rows(counts, duck, quality.broken_references_sql()) == 16
    broken = {r.reference: r.broken for r in counts.collect() if r.broken}
    rows = {r.reference: r["count"] for r in quality.broken_rows(tables).groupBy("reference").count().collect()}
    assert rows == broken
