"""Category profit legs and report against reference SQL."""

import datetime as dt

import pytest

from shoplens.functions.dates import month_bounds
from shoplens.plans import category_profit as cp
from tests.compare import assert_same_rows

AS_OF = dt.date(2024, 7, 15)


def _bounds(as_of=AS_OF):
    start, end = month_bounds(as_of)
    return start.isoformat(), end.isoformat()


@pytest.mark.parametrize(
    "fn,sql",
    [
        (cp.category_sales, cp.CATEGORY_SALES_SQL),
        (cp.category_sales_refunds, cp.CATEGORY_SALES_REFUNDS_SQL),
        (cp.category_purchase_cost, cp.CATEGORY_PURCHASE_COST_SQL),
        (cp.category_purchase_refunds, cp.CATEGORY_PURCHASE_REFUNDS_SQL),
    ],
)
def test_legs_match_sql(tables, duck, scale, fn, sql):
    n = assert_same_rows(fn(tables, AS_OF), duck, cp.leg_sql(sql, *_bounds()))
    if scale == "sf0.01":
        assert n > 0


def test_report_matches_sql(tables, duck):
    df = cp.category_profit_report(tables, AS_OF)
    assert_same_rows(df, duck, cp.report_sql(*_bounds()))
    rows = df.collect()
    assert [r.bucket for r in rows if r.channel == "trader"][-1] == "合计"
