"""Demand forecasts against a plain loop, and overdue customers against reference SQL."""

import datetime as dt

import pytest

from shoplens.functions.dates import months_between
from shoplens.plans import outlook
from tests.compare import assert_same_rows

AS_OF = dt.date(2025, 1, 1)


def test_overdue_customers_match_sql(tables, duck):
    assert assert_same_rows(outlook.overdue_customers(tables, AS_OF), duck, outlook.OVERDUE_CUSTOMERS_SQL.format(as_of=AS_OF)) > 0


def test_forecasts_follow_monthly_demand(tables, duck):
    sold: dict = {}
    for goods, month, n in duck.sql("""
        SELECT goods_id, date_trunc('month', payment_date)::DATE, SUM(COALESCE(quantity, 0))
        FROM trade_order_line l JOIN trade_order o ON o.id = l.order_id
        WHERE l.record_status = 1 AND goods_id IS NOT NULL AND p_order_item_id <> 0
          AND o.record_status = 1 AND order_status NOT IN (0, 4, 6) AND payment_date < TIMESTAMP '2025-01-01' GROUP BY 1, 2
    """).fetchall():
        sold.setdefault(goods, {})[month] = float(n)
    found = {r["goods_id"]: r for r in outlook.goods_demand_forecast(tables, AS_OF).collect()}
    assert set(found) == set(sold) and sold
    for goods, demand in sold.items():
        months = months_between(min(demand), dt.date(2024, 12, 1))
        level, off = demand[months[0]], []
        for month in months[1:]:
            off.append(abs(demand.get(month, 0) - level))
            level = 0.25 * demand.get(month, 0) + 0.75 * level
        row = found[goods]
        assert (row["first_month"], row["months"]) == (months[0], len(months))
        assert row["forecast"] == pytest.approx(level)
        assert row["mean_error"] == (pytest.approx(sum(off) / len(off)) if off else None)
