"""Customer and order analyses against reference SQL and hand-made cases."""

import datetime as dt

import pytest

from shoplens.operators.graph import linked_groups
from shoplens.plans import customers, orders
from tests.compare import assert_same_rows


@pytest.mark.parametrize(
    "fn,sql",
    [
        (customers.customer_retention, customers.CUSTOMER_RETENTION_SQL),
        (customers.duplicate_customers, customers.DUPLICATE_CUSTOMERS_SQL),
        (customers.returned_customer_winback, customers.RETURNED_CUSTOMER_WINBACK_SQL),
        (orders.fulfilment_lead_times, orders.FULFILMENT_LEAD_TIMES_SQL),
        (orders.goods_bought_together, orders.GOODS_BOUGHT_TOGETHER_SQL),
    ],
)
def test_matches_sql(tables, duck, scale, fn, sql):
    n = assert_same_rows(fn(tables), duck, sql)
    if scale == "sf0.01":
        assert n > 0


def test_long_chain_is_one_group(spark):
    chain = [(i, i + 1) for i in range(1, 60)] + [(100, 101), (101, 100), (7, 7), (None, 5)]
    links = spark.createDataFrame(chain, "a long, b long")
    got = {r["node"]: r["group"] for r in linked_groups(links).collect()}
    assert got == {**{i: 1 for i in range(1, 61)}, 100: 100, 101: 100}


def test_retention_counts_quiet_months(spark):
    schema = (
        "record_status int, order_type int, order_status int, user_terminal_info_id long, "
        "create_time timestamp_ntz, receivable decimal(18,4)"
    )
    at = [(1, dt.datetime(2024, 2, 1)), (1, dt.datetime(2024, 4, 2)), (2, dt.datetime(2024, 1, 5))]
    rows = [(1, 2, 1, customer, when, None) for customer, when in at]
    got = customers.customer_retention({"terminal_order": spark.createDataFrame(rows, schema)}).orderBy("month").collect()
    # The order at midnight on 1 February belongs to January.
    assert [(r.month.month, r.customers, r.active, r.retention) for r in got] == [
        (1, 2, 2, 1.0), (2, 2, 0, 0.0), (3, 2, 0, 0.0), (4, 2, 1, 0.5)
    ]
