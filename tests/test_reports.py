"""Consultant, order profit, cohort and CRM jobs against reference SQL."""

import datetime as dt

import pytest

from shoplens.functions.dates import month_bounds
from shoplens.plans import category_profit, cohort, consultant, crm, order_profit
from tests.compare import assert_same_rows

AS_OF = dt.date(2024, 7, 15)
START, END = (d.isoformat() for d in month_bounds(AS_OF))

CASES = {
    "consultant_orders": (
        lambda t: consultant.consultant_orders(t, AS_OF),
        consultant.CONSULTANT_ORDERS_SQL.format(start=START, end=END),
    ),
    "consultant_refunds": (
        lambda t: consultant.consultant_refunds(t, AS_OF),
        consultant.CONSULTANT_REFUNDS_SQL.format(start=START, end=END),
    ),
    "consultant_summary": (
        lambda t: consultant.consultant_summary(t, AS_OF),
        consultant.consultant_summary_sql(START, END),
    ),
    "parent_order_totals": (consultant.parent_order_totals, consultant.PARENT_ORDER_TOTALS_SQL),
    "order_net_amount": (order_profit.order_net_amount, order_profit.ORDER_NET_AMOUNT_SQL),
    "purchase_net_cost": (order_profit.purchase_net_cost, order_profit.PURCHASE_NET_COST_SQL),
    "order_profit_export": (
        lambda t: order_profit.order_profit_export(t, dt.datetime(2024, 1, 1)),
        order_profit.order_profit_export_sql("2024-01-01"),
    ),
    "terminal_order_status_mix": (order_profit.terminal_order_status_mix, order_profit.TERMINAL_ORDER_STATUS_MIX_SQL),
    "purchase_refund_month": (category_profit.purchase_refund_month, category_profit.PURCHASE_REFUND_MONTH_SQL),
    "recognized_sales_refunds": (category_profit.recognized_sales_refunds, category_profit.RECOGNIZED_SALES_REFUNDS_SQL),
    "purchase_first_shipment": (category_profit.purchase_first_shipment, category_profit.PURCHASE_FIRST_SHIPMENT_SQL),
    "order_channel": (category_profit.order_channel, category_profit.ORDER_CHANNEL_SQL),
    "customer_first_order": (cohort.customer_first_order, cohort.CUSTOMER_FIRST_ORDER_SQL),
    "customer_period_spend": (cohort.customer_period_spend, cohort.CUSTOMER_PERIOD_SPEND_SQL),
    "advisor_lookup": (cohort.advisor_lookup, cohort.ADVISOR_LOOKUP_SQL),
    "first_order_cohort": (
        lambda t: cohort.first_order_cohort(t, AS_OF),
        cohort.first_order_cohort_sql(AS_OF),
    ),
    "first_order_cohort_backfill": (
        lambda t: cohort.first_order_cohort_backfill(t, dt.date(2023, 1, 1), dt.date(2024, 12, 1)),
        cohort.first_order_cohort_backfill_sql(dt.date(2023, 1, 1), dt.date(2024, 12, 1)),
    ),
    "customer_tag_list": (crm.customer_tag_list, crm.CUSTOMER_TAG_LIST_SQL),
    "crm_dictionary_labels": (crm.crm_dictionary_labels, crm.CRM_DICTIONARY_LABELS_SQL),
    "latest_return": (crm.latest_return, crm.LATEST_RETURN_SQL),
    "last_operator": (crm.last_operator, crm.LAST_OPERATOR_SQL),
    "unassigned_customer_profile": (
        lambda t: crm.unassigned_customer_profile(t, dt.datetime(2023, 5, 1)),
        crm.UNASSIGNED_CUSTOMER_PROFILE_SQL.format(since="2023-05-01"),
    ),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(tables, duck, scale, name):
    fn, sql = CASES[name]
    n = assert_same_rows(fn(tables), duck, sql)
    if scale == "sf0.01":
        assert n > 0, name
