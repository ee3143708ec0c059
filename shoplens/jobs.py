"""Ready-to-run jobs: each takes ``(spark, root)`` and returns a DataFrame.

``root`` is a folder holding one Parquet snapshot per table.  Run settings
(report month, cut-off dates, queue names) are fixed in ``STANDARD`` so a
scheduled run is reproducible and never reads the clock; pass other
settings to the functions in ``shoplens.plans`` for ad-hoc runs.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from shoplens.plans import (
    catalog,
    category_insights,
    category_profit,
    cohort,
    consultant,
    contacts,
    crm,
    customer_counts,
    customers,
    files,
    loads,
    order_profit,
    orders,
    outlook,
    quality,
    search,
    web,
)
from shoplens.session import scratch_dir
from shoplens.sinks.tables import write_partitioned
from shoplens.sources.tables import Tables, read_table, table_path


@dataclass(frozen=True)
class RunSettings:
    """Parameters of the standard runs."""

    as_of: dt.date = dt.date(2024, 7, 15)
    first_month: dt.date = dt.date(2023, 1, 1)
    last_month: dt.date = dt.date(2024, 12, 1)
    order_profit_since: dt.datetime = dt.datetime(2024, 1, 1)
    pool_return_since: dt.datetime = dt.datetime(2023, 5, 1)
    product_change_since: dt.datetime = dt.datetime(2024, 6, 1)
    exchange: str = "product"
    routing_key: str = "product.changed"
    outlook_as_of: dt.date = dt.date(2025, 1, 1)
    first_page: int = 700
    last_page: int = 730
    exclude_columns: tuple[str, ...] = ("record_status",)


STANDARD = RunSettings()


def _t(spark: SparkSession, root: str) -> Tables:
    return Tables(spark, root)


# Category profit.
def category_sales(spark: SparkSession, root: str) -> DataFrame:
    """Sales delivered last month per root category and channel."""
    return category_profit.category_sales(_t(spark, root), STANDARD.as_of)


def category_sales_refunds(spark: SparkSession, root: str) -> DataFrame:
    """Completed sales refunds booked last month per root category and channel."""
    return category_profit.category_sales_refunds(_t(spark, root), STANDARD.as_of)


def category_purchase_cost(spark: SparkSession, root: str) -> DataFrame:
    """Purchase cost first shipped last month per root category and channel."""
    return category_profit.category_purchase_cost(_t(spark, root), STANDARD.as_of)


def category_purchase_refunds(spark: SparkSession, root: str) -> DataFrame:
    """Purchase refunds booked last month per root category and channel."""
    return category_profit.category_purchase_refunds(_t(spark, root), STANDARD.as_of)


def category_profit_report(spark: SparkSession, root: str) -> DataFrame:
    """Gross profit per channel and category bucket for last month, total row last."""
    return category_profit.category_profit_report(_t(spark, root), STANDARD.as_of)


def category_profit_backfill(spark: SparkSession, root: str) -> DataFrame:
    """The gross profit report for every month of the standard range, in one pass."""
    return category_profit.category_profit_history(_t(spark, root))


def recognized_sales_refunds(spark: SparkSession, root: str) -> DataFrame:
    """Each completed sales refund with the month it is booked in."""
    return category_profit.recognized_sales_refunds(_t(spark, root))


def purchase_first_shipment(spark: SparkSession, root: str) -> DataFrame:
    """The shipment that dates each purchase."""
    return category_profit.purchase_first_shipment(_t(spark, root))


def purchase_refund_month(spark: SparkSession, root: str) -> DataFrame:
    """Each countable purchase refund with the month it is booked in."""
    return category_profit.purchase_refund_month(_t(spark, root))


def order_channel(spark: SparkSession, root: str) -> DataFrame:
    """Channel membership of sales orders and purchases from the letters of their serials."""
    return category_profit.order_channel(_t(spark, root))


# Consultants.
def consultant_orders(spark: SparkSession, root: str) -> DataFrame:
    """Paid parent orders of last month per consultant and CRM customer."""
    return consultant.consultant_orders(_t(spark, root), STANDARD.as_of)


def consultant_refunds(spark: SparkSession, root: str) -> DataFrame:
    """Completed refunds of last month per consultant and CRM customer."""
    return consultant.consultant_refunds(_t(spark, root), STANDARD.as_of)


def consultant_summary(spark: SparkSession, root: str) -> DataFrame:
    """Customers, parent orders, sales and refunds of last month per consultant."""
    return consultant.consultant_summary(_t(spark, root), STANDARD.as_of)


def consultant_trade_report(spark: SparkSession, root: str) -> DataFrame:
    """The consultant workbook's summary sheet (orders and refunds are side sheets)."""
    return consultant.consultant_trade_report(_t(spark, root), STANDARD.as_of)["summary"]


def consultant_report_backfill(spark: SparkSession, root: str) -> DataFrame:
    """The consultant summary for every month of the standard range."""
    return consultant.consultant_report_backfill(_t(spark, root), STANDARD.first_month, STANDARD.last_month)


def parent_order_totals(spark: SparkSession, root: str) -> DataFrame:
    """Child count, amount and customer of each parent order among live paid orders."""
    return consultant.parent_order_totals(_t(spark, root))


# Order profit.
def order_net_amount(spark: SparkSession, root: str) -> DataFrame:
    """Receivable less completed refunds for each live sales order."""
    return order_profit.order_net_amount(_t(spark, root))


def purchase_net_cost(spark: SparkSession, root: str) -> DataFrame:
    """Payable less live purchase refunds per purchase and linked sales order."""
    return order_profit.purchase_net_cost(_t(spark, root))


def order_profit_export(spark: SparkSession, root: str) -> DataFrame:
    """Amount, cost and profit of live terminal orders since the cut-off, newest first."""
    return order_profit.order_profit_export(_t(spark, root), STANDARD.order_profit_since)


def terminal_order_status_mix(spark: SparkSession, root: str) -> DataFrame:
    """Count and amount of live terminal orders per month and labelled status."""
    return order_profit.terminal_order_status_mix(_t(spark, root))


# Terminal customer cohorts.
def customer_first_order(spark: SparkSession, root: str) -> DataFrame:
    """First qualifying order of every terminal customer."""
    return cohort.customer_first_order(_t(spark, root))


def customer_period_spend(spark: SparkSession, root: str) -> DataFrame:
    """Monthly spend of every terminal customer (months closed on the right)."""
    return cohort.customer_period_spend(_t(spark, root))


def first_order_cohort(spark: SparkSession, root: str) -> DataFrame:
    """Terminal customers new in the last two months, with spend per month and advisor."""
    return cohort.first_order_cohort(_t(spark, root), STANDARD.as_of)


def first_order_cohort_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Size and first-month spend of the new-customer cohort of every month."""
    return cohort.first_order_cohort_backfill(_t(spark, root), STANDARD.first_month, STANDARD.last_month)


def advisor_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Live advisors of every shop customer."""
    return cohort.advisor_lookup(_t(spark, root))


# CRM.
def last_operator(spark: SparkSession, root: str) -> DataFrame:
    """Operator of the newest CRM log entry of each customer ('-' when there is none)."""
    return crm.last_operator(_t(spark, root))


def latest_return(spark: SparkSession, root: str) -> DataFrame:
    """The newest return to the shared pool of each CRM customer."""
    return crm.latest_return(_t(spark, root))


def customer_tag_list(spark: SparkSession, root: str) -> DataFrame:
    """Comma-joined labels of each CRM customer's live tags."""
    return crm.customer_tag_list(_t(spark, root))


def crm_dictionary_labels(spark: SparkSession, root: str) -> DataFrame:
    """CRM process, level and purchase-quantity codes replaced by their labels."""
    return crm.crm_dictionary_labels(_t(spark, root))


def unassigned_customer_profile(spark: SparkSession, root: str) -> DataFrame:
    """Profile of live customers returned to the shared pool since the cut-off."""
    return crm.unassigned_customer_profile(_t(spark, root), STANDARD.pool_return_since)


# Catalog.
def root_category(spark: SparkSession, root: str) -> DataFrame:
    """Root category of every category node."""
    return catalog.root_category(_t(spark, root))


def goods_category_fanout(spark: SparkSession, root: str) -> DataFrame:
    """Every live path from a shop listing to a category."""
    return catalog.goods_category_fanout(_t(spark, root))


def category_paths(spark: SparkSession, root: str) -> DataFrame:
    """English root-to-node name path of every category reachable from a root."""
    return catalog.category_tree_paths(_t(spark, root))


def spu_image_urls(spark: SparkSession, root: str) -> DataFrame:
    """Sorted live image URLs of each product."""
    return catalog.spu_image_urls(_t(spark, root))


def distinct_sold_skus(spark: SparkSession, root: str) -> DataFrame:
    """Variants reached by sold goods, with the number of order lines behind them."""
    return catalog.distinct_sold_skus(_t(spark, root))


def image_url_parts(spark: SparkSession, root: str) -> DataFrame:
    """File name and parent path of every catalog image URL."""
    return catalog.image_url_parts(_t(spark, root))


def changed_product_messages(spark: SparkSession, root: str) -> DataFrame:
    """One queue message per variant changed after the cut-off."""
    return catalog.changed_product_messages(
        _t(spark, root), STANDARD.product_change_since, STANDARD.exchange, STANDARD.routing_key
    )


# Analyses.
def category_sales_by_leaf(spark: SparkSession, root: str) -> DataFrame:
    """Sales delivered last month per channel and the category a product is filed under."""
    return category_insights.category_sales_by_leaf(_t(spark, root), STANDARD.as_of)


def refund_rate_by_root(spark: SparkSession, root: str) -> DataFrame:
    """Refunds as a share of sales per month, channel and root category."""
    return category_insights.refund_rate_by_root(_t(spark, root))


def customer_retention(spark: SparkSession, root: str) -> DataFrame:
    """How many customers of each first-order month order again in later months."""
    return customers.customer_retention(_t(spark, root))


def returned_customer_winback(spark: SparkSession, root: str) -> DataFrame:
    """How many customers returned to the shared pool buy again within 90 days."""
    return customers.returned_customer_winback(_t(spark, root))


def duplicate_customers(spark: SparkSession, root: str) -> DataFrame:
    """Groups of CRM accounts that belong to one customer."""
    return customers.duplicate_customers(_t(spark, root))


def fulfilment_lead_times(spark: SparkSession, root: str) -> DataFrame:
    """Median and 90th percentile days to payment, shipment and delivery per month and channel."""
    return orders.fulfilment_lead_times(_t(spark, root))


def goods_bought_together(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of goods bought in one checkout, with their lift over chance."""
    return orders.goods_bought_together(_t(spark, root))


def product_documents(spark: SparkSession, root: str) -> DataFrame:
    """One search document per live product variant."""
    return search.product_documents(_t(spark, root))


def broken_references(spark: SparkSession, root: str) -> DataFrame:
    """References between the tables that lead nowhere, counted per reference."""
    return quality.broken_references(_t(spark, root))


def operator_sales_credit(spark: SparkSession, root: str) -> DataFrame:
    """Paid orders and their amount per month and whoever last handled the customer before payment."""
    path = scratch_dir(spark, f"credited-orders-{uuid.uuid4().hex}")
    contacts.write_credited_orders(_t(spark, root), path)
    return contacts.operator_sales_credit(spark.read.parquet(path))


def contact_episodes(spark: SparkSession, root: str) -> DataFrame:
    """Episodes of contact with each CRM customer, their outcome and the orders they led to."""
    return contacts.contact_episodes(_t(spark, root))


def steps_before_return(spark: SparkSession, root: str) -> DataFrame:
    """Sequences of CRM operations that often precede a return to the shared pool."""
    return contacts.steps_before_return(_t(spark, root))


def customers_by_period(spark: SparkSession, root: str) -> DataFrame:
    """Different customers per channel in any span of months, from stored daily sketches."""
    path = scratch_dir(spark, f"daily-customers-{uuid.uuid4().hex}")
    write_partitioned(customer_counts.daily_customers(_t(spark, root)), path, ["channel"])
    return customer_counts.customers_by_period(spark.read.parquet(path))


def goods_demand_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Expected demand for every goods next month, with the usual error."""
    return outlook.goods_demand_forecast(_t(spark, root), STANDARD.outlook_as_of)


def overdue_customers(spark: SparkSession, root: str) -> DataFrame:
    """Customers who have stayed away much longer than they usually do."""
    return outlook.overdue_customers(_t(spark, root), STANDARD.outlook_as_of)


# Loads.
def load_crm_oplog(spark: SparkSession, root: str) -> DataFrame:
    """The exported CRM log read with its schema, export repeats removed."""
    return loads.load_crm_oplog(spark, table_path(root, "crm_oplog"))


def load_sales_orders(spark: SparkSession, root: str) -> DataFrame:
    """Validated sales orders with month and channel letters (bad rows quarantined)."""
    return loads.load_sales_orders(spark, table_path(root, "trade_order"))["good"]


def flatten_purchase_links(spark: SparkSession, root: str) -> DataFrame:
    """Purchase lines, order links and shipments as one flat bridge table."""
    return loads.flatten_purchase_links(read_table(spark, root, "purchase_order"))


# Sheets and pages.
def workbook_to_json(spark: SparkSession, root: str) -> DataFrame:
    """Rows of a sheet (here the staff table) as JSON records less excluded columns."""
    return files.records_to_json(read_table(spark, root, "staff"), STANDARD.exclude_columns, keep=("id",))


def page_title(spark: SparkSession, root: str) -> DataFrame:
    """Title of each page, cut to its first two bar-separated parts."""
    return web.page_title(read_table(spark, root, "pages"))


def unescape_html(spark: SparkSession, root: str) -> DataFrame:
    """Page text with HTML character references decoded once."""
    return web.unescape_pages(read_table(spark, root, "pages"))


def listing_page_urls(spark: SparkSession, root: str) -> DataFrame:
    """URLs of the numbered listing pages to crawl on every known site."""
    return web.listing_page_urls(read_table(spark, root, "pages"), STANDARD.first_page, STANDARD.last_page)


def page_links(spark: SparkSession, root: str) -> DataFrame:
    """First link of each item in each page's navigation block."""
    return web.page_links(read_table(spark, root, "pages"), container="nav", item="li")


def embedded_json(spark: SparkSession, root: str) -> DataFrame:
    """JSON object assigned to the player variable of each page."""
    return web.embedded_json(read_table(spark, root, "pages"), "player_aaaa")


def list_source_files(spark: SparkSession, root: str) -> DataFrame:
    """The Parquet snapshots under the tables folder, listed as a table."""
    return files.list_source_files(spark, [root], ["parquet"])
