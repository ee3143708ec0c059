"""Declared schemas of the shop extracts.

Every table is read with its schema rather than an inferred one, so a file
with an extra column still loads and a missing column reads as NULL.  Money
is ``decimal(18,4)``, times are zone-less timestamps, ids ``bigint``, codes
``int``.  Link lists are bridge rows nested in the owning row; each element
carries its own status.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

MONEY = "DECIMAL(18,4)"

_IMAGE = "ARRAY<STRUCT<resource_id: BIGINT, url: STRING, resource_status: INT, link_status: INT>>"

TABLE_DDL: dict[str, str] = {
    "category": (
        "id BIGINT, parent_id BIGINT, path STRING, name STRING, name_i18n STRING, "
        "logo STRING, record_status INT"
    ),
    "crm_dict": "code STRING, id BIGINT, value STRING",
    "staff": "id BIGINT, username STRING, first_name STRING, role STRING, record_status INT",
    "spu": (
        "id BIGINT, name STRING, record_status INT, "
        "categories ARRAY<STRUCT<category_id: BIGINT, record_status: INT>>, "
        f"images {_IMAGE}"
    ),
    "sku": (
        "id BIGINT, name STRING, spu_id BIGINT, record_status INT, modify_time TIMESTAMP_NTZ, "
        "goods ARRAY<STRUCT<goods_id: BIGINT, goods_name: STRING, goods_status: INT, link_status: INT>>, "
        f"images {_IMAGE}"
    ),
    "trade_order": (
        f"id BIGINT, p_order_id BIGINT, sn STRING, customer_id BIGINT, receivable {MONEY}, "
        "order_status INT, create_time TIMESTAMP_NTZ, payment_date TIMESTAMP_NTZ, "
        "deliver_time TIMESTAMP_NTZ, record_status INT"
    ),
    "trade_order_line": (
        f"id BIGINT, order_id BIGINT, goods_id BIGINT, price {MONEY}, quantity INT, "
        "p_order_item_id BIGINT, record_status INT"
    ),
    "after_sale": (
        f"id BIGINT, order_id BIGINT, customer_id BIGINT, amount {MONEY}, after_sale_status INT, "
        "create_time TIMESTAMP_NTZ, modify_time TIMESTAMP_NTZ, record_status INT, "
        f"items ARRAY<STRUCT<goods_id: BIGINT, total_price: {MONEY}, record_status: INT>>"
    ),
    "purchase_order": (
        f"id BIGINT, sn STRING, order_sn STRING, payable {MONEY}, purchase_status INT, "
        "create_time TIMESTAMP_NTZ, record_status INT, "
        f"lines ARRAY<STRUCT<sku_id: BIGINT, total_purchase_price: {MONEY}, record_status: INT>>, "
        "order_links ARRAY<STRUCT<order_id: BIGINT, record_status: INT>>, "
        "shipments ARRAY<STRUCT<shipping_id: BIGINT, start_time: TIMESTAMP_NTZ, record_status: INT>>, "
        f"refunds ARRAY<STRUCT<id: BIGINT, amount: {MONEY}, after_sale_status: INT, "
        "create_time: TIMESTAMP_NTZ, record_status: INT, "
        f"items: ARRAY<STRUCT<sku_id: BIGINT, total_price: {MONEY}, record_status: INT>>>>"
    ),
    "terminal_order": (
        "id BIGINT, sn STRING, user_terminal_info_id BIGINT, terminal_name STRING, "
        "company_name STRING, customer_type STRING, mall_order_id BIGINT, order_type INT, "
        f"order_status INT, receivable {MONEY}, create_time TIMESTAMP_NTZ, record_status INT"
    ),
    "crm_account": (
        "id BIGINT, name STRING, contacts STRING, phone STRING, owner BIGINT, "
        "platform_account BIGINT, is_resource INT, process BIGINT, level BIGINT, source BIGINT, "
        "follow_up_time TIMESTAMP_NTZ, follow_up_user BIGINT, record_status INT, "
        "tags ARRAY<STRUCT<tag_id: BIGINT, record_status: INT>>, "
        "extends ARRAY<STRUCT<business_scope: STRING, purchase_quantity: BIGINT>>, "
        "returns ARRAY<STRUCT<id: BIGINT, create_time: TIMESTAMP_NTZ, modify_time: TIMESTAMP_NTZ, "
        "remark: STRING>>, "
        "advisor_ids ARRAY<BIGINT>"
    ),
    "crm_oplog": (
        "_id STRING, customerId BIGINT, operationTime TIMESTAMP_NTZ, operatorName STRING, "
        "operation STRING, detail STRING, ingestTime TIMESTAMP_NTZ"
    ),
    "pages": "page_id BIGINT, url STRING, html STRING",
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "conversations": "conv_id BIGINT, turn BIGINT, role STRING, text STRING",
    "part": (
        "p_partkey BIGINT, p_name STRING, p_brand STRING, p_type STRING, p_size INT, "
        "p_retailprice DOUBLE"
    ),
    "customer": (
        "c_custkey BIGINT, c_name STRING, c_nationkey INT, c_acctbal DOUBLE, c_mktsegment STRING"
    ),
    "nation": "n_nationkey INT, n_name STRING, n_regionkey INT",
}


def schema_of(name: str) -> StructType:
    """The declared schema of table ``name`` as a ``StructType``."""
    return StructType.fromDDL(TABLE_DDL[name])
