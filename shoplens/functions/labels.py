"""Code-to-label mappings as ``CASE`` expressions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def decode_labels(col: Column | str, mapping: Mapping, default=None) -> Column:
    """Map values of ``col`` to labels; anything else (NULL included) is ``default``."""
    c = F.col(col) if isinstance(col, str) else col
    out = None
    for key, label in mapping.items():
        out = F.when(c == F.lit(key), F.lit(label)) if out is None else out.when(c == F.lit(key), F.lit(label))
    if out is None:
        return F.lit(default)
    return out.otherwise(F.lit(default))


# Profit report buckets by root category name: cutting tools and gauges are
# reported together as cutting tools, electrical control on its own, the
# rest (an unresolved root included) as other.
PROFIT_BUCKETS = {"刀具": "刀具", "量具": "刀具", "电气控制": "电气控制"}
OTHER_BUCKET = "其他"
TOTAL_LABEL = "合计"

# Terminal order status labels: to confirm, to ship, cancelled, shipped,
# done (4 and 5); anything else reads as to confirm.
TERMINAL_ORDER_STATUS = {0: "待确认", 1: "待发货", 2: "已取消", 3: "已发货", 4: "已完成", 5: "已完成"}
TERMINAL_ORDER_STATUS_DEFAULT = "待确认"

# Terminal customer types: '1' is an end customer, '2' a trader.
CUSTOMER_TYPES = {"1": "终端", "2": "贸易商"}

# CRM account kind: a lead when is_resource = 1, else a customer.
LEAD_LABEL = "资源"
CUSTOMER_LABEL = "客户"
