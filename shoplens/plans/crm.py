"""CRM customer profiles: dictionary labels, tags, returns to the shared
pool, last operator from the operation log.

Scale notes.  Returns and tags are nested in the account row, so the newest
return is an array expression with no shuffle.  The newest log entry per
customer is a grouped ``max`` over a struct ``(time known, time, _id, name)``:
partial aggregation keeps the few very active accounts from piling into one
task, and exact repeated log rows change nothing.  The dictionary and staff
tables are fixed-size and broadcast; the dictionary is deduplicated on its
key first because its rows may repeat.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.dates import format_date, ts_literal
from shoplens.functions.labels import CUSTOMER_LABEL, LEAD_LABEL
from shoplens.operators.filters import is_live

Tables = Mapping[str, DataFrame]

DASH = "-"
# Source code of accounts that came in through the shop.
SHOP_SOURCE = 10000001


def dictionary(crm_dict: DataFrame, code: str, key: str = "_code_id", value: str = "_label") -> DataFrame:
    """``(id, value)`` of one dictionary code, one row per id, ready to broadcast."""
    rows = crm_dict.where(F.col("code") == code).select(F.col("id").alias(key), F.col("value").alias(value))
    return rows.dropDuplicates([key])


def lookup_dictionary(df: DataFrame, crm_dict: DataFrame, code: str, key: str, out: str) -> DataFrame:
    """Left join ``df[key]`` to dictionary ``code``; a miss or NULL key gives NULL."""
    d = dictionary(crm_dict, code, key="_k_" + out, value=out)
    return df.join(d, df[key] == d["_k_" + out], "left").drop("_k_" + out)


def customer_tag_list(t: Tables) -> DataFrame:
    """``customer_id, tags``: labels of each account's live tags, sorted and
    joined by ``,``; repeats kept, misses skipped, NULL if none remain."""
    accounts = t["crm_account"]
    tags = accounts.select(F.col("id").alias("customer_id"), F.explode("tags").alias("g")).where(
        is_live(F.col("g.record_status"))
    )
    labels = dictionary(t["crm_dict"], "customer_tag")
    labelled = tags.join(labels, tags["g.tag_id"] == labels["_code_id"]).where(F.col("_label").isNotNull())
    joined = labelled.groupBy("customer_id").agg(
        F.array_join(F.sort_array(F.collect_list("_label")), ",").alias("tags")
    )
    return accounts.select(F.col("id").alias("customer_id")).join(joined, "customer_id", "left")


def crm_dictionary_labels(t: Tables) -> DataFrame:
    """``customer_id, process_label, level_label, quantity_label``: one row per
    account and extends element (one row with a NULL quantity when there is
    none)."""
    rows = t["crm_account"].select(
        F.col("id").alias("customer_id"), "process", "level",
        F.explode_outer("extends").alias("e"),
    ).select("customer_id", "process", "level", F.col("e.purchase_quantity").alias("purchase_quantity"))
    d = t["crm_dict"]
    rows = lookup_dictionary(rows, d, "customer_process", "process", "process_label")
    rows = lookup_dictionary(rows, d, "customer_level", "level", "level_label")
    rows = lookup_dictionary(rows, d, "purchase_quantity", "purchase_quantity", "quantity_label")
    return rows.select("customer_id", "process_label", "level_label", "quantity_label")


def newest_return_struct(returns: str = "returns"):
    """Newest element of a return list by ``(modify_time known, modify_time, id)``."""
    keyed = F.transform(
        F.col(returns),
        lambda r: F.struct(
            r["modify_time"].isNotNull().alias("known"),
            r["modify_time"].alias("modify_time"),
            r["id"].alias("id"),
            r["create_time"].alias("create_time"),
            r["remark"].alias("remark"),
        ),
    )
    return F.array_max(keyed)


def latest_return(t: Tables) -> DataFrame:
    """``customer_id, return_id, create_time, modify_time, remark``: the newest
    return of each account that has one (NULL times sort oldest, ties to the
    larger id)."""
    rows = t["crm_account"].where(F.size("returns") > 0).select(
        F.col("id").alias("customer_id"), newest_return_struct().alias("r")
    )
    return rows.select(
        "customer_id",
        F.col("r.id").alias("return_id"),
        F.col("r.create_time").alias("create_time"),
        F.col("r.modify_time").alias("modify_time"),
        F.col("r.remark").alias("remark"),
    )


def newest_log_entries(crm_oplog: DataFrame) -> DataFrame:
    """``customer_id, last_operator, operation_time`` of the newest entry per
    customer by ``(operationTime, _id)``; NULL times sort oldest."""
    newest = crm_oplog.where(F.col("customerId").isNotNull()).groupBy(F.col("customerId").alias("customer_id")).agg(
        F.max(
            F.struct(
                F.col("operationTime").isNotNull().alias("known"),
                F.col("operationTime").alias("t"),
                F.col("_id").alias("id"),
                F.col("operatorName").alias("name"),
            )
        ).alias("n")
    )
    return newest.select(
        "customer_id", F.col("n.name").alias("last_operator"), F.col("n.t").alias("operation_time")
    )


def last_operator(t: Tables) -> DataFrame:
    """``customer_id, last_operator, has_log`` for every CRM account.

    The operator name of the newest log entry is kept as stored (NULL or
    empty stays so); a customer with no log row gets ``-``.
    """
    logs = newest_log_entries(t["crm_oplog"]).withColumn("_m", F.lit(True))
    accounts = t["crm_account"].select(F.col("id").alias("customer_id"))
    joined = accounts.join(logs, "customer_id", "left")
    has_log = F.coalesce(F.col("_m"), F.lit(False))
    return joined.select(
        "customer_id",
        F.when(has_log, F.col("last_operator")).otherwise(F.lit(DASH)).alias("last_operator"),
        has_log.alias("has_log"),
    )


def _dash(col) -> F.Column:
    return F.coalesce(col, F.lit(DASH))


def unassigned_customer_profile(t: Tables, since) -> DataFrame:
    """Profile of live shop-sourced accounts in the shared pool (no owner)
    with some return created after ``since``.

    One row per account and extends element.  Missing values of the display
    columns read ``-``; ``last_operator`` is ``-`` without log rows and NULL
    when the newest entry has no name.
    """
    if since is None:
        raise ValueError("since is required")
    since_lit = ts_literal(since)
    accounts = t["crm_account"].where(
        is_live()
        & F.col("owner").isNull()
        & (F.col("source") == SHOP_SOURCE)
        & F.exists("returns", lambda r: r["create_time"] > since_lit)
    )
    base = accounts.select(
        "id", "name", "contacts", "phone", "is_resource", "process", "level", "follow_up_time",
        "follow_up_user", newest_return_struct().alias("r"), F.explode_outer("extends").alias("e"),
    )
    d = t["crm_dict"]
    base = lookup_dictionary(base, d, "customer_process", "process", "_process")
    base = lookup_dictionary(base, d, "customer_level", "level", "_level")
    base = base.withColumn("_qty", F.col("e.purchase_quantity"))
    base = lookup_dictionary(base, d, "purchase_quantity", "_qty", "_equipment")
    # Tags and log entries are needed for the selected accounts only.
    ids = accounts.select(F.col("id").alias("customer_id"))
    tags = customer_tag_list({"crm_account": accounts, "crm_dict": d})
    logs = newest_log_entries(
        t["crm_oplog"].join(ids.withColumnRenamed("customer_id", "customerId"), "customerId", "left_semi")
    ).withColumn("_m", F.lit(True))
    staff = t["staff"].select(F.col("id").alias("_uid"), F.col("username").alias("_user"))
    rows = (
        base.join(tags, base.id == tags.customer_id, "left").drop("customer_id")
        .join(logs, base.id == logs.customer_id, "left").drop("customer_id")
        .join(staff, base.follow_up_user == staff._uid, "left")
    )
    return rows.select(
        F.col("id").cast("string").alias("customer_id"),
        F.col("name").alias("company"),
        F.col("contacts").alias("contact"),
        F.col("phone"),
        F.when(F.col("is_resource") == 1, F.lit(LEAD_LABEL)).otherwise(F.lit(CUSTOMER_LABEL)).alias("kind"),
        F.col("_process").alias("process"),
        F.col("_level").alias("level"),
        _dash(F.col("tags")).alias("tags"),
        _dash(F.col("e.business_scope")).alias("business_scope"),
        _dash(F.col("_equipment")).alias("equipment_count"),
        _dash(format_date("follow_up_time")).alias("last_follow_up_date"),
        _dash(format_date(F.col("r.modify_time"))).alias("returned_date"),
        _dash(F.col("r.remark")).alias("return_reason"),
        _dash(F.col("_user")).alias("last_follow_up_user"),
        F.when(F.col("_m"), F.col("last_operator")).otherwise(F.lit(DASH)).alias("last_operator"),
    )


DICT_SQL = "(SELECT DISTINCT code, id, value FROM crm_dict)"

CUSTOMER_TAG_LIST_SQL = f"""
SELECT a.id AS customer_id,
       (SELECT string_agg(d.value, ',' ORDER BY d.value COLLATE "C")
        FROM (SELECT UNNEST(a.tags) AS g) u
        JOIN {DICT_SQL} d ON d.code = 'customer_tag' AND d.id = u.g.tag_id
        WHERE u.g.record_status = 1 AND d.value IS NOT NULL) AS tags
FROM crm_account a
"""

CRM_DICTIONARY_LABELS_SQL = f"""
SELECT a.id AS customer_id, p.value AS process_label, l.value AS level_label, q.value AS quantity_label
FROM (SELECT id, process, level, UNNEST(CASE WHEN len(extends) = 0 THEN [NULL] ELSE extends END) AS e
      FROM crm_account) a
LEFT JOIN {DICT_SQL} p ON p.code = 'customer_process' AND p.id = a.process
LEFT JOIN {DICT_SQL} l ON l.code = 'customer_level' AND l.id = a.level
LEFT JOIN {DICT_SQL} q ON q.code = 'purchase_quantity' AND q.id = a.e.purchase_quantity
"""

LATEST_RETURN_SQL = """
SELECT customer_id, return_id, create_time, modify_time, remark FROM (
  SELECT a.id AS customer_id, u.r.id AS return_id, u.r.create_time AS create_time,
         u.r.modify_time AS modify_time, u.r.remark AS remark,
         row_number() OVER (PARTITION BY a.id ORDER BY u.r.modify_time DESC NULLS LAST, u.r.id DESC) AS rn
  FROM crm_account a, (SELECT UNNEST(a.returns) AS r) u
) WHERE rn = 1
"""

LAST_OPERATOR_SQL = """
WITH newest AS (
  SELECT customerId, operatorName FROM (
    SELECT *, row_number() OVER (PARTITION BY customerId
                                 ORDER BY operationTime DESC NULLS LAST, _id DESC) AS rn
    FROM crm_oplog WHERE customerId IS NOT NULL
  ) WHERE rn = 1
)
SELECT a.id AS customer_id,
       CASE WHEN n.customerId IS NULL THEN '-' ELSE n.operatorName END AS last_operator,
       n.customerId IS NOT NULL AS has_log
FROM crm_account a LEFT JOIN newest n ON n.customerId = a.id
"""

UNASSIGNED_CUSTOMER_PROFILE_SQL = f"""
WITH acc AS (
  SELECT * FROM crm_account a
  WHERE a.record_status = 1 AND a.owner IS NULL AND a.source = 10000001
    AND EXISTS (SELECT 1 FROM (SELECT UNNEST(a.returns) AS r) u WHERE u.r.create_time > TIMESTAMP '{{since}}')
),
tags AS ({CUSTOMER_TAG_LIST_SQL}),
ret AS ({LATEST_RETURN_SQL}),
lastop AS ({LAST_OPERATOR_SQL})
SELECT CAST(a.id AS VARCHAR) AS customer_id, a.name AS company, a.contacts AS contact, a.phone,
       CASE WHEN a.is_resource = 1 THEN '资源' ELSE '客户' END AS kind,
       p.value AS process, l.value AS level,
       COALESCE(tg.tags, '-') AS tags,
       COALESCE(a.e.business_scope, '-') AS business_scope,
       COALESCE(q.value, '-') AS equipment_count,
       COALESCE(strftime(a.follow_up_time, '%Y-%m-%d'), '-') AS last_follow_up_date,
       COALESCE(strftime(r.modify_time, '%Y-%m-%d'), '-') AS returned_date,
       COALESCE(r.remark, '-') AS return_reason,
       COALESCE(s.username, '-') AS last_follow_up_user,
       lo.last_operator
FROM (SELECT *, UNNEST(CASE WHEN len(extends) = 0 THEN [NULL] ELSE extends END) AS e FROM acc) a
LEFT JOIN {DICT_SQL} p ON p.code = 'customer_process' AND p.id = a.process
LEFT JOIN {DICT_SQL} l ON l.code = 'customer_level' AND l.id = a.level
LEFT JOIN {DICT_SQL} q ON q.code = 'purchase_quantity' AND q.id = a.e.purchase_quantity
LEFT JOIN tags tg ON tg.customer_id = a.id
LEFT JOIN ret r ON r.customer_id = a.id
LEFT JOIN lastop lo ON lo.customer_id = a.id
LEFT JOIN staff s ON s.id = a.follow_up_user
"""
