"""Log analyses against reference SQL and plain searches."""

import datetime as dt
import random

from pyspark.sql import functions as F

from shoplens.operators.timeline import latest_before
from shoplens.plans import contacts
from tests.compare import assert_same_rows


def test_credit_matches_sql(tables, duck, scale):
    n = assert_same_rows(contacts.operator_sales_credit(contacts.credited_orders(tables)), duck, contacts.OPERATOR_SALES_CREDIT_SQL)
    assert n > 0


def test_episodes_match_sql(tables, duck):
    assert assert_same_rows(contacts.contact_episodes(tables), duck, contacts.CONTACT_EPISODES_SQL) > 0


def test_latest_before_equals_a_search(spark):
    rng = random.Random(1)
    at = lambda: dt.datetime(2024, 1, 1) + dt.timedelta(hours=6 * rng.randrange(40))
    entries = [(rng.choice([1, 1, 1, 2, None]), at(), i) for i in range(60)] + [(1, None, 99)]
    events = [(i, rng.choice([1, 1, 2, 3, None]), at()) for i in range(80)] + [(80, 1, None)]
    e = spark.createDataFrame(entries, "k int, t timestamp_ntz, id int")
    v = spark.createDataFrame(events, "n int, k int, at timestamp_ntz")
    for inclusive in (False, True):
        found = {r["n"]: r["latest"] and tuple(r["latest"]) for r in latest_before(v, e, "k", "at", F.struct("t", "id"), inclusive).collect()}
        for n, k, when in events:
            known = [(t, i) for key, t, i in entries if key is not None and key == k and t and when and (t < when or inclusive and t == when)]
            assert found[n] == max(known, default=None)


def test_an_entry_after_exactly_the_gap_opens_an_episode(spark):
    start = dt.datetime(2024, 1, 1)
    moments = [start, start + dt.timedelta(days=30), start + dt.timedelta(days=60, microseconds=-1)]
    log = spark.createDataFrame([(str(i), 1, m, "call") for i, m in enumerate(moments)], "_id string, customerId long, operationTime timestamp_ntz, operation string")
    orders = spark.createDataFrame([], "id long, customer_id long, payment_date timestamp_ntz, receivable decimal(18,4), record_status int, order_status int")
    accounts = spark.createDataFrame([], "id long, platform_account long")
    found = contacts.contact_episodes({"crm_oplog": log, "trade_order": orders, "crm_account": accounts})
    assert sorted((r["started_at"], r["entries"]) for r in found.collect()) == [(moments[0], 1), (moments[1], 2)]


def test_steps_before_return_are_all_frequent_subsequences(tables):
    histories = [tuple(r["steps"]) for r in contacts.return_histories(tables).collect()]
    returns = tables["crm_account"].select(F.explode("returns").alias("r")).where("r.create_time is not null")
    assert len(histories) == returns.count()

    def holds(history: tuple, pattern: tuple) -> bool:
        rest = iter(history)
        return all(step in rest for step in pattern)

    operations, want, grown = {s for h in histories for s in h}, {}, [()]
    while grown:
        counted = {(*p, s): sum(holds(h, (*p, s)) for h in histories) for p in grown for s in operations}
        grown = [p for p, n in counted.items() if 20 * n >= len(histories)]
        want |= {" > ".join(p): counted[p] for p in grown}
    assert {r["pattern"]: r["returns"] for r in contacts.steps_before_return(tables).collect()} == want
