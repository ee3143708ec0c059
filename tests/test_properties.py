"""Properties: matching equals brute force, totals equal their buckets, and
each refund is booked in exactly one month."""

from __future__ import annotations

import datetime as dt
import decimal
import re
import unicodedata

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shoplens.functions.dates import add_months
from shoplens.functions.text import convert_price
from shoplens.operators.catalog import best_path_match
from shoplens.plans import category_profit as cp

SEGMENTS = st.sampled_from(["a", "b", "c", "刀具", "x y", ""])
PATHS = st.lists(SEGMENTS, min_size=1, max_size=4).map(" > ".join)


def brute_force_match(inputs, targets):
    """Score every pair; highest score, then binary path order, then id."""
    out = {}
    for key, text in inputs:
        best = None
        if text is not None:
            a = list(reversed(text.split(" > ")))
            for tid, path in targets:
                b = list(reversed(path.split(" > ")))
                score = sum(1 for i in range(min(len(a), len(b))) if a[i] == b[i])
                if score > 0:
                    cand = (-score, path.encode("utf-8"), tid)
                    best = cand if best is None or cand < best else best
        out[key] = (None, None, 0) if best is None else (best[2], best[1].decode("utf-8"), -best[0])
    return out


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    targets=st.lists(PATHS, min_size=1, max_size=8),
    inputs=st.lists(st.one_of(st.none(), PATHS), min_size=1, max_size=8),
)
def test_best_path_match_equals_brute_force(spark, targets, inputs):
    t_rows = list(enumerate(targets, start=100))
    i_rows = list(enumerate(inputs, start=1))
    tdf = spark.createDataFrame(t_rows, "id long, path string")
    idf = spark.createDataFrame(i_rows, "input_id long, input_path string")
    got = {r.input_id: (r.match_id, r.match_path, r.score) for r in best_path_match(idf, tdf).collect()}
    assert got == brute_force_match(i_rows, t_rows)


def test_totals_equal_sum_of_buckets(tables):
    rows = cp.category_profit_backfill(tables, dt.date(2023, 1, 1), dt.date(2024, 12, 1)).collect()
    measures = ("sales", "sales_refunds", "purchase_cost", "purchase_refunds", "gross_profit")
    groups: dict = {}
    for r in rows:
        groups.setdefault((r.month, r.channel), []).append(r)
    assert len(groups) == 24 * 2
    for (_, _), group in groups.items():
        assert group[-1].bucket == "合计"
        for m in measures:
            assert sum(getattr(r, m) for r in group[:-1]) == getattr(group[-1], m)


def test_each_refund_is_booked_in_one_month(tables):
    months = [dt.date(2023 + (i // 12), i % 12 + 1, 1) for i in range(24)]
    booked = cp.recognized_sales_refunds(tables).groupBy("refund_id").agg(F.count(F.lit(1)).alias("n"))
    assert booked.where(F.col("n") != 1).count() == 0
    total = F.sum("sales_refunds")
    by_month = cp.category_profit_backfill(tables, months[0], months[-1]).where(F.col("bucket") == "合计")
    monthly = {r.month: r.s for r in by_month.groupBy("month").agg(total.alias("s")).collect()}
    single = {
        m: sum(r.sales_refunds or 0 for r in cp.category_sales_refunds(tables, add_months(m, 1)).collect())
        for m in months[:6]
    }
    for m, value in single.items():
        assert monthly[m] == value


def price_rule(raw, rate=decimal.Decimal("0.0096")):
    """The price rule in plain Python: commas become dots, only digits, '.'
    and '-' stay; a decimal number is converted and rounded half up."""
    if raw is None:
        return None, None
    kept = "".join(ch for ch in raw.replace(",", ".") if ch.isdecimal() or ch in ".-")
    if not kept:
        return None, None
    ascii_kept = "".join(str(unicodedata.decimal(ch)) if ch.isdecimal() else ch for ch in kept)
    if not re.fullmatch(r"-?([0-9]+\.?[0-9]*|\.[0-9]+)", ascii_kept):
        return None, "unparsable"
    value = (decimal.Decimal(ascii_kept) * rate).quantize(decimal.Decimal("0.01"), rounding=decimal.ROUND_HALF_UP)
    return value, None


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.one_of(st.none(), st.text(alphabet="0123456789０１２３,.-¥ a", max_size=12)), min_size=1, max_size=30))
def test_convert_price_equals_plain_rule(spark, raws):
    df = spark.createDataFrame([(i, r) for i, r in enumerate(raws)], "i long, raw string")
    amount, error = convert_price(F.col("raw"))
    got = {r.i: (r.a, r.e) for r in df.select("i", amount.alias("a"), error.alias("e")).collect()}
    for i, raw in enumerate(raws):
        assert got[i] == price_rule(raw), raw
