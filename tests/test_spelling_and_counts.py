"""Misspelled paths, percentiles and customer counts against plain computations."""

import math
import random

from pyspark.sql import functions as F

from shoplens.operators.percentiles import group_percentiles
from shoplens.operators.spelling import match_misspelled
from shoplens.plans import customer_counts
from tests.compare import rows_of_duck


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[j - 1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_no_match_within_the_distance_is_missed(spark):
    rng = random.Random(1)
    word = lambda n: "".join(rng.choice("ab刀é /") for _ in range(n))
    known = [(i, word(rng.randrange(0, 9))) for i in range(120)] + [(500, None), (3000, "same"), (2000, "same")]
    typed = [(i, word(rng.randrange(0, 10))) for i in range(300)] + [(900, None), (901, "sam"), (902, "")]
    found = match_misspelled(spark.createDataFrame(typed, "n int, typed string"), spark.createDataFrame(known, "id long, path string"))
    got = {r["n"]: (r["distance"], r["match_path"], r["match_id"]) for r in found.collect()}
    for n, text in typed:
        near = [] if text is None else [(edits(text, p), p, i) for i, p in known if p is not None]
        best = min(near, key=lambda x: (x[0], x[1].encode(), x[2]), default=(9,))
        assert got[n] == (best if best[0] <= 2 else (None, None, None)), text


def test_percentiles_equal_sorting(spark):
    rng = random.Random(2)
    rows = [(rng.choice("aab"), int(rng.gauss(0, 50))) for _ in range(500)] + [("c", -7), (None, 3), (None, 4)]
    found = group_percentiles(spark.createDataFrame(rows, "g string, v long"), ["g"], "v", {"p50": 50, "p90": 90}, 10)
    got = {r["g"]: (r["total"], r["p50"], r["p90"]) for r in found.where("g is not null").collect()}
    for g in "abc":
        values = sorted(v for k, v in rows if k == g)
        assert got[g] == (len(values), *[values[math.ceil(len(values) * p / 100) - 1] for p in (50, 90)])


def test_customers_by_period_are_near_exact_counts(tables, duck):
    found = customer_counts.customers_by_period(customer_counts.daily_customers(tables)).collect()
    columns = ["channel", "first_month", "last_month", "customers"]
    want = {r[:3]: r[3] for r in rows_of_duck(duck, customer_counts.CUSTOMERS_BY_PERIOD_SQL, columns)}
    assert {tuple(r[c] for c in columns[:3]) for r in found} == set(want) and len(found) == len(want)
    for r in found:
        exact = want[tuple(r[c] for c in columns[:3])]
        assert abs(r["customers"] - exact) <= 0.04 * exact
