"""Yearly revenue changes against reference SQL and by hand; name corrections against all pairs."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from oracle import duck, same_rows
from tessera.plans.revenue_change import REVENUE_CHANGE_SQL, lineorder_revenue_changes, revenue_changes
from tessera.plans.similarity import author_correction, correct_names


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_changes_match_reference_sql(spark, data_dir, folder):
    got = [tuple(r) for r in lineorder_revenue_changes(spark, f"{data_dir}/{folder}").collect()]
    assert got and same_rows(got, duck(f"{data_dir}/{folder}").execute(REVENUE_CHANGE_SQL).fetchall(), rel=1e-9) == ""


def test_missing_years_and_a_total_without_change(spark):
    rows = [(19920101, "a", 5), (19920301, None, 5), (19930101, "b", 10), (19950101, "b", 1), (None, "b", 99)]
    df = spark.createDataFrame(rows, "lo_orderdate int, mode string, lo_revenue long")
    got = {tuple(r) for r in revenue_changes(df, ("mode",)).collect()}
    assert got == {
        (1993, None, 1, 10, 10, 0, None),
        (1993, "a", 0, 0, 5, -5, None),
        (1993, None, 0, 0, 5, -5, None),
        (1993, "b", 0, 10, 0, 10, None),
        (1994, None, 1, 0, 10, -10, 1.0),
        (1994, "b", 0, 0, 10, -10, 1.0),
        (1995, None, 1, 1, 0, 1, 1.0),
        (1995, "b", 0, 1, 0, 1, 1.0),
    }


def is_near(a, b):
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def test_corrections_equal_brute_force(spark):
    rng = random.Random(8)
    names = [None, "", "a", "b", "é", " ", *("".join(rng.choice("abÉ ") for _ in range(rng.randint(1, 5))) for _ in range(60))]
    rows = [(i, names[min(int(rng.expovariate(0.08)), len(names) - 1)]) for i in range(900)]
    count = Counter(n for _, n in rows if n is not None)
    want = {None: (None, None)}
    for n in count:
        others = [m for m in count if n and m and is_near(n, m)]
        best = min(others, key=lambda m: (-count[m], m), default=n)
        best = best if count[best] > count[n] else n
        want[n] = (best, count[best])
    records, replacements = correct_names(spark.createDataFrame(rows, "rec_id long, name string"))
    got = sorted(tuple(r) for r in records.collect())
    assert got == sorted((i, n, *want[n]) for i, n in rows)
    assert {tuple(r) for r in replacements.collect()} == {(n, count[n], *w) for n, w in want.items() if n is not None and w[0] != n}


def test_author_records_keep_their_rows(spark, sf001):
    records = author_correction(spark, sf001)
    assert records.columns == ["rec_id", "name", "corrected_name", "support"]
    assert records.count() == spark.read.parquet(f"{sf001}/author_names.parquet").count()
    assert records.where("name != corrected_name").count() > 50


def test_near_names_are_found_once_for_both_results(spark):
    # Made-up names.
    names = spark.createDataFrame([(1, "Ana Li"), (2, "Ana Li"), (3, "Ana Lu"), (4, None), (5, "")], "rec_id long, name string")
    records, replacements = correct_names(names)
    for result in (records, replacements):
        assert "levenshtein" not in result._jdf.queryExecution().executedPlan().toString()
    assert [tuple(r) for r in replacements.collect()] == [("Ana Lu", 1, "Ana Li", 2)]
    assert {r["rec_id"]: r["support"] for r in records.collect()} == {1: 2, 2: 2, 3: 2, 4: None, 5: 1}
