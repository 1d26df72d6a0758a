"""Samples, allocations and estimates: invariants, exact checks and error bounds."""

from __future__ import annotations

import math
import statistics

import pytest
from pyspark.sql import functions as F

from oracle import duck
from tessera.operators import sampling as s
from tessera.plans import approximate as ap
from tessera.sources.tables import load_tpch

STRATA3 = ["l_returnflag", "l_linestatus", "l_shipmode"]


@pytest.fixture(scope="module")
def lines(spark, sf001):
    return load_tpch(spark, sf001, ["lineitem"])["lineitem"]


def test_uniform_sample_size_and_repeatability(spark, lines):
    n = lines.count()
    a = s.uniform_sample(lines, 0.15, 100)
    rows = a.collect()
    assert abs(len(rows) - 0.15 * n) <= 4 * math.sqrt(0.1275 * n)
    shuffled = s.uniform_sample(lines.repartition(7, "l_comment"), 0.15, 100).collect()
    assert sorted(map(tuple, rows), key=str) == sorted(map(tuple, shuffled), key=str)
    # No row appears more often than it is stored.
    stored = lines.groupBy(*lines.columns).count().withColumnRenamed("count", "stored")
    kept = a.groupBy(*lines.columns).count().withColumnRenamed("count", "kept")
    over = kept.join(stored, [kept[c].eqNullSafe(stored[c]) for c in lines.columns]).where("kept > stored")
    assert over.count() == 0


def test_uniform_sample_draws_repeats_independently(spark):
    # 4,000 copies of one invented row: about 600 must be kept, not all or none.
    df = spark.range(4000).select(F.lit("same").alias("v"))
    kept = s.uniform_sample(df, 0.15, 100).count()
    assert abs(kept - 600) <= 4 * math.sqrt(4000 * 0.1275)


def test_strata_stats_match_reference_sql(spark, sf001):
    got = {
        tuple(r[:3]): r
        for r in ap.price_strata_stats(spark, sf001).collect()
    }
    expected = duck(sf001).execute(
        "SELECT l_returnflag, l_linestatus, l_shipdate, count(*), avg(l_extendedprice::DOUBLE), "
        "coalesce(stddev_pop(l_extendedprice::DOUBLE), 0), var_samp(l_extendedprice::DOUBLE) "
        "FROM tpch_lineitem GROUP BY ALL"
    ).fetchall()
    assert len(got) == len(expected)
    for e in expected:
        g = got[tuple(e[:3])]
        assert g["rows"] == e[3]
        assert math.isclose(g["mean_price"], e[4], rel_tol=1e-9)
        assert math.isclose(g["stddev_pop"], e[5], rel_tol=1e-6, abs_tol=1e-6)
        assert (g["var_samp"] is None) == (e[6] is None)


def _python_allocation(stats, n):
    total_rows = sum(r for r, _ in stats)
    weights = [r * sd for r, sd in stats]
    total_w = sum(weights)
    out = []
    for (rows, sd), wgt in zip(stats, weights):
        if n >= total_rows:
            out.append(rows)
            continue
        share, denom = (rows, total_rows) if total_w == 0 else (wgt, total_w)
        raw = math.ceil(round(n * share / denom, 6))
        out.append(min(rows, max(2, raw)))
    return out


def test_allocation_matches_formula(spark, sf001):
    alloc = ap.ship_date_allocation(spark, sf001).collect()
    stats = duck(sf001).execute(
        "SELECT l_shipdate, count(*), coalesce(stddev_pop(l_extendedprice::DOUBLE), 0) FROM tpch_lineitem GROUP BY 1"
    ).fetchall()
    expected = dict(zip([r[0] for r in stats], _python_allocation([(r[1], r[2]) for r in stats], 10_000)))
    got = {r["l_shipdate"]: r for r in alloc}
    assert len(got) == len(expected)
    for day, n_h in expected.items():
        assert got[day]["sample_rows"] == n_h
        assert math.isclose(got[day]["weight"], got[day]["stratum_rows"] / n_h)
    assert all(r["sample_rows"] == 1 for r in alloc if r["stratum_rows"] == 1)


def test_stratified_sample_exact_counts_and_weights(spark, lines):
    sample = s.stratified_sample(lines, STRATA3, "l_extendedprice", 1000, 100)
    per = sample.groupBy(*STRATA3).agg(
        F.count(F.lit(1)).alias("k"),
        F.first("_sample_rows").alias("n_h"),
        F.first("_stratum_rows").alias("N_h"),
        F.sum("_weight").alias("wsum"),
    ).collect()
    sizes = lines.groupBy(*STRATA3).count().collect()
    assert len(per) == len(sizes)
    for r in per:
        assert r["k"] == r["n_h"] and math.isclose(r["wsum"], r["N_h"])
    again = s.stratified_sample(lines.repartition(5, "l_orderkey"), STRATA3, "l_extendedprice", 1000, 100)
    cols = lines.columns
    assert sorted(map(tuple, sample.select(*cols).collect()), key=str) == sorted(
        map(tuple, again.select(*cols).collect()), key=str
    )


def test_stratified_sample_ranks_large_strata_in_full_when_cutoff_is_short(spark):
    # One invented stratum of 50 rows asking for 48: the hash pre-filter may pass
    # fewer than 48, and the sample must still hold exactly 48.
    df = spark.range(50).select(F.lit("a").alias("k"), F.col("id").cast("double").alias("x"))
    alloc = df.groupBy("k").agg(F.count(F.lit(1)).alias("rows"), F.lit(1.0).alias("stddev_pop")).withColumn(
        "sample_rows", F.lit(48).cast("bigint")
    )
    got = s.stratified_sample(df, ["k"], "x", 48, 100, allocation=alloc)
    assert got.count() == 48


def test_mean_estimate_within_four_standard_errors(spark, sf001, lines):
    row = ap.mean_price_estimate(spark, sf001).collect()[0]
    true_mean = lines.agg(F.avg(F.col("l_extendedprice").cast("double"))).collect()[0][0]
    assert abs(row["estimate"] - true_mean) <= 4 * row["std_error"] + 1e-9
    assert math.isclose(row["rel_error"], 1.959964 * row["std_error"] / abs(row["estimate"]), rel_tol=1e-5)


def test_size_for_error_matches_formula(spark, sf001, lines):
    got = ap.sample_size_for_target(spark, sf001).collect()[0]
    stats = duck(sf001).execute(
        "SELECT count(*), avg(l_extendedprice::DOUBLE), coalesce(stddev_pop(l_extendedprice::DOUBLE), 0) "
        "FROM tpch_lineitem GROUP BY l_returnflag, l_linestatus"
    ).fetchall()
    total = sum(r[0] for r in stats)
    mean = sum(r[0] * r[1] for r in stats) / total
    z = statistics.NormalDist().inv_cdf(0.975)
    n = max(len(stats), 200)
    tries = 1
    while True:
        n_h = _python_allocation([(r[0], r[2]) for r in stats], n)
        var = 0.0
        for (rows, _, sd), k in zip(stats, n_h):
            s2 = sd * sd * rows / (rows - 1) if rows > 1 else 0.0
            var += rows * rows * (1 - k / rows) * s2 / k
        err = z * math.sqrt(max(var, 0)) / total / abs(mean)
        if err <= 0.01 or n >= total:
            break
        n *= 4
        tries += 1
    assert (got["requested_rows"], got["sample_rows"], got["tries"]) == (n, sum(n_h), tries)
    assert math.isclose(got["predicted_error"], err, rel_tol=1e-6, abs_tol=1e-12)


def test_budget_rows_match_reference_sql(spark, sf001):
    got = ap.line_budget_rows(spark, sf001).collect()[0]
    cols = duck(sf001).execute("DESCRIBE tpch_lineitem").fetchall()
    parts = [
        f"coalesce(octet_length({c[0]}::BLOB), 0)" if c[1] == "VARCHAR" else f"(CASE WHEN {c[0]} IS NULL THEN 0 ELSE 8 END)"
        for c in cols
    ]
    avg = duck(sf001).execute(f"SELECT avg({' + '.join(parts)}) FROM tpch_lineitem").fetchall()[0][0]
    assert math.isclose(got["avg_row_bytes"], avg, rel_tol=1e-9)
    assert got["row_budget"] == math.floor(100_000_000 / avg)


def test_catalog_spends_budget_in_order(spark, lines):
    small = ap.sample_catalog(lines, budget_bytes=2_000_000).collect()
    avg = s.budget_rows(lines, 2_000_000).collect()[0]["row_budget"]
    remaining = avg
    for r in small:
        assert r["usable"] == (r["sample_rows"] > 0)
        if r["usable"]:
            assert r["sample_rows"] <= remaining
            remaining -= r["sample_rows"]


def test_weighted_totals_cover_exact_answer(spark, sf001, lines):
    est = {(r[0], r[1]): r for r in ap.weighted_line_totals(spark, sf001).collect()}
    exact = (
        lines.where(F.col("l_shipdate") <= F.lit("1998-09-02").cast("date"))
        .groupBy("l_returnflag", "l_linestatus")
        .agg(F.sum(F.col("l_extendedprice").cast("double")).alias("s"), F.count(F.lit(1)).alias("c"))
        .collect()
    )
    for r in exact:
        e = est[(r["l_returnflag"], r["l_linestatus"])]
        assert abs(e["sum_est"] - r["s"]) <= 4 * e["sum_se"] + 1e-6
        assert abs(e["count_est"] - r["c"]) <= 4 * e["count_se"] + 1e-6


def test_approx_pricing_summary_within_errors(spark, sf001, lines):
    got = ap.approx_pricing_summary_report(spark, sf001).collect()
    exact = {
        (r[0], r[1]): r
        for r in lines.where(F.col("l_shipdate") <= F.lit("1998-09-02").cast("date"))
        .groupBy("l_returnflag", "l_linestatus")
        .agg(
            F.sum(F.col("l_quantity").cast("double")).alias("sum_qty"),
            F.sum(F.col("l_extendedprice").cast("double")).alias("sum_base_price"),
            F.count(F.lit(1)).alias("count_order"),
        )
        .collect()
    }
    assert got
    for r in got:
        e = exact[(r["l_returnflag"], r["l_linestatus"])]
        for col in ("sum_qty", "sum_base_price", "count_order"):
            assert abs(r[col] - e[col]) <= 4 * r[f"{col}_se"] + 1e-6
        assert r["source"] in ("sample", "full")


def test_fallback_table(spark, sf001):
    rows = {r["query"]: r for r in ap.answer_source(spark, sf001).collect()}
    assert sorted(rows) == [1, 3, 5, 6, 7, 9, 10, 11, 12, 17, 18, 19, 20]
    assert rows[5]["source"] == "full" and rows[5]["qcs"] is None
    for q, r in rows.items():
        assert (r["qcs"] is None) == (r["source"] == "full")
        if q not in (1, 3, 7, 10):
            assert r["source"] == "full"


def test_group_coverage(spark, sf001):
    from tessera.plans.jobs import sample_group_coverage

    rows = {r["query"]: r for r in sample_group_coverage(spark, sf001).collect()}
    assert sorted(rows) == [1, 3, 7, 10]
    for r in rows.values():
        assert 0 <= r["covered_groups"] <= r["exact_groups"]
        assert r["covered_groups"] <= r["sampled_groups"]
        if r["source"] == "full":
            assert r["coverage"] == 1.0
    # Every (flag, status) group holds many rows, so the sample keeps them all.
    assert rows[1]["coverage"] == 1.0


def test_full_table_fallback_is_exact(spark, sf001):
    t = load_tpch(spark, sf001)
    got = {(r[0], r[1]): r for r in ap.approx_pricing_summary(t, None).collect()}
    from tessera.plans.workload import pricing_summary

    for e in pricing_summary(t).collect():
        g = got[(e["l_returnflag"], e["l_linestatus"])]
        assert g["source"] == "full" and g["sum_qty_se"] == 0.0
        assert math.isclose(g["sum_qty"], e["sum_qty"]) and g["count_order"] == e["count_order"]
    q7 = ap.approx_volume_shipping(t, None).collect()
    assert q7 and all(r["revenue_se"] == 0.0 and r["source"] == "full" for r in q7)
