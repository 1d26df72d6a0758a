"""Several draws from one scan, and how many exact top rows they keep."""

from __future__ import annotations

from pyspark.sql import functions as F

from tessera.operators.sampling import drawn_rows, stratified_draws, stratified_sample
from tessera.plans.topk_stability import SEEDS, sampled_topk_stability, topk_stability
from tessera.sources.tables import load_tpch


def test_draws_of_several_seeds_equal_single_samples(spark, sf0001):
    lines = load_tpch(spark, sf0001, ["lineitem"])["lineitem"]
    strata = ["l_returnflag", "l_shipmode"]
    both = stratified_draws(lines, strata, "l_extendedprice", 300, [7, 8]).select("_seed", "l_orderkey", "l_linenumber").collect()
    for seed in (7, 8):
        one = stratified_sample(lines, strata, "l_extendedprice", 300, seed).select("l_orderkey", "l_linenumber").collect()
        assert sorted(tuple(r)[1:] for r in both if r["_seed"] == seed) == sorted(map(tuple, one))


def test_sizes_are_exact_when_repeats_share_a_hash(spark):
    # Made-up rows: 5,000 copies of one row in each of 8 strata, one of them null.
    df = spark.range(40_000).select(F.nullif(F.col("id") % 8, F.lit(0)).alias("k"), F.lit(1.0).alias("x"))
    drawn = stratified_draws(df, ["k"], "x", 80, [1, 2, 3])
    sizes = drawn.groupBy("_seed", "k").agg(F.count("*").alias("n"), F.sum("_weight").alias("rows")).collect()
    assert len(sizes) == 24 and {(r["n"], r["rows"]) for r in sizes} == {(10, 5000.0)}


def test_a_sample_of_every_line_keeps_every_key(spark, sf001):
    found = topk_stability(load_tpch(spark, sf001), seeds=[1, 2], target=0.0).collect()
    assert len(found) == 4 and all(r["kept_rows"] == r["exact_rows"] > 0 and r["kept_share"] == 1.0 for r in found)


def test_report_has_one_row_per_query_and_seed(spark, sf001):
    found = sampled_topk_stability(spark, sf001).collect()
    assert sorted((r["query"], r["seed"]) for r in found) == [(q, s) for q in (3, 10) for s in SEEDS]
    assert all(0 <= r["kept_rows"] <= r["exact_rows"] and r["sample_rows"] > 0 for r in found)
    again = load_tpch(spark, sf001)
    again["lineitem"] = again["lineitem"].repartition(5, "l_comment")
    assert sorted(map(tuple, topk_stability(again).collect())) == sorted(map(tuple, found))


def test_without_lines_nothing_is_kept(spark, sf0001):
    t = load_tpch(spark, sf0001)
    t["lineitem"] = t["lineitem"].limit(0)
    assert {tuple(r)[2:] for r in topk_stability(t, seeds=[1]).collect()} == {(0, 0, 0, None)}


def test_a_line_in_several_samples_is_held_once(spark, sf0001):
    lines = load_tpch(spark, sf0001, ["lineitem"])["lineitem"].dropDuplicates()
    drawn = drawn_rows(lines, ["l_returnflag"], "l_extendedprice", lines.count(), SEEDS)
    assert drawn.count() == lines.count() and {tuple(r[0]) for r in drawn.select("_seeds").distinct().collect()} == {SEEDS}
