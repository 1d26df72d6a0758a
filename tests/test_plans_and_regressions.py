"""Physical plans stay on the JVM and avoid all-pairs joins; and fixed behaviours stay fixed."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from tessera.operators import sampling as s
from tessera.operators.cube import cube
from tessera.operators.similarity import distinct_values, similar_value_pairs
from tessera.plans import approximate, cubes, similarity, workload, workload_runs
from tessera.sources.tables import load_tpch, read_table

PLANNED = [
    cubes.supplier_quantity_cube,
    cubes.priority_mode_tax_revenue_cube,
    cubes.labeled_revenue_cube,
    workload_runs.pricing_summary,
    workload_runs.shipping_priority,
    workload_runs.local_supplier_volume,
    workload_runs.volume_shipping,
    workload_runs.national_market_share,
    workload_runs.product_type_profit,
    workload_runs.returned_item_reporting,
    workload_runs.important_stock,
    workload_runs.shipping_modes_priority,
    workload_runs.customer_distribution,
    workload_runs.top_supplier,
    workload_runs.small_quantity_order_revenue,
    workload_runs.large_volume_customer,
    workload_runs.discounted_revenue,
    workload_runs.potential_part_promotion,
    similarity.author_pairs_within_two,
    similarity.author_record_pairs,
    similarity.supplier_name_pairs,
    similarity.similar_document_words,
    approximate.stratified_line_sample,
    approximate.weighted_line_totals,
]


def _plan(df) -> str:
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


@pytest.mark.parametrize("query", PLANNED, ids=[q.__name__ for q in PLANNED])
def test_plan_has_no_python_and_no_all_pairs_join(spark, sf0001, query):
    plan = _plan(query(spark, sf0001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "CartesianProduct"):
        assert node not in plan
    assert "BroadcastNestedLoopJoin" not in plan


def test_filters_reach_the_scan(spark, sf0001):
    plan = _plan(workload_runs.forecast_revenue_change(spark, sf0001))
    pushed = next(ln for ln in plan.splitlines() if ln.startswith("PushedFilters"))
    for f in ("GreaterThanOrEqual(l_shipdate,1994-01-01)", "LessThan(l_shipdate,1995-01-01)", "LessThan(l_quantity,24.00)"):
        assert f in pushed
    assert "ReadSchema: struct<l_quantity:decimal(15,2),l_extendedprice:decimal(15,2),l_discount:decimal(15,2),l_shipdate:date>" in plan


def test_two_phase_aggregates_before_expanding(spark, sf0001):
    plan = _plan(cubes.supplier_quantity_cube(spark, sf0001))
    tree = plan.split("\n\n")[0].splitlines()
    # The tree is printed top-down: a partial and a final aggregate sit below the expansion.
    expand = next(i for i, ln in enumerate(tree) if "Expand" in ln)
    assert sum("HashAggregate" in ln for ln in tree[expand + 1 :]) >= 2


def test_only_all_pairs_strategy_uses_a_product(spark):
    df = spark.createDataFrame([("abc",), ("abd",)], "value string")
    assert "CartesianProduct" in _plan(similar_value_pairs(df, 1, "cartesian")) or "NestedLoop" in _plan(
        similar_value_pairs(df, 1, "cartesian")
    )
    assert "NestedLoop" not in _plan(similar_value_pairs(df, 1, "auto"))


# ---------------------------------------------------------------------------
# Fixed behaviours


def test_min_is_a_true_minimum(spark):
    df = spark.createDataFrame([("a", 3.0), ("a", -7.5), ("a", 1.0)], "d string, m double")
    assert {r["value"] for r in cube(df, ["d"], "m", "MIN").collect()} == {-7.5}


def test_null_measures_are_skipped_unless_filled(spark):
    df = spark.createDataFrame([("a", 4.0), ("a", None)], "d string, m double")
    assert {r["value"] for r in cube(df, ["d"], "m", "AVG").collect()} == {4.0}
    assert {r["value"] for r in cube(df, ["d"], "m", "AVG", fill=0.0).collect()} == {2.0}


def test_pairs_are_listed_once_without_self_pairs(spark, sf001):
    values = distinct_values(read_table(spark, sf001, "author_names"), "name")
    rows = [tuple(r) for r in similar_value_pairs(values, 1).collect()]
    assert len(rows) == len(set((a, b) for a, b, _ in rows))
    assert all(a < b for a, b, _ in rows)


def test_zero_mean_never_meets_a_relative_target(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", -1.0), ("b", 2.0), ("b", -2.0)], "k string, x double")
    row = s.size_for_error(s.strata_stats(df, ["k"], "x"), 0.5).collect()[0]
    assert math.isinf(row["predicted_error"])


def test_returned_items_span_months(spark, sf001):
    t = load_tpch(spark, sf001)
    quarter = workload.returned_item_lines(t, "1994-01-01", 3).count()
    year = workload.returned_item_lines(t, "1994-01-01", 12).count()
    assert year > quarter > 0


def test_pricing_cutoff_in_days(spark, sf001):
    t = load_tpch(spark, sf001)
    a = workload.pricing_summary(t, days=90).agg(F.sum("count_order")).collect()[0][0]
    b = workload.pricing_summary(t, days=3).agg(F.sum("count_order")).collect()[0][0]
    assert b >= a


def test_confidence_sets_z():
    assert math.isclose(s.z_value(0.95), 1.959964, rel_tol=1e-6)
    assert math.isclose(s.z_value(0.99), 2.575829, rel_tol=1e-6)


def test_intervals_cover_the_truth_over_seeds(spark, sf001):
    lines = load_tpch(spark, sf001, ["lineitem"])["lineitem"]
    truth = lines.agg(F.avg(F.col("l_extendedprice").cast("double"))).collect()[0][0]
    stats = s.cut_lineage(s.strata_stats(lines, ["l_returnflag", "l_linestatus"], "l_extendedprice"))
    alloc = s.allocate(stats, 400)
    covered = 0
    seeds = range(1, 13)
    for seed in seeds:
        sample = s.stratified_sample(lines, ["l_returnflag", "l_linestatus"], "l_extendedprice", 400, seed, alloc)
        est = s.estimate_mean(sample, "l_extendedprice")
        r = est.collect()[0]
        covered += abs(r["estimate"] - truth) <= 1.959964 * r["std_error"]
    assert covered >= 9
