"""Stored samples: built once, read back, refused after a change, and close to the exact answers."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tessera.functions.exprs import revenue
from tessera.plans import approximate as ap
from tessera.plans import workload as w
from tessera.plans.stored_samples import PASSING_LINES, REQUESTS, report_from_store
from tessera.sources.tables import load_tpch, read_table


@pytest.fixture(scope="module")
def store_dir(spark, sf001, tmp_path_factory):
    path = f"{tmp_path_factory.mktemp('store')}/samples"
    ap.build_samples(load_tpch(spark, sf001, ["lineitem"])["lineitem"], path)
    return path


def test_catalog_and_samples_are_stored(spark, sf001, store_dir):
    store = ap.SampleStore(spark, store_dir, load_tpch(spark, sf001, ["lineitem"])["lineitem"])
    assert sorted(store.entries) == [1, 3, 5, 7, 10]
    for entry in store.entries.values():
        if entry["usable"]:
            assert spark.read.parquet(entry["path"]).count() == entry["sample_rows"] > 0


def test_report_is_close_to_exact_totals(spark, sf001, store_dir, scratch_dir):
    t = load_tpch(spark, sf001)
    rows = report_from_store(spark, sf001, store_dir, f"{scratch_dir}/report").collect()
    assert [(r.query, r.parameters) for r in rows] == list(REQUESTS)
    assert {r.source for r in rows} == {"sample", "full"}
    for r in rows:
        exact = PASSING_LINES[r.query](t, *r.parameters.split(",")).agg(F.sum(revenue()).cast("double")).first()[0]
        assert abs(r.total_revenue - exact) <= 4 * r.total_revenue_se + 0.01 * abs(exact)
        assert (r.sample_lines is None) == (r.source == "full") == (r.total_revenue_se == 0)


def test_changed_lines_are_refused(spark, sf001, store_dir, scratch_dir):
    lines = read_table(spark, sf001, "tpch_lineitem")
    lines.repartition(3).write.parquet(f"{scratch_dir}/same")
    ap.SampleStore(spark, store_dir, spark.read.parquet(f"{scratch_dir}/same"))
    changed = lines.withColumn("l_tax", F.when(F.col("l_orderkey") == lines.first()[0], 0).otherwise(F.col("l_tax")).cast("decimal(15,2)"))
    changed.write.parquet(f"{scratch_dir}/changed")
    with pytest.raises(ap.StaleSamplesError):
        ap.SampleStore(spark, store_dir, spark.read.parquet(f"{scratch_dir}/changed"))
    lines.unionAll(lines.limit(1)).write.parquet(f"{scratch_dir}/repeated")
    with pytest.raises(ap.StaleSamplesError):
        ap.SampleStore(spark, store_dir, spark.read.parquet(f"{scratch_dir}/repeated"))


def test_answers_take_parameters(spark, sf001, store_dir):
    t = load_tpch(spark, sf001)
    store = ap.SampleStore(spark, store_dir)
    early = ap.answer(store, t, 1, days=1000).agg(F.sum("count_order")).first()[0]
    assert early < ap.answer(store, t, 1).agg(F.sum("count_order")).first()[0]
    got = ap.answer(store, t, 6, discount=0.05).collect()
    assert got[0][0] == w.forecast_revenue_change(t, discount=0.05).collect()[0][0]


@pytest.mark.parametrize("seed", [100, 101, 102])
def test_shipping_volumes_stay_within_their_error(spark, data_dir, scratch_dir, seed):
    root = f"{data_dir}/sf0.1"
    t = load_tpch(spark, root)
    ap.build_samples(t["lineitem"], f"{scratch_dir}/s", queries=[7], seed=seed)
    got = ap.answer(ap.SampleStore(spark, f"{scratch_dir}/s"), t, 7).collect()
    exact = {tuple(r)[:3]: float(r.revenue) for r in w.volume_shipping(t).collect()}
    assert got and all(abs(r.revenue - exact[tuple(r)[:3]]) <= 4 * r.revenue_se + 1e-6 * r.revenue for r in got)
