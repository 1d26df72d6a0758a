"""Order refreshes: both tables change together, once, and not at all if the job fails."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tessera.plans.order_refresh import LINES, ORDERS, refresh_orders
from tessera.sources.storage import TableSet

ORDER = "o_orderkey long, o_totalprice decimal(15,2)"
LINE = "l_orderkey long, l_extendedprice decimal(15,2)"


def contents(spark, store):
    return [sorted(map(tuple, store.read(spark, n).collect()), key=str) for n in (ORDERS, LINES)]


@pytest.fixture()
def store(spark, scratch_dir):
    store = TableSet(f"{scratch_dir}/tables")
    with pytest.raises(ValueError):
        store.read(spark, ORDERS)
    orders = spark.createDataFrame([(1, 10), (1, 10), (2, 20), (3, 30)], "o_orderkey long, o_totalprice int")
    lines = spark.createDataFrame([(1, 1), (2, 2), (2, 2), (8, 8), (9, 9)], "l_orderkey long, l_extendedprice int")
    money = lambda df, c: df.withColumn(c, F.col(c).cast("decimal(15,2)"))
    store.commit(spark, {ORDERS: money(orders, "o_totalprice"), LINES: money(lines, "l_extendedprice")})
    return store


def refresh(spark, store):
    new_orders = spark.createDataFrame([(3, None), (4, None), (5, None), (None, None)], ORDER)
    new_lines = spark.createDataFrame([(3, None), (4, None), (4, None), (5, None), (7, None), (None, None)], LINE)
    removed = spark.createDataFrame([(1,), (1,), (5,), (8,), (None,)], "o_orderkey long")
    return [tuple(r) for r in refresh_orders(spark, store, new_orders, new_lines, removed).collect()]


def test_refresh_and_its_repetition(spark, store):
    # Order 5 is inserted and listed at once; lines 8 and 9 have no order and stay.
    assert refresh(spark, store) == [(ORDERS, 4, 2, 3, 3, 50.0), (LINES, 5, 3, 2, 6, 21.0)]
    after = contents(spark, store)
    assert [r[0] for r in after[0]] == [2, 3, 4] and [r[0] for r in after[1]] == [2, 2, 4, 4, 8, 9]
    refresh(spark, store)
    assert contents(spark, store) == after


def test_failure_between_the_tables_changes_neither(spark, store):
    before = contents(spark, store)
    broken = store.read(spark, LINES).withColumn("l_orderkey", F.raise_error(F.lit("disk full")).cast("long"))
    with pytest.raises(Exception, match="disk full"):
        store.commit(spark, {ORDERS: store.read(spark, ORDERS).limit(1), LINES: broken})
    assert contents(spark, store) == before and store.latest(spark)["version"] == 0


def test_wide_tables_meet_short_key_lists_without_a_shuffle(spark, scratch_dir, monkeypatch):
    # Made-up orders, more than fit a broadcast by their estimated size.
    rows = spark.range(400_000).select(F.col("id").alias("o_orderkey"), F.rand(1).cast("decimal(15,2)").alias("o_totalprice"))
    lines = rows.toDF("l_orderkey", "l_extendedprice")
    store = TableSet(f"{scratch_dir}/tables")
    store.commit(spark, {ORDERS: rows, LINES: lines})
    plans = []
    commit = store.commit

    def watched(session, tables):
        plans.extend(df._jdf.queryExecution().executedPlan().toString() for df in tables.values())
        return commit(session, tables)

    monkeypatch.setattr(store, "commit", watched)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "100k")
    try:
        new = rows.limit(0)
        removed = spark.range(10).toDF("o_orderkey")
        report = refresh_orders(spark, store, new, lines.limit(0), removed).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert [tuple(r)[1:5] for r in report] == [(400_000, 0, 10, 399_990)] * 2
    assert len(plans) == 2 and not any("SortMergeJoin" in p or "HashAggregate" in p for p in plans)
