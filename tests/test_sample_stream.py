"""The streamed sample: exact sizes and totals, restarts, replayed batches, and fair draws."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from tessera.operators.sampling import SAMPLE_ROWS, STRATUM_ROWS, WEIGHT
from tessera.plans.jobs import line_stream_sample
from tessera.sources.storage import VersionedTable
from tessera.sources.tables import read_table
from tessera.streaming.sample_stream import fold_sample_batch, run_sample_stream, weighted_sample

STRATA = ["l_returnflag", "l_linestatus", "l_shipmode"]


def test_sample_of_order_lines(spark, sf001):
    lines = read_table(spark, sf001, "tpch_lineitem")
    sample = line_stream_sample(spark, sf001)
    assert sample.columns == [*lines.columns, STRATUM_ROWS, SAMPLE_ROWS, WEIGHT]
    rows = sample.collect()
    received = {tuple(r)[:3]: r["count"] for r in lines.groupBy(*STRATA).count().collect()}
    drawn = Counter(tuple(r[c] for c in STRATA) for r in rows)
    assert drawn == {k: min(n, 200) for k, n in received.items()}
    for r in rows:
        n = received[tuple(r[c] for c in STRATA)]
        assert (r[STRATUM_ROWS], r[SAMPLE_ROWS], r[WEIGHT]) == (n, min(n, 200), n / min(n, 200))
    assert sample.select(*lines.columns).exceptAll(lines).isEmpty()


def test_restart_and_replay_change_nothing(spark, scratch_dir):
    source, schema = f"{scratch_dir}/in", "id long, kind string"
    rows = spark.range(3000).select("id", F.when(F.col("id") % 3 > 0, F.concat(F.lit("k"), F.col("id") % 3)).alias("kind"))
    arguments = (spark, source, rows.schema, ["kind"], 50, f"{scratch_dir}/sample", f"{scratch_dir}/checkpoint")
    rows.where("id < 1000").repartition(3).write.parquet(source)
    run_sample_stream(*arguments, max_files_per_trigger=1)
    rows.where("id >= 1000").repartition(4).write.mode("append").parquet(source)
    table = run_sample_stream(*arguments, max_files_per_trigger=2)
    first = sorted(map(tuple, table.read(spark).select("id", STRATUM_ROWS, "_draw").collect()))
    assert len(first) == 150 and {r[1] for r in first} == {1000}
    run_sample_stream(*arguments)
    last = table.latest(spark)["batch_id"]
    fold_sample_batch(VersionedTable(f"{scratch_dir}/sample"), spark.createDataFrame([(1, "k1")], schema), last, ["kind"], 50)
    assert sorted(map(tuple, VersionedTable(f"{scratch_dir}/sample").read(spark).select("id", STRATUM_ROWS, "_draw").collect())) == first


def test_early_and_late_rows_are_equally_likely(spark, scratch_dir):
    early = late = 0
    for seed in range(4):
        table = VersionedTable(f"{scratch_dir}/{seed}")
        for batch in range(3):
            # One row repeated: copies are drawn one by one.
            rows = spark.range(400).select(F.lit(batch).alias("batch"), F.lit("a").alias("kind"))
            fold_sample_batch(table, rows, batch, ["kind"], 300, seed=1000 * seed)
        got = Counter(r.batch for r in weighted_sample(table.read(spark), ["kind"]).collect())
        assert sum(got.values()) == 300
        early, late = early + got[0], late + got[2]
    # 400 of 1,200 expected each, with a standard deviation of about 14.
    assert 330 < early < 470 and 330 < late < 470
