"""Jobs, readers and writers, the cube operator's edge cases, and the streaming cube."""

from __future__ import annotations

import os
from functools import reduce

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oracle import duck, same_rows
from tessera.operators.cube import cube, cube_state, label_cells
from tessera.plans import jobs
from tessera.plans.workload_sql import PRICING_SUMMARY_SQL
from tessera.sources.schemas import LINEORDER_DDL, lineorder_schema
from tessera.sources.storage import VersionedTable
from tessera.sources.tables import load_tpch, read_delimited, read_name_file, read_table
from tessera.streaming.cube_stream import cube_report, fold_batch, run_cube_stream


def rows_of(df):
    return [tuple(r) for r in df.collect()]


# ---------------------------------------------------------------------------
# Cube operator


@pytest.mark.parametrize("agg", ["COUNT", "SUM", "AVG", "MIN", "MAX"])
def test_two_phase_equals_direct(spark, sf001, agg):
    lo = read_table(spark, sf001, "lineorder")
    dims = ["lo_orderpriority", "lo_shipmode", "lo_tax"]
    a = cube(lo, dims, "lo_quantity", agg, "two_phase")
    b = cube(lo, dims, "lo_quantity", agg, "direct")
    assert same_rows(rows_of(a), rows_of(b)) == ""


def test_cube_edge_cases(spark):
    # Invented rows: a NULL dimension, a NULL measure and a negative value.
    df = spark.createDataFrame(
        [("a", 1, 5.0), ("a", None, -2.0), (None, 1, None), ("b", 2, 3.0)], "d1 string, d2 int, m double"
    )
    got = {(r["d1"], r["d2"], r["grouping_id"]): r["value"] for r in cube(df, ["d1", "d2"], "m", "MIN").collect()}
    assert got[(None, None, 3)] == -2.0
    assert got[(None, 1, 0)] is None  # the real NULL group has only a NULL measure
    assert got[(None, None, 1)] is None and got[("a", None, 1)] == -2.0
    assert cube(df.where("false"), ["d1"], "m", "SUM").count() == 0
    assert cube(df.where("false"), [], "m", "COUNT").count() == 0
    assert rows_of(cube(df, [], "m", "COUNT")) == [(0, 4)]
    with pytest.raises(ValueError):
        cube(df, ["nope"], "m", "SUM")
    with pytest.raises(ValueError):
        cube(df, ["d1"], "m", "MEDIAN")


def test_text_measure_counts_only_numbers(spark):
    # Invented text measures: numbers with spaces, junk and empty strings.
    df = spark.createDataFrame([("x", " 2 "), ("x", "3.5"), ("x", ""), ("x", "abc"), ("x", None)], "d string, m string")
    got = {r["grouping_id"]: r["value"] for r in cube(df, ["d"], "m", "SUM").collect()}
    assert got == {0: 5.5, 1: 5.5}
    assert {r["value"] for r in cube(df, ["d"], "m", "AVG").collect()} == {2.75}


def test_labels(spark):
    df = spark.createDataFrame([("AIR", "1-URGENT", 1), ("AIR ", None, 2)], "a string, b string, v long")
    labels = rows_of(label_cells(cube(df, ["a", "b"], "v", "SUM", keep_type=True), ["a", "b"]))
    assert ("* , *", 3) in labels and ("AIR  , null", 2) in labels and ("AIR , *", 1) in labels
    assert [lab for lab, _ in labels] == sorted(lab for lab, _ in labels)


def test_incremental_merge_equals_full_cube(spark, sf001, scratch_dir):
    lo = read_table(spark, sf001, "lineorder")
    dims = list(jobs.QUANTITY_DIMS)
    table = VersionedTable(f"{scratch_dir}/cube")
    table.commit(cube_state(lo.where("lo_orderdate < 19970101"), dims, "lo_quantity"))
    merged = jobs.merge_into_stored_cube(table, lo.where("lo_orderdate >= 19970101"), dims, "lo_quantity")
    full = cube_state(lo, dims, "lo_quantity")
    assert same_rows(rows_of(jobs.quantity_cube_report(merged)), rows_of(jobs.quantity_cube_report(full))) == ""


def test_versioned_table_survives_failed_writes(spark, scratch_dir):
    table = VersionedTable(f"{scratch_dir}/t")
    table.commit(spark.range(3), batch_id=4)
    # Made up for the test: data that never got its record, and a record that was never finished.
    spark.range(10).write.parquet(f"{scratch_dir}/t/v1-left-over")
    os.makedirs(f"{scratch_dir}/t/_commits/v1-left-over/_temporary/0")
    assert table.read(spark).count() == 3
    assert [table.commit(spark.range(n)) for n in (5, 6, 7)] == [1, 2, 3]
    assert VersionedTable(table.path).read(spark).count() == 7
    assert table.latest(spark)["batch_id"] == 4
    assert len([f for f in os.listdir(table.path) if f.startswith("v")]) == 3  # two versions and the left-over


@pytest.mark.parametrize("files", [0, 1, 5])
def test_stream_reads_file_and_folder(spark, sf001, scratch_dir, files):
    lo = read_table(spark, sf001, "lineorder")
    if files:
        lo.repartition(files).write.parquet(f"{scratch_dir}/lineorder.parquet")
    got = jobs.lineorder_stream_cube(spark, scratch_dir if files else sf001)
    dims = list(jobs.STREAM_DIMS)
    want = cube_report(cube_state(lo.select(*dims, "lo_revenue"), dims, "lo_revenue"), dims, "revenue")
    assert same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in want.select(*got.columns).collect()]) == ""


@pytest.mark.parametrize("lines", ["a|b\n1|x\n2", "a|b\n1|x|y", "b|a\n1|2"])
def test_delimited_reader_checks_unused_columns(spark, scratch_dir, lines):
    """Deliberately broken files: a short line, a long line, and swapped headers."""
    with open(f"{scratch_dir}/t.tbl", "w") as f:
        f.write(lines + "\n")
    df = read_delimited(spark, f"{scratch_dir}/t.tbl", "a int, b string")
    for use in (df.select("a").collect, df.count):
        with pytest.raises(Exception, match="MALFORMED|CSV header|FAILED_READ"):
            use()


# ---------------------------------------------------------------------------
# Streaming cube


def test_stream_cube_restart_and_replay(spark, sf001, scratch_dir):
    lo = read_table(spark, sf001, "lineorder")
    src = f"{scratch_dir}/landing"
    parts = lo.randomSplit([1.0, 1.0, 1.0], seed=7)
    for i, part in enumerate(parts[:2]):
        part.coalesce(1).write.parquet(f"{scratch_dir}/stage{i}")
    os.makedirs(src)
    for i in range(2):
        (f,) = [p for p in os.listdir(f"{scratch_dir}/stage{i}") if p.endswith(".parquet")]
        os.rename(f"{scratch_dir}/stage{i}/{f}", f"{src}/part{i}.parquet")
    dims = list(jobs.STREAM_DIMS)
    args = (spark, src, lineorder_schema(), dims, "lo_revenue", f"{scratch_dir}/cube", f"{scratch_dir}/ckpt")
    table = run_cube_stream(*args)
    parts[2].coalesce(1).write.parquet(f"{scratch_dir}/stage2")
    (f,) = [p for p in os.listdir(f"{scratch_dir}/stage2") if p.endswith(".parquet")]
    os.rename(f"{scratch_dir}/stage2/{f}", f"{src}/part2.parquet")
    table = run_cube_stream(*args)  # restart from the same checkpoint
    last = table.latest(spark)
    # Replaying an already folded batch changes nothing.
    fold_batch(table, lo.select(*dims, "lo_revenue"), int(last["batch_id"]), dims, "lo_revenue")
    got = cube_report(table.read(spark), dims, "revenue")
    want = cube_report(cube_state(lo.select(*dims, "lo_revenue"), dims, "lo_revenue"), dims, "revenue")
    assert same_rows(rows_of(got), rows_of(want)) == ""
    assert table.latest(spark)["version"] == last["version"]


# ---------------------------------------------------------------------------
# Readers and writers


def test_delimited_reader_fails_on_malformed_lines(spark, scratch_dir):
    header = "|".join(f.name for f in lineorder_schema().fields)
    good = "1|1|2|3|4|19940101|1-URGENT|0|5|100|200|1|99|50|2|19940201|AIR "
    os.makedirs(f"{scratch_dir}/good")
    with open(f"{scratch_dir}/good/a.tbl", "w") as fh:
        fh.write(header + "\n" + good + "\n" + good.replace("1-URGENT", "") + "\n")
    rows = read_delimited(spark, f"{scratch_dir}/good", LINEORDER_DDL).collect()
    assert len(rows) == 2 and rows[0]["lo_shipmode"] == "AIR " and rows[1]["lo_orderpriority"] is None
    for name, line in (("short", good.rsplit("|", 1)[0]), ("text", good.replace("|5|", "|five|"))):
        os.makedirs(f"{scratch_dir}/{name}")
        with open(f"{scratch_dir}/{name}/a.tbl", "w") as fh:
            fh.write(header + "\n" + line + "\n")
        with pytest.raises(Exception):
            read_delimited(spark, f"{scratch_dir}/{name}", LINEORDER_DDL).collect()


def test_name_file_keeps_every_line(spark, scratch_dir):
    os.makedirs(f"{scratch_dir}/n")
    # Invented names: a comma, an inner quote, edge spaces, an empty string and a NULL.
    with open(f"{scratch_dir}/n/names.csv", "w", encoding="utf-8") as fh:
        fh.write('Núñez\n"García, José"\n"say ""hi"""\n" pad "\n""\n\nlast\n')
    got = [r["name"] for r in read_name_file(spark, f"{scratch_dir}/n").collect()]
    assert got == ["Núñez", "García, José", 'say "hi"', " pad ", "", None, "last"]


def test_round_trip(spark, sf001):
    got = rows_of(jobs.result_round_trip(spark, sf001))
    expected = duck(sf001).execute(PRICING_SUMMARY_SQL).fetchall()
    assert same_rows(got, expected) == ""


def test_schema_check(spark, sf001):
    rows = {r["table_name"]: r for r in jobs.order_table_schemas(spark, sf001).collect()}
    assert len(rows) == 8 and all(r["schema_ok"] for r in rows.values())
    with pytest.raises(Exception):
        jobs.order_table_schemas(spark, f"{sf001}/missing")


def test_bound_parameters(spark, sf001):
    got = dict(rows_of(jobs.segment_order_counts(spark, sf001)))
    con = duck(sf001)
    for seg in jobs.SEGMENT_PARAMETERS:
        want = con.execute(
            "SELECT count(*) FROM tpch_orders JOIN tpch_customer ON o_custkey = c_custkey WHERE c_mktsegment = ?",
            [seg],
        ).fetchall()[0][0]
        assert got[seg] == want
    assert got["BUILDING' OR 'a'='a"] == 0


def test_load_job_counts(spark, sf001):
    got = {r["table_name"]: r for r in jobs.order_tables_load(spark, sf001).collect()}
    con = duck(sf001)
    for name, keys in jobs.TABLE_KEYS.items():
        table = f"tpch_{name}"
        read, distinct = con.execute(f"SELECT count(*), (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) FROM {table}").fetchall()[0]
        k = ", ".join(keys)
        conflicts = con.execute(
            f"SELECT count(*) FROM (SELECT DISTINCT * FROM {table}) WHERE ({k}) IN "
            f"(SELECT {k} FROM (SELECT DISTINCT * FROM {table}) GROUP BY {k} HAVING count(*) > 1)"
        ).fetchall()[0][0]
        r = got[table]
        assert (r["rows_read"], r["repeats_dropped"]) == (read, read - distinct)
        assert r["rows_quarantined"] >= conflicts
        assert r["rows_written"] == r["rows_read"] - r["repeats_dropped"] - r["rows_quarantined"]
    # Re-sent lines (same order and line number, other values) are quarantined.
    assert got["tpch_lineitem"]["rows_quarantined"] > 0


def test_compare_results(spark):
    # Invented result tables: one changed value, one value within tolerance, one missing row.
    left = spark.createDataFrame([("a", 1.0, 10), ("b", 2.0, 20), ("c", None, 30)], "k string, x double, n long")
    right = spark.createDataFrame([("a", 1.05, 10), ("b", 2.5, 20), ("d", 1.0, 1)], "k string, x double, n long")
    from tessera.operators.compare import compare_results

    diffs = {(r["k"], r["column"], r["presence"]) for r in compare_results(left, right, ["k"], {"x": ("rel", 0.1)}).collect()}
    assert ("a", "x", "both") not in diffs and ("b", "x", "both") in diffs
    assert ("c", "x", "left_only") in diffs and ("d", "n", "right_only") in diffs
    assert ("b", "n", "both") not in diffs


def test_order_lines_are_shuffled_once_to_be_checked(spark, sf001):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        checked = jobs.checked_rows(load_tpch(spark, sf001), "lineitem")
        plan = checked._jdf.queryExecution().executedPlan().toString().splitlines()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    (scan,) = [i for i, line in enumerate(plan) if "FileScan" in line and "l_comment" in line.split("Batched")[0]]
    depth, above = len(plan[scan]), []
    for line in reversed(plan[: scan + 1]):
        indent = len(line) - len(line.lstrip(" :+-"))
        if indent < depth:
            depth, above = indent, [*above, line.lstrip(" :+-")]
    assert sum(node.startswith("Exchange") for node in above) == 1


def test_rules_of_rows_that_share_an_order(spark, sf0001):
    raw = {name: df.limit(0) for name, df in load_tpch(spark, sf0001).items()}
    made_up = lambda name, **values: raw[name].sparkSession.range(1).select(
        *[F.lit(values.get(f.name)).cast(f.dataType).alias(f.name) for f in raw[name].schema]
    )
    line = lambda number, part, **more: made_up("lineitem", l_orderkey=1, l_linenumber=number, l_partkey=part, l_suppkey=1, **more)
    raw["orders"] = made_up("orders", o_orderkey=1)
    raw["partsupp"] = made_up("partsupp", ps_partkey=1, ps_suppkey=1)
    raw["lineitem"] = reduce(
        DataFrame.unionByName,
        [line(1, 1), line(1, 1), line(2, 1), line(2, 2), line(3, 2), line(4, None), line(None, 1), line(None, 1, l_tax=1)],
    )
    found = jobs.checked_rows(raw, "lineitem").select("l_linenumber", "l_partkey", "l_tax", "_copies", "rule").collect()
    assert sorted((r["l_linenumber"] or 0, r["l_partkey"] or 0, r["_copies"], r["rule"]) for r in found) == [
        (0, 1, 1, ""), (0, 1, 1, ""), (1, 1, 2, ""), (2, 1, 1, "conflicting_key"),
        (2, 2, 1, "conflicting_key,missing_partsupp"), (3, 2, 1, "missing_partsupp"), (4, 0, 1, "missing_partsupp"),
    ]
