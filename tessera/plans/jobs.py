"""Batch jobs: read inputs with declared schemas, do the work on Spark, write tables.

Every job writes its outputs under a location it is given (or a new folder
under the session's shared checkpoint folder) and returns the written table
or a summary of what it wrote.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.exprs import revenue
from tessera.operators.cube import FUNCTIONS, cube, cube_state, label_column, merge_cube_state
from tessera.plans import approximate as ap
from tessera.plans import workload as w
from tessera.plans.sql import run_sql
from tessera.sources.schemas import TPCH_TABLES, ddl_schema, lineorder_schema, tpch_schema
from tessera.sources.storage import VersionedTable, new_work_dir
from tessera.sources.tables import (
    TPCH_PREFIX,
    check_tpch_schemas,
    load_tpch,
    read_quoted,
    read_result,
    table_path,
    write_result,
)
from tessera.streaming.cube_stream import cube_report, run_cube_stream
from tessera.streaming.sample_stream import run_sample_stream, weighted_sample

# ---------------------------------------------------------------------------
# Cube job


def cube_job(
    spark: SparkSession,
    input_path: str,
    dims: Sequence[str],
    measure: str,
    agg: str,
    output_path: str,
    strategy: str = "two_phase",
    schema: T.StructType | str | None = None,
    fmt: str = "parquet",
    sep: str = "|",
) -> DataFrame:
    """Cube one aggregate of one measure over ``dims`` of a stored table and write labelled cells.

    ``schema`` declares the table's columns (by default those of lineorder). The
    request is checked against it before any data is read: unknown dimensions,
    measure or function raise ``ValueError``. ``fmt`` is ``parquet``, or
    ``delimited`` for text as :func:`read_quoted` takes it, with ``sep`` between fields.
    """
    schema = lineorder_schema() if schema is None else ddl_schema(schema) if isinstance(schema, str) else schema
    names = set(schema.fieldNames())
    unknown = [c for c in [*dims, measure] if c not in names]
    if unknown:
        raise ValueError(f"unknown columns {unknown}")
    if agg.upper() not in FUNCTIONS:
        raise ValueError(f"unknown aggregate function {agg!r}; expected one of {FUNCTIONS}")
    if fmt not in ("parquet", "delimited"):
        raise ValueError(f"unknown format {fmt!r}")
    rows = spark.read.schema(schema).parquet(input_path) if fmt == "parquet" else read_quoted(spark, input_path, schema, sep)
    cells = cube(rows, dims, measure, agg, strategy)
    out = cells.select(*dims, "grouping_id", label_column(dims).alias("label"), F.col("value").cast("double"))
    out.write.mode("errorifexists").parquet(output_path)
    return spark.read.parquet(output_path)


def lineorder_cube_job(spark: SparkSession, root: str) -> DataFrame:
    """SUM of quantity over supplier, ship mode, order date and supply cost, written as labelled cells.

    These four dimensions are close to a key of the table, so the direct
    strategy is used: a first aggregation would shuffle and remove little.
    """
    out = new_work_dir(spark, "cube")
    return cube_job(
        spark,
        table_path(root, "lineorder"),
        ["lo_suppkey", "lo_shipmode", "lo_orderdate", "lo_supplycost"],
        "lo_quantity",
        "SUM",
        out,
        strategy="direct",
    )


# ---------------------------------------------------------------------------
# Incremental cube merge

QUANTITY_DIMS = ("lo_orderpriority", "lo_discount")


def merge_into_stored_cube(table: VersionedTable, new_rows: DataFrame, dims: Sequence[str], measure: str) -> DataFrame:
    """Upsert the cube of ``new_rows`` into a stored cube state; returns the new stored state.

    The new version becomes visible only after it is fully written, so a
    failure leaves the stored cube as it was.
    """
    spark = new_rows.sparkSession
    stored = table.read(spark)
    delta = cube_state(new_rows, dims, measure)
    merged = delta if stored is None else merge_cube_state(stored, delta, dims)
    table.commit(merged)
    return table.read(spark)


def quantity_cube_report(state: DataFrame, dims: Sequence[str] = QUANTITY_DIMS) -> DataFrame:
    """``dims, grouping_id, rows, n_quantity, sum/min/max/avg_quantity`` from a cube state of quantity."""
    return state.select(
        *dims,
        "grouping_id",
        F.col("rows").cast("bigint"),
        F.col("n_measure").cast("bigint").alias("n_quantity"),
        F.col("sum_measure").cast("bigint").alias("sum_quantity"),
        F.col("min_measure").cast("int").alias("min_quantity"),
        F.col("max_measure").cast("int").alias("max_quantity"),
        F.try_divide(F.col("sum_measure").cast("double"), F.col("n_measure")).alias("avg_quantity"),
    )


# ---------------------------------------------------------------------------
# Streaming cube

STREAM_DIMS = ("lo_orderpriority", "lo_shipmode")


def lineorder_stream_cube(spark: SparkSession, root: str) -> DataFrame:
    """Revenue cube over priority and ship mode, kept by a stream over the files of the lineorder table in ``root``."""
    work = new_work_dir(spark, "cube-stream")
    table = run_cube_stream(
        spark,
        # As a pattern, the path may name a single file or a folder of part files.
        f"{table_path(root, 'lineorder')}*",
        lineorder_schema(),
        STREAM_DIMS,
        "lo_revenue",
        f"{work}/cube",
        f"{work}/checkpoint",
    )
    return cube_report(table.read(spark), STREAM_DIMS, "revenue")


# ---------------------------------------------------------------------------
# Loading the order tables

TABLE_KEYS: dict[str, tuple[str, ...]] = {
    "region": ("r_regionkey",),
    "nation": ("n_nationkey",),
    "supplier": ("s_suppkey",),
    "part": ("p_partkey",),
    "partsupp": ("ps_partkey", "ps_suppkey"),
    "customer": ("c_custkey",),
    "orders": ("o_orderkey",),
    "lineitem": ("l_orderkey", "l_linenumber"),
}

# table -> (referenced table, referencing columns, referenced key columns)
TABLE_REFERENCES: dict[str, tuple[tuple[str, tuple[str, ...], tuple[str, ...]], ...]] = {
    "nation": (("region", ("n_regionkey",), ("r_regionkey",)),),
    "supplier": (("nation", ("s_nationkey",), ("n_nationkey",)),),
    "customer": (("nation", ("c_nationkey",), ("n_nationkey",)),),
    "partsupp": (("part", ("ps_partkey",), ("p_partkey",)), ("supplier", ("ps_suppkey",), ("s_suppkey",))),
    "orders": (("customer", ("o_custkey",), ("c_custkey",)),),
    "lineitem": (
        ("orders", ("l_orderkey",), ("o_orderkey",)),
        ("partsupp", ("l_partkey", "l_suppkey"), ("ps_partkey", "ps_suppkey")),
    ),
}


def _read_declared(spark: SparkSession, root: str, name: str, prefix: str) -> DataFrame:
    return spark.read.schema(tpch_schema(name)).parquet(table_path(root, prefix + name))


def _place(key: str) -> Column:
    """Where rows of one key meet: every step of a table's check is dealt out by it, so its rows are shuffled once."""
    return F.xxhash64(key).alias("_place")


def _rows_with_versions(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Distinct rows with ``_place``, their ``_copies`` and how many ``_versions`` their key has; a null in a key conflicts with nothing."""
    rows = df.select("*", _place(keys[0])).repartition("_place")
    rows = rows.groupBy("_place", *df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    complete = F.lit(True)
    for key in keys:
        complete = complete & F.col(key).isNotNull()
    return rows.withColumn("_versions", F.when(complete, F.count(F.lit(1)).over(Window.partitionBy("_place", *keys))))


def _reference(columns: Sequence[str]) -> Column:
    return F.struct(*[F.col(c).alias(f"r{i}") for i, c in enumerate(columns)])


def _missing_references(df: DataFrame, key: str, fk: Sequence[str], parent: DataFrame, pk: Sequence[str], alias: str) -> DataFrame:
    """Per ``_place``, the references of ``df`` that match no key of ``parent``; only keys are shuffled for it."""
    child = df.select(_place(key), *[F.col(c).alias(f"_fk{i}") for i, c in enumerate(fk)])
    known = parent.select(*[F.col(c).alias(f"_fk{i}") for i, c in enumerate(pk)])
    names = [f"_fk{i}" for i in range(len(fk))]
    return child.join(known, names, "left_anti").groupBy("_place").agg(F.collect_set(_reference(names)).alias(alias))


def checked_rows(raw: Mapping[str, DataFrame], name: str) -> DataFrame:
    """The distinct rows of a raw table with their ``_copies`` and the ``rule`` they break, empty for clean rows."""
    df, keys = raw[name], TABLE_KEYS[name]
    flagged = _rows_with_versions(df, keys)
    rules = [F.when(F.col("_versions") > 1, F.lit("conflicting_key"))]
    for ref_table, fk, pk in TABLE_REFERENCES.get(name, ()):
        missing = f"_missing_{ref_table}"
        flagged = flagged.join(_missing_references(df, keys[0], fk, raw[ref_table], pk, missing), "_place", "left")
        rules.append(F.when(F.array_contains(missing, _reference(fk)), F.lit(f"missing_{ref_table}")))
    return flagged.select(*df.columns, "_copies", F.concat_ws(",", *rules).alias("rule"))


def load_order_tables(spark: SparkSession, root: str, out_dir: str, prefix: str = TPCH_PREFIX) -> DataFrame:
    """Clean the raw order tables into ``<out_dir>/clean/<table>`` and ``<out_dir>/quarantine/<table>``.

    Per table: exact repeats are kept once; every version of a key that also
    occurs with other values is quarantined (``conflicting_key``); a row whose
    reference matches no key of the referenced raw table is quarantined
    (``missing_<table>``). Nothing else is judged. Returns one row per table:
    ``table_name, rows_read, repeats_dropped, rows_quarantined, rows_written``.
    """
    raw = {name: _read_declared(spark, root, name, prefix) for name in TPCH_TABLES}
    summary = []
    for name in TPCH_TABLES:
        cols = raw[name].columns
        flagged = checked_rows(raw, name)
        staged = f"{out_dir}/staged/{name}"
        flagged.write.mode("errorifexists").parquet(staged)
        staged_df = spark.read.parquet(staged)
        clean = staged_df.where(F.col("rule") == "")
        clean.select(*cols).write.mode("errorifexists").parquet(f"{out_dir}/clean/{name}")
        staged_df.where(F.col("rule") != "").select(*cols, "rule").write.mode("errorifexists").parquet(
            f"{out_dir}/quarantine/{name}"
        )
        counts = staged_df.agg(
            F.sum("_copies").alias("rows_read"),
            F.sum(F.col("_copies") - 1).alias("repeats_dropped"),
            F.count_if(F.col("rule") != "").alias("rows_quarantined"),
        ).collect()[0]
        read, dropped, quarantined = (int(counts[k] or 0) for k in ("rows_read", "repeats_dropped", "rows_quarantined"))
        summary.append((prefix + name, read, dropped, quarantined, read - dropped - quarantined))
    return spark.createDataFrame(
        summary,
        "table_name string, rows_read bigint, repeats_dropped bigint, rows_quarantined bigint, rows_written bigint",
    )


def order_tables_load(spark: SparkSession, root: str) -> DataFrame:
    """Run :func:`load_order_tables` into a new shared folder and report the counts."""
    return load_order_tables(spark, root, new_work_dir(spark, "load"))


def order_table_schemas(spark: SparkSession, root: str) -> DataFrame:
    """Row count, column count and schema check of each stored order table."""
    return check_tpch_schemas(spark, root)


# ---------------------------------------------------------------------------
# Result round trip

PRICING_SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("l_returnflag", T.StringType()),
        T.StructField("l_linestatus", T.StringType()),
        *[
            T.StructField(c, T.DoubleType())
            for c in (
                "sum_qty",
                "sum_base_price",
                "sum_disc_price",
                "sum_charge",
                "avg_qty",
                "avg_price",
                "avg_disc",
            )
        ],
        T.StructField("count_order", T.LongType()),
    ]
)


def result_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Write the pricing summary as header CSV and as Parquet, read both back and check they agree.

    Returns the rows read from the CSV copy; raises if either copy differs
    from the other.
    """
    work = new_work_dir(spark, "roundtrip")
    result = w.pricing_summary(load_tpch(spark, root, ["lineitem"]))
    write_result(result, f"{work}/csv", "csv")
    write_result(result, f"{work}/parquet", "parquet")
    from_csv = read_result(spark, f"{work}/csv", PRICING_SUMMARY_SCHEMA, "csv")
    from_parquet = read_result(spark, f"{work}/parquet", PRICING_SUMMARY_SCHEMA, "parquet")
    if from_csv.exceptAll(from_parquet).count() or from_parquet.exceptAll(from_csv).count():
        raise RuntimeError("the CSV and Parquet copies of the result differ")
    return from_csv


# ---------------------------------------------------------------------------
# Bound parameters

SEGMENT_ORDER_COUNT_SQL = """
SELECT p.segment, coalesce(m.orders, 0) AS orders
FROM (SELECT explode(:segments) AS segment) p
LEFT JOIN (
    SELECT c.c_mktsegment AS segment, count(*) AS orders
    FROM {orders} o JOIN {customer} c ON o.o_custkey = c.c_custkey
    WHERE array_contains(:segments, c.c_mktsegment)
    GROUP BY c.c_mktsegment
) m ON p.segment = m.segment
"""


def orders_per_segment(spark: SparkSession, tables, segments: Sequence[str]) -> DataFrame:
    """Orders (rows as stored) per requested market segment, the segments bound as a parameter.

    The values travel as one bound array literal, never as query text, so a
    value like ``x' OR 'a'='a`` is just a string that matches nothing.
    """
    return run_sql(
        spark,
        SEGMENT_ORDER_COUNT_SQL,
        {"orders": tables["orders"], "customer": tables["customer"]},
        {"segments": list(segments)},
    ).select("segment", F.col("orders").cast("bigint"))


# Parameter values of the segment report: exact, lower-cased, trailing space and
# a value shaped like an injection attempt.
SEGMENT_PARAMETERS = ("BUILDING", "building", "BUILDING ", "BUILDING' OR 'a'='a")


def segment_order_counts(spark: SparkSession, root: str) -> DataFrame:
    return orders_per_segment(spark, load_tpch(spark, root, ["customer", "orders"]), SEGMENT_PARAMETERS)


# ---------------------------------------------------------------------------
# Sampling jobs


def sample_build_job(spark: SparkSession, root: str) -> DataFrame:
    """Plan, build and store one stratified sample per workload column set, with a catalog."""
    out_dir = new_work_dir(spark, "samples")
    lines = load_tpch(spark, root, ["lineitem"])["lineitem"]
    return ap.build_samples(lines, out_dir)


def workload_run_job(spark: SparkSession, root: str) -> DataFrame:
    """Run every workload query, on its sample when usable, write each result, and list what was written."""
    store = ap.fresh_store(spark, root)
    tables = load_tpch(spark, root)
    out_dir = new_work_dir(spark, "workload")
    rows = []
    for q in ap.WORKLOAD_QUERIES:
        result = ap.answer(store, tables, q)
        path = f"{out_dir}/q{q:02d}"
        result.write.mode("errorifexists").parquet(path)
        written = spark.read.parquet(path)
        source = written.select("source").limit(1).collect()
        rows.append((q, source[0]["source"] if source else "full", written.count(), path))
    return spark.createDataFrame(rows, "query int, source string, rows bigint, path string")


def _exact_groups(tables, query: int) -> tuple[DataFrame, list[str], dict[str, str]]:
    """Exact per-group totals matching an approximate query's estimates (no top-k cut)."""
    rev = revenue()
    if query == 1:
        li = tables["lineitem"].where(F.col("l_shipdate") <= F.lit(dt.date(1998, 9, 2)))
        keys = ["l_returnflag", "l_linestatus"]
        exact = li.groupBy(*keys).agg(
            F.sum("l_quantity").cast("double").alias("sum_qty"),
            F.sum("l_extendedprice").cast("double").alias("sum_base_price"),
            F.sum(rev).cast("double").alias("sum_disc_price"),
            F.count(F.lit(1)).cast("double").alias("count_order"),
        )
        cols = {c: f"{c}_se" for c in ("sum_qty", "sum_base_price", "sum_disc_price", "count_order")}
        return exact, keys, cols
    builders = {
        3: (w.shipping_priority_lines, list(w.SHIPPING_PRIORITY_GROUP)),
        7: (w.volume_shipping_lines, list(w.VOLUME_SHIPPING_GROUP)),
        10: (w.returned_item_lines, list(w.RETURNED_ITEM_GROUP)),
    }
    build, keys = builders[query]
    exact = build(tables).groupBy(*keys).agg(F.sum(rev).cast("double").alias("revenue"))
    return exact, keys, {"revenue": "revenue_se"}


def approx_accuracy_job(spark: SparkSession, root: str) -> DataFrame:
    """For each sampled query, compare estimates with exact answers per group and column.

    Returns ``query, source, group_key, column, estimate, exact, abs_error,
    rel_error, std_error, within_4se``.
    """
    store = ap.fresh_store(spark, root, queries=ap.SAMPLED_QUERIES)
    tables = load_tpch(spark, root)
    reports = []
    for q in ap.SAMPLED_QUERIES:
        approx = ap.answer(store, tables, q)
        exact, keys, cols = _exact_groups(tables, q)
        joined = approx.alias("a").join(
            exact.alias("e"), [F.col(f"a.{k}").eqNullSafe(F.col(f"e.{k}")) for k in keys], "left"
        )
        for col, se in cols.items():
            est, ex, err = F.col(f"a.{col}"), F.col(f"e.{col}"), F.col(f"a.{se}")
            reports.append(
                joined.select(
                    F.lit(q).alias("query"),
                    F.col("a.source").alias("source"),
                    F.concat_ws("|", *[F.coalesce(F.col(f"a.{k}").cast("string"), F.lit("null")) for k in keys]).alias(
                        "group_key"
                    ),
                    F.lit(col).alias("column"),
                    est.alias("estimate"),
                    ex.alias("exact"),
                    F.abs(est - ex).alias("abs_error"),
                    F.try_divide(F.abs(est - ex), F.abs(ex)).alias("rel_error"),
                    err.alias("std_error"),
                    (F.abs(est - F.coalesce(ex, F.lit(0.0))) <= F.lit(4.0) * err + F.lit(1e-6)).alias("within_4se"),
                )
            )
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out


# Reference SQL of the segment report, with the four values written out.
SEGMENT_ORDER_COUNT_REFERENCE_SQL = """
SELECT p.segment, CAST(count(o.o_orderkey) AS BIGINT) AS orders
FROM (VALUES ('BUILDING'), ('building'), ('BUILDING '), ('BUILDING'' OR ''a''=''a')) p(segment)
LEFT JOIN tpch_customer c ON c.c_mktsegment = p.segment
LEFT JOIN tpch_orders o ON o.o_custkey = c.c_custkey
GROUP BY p.segment
"""


def sample_group_coverage(spark: SparkSession, root: str) -> DataFrame:
    """For each sampled query, how many of the exact answer's groups the sampled answer contains.

    Top-k queries are compared on all their groups, before the cut. Returns
    ``query, source, exact_groups, sampled_groups, covered_groups, coverage``.
    """
    store = ap.fresh_store(spark, root, queries=ap.SAMPLED_QUERIES)
    tables = load_tpch(spark, root)
    rows = []
    for q in ap.SAMPLED_QUERIES:
        exact, keys, _ = _exact_groups(tables, q)
        sample, _ = store.sample_for(q)
        source = "sample" if sample is not None else "full"
        sampled_tables = dict(tables)
        if sample is not None:
            sampled_tables["lineitem"] = sample
        sampled, _, _ = _exact_groups(sampled_tables, q)
        exact_keys = exact.select(*keys).distinct()
        sampled_keys = sampled.select(*keys).distinct()
        cond = F.lit(True)
        for k in keys:
            cond = cond & exact_keys[k].eqNullSafe(sampled_keys[k])
        counts = exact_keys.agg(F.count(F.lit(1)).alias("n")).collect()[0]["n"]
        covered = exact_keys.join(sampled_keys, cond, "left_semi").count()
        rows.append((q, source, int(counts), int(sampled_keys.count()), int(covered)))
    out = spark.createDataFrame(
        rows, "query int, source string, exact_groups bigint, sampled_groups bigint, covered_groups bigint"
    )
    return out.withColumn("coverage", F.try_divide(F.col("covered_groups").cast("double"), F.col("exact_groups")))


# ---------------------------------------------------------------------------
# A sample kept by a stream

SAMPLE_STREAM_STRATA = ("l_returnflag", "l_linestatus", "l_shipmode")
SAMPLE_STREAM_SIZE = 200


def line_stream_sample(spark: SparkSession, root: str) -> DataFrame:
    """200 order lines per return flag, line status and ship mode, kept by a stream over the files in ``root``."""
    work = new_work_dir(spark, "sample-stream")
    table = run_sample_stream(
        spark,
        f"{table_path(root, 'tpch_lineitem')}*",
        tpch_schema("lineitem"),
        SAMPLE_STREAM_STRATA,
        SAMPLE_STREAM_SIZE,
        f"{work}/sample",
        f"{work}/checkpoint",
    )
    return weighted_sample(table.read(spark), SAMPLE_STREAM_STRATA)
