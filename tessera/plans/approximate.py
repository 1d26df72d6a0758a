"""Sample building and approximate answers for the order-analytics workload.

Samples are built once per query column set (the columns a query filters,
groups or joins the fact table on), sized to a relative-error target for the
mean extended price under one storage budget shared by all sets, written as
Parquet with a catalog, and then used in place of ``lineitem`` by the queries
they cover. Queries whose answers filter on aggregates (11, 17, 18, 20) or
that have no usable sample read the full tables; which table answered is
always reported.

Top-k queries (3, 10) answered from a sample rank estimated revenues, so they
can pick different orders or customers than the exact answer near the cut.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.exprs import revenue
from tessera.operators.approx import exact_totals, weighted_totals, with_row_ids
from tessera.operators.compare import compare_results
from tessera.operators.sampling import (
    ROW_ID,
    SAMPLE_ROWS,
    STRATUM,
    STRATUM_ROWS,
    allocate,
    budget_rows,
    estimate_mean,
    plan_samples,
    size_for_error,
    strata_stats,
    stratified_sample,
    uniform_sample,
    z_value,
)
from tessera.plans import workload as w
from tessera.sources.storage import new_work_dir
from tessera.sources.tables import load_tpch, read_table

MEASURE = "l_extendedprice"
SEED = 100
BUDGET_BYTES = 100_000_000
ERROR_TARGET = 0.1
CONFIDENCE = 0.95

# Query column sets in priority order: (workload query, fact-table columns).
QUERY_COLUMN_SETS: tuple[tuple[int, tuple[str, ...]], ...] = (
    (1, ("l_returnflag", "l_linestatus", "l_shipdate")),
    (3, ("l_orderkey", "l_shipdate")),
    (5, ("l_orderkey", "l_suppkey")),
    (7, ("l_shipdate",)),
    (10, ("l_orderkey", "l_returnflag")),
)

# Queries that may be answered from their sample; 5 always reads the full tables.
SAMPLED_QUERIES = (1, 3, 7, 10)
WORKLOAD_QUERIES = (1, 3, 5, 6, 7, 9, 10, 11, 12, 17, 18, 19, 20)

SAMPLE_META = (STRATUM, STRATUM_ROWS, SAMPLE_ROWS, ROW_ID)


# ---------------------------------------------------------------------------
# Building and finding samples


def sample_catalog(
    lineitem: DataFrame,
    budget_bytes: int = BUDGET_BYTES,
    target: float = ERROR_TARGET,
    through_query: int | None = None,
) -> DataFrame:
    """Per column set: strata, chosen size, predicted error and whether it fits the remaining budget.

    Sets are decided in priority order, and a set's decision depends only on
    the sets before it, so ``through_query`` stops planning after that query's
    set when only its sample is needed.
    """
    sets = list(QUERY_COLUMN_SETS)
    if through_query is not None:
        last = [q for q, _ in sets].index(through_query)
        sets = sets[: last + 1]
    return plan_samples(lineitem, sets, MEASURE, budget_bytes, target, CONFIDENCE)


def build_samples(
    lineitem: DataFrame,
    out_dir: str,
    catalog: DataFrame | None = None,
    queries: Sequence[int] | None = None,
    seed: int = SEED,
) -> DataFrame:
    """Write each usable sample to ``<out_dir>/sample_q<query>`` and the catalog to ``<out_dir>/catalog``.

    ``queries`` limits which usable samples are written (all by default), and the
    catalog then ends with the last of them. A fingerprint of the order lines goes
    with it. Returns the stored catalog.
    """
    spark = lineitem.sparkSession
    if catalog is None:
        through = max(queries) if queries else None
        catalog = sample_catalog(lineitem, through_query=through)
    entries = catalog.collect()
    for e in entries:
        if not e["usable"] or (queries is not None and e["query"] not in queries):
            continue
        cols = e["qcs"].split(",")
        sample = stratified_sample(lineitem, cols, MEASURE, int(e["requested_rows"]), seed)
        sample.withColumn(ROW_ID, F.monotonically_increasing_id()).write.mode("errorifexists").parquet(
            f"{out_dir}/sample_q{e['query']}"
        )
    written = [(e["query"], f"{out_dir}/sample_q{e['query']}") for e in entries]
    paths = spark.createDataFrame(written, "query int, path string")
    fingerprints(lineitem).write.mode("errorifexists").parquet(f"{out_dir}/fingerprint")
    catalog.join(paths, "query").write.mode("errorifexists").parquet(f"{out_dir}/catalog")
    return spark.read.parquet(f"{out_dir}/catalog")


def file_fingerprint(table: DataFrame) -> DataFrame:
    """One row ``files`` that changes whenever a file of the table is replaced, from file names, sizes and times alone."""
    files = table.select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
    return files.agg(F.concat_ws("-", F.count(F.lit(1)), F.bit_xor(F.xxhash64(*files.columns))).alias("files"))


def content_fingerprint(table: DataFrame) -> DataFrame:
    """One row ``content`` that depends on the rows and their number, not on their order or files."""
    row = F.xxhash64(*[F.col(c) for c in sorted(table.columns)])
    total = F.sum(row.cast("decimal(20,0)"))
    return table.agg(F.concat_ws("-", F.count(F.lit(1)), F.bit_xor(row), total).alias("content"))


def fingerprints(table: DataFrame) -> DataFrame:
    return file_fingerprint(table).join(content_fingerprint(table))


class StaleSamplesError(RuntimeError):
    """The order lines are not those that the stored samples were drawn from."""


class SampleStore:
    """Samples written by :func:`build_samples`, looked up by query number.

    With ``lineitem``, a store whose order lines have changed is refused. Its rows
    are read only if its files are not those seen before.
    """

    def __init__(self, spark: SparkSession, out_dir: str, lineitem: DataFrame | None = None):
        self.spark = spark
        self.out_dir = out_dir
        if lineitem is not None:
            known = spark.read.parquet(f"{out_dir}/fingerprint").first()
            if file_fingerprint(lineitem).first()["files"] != known["files"]:
                if content_fingerprint(lineitem).first()["content"] != known["content"]:
                    raise StaleSamplesError(f"the order lines have changed since the samples in {out_dir} were drawn")
        self.entries = {r["query"]: r.asDict() for r in spark.read.parquet(f"{out_dir}/catalog").collect()}

    def sample_for(self, query: int) -> tuple[DataFrame | None, str | None]:
        """The covering sample and its column set, or ``(None, None)`` when the full table must answer."""
        e = self.entries.get(query)
        if query not in SAMPLED_QUERIES or e is None or not e["usable"]:
            return None, None
        return self.spark.read.parquet(e["path"]), e["qcs"]

    def source_table(self) -> DataFrame:
        """For each workload query, whether it reads its sample or the full tables, and which column set."""
        rows = []
        for q in WORKLOAD_QUERIES:
            e = self.entries.get(q)
            sampled = q in SAMPLED_QUERIES and e is not None and e["usable"]
            rows.append((q, "sample" if sampled else "full", e["qcs"] if sampled else None))
        return self.spark.createDataFrame(rows, "query int, source string, qcs string")


def fresh_store(spark: SparkSession, root: str, queries: Sequence[int] | None = None) -> SampleStore:
    """Plan and write samples of ``root``'s order lines into a new shared folder."""
    out_dir = new_work_dir(spark, "samples")
    build_samples(read_table(spark, root, "tpch_lineitem"), out_dir, queries=queries)
    return SampleStore(spark, out_dir)


# ---------------------------------------------------------------------------
# Approximate workload queries


def _fact(t: Mapping[str, DataFrame], sample: DataFrame | None) -> tuple[dict, str, object, tuple[str, ...]]:
    """Tables with the fact table swapped for its sample, the answer's source, the totals function and sample columns.

    Without a sample the full tables answer with plain exact aggregation.
    """
    tables = dict(t)
    if sample is None:
        return tables, "full", exact_totals, ()
    tables["lineitem"] = with_row_ids(sample)
    return tables, "sample", weighted_totals, SAMPLE_META


def approx_pricing_summary(t: Mapping[str, DataFrame], sample: DataFrame | None, days: int = 90) -> DataFrame:
    """Pricing summary from the sample: weighted sums and counts with standard errors."""
    tables, source, totals, _ = _fact(t, sample)
    cutoff = dt.date(1998, 12, 1) - dt.timedelta(days=int(days))
    li = tables["lineitem"].where(F.col("l_shipdate") <= F.lit(cutoff))
    est = totals(
        li,
        ["l_returnflag", "l_linestatus"],
        {
            "sum_qty": F.col("l_quantity"),
            "sum_base_price": F.col("l_extendedprice"),
            "sum_disc_price": revenue(),
            "count_order": F.lit(1),
        },
    )
    return est.select(
        "l_returnflag",
        "l_linestatus",
        "sum_qty",
        "sum_qty_se",
        "sum_base_price",
        "sum_base_price_se",
        "sum_disc_price",
        "sum_disc_price_se",
        F.try_divide(F.col("sum_qty"), F.col("count_order")).alias("avg_qty"),
        F.try_divide(F.col("sum_base_price"), F.col("count_order")).alias("avg_price"),
        "count_order",
        "count_order_se",
        F.lit(source).alias("source"),
    ).orderBy("l_returnflag", "l_linestatus")


def approx_shipping_priority(t: Mapping[str, DataFrame], sample: DataFrame | None, **parameters) -> DataFrame:
    """Ten orders with the highest estimated revenue, with standard errors."""
    tables, source, totals, keep = _fact(t, sample)
    rows = w.shipping_priority_lines(tables, keep=keep, **parameters)
    est = totals(rows, w.SHIPPING_PRIORITY_GROUP, {"revenue": revenue()})
    return (
        est.orderBy(F.col("revenue").desc_nulls_last(), "o_orderdate", "l_orderkey")
        .limit(10)
        .select("l_orderkey", "revenue", "revenue_se", "o_orderdate", "o_shippriority", F.lit(source).alias("source"))
    )


def approx_local_supplier_volume(t: Mapping[str, DataFrame], **parameters) -> DataFrame:
    """Local-supplier revenue per nation; always from the full tables, so exact."""
    return w.local_supplier_volume(t, **parameters).withColumn("source", F.lit("full"))


def approx_volume_shipping(t: Mapping[str, DataFrame], sample: DataFrame | None, **parameters) -> DataFrame:
    """Shipping volume between two nations per direction and year, with standard errors."""
    tables, source, totals, keep = _fact(t, sample)
    rows = w.volume_shipping_lines(tables, keep=keep, **parameters)
    est = totals(rows, w.VOLUME_SHIPPING_GROUP, {"revenue": revenue()})
    return est.select(*w.VOLUME_SHIPPING_GROUP, "revenue", "revenue_se", F.lit(source).alias("source")).orderBy(
        *w.VOLUME_SHIPPING_GROUP
    )


def approx_returned_item_reporting(t: Mapping[str, DataFrame], sample: DataFrame | None, **parameters) -> DataFrame:
    """Twenty customers with the highest estimated returned revenue, with standard errors."""
    tables, source, totals, keep = _fact(t, sample)
    rows = w.returned_item_lines(tables, keep=keep, **parameters)
    est = totals(rows, w.RETURNED_ITEM_GROUP, {"revenue": revenue()})
    return (
        est.orderBy(F.col("revenue").desc_nulls_last(), "c_custkey")
        .limit(20)
        .select(
            "c_custkey",
            "c_name",
            "revenue",
            "revenue_se",
            F.col("c_acctbal").cast("double"),
            "n_name",
            "c_address",
            "c_phone",
            "c_comment",
            F.lit(source).alias("source"),
        )
    )


APPROX_QUERIES = {
    1: approx_pricing_summary,
    3: approx_shipping_priority,
    7: approx_volume_shipping,
    10: approx_returned_item_reporting,
}


def answer(store: SampleStore, t: Mapping[str, DataFrame], query: int, **parameters) -> DataFrame:
    """Answer one workload query from its sample when usable, else from the full tables.

    ``parameters`` are those of the query in :mod:`tessera.plans.workload`.
    Shipping volumes rest on few sampled lines per group, whose standard errors
    can't be trusted; if one group's error exceeds the target, the full tables answer.
    """
    if query in APPROX_QUERIES:
        sample, _ = store.sample_for(query)
        found = APPROX_QUERIES[query](t, sample, **parameters)
        if query == 7 and sample is not None:
            wide = z_value(CONFIDENCE) * F.col("revenue_se") > ERROR_TARGET * F.abs("revenue")
            if not found.where(wide).isEmpty():
                return APPROX_QUERIES[query](t, None, **parameters)
        return found
    return w.WORKLOAD[query](t, **parameters).withColumn("source", F.lit("full"))


# ---------------------------------------------------------------------------
# (spark, root) reports


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return load_tpch(spark, root, ["lineitem"])["lineitem"]


def uniform_line_sample(spark: SparkSession, root: str) -> DataFrame:
    """A repeatable 15% Bernoulli sample of order lines (seed 100), all columns unchanged."""
    return uniform_sample(_lines(spark, root), 0.15, SEED)


def price_strata_stats(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, population deviation and sample variance of extended price per (flag, status, ship date)."""
    strata = ["l_returnflag", "l_linestatus", "l_shipdate"]
    stats = strata_stats(_lines(spark, root), strata, MEASURE)
    return stats.select(*strata, "rows", F.col("mean").alias("mean_price"), "stddev_pop", "var_samp")


def ship_date_allocation(spark: SparkSession, root: str, n: int = 10_000) -> DataFrame:
    """Rows to sample per ship-date stratum for a 10,000-row request (Neyman allocation with a two-row floor)."""
    alloc = allocate(strata_stats(_lines(spark, root), ["l_shipdate"], MEASURE), n)
    return alloc.select(
        "l_shipdate",
        F.col("rows").alias("stratum_rows"),
        "sample_rows",
        "weight",
    )


def stratified_line_sample(spark: SparkSession, root: str, n: int = 1000) -> DataFrame:
    """1,000 requested rows stratified by flag, status and ship mode, with weights N_h / n_h."""
    sample = stratified_sample(_lines(spark, root), ["l_returnflag", "l_linestatus", "l_shipmode"], MEASURE, n, SEED)
    return sample.drop(STRATUM)


def mean_price_estimate(spark: SparkSession, root: str, n: int = 2000) -> DataFrame:
    """Stratified estimate of mean extended price (strata flag, status) with standard and relative error."""
    sample = stratified_sample(_lines(spark, root), ["l_returnflag", "l_linestatus"], MEASURE, n, SEED)
    return estimate_mean(sample, MEASURE, CONFIDENCE)


def sample_size_for_target(spark: SparkSession, root: str, target: float = 0.01) -> DataFrame:
    """Smallest fourfold-growing sample size whose predicted relative error of mean price is within 1%."""
    stats = strata_stats(_lines(spark, root), ["l_returnflag", "l_linestatus"], MEASURE)
    return size_for_error(stats, target, CONFIDENCE)


def line_budget_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rows of average stored width that fit in a 100,000,000-byte budget."""
    return budget_rows(_lines(spark, root), BUDGET_BYTES)


def workload_sample_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Store the workload's samples and return their catalog: size, predicted error and usability per column set."""
    return build_samples(_lines(spark, root), new_work_dir(spark, "samples")).select(
        "query", "qcs", "strata", "sample_rows", "predicted_error", "usable"
    )


def weighted_line_totals(spark: SparkSession, root: str, n: int = 1000) -> DataFrame:
    """Totals, counts and averages of extended price per flag and status, estimated from a 1,000-row sample."""
    sample = stratified_sample(_lines(spark, root), ["l_returnflag", "l_linestatus", "l_shipmode"], MEASURE, n, SEED)
    rows = with_row_ids(sample).where(F.col("l_shipdate") <= F.lit(dt.date(1998, 9, 2)))
    est = weighted_totals(
        rows, ["l_returnflag", "l_linestatus"], {"sum_est": F.col(MEASURE), "count_est": F.lit(1)}
    )
    return est.select(
        "l_returnflag",
        "l_linestatus",
        "sum_est",
        "sum_est_se",
        "count_est",
        "count_est_se",
        F.try_divide(F.col("sum_est"), F.col("count_est")).alias("avg_est"),
    ).withColumnsRenamed({"sum_est_se": "sum_se", "count_est_se": "count_se"})


def answer_source(spark: SparkSession, root: str) -> DataFrame:
    """For each workload query, whether its stored sample or the full tables answer it."""
    lines = _lines(spark, root)
    out_dir = new_work_dir(spark, "samples")
    build_samples(lines, out_dir, queries=())
    return SampleStore(spark, out_dir).source_table()


def _approx_report(spark: SparkSession, root: str, query: int) -> DataFrame:
    store = fresh_store(spark, root, queries=[query])
    return answer(store, load_tpch(spark, root), query)


def approx_pricing_summary_report(spark: SparkSession, root: str) -> DataFrame:
    """Pricing summary answered from the stored sample of its column set, with standard errors."""
    return _approx_report(spark, root, 1)


def approx_shipping_priority_report(spark: SparkSession, root: str) -> DataFrame:
    """Top-ten unshipped orders answered from the stored sample when usable."""
    return _approx_report(spark, root, 3)


def approx_local_supplier_report(spark: SparkSession, root: str) -> DataFrame:
    """Local-supplier revenue through the approximate interface: always the full tables."""
    return approx_local_supplier_volume(load_tpch(spark, root))


def approx_volume_shipping_report(spark: SparkSession, root: str) -> DataFrame:
    """Shipping volume between two nations answered from the ship-date sample, with standard errors."""
    return _approx_report(spark, root, 7)


def approx_returned_item_report(spark: SparkSession, root: str) -> DataFrame:
    """Top-twenty returned-revenue customers answered from the stored sample when usable."""
    return _approx_report(spark, root, 10)


def sample_vs_exact_pricing(spark: SparkSession, root: str, tolerance: float = ERROR_TARGET) -> DataFrame:
    """Every cell of the sampled pricing summary next to the exact one, flagged when within ``tolerance`` (relative)."""
    approx = approx_pricing_summary_report(spark, root)
    exact = w.pricing_summary(load_tpch(spark, root, ["lineitem"]))
    cols = ["sum_qty", "sum_base_price", "sum_disc_price", "avg_qty", "avg_price", "count_order"]
    return compare_results(
        approx,
        exact,
        ["l_returnflag", "l_linestatus"],
        {c: ("rel", tolerance) for c in cols},
        columns=cols,
        only_differences=False,
    )


# ---------------------------------------------------------------------------
# Reference SQL for the reports whose results are fixed by the data alone.

PRICE_STRATA_STATS_SQL = """
SELECT l_returnflag, l_linestatus, l_shipdate, CAST(count(*) AS BIGINT) AS rows,
       avg(CAST(l_extendedprice AS DOUBLE)) AS mean_price,
       coalesce(stddev_pop(CAST(l_extendedprice AS DOUBLE)), 0) AS stddev_pop,
       var_samp(CAST(l_extendedprice AS DOUBLE)) AS var_samp
FROM tpch_lineitem
GROUP BY l_returnflag, l_linestatus, l_shipdate
"""

SHIP_DATE_ALLOCATION_SQL = """
WITH s AS (
  SELECT l_shipdate, count(*) AS n, coalesce(stddev_pop(CAST(l_extendedprice AS DOUBLE)), 0) AS sd
  FROM tpch_lineitem GROUP BY l_shipdate
), t AS (
  SELECT sum(n * sd) AS w, sum(n) AS total, max(sd) AS smax FROM s
), a AS (
  SELECT l_shipdate, n,
         CASE WHEN 10000 >= total THEN n
              ELSE least(n, greatest(2, CAST(ceil(round(10000.0 * (CASE WHEN smax = 0 THEN n ELSE n * sd END)
                                                    / (CASE WHEN smax = 0 THEN total ELSE w END), 6)) AS BIGINT)))
         END AS k
  FROM s, t
)
SELECT l_shipdate, CAST(n AS BIGINT) AS stratum_rows, CAST(k AS BIGINT) AS sample_rows,
       CAST(n AS DOUBLE) / k AS weight
FROM a
"""

LINE_BUDGET_ROWS_SQL = """
WITH w AS (
  SELECT (CASE WHEN l_orderkey IS NULL THEN 0 ELSE 8 END) + (CASE WHEN l_partkey IS NULL THEN 0 ELSE 8 END)
       + (CASE WHEN l_suppkey IS NULL THEN 0 ELSE 8 END) + (CASE WHEN l_linenumber IS NULL THEN 0 ELSE 8 END)
       + (CASE WHEN l_quantity IS NULL THEN 0 ELSE 8 END) + (CASE WHEN l_extendedprice IS NULL THEN 0 ELSE 8 END)
       + (CASE WHEN l_discount IS NULL THEN 0 ELSE 8 END) + (CASE WHEN l_tax IS NULL THEN 0 ELSE 8 END)
       + coalesce(octet_length(encode(l_returnflag)), 0) + coalesce(octet_length(encode(l_linestatus)), 0)
       + (CASE WHEN l_shipdate IS NULL THEN 0 ELSE 8 END) + (CASE WHEN l_commitdate IS NULL THEN 0 ELSE 8 END)
       + (CASE WHEN l_receiptdate IS NULL THEN 0 ELSE 8 END)
       + coalesce(octet_length(encode(l_shipinstruct)), 0) + coalesce(octet_length(encode(l_shipmode)), 0)
       + coalesce(octet_length(encode(l_comment)), 0) AS width
  FROM tpch_lineitem
)
SELECT avg(CAST(width AS DOUBLE)) AS avg_row_bytes, CAST(100000000 AS BIGINT) AS budget_bytes,
       CAST(floor(100000000 / avg(CAST(width AS DOUBLE))) AS BIGINT) AS row_budget
FROM w
"""

LOCAL_SUPPLIER_FULL_SQL = """
SELECT n_name, CAST(sum(l_extendedprice * (1 - l_discount)) AS DOUBLE) AS revenue, 'full' AS source
FROM tpch_customer, tpch_orders, tpch_lineitem, tpch_supplier, tpch_nation, tpch_region
WHERE c_custkey = o_custkey AND l_orderkey = o_orderkey AND l_suppkey = s_suppkey
  AND c_nationkey = s_nationkey AND s_nationkey = n_nationkey AND n_regionkey = r_regionkey
  AND r_name = 'CELDORIA' AND o_orderdate >= DATE '1994-01-01' AND o_orderdate < DATE '1995-01-01'
GROUP BY n_name
ORDER BY revenue DESC
"""
