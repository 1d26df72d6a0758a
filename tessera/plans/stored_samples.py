"""Revenue totals for many requests from samples that were drawn once.

A request names a workload query and its parameters. Its total comes from the
stored sample if enough sampled lines pass and the estimate is narrow enough,
else from the full tables.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.exprs import revenue
from tessera.operators.approx import weighted_totals
from tessera.operators.sampling import ROW_ID, STRATUM, z_value
from tessera.plans import approximate as ap
from tessera.plans import workload as w
from tessera.sources.storage import new_work_dir
from tessera.sources.tables import load_tpch

LEAST_LINES = 100

#: (query, parameters joined by commas)
REQUESTS = (
    (1, "90"),
    (1, "60"),
    (3, "BUILDING,1995-03-15"),
    (3, "MACHINERY,1996-03-15"),
    (7, "FENWARD,GALMERE"),
    (7, "ARVANDE,BELMORA"),
    (10, "1993-10-01"),
    (10, "1994-01-01"),
)

RESULT = (
    "query int, parameters string, total_revenue double, total_revenue_se double, sample_lines bigint, source string"
)


def _shipped_lines(t: Mapping[str, DataFrame], days: str, keep: Sequence[str] = ()) -> DataFrame:
    cutoff = dt.date(1998, 12, 1) - dt.timedelta(days=int(days))
    return t["lineitem"].where(F.col("l_shipdate") <= F.lit(cutoff)).select("l_extendedprice", "l_discount", *keep)


PASSING_LINES = {1: _shipped_lines, 3: w.shipping_priority_lines, 7: w.volume_shipping_lines, 10: w.returned_item_lines}


def revenue_total(store: ap.SampleStore, t: Mapping[str, DataFrame], query: int, parameters: str) -> tuple:
    """One row of :data:`RESULT`: the revenue of all lines that pass the query's filters and joins."""
    values = parameters.split(",")
    sample, _ = store.sample_for(query)
    if sample is not None:
        lines = PASSING_LINES[query]({**t, "lineitem": sample}, *values, keep=ap.SAMPLE_META)
        count = lines.select(STRATUM, ROW_ID).distinct().count()
        if count >= LEAST_LINES:
            total, error = weighted_totals(lines, [], {"total": revenue()}).first()
            if z_value(ap.CONFIDENCE) * error <= ap.ERROR_TARGET * abs(total):
                return query, parameters, total, error, count, "sample"
    some = F.when(F.count(F.lit(1)) > 0, F.coalesce(F.sum(revenue()), F.lit(0)))
    total = PASSING_LINES[query](t, *values).agg(some.cast("double")).first()[0]
    return query, parameters, total, 0.0, None, "full"


def report_from_store(
    spark: SparkSession, root: str, store_dir: str, output_path: str, requests: Sequence[tuple[int, str]] = REQUESTS
) -> DataFrame:
    """Open the samples in ``store_dir``, answer all requests and write the rows to ``output_path``.

    A store whose order lines have changed raises :class:`~tessera.plans.approximate.StaleSamplesError`.
    """
    t = load_tpch(spark, root, ["lineitem", "orders", "customer", "supplier", "nation"])
    store = ap.SampleStore(spark, store_dir, t["lineitem"])
    rows = [revenue_total(store, t, query, parameters) for query, parameters in requests]
    spark.createDataFrame(rows, RESULT).coalesce(1).write.mode("errorifexists").parquet(output_path)
    return spark.read.schema(RESULT).parquet(output_path)


def stored_samples_report(spark: SparkSession, root: str) -> DataFrame:
    """Draw the workload's samples once, then answer two requests for each sampled query from them."""
    work = new_work_dir(spark, "stored-samples")
    ap.build_samples(load_tpch(spark, root, ["lineitem"])["lineitem"], f"{work}/store", queries=ap.SAMPLED_QUERIES)
    return report_from_store(spark, root, f"{work}/store", f"{work}/report")
