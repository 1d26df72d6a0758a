"""How well top-k answers from a sample agree with the exact ones, over several independent draws."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.exprs import revenue
from tessera.operators.sampling import HELD_BY, SEED, WEIGHT, allocate, drawn_rows, size_for_error, strata_stats_for_sets
from tessera.plans import workload as w
from tessera.plans.approximate import CONFIDENCE, ERROR_TARGET, MEASURE, QUERY_COLUMN_SETS
from tessera.sources.tables import load_tpch

SEEDS = (100, 101, 102, 103, 104)

# Enough to answer both queries and to tell order lines apart.
LINE_COLUMNS = ("l_orderkey", "l_linenumber", "l_quantity", "l_returnflag", "l_shipdate", "l_extendedprice", "l_discount")


@dataclass(frozen=True)
class TopQuery:
    """A workload query that keeps the groups with the highest revenue."""

    exact: Callable[..., DataFrame]
    lines: Callable[..., DataFrame]
    group: Sequence[str]
    key: str
    then_by: Sequence[str]
    limit: int


TOP_QUERIES = {
    3: TopQuery(w.shipping_priority, w.shipping_priority_lines, w.SHIPPING_PRIORITY_GROUP, "l_orderkey", ("o_orderdate", "l_orderkey"), 10),
    10: TopQuery(w.returned_item_reporting, w.returned_item_lines, w.RETURNED_ITEM_GROUP, "c_custkey", ("c_custkey",), 20),
}


def _best_first(query: TopQuery) -> list[Column]:
    return [F.col("revenue").desc_nulls_last(), *map(F.col, query.then_by)]


def topk_stability(t: Mapping[str, DataFrame], seeds: Sequence[int] = SEEDS, target: float = ERROR_TARGET) -> DataFrame:
    """Per query and seed: the sample's size and how many of the exact top groups the sampled answer keeps.

    Each query has one sample size, the smallest that meets ``target``. The samples
    of all seeds come from one scan of the order lines and are answered together.
    """
    lines = t["lineitem"].select(*LINE_COLUMNS)
    column_sets = dict(QUERY_COLUMN_SETS)
    stats = strata_stats_for_sets(lines, [column_sets[number] for number in TOP_QUERIES], MEASURE)
    every_seed = t["lineitem"].sparkSession.createDataFrame([(int(s),) for s in seeds], f"{SEED} int")
    reports = []
    for (number, query), strata in zip(TOP_QUERIES.items(), stats):
        size = size_for_error(strata, target, CONFIDENCE).first()["requested_rows"]
        drawn = drawn_rows(lines, column_sets[number], MEASURE, size, seeds, allocate(strata, size))
        joined = query.lines({**t, "lineitem": drawn}, keep=(HELD_BY, WEIGHT))
        # One row per group holds the totals of all draws, so lines and groups are shuffled once.
        # Rounded to the scale of exact revenue, so that a sample of every line has the exact ties.
        draws = []
        for seed in map(int, seeds):
            held = F.array_contains(HELD_BY, seed)
            estimate = F.round(F.sum(F.when(held, revenue() * F.col(WEIGHT))), 4)
            draws.append(F.struct(F.lit(seed).alias(SEED), F.count_if(held).alias("lines"), estimate.alias("revenue")))
        totals = joined.groupBy(*query.group).agg(F.array(*draws).alias("draws"))
        totals = totals.select(*query.group, F.inline("draws")).where("lines > 0")
        rank = F.row_number().over(Window.partitionBy(SEED).orderBy(*_best_first(query)))
        top = totals.withColumn("_rank", rank).where(F.col("_rank") <= query.limit).select(SEED, query.key)
        exact = query.exact(t).select(query.key)
        kept = top.join(exact, query.key).groupBy(SEED).agg(F.count(F.lit(1)).alias("kept"))
        sizes = drawn.select(F.explode(HELD_BY).alias(SEED)).groupBy(SEED).agg(F.count(F.lit(1)).alias("size"))
        found = every_seed.join(sizes, SEED, "left").join(kept, SEED, "left").join(exact.agg(F.count(F.lit(1)).alias("exact_rows")))
        kept_rows = F.coalesce("kept", F.lit(0))
        reports.append(
            found.select(
                F.lit(number).alias("query"),
                F.col(SEED).alias("seed"),
                F.coalesce("size", F.lit(0)).alias("sample_rows"),
                "exact_rows",
                kept_rows.alias("kept_rows"),
                F.try_divide(kept_rows.cast("double"), F.col("exact_rows").cast("double")).alias("kept_share"),
            )
        )
    return reduce(DataFrame.unionByName, reports)


def sampled_topk_stability(spark: SparkSession, root: str) -> DataFrame:
    """Stability of the top unshipped orders and the top returning customers over five draws."""
    return topk_stability(load_tpch(spark, root, ["lineitem", "orders", "customer", "nation"]))
