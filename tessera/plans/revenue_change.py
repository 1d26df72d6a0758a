"""Which combinations of priority, ship mode and discount made revenue grow or shrink from year to year."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.tables import read_table

DIMENSIONS = ("lo_orderpriority", "lo_shipmode", "lo_discount")


def revenue_changes(lineorder: DataFrame, dimensions: tuple[str, ...] = DIMENSIONS) -> DataFrame:
    """Revenue of every cube cell and year next to the calendar year before, and the cell's share of the total change.

    Each cell counts once for its own year and once, as previous revenue, for the
    next. Adding these up lines the years up without a join, and a cell that
    vanished keeps its row. Lines without a date are left out.
    """
    year = F.floor(F.col("lo_orderdate") / 10000).cast("int").alias("year")
    finest = lineorder.where("lo_orderdate is not null").groupBy(year, *dimensions).agg(F.sum("lo_revenue").alias("revenue"))
    sets = [["year", *kept] for size in range(len(dimensions) + 1) for kept in combinations(dimensions, size)]
    cells = finest.groupingSets([[F.col(c) for c in kept] for kept in sets], "year", *dimensions).agg(
        F.grouping_id().alias("grouping_id"), F.coalesce(F.sum("revenue"), F.lit(0)).alias("revenue")
    )
    none = F.lit(0).cast("bigint")
    cell = ["year", *dimensions, "grouping_id"]
    now = cells.select(*cell, "revenue", none.alias("previous_revenue"))
    later = cells.select((F.col("year") + 1).alias("year"), *cell[1:], none.alias("revenue"), F.col("revenue").alias("previous_revenue"))
    change = F.col("revenue") - F.col("previous_revenue")
    both = now.unionByName(later).groupBy(*cell).agg(F.sum("revenue").alias("revenue"), F.sum("previous_revenue").alias("previous_revenue"))
    span = finest.agg(F.min("year").alias("first"), F.max("year").alias("last"))
    aligned = both.join(F.broadcast(span), (F.col("year") > F.col("first")) & (F.col("year") <= F.col("last")))
    total = aligned.where(F.col("grouping_id") == (1 << len(dimensions)) - 1).select("year", change.alias("total"))
    return aligned.join(total, "year").select(
        *cell,
        "revenue",
        "previous_revenue",
        change.alias("change"),
        F.try_divide(change.cast("double"), F.col("total").cast("double")).alias("share"),
    )


def lineorder_revenue_changes(spark: SparkSession, root: str) -> DataFrame:
    """Yearly revenue changes of ``lineorder`` for every subset of order priority, ship mode and discount."""
    return revenue_changes(read_table(spark, root, "lineorder"))


REVENUE_CHANGE_SQL = """
WITH c AS (
  SELECT lo_orderdate // 10000 AS year, lo_orderpriority, lo_shipmode, lo_discount,
         grouping(lo_orderpriority, lo_shipmode, lo_discount) AS g, sum(lo_revenue) AS revenue
  FROM lineorder
  GROUP BY lo_orderdate // 10000, CUBE (lo_orderpriority, lo_shipmode, lo_discount)
), a AS (
  SELECT coalesce(n.year, p.year + 1) AS year,
         coalesce(n.lo_orderpriority, p.lo_orderpriority) AS lo_orderpriority,
         coalesce(n.lo_shipmode, p.lo_shipmode) AS lo_shipmode,
         coalesce(n.lo_discount, p.lo_discount) AS lo_discount,
         coalesce(n.g, p.g) AS g, coalesce(n.revenue, 0) AS revenue, coalesce(p.revenue, 0) AS previous
  FROM c n FULL JOIN c p
    ON n.year = p.year + 1 AND n.g = p.g AND n.lo_orderpriority IS NOT DISTINCT FROM p.lo_orderpriority
   AND n.lo_shipmode IS NOT DISTINCT FROM p.lo_shipmode AND n.lo_discount IS NOT DISTINCT FROM p.lo_discount
), t AS (SELECT year, revenue - previous AS total FROM a WHERE g = 7)
SELECT CAST(a.year AS INT), lo_orderpriority, lo_shipmode, lo_discount, CAST(g AS BIGINT), CAST(revenue AS BIGINT),
       CAST(previous AS BIGINT), CAST(revenue - previous AS BIGINT),
       CASE WHEN total <> 0 THEN CAST(revenue - previous AS DOUBLE) / total END
FROM a JOIN t ON a.year = t.year
WHERE a.year > (SELECT min(year) FROM c) AND a.year <= (SELECT max(year) FROM c)
"""
