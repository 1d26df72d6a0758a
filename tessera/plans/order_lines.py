"""The wide order-line table, built from the stored order tables, and two reports on the same lines.

Stored rows that are equal in every column count once. Order lines cross the
network once for everything that depends on their order: they are partitioned by
order key, which serves dropping repeats, comparing the versions of a line and
joining the orders.
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.sources.storage import new_work_dir
from tessera.sources.tables import load_tpch

# Totals may add up amounts that were cut to cents: this much per line is no difference.
TOLERANCE_PER_LINE = "0.03"

ORDER_LINE_COLUMNS = (
    "lo_orderkey",
    "lo_linenumber",
    "lo_custkey",
    "lo_partkey",
    "lo_suppkey",
    "lo_orderdate",
    "lo_orderpriority",
    "lo_shippriority",
    "lo_quantity",
    "lo_extendedprice",
    "lo_ordertotalprice",
    "lo_discount",
    "lo_revenue",
    "lo_supplycost",
    "lo_tax",
    "lo_commitdate",
    "lo_shipmode",
)


def _distinct_lines(lineitem: DataFrame) -> DataFrame:
    """Order lines without repeats, partitioned by order key."""
    return lineitem.repartition("l_orderkey").dropDuplicates()


def _hundredths(column: str) -> Column:
    return (F.col(column) * 100).cast("bigint")


def _day_number(column: str) -> Column:
    return (F.year(column) * 10000 + F.month(column) * 100 + F.dayofmonth(column)).cast("int")


def order_lines(t: Mapping[str, DataFrame]) -> DataFrame:
    """Every order line with its order and supply cost, and the ``reason`` why it can't be placed, if any.

    Reasons, joined by commas: ``conflicting_line`` (its order and line number also
    occur with other values; all versions are marked), ``missing_order`` and
    ``missing_partsupp``. Returns the columns of the order-line table, ``reason``
    (null for a line that is placed) and ``line``, the stored row of one that isn't.
    Money is in cents and percentages are whole numbers, fractions cut off.
    """
    stored = _distinct_lines(t["lineitem"])
    same_line = Window.partitionBy("l_orderkey", "l_linenumber")
    lines = stored.withColumn("_versions", F.count(F.lit(1)).over(same_line))
    orders = (
        t["orders"]
        .select("o_orderkey", "o_custkey", "o_orderdate", "o_orderpriority", "o_shippriority", "o_totalprice")
        .dropDuplicates()
    )
    supplies = t["partsupp"].select("ps_partkey", "ps_suppkey", "ps_supplycost").dropDuplicates()
    found = lines.join(orders, F.col("l_orderkey") == F.col("o_orderkey"), "left").join(
        supplies, (F.col("l_partkey") == F.col("ps_partkey")) & (F.col("l_suppkey") == F.col("ps_suppkey")), "left"
    )
    reasons = F.concat_ws(
        ",",
        F.when(F.col("_versions") > 1, "conflicting_line"),
        F.when(F.col("o_orderkey").isNull(), "missing_order"),
        F.when(F.col("ps_partkey").isNull(), "missing_partsupp"),
    )
    wide = found.select(
        F.col("l_orderkey").alias("lo_orderkey"),
        F.col("l_linenumber").cast("int").alias("lo_linenumber"),
        F.col("o_custkey").alias("lo_custkey"),
        F.col("l_partkey").alias("lo_partkey"),
        F.col("l_suppkey").alias("lo_suppkey"),
        _day_number("o_orderdate").alias("lo_orderdate"),
        F.col("o_orderpriority").alias("lo_orderpriority"),
        F.col("o_shippriority").cast("int").alias("lo_shippriority"),
        F.col("l_quantity").cast("int").alias("lo_quantity"),
        _hundredths("l_extendedprice").alias("lo_extendedprice"),
        _hundredths("o_totalprice").alias("lo_ordertotalprice"),
        _hundredths("l_discount").cast("int").alias("lo_discount"),
        _hundredths("ps_supplycost").alias("lo_supplycost"),
        _hundredths("l_tax").cast("int").alias("lo_tax"),
        _day_number("l_commitdate").alias("lo_commitdate"),
        F.col("l_shipmode").alias("lo_shipmode"),
        F.nullif(reasons, F.lit("")).alias("reason"),
        F.struct(*stored.columns).alias("line"),
    ).withColumn("lo_revenue", F.expr("lo_extendedprice * (100 - lo_discount) div 100"))
    return wide.select(*ORDER_LINE_COLUMNS, "reason", F.when(F.col("reason").isNotNull(), F.col("line")).alias("line"))


def placed_lines(t: Mapping[str, DataFrame]) -> DataFrame:
    """The order-line table: one row per line that has one version, an order and a supply cost."""
    return order_lines(t).where("reason is null").select(*ORDER_LINE_COLUMNS)


def build_order_lines(t: Mapping[str, DataFrame], out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Write the order-line table and the lines set aside, both from one pass; returns the two as stored.

    They lie in ``<out_dir>/placed=true`` and ``<out_dir>/placed=false``. A line
    set aside has the columns it was stored with and its ``reason``.
    """
    spark = t["lineitem"].sparkSession
    lines = order_lines(t)
    lines.withColumn("placed", F.col("reason").isNull()).write.partitionBy("placed").mode("errorifexists").parquet(out_dir)
    written = spark.read.schema(f"{_ddl(lines)}, placed boolean").parquet(out_dir)
    placed = written.where("placed").select(*ORDER_LINE_COLUMNS)
    return placed, written.where("not placed").select("line.*", "reason")


def _ddl(df: DataFrame) -> str:
    return ", ".join(f"`{name}` {kind}" for name, kind in df.dtypes)


def audit_orders(orders: DataFrame, lineitem: DataFrame) -> DataFrame:
    """Orders whose stored total price or status isn't confirmed by their lines.

    All versions of a line count. A total that can't be computed, because a
    discount is missing, is reported with ``total_differs`` null.
    """
    amount = F.col("l_extendedprice") * (1 - F.col("l_discount")) * (1 + F.col("l_tax"))
    # Per line number first, so that repeated numbers are counted without collecting them.
    numbers = (
        _distinct_lines(lineitem)
        .groupBy("l_orderkey", "l_linenumber")
        .agg(
            F.count(F.lit(1)).alias("versions"),
            F.count_if(F.col("l_linestatus") == "F").alias("shipped"),
            F.count(amount).alias("priced"),
            F.sum(amount).alias("amount"),
        )
    )
    per_order = numbers.groupBy("l_orderkey").agg(
        F.sum("versions").alias("lines"),
        F.count_if(F.col("versions") > 1).alias("resent"),
        F.sum("shipped").alias("shipped"),
        F.sum("priced").alias("priced"),
        F.sum("amount").alias("amount"),
    )
    lines = F.coalesce("lines", F.lit(0))
    total = F.when(lines == 0, F.lit(0)).when(F.col("priced") == F.col("lines"), F.col("amount"))
    status = F.when(F.col("shipped") == F.col("lines"), "F").when(F.col("shipped") == 0, "O").when(lines > 0, "P")
    unexplained = F.abs(F.col("o_totalprice") - F.col("total")) > F.col("line_count") * F.lit(TOLERANCE_PER_LINE).cast("decimal(3,2)")
    return (
        orders.dropDuplicates()
        .join(per_order, F.col("o_orderkey") == F.col("l_orderkey"), "left")
        .select("*", lines.alias("line_count"), total.alias("total"), status.alias("computed_status"))
        .select(
            "o_orderkey",
            "line_count",
            F.coalesce("resent", F.lit(0)).alias("resent_lines"),
            "o_totalprice",
            F.col("total").cast("double").alias("computed_total"),
            unexplained.alias("total_differs"),
            "o_orderstatus",
            "computed_status",
            (~F.col("o_orderstatus").eqNullSafe(F.col("computed_status"))).alias("status_differs"),
        )
        .where("total_differs is null or total_differs or status_differs")
    )


# Drill-down paths, coarse to fine: customers, parts and time.
CUSTOMER_PATH = ("region", "nation")
PART_PATH = ("manufacturer", "brand")
TIME_PATH = ("year", "quarter")


def _level(path: tuple[str, ...]) -> Column:
    level = F.lit(len(path))
    for column in path:
        level = level - F.grouping(column)
    return level.cast("int")


def drill_down_profit(t: Mapping[str, DataFrame]) -> DataFrame:
    """Revenue, cost, profit and margin at every combination of customer, part and time level.

    Level 0 covers everything, 1 the first column of a path and 2 both. The lines
    are added up to the finest cells once, and only these are expanded to the 27
    combinations. A line whose customer, nation or part is missing stays, under null.
    """
    lines = placed_lines(t).where("lo_revenue is not null")
    places = t["nation"].join(F.broadcast(t["region"]), F.col("n_regionkey") == F.col("r_regionkey"), "left")
    named = (
        lines.join(t["customer"], F.col("lo_custkey") == F.col("c_custkey"), "left")
        .join(t["part"], F.col("lo_partkey") == F.col("p_partkey"), "left")
        .join(F.broadcast(places), F.col("c_nationkey") == F.col("n_nationkey"), "left")
    )
    month = F.floor(F.col("lo_orderdate") / 100) % 100
    finest = named.groupBy(
        F.col("r_name").alias("region"),
        F.col("n_name").alias("nation"),
        F.col("p_mfgr").alias("manufacturer"),
        F.col("p_brand").alias("brand"),
        F.floor(F.col("lo_orderdate") / 10000).cast("int").alias("year"),
        F.ceil(month / 3).cast("int").alias("quarter"),
    ).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("lo_revenue").alias("revenue"),
        F.sum(F.col("lo_supplycost") * F.col("lo_quantity")).alias("cost"),
    )
    paths = (CUSTOMER_PATH, PART_PATH, TIME_PATH)
    levels = product(*[[path[:level] for level in range(len(path) + 1)] for path in paths])
    sets = [[F.col(c) for kept in combination for c in kept] for combination in levels]
    columns = [c for path in paths for c in path]
    profit = F.col("revenue") - F.col("cost")
    return (
        finest.groupingSets(sets, *columns)
        .agg(
            _level(CUSTOMER_PATH).alias("customer_level"),
            _level(PART_PATH).alias("part_level"),
            _level(TIME_PATH).alias("time_level"),
            F.sum("lines").alias("lines"),
            F.sum("revenue").alias("revenue"),
            F.sum("cost").alias("cost"),
        )
        # Without any line, the grand total has nothing to report.
        .where("lines > 0")
        .select(
            "customer_level",
            "part_level",
            "time_level",
            *columns,
            "lines",
            "revenue",
            "cost",
            profit.alias("profit"),
            F.try_divide(profit.cast("double"), F.col("revenue").cast("double")).alias("margin"),
        )
    )


# ---------------------------------------------------------------------------
# (spark, root) jobs


def order_line_build(spark: SparkSession, root: str) -> DataFrame:
    """Write the order-line table and the lines set aside into a new shared folder; returns the table."""
    tables = load_tpch(spark, root, ["lineitem", "orders", "partsupp"])
    return build_order_lines(tables, new_work_dir(spark, "order-lines"))[0]


def order_audit(spark: SparkSession, root: str) -> DataFrame:
    """Orders whose stored total or status their lines don't confirm."""
    t = load_tpch(spark, root, ["orders", "lineitem"])
    return audit_orders(t["orders"], t["lineitem"])


def profit_drill_down(spark: SparkSession, root: str) -> DataFrame:
    """Profit per customer region and nation, part manufacturer and brand, and order year and quarter."""
    return drill_down_profit(load_tpch(spark, root))


# ---------------------------------------------------------------------------
# Reference SQL

ORDER_LINES_SQL = """
WITH l AS (SELECT DISTINCT * FROM tpch_lineitem),
v AS (SELECT l_orderkey AS k, l_linenumber AS n FROM l GROUP BY ALL HAVING count(*) = 1),
o AS (SELECT DISTINCT * FROM tpch_orders),
s AS (SELECT DISTINCT ps_partkey, ps_suppkey, ps_supplycost FROM tpch_partsupp),
w AS (
  SELECT l_orderkey AS lo_orderkey, CAST(l_linenumber AS INT) AS lo_linenumber, o_custkey AS lo_custkey,
         l_partkey AS lo_partkey, l_suppkey AS lo_suppkey, CAST(strftime(o_orderdate, '%Y%m%d') AS INT) AS lo_orderdate,
         o_orderpriority AS lo_orderpriority, CAST(o_shippriority AS INT) AS lo_shippriority,
         CAST(trunc(l_quantity) AS INT) AS lo_quantity, CAST(trunc(l_extendedprice * 100) AS BIGINT) AS lo_extendedprice,
         CAST(trunc(o_totalprice * 100) AS BIGINT) AS lo_ordertotalprice, CAST(trunc(l_discount * 100) AS INT) AS lo_discount,
         CAST(trunc(ps_supplycost * 100) AS BIGINT) AS lo_supplycost, CAST(trunc(l_tax * 100) AS INT) AS lo_tax,
         CAST(strftime(l_commitdate, '%Y%m%d') AS INT) AS lo_commitdate, l_shipmode AS lo_shipmode
  FROM l JOIN v ON l_orderkey = k AND l_linenumber = n JOIN o ON l_orderkey = o_orderkey
  JOIN s ON l_partkey = ps_partkey AND l_suppkey = ps_suppkey
)
SELECT lo_orderkey, lo_linenumber, lo_custkey, lo_partkey, lo_suppkey, lo_orderdate, lo_orderpriority, lo_shippriority,
       lo_quantity, lo_extendedprice, lo_ordertotalprice, lo_discount,
       lo_extendedprice * (100 - lo_discount) // 100 AS lo_revenue, lo_supplycost, lo_tax, lo_commitdate, lo_shipmode
FROM w
"""

ORDER_AUDIT_SQL = """
WITH l AS (SELECT DISTINCT * FROM tpch_lineitem),
n AS (SELECT l_orderkey AS k, count(*) AS resent FROM (
        SELECT l_orderkey, l_linenumber FROM l GROUP BY ALL HAVING count(*) > 1) GROUP BY ALL),
a AS (
  SELECT o_orderkey, count(l_orderkey) AS line_count, o_totalprice, o_orderstatus,
         CASE WHEN count(l_orderkey) = 0 THEN 0 WHEN count(l_discount) = count(l_orderkey)
              THEN sum(CAST(l_extendedprice * (1 - l_discount) AS DECIMAL(20,4)) * CAST(1 + l_tax AS DECIMAL(5,2))) END AS total,
         CASE WHEN count(l_orderkey) = 0 THEN NULL WHEN bool_and(l_linestatus = 'F') THEN 'F'
              WHEN NOT bool_or(l_linestatus = 'F') THEN 'O' ELSE 'P' END AS status
  FROM (SELECT DISTINCT * FROM tpch_orders) LEFT JOIN l ON l_orderkey = o_orderkey
  GROUP BY o_orderkey, o_totalprice, o_orderstatus
), r AS (
  SELECT o_orderkey, line_count, coalesce(resent, 0) AS resent_lines, o_totalprice, CAST(total AS DOUBLE) AS computed_total,
         abs(o_totalprice - total) > 0.03 * line_count AS total_differs, o_orderstatus, status AS computed_status,
         o_orderstatus IS DISTINCT FROM status AS status_differs
  FROM a LEFT JOIN n ON k = o_orderkey
)
SELECT * FROM r WHERE total_differs IS NULL OR total_differs OR status_differs
"""

PROFIT_DRILL_DOWN_SQL = f"""
WITH x AS ({ORDER_LINES_SQL}), f AS (
  SELECT r_name AS region, n_name AS nation, p_mfgr AS manufacturer, p_brand AS brand, lo_orderdate // 10000 AS year,
         (lo_orderdate // 100 % 100 + 2) // 3 AS quarter, lo_revenue AS revenue, lo_supplycost * lo_quantity AS cost
  FROM x LEFT JOIN tpch_customer ON lo_custkey = c_custkey LEFT JOIN tpch_nation ON c_nationkey = n_nationkey
  LEFT JOIN tpch_region ON n_regionkey = r_regionkey LEFT JOIN tpch_part ON lo_partkey = p_partkey
  WHERE lo_revenue IS NOT NULL
)
SELECT 2 - grouping(region) - grouping(nation), 2 - grouping(manufacturer) - grouping(brand), 2 - grouping(year) - grouping(quarter),
       region, nation, manufacturer, brand, year, quarter, count(*), CAST(sum(revenue) AS BIGINT), CAST(sum(cost) AS BIGINT),
       CAST(sum(revenue) - sum(cost) AS BIGINT),
       CASE WHEN sum(revenue) <> 0 THEN CAST(sum(revenue) - sum(cost) AS DOUBLE) / CAST(sum(revenue) AS DOUBLE) END
FROM f
GROUP BY ROLLUP (region, nation), ROLLUP (manufacturer, brand), ROLLUP (year, quarter)
HAVING count(*) > 0
"""
