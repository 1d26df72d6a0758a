"""Ready-made cube reports over the order tables.

Each function takes a session and the folder holding the tables and returns a
lazy DataFrame; nothing runs until the caller writes or collects it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.cube import cube, label_cells
from tessera.operators.frequent_cells import frequent_cells
from tessera.sources.tables import read_table


def supplier_quantity_cube(spark: SparkSession, root: str) -> DataFrame:
    """SUM of shipped quantity per supplier, return flag and line status, two-phase.

    Order lines collapse into few finest cells here (suppliers x 3 flags x 2
    statuses), so aggregating before the cube expansion shrinks the data the
    expansion sees.
    """
    lines = read_table(spark, root, "tpch_lineitem")
    return cube(lines, ["l_suppkey", "l_returnflag", "l_linestatus"], "l_quantity", "SUM", "two_phase")


def priority_mode_tax_revenue_cube(spark: SparkSession, root: str) -> DataFrame:
    """AVG revenue per order priority, ship mode and tax rate, expanding raw rows directly."""
    lo = read_table(spark, root, "lineorder")
    return cube(lo, ["lo_orderpriority", "lo_shipmode", "lo_tax"], "lo_revenue", "AVG", "direct")


def order_status_count_cube(spark: SparkSession, root: str) -> DataFrame:
    """COUNT of orders per priority and status, with the grand total; repeated rows count."""
    orders = read_table(spark, root, "tpch_orders")
    return cube(orders, ["o_orderpriority", "o_orderstatus"], "o_totalprice", "COUNT")


def line_price_sum_cube(spark: SparkSession, root: str) -> DataFrame:
    """SUM of extended price per return flag, line status and ship mode."""
    lines = read_table(spark, root, "tpch_lineitem")
    return cube(lines, ["l_returnflag", "l_linestatus", "l_shipmode"], "l_extendedprice", "SUM")


def quantity_avg_cube(spark: SparkSession, root: str) -> DataFrame:
    """AVG ordered quantity per priority, ship mode and discount; missing quantities are skipped."""
    lo = read_table(spark, root, "lineorder")
    return cube(lo, ["lo_orderpriority", "lo_shipmode", "lo_discount"], "lo_quantity", "AVG")


def balance_min_cube(spark: SparkSession, root: str) -> DataFrame:
    """True MIN of account balance per market segment and nation, negative balances included."""
    customers = read_table(spark, root, "tpch_customer")
    return cube(customers, ["c_mktsegment", "c_nationkey"], "c_acctbal", "MIN")


def retail_price_max_cube(spark: SparkSession, root: str) -> DataFrame:
    """MAX retail price per manufacturer and part size."""
    parts = read_table(spark, root, "tpch_part")
    return cube(parts, ["p_mfgr", "p_size"], "p_retailprice", "MAX")


def labeled_revenue_cube(spark: SparkSession, root: str) -> DataFrame:
    """Revenue cube over ship mode and priority as sorted text labels (``'AIR , *'``)."""
    lo = read_table(spark, root, "lineorder")
    dims = ["lo_shipmode", "lo_orderpriority"]
    cells = cube(lo, dims, "lo_revenue", "SUM", keep_type=True)
    return label_cells(cells, dims).select("label", F.col("value").cast("bigint").alias("value"))


def text_measure_cube(lineorder_with_text_quantity: DataFrame) -> DataFrame:
    """SUM of a quantity that arrives as text, per ship mode and priority.

    Values that read as decimal numbers are summed; empty or other text is
    skipped, not counted as zero.
    """
    return cube(lineorder_with_text_quantity, ["lo_shipmode", "lo_orderpriority"], "lo_quantity", "SUM")


FREQUENT_CELL_DIMS = (
    "lo_custkey",
    "lo_partkey",
    "lo_suppkey",
    "lo_orderdate",
    "lo_orderpriority",
    "lo_quantity",
    "lo_discount",
    "lo_tax",
    "lo_commitdate",
    "lo_shipmode",
)


def frequent_line_cells(spark: SparkSession, root: str, share: str = "0.002") -> DataFrame:
    """Value combinations over any of ten columns that cover at least 0.2 % of all order lines, with their revenue."""
    lines = read_table(spark, root, "lineorder")
    return frequent_cells(lines, FREQUENT_CELL_DIMS, "lo_revenue", share).withColumnRenamed("total", "revenue")


# ---------------------------------------------------------------------------
# Reference SQL of the cube reports, for checking the plans with another engine.
# ``HAVING count(*) > 0`` keeps empty input from producing a grand-total row.

SUPPLIER_QUANTITY_CUBE_SQL = """
SELECT l_suppkey, l_returnflag, l_linestatus,
       CAST(grouping_id(l_suppkey, l_returnflag, l_linestatus) AS BIGINT) AS grouping_id,
       CAST(sum(l_quantity) AS DOUBLE) AS value
FROM tpch_lineitem
GROUP BY CUBE (l_suppkey, l_returnflag, l_linestatus)
HAVING count(*) > 0
"""

PRIORITY_MODE_TAX_REVENUE_CUBE_SQL = """
SELECT lo_orderpriority, lo_shipmode, lo_tax,
       CAST(grouping_id(lo_orderpriority, lo_shipmode, lo_tax) AS BIGINT) AS grouping_id,
       CAST(sum(lo_revenue) AS DOUBLE) / count(lo_revenue) AS value
FROM lineorder
GROUP BY CUBE (lo_orderpriority, lo_shipmode, lo_tax)
HAVING count(*) > 0
"""

ORDER_STATUS_COUNT_CUBE_SQL = """
SELECT o_orderpriority, o_orderstatus,
       CAST(grouping_id(o_orderpriority, o_orderstatus) AS BIGINT) AS grouping_id,
       CAST(count(*) AS BIGINT) AS value
FROM tpch_orders
GROUP BY CUBE (o_orderpriority, o_orderstatus)
HAVING count(*) > 0
"""

LINE_PRICE_SUM_CUBE_SQL = """
SELECT l_returnflag, l_linestatus, l_shipmode,
       CAST(grouping_id(l_returnflag, l_linestatus, l_shipmode) AS BIGINT) AS grouping_id,
       CAST(sum(l_extendedprice) AS DOUBLE) AS value
FROM tpch_lineitem
GROUP BY CUBE (l_returnflag, l_linestatus, l_shipmode)
HAVING count(*) > 0
"""

QUANTITY_AVG_CUBE_SQL = """
SELECT lo_orderpriority, lo_shipmode, lo_discount,
       CAST(grouping_id(lo_orderpriority, lo_shipmode, lo_discount) AS BIGINT) AS grouping_id,
       CAST(sum(lo_quantity) AS DOUBLE) / count(lo_quantity) AS value
FROM lineorder
GROUP BY CUBE (lo_orderpriority, lo_shipmode, lo_discount)
HAVING count(*) > 0
"""

BALANCE_MIN_CUBE_SQL = """
SELECT c_mktsegment, c_nationkey,
       CAST(grouping_id(c_mktsegment, c_nationkey) AS BIGINT) AS grouping_id,
       CAST(min(c_acctbal) AS DOUBLE) AS value
FROM tpch_customer
GROUP BY CUBE (c_mktsegment, c_nationkey)
HAVING count(*) > 0
"""

RETAIL_PRICE_MAX_CUBE_SQL = """
SELECT p_mfgr, p_size,
       CAST(grouping_id(p_mfgr, p_size) AS BIGINT) AS grouping_id,
       CAST(max(p_retailprice) AS DOUBLE) AS value
FROM tpch_part
GROUP BY CUBE (p_mfgr, p_size)
HAVING count(*) > 0
"""

LABELED_REVENUE_CUBE_SQL = """
SELECT concat_ws(' , ',
         CASE WHEN grouping(lo_shipmode) = 1 THEN '*' ELSE coalesce(lo_shipmode, 'null') END,
         CASE WHEN grouping(lo_orderpriority) = 1 THEN '*' ELSE coalesce(lo_orderpriority, 'null') END) AS label,
       CAST(sum(lo_revenue) AS BIGINT) AS value
FROM lineorder
GROUP BY CUBE (lo_shipmode, lo_orderpriority)
HAVING count(*) > 0
ORDER BY label
"""

FREQUENT_LINE_CELLS_SQL = f"""
SELECT {", ".join(FREQUENT_CELL_DIMS)}, CAST(grouping({", ".join(FREQUENT_CELL_DIMS)}) AS BIGINT) AS grouping_id,
       count(*) AS rows, count(*) / (SELECT CAST(count(*) AS DOUBLE) FROM lineorder) AS share,
       CAST(sum(lo_revenue) AS BIGINT) AS revenue
FROM lineorder
GROUP BY CUBE ({", ".join(FREQUENT_CELL_DIMS)})
HAVING count(*) * 1000 >= 2 * (SELECT count(*) FROM lineorder) AND count(*) > 0
"""
