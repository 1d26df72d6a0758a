"""Apply a refresh to the stored orders and their lines: new orders come in, listed ones go."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.storage import TableSet, written

ORDERS, LINES = "tpch_orders", "tpch_lineitem"
AMOUNTS = {ORDERS: "o_totalprice", LINES: "l_extendedprice"}
REPORT = (
    "table_name string, rows_before bigint, rows_inserted bigint, rows_deleted bigint, rows_after bigint, "
    "amount_after double"
)


def refresh_orders(
    spark: SparkSession, store: TableSet, new_orders: DataFrame, new_lines: DataFrame, removed: DataFrame
) -> DataFrame:
    """Insert ``new_orders`` with their lines, delete the orders listed in ``removed`` (``o_orderkey``) with theirs.

    An order whose key is stored already is not inserted, nor are its lines, so the
    same refresh may be applied again. New rows without a key or an order are left
    out. Listed keys without a stored order are ignored. Both tables change in one
    commit. Returns one row of counts per table.
    """
    orders, lines = store.read(spark, ORDERS), store.read(spark, LINES)
    # Semi and anti joins need no distinct keys. The short lists of keys are written
    # first, so that the wide tables are neither shuffled nor sorted to meet them. The
    # keys of all stored orders are never broadcast.
    known = orders.select("o_orderkey")
    fresh = new_orders.select("o_orderkey").where("o_orderkey is not null").join(known.hint("merge"), "o_orderkey", "left_anti")
    fresh = written(fresh, "new-order-keys")
    added = new_orders.join(fresh, "o_orderkey", "left_semi").select(*orders.columns)
    added_lines = new_lines.join(fresh.toDF("l_orderkey"), "l_orderkey", "left_semi").select(*lines.columns)

    gone = written(known.unionByName(fresh).join(removed.select("o_orderkey"), "o_orderkey", "left_semi"), "removed-order-keys")
    gone_lines = gone.toDF("l_orderkey")
    store.commit(
        spark,
        {
            ORDERS: orders.unionByName(added).join(gone, "o_orderkey", "left_anti").select(*orders.columns),
            LINES: lines.unionByName(added_lines).join(gone_lines, "l_orderkey", "left_anti").select(*lines.columns),
        },
    )
    report = []
    for name, before, inserted in ((ORDERS, orders.count(), added.count()), (LINES, lines.count(), added_lines.count())):
        after, amount = store.read(spark, name).agg(F.count(F.lit(1)), F.sum(AMOUNTS[name]).cast("double")).first()
        report.append((name, before, inserted, before + inserted - after, after, amount))
    return spark.createDataFrame(report, REPORT)
