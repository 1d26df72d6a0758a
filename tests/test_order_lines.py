"""The order-line table, the audit of orders and the profit drill-down."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from oracle import duck, same_rows
from tessera.plans import order_lines as ol
from tessera.sources.schemas import tpch_schema
from tessera.sources.tables import load_tpch

CASES = [
    (ol.order_line_build, ol.ORDER_LINES_SQL),
    (ol.order_audit, ol.ORDER_AUDIT_SQL),
    (ol.profit_drill_down, ol.PROFIT_DRILL_DOWN_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_dir, folder, query, sql):
    root = f"{data_dir}/{folder}"
    actual = [tuple(r) for r in query(spark, root).collect()]
    expected = duck(root).execute(sql).fetchall()
    assert actual and same_rows(actual, expected) == ""


def rows(spark, table, *given):
    """Made-up rows of a stored table, with plain values for columns that a test doesn't name."""
    plain = {"bigint": 1, "int": 1, "string": "x", "date": dt.date(1995, 5, 17)}
    schema = tpch_schema(table)
    full = []
    for row in given:
        values = [row.get(f.name, plain.get(f.dataType.simpleString(), Decimal(1))) for f in schema.fields]
        full.append(tuple(Decimal(str(v)) if isinstance(v, float) else v for v in values))
    return spark.createDataFrame(full, schema)


def test_lines_that_cannot_be_placed_are_set_aside_with_all_reasons(spark, scratch_dir):
    line = {"l_orderkey": 1, "l_linenumber": 1, "l_extendedprice": 10.01, "l_discount": 0.05}
    tables = {
        "lineitem": rows(
            spark,
            "lineitem",
            line,
            line,
            line | {"l_linenumber": 2},
            line | {"l_linenumber": 2, "l_comment": None},
            line | {"l_linenumber": 3, "l_discount": None},
            line | {"l_linenumber": 4, "l_suppkey": 9},
            line | {"l_orderkey": 8, "l_suppkey": 9},
        ),
        "orders": rows(spark, "orders", {"o_orderkey": 1}, {"o_orderkey": 1}),
        "partsupp": rows(spark, "partsupp", {"ps_supplycost": 2.5}),
    }
    placed, aside = ol.build_order_lines(tables, f"{scratch_dir}/lines")
    found = placed.orderBy("lo_linenumber").select("lo_linenumber", "lo_revenue", "lo_supplycost", "lo_orderdate").collect()
    # 1001 cents less 5 % are 950.95, cut to 950.
    assert [tuple(r) for r in found] == [(1, 950, 250, 19950517), (3, None, 250, 19950517)]
    reasons = sorted((r["l_orderkey"], r["l_linenumber"], r["reason"]) for r in aside.collect())
    assert reasons == [
        (1, 2, "conflicting_line"),
        (1, 2, "conflicting_line"),
        (1, 4, "missing_partsupp"),
        (8, 1, "missing_order,missing_partsupp"),
    ]


def test_audit_tolerates_cents_and_reports_the_rest(spark):
    price = {"l_extendedprice": 100, "l_discount": 0, "l_tax": 0, "l_linestatus": "F"}
    price = {k: Decimal(v) if isinstance(v, int) else v for k, v in price.items()}
    lines = rows(
        spark,
        "lineitem",
        *[price | {"l_orderkey": k} for k in (1, 2, 3, 4, 4)],
        price | {"l_orderkey": 3, "l_linestatus": "O"},
        price | {"l_orderkey": 5, "l_discount": None},
    )
    totals = {1: 100.03, 2: 100.04, 3: 200, 4: 100, 5: 100, 6: 0}
    orders = rows(
        spark, "orders", *[{"o_orderkey": k, "o_totalprice": Decimal(str(v)), "o_orderstatus": "F"} for k, v in totals.items()]
    )
    found = {r["o_orderkey"]: r for r in ol.audit_orders(orders, lines).collect()}
    assert set(found) == {2, 3, 5, 6}
    assert found[2]["total_differs"] and not found[2]["status_differs"]
    assert (found[3]["resent_lines"], found[3]["computed_status"], found[3]["total_differs"]) == (1, "P", False)
    assert found[5]["computed_total"] is None and found[5]["total_differs"] is None
    assert (found[6]["computed_total"], found[6]["computed_status"], found[6]["status_differs"]) == (0.0, None, True)


def test_lines_are_shuffled_once_for_their_orders(spark, sf001):
    t = load_tpch(spark, sf001, ["orders", "lineitem"])
    plan = ol.audit_orders(t["orders"], t["lineitem"])._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(l_orderkey") == 1 and "l_linenumber#" not in "".join(
        line for line in plan.splitlines() if "Exchange" in line
    )


def test_no_lines_give_no_rows(spark, sf0001):
    t = load_tpch(spark, sf0001)
    t["lineitem"] = t["lineitem"].limit(0)
    assert ol.drill_down_profit(t).isEmpty() and ol.placed_lines(t).isEmpty()
