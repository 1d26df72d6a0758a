"""Sampling statistics and small reports against reference SQL run by DuckDB."""

from __future__ import annotations

import pytest

from oracle import duck, same_rows
from tessera.plans import approximate, jobs

CASES = [
    (approximate.price_strata_stats, approximate.PRICE_STRATA_STATS_SQL),
    (approximate.ship_date_allocation, approximate.SHIP_DATE_ALLOCATION_SQL),
    (approximate.line_budget_rows, approximate.LINE_BUDGET_ROWS_SQL),
    (approximate.approx_local_supplier_report, approximate.LOCAL_SUPPLIER_FULL_SQL),
    (jobs.segment_order_counts, jobs.SEGMENT_ORDER_COUNT_REFERENCE_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_report_matches_reference_sql(spark, data_dir, folder, query, sql):
    root = f"{data_dir}/{folder}"
    actual = [tuple(r) for r in query(spark, root).collect()]
    expected = duck(root).execute(sql).fetchall()
    assert actual and same_rows(actual, expected, rel=1e-6) == ""
