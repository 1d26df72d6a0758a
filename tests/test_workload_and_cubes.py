"""Workload queries and cube reports against reference SQL run by DuckDB on the same files."""

from __future__ import annotations

import pytest

from oracle import duck, same_rows
from tessera.plans import cubes, workload_runs, workload_sql

CASES = [
    (workload_runs.pricing_summary, workload_sql.PRICING_SUMMARY_SQL, True),
    (workload_runs.shipping_priority, workload_sql.SHIPPING_PRIORITY_SQL, True),
    (workload_runs.local_supplier_volume, workload_sql.LOCAL_SUPPLIER_VOLUME_SQL, True),
    (workload_runs.forecast_revenue_change, workload_sql.FORECAST_REVENUE_CHANGE_SQL, True),
    (workload_runs.volume_shipping, workload_sql.VOLUME_SHIPPING_SQL, True),
    (workload_runs.national_market_share, workload_sql.NATIONAL_MARKET_SHARE_SQL, True),
    (workload_runs.product_type_profit, workload_sql.PRODUCT_TYPE_PROFIT_SQL, True),
    (workload_runs.returned_item_reporting, workload_sql.RETURNED_ITEM_REPORTING_SQL, True),
    (workload_runs.important_stock, workload_sql.IMPORTANT_STOCK_SQL, False),
    (workload_runs.shipping_modes_priority, workload_sql.SHIPPING_MODES_PRIORITY_SQL, True),
    (workload_runs.shipping_modes_priority_decode, workload_sql.SHIPPING_MODES_PRIORITY_DECODE_SQL, True),
    (workload_runs.customer_distribution, workload_sql.CUSTOMER_DISTRIBUTION_SQL, True),
    (workload_runs.promotion_effect, workload_sql.PROMOTION_EFFECT_SQL, True),
    (workload_runs.top_supplier, workload_sql.TOP_SUPPLIER_SQL, True),
    (workload_runs.small_quantity_order_revenue, workload_sql.SMALL_QUANTITY_ORDER_REVENUE_SQL, True),
    (workload_runs.large_volume_customer, workload_sql.LARGE_VOLUME_CUSTOMER_SQL, True),
    (workload_runs.discounted_revenue, workload_sql.DISCOUNTED_REVENUE_SQL, True),
    (workload_runs.potential_part_promotion, workload_sql.POTENTIAL_PART_PROMOTION_SQL, True),
    (workload_runs.minimum_cost_supplier, workload_sql.MINIMUM_COST_SUPPLIER_SQL, True),
    (workload_runs.order_priority_check, workload_sql.ORDER_PRIORITY_CHECK_SQL, True),
    (workload_runs.parts_supplier_relationship, workload_sql.PARTS_SUPPLIER_RELATIONSHIP_SQL, True),
    (workload_runs.waiting_suppliers, workload_sql.WAITING_SUPPLIERS_SQL, True),
    (workload_runs.global_sales_opportunity, workload_sql.GLOBAL_SALES_OPPORTUNITY_SQL, True),
    (cubes.supplier_quantity_cube, cubes.SUPPLIER_QUANTITY_CUBE_SQL, False),
    (cubes.priority_mode_tax_revenue_cube, cubes.PRIORITY_MODE_TAX_REVENUE_CUBE_SQL, False),
    (cubes.order_status_count_cube, cubes.ORDER_STATUS_COUNT_CUBE_SQL, False),
    (cubes.line_price_sum_cube, cubes.LINE_PRICE_SUM_CUBE_SQL, False),
    (cubes.quantity_avg_cube, cubes.QUANTITY_AVG_CUBE_SQL, False),
    (cubes.balance_min_cube, cubes.BALANCE_MIN_CUBE_SQL, False),
    (cubes.retail_price_max_cube, cubes.RETAIL_PRICE_MAX_CUBE_SQL, False),
    (cubes.labeled_revenue_cube, cubes.LABELED_REVENUE_CUBE_SQL, True),
]


@pytest.mark.parametrize("query,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_dir, folder, query, sql, ordered):
    root = f"{data_dir}/{folder}"
    actual = [tuple(r) for r in query(spark, root).collect()]
    expected = duck(root).execute(sql).fetchall()
    assert same_rows(actual, expected, ordered=ordered) == ""
    # At sf0.01 the default nation of these two queries has no suppliers.
    if folder == "sf0.01" and query not in (workload_runs.important_stock, workload_runs.potential_part_promotion):
        assert len(actual) > 0


@pytest.mark.parametrize("query", ["important_stock", "small_quantity_order_revenue", "discounted_revenue", "potential_part_promotion"])
def test_rare_results_on_larger_tables(spark, data_dir, query):
    """These four find something only in larger tables; an empty or null answer would prove nothing."""
    sql = {c[0].__name__: c[1] for c in CASES}[query]
    root = f"{data_dir}/sf0.1"
    actual = [tuple(r) for r in getattr(workload_runs, query)(spark, root).collect()]
    assert actual and actual[0][0] is not None
    assert same_rows(actual, duck(root).execute(sql).fetchall()) == ""
