"""The workload queries at their default parameters, as functions of ``(spark, root)``.

``root`` is the folder holding ``tpch_<table>.parquet`` files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.plans import workload as w
from tessera.sources.tables import load_tpch


def _t(spark: SparkSession, root: str):
    return load_tpch(spark, root)


def pricing_summary(spark: SparkSession, root: str) -> DataFrame:
    return w.pricing_summary(_t(spark, root))


def shipping_priority(spark: SparkSession, root: str) -> DataFrame:
    return w.shipping_priority(_t(spark, root))


def local_supplier_volume(spark: SparkSession, root: str) -> DataFrame:
    return w.local_supplier_volume(_t(spark, root))


def forecast_revenue_change(spark: SparkSession, root: str) -> DataFrame:
    return w.forecast_revenue_change(_t(spark, root))


def volume_shipping(spark: SparkSession, root: str) -> DataFrame:
    return w.volume_shipping(_t(spark, root))


def national_market_share(spark: SparkSession, root: str) -> DataFrame:
    return w.national_market_share(_t(spark, root))


def product_type_profit(spark: SparkSession, root: str) -> DataFrame:
    return w.product_type_profit(_t(spark, root))


def returned_item_reporting(spark: SparkSession, root: str) -> DataFrame:
    return w.returned_item_reporting(_t(spark, root))


def important_stock(spark: SparkSession, root: str) -> DataFrame:
    return w.important_stock(_t(spark, root))


def shipping_modes_priority(spark: SparkSession, root: str) -> DataFrame:
    return w.shipping_modes_priority(_t(spark, root))


def shipping_modes_priority_decode(spark: SparkSession, root: str) -> DataFrame:
    return w.shipping_modes_priority_decode(_t(spark, root))


def customer_distribution(spark: SparkSession, root: str) -> DataFrame:
    return w.customer_distribution(_t(spark, root))


def promotion_effect(spark: SparkSession, root: str) -> DataFrame:
    return w.promotion_effect(_t(spark, root))


def top_supplier(spark: SparkSession, root: str) -> DataFrame:
    return w.top_supplier(_t(spark, root))


def small_quantity_order_revenue(spark: SparkSession, root: str) -> DataFrame:
    return w.small_quantity_order_revenue(_t(spark, root))


def large_volume_customer(spark: SparkSession, root: str) -> DataFrame:
    return w.large_volume_customer(_t(spark, root))


def discounted_revenue(spark: SparkSession, root: str) -> DataFrame:
    return w.discounted_revenue(_t(spark, root))


def potential_part_promotion(spark: SparkSession, root: str) -> DataFrame:
    return w.potential_part_promotion(_t(spark, root))


def minimum_cost_supplier(spark: SparkSession, root: str) -> DataFrame:
    return w.minimum_cost_supplier(_t(spark, root))


def order_priority_check(spark: SparkSession, root: str) -> DataFrame:
    return w.order_priority_check(_t(spark, root))


def parts_supplier_relationship(spark: SparkSession, root: str) -> DataFrame:
    return w.parts_supplier_relationship(_t(spark, root))


def waiting_suppliers(spark: SparkSession, root: str) -> DataFrame:
    return w.waiting_suppliers(_t(spark, root))


def global_sales_opportunity(spark: SparkSession, root: str) -> DataFrame:
    return w.global_sales_opportunity(_t(spark, root))
