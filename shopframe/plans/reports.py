"""Entry points for the sales reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopframe.operators import reports as R
from shopframe.sources.tables import Tables


def revenue_by_period(spark: SparkSession, base: str, period: str = "month",
                      start=None, end=None) -> DataFrame:
    return R.revenue_by_period(Tables(spark, base).shop_orders, period, start, end)


def orders_by_month(spark: SparkSession, base: str, start=None, end=None) -> DataFrame:
    return R.orders_by_month(Tables(spark, base).shop_orders, start, end)


def top_products(spark: SparkSession, base: str, start="2025-01-01", end="2025-12-31",
                 n: int = 5) -> DataFrame:
    t = Tables(spark, base)
    return R.top_products(t.shop_orders, t.order_lines, t.products, start, end, n)


def customer_segments(spark: SparkSession, base: str, start="2025-01-01",
                      end="2025-12-31") -> DataFrame:
    return R.customer_segments(Tables(spark, base).shop_orders, start, end)


def dashboard_kpis(spark: SparkSession, base: str, as_of=None) -> DataFrame:
    t = Tables(spark, base)
    return R.dashboard_kpis(t.shop_orders, t.products, t.customers, as_of)


def daily_revenue(spark: SparkSession, base: str, start=None, end=None) -> DataFrame:
    return R.daily_revenue(Tables(spark, base).shop_orders, start, end)


def recent_orders(spark: SparkSession, base: str, n: int = 10) -> DataFrame:
    return R.recent_orders(Tables(spark, base).shop_orders, n)


def delivered_revenue_by_month(spark: SparkSession, base: str, year: int = 2025) -> DataFrame:
    return R.delivered_revenue_by_month(Tables(spark, base).shop_orders, year)


def order_status_counts(spark: SparkSession, base: str) -> DataFrame:
    return R.order_status_counts(Tables(spark, base).shop_orders)


def category_revenue_by_channel(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return R.category_revenue_by_channel(t.shop_orders, t.order_lines, t.products, t.categories)


def current_period_metrics(spark: SparkSession, base: str, as_of=None) -> DataFrame:
    return R.current_period_metrics(Tables(spark, base).shop_orders, as_of)


def best_sellers(spark: SparkSession, base: str, n: int = 5) -> DataFrame:
    t = Tables(spark, base)
    return R.best_sellers(t.order_lines, t.products, n)


def low_stock(spark: SparkSession, base: str, threshold: int = 30) -> DataFrame:
    return R.low_stock(Tables(spark, base).products, threshold)


def new_customers(spark: SparkSession, base: str, as_of=None, days: int = 7) -> DataFrame:
    return R.new_customers(Tables(spark, base).customers, as_of, days)


def operations_summary(spark: SparkSession, base: str, as_of=None,
                       status: str = "completed") -> DataFrame:
    t = Tables(spark, base)
    return R.operations_summary(t.shop_orders, t.products, as_of, status)


def product_performance(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return R.product_performance(t.products, t.order_lines, t.shop_orders, t.reviews)


def customer_value_summary(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return R.customer_value_summary(t.shop_orders, t.customers)


def distinct_buyers_estimate(spark: SparkSession, base: str) -> DataFrame:
    return R.distinct_buyers_estimate(Tables(spark, base).shop_orders)


def order_value_quantiles(spark: SparkSession, base: str) -> DataFrame:
    return R.order_value_quantiles(Tables(spark, base).shop_orders)


def coupon_performance(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return R.coupon_performance(t.shop_orders, t.coupons)


def customer_cohorts(spark: SparkSession, base: str) -> DataFrame:
    return R.customer_cohorts(Tables(spark, base).shop_orders)
