"""Entry points for order histories, response times and reordering."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopframe.operators import service as P
from shopframe.sources.tables import Tables


def order_timeline(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return P.order_timeline(t.shop_orders, t.order_updates)


def support_response_times(spark: SparkSession, base: str) -> DataFrame:
    return P.support_response_times(Tables(spark, base).chat_messages)


def restock_plan(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return P.restock_plan(t.shop_orders, t.order_lines, t.products)
