"""Entry points for recommendations, identities, reconciliation and review moderation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopframe.operators import insights as I
from shopframe.operators import reviews as V
from shopframe.plans.outputs import materialize, run_folder
from shopframe.sources.tables import Tables


def bought_together(spark: SparkSession, base: str, n: int = I.PARTNERS) -> DataFrame:
    t = Tables(spark, base)
    return I.bought_together(t.shop_orders, t.order_lines, t.products, n)


def customer_recommendations(spark: SparkSession, base: str, n: int = I.RECOMMENDED) -> DataFrame:
    t = Tables(spark, base)
    return I.customer_recommendations(t.shop_orders, t.order_lines, t.products, t.customers, n)


def customer_identities(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return I.customer_identities(t.shop_orders, t.customers)


def order_reconciliation(spark: SparkSession, base: str, run_id: str | None = None) -> DataFrame:
    """Check every order's amounts; the list of refunds due is written too."""
    t = Tables(spark, base)
    out = run_folder(spark, "order_reconciliation", run_id)
    checked = materialize(I.order_reconciliation(t.shop_orders, t.order_lines, t.order_updates), f"{out}/orders")
    materialize(checked.filter("refund_due > 0").select("order_id", "refund_due"), f"{out}/refunds_due")
    return checked


def review_moderation(spark: SparkSession, base: str, run_id: str | None = None) -> DataFrame:
    """Write the next reviews snapshot and the actions that did not apply."""
    t = Tables(spark, base)
    out = run_folder(spark, "review_moderation", run_id)
    left, refused = V.moderated_reviews(t.reviews, t.shop_requests)
    left = materialize(left, f"{out}/reviews")
    materialize(refused, f"{out}/refused_actions")
    return left.select(F.col("id").alias("review_id"), "helpful_count", "reply", "is_verified", "actions")
