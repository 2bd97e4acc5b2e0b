"""Entry points for catalog, order and review views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopframe.operators import catalog as C
from shopframe.operators import orders as O
from shopframe.operators import reviews as V
from shopframe.plans.outputs import materialize, run_folder
from shopframe.sources.tables import Tables


def coupon_listing(spark: SparkSession, base: str, status=None, code=None, discount_type=None,
                   min_total=None, page: int = 1, size: int = 10) -> DataFrame:
    return C.coupon_listing(Tables(spark, base).coupons, status, code, discount_type,
                            min_total, page, size)


def customer_lookup(spark: SparkSession, base: str) -> DataFrame:
    """Customers referenced by any order (the key table is the orders' customer ids)."""
    t = Tables(spark, base)
    keys = t.shop_orders.filter(F.col("customer_id") != 0).select(F.col("customer_id").alias("id"))
    return C.customer_lookup(t.customers, keys)


def category_products(spark: SparkSession, base: str, slugs=None) -> DataFrame:
    t = Tables(spark, base)
    return C.category_products(t.categories, t.products, t.coupons, slugs)


def product_details(spark: SparkSession, base: str, ids=None, slugs=None) -> DataFrame:
    t = Tables(spark, base)
    return C.product_details(t.products, t.categories, t.coupons, ids, slugs)


def search_products(spark: SparkSession, base: str, keyword: str = "áo", category_id=None,
                    status=None, brand=None, in_description: bool = False) -> DataFrame:
    t = Tables(spark, base)
    return C.search_products(t.products, t.categories, keyword, category_id, status, brand,
                             in_description)


def related_products(spark: SparkSession, base: str, n: int = 20) -> DataFrame:
    return C.related_products(Tables(spark, base).products, n)


def category_tree(spark: SparkSession, base: str) -> DataFrame:
    return C.category_tree(Tables(spark, base).categories)


def category_levels(spark: SparkSession, base: str) -> DataFrame:
    return C.category_levels(Tables(spark, base).categories)


def footer_menu_tree(spark: SparkSession, base: str, keyword=None, page: int = 1,
                     size: int = 10) -> DataFrame:
    """The menu tree over categories standing in as menu items."""
    items = C.categories_as_menu(Tables(spark, base).categories)
    return C.footer_menu_tree(items, keyword, page, size)


def search_orders(spark: SparkSession, base: str, keyword: str = "nguyen", status=None,
                  page: int = 1, size: int = 8) -> DataFrame:
    t = Tables(spark, base)
    return O.search_orders(t.shop_orders, t.order_lines, t.products, keyword, status, page, size)


def order_details(spark: SparkSession, base: str, keep_unknown: bool = False) -> DataFrame:
    t = Tables(spark, base)
    return O.order_details(t.shop_orders, t.order_lines, t.products, keep_unknown)


def order_history(spark: SparkSession, base: str, view: str = "history", emails=None) -> DataFrame:
    t = Tables(spark, base)
    return O.order_history(t.shop_orders, t.order_lines, view, emails)


def customer_purchases(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return O.customer_purchases(t.customers, t.shop_orders, t.order_lines, t.products)


def campaign_audience(spark: SparkSession, base: str, code: str | None = None,
                      run_id: str | None = None) -> DataFrame:
    """Outbox for ``code``; by default the first coupon code whose flag reads as 0."""
    t = Tables(spark, base)
    if code is None:
        code = _first_zero_flag_code(t.coupons)
    out = run_folder(spark, "campaign_audience", run_id)
    return materialize(O.campaign_audience(t.customers, t.coupons, code), f"{out}/outbox")


def _first_zero_flag_code(coupons: DataFrame) -> str:
    row = (coupons.filter(F.trim("description") == "0").orderBy("id").select("code").limit(1)
           .collect())
    return row[0][0] if row else ""


def product_reviews(spark: SparkSession, base: str, product_ids=None, rating=None,
                    has_image=None, has_video=None, page: int = 1, size: int = 5) -> DataFrame:
    t = Tables(spark, base)
    return V.product_reviews(t.reviews, t.customers, t.products, product_ids, rating,
                             has_image, has_video, page, size)


def review_summary(spark: SparkSession, base: str) -> DataFrame:
    t = Tables(spark, base)
    return V.review_summary(t.reviews, t.products)
