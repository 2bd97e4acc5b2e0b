"""Buyer and admin notifications derived from order, review and status events.

These functions are shared by the batch jobs and by the streaming job: the
same row-wise rules apply to a whole table or to one micro-batch.  Joins to
``customers`` and ``orders`` are stream-static joins in the streaming form.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopframe.functions.sqltext import status_code_sql
from shopframe.functions.text import leading_int_or_null, norm, status_code
from shopframe.functions.time import shop_clock
from shopframe.operators.common import rank_within_ranges

COLUMNS = ["recipient_type", "user_id", "type", "source_id", "order_id", "review_id", "status",
           "created_at"]


def _row(recipient, user_id, kind, source_id, order_id, review_id, status, created_at):
    return [F.lit(recipient).alias("recipient_type"), user_id.cast("long").alias("user_id"),
            F.lit(kind).alias("type"), source_id.cast("long").alias("source_id"),
            order_id.cast("long").alias("order_id"), review_id.cast("long").alias("review_id"),
            status.cast("string").alias("status"), created_at.alias("created_at")]


def order_notifications(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """A known buyer gets 'order_created'; admin gets 'new_order' unless paid by MoMo."""
    known = customers.select(F.col("id").alias("customer_id"))
    none = F.lit(None)
    buyer = orders.join(known, "customer_id", "left_semi").select(*_row(
        "customer", F.col("customer_id"), "order_created", F.col("id"), F.col("id"), none, none,
        F.col("created_at")))
    admin = orders.filter(F.coalesce(norm("payment_method"), F.lit("")) != "momo").select(*_row(
        "admin", none, "new_order", F.col("id"), F.col("id"), none, none, F.col("created_at")))
    return buyer.unionByName(admin)


def review_notifications(reviews: DataFrame) -> DataFrame:
    none = F.lit(None)
    return reviews.select(*_row("admin", none, "new_review", F.col("id"), none, F.col("id"), none,
                                F.col("created_at")))


def order_status_changes(updates: DataFrame) -> DataFrame:
    """Admin status changes with a readable order id: update_id, order_id, code, at."""
    return updates.filter(norm("channel") == "admin").select(
        "update_id", leading_int_or_null("order_ref").alias("order_id"),
        status_code("status").alias("code"), shop_clock("received_at").alias("at")).filter("order_id is not null")


def status_change_notifications(changes: DataFrame, buyers: DataFrame, customers: DataFrame) -> DataFrame:
    """Status changes notify the order's buyer (``buyers``: order_id, customer_id) if the buyer has an account."""
    known = buyers.join(customers.select(F.col("id").alias("customer_id")), "customer_id", "left_semi")
    return changes.join(known, "order_id").select(*_row(
        "customer", F.col("customer_id"), "status", F.col("update_id"), F.col("order_id"),
        F.lit(None), F.col("code"), F.col("at")))


def order_buyers(orders: DataFrame) -> DataFrame:
    return orders.select(F.col("id").alias("order_id"), "customer_id")


def status_notifications(updates: DataFrame, orders: DataFrame, customers: DataFrame) -> DataFrame:
    return status_change_notifications(order_status_changes(updates), order_buyers(orders), customers)


def notifications_from_events(orders: DataFrame, reviews: DataFrame, updates: DataFrame,
                              customers: DataFrame) -> DataFrame:
    """All notifications of the three event tables (updates counted once per update_id)."""
    return (order_notifications(orders, customers)
            .unionByName(review_notifications(reviews))
            .unionByName(status_notifications(updates.dropDuplicates(["update_id"]), orders, customers)))


def notification_feed(notifications: DataFrame, orders: DataFrame, lines: DataFrame,
                      products: DataFrame) -> DataFrame:
    """Per recipient, notifications newest first with the order's status, total and products.

    Lines whose product is gone are left out of the product array.  The
    admin feed is the same list keyed by recipient type with no user id.
    """
    names = (lines.join(products.select(F.col("id").alias("product_id"), "name"), "product_id")
             .groupBy("order_id")
             .agg(F.array_sort(F.collect_list(F.struct(
                 F.col("id").alias("line_id"), "product_id", "name", "quantity"))).alias("products")))
    o = orders.select(F.col("id").alias("order_id"), status_code("status").alias("order_status"),
                      "final_total")
    feed = notifications.join(o, "order_id", "left").join(names, "order_id", "left")
    ranked = rank_within_ranges(feed, ["recipient_type", "user_id"],
                                [F.col("created_at").desc(), F.col("type").asc(), F.col("source_id").desc()])
    return ranked.select("recipient_type", "user_id", "rank", "type", "source_id", "order_id",
                         "review_id", "status", "created_at", "order_status", "final_total",
                         F.coalesce("products", F.array().cast(
                             "array<struct<line_id:bigint,product_id:bigint,name:string,quantity:int>>"))
                         .alias("products"))


# Reference SQL (DuckDB) for the notifications of all three event tables.

NOTIFICATIONS_SQL = """
SELECT 'customer' AS recipient_type, o.customer_id AS user_id, 'order_created' AS type,
       o.id AS source_id, o.id AS order_id, CAST(NULL AS BIGINT) AS review_id,
       CAST(NULL AS VARCHAR) AS status, o.created_at
FROM shop_orders o WHERE o.customer_id IN (SELECT id FROM customers)
UNION ALL
SELECT 'admin', NULL, 'new_order', id, id, NULL, NULL, created_at FROM shop_orders
WHERE coalesce(lower(trim(payment_method)), '') <> 'momo'
UNION ALL
SELECT 'admin', NULL, 'new_review', id, NULL, id, NULL, created_at FROM reviews
UNION ALL
SELECT 'customer', o.customer_id, 'status', u.update_id, o.id, NULL, __CODE__,
       make_timestamp(epoch_us(u.received_at) + 25200000000)
FROM (SELECT DISTINCT ON (update_id) * FROM order_updates) u
JOIN shop_orders o ON o.id = try_cast(nullif(regexp_extract(trim(u.order_ref), '^[0-9]+', 0), '') AS BIGINT)
WHERE lower(trim(u.channel)) = 'admin' AND o.customer_id IN (SELECT id FROM customers)
""".replace("__CODE__", status_code_sql("u.status"))
