"""Views across tables: products bought together, people behind orders, and amounts that don't add up."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopframe.functions.sqltext import status_code_sql
from shopframe.functions.text import leading_int_or_null, norm, status_code
from shopframe.operators.changes import CANCELLED, distinct_updates
from shopframe.operators.common import global_rank
from shopframe.operators.graph import connected_components

PARTNERS = 20
RECOMMENDED = 10


def bought_together(orders: DataFrame, lines: DataFrame, products: DataFrame, n: int = PARTNERS) -> DataFrame:
    """For each product, the ``n`` products that most orders hold together with it.

    Pairs are formed within an order, which holds a few products, and summed
    before the shuffle, so a best seller costs no more than its lines.
    """
    held = (lines.select("order_id", "product_id").distinct()
            .join(orders.select(F.col("id").alias("order_id")), "order_id", "left_semi")
            .join(products.select(F.col("id").alias("product_id")), "product_id", "left_semi"))
    pairs = (held.join(held.withColumnRenamed("product_id", "partner_id"), "order_id")
             .filter("product_id <> partner_id")
             .groupBy("product_id", "partner_id").agg(F.count(F.lit(1)).alias("orders_together")))
    best = Window.partitionBy("product_id").orderBy(F.desc("orders_together"), "partner_id")
    ranked = pairs.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= n)
    sold = held.groupBy("product_id").agg(F.count(F.lit(1)).alias("_orders"))
    return ranked.join(sold, "product_id").select(
        "product_id", "partner_id", "rank", "orders_together",
        (F.col("orders_together") / F.col("_orders")).alias("share"))


def customer_recommendations(orders: DataFrame, lines: DataFrame, products: DataFrame, customers: DataFrame,
                             n: int = RECOMMENDED) -> DataFrame:
    """For each customer, ``n`` active products to buy next: customer_id, rank, product_id, score.

    A product's score is the sum, over what the customer has bought, of how often the two are bought in the same order,
    in proportion to the orders that hold the customer's product.  Best sellers the customer hasn't bought fill up what is missing, with score 0.
    """
    active = products.filter(norm("status") == "active").select(F.col("id").alias("product_id"))
    placed = orders.filter(~status_code("status").eqNullSafe(F.lit(CANCELLED))).select(F.col("id").alias("order_id"), "customer_id")
    sold = lines.select("order_id", "product_id").join(placed, "order_id")
    popular = sold.join(active, "product_id").groupBy("product_id").agg(F.count(F.lit(1)).alias("sold"))
    known = customers.select(F.col("id").alias("customer_id")).distinct()
    owned = sold.select("customer_id", "product_id").distinct().join(known, "customer_id", "left_semi")
    partners = bought_together(orders, lines, products).select("product_id", "partner_id", "share")
    likely = (owned.join(partners, "product_id").groupBy("customer_id", F.col("partner_id").alias("product_id"))
              .agg(F.sum("share").alias("score")).join(active, "product_id", "left_semi"))
    # Among so many best sellers more than the customer owns, at least n are new to the customer.
    most = owned.groupBy("customer_id").agg(F.count(F.lit(1)).alias("n_owned"))
    best = global_rank(popular, [F.col("sold").desc(), F.col("product_id").asc()]).withColumnRenamed("rank", "place")
    wanted = known.join(most, "customer_id", "left").select("customer_id", F.explode(F.sequence(
        F.lit(1), (F.coalesce("n_owned", F.lit(0)) + n).cast("int"))).alias("place"))
    filler = wanted.join(best, "place").select("customer_id", "product_id", F.lit(0.0).alias("score"))
    choice = likely.select("customer_id", "product_id", "score").unionByName(filler).join(
        owned, ["customer_id", "product_id"], "left_anti").groupBy("customer_id", "product_id").agg(F.max("score").alias("score"))
    order = Window.partitionBy("customer_id").orderBy(F.round("score", 9).desc(), F.desc("sold"), "product_id")
    ranked = choice.join(popular, "product_id", "left").withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= n)
    return ranked.select("customer_id", "rank", "product_id", "score")


def customer_identities(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """The person behind each order: orders linked by account, email or phone, however long the chain.

    Links join contact details, not orders: a guest email on a million orders
    is one node.  An order without any detail is a person of its own.
    """
    def details(account, email, phone):
        digits = F.regexp_replace(phone, "[^0-9]", "")
        return F.array_compact(F.array(
            F.concat(F.lit("account "), account.cast("string")),
            F.when(norm(email) != "", F.concat(F.lit("email "), norm(email))),
            F.when(digits != "", F.concat(F.lit("phone "), digits))))

    account = F.when(F.col("customer_id") != 0, F.col("customer_id"))
    placed = orders.select(F.col("id").alias("order_id"),
                           details(account, F.col("customer_email"), F.col("customer_phone")).alias("details"))
    known = customers.select(details(F.col("id"), F.col("email"), F.col("phone")).alias("details"))
    links = placed.select("details").union(known).distinct().filter(F.size("details") > 1).select(
        F.col("details")[0].alias("a"), F.explode(F.slice("details", 2, 2)).alias("b"))
    people = connected_components(links)
    of_order = placed.withColumn("node", F.get("details", F.lit(0))).join(people, "node", "left").select(
        "order_id", F.coalesce("component", "node", F.concat(F.lit("order "), F.col("order_id"))).alias("_person"))
    totals = of_order.groupBy("_person").agg(F.min("order_id").alias("person_id"),
                                             F.count(F.lit(1)).alias("person_orders"))
    return of_order.join(totals, "_person").select("order_id", "person_id", "person_orders")


def order_reconciliation(orders: DataFrame, lines: DataFrame, updates: DataFrame) -> DataFrame:
    """Each order's stored amounts against its lines and payments, with the refund due if it was paid and cancelled."""
    sums = lines.groupBy("order_id").agg(
        F.sum((F.col("quantity") * F.col("price")).cast("decimal(28,2)")).alias("_lines"))
    last = F.struct("received_at", "update_id")
    cancels = (norm("channel") == "admin") & F.coalesce(status_code("status") == CANCELLED, F.lit(False))
    log = (distinct_updates(updates).withColumn("order_id", leading_int_or_null("order_ref")).groupBy("order_id")
           .agg(F.bool_or((norm("channel") == "momo") & (F.col("result_code") == 0)).alias("_paid"),
                F.max_by(cancels, last).alias("_cancelled")))
    o = (orders.withColumnRenamed("id", "order_id").join(sums, "order_id", "left").join(log, "order_id", "left"))
    lines_total = F.coalesce("_lines", F.lit(0)).cast("decimal(38,2)")
    paid = F.coalesce("_paid", F.lit(False))
    cancelled = F.coalesce("_cancelled", status_code("status") == CANCELLED, F.lit(False))
    return o.select(
        "order_id", lines_total.alias("lines_total"),
        (F.col("total") - lines_total).cast("decimal(38,2)").alias("total_gap"),
        (F.col("final_total") - (F.col("total") - F.col("discount") + F.col("shipping")))
        .cast("decimal(38,2)").alias("final_gap"),
        paid.alias("paid"),
        F.when(paid & cancelled, F.col("final_total")).otherwise(F.lit(0)).cast("decimal(18,2)").alias("refund_due"))


# Reference SQL (DuckDB).

BOUGHT_TOGETHER_SQL = """
WITH h AS (SELECT DISTINCT order_id, product_id FROM order_lines
           WHERE order_id IN (SELECT id FROM shop_orders) AND product_id IN (SELECT id FROM products)),
p AS (SELECT a.product_id, b.product_id AS partner_id, count(*) AS orders_together
      FROM h a JOIN h b ON a.order_id = b.order_id AND a.product_id <> b.product_id GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY orders_together DESC, partner_id) AS rank FROM p)
SELECT product_id, partner_id, rank, orders_together,
       orders_together / (SELECT count(*) FROM h WHERE h.product_id = r.product_id) AS share
FROM r WHERE rank <= 20
"""

ORDER_RECONCILIATION_SQL = f"""
WITH l AS (SELECT order_id, sum(quantity * price) AS s FROM order_lines GROUP BY 1),
u AS (SELECT DISTINCT ON (update_id) *,
             try_cast(nullif(regexp_extract(trim(order_ref), '^[0-9]+', 0), '') AS BIGINT) AS order_id
      FROM order_updates),
g AS (SELECT order_id, bool_or(lower(trim(channel)) = 'momo' AND result_code = 0) AS paid,
             arg_max(lower(trim(channel)) = 'admin' AND coalesce({status_code_sql('status')} = 'cancelled', false),
                     (received_at, update_id)) AS cancelled
      FROM u GROUP BY 1)
SELECT o.id AS order_id, coalesce(l.s, 0) AS lines_total, o.total - coalesce(l.s, 0) AS total_gap,
       o.final_total - (o.total - o.discount + o.shipping) AS final_gap, coalesce(g.paid, false) AS paid,
       CASE WHEN g.paid AND coalesce(g.cancelled, {status_code_sql('o.status')} = 'cancelled')
            THEN o.final_total ELSE 0 END AS refund_due
FROM shop_orders o LEFT JOIN l ON l.order_id = o.id LEFT JOIN g ON g.order_id = o.id
"""
