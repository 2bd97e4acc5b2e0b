"""Order views: search, details with nested lines, buyer history, purchases, outbox.

Lines are nested by grouping them per order (``collect_list`` of structs,
sorted) and joining the result back -- one shuffle on the order key instead
of the per-order lookups the shop screens make.  Paged views pick the page
first and fetch lines only for the orders on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopframe.functions.sqltext import fold_sql, leading_int_sql, norm_sql, status_code_sql
from shopframe.functions.text import contains_literal, fold, leading_int, norm, status_code
from shopframe.operators.common import paginate, rank_within

HISTORY_STATUSES = ("delivered", "cancelled", "processing", "shipping", "awaiting_payment")
PENDING_STATUSES = ("delivered", "cancelled", "processing", "shipping")

SEARCH_ITEM = "array<struct<line_id:bigint,product_id:bigint,name:string,quantity:int," \
              "price:decimal(18,2),size:string,color:string>>"
DETAIL_LINE = "array<struct<line_id:bigint,product_id:bigint,name:string,image:string," \
              "quantity:int,price:decimal(18,2),size:string,color:string,catalog_price:bigint>>"
HISTORY_ITEM = "array<struct<line_id:bigint,product_id:bigint,quantity:int," \
               "price:decimal(18,2),size:string,color:string>>"


def _nest(lines: DataFrame, fields: list, name: str) -> DataFrame:
    """One row per order with its lines as a struct array sorted by line id."""
    return (lines.groupBy("order_id")
            .agg(F.array_sort(F.collect_list(F.struct(*fields))).alias(name)))


def search_orders(orders: DataFrame, lines: DataFrame, products: DataFrame, keyword: str,
                  status: str | None = None, page: int = 1, size: int = 8) -> DataFrame:
    """Orders whose buyer name, email or phone contains the keyword, newest first, paged."""
    needle = fold(F.lit(keyword))
    hit = F.lit(False)
    for c in ("customer_name", "customer_email", "customer_phone"):
        hit = hit | F.coalesce(contains_literal(fold(c), needle), F.lit(False))
    if status is not None:
        hit = hit & (status_code("status") == status)
    page_rows = paginate(orders.filter(hit), [F.col("created_at").desc(), F.col("id").desc()],
                         page, size, total_col="total_matches")
    # The page holds at most ``size`` orders: a broadcast of bounded size.
    on_page = F.broadcast(page_rows.select(F.col("id").alias("order_id")))
    named = (lines.join(on_page, "order_id", "left_semi")
             .join(products.select(F.col("id").alias("product_id"), "name"), "product_id"))
    items = _nest(named, [F.col("id").alias("line_id"), "product_id", "name", "quantity",
                          "price", "size", "color"], "items")
    out = page_rows.join(items, page_rows["id"] == items["order_id"], "left")
    return out.select("rank", "id", "customer_name", "customer_email", "status", "final_total",
                      "created_at", F.coalesce("items", F.array().cast(SEARCH_ITEM)).alias("items"),
                      "total_matches")


def order_details(orders: DataFrame, lines: DataFrame, products: DataFrame,
                  keep_unknown: bool = False) -> DataFrame:
    """Every order with its lines nested; unknown products dropped or kept with NULLs."""
    catalog = products.select(F.col("id").alias("product_id"), "name", "image",
                              leading_int("price").alias("catalog_price"))
    joined = lines.join(catalog, "product_id", "left" if keep_unknown else "inner")
    nested = _nest(joined, [F.col("id").alias("line_id"), "product_id", "name", "image",
                            "quantity", "price", "size", "color", "catalog_price"], "lines")
    out = orders.join(nested, orders["id"] == nested["order_id"], "left")
    return out.select("id", "customer_name", "customer_email", "status", "total", "final_total",
                      "created_at", F.coalesce("lines", F.array().cast(DETAIL_LINE)).alias("lines"))


def order_history(orders: DataFrame, lines: DataFrame, view: str = "history",
                  emails: list[str] | None = None) -> DataFrame:
    """Each buyer's orders by email, newest first, for the history or pending view."""
    allowed = PENDING_STATUSES if view == "pending" else HISTORY_STATUSES
    o = orders.select(norm("customer_email").alias("buyer_key"), F.col("id").alias("order_id"),
                      status_code("status").alias("status"), "final_total", "created_at")
    o = o.filter((F.col("buyer_key") != "") & F.col("status").isin(*allowed))
    if emails is not None:
        o = o.filter(F.col("buyer_key").isin(*[e.strip().lower() for e in emails]))
    ranked = rank_within(o, ["buyer_key"], [F.col("created_at").desc(), F.col("order_id").desc()],
                         F.to_date("created_at"), bucket_desc=True)
    items = _nest(lines.join(o.select("order_id"), "order_id", "left_semi"),
                  [F.col("id").alias("line_id"), "product_id", "quantity", "price", "size", "color"],
                  "items")
    return (ranked.join(items, "order_id", "left")
            .select("buyer_key", "rank", "order_id", "status", "final_total", "created_at",
                    F.coalesce("items", F.array().cast(HISTORY_ITEM)).alias("items")))


def customer_purchases(customers: DataFrame, orders: DataFrame, lines: DataFrame,
                       products: DataFrame) -> DataFrame:
    """Every customer with purchase lines flattened, newest first, matched on customer id."""
    bought = (lines.select(F.col("id").alias("line_id"), "order_id", "product_id", "quantity", "price")
              .join(orders.select(F.col("id").alias("order_id"), "customer_id", "created_at"),
                    "order_id")
              .join(products.select(F.col("id").alias("product_id"),
                                    F.col("name").alias("product_name")), "product_id")
              .join(customers.select(F.col("id").alias("customer_id")), "customer_id", "left_semi"))
    ranked = rank_within(bought, ["customer_id"],
                         [F.col("created_at").desc(), F.col("order_id").desc(),
                          F.col("line_id").asc()],
                         F.to_date("created_at"), bucket_desc=True)
    c = customers.select(F.col("id").alias("customer_id"), "full_name")
    return (c.join(ranked, "customer_id", "left")
            .select("customer_id", "full_name", "order_id", "line_id", "product_name", "quantity",
                    "price", "created_at", "rank"))


def _reads_as_zero(c) -> F.Column:
    """Description flag test: leading number equal to 0, or no leading number."""
    text = F.trim(c)
    number = F.regexp_extract(text, r"^[0-9]+(\.[0-9]+)?", 0)
    return c.isNotNull() & ((number == "") | (number.try_cast("decimal(38,10)") == 0))


def campaign_audience(customers: DataFrame, coupons: DataFrame, code: str) -> DataFrame:
    """Every customer paired with the coupon ``code`` when its description flag reads as 0.

    The coupon's terms are a scalar subquery (one row, lowest qualifying id),
    evaluated once and attached to each customer row.
    """
    chosen = (coupons.filter((norm("code") == code.strip().lower()) & _reads_as_zero(F.col("description")))
              .agg(F.min_by(F.struct("code", "discount_type", "discount_value"), F.col("id")).alias("c")))
    terms = chosen.select("c").scalar()
    out = customers.select(F.col("id").alias("customer_id"), "full_name", "email",
                           terms.alias("c"))
    return out.filter(F.col("c").isNotNull()).select(
        "customer_id", "full_name", "email", F.col("c.code").alias("coupon_code"),
        F.col("c.discount_type").alias("discount_type"),
        F.col("c.discount_value").alias("discount_value"))


# Reference SQL (DuckDB) with the entry points' default parameters.

ORDER_DETAILS_SQL = f"""
WITH n AS (
  SELECT l.order_id, list({{'line_id': l.id, 'product_id': l.product_id, 'name': p.name,
    'image': p.image, 'quantity': l.quantity, 'price': l.price, 'size': l.size, 'color': l.color,
    'catalog_price': {leading_int_sql('p.price')}}} ORDER BY l.id) AS lines
  FROM order_lines l JOIN products p ON p.id = l.product_id GROUP BY 1)
SELECT o.id, o.customer_name, o.customer_email, o.status, o.total, o.final_total, o.created_at,
       coalesce(n.lines, []) AS lines
FROM shop_orders o LEFT JOIN n ON n.order_id = o.id
"""

ORDER_HISTORY_SQL = f"""
WITH o AS (
  SELECT {norm_sql('customer_email')} AS buyer_key, id AS order_id,
         {status_code_sql('status')} AS status, final_total, created_at
  FROM shop_orders),
i AS (
  SELECT order_id, list({{'line_id': id, 'product_id': product_id, 'quantity': quantity,
    'price': price, 'size': size, 'color': color}} ORDER BY id) AS items
  FROM order_lines GROUP BY 1)
SELECT buyer_key, row_number() OVER (PARTITION BY buyer_key ORDER BY created_at DESC, o.order_id DESC) AS rank,
       o.order_id, status, final_total, created_at, coalesce(i.items, []) AS items
FROM o LEFT JOIN i ON i.order_id = o.order_id
WHERE buyer_key <> '' AND status IN ('delivered','cancelled','processing','shipping','awaiting_payment')
"""

SEARCH_ORDERS_SQL = f"""
WITH m AS (
  SELECT * FROM shop_orders
  WHERE coalesce(strpos({fold_sql('customer_name')}, 'nguyen') > 0, false)
     OR coalesce(strpos({fold_sql('customer_email')}, 'nguyen') > 0, false)
     OR coalesce(strpos({fold_sql('customer_phone')}, 'nguyen') > 0, false)),
r AS (
  SELECT *, row_number() OVER (ORDER BY created_at DESC, id DESC) AS rank, count(*) OVER () AS total_matches
  FROM m QUALIFY rank <= 8),
i AS (
  SELECT l.order_id, list({{'line_id': l.id, 'product_id': l.product_id, 'name': p.name,
    'quantity': l.quantity, 'price': l.price, 'size': l.size, 'color': l.color}} ORDER BY l.id) AS items
  FROM order_lines l JOIN products p ON p.id = l.product_id GROUP BY 1)
SELECT rank, id, customer_name, customer_email, status, final_total, created_at,
       coalesce(i.items, []) AS items, total_matches
FROM r LEFT JOIN i ON i.order_id = r.id
"""

CUSTOMER_PURCHASES_SQL = """
WITH b AS (
  SELECT o.customer_id, o.id AS order_id, l.id AS line_id, p.name AS product_name, l.quantity,
         l.price, o.created_at
  FROM order_lines l JOIN shop_orders o ON o.id = l.order_id JOIN products p ON p.id = l.product_id)
SELECT c.id AS customer_id, c.full_name, b.order_id, b.line_id, b.product_name, b.quantity, b.price,
       b.created_at,
       CASE WHEN b.line_id IS NOT NULL THEN row_number() OVER (
         PARTITION BY c.id ORDER BY b.created_at DESC, b.order_id DESC, b.line_id) END AS rank
FROM customers c LEFT JOIN b ON b.customer_id = c.id
"""
