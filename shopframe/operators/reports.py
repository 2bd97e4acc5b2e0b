"""Sales reports over orders and their lines.

Each report is one aggregation plan.  Filters are written on the raw
``created_at`` column so they reach the Parquet scan, aggregations run
partial-then-final (a hot buyer or best seller is combined map-side before
the shuffle), and top-k reports use a distributed ``orderBy().limit()``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopframe.functions.sqltext import fold_trim_sql, leading_int_sql, norm_sql, status_code_sql
from shopframe.functions.text import fold_trim, is_cancelled, is_delivered, leading_int, norm, status_code
from shopframe.functions.time import in_range, midnight, ntz, parse_as_of, period_key
from shopframe.operators.common import global_rank, single_row, top_n


def _zero():
    """Decimal zero for money sums over no rows."""
    return F.lit(0).cast("decimal(28,2)")


# Spending tiers of the customer report (labels as the shop shows them).
TIER_NEW, TIER_LOYAL, TIER_VIP = "Khách mới", "Khách trung thành", "Khách VIP"
TIER_LOW, TIER_HIGH = 500000, 1000000


def spend_tier(spend):
    """Below 500,000 new; 500,000 to 1,000,000 inclusive loyal; otherwise (NULL too) VIP."""
    return (F.when(spend < TIER_LOW, F.lit(TIER_NEW))
            .when((spend >= TIER_LOW) & (spend <= TIER_HIGH), F.lit(TIER_LOYAL))
            .otherwise(F.lit(TIER_VIP)))


def revenue_by_period(orders: DataFrame, period: str = "month", start=None, end=None) -> DataFrame:
    """Sum of ``final_total`` per calendar label, every status, empty periods absent."""
    if period not in ("day", "month", "quarter", "year"):
        period = "month"
    return (orders.filter(in_range("created_at", start, end))
            .groupBy(period_key("created_at", period).alias("period"))
            .agg(F.sum("final_total").cast("decimal(28,2)").alias("revenue")))


def orders_by_month(orders: DataFrame, start=None, end=None) -> DataFrame:
    """Order count per 'yyyy-MM'; the range applies only when both bounds are set."""
    if start is not None and end is not None:
        orders = orders.filter(in_range("created_at", start, end))
    return (orders.groupBy(F.date_format("created_at", "yyyy-MM").alias("month"))
            .agg(F.count(F.lit(1)).alias("orders")))


def top_products(orders: DataFrame, lines: DataFrame, products: DataFrame,
                 start, end, n: int = 5) -> DataFrame:
    """Units sold per product id in a date range, cancelled orders included."""
    n = 5 if n is None or n < 1 else min(int(n), 20)
    in_window = orders.filter(in_range("created_at", start, end)).select(F.col("id").alias("order_id"))
    units = (lines.join(in_window, "order_id", "left_semi")
             .groupBy("product_id").agg(F.sum("quantity").alias("units_sold")))
    named = units.join(products.select(F.col("id").alias("product_id"), "name"), "product_id")
    ranked = top_n(named, n, [F.col("units_sold").desc_nulls_last(), F.col("product_id").asc()])
    return ranked.select("rank", "product_id", "name", F.col("units_sold").cast("long"))


def customer_segments(orders: DataFrame, start, end) -> DataFrame:
    """Buyers per spending tier; buyers are emails, all NULL emails one buyer."""
    buyers = (orders.filter(in_range("created_at", start, end))
              .groupBy(F.rtrim(F.lower("customer_email")).alias("buyer"))
              .agg(F.sum("total").alias("spend")))
    return (buyers.groupBy(spend_tier(F.col("spend")).alias("customer_group"))
            .agg(F.count(F.lit(1)).alias("customers")))


def dashboard_kpis(orders: DataFrame, products: DataFrame, customers: DataFrame,
                   as_of=None) -> DataFrame:
    """All orders, today's revenue, active products, customers of the last 7 days."""
    today = parse_as_of(as_of).date()
    tomorrow = today + dt.timedelta(days=1)
    is_today = (F.col("created_at") >= midnight(today)) & (F.col("created_at") < midnight(tomorrow))
    o = orders.agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.coalesce(F.sum(F.when(is_today, F.col("final_total"))), _zero())
        .cast("decimal(28,2)").alias("revenue_today"))
    p = products.agg(F.count_if(norm("status") == "active").alias("active_products"))
    since = midnight(today - dt.timedelta(days=7))
    c = customers.filter(F.col("created_at") >= since).agg(F.count(F.lit(1)).alias("new_customers"))
    return single_row(o, p, c)


def daily_revenue(orders: DataFrame, start=None, end=None) -> DataFrame:
    """Revenue per day; a NULL sum is 0; days without orders are absent."""
    return (orders.filter(in_range("created_at", start, end))
            .groupBy(F.to_date("created_at").alias("day"))
            .agg(F.coalesce(F.sum("final_total"), _zero()).cast("decimal(28,2)").alias("revenue")))


def recent_orders(orders: DataFrame, n: int = 10) -> DataFrame:
    """The newest ``n`` orders for the dashboard."""
    ranked = top_n(orders, n, [F.col("created_at").desc(), F.col("id").desc()])
    return ranked.select("rank", "id", F.col("customer_email").alias("customer"),
                         F.col("final_total").alias("total"), "status",
                         F.col("created_at").alias("date"))


def delivered_revenue_by_month(orders: DataFrame, year: int = 2025) -> DataFrame:
    """Sum of ``total`` of delivered orders per month number of one year."""
    in_year = (F.col("created_at") >= midnight(dt.date(year, 1, 1))) & \
              (F.col("created_at") < midnight(dt.date(year + 1, 1, 1)))
    return (orders.filter(in_year & is_delivered("status"))
            .groupBy(F.month("created_at").alias("month"))
            .agg(F.sum("total").cast("decimal(28,2)").alias("revenue")))


def order_status_counts(orders: DataFrame) -> DataFrame:
    """Orders per status code (spellings merged); no ratio is computed."""
    return (orders.groupBy(status_code("status").alias("name"))
            .agg(F.count(F.lit(1)).alias("value")))


def category_revenue_by_channel(orders: DataFrame, lines: DataFrame, products: DataFrame,
                                categories: DataFrame) -> DataFrame:
    """Delivered line value per category, split into wallet (online) and COD (offline)."""
    method = norm("payment_method")
    delivered = orders.filter(is_delivered("status")).select(
        F.col("id").alias("order_id"),
        F.when(method.isin("momo", "vnpay"), "online").when(method == "cod", "offline").alias("channel"))
    cats = F.broadcast(categories.select(F.col("id").alias("category_id"), F.col("name").alias("category")))
    prod = products.select(F.col("id").alias("product_id"), "category_id")
    value = F.col("quantity") * F.col("price")
    joined = (lines.select("order_id", "product_id", "quantity", "price")
              .join(delivered, "order_id").join(prod, "product_id").join(cats, "category_id"))
    zero = F.lit(0).cast("decimal(38,2)")
    return (joined.groupBy("category_id", "category").agg(
        F.coalesce(F.sum(F.when(F.col("channel") == "online", value)), zero)
        .cast("decimal(38,2)").alias("online"),
        F.coalesce(F.sum(F.when(F.col("channel") == "offline", value)), zero)
        .cast("decimal(38,2)").alias("offline")))


def current_period_metrics(orders: DataFrame, as_of=None) -> DataFrame:
    """Totals today and this calendar month; counts today and this ISO week."""
    today = parse_as_of(as_of).date()
    month_start = today.replace(day=1)
    month_end = (month_start + dt.timedelta(days=32)).replace(day=1)
    week_start = today - dt.timedelta(days=today.weekday())
    week_end = week_start + dt.timedelta(days=7)
    lo, hi = min(month_start, week_start), max(month_end, week_end)
    ts = F.col("created_at")
    day = (ts >= midnight(today)) & (ts < midnight(today + dt.timedelta(days=1)))
    month = (ts >= midnight(month_start)) & (ts < midnight(month_end))
    week = (ts >= midnight(week_start)) & (ts < midnight(week_end))
    return (orders.filter((ts >= midnight(lo)) & (ts < midnight(hi))).agg(
        F.coalesce(F.sum(F.when(day, F.col("total"))), _zero()).cast("decimal(28,2)").alias("revenue_today"),
        F.coalesce(F.sum(F.when(month, F.col("total"))), _zero()).cast("decimal(28,2)").alias("revenue_month"),
        F.count_if(day).alias("orders_today"),
        F.count_if(week).alias("orders_week")))


def best_sellers(lines: DataFrame, products: DataFrame, n: int = 5) -> DataFrame:
    """All-time units per folded product name, namesakes merged."""
    per_product = lines.groupBy("product_id").agg(F.sum("quantity").alias("units"))
    named = per_product.join(
        products.select(F.col("id").alias("product_id"), "name",
                        fold_trim("name").alias("folded")), "product_id")
    groups = named.groupBy("folded").agg(F.sum("units").alias("units"), F.min("name").alias("name"))
    ranked = top_n(groups, n, [F.col("units").desc_nulls_last(), F.col("folded").asc()])
    return ranked.select("rank", "name", F.col("units").cast("long"))


def low_stock(products: DataFrame, threshold: int = 30) -> DataFrame:
    """Products of any status with stock below ``threshold``, lowest first."""
    low = products.select(F.col("id").alias("product_id"), "name",
                          leading_int("quantity").alias("stock")).filter(F.col("stock") < threshold)
    ranked = global_rank(low, [F.col("stock").asc(), F.col("product_id").asc()])
    return ranked.select(F.col("rank").cast("int"), "product_id", "name", "stock")


def new_customers(customers: DataFrame, as_of=None, days: int = 7) -> DataFrame:
    """Customers created at or after midnight ``days`` before the as-of date."""
    since = midnight(parse_as_of(as_of).date() - dt.timedelta(days=days))
    return customers.filter(F.col("created_at") >= since).select("id", "full_name", "email", "created_at")


def operations_summary(orders: DataFrame, products: DataFrame, as_of=None,
                       status: str = "completed") -> DataFrame:
    """Today's total for one status code, pending orders, products with stock below 5."""
    today = parse_as_of(as_of).date()
    ts = F.col("created_at")
    day = (ts >= midnight(today)) & (ts < midnight(today + dt.timedelta(days=1)))
    code = status_code("status")
    o = orders.agg(
        F.coalesce(F.sum(F.when(day & (code == status), F.col("total"))), _zero())
        .cast("decimal(28,2)").alias("revenue_today"),
        F.count_if(code == "pending").alias("pending_orders"))
    p = products.agg(F.count_if(leading_int("quantity") < 5).alias("low_stock_products"))
    return single_row(o, p)


def daily_sales_facts(orders: DataFrame, lines: DataFrame, start=None, end_exclusive=None) -> DataFrame:
    """One row per order day: counts, revenue, gross, delivered gross, units, buyers."""
    if start is not None:
        orders = orders.filter(F.col("created_at") >= midnight(start))
    if end_exclusive is not None:
        orders = orders.filter(F.col("created_at") < midnight(end_exclusive))
    units = (lines.filter(F.col("quantity") >= 1).groupBy("order_id")
             .agg(F.sum("quantity").alias("units")))
    code = status_code("status")
    buyer = norm("customer_email")
    o = orders.select(F.col("id").alias("order_id"), F.to_date("created_at").alias("day"),
                      "final_total", "total", code.alias("code"),
                      F.when(buyer != "", buyer).alias("buyer"))
    return (o.join(units, "order_id", "left").groupBy("day").agg(
        F.count(F.lit(1)).alias("orders"),
        F.coalesce(F.sum("final_total"), _zero()).cast("decimal(28,2)").alias("revenue"),
        F.coalesce(F.sum("total"), _zero()).cast("decimal(28,2)").alias("gross"),
        F.coalesce(F.sum(F.when(F.col("code") == "delivered", F.col("total"))), _zero())
        .cast("decimal(28,2)").alias("delivered_gross"),
        F.count_if(F.col("code") == "cancelled").alias("cancelled_orders"),
        F.coalesce(F.sum("units"), F.lit(0)).cast("long").alias("units"),
        F.count_distinct("buyer").alias("buyers")))


def product_performance(products: DataFrame, lines: DataFrame, orders: DataFrame,
                        reviews: DataFrame) -> DataFrame:
    """Per product: units and value sold in live orders, reviews, mean rating, stock."""
    live = orders.filter(~is_cancelled("status")).select(F.col("id").alias("order_id"))
    sold = (lines.filter(F.col("quantity") >= 1).join(live, "order_id", "left_semi")
            .groupBy("product_id").agg(
                F.sum("quantity").alias("units_sold"),
                F.sum(F.col("quantity") * F.col("price")).alias("sales")))
    rated = (reviews.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.avg(F.when(F.col("rating").between(1, 5), F.col("rating"))).alias("avg_rating")))
    return (products.select(F.col("id").alias("product_id"), leading_int("quantity").alias("stock"))
            .join(sold, "product_id", "left").join(rated, "product_id", "left")
            .select("product_id",
                    F.coalesce("units_sold", F.lit(0)).cast("long").alias("units_sold"),
                    F.coalesce("sales", F.lit(0)).cast("decimal(38,2)").alias("sales"),
                    F.coalesce("reviews", F.lit(0)).cast("long").alias("reviews"),
                    F.col("avg_rating").cast("double"), "stock"))


def customer_value_summary(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Per buyer email: orders, spend, first and last order, account and tier."""
    key = norm("customer_email")
    per_buyer = (orders.filter(key != "").groupBy(key.alias("buyer_key")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.coalesce(F.sum("total"), _zero()).cast("decimal(28,2)").alias("spend"),
        F.min("created_at").alias("first_order_at"),
        F.max("created_at").alias("last_order_at")))
    accounts = (customers.groupBy(norm("email").alias("buyer_key"))
                .agg(F.min("id").alias("customer_id")))
    return (per_buyer.join(accounts, "buyer_key", "left")
            .withColumn("tier", spend_tier(F.col("spend")))
            .select("buyer_key", "orders", "spend", "first_order_at", "last_order_at",
                    "customer_id", "tier"))


def distinct_buyers_estimate(orders: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct buyer emails per month."""
    key = norm("customer_email")
    return (orders.filter(key != "")
            .groupBy(F.date_format("created_at", "yyyy-MM").alias("month"))
            .agg(F.approx_count_distinct(key, rsd).cast("double").alias("buyers_estimate")))


def order_value_quantiles(orders: DataFrame, accuracy: int = 100000) -> DataFrame:
    """Approximate p50, p90 and p99 of ``final_total`` per month."""
    q = F.percentile_approx("final_total", [0.5, 0.9, 0.99], accuracy)
    return (orders.filter(F.col("final_total").isNotNull())
            .groupBy(F.date_format("created_at", "yyyy-MM").alias("month"))
            .agg(q.alias("q"))
            .select("month", *[F.col("q")[i].cast("double").alias(n)
                               for i, n in enumerate(("p50", "p90", "p99"))]))


def coupon_performance(orders: DataFrame, coupons: DataFrame) -> DataFrame:
    """Per coupon used: orders, discount given, revenue kept, cancelled orders."""
    cancelled = is_cancelled("status")
    used = orders.filter(F.col("coupon_id") != 0).groupBy("coupon_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.coalesce(F.sum("discount"), _zero()).cast("decimal(28,2)").alias("discount_total"),
        F.coalesce(F.sum(F.when(~cancelled, F.col("final_total"))), _zero())
        .cast("decimal(28,2)").alias("revenue"),
        F.count_if(cancelled).alias("cancelled_orders"))
    codes = coupons.groupBy(F.col("id").alias("coupon_id")).agg(F.min("code").alias("code"))
    return (used.join(F.broadcast(codes), "coupon_id", "left")
            .select("coupon_id", "code", "orders", "discount_total", "revenue", "cancelled_orders"))


def customer_cohorts(orders: DataFrame) -> DataFrame:
    """Buyers by the month of their first order, and what each cohort bought in later months.

    A buyer is a non-empty e-mail (trimmed, lower-cased).  One row per cohort
    month and month offset with orders: distinct active buyers, orders and
    revenue (sum of final totals, 0 when none).  The per-buyer first month is
    a pre-aggregated table joined back by key; no window spans a buyer.
    """
    key = norm("customer_email")
    o = orders.filter(key != "").select(key.alias("buyer"), F.trunc(F.to_date("created_at"), "month").alias("m"),
                                       "final_total")
    first = o.groupBy("buyer").agg(F.min("m").alias("cohort_m"))
    j = o.join(first, "buyer")
    offset = (F.year("m") * 12 + F.month("m") - F.year("cohort_m") * 12 - F.month("cohort_m")).cast("int")
    return (j.groupBy(F.date_format("cohort_m", "yyyy-MM").alias("cohort"), offset.alias("months_since"))
            .agg(F.count_distinct("buyer").alias("buyers"), F.count(F.lit(1)).alias("orders"),
                 F.coalesce(F.sum("final_total"), _zero()).cast("decimal(28,2)").alias("revenue")))


# Reference SQL (DuckDB) for the reports, with the parameters the entry
# points use by default.

_CODE = status_code_sql("status")

REVENUE_BY_MONTH_SQL = """
SELECT strftime(created_at, '%Y-%m') AS period, CAST(sum(final_total) AS DECIMAL(28,2)) AS revenue
FROM shop_orders GROUP BY 1
"""

ORDERS_BY_MONTH_SQL = """
SELECT strftime(created_at, '%Y-%m') AS month, count(*) AS orders FROM shop_orders GROUP BY 1
"""

TOP_PRODUCTS_2025_SQL = """
WITH u AS (
  SELECT l.product_id, sum(l.quantity) AS units_sold
  FROM order_lines l JOIN shop_orders o ON o.id = l.order_id
  WHERE o.created_at >= TIMESTAMP '2025-01-01' AND o.created_at <= TIMESTAMP '2025-12-31'
  GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY units_sold DESC NULLS LAST, u.product_id) AS INTEGER) AS rank,
       u.product_id, p.name, CAST(units_sold AS BIGINT) AS units_sold
FROM u JOIN products p ON p.id = u.product_id
QUALIFY rank <= 5
"""

CUSTOMER_SEGMENTS_2025_SQL = """
WITH b AS (
  SELECT rtrim(lower(customer_email)) AS buyer, sum(total) AS spend FROM shop_orders
  WHERE created_at >= TIMESTAMP '2025-01-01' AND created_at <= TIMESTAMP '2025-12-31'
  GROUP BY 1)
SELECT CASE WHEN spend < 500000 THEN 'Khách mới'
            WHEN spend >= 500000 AND spend <= 1000000 THEN 'Khách trung thành'
            ELSE 'Khách VIP' END AS customer_group, count(*) AS customers
FROM b GROUP BY 1
"""

DASHBOARD_KPIS_SQL = """
SELECT (SELECT count(*) FROM shop_orders) AS total_orders,
       (SELECT CAST(coalesce(sum(final_total), 0) AS DECIMAL(28,2)) FROM shop_orders
         WHERE created_at >= TIMESTAMP '2025-12-31' AND created_at < TIMESTAMP '2026-01-01') AS revenue_today,
       (SELECT count(*) FROM products WHERE lower(trim(status)) = 'active') AS active_products,
       (SELECT count(*) FROM customers WHERE created_at >= TIMESTAMP '2025-12-24') AS new_customers
"""

DAILY_REVENUE_SQL = """
SELECT CAST(created_at AS DATE) AS day, CAST(coalesce(sum(final_total), 0) AS DECIMAL(28,2)) AS revenue
FROM shop_orders GROUP BY 1
"""

RECENT_ORDERS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY created_at DESC, id DESC) AS INTEGER) AS rank, id,
       customer_email AS customer, final_total AS total, status, created_at AS date
FROM shop_orders QUALIFY rank <= 10
"""

DELIVERED_REVENUE_BY_MONTH_SQL = f"""
SELECT CAST(month(created_at) AS INTEGER) AS month, CAST(sum(total) AS DECIMAL(28,2)) AS revenue
FROM shop_orders
WHERE created_at >= TIMESTAMP '2025-01-01' AND created_at < TIMESTAMP '2026-01-01'
  AND {_CODE} = 'delivered'
GROUP BY 1
"""

ORDER_STATUS_COUNTS_SQL = f"""
SELECT {_CODE} AS name, count(*) AS value FROM shop_orders GROUP BY 1
"""

CATEGORY_REVENUE_BY_CHANNEL_SQL = f"""
SELECT c.id AS category_id, c.name AS category,
  CAST(coalesce(sum(CASE WHEN {norm_sql('o.payment_method')} IN ('momo','vnpay') THEN l.quantity * l.price END), 0) AS DECIMAL(38,2)) AS online,
  CAST(coalesce(sum(CASE WHEN {norm_sql('o.payment_method')} = 'cod' THEN l.quantity * l.price END), 0) AS DECIMAL(38,2)) AS offline
FROM order_lines l JOIN shop_orders o ON o.id = l.order_id
JOIN products p ON p.id = l.product_id JOIN categories c ON c.id = p.category_id
WHERE {status_code_sql('o.status')} = 'delivered'
GROUP BY 1, 2
"""

CURRENT_PERIOD_METRICS_SQL = """
SELECT
  CAST(coalesce(sum(total) FILTER (WHERE created_at >= TIMESTAMP '2025-12-31' AND created_at < TIMESTAMP '2026-01-01'), 0) AS DECIMAL(28,2)) AS revenue_today,
  CAST(coalesce(sum(total) FILTER (WHERE created_at >= TIMESTAMP '2025-12-01' AND created_at < TIMESTAMP '2026-01-01'), 0) AS DECIMAL(28,2)) AS revenue_month,
  count(*) FILTER (WHERE created_at >= TIMESTAMP '2025-12-31' AND created_at < TIMESTAMP '2026-01-01') AS orders_today,
  count(*) FILTER (WHERE created_at >= TIMESTAMP '2025-12-29' AND created_at < TIMESTAMP '2026-01-05') AS orders_week
FROM shop_orders
"""

BEST_SELLERS_SQL = f"""
WITH g AS (
  SELECT {fold_trim_sql('p.name')} AS folded, min(p.name) AS name, sum(l.quantity) AS units
  FROM order_lines l JOIN products p ON p.id = l.product_id GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY units DESC NULLS LAST, folded) AS INTEGER) AS rank,
       name, CAST(units AS BIGINT) AS units
FROM g QUALIFY rank <= 5
"""

LOW_STOCK_SQL = f"""
WITH s AS (SELECT id AS product_id, name, {leading_int_sql('quantity')} AS stock FROM products)
SELECT CAST(row_number() OVER (ORDER BY stock, product_id) AS INTEGER) AS rank, product_id, name, stock
FROM s WHERE stock < 30
"""

NEW_CUSTOMERS_SQL = """
SELECT id, full_name, email, created_at FROM customers WHERE created_at >= TIMESTAMP '2025-12-24'
"""

OPERATIONS_SUMMARY_SQL = f"""
SELECT
  (SELECT CAST(coalesce(sum(total), 0) AS DECIMAL(28,2)) FROM shop_orders
    WHERE created_at >= TIMESTAMP '2025-12-31' AND created_at < TIMESTAMP '2026-01-01'
      AND {_CODE} = 'completed') AS revenue_today,
  (SELECT count(*) FROM shop_orders WHERE {_CODE} = 'pending') AS pending_orders,
  (SELECT count(*) FROM products WHERE {leading_int_sql('quantity')} < 5) AS low_stock_products
"""

DAILY_SALES_FACTS_SQL = f"""
WITH u AS (SELECT order_id, sum(quantity) AS units FROM order_lines WHERE quantity >= 1 GROUP BY 1)
SELECT CAST(o.created_at AS DATE) AS day, count(*) AS orders,
  CAST(coalesce(sum(final_total), 0) AS DECIMAL(28,2)) AS revenue,
  CAST(coalesce(sum(total), 0) AS DECIMAL(28,2)) AS gross,
  CAST(coalesce(sum(total) FILTER (WHERE {_CODE} = 'delivered'), 0) AS DECIMAL(28,2)) AS delivered_gross,
  count(*) FILTER (WHERE {_CODE} = 'cancelled') AS cancelled_orders,
  CAST(coalesce(sum(u.units), 0) AS BIGINT) AS units,
  count(DISTINCT nullif({norm_sql('customer_email')}, '')) AS buyers
FROM shop_orders o LEFT JOIN u ON u.order_id = o.id
GROUP BY 1
"""

PRODUCT_PERFORMANCE_SQL = f"""
WITH s AS (
  SELECT l.product_id, sum(l.quantity) AS units_sold, sum(l.quantity * l.price) AS sales
  FROM order_lines l WHERE l.quantity >= 1 AND EXISTS (
    SELECT 1 FROM shop_orders o WHERE o.id = l.order_id AND {status_code_sql('o.status')} <> 'cancelled')
  GROUP BY 1),
r AS (
  SELECT product_id, count(*) AS reviews,
         avg(CASE WHEN rating BETWEEN 1 AND 5 THEN rating END) AS avg_rating
  FROM reviews GROUP BY 1)
SELECT p.id AS product_id, CAST(coalesce(s.units_sold, 0) AS BIGINT) AS units_sold,
  CAST(coalesce(s.sales, 0) AS DECIMAL(38,2)) AS sales, coalesce(r.reviews, 0) AS reviews,
  CAST(r.avg_rating AS DOUBLE) AS avg_rating, {leading_int_sql('p.quantity')} AS stock
FROM products p LEFT JOIN s ON s.product_id = p.id LEFT JOIN r ON r.product_id = p.id
"""

CUSTOMER_VALUE_SUMMARY_SQL = f"""
WITH b AS (
  SELECT {norm_sql('customer_email')} AS buyer_key, count(*) AS orders,
    CAST(coalesce(sum(total), 0) AS DECIMAL(28,2)) AS spend,
    min(created_at) AS first_order_at, max(created_at) AS last_order_at
  FROM shop_orders WHERE {norm_sql('customer_email')} <> '' GROUP BY 1),
a AS (SELECT {norm_sql('email')} AS buyer_key, min(id) AS customer_id FROM customers GROUP BY 1)
SELECT b.*, a.customer_id,
  CASE WHEN spend < 500000 THEN 'Khách mới' WHEN spend <= 1000000 THEN 'Khách trung thành'
       ELSE 'Khách VIP' END AS tier
FROM b LEFT JOIN a USING (buyer_key)
"""

COUPON_PERFORMANCE_SQL = f"""
WITH u AS (
  SELECT coupon_id, count(*) AS orders,
    CAST(coalesce(sum(discount), 0) AS DECIMAL(28,2)) AS discount_total,
    CAST(coalesce(sum(final_total) FILTER (WHERE {_CODE} <> 'cancelled'), 0) AS DECIMAL(28,2)) AS revenue,
    count(*) FILTER (WHERE {_CODE} = 'cancelled') AS cancelled_orders
  FROM shop_orders WHERE coupon_id <> 0 GROUP BY 1)
SELECT u.coupon_id, c.code, u.orders, u.discount_total, u.revenue, u.cancelled_orders
FROM u LEFT JOIN (SELECT id, min(code) AS code FROM coupons GROUP BY 1) c ON c.id = u.coupon_id
"""

CUSTOMER_COHORTS_SQL = f"""
WITH o AS (
  SELECT {norm_sql('customer_email')} AS buyer, date_trunc('month', created_at) AS m, final_total
  FROM shop_orders WHERE {norm_sql('customer_email')} <> ''),
f AS (SELECT buyer, min(m) AS cohort_m FROM o GROUP BY 1)
SELECT strftime(f.cohort_m, '%Y-%m') AS cohort,
       CAST((year(o.m) * 12 + month(o.m)) - (year(f.cohort_m) * 12 + month(f.cohort_m)) AS INTEGER) AS months_since,
       count(DISTINCT o.buyer) AS buyers, count(*) AS orders,
       CAST(coalesce(sum(o.final_total), 0) AS DECIMAL(28,2)) AS revenue
FROM o JOIN f USING (buyer) GROUP BY 1, 2
"""
