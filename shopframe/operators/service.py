"""How the shop serves its customers: where orders wait, how long questions wait, and what to reorder in time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopframe.functions.sqltext import status_code_sql
from shopframe.functions.text import leading_int, norm, status_code
from shopframe.functions.time import shop_clock
from shopframe.operators.changes import replay_status, update_targets
from shopframe.operators.messaging import ADMIN, BOT

PERIOD_DAYS = 28
PERIODS = 12


def order_timeline(orders: DataFrame, updates: DataFrame) -> DataFrame:
    """One row per order and unbroken stay in one status, numbered from 1; ``left_at`` is null for the last."""
    applied, _ = update_targets(updates, orders)
    moves = replay_status(orders, applied).filter(~F.col("code").eqNullSafe(F.col("prev_code"))).select(
        "order_id", F.col("code").alias("status"), shop_clock("received_at").alias("entered_at"), "update_id", F.lit(1).alias("moved"))
    placed = orders.select(F.col("id").alias("order_id"), status_code("status").alias("status"), F.col("created_at").alias("entered_at"),
                           F.lit(None).cast("long").alias("update_id"), F.lit(0).alias("moved"))
    stays = Window.partitionBy("order_id").orderBy("moved", "entered_at", "update_id")  # a few rows each
    return placed.unionByName(moves).select(
        "order_id", F.row_number().over(stays).cast("long").alias("step"), "status", "entered_at",
        F.lead("entered_at").over(stays).alias("left_at"), "update_id")


def support_response_times(messages: DataFrame) -> DataFrame:
    """One row per time that a customer waited for an answer of the shop's staff.

    A wait and the answer that ends it have the same number of answers before them.  That number is
    counted within each day and added to the count of earlier days, so a long
    chat is spread over many tasks.
    """
    sender, receiver = norm("sender"), norm("receiver")
    other = F.when(sender == ADMIN, receiver).otherwise(sender)
    rows = messages.filter(((sender == ADMIN) | (receiver == ADMIN)) & ~other.isin(ADMIN, BOT, "") & F.col("created_at").isNotNull()).select(
        other.alias("customer"), (sender == ADMIN).alias("answer"), "created_at", "id", F.to_date("created_at").alias("day"))
    days = rows.groupBy("customer", "day").agg(F.count_if("answer").alias("answers"))
    earlier = Window.partitionBy("customer").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("customer", "day", F.coalesce(F.sum("answers").over(earlier), F.lit(0)).alias("before_day"))
    same_day = Window.partitionBy("customer", "day").orderBy("created_at", "id").rowsBetween(Window.unboundedPreceding, -1)
    numbered = rows.withColumn("before", F.coalesce(F.count_if("answer").over(same_day), F.lit(0))).join(days, ["customer", "day"])
    waits = numbered.groupBy("customer", (F.col("before_day") + F.col("before")).alias("wait")).agg(
        F.min(F.when(~F.col("answer"), F.struct("created_at", "id"))).alias("first"),
        F.count_if(~F.col("answer")).alias("messages"),
        F.min(F.when(F.col("answer"), F.col("created_at"))).alias("answered_at")).filter("messages > 0")
    return waits.select(
        F.col("first.id").alias("first_message_id"), "customer", F.col("first.created_at").alias("asked_at"), "messages", "answered_at",
        F.floor(F.timestamp_diff("MICROSECOND", F.col("first.created_at"), F.col("answered_at")) / 1_000_000).alias("wait_seconds"))


def restock_plan(orders: DataFrame, lines: DataFrame, products: DataFrame, periods: int = PERIODS) -> DataFrame:
    """Units each product sold in the last 28 days, what was to be expected of them, what to expect next and to reorder.

    A product sells few units a month, so one month says little about the next.  The forecast is the mean of up to ``periods``
    months, counted from the product's first sale, times the shop's trend: its last three months against those months.
    """
    dated = orders.select(F.col("id").alias("order_id"), F.to_date("created_at").alias("day"))
    last = dated.agg(F.max("day").alias("last"))
    sold = lines.filter("quantity >= 1").select("order_id", "product_id", "quantity").join(dated, "order_id").join(F.broadcast(last))
    age = F.floor(F.date_diff("last", "day") / PERIOD_DAYS).cast("int")  # 0 for the days that end with the latest order
    monthly = sold.groupBy("product_id", age.alias("age")).agg(F.sum("quantity").alias("units"))

    def expected(first: int):
        """Mean units of the months from ``first`` on."""
        known = F.least(F.max("age") - first + 1, F.lit(periods))
        units = F.sum(F.when(F.col("age").between(first, first + periods - 1), F.col("units")))
        return F.coalesce(F.when(known > 0, units / known), F.lit(0.0))

    whole = monthly.groupBy("age").agg(F.sum("units").alias("units"))

    def trend(first: int):
        recent, all_ = (F.avg(F.when(F.col("age").between(first, first + n - 1), F.col("units"))) for n in (3, periods))
        return F.coalesce(recent / all_, F.lit(1.0))

    trends = whole.agg(trend(0).alias("trend"), trend(1).alias("earlier_trend"))
    per_product = monthly.groupBy("product_id").agg(
        F.sum(F.when(F.col("age") == 0, F.col("units"))).alias("actual"), expected(1).alias("backtest"), expected(0).alias("forecast"))
    stock = products.select(F.col("id").alias("product_id"), leading_int("quantity").alias("stock"))
    planned = stock.join(per_product, "product_id", "left").join(F.broadcast(trends)).select(
        "product_id", F.coalesce("actual", F.lit(0)).cast("long").alias("actual"),
        F.coalesce(F.col("backtest") * F.col("earlier_trend"), F.lit(0.0)).alias("backtest"),
        F.coalesce(F.col("forecast") * F.col("trend"), F.lit(0.0)).alias("forecast"), "stock")
    return planned.withColumn("reorder", F.greatest(F.ceil("forecast") - F.col("stock"), F.lit(0)).cast("long"))


# Reference SQL (DuckDB).

ORDER_TIMELINE_SQL = f"""
WITH u AS (
  SELECT DISTINCT ON (update_id) update_id, received_at,
         try_cast(nullif(regexp_extract(trim(order_ref), '^[0-9]+', 0), '') AS BIGINT) AS order_id,
         CASE WHEN lower(trim(channel)) = 'momo' THEN CASE WHEN result_code = 0 THEN 'processing' ELSE 'failed' END
              ELSE {status_code_sql('status')} END AS code
  FROM order_updates),
events AS (
  SELECT id AS order_id, 0 AS moved, created_at AS moment, NULL AS update_id, {status_code_sql('status')} AS code FROM shop_orders
  UNION ALL
  SELECT order_id, 1, make_timestamp(epoch_us(received_at) + 25200000000), update_id, code
  FROM u WHERE order_id IN (SELECT id FROM shop_orders)),
stays AS (
  SELECT *, lag(code) OVER w IS DISTINCT FROM code OR moved = 0 AS starts FROM events
  WINDOW w AS (PARTITION BY order_id ORDER BY moved, moment, update_id))
SELECT order_id, row_number() OVER w AS step, code AS status, moment AS entered_at, lead(moment) OVER w AS left_at, update_id
FROM stays WHERE starts WINDOW w AS (PARTITION BY order_id ORDER BY moved, moment, update_id)
"""

SUPPORT_RESPONSE_TIMES_SQL = """
WITH m AS (
  SELECT id, created_at, lower(trim(sender)) = 'admin' AS answer,
         CASE WHEN lower(trim(sender)) = 'admin' THEN lower(trim(receiver)) ELSE lower(trim(sender)) END AS customer
  FROM chat_messages
  WHERE created_at IS NOT NULL AND (lower(trim(sender)) = 'admin' OR lower(trim(receiver)) = 'admin')),
n AS (
  SELECT *, coalesce(sum(answer::INT) OVER (PARTITION BY customer ORDER BY created_at, id
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS wait
  FROM m WHERE customer NOT IN ('admin', 'bot', ''))
SELECT arg_min(id, (created_at, id)) FILTER (NOT answer) AS first_message_id, customer,
       min(created_at) FILTER (NOT answer) AS asked_at, count(*) FILTER (NOT answer) AS messages,
       min(created_at) FILTER (answer) AS answered_at,
       CAST(floor((epoch_us(min(created_at) FILTER (answer)) - epoch_us(min(created_at) FILTER (NOT answer))) / 1000000) AS BIGINT)
         AS wait_seconds
FROM n GROUP BY customer, wait HAVING count(*) FILTER (NOT answer) > 0
"""
