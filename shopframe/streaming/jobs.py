"""Streaming jobs: live hourly sales, notifications, change feed, presence,
attendance answers, message routing and the order update log.

Each job has the shape ``job(spark, base, out, ...)``: it runs the stream
over everything available under ``base`` (``availableNow``), keeps its
checkpoint under ``out`` so a rerun resumes, and returns the job's current
result table.  The per-event rules are shared with the batch jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopframe.functions.text import leading_int_or_null, norm, status_code
from shopframe.functions.time import shop_clock
from shopframe.operators import changes as M
from shopframe.operators import messaging as msg
from shopframe.operators import notifications as N
from shopframe.operators.allocation import opening_stock
from shopframe.plans.outputs import materialize
from shopframe.sources.tables import read_table
from shopframe.streaming.common import (
    batch_writer, each_once, earlier_batches, latest_per_key, read_log, run_until_caught_up, stream_table)


# --- hourly sales ---------------------------------------------------------------

def hourly_sales_stream(spark: SparkSession, base: str, out: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Orders and revenue per shop hour, updated as orders stream in.

    A streaming aggregation in update mode: each micro-batch emits the new
    totals of the hours it touched.  No watermark, so late orders still count
    (state holds one row per hour of history).
    """
    orders = stream_table(spark, base, "shop_orders", max_files_per_trigger)
    hour_start = F.timestamp_add("HOUR", F.hour("created_at"), F.to_date("created_at").cast("timestamp_ntz"))
    hourly = (orders.groupBy(hour_start.alias("hour_start"))
              .agg(F.count(F.lit(1)).alias("orders"),
                   F.coalesce(F.sum("final_total"), F.lit(0)).cast("decimal(28,2)").alias("revenue")))
    run_until_caught_up(hourly, batch_writer(f"{out}/log"), f"{out}/checkpoint", "update")
    return latest_per_key(read_log(spark, f"{out}/log"), ["hour_start"])


# --- notifications --------------------------------------------------------------

def notification_stream(spark: SparkSession, base: str, out: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Buyer and admin notifications from new orders, reviews and admin status changes.

    Orders and updates are one stream, so that each batch knows which of both
    came before.  An update meets the orders that have arrived so far; if its
    order is not among them it is stored, and meets that order in the batch that
    brings it.  Either way its notification is written once, and a resent update is dropped
    however late it comes.
    """
    customers = read_table(spark, base, "customers")
    table = f"{out}/notifications"
    both = (stream_table(spark, base, "shop_orders", max_files_per_trigger)
            .select(F.struct("id", "customer_id", "payment_method", "created_at").alias("placed"))
            .unionByName(stream_table(spark, base, "order_updates", max_files_per_trigger)
                         .select(F.struct("*").alias("updated")), allowMissingColumns=True))

    def notify(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        placed = batch.filter("placed is not null").select("placed.*")
        new = N.order_buyers(placed)
        batch_writer(f"{table}/event=order")(N.order_notifications(placed, customers), batch_id)
        batch_writer(f"{out}/orders")(new, batch_id)

        def notify_status(fresh: DataFrame, batch_id: int) -> None:
            changes = N.order_status_changes(fresh)
            known = earlier_batches(spark, f"{out}/orders", new.schema, batch_id + 1).select(*new.columns)
            early = earlier_batches(spark, f"{out}/waiting", changes.schema, batch_id).select(*changes.columns)
            notes = N.status_change_notifications(changes, known, customers).unionByName(
                N.status_change_notifications(early, new, customers))
            batch_writer(f"{table}/event=status")(notes, batch_id)
            batch_writer(f"{out}/waiting")(changes.join(known, "order_id", "left_anti").select(*changes.columns), batch_id)

        updated = batch.filter("updated is not null").select("updated.*")
        each_once(spark, f"{out}/seen_updates", "update_id", "received_at", notify_status)(updated, batch_id)
        batch.unpersist()

    reviews = N.review_notifications(stream_table(spark, base, "reviews", max_files_per_trigger))
    run_until_caught_up(both, notify, f"{out}/checkpoint_orders")
    run_until_caught_up(reviews, batch_writer(f"{table}/event=review"), f"{out}/checkpoint_reviews")
    return read_log(spark, table).select(*N.COLUMNS)


# --- change feed ----------------------------------------------------------------

def product_events(products: DataFrame) -> DataFrame:
    """Catalog additions (products without a creation time are skipped)."""
    return products.filter(F.col("created_at").isNotNull()).select(
        F.lit("product").alias("entity"), F.col("id").alias("entity_id"), F.lit("add").alias("action"),
        F.col("id").alias("event_id"), F.col("created_at").alias("ts"),
        F.to_json(F.struct("name", "slug", "status")).alias("payload"))


def review_events(reviews: DataFrame) -> DataFrame:
    return reviews.select(
        F.lit("review").alias("entity"), F.col("id").alias("entity_id"), F.lit("add").alias("action"),
        F.col("id").alias("event_id"), F.col("created_at").alias("ts"),
        F.to_json(F.struct("product_id", "rating")).alias("payload"))


def order_status_events(updates: DataFrame) -> DataFrame:
    """Admin status changes with a readable order id (unknown orders are kept)."""
    return (updates.filter(norm("channel") == "admin")
            .withColumn("_oid", leading_int_or_null("order_ref")).filter(F.col("_oid").isNotNull())
            .select(F.lit("order").alias("entity"), F.col("_oid").alias("entity_id"),
                    F.lit("status").alias("action"), F.col("update_id").alias("event_id"),
                    shop_clock("received_at").alias("ts"),
                    F.to_json(F.struct(status_code("status").alias("status"))).alias("payload")))


def change_feed(spark: SparkSession, base: str, out: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """One append-only feed table of catalog, review and order status events."""
    feed = f"{out}/feed"
    products = product_events(stream_table(spark, base, "products", max_files_per_trigger))
    reviews = review_events(stream_table(spark, base, "reviews", max_files_per_trigger))
    updates = stream_table(spark, base, "order_updates", max_files_per_trigger)
    append_status = batch_writer(f"{feed}/source=updates", lambda fresh, _: order_status_events(fresh))
    run_until_caught_up(products, batch_writer(f"{feed}/source=products"), f"{out}/checkpoint_products")
    run_until_caught_up(reviews, batch_writer(f"{feed}/source=reviews"), f"{out}/checkpoint_reviews")
    run_until_caught_up(updates, each_once(spark, f"{out}/seen_updates", "update_id", "received_at", append_status),
                        f"{out}/checkpoint_updates")
    return read_log(spark, feed).drop("source", "batch_id")


# --- presence -------------------------------------------------------------------

SESSION_MINUTES = 10


def connection_events(messages: DataFrame) -> DataFrame:
    """Time online from stand-in sockets: each message opens one of its own for 10 minutes."""
    sender = norm("sender")
    return messages.filter((sender != "bot") & F.col("created_at").isNotNull()).select(
        sender.alias("user"), F.col("created_at").alias("online_from"),
        (F.col("created_at") + F.expr(f"INTERVAL {SESSION_MINUTES} MINUTES")).alias("online_to"))


def _joined_spans(spans: DataFrame, keys: list[str]) -> DataFrame:
    """Overlapping or touching spans with equal ``keys`` joined into one."""
    in_order = Window.partitionBy(*keys).orderBy("online_from", "online_to")
    earlier_end = F.max("online_to").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.when(F.col("online_from") <= earlier_end, 0).otherwise(1)
    return (spans.withColumn("_starts", starts).withColumn("_span", F.sum("_starts").over(in_order))
            .groupBy(*keys, "_span")
            .agg(F.min("online_from").alias("online_from"), F.max("online_to").alias("online_to")))


def online_intervals(spans: DataFrame) -> DataFrame:
    """Maximal online intervals of each user.

    Spans are first joined within each hour, which spreads a busy user over
    many tasks.  A user has at most a few separate spans an hour, so what is
    left for the second step grows with the calendar, not with the traffic.
    """
    hourly = spans.withColumn("_day", F.to_date("online_from")).withColumn("_hour", F.hour("online_from"))
    return _joined_spans(_joined_spans(hourly, ["user", "_day", "_hour"]), ["user"]).select(
        "user", "online_from", "online_to")


def presence_tracking(spark: SparkSession, base: str, out: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Maximal online intervals per user; a user is online while any socket is open.

    Each batch stores the intervals of its own events.  The current table
    joins those of all batches, so the order of arrival makes no difference.
    """
    events = connection_events(stream_table(spark, base, "chat_messages", max_files_per_trigger))
    run_until_caught_up(events, batch_writer(f"{out}/intervals", lambda batch, _: online_intervals(batch)),
                        f"{out}/checkpoint")
    return online_intervals(read_log(spark, f"{out}/intervals").drop("batch_id"))


def presence_intervals(messages: DataFrame) -> DataFrame:
    """Batch form of the presence table."""
    return online_intervals(connection_events(messages))


# --- attendance answers ---------------------------------------------------------------

def punch_keys(punches: DataFrame) -> DataFrame:
    return punches.select("punch_id", "user_id", norm("kind").alias("kind"), "received_at",
                          shop_clock("ts").alias("at")).withColumn("work_date", F.to_date("at"))


def answer_punches(p: DataFrame) -> DataFrame:
    """``p`` (distinct punches as ``punch_keys`` gives them) with the ``outcome`` of each.

    Punches are answered in order of arrival, from the first check-in and the
    first check-out after it of the employee's day.
    """
    day = Window.partitionBy("user_id", "work_date")
    pos = F.struct("received_at", "punch_id")
    p = p.withColumn("_pos", pos)
    p = p.withColumn("_first_in", F.min(F.when(F.col("kind") == "in", F.col("_pos"))).over(day))
    valid_out = (F.col("kind") == "out") & F.col("_first_in").isNotNull() & (F.col("_pos") > F.col("_first_in"))
    p = p.withColumn("_first_out", F.min(F.when(valid_out, F.col("_pos"))).over(day))
    outcome = (F.when(F.col("kind") == "in",
                      F.when(F.col("_pos") == F.col("_first_in"), "checked_in").otherwise("already_checked_in"))
               .when(~valid_out, "rejected")
               .when(F.col("_pos") == F.col("_first_out"), "checked_out")
               .otherwise("already_checked_out"))
    return p.withColumn("outcome", outcome).drop("_pos", "_first_in", "_first_out")


ANSWER = ["punch_id", "user_id", "work_date", "outcome"]


def attendance_stream(spark: SparkSession, base: str, out: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Answer each punch once, from all punches of the employee's day so far.

    Each micro-batch reads the stored punches of the employee-days it
    touches, answers its own, and appends the answers (the employees' feed).
    A file that arrives after newer ones may change earlier answers; those
    are appended again and the latest one counts.  The attendance table gets
    a new version of each employee-day touched.
    """
    def handle(fresh: DataFrame, batch_id: int) -> None:
        p = punch_keys(fresh).persist()
        first, last = p.agg(F.min("work_date"), F.max("work_date")).first()
        before = (earlier_batches(spark, f"{out}/punches", p.schema, batch_id).drop("batch_id")
                  .filter(F.col("work_date").between(F.lit(first), F.lit(last)))
                  .join(p.select("user_id", "work_date").distinct(), ["user_id", "work_date"], "left_semi")
                  .select(*p.columns))
        answers = answer_punches(before.unionByName(p)).persist()
        p.write.mode("overwrite").parquet(f"{out}/punches/batch_id={batch_id}")
        (answers.select(*ANSWER).subtract(answer_punches(before).select(*ANSWER))
         .write.mode("overwrite").parquet(f"{out}/answers/batch_id={batch_id}"))
        (answers.groupBy("user_id", "work_date")
         .agg(F.max(F.when(F.col("outcome") == "checked_in", F.col("at"))).alias("check_in"),
              F.max(F.when(F.col("outcome") == "checked_out", F.col("at"))).alias("check_out"))
         .filter(F.col("check_in").isNotNull())
         .write.mode("overwrite").parquet(f"{out}/attendance/batch_id={batch_id}"))
        answers.unpersist()
        p.unpersist()

    punches = stream_table(spark, base, "punches", max_files_per_trigger)
    run_until_caught_up(punches, each_once(spark, f"{out}/seen", "punch_id", "received_at", handle),
                        f"{out}/checkpoint")
    return latest_per_key(read_log(spark, f"{out}/answers"), ["punch_id"])


def punch_outcomes(punches: DataFrame) -> DataFrame:
    """Batch form of the punch answers."""
    return answer_punches(punch_keys(punches.dropDuplicates(["punch_id"]))).select(*ANSWER)


# --- message routing --------------------------------------------------------------

ADMIN_ONLINE_MINUTES = 15
_SLOT_SECONDS = ADMIN_ONLINE_MINUTES * 60


def _slot(ts) -> F.Column:
    return F.floor(F.unix_micros(ts.cast("timestamp")) / F.lit(_SLOT_SECONDS * 1_000_000)).cast("long")


def admin_slots(messages: DataFrame) -> DataFrame:
    """First and last message of admin in each 15-minute slot."""
    return (messages.filter(norm("sender") == msg.ADMIN).groupBy(_slot(F.col("created_at")).alias("slot"))
            .agg(F.min("created_at").alias("first_at"), F.max("created_at").alias("last_at")))


def admin_online_at(questions: DataFrame, slots: DataFrame) -> DataFrame:
    """``questions`` (message_id, created_at) with ``admin_online``.

    Admin is online during [t, t + 15 min] after each admin message at t.
    Only two messages can decide a question: the first of its own slot and
    the last of the slot before.  So each question meets at most two rows,
    however much admin writes.
    """
    deciding = slots.groupBy("slot").agg(F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"))
    deciding = deciding.select(F.explode(F.array(
        F.struct(F.col("slot").alias("_slot"), F.col("first_at").alias("_at")),
        F.struct((F.col("slot") + 1).alias("_slot"), F.col("last_at").alias("_at")))).alias("d")).select("d.*")
    q = questions.withColumn("_slot", _slot(F.col("created_at")))
    online = (F.col("_at") <= F.col("created_at")) & (
        F.col("created_at") <= F.col("_at") + F.expr(f"INTERVAL {ADMIN_ONLINE_MINUTES} MINUTES"))
    return (q.join(deciding, "_slot", "left").groupBy("message_id", "created_at")
            .agg(F.coalesce(F.bool_or(online), F.lit(False)).alias("admin_online")))


def route_batch(batch: DataFrame, slots: DataFrame, rules: DataFrame, products: DataFrame) -> DataFrame:
    """Routing decisions for one batch of messages, given the slots in which admin wrote."""
    q = msg.customer_questions(batch)
    flagged = admin_online_at(q.select(F.col("id").alias("message_id"), "created_at"), slots)
    offline = q.join(flagged.filter(~F.col("admin_online")).select(F.col("message_id").alias("id")), "id",
                     "left_semi")
    replies = msg.auto_reply(offline, rules, products)
    decided = flagged.join(replies, "message_id", "left")
    return decided.select(
        "message_id",
        F.when(F.col("admin_online"), "admin_alert").otherwise("bot_reply").alias("action"),
        F.when(~F.col("admin_online"), F.col("source")).alias("source"),
        F.when(~F.col("admin_online"), F.col("rule_id")).alias("rule_id"),
        F.when(~F.col("admin_online"), F.col("product_id")).alias("product_id"),
        F.when(~F.col("admin_online"), F.col("reply")).alias("reply"))


def route_messages(spark: SparkSession, base: str, out: str,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Store every message; answer questions to an offline admin, alert an online one.

    The slots in which admin wrote are kept, at most 96 a day, so a question
    that arrives late is judged by admin's presence at its own time.  A reply
    already sent stands, even if a message of admin turns up later.
    """
    rules = read_table(spark, base, "reply_rules")
    products = read_table(spark, base, "products")

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        mine = admin_slots(batch)
        mine.write.mode("overwrite").parquet(f"{out}/admin_slots/batch_id={batch_id}")
        slots = earlier_batches(spark, f"{out}/admin_slots", mine.schema, batch_id + 1)
        decisions = route_batch(batch, slots, rules, products).persist()
        bot = decisions.filter(F.col("action") == "bot_reply").join(
            batch.select(F.col("id").alias("message_id"), F.col("sender").alias("_to"), "created_at"),
            "message_id").select(F.lit("bot").alias("sender"), F.col("_to").alias("receiver"),
                                 F.col("reply").alias("content"), F.col("message_id").alias("reply_to"),
                                 "created_at")
        batch.write.mode("overwrite").parquet(f"{out}/messages/batch_id={batch_id}")
        bot.write.mode("overwrite").parquet(f"{out}/bot_replies/batch_id={batch_id}")
        decisions.drop("reply").write.mode("overwrite").parquet(f"{out}/decisions/batch_id={batch_id}")
        decisions.unpersist()
        batch.unpersist()

    messages = stream_table(spark, base, "chat_messages", max_files_per_trigger)
    run_until_caught_up(messages, handle, f"{out}/checkpoint")
    return read_log(spark, f"{out}/decisions").drop("batch_id")


# --- order update log -------------------------------------------------------------

def order_update_processing(spark: SparkSession, base: str, out: str,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Apply the update log to the orders: statuses, restock counts, resumable.

    Each micro-batch stores the updates it brings first and puts those with a
    malformed or unknown order reference into quarantine.  Once the stream has
    caught up, each order's updates are replayed in order of arrival time, so
    late files change nothing but the result they belong to.  Writes the next
    orders snapshot and the stock snapshot with the restocked units, both
    named by the last batch they cover.
    """
    orders = read_table(spark, base, "shop_orders")
    lines = read_table(spark, base, "order_lines")
    updates = stream_table(spark, base, "order_updates", max_files_per_trigger)

    def handle(fresh: DataFrame, batch_id: int) -> None:
        _, bad = M.update_targets(fresh, orders)
        bad.write.mode("overwrite").parquet(f"{out}/quarantine/batch_id={batch_id}")
        fresh.write.mode("overwrite").parquet(f"{out}/updates/batch_id={batch_id}")

    run_until_caught_up(updates, each_once(spark, f"{out}/seen", "update_id", "received_at", handle),
                        f"{out}/checkpoint")
    log = earlier_batches(spark, f"{out}/updates", updates.schema, 1 << 62)
    version = f"upto_batch={log.agg(F.max('batch_id')).first()[0]}"
    result = materialize(M.order_update_outcomes(orders, lines, log.drop("batch_id")), f"{out}/outcomes/{version}")
    materialize(M.orders_with_status(orders, result.filter("updates > 0")), f"{out}/shop_orders/{version}")
    returned = (M.restock_units(lines).join(result.filter("restocks > 0"), "order_id")
                .groupBy("product_id").agg(F.sum(F.col("qty") * F.col("restocks")).alias("_back")))
    stock = opening_stock(read_table(spark, base, "products")).join(returned, "product_id", "left")
    materialize(stock.select("product_id", (F.col("stock") + F.coalesce("_back", F.lit(0))).alias("stock")),
                f"{out}/stock/{version}")
    return result


# Reference SQL (DuckDB) for the final results of the streams.

HOURLY_SALES_SQL = """
SELECT date_trunc('hour', created_at) AS hour_start, count(*) AS orders,
       CAST(coalesce(sum(final_total), 0) AS DECIMAL(28,2)) AS revenue
FROM shop_orders GROUP BY 1
"""

CHANGE_FEED_SQL = """
SELECT 'product' AS entity, id AS entity_id, 'add' AS action, id AS event_id, created_at AS ts
FROM products WHERE created_at IS NOT NULL
UNION ALL
SELECT 'review', id, 'add', id, created_at FROM reviews
UNION ALL
SELECT 'order', try_cast(regexp_extract(trim(order_ref), '^[0-9]+', 0) AS BIGINT), 'status', update_id,
       make_timestamp(epoch_us(received_at) + 25200000000)
FROM (SELECT DISTINCT ON (update_id) * FROM order_updates) u
WHERE lower(trim(channel)) = 'admin' AND regexp_extract(trim(order_ref), '^[0-9]+', 0) <> ''
"""

PRESENCE_TRACKING_SQL = """
WITH e AS (
  SELECT lower(trim(sender)) AS u, created_at AS a, created_at + INTERVAL 10 MINUTE AS b
  FROM chat_messages WHERE lower(trim(sender)) <> 'bot' AND created_at IS NOT NULL),
f AS (
  SELECT *, CASE WHEN a <= max(b) OVER (PARTITION BY u ORDER BY a, b
                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) THEN 0 ELSE 1 END AS s
  FROM e),
g AS (SELECT *, sum(s) OVER (PARTITION BY u ORDER BY a, b ROWS UNBOUNDED PRECEDING) AS island FROM f)
SELECT u AS "user", min(a) AS online_from, max(b) AS online_to FROM g GROUP BY u, island
"""

ATTENDANCE_STREAM_SQL = """
WITH p AS (
  SELECT DISTINCT ON (punch_id) punch_id, user_id, lower(trim(kind)) AS kind, received_at,
         CAST(make_timestamp(epoch_us(ts) + 25200000000) AS DATE) AS work_date
  FROM punches),
f AS (
  SELECT *, min(CASE WHEN kind = 'in' THEN (received_at, punch_id) END)
              OVER (PARTITION BY user_id, work_date) AS first_in
  FROM p),
o AS (
  SELECT *, min(CASE WHEN kind = 'out' AND first_in IS NOT NULL AND (received_at, punch_id) > first_in
                     THEN (received_at, punch_id) END) OVER (PARTITION BY user_id, work_date) AS first_out
  FROM f)
SELECT punch_id, user_id, work_date,
  CASE WHEN kind = 'in' THEN CASE WHEN (received_at, punch_id) = first_in THEN 'checked_in' ELSE 'already_checked_in' END
       WHEN kind <> 'out' OR first_in IS NULL OR (received_at, punch_id) <= first_in THEN 'rejected'
       WHEN (received_at, punch_id) = first_out THEN 'checked_out'
       ELSE 'already_checked_out' END AS outcome
FROM o
"""
