"""Streaming jobs equal their batch form across many micro-batches and a restart.

Each event table is split into time-ordered files.  The first half of the
files is streamed one file per micro-batch, the query stops, the rest of
the files arrive, and the query restarts from its checkpoint.
"""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from shopframe.operators import allocation as A
from shopframe.operators import changes as M
from shopframe.operators import notifications as N
from shopframe.functions.time import shop_clock
from shopframe.sources.tables import Tables, read_table
from shopframe.streaming import jobs as S
from shopframe.streaming import presence as P
from shopframe.testing import compare

EVENT_TIME = {"shop_orders": "created_at", "reviews": "created_at", "order_updates": "received_at",
              "punches": "received_at", "chat_messages": "created_at"}
STATIC = ("customers", "order_lines", "products", "reply_rules")


# Chunk boundaries in shop time, the same for every table, as files would arrive.
BOUNDS = ("2024-07-01", "2025-01-01", "2025-07-01")
CHUNKS = len(BOUNDS) + 1


def _split(spark, source: str, target: str, start: int, upto: int) -> None:
    """Append chunks [start, upto) of every event table, in time order, to ``target``."""
    for name, col in EVENT_TIME.items():
        df = read_table(spark, source, name)
        at = shop_clock(col) if dict(df.dtypes)[col] == "timestamp" else F.col(col)
        bucket = F.lit(0)
        for b in BOUNDS:
            bucket = bucket + (at >= F.lit(b).cast("timestamp_ntz")).cast("int")
        tagged = df.withColumn("_chunk", bucket)
        for i in range(start, upto):
            (tagged.filter(F.col("_chunk") == i).drop("_chunk").coalesce(1)
             .write.mode("append").parquet(f"{target}/{name}.parquet"))


@pytest.fixture(scope="module")
def split_run(spark, sf001):
    base = tempfile.mkdtemp(prefix="shopframe-stream-base-")
    out = tempfile.mkdtemp(prefix="shopframe-stream-out-")
    for name in STATIC:
        read_table(spark, sf001, name).write.parquet(f"{base}/{name}.parquet")
    jobs = {"attendance": S.attendance_stream, "orders": S.order_update_processing,
            "hourly": S.hourly_sales_stream, "presence": S.presence_tracking,
            "notes": S.notification_stream, "routes": S.route_messages, "feed": S.change_feed}
    results = {}
    for start, upto in ((0, CHUNKS // 2), (CHUNKS // 2, CHUNKS)):
        _split(spark, sf001, base, start, upto)
        for key, job in jobs.items():
            results[key] = job(spark, base, f"{out}/{key}", max_files_per_trigger=1)
    return base, results


@pytest.fixture(scope="module")
def newest_first(spark, sf001):
    """The same jobs when the newest half of the events arrives before the older half."""
    base = tempfile.mkdtemp(prefix="shopframe-late-base-")
    out = tempfile.mkdtemp(prefix="shopframe-late-out-")
    for name in STATIC:
        read_table(spark, sf001, name).write.parquet(f"{base}/{name}.parquet")
    jobs = {"attendance": S.attendance_stream, "orders": S.order_update_processing, "presence": S.presence_tracking}
    results = {}
    for start, upto in ((CHUNKS // 2, CHUNKS), (0, CHUNKS // 2)):
        _split(spark, sf001, base, start, upto)
        for key, job in jobs.items():
            results[key] = job(spark, base, f"{out}/{key}")
    return base, out, results


@pytest.mark.parametrize("first", ["order_updates", "shop_orders"])
def test_notices_do_not_depend_on_which_table_arrives_first(spark, sf001, first):
    base, out = (tempfile.mkdtemp(prefix="shopframe-order-") for _ in range(2))
    whole = Tables(spark, sf001)
    even = F.col("id") % 2 == 0
    arrivals = [("order_updates", whole.order_updates), ("shop_orders", whole.shop_orders)]
    arrivals = sorted(arrivals, key=lambda a: a[0] != first)
    for name, df in (("customers", whole.customers), ("reviews", whole.reviews), ("shop_orders", whole.shop_orders.filter(even)),
                     ("order_updates", whole.order_updates.limit(0))):
        df.write.parquet(f"{base}/{name}.parquet")
    S.notification_stream(spark, base, out)
    for name, df in arrivals:
        (df.filter(~even) if name == "shop_orders" else df).write.mode("append").parquet(f"{base}/{name}.parquet")
        notes = S.notification_stream(spark, base, out)
    assert _same(notes, N.notifications_from_events(whole.shop_orders, whole.reviews, whole.order_updates, whole.customers))


def test_late_events_count_like_others(spark, newest_first):
    base, _, results = newest_first
    t = Tables(spark, base)
    assert _same(results["attendance"], S.punch_outcomes(t.punches))
    assert _same(results["presence"], S.presence_intervals(t.chat_messages))
    assert _same(results["orders"], M.order_update_outcomes(t.shop_orders, t.order_lines, t.order_updates))


def test_order_updates_write_both_snapshots(spark, newest_first):
    base, out, results = newest_first
    t = Tables(spark, base)
    orders = spark.read.parquet(f"{out}/orders/shop_orders/upto_batch=1")
    assert orders.count() == t.shop_orders.count()
    changed = results["orders"].filter("updates > 0").select("order_id", "status")
    assert changed.count() == changed.join(orders.select(F.col("id").alias("order_id"), "status"),
                                           ["order_id", "status"]).count()
    returned = results["orders"].agg(F.sum("units_restocked")).first()[0]
    known = t.products.select(F.col("id").alias("product_id"))
    gone = (M.restock_units(t.order_lines).join(results["orders"], "order_id").join(known, "product_id", "left_anti")
            .agg(F.sum(F.col("qty") * F.col("restocks"))).first()[0]) or 0
    stock = spark.read.parquet(f"{out}/orders/stock/upto_batch=1")
    before = A.opening_stock(t.products).agg(F.sum("stock")).first()[0]
    assert stock.agg(F.sum("stock")).first()[0] == before + returned - gone


def _same(left, right):
    cols = left.columns
    a = sorted(map(tuple, left.select(*cols).collect()), key=str)
    b = sorted(map(tuple, right.select(*cols).collect()), key=str)
    return a == b


def test_attendance_answers(split_run):
    base, results = split_run
    spark = results["attendance"].sparkSession
    assert _same(results["attendance"], S.punch_outcomes(Tables(spark, base).punches))


def test_order_update_log(split_run):
    base, results = split_run
    spark = results["orders"].sparkSession
    t = Tables(spark, base)
    assert _same(results["orders"], M.order_update_outcomes(t.shop_orders, t.order_lines, t.order_updates))


def test_hourly_sales(split_run):
    base, results = split_run
    assert compare(results["hourly"], S.HOURLY_SALES_SQL, _flat(base)) is None


def test_presence(split_run):
    base, results = split_run
    spark = results["presence"].sparkSession
    assert _same(results["presence"], S.presence_intervals(Tables(spark, base).chat_messages))


def test_live_presence_after_a_restart(spark, sf001):
    base, out = (tempfile.mkdtemp(prefix="shopframe-live-") for _ in range(2))
    log = read_table(spark, sf001, "shop_requests")
    for bounds in ((None, "2024-07-01"), ("2024-07-01", "2025-03-01"), ("2025-03-01", None)):
        part = log
        if bounds[0]:
            part = part.filter(F.col("requested_at") >= F.lit(bounds[0]).cast("timestamp_ntz"))
        if bounds[1]:
            part = part.filter(F.col("requested_at") < F.lit(bounds[1]).cast("timestamp_ntz"))
        part.write.mode("append").parquet(f"{base}/shop_requests.parquet")
        online = P.live_presence(spark, base, out, max_files_per_trigger=1)
    assert compare(online, P.LIVE_PRESENCE_SQL, sf001) is None


def test_live_presence_keeps_many_sockets_in_few_states(spark):
    base, out = (tempfile.mkdtemp(prefix="shopframe-live-") for _ in range(2))
    at = lambda minute: F.lit(f"2025-01-01 10:{minute}:00").cast("timestamp_ntz").alias("requested_at")
    opened = spark.range(3000).select("id", F.lit("register").alias("kind"), at("00"), F.concat(F.lit("s"), "id").alias("socket_id"),
                                      F.col("id").cast("string").alias("party"))
    closed = spark.range(0, 3000, 3).select((F.col("id") + 3000).alias("id"), F.lit("disconnect").alias("kind"), at("30"),
                                            F.concat(F.lit("s"), "id").alias("socket_id"), F.lit(None).cast("string").alias("party"))
    for part in (opened, closed):
        part.write.mode("append").parquet(f"{base}/shop_requests.parquet")
        online = P.live_presence(spark, base, out)
    minutes = {int(r.party): r.online_to and r.online_to.minute for r in online.collect()}
    assert minutes == {i: None if i % 3 else 30 for i in range(3000)}
    assert 0 < spark.read.format("statestore").load(f"{out}/checkpoint").count() <= 1024


def test_notifications(split_run):
    base, results = split_run
    spark = results["notes"].sparkSession
    t = Tables(spark, base)
    assert _same(results["notes"], N.notifications_from_events(t.shop_orders, t.reviews, t.order_updates,
                                                               t.customers))


def test_message_routing_has_one_row_per_question(split_run):
    base, results = split_run
    spark = results["routes"].sparkSession
    from shopframe.operators.messaging import customer_questions

    questions = customer_questions(Tables(spark, base).chat_messages).count()
    routed = results["routes"]
    assert routed.count() == questions == routed.select("message_id").distinct().count()
    assert routed.filter((F.col("action") == "bot_reply") & F.col("source").isNull()).count() == 0


def test_change_feed_has_each_event_once(split_run):
    _, results = split_run
    feed = results["feed"]
    assert feed.count() == feed.select("entity", "event_id").distinct().count()


def _flat(base: str) -> str:
    """A folder of single-file copies for the SQL side (DuckDB reads one file per table)."""
    import duckdb

    flat = tempfile.mkdtemp(prefix="shopframe-flat-")
    con = duckdb.connect()
    for name in EVENT_TIME:
        con.execute(f"COPY (SELECT * FROM read_parquet('{base}/{name}.parquet/*.parquet')) "
                    f"TO '{flat}/{name}.parquet' (FORMAT parquet)")
    return flat
