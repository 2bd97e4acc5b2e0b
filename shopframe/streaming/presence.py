"""Who is online in the shop's chat, from the log of its connections.

The state is kept by socket: which parties have registered it and since when.  The shop's own party
has many sockets, so its events are dealt over all tasks like those of the customers.  Most sockets see only
two or three events, so they are handled by the bucket: a call from Spark to Python for each would take far
longer than the work in it.
Each batch writes the spans it opened or closed; the current table joins the
spans of all sockets of a party.  The log is expected in the order in which the server wrote it, from one
batch to the next; within a batch any order will do.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from shopframe.functions.text import norm
from shopframe.streaming.common import batch_writer, read_log, run_until_caught_up, stream_table
from shopframe.streaming.jobs import online_intervals

SPAN = "party string, opened_by long, from_us long, to_us long"
OPEN = "sockets array<string>, parties array<string>, since array<long>, opened_by array<long>"
BUCKETS = 1024  # part of every checkpoint: a stream started with another number can't go on
EPOCH = "TIMESTAMP_NTZ '1970-01-01'"
STILL_ONLINE = "TIMESTAMP_NTZ '9999-12-31'"
STILL_OPEN = -(1 << 62)


def socket_spans(key, parts: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Turn the events of a bucket of sockets into spans; a span without an end is one that has just opened."""
    before = {(socket, party): (since, by) for socket, party, since, by in zip(*state.get, strict=True)} if state.exists else {}
    held, spans = defaultdict(dict), []
    for (socket, party), opened in before.items():
        held[socket][party] = opened
    for socket, at, event, registers, party in sorted(
            row for part in parts for row in zip(*(part[c].tolist() for c in ("socket_id", "at", "id", "registers", "party")), strict=True)):
        if registers:
            held[socket].setdefault(party, (at, event))
        else:
            spans += [(p, by, since, at) for p, (since, by) in held.pop(socket, {}).items()]
    still = [(socket, party, *opened) for socket, parties in held.items() for party, opened in parties.items()]
    spans += [(party, by, since, STILL_OPEN) for socket, party, since, by in still if before.get((socket, party)) != (since, by)]
    if still:
        state.update(tuple(map(list, zip(*still, strict=True))))
    elif state.exists:
        state.remove()
    if spans:
        yield pd.DataFrame(dict(zip(("party", "opened_by", "from_us", "to_us"), zip(*spans, strict=True), strict=True)))


def connection_log(requests: DataFrame) -> DataFrame:
    """Connection events of the request log: socket_id, at (microseconds), id, registers, party."""
    registers, party = F.col("kind") == "register", norm("party")
    return requests.filter(F.col("socket_id").isNotNull() & ((registers & (party != "")) | (F.col("kind") == "disconnect"))).select(
        "socket_id", F.timestamp_diff("MICROSECOND", F.expr(EPOCH), "requested_at").alias("at"), "id",
        registers.alias("registers"), party.alias("party"))


def live_presence(spark: SparkSession, base: str, out: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Unbroken online times per party; ``online_to`` is null while a socket is still open."""
    events = connection_log(stream_table(spark, base, "shop_requests", max_files_per_trigger))
    in_buckets = events.withColumn("bucket", F.pmod(F.xxhash64("socket_id"), F.lit(BUCKETS)))
    spans = in_buckets.groupBy("bucket").applyInPandasWithState(
        socket_spans, SPAN, OPEN, "append", GroupStateTimeout.NoTimeout)
    run_until_caught_up(spans, batch_writer(f"{out}/spans"), f"{out}/checkpoint")
    at = lambda c: F.timestamp_add("MICROSECOND", F.col(c), F.expr(EPOCH))
    closed = read_log(spark, f"{out}/spans").groupBy("party", "opened_by", "from_us").agg(F.max("to_us").alias("to_us"))
    still_open = F.col("to_us") == STILL_OPEN
    online = closed.filter(still_open | (F.col("to_us") > F.col("from_us"))).select(
        F.col("party").alias("user"), at("from_us").alias("online_from"),
        F.when(still_open, F.expr(STILL_ONLINE)).otherwise(at("to_us")).alias("online_to"))
    return online_intervals(online).select(
        F.col("user").alias("party"), "online_from", F.when(F.col("online_to") < F.expr(STILL_ONLINE), F.col("online_to")).alias("online_to"))


# Reference SQL (DuckDB): a socket that registers again while it is open adds a span inside the one it has.

LIVE_PRESENCE_SQL = """
WITH log AS (
  SELECT requested_at AS a, kind, lower(trim(party)) AS party,
         min(CASE WHEN kind = 'disconnect' THEN requested_at END) OVER (
           PARTITION BY socket_id ORDER BY requested_at, id ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS closed
  FROM shop_requests WHERE kind IN ('register', 'disconnect') AND socket_id IS NOT NULL),
spans AS (
  SELECT party, a, coalesce(closed, TIMESTAMP '9999-12-31') AS b FROM log WHERE kind = 'register' AND party <> ''),
starts AS (
  SELECT *, CASE WHEN a <= max(b) OVER (PARTITION BY party ORDER BY a, b ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
                 THEN 0 ELSE 1 END AS s
  FROM spans WHERE a < b),
islands AS (SELECT *, sum(s) OVER (PARTITION BY party ORDER BY a, b ROWS UNBOUNDED PRECEDING) AS island FROM starts)
SELECT party, min(a) AS online_from, nullif(max(b), TIMESTAMP '9999-12-31') AS online_to FROM islands GROUP BY party, island
"""
