"""Global ranks and pages on inputs larger than Spark's partition sample."""

from __future__ import annotations

from pyspark.sql import functions as F

from shopframe.functions.text import clean_text, format_vnd, slugify
from shopframe.operators.changes import upsert_rows
from shopframe.operators.common import global_rank, paginate, rank_within_ranges
from shopframe.plans import changes, tables


def test_ranks_are_unique_and_without_gaps(spark):
    rows = spark.range(2_000_000).select(F.xxhash64("id").alias("key"), F.col("id"))
    ranked = global_rank(rows, [F.col("key").asc()], partitions=8)
    found = ranked.agg(F.countDistinct("rank"), F.min("rank"), F.max("rank")).first()
    assert tuple(found) == (2_000_000, 1, 2_000_000)


def test_new_customers_get_ids_of_their_own(spark, sf01):
    got = changes.customers_from_orders(spark, sf01).agg(F.count("*"), F.countDistinct("id")).first()
    assert got[0] == got[1]


def test_pages_cover_every_row_once(spark):
    rows = spark.range(25).select(F.col("id"))
    pages = [paginate(rows, [F.col("id").desc()], p, 10).collect() for p in (1, 2, 3, 4)]
    assert [r.id for page in pages for r in page] == list(range(24, -1, -1))
    assert [r["rank"] for page in pages for r in page] == list(range(1, 26))
    assert {r.total for page in pages for r in page} == {25}


def test_a_key_given_twice_keeps_its_last_row(spark):
    table = spark.createDataFrame([(1, "a"), (2, "b")], "id int, v string")
    rows = spark.createDataFrame([(2, "late", 9), (2, "early", 1), (3, "new", 1)], "id int, v string, at int")
    assert sorted(map(tuple, upsert_rows(table, rows, ["id"], "at").collect())) == [(1, "a"), (2, "late"), (3, "new")]


def test_text_helpers(spark):
    row = spark.sql("SELECT 1234567.50D a, 1200D b, ' Áo  Thun ' c, 'undefined' d").select(
        format_vnd("a"), format_vnd("b"), slugify("c"), clean_text("d")).first()
    assert tuple(row) == ("1.234.567,50", "1.200", "áo-thun", None)


def test_a_hot_key_of_one_day_is_ranked_in_parts(spark):
    rows = spark.range(60_000).select(F.when(F.col("id") % 20 > 0, "admin").alias("who"), F.xxhash64("id").alias("at"), "id")
    got = rank_within_ranges(rows, ["who"], [F.col("at").desc()])
    want = sorted(((r["who"] is None, -r["at"]), r["id"]) for r in rows.collect())
    hot = [i for (other, _), i in want if not other]
    rest = [i for (other, _), i in want if other]
    found = {(r["who"], r["rank"]): r["id"] for r in got.collect()}
    assert found == {("admin", n): i for n, i in enumerate(hot, 1)} | {(None, n): i for n, i in enumerate(rest, 1)}


def test_feed_ranks_each_recipient_newest_first(spark, sf001):
    feed = tables.notification_feed(spark, sf001).select("recipient_type", "user_id", "rank", "created_at").collect()
    by_recipient = {}
    for r in feed:
        by_recipient.setdefault((r["recipient_type"], r["user_id"]), []).append((r["rank"], r["created_at"]))
    assert ("admin", None) in by_recipient
    for rows in by_recipient.values():
        rows.sort()
        assert [rank for rank, _ in rows] == list(range(1, len(rows) + 1))
        assert [at for _, at in rows] == sorted((at for _, at in rows), reverse=True)
