"""Waits for an answer on a few messages, and the reorder forecast against the months it predicts."""

from __future__ import annotations

import datetime as dt

import duckdb

from shopframe.operators import service as P
from shopframe.plans import service

T0 = dt.datetime(2025, 3, 1, 23, 59, 0)


def test_a_wait_ends_with_the_staffs_next_answer(spark):
    rows = [(1, "7", "admin", 0), (2, "7", "Admin ", 30), (3, "bot", "7", 31), (4, "admin", "7", 90), (5, "admin", "7", 91),
            (6, "7", "admin", 100), (7, "admin", "8", 101), (8, "8", "admin", 5), (9, "admin", "admin", 6), (10, "", "admin", 7),
            (11, None, "admin", 8), (12, "7", "admin", None)]
    messages = spark.createDataFrame([(i, s, r, None if at is None else T0 + dt.timedelta(seconds=at)) for i, s, r, at in rows],
                                     "id long, sender string, receiver string, created_at timestamp_ntz")
    got = {r.first_message_id: (r.customer, r.messages, r.wait_seconds) for r in P.support_response_times(messages).collect()}
    assert got == {1: ("7", 2, 90), 6: ("7", 1, None), 8: ("8", 1, 96)}


def test_forecast_beats_last_months_sales(spark, sf01):
    plan = service.restock_plan(spark, sf01).collect()
    before = dict(duckdb.sql(f"""
        WITH o AS (SELECT id, CAST(created_at AS DATE) AS day FROM '{sf01}/shop_orders.parquet')
        SELECT product_id, sum(quantity) FROM '{sf01}/order_lines.parquet' l JOIN o ON o.id = l.order_id
        WHERE quantity >= 1 AND date_diff('day', day, (SELECT max(day) FROM o)) BETWEEN 28 AND 55 GROUP BY 1""").fetchall())
    assert len(plan) == spark.read.parquet(f"{sf01}/products.parquet").count()
    assert all(r.backtest >= 0 and r.forecast >= 0 and r.reorder >= max(0, r.forecast - r.stock) for r in plan)
    missed = sum(abs(r.backtest - r.actual) for r in plan)
    assert missed <= 0.9 * sum(abs(int(before.get(r.product_id, 0)) - r.actual) for r in plan)


def test_plan_of_a_shop_without_orders(spark, sf001):
    tables = [spark.read.parquet(f"{sf001}/{name}.parquet") for name in ("shop_orders", "order_lines", "products")]
    plan = P.restock_plan(tables[0].limit(0), tables[1], tables[2])
    assert plan.count() == tables[2].count() and plan.filter("actual + backtest + forecast + reorder <> 0").isEmpty()
