"""Approximate reports stay within their stated error of the exact figures."""

from __future__ import annotations

import math
from collections import defaultdict

import duckdb

from shopframe.plans import reports


def test_distinct_buyers_within_five_percent(spark, sf01):
    con = duckdb.connect()
    exact = dict(con.sql(
        f"SELECT strftime(created_at, '%Y-%m'), count(DISTINCT lower(trim(customer_email))) "
        f"FROM '{sf01}/shop_orders.parquet' WHERE lower(trim(customer_email)) <> '' GROUP BY 1").fetchall())
    got = {r.month: r.buyers_estimate for r in reports.distinct_buyers_estimate(spark, sf01).collect()}
    assert set(got) == set(exact)
    for month, n in exact.items():
        assert abs(got[month] - n) <= 0.05 * n, (month, got[month], n)


def test_quantiles_within_one_percent(spark, sf01):
    con = duckdb.connect()
    values = defaultdict(list)
    for month, v in con.sql(f"SELECT strftime(created_at, '%Y-%m'), CAST(final_total AS DOUBLE) "
                            f"FROM '{sf01}/shop_orders.parquet' WHERE final_total IS NOT NULL").fetchall():
        values[month].append(v)

    def exact(xs, q):
        xs = sorted(xs)
        return xs[max(math.ceil(q * len(xs)) - 1, 0)]

    rows = reports.order_value_quantiles(spark, sf01).collect()
    assert {r.month for r in rows} == set(values)
    for r in rows:
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            want = exact(values[r.month], q)
            assert abs(got - want) <= 0.01 * abs(want), (r.month, q, got, want)
