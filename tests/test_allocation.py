"""Stock allocation equals a sequential replay of the checkout requests."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from shopframe.operators import allocation as A

ORDERS = "id long, created_at timestamp_ntz"
LINES = "id long, order_id long, product_id long, quantity int"
PRODUCTS = "id long, quantity string"
T0 = dt.datetime(2025, 1, 1, 9, 0)


def replay(orders, lines, products):
    """Plain sequential checkout: the definition the job must match."""
    stock = {}
    for pid, q in products:
        lead = ""
        for ch in (q or "").strip():
            if not ch.isdigit():
                break
            lead += ch
        stock[pid] = int(lead) if lead else 0
    by_order = defaultdict(list)
    for _, oid, pid, qty in lines:
        by_order[oid].append((pid, qty))
    out = {}
    for oid, _ in sorted(orders, key=lambda r: (r[1], r[0])):
        ls = by_order.get(oid)
        if not ls:
            out[oid] = (False, "no_lines")
        elif any(q is None or q < 1 for _, q in ls):
            out[oid] = (False, "bad_quantity")
        elif any(p not in stock for p, _ in ls):
            out[oid] = (False, "unknown_product")
        else:
            need = defaultdict(int)
            for p, q in ls:
                need[p] += q
            if all(stock[p] >= q for p, q in need.items()):
                for p, q in need.items():
                    stock[p] -= q
                out[oid] = (True, None)
            else:
                out[oid] = (False, "out_of_stock")
    return out


def run(spark, orders, lines, products, slice_lines=4):
    o = spark.createDataFrame(orders, ORDERS)
    ln = spark.createDataFrame(lines, LINES)
    p = spark.createDataFrame(products, PRODUCTS)
    got = A.allocate(o, ln, p, slice_lines).collect()
    return {r.order_id: (r.accepted, r.reason) for r in got}


def test_rejected_order_frees_stock_for_later_ones(spark):
    # Stock A=5, B=0.  Order 1 wants 5 A and 1 B and is refused; order 2 then gets 5 A.
    orders = [(1, T0), (2, T0 + dt.timedelta(minutes=1))]
    lines = [(1, 1, 10, 5), (2, 1, 20, 1), (3, 2, 10, 5)]
    products = [(10, "5"), (20, "0")]
    assert run(spark, orders, lines, products) == {1: (False, "out_of_stock"), 2: (True, None)}


def test_static_rejections_and_text_stock(spark):
    orders = [(1, T0), (2, T0), (3, T0), (4, T0), (5, T0)]
    lines = [(1, 2, 10, 0), (2, 3, 99, 1), (3, 4, 10, 2), (4, 4, 10, 1), (5, 5, 11, 1)]
    products = [(10, " 3.9 "), (11, "hết hàng")]
    want = {1: (False, "no_lines"), 2: (False, "bad_quantity"), 3: (False, "unknown_product"),
            4: (True, None), 5: (False, "out_of_stock")}
    assert run(spark, orders, lines, products) == want


@st.composite
def shops(draw):
    n_products = draw(st.integers(1, 4))
    products = [(p, str(draw(st.integers(0, 6)))) for p in range(1, n_products + 1)]
    n_orders = draw(st.integers(1, 12))
    orders, lines, lid = [], [], 1
    for oid in range(1, n_orders + 1):
        orders.append((oid, T0 + dt.timedelta(minutes=draw(st.integers(0, 5)))))
        for _ in range(draw(st.integers(0, 3))):
            pid = draw(st.integers(1, n_products + 1))
            qty = draw(st.sampled_from([1, 1, 2, 3, 0]))
            lines.append((lid, oid, pid, qty))
            lid += 1
    return orders, lines, products


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(shops())
def test_slices_match_sequential_replay(spark, shop):
    orders, lines, products = shop
    want = replay(orders, lines, products)
    assert run(spark, orders, lines, products) == want


@pytest.mark.parametrize("slice_lines", [A.SLICE_LINES, 400])
def test_whole_table_matches_replay(spark, sf001, slice_lines):
    import duckdb

    con = duckdb.connect()
    orders = con.sql(f"SELECT id, created_at FROM '{sf001}/shop_orders.parquet'").fetchall()
    lines = con.sql(f"SELECT id, order_id, product_id, quantity FROM '{sf001}/order_lines.parquet'").fetchall()
    products = con.sql(f"SELECT id, quantity FROM '{sf001}/products.parquet'").fetchall()
    want = replay(orders, lines, products)
    from shopframe.sources.tables import Tables

    t = Tables(spark, sf001)
    got = {r.order_id: (r.accepted, r.reason)
           for r in A.allocate(t.shop_orders, t.order_lines, t.products, slice_lines).collect()}
    assert got == want
