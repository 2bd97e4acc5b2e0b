"""Status replay, payments, coupons, customer upserts, product registration, deletes."""

from __future__ import annotations

import datetime as dt

from shopframe.operators import changes as M

T0 = dt.datetime(2025, 1, 1, 9, 0)
UPDATES = ("update_id long, channel string, order_ref string, status string, result_code int, "
           "sent_at timestamp, received_at timestamp")
ORDERS = "id long, status string, customer_email string, customer_name string, customer_phone string, " \
         "address string, created_at timestamp_ntz, coupon_id long"


def _orders(spark, rows):
    return spark.createDataFrame(rows, ORDERS)


def _upd(uid, ref, status, minute, channel="admin", code=None):
    at = T0 + dt.timedelta(minutes=minute)
    return (uid, channel, ref, status, code, at, at)


def test_cancelling_twice_restocks_once_and_leaving_cancelled_counts_again(spark):
    orders = _orders(spark, [(1, "Chờ xử lý", None, "a", None, None, T0, 0),
                             (2, "Chờ xử lý", None, "b", None, None, T0, 0)])
    lines = spark.createDataFrame([(1, 1, 10, 2), (2, 2, 10, 1), (3, 2, 11, 0)],
                                  "id long, order_id long, product_id long, quantity int")
    updates = spark.createDataFrame([
        _upd(1, "1", "Đã hủy", 1), _upd(2, "1", "đã hủy", 2),            # order 1: one restock
        _upd(3, "2", "Đã hủy", 1), _upd(4, "2", "Đang giao", 2), _upd(5, "2", "ĐÃ HỦY", 3),  # two
        _upd(5, "2", "ĐÃ HỦY", 3),                                        # resent copy
        _upd(6, "x9", "Đã hủy", 4), _upd(7, "77", "Đã hủy", 5),           # malformed, unknown
    ], UPDATES)
    got = {r.product_id: (r.units_restocked, r.restock_events)
           for r in M.apply_status_changes(orders, lines, updates).collect()}
    assert got == {10: (2 * 1 + 1 * 2, 3)}
    outcome = {r.order_id: (r.status, r.updates, r.restocks, r.units_restocked)
               for r in M.order_update_outcomes(orders, lines, updates).collect()}
    assert outcome == {1: ("cancelled", 2, 1, 2), 2: ("cancelled", 3, 2, 2)}


def test_last_wallet_callback_wins(spark):
    orders = _orders(spark, [(5, "pending", None, "a", None, None, T0, 0)])
    updates = spark.createDataFrame([
        _upd(1, "5_1700000000000", None, 1, "momo", 0), _upd(2, "5_1700000000001", None, 2, "momo", 49),
        _upd(3, "abc_1", None, 3, "momo", 0), _upd(4, "6_1", None, 3, "momo", 0)], UPDATES)
    result, bad = M.apply_payment_results(orders, updates)
    rows = result.collect()
    assert [(r.order_id, r.status, r.callbacks) for r in rows] == [(5, "failed", 2)]
    assert bad.count() == 2


def test_coupon_quantity_limits_redemptions_in_arrival_order(spark):
    attempts = spark.createDataFrame(
        [(1, 7, T0), (2, 7, T0 + dt.timedelta(hours=1)), (3, 7, T0 + dt.timedelta(days=3)),
         (4, 8, T0), (5, 99, T0)], "order_id long, coupon_id long, created_at timestamp_ntz")
    coupons = spark.createDataFrame([(7, 2), (8, None)], "id long, quantity int")
    got = {r.order_id: (r.attempt_no, r.redeemed) for r in M.redeem_coupons(attempts, coupons).collect()}
    assert got == {1: (1, True), 2: (2, True), 3: (3, False), 4: (1, False), 5: (1, False)}


def test_customers_from_orders_updates_known_and_creates_unknown(spark):
    customers = spark.createDataFrame(
        [(10, "Old Name", "Known@Shop.test", "1", "addr", "inactive", T0),
         (11, "Quiet", "quiet@shop.test", "2", "x", "deleted", T0)],
        "id long, full_name string, email string, phone string, address string, status string, "
        "created_at timestamp_ntz")
    orders = _orders(spark, [
        (1, "x", "known@shop.test ", "New Name", "099", "new addr", T0 + dt.timedelta(days=1), 0),
        (2, "x", "fresh@shop.test", "Fresh", None, "a1", T0 + dt.timedelta(days=2), 0),
        (3, "x", "FRESH@shop.test", "Fresh Later", "08", "a2", T0 + dt.timedelta(days=3), 0),
        (4, "x", None, "Guest", None, None, T0, 0), (5, "x", "  ", "Blank", None, None, T0, 0)])
    got = {r.email: r for r in M.customers_from_orders(customers, orders).collect()}
    assert set(got) == {"known@shop.test", "quiet@shop.test", "fresh@shop.test"}
    k = got["known@shop.test"]
    assert (k.id, k.full_name, k.phone, k.status, k.is_new) == (10, "New Name", "099", "active", False)
    q = got["quiet@shop.test"]
    assert (q.full_name, q.status, q.is_new) == ("Quiet", "deleted", False)
    f = got["fresh@shop.test"]
    assert (f.full_name, f.phone, f.is_new, f.created_at) == ("Fresh Later", "08", True,
                                                             T0 + dt.timedelta(days=2))
    assert f.id not in (10, 11)


def test_register_new_products_numbers_accepted_rows_without_gaps(spark):
    rows = [(5, "A", 3, "10", "a", "100", "active", "b", "i.jpg", T0, "S,M", '["Đỏ"]'),
            (6, "B", 0, "10", "b", "100", "active", "b", "i.jpg", T0, None, None),
            (7, " ", 3, "10", "c", "100", "active", "b", "i.jpg", T0, None, None),
            (8, "C", 3, "10", "d", "100", "active", "b", "i.jpg", None, "", ""),
            (9, "D", 3, "10", "e", "100", "active", "b", "i.jpg", T0 - dt.timedelta(days=1), None, None)]
    df = spark.createDataFrame(rows, "id long, name string, category_id long, quantity string, slug string, "
                                     "price string, status string, brand string, image string, "
                                     "created_at timestamp_ntz, size string, color string")
    got = {r.source_id: (r.new_id, r.reject_field, r.sizes) for r in M.register_new_products(df).collect()}
    assert got == {9: (1, None, []), 5: (2, None, ["S", "M"]), 8: (3, None, []),
                   6: (None, "category_id", None), 7: (None, "name", None)}


def test_delete_cascade_keeps_lines_of_other_and_unknown_orders(spark):
    orders = _orders(spark, [(1, "Đã hủy", None, "a", None, None, T0, 0),
                             (2, "Đã giao", None, "b", None, None, T0, 0)])
    lines = spark.createDataFrame([(1, 1, 10, 1, None, "", ""), (2, 2, 10, 1, None, "", ""),
                                   (3, 3, 10, 1, None, "", "")],
                                  "id long, order_id long, product_id long, quantity int, "
                                  "price decimal(18,2), size string, color string")
    kept_orders, kept_lines = M.delete_orders_cascade(orders, lines)
    assert sorted(r.id for r in kept_lines.collect()) == [2, 3]
    assert [r.id for r in kept_orders.collect()] == [2]


def test_patches_last_wins_keep_image_and_report_unknown(spark):
    products = spark.createDataFrame([(1, "100", "a.jpg", T0), (2, "200", "b.jpg", T0)],
                                     "id long, price string, image string, updated_at timestamp_ntz")
    later = T0 + dt.timedelta(days=2)
    patches = spark.createDataFrame(
        [(1, "price", "110", T0 + dt.timedelta(days=1), 1), (1, "price", "120", later, 2),
         (1, "image", "", later, 3), (2, "image", "c.jpg", later, 4), (9, "price", "1", later, 5)],
        "key long, column string, value string, at timestamp_ntz, seq long")
    out, unknown = M.patch_rows(products, patches, "id", ["price", "image"])
    got = {r.id: (r.price, r.image, r.updated_at) for r in out.collect()}
    assert got == {1: ("120", "a.jpg", later), 2: ("200", "c.jpg", later)}
    assert [r.key for r in unknown.collect()] == [9]
