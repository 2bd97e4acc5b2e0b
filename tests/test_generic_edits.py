"""Generic snapshot edits: lookup, append with fresh ids, upsert, cascading delete, review actions.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from shopframe.operators import catalog as C
from shopframe.operators import changes as M

T0 = dt.datetime(2025, 1, 1)


def test_lookup_returns_each_row_once(spark):
    df = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "id long, v string")
    keys = spark.createDataFrame([(3,), (1,), (3,), (9,)], "id long")
    assert [tuple(r) for r in C.lookup(df, keys, order=["id"]).collect()] == [(1, "a"), (3, "c")]


def test_append_numbers_above_the_largest_id_and_rejects_blank_fields(spark):
    table = spark.createDataFrame([(7, "Đỏ", "active")], "id long, name string, status string")
    rows = spark.createDataFrame([("Xanh", None), (" ", "active"), ("Tím", "inactive")],
                                 "name string, status string")
    new, rejected = M.append_rows(table, rows, ["name"], {"status": "active"}, order=["name"])
    assert sorted(tuple(r) for r in new.collect()) == [(7, "Đỏ", "active"), (8, "Tím", "inactive"),
                                                       (9, "Xanh", "active")]
    assert [r.reject_field for r in rejected.collect()] == ["name"]


def test_children_expand_from_lists(spark):
    posts = spark.createDataFrame([(1, ["a.jpg", " ", "b.jpg"]), (2, [])], "id long, images array<string>")
    got = sorted(tuple(r) for r in M.expand_children(posts, "id", "images", "image_url").collect())
    assert got == [(1, "a.jpg"), (1, "b.jpg")]


def test_upsert_replaces_by_key(spark):
    table = spark.createDataFrame([(1, 2025, 6, 10), (1, 2025, 5, 9)], "user_id long, year int, month int, pay int")
    rows = spark.createDataFrame([(1, 2025, 6, 11), (2, 2025, 6, 5)], "user_id long, year int, month int, pay int")
    got = sorted(tuple(r) for r in M.upsert_rows(table, rows, ["user_id", "year", "month"]).collect())
    assert got == [(1, 2025, 5, 9), (1, 2025, 6, 11), (2, 2025, 6, 5)]


def test_delete_cascades_and_respects_blockers(spark):
    employees = spark.createDataFrame([(1,), (2,), (3,)], "id long")
    roles = spark.createDataFrame([(1, 10), (2, 20)], "employee_id long, role_id long")
    punches = spark.createDataFrame([(2, T0)], "user_id long, at timestamp_ntz")
    keys = spark.createDataFrame([(1,), (2,)], "id long")
    kept, kids, refused = M.delete_rows(employees, keys, "id", {"roles": (roles, "employee_id")},
                                        {"attendance": (punches, "user_id")})
    assert sorted(r.id for r in kept.collect()) == [2, 3]
    assert [tuple(r) for r in kids["roles"].collect()] == [(2, 20)]
    assert [r.id for r in refused.collect()] == [2]


def test_review_actions(spark):
    reviews = spark.createDataFrame([(1, 2, None, False), (2, None, "old", None)],
                                    "id long, helpful_count int, reply string, is_verified boolean")
    actions = spark.createDataFrame(
        [(1, "helpful", None, T0), (1, "helpful", None, T0), (1, "reply", "Cảm ơn", T0),
         (1, "reply", "Cảm ơn bạn", T0 + dt.timedelta(hours=1)), (2, "approve", None, T0),
         (9, "helpful", None, T0)], "review_id long, action string, value string, at timestamp_ntz")
    got = {r.id: (r.helpful_count, r.reply, r.is_verified) for r in M.apply_review_actions(reviews, actions).collect()}
    assert got == {1: (4, "Cảm ơn bạn", False), 2: (0, "old", True)}
