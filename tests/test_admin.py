"""Settings, access report, role permission replacement, posts and reset-code audit.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from shopframe.operators import admin as AD

T0 = dt.datetime(2025, 2, 1, 8, 0)


def test_settings_fold_into_one_map(spark):
    s = spark.createDataFrame([("shop_name", "Tiệm A", T0), ("maintenance", "0", T0),
                               ("maintenance", "1", T0 + dt.timedelta(days=1))],
                              "setting_key string, setting_value string, updated_at timestamp_ntz")
    assert AD.settings_map(s).first()["settings"] == {"shop_name": "Tiệm A", "maintenance": "1"}


def test_permissions_through_roles_and_maintenance_lockout(spark):
    employees = spark.createDataFrame([(1, "An", 1, "active"), (2, "Bình", 2, "active"), (3, "Chi", 2, "inactive")],
                                      "id long, full_name string, role_id long, status string")
    roles = spark.createDataFrame([(1, "admin"), (2, "staff")], "id long, name string")
    perms = spark.createDataFrame([(1, "orders.view"), (2, "orders.edit")], "id long, name string")
    bridge = spark.createDataFrame([(1, 1), (1, 2), (2, 1)], "role_id long, permission_id long")
    got = {r.employee_id: (r.permissions, r.has_required, r.locked_out) for r in
           AD.effective_permissions(employees, roles, perms, bridge, "orders.edit", True).collect()}
    assert got == {1: (["orders.edit", "orders.view"], True, False), 2: (["orders.view"], False, True)}


def test_replace_role_permissions_replaces_whole_sets(spark):
    bridge = spark.createDataFrame([(1, 1), (1, 2), (2, 1)], "role_id long, permission_id long")
    new = spark.createDataFrame([(1, 3), (3, 1)], "role_id long, permission_id long")
    got = sorted(tuple(r) for r in AD.replace_role_permissions(bridge, new).collect())
    assert got == [(1, 3), (2, 1), (3, 1)]


def test_posts_match_title_or_category_newest_first(spark):
    posts = spark.createDataFrame(
        [(1, "Phối đồ mùa hè", "p1", "Tin tức", T0), (2, "Mẹo giặt áo", "p2", "Mẹo hay", T0 + dt.timedelta(days=1)),
         (3, "Khai trương", "p3", "mua he", T0 + dt.timedelta(days=2))],
        "id long, title string, slug string, category string, created_at timestamp_ntz")
    images = spark.createDataFrame([(1, "b.jpg"), (1, "a.jpg"), (3, "c.jpg")], "post_id long, image_url string")
    rows = AD.posts_with_images(posts, images, "MÙA HÈ").collect()
    assert [(r.rank, r.id, r.images, r.total_posts) for r in rows] == [(1, 3, ["c.jpg"], 2),
                                                                       (2, 1, ["a.jpg", "b.jpg"], 2)]


def test_reset_codes_expire_and_success_voids_earlier_codes(spark):
    m = dt.timedelta(minutes=1)
    issued = spark.createDataFrame([("a@x.test", "111", T0), ("a@x.test", "222", T0 + m),
                                    ("b@x.test", "333", T0)], "email string, code string, at timestamp_ntz")
    attempts = spark.createDataFrame(
        [(1, "A@x.test", "222", T0 + 2 * m),     # valid, voids 111 and 222
         (2, "a@x.test", "111", T0 + 3 * m),     # voided
         (3, "b@x.test", "333", T0 + 11 * m),    # expired
         (4, "b@x.test", "999", T0 + m)],        # never issued
        "attempt_id long, email string, code string, at timestamp_ntz")
    got = {r.attempt_id: r.valid for r in AD.validate_tokens(issued, attempts).collect()}
    assert got == {1: True, 2: False, 3: False, 4: False}
