"""People behind orders against a plain union-find; staff and image jobs over whole tables."""

from __future__ import annotations

import re

from shopframe.operators.insights import customer_recommendations
from shopframe.plans import images, insights, staff
from shopframe.sources.tables import Tables


def test_identities_equal_union_find(spark, sf001):
    t = Tables(spark, sf001)
    orders = [tuple(r) for r in t.shop_orders.select("id", "customer_id", "customer_email", "customer_phone").collect()]
    accounts = [(None, *r) for r in t.customers.select("id", "email", "phone").collect()]
    parent: dict = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for i, (order, account, email, phone) in enumerate(orders + accounts):
        for kind, value in (("a", account), ("e", (email or "").strip(" ").lower()),
                            ("p", re.sub("[^0-9]", "", phone or ""))):
            if value:
                parent[find((kind, value))] = find(("row", i))
    people: dict = {}
    for i, (order, *_) in enumerate(orders):
        people.setdefault(find(("row", i)), []).append(order)
    want = {order: (min(ids), len(ids)) for ids in people.values() for order in ids}
    got = {r.order_id: (r.person_id, r.person_orders) for r in insights.customer_identities(spark, sf001).collect()}
    assert got == want


def test_staff_jobs_cover_their_tables(spark, sf001):
    t = Tables(spark, sf001)
    saved = t.shop_requests.filter("kind = 'setting'").select("setting_key").distinct().count()
    assert len(staff.settings_map(spark, sf001).first()["settings"]) == saved
    active = t.employees.filter("lower(trim(status)) = 'active'").count()
    assert staff.effective_permissions(spark, sf001).count() == active
    attempts = staff.validate_tokens(spark, sf001)
    assert attempts.count() == t.shop_requests.filter("kind = 'reset_attempt'").count()
    assert 0 < attempts.filter("valid").count() < attempts.count()


def test_last_edit_of_a_role_sets_its_permissions(spark, sf001):
    t = Tables(spark, sf001)
    rights = t.role_permissions.select("role_id", "permission_id").collect()
    known, roles = {r.permission_id for r in rights} - {None}, {r.role_id for r in rights}
    want = {role: {r.permission_id for r in rights if r.role_id == role} for role in roles}
    edits: dict = {}
    for r in t.shop_requests.filter("kind = 'role'").collect():
        edits.setdefault((r.requested_at, r.edit_id, r.role_id), set()).add(r.permission_id)
    for _, _, role in sorted(edits):
        if role in roles:
            last = max(k for k in edits if k[2] == role)
            want[role] = edits[last] & known or {None}
    got: dict = {}
    for r in staff.replace_role_permissions(spark, sf001).collect():
        got.setdefault(r.role_id, set()).add(r.permission_id)
    assert got == want


def test_nearest_image_equals_comparing_all(spark, sf001):
    t = Tables(spark, sf001)
    prints = {r.image: r.fingerprint for r in images.image_fingerprints(spark, sf001).collect()}
    catalog = [(prints[r.image], r.id) for r in t.products.select("id", "image").collect() if r.image in prints]
    want = {}
    for r in t.chat_messages.select("id", "image").filter("image IS NOT NULL").collect():
        if r.image in prints:
            near = min((((f ^ prints[r.image]) & (2**64 - 1)).bit_count(), i) for f, i in catalog)
            want[r.id] = near if near[0] <= 15 else (None, None)
    got = {r.message_id: (r.distance, r.product_id) for r in images.nearest_product_image(spark, sf001).collect()}
    assert got == want and any(d is not None for d, _ in got.values())


def test_recommendations_follow_what_others_bought(spark):
    bought = {1: [1, 2], 2: [1, 2], 3: [1], 4: [3], 5: [3, 4], 6: [5], 7: [5], 8: [5]}  # products by customer, one order each
    orders = spark.createDataFrame([(c, c, "completed") for c in bought], "id long, customer_id long, status string")
    lines = spark.createDataFrame([(c, p) for c, ps in bought.items() for p in ps], "order_id long, product_id long")
    products = spark.createDataFrame([(p, "inactive" if p == 4 else "active") for p in range(1, 7)], "id long, status string")
    customers = spark.createDataFrame([(c,) for c in [*bought, 99]], "id long")
    got = {}
    for r in customer_recommendations(orders, lines, products, customers, n=2).orderBy("customer_id", "rank").collect():
        got.setdefault(r.customer_id, []).append(r.product_id)
    assert got[3] == [2, 5]  # bought with the customer's product, then the best seller
    assert got[4] == [1, 5] or got[4] == [5, 1]  # the partner is no longer for sale
    assert set(got[99]) == {1, 5} and got[6] == [1, 2]
    assert all(not set(ps) & set(bought.get(c, [])) and len(ps) == 2 for c, ps in got.items())
