"""Chat jobs: rule matching, bot replies through n-gram blocking, read marks, line tags."""

from __future__ import annotations

import datetime as dt
import random
import unicodedata

from shopframe.operators import keywords
from shopframe.operators import messaging as T

T0 = dt.datetime(2025, 3, 1, 10, 0)
MSG = "id long, sender string, receiver string, content string, image string, is_read boolean, " \
      "created_at timestamp_ntz"


def _messages(spark, rows):
    return spark.createDataFrame(
        [(i, s, r, c, None, read, T0 + dt.timedelta(minutes=m)) for i, s, r, c, read, m in rows], MSG)


def test_longest_keyword_in_bytes_wins(spark):
    msgs = _messages(spark, [(1, "5", "admin", "PHI SHIP bao nhieu", None, 0),
                             (2, "6", "Admin ", "size M con khong", None, 1),
                             (3, "admin", "5", "ship nhé", None, 2)])
    rules = spark.createDataFrame([(1, "ship", "r1"), (2, "phí ship", "r2"), (3, None, "r3"),
                                   (4, "size ", "r4"), (5, "100%", "r5")], "id long, keyword string, reply string")
    got = {r.message_id: r.rule_id for r in T.match_reply_rules(T.customer_questions(msgs), rules).collect()}
    assert got == {1: 2, 2: 4}


def test_auto_reply_cascade_and_blocking_equals_brute_force(spark):
    names = ["Áo thun Basic", "Quần jean", "Váy", "Đầm dự tiệc dài", "áo", "  Áo kiểu "]
    products = spark.createDataFrame(
        [(i + 1, n, f"s{i}", f"img{i}.jpg", "active" if i != 1 else "inactive") for i, n in enumerate(names)],
        "id long, name string, slug string, image string, status string")
    texts = ["cho hỏi ÁO THUN BASIC còn không", "quan jean size 30", "vay đẹp", "đam du tiec dai nhe",
             "xin chào", unicodedata.normalize("NFD", "mua áo kiểu  Áo kiểu  nhé"), "ship bao lâu"]
    msgs = _messages(spark, [(i + 1, "7", "admin", t, None, i) for i, t in enumerate(texts)])
    rules = spark.createDataFrame([(1, "ship", "Giao 2-4 ngày.")], "id long, keyword string, reply string")
    got = {r.message_id: (r.source, r.rule_id, r.product_id) for r in T.auto_reply(msgs, rules, products).collect()}

    def fold(x):
        x = unicodedata.normalize("NFD", x.lower())
        return "".join(c for c in x if not unicodedata.combining(c))

    want = {}
    for i, text in enumerate(texts):
        mid = i + 1
        if "ship" in fold(text):
            want[mid] = ("rule", 1, None)
            continue
        hits = [k + 1 for k, n in enumerate(names) if k != 1 and fold(n) in fold(text)]
        want[mid] = ("product", None, min(hits)) if hits else ("fallback", None, None)
    assert got == want


def test_fallback_reply_text(spark):
    msgs = _messages(spark, [(1, "9", "admin", "???", None, 0)])
    rules = spark.createDataFrame([], "id long, keyword string, reply string")
    products = spark.createDataFrame([], "id long, name string, slug string, image string, status string")
    row = T.auto_reply(msgs, rules, products).first()
    assert (row.source, row.reply) == ("fallback", T.FALLBACK_REPLY)


def test_read_marks_only_reach_earlier_messages(spark):
    msgs = _messages(spark, [(1, "5", "admin", "q1", False, 0), (2, "admin", " 5", "a1", None, 5),
                             (3, "5", "admin", "q2", False, 10), (4, "6", "admin", "q3", None, 0)])
    got = {r.id: r.is_read for r in T.mark_messages_read(msgs, T.admin_read_actions(msgs)).collect()}
    assert got == {1: True, 2: None, 3: False, 4: None}


def test_rules_from_text_cleans_bullets_and_tags_by_prompt(spark):
    texts = spark.createDataFrame([(1, "- Phí ship 20k\n\n• Miễn phí từ 500k\n🔹 Giao nhanh\n   ")],
                                  "source_id long, text string")
    rows = T.rules_from_text(texts, "Gợi ý về GIÁ và ship").collect()
    assert [(r.line_no, r.line, r.tag) for r in rows] == [
        (1, "Phí ship 20k", "giá"), (2, "Miễn phí từ 500k", "giá"), (3, "Giao nhanh", "giá")]
    assert T.prompt_tag("đổi hàng") == "đổi trả" and T.prompt_tag("xin chào") == "chung"


def test_rules_from_text_trims_any_white_space(spark):
    # Bullets are stripped only at the very start of a line, before trimming.
    texts = spark.createDataFrame([(1, "• Giao nhanh\r\n\t- Đổi trả 7 ngày  \r\n")], "source_id long, text string")
    rows = T.rules_from_text(texts, "đổi hàng").collect()
    assert [(r.line_no, r.line, r.tag) for r in rows] == [(1, "Giao nhanh", "đổi trả"), (2, "- Đổi trả 7 ngày", "đổi trả")]


def test_messages_reach_an_online_receiver_at_once_and_others_when_they_connect(spark):
    def at(minutes):
        return T0 + dt.timedelta(minutes=minutes)

    # Made-up connections: two sockets of admin that overlap, and one of customer 5 that never closes.
    log = spark.createDataFrame(
        [(1, "register", at(0), "a", "Admin "), (2, "register", at(5), "b", "admin"), (3, "disconnect", at(10), "a", None),
         (4, "disconnect", at(200), "b", None), (5, "disconnect", at(201), "b", None), (6, "register", at(300), "c", "5"),
         (7, "register", at(400), None, "admin"), (8, "register", at(500), "d", "admin")],
        "id long, kind string, requested_at timestamp_ntz, socket_id string, party string")
    sent = _messages(spark, [(1, "5", "admin", "", None, -1), (2, "5", "admin", "", None, 0), (3, "5", "admin", "", None, 150),
                             (4, "5", "admin", "", None, 200), (5, "admin", "5", "", None, 10), (6, "admin", "5", "", None, 9000),
                             (7, "5", "admin", "", None, 10), (8, "5", "bot", "", None, 10), (9, "5", None, "", None, 10),
                             (10, "5", "7", "", None, 10)])
    got = {r.message_id: (r.live, r.delivered_at) for r in T.message_delivery(sent, log).collect()}
    assert got == {1: (False, at(0)), 2: (True, at(0)), 3: (True, at(150)), 4: (False, at(500)), 5: (False, at(300)),
                   6: (True, at(9000)), 7: (True, at(10)), 10: (False, None)}


def test_many_keywords_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(keywords, "MAX_KEYWORDS", 30_000)
    rnd = random.Random(8)
    word = lambda: "".join(rnd.choice("abcde %_đ") for _ in range(rnd.randrange(3, 9)))
    rules = [(w, i) for i, w in enumerate(word() for _ in range(100_000))]
    texts = [(i, "".join(rnd.choice("abcde %_đ") for _ in range(rnd.randrange(60)))) for i in range(40)] + [(99, None), (98, "")]
    best = keywords.best_keyword(spark.createDataFrame(texts, "key long, text string"),
                                 spark.createDataFrame([*rules, (None, -1)], "keyword string, place long"))
    want = {k: min(i for w, i in rules if w in t) for k, t in texts if t and any(w in t for w, _ in rules)}
    assert {r.key: r.found for r in best.collect()} == want
    assert "NestedLoop" not in best._jdf.queryExecution().executedPlan().toString()
