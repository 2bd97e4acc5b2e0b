"""Column expressions: folding, status codes, text numbers, lists, shop time."""

from __future__ import annotations

import datetime as dt
import unicodedata

from pyspark.sql import functions as F

from shopframe.functions.text import (
    contains_folded, fold, json_list, leading_int, status_code, variant_list)
from shopframe.functions.time import in_range, period_key, shop_clock


def _one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()["r"]


def test_fold_handles_both_unicode_forms_and_keeps_d_stroke(spark):
    composed = "Đã Hủy Chờ Xử Lý Ưu Đãi"
    decomposed = unicodedata.normalize("NFD", composed)
    a = _one(spark, fold(F.col("v")), composed)
    b = _one(spark, fold(F.col("v")), decomposed)
    assert a == b == "đa huy cho xu ly uu đai"


def test_status_codes_merge_spellings(spark):
    rows = [(" Đã giao ",), ("đã giao",), ("ĐÃ HỦY",), ("Đã huỷ",), ("Chờ xử lý",), ("Đang giao",),
            (unicodedata.normalize("NFD", "Đang chờ thanh toán"),), ("Pending",), ("completed",), (None,)]
    got = [r[0] for r in spark.createDataFrame(rows, "v string").select(status_code("v")).collect()]
    assert got == ["delivered", "delivered", "cancelled", "cancelled", "processing", "shipping",
                   "awaiting_payment", "pending", "completed", None]


def test_leading_int_reads_stock_and_price_text(spark):
    rows = [("150",), (" 150 ",), ("150.0",), ("1.200",), ("",), ("hết hàng",), ("Liên hệ",), (None,),
            ("599.000",)]
    got = [r[0] for r in spark.createDataFrame(rows, "v string").select(leading_int("v")).collect()]
    assert got == [150, 150, 150, 1, 0, 0, 0, 0, 599]


def test_variant_list_reads_json_or_comma_lists(spark):
    rows = [('["2XL","29","XL"]',), ("L, M, 3XL ",), ("S,,M",), ("",), (None,)]
    got = [r[0] for r in spark.createDataFrame(rows, "v string").select(variant_list("v")).collect()]
    assert got == [["2XL", "29", "XL"], ["L", "M", "3XL"], ["S", "M"], [], []]


def test_json_list_treats_bad_text_as_empty(spark):
    rows = [(None,), ("",), ("null",), ("[broken",), ('["a.jpg"]',)]
    got = [r[0] for r in spark.createDataFrame(rows, "v string").select(json_list("v")).collect()]
    assert got == [[], [], [], [], ["a.jpg"]]


def test_contains_is_literal_for_like_wildcards(spark):
    df = spark.createDataFrame([("giảm 100%",), ("giam 1000",), ("giá_sỉ",), ("giá sỉ",)], "v string")
    assert [r[0] for r in df.select(contains_folded("v", "100%")).collect()] == [True, False, False, False]
    assert [r[0] for r in df.select(contains_folded("v", "GIA_SI")).collect()] == [False, False, True, False]


def test_shop_clock_is_utc_plus_seven_whatever_the_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/New_York", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            df = spark.sql("SELECT TIMESTAMP_LTZ'2024-03-10 01:30:00 UTC' AS ts")
            assert df.select(shop_clock("ts")).first()[0] == dt.datetime(2024, 3, 10, 8, 30)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_end_bound_is_the_first_instant_of_the_end_day(spark):
    rows = [(dt.datetime(2025, 6, 22, 0, 0),), (dt.datetime(2025, 6, 22, 0, 0, 1),)]
    df = spark.createDataFrame(rows, "ts timestamp_ntz")
    got = [r[0] for r in df.select(in_range("ts", "2025-06-16", "2025-06-22")).collect()]
    assert got == [True, False]


def test_period_labels(spark):
    df = spark.createDataFrame([(dt.datetime(2025, 5, 3, 10, 0),)], "ts timestamp_ntz")
    got = df.select(*[period_key("ts", p) for p in ("day", "month", "quarter", "year")]).first()
    assert tuple(got) == ("2025-05-03", "2025-05", "2025-Q2", "2025")
