"""Attendance and payroll rules, including two payroll results the shop itself saved."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from shopframe.operators import workforce as H

PUNCHES = "punch_id long, user_id long, kind string, image string, ts timestamp, received_at timestamp"


def _punches(spark, rows):
    """Rows are (user, shop-time check-in, shop-time check-out or None)."""
    out, pid = [], 1
    for user, cin, cout in rows:
        for kind, at in (("in", cin), ("out", cout)):
            if at is None:
                continue
            utc = at - dt.timedelta(hours=7)
            out.append((pid, user, kind, None, utc, utc))
            pid += 1
    spark.sql("SET spark.sql.session.timeZone=UTC")
    return spark.createDataFrame(out, PUNCHES)


def _d(y, m, d, hh, mm, ss=0):
    return dt.datetime(y, m, d, hh, mm, ss)


def test_saved_june_2025_payroll_is_reproduced(spark):
    shifts = [(1, _d(2025, 6, 19, 23, 55, 38), _d(2025, 6, 19, 23, 55, 38)),
              (1, _d(2025, 6, 20, 0, 14, 32), _d(2025, 6, 20, 17, 58, 17)),
              (23, _d(2025, 6, 8, 11, 39, 8), _d(2025, 6, 8, 11, 39, 14)),
              (23, _d(2025, 6, 10, 22, 39, 51), _d(2025, 6, 10, 22, 40, 0)),
              (23, _d(2025, 6, 11, 21, 50, 16), _d(2025, 6, 11, 21, 50, 30)),
              (23, _d(2025, 6, 13, 15, 25, 18), _d(2025, 6, 13, 15, 25, 21)),
              (23, _d(2025, 6, 20, 17, 59, 32), _d(2025, 6, 20, 17, 59, 47))]
    att = H.attendance_from_punches(_punches(spark, shifts))
    got = {r.user_id: r for r in H.monthly_payroll(att, 2025, 6).collect()}
    one, two = got[1], got[23]
    assert (one.days, one.hours, one.late, one.early, one.overtime, one.total_pay) == \
        (2, Decimal("16.73"), 1, 0, Decimal("8.73"), Decimal("1036500.00"))
    assert (two.days, two.hours, two.overtime, two.total_pay) == (5, Decimal("0.00"), Decimal("0.00"),
                                                                  Decimal("1500000.00"))
    assert (two.late, two.early) == (5, 2)


def test_check_out_at_the_instant_of_the_check_in_counts(spark):
    at = _d(2025, 6, 19, 23, 55, 38)
    punches = _punches(spark, [(1, at, at)])
    att = H.attendance_from_punches(punches)
    assert [(r.check_in, r.check_out, r.status) for r in att.collect()] == [(at, at, "late")]
    assert H.rejected_checkouts(punches).count() == 0
    assert [r.hours for r in H.shift_hours(att).collect()] == [Decimal("0.00")]
    pay = H.payroll(att).first()
    assert (pay.days, pay.hours, pay.late, pay.early, pay.total_pay) == (1, Decimal("0.00"), 1, 0, Decimal("300000.00"))
    assert [(r.check_in, r.check_out) for r in H.attendance_export_rows(att).collect()] == [("23:55:38", "23:55:38")]


def test_shift_hours_lunch_rule(spark):
    shifts = [(1, _d(2025, 6, 2, 8, 0), _d(2025, 6, 2, 17, 30)),
              (2, _d(2025, 6, 2, 12, 10), _d(2025, 6, 2, 12, 40)),
              (3, _d(2025, 6, 2, 13, 0), _d(2025, 6, 2, 17, 0)),
              (4, _d(2025, 6, 2, 8, 0), _d(2025, 6, 2, 12, 0)),
              (5, _d(2025, 6, 2, 9, 0), None)]
    hours = {r.user_id: r.hours for r in H.shift_hours(H.attendance_from_punches(_punches(spark, shifts)))
             .collect()}
    assert hours == {1: Decimal("8.50"), 2: Decimal("-0.50"), 3: Decimal("4.00"), 4: Decimal("4.00")}


def test_lateness_and_early_leave_thresholds(spark):
    shifts = [(1, _d(2025, 6, 2, 8, 30, 59), _d(2025, 6, 2, 17, 29, 59)),
              (1, _d(2025, 6, 3, 8, 31, 0), _d(2025, 6, 3, 17, 30, 0)),
              (1, _d(2025, 6, 4, 9, 0), None)]
    att = H.attendance_from_punches(_punches(spark, shifts))
    status = {r.work_date.day: r.status for r in att.collect()}
    assert status == {2: "on-time", 3: "late", 4: "late"}
    row = H.monthly_payroll(att, 2025, 6).first()
    assert (row.days, row.late, row.early) == (2, 1, 1)


def test_checkout_without_checkin_is_rejected_and_first_punches_win(spark):
    rows = [(1, 1, "out", None, dt.datetime(2025, 6, 2, 1, 0), dt.datetime(2025, 6, 2, 1, 0)),
            (2, 1, "in", None, dt.datetime(2025, 6, 2, 2, 0), dt.datetime(2025, 6, 2, 2, 0)),
            (3, 1, " IN", None, dt.datetime(2025, 6, 2, 3, 0), dt.datetime(2025, 6, 2, 3, 0)),
            (4, 1, "out", None, dt.datetime(2025, 6, 2, 9, 0), dt.datetime(2025, 6, 2, 9, 0)),
            (5, 1, "out", None, dt.datetime(2025, 6, 2, 10, 0), dt.datetime(2025, 6, 2, 10, 0)),
            (4, 1, "out", None, dt.datetime(2025, 6, 2, 9, 0), dt.datetime(2025, 6, 2, 9, 0)),
            (6, 2, "out", None, dt.datetime(2025, 6, 2, 9, 0), dt.datetime(2025, 6, 2, 9, 0))]
    p = spark.createDataFrame(rows, PUNCHES)
    att = H.attendance_from_punches(p).collect()
    assert [(r.user_id, r.check_in.hour, r.check_out.hour) for r in att] == [(1, 9, 16)]
    assert sorted(r.punch_id for r in H.rejected_checkouts(p).collect()) == [1, 6]
