"""Attendance and payroll from face check-in/out punches.

Punches arrive as UTC instants, possibly resent; they are de-duplicated on
``punch_id`` and moved to shop wall-clock time.  An attendance day is one
``(user_id, work_date)`` group: a handful of rows each, so the window and
the aggregation on that key share one shuffle and never build a large group.

Rules, as the shop applies them:

* the first check-in of the day wins and is late from 08:31:00 (hour and
  minute after 08:30);
* the first check-out at the same instant or later wins; later punches are ignored;
* a check-out with no check-in that day makes no attendance row;
* worked hours lose one hour for any overlap with lunch (12:00-13:00 plus
  the check-in's own seconds), so a short midday shift can be negative, and
  are rounded half-up to 2 decimals per day;
* pay = days x day rate + hours above 8 per day x overtime rate.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopframe.functions.text import norm
from shopframe.functions.time import shop_clock
from shopframe.operators.common import paginate

LATE_AFTER_MINUTE = 8 * 60 + 30      # check-in hh:mm after 08:30 is late
EARLY_BEFORE_MINUTE = 17 * 60 + 30   # check-out hh:mm before 17:30 is early
DAY_RATE, OVERTIME_RATE = 300000, 50000
HOUR_US = 3_600_000_000


def _minute_of_day(c):
    return F.hour(c) * 60 + F.minute(c)


def shop_punches(punches: DataFrame) -> DataFrame:
    """Distinct punches in shop time with their work date and normalised kind."""
    return (punches.dropDuplicates(["punch_id"])
            .select("punch_id", "user_id", norm("kind").alias("kind"), "image",
                    shop_clock("ts").alias("at"))
            .withColumn("work_date", F.to_date("at")))


def attendance_from_punches(punches: DataFrame) -> DataFrame:
    """One row per employee and shop day with a check-in."""
    p = shop_punches(punches)
    day = Window.partitionBy("user_id", "work_date")
    first_in = F.min(F.when(F.col("kind") == "in", F.struct("at", "punch_id"))).over(day)
    p = p.withColumn("_in", first_in)
    days = (p.filter(F.col("_in").isNotNull())
            .groupBy("user_id", "work_date")
            .agg(F.first("_in").alias("_in"),
                 F.min(F.when((F.col("kind") == "out") & (F.col("at") >= F.col("_in.at")),
                              F.col("at"))).alias("check_out")))
    return days.select(
        "user_id", "work_date", F.col("_in.at").alias("check_in"), "check_out",
        F.when(_minute_of_day(F.col("_in.at")) > LATE_AFTER_MINUTE, "late")
        .otherwise("on-time").alias("status"))


def rejected_checkouts(punches: DataFrame) -> DataFrame:
    """Check-outs with no check-in of the same employee earlier that shop day."""
    p = shop_punches(punches)
    first_in = (p.filter(F.col("kind") == "in").groupBy("user_id", "work_date")
                .agg(F.min("at").alias("_first_in")))
    outs = p.filter(F.col("kind") == "out").join(first_in, ["user_id", "work_date"], "left")
    return outs.filter(F.col("_first_in").isNull() | (F.col("at") < F.col("_first_in"))).drop("_first_in")


def attendance_by_day(attendance: DataFrame, day=None, user_ids=None, page: int = 1,
                      size: int = 10) -> DataFrame:
    """Attendance rows of one day and/or chosen employees, newest first, paged."""
    if day is None and user_ids is None:
        raise ValueError("give a day, user ids or both")
    a = attendance
    if day is not None:
        a = a.filter(F.col("work_date") == F.lit(str(day)).cast("date"))
    if user_ids is not None:
        a = a.filter(F.col("user_id").isin(*user_ids))
    paged = paginate(a, [F.col("work_date").desc(), F.col("user_id").asc()], page, size)
    return paged.select("rank", "user_id", "work_date", "check_in", "check_out", "status", "total")


def _month_filter(df: DataFrame, year: int, month: int, col: str = "work_date") -> DataFrame:
    first = dt.date(year, month, 1)
    nxt = (first + dt.timedelta(days=32)).replace(day=1)
    return df.filter((F.col(col) >= F.lit(first)) & (F.col(col) < F.lit(nxt)))


def days_worked(punches: DataFrame, year: int = 2025, month: int = 6) -> DataFrame:
    """Sorted distinct dates with a check-in per employee in one month."""
    p = shop_punches(punches).filter(F.col("kind") == "in")
    p = _month_filter(p, year, month)
    return (p.groupBy("user_id").agg(F.sort_array(F.collect_set("work_date")).alias("dates"))
            .select("user_id", "dates", F.size("dates").cast("int").alias("days")))


def shift_hours(attendance: DataFrame) -> DataFrame:
    """Hours per attendance day with both punches, less one hour for lunch overlap."""
    a = attendance.filter(F.col("check_out").isNotNull())
    elapsed_us = F.timestamp_diff("MICROSECOND", F.col("check_in"), F.col("check_out"))
    seconds_us = F.timestamp_diff("MICROSECOND", F.date_trunc("minute", F.col("check_in")),
                                  F.col("check_in"))
    day0 = F.to_date("check_in").cast("timestamp_ntz")
    lunch_from = F.timestamp_add("MICROSECOND", seconds_us + F.lit(12 * HOUR_US), day0)
    lunch_to = F.timestamp_add("MICROSECOND", seconds_us + F.lit(13 * HOUR_US), day0)
    lunch = (F.col("check_in") < lunch_to) & (F.col("check_out") > lunch_from)
    worked_us = elapsed_us - F.when(lunch, F.lit(HOUR_US)).otherwise(F.lit(0))
    hours = F.round(worked_us.cast("decimal(20,0)") / F.lit(HOUR_US).cast("decimal(11,0)"), 2)
    return a.select("user_id", "work_date", hours.cast("decimal(10,2)").alias("hours"),
                    "check_in", "check_out")


def payroll(attendance: DataFrame, day_rate: int = DAY_RATE,
            overtime_rate: int = OVERTIME_RATE) -> DataFrame:
    """Pay per employee and month over every month with an attendance day."""
    shifts = shift_hours(attendance).select("user_id", "work_date", "hours", "check_in", "check_out")
    a = attendance.select("user_id", "work_date").join(shifts, ["user_id", "work_date"], "left")
    counted = F.col("hours").isNotNull()
    over = F.when(counted & (F.col("hours") > 8), F.col("hours") - 8)
    agg = (a.groupBy("user_id", F.year("work_date").alias("year"), F.month("work_date").alias("month"))
           .agg(F.count_if(counted).cast("int").alias("days"),
                F.coalesce(F.sum("hours"), F.lit(0)).cast("decimal(10,2)").alias("hours"),
                F.count_if(counted & (_minute_of_day(F.col("check_in")) > LATE_AFTER_MINUTE))
                .cast("int").alias("late"),
                F.count_if(counted & (_minute_of_day(F.col("check_out")) < EARLY_BEFORE_MINUTE))
                .cast("int").alias("early"),
                F.coalesce(F.sum(over), F.lit(0)).cast("decimal(10,2)").alias("overtime")))
    base = (F.col("days") * F.lit(day_rate)).cast("decimal(18,2)")
    extra = (F.col("overtime") * F.lit(overtime_rate)).cast("decimal(18,2)")
    return agg.select("user_id", F.col("year").cast("int"), F.col("month").cast("int"), "days",
                      "hours", "late", "early", "overtime", base.alias("base_pay"),
                      extra.alias("overtime_pay"), (base + extra).cast("decimal(18,2)").alias("total_pay"))


def monthly_payroll(attendance: DataFrame, year: int = 2025, month: int = 6,
                    day_rate: int = DAY_RATE, overtime_rate: int = OVERTIME_RATE) -> DataFrame:
    """Pay per employee for one month."""
    return payroll(_month_filter(attendance, year, month), day_rate, overtime_rate)


def payroll_saved(payroll_rows: DataFrame, salaries: DataFrame) -> DataFrame:
    """Each computed payroll row with whether a salary row is saved for it."""
    keys = ["user_id", "year", "month"]
    saved = salaries.select(*keys).distinct().withColumn("saved", F.lit(True))
    return (payroll_rows.join(saved, keys, "left")
            .withColumn("saved", F.coalesce("saved", F.lit(False))))


def upsert_salaries(salaries: DataFrame | None, payroll_rows: DataFrame) -> DataFrame:
    """Insert or replace salary rows on ``(user_id, year, month)``."""
    keys = ["user_id", "year", "month"]
    if salaries is None:
        return payroll_rows
    kept = salaries.join(payroll_rows.select(*keys), keys, "left_anti")
    return kept.unionByName(payroll_rows)


def attendance_export_rows(attendance: DataFrame, month: str = "2025-06") -> DataFrame:
    """One month of attendance as text columns for a flat-file export."""
    year, mon = (int(x) for x in month.split("-"))
    a = _month_filter(attendance, year, mon)
    return a.select(F.date_format("work_date", "yyyy-MM-dd").alias("date"), "user_id",
                    F.date_format("check_in", "HH:mm:ss").alias("check_in"),
                    F.coalesce(F.date_format("check_out", "HH:mm:ss"), F.lit("")).alias("check_out"),
                    "status")


# Reference SQL (DuckDB).  Punch times are shifted to shop time with epoch
# arithmetic, independent of any session time zone.

_PUNCH_DAYS = """
WITH p AS (
  SELECT DISTINCT ON (punch_id) punch_id, user_id, lower(trim(kind)) AS kind,
         make_timestamp(epoch_us(ts) + 25200000000) AS pt
  FROM punches),
d AS (SELECT *, CAST(pt AS DATE) AS work_date FROM p),
i AS (
  SELECT user_id, work_date, arg_min(pt, (pt, punch_id)) AS check_in
  FROM d WHERE kind = 'in' GROUP BY 1, 2),
att AS (
  SELECT i.user_id, i.work_date, i.check_in,
         (SELECT min(o.pt) FROM d o WHERE o.kind = 'out' AND o.user_id = i.user_id
            AND o.work_date = i.work_date AND o.pt >= i.check_in) AS check_out,
         CASE WHEN hour(i.check_in) * 60 + minute(i.check_in) > 510 THEN 'late' ELSE 'on-time' END AS status
  FROM i)
"""

ATTENDANCE_FROM_PUNCHES_SQL = _PUNCH_DAYS + "SELECT * FROM att"

DAYS_WORKED_SQL = _PUNCH_DAYS + """
SELECT user_id, list(DISTINCT work_date ORDER BY work_date) AS dates,
       CAST(count(DISTINCT work_date) AS INTEGER) AS days
FROM d WHERE kind = 'in' AND work_date >= DATE '2025-06-01' AND work_date < DATE '2025-07-01'
GROUP BY 1
"""

_SHIFTS = """,
s AS (
  SELECT user_id, work_date, check_in, check_out,
    CAST(round(CAST(epoch_us(check_out) - epoch_us(check_in)
      - CASE WHEN check_in < CAST(work_date AS TIMESTAMP) + INTERVAL 13 HOUR
                   + to_microseconds(epoch_us(check_in) - epoch_us(date_trunc('minute', check_in)))
              AND check_out > CAST(work_date AS TIMESTAMP) + INTERVAL 12 HOUR
                   + to_microseconds(epoch_us(check_in) - epoch_us(date_trunc('minute', check_in)))
             THEN 3600000000 ELSE 0 END AS DECIMAL(20,0)) / 3600000000, 2) AS DECIMAL(10,2)) AS hours
  FROM att WHERE check_out IS NOT NULL)
"""

SHIFT_HOURS_SQL = _PUNCH_DAYS + _SHIFTS + "SELECT user_id, work_date, hours FROM s"

MONTHLY_PAYROLL_SQL = _PUNCH_DAYS + _SHIFTS + """,
m AS (
  SELECT a.user_id, a.work_date, s.hours, s.check_in, s.check_out FROM att a
  LEFT JOIN s ON s.user_id = a.user_id AND s.work_date = a.work_date
  WHERE a.work_date >= DATE '2025-06-01' AND a.work_date < DATE '2025-07-01'),
g AS (
  SELECT user_id, 2025 AS year, 6 AS month,
    CAST(count(hours) AS INTEGER) AS days,
    CAST(coalesce(sum(hours), 0) AS DECIMAL(10,2)) AS hours,
    CAST(count(*) FILTER (WHERE hours IS NOT NULL AND hour(check_in) * 60 + minute(check_in) > 510) AS INTEGER) AS late,
    CAST(count(*) FILTER (WHERE hours IS NOT NULL AND hour(check_out) * 60 + minute(check_out) < 1050) AS INTEGER) AS early,
    CAST(coalesce(sum(CASE WHEN hours > 8 THEN hours - 8 END), 0) AS DECIMAL(10,2)) AS overtime
  FROM m GROUP BY 1)
SELECT user_id, CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month, days, hours, late,
       early, overtime, CAST(days * 300000 AS DECIMAL(18,2)) AS base_pay,
       CAST(overtime * 50000 AS DECIMAL(18,2)) AS overtime_pay,
       CAST(days * 300000 + overtime * 50000 AS DECIMAL(18,2)) AS total_pay
FROM g
"""

ATTENDANCE_EXPORT_SQL = _PUNCH_DAYS + """
SELECT strftime(work_date, '%Y-%m-%d') AS date, user_id, strftime(check_in, '%H:%M:%S') AS check_in,
       coalesce(strftime(check_out, '%H:%M:%S'), '') AS check_out, status
FROM att WHERE work_date >= DATE '2025-06-01' AND work_date < DATE '2025-07-01'
"""

PAYROLL_CLOSE_SQL = (MONTHLY_PAYROLL_SQL
                     .replace("  WHERE a.work_date >= DATE '2025-06-01' AND a.work_date < DATE '2025-07-01'),",
                              "  ),")
                     .replace("SELECT user_id, 2025 AS year, 6 AS month,",
                              "SELECT user_id, year(work_date) AS year, month(work_date) AS month,")
                     .replace("  FROM m GROUP BY 1)", "  FROM m GROUP BY 1, 2, 3)"))
