"""Entry points for attendance and payroll."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopframe.operators import workforce as H
from shopframe.plans.outputs import materialize, run_folder
from shopframe.sources.tables import Tables


def _attendance(spark: SparkSession, base: str) -> DataFrame:
    return H.attendance_from_punches(Tables(spark, base).punches)


def attendance_from_punches(spark: SparkSession, base: str, run_id: str | None = None) -> DataFrame:
    """Write the attendance table and the rejected check-outs; returns the attendance."""
    out = run_folder(spark, "attendance_from_punches", run_id)
    materialize(H.rejected_checkouts(Tables(spark, base).punches), f"{out}/rejected_checkouts")
    return materialize(_attendance(spark, base), f"{out}/attendance")


def attendance_by_day(spark: SparkSession, base: str, day="2025-06-02", user_ids=None,
                      page: int = 1, size: int = 10) -> DataFrame:
    return H.attendance_by_day(_attendance(spark, base), day, user_ids, page, size)


def days_worked(spark: SparkSession, base: str, year: int = 2025, month: int = 6) -> DataFrame:
    return H.days_worked(Tables(spark, base).punches, year, month)


def shift_hours(spark: SparkSession, base: str) -> DataFrame:
    return H.shift_hours(_attendance(spark, base)).select("user_id", "work_date", "hours")


def monthly_payroll(spark: SparkSession, base: str, year: int = 2025, month: int = 6,
                    day_rate: int = H.DAY_RATE, overtime_rate: int = H.OVERTIME_RATE) -> DataFrame:
    return H.monthly_payroll(_attendance(spark, base), year, month, day_rate, overtime_rate)
