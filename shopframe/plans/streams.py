"""Entry points for the streaming jobs.

Each runs its stream over everything available in ``base`` and returns the
job's current result.  The run folder (output tables and checkpoints) is
named by ``run_id``; running again with the same id resumes from the
checkpoint and processes only what arrived since.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopframe.plans.outputs import run_folder
from shopframe.streaming import jobs as S
from shopframe.streaming import presence as P


def hourly_sales_stream(spark: SparkSession, base: str, run_id: str | None = None) -> DataFrame:
    return S.hourly_sales_stream(spark, base, run_folder(spark, "hourly_sales_stream", run_id))


def notification_stream(spark: SparkSession, base: str, run_id: str | None = None) -> DataFrame:
    return S.notification_stream(spark, base, run_folder(spark, "notification_stream", run_id))


def change_feed(spark: SparkSession, base: str, run_id: str | None = None) -> DataFrame:
    return S.change_feed(spark, base, run_folder(spark, "change_feed", run_id))


def presence_tracking(spark: SparkSession, base: str, run_id: str | None = None) -> DataFrame:
    return S.presence_tracking(spark, base, run_folder(spark, "presence_tracking", run_id))


def live_presence(spark: SparkSession, base: str, run_id: str | None = None) -> DataFrame:
    return P.live_presence(spark, base, run_folder(spark, "live_presence", run_id))


def attendance_stream(spark: SparkSession, base: str, run_id: str | None = None) -> DataFrame:
    return S.attendance_stream(spark, base, run_folder(spark, "attendance_stream", run_id))


def route_messages(spark: SparkSession, base: str, run_id: str | None = None) -> DataFrame:
    return S.route_messages(spark, base, run_folder(spark, "route_messages", run_id))


def order_update_processing(spark: SparkSession, base: str, run_id: str | None = None) -> DataFrame:
    return S.order_update_processing(spark, base, run_folder(spark, "order_update_processing", run_id))
