"""Entry points that maintain tables and files: facts, exports, payroll, feeds."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopframe.operators import notifications as N
from shopframe.operators import reports as R
from shopframe.operators import workforce as H
from shopframe.plans.outputs import is_complete, materialize, path_exists, run_folder
from shopframe.sources import exports as X
from shopframe.session import cut_lineage
from shopframe.sources.tables import Tables

FACT_COLUMNS = ["day", "orders", "revenue", "gross", "delivered_gross", "cancelled_orders", "units",
                "buyers"]


def refresh_daily_sales_facts(spark: SparkSession, base: str, table: str, start=None,
                              end_exclusive=None) -> DataFrame:
    """Recompute the fact rows of ``[start, end_exclusive)`` (all days when unset).

    The table is partitioned by month.  A rerun recomputes its days, keeps
    the other days of the months it touches, and overwrites only those month
    partitions (dynamic partition overwrite), so exactly the rerun's days are
    replaced.  The merged rows are checkpointed before the overwrite because
    they are read from the table being written.
    """
    t = Tables(spark, base)
    fresh = R.daily_sales_facts(t.shop_orders, t.order_lines, start, end_exclusive)
    fresh = fresh.withColumn("month", F.date_format("day", "yyyy-MM"))
    if (start is not None or end_exclusive is not None) and path_exists(spark, table):
        rerun = F.lit(True)
        if start is not None:
            rerun = rerun & (F.col("day") >= F.lit(str(start)).cast("date"))
        if end_exclusive is not None:
            rerun = rerun & (F.col("day") < F.lit(str(end_exclusive)).cast("date"))
        old = spark.read.parquet(table).select(*fresh.columns)
        months = old.filter(rerun).select("month").union(fresh.select("month")).distinct()
        kept = old.join(months, "month", "left_semi").filter(~rerun)
        # A row without a day stands for each touched month, so that one left without orders is overwritten too.
        empty = months.select(*(F.col(c) if c == "month" else F.lit(None).cast(t).alias(c) for c, t in fresh.dtypes))
        fresh = cut_lineage(fresh.unionByName(kept).unionByName(empty))
    (fresh.repartition("month").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("month").parquet(table))
    return spark.read.parquet(table).filter("day IS NOT NULL").select(*FACT_COLUMNS)


def daily_sales_facts(spark: SparkSession, base: str, run_id: str | None = None) -> DataFrame:
    table = f"{run_folder(spark, 'daily_sales_facts', run_id)}/facts"
    return refresh_daily_sales_facts(spark, base, table)


def product_export(spark: SparkSession, base: str, export_date: dt.date | None = None,
                   run_id: str | None = None) -> DataFrame:
    """Catalog as CSV in a folder stamped with the export date; returns the exported rows."""
    rows = X.product_export_rows(Tables(spark, base).products)
    date = export_date or dt.date.today()
    folder = run_folder(spark, "product_export", run_id)
    if not is_complete(spark, X.product_export_path(folder, date)):
        X.write_product_export(rows, folder, date)
    return rows


def attendance_export(spark: SparkSession, base: str, month: str = "2025-06",
                      run_id: str | None = None) -> DataFrame:
    rows = H.attendance_export_rows(H.attendance_from_punches(Tables(spark, base).punches), month)
    folder = run_folder(spark, "attendance_export", run_id)
    if not is_complete(spark, f"{folder}/attendance"):
        X.write_attendance_export(rows, folder)
    return rows


def close_payroll(spark: SparkSession, attendance: DataFrame, salaries_dir: str,
                  months: DataFrame | None = None) -> DataFrame:
    """Compute pay for the months present in ``attendance`` and upsert the salaries table.

    Salaries are versioned folders ``v=<n>``; each close writes the next
    version as (previous rows of other months) + (this close's rows), so a
    month closed again is replaced, never duplicated.
    """
    rows = H.payroll(attendance)
    if months is not None:
        rows = rows.join(months, ["year", "month"], "left_semi")
    latest = _latest_version(spark, salaries_dir)
    previous = spark.read.parquet(f"{salaries_dir}/v={latest}") if latest is not None else None
    nxt = 0 if latest is None else latest + 1
    return materialize(H.upsert_salaries(previous, rows), f"{salaries_dir}/v={nxt}")


def _latest_version(spark: SparkSession, folder: str) -> int | None:
    n = 0
    while path_exists(spark, f"{folder}/v={n}/_SUCCESS"):
        n += 1
    return None if n == 0 else n - 1


def payroll_close(spark: SparkSession, base: str, run_id: str | None = None) -> DataFrame:
    """Close every month with attendance: attendance table, pay rows, upserted salaries."""
    out = run_folder(spark, "payroll_close", run_id)
    attendance = materialize(H.attendance_from_punches(Tables(spark, base).punches), f"{out}/attendance")
    return close_payroll(spark, attendance, f"{out}/salaries")


def notification_feed(spark: SparkSession, base: str) -> DataFrame:
    """Every recipient's feed, newest first, from the batch view of the event tables."""
    t = Tables(spark, base)
    notes = N.notifications_from_events(t.shop_orders, t.reviews, t.order_updates, t.customers)
    return N.notification_feed(notes, t.shop_orders, t.order_lines, t.products)
