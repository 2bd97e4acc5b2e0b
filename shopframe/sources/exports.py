"""Flat-file exports and imports: product catalog, monthly attendance, reply rules.

Exports write CSV with a header row through Spark's writer, one part file
per task, so they scale with the table instead of building a workbook in
one process.  Sorted exports range-partition on the sort key first, which
keeps part files in order.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopframe.functions.sqltext import leading_int_sql, variant_list_sql
from shopframe.functions.text import leading_int, variant_list
from shopframe.operators.common import global_rank

CSV_OPTIONS = {"header": "true", "escape": '"', "quote": '"', "multiLine": "true",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def product_export_rows(products: DataFrame) -> DataFrame:
    """Ten business columns plus the id, numbers parsed and dates as dd-MM-yyyy."""
    def day(c):
        return F.coalesce(F.date_format(c, "dd-MM-yyyy"), F.lit(""))
    return products.select(
        "id", "name", "description", leading_int("quantity").alias("quantity"),
        F.array_join(variant_list("size"), ", ").alias("size"),
        F.array_join(variant_list("color"), ", ").alias("color"),
        leading_int("price").alias("price"), "status", "brand",
        day("created_at").alias("created"), day("updated_at").alias("updated"))


def product_export_path(folder: str, export_date: dt.date) -> str:
    return f"{folder}/products_{export_date.strftime('%d-%m-%Y')}"


def write_product_export(rows: DataFrame, folder: str, export_date: dt.date) -> str:
    """CSV with a header into ``folder/products_<dd-MM-yyyy>``; returns the path.

    An existing export folder is never replaced: the write fails instead.
    """
    path = product_export_path(folder, export_date)
    rows.write.mode("errorifexists").options(**CSV_OPTIONS).csv(path)
    return path


def write_attendance_export(rows: DataFrame, folder: str) -> str:
    """CSV with a header, partitioned by month, rows sorted by date then user.

    An existing export folder is never replaced: the write fails instead.
    """
    path = f"{folder}/attendance"
    (rows.withColumn("month", F.substring("date", 1, 7))
     .orderBy("date", "user_id")
     .write.mode("errorifexists").options(**CSV_OPTIONS).partitionBy("month").csv(path))
    return path


def import_reply_rules(spark: SparkSession, location: str) -> DataFrame:
    """Load keyword/reply rows from a folder of CSV files (header row required).

    The keyword is column ``chatbot_replies`` when it is non-empty after
    trimming, else column ``keyword``.  Rules are numbered 1, 2, 3, ... in
    file order (file path, then position in the file).  A folder with no
    data rows is an error.
    """
    # An unquoted empty field reads as NULL and a quoted one ("") as '', as Spark writes them.
    raw = (spark.read.options(**CSV_OPTIONS)
           .schema("chatbot_replies string, keyword string, reply string").csv(location))
    rows = raw.select(
        F.when(F.trim(F.coalesce("chatbot_replies", F.lit(""))) != "", F.col("chatbot_replies"))
        .otherwise(F.coalesce("keyword", F.lit(""))).alias("keyword"),
        "reply", F.input_file_name().alias("_file"), F.monotonically_increasing_id().alias("_pos"))
    if rows.isEmpty():
        raise ValueError(f"no reply rules found in {location}")
    numbered = global_rank(rows, [F.col("_file").asc(), F.col("_pos").asc()], "id")
    return numbered.select("id", "keyword", "reply")


# Reference SQL (DuckDB) for the product export rows.

PRODUCT_EXPORT_SQL = f"""
SELECT id, name, description, {leading_int_sql('quantity')} AS quantity,
       array_to_string({variant_list_sql('size')}, ', ') AS size,
       array_to_string({variant_list_sql('color')}, ', ') AS color,
       {leading_int_sql('price')} AS price, status, brand,
       coalesce(strftime(created_at, '%d-%m-%Y'), '') AS created,
       coalesce(strftime(updated_at, '%d-%m-%Y'), '') AS updated
FROM products
"""
