"""Conformed ingest of the raw shop tables.

Each raw table is read with its declared schema and conformed in one
projection: status labels become codes, zero foreign keys become NULL,
numbers typed as text become numbers, variant lists become arrays and
resent events are kept once.  Rows that cannot be conformed go to a
quarantine table with a reason instead of failing the load.  Outputs are
overwritten, so a rerun replaces them without duplicating rows.

Orders and their lines are bucketed by order id: read through
``conformed_table``, they are joined without a shuffle.
"""

from __future__ import annotations

import hashlib
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopframe.functions.text import leading_int, leading_int_or_null, status_code, variant_list
from shopframe.sources.tables import SHOP_TABLES, read_table

ZERO_IS_NULL = ("customer_id", "coupon_id", "category_id", "parent_id")
BUCKET_KEYS = {"shop_orders": "id", "order_lines": "order_id"}
DEDUP_KEYS = {"punches": "punch_id", "order_updates": "update_id"}


def _zero_to_null(df: DataFrame) -> DataFrame:
    for c in ZERO_IS_NULL:
        if c in df.columns:
            df = df.withColumn(c, F.when(F.col(c) != 0, F.col(c)))
    return df


def conform(name: str, raw: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """(conformed rows, quarantined rows with ``reason`` or None) of one table."""
    df = raw
    if name in DEDUP_KEYS:
        df = df.dropDuplicates([DEDUP_KEYS[name]])
    df = _zero_to_null(df)
    reason = None
    if name in ("shop_orders", "order_updates"):
        df = df.withColumn("status", status_code("status"))
    if name == "products":
        df = (df.withColumn("quantity", leading_int("quantity"))
              .withColumn("price", leading_int("price"))
              .withColumn("size", variant_list("size"))
              .withColumn("color", variant_list("color")))
    if name == "order_lines":
        reason = (F.when(F.col("quantity").isNull(), "null_quantity")
                  .when(F.col("quantity") <= 0, "non_positive_quantity")
                  .when(F.col("price").isNull(), "null_price"))
    if name == "reviews":
        reason = (F.when(F.col("rating").isNull(), "null_rating")
                  .when(~F.col("rating").between(1, 5), "rating_out_of_range"))
    if name == "order_updates":
        reason = F.when(leading_int_or_null("order_ref").isNull(), "malformed_order_ref")
    if reason is None:
        return df, None
    tagged = df.withColumn("_reason", reason)
    good = tagged.filter(F.col("_reason").isNull()).drop("_reason")
    bad = tagged.filter(F.col("_reason").isNotNull()).withColumnRenamed("_reason", "reason")
    return good, bad


def _bucketed_name(path: str, name: str) -> str:
    return f"{name}_{hashlib.sha256(path.encode()).hexdigest()[:16]}"


def write_conformed(rows: DataFrame, out: str, name: str) -> None:
    """Write one conformed table under ``out``, bucketed by order id if it has one.

    There are as many buckets as ``spark.sql.shuffle.partitions`` says.  The order id's column carries their
    number, so that readers with other settings find it.
    """
    path = f"{out}/conformed/{name}"
    if name not in BUCKET_KEYS:
        rows.write.mode("overwrite").parquet(path)
        return
    key, buckets = BUCKET_KEYS[name], int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # One task per bucket: otherwise each task would write a file for every bucket.
    (rows.withMetadata(key, {"buckets": buckets}).repartition(buckets, key)
     .write.mode("overwrite").format("parquet").option("path", path)
     .bucketBy(buckets, key).sortBy(key).saveAsTable(_bucketed_name(path, name)))


def conformed_table(spark: SparkSession, out: str, name: str) -> DataFrame:
    """A table that ``write_conformed`` wrote, in this session or an earlier one, with its buckets known to Spark."""
    path = f"{out}/conformed/{name}"
    written = spark.read.parquet(path)
    if name not in BUCKET_KEYS:
        return written
    table, key = _bucketed_name(path, name), BUCKET_KEYS[name]
    if not spark.catalog.tableExists(table):
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in written.schema)
        spark.sql(f"CREATE TABLE {table} ({columns}) USING parquet CLUSTERED BY ({key}) SORTED BY ({key}) "
                  f"INTO {written.schema[key].metadata['buckets']} BUCKETS LOCATION '{path}'")
    return spark.table(table)


def _resent_rows(raw: DataFrame, name: str) -> int:
    """Rows beyond the first of each key, counted in the source itself."""
    if name not in DEDUP_KEYS:
        return 0
    copies = raw.groupBy(DEDUP_KEYS[name]).count().agg(F.sum(F.col("count") - 1)).first()[0]
    return copies or 0


def _ingest_one(spark: SparkSession, base: str, out: str, name: str) -> tuple:
    raw = read_table(spark, base, name)
    good, bad = conform(name, raw)
    write_conformed(good, out, name)
    written = spark.read.parquet(f"{out}/conformed/{name}").count()
    quarantined = 0
    if bad is not None:
        bad.write.mode("overwrite").parquet(f"{out}/quarantine/{name}")
        quarantined = spark.read.parquet(f"{out}/quarantine/{name}").count()
    read, resent = raw.count(), _resent_rows(raw, name)
    if read != written + quarantined + resent:
        raise RuntimeError(f"{name}: {read} rows read, but {written} written, {quarantined} quarantined and {resent} resent")
    return name, read, written, quarantined, resent


def ingest_shop_tables(spark: SparkSession, base: str, out: str,
                       tables: tuple[str, ...] = SHOP_TABLES, parallel_tables: int = 4) -> DataFrame:
    """Write conformed and quarantine tables under ``out``; return per-table counts.

    Tables are independent, so up to ``parallel_tables`` of them are loaded
    as concurrent Spark jobs; small dimension tables then do not leave the
    cluster idle while they run.
    """
    with ThreadPoolExecutor(max_workers=max(1, parallel_tables)) as pool:
        rows = list(pool.map(lambda name: _ingest_one(spark, base, out, name), tables))
    return spark.createDataFrame(
        rows, "table_name string, rows_read long, rows_written long, rows_quarantined long, "
              "rows_deduplicated long")
