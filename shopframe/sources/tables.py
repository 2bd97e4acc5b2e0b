"""Typed readers for the raw shop tables.

Every read declares its schema, so a scan never infers types from the data
and column pruning and filter pushdown reach the Parquet reader.  ``base`` is
a folder holding one ``<name>.parquet`` file or folder per table; any other
format Spark reads (CSV, JSON, ORC) works through ``fmt``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
NTZ = T.TimestampNTZType()
TS = T.TimestampType()
L, S, I, B = T.LongType(), T.StringType(), T.IntegerType(), T.BooleanType()


def _schema(*cols) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


SCHEMAS: dict[str, T.StructType] = {
    "shop_orders": _schema(
        ("id", L), ("customer_id", L), ("customer_name", S), ("customer_phone", S),
        ("customer_email", S), ("address", S), ("note", S), ("total", MONEY),
        ("discount", MONEY), ("shipping", MONEY), ("final_total", MONEY),
        ("payment_method", S), ("status", S), ("coupon_id", L), ("created_at", NTZ)),
    "order_lines": _schema(
        ("id", L), ("order_id", L), ("product_id", L), ("quantity", I), ("price", MONEY),
        ("size", S), ("color", S)),
    "products": _schema(
        ("id", L), ("name", S), ("slug", S), ("image", S), ("description", S),
        ("quantity", S), ("size", S), ("color", S), ("price", S), ("status", S),
        ("brand", S), ("category_id", L), ("coupon_id", L), ("seo_score", I),
        ("created_at", NTZ), ("updated_at", NTZ)),
    "categories": _schema(
        ("id", L), ("name", S), ("slug", S), ("parent_id", L), ("description", S),
        ("status", S), ("created_at", NTZ), ("updated_at", NTZ)),
    "coupons": _schema(
        ("id", L), ("code", S), ("description", S), ("discount_type", S),
        ("discount_value", MONEY), ("min_order_total", MONEY), ("start_date", NTZ),
        ("end_date", NTZ), ("quantity", I), ("status", S), ("created_at", NTZ),
        ("updated_at", NTZ)),
    "customers": _schema(
        ("id", L), ("full_name", S), ("email", S), ("phone", S), ("address", S),
        ("images", S), ("status", S), ("created_at", NTZ), ("updated_at", NTZ)),
    "reviews": _schema(
        ("id", L), ("product_id", L), ("user_id", L), ("rating", I), ("content", S),
        ("images", S), ("videos", S), ("variant", S), ("is_verified", B),
        ("helpful_count", I), ("reply", S), ("created_at", NTZ)),
    "chat_messages": _schema(
        ("id", L), ("sender", S), ("receiver", S), ("content", S), ("image", S),
        ("is_read", B), ("created_at", NTZ)),
    "punches": _schema(
        ("punch_id", L), ("user_id", L), ("kind", S), ("image", S), ("ts", TS),
        ("received_at", TS)),
    "order_updates": _schema(
        ("update_id", L), ("channel", S), ("order_ref", S), ("status", S),
        ("result_code", I), ("sent_at", TS), ("received_at", TS)),
    "reply_rules": _schema(("id", L), ("keyword", S), ("reply", S)),
    "intent_examples": _schema(
        ("example_id", L), ("text", S), ("intent", S), ("answer", S)),
}

# The tables that ingest loads; the ones below are read as they are.
SHOP_TABLES = tuple(SCHEMAS)

SCHEMAS |= {
    "employees": _schema(
        ("id", L), ("full_name", S), ("email", S), ("phone", S), ("position", S), ("department", S),
        ("role", S), ("role_id", L), ("status", S), ("created_at", NTZ), ("updated_at", NTZ)),
    "role_permissions": _schema(
        ("id", L), ("role_id", L), ("role_name", S), ("permission_id", L), ("permission_name", S)),
    "shop_requests": _schema(
        ("id", L), ("kind", S), ("requested_at", NTZ), ("socket_id", S), ("party", S), ("review_id", L),
        ("content", S), ("email", S), ("code", S), ("edit_id", L), ("role_id", L), ("permission_id", L),
        ("setting_key", S)),
    "images": _schema(
        ("id", L), ("path", S), ("width", I), ("height", I), ("luminance", T.ArrayType(I))),
}


def table_path(base: str, name: str, fmt: str = "parquet") -> str:
    return f"{base.rstrip('/')}/{name}.{fmt}"


def read_table(spark: SparkSession, base: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Scan one raw shop table with its declared schema."""
    reader = spark.read.schema(SCHEMAS[name])
    if fmt == "csv":
        reader = reader.option("header", True)
    return reader.format(fmt).load(table_path(base, name, fmt))


class Tables:
    """Lazy accessor: ``Tables(spark, base).shop_orders`` scans on first use."""

    def __init__(self, spark: SparkSession, base: str, fmt: str = "parquet"):
        self.spark, self.base, self.fmt = spark, base, fmt
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.base, name, self.fmt)
        return self._cache[name]


def read_table_jdbc(spark: SparkSession, url: str, name: str, partition_column: str = "id",
                    lower_bound: int = 0, upper_bound: int = 0, num_partitions: int = 1,
                    properties: dict | None = None, table: str | None = None) -> DataFrame:
    """Scan one shop table from the operational database, split into ranges of ``partition_column``.

    Each of ``num_partitions`` tasks reads one key range in its own
    connection; columns are then cast to the declared schema so the result
    matches the Parquet readers.  ``table`` is the database's table name when
    it differs from ``name``.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table or name)
    if num_partitions > 1:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", lower_bound).option("upperBound", upper_bound)
                  .option("numPartitions", num_partitions))
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    raw = reader.load()
    present = {c.lower(): c for c in raw.columns}
    cols = []
    for field in SCHEMAS[name].fields:
        src = present.get(field.name.lower())
        cols.append(raw[src].try_cast(field.dataType) if src else F.lit(None).cast(field.dataType))
    return raw.select(*[c.alias(f.name) for c, f in zip(cols, SCHEMAS[name].fields)])
