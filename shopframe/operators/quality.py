"""Data-quality checks: the keys, references and enums a database would enforce.

Parquet enforces nothing, so the constraints of the shop's schema become a
job.  Every check yields the violating rows themselves (table, check,
column, the row as JSON), all in one union; the report is a count over
that table.  Reference checks are anti joins, duplicate keys a count per
key, required fields and domains plain filters.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopframe.functions.sqltext import norm_sql
from shopframe.functions.text import norm

REQUIRED = {
    "shop_orders": ("customer_name", "status"),
    "order_lines": ("size", "color"),
    "products": ("name", "slug", "image", "quantity", "price"),
    "customers": ("full_name", "email"),
    "chat_messages": ("sender", "content"),
}
# (child table, column, parent table); the parent key is always ``id``.
REFERENCES = (
    ("order_lines", "order_id", "shop_orders"),
    ("order_lines", "product_id", "products"),
    ("reviews", "product_id", "products"),
    ("products", "category_id", "categories"),
    ("categories", "parent_id", "categories"),
    ("shop_orders", "coupon_id", "coupons"),
    ("shop_orders", "customer_id", "customers"),
)
DOMAINS = {
    ("products", "status"): ("active", "inactive"),
    ("coupons", "discount_type"): ("percent", "fixed"),
    ("customers", "status"): ("active", "inactive", "deleted"),
    ("punches", "kind"): ("in", "out"),
}
KEYED_TABLES = ("shop_orders", "order_lines", "products", "categories", "coupons", "customers",
                "reviews", "chat_messages", "punches")


def _tag(df: DataFrame, table: str, check: str, column: str) -> DataFrame:
    return df.select(F.lit(table).alias("table_name"), F.lit(check).alias("check"),
                     F.lit(column).alias("column_name"),
                     F.to_json(F.struct(*[F.col(c) for c in df.columns])).alias("row"))


def _row_checks(name: str, df: DataFrame) -> DataFrame | None:
    """NULL and domain checks of one table, tagged in a single pass over it."""
    tags = []
    for c in REQUIRED.get(name, ()):
        tags.append(("null_required", c, F.col(c).isNull()))
    for (table, col), allowed in DOMAINS.items():
        if table == name:
            v = norm(col)
            tags.append(("bad_domain", col, v.isNotNull() & ~v.isin(*allowed)))
    if name == "reviews":
        tags.append(("bad_domain", "rating", F.col("rating").isNotNull() & ~F.col("rating").between(1, 5)))
    if not tags:
        return None
    hit = F.explode(F.array(*[F.when(cond, F.struct(F.lit(check).alias("check"), F.lit(col).alias("column_name")))
                              for check, col, cond in tags])).alias("_t")
    rows = df.select(hit, F.to_json(F.struct(*[F.col(c) for c in df.columns])).alias("row"))
    return rows.filter(F.col("_t").isNotNull()).select(
        F.lit(name).alias("table_name"), F.col("_t.check").alias("check"),
        F.col("_t.column_name").alias("column_name"), "row")


def violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Every violating row of every check."""
    parts = []
    for name in KEYED_TABLES:
        df = tables[name]
        key = df.columns[0]
        counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1)
        dup = df.join(counts.select(key), key, "left_semi")
        parts.append(_tag(dup, name, "duplicate_key", key))
        checked = _row_checks(name, df)
        if checked is not None:
            parts.append(checked)
    for child, col, parent in REFERENCES:
        c = tables[child]
        ids = tables[parent].select(F.col("id").alias("_pid")).distinct()
        live = c.filter(F.col(col).isNotNull() & (F.col(col) != 0))
        orphans = live.join(ids, live[col] == ids["_pid"], "left_anti")
        parts.append(_tag(orphans, child, "orphan", col))
    return reduce(DataFrame.unionByName, parts)


def quality_report(found: DataFrame) -> DataFrame:
    return (found.groupBy("table_name", "check", "column_name")
            .agg(F.count(F.lit(1)).alias("violations")))


# Reference SQL (DuckDB): the same counts, check by check.

_FIRST_COLUMN = {"punches": "punch_id"}


def _data_quality_sql() -> str:
    parts = []
    for name in KEYED_TABLES:
        k = _FIRST_COLUMN.get(name, "id")
        parts.append(f"SELECT '{name}', 'duplicate_key', '{k}', count(*) FROM {name} "
                     f"WHERE {k} IN (SELECT {k} FROM {name} GROUP BY 1 HAVING count(*) > 1)")
    for name, cols in REQUIRED.items():
        for c in cols:
            parts.append(f"SELECT '{name}', 'null_required', '{c}', count(*) FROM {name} WHERE {c} IS NULL")
    for child, col, parent in REFERENCES:
        parts.append(f"SELECT '{child}', 'orphan', '{col}', count(*) FROM {child} c "
                     f"WHERE c.{col} IS NOT NULL AND c.{col} <> 0 AND NOT EXISTS "
                     f"(SELECT 1 FROM {parent} p WHERE p.id = c.{col})")
    for (name, col), allowed in DOMAINS.items():
        values = ", ".join(f"'{a}'" for a in allowed)
        parts.append(f"SELECT '{name}', 'bad_domain', '{col}', count(*) FROM {name} "
                     f"WHERE {norm_sql(col)} NOT IN ({values})")
    parts.append("SELECT 'reviews', 'bad_domain', 'rating', count(*) FROM reviews "
                 "WHERE rating NOT BETWEEN 1 AND 5")
    body = "\nUNION ALL\n".join(parts)
    return (f"SELECT * FROM (\n{body}\n) AS t(table_name, \"check\", column_name, violations)\n"
            "WHERE violations > 0")


DATA_QUALITY_REPORT_SQL = _data_quality_sql()
