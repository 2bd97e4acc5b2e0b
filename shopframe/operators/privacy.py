"""Remove the personal data of deleted accounts from every table that holds a copy.

A row belongs to a deleted account by the account's id or, for orders, by its email address.  Its names, contacts,
pictures and free text become null; ids, times, amounts and ratings stay, so figures don't change.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopframe.functions.text import norm

#: What is personal in a row of each table.
PERSONAL = {
    "customers": ("full_name", "email", "phone", "address", "images"),
    "shop_orders": ("customer_name", "customer_phone", "customer_email", "address", "note"),
    "reviews": ("content", "images", "videos", "reply"),
    "chat_messages": ("content", "image"),
    "shop_requests": ("content", "email"),
}


def _id_key(c: str) -> Column:
    return F.concat(F.lit("id:"), F.trim(F.col(c).cast("string")))


def _email_key(c: str) -> Column:
    return F.when(norm(c) != "", F.concat(F.lit("email:"), norm(c)))


#: By what a row names its account.
ACCOUNT_KEYS = {
    "shop_orders": (_id_key, "customer_id", _email_key, "customer_email"),
    "reviews": (_id_key, "user_id"),
    "chat_messages": (_id_key, "sender", _id_key, "receiver"),
    "shop_requests": (_id_key, "party"),
}


def rows_of_deleted_accounts(tables: dict[str, DataFrame]) -> DataFrame:
    """``table_name`` and ``row_id`` of every row that belongs to a deleted account, once."""
    deleted = tables["customers"].filter(norm("status") == "deleted")
    keys = deleted.select(F.explode(F.array(_id_key("id"), _email_key("email"))).alias("key")).filter("key IS NOT NULL").distinct()
    found = deleted.select(F.lit("customers").alias("table_name"), F.col("id").alias("row_id"))
    for name, named_by in ACCOUNT_KEYS.items():
        own = F.array(*(make(column) for make, column in zip(named_by[::2], named_by[1::2], strict=True)))
        rows = tables[name].select(F.col("id").alias("row_id"), F.explode(own).alias("key")).filter("key IS NOT NULL")
        found = found.unionByName(rows.join(keys, "key", "left_semi").select(F.lit(name).alias("table_name"), "row_id"))
    return found.distinct()


def without_personal_data(table: DataFrame, name: str, listed: DataFrame) -> DataFrame:
    """Table ``name`` with the personal columns of the ``listed`` rows set to null."""
    erased = listed.filter(F.col("table_name") == name).select(F.col("row_id").alias("_erased"))
    joined = table.join(erased, table["id"] == erased["_erased"], "left")
    return joined.select(*(F.when(F.col("_erased").isNull(), table[c]).alias(c) if c in PERSONAL[name] else table[c]
                           for c in table.columns))


# Reference SQL (DuckDB).

ERASE_CUSTOMERS_SQL = """
WITH d AS (SELECT id, CAST(id AS VARCHAR) AS name, nullif(lower(trim(email)), '') AS email
           FROM customers WHERE lower(trim(status)) = 'deleted')
SELECT 'customers' AS table_name, id AS row_id FROM d
UNION
SELECT 'shop_orders', id FROM shop_orders
WHERE customer_id IN (SELECT id FROM d) OR lower(trim(customer_email)) IN (SELECT email FROM d WHERE email IS NOT NULL)
UNION
SELECT 'reviews', id FROM reviews WHERE user_id IN (SELECT id FROM d)
UNION
SELECT 'chat_messages', id FROM chat_messages WHERE trim(sender) IN (SELECT name FROM d) OR trim(receiver) IN (SELECT name FROM d)
UNION
SELECT 'shop_requests', id FROM shop_requests WHERE trim(party) IN (SELECT name FROM d)
"""
