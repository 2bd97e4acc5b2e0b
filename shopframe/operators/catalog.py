"""Catalog, category and listing views.

Small fixed dimensions (categories, coupons) are broadcast -- their size is
fixed by the shop, not by the order history.  Products grow with the data
and are joined by key, leaving the strategy to adaptive query execution,
which switches to a broadcast only after measuring the side at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopframe.functions.sqltext import fold_sql, leading_int_sql, norm_sql
from shopframe.functions.text import (
    contains_literal, fold, fold_trim, leading_int, norm, variant_list)
from shopframe.operators.common import paginate


def _coupon_terms(coupons: DataFrame) -> DataFrame:
    return F.broadcast(coupons.select(
        F.col("id").alias("_coupon_id"), F.col("code").alias("coupon_code"),
        "discount_type", "discount_value"))


def _with_coupon(products: DataFrame, coupons: DataFrame) -> DataFrame:
    """Left join of the product's coupon; coupon_id NULL or 0 means none."""
    terms = _coupon_terms(coupons)
    return products.join(terms, (products["coupon_id"] == terms["_coupon_id"])
                         & (products["coupon_id"] != 0), "left").drop("_coupon_id")


def coupon_listing(coupons: DataFrame, status=None, code=None, discount_type=None,
                   min_total=None, page: int = 1, size: int = 10) -> DataFrame:
    """One page of coupons by id with the match count and page count."""
    cond = F.lit(True)
    if status is not None:
        cond = cond & (norm("status") == status.strip().lower())
    if code is not None:
        cond = cond & contains_literal(F.lower("code"), F.lit(code.lower()))
    if discount_type is not None:
        cond = cond & (norm("discount_type") == discount_type.strip().lower())
    if min_total is not None:
        cond = cond & (F.col("min_order_total") >= F.lit(min_total))
    paged = paginate(coupons.filter(cond), [F.col("id").asc()], page, size)
    return paged.select("id", "code", "discount_type", "discount_value", "min_order_total",
                        "status", "total",
                        F.ceil(F.col("total") / F.lit(size)).cast("long").alias("pages"))


def lookup(df: DataFrame, keys: DataFrame, on: str = "id", columns: list[str] | None = None,
           order: list | None = None) -> DataFrame:
    """Rows of ``df`` whose ``on`` value is in the key table, once each (a semi join)."""
    found = df.join(keys.select(on).distinct(), on, "left_semi")
    if columns:
        found = found.select(*columns)
    return found.orderBy(*order) if order else found


def customer_lookup(customers: DataFrame, keys: DataFrame) -> DataFrame:
    """Customer rows for a table of ids (column ``id``); repeated keys give one row."""
    return lookup(customers, keys, "id", ["id", "full_name", "email", "phone", "status"])


def category_products(categories: DataFrame, products: DataFrame, coupons: DataFrame,
                      slugs: list[str] | None = None) -> DataFrame:
    """Products placed directly in each selected category, any status."""
    cats = categories if slugs is None else categories.filter(F.col("slug").isin(*slugs))
    cats = F.broadcast(cats.select(F.col("id").alias("category_id"),
                                   F.col("name").alias("category_name")))
    prods = _with_coupon(products, coupons)
    return prods.join(cats, "category_id").select(
        "category_id", "category_name", F.col("id").alias("product_id"),
        F.col("name").alias("product_name"), "discount_type", "discount_value")


def product_details(products: DataFrame, categories: DataFrame, coupons: DataFrame,
                    ids: list[int] | None = None, slugs: list[str] | None = None) -> DataFrame:
    """Product page rows with category name, coupon terms, variants, numeric price and stock."""
    if ids is not None:
        products = products.filter(F.col("id").isin(*ids))
    if slugs is not None:
        products = products.filter(F.col("slug").isin(*slugs))
    cats = F.broadcast(categories.select(F.col("id").alias("_cat_id"),
                                         F.col("name").alias("category_name")))
    p = _with_coupon(products, coupons)
    p = p.join(cats, p["category_id"] == cats["_cat_id"], "left")
    return p.select("id", "name", "slug", "status", "category_name", "coupon_code",
                    "discount_type", "discount_value",
                    variant_list("size").alias("sizes"), variant_list("color").alias("colors"),
                    leading_int("price").alias("price"), leading_int("quantity").alias("stock"))


def search_products(products: DataFrame, categories: DataFrame, keyword: str,
                    category_id=None, status=None, brand=None,
                    in_description: bool = False) -> DataFrame:
    """Products whose folded name (or description) contains the folded keyword."""
    needle = fold(F.lit(keyword))
    hit = contains_literal(fold("name"), needle)
    if in_description:
        hit = hit | contains_literal(fold("description"), needle)
    cond = F.coalesce(hit, F.lit(False))
    if category_id is not None:
        cond = cond & (F.col("category_id") == category_id)
    if status is not None:
        cond = cond & (fold_trim("status") == fold_trim(F.lit(status)))
    if brand is not None:
        cond = cond & (fold_trim("brand") == fold_trim(F.lit(brand)))
    cats = F.broadcast(categories.select(F.col("id").alias("_cat_id"),
                                         F.col("name").alias("category_name")))
    hits = products.filter(cond)
    return (hits.join(cats, hits["category_id"] == cats["_cat_id"], "left")
            .select("id", "name", "category_name"))


def related_products(products: DataFrame, n: int = 20) -> DataFrame:
    """For each product, up to ``n`` others of its category with the highest ids.

    Only the ``n + 1`` highest ids of each category can be anyone's answer,
    so those are kept first (a per-group limit Spark applies before the
    shuffle) and joined back on the category.  That side holds at most
    ``n + 1`` rows per category, so the join is linear, not quadratic.
    """
    placed = products.filter(F.col("category_id").isNotNull() & (F.col("category_id") != 0)) \
        .select(F.col("id").alias("product_id"), "category_id")
    w = Window.partitionBy("category_id").orderBy(F.col("product_id").desc())
    leaders = (placed.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= n + 1)
               .select("category_id", F.col("product_id").alias("related_id")))
    pairs = placed.join(leaders, "category_id").filter(F.col("product_id") != F.col("related_id"))
    ranked = pairs.withColumn(
        "rank", F.row_number().over(
            Window.partitionBy("product_id").orderBy(F.col("related_id").desc())).cast("int"))
    return ranked.filter(F.col("rank") <= n).select("product_id", "related_id", "rank")


def _is_root(c):
    return F.col(c).isNull() | (F.col(c) == 0)


def category_tree(categories: DataFrame) -> DataFrame:
    """Active roots by id, each with its active children as (id, name) sorted by id."""
    active = categories.filter(norm("status") == "active")
    roots = active.filter(_is_root("parent_id")).select(
        F.col("id").alias("root_id"), F.col("name").alias("root_name"))
    kids = (active.filter(~_is_root("parent_id"))
            .groupBy(F.col("parent_id").alias("root_id"))
            .agg(F.array_sort(F.collect_list(F.struct(
                F.col("id").alias("id"), F.col("name").alias("name")))).alias("children")))
    empty = F.array().cast("array<struct<id:bigint,name:string>>")
    return (roots.join(kids, "root_id", "left")
            .select("root_id", "root_name", F.coalesce("children", empty).alias("children")))


def category_levels(categories: DataFrame) -> DataFrame:
    """Every category with level 'root' (parent NULL or 0) or 'child'."""
    return categories.select("id", "name", "parent_id",
                             F.when(_is_root("parent_id"), "root").otherwise("child").alias("level"))


def footer_menu_tree(items: DataFrame, keyword: str | None = None, page: int = 1,
                     size: int = 10) -> DataFrame:
    """Two-level menu filtered by title before nesting, paged over roots."""
    if keyword is not None:
        items = items.filter(contains_literal(F.lower("title"), F.lit(keyword.lower())))
    roots = items.filter(_is_root("parent_id")).select(F.col("id").alias("root_id"), "title")
    kids = (items.filter(~_is_root("parent_id"))
            .groupBy(F.col("parent_id").alias("root_id"))
            .agg(F.array_sort(F.collect_list(F.struct(
                F.col("id").alias("id"), F.col("title").alias("title")))).alias("children")))
    paged = paginate(roots, [F.col("root_id").asc()], page, size, total_col="total_roots")
    empty = F.array().cast("array<struct<id:bigint,title:string>>")
    return (paged.join(kids, "root_id", "left")
            .select("root_id", "title", F.coalesce("children", empty).alias("children"),
                    "total_roots"))


def categories_as_menu(categories: DataFrame) -> DataFrame:
    """Categories in the menu-item shape (``title`` for the name)."""
    return categories.select("id", F.col("name").alias("title"), "parent_id", "status")


# Reference SQL (DuckDB) with the entry points' default parameters.

COUPON_LISTING_SQL = """
SELECT id, code, discount_type, discount_value, min_order_total, status,
       count(*) OVER () AS total, CAST(ceil(count(*) OVER () / 10) AS BIGINT) AS pages
FROM coupons QUALIFY row_number() OVER (ORDER BY id) <= 10
"""

CUSTOMER_LOOKUP_SQL = """
SELECT id, full_name, email, phone, status FROM customers
WHERE id IN (SELECT customer_id FROM shop_orders WHERE customer_id <> 0)
"""

CATEGORY_PRODUCTS_SQL = """
SELECT c.id AS category_id, c.name AS category_name, p.id AS product_id, p.name AS product_name,
       k.discount_type, k.discount_value
FROM products p JOIN categories c ON c.id = p.category_id
LEFT JOIN coupons k ON k.id = p.coupon_id AND p.coupon_id <> 0
"""

SEARCH_PRODUCTS_SQL = f"""
SELECT p.id, p.name, c.name AS category_name FROM products p
LEFT JOIN categories c ON c.id = p.category_id
WHERE strpos({fold_sql('p.name')}, {fold_sql("'áo'")}) > 0
"""

RELATED_PRODUCTS_SQL = """
SELECT a.id AS product_id, b.id AS related_id,
       CAST(row_number() OVER (PARTITION BY a.id ORDER BY b.id DESC) AS INTEGER) AS rank
FROM products a JOIN products b ON a.category_id = b.category_id AND a.id <> b.id
WHERE a.category_id IS NOT NULL AND a.category_id <> 0
QUALIFY rank <= 20
"""

CATEGORY_TREE_SQL = f"""
SELECT r.id AS root_id, r.name AS root_name,
  coalesce((SELECT list({{'id': k.id, 'name': k.name}} ORDER BY k.id) FROM categories k
            WHERE k.parent_id = r.id AND {norm_sql('k.status')} = 'active'), []) AS children
FROM categories r
WHERE (r.parent_id IS NULL OR r.parent_id = 0) AND {norm_sql('r.status')} = 'active'
"""

CATEGORY_LEVELS_SQL = """
SELECT id, name, parent_id,
       CASE WHEN parent_id IS NULL OR parent_id = 0 THEN 'root' ELSE 'child' END AS level
FROM categories
"""

FOOTER_MENU_TREE_SQL = """
SELECT r.id AS root_id, r.name AS title,
  coalesce((SELECT list({'id': k.id, 'title': k.name} ORDER BY k.id) FROM categories k
            WHERE k.parent_id = r.id AND k.parent_id <> 0), []) AS children,
  count(*) OVER () AS total_roots
FROM categories r WHERE r.parent_id IS NULL OR r.parent_id = 0
QUALIFY row_number() OVER (ORDER BY r.id) <= 10
"""

PRODUCT_DETAILS_PRICE_STOCK_SQL = f"""
SELECT id, {leading_int_sql('price')} AS price, {leading_int_sql('quantity')} AS stock FROM products
"""
