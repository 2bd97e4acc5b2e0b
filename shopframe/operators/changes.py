"""Applying changes to table snapshots.

The shop changes one row per request.  These jobs take a snapshot and a
table of changes with a total order, and compute the next snapshot (and the
rejected changes) for all keys at once.  Sequential rules become window
functions over small per-key groups (one order's status updates, one
coupon's attempts) or rank arithmetic; nothing is replayed row by row on
the Spark driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopframe.functions.sqltext import status_code_sql, variant_list_sql
from shopframe.functions.text import is_cancelled, leading_int_or_null, norm, status_code, variant_list
from shopframe.operators.common import global_rank, rank_within

CANCELLED = "cancelled"


# --- order status log ---------------------------------------------------------

def distinct_updates(updates: DataFrame) -> DataFrame:
    """Order updates with resent copies (same update_id) kept once."""
    return updates.dropDuplicates(["update_id"])


def update_targets(updates: DataFrame, orders: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(applicable updates with ``order_id`` and new ``code``, quarantined updates with reason)."""
    u = distinct_updates(updates).withColumn("order_id", leading_int_or_null("order_ref"))
    channel = norm("channel")
    code = (F.when(channel == "momo",
                   F.when(F.col("result_code") == 0, "processing").otherwise("failed"))
            .otherwise(status_code("status")))
    u = u.withColumn("code", code)
    known = orders.select(F.col("id").alias("order_id"), F.lit(True).alias("_known"))
    u = u.join(known, "order_id", "left")
    bad = u.filter(F.col("order_id").isNull() | F.col("_known").isNull()).select(
        *[c for c in updates.columns],
        F.when(F.col("order_id").isNull(), "malformed_ref").otherwise("unknown_order").alias("reason"))
    good = u.filter(F.col("order_id").isNotNull() & F.col("_known").isNotNull()).drop("_known")
    return good, bad


def replay_status(orders: DataFrame, applied: DataFrame) -> DataFrame:
    """Each applied update with the code before it (seeded from the order's own status).

    Adds ``prev_code`` and ``restock`` (a move into cancelled from another code).
    One window per order: a few rows each.
    """
    start = orders.select(F.col("id").alias("order_id"), status_code("status").alias("_start"))
    w = Window.partitionBy("order_id").orderBy("received_at", "update_id")
    a = applied.join(start, "order_id")
    first = F.row_number().over(w) == 1
    a = a.withColumn("prev_code", F.when(first, F.col("_start")).otherwise(F.lag("code").over(w)))
    return a.withColumn("restock", is_move_into_cancelled(F.col("code"), F.col("prev_code"))).drop("_start")


def is_move_into_cancelled(code, prev):
    """A move into cancelled from any other code (a missing code counts as other)."""
    return F.coalesce(code == CANCELLED, F.lit(False)) & ~prev.eqNullSafe(F.lit(CANCELLED))


def restock_units(lines: DataFrame) -> DataFrame:
    """Per (order, product): quantity returned by one restock (lines with quantity >= 1)."""
    return (lines.filter(F.col("quantity") >= 1).groupBy("order_id", "product_id")
            .agg(F.sum("quantity").cast("long").alias("qty")))


def apply_status_changes(orders: DataFrame, lines: DataFrame, updates: DataFrame) -> DataFrame:
    """Units returned to stock per product by admin moves into cancelled."""
    admin = updates.filter(norm("channel") == "admin")
    applied, _ = update_targets(admin, orders)
    events = (replay_status(orders, applied).filter("restock")
              .groupBy("order_id").agg(F.count(F.lit(1)).alias("restocks")))
    per = restock_units(lines).join(events, "order_id")
    return (per.groupBy("product_id").agg(
        F.sum(F.col("qty") * F.col("restocks")).cast("long").alias("units_restocked"),
        F.sum("restocks").cast("long").alias("restock_events"))
        .filter(F.col("units_restocked") > 0))


def order_update_outcomes(orders: DataFrame, lines: DataFrame, updates: DataFrame) -> DataFrame:
    """Per order after the whole log: final code, updates applied, restocks, units restocked."""
    applied, _ = update_targets(updates, orders)
    replayed = replay_status(orders, applied)
    per_order = replayed.groupBy("order_id").agg(
        F.max_by("code", F.struct("received_at", "update_id")).alias("_last_code"),
        F.count(F.lit(1)).alias("updates"),
        F.count_if("restock").alias("restocks"),
        F.max_by("update_id", F.struct("received_at", "update_id")).alias("last_update_id"))
    units = (lines.filter(F.col("quantity") >= 1).groupBy("order_id")
             .agg(F.sum("quantity").cast("long").alias("_units")))
    o = orders.select(F.col("id").alias("order_id"), status_code("status").alias("_start"))
    out = o.join(per_order, "order_id", "left").join(units, "order_id", "left")
    restocks = F.coalesce("restocks", F.lit(0)).cast("long")
    return out.select(
        "order_id", F.when(F.col("updates") > 0, F.col("_last_code")).otherwise(F.col("_start")).alias("status"),
        F.coalesce("updates", F.lit(0)).cast("long").alias("updates"),
        restocks.alias("restocks"),
        (restocks * F.coalesce("_units", F.lit(0))).cast("long").alias("units_restocked"),
        "last_update_id")


def apply_payment_results(orders: DataFrame, updates: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(per-order outcome of wallet callbacks, quarantined callbacks)."""
    momo = distinct_updates(updates.filter(norm("channel") == "momo"))
    head = F.substring_index(F.col("order_ref"), "_", 1)
    momo = momo.withColumn("order_id", F.when(head.rlike(r"^[0-9]+$"), head.try_cast("long")))
    known = orders.select(F.col("id").alias("order_id"), F.lit(True).alias("_known"))
    momo = momo.join(known, "order_id", "left")
    ok = momo.filter(F.col("_known").isNotNull())
    bad = momo.filter(F.col("_known").isNull()).drop("_known", "order_id")
    last = F.max_by(F.struct("result_code", "received_at"), F.struct("received_at", "update_id"))
    out = ok.groupBy("order_id").agg(last.alias("_l"), F.count_distinct("update_id").alias("callbacks"))
    return out.select(
        "order_id",
        F.when(F.col("_l.result_code") == 0, "processing").otherwise("failed").alias("status"),
        "callbacks", F.col("_l.received_at").alias("last_received_at")), bad


def orders_with_status(orders: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Next orders snapshot: the status column replaced where an outcome exists."""
    o = outcomes.select("order_id", F.col("status").alias("_new"))
    return (orders.join(o, orders["id"] == o["order_id"], "left")
            .withColumn("status", F.coalesce("_new", "status")).drop("order_id", "_new"))


# --- coupons -----------------------------------------------------------------

def redeem_coupons(attempts: DataFrame, coupons: DataFrame) -> DataFrame:
    """First ``quantity`` attempts per coupon succeed, in arrival order.

    ``attempts``: order_id, coupon_id, created_at.  Ranks per coupon are
    computed in day chunks so one popular coupon is not a single task.
    """
    ranked = rank_within(attempts, ["coupon_id"],
                         [F.col("created_at").asc(), F.col("order_id").asc()],
                         F.to_date("created_at"), bucket_desc=False, rank_col="attempt_no")
    # The coupon table is small and fixed by the shop: a bounded broadcast.
    q = F.broadcast(coupons.select(F.col("id").alias("coupon_id"),
                                   F.greatest(F.coalesce("quantity", F.lit(0)), F.lit(0)).alias("_q")))
    out = ranked.join(q, "coupon_id", "left")
    return out.select("order_id", "coupon_id", "attempt_no",
                      F.coalesce(F.col("attempt_no") <= F.col("_q"), F.lit(False)).alias("redeemed"))


def coupons_after_redemption(coupons: DataFrame, redemptions: DataFrame) -> DataFrame:
    used = redemptions.filter("redeemed").groupBy("coupon_id").agg(F.count(F.lit(1)).alias("_used"))
    c = coupons.join(used, coupons["id"] == used["coupon_id"], "left")
    return c.withColumn("quantity", (F.col("quantity") - F.coalesce("_used", F.lit(0))).cast("int")) \
        .drop("coupon_id", "_used")


# --- customers ----------------------------------------------------------------

def customers_from_orders(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Next customers snapshot: buyers matched on email, unknown buyers created."""
    key = norm("customer_email")
    o = orders.filter(key != "").withColumn("email", key)
    latest = F.max_by(F.struct("customer_name", "customer_phone", "address"),
                      F.struct("created_at", "id"))
    buyers = o.groupBy("email").agg(latest.alias("_l"), F.min("created_at").alias("_first"))
    c = customers.withColumn("_email", norm("email"))
    joined = c.join(buyers, c["_email"] == buyers["email"], "full_outer").select(
        c["id"], F.coalesce(c["_email"], buyers["email"]).alias("email"),
        c["full_name"], c["phone"], c["address"], c["status"], c["created_at"],
        buyers["_l"], buyers["_first"], buyers["email"].isNotNull().alias("_bought"))
    new = joined.filter(F.col("id").isNull()).withColumn("is_new", F.lit(True))
    old = joined.filter(F.col("id").isNotNull()).withColumn("is_new", F.lit(False))
    max_id = customers.agg(F.coalesce(F.max("id"), F.lit(0)).alias("m")).select("m").scalar()
    new = global_rank(new, [F.col("email").asc()], "_n").withColumn("id", max_id + F.col("_n")) \
        .drop("_n")
    both = old.unionByName(new)
    bought = F.col("_bought")
    return both.select(
        "id", "email",
        F.when(bought, F.col("_l.customer_name")).otherwise(F.col("full_name")).alias("full_name"),
        F.when(bought, F.col("_l.customer_phone")).otherwise(F.col("phone")).alias("phone"),
        F.when(bought, F.col("_l.address")).otherwise(F.col("address")).alias("address"),
        F.when(bought, F.lit("active")).otherwise(F.col("status")).alias("status"),
        F.when(F.col("is_new"), F.col("_first")).otherwise(F.col("created_at")).alias("created_at"),
        "is_new")


# --- products -----------------------------------------------------------------

REQUIRED_PRODUCT_FIELDS = ("name", "category_id", "quantity", "slug", "price", "status", "brand", "image")


def register_new_products(submissions: DataFrame) -> DataFrame:
    """Reject incomplete submissions; number accepted ones 1, 2, ... in arrival order."""
    missing = None
    for f in REQUIRED_PRODUCT_FIELDS:
        if f == "category_id":
            gone = F.col(f).isNull() | (F.col(f) == 0)
        else:
            gone = F.col(f).isNull() | (F.trim(F.col(f).cast("string")) == "")
        missing = F.when(gone, F.lit(f)) if missing is None else missing.when(gone, F.lit(f))
    s = submissions.withColumn("reject_field", missing)
    ok = s.filter(F.col("reject_field").isNull())
    numbered = global_rank(ok, [F.col("created_at").asc_nulls_last(), F.col("id").asc()], "new_id")
    out = numbered.unionByName(s.filter(F.col("reject_field").isNotNull())
                               .withColumn("new_id", F.lit(None).cast("long")))
    accepted = F.col("reject_field").isNull()
    return out.select(F.col("id").alias("source_id"), "new_id", "reject_field",
                      F.when(accepted, variant_list("size")).alias("sizes"),
                      F.when(accepted, variant_list("color")).alias("colors"))


def patch_rows(table: DataFrame, patches: DataFrame, key: str, columns: list[str],
               keep_if_empty: tuple[str, ...] = ("image",), touched_col: str = "updated_at"
               ) -> tuple[DataFrame, DataFrame]:
    """Apply column patches (``key, column, value, at, seq``); last patch per key and column wins.

    Returns (next snapshot, patches naming unknown keys).  A patch with an
    empty value for a column in ``keep_if_empty`` keeps the old value (an
    edit form sent without a new image).  ``touched_col`` takes the time
    of the key's latest applied patch.
    """
    usable = patches.filter(~(F.col("column").isin(*keep_if_empty)
                              & (F.coalesce(F.trim("value"), F.lit("")) == "")))
    last = usable.groupBy("key", "column").agg(
        F.max_by("value", F.struct("at", "seq")).alias("value"), F.max("at").alias("at"))
    wide = last.groupBy("key").agg(
        F.max("at").alias("_touched"),
        *[F.max(F.when(F.col("column") == c, F.struct(F.col("value").alias("v")))).alias(f"_p_{c}")
          for c in columns])
    t = table.join(wide, table[key] == wide["key"], "left")
    types = dict(table.dtypes)
    out = t.select(*[
        (F.when(F.col(f"_p_{c}").isNotNull(), F.col(f"_p_{c}.v").cast(types[c])).otherwise(F.col(c))
         .alias(c)) if c in columns else
        (F.coalesce(F.col("_touched"), F.col(c)).alias(c) if c == touched_col else F.col(c))
        for c in table.columns])
    unknown = patches.join(table.select(F.col(key).alias("key")), "key", "left_anti")
    return out, unknown


# --- deletes ------------------------------------------------------------------

def delete_orders_cascade(orders: DataFrame, lines: DataFrame, doomed: DataFrame | None = None
                          ) -> tuple[DataFrame, DataFrame]:
    """(surviving orders, surviving lines); by default cancelled orders are deleted.

    ``doomed`` holds the ids to delete (column ``id``).  Lines of a deleted
    order go with it; stock is not restored.
    """
    if doomed is None:
        doomed = orders.filter(is_cancelled("status")).select("id")
    doomed = doomed.select(F.col("id").alias("order_id")).distinct()
    kept_orders = orders.join(doomed.withColumnRenamed("order_id", "id"), "id", "left_anti")
    kept_lines = lines.join(doomed, "order_id", "left_anti")
    return kept_orders, kept_lines.select("id", "order_id", "product_id", "quantity", "price",
                                          "size", "color")


# --- bridge tables --------------------------------------------------------------

def replace_children(bridge: DataFrame, assignments: DataFrame, parent: str) -> DataFrame:
    """Replace each assigned parent's whole child set; other parents keep theirs."""
    parents = assignments.select(parent).distinct()
    kept = bridge.join(parents, parent, "left_anti")
    return kept.unionByName(assignments.select(*bridge.columns).distinct())


# Reference SQL (DuckDB).

_REF_ID = "try_cast(nullif(regexp_extract(trim(order_ref), '^[0-9]+', 0), '') AS BIGINT)"

_REPLAY = f"""
WITH u AS (
  SELECT DISTINCT ON (update_id) *, {_REF_ID} AS order_id FROM order_updates __WHERE__),
a AS (
  SELECT u.*, CASE WHEN lower(trim(u.channel)) = 'momo'
                   THEN CASE WHEN u.result_code = 0 THEN 'processing' ELSE 'failed' END
                   ELSE {status_code_sql('u.status')} END AS code,
         {status_code_sql('o.status')} AS start
  FROM u JOIN shop_orders o ON o.id = u.order_id),
r AS (
  SELECT *, CASE WHEN row_number() OVER w = 1 THEN start ELSE lag(code) OVER w END AS prev
  FROM a WINDOW w AS (PARTITION BY order_id ORDER BY received_at, update_id)),
e AS (SELECT order_id,
             count(*) FILTER (WHERE code = 'cancelled' AND prev IS DISTINCT FROM 'cancelled') AS restocks,
             count(*) AS updates,
             arg_max_null(code, (received_at, update_id)) AS last_code,
             arg_max(update_id, (received_at, update_id)) AS last_update_id
      FROM r GROUP BY 1)
"""

APPLY_STATUS_CHANGES_SQL = _REPLAY.replace("__WHERE__", "WHERE lower(trim(channel)) = 'admin'") + """
SELECT l.product_id, CAST(sum(l.q * e.restocks) AS BIGINT) AS units_restocked,
       CAST(sum(e.restocks) AS BIGINT) AS restock_events
FROM (SELECT order_id, product_id, sum(quantity) AS q FROM order_lines WHERE quantity >= 1 GROUP BY 1, 2) l
JOIN e ON e.order_id = l.order_id WHERE e.restocks > 0
GROUP BY 1 HAVING sum(l.q * e.restocks) > 0
"""

ORDER_UPDATE_PROCESSING_SQL = _REPLAY.replace("__WHERE__", "") + f"""
SELECT o.id AS order_id,
       CASE WHEN e.updates > 0 THEN e.last_code ELSE {status_code_sql('o.status')} END AS status,
       coalesce(e.updates, 0) AS updates, CAST(coalesce(e.restocks, 0) AS BIGINT) AS restocks,
       CAST(coalesce(e.restocks, 0) * coalesce(q.units, 0) AS BIGINT) AS units_restocked,
       e.last_update_id
FROM shop_orders o LEFT JOIN e ON e.order_id = o.id
LEFT JOIN (SELECT order_id, sum(quantity) AS units FROM order_lines WHERE quantity >= 1 GROUP BY 1) q
  ON q.order_id = o.id
"""

APPLY_PAYMENT_RESULTS_SQL = """
WITH u AS (
  SELECT DISTINCT ON (update_id) *,
         CASE WHEN regexp_matches(split_part(order_ref, '_', 1), '^[0-9]+$')
              THEN try_cast(split_part(order_ref, '_', 1) AS BIGINT) END AS order_id
  FROM order_updates WHERE lower(trim(channel)) = 'momo')
SELECT order_id,
       CASE WHEN arg_max_null(result_code, (received_at, update_id)) = 0 THEN 'processing' ELSE 'failed' END AS status,
       count(DISTINCT update_id) AS callbacks, max(received_at) AS last_received_at
FROM u WHERE order_id IN (SELECT id FROM shop_orders) GROUP BY 1
"""

REDEEM_COUPONS_SQL = """
WITH a AS (
  SELECT id AS order_id, coupon_id,
         row_number() OVER (PARTITION BY coupon_id ORDER BY created_at, id) AS attempt_no
  FROM shop_orders WHERE coupon_id <> 0)
SELECT a.order_id, a.coupon_id, a.attempt_no,
       coalesce(a.attempt_no <= greatest(coalesce(c.quantity, 0), 0), false) AS redeemed
FROM a LEFT JOIN coupons c ON c.id = a.coupon_id
"""



def _missing_sql(field: str) -> str:
    if field == "category_id":
        return "category_id IS NULL OR category_id = 0"
    return f"{field} IS NULL OR trim({field}) = ''"


_MISSING = " ".join(f"WHEN {_missing_sql(f)} THEN '{f}'" for f in REQUIRED_PRODUCT_FIELDS)

REGISTER_NEW_PRODUCTS_SQL = f"""
WITH s AS (SELECT *, CASE {_MISSING} END AS reject_field FROM products)
SELECT id AS source_id,
       CASE WHEN reject_field IS NULL THEN row_number() OVER (
         PARTITION BY reject_field IS NULL ORDER BY created_at NULLS LAST, id) END AS new_id,
       reject_field,
       CASE WHEN reject_field IS NULL THEN {variant_list_sql('size')} END AS sizes,
       CASE WHEN reject_field IS NULL THEN {variant_list_sql('color')} END AS colors
FROM s
"""

DELETE_ORDERS_CASCADE_SQL = f"""
SELECT l.id, l.order_id, l.product_id, l.quantity, l.price, l.size, l.color FROM order_lines l
WHERE l.order_id NOT IN (SELECT id FROM shop_orders WHERE {status_code_sql('status')} = 'cancelled')
"""


# --- generic snapshot edits -------------------------------------------------------

def append_rows(table: DataFrame, rows: DataFrame, required: list[str], defaults: dict | None = None,
                order: list[str] | None = None, id_col: str = "id") -> tuple[DataFrame, DataFrame]:
    """Append submissions to ``table``: (next snapshot, rejected rows with ``reject_field``).

    A field is missing when NULL or blank; the first missing required field
    rejects the row.  Defaults fill unset columns.  Accepted rows get ids
    above the table's largest, numbered in ``order`` (a range-partitioned
    rank, not a single-task window).
    """
    missing = None
    for f in required:
        gone = F.col(f).isNull() | (F.trim(F.col(f).cast("string")) == "")
        missing = F.when(gone, F.lit(f)) if missing is None else missing.when(gone, F.lit(f))
    checked = rows.withColumn("reject_field", missing) if missing is not None else \
        rows.withColumn("reject_field", F.lit(None).cast("string"))
    for col, value in (defaults or {}).items():
        checked = checked.withColumn(col, F.coalesce(F.col(col), F.lit(value)))
    ok = checked.filter(F.col("reject_field").isNull()).drop("reject_field")
    top = table.agg(F.coalesce(F.max(id_col), F.lit(0)).alias("m")).select("m").scalar()
    numbered = global_rank(ok, [F.col(c).asc() for c in (order or ok.columns)], "_n") \
        .withColumn(id_col, top + F.col("_n")).drop("_n")
    new = numbered.select(*[F.col(c) if c in numbered.columns else F.lit(None).cast(t).alias(c)
                            for c, t in table.dtypes])
    return table.unionByName(new), checked.filter(F.col("reject_field").isNotNull())


def expand_children(parents: DataFrame, parent_key: str, list_col: str, child_col: str) -> DataFrame:
    """Child rows (``parent_key``, ``child_col``) from an array column, blanks dropped."""
    return (parents.select(parent_key, F.explode(list_col).alias(child_col))
            .filter(F.col(child_col).isNotNull() & (F.trim(F.col(child_col)) != "")))


def upsert_rows(table: DataFrame, rows: DataFrame, keys: list[str], order: str | None = None) -> DataFrame:
    """Insert or replace by ``keys``; a key given twice keeps its last row by column ``order``, else by position."""
    last = Window.partitionBy(*keys).orderBy(F.desc("_at"))
    fresh = (rows.withColumn("_at", F.col(order) if order else F.monotonically_increasing_id())
             .withColumn("_n", F.row_number().over(last)).filter("_n = 1"))
    return table.join(fresh.select(*keys), keys, "left_anti").unionByName(fresh.select(*table.columns))


def delete_rows(parent: DataFrame, keys: DataFrame, key: str = "id",
                children: dict[str, tuple[DataFrame, str]] | None = None,
                blockers: dict[str, tuple[DataFrame, str]] | None = None
                ) -> tuple[DataFrame, dict[str, DataFrame], DataFrame]:
    """Delete parent rows by key with cascades, unless a blocking child row exists.

    ``children`` maps a name to (table, foreign key) whose rows go with their
    parent; ``blockers`` to (table, foreign key) whose rows forbid deleting
    their parent (an employee with attendance).  Returns (surviving parents,
    surviving children by name, refused keys).
    """
    wanted = keys.select(F.col(key).alias("_k")).distinct()
    refused = wanted.filter(F.lit(False))
    for table, fk in (blockers or {}).values():
        refused = refused.unionByName(wanted.join(table.select(F.col(fk).alias("_k")), "_k", "left_semi"))
    refused = refused.distinct()
    doomed = wanted.join(refused, "_k", "left_anti")
    kept = parent.join(doomed, parent[key] == doomed["_k"], "left_anti")
    kids = {name: table.join(doomed, table[fk] == doomed["_k"], "left_anti")
            for name, (table, fk) in (children or {}).items()}
    return kept, kids, refused.withColumnRenamed("_k", key)


def apply_review_actions(reviews: DataFrame, actions: DataFrame) -> DataFrame:
    """Apply helpful votes, shop replies and approvals (``review_id, action, value, at``).

    Votes add up, the latest reply wins, an approval marks the review
    verified.  Actions on reviews that did not exist are ignored.
    """
    per = actions.groupBy("review_id").agg(
        F.count_if(F.col("action") == "helpful").alias("_votes"),
        F.max_by(F.when(F.col("action") == "reply", F.col("value")),
                 F.when(F.col("action") == "reply", F.col("at"))).alias("_reply"),
        F.max((F.col("action") == "approve").cast("int")).alias("_approved"))
    r = reviews.join(per, reviews["id"] == per["review_id"], "left")
    return r.select(*[
        (F.coalesce(F.col("helpful_count"), F.lit(0)) + F.coalesce(F.col("_votes"), F.lit(0))).cast("int")
        .alias(c) if c == "helpful_count" else
        F.coalesce(F.col("_reply"), F.col("reply")).alias(c) if c == "reply" else
        (F.coalesce(F.col("is_verified"), F.lit(False)) | (F.col("_approved") == 1)).alias(c)
        if c == "is_verified" else F.col(c)
        for c in reviews.columns])
