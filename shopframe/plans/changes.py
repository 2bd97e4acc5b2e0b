"""Entry points for jobs that produce new table snapshots.

Each computes its result once, writes the result and its side outputs
(snapshots, rejects, quarantine) into a run folder under the shared work
area, and returns the written result table.  Passing the same ``run_id``
again resumes: finished outputs are read back, not recomputed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopframe.functions.text import norm
from shopframe.operators import allocation as A
from shopframe.operators import changes as M
from shopframe.plans.outputs import materialize, run_folder
from shopframe.sources.tables import Tables


def _decisions(spark: SparkSession, t: Tables, out: str) -> DataFrame:
    decided = A.allocate(t.shop_orders, t.order_lines, t.products)
    return materialize(decided, f"{out}/decisions")


def allocate_stock(spark: SparkSession, base: str, run_id: str | None = None) -> DataFrame:
    """Per-order decisions and the closing stock snapshot; returns per-product stock."""
    t = Tables(spark, base)
    out = run_folder(spark, "allocate_stock", run_id)
    decisions = _decisions(spark, t, out)
    stock = A.stock_allocation(decisions, t.order_lines, t.products)
    return materialize(stock, f"{out}/closing_stock")


def stock_ledger(spark: SparkSession, base: str, run_id: str | None = None) -> DataFrame:
    """Opening, allocated, restocked (cancellations of accepted orders) and closing stock."""
    t = Tables(spark, base)
    out = run_folder(spark, "stock_ledger", run_id)
    decisions = _decisions(spark, t, out)
    alloc = A.stock_allocation(decisions, t.order_lines, t.products)
    accepted = decisions.filter("accepted").select(F.col("order_id").alias("id"))
    orders = t.shop_orders.join(accepted, "id", "left_semi")
    admin = t.order_updates.filter(norm("channel") == "admin")
    back = M.apply_status_changes(orders, t.order_lines, admin)
    ledger = alloc.join(back, "product_id", "left").select(
        "product_id", F.col("opening_stock").alias("opening"),
        F.col("units_allocated").alias("allocated"),
        F.coalesce("units_restocked", F.lit(0)).cast("long").alias("restocked"),
        (F.col("closing_stock") + F.coalesce("units_restocked", F.lit(0))).cast("long").alias("closing"))
    return materialize(ledger, f"{out}/stock_snapshot")


def checkout_orders(spark: SparkSession, base: str, run_id: str | None = None) -> DataFrame:
    """Replay every order as a checkout: buyers upserted, stock allocated, outcomes recorded."""
    t = Tables(spark, base)
    out = run_folder(spark, "checkout_orders", run_id)
    materialize(M.customers_from_orders(t.customers, t.shop_orders), f"{out}/customers")
    decisions = _decisions(spark, t, out)
    ok = decisions.filter("accepted").select(F.col("order_id").alias("id"))
    materialize(t.shop_orders.join(ok, "id", "left_semi"), f"{out}/accepted_orders")
    materialize(t.order_lines.join(ok.withColumnRenamed("id", "order_id"), "order_id", "left_semi"),
                f"{out}/accepted_lines")
    materialize(decisions.filter(~F.col("accepted")), f"{out}/rejected_orders")
    materialize(A.stock_allocation(decisions, t.order_lines, t.products), f"{out}/closing_stock")
    from shopframe.operators.notifications import order_notifications

    accepted_orders = t.shop_orders.join(ok, "id", "left_semi")
    materialize(order_notifications(accepted_orders, t.customers), f"{out}/notifications")
    result = decisions.join(
        t.shop_orders.select(F.col("id").alias("order_id"), norm("customer_email").alias("buyer_key")),
        "order_id", "left").select("order_id", "accepted", "reason", "buyer_key")
    return materialize(result, f"{out}/outcomes")


def apply_status_changes(spark: SparkSession, base: str, run_id: str | None = None) -> DataFrame:
    """Units restocked per product; the stock snapshot with them added is written too."""
    t = Tables(spark, base)
    out = run_folder(spark, "apply_status_changes", run_id)
    back = materialize(M.apply_status_changes(t.shop_orders, t.order_lines, t.order_updates),
                       f"{out}/restocked")
    stock = A.opening_stock(t.products).join(back, "product_id", "left").select(
        "product_id", (F.col("stock") + F.coalesce("units_restocked", F.lit(0))).alias("stock"))
    materialize(stock, f"{out}/stock_snapshot")
    return back


def apply_payment_results(spark: SparkSession, base: str, run_id: str | None = None) -> DataFrame:
    t = Tables(spark, base)
    out = run_folder(spark, "apply_payment_results", run_id)
    result, bad = M.apply_payment_results(t.shop_orders, t.order_updates)
    result = materialize(result, f"{out}/outcomes")
    materialize(bad, f"{out}/quarantine")
    materialize(M.orders_with_status(t.shop_orders, result), f"{out}/orders")
    return result


def order_update_outcomes(spark: SparkSession, base: str) -> DataFrame:
    """Batch form of the order update log replay."""
    t = Tables(spark, base)
    return M.order_update_outcomes(t.shop_orders, t.order_lines, t.order_updates)


def coupon_attempts(orders: DataFrame) -> DataFrame:
    """Every order with a coupon stands in for one attempt to use it."""
    return orders.filter(F.col("coupon_id") != 0).select(F.col("id").alias("order_id"), "coupon_id",
                                                        "created_at")


def redeem_coupons(spark: SparkSession, base: str, run_id: str | None = None) -> DataFrame:
    t = Tables(spark, base)
    out = run_folder(spark, "redeem_coupons", run_id)
    result = materialize(M.redeem_coupons(coupon_attempts(t.shop_orders), t.coupons), f"{out}/attempts")
    materialize(M.coupons_after_redemption(t.coupons, result), f"{out}/coupons")
    return result


def customers_from_orders(spark: SparkSession, base: str, run_id: str | None = None) -> DataFrame:
    t = Tables(spark, base)
    out = run_folder(spark, "customers_from_orders", run_id)
    snap = M.customers_from_orders(t.customers, t.shop_orders)
    return materialize(snap, f"{out}/customers")


def register_new_products(spark: SparkSession, base: str, run_id: str | None = None) -> DataFrame:
    t = Tables(spark, base)
    out = run_folder(spark, "register_new_products", run_id)
    result = materialize(M.register_new_products(t.products), f"{out}/submissions")
    accepted = (t.products.join(result.filter(F.col("new_id").isNotNull())
                                .select(F.col("source_id").alias("id"), "new_id", "sizes", "colors"), "id")
                .drop("id").withColumnRenamed("new_id", "id"))
    materialize(accepted, f"{out}/products_appended")
    materialize(result.filter(F.col("reject_field").isNotNull()), f"{out}/rejected")
    return result


def delete_orders_cascade(spark: SparkSession, base: str, order_ids: list[int] | None = None,
                          run_id: str | None = None) -> DataFrame:
    t = Tables(spark, base)
    out = run_folder(spark, "delete_orders_cascade", run_id)
    doomed = None
    if order_ids is not None:
        doomed = spark.createDataFrame([(int(i),) for i in order_ids], "id long")
    kept_orders, kept_lines = M.delete_orders_cascade(t.shop_orders, t.order_lines, doomed)
    kept_orders = materialize(kept_orders, f"{out}/shop_orders")
    kept_lines = materialize(kept_lines, f"{out}/order_lines")
    counts = (t.shop_orders.agg(F.count(F.lit(1)).alias("before")).select("before").scalar()
              - kept_orders.agg(F.count(F.lit(1))).scalar())
    report = spark.range(1).select(
        counts.alias("deleted_orders"),
        (t.order_lines.agg(F.count(F.lit(1))).scalar()
         - kept_lines.agg(F.count(F.lit(1))).scalar()).alias("deleted_lines"))
    materialize(report, f"{out}/report")
    return kept_lines
