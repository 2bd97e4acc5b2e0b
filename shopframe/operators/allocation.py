"""All-or-nothing stock allocation in arrival order.

Orders arrive in ``(created_at, id)`` order.  An order is accepted only if
every product it asks for still has enough stock after the earlier
*accepted* orders; a rejected order takes nothing, so a later order may
still fit.  A running sum is not enough, because a rejection frees stock on
all of the order's lines.

Plan:

1. Static checks reject orders with no lines, a quantity below 1 or an
   unknown product.  Demand is summed per ``(order, product)``.
2. A product whose total candidate demand fits its stock never refuses
   anyone; only lines on *contended* products take part in what follows.
   Orders with no contended line are accepted at once.
3. The contested lines are cut by arrival time into slices of about
   ``SLICE_LINES`` lines, and each slice is replayed order by order in a task
   of its own, from the stock that the slices before it left in the last
   pass.  Passes repeat, for slices whose opening stock changed only, until
   none does.  The first slice is right after one pass and each pass settles
   at least the next one, so this ends, and at that point every slice started
   from the true stock.
4. What passes between slices is one row per slice and product, summed
   before it is shuffled; each pass stores it in the shared folder.
"""

from __future__ import annotations

from itertools import groupby
from operator import itemgetter

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopframe.functions.text import leading_int
from shopframe.session import cut_lineage

SLICE_LINES = 200_000  # contested lines that one task replays

REASONS = ("no_lines", "bad_quantity", "unknown_product", "out_of_stock")


def opening_stock(products: DataFrame) -> DataFrame:
    return products.select(F.col("id").alias("product_id"), leading_int("quantity").alias("stock"))


def order_checks(orders: DataFrame, lines: DataFrame, products: DataFrame) -> DataFrame:
    """Per order: arrival keys and the first static rejection reason (or NULL)."""
    known = products.select(F.col("id").alias("product_id"), F.lit(True).alias("_known"))
    stats = (lines.join(known, "product_id", "left").groupBy("order_id").agg(
        F.count(F.lit(1)).alias("_lines"),
        F.max(F.when(F.col("quantity").isNull() | (F.col("quantity") < 1), 1).otherwise(0)).alias("_bad"),
        F.max(F.when(F.col("_known").isNull(), 1).otherwise(0)).alias("_unknown")))
    o = orders.select(F.col("id").alias("order_id"), "created_at")
    reason = (F.when(F.col("_lines").isNull(), "no_lines")
              .when(F.col("_bad") == 1, "bad_quantity")
              .when(F.col("_unknown") == 1, "unknown_product"))
    return o.join(stats, "order_id", "left").select("order_id", "created_at", reason.alias("reason"))


def _replay(lines: pd.DataFrame, opening: pd.DataFrame):
    """Each order of one slice with its lines and whether the stock, ``opening`` at first, covers all of them."""
    left = dict(zip(opening["product_id"], opening["opening"]))
    by_arrival = lines.sort_values(["created_at", "order_id"])
    columns = (by_arrival[name].tolist() for name in ("order_id", "product_id", "qty"))
    for order_id, asked in groupby(zip(*columns), key=itemgetter(0)):
        wanted = [(product, qty) for _, product, qty in asked]
        accepted = all(left[product] >= qty for product, qty in wanted)
        if accepted:
            for product, qty in wanted:
                left[product] -= qty
        yield order_id, wanted, accepted


def _units_taken(lines: pd.DataFrame, opening: pd.DataFrame) -> pd.DataFrame:
    taken = dict.fromkeys(opening["product_id"], 0)
    for _, wanted, accepted in _replay(lines, opening):
        for product, qty in wanted if accepted else ():
            taken[product] += qty
    return opening.assign(units=opening["product_id"].map(taken))[["slice", "product_id", "stock", "opening", "units"]]


def _accepted_orders(lines: pd.DataFrame, opening: pd.DataFrame) -> pd.DataFrame:
    return pd.DataFrame({"order_id": [order for order, _, accepted in _replay(lines, opening) if accepted]}, dtype="int64")


def _replay_slices(lines: DataFrame, opening: DataFrame, replay, schema: str) -> DataFrame:
    return lines.groupBy("slice").cogroup(opening.groupBy("slice")).applyInPandas(replay, schema)


def _accepted_contested(contested: DataFrame, slice_lines: int) -> DataFrame:
    """The orders among ``contested`` (order_id, created_at, product_id, qty, stock) that get their stock."""
    slices = contested.count() // slice_lines + 1
    # The bounds of a range partitioning come from a sample, so its result is stored before it is used twice.
    lines = cut_lineage(contested.repartitionByRange(slices, "created_at", "order_id")
                        .withColumn("slice", F.spark_partition_id()))
    earlier = Window.partitionBy("product_id").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    # New column identities keep the two sides of the replay apart.
    state = lines.groupBy(F.col("slice").alias("slice"), F.col("product_id").alias("product_id")).agg(
        F.first("stock").alias("stock"), F.lit(None).cast("long").alias("opening"), F.lit(0).cast("long").alias("units"))
    while True:
        state = cut_lineage(state.withColumn("_next", F.col("stock") - F.coalesce(F.sum("units").over(earlier), F.lit(0))))
        changed = state.filter(~F.col("_next").eqNullSafe(F.col("opening"))).select("slice").distinct()
        opening = state.withColumn("opening", F.col("_next")).drop("_next")
        if changed.isEmpty():
            return _replay_slices(lines, opening, _accepted_orders, "order_id long")
        again = _replay_slices(lines.join(changed, "slice", "left_semi"), opening.join(changed, "slice", "left_semi"),
                               _units_taken, "slice int, product_id long, stock long, opening long, units long")
        state = opening.join(changed, "slice", "left_anti").unionByName(again)


def allocate(orders: DataFrame, lines: DataFrame, products: DataFrame, slice_lines: int = SLICE_LINES) -> DataFrame:
    """Decision per order: ``order_id, created_at, accepted, reason``."""
    checks = order_checks(orders, lines, products)
    stock = opening_stock(products)
    candidates = checks.filter(F.col("reason").isNull()).select("order_id", "created_at")
    demand = (lines.join(candidates, "order_id")
              .groupBy("order_id", "created_at", "product_id")
              .agg(F.sum("quantity").cast("long").alias("qty"))
              .join(stock, "product_id"))
    totals = demand.groupBy("product_id").agg(F.sum("qty").alias("_total"))
    contended = totals.join(stock, "product_id").filter(F.col("_total") > F.col("stock")) \
        .select("product_id")
    contested = cut_lineage(demand.join(contended, "product_id").select(
        "order_id", "created_at", "product_id", "qty", "stock"))
    accepted = _accepted_contested(contested, slice_lines).withColumn("_in", F.lit(True))
    result = contested.select("order_id").distinct().join(accepted, "order_id", "left").select(
        "order_id", F.col("_in").isNotNull().alias("_acc"))
    decided = checks.join(result, "order_id", "left")
    accepted = F.col("reason").isNull() & F.coalesce(F.col("_acc"), F.lit(True))
    return decided.select(
        "order_id", "created_at", accepted.alias("accepted"),
        F.when(F.col("reason").isNotNull(), F.col("reason"))
        .when(~accepted, F.lit("out_of_stock")).alias("reason"))


def accepted_demand(decisions: DataFrame, lines: DataFrame) -> DataFrame:
    """Quantities per (order, product) of accepted orders."""
    ok = decisions.filter("accepted").select("order_id")
    return (lines.join(ok, "order_id", "left_semi").groupBy("order_id", "product_id")
            .agg(F.sum("quantity").cast("long").alias("qty")))


def stock_allocation(decisions: DataFrame, lines: DataFrame, products: DataFrame) -> DataFrame:
    """Per product: opening stock, units allocated, closing stock, accepted orders."""
    used = (accepted_demand(decisions, lines).groupBy("product_id")
            .agg(F.sum("qty").alias("units_allocated"),
                 F.count(F.lit(1)).alias("orders_accepted")))
    s = opening_stock(products).join(used, "product_id", "left")
    units = F.coalesce("units_allocated", F.lit(0)).cast("long")
    return s.select("product_id", F.col("stock").alias("opening_stock"), units.alias("units_allocated"),
                    (F.col("stock") - units).alias("closing_stock"),
                    F.coalesce("orders_accepted", F.lit(0)).cast("long").alias("orders_accepted"))
