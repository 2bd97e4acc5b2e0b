"""Mix sources to target weights by entropy balancing.

Every source should supply a set number of words.  Among all ways to repeat or
thin out its documents that supply it, entropy balancing takes the one nearest to
taking each document once, where a document is taken at most ``MAX_COPIES`` times.
The dual of that convex problem has one unknown per source, the tilt: a
document of ``size`` words is taken at the rate
``MAX_COPIES / (1 + (MAX_COPIES - 1) * exp(-tilt * size / mean size))``.
Newton steps find the tilt from grouped sums over all documents; documents of
one source and size share a rate, so after one pass over the corpus the steps
read only the table of sizes.  Rates are then rounded to whole copies so that the
copies' words add up to the target again.

Only built-in column functions run.  A source may hold any share of the rows:
its documents are ranked in small groups of equal size and hash.

Defined cases: null and blank texts have size 0; a null source is a source of its own,
the last one; repeated rows are documents of their own; an empty table gives an empty mix.  Choices
depend on the key's hash only, so a rerun takes the same documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from shopframe.llm.columns import free_name
from shopframe.session import broadcast_if_small, cut_lineage, stored

MAX_COPIES = 3
WEIGHTS = (5, 2, 1)
ROWS_RANKED_TOGETHER = 250
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """Words to take from each source: ``source``, ``source_size``, ``target``.

    Sources in the order of their names take the weights in turn.  No target
    exceeds ``MAX_COPIES`` times the source; what it would have had more is shared
    out among the others by weight.  With sources sorted by how soon they reach
    that limit, the final share per unit of weight is the largest of the shares
    that remain after taking out the first 0, 1, 2, ... sources.
    """
    named = W.orderBy(F.col("source").asc_nulls_last())
    sources = sizes.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size")).select(
        "source", "source_size", (F.col("source_size") * MAX_COPIES).alias("limit"),
        F.array(*map(F.lit, weights))[(F.row_number().over(named) - 1) % len(weights)].alias("weight"))
    soonest = W.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before, after = soonest.rowsBetween(W.unboundedPreceding, -1), soonest.rowsBetween(0, W.unboundedFollowing)
    left = F.sum("source_size").over(W.partitionBy()) - F.coalesce(F.sum("limit").over(before), F.lit(0))
    share = sources.withColumn("share", left / F.sum("weight").over(after))
    target = F.least(F.col("limit").cast("double"), F.col("weight") * F.max("share").over(W.partitionBy()))
    return share.select("source", "source_size", target.alias("target"))


def rate(size: Column, mean: Column, tilt: Column) -> Column:
    return MAX_COPIES / (1 + (MAX_COPIES - 1) * F.exp(F.least(-tilt * size / mean, F.lit(700.0))))


def solve_tilts(sizes: DataFrame, targets: DataFrame, tolerance: float = 1e-7, max_steps: int = 60) -> DataFrame:
    """Add ``tilt`` and ``mean`` to ``targets`` by Newton steps, halving the bracket where one leaves it.

    Sources that are taken as often as allowed keep a null tilt.
    """
    mean = sizes.groupBy("source").agg((F.sum(F.col("size") * F.col("n")) / F.sum("n")).alias("mean"))
    inner = F.col("target") < F.col("source_size") * MAX_COPIES * (1 - 1e-12)
    state = cut_lineage(targets.join(mean, targets["source"].eqNullSafe(mean["source"])).drop(mean["source"]).select(
        "*", F.when(inner, F.lit(0.0)).alias("tilt"), F.lit(-1e3).alias("low"), F.lit(1e3).alias("high")))
    for _ in range(max_steps):
        # ``sizes`` may be large and its sources few, so the sources are what is sent around.
        rates = sizes.join(broadcast_if_small(state.filter("tilt IS NOT NULL").withColumnRenamed("source", "s")),
                           F.col("source").eqNullSafe(F.col("s"))).withColumn("r", rate(F.col("size"), F.col("mean"), F.col("tilt")))
        words = F.col("n") * F.col("size")
        sums = rates.groupBy("s").agg(
            F.sum(words * F.col("r")).alias("taken"),
            F.sum(words * F.col("size") / F.col("mean") * F.col("r") * (1 - F.col("r") / MAX_COPIES)).alias("slope"))
        gap = F.col("taken") - F.col("target")
        low, high = F.when(gap < 0, F.col("tilt")).otherwise(F.col("low")), F.when(gap > 0, F.col("tilt")).otherwise(F.col("high"))
        newton = F.try_subtract("tilt", F.try_divide(gap, F.col("slope")))
        step = F.when((newton > low) & (newton < high), newton).otherwise((low + high) / 2)
        settled = F.abs(gap) <= tolerance * F.col("target")
        state = cut_lineage(state.join(sums, state["source"].eqNullSafe(sums["s"]), "left").select(
            "source", "source_size", "target", "mean",
            F.when(F.col("taken").isNull() | settled, F.col("tilt")).otherwise(step).alias("tilt"),
            low.alias("low"), high.alias("high"), F.coalesce(~settled, F.lit(False)).alias("moving")))
        if state.filter("moving").isEmpty():
            break
        state = state.drop("moving")
    # Sums add up in any order; without their last digits a rerun rounds alike.
    return state.select("source", "source_size", "target", "mean", F.round("tilt", 9).alias("tilt"))


def whole_copies(sizes: DataFrame, tilts: DataFrame, passes: int = 6) -> DataFrame:
    """Copies for each source and size: ``copies`` are dealt to the ``n`` documents of that size.

    Going from long to short documents, each size gets what the running sum of
    rates has gained.  What the words then lack or exceed is made up by the
    largest documents that fit into the difference, a few times over.
    """
    at = broadcast_if_small(tilts.withColumnRenamed("source", "s"))
    expected = F.col("n") * F.when(F.col("tilt").isNull(), float(MAX_COPIES)).otherwise(
        rate(F.col("size"), F.col("mean"), F.col("tilt")))
    upto = F.sum("expected").over(W.partitionBy("source").orderBy(F.desc("size")))
    rounded = (F.floor(upto + 0.5) - F.floor(upto - F.col("expected") + 0.5))
    copies = sizes.join(at, F.col("source").eqNullSafe(F.col("s"))).drop("s").withColumn("expected", expected).withColumn(
        "copies", F.least(F.greatest(rounded, F.lit(0)), F.col("n") * MAX_COPIES)).drop("expected", "mean", "tilt")
    for _ in range(passes):
        whole = W.partitionBy("source")
        lacking = F.col("target") - F.sum(F.col("copies") * F.col("size")).over(whole)
        room = F.when(F.col("lacking") > 0, F.col("n") * MAX_COPIES - F.col("copies")).otherwise(F.col("copies"))
        fits = (F.col("size") > 0) & (F.col("size") <= F.abs("lacking")) & (room > 0)
        change = F.least(room, F.floor(F.abs("lacking") / F.col("size"))) * F.signum("lacking").cast("long")
        copies = copies.withColumn("lacking", lacking).withColumn("pick", F.max(F.when(fits, F.col("size"))).over(whole))
        copies = copies.withColumn("copies", F.col("copies") + F.when(F.col("size") == F.col("pick"), change).otherwise(0)).drop(
            "lacking", "pick")
    return copies


def mix_sources(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source",
                weights: tuple[int, ...] = WEIGHTS, dealt_by: str | None = None) -> DataFrame:
    """One row per row of ``docs``: ``key``, size, source_size, target, copies and taken, the copies' words.

    Among documents of one source and size, the hash of ``dealt_by`` (by default the key) decides which get more copies.
    """
    measured = stored(docs.select(F.col(key).alias("key"), F.xxhash64(F.col(dealt_by or key).cast("string")).alias("order"), F.col(source).cast("string").alias("source"), F.coalesce(
        F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long").alias("size")), "mixing")
    sizes = stored(measured.groupBy("source", "size").agg(F.count("*").alias("n")), "mixing")
    tilts = solve_tilts(sizes, source_targets(sizes, weights))
    plan = broadcast_if_small(stored(whole_copies(sizes, tilts), "mixing").select(
        F.col("source").alias("s"), F.col("size").alias("z"), "n", "source_size", "target", F.col("copies").alias("dealt")))
    # Documents of one source and size: so many get a copy more than the others, chosen by hash within small groups.
    rows = measured.join(plan, F.col("source").eqNullSafe(F.col("s")) & (F.col("size") == F.col("z"))).withColumn(
        "part", F.pmod("order", F.ceil(F.col("n") / ROWS_RANKED_TOGETHER)))
    group = W.partitionBy("source", "size", "part")
    more = F.count("*").over(group) * (F.col("dealt") % F.col("n")) / F.col("n")
    # A group's share of the extra copies is rounded up or down by its own hash; a lone group's share is whole.
    chance = F.pmod(F.xxhash64("source", "size", "part"), F.lit(1 << 20)) / float(1 << 20)
    extra = F.row_number().over(group.orderBy("order", "key")) <= F.floor(F.round(more, 6) + chance)
    copies = F.floor(F.col("dealt") / F.col("n")) + extra.cast("long")
    return rows.withColumn("copies", copies).select(
        F.col("key").alias(key), "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"))


def document_mix(spark: SparkSession, base: str) -> DataFrame:
    """The mix over all documents: doc_id, size, source_size, target, copies, taken."""
    return mix_sources(spark.read.parquet(f"{base}/documents.parquet"))


def mixed_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """The rows of ``docs`` as the mix takes them, each as often as it has copies.

    Rows that share a key, or have none, are documents of their own.
    """
    key_name = F.col(key).alias("shared")
    shared = stored(docs.groupBy(key_name).agg(F.count("*").alias("rows")).filter("rows > 1 OR shared IS NULL"), "mixing")
    if shared.isEmpty():
        rows, row, named = docs, key, docs
    else:
        row = free_name(docs, "row")
        rows = stored(docs.withColumn(row, F.monotonically_increasing_id()), "mixing")
        dealt_by = F.when(F.col("rows").isNull(), F.col(key).cast("string")).otherwise(F.concat(F.lit("row "), row))
        named = rows.join(broadcast_if_small(shared), F.col(key).eqNullSafe(F.col("shared")), "left").select(
            row, text, source, dealt_by.alias(free_name(docs, "dealt_by")))
    taken = mix_sources(named, row, text, source, dealt_by=None if named is docs else named.columns[-1]).filter("copies > 0")
    taken = stored(taken.select(row, F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select(row), "mixing")
    return rows.join(broadcast_if_small(taken), row).select(docs.columns)
