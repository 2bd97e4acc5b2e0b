"""Small plan-building helpers shared by the operators."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopframe.session import cut_lineage


def top_n(df: DataFrame, n: int, order: list[Column], rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows in ``order`` with a 1-based rank.

    ``orderBy().limit()`` plans as a distributed top-k (each partition keeps
    its best ``n``); only those ``n`` rows meet in the final ranking window.
    """
    best = df.orderBy(*order).limit(n)
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def global_rank(df: DataFrame, order: list[Column], rank_col: str = "rank",
                partitions: int | None = None) -> DataFrame:
    """1-based rank of every row in ``order`` without a single-task window.

    Rows are range-partitioned on the sort key, numbered within their
    partition, and shifted by the row counts of all earlier partitions (a
    table with one row per partition).  ``order`` must be a total order.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Range boundaries come from a sample that each run of the plan draws anew; the rows and
    # the counts must see the same ones, so the partitioned rows are stored once.
    ranged = cut_lineage(df.repartitionByRange(n, *order)
                         .withColumn("_part", F.spark_partition_id()))
    local = ranged.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_part").orderBy(*order)))
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offset_cols = [
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset")]
    # One row per partition: a broadcast whose size is bounded by the partition count.
    offsets = sizes.select(*offset_cols)
    return (local.join(F.broadcast(offsets), "_part")
            .withColumn(rank_col, (F.col("_local") + F.coalesce(F.col("_offset"), F.lit(0))).cast("long"))
            .drop("_part", "_local", "_offset"))


def single_row(*parts: DataFrame) -> DataFrame:
    """Combine one-row aggregates with distinct columns into one row.

    Each part is padded with NULL columns, unioned and folded with
    ``first(ignorenulls)``; no cartesian product is planned.
    """
    cols = [c for p in parts for c in p.columns]
    types = {f.name: f.dataType for p in parts for f in p.schema.fields}
    padded = [p.select(*[F.col(c) if c in p.columns else F.lit(None).cast(types[c]).alias(c)
                         for c in cols]) for p in parts]
    unioned = reduce(DataFrame.unionByName, padded)
    return unioned.agg(*[F.first(c, ignorenulls=True).alias(c) for c in cols])


def page_bounds(page: int, size: int) -> tuple[int, int]:
    page = max(int(page or 1), 1)
    size = max(int(size), 1)
    return (page - 1) * size + 1, page * size


def paginate(df: DataFrame, order: list[Column], page: int, size: int,
             rank_col: str = "rank", total_col: str = "total") -> DataFrame:
    """Rows of one page of ``df`` in ``order``, with the match count on every row.

    Only the page's rows meet in one task: each partition hands over the rows
    it has up to the end of the page.  ``order`` must be a total order.
    """
    lo, hi = page_bounds(page, size)
    rows = df.orderBy(*order).offset(lo - 1).limit(hi - lo + 1)
    rank = F.row_number().over(Window.orderBy(*order)) + (lo - 1)
    total = df.agg(F.count(F.lit(1)).cast("long").alias(total_col))  # one row
    return rows.withColumn(rank_col, rank.cast("long")).crossJoin(F.broadcast(total))


def rank_within(df: DataFrame, keys: list[str], order: list[Column], bucket: Column,
                bucket_desc: bool, rank_col: str = "rank") -> DataFrame:
    """1-based rank of rows within each key, safe for a key holding a large share of rows.

    A plain ``Window.partitionBy(key)`` sends every row of a hot key (the
    wholesale buyer, say) to one task.  Here rows are ranked within
    ``(key, bucket)`` chunks -- ``bucket`` must be monotone in ``order``, a
    calendar day for a time order -- and each chunk's rank is shifted by the
    row counts of the key's earlier chunks, taken from a pre-aggregated
    count table with one row per chunk.
    """
    b = df.withColumn("_bucket", bucket)
    local = b.withColumn(
        "_local", F.row_number().over(Window.partitionBy(*keys, "_bucket").orderBy(*order)))
    counts = b.groupBy(*keys, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    # Rows without a bucket (no time) come last either way, as in the row order.
    border = F.col("_bucket").desc_nulls_last() if bucket_desc else F.col("_bucket").asc_nulls_last()
    before = Window.partitionBy(*keys).orderBy(border).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*keys, "_bucket",
                            F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    cond = [local[k].eqNullSafe(offsets[k]) for k in keys] + \
        [local["_bucket"].eqNullSafe(offsets["_bucket"])]
    joined = local.join(offsets, cond).select(
        *[local[c] for c in local.columns], offsets["_offset"])
    return (joined.withColumn(rank_col, (F.col("_local") + F.col("_offset")).cast("long"))
            .drop("_bucket", "_local", "_offset"))


def rank_within_ranges(df: DataFrame, keys: list[str], order: list[Column], rank_col: str = "rank") -> DataFrame:
    """1-based rank of rows within each key, with a hot key split by its number of rows.

    Unlike ``rank_within`` this needs no column to split by: the rows are range-partitioned by key and
    ``order``, so one day that holds most of a key's rows is split as well.  ``order`` must be a total order.
    """
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = cut_lineage(df.repartitionByRange(n, *keys, *order).withColumn("_range", F.spark_partition_id()))
    return rank_within(ranged, keys, order, F.col("_range"), bucket_desc=False, rank_col=rank_col).drop("_range")
