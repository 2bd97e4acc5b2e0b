"""Near duplicates among embedding vectors, by collisions on many sorted projections.

Every vector is projected on ``N_PROJECTIONS`` random lines.  On each line the
projections are sorted into steps, and a vector's window is its own step and the two
beside it.  Only the upper end of each line, from ``TAIL`` on, is searched: two vectors at cosine 0.98
reach it together, while unrelated ones hardly ever do, so that a vector
stands on about a dozen lines and meets a small part of the table.

A pair's collisions are the lines on which one vector lies in the other's
window.  A pair whose collisions reach the required count is verified by its cosine in
double precision.  The count follows from the chance that a pair exactly at the cosine collides on one
line: it is the highest that such a pair still reaches with probability
``RECALL``.  The pair is verified where it collides for the last time it
needs, hence once, without listing pairs: each vector only reports how many it
links with and one link that keeps its group together.

Equal vectors take part once.  A step that many vectors share is dealt into
blocks, and pairs of blocks are compared in separate tasks.

Defined cases: vectors that are null, empty or zero, or that hold null or non-finite
components, and vectors without a label, link with nothing; so do vectors of different length.  Repeated
rows are links of each other.  A row without an id comes out with the smallest
id of its group.  Other columns of the input are not read.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from math import comb, erf, exp, pi, sqrt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructField, StructType

from shopframe.operators.graph import connected_components
from shopframe.session import broadcast_if_small, stored

MIN_COSINE = 0.98
N_PROJECTIONS = 1024
TAIL = 2.25
STEP = 0.4
LAST_STEP = 3
RECALL = 0.998
MAX_BLOCK = 2048
SEED = 7
PACKED = StructType([StructField("vec", BinaryType()), StructField("lines", BinaryType())])


def needed_collisions(min_cosine: float) -> int:
    """The highest number of collisions that a pair at ``min_cosine`` reaches with probability ``RECALL``."""
    spread = sqrt(1 - min_cosine**2)
    below = lambda x, y: 0.5 * (1 + erf((y - min_cosine * x) / spread / sqrt(2)))
    edges = [TAIL + STEP * i for i in range(LAST_STEP + 1)] + [float("inf")]
    width, p = 0.002, 0.0
    for i in range(3000):
        x = TAIL + width * (i + 0.5)
        step = min(int((x - TAIL) / STEP), LAST_STEP)
        meets = below(x, edges[min(step + 2, LAST_STEP + 1)]) - below(x, edges[max(step - 1, 0)])
        p += width * exp(-x * x / 2) / sqrt(2 * pi) * meets
    count, missed = 0, 0.0
    while True:
        missed += comb(N_PROJECTIONS, count) * p**count * (1 - p) ** (N_PROJECTIONS - count)
        if missed > 1 - RECALL:
            return max(1, count)
        count += 1


@lru_cache(maxsize=4)
def random_lines(size: int) -> np.ndarray:
    return np.random.default_rng((SEED, size)).standard_normal((size, N_PROJECTIONS))


@F.pandas_udf(PACKED)
def packed(vectors: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    """A usable vector's unit form as bytes and the steps it holds at the upper ends; else nulls.

    A step is numbered ``line * (LAST_STEP + 1) + step``.
    """
    for batch in vectors:
        out = np.full((len(batch), 2), None, object)
        sizes = batch.map(lambda v: 0 if v is None else len(v)).to_numpy()
        for size in set(sizes.tolist()) - {0}:
            at = np.flatnonzero(sizes == size)
            x = np.stack([np.asarray(v, np.float64) for v in batch.iloc[at]])
            at, x = at[np.isfinite(x).all(1)], x[np.isfinite(x).all(1)]
            largest = np.abs(x).max(1, initial=0)
            at, x = at[largest > 0], x[largest > 0] / largest[largest > 0, None]
            x /= np.linalg.norm(x, axis=1)[:, None]
            heights = x @ random_lines(size)
            row, line = np.nonzero(heights >= TAIL)
            step = np.minimum((heights[row, line] - TAIL) / STEP, LAST_STEP).astype(np.int32)
            codes = np.split((line * (LAST_STEP + 1) + step).astype("<i4"), np.searchsorted(row, np.arange(1, len(at))))
            for i, v, c in zip(at, x + 0.0, codes, strict=False):
                out[i] = v.tobytes(), c.tobytes()
        yield pd.DataFrame(out, columns=["vec", "lines"])


@F.pandas_udf(ArrayType(IntegerType()))
def windows(lines: pd.Series) -> pd.Series:
    """The steps where a vector is compared: its own, and on each line the step below."""
    def both(packed_steps: bytes) -> np.ndarray:
        own = np.frombuffer(packed_steps, "<i4")
        return np.concatenate([own, own[own % (LAST_STEP + 1) > 0] - 1])

    return lines.map(both)


def _bits(row: np.ndarray, code: np.ndarray, n: int, n_lines: int, reach: int) -> np.ndarray:
    """One row of bits per vector; bit ``c`` is set if ``c`` is within ``reach`` steps of one of its codes on the same line."""
    steps = LAST_STEP + 1
    bits = np.zeros((n, -(-n_lines * steps // 64) * 64), bool)
    for move in range(-reach, reach + 1):
        step = code % steps + move
        inside = (step >= 0) & (step < steps)
        bits[row[inside], code[inside] + move] = True
    return np.packbits(bits, axis=1).view(np.uint64)


def step_links(step: int, one_block: bool, part: np.ndarray, copies: np.ndarray, vec: np.ndarray, lines: np.ndarray,
               needed: int, min_cosine: float) -> tuple[np.ndarray, np.ndarray, np.ndarray] | None:
    """Links of the vectors compared at one step: row numbers, number of partners (copies counted), a link to keep."""
    n, first = len(vec), step - step % (LAST_STEP + 1)
    row = np.repeat(np.arange(n), np.fromiter(map(len, lines), np.int64, n) // 4)
    code = np.frombuffer(b"".join(lines), "<i4")
    own = np.zeros(n, bool)
    own[row[code == step]] = True
    earlier = code < first
    if not own.any() or needed > 1 and np.count_nonzero(earlier) < 2:
        return None
    row, code = row[earlier], code[earlier]
    here, near = (_bits(row, code, n, first // (LAST_STEP + 1), reach) for reach in (0, 1))
    x, place, linked = None, np.arange(n), np.zeros((n, n), bool)
    at_once = max(1, (1 << 22) // (n * max(1, here.shape[1])))
    for a in range(0, n, at_once):
        some = slice(a, a + at_once)
        collisions = np.bitwise_count(here[some, None] & near[None]).sum(-1, dtype=np.int32)
        # Of two vectors at least one holds this very step, and each pair of blocks has a task of its own.
        pairs = (collisions == needed - 1) & (own[some, None] | own) & (place[some, None] < place)
        if not one_block:
            pairs &= part[some, None] != part
        if pairs.any():
            x = np.frombuffer(b"".join(vec), np.float64).reshape(n, -1) if x is None else x
            linked[some] = pairs & (x[some] @ x.T >= min_cosine)
    if not linked.any():
        return None
    linked |= linked.T
    group = place
    while True:
        lowest = np.minimum(group, np.where(linked, group, n).min(1))
        if (lowest == group).all():
            break
        group = lowest
    found = np.flatnonzero(linked.any(1))
    return found, (linked @ copies.astype(np.float64))[found].astype(np.int64), group[found]


def linked_vectors(distinct: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """Links among ``distinct`` (node, label, vec, lines, copies): ``node``, ``links`` and ``other``, once or more per node."""
    needed = needed_collisions(min_cosine)
    place = ["label", "size", "step"]
    posted = distinct.withColumn("size", F.length("vec")).withColumn("step", F.explode(windows("lines")))
    crowded = stored(posted.groupBy(*place).count().filter(F.col("count") > MAX_BLOCK).select(
        *place, F.ceil(F.col("count") / MAX_BLOCK).cast("int").alias("blocks")), "vectors")
    part = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    dealt = (posted.join(broadcast_if_small(crowded), place, "left").fillna(1, ["blocks"])
             .withColumn("part", part).withColumn("other", other)
             .withColumn("i", F.least("part", "other")).withColumn("j", F.greatest("part", "other")))
    cell = [*place, "i", "j"]

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in chain(batches, [None]):
            parts = [x for x in (rest, batch) if x is not None and len(x)]
            if not parts:
                continue
            rows = pd.concat(parts, ignore_index=True)
            new = (rows[cell] != rows[cell].shift()).any(axis=1).to_numpy()
            starts = np.flatnonzero(new)
            ends = np.append(starts[1:], len(rows))
            if batch is not None:  # the last group may go on in the next batch
                rest, starts, ends = rows.iloc[starts[-1]:], starts[:-1], ends[:-1]
            column = {name: rows[name].to_numpy() for name in rows}
            out = []
            for a, b in zip(starts[ends - starts > 1], ends[ends - starts > 1], strict=True):
                if links := step_links(int(column["step"][a]), column["i"][a] == column["j"][a],
                                       *(column[c][a:b] for c in ("part", "copies", "vec", "lines")), needed, min_cosine):
                    at, n, low = links
                    node = column["node"][a:b]
                    out.append(np.stack([node[at], n, node[low]], 1))
            if out:
                yield pd.DataFrame(np.concatenate(out), columns=["node", "links", "other"])

    return (dealt.select(*cell, "part", "node", "copies", "vec", "lines").repartition(*cell).sortWithinPartitions(*cell)
            .mapInPandas(compare, "node long, links long, other long"))


def near_vectors(table: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label",
                 min_cosine: float = MIN_COSINE) -> DataFrame:
    """One row per row of ``table``: ``key``, ``n_links`` (other rows linked directly) and ``component_id``.

    Rows are linked if their labels are equal and their vectors have at least ``min_cosine``;
    ``component_id`` is the smallest key that links lead to, the row's own included.
    """
    rows = stored(table.select(F.col(key).alias("key"), F.col(label).alias("label"), packed(F.col(vector)).alias("p"))
                  .select("key", "label", "p.*"), "vectors")
    usable = F.col("vec").isNotNull() & F.col("label").isNotNull()
    distinct = stored(rows.filter(usable).groupBy("label", "vec", "lines").agg(
        F.count("*").alias("copies"), F.min("key").alias("first")).withColumn("node", F.monotonically_increasing_id()), "vectors")
    links = stored(linked_vectors(distinct, min_cosine), "vectors")
    groups = connected_components(links, "node", "other")
    known = (distinct.select("node", "label", "vec", "copies", "first")
             .join(links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
             .join(groups, "node", "left").withColumn("component", F.coalesce("component", "node")))
    lowest = known.groupBy("component").agg(F.min("first").alias("component_id"))
    known = known.join(lowest, "component").select(
        "label", "vec", "component_id", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"))
    alone = rows.filter(~usable).select("key", F.lit(0).cast("long").alias("n_links"), F.col("key").alias("component_id"))
    found = rows.filter(usable).join(known, ["label", "vec"]).select("key", "n_links", "component_id")
    return found.unionByName(alone).withColumnRenamed("key", key)


def vector_groups(spark: SparkSession, base: str) -> DataFrame:
    """Every embedding with its near duplicates: vec_id, n_links, component_id, kept."""
    groups = near_vectors(spark.read.parquet(f"{base}/embeddings.parquet"))
    return groups.withColumn("kept", F.col("vec_id") == F.col("component_id"))
