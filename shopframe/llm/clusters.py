"""Cluster vectors around centroids in whole numbers, skipping centroids that can't be nearest.

The centroids are sorted by the sum of their components.  For each vector the
search starts at the centroid whose sum is closest to the vector's and goes
outwards on both sides.  With ``d`` components, sums ``S`` and deviations ``V`` (the
length of what is left after the mean is taken off each component),

    distance² >= (S₁ - S₂)² / d + (V₁ - V₂)²

so a side ends where the first term alone passes the best distance so far,
and a centroid between is skipped where both do.  The others are measured exactly in whole
numbers, which makes results equal on every machine and however the rows are dealt.

Defined cases: vectors that are null, of another length than ``size``, or that hold null or
non-finite components are left out, and so are those with a component beyond ``LARGEST``
after scaling, whose squared distances need not fit a long.  Fewer vectors than ``k`` give fewer
centroids; an empty table gives an empty result.  Rows with equal keys are
vectors of their own; null keys are ranked as empty text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from shopframe.session import stored

SCALE = 256
LARGEST = 1 << 22
N_CENTROIDS = 40
ROUNDS = 5
VECTOR_SIZE = 64


def whole_numbers(size: int):
    """Column function: floor(256 * x) of each component as packed longs, null for vectors that are left out."""

    @F.pandas_udf(BinaryType())
    def scaled(vectors: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in vectors:
            out = np.full(len(batch), None, object)
            at = np.flatnonzero(batch.map(lambda v: v is not None and len(v) == size).to_numpy(bool))
            if len(at):
                x = np.floor(SCALE * np.stack([np.asarray(v, np.float64) for v in batch.iloc[at]]))
                fits = (np.abs(x) <= LARGEST).all(1)  # false for components that are not finite
                for i, v in zip(at[fits], x[fits].astype("<i8"), strict=True):
                    out[i] = v.tobytes()
            yield pd.Series(out)

    return scaled


@dataclass(frozen=True)
class Centroids:
    """Centroids in the order of their sums; ``number`` is each one's own number."""

    number: np.ndarray
    values: np.ndarray
    sums: np.ndarray
    deviations: np.ndarray

    @staticmethod
    def of(values: np.ndarray) -> Centroids:
        order = np.argsort(values.sum(1), kind="stable")
        return Centroids(order, values[order], values[order].sum(1), deviation(values[order]))

    def nearest(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each row of ``x`` the number of its nearest centroid (the smaller one of equals) and the squared distance."""
        n, size = x.shape
        k, sums, deviations = len(self.number), x.sum(1), deviation(x)
        best, cluster = np.full(n, np.iinfo(np.int64).max // (2 * size)), np.full(n, k)
        right = np.searchsorted(self.sums, sums)
        sides = [(right, 1), (right - 1, -1)]
        going = [np.arange(n), np.arange(n)]
        for away in range(k):
            for side, (start, step) in enumerate(sides):
                rows = going[side]
                at = start[rows] + step * away
                rows, at = rows[(at >= 0) & (at < k)], at[(at >= 0) & (at < k)]
                gap = (sums[rows] - self.sums[at]) ** 2
                rows, at, gap = (v[gap <= size * best[rows]] for v in (rows, at, gap))
                going[side] = rows
                bound = gap / size + (deviations[rows] - self.deviations[at]) ** 2
                near = bound <= best[rows] * (1 + 1e-9) + 1  # room for rounding; the distances themselves are exact
                rows, at = rows[near], at[near]
                distance = ((x[rows] - self.values[at]) ** 2).sum(1)
                number = self.number[at]
                better = (distance < best[rows]) | (distance == best[rows]) & (number < cluster[rows])
                best[rows[better]], cluster[rows[better]] = distance[better], number[better]
        return cluster, best


def deviation(x: np.ndarray) -> np.ndarray:
    return np.sqrt(((x - x.mean(1, keepdims=True)) ** 2).sum(1))


def _rows(packed: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(packed), "<i8").reshape(len(packed), len(packed.iat[0]) // 8 if len(packed) else 1)


def moved_centroids(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid replaced by the floor of its vectors' mean; those without vectors stay."""
    size = centroids.shape[1]
    shared = vectors.sparkSession.sparkContext.broadcast(Centroids.of(centroids))

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((len(centroids), size + 1), np.int64)
        for batch in batches:
            x = _rows(batch["vec"])
            cluster, _ = shared.value.nearest(x)
            np.add.at(total, cluster, np.column_stack([x, np.ones(len(x), np.int64)]))
        if len(used := np.flatnonzero(total[:, -1])):
            yield pd.DataFrame({"cluster": used, "total": list(total[used])})

    parts = vectors.select("vec").mapInPandas(sums, "cluster int, total array<long>")
    totals = parts.groupBy("cluster").agg(*(F.sum(F.col("total")[i]).alias(f"t{i}") for i in range(size + 1)))
    moved = centroids.copy()
    for cluster, *total, count in totals.collect():  # one row per centroid
        moved[cluster] = [t // count for t in total]
    return moved


def clustered_vectors(table: DataFrame, key: str = "vec_id", vector: str = "embedding", *, size: int = VECTOR_SIZE,
                      k: int = N_CENTROIDS, rounds: int = ROUNDS, seed: int = 2) -> DataFrame:
    """``key``, ``cluster``, ``distance`` (squared) and ``centroid_sha256`` of every vector of ``size`` components.

    The first centroids are the ``k`` vectors whose keys, with ``seed`` before them, have the smallest SHA-256.
    """
    spark = table.sparkSession
    vectors = stored(table.select(F.col(key).alias("key"), whole_numbers(size)(F.col(vector)).alias("vec"))
                     .filter("vec is not null"), "clusters")
    rank = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("key").cast("string"), F.lit(""))), 256)
    first = vectors.orderBy(rank, "vec").limit(k).toPandas()
    kind = dict(vectors.dtypes)["key"]
    if first.empty:
        return spark.createDataFrame([], f"{key} {kind}, cluster int, distance long, centroid_sha256 string")
    centroids = _rows(first["vec"])
    for _ in range(rounds):
        centroids = moved_centroids(vectors, centroids)
    shared = spark.sparkContext.broadcast(Centroids.of(centroids))
    names = np.array([hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()], object)

    @F.pandas_udf("cluster int, distance long, centroid_sha256 string")
    def assign(packed: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in packed:
            cluster, distance = shared.value.nearest(_rows(batch))
            yield pd.DataFrame({"cluster": cluster, "distance": distance, "centroid_sha256": names[cluster]})

    return vectors.select(F.col("key").alias(key), assign("vec").alias("found")).select(key, "found.*")


def vector_clusters(spark: SparkSession, base: str) -> DataFrame:
    """Every embedding's cluster: vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256."""
    found = stored(clustered_vectors(spark.read.parquet(f"{base}/embeddings.parquet")), "clusters")
    sizes = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    total = sizes.agg(F.sum("cluster_inertia").alias("inertia"))
    # One row per centroid, and one in all.
    return found.join(F.broadcast(sizes.join(F.broadcast(total))), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
