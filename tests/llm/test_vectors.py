"""Near duplicates and clusters of embedding vectors against brute force on small tables made up for the tests."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from shopframe.llm import clusters, vectors

TABLE = "vec_id long, embedding array<double>, label int, component_id string, cluster string"


def near_copies(rng, n_groups: int, size: int = 64) -> list[np.ndarray]:
    """Groups of 1 to 12 vectors around the cosine that counts as equal."""
    out = []
    for _ in range(n_groups):
        centre = rng.standard_normal(size)
        centre /= np.linalg.norm(centre)
        out += [centre + rng.standard_normal(size) * rng.uniform(0, 0.16) / np.sqrt(size) for _ in range(rng.integers(1, 13))]
    return out


def brute_force(rows):
    """Links and smallest id of each vector's group, over all pairs."""
    usable = [(i, np.array(v, float), label) for i, v, label, *_ in rows
              if v and label is not None and None not in v and np.isfinite(v).all() and np.any(v)]
    usable = [(i, v / np.abs(v).max(), label) for i, v, label in usable]
    links = {i: set() for i, *_ in rows}
    for a, (i, v, label) in enumerate(usable):
        for j, w, other in usable[:a]:
            if label == other and len(v) == len(w) and v @ w / np.linalg.norm(v) / np.linalg.norm(w) >= vectors.MIN_COSINE:
                links[i].add(j)
                links[j].add(i)
    want = {}
    for i in sorted(links):
        if i not in want:
            reached, new = {i}, [i]
            while new:
                new = [k for j in new for k in links[j] if k not in reached]
                reached.update(new)
            want |= {j: (len(links[j]), i) for j in reached}
    return want


@pytest.mark.parametrize("block", [vectors.MAX_BLOCK, 3])
def test_near_vectors_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(vectors, "MAX_BLOCK", block)
    made = near_copies(np.random.default_rng(5), 25)
    rows = [(900 - i, v.tolist(), i % 7 // 6, "x", None) for i, v in enumerate(made)]
    same = rows[3][1]
    rows += [(1001, same, 0, "x", "y"), (1002, [2 * x for x in same], 0, None, None), (1003, same, None, None, None),
             (1004, same[:-1], 0, None, None), (1005, None, 0, None, None), (1006, [], 0, None, None),
             (1007, [0.0] * 64, 0, None, None), (1008, [float("nan"), *same[1:]], 0, None, None),
             (1009, [None, *same[1:]], 0, None, None), (1010, [1e300, *same[1:]], 0, None, None), (1011, [-0.0, 1.0], 1, None, None),
             (1012, [0.0, 3.0], 1, None, None)]
    found = vectors.near_vectors(spark.createDataFrame(rows, TABLE))
    got = {r.vec_id: (r.n_links, r.component_id) for r in found.collect()}
    assert found.columns == ["vec_id", "n_links", "component_id"]
    want = brute_force(rows)
    total = sum(n for n, _ in want.values())
    assert got.keys() == want.keys() and all(got[i][0] <= want[i][0] for i in want)
    assert sum(n for n, _ in got.values()) >= 0.99 * total > 100
    assert sum(got[i] != want[i] for i in want) <= 0.02 * len(want)


def test_near_vectors_without_ids_or_rows(spark):
    v = [1.0, 2.0, 3.0]
    table = spark.createDataFrame([(7, v, 1, None, None), (7, v, 1, None, None), (None, v, 1, None, None)], TABLE)
    assert [tuple(r) for r in vectors.near_vectors(table).orderBy("vec_id").collect()] == [(None, 2, 7), (7, 2, 7), (7, 2, 7)]
    assert vectors.near_vectors(table.limit(0)).collect() == []


def test_clusters_equal_plain_search(spark):
    rng = np.random.default_rng(2)
    x = rng.integers(-600, 600, (300, 6)) / 256 + rng.uniform(0, 1 / 300, (300, 6))
    x[100:180] = x[100]  # ties and copies
    rows = [(i, v.tolist(), 0, None, "x") for i, v in enumerate(x)]
    odd = [(900, None, 0, None, None), (901, [1.0], 0, None, None), (902, [float("inf")] + [0.0] * 5, 0, None, None),
           (903, [None] + [0.0] * 5, 0, None, None), (904, [1e30] + [0.0] * 5, 0, None, None)]
    values = np.floor(256 * x).astype(np.int64)
    order = sorted(range(300), key=lambda i: hashlib.sha256(f"2:{i}".encode()).hexdigest())
    centroids = values[order[:15]].copy()
    for step in range(4):
        distance = ((values[:, None] - centroids) ** 2).sum(-1)
        nearest = distance.argmin(1)
        for c in set(nearest.tolist()) if step < 3 else ():
            members = values[nearest == c]
            centroids[c] = members.sum(0) // len(members)
    found = clusters.clustered_vectors(spark.createDataFrame(rows + odd, TABLE), size=6, k=15, rounds=3)
    got = {r.vec_id: (r.cluster, r.distance, r.centroid_sha256) for r in found.collect()}
    names = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    assert got == {i: (c, int(distance[i, c]), names[c]) for i, c in enumerate(nearest.tolist())}


def test_clusters_of_few_or_no_vectors(spark):
    table = spark.createDataFrame([(1, [0.5, 1.0], 0, None, None), (None, [0.5, 1.0], 0, None, None)], TABLE)
    assert {(r.vec_id, r.distance) for r in clusters.clustered_vectors(table, size=2).collect()} == {(1, 0), (None, 0)}
    assert clusters.clustered_vectors(table.limit(0), size=2).collect() == []
