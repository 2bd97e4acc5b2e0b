"""Average hash and nearest-image matching against an exhaustive search."""

from __future__ import annotations

import random

import numpy as np

from shopframe.operators import similarity as SIM


def test_hash_of_a_gradient_sets_the_bright_half():
    img = np.tile(np.arange(16, dtype=float), (16, 1))     # brighter to the right
    h = SIM.hash_image(img.ravel(), 16, 16) & ((1 << 64) - 1)
    row = int("00001111", 2)
    assert h == sum(row << (8 * k) for k in range(8))


def _brute(queries, catalog, limit):
    out = {}
    for qid, qfp in queries:
        best = None
        for pid, pfp in catalog:
            d = bin((qfp ^ pfp) & ((1 << 64) - 1)).count("1")
            if d <= limit and (best is None or (d, pid) < best):
                best = (d, pid)
        out[qid] = (best[1], best[0]) if best else (None, None)
    return out


def _signed(v):
    return v - (1 << 64) if v >= (1 << 63) else v


def test_banded_search_is_exact(spark):
    rng = random.Random(7)
    catalog = [(pid, _signed(rng.getrandbits(64))) for pid in range(1, 200)]
    queries = []
    for qid in range(1, 120):
        pid, fp = rng.choice(catalog)
        flips = rng.sample(range(64), rng.randint(0, 24))
        for b in flips:
            fp = _signed((fp & ((1 << 64) - 1)) ^ (1 << b))
        queries.append((qid, fp))
    q = spark.createDataFrame(queries, "query_id long, fingerprint long")
    c = spark.createDataFrame(catalog, "product_id long, fingerprint long")
    got = {r.query_id: (r.product_id, r.distance) for r in SIM.nearest_product_image(q, c).collect()}
    assert got == _brute(queries, catalog, 15)


def test_distance_fifteen_matches_sixteen_does_not_and_ties_go_low(spark):
    base = 0
    fifteen = sum(1 << b for b in range(15))
    sixteen = sum(1 << b for b in range(16))
    c = spark.createDataFrame([(5, base), (3, base), (9, _signed(sixteen << 40))],
                              "product_id long, fingerprint long")
    q = spark.createDataFrame([(1, fifteen), (2, _signed(sixteen << 20))], "query_id long, fingerprint long")
    got = {r.query_id: (r.product_id, r.distance) for r in SIM.nearest_product_image(q, c).collect()}
    assert got == {1: (3, 15), 2: (None, None)}


def _rows_shuffled(plan) -> int:
    """Rows written by all shuffles of an executed plan."""
    kind = plan.getClass().getSimpleName()
    if kind == "AdaptiveSparkPlanExec":
        return _rows_shuffled(plan.executedPlan())
    if kind.endswith("QueryStageExec"):
        return _rows_shuffled(plan.plan())
    own = plan.metrics().apply("shuffleRecordsWritten").value() if kind == "ShuffleExchangeExec" else 0
    return own + sum(_rows_shuffled(plan.children().apply(i)) for i in range(plan.children().size()))


def test_search_moves_few_rows_per_picture(spark):
    rng = random.Random(11)
    queries, catalog = ([(i, _signed(rng.getrandbits(64))) for i in range(n)] for n in (300, 2000))
    found = SIM.nearest_product_image(spark.createDataFrame(queries, "query_id long, fingerprint long"),
                                      spark.createDataFrame(catalog, "product_id long, fingerprint long"), max_distance=20)
    assert {r.query_id: (r.product_id, r.distance) for r in found.collect()} == _brute(queries, catalog, 20)
    moved = _rows_shuffled(found._jdf.queryExecution().executedPlan())
    assert 0 < moved <= 20 * (len(queries) + len(catalog))
