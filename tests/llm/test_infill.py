"""Fill-in-the-middle examples against plain slicing of texts made up for the tests."""

from __future__ import annotations

import hashlib
import random

import numpy as np
from pyspark.sql import functions as F

from shopframe.llm import infill


def expected(key, text):
    text = text or ""
    digest = hashlib.sha256(f"1:{'' if key is None else key}".encode()).hexdigest()
    h = [int(digest[8 * i:8 * i + 8], 16) for i in range(4)]
    a, b = sorted(x % (len(text) + 1) for x in h[:2])
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return text, "plain", len(text), None, None
    parts = ("<S>", text[b:], "<P>", text[:a]) if h[3] % 100 < 20 else ("<P>", text[:a], "<S>", text[b:])
    return "".join([*parts, "<M>", text[a:b]]), "spm" if h[3] % 100 < 20 else "psm", len(text), a, b - a


def test_examples_equal_plain_slices_and_restore_the_text(spark):
    rnd = random.Random(4)
    shared = "".join(rnd.choice("aă😀 đ\n中") for _ in range(3000))
    rows = [(i, "".join(rnd.choice("abc ệ😀\n") for _ in range(rnd.randrange(40))) + shared * (i % 9 == 0), "x") for i in range(300)]
    rows += [(900, None, "x"), (901, "", None), (902, "has <S> inside", "x"), (903, "a" * 300_000, "x"), (904, "é" * 200_000, "x"),
             (905, "<P", "x"), (905, "<P", "x"), (None, "text without an id", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, cuts string")
    made = infill.infilled(docs)
    got = made.withColumn("back", infill.restored(F.col("output"), F.col("form"))).collect()
    assert len(got) == len(rows) and {r.cuts for r in got} == {"x", None}
    for r in got:
        assert (r.output, r.form, r.n, r.prefix_chars, r.middle_chars) == expected(r.doc_id, r.text)
        assert r.back == (r.text or "")
    assert {r.form for r in got} == {"plain", "psm", "spm"}
    assert infill.infilled(docs.limit(0)).collect() == []


def test_chunks_end_at_the_same_places_of_a_shared_passage():
    rng = np.random.default_rng(1)
    passage = rng.integers(0, 256, 3 * infill.BYTES_AT_ONCE // 2).astype(np.uint8)
    alone = infill.chunk_ends(passage)
    moved = infill.chunk_ends(np.concatenate([np.arange(77, dtype=np.uint8), passage])) - 77
    assert len(alone) > 1000 and set(alone) == {e for e in moved.tolist() if e > infill.WINDOW}
