"""Benchmark search, source mixing and token files on small texts made up for the tests."""

from __future__ import annotations

import os
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shopframe.llm.decontaminate import find_benchmark_items, without_benchmark
from shopframe.llm.mixing import MAX_COPIES, mix_sources, mixed_documents
from shopframe.llm.tokens import default_tokenizer, ids_crc32, read_tokens, token_table, write_tokens

ITEM = "A train leaves the old station with 12 km to go and Peter waits 30 minutes before he walks another 12 km home."


def test_benchmark_items_are_found_with_other_values(spark):
    changed = ITEM.replace("12", "45").replace("30", "7").replace("Peter", "Laura")
    uneven = ITEM.replace("12", "45", 1)  # one value of the item now meets two
    filler = "nothing of interest is said here " * 5
    rows = [(1, f"{filler}. {ITEM} {filler}", 0), (2, f"{filler}. {changed}", 0), (3, uneven, 0), (4, filler, 0), (5, None, 0),
            (6, "", 0), (7, "12 13 14 15 16 17", 0), (None, ITEM, 0), (8, ITEM[:50], 0), (1, filler, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, item_id int")
    bench = spark.createDataFrame([(10, ITEM), (11, None), (12, "1 2 3 4 5 6"), (13, "")], "item_id int, text string")
    got = {r.doc_id: (r.item_id, r.reworded) for r in find_benchmark_items(docs, bench).collect()}
    assert got == {1: (10, False), 2: (10, True), None: (10, False)}
    left = without_benchmark(docs, bench)
    assert left.columns == docs.columns
    assert sorted((r.doc_id, r.text == filler) for r in left.collect()) == [
        (1, True), (3, False), (4, True), (5, False), (6, False), (7, False), (8, False)]
    assert find_benchmark_items(docs, bench.limit(0)).collect() == []


def test_benchmark_items_are_found_with_names_anywhere(spark):
    """Questions made up for the test: names begin sentences and have one word or two."""
    tom = "Tom has 5 apples. Tom buys 3 more. How many apples does Tom have now?"
    trip = "A train to New York carries 80 people and 20 of them get off before it arrives."
    city = "Green Valley has 300 trees. Storms fell 20 of them. How many trees still stand there?"
    bench = spark.createDataFrame([(1, tom), (2, trip), (3, city)], "item_id int, text string")
    rows = [(1, tom.replace("Tom", "Anna"), 1, True), (2, "Question: " + tom, 1, False), (3, tom.replace("Tom", "Mary Ann"), 1, True),
            (4, trip.replace("New York", "Paris").replace("80", "90"), 2, True), (5, city.replace("Green Valley", "Oslo"), 3, True),
            (6, city.replace("Storms", "storms"), 3, False),
            (7, "Anna has 5 apples. Lena buys 3 more. How many apples does Eve have now?", None, None),
            (8, "Some Names " * 20_000 + tom, 1, False)]
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id int, text string")
    got = {r.doc_id: (r.item_id, r.reworded) for r in find_benchmark_items(docs, bench).collect()}
    assert got == {r[0]: r[2:] for r in rows if r[2]}


def plain_targets(sizes, weights=(5, 2, 1)):
    """Share all words by weight; hand on what exceeds a source's limit until nothing does."""
    names = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: weights[i % 3] for i, s in enumerate(names)}
    target, open_ = dict.fromkeys(names, 0.0), set(names)
    left = sum(sizes.values())
    while open_:
        whole = sum(weight[s] for s in open_)
        full = {s for s in open_ if left * weight[s] / whole > MAX_COPIES * sizes[s]}
        if not full:
            return target | {s: left * weight[s] / whole for s in open_}
        for s in full:
            target[s] = float(MAX_COPIES * sizes[s])
        open_ -= full
        left -= sum(target[s] for s in full)
    return target


def test_mix_meets_its_targets(spark):
    names = ["a", "b", "c", "d", None]
    rows = [(i, "w " * (1 + i * 7 % 90), names[min(i % 11, 4)], 1) for i in range(3000)]
    rows += [(5000 + i, "the same words", "a", 1) for i in range(2000)] + [(9001, None, "b", 1), (9002, " ", "tiny", 1), (9003, "x", "e", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, copies int")
    got = {r.doc_id: r for r in mix_sources(docs).collect()}
    assert len(got) == len(rows)
    sizes, taken = {}, {}
    for i, text, source, _ in rows:
        assert got[i].size == len((text or "").split()) and got[i].taken in {k * got[i].size for k in range(MAX_COPIES + 1)}
        sizes[source] = sizes.get(source, 0) + got[i].size
        taken[source] = taken.get(source, 0) + got[i].taken
    want = plain_targets(sizes)
    for i, _, source, _ in rows:
        assert got[i].source_size == sizes[source] and got[i].target == pytest.approx(want[source])
    assert all(taken[s] == pytest.approx(want[s], rel=0.01, abs=2) for s in sizes)
    assert {r.doc_id: r.taken for r in mix_sources(docs.repartition(7)).collect()} == {i: r.taken for i, r in got.items()}
    mixed = mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert {r.doc_id: r["count"] for r in mixed.groupBy("doc_id").count().collect()} == {i: r.copies for i, r in got.items() if r.copies}
    assert mix_sources(docs.limit(0)).collect() == []


def test_mix_counts_rows_with_repeated_or_missing_ids(spark):
    rows = [(None if i % 2 else i % 50, "w " * (5 + i % 40), "ab"[i % 5 > 2], i) for i in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, row int")
    sizes = {s: sum(len(t.split()) for _, t, source, _ in rows if source == s) for s in "ab"}
    mixed = [tuple(r) for r in mixed_documents(docs).collect()]
    assert set(mixed) <= set(rows) and max(Counter(mixed).values()) <= MAX_COPIES
    for name, want in plain_targets(sizes).items():
        assert sum(len(t.split()) for _, t, source, _ in mixed if source == name) == pytest.approx(want, rel=0.01)


def test_token_files_give_back_every_text(spark, tmp_path):
    texts = ["Plain words, repeated words.", None, "", "don't l'été 12 | <|endoftext|> x y é", "word " * 30_000, "Plain words, repeated words."]
    docs = spark.createDataFrame([(i * 3 % 7, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, start int")
    tokenizer, start, want = Tokenizer.from_file(default_tokenizer()), 0, []
    for i, text in sorted((i * 3 % 7, t or "") for i, t in enumerate(texts)):
        ids = tokenizer.encode(text, add_special_tokens=False).ids + [1]
        want.append((i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert sorted(map(tuple, token_table(docs).collect())) == want
    path = os.path.join(tmp_path, "tokens")
    write_tokens(docs, path)
    one = read_tokens(spark, path).filter("doc_id = 3").select("doc_id", "start", "n_tokens", ids_crc32("ids"))
    assert [tuple(r) for r in one.collect()] == [w for w in want if w[0] == 3]
    assert token_table(docs.filter(F.lit(False))).collect() == []
