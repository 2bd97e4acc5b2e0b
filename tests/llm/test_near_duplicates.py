"""SimHash groups and removal of shared lines against brute force on small texts made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import xxhash
from pyspark.sql import functions as F

from shopframe.llm.lines import drop_repeated_lines
from shopframe.llm.simhash import chain_links, keep_first_of_groups, linked_fingerprints, simhash, simhash_groups

DOCS = "doc_id long, text string, component_id string"


def components(values, links):
    root = {v: v for v in values}

    def top(v):
        while root[v] != v:
            v = root[v]
        return v

    for a, b in links:
        a, b = sorted((top(a), top(b)))
        root[b] = a
    return {v: top(v) for v in values}


def test_fingerprint_is_the_majority_of_shingle_hashes():
    text = "One two\tTHREE four five two"
    words = ["one", "two", "three", "four five", "two"]
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]), 42) for i in range(3)]
    assert simhash(text) == sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > 3)
    assert simhash("Two words") == xxhash.xxh64_intdigest("two words", 42)
    assert simhash(None) == simhash(" \n") == 0


def test_links_equal_brute_force(spark):
    rnd = random.Random(3)
    values = {rnd.getrandbits(64) for _ in range(40)}
    for v in list(values):
        for _ in range(12):
            v ^= 1 << rnd.randrange(64)
            values.add(v)
    values = sorted(values)
    want = [(a, b) for i, a in enumerate(values) for b in values[i + 1:] if (a ^ b).bit_count() <= 2]
    signed = np.array(values, np.uint64).view(np.int64).tolist()
    back = dict(zip(signed, values, strict=True))
    got = linked_fingerprints(spark.createDataFrame([(v,) for v in signed], "fp long")).collect()
    assert components(values, want) == components(values, [(back[r.a], back[r.b]) for r in got])


def test_large_postings_link_like_small_ones():
    rnd = np.random.default_rng(1)
    members = np.unique(rnd.integers(0, 1 << 16, 3000).astype(np.uint64))
    values = members.tolist()
    want = [(a, b) for i, a in enumerate(values) for b in values[i + 1:] if (a ^ b).bit_count() <= 2]
    assert components(values, want) == components(values, chain_links(members, 2))


def test_groups_with_odd_rows(spark):
    long = " ".join(f"w{i}" for i in range(30_000))
    rows = [(5, "a b c d", "x"), (3, "A  b c d", "x"), (9, None, None), (7, "", "x"), (7, "", "x"), (None, "a b c d", "x"),
            (1, long, None), (2, long, None), (None, "quite alone here", None)]
    docs = spark.createDataFrame(rows, DOCS)
    got = {(r.doc_id, r.component_id) for r in simhash_groups(docs).collect()}
    assert got == {(5, 3), (3, 3), (None, 3), (9, 7), (7, 7), (1, 1), (2, 1), (None, None)}
    kept = keep_first_of_groups(docs)
    assert kept.columns == docs.columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == ["1", "3", "7", "None"]
    assert simhash_groups(docs.limit(0)).collect() == []


def shared_lines(earlier: list[str], later: list[str], min_words: int) -> set[int]:
    """Lines of ``later`` in a run that ``earlier`` has line for line, by trying all runs."""
    return {i for a in range(len(later)) for b in range(a + 1, len(later) + 1)
            if sum(len(x.split()) for x in later[a:b]) >= min_words
            and any(earlier[k:k + b - a] == later[a:b] for k in range(len(earlier))) for i in range(a, b)}


def test_removed_lines_equal_brute_force(spark):
    rnd = random.Random(9)
    pool = [" ".join(f"{chr(97 + i)}{k}" for k in range(rnd.randrange(1, 8))) for i in range(9)]
    made = [[rnd.choice(pool) for _ in range(rnd.randrange(14))] for _ in range(60)]
    docs = spark.createDataFrame([(i, "\n".join(lines)) for i, lines in enumerate(made)], "doc_id long, text string")
    want = {}
    for i, lines in enumerate(made):
        gone = set().union(*(shared_lines(e, lines, 8) for e in made[:i]), set())
        want[i] = ("\n".join(x for k, x in enumerate(lines) if k not in gone), len(gone))
    assert {r.doc_id: (r.text, r.n_lines_dropped) for r in drop_repeated_lines(docs, min_words=8).collect()} == want
    assert sum(n for _, n in want.values()) > 50


def test_headings_in_a_row_stay(spark):
    heads = [f"Heading {i} of a chapter with nine words in it" for i in range(3)]
    texts = ["\n".join(f"{h}\nIts own text {h}" for h in heads), "\n".join(heads)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: r.text for r in drop_repeated_lines(docs).collect()} == dict(enumerate(texts))


def test_passages_in_another_order_leave_the_later_documents(spark):
    p, q = ("\n".join(f"{name} line {i} of a passage with some words" for i in range(n)) for name, n in (("first", 4), ("second", 5)))
    docs = spark.createDataFrame([(1, f"{p}\n{q}"), (2, f"two\n{q}\n{p}"), (3, f"three\n{q}\nbetween\n{p}")], "doc_id long, text string")
    got = {r.doc_id: r.text for r in drop_repeated_lines(docs).collect()}
    assert got == {1: f"{p}\n{q}", 2: "two", 3: "three\nbetween"}


def test_shared_blocks_leave_the_later_document(spark):
    block = "\n".join(f"line {i} of a passage with some words" for i in range(4))
    rows = [(1, f"first opening\n{block}\nfirst end", "a"), (2, f"second opening\n\n{block}\nsecond end", "b"),
            (3, "short\nthird", "c"), (4, "short\nfourth", None), (5, None, "e"), (None, block, "f"), (6, "", "g")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, gone string")
    got = {r.doc_id: (r.text, r.n_lines_dropped, r.gone) for r in drop_repeated_lines(docs).collect()}
    assert got == {1: (rows[0][1], 0, "a"), 2: ("second opening\n\nsecond end", 4, "b"), 3: ("short\nthird", 0, "c"),
                   4: ("short\nfourth", 0, None), 5: (None, 0, "e"), None: (block, 0, "f"), 6: ("", 0, "g")}
    assert drop_repeated_lines(docs.withColumn("text", F.lit(None).cast("string")).limit(0)).count() == 0
