"""Near duplicates by SimHash: groups of texts whose fingerprints almost agree.

Two 64-bit fingerprints that differ in at most ``max_bits`` bits differ in at
most as many of their eight bytes, so they share at least ``8 - max_bits``
bytes in the same positions.  The inverted index posts each distinct
fingerprint under every choice of that many positional bytes: two fingerprints
meet in a posting exactly when their tally of shared positional bytes reaches
the minimum.  (Posting single bytes and tallying afterwards would find the same
pairs, but each of those lists holds 1/256 of the corpus.)  Members of one
posting differ in the remaining ``max_bits`` bytes only, so with two bits a
posting never exceeds 65,536 members however large the corpus is.  The members
are then verified bit by bit.

Copies cost one fingerprint, and a posting passes on a chain of its links
rather than every pair.  Groups are the connected components of the links.

Defined cases: a null text counts as empty; texts without words have
fingerprint zero and link like any other; texts shorter than a shingle are one
shingle; repeated rows come out as often as they came in; a null ``doc_id`` is never a
group's smallest id, and a group without any id has a null ``component_id``.
Other columns of the input are not read.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from shopframe.llm.columns import free_name
from shopframe.operators.graph import connected_components
from shopframe.session import broadcast_if_small, stored

SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42
HASHES_AT_ONCE = 1 << 16


def simhash(text: str | None, width: int = SHINGLE_WORDS) -> int:
    """The text's fingerprint: each bit is the majority over the hashes of its word shingles."""
    words = (text or "").encode("utf-8", "replace").lower().split()  # on bytes: A-Z and ASCII white space only
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts = ends - lengths
    n = max(1, len(words) - width + 1)
    spans = zip(starts[:n].tolist(), ends[len(words) - n:].tolist(), strict=True)
    hashes = np.fromiter((xxhash.xxh64_intdigest(joined[i:j], SEED) for i, j in spans), "<u8", n)
    ones = np.zeros(64, np.int64)
    for i in range(0, n, HASHES_AT_ONCE):
        part = hashes[i:i + HASHES_AT_ONCE].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


@F.arrow_udf(LongType())
def fingerprint(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Column form of :func:`simhash`, as a signed long."""
    for batch in texts:  # text by text, so that only one is held as a Python string
        yield pa.array(np.array([simhash(t.as_py()) for t in batch], np.uint64).view(np.int64))


def chain_links(members: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that connect whatever ``members`` (distinct, unsigned) are within ``max_bits`` of each other."""
    members = np.sort(members)
    if len(members) <= 256:
        left, right = np.nonzero(np.triu(np.bitwise_count(members[:, None] ^ members) <= max_bits, 1))
    else:  # look up each possible neighbour instead of comparing all members
        varying = int(np.bitwise_or.reduce(members ^ members[0]))
        bits = [1 << i for i in range(64) if varying >> i & 1]
        left, right = [], []
        for flips in (sum(c) for k in range(1, max_bits + 1) for c in combinations(bits, k)):
            other = members ^ np.uint64(flips)
            at = np.minimum(np.searchsorted(members, other), len(members) - 1)
            found = np.flatnonzero((members[at] == other) & (at > np.arange(len(members))))
            left.append(found)
            right.append(at[found])
        left, right = np.concatenate(left), np.concatenate(right)
    label = np.arange(len(members))
    while True:
        low = np.minimum(label[left], label[right])
        new = label.copy()
        np.minimum.at(new, left, low)
        np.minimum.at(new, right, low)
        new = new[new]
        if (new == label).all():
            break
        label = new
    moved = np.flatnonzero(label != np.arange(len(members)))
    return list(zip(members[moved].view(np.int64).tolist(), members[label[moved]].view(np.int64).tolist(), strict=True))


def linked_fingerprints(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``a``, ``b`` that connect the distinct values of column ``fp`` within ``max_bits`` of each other."""
    masks = []
    for kept in combinations(range(8), 8 - max_bits):
        mask = sum(0xFF << 8 * i for i in kept)
        masks.append(mask - (1 << 64) if mask >> 63 else mask)
    shared = F.posexplode(F.array(*(F.col("fp").bitwiseAND(F.lit(m)) for m in masks))).alias("positions", "bytes")
    postings = distinct.select("fp", shared).groupBy("positions", "bytes").agg(
        F.collect_list("fp").alias("members")).filter(F.size("members") > 1).select("members")

    def verify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            links = [x for m in batch["members"] for x in chain_links(np.asarray(m, np.int64).view(np.uint64), max_bits)]
            yield pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    return postings.mapInPandas(verify, "a long, b long").distinct()


def simhash_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", max_bits: int = MAX_BITS) -> DataFrame:
    """One row per row of ``docs``: ``key``, ``fp`` and ``component_id``, the smallest key of its group."""
    prints = stored(docs.select(F.col(key), fingerprint(F.col(text)).alias("fp")), "simhash")
    distinct = stored(prints.groupBy("fp").agg(F.min(key).alias("first")), "simhash")
    parts = connected_components(linked_fingerprints(distinct, max_bits)).withColumnRenamed("node", "fp")
    grouped = distinct.join(parts, "fp", "left").withColumn("component", F.coalesce("component", "fp"))
    first = grouped.groupBy("component").agg(F.min("first").alias("component_id"))
    named = stored(grouped.join(first, "component").select("fp", "component_id"), "simhash")
    return prints.join(broadcast_if_small(named), "fp").select(key, "fp", "component_id")


def document_groups(spark: SparkSession, base: str) -> DataFrame:
    """Every document with its fingerprint in hexadecimal and its group: doc_id, fingerprint, component_id."""
    groups = simhash_groups(spark.read.parquet(f"{base}/documents.parquet"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def keep_first_of_groups(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row of each group: that with the smallest key, or any without a key if none has one."""
    row = free_name(docs, "row")
    rows = stored(docs.withColumn(row, F.monotonically_increasing_id()), "simhash")
    order = F.struct(F.col(key).isNull().alias("unnamed"), F.col(key).alias("key"), F.col(row).alias("row"))
    groups = simhash_groups(rows.select(order.alias("member"), F.col(text).alias("text")), "member", "text")
    copies = stored(groups.filter("member.row <> component_id.row").select(F.col("member.row").alias(row)), "simhash")
    return rows.join(broadcast_if_small(copies), row, "left_anti").select(docs.columns)
