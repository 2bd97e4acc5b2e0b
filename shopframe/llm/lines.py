"""Remove passages that a document shares with an earlier one, line by line.

A passage is a run of whole lines with at least ``MIN_BLOCK_WORDS`` words.  A later document loses
the lines of every passage that an earlier one has line for line, wherever it
stands there.  Lines that both documents have in scattered places stay, and so does a short line that
turns up everywhere by chance.

Whatever the length of a shared passage, it is covered by its shortest passages:
those that begin or end at one of its lines and have just enough words.  So each line adds at most two
digests to compare, also in a passage that a third of all documents share, and no two documents have to be
compared with each other.

Defined cases: null texts stay null; blank lines belong to no passage and don't interrupt one; white space around a line
doesn't count; a passage repeated within a document is not removed from it for that; rows without an id
stay as they are; rows that share an id count as one document.  Other columns stay, except that ``n_lines_dropped`` replaces one of
the same name.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopframe.llm.columns import free_name
from shopframe.session import broadcast_if_small, stored

MIN_BLOCK_WORDS = 20


def shortest_passages(text: str | None, min_words: int) -> dict[tuple[int, int], bytes]:
    """Digests of the passages with just enough words, by their first line and the line behind their last."""
    lines = [x for line in (text or "").encode().split(b"\n") if (x := line.strip())]
    upto = np.cumsum([0, *(len(x.split()) for x in lines)])
    ends = np.searchsorted(upto, upto[:-1] + min_words)  # of passages that begin at each line
    starts = np.searchsorted(upto, upto[1:] - min_words, side="right") - 1  # of those that end at each line
    spans = {(a, int(b)) for a, b in enumerate(ends) if b <= len(lines)} | {(int(a), b) for b, a in enumerate(starts, 1) if a >= 0}
    return {(a, b): xxhash.xxh3_128_digest(b"\n".join(lines[a:b])) for a, b in spans}


def repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text",
                   min_words: int = MIN_BLOCK_WORDS) -> DataFrame:
    """``key`` and ``gone``, the line numbers (blank lines not counted) to delete, where there are any."""
    kind = dict(docs.dtypes)[key]

    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = [(i, a, b, digest) for i, text in enumerate(batch["text"])
                   for (a, b), digest in shortest_passages(text, min_words).items()]
            part = pd.DataFrame(out, columns=["i", "start", "end", "passage"])
            part.insert(0, "key", batch["key"].to_numpy()[part.pop("i").to_numpy(np.int64)])
            yield part

    found = stored(docs.filter(F.col(key).isNotNull()).select(F.col(key).alias("key"), F.col(text).alias("text")).mapInPandas(
        split, f"key {kind}, start int, end int, passage binary"), "lines")
    # Stored, so that the join deals out both sides anew and Spark can split a passage that very many documents have.
    first = stored(found.groupBy("passage").agg(F.min("key").alias("first"), F.max("key").alias("last")).filter(
        "first < last").select("passage", "first"), "lines")
    lines = F.sequence("start", F.col("end") - 1)
    return found.join(first, "passage").filter("key > first").groupBy("key").agg(
        F.array_distinct(F.flatten(F.collect_set(lines))).alias("gone")).withColumnRenamed("key", key)


def drop_repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text",
                        min_words: int = MIN_BLOCK_WORDS) -> DataFrame:
    """``docs`` with copied blocks deleted from ``text``, and ``n_lines_dropped``."""
    owner, drop = free_name(docs, "owner"), free_name(docs, "gone")
    gone = stored(repeated_lines(docs, key, text, min_words).select(F.col(key).alias(owner), F.col("gone").alias(drop)), "lines")

    @F.pandas_udf("string")
    def without(texts: pd.Series, gone: pd.Series) -> pd.Series:
        def keep(text: str | None, drop: np.ndarray | None) -> str | None:
            if text is None or drop is None:
                return text
            drop, at, left = set(drop), -1, []
            for line in text.split("\n"):
                at += bool(line.encode().strip())
                if not line.encode().strip() or at not in drop:
                    left.append(line)
            return "\n".join(left)

        return pd.Series([keep(t, g) for t, g in zip(texts, gone, strict=True)], dtype=object)

    joined = docs.join(broadcast_if_small(gone, 200_000), docs[key] == gone[owner], "left")
    dropped = F.when(F.col(drop).isNull(), 0).otherwise(F.size(drop))
    cleaned = F.when(F.col(drop).isNull(), docs[text]).otherwise(without(docs[text], F.col(drop)))
    return joined.select(*(cleaned.alias(c) if c == text else docs[c] for c in docs.columns
                           if c != "n_lines_dropped"), dropped.alias("n_lines_dropped"))


def document_lines(spark: SparkSession, base: str) -> DataFrame:
    """Every document without the blocks an earlier one has: doc_id, text, n_lines_dropped."""
    return drop_repeated_lines(spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text"))
