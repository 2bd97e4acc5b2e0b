"""Language of web pages from all the evidence a page carries.

Bayes' rule combines three kinds of evidence on each language:

* the text: how likely its runs of three bytes are in texts of that language,
* the language that the markup declares, as far as such declarations have proved right,
* the address: how common the language is on the page's host.  A host with few pages
  leans on its address suffix (``.de``), and that on all pages.

Host, suffix and declaration counts are grouped sums of the text's own evidence over
all pages.  A page's own share is taken out before it is judged, so it doesn't vouch for itself.

The byte model is trained on at most about ``max_rows`` texts of known language.

Defined cases: a null or empty page is judged by its address; a null address has an
empty host and suffix; a missing declaration is a declaration of its own kind; equal chances go to the
first language in alphabetical order; without any training text the language is null.  Repeated rows count each.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopframe.llm.urls import host_of
from shopframe.session import broadcast_if_small, stored

N_BUCKETS = 1 << 14
#: Neighbouring runs overlap and a text repeats itself, so a long text counts as this many independent runs at most.
INDEPENDENT_RUNS = 60.0
PRIOR_PAGES = 5.0
NOT_TEXT = re.compile(r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>|&\w+;")
DECLARED = re.compile(r"""(?is)<html\b[^>]*?\blang\s*=\s*["']?([a-z]{2,3})""")


def runs(text: str | None) -> np.ndarray:
    """Hash buckets of all runs of three bytes in lower-case text."""
    raw = np.frombuffer(f" {' '.join((text or '').lower().split())} ".encode("utf-8", "replace"), np.uint8).astype(np.uint32)
    codes = raw[:-2] << 16 | raw[1:-1] << 8 | raw[2:]
    return (codes * np.uint32(2654435761) >> np.uint32(18)).astype(np.int64)


def fit_runs(texts: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id",
             max_rows: int = 10_000) -> tuple[list[str], np.ndarray]:
    """Languages, and the log-probability of each bucket in each of them."""
    texts = texts.filter(F.col(lang).isNotNull())
    total = texts.select(lang).count()
    if total > max_rows:
        texts = texts.filter(F.pmod(F.xxhash64(F.col(key).cast("string")), F.lit(1_000_000)) < int(1e6 * max_rows / total))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, own in batch.groupby("lang")["text"]:
                n = sum(np.bincount(runs(t), minlength=N_BUCKETS) for t in own)
                yield pd.DataFrame({"lang": name, "bucket": np.flatnonzero(n), "n": n[n > 0]})

    counts = texts.select(F.col(lang).alias("lang"), F.col(text).alias("text")).mapInPandas(
        count, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    langs = sorted(counts["lang"].unique())
    table = np.full((len(langs), N_BUCKETS), 0.5)
    np.add.at(table, (np.searchsorted(langs, counts["lang"]), counts["bucket"]), counts["n"])
    return langs, np.log(table / table.sum(1, keepdims=True))


def _normal(chances: np.ndarray) -> np.ndarray:
    chances = np.exp(chances - chances.max())
    return chances / chances.sum()


def identify_languages(pages: DataFrame, texts: DataFrame, key: str = "page_id", html: str = "html",
                       url: str = "url") -> DataFrame:
    """One row per row of ``pages``: ``key``, lang, probability, text_lang, declared, host.

    ``texts`` has the training texts with their doc_id and lang.
    """
    langs, table = fit_runs(texts)
    if not langs:
        none = F.lit(None)
        return pages.select(key, none.cast("string").alias("lang"), none.cast("double").alias("probability"),
                            none.cast("string").alias("text_lang"), none.cast("string").alias("declared"), host_of(F.col(url)).alias("host"))
    shared, n = pages.sparkSession.sparkContext.broadcast(table.astype(np.float32)), len(langs)
    kind = dict(pages.dtypes)[key]

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found, declared = [], []
            for page in batch["html"]:
                codes = runs(NOT_TEXT.sub(" ", page or ""))
                seen = shared.value[:, codes].sum(1, dtype=np.float64)
                found.append(_normal(seen * min(1.0, INDEPENDENT_RUNS / max(1, len(codes)))))
                said = DECLARED.search(page or "")
                declared.append(said[1].lower() if said else "")
            yield pd.DataFrame({"key": batch["key"], "host": batch["host"], "declared": declared, "seen": found})

    rows = pages.select(F.col(key).alias("key"), host_of(F.col(url)).alias("host"), F.col(html).alias("html")).mapInPandas(
        read, f"key {kind}, host string, declared string, seen array<double>")
    rows = stored(rows.withColumn("suffix", F.substring_index("host", ".", -1)), "language")

    def sums(*by: str) -> DataFrame:
        return rows.groupBy(*by).agg(F.array(*(F.sum(F.col("seen")[i]) for i in range(n))).alias("_".join(["sum", *by])))

    hosts = stored(sums("host", "suffix").join(sums("suffix"), "suffix").drop("suffix"), "language")
    joined = rows.join(broadcast_if_small(hosts), "host").join(broadcast_if_small(stored(sums("declared"), "language")), "declared")
    joined = joined.crossJoin(F.broadcast(sums()))  # one row

    def others(column: str, i: int) -> Column:
        return F.greatest(F.col(column)[i] - F.col("seen")[i], F.lit(0.0))

    def smoothed(column: str, parent: list[Column]) -> list[Column]:
        whole = sum((others(column, i) for i in range(n)), F.lit(PRIOR_PAGES))
        return [(others(column, i) + PRIOR_PAGES * parent[i]) / whole for i in range(n)]

    def steps(df: DataFrame, name: str, values: list[Column]) -> DataFrame:
        return df.withColumn(name, F.array(*values))

    flat = [F.lit(1.0 / n)] * n
    joined = steps(joined, "everywhere", smoothed("sum", flat))
    joined = steps(joined, "on_suffix", smoothed("sum_suffix", [F.col("everywhere")[i] for i in range(n)]))
    joined = steps(joined, "on_host", smoothed("sum_host_suffix", [F.col("on_suffix")[i] for i in range(n)]))
    # How often pages of a language carry this declaration, against all declarations.
    joined = steps(joined, "says", [(others("sum_declared", i) + 0.5) / (others("sum", i) + 1.0) for i in range(n)])
    joined = steps(joined, "joint", [F.col("seen")[i] * F.col("on_host")[i] * F.col("says")[i] for i in range(n)])
    names = F.array(*map(F.lit, langs))

    def best(column: str) -> Column:
        return names[(F.array_position(column, F.array_max(column)) - 1).cast("int")]

    return joined.select(F.col("key").alias(key), best("joint").alias("lang"),
                         (F.array_max("joint") / F.aggregate("joint", F.lit(0.0), lambda a, b: a + b)).alias("probability"),
                         best("seen").alias("text_lang"), F.nullif("declared", F.lit("")).alias("declared"), "host")


def page_languages(spark: SparkSession, base: str) -> DataFrame:
    """Language of every page: page_id, lang, probability, text_lang, declared, host."""
    return identify_languages(spark.read.parquet(f"{base}/pages.parquet"), spark.read.parquet(f"{base}/documents.parquet"))
