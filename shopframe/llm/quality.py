"""Quality rules: drop texts whose statistics lie far from those of their language and source.

Each text gives counts of words, symbols, repeated lines and repeated
passages.  Fixed limits drop the plainly bad ones.  The others become vectors
of transformed counts, and each language and source gets a minimum covariance
determinant estimate: the mean and covariance of that half of its texts that
lie closest together, so outliers don't hide themselves by widening the spread,
even if a third of the texts are copies of one bad text.
A text is rejected if its squared Mahalanobis distance exceeds ``CUTOFF``.

The estimate starts from two guesses and repeats one step over all texts: measure
distances, keep the nearest half, estimate anew.  Sums are grouped, so a
source may hold any share of the rows.

Defined cases: null and blank texts have zero counts and fail the fixed
limits; a null language or source is one of its own; sources with under ``MIN_ROWS`` texts are
judged together with the other small ones of their language, then of all
languages, and if even those are too few nothing is rejected.  Repeated rows count each.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from shopframe.session import broadcast_if_small, cut_lineage, stored

SYMBOLS = b"#*$%&|<>"
SPACE = b" \t\n\v\f\r"
PASSAGE = 5
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
MIN_WORDS, MAX_REPEATED_PERCENT = 10, 20
CORE = 0.51
MIN_ROWS = 200
DIMENSIONS = 5
CHI2_MEDIAN = 4.351  # median of the chi-squared distribution with five degrees of freedom
#: 20.5 would cover 99.9 % of normally distributed vectors; counts of texts have longer tails.
CUTOFF = 45.0
#: Least standard deviation of each statistic: where nearly all texts agree, small differences mean nothing.
LEAST_SPREAD = (0.5, 0.05, 0.05, 0.25, 0.15)


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a passage of five words found twice or more in the text."""
    n = len(words) - PASSAGE + 1
    if n < 2:
        return 0
    codes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    passages = np.zeros(n, np.uint64)
    for i in range(PASSAGE):
        passages = passages * np.uint64(0x9E3779B97F4A7C15) + codes[i:i + n]
    order = np.argsort(passages, kind="stable")
    same = passages[order][1:] == passages[order][:-1]
    found = np.zeros(n, bool)
    found[order[1:][same]] = found[order[:-1][same]] = True
    step = np.zeros(len(words) + 1, np.int64)
    np.add.at(step, np.flatnonzero(found), 1)
    np.add.at(step, np.flatnonzero(found) + PASSAGE, -1)
    return int((np.cumsum(step) > 0).sum())


def text_counts(text: str | None) -> tuple[int, ...]:
    """The counts named in ``COUNTS``."""
    text = text or ""
    raw = text.encode()
    words = raw.split()
    lines = Counter(line for line in raw.split(b"\n") if line.split(None, 1))
    return (len(words), len(text) - (len(raw) - len(raw.translate(None, SPACE))),
            len(raw) - len(raw.translate(None, SYMBOLS)), sum(lines.values()) - len(lines), repeated_words(words))


def _vector() -> list[Column]:
    words = F.greatest(F.col("n_words"), F.lit(1))
    return [F.log(words), F.log1p(F.col("word_chars") / words), F.sqrt(F.col("n_symbols") / words),
            F.log1p("n_dup_lines"), F.sqrt(F.col("n_repeat_words") / words)]


def _groups(rows: DataFrame) -> DataFrame:
    """The group in which each language and source is judged; null if there are too few texts."""
    sizes = rows.groupBy("lang", "source").agg(F.count("*").alias("n"))
    small = F.col("n") < MIN_ROWS
    by_lang, everywhere = F.sum(F.when(small, F.col("n"))).over(W.partitionBy("lang")), F.sum(F.when(F.col("of") == "rest", F.col("n")))
    named = sizes.withColumn("of", F.when(~small, F.to_json(F.struct("source", "lang"))).when(
        by_lang >= MIN_ROWS, F.to_json(F.struct(F.lit(True).alias("small"), "lang"))).otherwise("rest"))
    rest = everywhere.over(W.partitionBy())
    return named.select(F.col("lang").alias("l"), F.col("source").alias("s"),
                        F.when((F.col("of") != "rest") | (rest >= MIN_ROWS), F.col("of")).alias("of"))


def _distance() -> Column:
    off = [F.col(f"x{i}") - F.col("centre")[i] for i in range(DIMENSIONS)]
    return sum((off[i] * off[j] * F.col("inverse")[i * DIMENSIONS + j] for i in range(DIMENSIONS) for j in range(DIMENSIONS)),
               F.lit(0.0))


def _moments() -> list[Column]:
    sums = [F.avg(f"x{i}").alias(f"m{i}") for i in range(DIMENSIONS)]
    return sums + [F.avg(F.col(f"x{i}") * F.col(f"x{j}")).alias(f"p{i}{j}") for i in range(DIMENSIONS) for j in range(i, DIMENSIONS)]


def _estimates(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Centre, inverse covariance and its log-determinant from each group's moments."""
    for batch in batches:
        out = []
        for row in batch.itertuples(index=False):
            m = np.array([getattr(row, f"m{i}") for i in range(DIMENSIONS)])
            s = np.array([[getattr(row, f"p{min(i, j)}{max(i, j)}") for j in range(DIMENSIONS)] for i in range(DIMENSIONS)])
            s = s - np.outer(m, m) + np.diag(np.square(LEAST_SPREAD))
            out.append((row.of, row.start, m, np.linalg.inv(s).ravel(), float(np.linalg.slogdet(s)[1])))
        yield pd.DataFrame(out, columns=["of", "start", "centre", "inverse", "logdet"])


ESTIMATE = "of string, start int, centre array<double>, inverse array<double>, logdet double"


def robust_estimates(rows: DataFrame, max_steps: int = 12, tolerance: float = 1e-3) -> DataFrame:
    """Minimum covariance determinant estimate per group ``of``, from the columns x0, x1, ..."""
    middle = rows.groupBy("of").agg(*(F.percentile_approx(f"x{i}", 0.5, 1000).alias(f"q{i}") for i in range(DIMENSIONS)))
    inner = rows.join(broadcast_if_small(cut_lineage(middle)), "of")
    off = [F.abs(F.col(f"x{i}") - F.col(f"q{i}")) for i in range(DIMENSIONS)]
    usual = inner.groupBy("of").agg(*(F.percentile_approx(off[i], 0.5, 1000).alias(f"w{i}") for i in range(DIMENSIONS)))
    inner = inner.join(broadcast_if_small(cut_lineage(usual)), "of")
    for i in range(DIMENSIONS):  # the second guess leaves out texts over three times as far from the median as half of them are
        inner = inner.filter(off[i] <= 3 * F.col(f"w{i}") + LEAST_SPREAD[i])
    guesses = rows.groupBy("of", F.lit(0).alias("start")).agg(*_moments()).union(
        inner.groupBy("of", F.lit(1).alias("start")).agg(*_moments()))
    state = cut_lineage(guesses.mapInPandas(_estimates, ESTIMATE))
    for _ in range(max_steps):
        far = rows.join(broadcast_if_small(state), "of").withColumn("d", _distance()).drop("centre", "inverse", "logdet")
        core = far.groupBy("of", "start").agg(F.percentile_approx("d", CORE, 1000).alias("limit"))
        near = far.join(broadcast_if_small(cut_lineage(core)), ["of", "start"]).filter("d <= limit")
        new = cut_lineage(near.groupBy("of", "start").agg(*_moments()).mapInPandas(_estimates, ESTIMATE))
        change = new.join(state.select("of", "start", F.col("logdet").alias("was")), ["of", "start"])
        state = new
        if change.filter(F.abs(F.col("logdet") - F.col("was")) > tolerance).isEmpty():
            break
    best = W.partitionBy("of").orderBy("logdet", "start")
    best = state.withColumn("rank", F.row_number().over(best)).filter("rank = 1").drop("rank", "start", "logdet")
    # The nearest texts alone understate the spread; the median distance tells by how much.
    scale = rows.join(broadcast_if_small(best), "of").groupBy("of").agg(
        F.greatest(F.percentile_approx(_distance(), 0.5, 1000) / CHI2_MEDIAN, F.lit(1.0)).alias("scale"))
    return cut_lineage(best.join(scale, "of"))


def judge_quality(docs: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang",
                  source: str = "source") -> DataFrame:
    """One row per row of ``docs``: ``key``, the counts, base_failed, distance and kept."""
    kind = dict(docs.dtypes)[key]

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counts = pd.DataFrame([text_counts(t) for t in batch["text"]], columns=COUNTS, dtype="int64")
            yield pd.concat([batch[["key", "lang", "source"]].reset_index(drop=True), counts], axis=1)

    counted = docs.select(F.col(key).alias("key"), F.col(lang).cast("string").alias("lang"),
                          F.col(source).cast("string").alias("source"), F.col(text).alias("text")).mapInPandas(
        count, f"key {kind}, lang string, source string, " + ", ".join(f"{c} long" for c in COUNTS))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    counted = stored(counted.withColumn("base_failed", failed), "quality")
    groups = broadcast_if_small(cut_lineage(_groups(counted.filter("NOT base_failed"))))
    same = F.col("lang").eqNullSafe(F.col("l")) & F.col("source").eqNullSafe(F.col("s"))
    rows = counted.join(groups, same, "left").select("key", *COUNTS, "base_failed", "of", *(
        x.alias(f"x{i}") for i, x in enumerate(_vector())))
    fit = stored(rows.filter("NOT base_failed AND of IS NOT NULL").select("of", *(f"x{i}" for i in range(DIMENSIONS))), "quality")
    judged = rows.join(broadcast_if_small(robust_estimates(fit)), "of", "left").withColumn("distance", _distance() / F.col("scale"))
    return judged.select(F.col("key").alias(key), *COUNTS, "base_failed", "distance",
                         (~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= CUTOFF)).alias("kept"))


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Judge every document: doc_id, its counts, base_failed, distance, kept."""
    return judge_quality(spark.read.parquet(f"{base}/documents.parquet"))
