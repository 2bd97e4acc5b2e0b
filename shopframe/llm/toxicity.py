"""Toxicity scores from a factorization machine over hashed terms.

A text's features are the hash buckets of its distinct words and of the words'
first letters (so that inflected forms of one stem share a feature).  Beside a
weight per bucket the model learns a short vector per bucket; the dot product
of two vectors is the weight of that pair, so an insult next to a mention of a
group can count for more than the sum of both.

Only the buckets whose presence depends on the label most (chi-squared over
the training rows) enter the model, which keeps it small enough to send to
every task.  Training reads at most ``max_rows`` labelled rows; scoring reads
every row and every whole text.

Defined cases: a null text scores as an empty one; an empty text gets the
score of a text without known terms; rows with a null label are not trained
on; without any positive or any negative row every text gets the smoothed share of
positive rows.  Repeated rows are scored alike.  All columns of the input stay.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import FMClassifier
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType

N_BUCKETS = 1 << 20
STEM_LENGTHS = (3, 4, 5)
WORDS_REMEMBERED = 50_000
WORD = re.compile(r"\w+")


def word_buckets(word: str) -> tuple[int, ...]:
    """Hash buckets of a word and of its stems."""
    terms = [word, *(f"{word[:n]}*" for n in STEM_LENGTHS if len(word) > n)]
    return tuple(zlib.crc32(t.encode()) % N_BUCKETS for t in terms)


class KnownWords(dict):
    """What ``look_up`` finds for a word, remembered for the task at hand."""

    def __init__(self, look_up: Callable[[str], tuple[int, ...]]):
        super().__init__()
        self.look_up = look_up

    def __missing__(self, word: str) -> tuple[int, ...]:
        if len(self) >= WORDS_REMEMBERED:
            self.clear()
        self[word] = found = self.look_up(word)
        return found

    def of(self, text: str | None) -> set[int]:
        """What is found for all words of a whole text."""
        return {x for word in set(WORD.findall((text or "").lower())) for x in self[word]}


@dataclass(frozen=True)
class ToxicityModel:
    """``slots`` maps a kept bucket to its row in ``linear`` and ``factors``."""

    slots: dict[int, int]
    intercept: float
    linear: np.ndarray
    factors: np.ndarray

    def word_rows(self, word: str) -> tuple[int, ...]:
        return tuple(self.slots[b] for b in word_buckets(word) if b in self.slots)

    def score(self, text: str | None, known: KnownWords | None = None) -> float:
        found = (KnownWords(self.word_rows) if known is None else known).of(text)
        z = self.intercept
        if found:
            rows = sorted(found)  # the same terms add up in the same order everywhere
            v = self.factors[rows]
            z += self.linear[rows].sum() + 0.5 * (v.sum(0) ** 2 - (v**2).sum(0)).sum()
        return float(1 / (1 + np.exp(-np.clip(z, -50, 50))))


@F.arrow_udf(ArrayType(IntegerType()))
def _buckets(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
    known = KnownWords(word_buckets)
    for batch in texts:  # text by text, so that only one is held as a Python string
        yield pa.array([np.array(sorted(known.of(t.as_py())), np.int32) for t in batch], pa.list_(pa.int32()))


def informative_buckets(rows: DataFrame, n_positive: int, n_rows: int, keep: int) -> list[int]:
    """The ``keep`` buckets with the largest chi-squared statistic against the label."""
    p = n_positive / n_rows
    seen = rows.select(F.explode("buckets").alias("bucket"), "label").groupBy("bucket").agg(
        F.count("*").alias("n"), F.sum("label").alias("positive"))
    n, expected = F.col("n"), F.col("n") * p
    # Half a row less on each difference: a bucket seen once or twice shows nothing.
    gap = F.greatest(F.abs(F.col("positive") - expected) - 0.5, F.lit(0.0))
    chi2 = gap * gap / (expected * (1 - p) * F.greatest(1 - n / n_rows, F.lit(1.0 / n_rows)))
    top = seen.select("bucket", chi2.alias("chi2")).filter("chi2 > 6.6").orderBy(F.desc("chi2"), "bucket").limit(keep)
    return sorted(r.bucket for r in top.collect())


def fit_toxicity(rows: DataFrame, text: str = "text", label: str = "toxic", key: str = "doc_id", *,
                 max_rows: int = 20_000, keep: int = 1024, n_factors: int = 4, max_iter: int = 80,
                 seed: int = 11) -> ToxicityModel:
    """Train on at most about ``max_rows`` of the labelled ``rows``, picked by a hash of ``key``."""
    rows = rows.filter(F.col(label).isNotNull())
    total = rows.count()
    if total > max_rows:
        rows = rows.filter(F.pmod(F.xxhash64(F.col(key).cast("string")), F.lit(1_000_000)) < int(1e6 * max_rows / total))
    rows = rows.select(_buckets(F.col(text)).alias("buckets"),
                       (F.col(label) > 0).cast("double").alias("label")).persist()
    try:
        n_rows, n_positive = rows.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
        kept = informative_buckets(rows, n_positive, n_rows, keep) if 0 < n_positive < n_rows else []
        if not kept:
            share = (n_positive + 0.5) / (n_rows + 1)
            return ToxicityModel({}, float(np.log(share / (1 - share))), np.zeros(0), np.zeros((0, n_factors)))
        present = CountVectorizerModel.from_vocabulary([str(b) for b in kept], inputCol="terms", outputCol="features")
        terms = rows.select(F.col("buckets").cast("array<string>").alias("terms"), "label")
        train = present.setBinary(True).transform(terms).select("features", "label").persist()
        try:
            fitted = FMClassifier(factorSize=n_factors, maxIter=max_iter, stepSize=0.1, regParam=1e-4,
                                  initStd=0.05, seed=seed).fit(train)
        finally:
            train.unpersist()
    finally:
        rows.unpersist()
    return ToxicityModel({b: i for i, b in enumerate(kept)}, float(fitted.intercept),
                         fitted.linear.toArray(), fitted.factors.toArray())


def score_toxicity(df: DataFrame, model: ToxicityModel, text: str = "text", to: str = "score") -> DataFrame:
    """Add column ``to``: the probability that a text is toxic."""
    shared = df.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf(DoubleType())
    def score(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = KnownWords(shared.value.word_rows)
        for batch in texts:
            yield pa.array([shared.value.score(t.as_py(), known) for t in batch], pa.float64())

    return df.withColumn(to, score(F.col(text)))


def held_out(key: Column) -> Column:
    """True for the fifth of all keys that is never trained on."""
    return F.crc32(key.cast("string")) % 5 == 0


def document_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """Score every document: doc_id, held_out, score, predicted.

    ``labels.toxic`` of the documents outside the held-out fifth trains the model.
    """
    docs = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text")
    model = fit_on_labels(docs, spark.read.parquet(f"{base}/labels.parquet"))
    return score_toxicity(docs, model).select(
        "doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))


def fit_on_labels(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train on the labelled documents outside the held-out fifth."""
    labels = labels.filter(~held_out(F.col("doc_id"))).select("doc_id", "toxic")
    return fit_toxicity(docs.select("doc_id", "text").join(labels, "doc_id"))
