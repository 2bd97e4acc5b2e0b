"""Write a corpus as token ids to ORC files, and read it back.

Documents lie in ascending order of their ids, each with its token ids and an
end id.  ORC stores the ids in run-length encoded integer streams, stripe by
stripe, so that tasks read stripes in parallel.  Each file's row index and
Bloom filter on the document id let a reader that asks for a few documents
skip all other files, stripes and row groups.

The tokenizer is a file of the ``tokenizers`` library.  White space separates
tokens in the tokenizers this module is for, so each distinct word is encoded
once and remembered, within a bound on memory.

Defined cases: a null or blank text has the end id alone; repeated rows are
written as often as they come; rows without an id come first; an empty table gives
an empty result.  Only the id and the text are read.
"""

from __future__ import annotations

import os
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql.types import LongType
from tokenizers import Tokenizer

from shopframe.session import job_dir

END_ID = 1
WORDS_REMEMBERED = 600_000
DOCS_AT_ONCE = 2000
LATIN_END = "\u0250"
#: Byte-level BPE writes printable bytes as themselves and numbers the others from 256 on.
PRINTABLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
BYTE_SYMBOLS = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in PRINTABLE)}
ORC_OPTIONS = {
    "compression": "zstd",
    "orc.stripe.size": str(64 << 20),
    "orc.create.index": "true",
    "orc.row.index.stride": "1000",
    "orc.bloom.filter.fpp": "0.01",
}


class WordEncoder:
    """Token ids of texts, word by word; each batch looks up its distinct words only."""

    def __init__(self, tokenizer: str):
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.model = self.tokenizer.model
        self.known: dict[str, bytes] = {}

    def _encode(self, words: list[str]) -> None:
        found = self.tokenizer.encode_batch_fast(words, add_special_tokens=False)
        self.known.update((w, np.array(e.ids, "<i4").tobytes()) for w, e in zip(words, found, strict=True))

    def _learn(self, words: list[str]) -> None:
        """Latin letters need none of the tokenizer's splitting, so the model takes them directly."""
        known, tokenize, plain, other = self.known, self.model.tokenize, [], []
        for word in words:
            bare = word.rstrip(punctuation)
            lower = bare.lower()
            if lower.isalpha() and (lower.isascii() or max(lower) < LATIN_END):
                plain.append((word, lower, word[len(bare):]))
            else:
                other.append(word)
        self._encode([*({mark for _, _, mark in plain} - known.keys()), *other])
        for word, lower, mark in plain:
            ids = known.get(lower)
            if ids is None:
                symbols = lower if lower.isascii() else lower.encode().decode("latin-1").translate(BYTE_SYMBOLS)
                ids = known[lower] = array("i", [t.id for t in tokenize(symbols)]).tobytes()
            if word != lower:
                known[word] = ids + known[mark]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of ``texts`` in a row, and where each text begins in them, with the end of the last."""
        words = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
        coded = words.flatten().dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        if len(self.known) > WORDS_REMEMBERED:
            self.known.clear()
        new = [w for w in distinct if w not in self.known]
        if new:
            self._learn(new)
        ids = [self.known[w] for w in distinct]
        ends = np.cumsum([0, *map(len, ids)]) // 4
        pieces = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(ids), "<i4")))
        found = pieces.take(coded.indices)
        return found.flatten().to_numpy(), found.offsets.to_numpy()[words.offsets.to_numpy()]


@lru_cache(maxsize=1)
def word_encoder(tokenizer: str) -> WordEncoder:
    return WordEncoder(tokenizer)


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def write_tokens(docs: DataFrame, path: str, tokenizer_file: str | None = None, key: str = "doc_id",
                 text: str = "text", end_id: int = END_ID) -> None:
    """Write ``doc_id``, ``ids``, ``n_tokens`` and ``before``, the ids earlier in the same file, to ``path``."""
    with open(tokenizer_file or default_tokenizer(), encoding="utf-8") as file:
        tokenizer = docs.sparkSession.sparkContext.broadcast(file.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, before = word_encoder(tokenizer.value), 0
        for batch in batches:
            for at in range(0, batch.num_rows, DOCS_AT_ONCE):
                part = batch.slice(at, DOCS_AT_ONCE)
                ids, bounds = encoder.encode(part["text"])
                flat = pa.array(np.insert(ids, bounds[1:], end_id))
                offsets = pa.array(bounds + np.arange(len(bounds), dtype=np.int32))
                counts = np.diff(offsets).astype(np.int64)
                ends = np.cumsum(counts)
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.ListArray.from_arrays(offsets, flat), pa.array(counts),
                     pa.array(before + ends - counts)], names=["doc_id", "ids", "n_tokens", "before"])
                before += int(ends[-1])

    order = [F.col("doc_id").asc_nulls_first(), F.xxhash64("text")]
    ordered = docs.select(F.col(key).alias("doc_id"), F.col(text).alias("text")).repartitionByRange(*order)
    kind = dict(ordered.dtypes)["doc_id"]
    (ordered.sortWithinPartitions(*order)
     .mapInArrow(encode, f"doc_id {kind}, ids array<int>, n_tokens bigint, before bigint")
     .write.options(**ORC_OPTIONS).option("orc.bloom.filter.columns", "doc_id").option("maxRecordsPerFile", 0).orc(path))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The files' documents with ``start``, the number of ids before them in the whole corpus.

    A filter on ``doc_id`` reads only the stripes and row groups that may hold such ids.
    """
    schema = spark.read.orc(path).schema
    # Files are numbered in the order of their documents, so one row a file places them all.
    number = F.regexp_extract(F.col("_metadata.file_name"), r"part-(\d+)", 1).cast("int")
    rows = spark.read.schema(schema).orc(path).select("*", number.alias("file"))
    sizes = rows.groupBy("file").agg(F.sum("n_tokens").alias("total"))
    earlier = W.orderBy("file").rowsBetween(W.unboundedPreceding, -1)
    starts = sizes.select("file", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("first"))
    return rows.join(F.broadcast(starts), "file").select(
        "doc_id", (F.col("first") + F.col("before")).alias("start"), "n_tokens", "ids")


@F.arrow_udf(LongType())
def ids_crc32(ids: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Unsigned CRC-32 of the ids as little-endian unsigned 32-bit integers."""
    for batch in ids:
        flat, ends = batch.values.to_numpy(), batch.offsets.to_numpy()
        yield pa.array([zlib.crc32(flat[a:b].astype("<i4", copy=False)) for a, b in zip(ends, ends[1:], strict=False)], pa.int64())


def token_table(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Write ``docs`` to ORC files under the work folder; what they hold: doc_id, start, n_tokens, ids_crc32."""
    path = job_dir(docs.sparkSession, "tokens")
    write_tokens(docs, path, tokenizer_file)
    return read_tokens(docs.sparkSession, path).select("doc_id", "start", "n_tokens", ids_crc32("ids").alias("ids_crc32"))


def document_tokens(spark: SparkSession, base: str) -> DataFrame:
    """Token files of all documents: doc_id, start, n_tokens, ids_crc32."""
    return token_table(spark.read.parquet(f"{base}/documents.parquet"))
