"""Fill-in-the-middle examples: texts cut in three and put in another order.

Models learn to fill gaps from texts whose middle part stands last.  The two
cuts fall at numbers of code points, while texts are stored as UTF-8, so a cut has to be found by counting.
A rolling hash over the last ``WINDOW`` bytes ends a chunk wherever its top bits are zero, hence at
the same places of a passage in whatever text it stands.  Each task remembers how
many code points begin in a chunk, under the chunk's own bytes, so that a passage that many texts share is counted once.
The sum of the counts leads to the chunk that holds a cut, and only that
chunk is looked through.

Defined cases: a null text counts as empty; an empty text, one that contains a
marker, and the share of texts that is to stay plain come out as they are.
Rows with equal keys are cut alike by the same numbers; a null key counts as empty text.  All columns of the input stay,
except that the operator's own replace those of the same name.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from shopframe.llm.columns import free_name

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
PLAIN_FROM, SUFFIX_FIRST_BELOW = 90, 20
WINDOW = 16
CHUNK_BITS = 9
MAX_CHUNK = 1 << 14
BYTES_REMEMBERED = 1 << 24
BYTES_AT_ONCE = 1 << 20
MULTIPLIER = 0x9E3779B97F4A7C15
CUTS = StructType([StructField(name, LongType()) for name in ("n", "first", "second", "first_byte", "second_byte")])


def _powers(base: int, n: int) -> np.ndarray:
    powers = np.full(n, base, np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


UP = _powers(MULTIPLIER, BYTES_AT_ONCE + WINDOW)
DOWN = _powers(pow(MULTIPLIER, -1, 1 << 64), BYTES_AT_ONCE + WINDOW)


def chunk_ends(data: np.ndarray) -> np.ndarray:
    """Positions after which a chunk of ``data`` ends because of the ``WINDOW`` bytes before."""
    found = []
    for a in range(0, len(data), BYTES_AT_ONCE):
        part = data[max(0, a - WINDOW):a + BYTES_AT_ONCE]
        sums = np.cumsum((part.astype(np.uint64) + np.uint64(1)) * UP[:len(part)], dtype=np.uint64)
        hashes = (sums[WINDOW:] - sums[:-WINDOW]) * DOWN[:max(0, len(part) - WINDOW)]
        found.append(np.flatnonzero(hashes >> np.uint64(64 - CHUNK_BITS) == 0) + max(0, a - WINDOW) + WINDOW + 1)
    return np.concatenate(found) if found else np.zeros(0, np.int64)


class ChunkCounts:
    """Number of code points that begin in a chunk, remembered by the chunk's bytes."""

    def __init__(self) -> None:
        self.known: dict[bytes, int] = {}
        self.size = 0

    def count(self, chunk: bytes) -> int:
        n = self.known.get(chunk)
        if n is None:
            if self.size > BYTES_REMEMBERED:
                self.known.clear()
                self.size = 0
            n = self.known[chunk] = len(starts(chunk))
            self.size += len(chunk) + 100
        return n


def starts(chunk: bytes) -> np.ndarray:
    """Where code points begin."""
    return np.flatnonzero(np.frombuffer(chunk, np.uint8) & 0xC0 != 0x80)


def cuts(text: bytes, ends: list[int], first: int, second: int, counts: ChunkCounts) -> tuple[int, ...]:
    """Code points of ``text``, the lesser and the greater cut (each taken modulo that number and one), and their bytes."""
    bounds = [0]
    for end in [*ends, len(text)]:
        while end - bounds[-1] > MAX_CHUNK:
            bounds.append(bounds[-1] + MAX_CHUNK)
        if end > bounds[-1]:
            bounds.append(end)
    before = [0]
    for a, b in zip(bounds, bounds[1:], strict=False):
        before.append(before[-1] + counts.count(text[a:b]))
    n = before[-1]
    places = sorted((first % (n + 1), second % (n + 1)))
    found = []
    for place in places:
        if place == n:
            found.append(len(text))
            continue
        i = int(np.searchsorted(before, place, side="right")) - 1
        found.append(bounds[i] + int(starts(text[bounds[i]:bounds[i + 1]])[place - before[i]]))
    return n, *places, *found


@F.arrow_udf(CUTS)
def text_cuts(columns: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    """Where whole texts are cut, from two random numbers each."""
    counts = ChunkCounts()
    for texts, first, second in columns:
        rows = []
        for text, a, b in zip(texts, first.to_pylist(), second.to_pylist(), strict=True):
            data = text.as_buffer().to_pybytes() if text.is_valid else b""
            rows.append(cuts(data, chunk_ends(np.frombuffer(data, np.uint8)).tolist(), a, b, counts))
        columns_out = np.array(rows, np.int64).reshape(-1, len(CUTS)).T
        yield pa.StructArray.from_arrays([pa.array(c) for c in columns_out], names=CUTS.names)


def _random(key: str, seed: int, i: int) -> Column:
    """The ``i``-th group of eight hexadecimal digits of the key's SHA-256."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))), 256)
    return F.conv(F.substring(digest, 8 * i - 7, 8), 16, 10).cast("long")


def infilled(docs: DataFrame, key: str = "doc_id", text: str = "text", seed: int = 1) -> DataFrame:
    """Add ``output``, ``form`` (plain, psm or spm), ``n``, ``prefix_chars`` and ``middle_chars``, in code points."""
    whole = F.coalesce(F.col(text), F.lit(""))
    data = whole.cast("binary")
    places = free_name(docs, "cuts")
    cut = docs.withColumn(places, text_cuts(whole, _random(key, seed, 1), _random(key, seed, 2)))
    at = lambda name: F.col(places)[name]
    piece = lambda a, b: F.substring(data, (a + 1).cast("int"), (b - a).cast("int")).cast("string")
    prefix = piece(F.lit(0), at("first_byte"))
    middle = piece(at("first_byte"), at("second_byte"))
    suffix = piece(at("second_byte"), F.octet_length(data))
    stays = (whole == "") | F.contains(whole, F.lit(PREFIX)) | F.contains(whole, F.lit(SUFFIX)) | F.contains(
        whole, F.lit(MIDDLE)) | (_random(key, seed, 3) % 100 >= PLAIN_FROM)
    form = F.when(stays, "plain").when(_random(key, seed, 4) % 100 < SUFFIX_FIRST_BELOW, "spm").otherwise("psm")
    is_cut = form != "plain"
    return cut.withColumns({
        "form": form,
        "output": F.when(~is_cut, whole)
        .when(form == "spm", F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle))
        .otherwise(F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle)),
        "n": at("n"), "prefix_chars": F.when(is_cut, at("first")),
        "middle_chars": F.when(is_cut, at("second") - at("first"))}).drop(places)


def restored(output: Column, form: Column) -> Column:
    """The text that ``output`` was made from."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)  # before the first marker stands nothing
    return (F.when(form == "plain", output)
            .when(form == "spm", F.concat(parts[2], parts[3], parts[1]))
            .otherwise(F.concat(parts[1], parts[3], parts[2])))


def document_infills(spark: SparkSession, base: str) -> DataFrame:
    """Every document as a fill-in-the-middle example: doc_id, n, form, lengths and digests of the example and the text."""
    made = infilled(spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text"))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
