"""Find benchmark questions in a corpus, also when their numbers and names were changed.

Every text becomes a template: numbers, units of measure next to a number and names
(runs of capitalised words inside a sentence, each run as one) turn into typed placeholders,
other words into lower case.  A capitalised word that begins a sentence may be a name or
not, so windows with one are read both ways, unless it is a usual opening such as "The".
Windows of five template words are hashed and joined
with the windows of the benchmark items.  Where an item's windows run through
a document in step, the values in its placeholders must correspond: one value
of the item always meets the same value of the document.  Occurrences where
they don't are unrelated text in a similar form and don't count.  A document
holds an item if it has at least ``min_share`` of the item's distinct windows.

Only built-in column functions run.  The benchmark's windows are broadcast
when a count shows that they are few; otherwise both sides are shuffled.

Defined cases: null and empty texts match nothing; a text of fewer than five
words is one window; windows made of placeholders alone are not evidence, so an
item of nothing else is never found; items with equal texts are each reported;
rows that share an id count as one document.  Other columns are not read.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from shopframe.llm.columns import free_name
from shopframe.session import broadcast_if_small, stored

WINDOW = 5
MIN_SHARE = 0.8
NUMBER, UNIT, NAME = "0number", "0unit", "0name"
UNITS = ("%", "$", "€", "£", "°", "mm", "cm", "m", "km", "in", "ft", "yd", "mi", "mg", "g", "kg", "lb", "oz", "t",
         "ml", "cl", "l", "s", "sec", "min", "h", "hr", "ms", "hz", "w", "kw", "v", "j", "kj", "c", "f", "k",
         "meter", "meters", "metre", "metres", "kilometers", "kilometres", "miles", "feet", "inches", "grams",
         "kilograms", "pounds", "ounces", "liters", "litres", "seconds", "minutes", "hours", "days", "weeks",
         "months", "years", "dollars", "euros", "cents", "percent", "degrees")
#: Words that often begin a sentence and are no names.
OPENINGS = ("A", "After", "All", "Also", "Although", "An", "And", "Are", "As", "At", "Because", "Before", "But", "By", "Calculate",
            "Can", "Did", "Do", "Does", "During", "Each", "Every", "Find", "For", "From", "Given", "Had", "Has", "Have", "He", "Her",
            "Here", "His", "How", "However", "If", "In", "Is", "It", "Its", "Let", "My", "No", "Not", "Now", "Of", "On", "Once",
            "One", "Or", "Our", "She", "Since", "So", "Some", "Suppose", "That", "The", "Their", "Then", "There", "These", "They",
            "This", "Those", "To", "Was", "We", "Were", "What", "When", "Where", "Which", "While", "Who", "Whose", "Why", "Will",
            "With", "You", "Your")
MARK, START = "\x01", "\x02"  # put before a capitalised word inside a sentence, and before one that begins a sentence
CAPITAL = r"(?=\p{Lu}(?:\p{Ll}|['’]\p{Lu}))"
INNER_NAME = CAPITAL + r"(?<=[\p{L}\p{N},;] )"
FIRST_NAME = CAPITAL + rf"(?<![\p{{L}}\p{{M}}{MARK}])(?!(?:{'|'.join(OPENINGS)})(?![\p{{L}}\p{{M}}]))"
#: "New York", "Jean-Luc", "O'Brien" and "Dr. Smith" are one name each.  (Possessive, as Java's
#: matcher would otherwise go one call deeper with each word of a run.)
NAME_RUN = (rf"[{MARK}{START}][\p{{L}}\p{{M}}]+(?:(?: (?={MARK})|['’-]|(?<=[{MARK}{START}](?:Mr|Mrs|Ms|Dr|St|Prof))\. )"
            rf"[{MARK}{START}]?(?=\p{{Lu}})[\p{{L}}\p{{M}}]+)*+")
TOKEN = NAME_RUN + r"|[\p{L}\p{M}]+|\d+(?:[.,:/]\d+)*|[%$€£°]"


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def _template(tokens: Column) -> Column:
    def is_number(word: Column) -> Column:
        return (word >= "0") & (word < ":")

    def kind(word: Column, i: Column) -> Column:
        beside = F.coalesce(is_number(F.get(tokens, i - 1)), F.lit(False)) | F.coalesce(
            is_number(F.get(tokens, i + 1)), F.lit(False))
        lower = F.lower(word)
        return (F.when(is_number(word), NUMBER)
                .when(word < "0", F.when(word.startswith(MARK), NAME).when(word.startswith(START), F.substring(lower, 2, 1000))
                      .otherwise(UNIT))
                .when(lower.isin(*UNITS) & beside, UNIT).otherwise(lower))

    return F.transform(tokens, kind)


def template_windows(text: Column) -> Column:
    """Array of (pos, template, slots, width, as_name): a hash per window, and what stands in its placeholders.

    Windows with a capitalised word that begins a sentence come twice, the second time with ``as_name``.
    """
    marked = F.regexp_replace(F.regexp_replace(F.coalesce(text, F.lit("")), INNER_NAME, MARK), FIRST_NAME, START)
    tokens = F.regexp_extract_all(marked, F.lit(TOKEN), F.lit(0))

    def windows(raw: Column, words: Column) -> Column:
        last = F.greatest(F.size(words) - WINDOW, F.lit(0))

        def window(i: Column, as_name: bool) -> Column:
            part = F.slice(words, i + 1, WINDOW)
            if as_name:
                part = F.transform(part, lambda w, j: F.when(F.get(raw, i + j).startswith(START), NAME).otherwise(w))
            return bind(part, lambda part: F.struct(
                i.alias("pos"), F.xxhash64(part).alias("template"),
                F.when(F.array_min(part) < ":", F.filter(
                    F.slice(raw, i + 1, WINDOW), lambda w, j: F.get(part, j) < ":")).alias("slots"),
                F.size(part).alias("width"), F.lit(as_name).alias("as_name")))

        first = F.filter(F.transform(raw, lambda w, i: F.when(w.startswith(START), i)), lambda i: i.isNotNull())
        around = F.array_distinct(F.flatten(F.transform(first, lambda i: F.sequence(
            F.least(F.greatest(i - (WINDOW - 1), F.lit(0)), last), F.least(i, last)))))
        return F.concat(F.transform(F.sequence(F.lit(0), last), lambda i: window(i, False)),
                        F.transform(around, lambda i: window(i, True)))

    return bind(tokens, lambda raw: bind(_template(raw), lambda words: windows(raw, words)))


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text",
                         item: str = "item_id", item_text: str = "text", min_share: float = MIN_SHARE) -> DataFrame:
    """One row per document and item it holds: ``key``, ``item``, ``share``, ``reworded``.

    ``share`` is the part of the item's windows found; ``reworded`` tells
    that placeholders hold other values than in the benchmark.
    """
    items = benchmark.select(F.col(item).alias("item"), F.col(item_text).alias("text")).select(
        "item", F.inline(template_windows(F.col("text")))).filter(
        "width > coalesce(size(slots), 0)")
    # Both readings of a window count as one.
    one = F.min(F.when(~F.col("as_name"), F.col("template"))).over(W.partitionBy("item", "pos"))
    items = stored(items.select("item", F.col("pos").alias("item_pos"), "template", F.col("slots").alias("item_slots"),
                                F.col("as_name").alias("item_as_name"), one.alias("window")), "decontaminate")
    sizes = items.groupBy("item").agg(F.countDistinct("window").alias("n_windows"))
    found = docs.select(F.col(key).alias("doc"), F.inline(template_windows(F.col(text)))).select(
        "doc", "pos", "template", "slots", "as_name").join(broadcast_if_small(items), "template")

    def values(slots: str) -> Column:
        return F.transform(F.coalesce(slots, F.array().cast("array<string>")), lambda w: F.translate(w, MARK + START, ""))

    pairs = F.arrays_zip(values("item_slots").alias("item"), values("slots").alias("doc"))
    plain = ~(F.col("as_name") | F.col("item_as_name"))

    def reading(rows: Column) -> Column:
        """Windows and placeholder values of the occurrences for which ``rows`` holds."""
        return F.struct(F.collect_set(F.when(rows, F.col("window"))).alias("windows"),
                        F.array_distinct(F.flatten(F.collect_set(F.when(rows, pairs)))).alias("pairs"))

    runs = found.groupBy("doc", "item", (F.col("pos") - F.col("item_pos")).alias("shift")).agg(
        F.array(reading(F.lit(True)), reading(plain)).alias("readings"))
    # Sentence openings that don't correspond are no names; the other windows count all the same.
    in_step = F.filter("readings", lambda r: F.size(F.array_distinct(r["pairs"]["item"])) == F.size(r["pairs"]))
    changed = F.exists("run.pairs", lambda p: p["item"] != p["doc"])
    return (runs.select("doc", "item", F.get(in_step, F.lit(0)).alias("run")).filter("run IS NOT NULL")
            .select("doc", "item", changed.alias("changed"), F.explode("run.windows").alias("window"))
            .groupBy("doc", "item").agg(F.countDistinct("window").alias("n_found"), F.max("changed").alias("reworded"))
            .join(sizes, "item").withColumn("share", F.col("n_found") / F.col("n_windows"))
            .filter(F.col("share") >= min_share)
            .select(F.col("doc").alias(key), F.col("item").alias(item), "share", "reworded"))


def contaminated_documents(spark: SparkSession, base: str) -> DataFrame:
    """Every benchmark item that a document holds: doc_id, item_id, share, reworded."""
    return find_benchmark_items(spark.read.parquet(f"{base}/documents.parquet"),
                                spark.read.parquet(f"{base}/benchmark.parquet"))


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item, each judged by itself whatever its id."""
    row = free_name(docs, "row")
    rows = stored(docs.withColumn(row, F.monotonically_increasing_id()), "decontaminate")
    found = stored(find_benchmark_items(rows, benchmark, row).select(row).distinct(), "decontaminate")
    return rows.join(broadcast_if_small(found), row, "left_anti").select(docs.columns)
