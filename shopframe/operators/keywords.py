"""Find which of many keywords occur in each text, in one pass over the text.

The keywords form an Aho-Corasick automaton, so the time a text takes depends on
its length and not on the number of keywords.  An automaton holds at most
``MAX_KEYWORDS``; more of them are split over several, each with a pass of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_KEYWORDS = 200_000


def lowest_place(words: Broadcast):
    """Column function: the lowest value among the ``words`` (a dictionary) that occur in a text."""

    @F.pandas_udf("long")
    def lowest(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        automaton = ahocorasick.Automaton()
        for word, place in words.value.items():
            if word:
                automaton.add_word(word, place)
        automaton.make_automaton()
        always = [words.value[""]] if "" in words.value else []
        occurs = automaton.iter if len(automaton) else lambda text: ()
        for batch in texts:
            yield pd.Series([None if text is None else min([place for _, place in occurs(text)] + always, default=None)
                             for text in batch], dtype="Int64")

    return lowest


def best_keyword(texts: DataFrame, keywords: DataFrame) -> DataFrame:
    """``texts`` (key, text) with ``found``: the lowest ``place`` among the ``keywords`` (keyword, place) in the text.

    Texts compare literally.  An empty keyword occurs in every text; null texts and texts without a keyword are left out.
    """
    distinct = keywords.filter("keyword is not null").groupBy("keyword").agg(F.min("place").alias("place"))
    parts = -(-distinct.count() // MAX_KEYWORDS)
    found = F.lit(None).cast("long")
    for part in range(parts):
        rows = distinct.filter(F.pmod(F.xxhash64("keyword"), F.lit(parts)) == part).toPandas()
        words = texts.sparkSession.sparkContext.broadcast(dict(zip(rows["keyword"], rows["place"].tolist(), strict=True)))
        found = F.least(found, lowest_place(words)("text"))
    return texts.select("key", found.alias("found")).filter("found is not null")
