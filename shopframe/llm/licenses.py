"""Find licence notices in texts, whatever their case, punctuation and line breaks.

A passage (a line, or a block of lines between blank lines) and a licence
template are compared by the Dice coefficient of their word bigrams: twice the
number they share over the number both have.  To reach ``min_dice`` the
passage must have about as many bigrams as the template, so most passages are
passed over by their length alone.

A notice may also share its line or block with other text, as in source-code comments.
So windows of each template's size slide over
all words of the text.  A window that reaches ``min_dice`` lacks only a few of the template's
bigrams, so it has one of any larger choice of them; texts without any of these are passed over.

Related licences share most of their words.  A passage therefore counts for its best template only, and both must
have the same version numbers and other telling words.  So a notice for other terms or another version is not
taken for one that the templates name.

Defined cases: null and empty texts hold no licence; passages of one word have no
bigrams; of equally good passages the first counts; repeated rows are reported each.  Only the id and the text are read.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from itertools import islice
from math import ceil

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MIN_DICE = 0.8
WORD = re.compile(r"[^\W_]+(?:\.\d+)*")
VERSION = re.compile(r"\d(\.\d)?")

#: Notices by which works state their licence.
NOTICES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in"
                   " compliance with the License. You may obtain a copy of the License at"),
    ("MIT", "Released under the MIT License."),
    ("MIT", "This project is licensed under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
            " documentation files (the \"Software\"), to deal in the Software without restriction, including without"
            " limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the"
            " Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"),
    ("BSD-2-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided"
                     " that the following conditions are met:"),
    ("BSD-3-Clause", "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or"
                     " promote products derived from this software without specific prior written permission."),
    ("proprietary", "All rights reserved."),
) + tuple(
    (f"{name}-{version}", text.format(title, version))
    for name, title, versions in (("GPL", "GNU General Public License", ("2.0", "3.0")),
                                  ("LGPL", "GNU Lesser General Public License", ("2.1", "3.0")),
                                  ("AGPL", "GNU Affero General Public License", ("3.0",)))
    for version in versions
    for text in ("This work is licensed under the {}, version {}.",
                 "This program is free software: you can redistribute it and/or modify it under the terms of the {} as published by"
                 " the Free Software Foundation, either version {} of the License, or (at your option) any later version.")
) + tuple(
    (f"CC-{code}-4.0", text)
    for code, title in (("BY", ""), ("BY-SA", "-ShareAlike"), ("BY-ND", "-NoDerivatives"), ("BY-NC", "-NonCommercial"),
                        ("BY-NC-SA", "-NonCommercial-ShareAlike"), ("BY-NC-ND", "-NonCommercial-NoDerivatives"))
    for text in (f"This work is licensed under a Creative Commons Attribution{title} 4.0 International License.",
                 f"Licensed under CC {code} 4.0.")
)
#: Words of which a notice has the same as its template, since they alone tell related licences apart.
TELLING = {"lesser", "library", "affero", "sharealike", "noderivatives", "noncommercial", "noderivs", "sa", "nd", "nc", "by", "apache", "mit"}
#: A text with the first licence's notice has the second one's too.
INCLUDES = {"BSD-3-Clause": "BSD-2-Clause"}


def words_of(text: str) -> list[str]:
    """Words in lower case; whole version numbers lose their zero, as "version 3" means 3.0."""
    return [w.removesuffix(".0") for w in WORD.findall(text.lower())]


def bigrams(words: list[str]) -> Counter:
    return Counter(zip(words, words[1:], strict=False))


def telling(words: Iterable[str]) -> frozenset[str]:
    """Version numbers and other words that tell related licences apart."""
    return frozenset(w for w in words if w in TELLING or VERSION.fullmatch(w))


class Templates:
    """Templates in the order of their size, so that a passage meets only those of fitting size."""

    def __init__(self, notices: tuple[tuple[str, str], ...], min_dice: float):
        known = sorted(((sum(b.values()), name, b, telling(words)) for name, text in notices
                       if (b := bigrams(words := words_of(text)))), key=lambda x: x[:2])
        self.sizes, self.known, self.min_dice = [x[0] for x in known], known, min_dice
        self.ratio = min_dice / (2 - min_dice)  # of the smaller size to the larger, at least
        self.signs: dict[tuple[str, str], set[int]] = defaultdict(set)
        for i, (n, _, template, _) in enumerate(known):
            left = n - ceil(min_dice * n - 1e-9) + 1  # one more than a window may lack
            for sign in sorted(template, key=lambda b: (-len(b[0]) - len(b[1]), b)):  # long words are rarer
                if left > 0:
                    self.signs[sign].add(i)
                    left -= template[sign]

    def match(self, passage: str) -> list[tuple[float, str]]:
        """Coefficient and licence of the templates that fit the whole passage."""
        roughly = passage.count(" ") + 1  # words are separated, so a passage can't have many more than this
        if not self.sizes or roughly > 4 * (self.sizes[-1] / self.ratio + 1):
            return []
        words = words_of(passage)
        found, size = bigrams(words), len(words) - 1
        lo, hi = bisect_left(self.sizes, size * self.ratio - 1e-9), bisect_right(self.sizes, size / self.ratio + 1e-9)
        fits = []
        for n, name, template, marks in self.known[lo:hi] if size > 0 else ():
            dice = 2 * sum(min(k, found[b]) for b, k in template.items() if b in found) / (n + size)
            if dice >= self.min_dice and marks == telling(words):
                fits.append((dice, name))
        return fits

    def inside(self, text: str) -> Iterator[tuple[float, str, int, int]]:
        """Coefficient, licence and place (first word and the word behind the last) of the best window of each template."""
        words = words_of(text)
        pairs = list(zip(words, words[1:], strict=False))
        for i in sorted({i for sign in self.signs.keys() & set(pairs) for i in self.signs[sign]}):
            n, name, template, marks = self.known[i]
            held, shared, best, start = Counter(), 0, 0, 0
            for at, pair in enumerate(pairs):
                if pair in template:
                    held[pair] += 1
                    shared += held[pair] <= template[pair]
                if at >= n and (gone := pairs[at - n]) in template:
                    shared -= held[gone] <= template[gone]
                    held[gone] -= 1
                if shared > best and (shared < self.min_dice * n - 1e-9 or marks == telling(words[max(at - n + 1, 0):at + 2])):
                    best, start = shared, max(at - n + 1, 0)
            if best / n >= self.min_dice:
                yield best / n, name, start, start + n + 1

    def scan(self, text: str | None) -> dict[str, tuple[float, int]]:
        """Best coefficient and line number for each licence in a text; each passage counts for its best licence only."""
        best: dict[str, tuple[float, int]] = {}

        def keep(dice: float, name: str, line: int) -> None:
            if dice > best.get(name, (0.0, 0))[0]:
                best[name] = dice, line

        block: list[str] = []
        for at, line in enumerate([*(text or "").split("\n"), ""]):
            passages = [(line, at)]
            if line.strip():
                block.append(line)
            else:
                passages = [("\n".join(block), at - len(block))] if len(block) > 1 else []
                block = []
            for passage, start in passages:
                if fits := self.match(passage):
                    keep(*max(fits, key=lambda f: (f[0], f[1])), start)
        taken: list[tuple[int, int]] = []
        for dice, name, start, end in sorted(self.inside(text or ""), key=lambda w: (-w[0], w[2] - w[3], w[1])):
            if all(end <= a or start >= b for a, b in taken):
                taken.append((start, end))
                if name not in best:
                    first = next(islice(WORD.finditer(text.lower()), start, None)).start()
                    keep(dice, name, text.lower().count("\n", 0, first))
        for name in [INCLUDES[name] for name in best if name in INCLUDES]:
            best.pop(name, None)
        return best


def scan_licenses(docs: DataFrame, key: str = "doc_id", text: str = "text",
                  notices: tuple[tuple[str, str], ...] = NOTICES, min_dice: float = MIN_DICE) -> DataFrame:
    """One row per row of ``docs`` and licence in it: ``key``, license, dice, line (from 0)."""
    kind = dict(docs.dtypes)[key]

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        templates = Templates(notices, min_dice)
        for batch in batches:
            found = [templates.scan(t) for t in batch["text"]]
            rows = [(name, dice, line) for hits in found for name, (dice, line) in hits.items()]
            keys = batch["key"].repeat([len(hits) for hits in found]).reset_index(drop=True)
            yield pd.concat([keys, pd.DataFrame(rows, columns=["license", "dice", "line"])], axis=1)

    return docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInPandas(
        scan, f"key {kind}, license string, dice double, line int").withColumnRenamed("key", key)


def document_licenses(spark: SparkSession, base: str) -> DataFrame:
    """Licence notices in all documents: doc_id, license, dice, line."""
    return scan_licenses(spark.read.parquet(f"{base}/documents.parquet"))
