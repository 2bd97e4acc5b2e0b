"""Toxicity, quality, licences, addresses and languages on small texts made up for the tests."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from shopframe.llm.language import identify_languages
from shopframe.llm.licenses import NOTICES, Templates, scan_licenses
from shopframe.llm.quality import judge_quality, text_counts
from shopframe.llm.toxicity import fit_toxicity, score_toxicity
from shopframe.llm.urls import judge_urls, path_tree

WORDS = [f"{a}{b}{c}" for a in "bdfgk" for b in "aeiou" for c in "lmnrst"]


def prose(rnd, n=40):
    return " ".join(rnd.choices(WORDS, k=n))


def test_toxicity_on_held_out_texts(spark):
    rnd = random.Random(4)
    rows = [(i, prose(rnd) + (" zworm zwormy " if i % 4 == 0 else " ") + prose(rnd), int(i % 4 == 0)) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = fit_toxicity(docs.filter("doc_id < 300").union(spark.createDataFrame([(999, None, 0), (998, "x", None)], docs.schema)))
    scored = score_toxicity(docs.filter("doc_id >= 300"), model).collect()
    assert sum((r.score >= 0.5) == r.toxic for r in scored) >= 97
    odd = score_toxicity(spark.createDataFrame([(None, None), (1, ""), (1, "")], "doc_id int, text string"), model).collect()
    assert len({r.score for r in odd}) == 1 and 0 <= odd[0].score < 0.5
    alone = fit_toxicity(docs.filter("toxic = 0"))
    assert 0 < alone.score("zworm") < 0.01 and fit_toxicity(docs.limit(0)).score("x") == 0.5


def plain_counts(text):
    words = text.split()
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
    lines = [x for x in text.split("\n") if x.strip()]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered))


def test_text_counts_equal_brute_force():
    rnd = random.Random(2)
    for n in (0, 1, 4, 5, 6, 30, 200):
        text = "".join(rnd.choice(["a", "b", "é#", "c|"]) + rnd.choice([" ", "\n", "  "]) for _ in range(n))
        assert text_counts(text) == plain_counts(text)
    assert text_counts(None) == (0, 0, 0, 0, 0)


def test_outliers_are_rejected_and_the_rest_kept(spark):
    rnd = random.Random(6)
    rows = [(i, prose(rnd, 80 + rnd.randrange(80)), "en", "a" if i % 3 else None, 0) for i in range(900)]
    rows += [(1000 + i, " ".join(w + "$$$***" for w in prose(rnd, 100).split()), "en", "a", 0) for i in range(60)]
    rows += [(2000, None, None, None, 0), (2001, "too short", "en", "a", 0), (2002, prose(rnd, 90), "xx", "rare", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, kept int")
    got = {r.doc_id: r for r in judge_quality(docs).collect()}
    assert len(got) == len(rows)
    assert sum(got[i].kept for i in range(900)) >= 895 and not any(got[1000 + i].kept for i in range(60))
    assert got[2000].base_failed and got[2001].base_failed and not got[2001].kept and got[2002].kept
    assert judge_quality(docs.limit(0)).collect() == []


def test_copies_of_one_bad_text_are_rejected(spark):
    """A third of the texts are copies of one text full of symbols, made up for the test."""
    rnd = random.Random(6)
    bad = " ".join(f"{w} #$%&*|<>" for w in prose(rnd, 60).split())
    rows = [(i, prose(rnd, rnd.randint(60, 200)), "en", "web") for i in range(600)] + [(1000 + i, bad, "en", "web") for i in range(300)]
    got = judge_quality(spark.createDataFrame(rows, "doc_id int, text string, lang string, source string")).collect()
    assert not any(r.base_failed for r in got)
    assert sum(r.kept for r in got if r.doc_id < 1000) >= 595 and not any(r.kept for r in got if r.doc_id >= 1000)


def test_license_notices_amid_other_text(spark):
    mit = next(text for name, text in NOTICES if name == "MIT" and len(text) > 200).split()
    comment = "/*\n * Tool for lists\n *\n" + "\n".join(" * " + " ".join(mit[i:i + 9]) for i in range(0, len(mit), 9))
    rows = [(1, "Opening\n\nCopyright (c) 2024 Example Ltd. All rights reserved."), (2, comment + "\n */\n" + "int x = 1;\n" * 90),
            (3, "All their rights were reserved for later, and the rights of others too.")]
    got = scan_licenses(spark.createDataFrame(rows, "doc_id int, text string")).collect()
    assert sorted((r.doc_id, r.license, r.line) for r in got) == [(1, "proprietary", 2), (2, "MIT", 3)]


def test_related_licenses_are_told_apart():
    templates = Templates(NOTICES, 0.8)
    cc = "This work is licensed under a Creative Commons Attribution{} 4.0 International License."
    gnu = "This program is free software; you can redistribute it and/or modify it under the terms of the GNU{} General Public License" \
          " as published by the Free Software Foundation; either version {} of the License, or (at your option) any later version."
    opening = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the" \
              " following conditions are met:"
    third = "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote" \
            " products derived from this software without specific prior written permission."
    want = {cc.format(""): {"CC-BY-4.0"}, cc.format("-NonCommercial"): {"CC-BY-NC-4.0"}, cc.format("-ShareAlike"): {"CC-BY-SA-4.0"},
            cc.format("-NoDerivatives"): {"CC-BY-ND-4.0"}, cc.format("").replace("4.0", "3.0"): set(),
            gnu.format("", 2): {"GPL-2.0"}, gnu.format("", 3): {"GPL-3.0"}, gnu.format(" Lesser", 3): {"LGPL-3.0"},
            gnu.format(" Affero", 3): {"AGPL-3.0"}, opening: {"BSD-2-Clause"}, f"{opening}\n{third}": {"BSD-3-Clause"}}
    for notice, names in want.items():
        for text in (notice, f"Some words before.\n\n{notice}\n\nmore", f"// Tool for lists of words, written by many. {notice} Then it goes on."):
            assert set(templates.scan(text)) == names, text


def test_license_notices(spark):
    rows = [(1, "Text.\nLICENSED under the\nApache License, version 2.0\n\nmore"), (2, "released under the mit license"), (3, None), (4, ""),
            (5, "The license of this word is not under discussion."), (None, "All rights reserved."), (2, "released under the mit license")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id int, text string, license string")
    got = sorted((str(r.doc_id), r.license, r.line) for r in scan_licenses(docs).collect())
    assert got == [("1", "Apache-2.0", 0), ("2", "MIT", 0), ("2", "MIT", 0), ("None", "proprietary", 0)]
    assert scan_licenses(docs.limit(0)).collect() == []


def test_addresses_follow_rules_then_the_tree(spark):
    fixed = {"http://A.Example.org/en/12?x": ("a.example.org", "/en/12", "example.org/en/1", "block"),
             "https://example.org/en/2#t": ("example.org", "/en/2", "org/", "allow"),
             "http://x.com/de/1": ("x.com", "/de/1", "com/de/", "block"), "http://notcom/de/": ("notcom", "/de/", None, "allow"),
             "no scheme": ("", "", None, "allow"), None: ("", "", None, "allow"), "": ("", "", None, "allow")}
    bad = [f"http://bad.com/de/{i}" for i in range(80)] + ["http://bad.com/other"]
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate([*fixed, *bad])], "page_id int, url string, host string")
    got = {r.page_id: r for r in judge_urls(pages).collect()}
    assert len(got) == len(fixed) + len(bad)
    for i, want in enumerate(fixed.values()):
        assert (got[i].host, got[i].path, got[i].rule, got[i].verdict) == want
    assert got[len(got) - 1].rule is None and got[len(got) - 1].verdict == "block"
    assert judge_urls(pages.limit(0)).collect() == []


def test_deep_and_rare_branches_are_found(spark):
    rules = (("com", "/", "allow"), ("com", "/a/b/c/d/bad/", "block"), ("com", "/rare/", "block"))
    good = [f"http://x.com/a/b/c/d/{w}/{i}" for w in ("good", "fine") for i in range(900)]
    bad = [f"http://x.com/a/b/c/d/bad/{i}" for i in range(60)] + [f"http://x.com/rare/{i}" for i in range(25)]
    labels = spark.createDataFrame([(u,) for u in good + bad], "url string")
    parts = labels.select(F.lit("x.com").alias("host"), F.split(F.regexp_extract("url", "x.com/(.*)/", 1), "/").alias("segments"),
                          (F.col("url").contains("/bad/") | F.col("url").contains("/rare/")).cast("long").alias("blocked"))
    paths = parts.groupBy("host", "segments").agg(F.count("*").alias("n"), F.count("*").alias("labelled"), F.sum("blocked").alias("blocked"))
    shares = {"/".join(r.segments): r.share for r in path_tree(paths).collect()}
    assert shares["a/b/c/d/bad"] > 0.8 and shares["rare"] > 0.7 and max(shares["a/b/c/d/good"], shares["a/b/c/d/fine"]) < 0.1
    long = spark.createDataFrame([(1, "http://x.com/" + "a/" * 3000), (2, "http://x.com/a/b/c/d/bad/1")], "page_id int, url string")
    assert {r.page_id: r.verdict for r in judge_urls(long, rules=rules).collect()} == {1: "allow", 2: "block"}


def test_languages_use_text_markup_and_host(spark):
    rnd = random.Random(8)
    north, south = [w + "ck" for w in WORDS], [w + "io" for w in WORDS]
    texts = spark.createDataFrame([(i, " ".join(rnd.choices(south if i % 2 else north, k=60)), ["aa", "bb"][i % 2]) for i in range(60)],
                                  "doc_id int, text string, lang string")

    def page(words, lang):
        return f"<html lang='{lang}'><script>{' '.join(north)}</script><p>{' '.join(rnd.choices(words, k=50))}</p></html>"

    rows = [(i, page(north, "aa"), "http://n.aa/x") for i in range(20)] + [(100 + i, page(south, "bb"), "http://s.bb/x") for i in range(20)]
    rows += [(200, page(south, "aa"), "http://s.bb/y"), (201, "", "http://s.bb/z"), (202, None, None), (203, "<html lang='aa'></html>", "http://n.aa/")]
    got = {r.page_id: r for r in identify_languages(spark.createDataFrame(rows, "page_id int, html string, url string"), texts).collect()}
    assert len(got) == len(rows)
    assert all(got[i].lang == "aa" and got[100 + i].lang == "bb" for i in range(20))
    assert (got[200].lang, got[201].lang, got[203].lang) == ("bb", "bb", "aa") and got[202].host == ""
    none = identify_languages(spark.createDataFrame(rows, "page_id int, html string, url string"), texts.filter(F.lit(False)))
    assert none.select("lang").distinct().collect()[0].lang is None
