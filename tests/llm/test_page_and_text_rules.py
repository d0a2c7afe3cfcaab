"""URL rules, quality measures, page texts, licences and toxicity on made-up rows."""

from __future__ import annotations

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from emporia.llm.html_text import visible_text
from emporia.llm.licences import scan_licences, template_table
from emporia.llm.quality import judge_quality
from emporia.llm.toxicity import fit_toxicity, toxicity, without_toxic
from emporia.llm.url_filter import RULES, judge_urls, rule_table


def test_longest_url_rule_wins(spark):
    urls = {"http://A.Example.ORG/es/1?x": ("example.org/es/", "block"), "x://org": (None, "allow"),
            "https://example.org/en/15": ("example.org/en/1", "block"), "x://b.org/": ("org/", "allow"),
            "https://notexample.org/es/": ("org/", "allow"), "x://com/de/": ("com/de/", "block"),
            "x://a.net/de/#:// ": (None, "allow"), None: (None, "allow"), "no url": (None, "allow")}
    pages = spark.createDataFrame([(u, 1) for u in urls for _ in range(2)], "url string, n int")
    got = judge_urls(pages, rule_table(spark, RULES))
    assert got.count() == 2 * len(urls)
    assert {r.url: (r.rule, r.verdict) for r in got.collect()} == urls
    none = judge_urls(pages, rule_table(spark, RULES).limit(0))
    assert none.where("verdict = 'allow' and rule is null").count() == 2 * len(urls)


def test_quality_measures_match_plain_counts(spark):
    rng = random.Random(4)
    texts = [" ".join(rng.choices(["the", "and", "a|b", "x", "é\n", "\n", "- y"], k=rng.randrange(200)))
             for _ in range(40)] + [None, "", " \n ", "a a a a", "x\nx\n x", "word " * 3000]
    got = {r.doc_id: r for r in judge_quality(spark.createDataFrame(
        list(enumerate(texts)), "doc_id int, text string")).collect()}
    for i, t in enumerate(texts):
        w, covered = (t or "").split(), set()
        runs = Counter(zip(w, w[1:], w[2:]))
        for k in range(len(w) - 2):
            if runs[w[k], w[k + 1], w[k + 2]] > 1:
                covered |= {k, k + 1, k + 2}
        lines = [x for x in (t or "").split("\n") if x.strip()]
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(w), sum(map(len, w)), len(covered))
        assert (r.n_symbols, r.n_dup_lines) == (len(re.findall(r"[#*$%&|<>]", t or "")),
                                                len(lines) - len(set(lines)))
        assert r.base_failed == (len(w) < 50 or 2 * len(covered) > len(w))
        assert not (r.kept and r.base_failed)


def test_long_texts_and_other_languages_are_kept(spark):
    rng = random.Random(8)
    prose = " ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(100_001))
    short = prose[:700]
    rows = [(0, "the and " + prose, "en"), (1, short, "pl"), (2, short, "en"), (3, short, "de-AT"),
            (4, short, None), (5, "the and " + short, "EN")]
    texts = spark.createDataFrame(rows, "doc_id int, text string, lang string")
    assert {r.doc_id for r in judge_quality(texts).where("kept").collect()} == {0, 1, 4, 5}
    assert judge_quality(texts.drop("lang")).where("kept").count() == len(rows)


def test_page_layout():
    page = ("<title>no</title><h1>Head</h1>one <b>two<p>three<br>four<ul><li>a<li hidden>b<li>c</ul>"
            "<table><tr><th>Name<th>Qty<tr><td>long name<td>1</table><script>'</p>'</script>&lt;end")
    assert visible_text(page) == (
        "Head\n\none two\n\nthree\nfour\n\n- a\n- c\n\nName       Qty\nlong name  1\n\n<end")
    assert visible_text(None) == visible_text("") == visible_text("<p hidden>x") == ""
    assert visible_text("</td></p><td>x</table> a < b") == "x a < b"


def test_only_hiding_attributes_hide():
    for shown in ('title="A hidden gem"', 'style="overflow: hidden !important"', 'data-x=hidden',
                  'class="nav hidden md:flex"', "alt='display:none'", 'aria-hidden="false"'):
        assert visible_text(f"<a {shown}>x</a>") == "x", shown
    for hiding in ("hidden", 'class=a HIDDEN=""', 'style="color:red; Display : none"', "id=a hidden/",
                   "style='visibility:hidden !important;top:0'", "style=display:none"):
        assert visible_text(f"<a {hiding}>x</a>y") == "y", hiding
    assert visible_text('<ol title="a start=7" start="3"><li>x</ol>') == "3. x"


def test_end_tags_close_the_innermost_element():
    assert visible_text('<div style="display:none"><div>a</div>b</div>c') == "c"
    assert visible_text("<ol><li>a<ol><li>b</li><li>c</li></ol></li><li>d</li></ol>") == (
        "1. a\n   1. b\n   2. c\n2. d")
    assert visible_text("<ul><li>a<ol></li><li>b</li></ol></li></ul>") == "- a\n  1. b"
    assert visible_text("<table><tr><td>a</td><td><table><tr><td>b</td><td>c</td></tr><tr><td>d</td></tr>"
                        "</table></td><td>e</td></tr><tr><td>f</td></tr></table>") == (
        "a  b  c  e\n   d\nf")


def test_licences_come_from_notices_or_the_nearest_folder(spark):
    files = [("a/LICENSE", "Released under the MIT License."), ("a/b/x.py", "code"), ("c/y", None),
             ("a/b/c/LICENSE.txt", "Apache License\nVersion 2.0"), ("a/b/c/d/z", "more"),
             ("a/w", "text\nLicensed under CC BY-NC 4.0.\n"), (None, "x"), ("top", "")]
    got = {r.path: (r.licence, r.origin, r.licence_path) for r in scan_licences(
        spark.createDataFrame(files, "path string, text string"), template_table(spark)).collect()}
    assert got == {
        "a/LICENSE": ("MIT", "licence file", "a/LICENSE"), "a/b/x.py": ("MIT", "folder", "a/LICENSE"),
        "a/b/c/LICENSE.txt": ("Apache-2.0", "licence file", "a/b/c/LICENSE.txt"),
        "a/b/c/d/z": ("Apache-2.0", "folder", "a/b/c/LICENSE.txt"), "c/y": (None, None, None),
        "a/w": ("CC-BY-NC-4.0", "notice", "a/w"), "top": (None, None, None)}


def test_licences_are_told_from_their_neighbours(spark):
    header = ("# This program is free software; you can redistribute it and/or modify\n"
              "# it under the terms of the GNU {}General Public License as published by\n"
              "# the Free Software Foundation; either version {} of the License, or\n"
              "# (at your option) any later version.\nimport os\n")
    notices = {
        "This work is licensed under the GNU General Public License, version 2.": "GPL-2.0",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
        "Licensed under CC BY-SA 4.0.": "CC-BY-SA-4.0", "Licensed under CC BY 4.0.": "CC-BY-4.0",
        "Licensed under CC BY-NC-ND 3.0.": "CC-BY-NC-ND-3.0", "License: CC0 1.0": "CC0-1.0",
        "Licensed under the Mozilla Public License, Version 2.0": "MPL-2.0",
        "Released under the ISC License": "ISC", "Released under the BSD 2-Clause License": "BSD-2-Clause",
        "Released under the BSD 3-clause licence": "BSD-3-Clause", "SPDX-License-Identifier: MIT": "MIT",
        "SPDX-License-Identifier: AGPL-3.0-or-later": "AGPL-3.0", "This is released under the Unlicense": "Unlicense",
        header.format("", 2): "GPL-2.0", header.format("", 3): "GPL-3.0",
        header.format("Lesser ", "2.1"): "LGPL-2.1", header.format("Affero ", 3): "AGPL-3.0",
        "GNU LESSER GENERAL PUBLIC LICENSE\n  Version 3, 29 June 2007\n\nCopyright (C) 2007\n": "LGPL-3.0",
        "Licensed under the Eclipse Public License, Version 2.0": None, "Released under the Foo License": None,
        "This work is licensed under the GNU General Public License, version 9.": None}
    files = spark.createDataFrame([(t, t) for t in notices], "path string, text string") \
        .withColumn("path", F.concat(F.md5("path"), F.lit("/x")))
    got = scan_licences(files, template_table(spark)).join(files, "path").collect()
    assert {r.text: r.licence for r in got} == notices


def test_toxicity_on_held_out_texts(spark):
    rng = random.Random(6)
    words, bad = [f"w{i}" for i in range(400)], ["grobble", "snark", "flub"]  # made-up insults
    rows = []
    for i in range(600):
        text = rng.choices(words, k=rng.randrange(5, 300))
        if i % 4 == 0:
            text[rng.randrange(len(text))] = rng.choice(bad).upper()
        rows.append((i, " ".join(text), "en", int(i % 4 == 0)))
    docs = spark.createDataFrame([*rows, (900, None, None, 0), (901, "", "en", 0)],
                                 "doc_id long, text string, lang string, toxic int")
    model = fit_toxicity(docs, docs.where("doc_id < 400").select("doc_id", "toxic"))
    scored = docs.select("*", toxicity(F.col("text"), model).alias("score")).collect()
    assert all(0 <= r.score <= 1 for r in scored)
    held = [r for r in scored if r.doc_id >= 400]
    assert sum((r.score >= 0.5) == (r.toxic == 1) for r in held) >= 0.95 * len(held)
    assert without_toxic(docs, model).columns == docs.columns
    nothing = fit_toxicity(docs, docs.limit(0).select("doc_id", "toxic"))
    assert without_toxic(docs, nothing).count() == docs.count()


def test_deep_pages_keep_their_text_and_size():
    for piece in ("<div>x", "<ul><li>x", "<table><tr><td>x", "<p>x<table>", "<b>x"):
        text = visible_text(piece * 20_000)
        assert text.count("x") == 20_000 and len(text) < 60 * 20_000, piece


def test_visible_parts_of_hidden_and_drawn_elements():
    assert visible_text("<svg><title>no</title><desc>no</desc><text>a</text><text>b</text></svg>c") == "a\nb\nc"
    inside = '<div style="visibility:hidden">no<b style="color:red; visibility: visible">yes</b>no</div>'
    assert visible_text(inside) == "yes"
    assert visible_text(inside.replace("visibility:hidden", "display:none")) == ""
