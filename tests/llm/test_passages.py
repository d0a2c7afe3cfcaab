"""Benchmark passages and repeated passages against plain searches, on made-up texts."""

from __future__ import annotations

import random
import re

from emporia.llm.decontamination import contamination, without_benchmark
from emporia.llm.repeats import without_repeats

WORD = re.compile(r"[0-9a-z\x80-\U0010FFFF]+")


def made_up_texts(n: int, seed: int) -> list[str | None]:
    """Texts that share passages, with very frequent words, odd spacing and one long text."""
    rng = random.Random(seed)
    words = ["the", "of", "é", "Über"] + [f"w{i}" for i in range(40)]
    shared = [" ".join(rng.choices(words, k=30)) for _ in range(5)]
    texts = [" ".join([*rng.choices(words, k=rng.randrange(25)), rng.choice(shared), "\n\t",
                       *rng.choices(words, k=9)]) for _ in range(n)]
    return [*texts, None, "", "  ", "the", "a " * 70, texts[0], " ".join(texts)]


def test_contamination_matches_plain_search(spark):
    docs = list(enumerate(made_up_texts(25, 1)))
    items = [(i, t[:120] if t else t) for i, t in enumerate(made_up_texts(6, 1))][:-1]
    items += [(90, "the, of"), (91, "!?"), (92, "w1"), (92, "of w2 w3"), (None, "w5 w6")]
    windows: dict[tuple, set] = {}
    for i, t in items:
        w = WORD.findall((t or "").lower())
        n = min(10, len(w))
        for k in range(len(w) - n + 1 if w else 0):
            windows.setdefault(tuple(w[k:k + n]), set()).add(i)
    df = spark.createDataFrame([(i, t, 0) for i, t in docs], "doc_id long, text string, hit_id int")
    bench = spark.createDataFrame(items, "item_id long, text string")
    got = {r.doc_id: r for r in contamination(df, bench).collect()}
    clean = set()
    for i, t in docs:
        w, hit, found = WORD.findall((t or "").lower()), set(), set()
        for n in range(1, 11):
            for k in range(len(w) - n + 1):
                if tuple(w[k:k + n]) in windows:
                    hit.update(range(k, k + n))
                    found |= windows[tuple(w[k:k + n])]
        assert (got[i].n_words, got[i].n_hit) == (len(w), len(hit))
        assert got[i].item_ids == sorted(str(x) for x in found if x is not None)
        clean |= set() if hit else {i}
    kept = without_benchmark(df, bench)
    assert kept.columns == df.columns and {r.doc_id for r in kept.collect()} == clean
    assert contamination(df, bench.limit(0)).where("n_hit > 0").count() == 0
    assert contamination(df.limit(0), bench).count() == 0


def test_repeats_match_plain_search(spark):
    docs = list(enumerate(made_up_texts(25, 2)))
    rows = spark.createDataFrame([*((i, t, 1) for i, t in docs), (None, docs[0][1], 1)],
                                 "doc_id long, text string, start int")
    got = {r.doc_id: r for r in without_repeats(rows).collect()}
    seen = set()
    for i, t in docs:
        w, cut = (t or "").split(), set()
        for k in range(len(w) - 19):
            if tuple(w[k:k + 20]) in seen:
                cut.update(range(k, k + 20))
            seen.add(tuple(w[k:k + 20]))
        left = " ".join(x for k, x in enumerate(w) if k not in cut)
        assert (got[i].n_words, got[i].n_removed, got[i].text) == (len(w), len(cut), left)
    assert got[None].n_removed == 0
    assert without_repeats(rows.limit(0)).count() == 0
