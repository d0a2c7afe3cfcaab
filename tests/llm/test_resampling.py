"""Importance resampling against a plain count of all features, on texts made up for the test."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash

from emporia.llm import resampling
from emporia.llm.resampling import Strings, intern, resample

_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_SMALL = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def _grams(text: str | None, size: int) -> list[bytes]:
    words = _WORD.findall((text or "").translate(_SMALL))
    return [" ".join(words[i:i + n]).encode() for n in range(1, size + 1) for i in range(len(words) - n + 1)]


def test_hashes_are_xxh64_and_equal_strings_share_a_slot():
    rng = random.Random(3)
    words = [bytes(rng.choices(b"ab\x00\xff", k=rng.choice([0, 1, 3, 4, 7, 8, 9, 15, 16, 31, 32, 70])))
             for _ in range(2000)]
    lengths = np.array([len(w) for w in words])
    strings = Strings(np.frombuffer(b"".join(words), np.uint8), np.cumsum(lengths) - lengths, lengths)
    assert strings.hashes().tolist() == [xxhash.xxh64_intdigest(w) for w in words]
    first, slot = intern(strings)
    assert [words[first[s]] for s in slot] == words and len(first) == len(set(words))


def test_slots_follow_the_bytes_even_if_all_hashes_are_equal(monkeypatch):
    monkeypatch.setattr(Strings, "hashes", lambda self: np.zeros(len(self.starts), np.uint64))
    strings = Strings(np.frombuffer(b"abcabcab", np.uint8), np.array([0, 3, 1, 6, 4]), np.array([2, 2, 2, 2, 1]))
    first, slot = intern(strings)
    assert slot[0] == slot[1] == slot[3] and len(first) == 3


@pytest.mark.parametrize("size", [1, 3])
def test_draw_equals_a_plain_one(spark, monkeypatch, size):
    monkeypatch.setattr(resampling, "_WORDS_AT_ONCE", 50)  # so that texts are cut into blocks
    rng = random.Random(4)
    words = ["Alpha", "beta", "É", "日本", "x1", "the", "a-b", "w" * 40]
    texts = [" ".join(rng.choices(words, k=rng.randrange(60))) for _ in range(300)]
    rows = [(i, t, 1) for i, t in enumerate(texts + [None, "", "-- !", "the " * 5000])]
    target = ["alpha beta alpha", None, "日本 x1"]
    documents = spark.createDataFrame(rows, "doc_id long, text string, score int").repartition(5)
    got = resample(documents, spark.createDataFrame([(t,) for t in target], "text string"), size=size,
                   buckets=50, min_words=20, percent=10)
    corpus, wanted = (Counter(zlib.crc32(g) % 50 for t in some for g in _grams(t, size))
                      for some in ([t for _, t, _ in rows], target))
    every, all_wanted = corpus.total(), wanted.total()
    gain = [math.floor(1000 * math.log((wanted[b] + 1) * (every + 50) / ((corpus[b] + 1) * (all_wanted + 50))))
            for b in range(50)]
    want = {}
    for i, text, _ in rows:
        grams = _grams(text, size)
        weight = sum(gain[zlib.crc32(g) % 50] for g in grams) // max(1, len(grams))
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        noise = math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
        want[i] = [len(_grams(text, 1)), len(grams), weight, weight + noise, None]
    chosen = sorted((i for i in want if want[i][0] >= 20), key=lambda i: (-want[i][3], i))
    for rank, i in enumerate(chosen[:len(chosen) // 10], 1):
        want[i][4] = rank
    assert {r[0]: list(r[1:]) for r in got.collect()} == want


def test_odd_rows(spark):
    schema = "doc_id long, text string"
    target = spark.createDataFrame([("b",)], "text string")
    rows = [(None, "a " * 30), (7, "a " * 30), (7, "b " * 30), (7, "b " * 30)]
    got = resample(spark.createDataFrame(rows, schema), target, percent=100).collect()
    assert [r["rank"] for r in got if r.doc_id is None] == [None]
    assert sorted(r["rank"] for r in got if r.doc_id) == [1, 2, 3]
    assert resample(spark.createDataFrame([], schema), target).count() == 0
