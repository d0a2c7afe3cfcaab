"""Remove passages that stand earlier in the corpus, by seeds and extension.

Every run of ``window`` words is represented by the least hash of its shorter
word groups, its seed. Equal runs have equal seeds, so only runs round a seed
that occurs twice can be repeats; few seeds do, and only those are extended
to whole runs and compared. Repeated runs that overlap make up one passage.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporia.llm.storage import stored
from emporia.llm.words import UNSPACED, pieces, runs, shingle_hashes, sliding, split_words, winnow

WINDOW_WORDS = 20


def _seed_rows(window: int):
    size = (window + 1) // 2

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["doc_id"].to_numpy()
            for a, b in runs(batch["text"]):
                words = split_words(batch["text"][a:b], UNSPACED)
                if len(words.text) < window:
                    continue
                grams = shingle_hashes(words.hashes(), size)
                whole = words.text[:len(words.text) - window + 1] == words.text[window - 1:]
                chosen = np.flatnonzero(winnow(grams, whole, window - size + 1))
                yield pa.record_batch({"seed": grams[chosen].view(np.int64),
                                       "doc_id": ids[a + words.text[chosen]]})
    return rows


def _windows(texts: pa.Array, window: int) -> Iterator[tuple[int, np.ndarray, ...]]:
    """Per run of rows: its first row, then each word window's text, first word, hash and seed."""
    size = (window + 1) // 2
    for a, b in runs(texts):
        words = split_words(texts[a:b], UNSPACED)
        if len(words.text) < window:
            continue
        hashes = words.hashes()
        seeds = sliding(shingle_hashes(hashes, size), window - size + 1)
        whole = np.flatnonzero(words.text[:len(seeds)] == words.text[window - 1:])
        text = words.text[whole]
        yield a, text, whole - words.first[text], shingle_hashes(hashes, window)[whole], seeds[whole]


def _window_rows(window: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["doc_id"].to_numpy()
            seeds = np.unique(batch["seeds"].flatten().to_numpy()).view(np.uint64)
            for a, text, start, hashes, seed in _windows(batch["text"], window):
                maybe = np.isin(seed, seeds)
                text, start, hashes, seed = text[maybe], start[maybe], hashes[maybe], seed[maybe]
                order = np.lexsort((start, hashes, text))
                again = np.zeros(len(order), dtype=bool)
                again[order[1:]] = (hashes[order[1:]] == hashes[order[:-1]]) \
                    & (text[order[1:]] == text[order[:-1]])
                yield pa.record_batch({
                    "doc_id": ids[a + text], "start": start.astype(np.int32),
                    "hash": pa.array(hashes.view(np.int64), mask=again),
                    "more": seed.astype(np.uint32).view(np.int32)})
    return rows


def _keep_words(window: int):
    def keep(text: bytes, starts: np.ndarray) -> tuple[int, int, bytes]:
        kept, at, removed = [], 0, 0
        edges = np.unique(starts)
        for piece in pieces(text):
            words = piece.split()
            if len(edges):
                numbers = np.arange(at, at + len(words))
                last = np.searchsorted(edges, numbers, "right") - 1
                stay = (last < 0) | (numbers - edges[last] >= window)
                at, removed = at + len(words), removed + int((~stay).sum())
                words = list(compress(words, stay))
            else:
                at += len(words)
            if words:
                kept.append(b" ".join(words))
        return at, removed, b" ".join(kept)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = [keep(t.as_py() or b"", np.array(s.as_py() or [], dtype=np.int64))
                   for t, s in zip(batch["text"], batch["starts"])]
            yield pa.record_batch({
                "doc_id": batch["doc_id"], "n_words": pa.array([n for n, _, _ in out], pa.int64()),
                "n_removed": pa.array([r for _, r, _ in out], pa.int64()),
                "text": pa.array([t for _, _, t in out], pa.binary())})
    return rows


def without_repeats(documents: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Remove every word inside a run of ``window`` words that also starts earlier.

    Earlier means in a document with a smaller doc_id, or before in the same
    one; all runs are judged on the texts as given. Words end at white space.
    Returns one row per row of ``documents`` (doc_id as long, text): doc_id,
    n_words, n_removed and text, the words left with one space between them. A
    null text has no words. Rows without a doc_id have no place in the order:
    they stay whole and make no other text a repeat. Rows that share a doc_id
    count as one document, so a repeated row does not make itself a repeat.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"),
                             F.col("text").cast("binary").alias("text"))
    named = texts.where("doc_id is not null")
    seeds = stored(named.mapInArrow(_seed_rows(window), "seed long, doc_id long"), "repeat-seeds")
    twice = seeds.groupBy("seed").agg(F.count("*").alias("n")).where("n > 1").select("seed")
    by_document = stored(seeds.join(twice, "seed", "left_semi").groupBy("doc_id")
                         .agg(F.collect_set("seed").alias("seeds")), "repeat-seeds-by-document")
    windows = stored(named.join(by_document, "doc_id").select("doc_id", "text", "seeds").mapInArrow(
        _window_rows(window), "doc_id long, start int, hash long, more int"), "repeat-windows")
    first = windows.where("hash is not null").groupBy("hash", "more").agg(
        F.min("doc_id").alias("first_id"), F.count("*").alias("n")).where("n > 1").drop("n")
    later = windows.join(first, ["hash", "more"]).where("doc_id > first_id") \
        .select("doc_id", "start").union(windows.where("hash is null").select("doc_id", "start"))
    starts = stored(later.groupBy("doc_id").agg(F.collect_list("start").alias("starts")),
                    "repeat-starts")
    return texts.join(starts, "doc_id", "left").select("doc_id", "text", "starts").mapInArrow(
        _keep_words(window), "doc_id long, n_words long, n_removed long, text binary") \
        .withColumn("text", F.col("text").cast("string"))
