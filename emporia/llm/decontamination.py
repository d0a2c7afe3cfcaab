"""Find benchmark passages inside documents by winnowing.

Of every run of ``window`` words, the smallest hash of its shorter word groups
is kept as a fingerprint. The choice depends on the run alone, so a document
that repeats ``window`` words of a benchmark item keeps the same fingerprint
there as the item does. Fingerprints are joined, and each match is extended
word by word in both directions to see how much the two texts really share.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporia.llm.storage import stored
from emporia.llm.words import ALPHANUMERIC, Words, runs, shingle_hashes, split_words, winnow

WINDOW_WORDS = 10
_FILTER_BITS = 24  # the filter of benchmark hashes takes 2 MB whatever their number

_PRINTS = ("array<struct<hash: long, at: int, size: int, gram: string, "
           "before: array<string>, after: array<string>>>")
_ARROW_PRINTS = pa.list_(pa.struct([
    ("hash", pa.int64()), ("at", pa.int32()), ("size", pa.int32()), ("gram", pa.string()),
    ("before", pa.list_(pa.string())), ("after", pa.list_(pa.string()))]))


def _prints_at(words: Words, hashes: np.ndarray, at: np.ndarray, size: int, reach: int,
               out: list[list[dict]]) -> None:
    """Add the fingerprints at the given words, with up to ``reach`` words on both sides."""
    for i in at.tolist():
        text = int(words.text[i])
        low, high = int(words.first[text]), int(words.first[text + 1])
        out[text].append({
            "hash": int(hashes[i].view(np.int64)), "at": i - low, "size": size,
            "gram": " ".join(map(words.word, range(i, i + size))),
            "before": [words.word(j) for j in range(i - 1, max(low, i - reach) - 1, -1)],
            "after": [words.word(j) for j in range(i + size, min(high, i + size + reach))]})


def _fingerprints(texts: pa.Array, window: int, short: list[int],
                  known: np.ndarray | None) -> Iterator[tuple[int, list[dict]]]:
    """Word count and fingerprints of each text.

    ``short`` are lengths of which every word group is taken. With ``known``, a
    bit field of hashes, only fingerprints that may be among them are given.
    """
    size = (window + 1) // 2
    for a, b in runs(texts):
        words = split_words(texts[a:b], ALPHANUMERIC, lower=True)
        hashes, out = words.hashes(), [[] for _ in range(a, b)]

        def wanted(grams: np.ndarray) -> np.ndarray | bool:
            if known is None:
                return True
            bit = grams & np.uint64((1 << _FILTER_BITS) - 1)
            return known[(bit >> np.uint64(6)).astype(np.int64)] >> (bit & np.uint64(63)) & np.uint64(1) == 1

        if len(hashes) >= window:
            grams = shingle_hashes(hashes, size)
            whole = words.text[:len(hashes) - window + 1] == words.text[window - 1:]
            chosen = winnow(grams, whole, window - size + 1) & wanted(grams)
            chosen &= words.text[:len(grams)] == words.text[size - 1:]
            _prints_at(words, grams, np.flatnonzero(chosen), size, window - size, out)
        for n in short:
            grams = shingle_hashes(hashes, n)
            chosen = (words.text[:len(grams)] == words.text[n - 1:]) & wanted(grams)
            _prints_at(words, grams, np.flatnonzero(chosen), n, 0, out)
        yield from zip(np.diff(words.first).tolist(), out)


def _item_prints(window: int):
    def prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for i in range(len(batch)):
                text = batch["text"][i:i + 1]
                n = len(split_words(text, ALPHANUMERIC).starts)
                rows += _fingerprints(text, window if n >= window else n + 1,
                                      [n] if 0 < n < window else [], None) if n else [(0, [])]
            yield pa.record_batch({
                "item_id": batch["item_id"], "n_words": pa.array([n for n, _ in rows], pa.int64()),
                "prints": pa.array([p for _, p in rows], _ARROW_PRINTS)})
    return prints


def _document_prints(window: int, short: list[int], known: np.ndarray):
    def prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = list(_fingerprints(batch["text"], window, short, known))
            yield pa.record_batch({
                "doc_id": batch["doc_id"], "n_words": pa.array([n for n, _ in rows], pa.int64()),
                "prints": pa.array([p for _, p in rows], _ARROW_PRINTS)})
    return prints


def _bit_field(hashes: DataFrame) -> np.ndarray:
    """A bit per hash value modulo the filter's size: at most 2^18 rows of 64 bits."""
    bit = F.col("hash").bitwiseAND(F.lit((1 << _FILTER_BITS) - 1))
    rows = hashes.groupBy(F.shiftright(bit, 6).alias("at")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, int(hash & 63))")).alias("bits")).collect()
    field = np.zeros(1 << (_FILTER_BITS - 6), dtype=np.int64)
    for at, bits in rows:
        field[at] = bits
    return field.view(np.uint64)


def _shared(a: str, b: str) -> Column:
    """How many words two lists have in common from their start."""
    same = F.zip_with(a, b, lambda x, y: x.eqNullSafe(y))
    return F.coalesce(F.nullif(F.array_position(same, F.lit(False)), F.lit(0)) - 1, F.size(a))


def contamination(documents: DataFrame, benchmark: DataFrame,
                  window: int = WINDOW_WORDS) -> DataFrame:
    """Per document, how many of its words stand in passages of benchmark items.

    Words are runs of letters and digits in small letters. A passage is
    ``window`` words in a row of one item, or a whole item of fewer words.
    Returns one row per row of ``documents`` (doc_id, text): doc_id, n_words,
    n_hit (words inside any passage) and item_ids (sorted strings of the items
    found). Null and empty texts and items have no words and match nothing; an
    item without an id hits words but is not listed. Rows that share a doc_id
    share their hits.
    """
    items = stored(benchmark.select("item_id", F.col("text").cast("binary").alias("text"))
                   .mapInArrow(_item_prints(window), f"{_id_type(benchmark, 'item_id')}, "
                               f"n_words long, prints {_PRINTS}"), "benchmark-prints")
    prints = items.select("item_id", "n_words", F.inline("prints"))
    # at most window - 1 different lengths
    short = [r[0] for r in items.where(F.col("n_words").between(1, window - 1))
             .select(F.col("n_words").cast("int")).distinct().collect()]
    known = _bit_field(prints)
    texts = stored(documents.select("doc_id", F.col("text").cast("binary").alias("text"))
                   .mapInArrow(_document_prints(window, sorted(short), known),
                               f"{_id_type(documents, 'doc_id')}, n_words long, prints {_PRINTS}"),
                   "document-prints")
    item = prints.select("item_id", "hash", "gram", F.least("n_words", F.lit(window)).alias("need"),
                         F.col("before").alias("item_before"), F.col("after").alias("item_after"))
    start = F.col("at") - _shared("before", "item_before")
    end = F.col("at") + F.col("size") + _shared("after", "item_after")
    hits = texts.select("doc_id", F.inline("prints")).join(item, ["hash", "gram"]) \
        .select("doc_id", "item_id", "need", start.alias("start"), end.alias("end")) \
        .where("end - start >= need").select("doc_id", "item_id", "start", "end").distinct()
    hits = stored(hits, "benchmark-hits")
    words = hits.select("doc_id", "start", "end").distinct() \
        .select("doc_id", F.explode(F.sequence("start", F.col("end") - 1)).alias("word")) \
        .distinct().groupBy("doc_id").agg(F.count("*").alias("n_hit"))
    found = hits.groupBy("doc_id").agg(
        F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("item_ids"))
    hit = words.join(found, words.doc_id.eqNullSafe(found.doc_id)).select(
        words.doc_id.alias("hit_id"), "n_hit", "item_ids")
    return texts.join(hit, F.col("doc_id").eqNullSafe(F.col("hit_id")), "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"))


def _id_type(df: DataFrame, column: str) -> str:
    return f"{column} {df.schema[column].dataType.simpleString()}"


def without_benchmark(documents: DataFrame, benchmark: DataFrame,
                      window: int = WINDOW_WORDS) -> DataFrame:
    """``documents`` without those that contain a passage of ``benchmark``."""
    hit = contamination(documents, benchmark, window).where("n_hit > 0").select(
        F.col("doc_id").alias("hit_id")).distinct()
    return documents.join(hit, documents["doc_id"].eqNullSafe(hit["hit_id"]), "left_anti")
