"""Draw documents that look like a target text collection, by importance resampling.

Every run of a few words is a feature, counted in hashed buckets for the whole
corpus and for the target. A bucket's gain is how much likelier the target is
to hold its features than the corpus. A document's weight is the mean gain of
its features. With Gumbel noise added, taking the highest scores draws documents without
replacement, with chances that grow with their weights.

Each batch of texts is interned first: a hash table in numpy arrays gives equal features one slot, so that a
feature's bucket is worked out once a batch, and all its occurrences fetch their gains by slot number.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emporia.llm.storage import send_small_batches, stored
from emporia.llm.words import ALPHANUMERIC, Words, runs, split_words

BUCKETS = 10_000
FEATURE_WORDS = 1
MIN_WORDS = 20
PERCENT = 10
SEED = 2024
_WORDS_AT_ONCE = 1 << 19  # bounds memory for very long texts

_P1, _P2, _P3, _P4, _P5 = (np.uint64(p) for p in (
    0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63,
    0x27D4EB2F165667C5))  # the primes of XXH64


def _turn(x: np.ndarray, by: int) -> np.ndarray:
    return (x << np.uint64(by)) | (x >> np.uint64(64 - by))


class Strings:
    """Byte strings that lie in one buffer, by start and length, read eight bytes at a time."""

    def __init__(self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray):
        self.data = np.r_[data, np.zeros(8, dtype=np.uint8)]
        self.starts, self.lengths = starts, lengths
        self._lanes = np.lib.stride_tricks.as_strided(  # the eight bytes from every position on
            self.data[:8].view("<u8"), (len(data) + 1,), (1,), writeable=False)

    def lane(self, which: np.ndarray, at: int) -> np.ndarray:
        """Bytes ``at`` to ``at + 8`` of the chosen strings as numbers, zero past their ends."""
        left = np.clip(self.lengths[which] - at, 0, 8).astype(np.uint64)
        start = np.minimum(self.starts[which] + at, len(self._lanes) - 1)
        spare = np.uint64(64) - left * np.uint64(8)
        cut = np.minimum(spare, np.uint64(63))
        return np.where(left > 0, self._lanes[start] << cut >> cut, np.uint64(0))

    def hashes(self) -> np.ndarray:
        """XXH64 of every string: those under 32 bytes together by length, longer ones singly."""
        out = np.empty(len(self.starts), dtype=np.uint64)
        order = np.argsort(self.lengths, kind="stable")
        borders = np.flatnonzero(np.diff(self.lengths[order])) + 1
        for same in np.split(order, borders) if len(order) else []:
            length = int(self.lengths[same[0]])
            if length < 32:
                out[same] = self._short_hashes(same, length)
            else:
                view = self.data.data
                out[same] = [xxhash.xxh64_intdigest(view[s:s + length])
                             for s in self.starts[same].tolist()]
        return out

    def _short_hashes(self, same: np.ndarray, length: int) -> np.ndarray:
        h = np.full(len(same), _P5 + np.uint64(length))
        at = 0
        while at + 8 <= length:
            h = _turn(h ^ _turn(self.lane(same, at) * _P2, 31) * _P1, 27) * _P1 + _P4
            at += 8
        if at < length:
            rest = self.lane(same, at)
            if at + 4 <= length:
                h = _turn(h ^ (rest & np.uint64(0xFFFFFFFF)) * _P1, 23) * _P2 + _P3
                rest, at = rest >> np.uint64(32), at + 4
            while at < length:
                h = _turn(h ^ (rest & np.uint64(0xFF)) * _P5, 11) * _P1
                rest, at = rest >> np.uint64(8), at + 1
        h = (h ^ (h >> np.uint64(33))) * _P2
        h = (h ^ (h >> np.uint64(29))) * _P3
        return h ^ (h >> np.uint64(32))

    def equal(self, some: np.ndarray, others: np.ndarray) -> np.ndarray:
        """Whether the strings numbered ``some`` have the same bytes as ``others``, one by one."""
        same = self.lengths[some] == self.lengths[others]
        at, open_ = 0, np.flatnonzero(same)
        while len(open_):
            differs = self.lane(some[open_], at) != self.lane(others[open_], at)
            same[open_[differs]] = False
            at += 8
            open_ = open_[~differs & (self.lengths[some[open_]] > at)]
        return same


def intern(strings: Strings) -> tuple[np.ndarray, np.ndarray]:
    """Give equal strings one slot: (first string of each slot, slot of each string).

    An open-addressed table: all strings try the place that their hash names,
    the free places are taken, and strings that meet another one there try the
    next place. Hashes only choose places and spare comparisons; equality is
    settled by the bytes.
    """
    n = len(strings.starts)
    mask = (1 << max(4, (2 * n).bit_length())) - 1
    keys = strings.hashes()
    table = np.full(mask + 1, -1, dtype=np.int64)
    owner = np.empty(n, dtype=np.int64)
    place, waiting = (keys & np.uint64(mask)).astype(np.int64), np.arange(n)
    while len(waiting):
        at = place[waiting]
        free = table[at] < 0
        table[at[free][::-1]] = waiting[free][::-1]  # of several, the first string stays
        found = table[at]
        same = keys[found] == keys[waiting]
        same[same] = strings.equal(found[same], waiting[same])
        owner[waiting[same]] = found[same]
        waiting = waiting[~same]
        place[waiting] = (place[waiting] + 1) & mask
    first, slot = np.unique(owner, return_inverse=True)
    return first, slot


def _features(words: Words, size: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Runs of 1 to ``size`` words: (text of each, slot of each, crc32 of each slot), in blocks."""
    for at in range(0, len(words.starts), _WORDS_AT_ONCE):
        end = min(at + _WORDS_AT_ONCE, len(words.starts))
        block = slice(at, min(end + size - 1, len(words.starts)))
        lengths = (words.ends - words.starts)[block]
        starts = np.cumsum(lengths + 1) - lengths - 1  # words joined by one space
        joined = np.full(int((lengths + 1).sum()), 0x20, dtype=np.uint8)
        within = np.arange(int(lengths.sum())) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        joined[np.repeat(starts, lengths) + within] = \
            words.data[np.repeat(words.starts[block], lengths) + within]
        text, chosen = words.text[block], []
        for n in range(1, size + 1):
            first = np.arange(max(0, min(end - at, len(starts) - n + 1)))
            first = first[text[first] == text[first + n - 1]]
            chosen.append((first, starts[first + n - 1] + lengths[first + n - 1] - starts[first]))
        first, length = (np.concatenate(c) for c in zip(*chosen))
        strings = Strings(joined, starts[first], length)
        distinct, slot = intern(strings)
        view = joined.data
        crcs = np.array([zlib.crc32(view[s:s + n]) for s, n in zip(
            strings.starts[distinct].tolist(), length[distinct].tolist())], dtype=np.int64)
        yield text[first], slot, crcs


def _batch_words(texts: pa.Array) -> Iterator[tuple[int, int, Words]]:
    for start, end in runs(texts):
        yield start, end, split_words(texts[start:end], ALPHANUMERIC, lower=True)


def bucket_counts(texts: DataFrame, size: int = FEATURE_WORDS, buckets: int = BUCKETS) -> DataFrame:
    """How many features of all ``texts`` (column text) fall in each bucket: bucket, n."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for _, _, words in _batch_words(batch.column(0)):
                for _, slot, crcs in _features(words, size):
                    np.add.at(total, crcs % buckets, np.bincount(slot, minlength=len(crcs)))
        used = np.flatnonzero(total)
        yield pa.record_batch([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    return texts.select(F.col("text").cast("binary")).mapInArrow(count, "bucket long, n long") \
        .groupBy("bucket").agg(F.sum("n").alias("n"))


def bucket_gains(corpus: DataFrame, target: DataFrame, size: int = FEATURE_WORDS,
                 buckets: int = BUCKETS) -> np.ndarray:
    """A thousand times the log of how much likelier the target is to use each bucket.

    One is added to every count, so that a bucket which only one side uses has
    a finite gain. Only one number per bucket reaches the driver.
    """
    counts = np.zeros((2, buckets))
    for side, texts in enumerate((corpus, target)):
        for bucket, n in bucket_counts(texts, size, buckets).collect():
            counts[side, bucket] = n
    (s, t), (all_s, all_t) = counts, counts.sum(axis=1)
    return np.floor(1000 * np.log((t + 1) * (all_s + buckets) / ((s + 1) * (all_t + buckets)))) \
        .astype(np.int64)


def _weights(gains: np.ndarray, size: int):
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = np.zeros((3, len(batch)), dtype=np.int64)
            for start, end, words in _batch_words(batch.column(1)):
                n_words, n_features, total = columns[:, start:end]
                n_words += np.diff(words.first)
                for text, slot, crcs in _features(words, size):
                    gain = gains[crcs % len(gains)][slot]
                    n_features += np.bincount(text, minlength=end - start)
                    total += np.bincount(text, gain, end - start).astype(np.int64)
            n_words, n_features, total = columns
            weight = total // np.maximum(n_features, 1)
            yield pa.record_batch([batch.column(0), *map(pa.array, (n_words, n_features, weight))],
                                  ["doc_id", "n_words", "n_features", "weight"])
    return weigh


def _gumbel(doc_id: Column, seed: int) -> Column:
    """Noise that depends on the seed and the document's id only, a thousand times Gumbel's."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), doc_id.cast("string")).cast("binary"), 256)
    chance = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(chance)))


def resample(documents: DataFrame, target: DataFrame, percent: int = PERCENT,
             min_words: int = MIN_WORDS, size: int = FEATURE_WORDS, buckets: int = BUCKETS,
             seed: int = SEED) -> DataFrame:
    """Draw ``percent`` of the documents, those like the ``target`` texts more often.

    Features are runs of 1 to ``size`` words. Returns every row of
    ``documents`` (doc_id, text) as doc_id, n_words, n_features, weight, score
    and rank. Only documents of ``min_words`` or more are drawn from; the
    drawn ones have ranks from 1, highest score first, ties to the smaller
    doc_id. The same rows give the same draw.

    A null or empty text has no features and weight 0. A row without doc_id
    has no score and is never drawn. Rows that share a doc_id share their
    noise and are drawn each by its own weight. Other columns are not read.
    """
    send_small_batches(documents.sparkSession)
    documents = documents.select("doc_id", F.col("text").cast("binary").alias("text"))
    gains = bucket_gains(documents, target, size, buckets)
    kind = documents.schema["doc_id"].dataType.simpleString()
    weighed = documents.mapInArrow(
        _weights(gains, size), f"doc_id {kind}, n_words long, n_features long, weight long")
    scored = stored(weighed.withColumn("score", F.col("weight") + _gumbel(F.col("doc_id"), seed)),
                    "resampling-scores")
    drawn_from = (F.col("n_words") >= min_words) & F.col("score").isNotNull()
    # Scores are whole numbers in a range that gains and noise bound, whatever the number of rows.
    per_score = scored.where(drawn_from).groupBy("score").agg(F.count(F.lit(1)).alias("n"))
    higher = Window.orderBy(F.col("score").desc()).rowsBetween(Window.unboundedPreceding, -1)
    everyone = Window.partitionBy()
    places = per_score.select(
        F.col("score").alias("of"), F.coalesce(F.sum("n").over(higher), F.lit(0)).alias("before"),
        F.floor(F.sum("n").over(everyone) * percent / 100).alias("wanted")) \
        .where("before < wanted")
    place = F.row_number().over(Window.partitionBy("of").orderBy("doc_id", "weight"))
    drawn = scored.join(F.broadcast(places), drawn_from & (F.col("score") == F.col("of")), "left")
    inside = drawn.where("of is not null").withColumn("rank", F.col("before") + place) \
        .withColumn("rank", F.when(F.col("rank") <= F.col("wanted"), F.col("rank")))
    outside = drawn.where("of is null").withColumn("rank", F.lit(None).cast("long"))
    return inside.union(outside).select("doc_id", "n_words", "n_features", "weight", "score", "rank")
