"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

A fingerprint sums up a text's word shingles in 64 bits; texts that share most
shingles get fingerprints that differ in few bits. Two fingerprints within the
allowed distance differ in at most half of it in one of their 32-bit halves,
so each half is looked up with every value in a small Hamming ball round it,
and the full distance is checked on what the lookups bring together.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporia.llm.components import connected_components
from emporia.llm.storage import stored
from emporia.llm.words import pieces

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
# Fingerprints that share a lookup value are compared in pairs up to this
# many; beyond it they are tied together without making pairs.
PAIRED_BLOCK = 1000


def _words_joined(text: bytes) -> bytes:
    """The text's words in small letters with one space between them."""
    parts = (b" ".join(piece.lower().split()) for piece in pieces(text))
    return b" ".join(p for p in parts if p)


def _shingle_hashes(text: bytes, words: int) -> Iterator[np.ndarray]:
    joined = _words_joined(text)
    gaps = np.flatnonzero(np.frombuffer(joined, dtype=np.uint8) == 0x20)
    starts, ends = np.r_[0, gaps + 1], np.r_[gaps, len(joined)]
    if len(starts) > words:
        starts, ends = starts[:len(starts) - words + 1], ends[words - 1:]
    else:
        starts, ends = starts[:1], ends[-1:]
    digest = xxhash.xxh64_intdigest
    for i in range(0, len(starts), 1 << 16):
        spans = zip(starts[i:i + (1 << 16)].tolist(), ends[i:i + (1 << 16)].tolist())
        yield np.array([digest(joined[s:e], 42) for s, e in spans], dtype=np.uint64)


def text_fingerprint(text: bytes | None, words: int = SHINGLE_WORDS) -> int:
    """The 64-bit fingerprint of one UTF-8 text, as a signed integer.

    A bit is set if more than half of the shingle hashes have it set. A text
    of fewer words than a shingle is one shingle; without any word it is 0.
    """
    if not text or text.isspace():
        return 0
    ones, count = np.zeros(64, dtype=np.int64), 0
    for hashes in _shingle_hashes(text, words):
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
        count += len(hashes)
    return int(np.packbits(2 * ones > count, bitorder="little").view(np.int64)[0])


def fingerprint(text: Column, words: int = SHINGLE_WORDS) -> Column:
    """The fingerprint of a text column as a long."""
    @F.arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array([text_fingerprint(t.as_py(), words) for t in texts], pa.int64())
    return fingerprints(text.cast("binary"))


def _ball(bits: int, radius: int) -> Column:
    """Every value of ``bits`` bits with at most ``radius`` bits set, as an array."""
    masks = [sum(1 << i for i in chosen) for n in range(radius + 1)
             for chosen in combinations(range(bits), n)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    return F.expr("array(" + ",".join(
        "-9223372036854775808" if m == -(1 << 63) else f"{m}L" for m in signed) + ")")


def _half(fp: Column | str, half: int) -> Column:
    return F.col(fp).bitwiseAND(F.lit(0xFFFFFFFF)) if half else F.shiftrightunsigned(fp, 32)


def _lookups(fps: DataFrame, radii: tuple[int, int]) -> DataFrame:
    """(half, value, fp): the values near each half under which ``fp`` is looked up."""
    return fps.select("fp", F.explode(_ball(32, radii[0])).alias("m")) \
        .select(F.lit(0).alias("half"), _half("fp", 0).bitwiseXOR(F.col("m")).alias("value"), "fp") \
        .union(fps.select("fp", F.explode(_ball(32, radii[1])).alias("m")).select(
            F.lit(1).alias("half"), _half("fp", 1).bitwiseXOR(F.col("m")).alias("value"), "fp"))


def _through_midpoints(fps: DataFrame, max_distance: int) -> DataFrame:
    """Links that tie together all fingerprints within the distance, without pairs.

    Two fingerprints are within the distance if and only if some 64-bit value
    lies within half of it from both. Every fingerprint near such a value is
    linked to the least one among the nearest.
    """
    near, far = max_distance // 2, (max_distance + 1) // 2
    around = fps.select("fp", F.explode(_ball(64, far)).alias("m")).select(
        F.col("fp").bitwiseXOR(F.col("m")).alias("middle"), "fp", F.bit_count("m").alias("d"))
    centres = around.groupBy("middle").agg(
        F.min(F.when(F.col("d") <= near, F.col("fp"))).alias("centre"), F.count("*").alias("n")) \
        .where("n > 1 and centre is not null")
    return around.join(centres, "middle").where("fp != centre").select(
        F.col("fp").alias("a"), F.col("centre").alias("b"))


def fingerprint_links(fps: DataFrame, max_distance: int = MAX_DISTANCE,
                      paired_block: int = PAIRED_BLOCK) -> DataFrame:
    """Links (a, b) that connect all fingerprints within ``max_distance`` bits.

    ``fps`` holds distinct longs in ``fp``. Every link is within the distance.
    Each close pair is linked directly, unless it lies in a crowd of more than
    ``paired_block`` fingerprints round one value: there, links run through the
    crowd's centres, so their number does not grow with the square of its size.
    """
    # a pair is within `first` bits in the high half or within `second` in the low one
    first = max_distance // 2
    second = max_distance - first - 1
    radii = ((first + 1) // 2, (second + 1) // 2 if second > 0 else 0)
    lookups = _lookups(fps, radii)
    keys = ["half", "value"]
    blocks = stored(lookups.groupBy(*keys).agg(
        F.count("*").alias("n"), F.min("fp").alias("a"), F.max("fp").alias("b")).where("n > 1"),
        "simhash-blocks")
    close = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance
    twos = blocks.where("n = 2").where(close).select("a", "b")
    # a table of its own, small enough to broadcast unless very many fingerprints are close
    crowded = stored(blocks.where(F.col("n") > 2).select(*keys, "n"), "simhash-crowded")
    members = stored(lookups.join(crowded, keys), "simhash-members")
    few = members.where(F.col("n") <= paired_block)
    # the lookup value lies between the two halves, which leaves few repeats of a pair
    between = sum(F.bit_count(F.when(F.col("half") == 0, _half(x, 0)).otherwise(_half(x, 1))
                              .bitwiseXOR(F.col("value"))) for x in "ab")
    apart = F.bit_count(F.when(F.col("half") == 0, _half("a", 0).bitwiseXOR(_half("b", 0)))
                        .otherwise(_half("a", 1).bitwiseXOR(_half("b", 1))))
    pairs = few.select(*keys, F.col("fp").alias("a")).join(
        few.select(*keys, F.col("fp").alias("b")), keys) \
        .where((F.col("a") < F.col("b")) & close & (between == apart)).select("a", "b")
    many = members.where(F.col("n") > paired_block).select("fp").distinct()
    return twos.union(pairs).union(_through_midpoints(many, max_distance)).distinct()


def near_duplicates(documents: DataFrame, words: int = SHINGLE_WORDS,
                    max_distance: int = MAX_DISTANCE,
                    paired_block: int = PAIRED_BLOCK) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Returns one row per row of ``documents`` (which has ``doc_id`` and
    ``text``): doc_id, fingerprint (16 hex digits) and component_id, the
    smallest doc_id of the group. A null or blank text has fingerprint zero
    and is linked like any other. Repeated rows stay in their group; a null
    doc_id is never the smallest, unless the group has no other.
    """
    prints = stored(documents.select("doc_id", fingerprint(F.col("text"), words).alias("fp")),
                    "simhash-fingerprints")
    first = prints.groupBy("fp").agg(F.min("doc_id").alias("first_id"))
    first = stored(first, "simhash-first")
    linked = connected_components(fingerprint_links(first.select("fp"), max_distance,
                                                    paired_block), "a", "b") \
        .select(F.col("node").alias("fp"), F.col("component"))
    named = first.join(linked, "fp", "left").withColumn("component", F.coalesce("component", "fp"))
    least = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    groups = named.join(least, "component").select("fp", "component_id")
    return prints.join(groups, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def one_per_group(documents: DataFrame, words: int = SHINGLE_WORDS,
                  max_distance: int = MAX_DISTANCE) -> DataFrame:
    """``documents`` with one document of each near-duplicate group.

    The one with the smallest doc_id stays. Rows that repeat both doc_id and
    text stay once. Rows without a doc_id are kept, as no group can name them.
    """
    spare = near_duplicates(documents, words, max_distance) \
        .where("doc_id != component_id").select("doc_id").distinct()
    return documents.join(spare, "doc_id", "left_anti").dropDuplicates(["doc_id", "text"])
