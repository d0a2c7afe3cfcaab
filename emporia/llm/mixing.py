"""Mix the documents of several sources to target weights by the cube method.

Every document of a source is wanted equally often, say 1.3 times: once for
certain and once more with probability 0.3. Drawing the extra copies one by
one would miss the source's target by chance. The cube method instead moves
the probabilities of a few documents at a time in a direction that keeps the
expected words and documents as they are, until one of them is 0 or 1. The
last dozen documents of a source are settled together, so that its words come
as near to the target as they can.
"""

from __future__ import annotations

import random
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emporia.llm.storage import stored

WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
_UNITS_PER_TASK = 200_000
_LANDING = 12  # documents of a source settled together, out of 2^12 choices
_NEAR = 1e-9
_UNIT = "doc_id {id}, source string, size long, chance double"


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS,
                   max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Share the words of all sources out by weight: adds ``target`` to source, source_size.

    Sources take the weights in turn, in code-point order with null last. No
    target exceeds ``max_repeats`` times the source's words; what a source
    cannot take goes to the others by weight. Reads one row per source.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    table = F.array(*[F.lit(float(w)) for w in weights])
    sources = stored(sizes.withColumn("weight", F.get(table, (turn - 1) % len(weights)))
                     .withColumn("most", (F.col("source_size") * max_repeats).cast("double")),
                     "mix-sources")
    total = float(sources.agg(F.sum("source_size")).first()[0] or 0)
    full, per_weight = -1, 0.0
    while True:  # a source that is full once stays full, so this ends
        at_most = F.col("most") <= F.lit(per_weight) * F.col("weight")
        n, taken, weight = sources.agg(
            F.count_if(at_most), F.sum(F.when(at_most, F.col("most"))),
            F.sum(F.when(~at_most, F.col("weight")))).first()
        if n == full or not weight:
            break
        full, per_weight = n, (total - (taken or 0.0)) / weight
    return sources.select("source", "source_size", F.least(
        "most", F.lit(per_weight) * F.col("weight")).alias("target"))


def _step(units: list[list], rng: random.Random) -> None:
    """Move the chances of three units until one is 0 or 1.

    The way they move leaves expected words and expected documents unchanged.
    """
    a, b, c = (u[2] for u in units)
    way = (b - c, c - a, a - b) if not a == b == c else (1, -1, 0)
    up = min((1 - u[3]) / w if w > 0 else u[3] / -w for u, w in zip(units, way) if w)
    down = min(u[3] / w if w > 0 else (1 - u[3]) / -w for u, w in zip(units, way) if w)
    by = up if rng.random() * (up + down) < down else -down
    for u, w in zip(units, way):
        u[3] += by * w
        u[3] = 0.0 if u[3] < _NEAR else 1.0 if u[3] > 1 - _NEAR else u[3]


def _land(units: list[list]) -> None:
    """Take those units that come nearest to the expected words, then documents."""
    choices = np.arange(1 << len(units))[:, None] >> np.arange(len(units)) & 1
    sizes, chances = (np.array([u[k] for u in units], dtype=float) for k in (2, 3))
    words = np.abs(choices @ sizes - sizes @ chances)
    best = np.lexsort((np.abs(choices.sum(1) - chances.sum()), words))[0]
    for u, x in zip(units, choices[best]):
        u[3] = float(x)


def _flight(last: bool):
    """Decide units that come sorted by source, all but a dozen of each source.

    The last flight settles those as well.
    """
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_, source, rng, schema = [], None, None, None
        for batch in batches:
            done, schema = [], batch.schema
            for unit in map(list, zip(*(c.to_pylist() for c in batch.columns))):
                if rng is None or unit[1] != source:
                    if last and open_:
                        _land(open_)
                    done += open_
                    open_, source = [], unit[1]
                    rng = random.Random(f"{unit[1]}/{unit[0]}")
                if not 0 < unit[3] < 1:
                    done.append(unit)
                    continue
                open_.append(unit)
                if len(open_) > _LANDING:
                    _step(open_[:3], rng)
                    done += [u for u in open_ if not 0 < u[3] < 1]
                    open_ = [u for u in open_ if 0 < u[3] < 1]
            yield _batch(done, schema)
        if open_:
            if last:
                _land(open_)
            yield _batch(open_, schema)
    return rows


def _batch(units: list[list], schema: pa.Schema) -> pa.RecordBatch:
    columns = list(zip(*units)) or [[]] * len(schema)
    return pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def mix(documents: DataFrame, weights: tuple[int, ...] = WEIGHTS,
        max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Choose how often each document is taken, so that sources meet their targets.

    Returns one row per document (doc_id, source, text): doc_id, source, size
    (its words), source_size, target (of its source, in words), copies and
    taken (copies times size). Each source comes within about one document of
    its target, and no document is taken more than ``max_repeats`` times. The
    same rows give the same choice. Null and empty texts have no words; rows
    that share doc_id and source are one document, taken together.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0))
    units = stored(documents.select("doc_id", F.col("source").cast("string").alias("source"),
                                    size.cast("long").alias("size"))
                   .groupBy("doc_id", "source").agg(F.sum("size").alias("size")), "mix-units")
    sizes = units.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sizes, weights, max_repeats) \
        .withColumn("times", F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))) \
        .withColumn("sure", F.floor(F.col("times") + _NEAR)) \
        .withColumn("chance", F.greatest(F.col("times") - F.col("sure"), F.lit(0.0))) \
        .withColumnRenamed("source", "of")
    same = F.col("source").eqNullSafe(F.col("of"))
    targets = stored(targets, "mix-targets")
    tasks = max(1, -(-units.count() // _UNITS_PER_TASK))
    schema = _UNIT.format(id=documents.schema["doc_id"].dataType.simpleString())
    columns = ["doc_id", "source", "size", "chance"]
    moved = stored(units.join(targets, same).select(*columns).repartition(tasks, "doc_id")
                   .sortWithinPartitions("source", "doc_id", "size")
                   .mapInArrow(_flight(last=False), schema), "mix-flight")
    left = (F.col("chance") > 0) & (F.col("chance") < 1)
    landed = moved.where(left).repartition("source").sortWithinPartitions("source", "doc_id", "size") \
        .mapInArrow(_flight(last=True), schema)
    copies = (F.col("sure") + F.col("extra")).cast("long")
    return moved.where(~left).union(landed).withColumnRenamed("chance", "extra") \
        .join(targets, same).select("doc_id", "source", "size", "source_size", "target",
                                    copies.alias("copies"), (copies * F.col("size")).alias("taken"))


def mixed(documents: DataFrame, weights: tuple[int, ...] = WEIGHTS,
          max_repeats: int = MAX_REPEATS) -> DataFrame:
    """``documents`` as the mix takes them: each row as often as chosen, or not at all."""
    chosen = mix(documents, weights, max_repeats).where("copies > 0").select("doc_id", "source", "copies")
    rows = documents.select(F.struct("*").alias("row"))  # keeps their columns apart from the mix's
    same = F.col("row.doc_id").eqNullSafe(F.col("doc_id")) \
        & F.col("row.source").eqNullSafe(F.col("source"))
    copy = F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))
    return rows.join(chosen, same).select("row", copy).select("row.*")
