"""Connected components of a graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporia.llm.storage import stored


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "low"))).first())


def _towards_least(pairs: DataFrame) -> DataFrame:
    """Per ``node`` the least of its ``other`` ends and itself.

    The minimum is found before the shuffle as well, so a hub with a third of
    all edges sends one row per task.
    """
    return pairs.groupBy("node").agg(F.least(F.first("node"), F.min("other")).alias("low"))


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """Return (node, component) for every node of an edge, component = its least node.

    Alternates two steps until nothing changes: each node's larger neighbours
    are tied to its least neighbour, then each node and its smaller neighbours
    are. Every component becomes a star round its least node within a number
    of steps that grows with the logarithm of its size. Loops and repeated
    edges change nothing; an edge with a null end is ignored.
    """
    now = edges.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("low")) \
        .where((F.col(a) != F.col(b))).distinct()
    now = stored(now, "components")
    before, state = None, _state(now)
    while state != before:
        both = now.select("node", F.col("low").alias("other")).union(
            now.select(F.col("low").alias("node"), F.col("node").alias("other")))
        larger = both.where("other > node").join(_towards_least(both), "node") \
            .select(F.col("other").alias("node"), "low").distinct()
        down = larger.select("node", F.col("low").alias("other"))
        least = _towards_least(down)
        smaller = down.join(least, "node").where("other != low") \
            .select(F.col("other").alias("node"), "low")
        now = stored(smaller.union(least.select("node", "low")).distinct(), "components")
        before, state = state, _state(now)
    roots = now.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return now.select("node", F.col("low").alias("component")).union(roots)
