"""A Merkle manifest of a table: one root digest, and a proof for every row.

Rows are the leaves of one tree per part of the table, and the parts' roots
are the leaves of a tree over them. Whoever holds the root can check any row
with the digests beside its path, without the rest of the table.

Leaves stand in order, and each aligned block of them is worked on by itself:
a level of a block is one string of hex digests, whose fixed-width pieces are
hashed to the next level. The roots of the blocks are the leaves of the next
round, so a part of any size takes few rounds and no task sees more than a
block of it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emporia.llm.storage import stored

FAN_OUT = 2
_HEX = 64  # hex digits of a digest
_BLOCK = 64  # leaves of a block, or the next power of the fan-out below


def _sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def row_digest(*fields: Column | str) -> Column:
    """The digest of a row: of each field's length in bytes, a colon and the field; ``-`` if null.

    With the lengths, no two different rows have the same text to hash.
    """
    texts = [(F.col(f) if isinstance(f, str) else f).cast("string") for f in fields]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
             for t in texts]
    return _sha256(F.concat(*parts))


def _block_depth(fan_out: int) -> int:
    depth = 1
    while fan_out ** (depth + 1) <= _BLOCK:
        depth += 1
    return depth


def with_places(rows: DataFrame, part: str, order: list[str]) -> DataFrame:
    """Number the rows of each part from 0 in the given order, as ``place``.

    Rows are dealt out by ranges of part and order, so a part may be of any
    size. Only the number of rows per task and part is added up.
    """
    ranged = rows.repartitionByRange(part, *order).sortWithinPartitions(part, *order)
    ranged = stored(ranged.withColumn("_id", F.monotonically_increasing_id()), "merkle-order")
    task = F.shiftright("_id", 33)
    earlier = Window.partitionBy("_part").orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranged.groupBy(F.col(part).alias("_part"), task.alias("_task")) \
        .agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_n")) \
        .withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    here = F.col(part).eqNullSafe(F.col("_part")) & (task == F.col("_task"))
    return ranged.join(starts, here) \
        .withColumn("place", F.col("_id") - F.col("_first") + F.col("_before")) \
        .drop("_id", "_part", "_task", "_first", "_n", "_before")


def _next_level(level: Column, fan_out: int) -> Column:
    width = fan_out * _HEX
    runs = F.sequence(F.lit(0), F.ceil(F.length(level) / width).cast("int") - 1)
    return F.array_join(F.transform(runs, lambda i: _sha256(
        F.substring(level, i * width + 1, F.lit(width)))), "")


def _levels(leaves: Column, alone: Column, fan_out: int, depth: int) -> Column:
    """All levels of a block from its leaves up, each as one string.

    A block with others beside it goes up ``depth`` levels, as they do. One
    that is all of its tree ends at its root.
    """
    def up(levels: Column, _: Column) -> Column:
        last = F.element_at(levels, -1)
        return F.when(alone & (F.length(last) == _HEX), levels) \
            .otherwise(F.concat(levels, F.array(_next_level(last, fan_out))))
    return F.aggregate(F.sequence(F.lit(1), F.lit(depth)), F.array(leaves), up)


def _beside(levels: Column, place: Column, fan_out: int) -> Column:
    """For each level below the top, the digests left and right of the node above ``place``."""
    def segments(level: Column, height: Column) -> Column:
        node = F.floor(place / F.pow(F.lit(fan_out), height)).cast("int")
        turn = node % fan_out
        return F.struct(
            F.substring(level, (node - turn) * _HEX + 1, turn * _HEX).alias("left"),
            F.substring(level, (node + 1) * _HEX + 1, (fan_out - 1 - turn) * _HEX).alias("right"))
    return F.transform(F.slice(levels, F.lit(1), F.size(levels) - 1), segments)


def _trees(leaves: DataFrame, part: str, fan_out: int) -> tuple[DataFrame, DataFrame]:
    """Build the tree of every part over ``leaves`` (part, place, leaf, others).

    Returns the leaves with ``siblings``, and each part's root.
    """
    depth = _block_depth(fan_out)
    size = fan_out ** depth
    nodes, rounds, roots = leaves, [], []
    while True:
        # a block is its tree's only one if it is the first and no row of the part lies past it
        members = F.sort_array(F.collect_list(F.struct("place", *[
            c for c in nodes.columns if c not in (part, "place")])))
        blocks = nodes.groupBy(part, F.floor(F.col("place") / size).alias("block")) \
            .agg(members.alias("members"))
        more = blocks.where("block = 1").select(F.col(part).alias("_part"), F.lit(True).alias("_more"))
        blocks = blocks.join(more, F.col(part).eqNullSafe(F.col("_part")), "left") \
            .withColumn("alone", F.col("_more").isNull())
        levels = _levels(F.array_join("members.leaf", ""), F.col("alone"), fan_out, depth)
        blocks = stored(blocks.select(part, "block", "members", "alone", levels.alias("levels")),
                        f"merkle-blocks-{len(rounds)}")
        rounds.append(blocks)
        top = F.element_at("levels", -1)
        roots.append(blocks.where("alone").select(part, top.alias("root")))
        nodes = blocks.where(~F.col("alone")).select(part, F.col("block").alias("place"), top.alias("leaf"))
        if nodes.isEmpty():
            break
    above = None  # siblings of every block's root, from the highest round down
    for blocks in reversed(rounds):
        upper = F.array().cast("array<struct<left:string,right:string>>")
        if above is not None:
            above = above.select(F.col(part).alias("_part"), F.col("place").alias("_block"),
                                 F.col("siblings").alias("_above"))
            blocks = blocks.join(above, F.col(part).eqNullSafe(F.col("_part"))
                                 & (F.col("block") == F.col("_block")), "left")
            upper = F.coalesce("_above", upper)
        nodes = blocks.select(part, "levels", upper.alias("_upper"), F.explode("members").alias("_m"))
        above = nodes.select(part, "_m.*", F.concat(_beside(
            F.col("levels"), (F.col("_m.place") % size).cast("int"), fan_out), "_upper").alias("siblings"))
    every_root = roots[0]
    for more_roots in roots[1:]:
        every_root = every_root.union(more_roots)
    return above, every_root


def manifest(leaves: DataFrame, part: str, key: str, fan_out: int = FAN_OUT) -> DataFrame:
    """The root of a table, with what every row needs to prove that it belongs to it.

    ``leaves`` has a row's part of the table, its key and its digest (``leaf``,
    see ``row_digest``). Leaves of a part stand in order of key, equal keys by
    digest; parts stand in order, null first. Every ``fan_out`` neighbours are
    hashed to one node, the last run with what is left, until one node remains.

    Returns the columns of ``leaves`` with subroot (of the part), root (of all)
    and siblings (the digests left and right of the row's path, from the leaf
    up). Nulls are values like any other, repeated rows are leaves of their
    own, and no rows give no rows. Columns named place, subroot, root or
    siblings are not allowed in ``leaves``.
    """
    rows, subroots = _trees(with_places(leaves, part, [key, "leaf"]), part, fan_out)
    subroots = subroots.select(F.lit(0).alias("all"), F.col(part).alias("_name"),
                               F.col("root").alias("leaf"))
    parts, root = _trees(with_places(subroots, "all", ["_name"]), "all", fan_out)
    parts = parts.join(root, "all").select("_name", F.col("leaf").alias("subroot"), "root",
                                           F.col("siblings").alias("_above"))
    return rows.join(parts, F.col(part).eqNullSafe(F.col("_name"))).select(
        *leaves.columns, "subroot", "root", F.concat("siblings", "_above").alias("siblings"))


def folded_root(leaf: Column | str, siblings: Column | str) -> Column:
    """The root that follows from a row's digest and the siblings of its path.

    It equals the table's root only if the row is as it was.
    """
    leaf = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(siblings, leaf, lambda node, s: _sha256(F.concat(s["left"], node, s["right"])))


def proof_digest(siblings: Column | str) -> Column:
    """One digest over all siblings of a path, from the leaf up, left to right."""
    return _sha256(F.array_join(F.transform(siblings, lambda s: F.concat(s["left"], s["right"])), ""))
