"""The Merkle manifest against a plain recursion over all rows, on rows made up for the test."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from emporia.llm.merkle import folded_root, manifest, proof_digest, row_digest


def _sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _tree(level: list[str], fan_out: int) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root over ``level`` and every leaf's siblings."""
    beside: list[list[tuple[str, str]]] = [[] for _ in level]
    above = list(range(len(level)))
    while len(level) > 1:
        runs = [level[i:i + fan_out] for i in range(0, len(level), fan_out)]
        for leaf, node in enumerate(above):
            run, turn = runs[node // fan_out], node % fan_out
            beside[leaf].append(("".join(run[:turn]), "".join(run[turn + 1:])))
            above[leaf] = node // fan_out
        level = [_sha("".join(run)) for run in runs]
    return level[0], beside


def _digest(*fields) -> str:
    return _sha("".join("-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields))


@pytest.mark.parametrize("fan_out", [2, 3, 100])
def test_manifest_equals_a_plain_recursion(spark, fan_out):
    sizes = {"en": 4200, "de": 65, "": 1, "é": 64, None: 7}
    rows = [(i, part, None if i % 5 == 0 else "x" * (i % 9), "clash")
            for part, n in sizes.items() for i in range(n)]
    rows += [(3, "de", "xxx", "clash"), (None, "de", None, "clash")]  # a repeated row, one without a key
    table = spark.createDataFrame(rows, "id int, part string, text string, block string")
    leaves = table.select("part", "id", row_digest("id", "text").alias("leaf"), "block")
    got = manifest(leaves.repartition(7), "part", "id", fan_out)
    parts = {}
    for i, part, text, _ in rows:
        parts.setdefault(part, []).append((i is not None, i or 0, _digest(i, text)))
    names = sorted(parts, key=lambda p: (p is not None, (p or "").encode()))
    trees = {p: _tree([leaf for *_, leaf in sorted(parts[p])], fan_out) for p in names}
    root, tops = _tree([trees[p][0] for p in names], fan_out)
    want = []
    for p, top in zip(names, tops):
        for (*_, leaf), beside in zip(sorted(parts[p]), trees[p][1]):
            want.append((p or "", leaf, trees[p][0], root, _sha("".join(a + b for a, b in beside + top)), root))
    found = got.select(F.coalesce("part", F.lit("")), "leaf", "subroot", "root", proof_digest("siblings"),
                       folded_root("leaf", "siblings")).collect()
    assert sorted(map(tuple, found)) == sorted(want)


def test_a_changed_row_does_not_lead_to_the_root(spark):
    leaves = spark.range(10).select(F.lit("a").alias("part"), "id", row_digest("id").alias("leaf"))
    other = folded_root(row_digest(F.col("id") + 100), "siblings")
    assert manifest(leaves, "part", "id").where(other == F.col("root")).count() == 0
    assert manifest(leaves.limit(0), "part", "id").count() == 0
    one = manifest(leaves.limit(1), "part", "id").first()
    assert one.leaf == one.subroot == one.root and one.siblings == []
