"""SimHash groups against a comparison of all pairs, on made-up texts and fingerprints."""

from __future__ import annotations

import random

import xxhash

from emporia.llm.components import connected_components
from emporia.llm.simhash import fingerprint_links, near_duplicates, one_per_group

DOCS = "doc_id long, text string, fp string, n int"  # two columns clash with inner names


def plain_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    runs = [b" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(values: dict[int, int], distance: int) -> dict[int, int]:
    """Least id reachable over links of at most ``distance`` bits."""
    least = {i: i for i in values}
    changed = True
    while changed:
        changed = False
        for i, a in values.items():
            for j, b in values.items():
                if (a ^ b).bit_count() <= distance and least[j] < least[i]:
                    least[i], changed = least[j], True
    return least


def made_up_rows():
    rng = random.Random(3)
    words = [f"w{i}" for i in range(300)]
    base = [" ".join(rng.choices(words, k=400)) for _ in range(4)]
    rows = [(i, base[i % 4]) for i in range(8)]
    for i in range(8, 40):  # near copies with one changed word
        w = base[i % 4].split()
        w[rng.randrange(400)] = "other"
        rows.append((i, "\n".join(w)))
    return rows + [(50, None), (51, ""), (52, " \t"), (53, "One"), (54, "ONE"), (53, "One")]


def test_groups_match_all_pairs(spark):
    rows = made_up_rows()
    df = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], DOCS)
    prints = {i: plain_fingerprint(t) for i, t in rows}
    want = groups(prints, 4)
    got = near_duplicates(df).collect()
    assert len(got) == len(rows)
    for r in got:
        assert (int(r.fingerprint, 16), r.component_id) == (prints[r.doc_id], want[r.doc_id])
    kept = one_per_group(df)
    assert kept.columns == df.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(want.values()))


def test_crowds_are_linked_without_pairs(spark):
    rng = random.Random(5)
    values = set()
    for _ in range(4):
        centre = rng.getrandbits(63)
        for _ in range(30):
            values.add(centre ^ sum(1 << b for b in rng.sample(range(63), rng.randrange(5))))
    ids = {v: v for v in values}
    fps = spark.createDataFrame([(v,) for v in values], "fp long")
    for distance in (3, 4):
        want = groups(ids, distance)
        for paired in (2, 1000):
            found = {r.node: r.component for r in connected_components(
                fingerprint_links(fps, distance, paired), "a", "b").collect()}
            assert {v: found.get(v, v) for v in values} == want


def test_chain_is_one_component_and_empty_input_gives_none(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(7, 7), (None, 1)], "a long, b long")
    found = connected_components(edges, "a", "b").collect()
    assert len(found) == 61 and {r.component for r in found} == {0}
    assert near_duplicates(spark.createDataFrame([], DOCS)).count() == 0
