"""Source mixing against its targets, token files against direct encoding, on made-up texts."""

from __future__ import annotations

import os
import zlib

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from emporia.llm.mixing import mix, mixed
from emporia.llm.perfect_hash import PerfectHash
from emporia.llm.tokens import TokenStore


def test_mix_meets_targets_and_repeats_itself(spark):
    rows = [(i, f"s{i % 3}" if i % 7 else None, "w " * (i % 50), 5) for i in range(600)]
    rows += [(1000, "big", "x " * 9000, 5), (1001, "empty", None, 5), (1001, "empty", None, 5)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, copies int")
    first = mix(docs).cache()
    total = sum((t or "").count(" ") for _, _, t, _ in rows)
    by_source = first.groupBy("source").agg(F.sum("taken").alias("taken"), F.first("target").alias("t"),
                                            F.first("source_size").alias("size")).collect()
    assert abs(sum(r.t for r in by_source) - total) < 1e-3
    for r in by_source:
        assert r.t <= 3 * r.size + 1e-6 and (abs(r.taken - r.t) <= 50 or r.source == "big")
    assert first.where("taken > 3 * size or copies < 0").count() == 0
    assert first.exceptAll(mix(docs.repartition(5))).count() == 0
    out = mixed(docs)
    assert out.columns == docs.columns
    wanted = {(r.doc_id, r.source): r.copies for r in first.collect()}
    assert out.count() == sum(wanted[i, s] for i, s, _, _ in rows)
    assert mix(docs.limit(0)).count() == 0


def test_token_files_equal_direct_encoding(spark, scratch_dir):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ["Hello, World! it's", None, "", "École e\u0301t\u00a0é ß İ", "a <|endoftext|> b", "x " * 3000,
             "# 12 ...", "日本 語"]
    docs = spark.createDataFrame([*((i * 3, t) for i, t in enumerate(texts)), (3, "again"), (None, "no id")],
                                 "doc_id long, text string")
    store = TokenStore.write(docs, f"{scratch_dir}/store", file, 2, text_bytes_per_file=2000)
    got = sorted(store.documents(docs).collect(), key=lambda r: r.start)
    encoder, start = Tokenizer.from_file(file), 0
    want = sorted([(i * 3, t) for i, t in enumerate(texts)] + [(3, "again"), (-1, "no id")],
                  key=lambda r: r[0])
    assert [r.doc_id for r in got] == [None if i < 0 else i for i, _ in want]
    sums = set()
    for _, t in want:
        ids = encoder.encode(t or "", add_special_tokens=False).ids + [2]
        sums.add((len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
    assert {(r.n_tokens, r.ids_crc32) for r in got} == sums
    for r in got:
        assert r.start == start
        start += r.n_tokens
    unknown = spark.createDataFrame([(77,), (3,)], "doc_id long")
    assert {r.doc_id for r in store.documents(unknown).collect()} == {3}
    empty = TokenStore.write(docs.limit(0), f"{scratch_dir}/empty", file, 2)
    assert empty.documents(docs).count() == 0


def test_perfect_hash_numbers_every_key_once():
    keys = np.arange(5000, dtype=np.uint64) ** np.uint64(2)
    assert sorted(PerfectHash.build(keys)(keys)) == list(range(5000))
    assert len(PerfectHash.build(keys[:0])(keys[:0])) == 0
