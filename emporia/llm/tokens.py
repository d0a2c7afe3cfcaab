"""Token-id files with keyed access.

A store is a folder with three parts:

* ``ids``: raw files of token ids, texts in ascending doc_id order. A file
  holds its ids back to back (little-endian, 2 bytes each if the vocabulary
  fits, else 4), then the doc_id (8 bytes) and the number of ids (4 bytes) of
  each text, then the number of texts (8 bytes), the bytes per id (1 byte), the
  letters ``ids1`` and a line break.
* ``index``: a minimal perfect hash from doc_id to file and place, in buckets.
  Beside each entry stands a fingerprint of its key, so unknown keys are found
  out.
* ``files``: the number of ids in each file.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window
from tokenizers.pre_tokenizers import ByteLevel

from emporia.llm.perfect_hash import PerfectHash, key_print
from emporia.llm.storage import send_small_batches
from emporia.llm.words import pieces

TEXT_BYTES_PER_FILE = 32 << 20
KEYS_PER_BUCKET = 50_000
_KNOWN_WORDS = 450_000  # kept encodings per Python worker: about 90 MB
_NO_ID = -(1 << 63)  # stands for a null doc_id, and sorts first like it
_END = b"ids1"
_MARKS = frozenset(b".,")
_BYTE_CHARS = ByteLevel(add_prefix_space=False, use_regex=False)  # writes bytes as vocabularies do
_SPACE_CHAR = "Ġ"
_BETWEEN = b"\x01"  # stands between words that are encoded together
_ENTRY = "key long, file int, first long, n_tokens long, ids_crc32 long"


class TextEncoder:
    """Encodes UTF-8 texts as little-endian ids with a Hugging Face tokenizer file.

    With ``by_word``, ids of words are kept and put together again. That needs
    a tokenizer which ignores white space and the case of ASCII letters, so
    that a text's ids are its words' ids in a row.
    """

    def __init__(self, tokenizer_file: str, by_word: bool):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        from tokenizers import Tokenizer, normalizers

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.special = [t.content.encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.width = id_bytes(self.tokenizer.get_vocab_size())
        self.by_word, self.known = by_word, {}
        self.normalize, self.none = self.tokenizer.normalizer, normalizers.Sequence([])
        if by_word:  # words are normalized one by one, and ASCII ones need no work
            self.tokenizer.normalizer = self.none

        self.marks = {m: self._whole(m) for m in (b".", b",")}
        self.between = int.from_bytes(self._whole(_BETWEEN), "little")
        self.model = self.tokenizer.model
        self.packed = [self.pack([i]) for i in range(self.tokenizer.get_vocab_size())]
        samples = ["letters", "straße", "語"]
        self.letters_whole = by_word and list(self._letter_runs(samples)) == [
            self._whole(s.encode()) for s in samples]

    def pack(self, ids) -> bytes:
        return np.array(ids, dtype=f"<u{self.width}").tobytes()

    def _whole(self, text: bytes) -> bytes:
        self.tokenizer.normalizer = self.normalize
        ids = self.tokenizer.encode(text.decode("utf-8", "replace"), add_special_tokens=False).ids
        if self.by_word:
            self.tokenizer.normalizer = self.none
        return self.pack(ids)

    def _learn(self, words: set[bytes]) -> None:
        new = words.difference(self.known)
        if len(self.known) + len(new) > _KNOWN_WORDS:
            self.known.clear()
            new = words
        # a letter and a lone mark never share an id
        marked = [w for w in new if w[-1] in _MARKS and w[-2:-1].isalpha()]
        plain = list(new.difference(marked).union([w[:-1] for w in marked]).difference(self.known))
        for i in range(0, len(plain), 500):
            self._encode_words(plain[i:i + 500])
        for word in marked:
            self.known[word] = self.known[word[:-1]] + self.marks[word[-1:]]

    def _encode_words(self, new: list[bytes]) -> None:
        text = b" ".join(new).decode("utf-8", "replace")
        words = text.split(" ")
        if not text.isascii() and self.normalize:
            if text.split() == words:
                words = self.normalize.normalize_str(text).split(" ")
            else:  # other white space inside words, which normalizing makes a plain space
                words = [self.normalize.normalize_str(w) for w in words]
        if self.letters_whole:
            whole = [w.isalpha() for w in words]
            self.known.update(zip(compress(new, whole), self._letter_runs(list(compress(words, whole)))))
            other = [not w for w in whole]
            new, words = list(compress(new, other)), list(compress(words, other))
        text = f" {_BETWEEN.decode()} ".join(words)
        coded = self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0]
        ids = np.array(coded.ids, dtype=f"<u{self.width}")
        cuts = np.flatnonzero(ids == self.between)
        if len(cuts) != len(new) - 1:  # a word holds the separator itself, or none is left
            self.known.update((w, self._whole(w)) for w in new)
            return
        packed = ids.tobytes()
        starts, ends = np.r_[0, cuts + 1] * self.width, np.r_[cuts, len(ids)] * self.width
        self.known.update(zip(new, map(packed.__getitem__, map(slice, starts.tolist(), ends.tolist()))))

    def _letter_runs(self, words: list[str]) -> Iterator[bytes]:
        """Ids of normalized words of letters only, which no rule splits further: straight from the model."""
        if words:
            tokenize, packed = self.model.tokenize, self.packed
            for word in _BYTE_CHARS.pre_tokenize_str(" ".join(words))[0][0].split(_SPACE_CHAR):
                yield b"".join([packed[t.id] for t in tokenize(word)])

    def __call__(self, text: bytes | None) -> bytes:
        if not text:
            return b""
        if not self.by_word or any(s in text for s in self.special):
            return self._whole(text)
        out = []
        for piece in pieces(text):
            words = piece.lower().split()
            try:
                out.append(b"".join(map(self.known.__getitem__, words)))
            except KeyError:
                self._learn(set(words))
                out.append(b"".join(map(self.known.__getitem__, words)))
        return b"".join(out)


def id_bytes(vocabulary: int) -> int:
    """Bytes per stored id."""
    return 2 if vocabulary <= 1 << 16 else 4


@cache
def _encoder(tokenizer_file: str, by_word: bool) -> TextEncoder:
    return TextEncoder(tokenizer_file, by_word)


def _file_writer(tokenizer_file: str, end_id: int, by_word: bool):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoder(tokenizer_file, by_word)
        end, ids, keys, counts = encode.pack([end_id]), bytearray(), [], []
        for batch in batches:
            keys.append(batch["key"].to_numpy())
            for text in batch["text"]:
                before = len(ids)
                ids += encode(text.as_py()) + end
                counts.append((len(ids) - before) // encode.width)
        if counts:
            ids += np.concatenate(keys).astype("<i8").tobytes() \
                + np.array(counts, dtype="<u4").tobytes() \
                + len(counts).to_bytes(8, "little") + bytes([encode.width]) + _END
            ends = np.array([0, len(ids)], dtype=np.int32)
            file = pa.Array.from_buffers(  # a view, as a copy would double the memory
                pa.binary(), 1, [None, pa.py_buffer(ends), pa.py_buffer(ids)])
            yield pa.record_batch({"value": file})
    return write


def split_file(content: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The keys, id counts and ids of one file."""
    stop = len(content) - 1 - len(_END) - 9
    if content[stop + 9:-1] != _END:
        raise ValueError("not a token-id file")
    n, width = int.from_bytes(content[stop:stop + 8], "little"), content[stop + 8]
    start = stop - 12 * n
    keys = np.frombuffer(content, "<i8", n, start)
    counts = np.frombuffer(content, "<u4", n, start + 8 * n)
    return keys, counts, np.frombuffer(content, f"<u{width}", start // width)


def _read_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    _encoder.cache_clear()  # a worker that has encoded before needs its memory for the files
    for batch in batches:
        for file, content in zip(batch["file"].to_pylist(), batch["content"]):
            keys, counts, ids = split_file(content.as_py())
            first = np.r_[0, np.cumsum(counts, dtype=np.int64)]
            sums = [zlib.crc32(ids[a:b].astype("<u4").tobytes()) for a, b in zip(first, first[1:])]
            yield pa.record_batch({
                "key": keys, "file": pa.array([file] * len(keys), pa.int32()), "first": first[:-1],
                "n_tokens": counts.astype(np.int64), "ids_crc32": pa.array(sums, pa.int64())})


_INDEX = "bucket int, sizes array<long>, bits binary, prints binary, files binary, firsts binary"


def _build_bucket(entries: pa.Table) -> pa.Table:
    keys = entries["key"].to_numpy().view(np.uint64)
    number = PerfectHash.build(keys)
    order = np.argsort(number(keys))
    column = lambda a, kind: pa.array([a[order].astype(kind).tobytes()], pa.binary())
    return pa.table({
        "bucket": entries["bucket"][:1].combine_chunks(),
        "sizes": pa.array([number.sizes], pa.list_(pa.int64())),
        "bits": pa.array([number.bits.tobytes()], pa.binary()),
        "prints": column(key_print(keys), "<u4"), "files": column(entries["file"].to_numpy(), "<i4"),
        "firsts": column(entries["first"].to_numpy(), "<i8")})


def _find_in_bucket(keys: pa.Table, index: pa.Table) -> pa.Table:
    wanted = keys["key"].to_numpy()
    files, firsts, known = np.empty(0, np.int32), np.empty(0, np.int64), np.zeros(len(wanted), bool)
    if len(index) and len(wanted):
        row, k = index.to_pylist()[0], wanted.view(np.uint64)
        at = PerfectHash(row["sizes"], np.frombuffer(row["bits"], np.uint8))(k)
        known = (at >= 0) & (np.frombuffer(row["prints"], "<u4")[at] == key_print(k))
        files = np.frombuffer(row["files"], "<i4")[at[known]]
        firsts = np.frombuffer(row["firsts"], "<i8")[at[known]]
    return pa.table({"key": wanted[known], "file": files, "first": firsts})


@dataclass
class TokenStore:
    """A folder of token-id files with its index."""

    spark: SparkSession
    path: str

    @classmethod
    def write(cls, documents: DataFrame, path: str, tokenizer_file: str, end_id: int,
              by_word: bool = True, text_bytes_per_file: int = TEXT_BYTES_PER_FILE) -> TokenStore:
        """Encode ``documents`` (doc_id, text) into a new store at ``path``.

        Each text's ids are followed by ``end_id``; a null or blank text has
        only that. Rows that share a doc_id stand side by side, and rows
        without one come first.
        """
        spark = documents.sparkSession
        size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
        files = max(1, -(-size // text_bytes_per_file))
        rows = documents.select(F.coalesce("doc_id", F.lit(_NO_ID)).alias("key"),
                                F.col("text").cast("binary").alias("text"))
        send_small_batches(spark)
        rows.repartitionByRange(files, "key").sortWithinPartitions("key") \
            .mapInArrow(_file_writer(tokenizer_file, end_id, by_word), "value binary") \
            .select(F.col("value").cast("string")).write.text(f"{path}/ids")
        store = cls(spark, path)
        entries = store.entries().select("key", "file", "first", "n_tokens").persist()
        entries.groupBy("file").agg(F.sum("n_tokens").alias("n_tokens")) \
            .write.parquet(f"{path}/files")
        firsts = entries.groupBy("key").agg(F.min("file").alias("file"),
                                            F.min("first").alias("first")).persist()
        buckets = max(1, -(-firsts.count() // KEYS_PER_BUCKET))
        firsts.withColumn("bucket", _bucket(buckets)).groupBy("bucket") \
            .applyInArrow(_build_bucket, _INDEX) \
            .withColumn("buckets", F.lit(buckets)).write.parquet(f"{path}/index")
        firsts.unpersist()
        entries.unpersist()
        return store

    def entries(self) -> DataFrame:
        """Every stored text, read from the files: key, file, first, n_tokens, ids_crc32.

        ``first`` counts the ids before it in the file. The checksum is that
        of the ids as little-endian 32-bit integers.
        """
        files = self.spark.read.format("binaryFile").load(f"{self.path}/ids")
        number = F.regexp_extract("path", r"part-(\d+)[^/]*$", 1).cast("int")
        return files.select(number.alias("file"), "content").mapInArrow(_read_entries, _ENTRY)

    def locate(self, keys: DataFrame) -> DataFrame:
        """Look ``keys`` (distinct longs in ``key``) up in the index: key, file, first.

        Unknown keys give no row, save for one in four billion.
        """
        index = self.spark.read.parquet(f"{self.path}/index")
        buckets = (index.select("buckets").first() or [1])[0]
        return keys.withColumn("bucket", _bucket(buckets)).groupBy("bucket") \
            .cogroup(index.groupBy("bucket")) \
            .applyInArrow(_find_in_bucket, "key long, file int, first long")

    def documents(self, ids: DataFrame) -> DataFrame:
        """The stored texts of the given ids (``doc_id``), found through the index.

        Returns doc_id, start (ids of all texts before it in the store),
        n_tokens, ids_crc32 and file. A doc_id stored more than once gives all
        of its texts.
        """
        before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
        files = self.spark.read.parquet(f"{self.path}/files").select(
            "file", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("before"))
        keys = ids.select(F.coalesce("doc_id", F.lit(_NO_ID)).alias("key")).distinct()
        found = self.locate(keys).select("key", "file")
        return self.entries().join(found, ["key", "file"]).join(files, "file").select(
            F.nullif("key", F.lit(_NO_ID)).alias("doc_id"),
            (F.col("before") + F.col("first")).alias("start"), "n_tokens", "ids_crc32", "file")


def _bucket(buckets: int):
    return F.pmod(F.xxhash64("key"), F.lit(buckets)).cast("int")
